"""Incrementally sessionize a stream of staged payments by client."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from paystrata.functions.measures import sum_money, total_spend
from paystrata.functions.times import slot_start
from paystrata.operators.keyed import all_not_null
from paystrata.operators.loads import get_bounds
from paystrata.plans.layers import with_date_and_roubles
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import COUNT, ID, TIME, TOTAL, schema
from paystrata.scratch import pinned
from paystrata.sources.table import TableLayout, Marks, by_month
from paystrata.streaming.runner import Pace, read_inbox, run_stream

GAP_MINUTES = 30
GAP = timedelta(minutes=GAP_MINUTES)

SESSIONS = TableLayout(
    "mart.payment_sessions",
    schema(client_id=ID, started_at=TIME, ended_at=TIME, tx_count=COUNT, sum_rub=TOTAL),
    key=("started_at", "client_id"),
    partitioning=by_month("started_at"),
    sort_by=("started_at", "client_id"),
)


def _build_session_fragments(payments: DataFrame) -> DataFrame:
    """Pre-aggregate each client's payments into tumbling windows as long as the session gap.

    Payments in one window share a session, so each client is reduced to at most 48 rows a day before any sort.
    """
    return (
        payments.groupBy("client_id", slot_start(col("tx_ts"), GAP_MINUTES))
        .agg(
            F.min("tx_ts").alias("started_at"),
            F.max("tx_ts").alias("ended_at"),
            count("*").alias("tx_count"),
            total_spend().alias("sum_rub"),
        )
        .select(*SESSIONS.schema.names)
    )


def _merge_sessions(fragments: DataFrame) -> DataFrame:
    """Merge each client's sessions and fragments that overlap or lie within the session gap of one another."""
    client_window = Window.partitionBy("client_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("opens", col("started_at") > max_previous_end + GAP)
        .withColumn("session", count_if("opens").over(client_window))
        .groupBy("client_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("tx_count").alias("tx_count"),
            sum_money("sum_rub").alias("sum_rub"),
        )
    )


def _get_affected_sessions(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the stored sessions that the payments could extend or merge."""
    min_ts, max_ts = get_bounds(payments, "tx_ts")
    client_bounds = payments.groupBy("client_id").agg(
        F.min("tx_ts").alias("first_ts"), F.max("tx_ts").alias("last_ts")
    )

    def is_within_gap(earliest, latest):
        return (col("ended_at") >= earliest - GAP) & (col("started_at") <= latest + GAP)

    candidates = sessions.filter(is_within_gap(min_ts, max_ts)).join(
        client_bounds, "client_id"
    )
    return candidates.filter(is_within_gap(col("first_ts"), col("last_ts"))).select(
        *SESSIONS.schema.names
    )


def update_sessions(warehouse: Warehouse, payments: DataFrame, marks: Marks) -> None:
    """Idempotently merge a micro-batch into the stored sessions. A late payment may combine two sessions."""
    sessions = warehouse.table(SESSIONS)
    if sessions.has_reached(marks):
        return
    with pinned(_get_affected_sessions(sessions.read(), payments)) as affected:
        sessions.patch(
            _merge_sessions(affected.unionByName(_build_session_fragments(payments))),
            affected,
            marks,
        )


def maintain_sessions(warehouse: Warehouse, inbox: str, pace: Pace = Pace()) -> None:
    """Maintain a table of client payment sessions, split on inactivity gaps of more than 30 minutes."""
    staged = read_inbox(warehouse.spark, inbox, "transactions_raw", pace).filter(
        all_not_null("client_id", "tx_ts")
    )
    payments = with_date_and_roubles(staged, warehouse.rates).select(
        "client_id", "tx_ts", "status", "amount_rub"
    )
    run_stream(warehouse, "sessions", payments, update_sessions, pace)
