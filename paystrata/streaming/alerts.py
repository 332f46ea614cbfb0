"""Alerts for merchants with a high decline rate in a one-hour sliding window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, lit

from paystrata.functions.measures import count_declines
from paystrata.functions.times import slot_start
from paystrata.operators.keyed import semi_join, all_not_null, union_all
from paystrata.operators.sieve import apply_bloom_filter
from paystrata.operators.sizing import force_shuffle_join
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import COUNT, ID, TIME, schema
from paystrata.scratch import pinned
from paystrata.sources.table import TableLayout, Marks, Table, by_day
from paystrata.streaming.runner import Pace, read_inbox, run_stream

SLOT_MINUTES = 15
SLOT_OFFSETS = [timedelta(minutes=minutes) for minutes in range(0, 60, SLOT_MINUTES)]
MIN_DECLINES = 3
SLOT_KEY = ["merchant_id", "slot"]

# Partial counts from each micro-batch, per merchant and 15-minute slot. A window is the sum of four slots.
SLOT_COUNTS = TableLayout(
    "mart.merchant_slot_counts",
    schema(merchant_id=ID, slot=TIME, tx_total=COUNT, tx_declined=COUNT),
    partitioning=by_day("slot", "slot_day"),
    sort_by=("merchant_id", "slot"),
)
DECLINE_ALERTS = TableLayout(
    "mart.decline_alerts",
    schema(merchant_id=ID, window_start=TIME, tx_total=COUNT, tx_declined=COUNT),
    key=("window_start", "merchant_id"),
    sort_by=("window_start", "merchant_id"),
)


def _read_counts_for_affected_days(payments: DataFrame, counts: Table) -> DataFrame:
    """Read slot counts from only the day partitions that overlap the payments' windows."""
    slot = col("slot")
    max_offset = max(SLOT_OFFSETS)
    boundary_slots = payments.select(
        explode(array(slot - max_offset, slot + max_offset)).alias("slot")
    )
    days = {
        day
        for (day,) in boundary_slots.select(SLOT_COUNTS.partitioning.column())
        .distinct()
        .collect()
    }
    return counts.read(counts.folders(days))


def _get_candidate_window_slots(counts: DataFrame) -> DataFrame:
    """Return the four slots of each window with at least ``MIN_DECLINES`` declines.

    Decline counts never decrease, so no other window can need an alert or have one to retract.
    """
    exploded_offsets = explode(lit(SLOT_OFFSETS))
    offset = col("offset")
    return (
        counts.filter(col("tx_declined") > 0)
        .withColumn("offset", exploded_offsets)
        .groupBy("merchant_id", (col("slot") - offset).alias("window_start"))
        .agg(F.sum("tx_declined").alias("tx_declined"))
        .filter(col("tx_declined") >= MIN_DECLINES)
        .withColumn("offset", exploded_offsets)
        .select(
            "merchant_id", "window_start", (col("window_start") + offset).alias("slot")
        )
    )


def _aggregate_affected_windows(
    candidates: DataFrame, counts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Sum the counts for each candidate window that contains at least one of the payments."""
    slots = union_all([counts, payments.select(*SLOT_KEY, lit(True).alias("touched"))])
    return (
        apply_bloom_filter(slots, candidates, SLOT_KEY)
        .join(force_shuffle_join(candidates), SLOT_KEY)
        .groupBy("merchant_id", "window_start")
        .agg(
            *[F.sum(name).alias(name) for name in ("tx_total", "tx_declined")],
            bool_or("touched").alias("touched")
        )
        .filter("touched")
    )


def update_alerts(warehouse: Warehouse, payments: DataFrame, marks: Marks) -> None:
    """Append a micro-batch's counts idempotently, then upsert or delete the alerts for affected windows."""
    counts = warehouse.table(SLOT_COUNTS)
    alerts = warehouse.table(DECLINE_ALERTS)
    if not counts.has_reached(marks):
        batch_counts = payments.groupBy("merchant_id", "slot").agg(
            count("*").alias("tx_total"), count_declines().alias("tx_declined")
        )
        counts.append(batch_counts, marks)
    slot_counts = _read_counts_for_affected_days(payments, counts)
    with pinned(_get_candidate_window_slots(slot_counts)) as candidates, pinned(
        _aggregate_affected_windows(candidates, slot_counts, payments)
    ) as windows:
        meets_threshold = 2 * col("tx_declined") >= col("tx_total")
        stale_alerts = semi_join(
            alerts.read(),
            force_shuffle_join(windows.filter(~meets_threshold)),
            DECLINE_ALERTS.key,
        )
        alerts.patch(windows.filter(meets_threshold), removed=stale_alerts)


def maintain_decline_alerts(
    warehouse: Warehouse, inbox: str, pace: Pace = Pace()
) -> None:
    """Maintain alerts for one-hour windows, sliding every 15 minutes, in which a merchant had at least
    three declines and a decline rate of at least 50%."""
    staged = read_inbox(warehouse.spark, inbox, "transactions_raw", pace).filter(
        all_not_null("merchant_id", "tx_ts")
    )
    payments = staged.select(
        "merchant_id", "status", slot_start(col("tx_ts"), SLOT_MINUTES).alias("slot")
    )
    run_stream(warehouse, "decline_alerts", payments, update_alerts, pace)
