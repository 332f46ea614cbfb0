"""Match a stream of reversals to the stream of successful payments.

Either side may arrive first, with unbounded delay, so a stream-stream join would keep every payment in
state indefinitely. Both sides are appended to narrow tables instead, and each micro-batch looks up only
its own ids there. The large successes table is scanned only in ranges around the few ids with a reversal.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paystrata.functions.measures import REVERSED, is_success
from paystrata.functions.times import seconds_between
from paystrata.operators.keyed import semi_join, all_not_null, union_all
from paystrata.operators.loads import insert_if_absent, multi_range_filter, range_filter
from paystrata.plans.layers import with_date_and_roubles
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import COUNT, ID, ROUBLES, TIME, schema
from paystrata.scratch import workspace
from paystrata.sources.table import TableLayout, Marks
from paystrata.streaming.runner import Pace, read_inbox, run_stream

MAX_DELAY = timedelta(hours=72)

SUCCESSES_SEEN = TableLayout(
    "stg.successes_seen",
    schema(tx_id=ID, merchant_id=ID, amount_rub=ROUBLES, staged_at=TIME),
    sort_by=("tx_id",),
)
REVERSALS_SEEN = TableLayout(
    "stg.reversals_seen",
    schema(resend_id=ID, tx_id=ID, reversed_at=TIME),
    sort_by=("tx_id",),
)
REVERSED_PAYMENTS = TableLayout(
    "mart.reversed_payments",
    schema(
        resend_id=ID, tx_id=ID, merchant_id=ID, amount_rub=ROUBLES, delay_seconds=COUNT
    ),
    key=("resend_id",),
    sort_by=("resend_id",),
)


def match_arrivals(warehouse: Warehouse, arrivals: DataFrame, marks: Marks) -> None:
    """Append a micro-batch of both streams to the state tables, then insert any new matches for its ids."""
    successes = warehouse.table(SUCCESSES_SEEN)
    reversals = warehouse.table(REVERSALS_SEEN)
    for table, timestamp_col in ((successes, "staged_at"), (reversals, "reversed_at")):
        if not table.has_reached(marks):
            table.append(arrivals.filter(all_not_null(timestamp_col)), marks)
    staged_at = col("staged_at")
    reversed_at = col("reversed_at")
    in_range = range_filter(arrivals, "tx_id")
    with workspace() as materialize:
        affected_reversals = materialize(
            semi_join(
                reversals.read().filter(in_range),
                arrivals.select("tx_id").distinct(),
                ["tx_id"],
            )
        )
        matches = (
            affected_reversals.join(
                successes.read().filter(
                    multi_range_filter(affected_reversals, "tx_id")
                ),
                "tx_id",
            )
            .filter(reversed_at.between(staged_at, staged_at + MAX_DELAY))
            .withColumn("delay_seconds", seconds_between(staged_at, reversed_at))
        )
        insert_if_absent(warehouse.table(REVERSED_PAYMENTS), materialize(matches))


def match_reversals(
    warehouse: Warehouse, staged_inbox: str, resent_inbox: str, pace: Pace = Pace()
) -> None:
    """Maintain a table of successful payments that were resent as reversed within 72 hours of being staged."""
    staged = read_inbox(warehouse.spark, staged_inbox, "transactions_raw", pace).filter(
        is_success()
    )
    resent = read_inbox(
        warehouse.spark, resent_inbox, "transactions_resent", pace
    ).filter(col("status") == REVERSED)
    converted = with_date_and_roubles(staged, warehouse.rates)
    streams = [
        SUCCESSES_SEEN.conform(converted.withColumnRenamed("loaded_at", "staged_at")),
        REVERSALS_SEEN.conform(resent.withColumnRenamed("loaded_at", "reversed_at")),
    ]
    run_stream(warehouse, "reversals", union_all(streams), match_arrivals, pace)
