"""Load staged payments into the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from paystrata import schemas
from paystrata.functions.times import hour_start, load_time
from paystrata.operators.increments import is_above_watermark
from paystrata.operators.keyed import all_not_null
from paystrata.operators.loads import (
    append_with_quarantine,
    can_write_without_shuffle,
    insert_if_absent,
    get_new_serial_rows,
    range_filter,
)
from paystrata.operators.sieve import few_absent_from
from paystrata.operators.sizing import TASKS_PER_SORT, get_rows_per_task
from paystrata.plans.layers import to_facts
from paystrata.plans.warehouse import FACT, Warehouse
from paystrata.quality.constraints import (
    flag_unknown_keys,
    require_primary_key,
    unknown_keys_flagged,
)
from paystrata.schemas import TEXT, TIME, schema
from paystrata.scratch import materialize, pinned
from paystrata.sources.table import TableLayout, PendingWrite

FACT_QUARANTINE = TableLayout(
    "dds.fact_quarantine",
    schema(**schemas.FACT, reason=TEXT, loaded_at=TIME),
    key=("tx_id",),
    sort_by=("tx_id",),
    defaults={"loaded_at": load_time},
)


def flag_orphans(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Add a ``reason`` column indicating which foreign keys are missing from the dimensions, or null if none are."""
    return flag_unknown_keys(
        payments, warehouse.clients.read(), warehouse.merchants.read()
    )


def _choose_rebalance_columns(warehouse: Warehouse, count: int) -> Sequence[str]:
    """Return the rebalance columns for writing ``count`` payments: the month, or the date for a large load.

    Rebalancing cannot split one map task's output for a single period, and staging is stored in time order.
    """
    spark = warehouse.spark
    sort_capacity = (
        spark.sparkContext.defaultParallelism
        * TASKS_PER_SORT
        * get_rows_per_task(spark)
    )
    return ["tx_date"] if count > sort_capacity else FACT.partition_columns


def _append_or_quarantine(
    warehouse: Warehouse,
    staged: DataFrame,
    key_filter: Column,
    by_key: bool = False,
    count: int = 0,
) -> int:
    table = warehouse.fact
    facts = to_facts(staged, warehouse.rates)
    with unknown_keys_flagged(
        facts, warehouse.clients.read(), warehouse.merchants.read()
    ) as flagged:
        accepted = flagged.filter(~all_not_null("reason"))
        rejected = flagged.filter(all_not_null("reason"))

        def write_accepted() -> PendingWrite:
            if not by_key:
                # Derive the date and rouble amount after the shuffle to reduce the amount of shuffled data.
                rebalanced = accepted.hint(
                    "rebalance", *_choose_rebalance_columns(warehouse, count)
                )
                return table.write(to_facts(rebalanced, warehouse.rates), in_place=True)
            new_rows = get_new_serial_rows(table, accepted, key_filter, ids=facts)
            return table.write(
                new_rows, in_place=can_write_without_shuffle(table, facts)
            )

        return append_with_quarantine(
            table,
            write_accepted,
            warehouse.table(FACT_QUARANTINE),
            rejected,
            key_filter,
        )


def load_new_facts(warehouse: Warehouse, staged: DataFrame) -> int:
    """Append the staged payments above the fact table's watermark and return the number of appended rows.

    Payments with an unknown client or merchant are quarantined. An id that is staged after a higher
    one has been loaded is skipped; ``load_facts_by_key`` handles these late-arriving rows.
    """
    is_new = is_above_watermark(warehouse.fact.watermark())
    increment = staged.filter(is_new)
    count = require_primary_key(increment, FACT.name, FACT.key)
    return (
        _append_or_quarantine(warehouse, increment, is_new, count=count) if count else 0
    )


def load_facts_by_key(warehouse: Warehouse, staged: DataFrame) -> int:
    """Append the staged payments whose id is not in the fact table, regardless of arrival order."""
    return _append_or_quarantine(
        warehouse, staged, range_filter(staged, "tx_id"), by_key=True
    )


def repair_fact(warehouse: Warehouse, staged: DataFrame) -> int:
    """Backfill the payments skipped by watermark-based loads, scanning the full staging history."""
    with few_absent_from(staged, warehouse.fact.read(), FACT.key) as missing, pinned(
        missing
    ) as skipped:
        return _append_or_quarantine(warehouse, skipped, lit(True))


def release_quarantine(warehouse: Warehouse) -> int:
    """Move quarantined payments whose client and merchant now exist into the fact table.

    Rows leave quarantine only after the fact table is published, so a failure in between loses no data.
    """
    quarantine = warehouse.table(FACT_QUARANTINE)
    rechecked = flag_orphans(warehouse, quarantine.read().select(*schemas.FACT))
    with pinned(rechecked.filter(col("reason").isNull())) as released:
        loaded_count = insert_if_absent(warehouse.fact, released)
        quarantine.patch(released.limit(0), removed=released)
    return loaded_count


def load_atomic_batches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Load staged payments in atomic hourly batches, rejecting a whole batch if any row has an unknown foreign key.

    Returns one row per batch: ``batch_hour, staged_rows, orphan_rows, first_orphan_id, accepted``.
    """
    batch_hour = hour_start(col("loaded_at"))
    is_orphan = all_not_null("reason")
    batch_results = materialize(
        flag_orphans(warehouse, staged)
        .groupBy(batch_hour.alias("batch_hour"))
        .agg(
            F.count("*").alias("staged_rows"),
            count_if(is_orphan).alias("orphan_rows"),
            F.min(when(is_orphan, col("tx_id"))).alias("first_orphan_id"),
        )
        .withColumn("accepted", col("orphan_rows") == 0)
    )
    accepted = staged.join(
        batch_results.filter("accepted"),
        batch_hour.eqNullSafe(col("batch_hour")),
        "left_semi",
    )
    insert_if_absent(warehouse.fact, to_facts(accepted, warehouse.rates))
    return batch_results
