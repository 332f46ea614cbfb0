"""Apply payment corrections to the fact table and restate downstream tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from paystrata import schemas
from paystrata.operators.keyed import semi_join, last_per_key, all_not_null, union_all
from paystrata.operators.loads import insert_if_absent, range_filter
from paystrata.operators.sieve import apply_bloom_filter
from paystrata.plans import marts
from paystrata.plans.compaction import read_appended_since
from paystrata.plans.fact import flag_orphans, load_new_facts
from paystrata.plans.layers import with_date_and_roubles
from paystrata.plans.warehouse import FACT, Warehouse
from paystrata.plans.wide import WIDE_QUARANTINE, load_new_wide_rows
from paystrata.schemas import DATE, ID, TEXT, TIME, schema
from paystrata.scratch import pinned
from paystrata.session import run_in_parallel
from paystrata.sources.table import TableLayout, Marks, Table

# Every payment updated or inserted by a correction, with its old and new transaction dates.
CORRECTION_LOG = TableLayout(
    "dds.correction_log",
    schema(tx_id=ID, resend_id=ID, old_date=DATE, tx_date=DATE),
    sort_by=("tx_id",),
)
CORRECTION_QUARANTINE = TableLayout(
    "dds.correction_quarantine",
    schema(resend_id=ID, tx_id=ID, **schemas.PAYMENT, loaded_at=TIME, reason=TEXT),
    key=("resend_id",),
    sort_by=("resend_id",),
)


def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> int:
    """Upsert the latest correction for each payment into the fact table and return the number of changed rows.

    Records no newer than the last applied one are ignored, so duplicate and out-of-order deliveries are safe.
    Foreign keys are not validated. The log is written first so that a failure cannot leave a change unlogged.
    """
    fact = warehouse.fact
    latest = with_date_and_roubles(
        last_per_key(corrections, FACT.key, ["resend_id"]), warehouse.rates
    )
    existing = apply_bloom_filter(
        fact.read().filter(range_filter(corrections, "tx_id")), corrections, FACT.key
    ).select(
        "tx_id", col("resend_id").alias("applied_id"), col("tx_date").alias("old_date")
    )
    unapplied = latest.join(existing, "tx_id", "left").filter(
        col("applied_id").isNull() | (col("applied_id") < col("resend_id"))
    )
    with pinned(unapplied.select(*schemas.FACT, "resend_id", "old_date")) as changes:
        changed_count = warehouse.table(CORRECTION_LOG).append(changes)
        if changed_count:
            fact.patch(changes)
    return changed_count


def _get_pending_corrections(
    warehouse: Warehouse, downstream_table: Table
) -> tuple[DataFrame, Marks]:
    log = warehouse.table(CORRECTION_LOG)
    pending = read_appended_since(
        log, downstream_table.version().marks.get(CORRECTION_LOG.name, 0)
    )
    # Fall back to the full log if it cannot be read incrementally; restating a correction is idempotent.
    return log.read() if pending is None else pending, {
        CORRECTION_LOG.name: log.version().number
    }


def restate_corrected_dates(warehouse: Warehouse) -> list[date | None]:
    """Recompute the daily mart for the dates affected by corrections since the last restatement.

    Returns those dates, where ``None`` represents the withheld groups with a null date.
    """
    # The withheld groups are published after the mart, so their mark serves as the checkpoint for both.
    corrections, marks = _get_pending_corrections(
        warehouse, warehouse.table(marts.DAILY_WITHHELD)
    )
    affected_dates = corrections.select(
        explode(array("old_date", "tx_date")).alias("day")
    )
    days = [day for (day,) in affected_dates.distinct().orderBy("day").collect()]
    if days:
        marts.refresh_daily_dates(warehouse, warehouse.star(), days, marks)
    return days


def restate_corrected_wide_rows(warehouse: Warehouse) -> None:
    """Rebuild the wide rows of corrected payments, moving them into or out of quarantine as needed."""
    corrections, marks = _get_pending_corrections(warehouse, warehouse.wide)
    if corrections.isEmpty():
        return
    star = warehouse.star()
    candidate_facts = apply_bloom_filter(
        star.facts.filter(range_filter(corrections, "tx_id")), corrections, FACT.key
    )
    corrected_star = star.with_facts(semi_join(candidate_facts, corrections, FACT.key))
    with pinned(corrected_star.wide_candidates()) as wide_rows:
        rejected = wide_rows.filter(all_not_null("reason"))
        accepted = wide_rows.filter(~all_not_null("reason"))
        warehouse.table(WIDE_QUARANTINE).patch(rejected, removed=accepted)
        warehouse.wide.patch(accepted, rejected, marks)


def _merge_with_known_keys(warehouse: Warehouse, corrections: DataFrame) -> int:
    """Merge corrections with valid foreign keys, quarantine the rest, and update the client mart."""
    with pinned(flag_orphans(warehouse, corrections)) as flagged:
        insert_if_absent(
            warehouse.table(CORRECTION_QUARANTINE),
            flagged.filter(all_not_null("reason")),
        )
        accepted = flagged.filter(~all_not_null("reason"))
        replaced = semi_join(
            warehouse.fact.read().filter(range_filter(accepted, "tx_id")),
            accepted,
            FACT.key,
        )
        marts.sync_client_mart(warehouse)
        changed_count = merge_corrections(warehouse, accepted)
        if changed_count:
            marts.restate_clients(
                warehouse,
                union_all(df.select("client_id") for df in (replaced, accepted)),
            )
    return changed_count


def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> int:
    """Merge corrections into the fact table and propagate them to both marts and the wide table.

    A correction that references an unknown client or merchant is quarantined, leaving the payment unchanged.
    Pending payments are loaded first; otherwise a correction with a high id would advance the watermarks past them.
    A payment that appears only as a correction is also staged, so row counts still reconcile across layers.
    """
    warehouse.open_tables()
    insert_if_absent(warehouse.staging, corrections, first_by=["resend_id"])
    load_new_facts(warehouse, warehouse.staging.read())
    load_new_wide_rows(warehouse, warehouse.star())
    changed_count = _merge_with_known_keys(warehouse, corrections)
    run_in_parallel(
        warehouse.spark,
        lambda: restate_corrected_dates(warehouse),
        lambda: restate_corrected_wide_rows(warehouse),
    )
    return changed_count


def release_corrections(warehouse: Warehouse) -> int:
    """Merge quarantined corrections whose client and merchant now exist; return the number of changed fact rows."""
    quarantine = warehouse.table(CORRECTION_QUARANTINE)
    if quarantine.is_empty():
        return 0
    with pinned(
        flag_orphans(warehouse, quarantine.read().drop("reason")).filter(
            ~all_not_null("reason")
        )
    ) as released:
        changed_count = merge_corrections(warehouse, released)
        quarantine.patch(released.limit(0), removed=released)
    return changed_count
