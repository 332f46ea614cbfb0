"""Wide table: facts denormalised with city, segment and category, partitioned by month for ad hoc queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from paystrata import schemas
from paystrata.functions.times import load_time
from paystrata.operators.increments import is_above_watermark
from paystrata.operators.keyed import all_of, all_not_null, union_all
from paystrata.operators.labels import make_label_lookup
from paystrata.operators.loads import append_with_quarantine, get_new_serial_rows
from paystrata.operators.sieve import few_absent_from
from paystrata.operators.sizing import (
    TASKS_PER_SORT,
    find_skewed_keys,
    force_shuffle_join,
    repartition_by_size,
    get_rows_per_task,
)
from paystrata.plans.layers import Star, to_wide
from paystrata.plans.warehouse import WIDE, Warehouse
from paystrata.quality.constraints import WIDE_RULES, unknown_keys_flagged
from paystrata.schemas import TEXT, TIME, schema
from paystrata.scratch import pinned
from paystrata.sources.table import TableLayout, Table, PendingWrite

WIDE_QUARANTINE = TableLayout(
    "dwh.wide_quarantine",
    schema(**schemas.WIDE, reason=TEXT, loaded_at=TIME),
    key=("tx_id",),
    sort_by=("tx_id",),
    defaults={"loaded_at": load_time},
)


def _build_balanced_wide(star: Star) -> DataFrame:
    """Build ``star.wide()`` with partitions sized for two sorts: one for the join and one for the write.

    Payments of skewed clients, who would each fill a task, are repartitioned by ``tx_id`` and use a broadcast join.
    """

    def repartition_facts(facts: DataFrame, key: str, row_count: int) -> DataFrame:
        return repartition_by_size(facts, [key], 2 * row_count // TASKS_PER_SORT)

    facts, clients, merchants = star
    skewed_key_counts = find_skewed_keys(facts, "client_id")
    with_category = make_label_lookup(merchants, "merchant_id", "category")
    is_skewed = col("client_id").isin(list(skewed_key_counts))
    skewed_row_count = sum(skewed_key_counts.values())
    non_skewed_facts = repartition_facts(
        facts.filter(~is_skewed), "client_id", facts.count() - skewed_row_count
    )
    parts = [Star(non_skewed_facts, force_shuffle_join(clients), merchants)]
    if skewed_key_counts:
        skewed_facts = repartition_facts(
            facts.filter(is_skewed), "tx_id", skewed_row_count
        )
        parts.append(
            Star(skewed_facts, broadcast(clients.filter(is_skewed)), merchants)
        )
    return union_all(to_wide(with_category(part.joined_to_clients())) for part in parts)


def build_wide_in_bounded_tasks(star: Star) -> DataFrame:
    """Build ``star.wide()``, keeping task size bounded when the client dimension is too large to broadcast."""
    return _build_balanced_wide(star) if star.is_large() else star.wide()


def write_wide_rows(
    table: Table, star: Star, id_filter: Column | None = None
) -> PendingWrite:
    """Write the wide rows of ``star`` without publishing them.

    If ``id_filter`` is given, only new rows are written; the filter must match every incoming id.
    Large inputs already need a shuffle for the join, so the join tasks also write the output.
    """
    in_place = star.is_large()
    wide_rows = _build_balanced_wide(star) if in_place else star.wide()
    if id_filter is not None:
        wide_rows = get_new_serial_rows(table, wide_rows, id_filter, ids=star.joined())
    return table.write(wide_rows, in_place=in_place)


def _passes_applicable_rules(df: DataFrame) -> Column:
    return all_of(rule.holds() for rule in WIDE_RULES if rule.column in df.columns)


@contextmanager
def _rejected_rows(star: Star) -> Iterator[DataFrame]:
    """Yield the rows that violate a rule, with their ``reason``. Only these rows are joined to the dimensions."""
    valid_dimensions = [
        dimension.filter(_passes_applicable_rules(dimension))
        for dimension in (star.clients, star.merchants)
    ]
    with unknown_keys_flagged(star.facts, *valid_dimensions) as flagged:
        rejected = flagged.filter(
            all_not_null("reason") | ~_passes_applicable_rules(star.facts)
        ).drop("reason")
        yield star.with_facts(rejected).wide_candidates()


def _append_or_quarantine(
    warehouse: Warehouse, star: Star, id_filter: Column, by_key: bool = False
) -> int:
    write = partial(
        write_wide_rows, warehouse.wide, star, id_filter if by_key else None
    )
    with _rejected_rows(star) as rejected:
        return append_with_quarantine(
            warehouse.wide, write, warehouse.table(WIDE_QUARANTINE), rejected, id_filter
        )


def load_new_wide_rows(warehouse: Warehouse, star: Star) -> int:
    """Append the facts above the wide table's watermark and return the number of rows appended.

    Facts that violate a column rule, including any with no matching client or merchant, are quarantined.
    """
    is_new = is_above_watermark(warehouse.wide.watermark())
    new_facts = star.facts.filter(is_new)
    return (
        0
        if new_facts.isEmpty()
        else _append_or_quarantine(warehouse, star.with_facts(new_facts), is_new)
    )


def load_wide_rows_by_key(warehouse: Warehouse, star: Star, id_filter: Column) -> int:
    """Append facts whose id is not in the wide table, in any id order. ``id_filter`` must match every incoming id."""
    return _append_or_quarantine(warehouse, star, id_filter, by_key=True)


def repair_wide(warehouse: Warehouse) -> int:
    """Revalidate and backfill skipped or quarantined facts missing from the wide table; return the number loaded."""
    star = warehouse.star()
    with (
        few_absent_from(star.facts, warehouse.wide.read(), WIDE.key) as missing_facts,
        pinned(star.with_facts(missing_facts).wide_candidates()) as candidates,
    ):
        loaded_count = warehouse.wide.append(candidates.filter(~all_not_null("reason")))
        warehouse.table(WIDE_QUARANTINE).replace(
            candidates.filter(all_not_null("reason"))
        )
    return loaded_count
