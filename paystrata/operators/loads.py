"""Load strategies for stored tables. Each is idempotent and commits to a table at most once."""

from collections.abc import Callable, Collection, Container, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    lit,
    spark_partition_id,
    try_divide,
)

from paystrata.functions.bitmaps import word_and_mask
from paystrata.functions.times import month_of
from paystrata.operators.keyed import (
    anti_join,
    any_of,
    first_per_key,
    isin_null_safe,
    all_not_null,
    union_all,
)
from paystrata.operators.sizing import get_rows_per_task
from paystrata.quality.constraints import require_primary_key
from paystrata.session import run_in_parallel
from paystrata.sources.table import Audit, Marks, Table, PendingWrite

# Files holding at least this fraction of the target rows per task are not worth a shuffle to compact.
FAIR_FILE_SHARE = 1 / 8


def get_bounds(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the min and max of ``column`` as literals, collected as strings to avoid time zone conversion."""
    low, high = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    data_type = rows.schema[column].dataType
    return lit(low).cast(data_type), lit(high).cast(data_type)


def range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate covering the min-max range of ``column`` in ``rows``.

    Files are sorted by id, so Parquet statistics can skip historical data that the batch cannot match.
    """
    return col(column).between(*get_bounds(rows, column))


def multi_range_filter(rows: DataFrame, column: str, max_ranges: int = 32) -> Column:
    """Like ``range_filter``, for sparse ids: use up to ``max_ranges`` ranges so an old id reads only its own file."""
    low, high = (bound.cast("double") for bound in get_bounds(rows, column))
    bucket = F.round(try_divide(col(column) - low, high - low) * (max_ranges - 1))
    ranges = rows.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return any_of(
        [
            lit(False),
            *[col(column).between(min_id, max_id) for _, min_id, max_id in ranges],
        ]
    )


def get_new_rows(
    table: Table,
    rows: DataFrame,
    first_by: Sequence[str] = (),
    within: Column | None = None,
) -> DataFrame:
    """Return the first row, ordered by ``first_by``, for each non-null key not yet in ``table``.

    ``within`` is an optional predicate that all incoming keys satisfy. If omitted, their range is computed.
    """
    key = table.layout.key
    deduplicated = first_per_key(rows.filter(all_not_null(*key)), key, first_by)
    if table.is_empty():
        return deduplicated
    return anti_join(
        deduplicated,
        table.read().filter(range_filter(rows, key[0]) if within is None else within),
        key,
    )


def are_new_ids(table: Table, rows: DataFrame, within: Column) -> bool:
    """Check that the serial ids in ``rows`` are unique and not yet in ``table``. All must satisfy ``within``.

    Ids are packed into 64-bit bitmap words, so consecutive ids are very cheap to shuffle.
    """
    word, mask = word_and_mask(col(table.layout.serial))
    id_masks = rows.select(word, mask.alias("offered")), table.read().filter(
        within
    ).select(word, mask.alias("stored"))
    incoming = bit_or("offered")
    existing = bit_or("stored")
    has_duplicates = (count("offered") > bit_count(incoming)) | (
        incoming.bitwiseAND(existing) != 0
    )
    return (
        union_all(id_masks)
        .groupBy("word")
        .agg(has_duplicates.alias("clashes"))
        .filter("clashes")
        .isEmpty()
    )


def get_new_serial_rows(
    table: Table, rows: DataFrame, within: Column, ids: DataFrame | None = None
) -> DataFrame:
    """Like ``get_new_rows``, for a table keyed by its serial id. An entirely new batch is not shuffled.

    ``ids`` can replace ``rows`` in that check, provided it contains each id at least as often as ``rows`` does.
    """
    if are_new_ids(table, rows if ids is None else ids, within):
        return rows.filter(all_not_null(*table.layout.key))
    return get_new_rows(table, rows, within=within)


def insert_if_absent(
    table: Table, rows: DataFrame, first_by: Sequence[str] = ()
) -> int:
    """Append one row per new key and return the number inserted. Existing rows are never updated."""
    if table.layout.key == (table.layout.serial,) and not first_by:
        return table.append(
            get_new_serial_rows(table, rows, range_filter(rows, table.layout.serial))
        )
    return table.append(get_new_rows(table, rows, first_by))


def can_write_without_shuffle(table: Table, rows: DataFrame) -> bool:
    """Check whether writing ``rows`` as is to a partitioned table would give large enough files on average."""
    file_keys = rows.select(
        spark_partition_id().alias("task"), table.layout.partitioning.column()
    )
    (avg_rows_per_file,) = (
        file_keys.groupBy(*file_keys.columns).count().agg(avg("count")).first()
    )
    return (avg_rows_per_file or 0) >= FAIR_FILE_SHARE * get_rows_per_task(table.spark)


def append_with_quarantine(
    table: Table,
    write: Callable[[], PendingWrite],
    quarantine: Table,
    rejected: DataFrame,
    within: Column,
) -> int:
    """Append the rows staged by ``write`` and return their count, saving ``rejected`` rows to ``quarantine``.

    Both writes run in parallel, but the quarantine is committed first. Otherwise, a failure between the commits
    would leave the table's watermark past rows that were never stored. ``within`` is a predicate that all
    incoming keys satisfy.
    """
    pending_write, _ = run_in_parallel(
        table.spark,
        write,
        lambda: quarantine.append(get_new_rows(quarantine, rejected, within=within)),
    )
    return table.append(pending_write)


def primary_key_audit(table: Table) -> Audit:
    """Return the default audit for overwrite loads, which enforces the table's primary key."""
    return partial(require_primary_key, name=table.layout.name, key=table.layout.key)


def full_refresh(
    table: Table,
    rows: DataFrame,
    marks: Marks | None = None,
    audit: Audit | None = None,
) -> int:
    """Replace the whole table, unless the new rows fail the audit."""
    return table.replace(rows, marks=marks, audit=audit or primary_key_audit(table))


def _replace_where(
    table: Table,
    fresh: DataFrame,
    predicate: Column,
    months: Container[int],
    marks: Marks | None,
    audit: Audit | None,
) -> None:
    folders = table.folders(months)
    retained = table.read(folders).filter(~predicate.eqNullSafe(True))
    table.replace(
        retained.unionByName(table.layout.conform(fresh)),
        folders,
        marks,
        audit or primary_key_audit(table),
    )


def replace_window(
    table: Table,
    fresh: DataFrame,
    start: date,
    marks: Marks | None = None,
    audit: Audit | None = None,
) -> None:
    """Replace rows from ``start`` onward in a month-partitioned table, unless the audit fails. Older rows are kept.

    Unlike a dynamic partition overwrite, this also deletes rows that are no longer in ``fresh``.
    """
    months = range(month_of(start), month_of(date.max) + 1)
    _replace_where(
        table,
        fresh,
        col(table.layout.partitioning.source) >= start,
        months,
        marks,
        audit,
    )


def replace_dates(
    table: Table,
    rows: DataFrame,
    days: Collection[date | None],
    marks: Marks | None = None,
    audit: Audit | None = None,
) -> None:
    """Replace rows on ``days`` in a month-partitioned table, unless the audit fails. ``None`` matches null dates."""
    predicate = isin_null_safe(col(table.layout.partitioning.source), days)
    _replace_where(table, rows, predicate, set(map(month_of, days)), marks, audit)
