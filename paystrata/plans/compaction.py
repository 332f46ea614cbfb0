"""Compact the small files left by repeated appends and drop rows superseded by patches.

Compaction publishes new table versions without changing the data. A mark counts these versions so that
incremental consumers can skip them instead of reprocessing the whole table.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paystrata.operators.sizing import TASKS_PER_SORT, get_rows_per_task
from paystrata.quality.gates import Check, enforce
from paystrata.quality.reconcile import row_counts
from paystrata.sources.table import (
    Marks,
    Table,
    Version,
    have_disjoint_files,
    parse_partition_value,
    version_of,
)

TARGET_FILE_BYTES = 256 * 2**20
COMPACTION_COUNT_KEY = "compactions"


@dataclass(frozen=True)
class CompactionResult:
    """File counts before and after compacting a partition; ``partition`` is ``None`` for an unpartitioned table."""

    partition: int | None
    files_before: int
    files_after: int


def get_data_revision(version: Version) -> int:
    """Return the number of writes up to and including ``version``, excluding compactions."""
    return version.number - version.marks.get(COMPACTION_COUNT_KEY, 0)


def read_appended_since(table: Table, version_number: int) -> DataFrame | None:
    """Return the rows appended after ``version_number``, even if they have since been compacted.

    Returns ``None`` if existing rows were also modified, or if the appended folders no longer exist.
    """
    current_version = table.version()
    if table.version(version_number).marks.get(
        COMPACTION_COUNT_KEY
    ) == current_version.marks.get(COMPACTION_COUNT_KEY):
        return table.appended_since(version_number)
    version_pairs = pairwise(
        map(table.version, range(version_number, current_version.number + 1))
    )
    appends = [
        after.appended_to(before)
        for before, after in version_pairs
        if get_data_revision(after) > get_data_revision(before)
    ]
    if None in appends:
        return None
    folders = [folder for added_folders in appends for folder in added_folders]
    return (
        table.read(folders)
        if all((table.data / folder).exists() for folder in folders)
        else None
    )


def _next_compaction_marks(table: Table) -> Marks:
    return {
        COMPACTION_COUNT_KEY: table.version().marks.get(COMPACTION_COUNT_KEY, 0) + 1
    }


def _folders_by_partition(table: Table) -> dict[int | None, list[str]]:
    grouped = {} if table.layout.partitioning else {None: []}
    for folder in table.folders():
        grouped.setdefault(
            parse_partition_value(folder) if table.layout.partitioning else None, []
        ).append(folder)
    return grouped


def _file_sizes(table: Table, folders: list[str]) -> list[int]:
    return [
        size
        for folder in folders
        for size in (table.data / folder).sizes("*.parquet").values()
    ]


def _require_same_count(old: DataFrame, new: DataFrame) -> None:
    enforce([Check.from_report("compaction", row_counts(old=old, new=new))])


def _rewrite_folders(
    table: Table, folders: list[str], file_sizes: list[int], target_bytes: int
) -> None:
    """Rewrite ``folders``, sizing files by ``target_bytes`` and by a row limit, since one task sorts each file."""
    df = table.read(folders)
    target_rows = TASKS_PER_SORT * get_rows_per_task(table.spark)
    num_files = min(
        len(file_sizes),
        math.ceil(max(sum(file_sizes) / target_bytes, df.count() / target_rows)),
    )
    table.replace(
        df,
        folders,
        _next_compaction_marks(table),
        partial(_require_same_count, df),
        num_files,
    )


def compact_partition(
    table: Table,
    partition: int | None,
    target_bytes: int = TARGET_FILE_BYTES,
    force: bool = False,
) -> CompactionResult:
    """Rewrite a partition into files of about ``target_bytes`` that cover disjoint ranges of the sort key.

    Files are smaller if that size would exceed the per-task row limit for sorting.
    The old files stay live until the new ones are written and their row count is verified. Unless ``force``
    is set, a partition is skipped if it has a single file or no new data since its last compaction.
    """
    partitions = None if partition is None else {partition}
    folders = table.folders(partitions)
    file_sizes = _file_sizes(table, folders)
    if force or (len(file_sizes) > 1 and not have_disjoint_files(folders)):
        _rewrite_folders(table, folders, file_sizes, target_bytes)
    return CompactionResult(
        partition, len(file_sizes), len(_file_sizes(table, table.folders(partitions)))
    )


def _patched_partitions(table: Table) -> set[int | None]:
    if not table.version().patches:
        return set()
    partition_col = (
        col(table.layout.partitioning.name) if table.layout.partitioning else lit(None)
    )
    return {
        partition
        for (partition,) in table.superseded_rows()
        .select(partition_col)
        .distinct()
        .collect()
    }


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Compact every partition. Each is published separately, so an interrupted run keeps its progress."""
    partitions = sorted(_folders_by_partition(table))
    patched = _patched_partitions(table)
    results = [
        compact_partition(table, partition, target_bytes, partition in patched)
        for partition in partitions
    ]
    table.drop_patches(_next_compaction_marks(table))
    return results


def _writes_since_compaction(folders: list[str]) -> int:
    compacted_version = max(
        (version_of(folder) for folder in folders if have_disjoint_files([folder])),
        default=0,
    )
    return sum(
        version_number > compacted_version
        for version_number in set(map(version_of, folders))
    )


def compact_if_needed(
    table: Table, max_writes: int, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Run the minimum compaction needed to keep reads fast. Intended to be called after every write.

    Once ``max_writes`` patches have accumulated, they are merged into the partitions whose rows they supersede.
    Once a partition has had that many writes, its folders below ``target_bytes`` are merged; larger ones are not read.
    """
    if len(set(map(version_of, table.version().patches))) >= max_writes:
        for partition in _patched_partitions(table):
            compact_partition(table, partition, target_bytes, force=True)
        table.drop_patches(_next_compaction_marks(table))
    for folders in _folders_by_partition(table).values():
        if _writes_since_compaction(folders) >= max_writes:
            small_folders = [
                folder
                for folder in folders
                if sum(_file_sizes(table, [folder])) < target_bytes
            ]
            if len(small_folders) > 1:
                _rewrite_folders(
                    table,
                    small_folders,
                    _file_sizes(table, small_folders),
                    target_bytes,
                )
