"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions: an interrupted append exposes partial data and a failed overwrite
destroys existing data. So every write goes to its own folder, and a small numbered manifest then
lists the folders that make up the table::

    dds/fact_transactions/data/write=v00000007-<id>/block=0/tx_month=202610/part-*.parquet
    dds/fact_transactions/versions/00000007.json

Readers use the latest manifest, so writes become visible atomically. If two writers start from the
same version, the second commit fails. Committed files are immutable and updates are merge-on-read: changed
rows are appended as a patch, readers take the latest row per key, and compaction merges the patches.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Container, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_date
from pyspark.sql.types import StructField, StructType

from paystrata.functions.times import month_key, utc_now
from paystrata.operators.keyed import all_of
from paystrata.operators.sieve import split_by_bloom_filter
from paystrata.operators.sizing import force_shuffle_join
from paystrata.schemas import ID, INT
from paystrata.session import create_literal_df
from paystrata.sources.files import Location

Marks = Mapping[str, int]
Clock = Callable[[], datetime]
Audit = Callable[[DataFrame], object]

# Cap the files per folder to keep listing fast, even for very large writes.
FILES_PER_FOLDER = 128
# The prefix of a write's name encodes its target version.
VERSION_OF_ROW = "left(write, 9)"
# Patches above this size are not broadcast. They are shuffle-joined with only the rows they may supersede.
SMALL_PATCH_BYTES = 2**20


class WriteConflict(RuntimeError):
    """Another writer committed first. The failed commit has no effect, and the job can be retried."""


@dataclass(frozen=True)
class Partitioning:
    """A partition column ``name``: a non-null integer derived from column ``source`` by the transform ``of``."""

    name: str
    source: str
    of: Callable[[Column], Column]

    def column(self) -> Column:
        return self.of(F.col(self.source)).cast(INT).alias(self.name)


def by_month(source: str, name: str = "tx_month") -> Partitioning:
    return Partitioning(name, source, month_key)


def by_day(source: str, name: str) -> Partitioning:
    """Partition by days since the Unix epoch. The source timestamp must not be null."""
    return Partitioning(name, source, lambda ts: unix_date(ts.cast("date")))


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and storage layout.

    ``defaults`` fill the columns that a write may omit. ``serial`` names an id column whose
    maximum stored value is recorded with every commit, so that a load can get its watermark without
    scanning the table.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    defaults: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    serial: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        return [self.partitioning.name] if self.partitioning else []

    @property
    def stored_schema(self) -> StructType:
        return StructType(
            [*self.schema, *[StructField(name, INT) for name in self.partition_columns]]
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Apply defaults, select and cast columns to match the schema, and add the partition column."""
        missing_cols = self.defaults.keys() - rows.columns
        typed_df = rows.withColumns(
            {name: self.defaults[name]() for name in missing_cols}
        ).selectExpr(
            *[
                f"CAST(`{col.name}` AS {col.dataType.simpleString()}) AS `{col.name}`"
                for col in self.schema
            ]
        )
        return (
            typed_df.select("*", self.partitioning.column())
            if self.partitioning
            else typed_df
        )


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. ``marks`` hold the high-water mark loaded from each source.

    A key in one of the ``patches`` folders supersedes that key's rows from earlier versions.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    largest_id: int | None = None
    marks: dict[str, int] = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)
    published_at: str | None = None

    def followed_by(
        self,
        folders: list[str],
        largest_id: int | None,
        marks: Marks | None,
        patches: Collection[str] = (),
    ) -> "Version":
        updated_marks = {
            name: max(value, self.marks.get(name, value))
            for name, value in (marks or {}).items()
        }
        min_version = min(map(version_of, folders), default=self.number + 1)
        active_patches = [
            name for name in (*self.patches, *patches) if version_of(name) > min_version
        ]
        return Version(
            self.number + 1,
            folders,
            largest_id,
            {**self.marks, **updated_marks},
            active_patches,
        )

    def uses(self, folder: str) -> bool:
        return folder in self.folders or folder in self.patches

    def appended_to(self, base: "Version") -> list[str] | None:
        """Return the folders added since ``base``, or ``None`` if the changes were not append-only."""
        is_append_only = set(base.folders) <= set(self.folders) and set(
            self.patches
        ) <= set(base.patches)
        return sorted(set(self.folders) - set(base.folders)) if is_append_only else None


class PendingWrite(NamedTuple):
    """Data that is written but not yet committed, and the version it is based on."""

    base: Version
    folders: list[str]
    rows: int
    largest_id: int | None


def _version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"


def _max_id(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)


def parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def version_of(folder: str) -> int:
    """Parse the version number from a folder name, returning 0 if it has none."""
    number = folder.removeprefix("write=v").partition("-")[0]
    return int(number) if number.isdigit() else 0


def have_disjoint_files(folders: Collection[str]) -> bool:
    """Return whether all folders come from a single write that was range-partitioned by the sort key."""
    writes = {folder.partition("/")[0] for folder in folders}
    return len(writes) == 1 and "ranged-" in writes.pop()


class Table:
    """A table's snapshot at first access, plus this instance's commits. ``refresh`` picks up other writers' commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        clock: Clock = utc_now,
    ):
        self.spark = spark
        self.layout = layout
        self.clock = clock
        root = Location.at(spark, path)
        self.data = root / "data"
        self.versions = root / "versions"
        self.own_writes: dict[str, Location] = {}
        self._current: Version | None = None

    def exists(self, version_number: int = 0) -> bool:
        return (self.versions / _version_file_name(version_number)).exists()

    def create(self) -> "Table":
        """Create an empty table if it does not exist; existing rows are kept."""
        if not self.exists():
            with suppress(WriteConflict):
                self._publish(Version())
        return self

    def refresh(self) -> None:
        self._current = None

    def version(self, number: int | None = None) -> Version:
        """Return a committed version, by default the current one."""
        if number is not None:
            return Version(
                **json.loads((self.versions / _version_file_name(number)).read_text())
            )
        if self._current is None:
            self._current = self.version(self._latest_number())
        return self._current

    def is_empty(self) -> bool:
        return not self.version().folders

    def watermark(self) -> int:
        """Return the maximum stored serial id, or 0 for an empty table."""
        return self.version().largest_id or 0

    def has_reached(self, marks: Marks) -> bool:
        """Return whether these high-water marks, or later ones, have already been committed."""
        committed_marks = self.version().marks
        return all(
            name in committed_marks and committed_marks[name] >= value
            for name, value in marks.items()
        )

    def folders(self, partitions: Container[int] | None = None) -> list[str]:
        """List the committed folders, optionally filtered to ``partitions``."""
        return [
            name
            for name in self.version().folders
            if partitions is None or parse_partition_value(name) in partitions
        ]

    def read(
        self, folders: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the current or given ``version``, optionally only ``folders``. Later writes do not affect the result."""
        version = version or self.version()
        folders = version.folders if folders is None else folders
        if not folders:
            return create_literal_df(self.spark, self.layout.stored_schema).limit(0)
        return self._against_patches(folders, version, "left_anti").drop(
            "write", "block"
        )

    def superseded_rows(self) -> DataFrame:
        """Return the stored rows that are superseded by patches."""
        version = self.version()
        return (
            self._against_patches(version.folders, version, "left_semi")
            if version.patches
            else self.read([])
        )

    def appended_since(self, number: int) -> DataFrame | None:
        """Return the rows added after version ``number``, or ``None`` if the changes were not append-only."""
        added_folders = self.version().appended_to(self.version(number))
        return None if added_folders is None else self.read(added_folders)

    def append(self, rows: DataFrame | PendingWrite, marks: Marks | None = None) -> int:
        """Append rows by column name and return the row count. An empty batch without ``marks`` is a no-op."""
        base, folders, count, largest_id = (
            rows if isinstance(rows, PendingWrite) else self.write(rows)
        )
        if count or marks:
            self._publish(
                base.followed_by(
                    base.folders + folders, _max_id(base.largest_id, largest_id), marks
                )
            )
        return count

    def patch(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        marks: Marks | None = None,
    ) -> int:
        """Upsert ``rows``, which must be unique by key, and return the row count.

        Existing rows whose key is in ``removed`` are deleted. Only the given rows are written.
        """
        base, folders, count, largest_id = self.write(rows)
        tombstones = (
            PendingWrite(base, [], 0, None) if removed is None else self.write(removed)
        )
        largest_id = _max_id(base.largest_id, largest_id)
        version = base.followed_by(
            base.folders + folders, largest_id, marks, folders + tombstones.folders
        )
        if (
            None not in (tombstones.largest_id, base.largest_id)
            and tombstones.largest_id >= base.largest_id
        ):
            version = replace(
                version, largest_id=self._largest_id_in(self.read(version=version))
            )
        if count or tombstones.rows or marks:
            self._publish(version)
        return count

    def drop_patches(self, marks: Marks | None = None) -> None:
        """Clear the manifest's patch list if the patches no longer supersede any rows."""
        base = self.version()
        if base.patches and self.superseded_rows().isEmpty():
            self._publish(
                replace(
                    base.followed_by(base.folders, base.largest_id, marks), patches=[]
                )
            )

    def replace(
        self,
        rows: DataFrame,
        folders: Collection[str] | None = None,
        marks: Marks | None = None,
        audit: Audit | None = None,
        files: int | None = None,
    ) -> int:
        """Overwrite the whole table, or only ``folders``, with ``rows`` and return the row count.

        ``audit`` is called with the written rows before the commit and can raise to abort it.
        ``files`` is the target number of files, range-partitioned by the sort key.
        """
        base = self.version()
        pending = self.write(rows, files)
        if audit:
            audit(self.read(pending.folders))
        retained_folders = (
            [] if folders is None else sorted(set(base.folders) - set(folders))
        )
        largest_id = _max_id(base.largest_id, pending.largest_id)
        if (
            largest_id != pending.largest_id
            and self._largest_id_in(self.read(folders)) == largest_id
        ):
            largest_id = _max_id(
                self._largest_id_in(self.read(retained_folders)), pending.largest_id
            )
        self._publish(
            base.followed_by(retained_folders + pending.folders, largest_id, marks)
        )
        return pending.rows

    def write(
        self, rows: DataFrame, files: int | None = None, in_place: bool = False
    ) -> PendingWrite:
        """Write rows to a new, uncommitted folder, collecting metrics in the same pass.

        ``in_place`` skips repartitioning, which avoids a shuffle but produces more files.
        """
        layout = self.layout
        base = self.version()
        observation = Observation()
        name = f"write=v{base.number + 1:08d}-{'ranged' if files else 'batch'}-{uuid.uuid4().hex}"
        serial_col = F.col(layout.serial) if layout.serial else lit(None).cast(ID)
        metric_exprs = F.count("*").alias("rows"), F.max(serial_col).alias("largest_id")
        partition_cols = ["block", *layout.partition_columns]
        sorted_df = (
            (layout.conform(rows) if in_place else self._spread(rows, files))
            .observe(observation, *metric_exprs)
            .selectExpr("*", f"spark_partition_id() div {FILES_PER_FOLDER} AS block")
            .sortWithinPartitions(*partition_cols, *layout.sort_by)
        )
        folder = self.data / name
        folder.make_new_folder()
        self.own_writes[name] = folder
        sorted_df.write.mode("append").partitionBy(*partition_cols).parquet(str(folder))
        metrics = observation.get
        if not metrics["rows"]:
            self.own_writes.pop(name).discard()
            return PendingWrite(base, [], **metrics)
        return PendingWrite(base, self.folders_of(name), **metrics)

    def folders_of(self, write_name: str) -> list[str]:
        """List the leaf partition folders of a write."""
        folders = [write_name]
        for column in ("block", *self.layout.partition_columns):
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in (self.data / folder).sizes(f"{column}=*")
            ]
        return folders

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers having no gaps."""
        if not self.exists():
            raise FileNotFoundError(f"table {self.layout.name} has not been created")
        upper = 1
        while self.exists(upper):
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda number: not self.exists(number),
            )
            - 1
        )

    def _largest_id_in(self, rows: DataFrame) -> int | None:
        return rows.agg(F.max(self.layout.serial)).first()[0]

    def _against_patches(
        self, folders: Collection[str], version: Version, how: str
    ) -> DataFrame:
        """Join the rows in ``folders`` to newer patches by key. Return all rows if there are no newer patches."""
        rows = self._scan(folders)
        key = self.layout.key
        min_version = min(map(version_of, folders))
        patches = [name for name in version.patches if version_of(name) > min_version]
        if not patches:
            return rows
        patch_rows = self._scan(patches)
        patch_keys = patch_rows.selectExpr(
            f"struct({', '.join(key)}, {VERSION_OF_ROW} AS version) AS _patch"
        )
        same_key = all_of(F.col(name).eqNullSafe(F.col("_patch")[name]) for name in key)
        is_superseded = same_key & (expr(VERSION_OF_ROW) < F.col("_patch.version"))
        if (
            sum(sum((self.data / name).sizes("*.parquet").values()) for name in patches)
            <= SMALL_PATCH_BYTES
        ):
            return rows.join(patch_keys, is_superseded, how)
        candidate_df, unpatched_df = split_by_bloom_filter(rows, patch_rows, key)
        joined_df = candidate_df.join(
            force_shuffle_join(patch_keys), is_superseded, how
        )
        return joined_df.unionByName(unpatched_df) if how == "left_anti" else joined_df

    def _scan(self, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self.layout.stored_schema).option(
            "basePath", str(self.data)
        )
        return reader.parquet(*[f"{self.data}/{name}" for name in folders])

    def _spread(self, rows: DataFrame, files: int | None) -> DataFrame:
        """Repartition rows to avoid every task writing a file to every table partition.

        Rebalancing coalesces small partitions and splits large ones, even under heavy skew.
        """
        layout = self.layout
        rows = self.layout.conform(rows)
        if files:
            return rows.repartitionByRange(
                files, *layout.partition_columns, *layout.sort_by
            )
        return (
            rows.hint("rebalance", *layout.partition_columns)
            if layout.partitioning
            else rows
        )

    def _publish(self, version: Version) -> None:
        version = replace(version, published_at=self.clock().isoformat())
        try:
            self.versions.add_file(
                _version_file_name(version.number), json.dumps(asdict(version)).encode()
            )
        except FileExistsError as exc:
            raise WriteConflict(
                f"{self.layout.name} was published by another writer"
            ) from exc
        self._current = version
