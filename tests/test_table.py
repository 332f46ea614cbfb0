from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_add, lit, md5, raise_error, when

from paystrata.operators import loads
from paystrata.plans.compaction import compact, compact_if_needed, read_appended_since
from paystrata.plans.retention import expire_unused_writes, unused_folders
from paystrata.quality.gates import CheckFailed
from paystrata.schemas import DATE, ID, TEXT, schema
from paystrata.scratch import materialize, pinned, release, create_scratch_folder
from paystrata.sources.files import Location
from paystrata.sources.table import TableLayout, Table, WriteConflict, by_month
from tests.rows import column, create_df, get_query_plan, count_rows_on_disk, values
from tests.stops import Stopped, stopping_at_publish

NOTES = TableLayout(
    "test.notes",
    schema(id=ID, day=DATE, note=TEXT),
    key=("id",),
    partitioning=by_month("day"),
    sort_by=("day", "id"),
    defaults={"note": lambda: lit("default")},
    serial="id",
)
INITIAL_ROWS = [
    (1, "2026-01-05", "a"),
    (2, "2026-02-05", "b"),
    (3, "2026-02-20", "c"),
    (4, None, "d"),
]


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, NOTES.schema, rows)


@pytest.fixture
def table(spark, tmp_path, notes) -> Table:
    table = Table(spark, str(tmp_path), NOTES).create()
    assert table.append(notes(*INITIAL_ROWS)) == len(INITIAL_ROWS)
    return table


def read_rows(table: Table) -> list[tuple]:
    return values(table.read(), *NOTES.schema.names)


def test_create_in_new_session_preserves_existing_rows(spark, table, tmp_path):
    assert (
        read_rows(Table(spark.newSession(), str(tmp_path), NOTES).create())
        == INITIAL_ROWS
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path), NOTES).read()


def test_append_resolves_columns_by_name_and_fills_defaults(spark, table):
    table.append(
        create_df(spark, "extra int, day date, id int", [(0, "2026-03-01", 5)])
    )
    assert read_rows(table)[-1] == (5, "2026-03-01", "default")
    with pytest.raises(AnalysisException):
        table.append(create_df(spark, "id int", [(6,)]))


def test_empty_batch_writes_no_files(table, notes, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    assert table.append(notes()) == 0
    assert set(tmp_path.rglob("*")) == paths_before


def test_watermark_is_max_stored_id(spark, table, notes, tmp_path):
    table.append(notes((90, None, "x")))
    table.append(notes((8, None, "y")))
    assert table.watermark() == 90
    assert Table(spark, str(tmp_path / "other"), NOTES).create().watermark() == 0


def test_watermark_decreases_when_max_id_is_deleted(table, notes):
    table.patch(notes(), removed=notes(INITIAL_ROWS[-1]))
    assert table.watermark() == 3
    table.replace(notes())
    assert table.watermark() == 0


def test_reader_keeps_its_snapshot_when_table_is_replaced(table, notes):
    snapshot_df = table.read()
    table.replace(notes((7, "2026-05-05", "new")))
    assert column(snapshot_df, "id") == [1, 2, 3, 4]
    assert column(table.read(), "id") == [7]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(table, write):
    failing_df = table.read().withColumn(
        "note", when(col("id") == 3, raise_error("made-up failure")).otherwise("x")
    )
    with pytest.raises(SparkRuntimeException):
        write(table, failing_df)
    assert read_rows(table) == INITIAL_ROWS


def test_uncommitted_files_are_invisible_and_orphaned_after_next_commit(table, notes):
    with stopping_at_publish(1), pytest.raises(Stopped):
        table.append(notes((50, "2026-04-01", "lost")))
    assert (read_rows(table), table.watermark()) == (INITIAL_ROWS, 4)
    assert unused_folders(table, timedelta()) == []
    table.append(notes((5, None, "e")))
    (orphan_folder,) = unused_folders(table, timedelta())
    assert pq.read_table(str(table.data / orphan_folder.name))["id"].to_pylist() == [50]


def test_retention_measures_age_from_replacement_and_expires_only_own_writes(
    spark, notes, tmp_path
):
    now = datetime(2026, 1, 1)
    previous_writer, table = (
        Table(spark, str(tmp_path), NOTES, lambda: now).create() for _ in range(2)
    )
    previous_writer.append(notes(INITIAL_ROWS[0]))
    for now in (datetime(2026, 1, day) for day in (10, 11, 12)):
        table.replace(notes((now.day, None, "x")))
    now = datetime(2026, 1, 14)
    assert [folder.age.days for folder in unused_folders(table, timedelta())] == [
        4,
        3,
        2,
    ]
    assert [
        folder.age.days for folder in expire_unused_writes(table, timedelta(days=3))
    ] == [4]
    assert [folder.age.days for folder in unused_folders(table, timedelta())] == [4, 2]
    assert [
        column(table.read(version=table.version(number)), "id") for number in (1, 3, 4)
    ] == [[1], [11], [12]]


def test_resolves_latest_of_many_versions(spark, table, tmp_path):
    for expected_version in range(2, 19):
        table._publish(table.version().followed_by([], None, None))
        assert Table(spark, str(tmp_path), NOTES).version().number == expected_version


def test_write_from_stale_version_raises_conflict(spark, table, notes, tmp_path):
    Table(spark, str(tmp_path), NOTES).append(notes((5, None, "first")))
    with pytest.raises(WriteConflict):
        loads.insert_if_absent(table, notes((5, None, "second")))
    table.refresh()
    assert column(table.read(), "id") == [1, 2, 3, 4, 5]


def test_progress_markers_are_committed_with_rows_and_never_decrease(table, notes):
    assert not table.has_reached({"batch": 0})
    table.append(notes(), {"batch": 3})
    table.replace(notes(), marks={"batch": 1})
    assert table.has_reached({"batch": 3}) and not table.has_reached({"batch": 4})


def test_appended_since_returns_none_after_update(table, notes):
    start_version = table.version().number
    table.append(notes((5, None, "e")))
    assert column(table.appended_since(start_version), "id") == [5]
    table.patch(notes((1, None, "moved")))
    assert table.appended_since(start_version) is None


def test_incremental_read_works_across_compaction_until_folders_expire(table, notes):
    start_version = table.version().number
    table.append(notes((5, "2026-01-06", "e")))
    compact(table)
    table.append(notes((6, "2026-01-07", "f")))
    assert column(read_appended_since(table, start_version), "id") == [5, 6]
    expire_unused_writes(table, timedelta())
    assert read_appended_since(table, start_version) is None


def test_compacted_update_is_not_treated_as_append(table, notes):
    start_version = table.version().number
    table.patch(notes((2, "2026-02-06", "changed")))
    compact(table)
    assert (
        not table.version().patches
        and read_appended_since(table, start_version) is None
    )


def test_auto_compaction_merges_only_small_folders_at_write_threshold(
    spark, table, notes
):
    table.append(spark.range(100, 20_000).withColumn("day", lit(date(2026, 3, 1))))
    large_folders = table.folders({202603})
    other_folders = table.folders({202601, 202602})
    folder_counts = []
    for row_id in range(5, 9):
        table.append(notes((row_id, "2026-03-02", "small")))
        compact_if_needed(table, max_writes=4, target_bytes=10_000)
        folder_counts.append(len(table.folders({202603})))
    assert folder_counts == [2, 3, 2, 3] and {*large_folders, *other_folders} <= set(
        table.folders()
    )
    assert (table.read().count(), table.watermark()) == (19_908, 19_999)


def test_auto_compaction_merges_patches_even_if_all_rows_are_deleted(table, notes):
    table.patch(notes(), removed=notes(*INITIAL_ROWS[:2]))
    compact_if_needed(table, max_writes=2)
    assert table.version().patches and read_rows(table) == INITIAL_ROWS[2:]
    table.patch(notes(), removed=notes(*INITIAL_ROWS[2:]))
    compact_if_needed(table, max_writes=2)
    assert not table.version().patches and table.is_empty()


def test_insert_if_absent_keeps_existing_rows_and_inserts_first_row_per_key(
    table, notes
):
    source_df = notes(
        (2, None, "ignored"),
        (0, None, "z"),
        (0, None, "y"),
        (0, None, "y"),
        (None, None, "no key"),
    )
    assert [loads.insert_if_absent(table, source_df, ["note"]) for _ in range(2)] == [
        1,
        0,
    ]
    assert read_rows(table) == [(0, None, "y"), *INITIAL_ROWS]


def test_patch_upserts_and_deletes_rows_with_last_write_wins(table, notes):
    table.patch(
        notes((2, "2026-03-09", "moved"), (8, "2026-06-01", "new")),
        removed=notes(INITIAL_ROWS[2]),
    )
    table.patch(
        notes((2, "2026-01-09", "moved again")),
        removed=notes((2, None, None), INITIAL_ROWS[3]),
    )
    table.append(notes(INITIAL_ROWS[3]))
    assert read_rows(table) == [
        INITIAL_ROWS[0],
        (2, "2026-01-09", "moved again"),
        INITIAL_ROWS[3],
        (8, "2026-06-01", "new"),
    ]


def test_patch_writes_only_changed_rows_and_is_merged_on_read_until_compaction(
    spark, table, notes
):
    table.replace(
        spark.range(600).withColumn(
            "day", add_months(lit(date(2026, 1, 1)), col("id") % 2)
        ),
        files=2,
    )
    count_before = count_rows_on_disk(table)
    january_folders = table.folders({202601})
    table.patch(notes((599, None, "moved")))
    patched = read_rows(table)
    assert (count_rows_on_disk(table) - count_before, len(patched), patched[-1]) == (
        1,
        600,
        (599, None, "moved"),
    )
    compact(table)
    assert read_rows(table) == patched and "Join" not in get_query_plan(table.read())
    assert table.folders({202601}) == january_folders


def test_replace_window_deletes_rows_missing_from_source_and_keeps_older_rows(
    table, notes
):
    table.append(notes((5, "2026-04-01", "vanishes")))
    january_folders = table.folders({202601})
    loads.replace_window(table, notes((6, "2026-03-01", "fresh")), date(2026, 2, 20))
    assert column(table.read(), "id") == [1, 2, 4, 6]
    assert table.folders({202601}) == january_folders


@pytest.mark.parametrize(
    ("ids", "problem"), [((5, 5), "duplicate=2"), ((5, None), "null_key=1")]
)
def test_full_refresh_with_key_violation_is_not_committed(table, notes, ids, problem):
    with pytest.raises(CheckFailed, match=problem):
        loads.full_refresh(table, notes(*[(row_id, None, "x") for row_id in ids]))
    assert read_rows(table) == INITIAL_ROWS


def _append_interleaved_batches(spark, table: Table) -> None:
    for start_id in (10, 11, 12):
        day = date_add(lit(date(2026, 1, 1)), (col("id") % 50).cast("int"))
        table.append(
            spark.range(start_id, 3000, 3).select(
                "id", day.alias("day"), md5(F.hex("id")).alias("note")
            )
        )


def test_compaction_preserves_rows_and_writes_sorted_non_overlapping_files(
    spark, table
):
    _append_interleaved_batches(spark, table)
    rows_before = read_rows(table)
    january_result = next(
        result
        for result in compact(table, target_bytes=25_000)
        if result.partition == 202601
    )
    assert read_rows(table) == rows_before
    assert 1 < january_result.files_after < january_result.files_before

    (folder,) = table.folders({202601})
    files = sorted(Path(f"{table.data}/{folder}").glob("*.parquet"))
    keys = [
        (row["day"], row["id"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert keys == sorted(keys)

    version = table.version()
    compact(table, target_bytes=25_000)
    assert table.version() == version


def test_interrupted_compaction_leaves_every_partition_complete(spark, table):
    _append_interleaved_batches(spark, table)
    rows_before = read_rows(table)
    with stopping_at_publish(2), pytest.raises(Stopped):
        compact(table)
    assert read_rows(table) == rows_before
    assert [len(table.folders({month})) for month in (202601, 202602)] == [1, 4]


def test_only_folders_created_by_current_run_can_be_deleted(spark, tmp_path):
    with pytest.raises(PermissionError):
        Location.at(spark, tmp_path).discard()
    with pytest.raises(FileExistsError):
        Location.at(spark, tmp_path).make_new_folder()


def test_scratch_space_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with pinned(session.range(3)) as df:
        assert df.count() == 3 and len(list(tmp_path.iterdir())) == 1
    assert not list(tmp_path.iterdir())
    release(materialize(session.range(3)))
    assert not list(tmp_path.iterdir())
    assert Path(str(create_scratch_folder(session))).parent == tmp_path
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )
