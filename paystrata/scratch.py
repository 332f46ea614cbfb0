"""Materialize intermediate results on shared storage so they survive executor failures."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paystrata.sources.files import Location

_materialized_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def _get_checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> Location:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = (
        Location.at(spark, _get_checkpoint_root(spark))
        / f"paystrata-{uuid.uuid4().hex}"
    )
    folder.make_new_folder()
    folder.discard_on_exit()
    return folder


def _write_and_reread(
    rows: DataFrame, folder: Location, read_session: SparkSession | None = None
) -> DataFrame:
    path = str(folder / "rows")
    rows.write.parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Uses Parquet rather than ``checkpoint()`` so downstream steps can prune columns and the planner
    sees the actual size instead of an estimate that grows with every iteration.
    """
    folder = create_scratch_folder(rows.sparkSession)
    materialized = _write_and_reread(rows, folder)
    _materialized_folders[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.discard()


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialized, observation.get


@contextmanager
def pinned(
    rows: DataFrame, read_session: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the context exits, for jobs that run many times in one application.

    The result belongs to ``read_session``, which defaults to the session of ``rows``.
    """
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_reread(rows, folder, read_session)
    finally:
        folder.discard()


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames, and delete all of its results when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(pinned(rows))
