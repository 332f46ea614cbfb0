"""Run streaming queries that write to warehouse tables.

No job here sets an event-time watermark, because payments arrive weeks late and none may be dropped.
Spark's state store could therefore never evict anything, and a stateful query also runs without adaptive
query execution, which handles skewed join keys. Each job keeps its state in its own tables instead.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans.compaction import compact_if_needed
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import INPUTS
from paystrata.scratch import pinned
from paystrata.sources.files import Location
from paystrata.sources.table import Marks


class CheckpointMismatchError(RuntimeError):
    """The tables were written using a different checkpoint, so it is unknown which inbox files are already loaded."""


@dataclass(frozen=True)
class Pace:
    """Trigger, checkpoint and compaction settings for a streaming query.

    Without ``every`` the query processes the available data and returns, which suits a scheduler. With an interval
    such as ``"1 minute"`` it runs until stopped. ``max_files`` limits the micro-batch size after a backlog.
    ``new_checkpoint`` confirms that a lost checkpoint may be replaced, as the inbox holds only unloaded files.
    A stream is its tables' only writer, so it compacts them itself whenever ``max_writes`` writes have accumulated.
    """

    every: str | None = None
    max_files: int = 10_000
    new_checkpoint: bool = False
    max_writes: int = 64


def read_inbox(
    spark: SparkSession, inbox: str, table_name: str, config: Pace
) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a stream, using the input table's declared schema."""
    # By default Spark ignores files that are a week older than the newest one it has seen.
    options = dict(maxFilesPerTrigger=config.max_files, maxFileAge="36500d")
    return spark.readStream.schema(INPUTS[table_name]).options(**options).parquet(inbox)


def _get_validated_stream_id(
    checkpoint: Location, known_ids_dir: Location, accept_new: bool
) -> str:
    """Return the checkpoint's query id after validating it against the known ids, registering it if it is new."""
    stream_id = json.loads((checkpoint / "metadata").read_text())["id"]
    known_ids = known_ids_dir.sizes("[0-9a-f]*")
    if stream_id not in known_ids:
        if known_ids and not accept_new:
            raise CheckpointMismatchError(
                f"{checkpoint} is not the checkpoint that fed the tables; restore that one, "
                "or take the loaded files out of the inbox and confirm the new checkpoint"
            )
        known_ids_dir.add_file(stream_id, b"")
    return stream_id


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    load_batch: Callable[[Warehouse, DataFrame, Marks], object],
    config: Pace,
) -> None:
    """Pass each micro-batch to ``load_batch``, resuming from the warehouse checkpoint for ``name``.

    After a restart Spark replays the last batch. ``load_batch`` must either be idempotent, or commit
    the given high-water marks with its rows and skip any table that has reached them. Batch ids
    restart with every new checkpoint, so the marks include the checkpoint's query id.
    """
    root = Location.at(warehouse.spark, warehouse.root)
    checkpoint = root / "checkpoints" / name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = _get_validated_stream_id(
            checkpoint, root / "streams" / name, config.new_checkpoint
        )
        warehouse.refresh()
        write_counts_before = warehouse.write_counts()
        # Read the batch once and move it from the stream's cloned session to the one the warehouse tables use.
        with pinned(batch_df, warehouse.spark) as materialized_df:
            load_batch(
                warehouse, materialized_df, {f"stream.{name}.{stream_id}": batch_id}
            )
        for table, write_count in warehouse.write_counts().items():
            if write_count > write_counts_before.get(table, 0):
                compact_if_needed(table, config.max_writes)

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    query = (
        stream.writeStream.option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
