"""Replay stored tables through a streaming job, for example to backfill a new stream from historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from paystrata.plans.warehouse import Warehouse
from paystrata.scratch import create_scratch_folder


def replay_deliveries(
    warehouse: Warehouse, job: Callable[..., object], *streams: list[DataFrame]
) -> None:
    """Write each stream's batches to its inbox one at a time, and run ``job`` from its checkpoint after each."""
    inboxes = [str(create_scratch_folder(warehouse.spark)) for _ in streams]
    for batches in zip(*streams, strict=True):
        for inbox, batch in zip(inboxes, batches):
            batch.write.mode("append").parquet(inbox)
        job(warehouse, *inboxes)
