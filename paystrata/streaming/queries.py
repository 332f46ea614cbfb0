"""Run the streaming jobs over a folder of input tables one batch at a time, restarting after each batch."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata import schemas
from paystrata.dataset import Dataset
from paystrata.functions.times import midnight
from paystrata.operators.increments import split_by_arrival
from paystrata.plans.warehouse import Warehouse
from paystrata.scratch import create_scratch_folder
from paystrata.sources.landing import write_landing_files
from paystrata.streaming import (
    alerts,
    clients,
    cycle,
    intake,
    marts,
    reversals,
    sessions,
)
from paystrata.streaming.replay import replay_deliveries

FIRST_LANDING_END = date(2026, 10, 14)


def _get_staged_deliveries(data: Dataset) -> list[DataFrame]:
    return split_by_arrival(data.staged, "loaded_at")


def ingest_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming payments as two CSV batches, run ingestion three times and return the staging table."""
    incoming = Dataset(spark, data_dir).incoming
    warehouse = Warehouse.temporary(spark)
    landing = str(create_scratch_folder(spark))
    in_first_batch = col("batch_ts") < midnight(FIRST_LANDING_END)
    for batch in (incoming.filter(in_first_batch), incoming.filter(~in_first_batch)):
        write_landing_files(batch, landing)
        intake.ingest_files(warehouse, landing)
    intake.ingest_files(warehouse, landing)
    return warehouse.staging.read().select("tx_id", "batch_ts", *schemas.PAYMENT)


def stream_feed_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct message with its outcome and, if it was staged, its parsed payment columns."""
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(
        warehouse,
        intake.consume_feed,
        split_by_arrival(Dataset(spark, data_dir).messages, "sent_at"),
    )
    return intake.get_message_outcomes(warehouse)


def stream_warehouse_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged payments through every layer, loading by key, and return the wide table."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_with_dimensions()
    batches = split_by_arrival(data.staged, "loaded_at", count=3)
    replay_deliveries(
        warehouse, partial(cycle.maintain_warehouse, strict=False), batches
    )
    return warehouse.wide.read().select(*schemas.WIDE)


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart after streaming all payments, including late-arriving ones."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_with_dimensions()
    replay_deliveries(
        warehouse, marts.maintain_daily_mart, _get_staged_deliveries(data)
    )
    return warehouse.daily_mart.read().select(*schemas.DAILY_MART)


def stream_client_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client mart, including inactive clients, after streaming all payments."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_with_dimensions()
    replay_deliveries(
        warehouse, marts.maintain_client_mart, _get_staged_deliveries(data)
    )
    return warehouse.client_mart.read().select(*schemas.CLIENT_MART)


def stream_client_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's latest record after seeding from the dimension and upserting all exports."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    clients.seed_current_clients(warehouse, data.clients)
    replay_deliveries(
        warehouse,
        clients.maintain_current_clients,
        split_by_arrival(data.client_exports, "export_id"),
    )
    return (
        warehouse.table(clients.CURRENT_CLIENTS)
        .read()
        .select(*clients.CURRENT_CLIENTS.schema.names)
    )


def stream_decline_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decline alerts that remain active after streaming all payments."""
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(
        warehouse,
        alerts.maintain_decline_alerts,
        _get_staged_deliveries(Dataset(spark, data_dir)),
    )
    return warehouse.table(alerts.DECLINE_ALERTS).read()


def stream_payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's shopping sessions after streaming all payments."""
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(
        warehouse,
        sessions.maintain_sessions,
        _get_staged_deliveries(Dataset(spark, data_dir)),
    )
    return (
        warehouse.table(sessions.SESSIONS)
        .read()
        .select(*sessions.SESSIONS.schema.names)
    )


def stream_match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the payment and reversal streams and return the successful payments reversed within three days."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(
        warehouse,
        reversals.match_reversals,
        _get_staged_deliveries(data),
        split_by_arrival(data.resent, "loaded_at"),
    )
    return warehouse.table(reversals.REVERSED_PAYMENTS).read()
