"""Ingest payments into the append-only staging table."""

from pyspark.sql import DataFrame

from paystrata import schemas
from paystrata.operators.increments import with_new_ids
from paystrata.plans.warehouse import Warehouse
from paystrata.sources.table import Marks

ORIGIN_COLUMNS = ("batch_ts", "message_id")


def stage_payments(
    warehouse: Warehouse, payments: DataFrame, marks: Marks | None = None
) -> int:
    """Append raw payments to staging with new ids and the load time, and return the number of rows appended.

    No rows are cleaned or dropped. Ids continue from the highest staged id without gaps, ordered
    by ``batch_ts`` or ``message_id`` when those columns are present.
    """
    staging = warehouse.staging
    origin_cols = [name for name in ORIGIN_COLUMNS if name in payments.columns]
    last_id = max(staging.watermark(), 0)
    with with_new_ids(
        payments.select(*schemas.PAYMENT, *origin_cols), last_id, origin_cols
    ) as payments_with_ids:
        return staging.append(payments_with_ids, marks)
