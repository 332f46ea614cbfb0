"""Synthetic payment data and shuffle metrics for the scale tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans.layers import Star, to_facts
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import INPUTS
from paystrata.scratch import materialize


@dataclass
class StageMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


def _iter_stages(spark: SparkSession) -> Iterator:
    """Yield the stages the Spark application has run, newest first."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield shuffle write metrics for the stages run inside the block, populated only when it exits."""
    metrics = StageMetrics()
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    yield metrics
    for stage in _iter_stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()


def _generate_table(
    spark: SparkSession, table: str, count: int, exprs: dict[str, str]
) -> DataFrame:
    casts = [
        f"CAST({exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in INPUTS[table]
    ]
    return materialize(spark.range(count, numPartitions=4).selectExpr(*casts))


def payments(spark: SparkSession, count: int, **overrides: str) -> DataFrame:
    """Generate staged payments; ``overrides`` maps column names to SQL expressions over the row number ``id``."""
    defaults = dict(
        tx_id="id + 1",
        client_id="id % 50",
        merchant_id="id % 7",
        amount="100",
        currency="'RUB'",
        status="'success'",
        tx_ts="'2026-10-05 12:00:00'",
        loaded_at="'2026-10-05 13:00:00'",
    )
    return _generate_table(spark, "transactions_raw", count, defaults | overrides)


def build_star(staged_df: DataFrame, clients: int = 50, merchants: int = 7) -> Star:
    """Build a star schema from staged payments and synthetic client and merchant dimensions whose IDs start at 0."""
    client_exprs = dict(
        client_id="id",
        full_name="id",
        city="id % 2",
        segment="'mass'",
        registered_at="'2026-01-01'",
    )
    merchant_exprs = dict(merchant_id="id", merchant_name="id", category="id % 40")
    return Star(
        to_facts(staged_df),
        _generate_table(staged_df.sparkSession, "dim_client", clients, client_exprs),
        _generate_table(
            staged_df.sparkSession, "dim_merchant", merchants, merchant_exprs
        ),
    )


def build_dimension_warehouse(star: Star) -> Warehouse:
    """Create a temporary warehouse containing only the dimension tables of ``star``."""
    warehouse = Warehouse.temporary(star.facts.sparkSession)
    warehouse.clients.append(star.clients)
    warehouse.merchants.append(star.merchants)
    return warehouse
