"""SparkSession configuration and session-level utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

# Joins use no strategy hints: adaptive query execution chooses broadcast joins from runtime sizes,
# and splits skewed partitions when a shuffle is required.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("paystrata").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in submission order.

    Exceptions are raised only after all steps have finished, so a failure leaves no writes in progress.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], object]) -> Iterator[Future]:
    """Run ``step`` in a background thread, yield its future and wait for it to finish when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield future
    future.result()


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame, such as a run summary, from literals so that no Python workers are needed."""
    row_structs = [
        struct(
            *[
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema)
            ]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(
        inline(array(*row_structs).cast(f"array<{schema.simpleString()}>"))
    )
