"""Partition sizing and join strategy selection based on row counts.

Spark bases both on compressed bytes, which say little about the memory that rows take in a hash
table, and nothing about the fan-out of an ``explode`` or a join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

TASK_ROWS_SETTING = "spark.paystrata.taskRows"
TASK_ROWS = 500_000
# Sorts spill cheaply, so a sort task gets this many times the rows of a hash table.
TASKS_PER_SORT = 4
SAMPLES_PER_TASK = 100


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task's hash table."""
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or TASK_ROWS)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[Column | str], estimated_rows: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``estimated_rows`` so that task size stays bounded.

    Aggregations and windows over these keys then need no further shuffle.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(estimated_rows / get_rows_per_task(spark)),
        ),
        *keys,
    )


def find_skewed_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Return the estimated row count of each non-null ``key`` value that exceeds the target rows per task.

    There are no more such values than tasks. They come from a sample, so use them only to guide partitioning.
    """
    rows_per_task = get_rows_per_task(rows.sparkSession)
    fraction = min(1.0, SAMPLES_PER_TASK / rows_per_task)
    sample_counts = (
        rows.select(key)
        .filter(col(key).isNotNull())
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
    )
    return {
        value: round(count / fraction)
        for value, count in sample_counts.filter(
            col("count") > fraction * rows_per_task
        ).collect()
    }


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that both sides are shuffled regardless of their estimated size."""
    return rows.hint("merge")


def shuffled_if_many(rows: DataFrame, max_rows: float = math.inf) -> DataFrame:
    """Apply ``force_shuffle_join`` if ``rows`` is too large for a broadcast hash table, which the driver must build.

    The count is skipped if ``max_rows``, a known upper bound on the row count, is within the limit.
    """
    rows_per_task = get_rows_per_task(rows.sparkSession)
    return (
        force_shuffle_join(rows)
        if max_rows > rows_per_task and rows.count() > rows_per_task
        else rows
    )
