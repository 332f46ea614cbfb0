"""Row filters and id assignment for incremental loads."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
)

from paystrata.functions.measures import zero_if_null
from paystrata.functions.times import month_of
from paystrata.operators.keyed import isin_null_safe
from paystrata.operators.ordered import running_count, scan_in_order
from paystrata.schemas import ID
from paystrata.scratch import pinned

REFRESH_WINDOW_DAYS = 7


def high_watermark(df: DataFrame) -> DataFrame:
    """Return a single row with ``watermark``: the maximum ``tx_id``, or 0 if ``df`` is empty."""
    return df.agg(zero_if_null(F.max("tx_id")).alias("watermark"))


def is_above_watermark(watermark: int | Column) -> Column:
    """Check whether ``tx_id`` is strictly above the watermark. The filter is pushed down to Parquet and JDBC scans."""
    return col("tx_id") > lit(watermark).cast(ID)


def filter_above_watermark(df: DataFrame, watermark: int | Column) -> DataFrame:
    return df.filter(is_above_watermark(watermark))


def window_start(as_of: date, days: int = REFRESH_WINDOW_DAYS) -> date:
    """Return the start date of a trailing window. Both bounds are inclusive, so seven days cover eight dates."""
    return as_of - timedelta(days=days)


def filter_between_dates(
    df: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return rows dated from ``start_date`` to the optional ``end_date``, inclusive.

    Also filters on ``tx_month`` for partition pruning; ``tx_date`` alone would scan every monthly partition.
    """
    df = df.filter(
        (col("tx_date") >= start_date) & (col("tx_month") >= month_of(start_date))
    )
    if end_date is None:
        return df
    return df.filter(
        (col("tx_date") <= end_date) & (col("tx_month") <= month_of(end_date))
    )


def filter_on_dates(df: DataFrame, days: Collection[date | None]) -> DataFrame:
    """Return rows dated on any of ``days``, reading only their monthly partitions; ``None`` matches null dates."""
    return df.filter(
        col("tx_month").isin(*set(map(month_of, days)))
        & isin_null_safe(col("tx_date"), days)
    )


def split_by_arrival(
    df: DataFrame, arrival_col: str, count: int = 2
) -> list[DataFrame]:
    """Split all rows into ``count`` (two or more) batches of similar size by ``arrival_col``; nulls come last."""
    quantiles = [i / count for i in range(1, count)]
    bounds = df.agg(
        percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
    ).first()[0] or [None] * len(quantiles)
    data_type = df.schema[arrival_col].dataType
    conditions = [
        col(arrival_col).isNotNull() & (col(arrival_col) <= lit(bound).cast(data_type))
        for bound in bounds
    ]
    return [
        df.filter(current & ~previous)
        for previous, current in pairwise([lit(False), *conditions, lit(True)])
    ]


@contextmanager
def with_new_ids(
    df: DataFrame, last_id: int, order_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield ``df`` with consecutive ``tx_id`` values after ``last_id``, assigned in ``order_by`` order.

    Ties are broken by ``monotonically_increasing_id``. It is nondeterministic, so it is materialized
    before use to ensure that a retried task assigns every row the same id.
    """
    with pinned(df.withColumn("_arrival", monotonically_increasing_id())) as pinned_df:
        numbered_df = scan_in_order(
            pinned_df, [], [*order_by, "_arrival"], _place=running_count()
        )
        yield numbered_df.select((col("_place") + last_id).alias("tx_id"), *df.columns)
