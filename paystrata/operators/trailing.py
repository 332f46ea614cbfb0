"""Skew-tolerant sums over a trailing time window, computed in linear time.

Spark's sliding frame re-aggregates the whole frame for each row, which is quadratic for a hot key.
Here a trailing sum is the difference of two running totals: one at the row's time and one just
before the window starts.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from paystrata.functions.measures import zero_if_null
from paystrata.operators.ordered import (
    find_slice_boundaries,
    running_sum,
    scan_in_order,
)


class TrailingSum(NamedTuple):
    """The sum of ``column`` over the inclusive range ``[t - span, t]``, where ``t`` is the row's time."""

    column: str
    span: int


def _trailing_sums_by_window(
    rows: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    sums: Mapping[str, TrailingSum],
) -> DataFrame:
    def running_total_at(column: str, offset: int) -> Column:
        frame = (
            Window.partitionBy(key)
            .orderBy(time_col)
            .rangeBetween(Window.unboundedPreceding, -offset)
        )
        return zero_if_null(F.sum(column).over(frame))

    sum_columns = [
        (running_total_at(column, 0) - running_total_at(column, span + 1)).alias(name)
        for name, (column, span) in sums.items()
    ]
    return rows.select(key, row_id, *sum_columns)


def _trailing_sums_by_scan(
    rows: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    sums: Mapping[str, TrailingSum],
) -> DataFrame:
    """Compute trailing sums from running totals read at probe rows, which sort after data rows with the same time."""
    columns = sorted({column for column, _ in sums.values()})
    offsets = sorted({0, *[span + 1 for _, span in sums.values()]})
    probes = rows.select(key, row_id, time_col, explode(lit(offsets)).alias("_earlier"))
    rows_and_probes = rows.select(
        key, row_id, time_col, struct(*columns).alias("_values")
    ).unionByName(
        probes.withColumn(time_col, col(time_col) - col("_earlier")),
        allowMissingColumns=True,
    )
    scans = {
        f"_total_{column}": running_sum(col("_values")[column]) for column in columns
    }
    probe_totals = scan_in_order(
        rows_and_probes, [key], [time_col, "_earlier", row_id], **scans
    ).filter(col("_earlier").isNotNull())

    def running_total_at(column: str, offset: int) -> Column:
        return F.max(when(col("_earlier") == offset, col(f"_total_{column}")))

    sum_columns = [
        (running_total_at(column, 0) - running_total_at(column, span + 1)).alias(name)
        for name, (column, span) in sums.items()
    ]
    return probe_totals.groupBy(key, row_id).agg(*sum_columns)


def trailing_sums(
    rows: DataFrame, key: str, time_col: str, row_id: str, **sums: TrailingSum
) -> DataFrame:
    """Return ``key``, ``row_id`` and each of ``sums``, computed per key.

    ``row_id`` must be unique. Keys and the 64-bit ``time_col`` must be non-null.
    """
    boundaries = find_slice_boundaries(rows, [key], [])
    if boundaries is None:
        return _trailing_sums_by_window(rows, key, time_col, row_id, sums)
    non_skewed_sums = _trailing_sums_by_window(
        rows.filter(~boundaries.is_cut_key), key, time_col, row_id, sums
    )
    return non_skewed_sums.unionByName(
        _trailing_sums_by_scan(
            rows.filter(boundaries.is_cut_key), key, time_col, row_id, sums
        )
    )
