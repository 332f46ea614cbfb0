"""Exact quantiles and ranks within groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from paystrata.operators.keyed import join_null_safe, all_not_null
from paystrata.operators.ordered import group_sum, running_sum, scan_in_order
from paystrata.scratch import materialize


def histogram(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count occurrences (``copies``) of each non-null value per key, collapsing any number of ties into one row."""
    return materialize(
        rows.filter(all_not_null(column))
        .groupBy(*keys, column)
        .agg(count("*").alias("copies"))
    )


def histogram_quantiles(
    counts: DataFrame, keys: Sequence[str], column: str, **quantiles: Fraction
) -> DataFrame:
    """Compute ``exact_quantiles`` from distinct rows weighted by their frequency, ``copies``."""
    order_by = [
        column,
        *[name for name in counts.columns if name not in {*keys, column, "copies"}],
    ]
    frequency = col("copies")
    cumulative = scan_in_order(
        counts,
        keys,
        order_by,
        through=running_sum(frequency),
        value_count=group_sum(frequency),
    )

    def compute_quantile(quantile: Fraction) -> Column:
        reaches_quantile = (
            col("through") * quantile.denominator
            >= col("value_count") * quantile.numerator
        )
        return F.min(when(reaches_quantile, col(column)))

    return cumulative.groupBy(*keys, "value_count").agg(
        *[
            compute_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ]
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, **quantiles: Fraction
) -> DataFrame:
    """Compute the count (``value_count``) and each named quantile of the non-null values per key.

    Quantile q of n values is the value at ascending position ceil(q * n), including duplicates.
    """
    return histogram_quantiles(histogram(rows, keys, column), keys, column, **quantiles)


def with_descending_rank(
    rows: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add rank ``name``: 1 plus the number of rows with the same keys and a strictly larger non-null ``column``."""
    counts = histogram(rows, keys, column).withColumn("negated", -col(column))
    cumulative = scan_in_order(
        counts, keys, ["negated"], through=running_sum(col("copies"))
    )
    ranks = cumulative.select(
        *keys, column, (col("through") - col("copies") + 1).alias(name)
    )
    return join_null_safe(rows, ranks, [*keys, column])
