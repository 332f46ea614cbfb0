"""Deduplicate, rank and join rows by key."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that none of the columns is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in columns)


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Apply a null-safe ``isin``, where ``None`` in ``values`` matches null."""
    is_in_values = column.isin([value for value in values if value is not None])
    return is_in_values | column.isNull() if None in values else is_in_values


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _one_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    # The remaining columns break ties, so a retried task picks the same row.
    tiebreak_cols = [name for name in df.columns if name not in {*key, *order_by}]
    if not order_by and not tiebreak_cols:
        return df.distinct()
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*order_by, *tiebreak_cols)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*df.columns)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(df, key, order_by, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls sorting first."""
    return _one_per_key(df, key, order_by, F.max)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``place``.

    Spark also applies the limit map-side, so a skewed group shuffles only each task's top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``."""
    return left.join(right.select(*key), list(key), "left_anti")


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``."""
    return left.join(right.select(*key), list(key), "left_semi")


def with_match_flag(
    left: DataFrame, right: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` marking rows with a match in ``right``, which must be unique on ``key``."""
    joined = left.join(right.select(*key, lit(True).alias(flag_col)), list(key), "left")
    return joined.select(*left.columns, col(flag_col).isNotNull().alias(flag_col))


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi equi-join in which null keys match each other."""
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
