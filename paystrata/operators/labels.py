"""Look up a label from a large dimension without shuffling the fact rows.

A label such as a city or a category has low cardinality. With labels dictionary-encoded and the dimension
packed into maps from id to code, each entry takes about twelve bytes instead of a row in a hash table. The
dimension can then be broadcast well beyond the size that would normally require a shuffle join.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    row_number,
    struct,
    try_element_at,
    xxhash64,
)

from paystrata.operators.keyed import join_null_safe, all_not_null
from paystrata.operators.sieve import count_distinct_ids, is_integer
from paystrata.operators.sizing import get_rows_per_task

MEMBERS_PER_MAP = 32
# Caps the broadcast at this multiple of the per-task row limit.
TASKS_PER_BROADCAST = 16
# Label codes must fit in a smallint.
MOST_LABELS = 2**15 - 1


def _count_packable_members(dim_df: DataFrame, key: str, label_col: str) -> int:
    """Count dimension rows with a non-null key, or return 0 if packing is unnecessary or unsupported."""
    rows_per_task = get_rows_per_task(dim_df.sparkSession)
    if not (
        is_integer(dim_df, key)
        and rows_per_task < dim_df.count() <= TASKS_PER_BROADCAST * rows_per_task
    ):
        return 0
    num_rows, num_keys = count_distinct_ids(
        dim_df.filter(all_not_null(key)), key
    ).first()
    return (
        num_rows
        if num_rows == num_keys
        and dim_df.select(label_col).distinct().count() <= MOST_LABELS
        else 0
    )


def make_label_lookup(
    dim_df: DataFrame, key: str, label_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``label_col`` to a DataFrame, equivalent to an inner join with ``dim_df`` on ``key``.

    Uses a plain join if the dimension is small, too large even when packed, or has duplicate keys or too many labels.
    """
    dim_df = dim_df.select(key, label_col)
    num_packable = _count_packable_members(dim_df, key, label_col)

    def with_label(df: DataFrame) -> DataFrame:
        if not (num_packable and is_integer(df, key)):
            return df.join(dim_df, key)
        lookup_key = col(key).cast("long")
        label_code = row_number().over(Window.orderBy(label_col)).cast("smallint")
        bucket = pmod(
            xxhash64(lookup_key), lit(math.ceil(num_packable / MEMBERS_PER_MAP))
        )
        label_codes = broadcast(
            dim_df.select(label_col).distinct().withColumn("_number", label_code)
        )
        bucket_maps = (
            join_null_safe(dim_df.filter(all_not_null(key)), label_codes, [label_col])
            .select(bucket.alias("_home"), struct(lookup_key, "_number").alias("entry"))
            .groupBy("_home")
            .agg(map_from_entries(collect_list("entry")).alias("_numbers"))
        )
        return (
            df.join(broadcast(bucket_maps), bucket == col("_home"))
            .withColumn("_number", try_element_at("_numbers", lookup_key))
            .join(label_codes, "_number")
            .select(key, *df.drop(key).columns, label_col)
        )

    return with_label
