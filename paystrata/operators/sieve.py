"""Bloom filter pruning of join inputs before the shuffle.

The other side's join keys are hashed into a Bloom filter: a table of 64-bit words where each key sets two
bits in one word. It is capped at ``WORDS`` words, so it is safe to broadcast. Many millions of keys raise
the false positive rate, but there are no false negatives. An exact join must follow.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from paystrata.functions.bitmaps import word_and_mask
from paystrata.functions.measures import zero_if_null
from paystrata.operators.keyed import anti_join, join_null_safe, all_not_null, union_all
from paystrata.operators.sizing import force_shuffle_join
from paystrata.scratch import pinned

WORDS = 2**21
# A broadcast row takes several times the memory of a word, so pack multiple words into each row.
WORDS_PER_ROW = 16


def _word_and_bits(key: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40)
    ]
    first_mask, second_mask = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return pmod(key_hash, lit(WORDS)), first_mask.bitwiseOR(second_mask)


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``other`` and definite non-matches. Key comparison is null-safe."""
    word, mask = _word_and_bits(
        [col(name).try_cast(rows.schema[name].dataType) for name in key]
    )
    offset = (word % WORDS_PER_ROW).cast("int")
    packed_words = array(
        *[
            expr(f"bit_or(if(place = {index}, bits, 0))")
            for index in range(WORDS_PER_ROW)
        ]
    )
    key_masks = other.select(
        (word - offset).alias("_word"), offset.alias("place"), mask.alias("bits")
    )
    bloom_filter = key_masks.groupBy("_word").agg(packed_words.alias("_bits"))
    probed = rows.join(broadcast(bloom_filter), word - offset == col("_word"), "left")
    might_match = get("_bits", offset).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def apply_bloom_filter(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``other``, plus possible false positives."""
    return split_by_bloom_filter(rows, other, key)[0]


def is_integer(rows: DataFrame, name: str) -> bool:
    return isinstance(rows.select(name).schema[0].dataType, IntegralType)


def count_distinct_ids(
    rows: DataFrame, name: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` and distinct non-null integer ``ids`` per group, using bitmaps for an exact distinct count."""
    word, mask = word_and_mask(col(name))
    counts_per_word = rows.groupBy(*group_by, word).agg(
        count("*").alias("rows"), bit_count(bit_or(mask)).alias("ids")
    )
    return counts_per_word.groupBy(*group_by).agg(
        *[zero_if_null(F.sum(metric)).alias(metric) for metric in ("rows", "ids")]
    )


def find_missing_ids(rows: DataFrame, other: DataFrame, name: str) -> DataFrame:
    """Return the distinct non-null values of column ``name`` that are missing from ``other``.

    Integers are packed into 64-bit bitmap words, so consecutive ids shuffle few rows.
    """
    if not (is_integer(rows, name) and is_integer(other, name)):
        return anti_join(
            rows.filter(all_not_null(name)).select(name).distinct(), other, [name]
        )
    word, mask = word_and_mask(col(name))
    return (
        union_all(
            [
                rows.select(word, mask.alias("offered")),
                other.select(word, mask.alias("stored")),
            ]
        )
        .groupBy("word")
        .agg(
            bit_or("offered")
            .bitwiseAND(bitwise_not(zero_if_null(bit_or("stored"))))
            .alias("bits")
        )
        .filter(col("bits") != 0)
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .filter(getbit("bits", "place") == 1)
        .select((shiftleft("word", 6) + col("place")).alias(name))
    )


def _find_missing_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys of the rows that ``anti_join`` would keep."""
    name, *remaining_columns = key
    if remaining_columns:
        return anti_join(rows.select(*key), other, key)
    return find_missing_ids(rows, other, name).unionByName(
        rows.select(name).filter(~all_not_null(name))
    )


@contextmanager
def few_absent_from(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the result of ``anti_join``, valid only inside the ``with`` block.

    Optimized for when most keys are in ``other``: for matching rows, only the key is shuffled.
    """
    with pinned(_find_missing_keys(rows, other, key)) as missing_keys:
        yield join_null_safe(
            apply_bloom_filter(rows, missing_keys, key),
            force_shuffle_join(missing_keys),
            key,
            "left_semi",
        )
