"""Fixed-size bitmaps of 64-bit words that bound set overlap in a few instructions per pair.

Based on Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
Operations" (2017). Each element toggles one bit, so every bit that differs between two bitmaps implies
an element in the symmetric difference of the sets.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

WORDS = [f"word_{index}" for index in range(8)]


def bitmap_agg(element: Column) -> Column:
    """Aggregate integers into an XOR bitmap. Values must be distinct; nulls are ignored."""
    bit = pmod(element, lit(64 * len(WORDS))).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
    word_masks = [
        when(shiftright(bit, 6) == index, mask).otherwise(0)
        for index in range(len(WORDS))
    ]
    return struct(
        *[bit_xor(word_mask).alias(word) for word_mask, word in zip(word_masks, WORDS)]
    )


def overlap_upper_bound(
    left_bitmap: Column, left_size: Column, right_bitmap: Column, right_size: Column
) -> Column:
    """Return an upper bound on the intersection size of two sets; exact if there are no bit collisions."""
    hamming_distance = sum(
        bit_count(left_bitmap[word].bitwiseXOR(right_bitmap[word])) for word in WORDS
    )
    return shiftright(left_size + right_size - hamming_distance, 1)


def word_and_mask(value: Column) -> tuple[Column, Column]:
    """Return an integer's ``word`` index and bit mask in an unbounded, collision-free bitmap."""
    value = value.cast("long")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
    return shiftright(value, 6).alias("word"), mask
