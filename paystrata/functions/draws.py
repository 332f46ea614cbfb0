"""Deterministic random values derived from a seed, a field name and a row id.

Unlike ``rand``, the results are unaffected by partitioning and task retries.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, element_at, floor, lit, md5, substring

from paystrata.schemas import AMOUNT


def draw(seed: int, field: str, row_id: Column) -> Column:
    """Return a uniform sample in [0, 1) from the first 32 bits of the MD5 hash of ``seed:field:id``."""
    digest = md5(concat(lit(f"{seed}:{field}:"), row_id.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)


def uniform_integer(sample: Column, low: int, high: int) -> Column:
    """Map a uniform sample in [0, 1) to an integer between ``low`` and ``high``, inclusive."""
    return low + floor(sample * (high - low + 1))


def uniform_amount(sample: Column, low: Decimal, high: Decimal) -> Column:
    """Map a uniform sample in [0, 1) to an amount in whole kopecks between ``low`` and ``high``, inclusive."""
    return (
        uniform_integer(sample, int(low * 100), int(high * 100)) * lit(Decimal("0.01"))
    ).cast(AMOUNT)


def pick(sample: Column, values: Sequence[str]) -> Column:
    """Map a uniform sample in [0, 1) to one of ``values``; a value listed twice is twice as likely."""
    return element_at(
        lit(list(values)), uniform_integer(sample, 1, len(values)).cast("int")
    )
