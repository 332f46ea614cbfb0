"""Exact decimal arithmetic for monetary amounts."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when

from paystrata.schemas import ROUBLES

Rates = Mapping[str, Decimal]

HOME_CURRENCY = "RUB"
# Fixed exchange rates used by the warehouse, in roubles per currency unit.
FIXED_RATES: Rates = {"USD": Decimal(90), "EUR": Decimal(100)}


def round_money(amount: Column) -> Column:
    """Round to two decimal places using HALF_UP (ties away from zero)."""
    return F.round(amount, 2)


def to_roubles(amount: Column, currency: Column, rates: Rates = FIXED_RATES) -> Column:
    """Convert ``amount`` to roubles. Currency codes must match exactly; unknown or null codes use a rate of 1."""
    amount_rub = amount.cast(ROUBLES)
    for code, rate in rates.items():
        amount_rub = when(
            currency == code, round_money(amount * lit(rate)).cast(ROUBLES)
        ).otherwise(amount_rub)
    return amount_rub


def rounded_ratio(numerator: Column, count: Column) -> Column:
    """Return ``numerator / count`` rounded to two decimal places; null if ``count`` is 0.

    Spark's decimal ``avg`` and division of a 38-digit decimal both produce a scale of 6, so double rounding
    can be off by a kopeck. Casting the numerator to precision 24 gives the quotient a scale of 16.
    """
    return round_money(try_divide(numerator.cast("decimal(24,2)"), count))
