"""Measures shared by marts and reports, computed from the ``status`` and ``amount_rub`` columns.

Status matching is exact. Statuses other than ``success`` and ``declined`` count only towards totals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from paystrata.functions.money import rounded_ratio
from paystrata.schemas import PERCENT, ROUBLES, TOTAL

SUCCESS = "success"
DECLINED = "declined"
REVERSED = "reversed"


def is_success() -> Column:
    return col("status") == SUCCESS


def is_declined() -> Column:
    return col("status") == DECLINED


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum a money column, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def spend_amount() -> Column:
    """Return the rouble amount for a successful payment, otherwise null."""
    return when(is_success(), col("amount_rub"))


def total_spend() -> Column:
    """Sum the rouble amounts of successful payments, returning 0 if there are none."""
    return sum_money(spend_amount())


def count_successes() -> Column:
    return count_if(is_success())


def count_declines() -> Column:
    return count_if(is_declined())


def count_priced_successes() -> Column:
    """Count successful payments with a non-null amount (the denominator of the average ticket)."""
    return count(spend_amount())


def average_ticket(total_amount: Column, payment_count: Column) -> Column:
    """Return the mean successful payment amount, rounded once; null if ``payment_count`` is 0."""
    return rounded_ratio(total_amount, payment_count).cast(ROUBLES)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a percentage, rounded once; null if ``denominator`` is 0."""
    return rounded_ratio(numerator * 100, denominator).cast(PERCENT)


def fraction(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
