"""Payment features shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log1p, signum, weekday

BANDS_PER_LOG_UNIT = 2


def log_amount() -> Column:
    """Return ``log1p`` of the absolute rouble amount. Amounts are roughly normal on this scale."""
    return log1p(F.abs(col("amount_rub").cast("double")))


def amount_band() -> Column:
    """Bucket the rouble amount into bands that each span a factor of about 1.65; refunds get negative bands."""
    return ceil(log_amount() * BANDS_PER_LOG_UNIT) * signum("amount_rub").cast("int")


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5
