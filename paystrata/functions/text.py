"""Placeholder names and text normalisation for name matching."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, nullif, regexp_replace, trim

# Placeholder name prefixes for clients and merchants when only the id is known.
CLIENT_LABEL = "Клиент"
MERCHANT_LABEL = "Магазин"


def numbered_name(label: str, member_id: Column) -> Column:
    return concat(lit(f"{label} "), member_id.cast("string"))


def normalise_text(text: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces; return null if the result is empty."""
    return nullif(regexp_replace(trim(lower(text)), " +", " "), lit(""))
