"""Generate synthetic payment, client and merchant datasets of any size for demos and load tests.

Values are derived deterministically from the seed and row id, so the output is the same on any cluster.
"""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, when

from paystrata.functions.draws import uniform_amount, draw, uniform_integer, pick
from paystrata.functions.measures import DECLINED, SUCCESS
from paystrata.functions.text import CLIENT_LABEL, MERCHANT_LABEL, numbered_name
from paystrata.functions.times import minutes_before
from paystrata.schemas import INT, TIME

# Default sizes and value domains for generated rows. Repeating a value increases its sampling weight.
BATCH_ROWS = 1_000
CLIENT_COUNT = 10_000
MERCHANT_COUNT = 500
AMOUNT_RANGE = (Decimal(10), Decimal(10_000))
CURRENCIES = ("RUB", "RUB", "RUB", "USD", "EUR")
SUCCESS_RATE = 0.97
MAX_AGE_MINUTES = 59
CITIES = ("Москва", "Санкт-Петербург", "Казань", "Новосибирск", "Екатеринбург")
SEGMENTS = ("mass", "premium", "vip")
FIRST_REGISTRATION = date(2020, 1, 1)
REGISTRATION_DAYS = 1_800
CATEGORIES = ("Продукты", "Кафе", "Транспорт", "Электроника", "Одежда", "Аптеки")


def id_series(spark: SparkSession, max_id: int) -> DataFrame:
    """Return a DataFrame with ``id`` from 1 to ``max_id``, inclusive."""
    return spark.range(1, max_id + 1)


def generate_payments(
    spark: SparkSession,
    batch_ts: datetime,
    rows: int = BATCH_ROWS,
    seed: int = 0,
    clients: int = CLIENT_COUNT,
    merchants: int = MERCHANT_COUNT,
) -> DataFrame:
    """Generate payments for the hour ending at ``batch_ts``. Each ``batch_ts`` produces a different batch."""
    batch_ts_iso = batch_ts.isoformat()
    batch_ts_col = lit(batch_ts_iso).cast(TIME)

    def rand(field: str):
        return draw(seed, f"{batch_ts_iso}:{field}", col("id"))

    return id_series(spark, rows).select(
        batch_ts_col.alias("batch_ts"),
        uniform_integer(rand("client"), 1, clients).alias("client_id"),
        uniform_integer(rand("merchant"), 1, merchants).alias("merchant_id"),
        uniform_amount(rand("amount"), *AMOUNT_RANGE).alias("amount"),
        pick(rand("currency"), CURRENCIES).alias("currency"),
        when(rand("status") < SUCCESS_RATE, SUCCESS)
        .otherwise(DECLINED)
        .alias("status"),
        minutes_before(
            batch_ts_col, uniform_integer(rand("age"), 0, MAX_AGE_MINUTES).cast(INT)
        ).alias("tx_ts"),
    )


def generate_client_exports(
    spark: SparkSession, count: int = CLIENT_COUNT, seed: int = 0
) -> DataFrame:
    """Generate one export record for each client id from 1 to ``count``."""
    rand = partial(draw, seed, row_id=col("id"))
    offset_days = uniform_integer(rand("registered"), 0, REGISTRATION_DAYS).cast(INT)
    return id_series(spark, count).select(
        col("id").alias("export_id"),
        col("id").alias("client_id"),
        numbered_name(CLIENT_LABEL, col("id")).alias("full_name"),
        pick(rand("city"), CITIES).alias("city"),
        pick(rand("segment"), SEGMENTS).alias("segment"),
        date_add(lit(FIRST_REGISTRATION), offset_days).alias("registered_at"),
    )


def generate_merchant_exports(
    spark: SparkSession, count: int = MERCHANT_COUNT, seed: int = 0
) -> DataFrame:
    """Generate one export record for each merchant id from 1 to ``count``."""
    return id_series(spark, count).select(
        col("id").alias("export_id"),
        col("id").alias("merchant_id"),
        numbered_name(MERCHANT_LABEL, col("id")).alias("merchant_name"),
        pick(draw(seed, "category", col("id")), CATEGORIES).alias("category"),
    )
