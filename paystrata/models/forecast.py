"""Forecast daily spend per category as weekly seasonality multiplied by the recent level.

Both components use medians, so they are robust to outlier payments. Seasonality is fitted on the full
history, aggregated to one row per category and day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from paystrata.functions.measures import is_success, zero_if_null, total_spend
from paystrata.models.features import is_weekend
from paystrata.operators.keyed import all_not_null
from paystrata.plans.layers import Star
from paystrata.schemas import TOTAL
from paystrata.scratch import materialize

LEVEL_DAYS = 35
# Weight of the recent level when blended with the long-run level.
LEVEL_WEIGHT = 0.6


def _build_daily_series(star: Star, forecast_start: date, days: int) -> DataFrame:
    """Build a zero-filled daily spend series for each known category, from its first payment to the horizon."""
    daily_spend = materialize(
        star.categorised()
        .filter(is_success() & all_not_null("tx_ts"))
        .groupBy("category", col("tx_date").alias("report_date"))
        .agg(total_spend().alias("actual_rub"))
    )
    date_spine = (
        daily_spend.filter(col("report_date") < forecast_start)
        .groupBy("category")
        .agg(
            sequence(
                F.min("report_date"), lit(forecast_start + timedelta(days=days - 1))
            ).alias("days")
        )
        .select("category", explode("days").alias("report_date"))
    )
    series = date_spine.join(daily_spend, ["category", "report_date"], "left")
    return series.withColumn("actual_rub", zero_if_null("actual_rub").cast(TOTAL))


def spend_forecast(star: Star, forecast_start: date, days: int = 14) -> DataFrame:
    """Forecast ``days`` days from ``forecast_start`` using only earlier payments.

    The result includes actuals and a seasonal naive baseline: the same weekday of the last observed week.
    """
    report_date = col("report_date")
    days_before = datediff(lit(forecast_start), report_date)
    past_spend = when(days_before >= 1, col("actual_rub").cast("double"))
    by_category = Window.partitionBy("category")
    by_weekday = Window.partitionBy("category", weekday(report_date))
    by_day_type = Window.partitionBy("category", is_weekend(report_date))

    # A single weekday has few observations, so blend its median with that of all working or weekend days.
    seasonality = (
        median(past_spend).over(by_weekday) + 2 * median(past_spend).over(by_day_type)
    ) / 3
    recent_ratio = median(
        when(days_before <= LEVEL_DAYS, try_divide(past_spend, col("pattern")))
    ).over(by_category)
    level = 1 + LEVEL_WEIGHT * (coalesce(recent_ratio, lit(1.0)) - 1)
    baseline = zero_if_null(
        F.max(when(days_before.between(1, 7), col("actual_rub"))).over(by_weekday)
    ).cast(TOTAL)
    return (
        _build_daily_series(star, forecast_start, days)
        .repartition("category")
        .withColumns({"pattern": seasonality, "baseline_rub": baseline})
        .withColumn("forecast_rub", col("pattern") * level)
        .filter(report_date >= forecast_start)
        .select("category", "report_date", "actual_rub", "baseline_rub", "forecast_rub")
    )
