"""Signals for risk review: declines, payment bursts and outlier amounts."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from paystrata.functions.measures import (
    DECLINED,
    count_declines,
    is_declined,
    is_success,
    spend_amount,
)
from paystrata.functions.times import MICROS_PER_SECOND, epoch_micros, to_micros
from paystrata.operators.asof import asof_join
from paystrata.operators.keyed import semi_join, all_not_null
from paystrata.operators.ordered import previous_row, running_sum, scan_in_order
from paystrata.operators.ranks import histogram, histogram_quantiles
from paystrata.operators.trailing import TrailingSum, trailing_sums
from paystrata.schemas import INT, MART_TOTAL, TOTAL
from paystrata.scratch import materialize

MEDIAN = Fraction(1, 2)


def retries(
    payments: DataFrame, within: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Match each declined payment to its first successful retry ``within`` the given interval, if any."""
    join_keys = ["client_id", "merchant_id", "amount", "currency"]
    # Reverse the time and id order so the backward as-of join finds the earliest retry at or after each decline.
    attempts = payments.filter(
        all_not_null("client_id", "merchant_id", "amount", "tx_ts")
    ).withColumns(
        {
            "reversed_time": -epoch_micros(col("tx_ts")),
            "reversed_id": bitwise_not("tx_id"),
        }
    )
    declined = attempts.filter(is_declined()).select(
        *join_keys, "reversed_time", "tx_id"
    )
    retry_candidates = semi_join(
        attempts.filter(is_success()), declined, ["client_id", "merchant_id", "amount"]
    )
    successful = materialize(
        retry_candidates.select(*join_keys, "reversed_time", "reversed_id", "tx_id")
    )
    wait_micros = col("reversed_time") - col("matched.reversed_time")
    is_recovered = wait_micros <= to_micros(within)
    return asof_join(
        declined, successful, join_keys, "reversed_time", "tx_id", "reversed_id"
    ).select(
        "tx_id",
        "client_id",
        "merchant_id",
        when(is_recovered, col("matched.tx_id")).alias("retry_tx_id"),
        when(is_recovered, floor(wait_micros / MICROS_PER_SECOND)).alias(
            "wait_seconds"
        ),
    )


def streaks(payments: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive declines per client, with the payment that ended each."""
    declined = col("declined")
    sort_key = struct("tx_ts", "tx_id")
    attempts = payments.filter(all_not_null("client_id", "tx_ts")).select(
        "client_id",
        "tx_ts",
        "tx_id",
        "merchant_id",
        col("status").eqNullSafe(DECLINED).alias("declined"),
    )
    ends_streak = (~declined).cast(INT)
    scanned = scan_in_order(
        attempts,
        ["client_id"],
        ["tx_ts", "tx_id"],
        runs_ended=running_sum(ends_streak),
        before=previous_row("declined"),
    )
    # Gaps and islands: a streak's declines and the payment that ends it have the same count of earlier non-declines.
    return (
        scanned.filter(declined | col("before.declined"))
        .groupBy("client_id", (col("runs_ended") - ends_streak).alias("run"))
        .agg(
            min_by("tx_id", sort_key).alias("first_tx_id"),
            F.min("tx_ts").alias("started_at"),
            F.max(when(declined, col("tx_ts"))).alias("ended_at"),
            count_if(declined).alias("declines"),
            count_distinct(when(declined, col("merchant_id"))).alias("merchants"),
            F.max(when(~declined, col("tx_id"))).alias("next_tx_id"),
        )
        .filter(col("declines") >= min_length)
        .select(
            "first_tx_id",
            "client_id",
            "started_at",
            "ended_at",
            "declines",
            "merchants",
            "next_tx_id",
        )
    )


def velocity(payments: DataFrame, burst_threshold: int = 5) -> DataFrame:
    """Compute client velocity over the 10 minutes and 24 hours up to each payment, including timestamp ties."""
    attempts = payments.filter(all_not_null("client_id", "tx_ts")).select(
        "tx_id",
        "client_id",
        epoch_micros(col("tx_ts")).alias("at"),
        lit(1).alias("one"),
        spend_amount().alias("spent"),
    )
    short_window_micros = to_micros(timedelta(minutes=10))
    long_window_micros = to_micros(timedelta(hours=24))
    trailing_totals = trailing_sums(
        attempts,
        "client_id",
        "at",
        "tx_id",
        tx_10m=TrailingSum("one", short_window_micros),
        tx_24h=TrailingSum("one", long_window_micros),
        rub_24h=TrailingSum("spent", long_window_micros),
    )
    is_burst = (col("tx_10m") >= burst_threshold).alias("is_burst")
    return trailing_totals.select(
        "tx_id", "client_id", "tx_10m", "tx_24h", col("rub_24h").cast(TOTAL), is_burst
    )


def outliers(
    payments: DataFrame, min_payments: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Find successful payments over ``mad_threshold`` median absolute deviations above the merchant's exact median."""
    successful = payments.filter(
        is_success() & all_not_null("merchant_id", "amount")
    ).select("tx_id", "merchant_id", "amount_rub")
    amount_histogram = histogram(successful, ["merchant_id"], "amount_rub")
    medians = histogram_quantiles(
        amount_histogram, ["merchant_id"], "amount_rub", median_rub=MEDIAN
    )
    medians = materialize(
        medians.filter(col("value_count") >= min_payments).drop("value_count")
    )
    deviation = col("amount_rub") - col("median_rub")
    deviations = amount_histogram.join(medians, "merchant_id").withColumn(
        "deviation", F.abs(deviation).cast(MART_TOTAL)
    )
    merchant_mad = histogram_quantiles(
        deviations, ["merchant_id", "median_rub"], "deviation", spread_rub=MEDIAN
    )
    return (
        successful.join(
            materialize(merchant_mad.filter(col("spread_rub") > 0)), "merchant_id"
        )
        .filter(deviation > col("spread_rub") * mad_threshold)
        .select("tx_id", "merchant_id", "amount_rub", "median_rub", "spread_rub")
    )


def decline_spikes(
    payments: DataFrame,
    baseline_days: int = 28,
    factor: int = 3,
    min_declines: int = 3,
    min_baseline_tx: int = 20,
) -> DataFrame:
    """Find days when a merchant's decline rate exceeds ``factor`` times its rate over the prior ``baseline_days``."""
    daily_counts = (
        payments.filter(all_not_null("merchant_id", "tx_ts"))
        .groupBy("merchant_id", col("tx_date").alias("report_date"))
        .agg(count("*").alias("tx_total"), count_declines().alias("tx_declined"))
    )
    # Window partitions stay small: at most one row per merchant per day, regardless of payment volume.
    baseline_window = (
        Window.partitionBy("merchant_id")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "base_total": F.sum("tx_total").over(baseline_window),
            "base_declined": F.sum("tx_declined").over(baseline_window),
        }
    )

    def multiply_counts(left_col: str, right_col: str):
        """Multiply two count columns as exact decimals to avoid 64-bit overflow."""
        return col(left_col).cast("decimal(18,0)") * col(right_col).cast(
            "decimal(18,0)"
        )

    is_spike = (
        multiply_counts("tx_declined", "base_total")
        > multiply_counts("base_declined", "tx_total") * factor
    )
    return with_baseline.filter(
        (col("tx_declined") >= min_declines)
        & (col("base_total") >= min_baseline_tx)
        & is_spike
    )
