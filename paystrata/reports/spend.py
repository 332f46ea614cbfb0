"""Spend reports by period, city, segment, category and currency."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    grouping,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from paystrata.functions.measures import (
    count_declines,
    is_success,
    sum_money,
    zero_if_null,
    total_spend,
)
from paystrata.functions.money import HOME_CURRENCY, round_money
from paystrata.operators.asof import asof_join
from paystrata.operators.increments import filter_between_dates
from paystrata.operators.keyed import all_not_null
from paystrata.operators.sizing import repartition_by_size
from paystrata.plans.layers import Star
from paystrata.schemas import INT, RATE, TOTAL
from paystrata.scratch import materialize


def by_city_and_category(wide: DataFrame) -> DataFrame:
    """Return successful payment counts and spend per city and category, sorted by spend descending."""
    return (
        wide.filter(is_success())
        .groupBy("city", "category")
        .agg(count("*").alias("tx"), total_spend().alias("sum_rub"))
        .orderBy(desc("sum_rub"), "city", "category")
    )


def by_day_segment_and_currency(
    wide: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate payments, distinct clients and spend in an inclusive date range, pruning other month partitions."""
    return (
        filter_between_dates(wide, start_date, end_date)
        .groupBy("tx_date", "segment", "currency")
        .agg(
            count("*").alias("tx"),
            count_distinct("client_id").alias("clients"),
            sum_money(when(is_success(), col("amount"))).alias("sum_amount"),
            total_spend().alias("sum_rub"),
        )
    )


def cube(wide: DataFrame, payments: int | None = None) -> DataFrame:
    """Aggregate payments, exact distinct clients and spend for all 16 groupings of month, city, segment and category.

    ``rolled_up`` is a bitmask: those columns contribute 8, 4, 2 and 1 respectively when rolled up.
    A client has one city and one segment, so distinct client counts are additive across both. Only month
    and category have to be rolled up per client, which takes four copies of its totals rather than sixteen.
    ``payments`` is the approximate row count of ``wide``. It is only used to size partitions, and avoids a count.
    """
    payments = wide.count() if payments is None else payments
    client_keys = ["client_id", "city", "segment"]
    partial_mask = col("rolled_so_far")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("tx_total", "tx_declined", "sum_rub")
    ]
    base_totals = (
        repartition_by_size(wide, ["client_id", "tx_month", "category"], payments)
        .groupBy(*client_keys, "tx_month", "category")
        .agg(
            count("*").alias("tx_total"),
            count_declines().alias("tx_declined"),
            total_spend().alias("sum_rub"),
        )
    )
    client_totals = (
        repartition_by_size(base_totals, ["client_id"], 4 * payments)
        # Unlike grouping sets, the exploded rows are aggregated in the same task, without another shuffle.
        .withColumn("rolled_so_far", explode(lit([0, 1, 8, 9])))
        .withColumn("tx_month", when(partial_mask.bitwiseAND(8) == 0, col("tx_month")))
        .withColumn("category", when(partial_mask.bitwiseAND(1) == 0, col("category")))
        .groupBy(*client_keys, "rolled_so_far", "tx_month", "category")
        .agg(*sum_exprs)
    )
    common_keys = ["rolled_so_far", "tx_month", "category"]
    city_segment_totals = client_totals.groupBy(*common_keys, "city", "segment").agg(
        count("*").alias("clients"), *sum_exprs
    )
    grouping_sets = [
        [*common_keys, *extra_keys]
        for extra_keys in (["city", "segment"], ["city"], ["segment"], [])
    ]
    rollup_mask = (partial_mask + 4 * grouping("city") + 2 * grouping("segment")).cast(
        INT
    )
    return (
        city_segment_totals.groupingSets(grouping_sets, *common_keys, "city", "segment")
        .agg(
            rollup_mask.alias("rolled_up"),
            F.sum("clients").alias("clients"),
            *sum_exprs
        )
        .select(
            "rolled_up",
            "tx_month",
            "city",
            "segment",
            "category",
            "tx_total",
            "tx_declined",
            "clients",
            "sum_rub",
        )
    )


def rolling_weeks(star: Star) -> DataFrame:
    """Build a gap-filled daily spend series per city and category, with trailing and prior week totals."""
    daily_spend = (
        star.joined()
        .filter(is_success() & all_not_null("tx_ts", "city", "category"))
        .groupBy("city", "category", "tx_date")
        .agg(total_spend().alias("day_rub"))
    )
    # Window partitions stay small: at most one row per series per day, regardless of payment volume.
    window = Window.partitionBy("city", "category")
    tx_date = col("tx_date")
    fill_end_date = coalesce(
        date_sub(lead(tx_date).over(window.orderBy(tx_date)), 1), tx_date
    )
    gap_filled = (
        daily_spend.withColumn("until", fill_end_date)
        .withColumn("report_date", explode(sequence(tx_date, "until")))
        .withColumn(
            "day_rub",
            zero_if_null(when(col("report_date") == tx_date, col("day_rub"))).cast(
                TOTAL
            ),
        )
    )

    def sum_rolling_spend(start: int, end: int):
        return zero_if_null(
            F.sum("day_rub").over(window.orderBy("report_date").rowsBetween(start, end))
        ).cast(TOTAL)

    return gap_filled.select(
        "city",
        "category",
        "report_date",
        "day_rub",
        sum_rolling_spend(-6, 0).alias("week_rub"),
        sum_rolling_spend(-13, -7).alias("prior_week_rub"),
    )


def by_historic_segment(
    payments: DataFrame, clients: DataFrame, exports: DataFrame
) -> DataFrame:
    """Aggregate monthly spend by each client's city and segment as of the payment time.

    Both attributes come from the latest export at or before the payment, falling back to the client
    dimension. Payments that match neither are excluded.
    """
    successful = payments.filter(
        is_success() & all_not_null("client_id", "tx_ts")
    ).select("client_id", "tx_ts", "tx_id", "tx_month", "amount_rub")
    client_history = (
        exports.filter(all_not_null("client_id", "changed_at"))
        .select(
            "client_id",
            col("changed_at").alias("tx_ts"),
            "export_id",
            "city",
            "segment",
        )
        .distinct()
    )
    exported_profile = when(
        all_not_null("matched"), struct("matched.city", "matched.segment")
    )
    client_totals = (
        asof_join(
            successful,
            materialize(client_history),
            ["client_id"],
            "tx_ts",
            "tx_id",
            "export_id",
        )
        .groupBy("client_id", "tx_month", exported_profile.alias("exported"))
        .agg(count("*").alias("tx"), F.sum("amount_rub").alias("sum_rub"))
    )
    fallback_profiles = clients.select(
        "client_id", struct("city", "segment").alias("first_seen")
    )
    return (
        client_totals.join(fallback_profiles, "client_id", "left")
        .withColumn("profile", coalesce("exported", "first_seen"))
        .filter(all_not_null("profile"))
        .groupBy("tx_month", "profile.city", "profile.segment")
        .agg(
            F.sum("tx").alias("tx"),
            count_distinct("client_id").alias("clients"),
            sum_money("sum_rub").alias("sum_rub"),
        )
    )


def _market_rates_for(payments: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Build an equi-join lookup table of the effective rate for each currency and date in ``payments``."""
    currency_dates = materialize(
        payments.filter(all_not_null("currency"))
        .select("currency", "tx_date")
        .distinct()
    )
    quotes = market_rates.filter(all_not_null("rate_rub")).withColumnRenamed(
        "rate_date", "tx_date"
    )
    rate = when(col("currency") == HOME_CURRENCY, lit(1).cast(RATE)).otherwise(
        col("matched.rate_rub")
    )
    matched_rates = asof_join(
        currency_dates, quotes, ["currency"], "tx_date", "tx_date", "rate_id"
    )
    return materialize(
        matched_rates.select("currency", "tx_date", rate.alias("rate_rub"))
    )


def at_market_rates(payments: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Aggregate monthly spend per currency at both the fixed rate and the market rate as of each payment date."""
    successful = payments.filter(is_success() & all_not_null("amount", "tx_ts"))
    return (
        successful.join(
            _market_rates_for(successful, market_rates), ["currency", "tx_date"], "left"
        )
        .groupBy("tx_month", "currency")
        .agg(
            count("*").alias("tx"),
            count_if(~all_not_null("rate_rub")).alias("unrated_tx"),
            total_spend().alias("fixed_rub"),
            F.sum(round_money(col("amount") * col("rate_rub")))
            .cast(TOTAL)
            .alias("market_rub"),
        )
    )
