"""Reports on client value, activity, spending patterns and similarity."""

from datetime import date
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from paystrata.functions.measures import (
    fraction,
    is_success,
    sum_money,
    zero_if_null,
    total_spend,
    spend_amount,
)
from paystrata.functions.text import normalise_text
from paystrata.functions.times import month_key, month_number
from paystrata.operators.components import connected_components
from paystrata.operators.keyed import semi_join, all_not_null, union_all
from paystrata.operators.ordered import running_count, running_sum, scan_in_order
from paystrata.operators.overlap import similar_sets
from paystrata.operators.ranks import exact_quantiles
from paystrata.plans.layers import Star
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import COUNT, ID, INT, ROUBLES, TEXT, TIME, TOTAL, schema
from paystrata.scratch import materialize, materialize_and_measure
from paystrata.sources.table import TableLayout, by_month

STATEMENTS = TableLayout(
    "mart.client_statements",
    schema(
        tx_id=ID,
        client_id=ID,
        line_no=COUNT,
        tx_ts=TIME,
        merchant_name=TEXT,
        status=TEXT,
        amount_rub=ROUBLES,
        running_rub=TOTAL,
    ),
    key=("tx_id",),
    partitioning=by_month("tx_ts"),
    sort_by=("client_id", "line_no"),
)

ACTIVITY_WINDOWS = (1, 7, 30)
RETURN_AFTER_DAYS = 30
SCORE_LEVELS = 5
# A client gets the first tier whose percentage exceeds the cumulative spend share of higher-ranked clients.
TIER_PERCENTAGES = {"A": 80, "B": 95}
LAST_TIER = "C"


def top_spenders(client_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the clients with the highest spend, breaking ties by lowest id."""
    clients = client_mart.select(
        "client_id", "full_name", "city", "segment", "tx_count", "total_rub"
    )
    return clients.orderBy(desc("total_rub"), "client_id").limit(count)


def build_statement_lines(star: Star) -> DataFrame:
    """Number each known client's payments chronologically within each month and add a running spend total."""
    lines = scan_in_order(
        star.facts.filter(all_not_null("client_id", "tx_ts")),
        ["client_id", "tx_month"],
        ["tx_ts", "tx_id"],
        line_no=running_count(),
        running_rub=running_sum(spend_amount()),
    )
    merchant_names = star.merchants.select("merchant_id", "merchant_name")
    return semi_join(lines, star.clients, ["client_id"]).join(
        merchant_names, "merchant_id", "left"
    )


def write_statements(warehouse: Warehouse, star: Star, month: int | None = None) -> int:
    """Overwrite one monthly statement partition (e.g. 202610), or all by default; return the number of rows written."""
    statements = warehouse.table(STATEMENTS)
    if month is None:
        return statements.replace(build_statement_lines(star))
    lines = build_statement_lines(
        star.with_facts(star.facts.filter(col("tx_month") == month))
    )
    return statements.replace(lines, statements.folders({month}))


def daily_activity(payments: DataFrame) -> DataFrame:
    """Return exact daily, weekly and monthly active client counts per date, plus first-time and returning counts.

    A client is counted once per rolling window, via their first active day in it, which is identified by the gap
    since their previous active day. This avoids building a distinct set of clients for each window.
    """
    active_days = (
        payments.filter(is_success() & all_not_null("client_id", "tx_ts"))
        .select("client_id", "tx_date")
        .distinct()
    )
    # Each client's window partition has at most one row per calendar day.
    previous_day = lag("tx_date").over(
        Window.partitionBy("client_id").orderBy("tx_date")
    )
    gaps = active_days.select("tx_date", datediff("tx_date", previous_day).alias("gap"))
    gap_counts = materialize(
        gaps.groupBy("tx_date", "gap").agg(F.count("*").alias("clients"))
    )

    gap, age = col("gap"), col("age")
    conditions = {
        **{
            f"active_{days}d": (age < days) & (gap.isNull() | (age + gap >= days))
            for days in ACTIVITY_WINDOWS
        },
        "first_time": (age == 0) & gap.isNull(),
        "returned": (age == 0) & (gap > RETURN_AFTER_DAYS),
    }
    activity_counts = (
        gap_counts.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOWS) - 1)))
        )
        .groupBy(date_add("tx_date", age).alias("report_date"))
        .agg(
            *[
                F.sum(when(condition, col("clients"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    date_range = gap_counts.agg(
        sequence(F.min("tx_date"), F.max("tx_date")).alias("days")
    )
    date_spine = date_range.select(explode("days").alias("report_date"))
    return date_spine.join(activity_counts, "report_date", "left").fillna(
        0, list(conditions)
    )


def retention(star: Star) -> DataFrame:
    """Compute cohort retention and spend by registration month and months since registration."""
    cohorts = star.clients.filter(all_not_null("registered_at")).select(
        "client_id", month_key(col("registered_at")).alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    age_months = month_number(col("tx_month")) - month_number(col("cohort_month"))
    activity = (
        star.facts.filter(is_success() & all_not_null("tx_ts"))
        .groupBy("client_id", "tx_month")
        .agg(total_spend().alias("sum_rub"))
        .join(cohorts, "client_id")
        .filter(age_months >= 0)
        .groupBy("cohort_month", age_months.alias("age_months"))
        .agg(
            F.count("*").alias("active_clients"), sum_money("sum_rub").alias("sum_rub")
        )
    )
    retention_rate = fraction(col("active_clients"), col("cohort_size"))
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "age_months",
        "cohort_size",
        "active_clients",
        retention_rate.alias("retention"),
        "sum_rub",
    )


def value_scores(star: Star, as_of: date) -> DataFrame:
    """Score each paying client from 1 to 5 on recency, frequency and spend; ties get the same score.

    A score is 1 plus the number of whole fifths of all clients that rank strictly lower. That equals the number
    of exact quintile boundaries below the client's value, so twelve thresholds replace three global rankings.
    """
    totals = (
        star.facts.filter(is_success() & (col("tx_date") <= as_of))
        .groupBy("client_id")
        .agg(
            datediff(lit(as_of), F.max("tx_date")).alias("recency_days"),
            F.count("*").alias("tx_success"),
            total_spend().alias("total_rub"),
        )
    )
    clients = materialize(semi_join(totals, star.clients, ["client_id"]))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("tx_success"),
        "spend_score": col("total_rub"),
    }
    unpivoted = clients.unpivot(
        [],
        [metric.cast(TOTAL).alias(name) for name, metric in metrics.items()],
        "score",
        "merit",
    )
    probabilities = {
        f"step_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    quintiles = exact_quantiles(unpivoted, ["score"], "merit", **probabilities).select(
        "score", array(*probabilities)
    )
    thresholds = dict(quintiles.collect())
    return clients.withColumns(
        {
            name: sum(
                (
                    (metric > threshold).cast(INT)
                    for threshold in thresholds.get(name, [])
                ),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def spend_concentration(star: Star) -> DataFrame:
    """Rank clients with positive spend in descending order and add their cumulative share and ABC tier."""
    totals = (
        star.facts.filter(is_success())
        .groupBy("client_id")
        .agg(total_spend().alias("total_rub"))
    )
    total = col("total_rub")
    cumulative = col("cumulative_rub")
    spenders, metrics = materialize_and_measure(
        semi_join(totals, star.clients, ["client_id"]).filter(total > 0),
        grand_total=sum_money(total),
    )
    grand_total = lit(metrics["grand_total"])
    ranked = scan_in_order(
        spenders.withColumn("negated", -total),
        [],
        ["negated", "client_id"],
        spend_rank=running_count(),
        cumulative_rub=running_sum(total),
    )
    tiers = [
        when((cumulative - total) * 100 < grand_total * limit, tier)
        for tier, limit in TIER_PERCENTAGES.items()
    ]
    return ranked.drop("negated").withColumns(
        {
            "cumulative_share": fraction(cumulative, grand_total),
            "tier": coalesce(*tiers, lit(LAST_TIER)),
        }
    )


def category_mix(star: Star) -> DataFrame:
    """Return each paying client's spend by currency, category count and top category by spend."""
    currency = col("currency")
    currency_filters = {
        "usd_rub": currency == "USD",
        "eur_rub": currency == "EUR",
        "other_rub": currency.isNull() | ~currency.isin("USD", "EUR"),
    }
    per_category = (
        star.facts.filter(is_success())
        .join(star.merchants.select("merchant_id", "category"), "merchant_id", "left")
        .groupBy("client_id", "category")
        .agg(
            total_spend().alias("rub"),
            *[
                F.sum(when(condition, spend_amount())).alias(name)
                for name, condition in currency_filters.items()
            ],
        )
    )
    category_sort_key = when(
        all_not_null("category"), struct(-col("rub"), "category", "rub")
    )
    per_client = per_category.groupBy("client_id").agg(
        *[sum_money(name).alias(name) for name in currency_filters],
        F.count("category").alias("categories"),
        F.min(category_sort_key)["category"].alias("top_category"),
        F.min(category_sort_key)["rub"].alias("top_category_rub"),
    )
    return semi_join(per_client, star.clients, ["client_id"])


def frequent_category_sets(
    star: Star, min_support: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Mine frequent itemsets of two or more categories found in at least ``min_support`` of client-month baskets.

    Baskets contain distinct categories, so their size stays bounded even for a client with millions of payments.
    """
    baskets, metrics = materialize_and_measure(
        star.categorised()
        .filter(is_success() & all_not_null("client_id", "tx_ts"))
        .groupBy("client_id", "tx_month")
        .agg(collect_set("category").alias("items"))
        .select("items"),
        baskets=F.count("*"),
    )
    # FP-growth rounds its threshold in floating point, so mine just below it and filter with integer arithmetic.
    itemsets = (
        FPGrowth(minSupport=float(min_support) * (1 - 1e-9)).fit(baskets).freqItemsets
    )
    is_frequent = (
        col("freq") * min_support.denominator
        >= metrics["baskets"] * min_support.numerator
    )
    return itemsets.filter(is_frequent & (size("items") > 1)).select(
        array_join(sort_array("items"), "|").alias("category_set"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        fraction(col("freq"), lit(metrics["baskets"])).alias("support"),
    )


def lookalikes(
    payments: DataFrame, threshold: Fraction = Fraction(1, 2), min_merchants: int = 10
) -> DataFrame:
    """Find all client pairs whose sets of paid merchants have a Jaccard similarity of at least ``threshold``."""
    client_merchants = payments.filter(
        is_success() & all_not_null("client_id", "merchant_id")
    ).select("client_id", "merchant_id")
    pairs = similar_sets(
        client_merchants.distinct().toDF("item", "member"), threshold, min_merchants
    )
    return pairs.toDF("client_a", "client_b", "shared_merchants", "similarity")


def group_duplicate_clients(clients: DataFrame, exports: DataFrame) -> DataFrame:
    """Group client ids into connected components, linking records with the same normalised name and city.

    Each id is linked only to the lowest id with that name and city, so a common name produces a star graph
    rather than an edge for every pair.
    """
    match_key = ["full_name", "city"]
    records = materialize(
        union_all(
            source.select(
                "client_id",
                *[normalise_text(col(name)).alias(name) for name in match_key],
            )
            for source in (clients, exports)
        )
        .filter(all_not_null("client_id"))
        .distinct()
    )
    matchable = records.filter(all_not_null(*match_key))
    match_groups = matchable.groupBy(*match_key).agg(
        F.min("client_id").alias("lowest_id"), F.count("*").alias("ids")
    )
    edges = matchable.join(materialize(match_groups.filter(col("ids") > 1)), match_key)
    components = connected_components(edges, "client_id", "lowest_id").toDF(
        "client_id", "group_id"
    )
    duplicate_counts = materialize(
        components.groupBy("group_id").agg(F.count("*").alias("followers"))
    )
    return (
        records.select("client_id")
        .distinct()
        .join(components, "client_id", "left")
        .withColumn("group_id", coalesce("group_id", "client_id"))
        .join(duplicate_counts, "group_id", "left")
        .select(
            "client_id", "group_id", (zero_if_null("followers") + 1).alias("group_size")
        )
    )
