"""Merchant reports: summary metrics, rankings and relationships based on shared clients."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, when

from paystrata.functions import measures
from paystrata.functions.measures import (
    fraction,
    is_success,
    sum_money,
    zero_if_null,
    total_spend,
)
from paystrata.functions.times import month_number
from paystrata.operators.communities import find_communities
from paystrata.operators.keyed import semi_join, all_not_null, top_per_group
from paystrata.operators.loads import full_refresh
from paystrata.operators.ordered import previous_row, scan_in_order
from paystrata.operators.overlap import nearest_sets
from paystrata.operators.pagerank import pagerank
from paystrata.operators.ranks import exact_quantiles, with_descending_rank
from paystrata.plans.layers import Star
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import COUNT, ID, PERCENT, ROUBLES, TEXT, TOTAL, schema
from paystrata.scratch import materialize
from paystrata.sources.table import TableLayout

TICKET_QUANTILES = {"median_rub": Fraction(1, 2), "p95_rub": Fraction(95, 100)}

MERCHANT_MART = TableLayout(
    "mart.merchant_stats",
    schema(
        merchant_id=ID,
        category=TEXT,
        tx_count=COUNT,
        declined_share=PERCENT,
        clients=COUNT,
        repeat_clients=COUNT,
        total_rub=TOTAL,
        median_rub=ROUBLES,
        p95_rub=ROUBLES,
    ),
    key=("merchant_id",),
    sort_by=("merchant_id",),
)


def build_merchant_rows(star: Star) -> DataFrame:
    """Compute volume, paying and repeat clients, exact ticket size percentiles and decline rate per merchant."""
    payments = star.facts.filter(all_not_null("merchant_id"))
    client_totals = payments.groupBy("merchant_id", "client_id").agg(
        F.count("*").alias("tx"),
        measures.count_declines().alias("declined"),
        measures.count_successes().alias("paid"),
        total_spend().alias("rub"),
    )
    merchant_totals = client_totals.groupBy("merchant_id").agg(
        F.sum("tx").alias("tx_count"),
        measures.percentage(F.sum("declined"), F.sum("tx")).alias("declined_share"),
        count_if(all_not_null("client_id") & (col("paid") > 0)).alias("clients"),
        count_if(all_not_null("client_id") & (col("paid") > 1)).alias("repeat_clients"),
        sum_money("rub").alias("total_rub"),
    )
    quantiles = exact_quantiles(
        payments.filter(is_success()), ["merchant_id"], "amount_rub", **TICKET_QUANTILES
    )
    return (
        star.merchants.join(merchant_totals, "merchant_id", "left")
        .join(quantiles, "merchant_id", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("tx_count", "clients", "repeat_clients", "total_rub")
            }
        )
        .select(*MERCHANT_MART.schema.names)
    )


def rebuild_merchant_mart(warehouse: Warehouse, star: Star) -> int:
    """Fully refresh the merchant mart and return its row count."""
    return full_refresh(warehouse.table(MERCHANT_MART), build_merchant_rows(star))


def market_leaders(star: Star, count: int = 3) -> DataFrame:
    """Return the top ``count`` merchants by spend per client city and category, with their market share."""
    market_keys = ["city", "category"]
    sales = materialize(
        star.facts.filter(is_success())
        .join(star.clients, "client_id")
        .groupBy("city", "merchant_id")
        .agg(F.count("*").alias("tx"), total_spend().alias("sum_rub"))
        .join(star.merchants.select("merchant_id", "category"), "merchant_id")
        .filter(all_not_null(*market_keys))
    )
    market_totals = sales.groupBy(*market_keys).agg(
        sum_money("sum_rub").alias("market_rub")
    )
    share = fraction(col("sum_rub"), col("market_rub"))
    return (
        top_per_group(sales, market_keys, [desc("sum_rub"), "merchant_id"], count)
        .join(market_totals, market_keys)
        .join(star.merchants.select("merchant_id", "merchant_name"), "merchant_id")
        .select(
            *market_keys,
            "place",
            "merchant_id",
            "merchant_name",
            "tx",
            "sum_rub",
            share.alias("market_share")
        )
    )


def growth_by_month(star: Star) -> DataFrame:
    """Compute each merchant's monthly spend, growth over the previous calendar month and rank in its category."""
    successful = star.facts.filter(is_success() & all_not_null("tx_ts"))
    monthly_spend = successful.groupBy("merchant_id", "tx_month").agg(
        total_spend().alias("sum_rub")
    )
    prior_month_window = (
        Window.partitionBy("merchant_id")
        .orderBy(month_number(col("tx_month")))
        .rangeBetween(-1, -1)
    )
    with_prior_spend = materialize(
        monthly_spend.withColumn(
            "prior_rub",
            zero_if_null(F.sum("sum_rub").over(prior_month_window)).cast(TOTAL),
        ).join(star.merchants.select("merchant_id", "category"), "merchant_id")
    )
    prior_spend = col("prior_rub")
    growth = when(prior_spend > 0, fraction(col("sum_rub") - prior_spend, prior_spend))
    return with_descending_rank(
        with_prior_spend, ["tx_month", "category"], "sum_rub", "category_rank"
    ).select(
        "merchant_id",
        "tx_month",
        "category",
        "sum_rub",
        "prior_rub",
        growth.alias("growth"),
        "category_rank",
    )


def _to_item_member_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("merchant_id", "client_id").toDF("item", "member")


def closest_audiences(
    payments: DataFrame, count: int = 5, min_shared_clients: int = 3
) -> DataFrame:
    """Find each merchant's ``count`` nearest neighbours by exact Jaccard similarity of their paying clients."""
    successful = payments.filter(
        is_success() & all_not_null("client_id", "merchant_id")
    )
    neighbours = nearest_sets(
        _to_item_member_pairs(successful).distinct(), count, min_shared_clients
    )
    return neighbours.toDF(
        "merchant_id", "place", "other_merchant_id", "shared_clients", "similarity"
    )


def flow_rank(star: Star) -> DataFrame:
    """Compute merchant PageRank over the transitions between each client's consecutive successful payments."""
    successful = star.facts.filter(is_success() & all_not_null("client_id", "tx_ts"))
    visits = semi_join(
        successful.select("client_id", "tx_ts", "tx_id", "merchant_id"),
        star.merchants,
        ["merchant_id"],
    )
    edges = (
        scan_in_order(
            materialize(visits),
            ["client_id"],
            ["tx_ts", "tx_id"],
            before=previous_row("merchant_id"),
        )
        .filter(col("before.merchant_id") != col("merchant_id"))
        .groupBy(
            col("before.merchant_id").alias("source"),
            col("merchant_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    nodes = star.merchants.select(col("merchant_id").alias("node"))
    return pagerank(nodes, edges).withColumnRenamed("node", "merchant_id")


def local_markets(star: Star) -> DataFrame:
    """Detect merchant communities from shared paying clients, labelling each with its lowest merchant id."""
    communities = find_communities(
        _to_item_member_pairs(star.paid_pairs())
    ).withColumnRenamed("item", "merchant_id")
    return star.merchants.join(communities, "merchant_id", "left").select(
        "merchant_id",
        zero_if_null("strength").alias("strength"),
        coalesce("community", "merchant_id").alias("community_id"),
    )
