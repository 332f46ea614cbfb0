"""Recommend merchants that a client has not paid yet but is likely to.

Clients shop in local markets, found by community detection on the client-merchant graph. A merchant's score
for a client is the share of clients in the same market who pay it. All clients in a market therefore share one
ranking, and for a client who has paid n merchants, the k best new ones are within its first n + k
entries. This gives the exact top k without a cross join of clients and merchants.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, sequence

from paystrata.operators.communities import find_communities
from paystrata.operators.keyed import (
    with_match_flag,
    last_per_key,
    top_per_group,
    union_all,
)
from paystrata.operators.ordered import running_count, scan_in_order
from paystrata.operators.sizing import (
    force_shuffle_join,
    shuffled_if_many,
    repartition_by_size,
)
from paystrata.plans.layers import Star
from paystrata.scratch import materialize, materialize_and_measure

PAIR_KEYS = ["client_id", "merchant_id"]
# Smooths each market's shares towards the global ones, as if it had this many extra average clients.
PRIOR_CLIENTS = 5.0


def _assign_home_markets(
    paid_pairs: DataFrame, client_counts: DataFrame, num_merchants: int
) -> DataFrame:
    """Return each client's ``market`` and number of ``merchants``. Small merchants are more informative and weigh more."""
    communities = find_communities(paid_pairs.toDF("member", "item")).select(
        col("item").alias("merchant_id"), "community"
    )
    markets = client_counts.join(
        force_shuffle_join(communities), "merchant_id", "left"
    ).select(
        "merchant_id", "audience", coalesce("community", "merchant_id").alias("market")
    )
    # Decimal sums do not depend on row order, so ties are deterministic.
    weight = F.pow("audience", -0.5).cast("decimal(10,9)")
    market_weights = (
        paid_pairs.join(
            shuffled_if_many(materialize(markets), num_merchants), "merchant_id"
        )
        .groupBy("client_id", "market")
        .agg(F.sum(weight).alias("evidence"))
    )
    home_markets = last_per_key(
        market_weights, ["client_id"], ["evidence", "market"]
    ).drop("evidence")
    return force_shuffle_join(home_markets).join(
        paid_pairs.groupBy("client_id").agg(F.count("*").alias("merchants")),
        "client_id",
    )


def _rank_candidates(candidates: DataFrame, keys: list[str]) -> DataFrame:
    materialized = materialize(candidates.withColumn("negated", -col("appeal")))
    return scan_in_order(
        materialized, keys, ["negated", "merchant_id"], entry=running_count()
    )


def recommend(paid_pairs: DataFrame, count: int = 5) -> DataFrame:
    """Return each client's top new merchants as ``client_id, place, merchant_id, score``, given distinct ``paid_pairs``."""
    paid_pairs = materialize(paid_pairs.select(*PAIR_KEYS))
    client_counts = materialize(
        paid_pairs.groupBy("merchant_id").agg(F.count("*").alias("audience"))
    )
    num_merchants = client_counts.count()
    num_candidates = col("merchants") + count
    home_markets, metrics = materialize_and_measure(
        _assign_home_markets(paid_pairs, client_counts, num_merchants),
        clients=F.count("*"),
        entries=F.sum(num_candidates),
    )

    global_prior = PRIOR_CLIENTS * col("audience") / max(metrics["clients"], 1)
    local_candidates = (
        paid_pairs.join(force_shuffle_join(home_markets), "client_id")
        .groupBy("market", "merchant_id")
        .agg(F.count("*").alias("local_clients"))
        .join(shuffled_if_many(client_counts, num_merchants), "merchant_id")
        .select(
            "market",
            "merchant_id",
            (col("local_clients") + global_prior).alias("appeal"),
        )
    )
    global_candidates = client_counts.select(
        "merchant_id", global_prior.alias("appeal")
    )

    # Force a shuffle join: the planner estimates one row per client, but the exploded rows outnumber the paid pairs.
    client_ranks = force_shuffle_join(
        home_markets.withColumn("entry", explode(sequence(lit(1), num_candidates)))
    )
    sources = [
        client_ranks.join(
            _rank_candidates(local_candidates, ["market"]), ["market", "entry"]
        ),
        client_ranks.join(_rank_candidates(global_candidates, []), "entry"),
        paid_pairs.withColumn("is_paid", lit(True)),
    ]
    new_pairs = (
        repartition_by_size(
            union_all(sources), ["client_id"], len(sources) * (metrics["entries"] or 0)
        )
        .groupBy(*PAIR_KEYS)
        .agg(*[F.max(name).alias(name) for name in ("market", "appeal", "is_paid")])
        .filter(col("is_paid").isNull())
    )
    top_candidates = top_per_group(
        new_pairs, ["client_id"], [desc("appeal"), "merchant_id"], count
    )
    market_sizes = materialize(
        home_markets.groupBy("market").agg(F.count("*").alias("market_clients"))
    )
    score = col("appeal") / (col("market_clients") + PRIOR_CLIENTS)
    recommendations = top_candidates.join(
        shuffled_if_many(market_sizes, num_merchants), "market"
    )
    return recommendations.select(
        "client_id", "place", "merchant_id", score.alias("score")
    )


def backtested_recommendations(star: Star, cutoff: date, count: int = 5) -> DataFrame:
    """Recommend merchants from payments before ``cutoff`` and flag those paid on or after it as ``paid_later``."""
    is_train = col("tx_date") < cutoff
    train_df, holdout_df = (
        star.with_facts(star.facts.filter(period)).paid_pairs()
        for period in (is_train, ~is_train)
    )
    return with_match_flag(
        recommend(train_df, count), holdout_df, PAIR_KEYS, "paid_later"
    )
