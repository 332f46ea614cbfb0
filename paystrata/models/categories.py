"""Infer a merchant's category from the amounts and times of its payments.

The model is naive Bayes over each merchant's histogram of payment features. Its statistics are additive, so
a merchant's own contribution can be subtracted exactly: every prediction is leave-one-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    exp,
    explode,
    greatest,
    hour,
    lit,
    log,
    log1p,
    pmod,
    when,
    xxhash64,
)

from paystrata.models.features import amount_band, is_weekend
from paystrata.operators.keyed import all_not_null
from paystrata.operators.sizing import repartition_by_size, get_rows_per_task
from paystrata.plans.layers import Star
from paystrata.scratch import materialize

# Smooths each category profile towards the global one, as if it had this many extra average merchants.
PRIOR_MERCHANTS = 1.0
# Soft cap on effective sample size: merchants vary within a category, so further payments add little certainty.
EFFECTIVE_PAYMENTS = 30.0


def _compute_feature_shares(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the share of each merchant's payments with each feature value (``trait``).

    Every payment has the constant feature ``any``, so every merchant joins to every category.
    The few merchants with more payments than fit in one task are salted (``lane``) to avoid skew.
    """
    features = dict(
        amount=amount_band(),
        hour=hour("tx_ts"),
        weekend=is_weekend(col("tx_date")),
        any=lit(1),
    )
    feature_tokens = [
        concat_ws(":", lit(name), col(name).cast("string")) for name in features
    ]
    num_salts = ceil(col("tx_count") / get_rows_per_task(facts.sparkSession)).alias(
        "lanes"
    )
    skewed_merchants = (
        merchants.select("merchant_id", num_salts).filter(col("lanes") > 1).distinct()
    )
    salted_features = facts.join(
        broadcast(skewed_merchants), "merchant_id", "left"
    ).select(
        "merchant_id",
        pmod(xxhash64("tx_id"), col("lanes")).alias("lane"),
        *[value.alias(name) for name, value in features.items()],
    )
    return (
        repartition_by_size(salted_features, ["merchant_id", "lane"], facts.count())
        .select("merchant_id", explode(array(*feature_tokens)).alias("trait"))
        .groupBy("merchant_id", "trait")
        .count()
        .join(merchants, "merchant_id")
        .select(
            *merchants.columns, "trait", (col("count") / col("tx_count")).alias("share")
        )
    )


def _build_category_profiles(shares: DataFrame, merchants: DataFrame) -> DataFrame:
    """Sum merchant shares per category and feature value, and add that value's global mean share."""
    mean_shares = shares.groupBy("trait").agg(
        (F.sum("share") / max(merchants.count(), 1)).alias("usual_share")
    )
    category_sizes = merchants.groupBy("category").agg(count("*").alias("members"))
    return (
        shares.filter(all_not_null("category"))
        .groupBy("category", "trait")
        .agg(F.sum("share").alias("summed_share"))
        .join(mean_shares, "trait")
        .join(category_sizes, "category")
        .withColumnRenamed("category", "candidate")
    )


def _score_categories(
    shares: DataFrame, profiles: DataFrame, num_merchants: int
) -> DataFrame:
    """Compute the log posterior of each candidate category for each merchant, up to a per-merchant constant."""
    is_own_category = col("category").eqNullSafe(col("candidate")).cast("int")
    share, num_peers = col("share"), col("peers")
    peer_share_sum = greatest(col("summed_share") - is_own_category * share, lit(0.0))
    support = F.sum(
        share * log1p(peer_share_sum / (PRIOR_MERCHANTS * col("usual_share")))
    )
    num_features = F.round(F.sum("share").over(Window.partitionBy("merchant_id")))
    log_likelihood = col("support") - col("facets") * log1p(num_peers / PRIOR_MERCHANTS)
    weight = 1 / (1 / col("tx_count") + 1 / EFFECTIVE_PAYMENTS)
    num_profile_rows, num_candidates = profiles.agg(
        count("*"), count_distinct("candidate")
    ).first()
    if num_profile_rows <= get_rows_per_task(shares.sparkSession):
        profiles = broadcast(profiles)
    return (
        # Partition by merchant so that each merchant's partial aggregates stay in a single task.
        repartition_by_size(shares, ["merchant_id"], num_merchants * num_candidates)
        .withColumn("facets", num_features)
        .join(profiles, "trait")
        .groupBy(
            "merchant_id",
            "tx_count",
            "facets",
            "candidate",
            (col("members") - is_own_category).alias("peers"),
        )
        .agg(support.alias("support"))
        .filter(num_peers > 0)
        .select(
            "merchant_id",
            "candidate",
            (log(num_peers) + weight * log_likelihood).alias("score"),
        )
    )


def inferred_categories(star: Star, min_payments: int = 30) -> DataFrame:
    """Return the most likely category, its probability and the stored category for merchants with enough payments."""
    payment_counts = star.facts.groupBy("merchant_id").agg(count("*").alias("tx_count"))
    eligible = payment_counts.filter(col("tx_count") >= min_payments)
    merchants = materialize(
        eligible.join(star.merchants.select("merchant_id", "category"), "merchant_id")
    )
    shares = materialize(_compute_feature_shares(star.facts, merchants))
    scores = _score_categories(
        shares,
        materialize(_build_category_profiles(shares, merchants)),
        merchants.count(),
    )
    shifted_score = col("score") - F.max("score").over(
        Window.partitionBy("merchant_id")
    )
    predictions = (
        scores.withColumn("behind", F.round(shifted_score, 9))
        .groupBy("merchant_id")
        .agg(
            F.min(when(col("behind") == 0, col("candidate"))).alias(
                "predicted_category"
            ),
            (1 / F.sum(exp("behind"))).alias("confidence"),
        )
    )
    return merchants.join(predictions, "merchant_id", "left")
