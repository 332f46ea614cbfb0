"""Segment clients by the distribution of their payments across categories."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from paystrata.functions.measures import is_success, zero_if_null
from paystrata.operators.keyed import semi_join
from paystrata.operators.ordered import running_count, scan_in_order
from paystrata.plans.layers import Star
from paystrata.scratch import materialize, materialize_and_measure

log = logging.getLogger(__name__)


def _build_client_profiles(star: Star, min_payments: int) -> DataFrame:
    """Build an array per client with the share of their successful payments in each category."""
    payment_counts = (
        star.categorised()
        .filter(is_success())
        .groupBy("client_id", "category")
        .agg(count("*").alias("payments"))
    )
    matched_counts = materialize(semi_join(payment_counts, star.clients, ["client_id"]))
    categories, metrics = materialize_and_measure(
        matched_counts.select("category").distinct(), size=count("*")
    )
    counts_by_index = map_from_entries(collect_list(struct("slot", "payments")))
    indices = sequence(lit(1), lit(metrics["size"]).cast("bigint"))
    shares = transform(
        indices,
        lambda index: zero_if_null(try_element_at("by_slot", index))
        / col("tx_success"),
    )
    return (
        matched_counts.join(
            scan_in_order(categories, [], ["category"], slot=running_count()),
            "category",
        )
        .groupBy("client_id")
        .agg(F.sum("payments").alias("tx_success"), counts_by_index.alias("by_slot"))
        .filter(col("tx_success") >= min_payments)
        .select("client_id", "tx_success", shares.alias("profile"))
    )


def behavioural_segments(
    star: Star,
    segments: int = 6,
    min_payments: int = 10,
    seed: int = 0,
    max_iterations: int = 300,
) -> DataFrame:
    """Cluster clients with enough payments using k-means and add each one's squared distance to its centroid.

    Logs a warning if k-means has not converged after ``max_iterations``.
    """
    profiles, metrics = materialize_and_measure(
        _build_client_profiles(star, min_payments), clients=count("*")
    )
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    if metrics["clients"]:
        model = KMeans(
            k=segments,
            seed=seed,
            tol=1e-3,
            maxIter=max_iterations,
            predictionCol="cluster_no",
        ).fit(vectors)
        if model.summary.numIter >= max_iterations:
            log.warning("k-means was stopped after %d iterations", max_iterations)
        clustered = materialize(model.transform(vectors))
    else:
        clustered = vectors.withColumn("cluster_no", lit(0))
    centroids = clustered.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean: F.pow(share - mean, 2)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there is at most one centroid per segment.
    return clustered.join(broadcast(centroids), "cluster_no").select(
        "client_id",
        "tx_success",
        "cluster_no",
        squared_distance.alias("squared_distance"),
    )
