"""Weighted PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from paystrata.functions.measures import zero_if_null
from paystrata.operators.keyed import union_all
from paystrata.scratch import materialize, materialize_and_measure, release

EDGES_PER_SALT_BUCKET = 10_000
MIN_EDGES_PER_TASK = 25_000


def _compute_degrees(
    nodes: DataFrame, edges: DataFrame, edges_per_lane: int
) -> DataFrame:
    node_weights = [
        nodes.select("node"),
        edges.select(col("source").alias("node"), col("weight").alias("out_weight")),
        edges.select(col("target").alias("node"), col("weight").alias("in_weight")),
    ]
    return (
        union_all(node_weights)
        .groupBy("node")
        .agg(
            zero_if_null(F.sum("in_weight")).alias("in_weight"),
            zero_if_null(F.sum("out_weight")).alias("out_weight"),
            (floor(count("out_weight") / edges_per_lane) + 1).alias("lanes"),
        )
    )


def _build_salted_transitions(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Compute each edge's transition probability, salting high-degree sources to spread their edges across tasks."""
    probabilities = edges.join(degrees, col("source") == col("node")).select(
        "source",
        pmod(xxhash64("target"), col("lanes")).alias("lane"),
        col("target").alias("node"),
        (col("weight") / col("out_weight")).alias("share"),
    )
    transitions, metrics = materialize_and_measure(
        probabilities.join(degrees.select("node", "lanes"), "node"), edges=count("*")
    )
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use at least two, because a join does not treat a single partition as partitioned by the join keys.
    num_partitions = min(max_partitions, 2 + metrics["edges"] // MIN_EDGES_PER_TASK)
    return transitions.repartition(
        num_partitions, "source", "lane"
    ).sortWithinPartitions("source", "lane")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute ``node, in_weight, out_weight, score`` for ``nodes`` from edges with ``source, target, weight``.

    Scores start uniform and sum to 1. Dangling nodes distribute their score evenly over all nodes.
    Dangling and teleport mass together equal the mass not propagated along edges and are the same for
    every node, so they are tracked as one scalar. Edges are partitioned once; only scores are shuffled.
    """
    edges = materialize(edges)
    degrees, metrics = materialize_and_measure(
        _compute_degrees(nodes, edges, edges_per_lane), nodes=count("*")
    )
    node_count = max(metrics["nodes"], 1)
    transitions = _build_salted_transitions(edges, degrees).persist()

    def compute_score(base_score: float) -> Column:
        return base_score + damping * zero_if_null("received")

    base_score, contributions = 1 / node_count, degrees.select(
        "node", "lanes", lit(0.0).alias("received")
    )
    try:
        # The planner only uses a cached DataFrame's partitioning once the cache is populated.
        transitions.count()
        for _ in range(iterations):
            salt = explode(sequence(lit(0), col("lanes") - 1))
            replicated_sources = contributions.select(
                col("node").alias("source"), salt.alias("lane"), "received"
            )
            next_contributions = (
                transitions.join(replicated_sources, ["source", "lane"], "left")
                .groupBy("node", "lanes")
                .agg(F.sum(compute_score(base_score) * col("share")).alias("received"))
            )
            previous_contributions = contributions
            contributions, metrics = materialize_and_measure(
                next_contributions, total=zero_if_null(F.sum("received"))
            )
            release(previous_contributions)
            base_score = (1 - damping * metrics["total"]) / node_count
    finally:
        transitions.unpersist()
    ranked = degrees.join(contributions.drop("lanes"), "node", "left")
    return ranked.select(
        "node", "in_weight", "out_weight", compute_score(base_score).alias("score")
    )
