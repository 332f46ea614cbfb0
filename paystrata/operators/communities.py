"""Detect communities of items by label propagation on the bipartite item-member graph.

In the projected item graph, edges are weighted by the number of shared members. That graph is never built,
because a member of n items would add n squared edges to it. Instead, members and items alternately adopt the
label with the highest modularity gain (Barber and Clark, "Detecting network communities by propagating
labels under constraints", 2009), and the modularity of the item graph is computed exactly from counts
per member and label. Every step is linear in the number of links.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from paystrata.operators.sizing import shuffled_if_many
from paystrata.scratch import materialize, materialize_and_measure, release

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
MIN_GAIN = 0.002


def _best_label(gain: Column) -> Column:
    return F.min(struct(-gain, "label"))["label"].alias("label")


def _compute_label_stats(
    links: DataFrame, labels: DataFrame, total_strength: int, num_nodes: int
) -> tuple[DataFrame, DataFrame, float]:
    """Return item counts per member and label, each label's share of total strength, and the modularity."""
    item_count = col("items")
    labelled_links = links.join(shuffled_if_many(labels, num_nodes), "item")
    counts, observed = materialize_and_measure(
        labelled_links.groupBy("member", "degree", "label").agg(
            count("*").alias("items")
        ),
        share=F.sum(item_count * (item_count - 1) / total_strength),
    )
    strengths, expected = materialize_and_measure(
        labels.groupBy("label").agg(
            (F.sum("strength") / total_strength).alias("label_share")
        ),
        share=F.sum(F.pow("label_share", 2)),
    )
    return counts, strengths, observed["share"] - expected["share"]


def _propagate_labels(
    links: DataFrame,
    counts: DataFrame,
    strengths: DataFrame,
    total_strength: int,
    num_nodes: int,
) -> DataFrame:
    """Assign each member the most over-represented label among its items, then relabel items likewise from members."""
    degree = col("degree")
    member_labels = materialize(
        counts.join(shuffled_if_many(strengths, num_nodes), "label")
        .groupBy("member", "degree")
        .agg(_best_label(col("items") - degree * col("label_share")))
    )
    label_shares = member_labels.groupBy("label").agg(
        F.sum(degree * (degree - 1) / total_strength).alias("label_share")
    )
    label_shares = materialize(label_shares)
    item_labels = materialize(
        links.join(shuffled_if_many(member_labels.drop("degree"), num_nodes), "member")
        .groupBy("item", "strength", "label")
        .agg(F.sum(degree - 1).alias("votes"))
        .join(shuffled_if_many(label_shares, num_nodes), "label")
        .groupBy("item", "strength")
        .agg(_best_label(col("votes") - col("strength") * col("label_share")))
    )
    release(member_labels, label_shares)
    return item_labels


def find_communities(
    links: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return ``item, strength, community`` for each item with a neighbour, given distinct ``item, member`` links.

    ``strength`` is the item's weighted degree and ``community`` is the lowest item id in its
    community. If no split improves modularity, all items stay in a single community, so
    modularity is never negative. Logs a warning if it has not converged after ``max_iterations``.
    """
    links = materialize(links)
    degrees, member_metrics = materialize_and_measure(
        links.groupBy("member")
        .agg(count("*").alias("degree"))
        .filter(col("degree") > 1),
        count=count("*"),
    )
    shared_links = links.join(
        shuffled_if_many(degrees, member_metrics["count"]), "member"
    )
    items, item_metrics = materialize_and_measure(
        shared_links.groupBy("item").agg(F.sum(col("degree") - 1).alias("strength")),
        total=F.sum("strength"),
        count=count("*"),
    )
    if not item_metrics["total"]:
        return items.withColumn("community", col("item"))
    num_nodes = max(member_metrics["count"], item_metrics["count"])
    shared_links = materialize(
        shared_links.join(shuffled_if_many(items, item_metrics["count"]), "item")
    )

    best_labels = items.withColumn("label", lit(0))
    best_modularity = 0.0
    labels = items.withColumn("label", col("item"))
    prev_modularity = float("-inf")
    for _ in range(max_iterations):
        counts, strengths, modularity = _compute_label_stats(
            shared_links.drop("strength"), labels, item_metrics["total"], num_nodes
        )
        if modularity > best_modularity:
            release(best_labels)
            best_labels, best_modularity = labels, modularity
        if modularity < prev_modularity + MIN_GAIN:
            break
        labels = _propagate_labels(
            shared_links, counts, strengths, item_metrics["total"], num_nodes
        )
        prev_modularity = modularity
        release(counts, strengths)
    else:
        log.warning(
            "the search for communities was stopped after %d iterations", max_iterations
        )

    community_ids = materialize(
        best_labels.groupBy("label").agg(F.min("item").alias("community"))
    )
    return best_labels.join(
        shuffled_if_many(community_ids, item_metrics["count"]), "label"
    ).select("item", "strength", "community")
