"""Prefix filtering: find cross-cluster pairs of token sets that could reach a Jaccard threshold.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). All bounds are
exact, so there are no false negatives. Known clusters tighten the bounds: a token that occurs in only one
cluster cannot contribute to a cross-cluster overlap, and pairs within a cluster can be skipped.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from paystrata.functions.bitmaps import bitmap_agg, overlap_upper_bound

SETS_PER_LANE = 64
# Prevents floating-point rounding from rejecting a pair that meets a bound exactly.
EPSILON = 1e-6

Materialiser = Callable[[DataFrame], DataFrame]


def has_multiple_values(name: str) -> Column:
    """Return an aggregate, aliased ``mixed``, that is true if the column has more than one distinct value."""
    return (F.min(name) != F.max(name)).alias("mixed")


def _min_overlap(threshold: float, size: Column, other_size: Column) -> Column:
    return threshold / (1 + threshold) * (size + other_size) - EPSILON


def with_prefixes(
    token_sets: DataFrame, threshold: float, store: Materialiser
) -> DataFrame:
    """Compute prefixes for the sets that share enough tokens with other clusters to reach ``threshold``.

    ``token_sets`` has ``text_id``, ``root``, ``size`` and ``tokens``. In the result, ``shared`` counts a set's
    tokens that also occur in another cluster, ``bitmap`` is their bitmap signature, and ``prefix`` lists the
    rarest of them. Any matching set must contain at least one prefix token.
    """
    postings = token_sets.select(
        "text_id", xxhash64("root").alias("class"), explode("tokens").alias("token")
    )
    token_stats = postings.groupBy("token").agg(
        count("*").alias("sets"), has_multiple_values("class")
    )
    prefix_length = col("shared") - ceil(threshold * col("size") - EPSILON) + 1
    return (
        postings.drop("class")
        .join(store(token_stats.filter("mixed").drop("mixed")), "token")
        .groupBy("text_id")
        .agg(
            count("*").alias("shared"),
            bitmap_agg(col("token")).alias("bitmap"),
            sort_array(collect_list(struct("sets", "token")))["token"].alias("prefix"),
        )
        .join(token_sets.drop("tokens"), "text_id")
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice("prefix", 1, prefix_length.cast("int")))
    )


def _candidate_postings(
    token_sets: DataFrame, threshold: float, max_salts: int, store: Materialiser
) -> DataFrame:
    """Index each ``set`` by prefix token, dropping postings that cannot match even the token's smallest set.

    ``reach`` is the upper bound on a set's overlap with another if ``token`` is their rarest common token.
    ``seeks`` flags the probe side of the self-join: the sets outside the token's largest cluster.
    """

    def get_salt_count(num_sets: Column) -> Column:
        return least(ceil(num_sets / SETS_PER_LANE), lit(max_salts))

    postings = token_sets.select(
        "text_id",
        "root",
        "size",
        "shared",
        posexplode("prefix").alias("place", "token"),
    )
    per_cluster = postings.groupBy("token", "root").agg(
        count("*").alias("sets"), F.min("size").alias("smallest")
    )
    per_token = per_cluster.groupBy("token").agg(
        count("*").alias("classes"),
        F.max(struct("sets", "root"))["root"].alias("largest_class"),
        F.min("smallest").alias("smallest"),
        get_salt_count(F.sum("sets") - F.max("sets")).alias("seeker_lanes"),
        get_salt_count(F.sum("sets")).alias("partner_lanes"),
    )
    max_overlap = col("shared") - col("place")
    is_probe = col("root") != col("largest_class")
    set_struct = struct(
        "text_id",
        "root",
        "size",
        "shared",
        "bitmap",
        max_overlap.alias("reach"),
        is_probe.alias("seeks"),
    )
    return store(
        postings.join(store(per_token.filter(col("classes") > 1)), "token")
        .filter(max_overlap >= _min_overlap(threshold, col("size"), col("smallest")))
        .join(token_sets.select("text_id", "bitmap"), "text_id")
        .select("token", "seeker_lanes", "partner_lanes", set_struct.alias("set"))
    )


def _replicate_to_grid(postings: DataFrame, side: str, other_side: str) -> DataFrame:
    """Salt each set on its own ``side`` and replicate it to all salts of the other, so each pair joins in one cell."""
    own_salt = pmod(xxhash64("set.text_id"), f"{side}_lanes").alias(f"{side}_lane")
    other_salts = explode(sequence(lit(0), col(f"{other_side}_lanes") - 1)).alias(
        f"{other_side}_lane"
    )
    return postings.select("token", own_salt, other_salts, col("set").alias(side))


def find_candidate_pairs(
    token_sets: DataFrame, threshold: float, store: Materialiser
) -> DataFrame:
    """Return candidate pairs (``one``, ``other``) from ``with_prefixes`` output, with their roots and ``margin``.

    ``margin`` is the overlap upper bound minus the required overlap. A pair appears once per prefix token it
    joins on. To limit skew, a frequent token is salted over a grid of up to about one cell per shuffle partition.
    """
    num_partitions = int(
        token_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    postings = _candidate_postings(
        token_sets, threshold, math.isqrt(num_partitions) + 1, store
    )
    salt_cols = ["seeker_lane", "partner_lane"]
    probe_side = _replicate_to_grid(postings.filter("set.seeks"), "seeker", "partner")
    left, right = col("seeker"), col("partner")
    max_overlap = least(
        left.reach,
        right.reach,
        overlap_upper_bound(left.bitmap, left.shared, right.bitmap, right.shared),
    )
    margin = max_overlap - _min_overlap(threshold, left.size, right.size)
    return (
        # This join has a small input but can fan out heavily, so AQE must not coalesce its partitions by size.
        probe_side.repartition(num_partitions, "token", *salt_cols)
        .join(_replicate_to_grid(postings, "partner", "seeker"), ["token", *salt_cols])
        .filter(
            (left.root != right.root)
            & (~right.seeks | (left.text_id < right.text_id))
            & (margin >= 0)
        )
        .select(left.text_id, right.text_id, left.root, right.root, margin)
        .toDF("one", "other", "one_root", "other_root", "margin")
    )
