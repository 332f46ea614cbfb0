"""Exact Jaccard similarity joins that avoid an all-pairs comparison.

Sets are given as ``links``: distinct, non-null pairs of an ``item`` and one ``member`` of its set.
No set is ever collected into a single row or task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from paystrata.functions.bitmaps import bitmap_agg, overlap_upper_bound
from paystrata.functions.measures import zero_if_null
from paystrata.operators.keyed import anti_join, semi_join, top_per_group, union_all
from paystrata.operators.ordered import running_count, scan_in_order
from paystrata.operators.sizing import force_shuffle_join, repartition_by_size
from paystrata.scratch import materialize, materialize_and_measure

PAIR_COLUMNS = ["item", "other_item"]
PAIR_PROFILE_COLUMNS = [*PAIR_COLUMNS, "size", "other_size", "hubs", "other_hubs"]
# A member of more sets than this is a hub. Pairs of its sets are never fully enumerated.
HUB_DEGREE = 128
SETS_PER_LANE = 1_000
HUB_SETS_PER_LANE = 256
# Prevents floating-point error from pruning a pair that meets a bound exactly.
TOLERANCE = 1e-3


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def _with_other_prefix(rows: DataFrame, *join_keys: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in rows.columns if name not in join_keys}
    )


def _count_shared(pairs: DataFrame, links: DataFrame, size: str) -> DataFrame:
    """Return ``item, other_item, shared`` for overlapping pairs, expanding only the set with the smaller ``size``."""
    item_is_smaller = col(size) <= col(f"other_{size}")
    oriented = pairs.select(
        *PAIR_COLUMNS,
        when(item_is_smaller, col("item")).otherwise(col("other_item")).alias("walked"),
        when(item_is_smaller, col("other_item")).otherwise(col("item")).alias("probed"),
    )
    members = oriented.join(
        links.select(col("item").alias("walked"), "member"), "walked"
    )
    intersection = semi_join(
        members,
        links.select(col("item").alias("probed"), "member"),
        ["probed", "member"],
    )
    return intersection.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def _build_set_profiles(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Compute each set's size and hub count, plus a 128-bit fingerprint and a bitmap of its hubs."""
    is_hub = isnotnull("rarity")
    halves = [
        bit_xor(when(is_hub, xxhash64("member", lit(half)))).alias(half)
        for half in ("upper", "lower")
    ]
    digests = struct(*halves).alias("fingerprint"), bitmap_agg(col("rarity")).alias(
        "bitmap"
    )
    return (
        links.join(hubs, "member", "left")
        .groupBy("item")
        .agg(F.count("*").alias("size"), count_if(is_hub).alias("hubs"), *digests)
    )


def _find_non_hub_overlaps(
    links: DataFrame, profiles: DataFrame, min_shared: int, metrics: dict[str, int]
) -> DataFrame:
    """Find pairs that share a non-hub member and could reach ``min_shared``, returned in both directions.

    A non-hub member's posting list is bounded, so the cost is linear in the number of links. Each pair is
    counted only in the partition of its smaller set, which limits skew from the largest sets.
    ``metrics`` holds the number of ``links`` and of pairwise co-occurrences (``meetings``).
    """
    sets_by_size_desc = sort_array(
        collect_list(struct("size", "item", "hubs")), asc=False
    )
    with_larger_sets = (
        repartition_by_size(links.join(profiles, "item"), ["member"], metrics["links"])
        .groupBy("member")
        .agg(sets_by_size_desc.alias("sets"))
        .select(col("sets.item").alias("items"), "sets")
        .select("items", posexplode("sets").alias("earlier", "one"))
        .filter(col("earlier") > 0)
        .select("one.*", F.slice("items", 1, "earlier").alias("larger"))
    )
    pair_counts = (
        repartition_by_size(with_larger_sets, ["item"], metrics["meetings"])
        .select("item", "size", "hubs", explode("larger").alias("other_item"))
        .groupBy("item", "size", "hubs", "other_item")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") + col("hubs") >= min_shared)
        .join(_with_other_prefix(profiles), "other_item")
        .select(
            "item", "size", "hubs", "other_item", "other_size", "other_hubs", "shared"
        )
    )
    candidates = materialize(
        pair_counts.filter(col("shared") + col("other_hubs") >= min_shared)
    )
    return candidates.unionByName(
        candidates.toDF(
            "other_item", "other_size", "other_hubs", "item", "size", "hubs", "shared"
        )
    )


def _similarity_lower_bounds(
    overlaps: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Compute ``floor``, a lower bound on each item's ``count``-th best similarity, from lower bounds on ``shared``."""
    overlap = col("shared")
    pair_bounds = (
        overlaps.filter(overlap >= min_shared)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max(_jaccard(overlap)).alias("floor"))
    )
    kth_best = top_per_group(pair_bounds, ["item"], [desc("floor")], count).filter(
        col("place") == count
    )
    return materialize(kth_best.select("item", "floor"))


def _hub_postings(
    hub_links: DataFrame, profiles: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Build hub postings for the probe side (all sets) and the index side (sets that can rank on hubs alone).

    ``left`` counts a set's hubs from the current one to its most frequent. Among sets with identical hubs, a
    smaller set is always more similar, so only the smallest few are indexed. Each hub's index postings are
    salted into ``lanes`` buckets.
    """
    ranked = scan_in_order(hub_links, ["item"], ["rarity"], place=running_count()).join(
        profiles, "item"
    )
    remaining_hubs = (col("hubs") - col("place") + 1).alias("left")
    postings = materialize(
        ranked.select("member", "item", "size", "hubs", "bitmap", remaining_hubs)
    )
    index_side = semi_join(
        postings,
        top_per_group(profiles, ["hubs", "fingerprint"], ["size", "item"], count + 1),
        ["item"],
    )
    bucket_counts = materialize(
        index_side.groupBy("member").agg(
            ceil(F.count("*") / HUB_SETS_PER_LANE).alias("lanes")
        )
    )
    salt = pmod(xxhash64("item"), col("lanes"))
    probe_side, index_side = (
        rows.join(bucket_counts, "member").withColumn("lane", salt)
        for rows in (postings, index_side)
    )
    return probe_side, materialize(
        _with_other_prefix(index_side.drop("lanes"), "member", "lane")
    )


def _find_hub_candidates(
    probe_side: DataFrame, index_side: DataFrame, min_shared: int
) -> DataFrame:
    """Find pairs that match on hub and salt and whose hub-only upper bound reaches the probe side's ``floor``.

    The bound, ``best_case``, is limited by the bitmaps and by each set's remaining hubs from the rarest shared one.
    """
    positional_bound = least("left", "other_left")
    bitmap_bound = overlap_upper_bound(
        *map(col, ("bitmap", "hubs", "other_bitmap", "other_hubs"))
    )
    overlap_at_floor = (
        col("floor") / (1 + col("floor")) * (col("size") + col("other_size"))
        - TOLERANCE
    )
    min_overlap = greatest(overlap_at_floor, lit(min_shared))
    num_partitions = int(
        probe_side.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        # This join has small inputs but a high fan-out, so AQE must not coalesce its partitions by size.
        probe_side.repartition(num_partitions, "member", "lane")
        .join(index_side, ["member", "lane"])
        .filter(
            (positional_bound >= min_overlap)
            & (bitmap_bound >= min_overlap)
            & (col("item") != col("other_item"))
        )
        .select(
            *PAIR_PROFILE_COLUMNS,
            _jaccard(least(positional_bound, bitmap_bound)).alias("best_case"),
        )
    )


def _add_hub_overlaps(
    non_hub_overlaps: DataFrame,
    profiles: DataFrame,
    hub_links: DataFrame,
    count: int,
    min_shared: int,
) -> DataFrame:
    """Add shared hubs to ``shared`` for every pair that could still rank in an item's top ``count``.

    Pairs below an item's lower bound (``floor``) are pruned. Bounds are seeded from non-hub members and one
    salt bucket of the item's rarest hub, then tightened with the top candidates from all buckets. Shared hubs
    are counted only for pairs that can still reach the bound.
    """

    def with_shared_hubs(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        hub_counts = _count_shared(pairs, hub_links, "hubs").withColumnRenamed(
            "shared", "shared_hubs"
        )
        return pairs.join(hub_counts, PAIR_COLUMNS, "left").withColumn(
            "shared", col("shared") + zero_if_null("shared_hubs")
        )

    def evaluate_top_candidates(candidates: DataFrame) -> DataFrame:
        top_candidates = top_per_group(
            candidates, ["item"], [desc("best_case"), "other_item"], count
        )
        return with_shared_hubs(top_candidates.withColumn("shared", lit(0)))

    probe_side, index_side = _hub_postings(
        hub_links, profiles.filter(col("hubs") >= min_shared), count
    )
    rarest_hub_probes = probe_side.filter(col("left") == col("hubs")).withColumn(
        "floor", lit(0.0)
    )
    seed_overlaps = union_all(
        [
            non_hub_overlaps,
            materialize(
                evaluate_top_candidates(
                    _find_hub_candidates(rarest_hub_probes, index_side, min_shared)
                )
            ),
        ]
    )
    replicated_probes = (
        probe_side.join(
            _similarity_lower_bounds(seed_overlaps, count, min_shared), "item", "left"
        )
        .withColumn("floor", zero_if_null("floor"))
        .filter(
            (col("left") >= min_shared) & (col("left") / col("size") >= col("floor"))
        )
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    )
    candidates = _find_hub_candidates(
        replicated_probes, index_side, min_shared
    ).groupBy(*PAIR_PROFILE_COLUMNS)
    candidates = materialize(candidates.agg(F.max("best_case").alias("best_case")))
    lower_bounds = _similarity_lower_bounds(
        union_all([seed_overlaps, evaluate_top_candidates(candidates)]),
        count,
        min_shared,
    )

    upper_bound = _jaccard(col("shared") + least("hubs", "other_hubs"))
    return with_shared_hubs(
        union_all([non_hub_overlaps.withColumn("best_case", upper_bound), candidates])
        .join(lower_bounds, "item", "left")
        .filter(col("best_case") >= zero_if_null("floor"))
        .groupBy(*PAIR_PROFILE_COLUMNS)
        .agg(zero_if_null(F.max("shared")).alias("shared"))
    )


def nearest_sets(
    links: DataFrame, count: int, min_shared: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Find each item's ``count`` most similar items among those sharing at least ``min_shared`` members.

    Returns ``item, place, other_item, shared, similarity``, with ties broken by the lower id. Hubs count
    like any other member, but are handled with bounds and lookups instead of enumerating all their pairs.
    """
    links = materialize(links)
    is_hub = col("count") > hub_degree
    non_hub_degree = when(~is_hub, col("count"))
    degrees, metrics = materialize_and_measure(
        links.groupBy("member").count(),
        hubs=count_if(is_hub),
        links=zero_if_null(F.sum(non_hub_degree)),
        meetings=zero_if_null(
            F.sum(shiftright(non_hub_degree * (non_hub_degree - 1), 1))
        ),
    )
    hub_members = materialize(degrees.filter(is_hub))
    hubs = scan_in_order(
        hub_members, [], ["count", "member"], rarity=running_count()
    ).drop("count")
    profiles = materialize(_build_set_profiles(links, hubs))
    overlaps = _find_non_hub_overlaps(
        anti_join(links, hub_members, ["member"]), profiles, min_shared, metrics
    )
    if metrics["hubs"]:
        overlaps = _add_hub_overlaps(
            overlaps,
            profiles,
            materialize(links.join(hubs, "member")),
            count,
            min_shared,
        )
    scored = overlaps.filter(col("shared") >= min_shared).select(
        *PAIR_COLUMNS, "shared", _jaccard(col("shared")).alias("similarity")
    )
    top_matches = top_per_group(
        scored, ["item"], [desc("similarity"), "other_item"], count
    )
    return top_matches.select("item", "place", "other_item", "shared", "similarity")


def _ceil_fraction(share: Fraction, amount: Column) -> Column:
    """Return ``ceil(share * amount)``."""
    return ceil(amount * share.numerator / share.denominator)


def _rank_members_by_frequency(links: DataFrame) -> DataFrame:
    """Add ``after``, the number of members that follow this one when its set is sorted by ascending frequency."""
    frequencies = materialize(
        links.groupBy("member").agg(F.count("*").alias("frequency"))
    )
    ranked = scan_in_order(
        links.join(frequencies, "member"),
        ["item"],
        ["frequency", "member"],
        place=running_count(),
    )
    return ranked.select(
        "item", "size", "member", (col("size") - col("place")).alias("after")
    )


def _prefix_candidates(
    ranked: DataFrame, bitmaps: DataFrame, threshold: Fraction, sets_per_lane: int
) -> DataFrame:
    """Find candidate pairs whose prefixes share two members, early enough to still reach the threshold.

    If two sets share k members, the second of these in any common order has k - 2 more after it in
    both. This excludes the most frequent members, which would otherwise produce a near cross join.
    Pairs whose ``bitmaps`` differ too much are pruned in the join stage, before they are shuffled.
    """
    overlap_ratio = threshold / (1 + threshold)
    probe_prefixes = ranked.filter(
        col("after") + 2 >= _ceil_fraction(threshold, col("size"))
    )
    index_prefixes = ranked.filter(
        col("after") + 2 >= _ceil_fraction(2 * overlap_ratio, col("size"))
    )

    bucket_counts = materialize(
        index_prefixes.groupBy("member").agg(
            ceil(F.count("*") / sets_per_lane).alias("lanes")
        )
    )
    probe_side = probe_prefixes.join(bucket_counts, "member").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    index_side = index_prefixes.join(bucket_counts, "member").withColumn(
        "lane", pmod(xxhash64("item"), col("lanes"))
    )
    probe_side, index_side = (
        rows.join(bitmaps, "item") for rows in (probe_side, index_side)
    )

    bitmap_bound = overlap_upper_bound(
        *map(col, ("bitmap", "size", "other_bitmap", "other_size"))
    )
    min_overlap = _ceil_fraction(overlap_ratio, col("size") + col("other_size"))
    same_size = col("other_size") == col("size")
    other_is_smaller = (col("other_size") < col("size")) | (
        same_size & (col("other_item") < col("item"))
    )
    return (
        probe_side.join(
            _with_other_prefix(index_side, "member", "lane"), ["member", "lane"]
        )
        .filter(
            other_is_smaller
            & (col("other_size") >= min_overlap)
            & (least("after", "other_after") + 2 >= min_overlap)
        )
        .filter(bitmap_bound >= min_overlap)
        .groupBy(*PAIR_COLUMNS, "size", "other_size")
        .agg(F.count("*").alias("meetings"))
        .filter(col("meetings") >= least(min_overlap, lit(2)))
    )


def similar_sets(
    links: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    sets_per_lane: int = SETS_PER_LANE,
) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` members each and a similarity of at least ``threshold``.

    Returns ``item, other_item, shared, similarity`` with ``item < other_item``. Candidates come from
    prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
    and a bitmap bound, neither of which has false negatives, and are then verified exactly.
    """
    links = materialize(links)
    sets = links.groupBy("item").agg(
        F.count("*").alias("size"), bitmap_agg(xxhash64("member")).alias("bitmap")
    )
    sets = materialize(sets.filter(col("size") >= min_size))
    ranked = materialize(
        _rank_members_by_frequency(links.join(sets.drop("bitmap"), "item"))
    )
    candidates = materialize(
        _prefix_candidates(ranked, sets.drop("size"), threshold, sets_per_lane)
    )
    candidate_links = semi_join(
        ranked,
        candidates.select(explode(array(*PAIR_COLUMNS)).alias("item")).distinct(),
        ["item"],
    )
    overlap = col("shared")
    union_size = col("size") + col("other_size") - overlap
    return (
        # Sorted links compress so well that the planner would otherwise broadcast millions of them.
        candidates.join(
            _count_shared(candidates, force_shuffle_join(candidate_links), "size"),
            PAIR_COLUMNS,
        )
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select(
            least(*PAIR_COLUMNS).alias("item"),
            greatest(*PAIR_COLUMNS).alias("other_item"),
            "shared",
            _jaccard(overlap).alias("similarity"),
        )
    )
