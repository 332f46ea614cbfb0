"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. The remaining texts are assigned to LSH buckets by their banded BagMinHash
signatures, and every match is verified against the exact overlap of the two shingle multisets. A bucket may hold
a third of the corpus, so its pairs are never enumerated:

1. Each text is compared with the leaders of its buckets, and the matches are clustered by connected components.
   The leader is the member with the most collisions, which in a group of edited copies is the original.
2. A bucket is resolved once all its non-leaders are in the same cluster. The members of the remaining
   buckets go through an exact prefix filter, which generates only cross-cluster candidate pairs that can
   still reach the threshold.

The result is the same as verifying all pairs in every bucket, with no cap on bucket size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    min_by,
    size,
    struct,
    to_json,
    xxhash64,
)

from paystrata.llm.bagminhash import (
    Bags,
    hash_bands,
    compute_signatures,
    weighted_jaccard,
)
from paystrata.llm.corpus import content_hash, doc_id, sanitised_text, row_struct
from paystrata.llm.prefix_filter import (
    Materialiser,
    has_multiple_values,
    find_candidate_pairs,
    with_prefixes,
)
from paystrata.llm.workers import make_batch_udf, to_list_array
from paystrata.operators.components import connected_components
from paystrata.operators.keyed import semi_join, last_per_key
from paystrata.scratch import materialize, workspace

# Broadcast up to this many 16-byte ids. Above that, fall back to a shuffle join.
MAX_BROADCAST_IDS = 1_000_000
SLICE_BYTES = 1 << 19
FEW_PAIRS_PER_TEXT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. Texts match if their ``shingle_words``-word shingles reach ``threshold`` similarity.

    A pair at similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``: by default
    6 in 100,000 at 0.8 and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def buckets(self, texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, self.shingle_words)
        band_hashes = hash_bands(
            compute_signatures(bags, self.bands * self.band_rows), self.bands
        )
        return to_list_array(
            band_hashes[bags.sizes > 0].ravel(), self.bands * (bags.sizes > 0)
        )

    def tokens(self, texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, self.shingle_words)
        return to_list_array(bags.tokens().view(np.int64), bags.sizes)

    def between(self, left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            weighted_jaccard(
                Bags.of(left, self.shingle_words), Bags.of(right, self.shingle_words)
            )
        )


def _text_id() -> Column:
    return content_hash(sanitised_text()).alias("text_id")


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _find_bucket_collisions(bucketed: DataFrame, store: Materialiser) -> DataFrame:
    """Return ``bucket`` and ``text_id`` for buckets with multiple texts, with each text's total ``collisions``.

    ``is_first`` flags one row per text. Here and below, per-bucket aggregates are materialized before the join
    so that adaptive query execution can split a skewed bucket.
    """
    memberships = bucketed.dropDuplicates(["text_id"]).select(
        "text_id", explode("buckets").alias("bucket")
    )
    shared_buckets = store(
        memberships.groupBy("bucket").count().filter(col("count") > 1)
    )
    text_window = Window.partitionBy("text_id")
    collisions = F.sum(col("count") - 1).over(text_window).alias("collisions")
    is_first = (col("bucket") == F.min("bucket").over(text_window)).alias("is_first")
    return store(
        memberships.join(shared_buckets, "bucket").select(
            "bucket", "text_id", collisions, is_first
        )
    )


def _pair_with_bucket_leaders(members: DataFrame, store: Materialiser) -> DataFrame:
    """Return ``bucket``, its ``leader`` and the ``text_id`` of each non-leader member."""
    leader = F.max(struct("collisions", "text_id"))["text_id"]
    leaders = store(members.groupBy("bucket").agg(leader.alias("leader")))
    return store(
        members.select("bucket", "text_id")
        .join(leaders, "bucket")
        .filter(col("text_id") != col("leader"))
    )


def _get_distinct_texts(
    docs: DataFrame, ids: DataFrame, store: Materialiser
) -> DataFrame:
    """Return one ``text_id`` and ``text`` row for each of ``ids``. Both branches deduplicate before shuffling texts."""
    texts = docs.select(_text_id(), sanitised_text().alias("text"))
    if ids.count() <= MAX_BROADCAST_IDS:
        return store(
            texts.join(broadcast(ids), "text_id", "left_semi").dropDuplicates(
                ["text_id"]
            )
        )
    return store(semi_join(texts.dropDuplicates(["text_id"]), ids, ["text_id"]))


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the ``pairs`` (``one``, ``other``) that reach the threshold. Partitioning by ``other`` avoids hot keys."""
    jaccard_udf = make_batch_udf(
        pairs.sparkSession, similarity.between, "double", SLICE_BYTES
    )
    with_texts = pairs.join(texts.toDF("one", "one_text"), "one").join(
        texts.toDF("other", "other_text"), "other"
    )
    return with_texts.filter(
        jaccard_udf("one_text", "other_text") >= similarity.threshold
    ).select(*pairs.columns)


def _with_root(
    rows: DataFrame, components: DataFrame, node_col: str = "text_id"
) -> DataFrame:
    """Set ``root`` to the component root of the node in ``node_col``, or to the node itself if it has no edges."""
    joined = rows.join(components.toDF(node_col, "found"), node_col, "left")
    return joined.withColumn("root", coalesce("found", node_col)).drop("found")


def _find_unresolved_texts(
    non_leaders: DataFrame, components: DataFrame, store: Materialiser
) -> DataFrame:
    """Return ``text_id`` and ``root`` of non-leaders that share a bucket with a non-leader from another cluster."""
    with_roots = store(_with_root(non_leaders.drop("leader"), components))
    unresolved_buckets = store(
        with_roots.groupBy("bucket").agg(has_multiple_values("root")).filter("mixed")
    )
    return store(
        semi_join(with_roots, unresolved_buckets, ["bucket"])
        .select("text_id", "root")
        .distinct()
    )


def _iter_component_merges(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materialiser,
) -> Iterator[DataFrame]:
    """Yield root mappings that merge the clusters of matching unresolved texts. They must be applied in order.

    While there are many candidate pairs, only the best one per text is verified. This merges a dense group
    into one cluster and eliminates its other pairs. Once a round fails to halve the candidates, all are verified.
    """
    if unresolved.isEmpty():
        return
    tokens_udf = make_batch_udf(
        texts.sparkSession, similarity.tokens, "array<long>", SLICE_BYTES
    )
    sets = unresolved.join(texts, "text_id").select(
        "text_id", "root", tokens_udf("text").alias("tokens")
    )
    sets = store(
        with_prefixes(
            store(sets.withColumn("size", size("tokens"))), similarity.threshold, store
        )
    )
    verify_all_limit = FEW_PAIRS_PER_TEXT * sets.count()
    pair_count = math.inf
    is_last = False
    while not is_last:
        candidates = find_candidate_pairs(sets, similarity.threshold, store)
        prev_count, (pair_count,) = (
            pair_count,
            candidates.agg(approx_count_distinct(xxhash64("one", "other"))).first(),
        )
        if not pair_count:
            return
        is_last = pair_count <= verify_all_limit or pair_count > prev_count / 2
        pairs = (
            candidates.drop("margin").distinct()
            if is_last
            else last_per_key(candidates, ["one"], ["margin"])
        )
        components = connected_components(
            _verified(store(pairs), texts, similarity), "one_root", "other_root"
        )
        if not components.isEmpty():
            yield components
            sets = sets if is_last else store(_with_root(sets, components, "root"))


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents and return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``text_id``.

    A cluster is a connected component of matching texts. ``kept`` flags its lowest-id document, whose id is
    the ``class_id``; ``class_size`` counts input rows. Words are compared in lower case, and a text shorter
    than a shingle is treated as a single shingle.

    Null text is treated as empty, and a text without words matches only its exact duplicates. Rows with the same
    id and text produce one row, while rows that share only an id are clustered independently. Null ids sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    buckets_udf = make_batch_udf(
        docs.sparkSession, similarity.buckets, "array<long>", SLICE_BYTES
    )
    with workspace() as store:
        bucketed = store(
            docs.select(
                doc_id(), _text_id(), buckets_udf(sanitised_text()).alias("buckets")
            )
        )
        collisions = _find_bucket_collisions(bucketed.drop("doc_id"), store)
        non_leaders = _pair_with_bucket_leaders(collisions, store)
        texts = _get_distinct_texts(
            docs, collisions.filter("is_first").select("text_id"), store
        )
        leader_pairs = store(
            non_leaders.select("leader", "text_id").toDF("one", "other").distinct()
        )
        components = connected_components(
            _verified(leader_pairs, texts, similarity), "one", "other"
        )
        members = _with_root(bucketed.groupBy("doc_id", "text_id").count(), components)
        for root_mapping in _iter_component_merges(
            _find_unresolved_texts(non_leaders, components, store),
            texts,
            similarity,
            store,
        ):
            members = _with_root(members, root_mapping, "root")
        members = materialize(members)
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_id")
    clusters = materialize(
        members.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.sum("count").alias("class_size")
        )
    )
    class_id = col("first.doc_id").alias("class_id")
    is_kept = (sort_key == col("first")).alias("kept")
    return members.join(clusters, "root").select(
        "doc_id", class_id, "class_size", is_kept, "text_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``near_duplicate_classes``.

    Ties between rows with the same id and text are broken by the lowest hash of the other columns.
    """
    duplicates = materialize(
        near_duplicate_classes(docs, similarity)
        .filter(col("class_size") > 1)
        .groupBy("text_id")
        .agg(F.max("kept").alias("has_keeper"), F.min("class_id").alias("keeper"))
    )
    flagged = docs.select(row_struct(), doc_id(), _text_id()).join(
        _broadcast_if_small(duplicates), "text_id", "left"
    )
    representatives = (
        flagged.filter(col("has_keeper") & col("doc_id").eqNullSafe(col("keeper")))
        .groupBy("text_id")
        .agg(
            min_by("row", xxhash64(to_json(col("row").dropFields("text")))).alias("row")
        )
    )
    return (
        flagged.filter(isnull("has_keeper"))
        .select("row")
        .union(representatives.select("row"))
        .select("row.*")
    )
