import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    sequence,
    transform,
)

from paystrata.llm import near_duplicates, prefix_filter
from paystrata.llm.bagminhash import Bags, compute_signatures, weighted_jaccard
from paystrata.llm.corpus import content_hash
from paystrata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import get_query_plan, values


def bag(text: str) -> Counter:
    words = split_words(text.lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def multiset_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    bags, labels = [bag(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and multiset_jaccard(bags[i], bags[j]) >= 0.8:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return list(enumerate(labels))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


PAIRS = [
    ("a " * 1004, "a " * 304),
    ("a b " * 40 + generate_text(1, 30), "a b " * 13 + generate_text(1, 30).upper()),
    (generate_text(2, 300), generate_text(2, 240)),
    ("one two", "one two"),
    ("one two", "one two three"),
]


@pytest.mark.parametrize("pair", PAIRS, ids=range(len(PAIRS)))
def test_signature_match_rate_estimates_weighted_jaccard(pair):
    similarity = multiset_jaccard(*map(bag, pair))
    num_hashes = 8192
    left, right = compute_signatures(Bags.of(pa.array(pair), 5), num_hashes)
    assert abs((left == right).mean() - similarity) <= 4 * np.sqrt(
        similarity * (1 - similarity) / num_hashes
    )
    assert weighted_jaccard(
        *[Bags.of(pa.array([text]), 5) for text in pair]
    ).tolist() == [similarity]


def test_signatures_are_independent_of_batching():
    texts = ["", *(text for pair in PAIRS for text in pair), " "]
    unbatched = np.vstack(
        [compute_signatures(Bags.of(pa.array([text]), 5), 192) for text in texts]
    )
    assert (compute_signatures(Bags.of(pa.array(texts), 5), 192) == unbatched).all()


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    passage = generate_text("passage", 100)
    texts = [generate_text(i, rng.randint(1, 200)) for i in range(40)]
    texts += [
        apply_random_edits(generate_text("family", 200), rng.randint(0, 9), rng)
        for _ in range(50)
    ]
    texts += [
        f"{passage} {generate_text(('tail', i), rng.randint(8, 60))}" for i in range(40)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += ["again " * repeats for repeats in (5, 6, 84, 104, 105, 131, 400)]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    sizes = Counter(class_id for _, class_id in expected)
    clusters_df = near_duplicate_classes(
        create_documents_df(spark, enumerate(texts)).repartition(3)
    )
    assert values(clusters_df.drop("text_id")) == [
        (doc_id, class_id, sizes[class_id], doc_id == class_id)
        for doc_id, class_id in expected
    ]


def test_finds_pairs_that_do_not_match_bucket_representative(spark):
    """When nearly all texts share one LSH bucket, only the exact matching step can link the pairs."""
    passage = generate_text("passage", 104)
    config = SimilarityConfig(bands=1, band_rows=1)
    texts = [
        f"{passage} {generate_text(pair_id, num_words)}"
        for pair_id in range(40)
        for num_words in (60, 100 + pair_id % 2)
    ]
    buckets = config.buckets(pa.array(texts)).to_pylist()
    hot_bucket_texts = [
        text
        for text, bucket in zip(texts, buckets)
        if bucket == max(buckets, key=buckets.count)
    ]
    expected = brute_force_clusters(hot_bucket_texts)
    assert (
        1
        < sum(doc_id != class_id for doc_id, class_id in expected)
        < len(hot_bucket_texts) // 2
    )
    clusters_df = near_duplicate_classes(
        create_documents_df(spark, enumerate(hot_bucket_texts)), config
    )
    assert values(clusters_df, "doc_id", "class_id") == expected


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification round."""
    counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return counts


def test_variants_just_below_threshold_cluster_exactly_with_few_comparisons(
    spark, compared, monkeypatch
):
    """Without the original text to link the variants, only those of the 45,000 pairs with nearly aligned edits match."""
    monkeypatch.setattr(near_duplicates, "FEW_PAIRS_PER_TEXT", 0)
    monkeypatch.setattr(prefix_filter, "SETS_PER_LANE", 50)
    rng = random.Random(1)
    prefix = generate_text("opening", 5)
    suffix = generate_text("closing", 5)
    texts = [
        f"{prefix} {apply_random_edits(generate_text('family', 140), 3, rng)} {suffix}"
        for _ in range(300)
    ]
    clusters_df = near_duplicate_classes(create_documents_df(spark, enumerate(texts)))
    assert values(clusters_df, "doc_id", "class_id") == brute_force_clusters(texts)
    assert len(compared) > 2 and sum(compared[1:]) < 3 * len(texts)


def test_large_clusters_and_shared_passage_need_few_comparisons(spark, compared):
    """Checking all pairs within the three groups would take 13 million comparisons."""
    unique_words = array_join(
        transform(sequence(lit(1), lit(15)), lambda n: concat_ws("-", "id", n)), " "
    )
    templates = array(
        lit(generate_text(1, 60)),
        concat(lit(generate_text(2, 60)), "id"),
        concat(lit(generate_text(3, 60)), unique_words),
    )
    docs_df = spark.range(9000).select(
        col("id").alias("doc_id"), templates[(col("id") % 3).cast("int")].alias("text")
    )
    sizes_df = (
        near_duplicate_classes(docs_df).filter("kept").groupBy("class_size").count()
    )
    assert values(sizes_df) == [(1, 3000), (3000, 2)]
    assert sum(compared) < 30_000


def test_deduplicates_before_join_when_ids_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = session.range(3000).select((col("id") % 3).cast("string").alias("text"))
    ids_df = session.range(2).select(
        content_hash(col("id").cast("string")).alias("text_id")
    )
    texts_df = near_duplicates._get_distinct_texts(docs_df, ids_df, store=lambda df: df)
    assert get_query_plan(texts_df).index("LeftSemi") < get_query_plan(texts_df).index(
        "Aggregate"
    )
    assert values(texts_df, "text") == [("0",), ("1",)]


def test_keeps_one_full_row_per_cluster_for_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    duplicates = [
        (20, f"{LONG_TEXT} and more", "en", "a"),
        (None, generate_text(6), "en", "a"),
        (21, generate_text("first", lang="de")),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(
        deduplicated_df, "doc_id", "text", "lang", "source"
    ) == to_sorted_tuples({row for row in EDGE_CASE_ROWS if row[0] != 2})


def test_empty_input_returns_no_clusters(no_docs):
    assert near_duplicate_classes(no_docs).collect() == []
