import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc, lit

from paystrata.llm.mixing import cyclic_weights, plan_mix
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    split_words,
)
from tests.rows import create_df, get_query_plan, values

# Sources are sorted by code point, with null last.
WEIGHTS = {"B": 5, "a": 2, "hot": 1, "tiny": 5, "é": 2, None: 1}
DOCUMENTS_PER_SOURCE = {"B": 30, "a": 40, "hot": 150, "tiny": 3, "é": 16, None: 25}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = [
        name for name, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    return create_documents_df(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 40), "en", name)
            for doc_id, name in enumerate(sources)
        ],
    )


def compute_redistributed_targets(sizes: dict) -> dict:
    capped = {}
    while True:
        per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            WEIGHTS[name] for name in sizes.keys() - capped
        )
        over_cap = {
            name: 3 * size
            for name, size in sizes.items()
            if WEIGHTS[name] * per_weight > 3 * size
        }
        if over_cap.keys() <= capped.keys():
            return {
                name: capped.get(name, WEIGHTS[name] * per_weight) for name in sizes
            }
        capped |= over_cap


def simulate_mixing_order(queues: dict, targets: dict) -> list[int]:
    """Return document ids in weighted fair queueing order, stopping when the next would exceed the budget."""
    candidates = []
    for name, queue in queues.items():
        cumulative_size = 0
        for row in queue * 3:
            if cumulative_size < targets[name]:
                cumulative_size += row.size
                candidates.append(
                    (cumulative_size / WEIGHTS[name], name, row.doc_id, row.size)
                )
    scheduled_ids = []
    remaining_budget = sum(row.size for queue in queues.values() for row in queue)
    for _, _, doc_id, size in to_sorted_tuples(candidates):
        remaining_budget -= size
        if remaining_budget >= 0:
            scheduled_ids.append(doc_id)
    return scheduled_ids


def test_mix_matches_sequential_weighted_fair_queueing(docs, tiny_slices):
    mix = plan_mix(docs, cyclic_weights(docs, (5, 2, 1)))
    queues = defaultdict(list)
    for row in mix.sized.orderBy("ticket").collect():
        queues[row.source].append(row)
    targets = compute_redistributed_targets(
        {name: sum(row.size for row in queue) for name, queue in queues.items()}
    )
    expected_order = simulate_mixing_order(queues, targets)
    shares = mix.shares().collect()

    assert {row.source: row.target for row in shares} == pytest.approx(targets)
    assert [
        row.doc_id for row in mix.schedule.orderBy("served").collect()
    ] == expected_order
    assert {row.doc_id: row.copies for row in shares if row.copies} == Counter(
        expected_order
    )
    assert Counter(row.doc_id for row in mix.take(docs).collect()) == Counter(
        expected_order
    )
    assert all(
        abs(sum(row.taken for row in shares if row.source == name) - targets[name])
        <= 40
        for name in targets
    )
    assert max(row.copies for row in shares) == 3

    repartitioned_mix = plan_mix(
        docs.orderBy(desc("doc_id")).repartition(5), cyclic_weights(docs, (5, 2, 1))
    )
    assert values(repartitioned_mix.shares()) == to_sorted_tuples(shares)


def test_supports_custom_sizes_weights_and_budget(spark, docs):
    weights = create_df(
        spark,
        "source string, weight double",
        [("a", 1.0), ("hot", 3.0), ("B", 0.0), ("absent", 9.0)],
    )
    sampled = plan_mix(docs, weights, share=0.5, size=lit(1)).take(docs)
    assert values(sampled.groupBy("source").count()) == [("a", 33), ("hot", 99)]
    assert "Python" not in get_query_plan(
        sampled
    ) and "hashpartitioning" not in get_query_plan(sampled)


def test_handles_edge_case_rows(odd_docs):
    mix = plan_mix(odd_docs, cyclic_weights(odd_docs, (5, 2, 1)))
    shares = mix.shares().collect()
    sampled = mix.take(odd_docs)
    assert to_sorted_tuples(row[:2] for row in shares) == to_sorted_tuples(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert all(row.taken == 3 * row.size for row in shares if row.source != "b")
    assert sampled.dtypes == odd_docs.dtypes and sampled.count() == sum(
        row.copies for row in shares
    )


def test_empty_input_or_null_text_returns_empty_mix(spark, no_docs):
    assert plan_mix(no_docs, cyclic_weights(no_docs, (1,))).shares().collect() == []
    null_text_docs = create_documents_df(spark, [(1, None)])
    assert values(
        plan_mix(null_text_docs, cyclic_weights(null_text_docs, (1,))).shares()
    ) == [(1, 0, 0, 0.0, 0, 0, "web")]
