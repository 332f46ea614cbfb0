"""Check set similarity and graph operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from paystrata.operators import components, overlap
from paystrata.operators.communities import find_communities
from paystrata.operators.components import connected_components
from paystrata.operators.overlap import nearest_sets, similar_sets
from paystrata.operators.pagerank import pagerank
from paystrata.reports import queries
from tests.comparison import connect
from tests.rows import create_df, values


def generate_random_sets(seed: int) -> dict[int, set[int]]:
    """Generate sets of varying size, including duplicate sets, from a few very frequent and many rare members."""
    rng, sets = random.Random(seed), {}
    for item in range(-5, 55):
        frequent_members = {member for member in range(6) if rng.random() < 0.8}
        sets[item] = frequent_members.union(
            rng.sample(range(6, 40), rng.choice([0, 1, 3, 9]))
        )
    sets |= {60: sets[1], 61: sets[1], 62: set(range(40)), 63: {99}, 64: {99}}
    return {item: members for item, members in sets.items() if members}


def create_edges_df(spark, sets: dict[int, set[int]]):
    return create_df(
        spark,
        "item bigint, member bigint",
        [(item, member) for item in sets for member in sets[item]],
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_top_four_neighbours(sets: dict[int, set[int]]) -> list[tuple]:
    expected = []
    for item, members in sorted(sets.items()):
        candidates = [
            other for other in sets if other != item and len(members & sets[other]) >= 3
        ]
        candidates.sort(key=lambda other: (-jaccard(members, sets[other]), other))
        expected += [
            (
                item,
                rank,
                other,
                len(members & sets[other]),
                jaccard(members, sets[other]),
            )
            for rank, other in enumerate(candidates[:4], start=1)
        ]
    return expected


@pytest.mark.parametrize("hub_degree", [1000, 20, 6, 0])
def test_nearest_sets_match_brute_force_for_any_hub_threshold(spark, hub_degree):
    sets = generate_random_sets(hub_degree)
    assert values(
        nearest_sets(create_edges_df(spark, sets), 4, 3, hub_degree)
    ) == brute_force_top_four_neighbours(sets)


@pytest.mark.parametrize(("hubs", "most_counted"), [(40, 20), (600, 100)])
def test_nearest_sets_are_exact_and_prune_pairs_with_distinct_hub_sets(
    spark, monkeypatch, hubs, most_counted
):
    """The 600-hub case exceeds the number of bits in the bitmap."""
    pair_counts = []
    original_count_shared = overlap._count_shared

    def count_shared_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_count_shared(pairs_df, *args)

    monkeypatch.setattr(overlap, "_count_shared", count_shared_spy)
    monkeypatch.setattr(overlap, "HUB_SETS_PER_LANE", 8)
    rng = random.Random(hubs)
    sets = {item: set(rng.sample(range(hubs), 20)) for item in range(300)}
    assert values(
        nearest_sets(create_edges_df(spark, sets), 4, 3, hub_degree=3)
    ) == brute_force_top_four_neighbours(sets)
    assert sum(pair_counts) < most_counted * len(sets)


def test_members_shared_by_all_sets_do_not_cause_quadratic_join(spark):
    """A naive self-join on member would produce 30 billion rows."""
    edges_df = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(-1L, -2L, -3L, id)) AS member"
    )
    neighbour_counts_df = (
        nearest_sets(edges_df, 2, 3).groupBy("other_item", "similarity").count()
    )
    assert values(neighbour_counts_df) == [
        (0, 0.6, 99_999),
        (1, 0.6, 99_999),
        (2, 0.6, 2),
    ]


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(1, 2), 1), (Fraction(1, 3), 6), (Fraction(1), 2)],
)
def test_similar_sets_match_brute_force(spark, tiny_slices, threshold, min_size):
    sets = generate_random_sets(min_size)
    eligible_items = sorted(item for item in sets if len(sets[item]) >= min_size)
    expected = [
        (left, right, len(sets[left] & sets[right]), jaccard(sets[left], sets[right]))
        for left, right in combinations(eligible_items, 2)
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]
    assert (
        expected
        and values(
            similar_sets(
                create_edges_df(spark, sets), threshold, min_size, sets_per_lane=4
            )
        )
        == expected
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = random.Random(0).sample(range(-50, 5000), 600)
    chain = nodes[:300]
    star = nodes[300:590]
    cycle = nodes[590:]
    edges = [
        *pairwise(chain),
        *[(star[0], node) for node in star],
        *pairwise([*cycle, cycle[0]]),
        (9000, 9000),
    ]
    expected = sorted(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )
    assert (
        values(
            connected_components(
                create_df(spark, "a bigint, b bigint", edges), "a", "b"
            )
        )
        == expected
    )


def test_connected_components_match_union_find_on_random_graph(spark):
    rng, groups = random.Random(1), {node: {node} for node in range(400)}
    edges = [tuple(rng.choices(range(400), k=2)) for _ in range(260)]
    for source, target in edges:
        merged = groups[source] | groups[target]
        groups |= dict.fromkeys(merged, merged)
    edges_df = create_df(
        spark, "a bigint, b bigint", [*edges, *edges[:50], (None, 3), (None, None)]
    )
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert values(connected_components(edges_df, "a", "b")) == expected


@pytest.mark.parametrize(
    ("links", "steps"),
    [([], 0), ([(0, 1), (1, 0), (2, 0)], 0), (list(pairwise(range(65))), 6)],
    ids=["empty", "star", "chain"],
)
def test_connected_components_run_no_extra_iteration_after_convergence(
    spark, monkeypatch, links, steps
):
    iteration_spy = Mock(wraps=components._shortened)
    monkeypatch.setattr(components, "_shortened", iteration_spy)
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", links), "a", "b"
    )
    assert values(components_df) == sorted({(max(edge), 0) for edge in links})
    assert iteration_spy.call_count == steps


def dense_pagerank(
    nodes: list[int], weights: dict[tuple, int], iterations: int
) -> list[tuple]:
    adjacency = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes]
    )
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transition_matrix
    approx_scores = [pytest.approx(score, rel=1e-9) for score in scores]
    return list(zip(nodes, adjacency.sum(axis=0), adjacency.sum(axis=1), approx_scores))


def test_pagerank_handles_salted_hub_and_dangling_nodes(spark):
    weights = {
        **{(0, target): target for target in range(1, 12)},
        (3, 0): 2,
        (4, 5): 1,
        (12, 0): 7,
        (12, 3): 1,
    }
    nodes = list(range(14))
    edges_df = create_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, weights[edge]) for edge in weights],
    )
    ranks_df = pagerank(
        create_df(spark, "node bigint", zip(nodes)),
        edges_df,
        iterations=5,
        edges_per_lane=2,
    )
    assert values(ranks_df) == dense_pagerank(nodes, weights, 5)


def test_merchant_flow_rank_matches_dense_pagerank(spark, awkward_dir):
    connection = connect(awkward_dir)
    nodes = sorted(
        node
        for (node,) in connection.sql("SELECT merchant_id FROM dim_merchant").fetchall()
    )
    visits = connection.sql(
        """SELECT client_id, merchant_id FROM transactions_raw JOIN dim_merchant USING (merchant_id)
           WHERE status = 'success' AND client_id IS NOT NULL AND tx_ts IS NOT NULL ORDER BY client_id, tx_ts, tx_id"""
    ).fetchall()
    weights = Counter(
        (prev[1], curr[1])
        for prev, curr in pairwise(visits)
        if prev[0] == curr[0] and prev[1] != curr[1]
    )
    assert values(queries.merchant_flow_rank(spark, awkward_dir)) == dense_pagerank(
        nodes, weights, 20
    )


def test_community_detection_separates_two_loosely_connected_clusters(spark):
    sets = {
        item: set(range(item // 10 * 100, item // 10 * 100 + 8))
        for item in [*range(10, 15), *range(20, 25)]
    }
    sets[14].add(0)
    sets[20].add(0)
    communities_df = find_communities(create_edges_df(spark, sets | {99: {999}}))
    assert values(communities_df, "item", "community") == [
        (item, item // 10 * 10) for item in sets
    ]


def _check_communities(spark, data_dir, min_modularity: float) -> None:
    connection = connect(data_dir)
    edges = connection.sql("""WITH paid AS (
               SELECT DISTINCT client_id, merchant_id
               FROM transactions_raw JOIN dim_client USING (client_id) JOIN dim_merchant USING (merchant_id)
               WHERE status = 'success')
           SELECT a.merchant_id, b.merchant_id, count(*) FROM paid AS a JOIN paid AS b USING (client_id)
           WHERE a.merchant_id <> b.merchant_id GROUP BY 1, 2""").fetchall()
    actual = values(queries.merchant_communities(spark, str(data_dir)))
    labels = {merchant: label for merchant, _, label in actual}
    assert len(actual) == len(labels) == len(connection.sql("FROM dim_merchant"))

    strengths, members = Counter(), defaultdict(list)
    for source, _, weight in edges:
        strengths[source] += weight
    for merchant, strength, label in actual:
        assert strength == strengths[merchant]
        members[label].append(merchant)
    assert all(label == min(group) for label, group in members.items())
    assert all(
        members[merchant] == [merchant]
        for merchant in labels
        if not strengths[merchant]
    )

    intra_community_weight = sum(
        weight for source, target, weight in edges if labels[source] == labels[target]
    )
    expected_fraction = sum(
        (sum(map(strengths.__getitem__, group)) / strengths.total()) ** 2
        for group in members.values()
    )
    assert (
        intra_community_weight / strengths.total() - expected_fraction >= min_modularity
    )


def test_modularity_is_high_with_community_structure(spark, data_root):
    _check_communities(spark, data_root / "sf0.01", 0.35)


def test_modularity_is_non_negative_without_community_structure(spark, awkward_dir):
    _check_communities(spark, awkward_dir, 0)
