import random
import re
from fractions import Fraction

from paystrata.operators.overlap import similar_sets
from tests.rows import create_df, get_query_plan, values
from tests.scale.work import measured


def test_low_overlap_pairs_are_pruned_before_exact_count(shuffling):
    sets = [random.Random(item).sample(range(120), 20) for item in range(600)]
    edges = [
        (item, member)
        for item, members in enumerate([*sets, sets[0]])
        for member in members
    ]
    with measured(shuffling) as metrics:
        pairs = values(
            similar_sets(
                create_df(shuffling, "item long, member long", edges), Fraction(1, 2)
            )
        )
    assert pairs == [(0, 600, 20, 1.0)]
    assert metrics.shuffled_rows < 15 * len(edges)


def test_exact_count_shuffles_only_candidate_edges(session):
    edges_df = session.range(10_000).selectExpr(
        "id div 10 AS item", "id % 9990 AS member"
    )
    pairs_df = similar_sets(edges_df, Fraction(1, 2))
    assert not re.search(
        r"BroadcastHashJoin.*\nLeft keys.*?: \[(walked|probed)",
        get_query_plan(pairs_df),
    )
    with measured(session) as metrics:
        assert values(pairs_df) == [(0, 999, 10, 1.0)]
    assert metrics.shuffled_rows < 1_000
