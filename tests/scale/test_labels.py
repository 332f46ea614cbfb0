from collections import Counter

import pytest

from paystrata import schemas
from paystrata.operators import labels
from paystrata.operators.sizing import TASK_ROWS_SETTING
from paystrata.plans import marts
from paystrata.plans.warehouse import Warehouse
from paystrata.plans.wide import write_wide_rows
from tests.rows import create_df, get_query_plan, values
from tests.scale.work import measured, payments, build_star

NUM_PAYMENTS = 10_000
DIMENSION_ROWS = [
    (-(2**63), "a"),
    (-1, "A"),
    (0, ""),
    (7, None),
    (2**40, "a"),
    (2**63 - 1, "a "),
    (None, "b"),
    (None, "c"),
]


@pytest.fixture
def large_star(shuffling):
    shuffling.conf.set(TASK_ROWS_SETTING, "200")
    staged_df = payments(
        shuffling,
        NUM_PAYMENTS,
        client_id="nullif(id % 310, 5)",
        merchant_id="nullif(id % 260, 6)",
    )
    return build_star(staged_df, clients=300, merchants=250)


def test_daily_mart_joins_large_dimensions_without_shuffling_payments(
    shuffling, large_star
):
    with measured(shuffling) as metrics:
        groups = values(marts.build_daily_rows(large_star))
    assert groups == values(marts.aggregate_daily_groups(large_star.joined()))
    assert metrics.shuffled_rows < NUM_PAYMENTS / 2


def test_wide_rows_are_not_reshuffled_to_join_large_merchant_dimension(
    shuffling, large_star
):
    table = Warehouse.temporary(shuffling).wide
    with measured(shuffling) as metrics:
        table.append(write_wide_rows(table, large_star))
    assert values(table.read(), *schemas.WIDE) == values(
        large_star.wide(), *schemas.WIDE
    )
    assert metrics.shuffled_rows < 1.5 * NUM_PAYMENTS


@pytest.mark.parametrize(
    "more, most_labels, packed",
    [
        pytest.param([], 7, True, id="packed"),
        pytest.param([], 6, False, id="too many labels"),
        pytest.param([(7, "a"), (0, "")], 7, False, id="repeated keys"),
        pytest.param(
            [(key, "a") for key in range(10, 40)], 7, False, id="too many members"
        ),
    ],
)
def test_label_lookup_matches_inner_join(
    shuffling, monkeypatch, more, most_labels, packed
):
    shuffling.conf.set(TASK_ROWS_SETTING, "2")
    monkeypatch.setattr(labels, "MEMBERS_PER_MAP", 2)
    monkeypatch.setattr(labels, "MOST_LABELS", most_labels)
    dimension_df = create_df(
        shuffling, "member long, label string", DIMENSION_ROWS + more
    )
    facts_df = create_df(
        shuffling,
        "place int, member long",
        list(enumerate([7, 8, 11, *[key for key, _ in DIMENSION_ROWS]])),
    )
    labelled_df = labels.make_label_lookup(dimension_df, "member", "label")(facts_df)
    assert Counter(labelled_df.collect()) == Counter(
        facts_df.join(dimension_df, "member").collect()
    )
    assert ("Broadcast" in get_query_plan(labelled_df)) == packed
