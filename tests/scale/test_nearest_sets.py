import random

from paystrata.operators.overlap import nearest_sets
from tests.rows import create_df, values
from tests.scale.work import measured


def test_each_pair_is_counted_in_one_task(shuffling):
    memberships = [
        (item, member)
        for member in range(100)
        for item in random.Random(member).sample(range(2_000), 100)
    ]
    memberships += [(item, member) for item in (-1, -2) for member in range(20)]
    with measured(shuffling) as metrics:
        neighbours = values(
            nearest_sets(
                create_df(shuffling, "item long, member long", memberships), 1, 15
            )
        )
    assert neighbours == [(-2, 1, -1, 20, 1.0), (-1, 1, -2, 20, 1.0)]
    assert metrics.shuffled_rows < 10 * len(memberships)
