import pytest

from paystrata.operators.keyed import anti_join
from paystrata.operators.sieve import few_absent_from
from paystrata.plans.fact import load_new_facts, repair_fact
from paystrata.plans.wide import load_new_wide_rows, repair_wide
from tests.rows import column, create_df
from tests.scale.work import measured, payments, build_star, build_dimension_warehouse


def test_repair_shuffles_only_ids_for_already_loaded_payments(shuffling):
    # Use synthetic 128-byte statuses so that shuffling full rows would be obvious in the shuffle size.
    staged_df = payments(shuffling, 5_000, status="sha2(string(id), 512)")
    warehouse = build_dimension_warehouse(build_star(staged_df))
    load_new_facts(warehouse, staged_df.filter("tx_id > 3"))
    load_new_wide_rows(warehouse, warehouse.star())
    with measured(shuffling) as metrics:
        assert (repair_fact(warehouse, staged_df), repair_wide(warehouse)) == (3, 3)
    assert metrics.shuffled_bytes < 64 * 5_000


def test_consecutive_ids_are_compared_without_shuffling_each_id(shuffling):
    df = shuffling.range(20_000)
    with measured(shuffling) as metrics, few_absent_from(
        df, df.filter("id != 77"), ["id"]
    ) as missing_df:
        assert column(missing_df, "id") == [77]
    assert metrics.shuffled_rows < 20_000 / 10


@pytest.mark.parametrize("kind", ["long", "string"])
def test_missing_rows_match_anti_join_for_null_duplicate_negative_and_extreme_ids(
    spark, kind
):
    ids = [None, None, -(2**63), -65, -64, -1, 0, 5, 5, 63, 63, 64, 10**12, 2**63 - 1]
    left_df, right_df = (
        create_df(spark, f"id {kind}", zip(id_values))
        for id_values in (ids, [None, -64, 0, 0, 6, 63, 2**63 - 2])
    )
    with few_absent_from(left_df, right_df, ["id"]) as missing_df:
        assert column(missing_df, "id") == column(
            anti_join(left_df, right_df, ["id"]), "id"
        )
