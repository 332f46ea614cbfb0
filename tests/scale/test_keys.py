import pytest

from paystrata.operators.sieve import count_distinct_ids
from paystrata.quality.constraints import require_primary_key, unknown_keys_flagged
from paystrata.quality.gates import CheckFailed
from tests.rows import create_df, values
from tests.scale.work import measured, payments, build_star


def test_foreign_key_check_does_not_shuffle_a_row_per_client_per_task(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    staged_df = payments(
        session,
        80_000,
        client_id="CASE id WHEN 0 THEN -65 WHEN 1 THEN null ELSE id % 20000 END",
    )
    star = build_star(staged_df, clients=20_000)
    with measured(session) as metrics, unknown_keys_flagged(*star) as flagged_df:
        assert values(flagged_df.filter("reason IS NOT NULL"), "tx_id", "reason") == [
            (1, "unknown_client")
        ]
    assert metrics.shuffled_rows < 20_000 / 4


def test_valid_primary_key_is_checked_without_shuffling_every_id(session):
    staged_df = payments(session, 40_000, tx_id="id - 20000")
    with measured(session) as metrics:
        assert require_primary_key(staged_df, "staging", ["tx_id"]) == 40_000
    assert metrics.shuffled_rows < 40_000 / 20


@pytest.mark.parametrize(
    "extra, problem",
    [(-(2**63), "duplicate=2"), (63, "duplicate=2"), (None, "null_key=1")],
)
def test_duplicate_or_null_among_sparse_ids_fails_primary_key_check(
    spark, extra, problem
):
    ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1, extra]
    with pytest.raises(CheckFailed, match=problem):
        require_primary_key(create_df(spark, "id long", zip(ids)), "ids", ["id"])


def test_monthly_counts_reflect_duplicate_and_null_ids(session):
    unique_df = session.range(40_000).selectExpr(
        "id div 20000 AS tx_month", "id AS tx_id"
    )
    extra_df = create_df(
        session, "tx_month long, tx_id long", [(0, 63), (1, 63), (1, -1), (2, None)]
    )
    with measured(session) as metrics:
        counts = values(
            count_distinct_ids(unique_df.union(extra_df), "tx_id", ["tx_month"])
        )
    assert counts == [(0, 20_001, 20_000), (1, 20_002, 20_002), (2, 1, 0)]
    assert metrics.shuffled_rows < 40_000 / 20
