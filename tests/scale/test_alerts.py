import pytest

from paystrata.operators import sieve
from paystrata.plans.warehouse import Warehouse
from paystrata.streaming import alerts
from tests.rows import column, create_df, values
from tests.scale.work import measured

SLOTTED_PAYMENTS_SCHEMA = "merchant_id long, status string, slot timestamp_ntz"


def test_skips_windows_without_declines(shuffling):
    warehouse = Warehouse.temporary(shuffling)
    batch_df = shuffling.range(5_000).selectExpr(
        "greatest(id, 2) AS merchant_id",
        "if(id < 3, 'declined', 'success') AS status",
        "timestamp_ntz '2026-10-05 12:00:00' AS slot",
    )
    with measured(shuffling) as metrics:
        alerts.update_alerts(warehouse, batch_df, {"batch": 0})
    assert (
        column(warehouse.table(alerts.DECLINE_ALERTS).read(), "merchant_id") == [2] * 4
    )
    assert metrics.shuffled_rows < 3 * 5_000


def test_window_spanning_midnight_counts_batches_from_both_days(spark, warehouse):
    batches = [
        [(1, "declined", "2026-10-05 23:15:00")] * 2,
        [(1, "declined", "2026-10-06 00:00:00")],
    ]
    for batch_id, rows in enumerate(batches):
        alerts.update_alerts(
            warehouse,
            create_df(spark, SLOTTED_PAYMENTS_SCHEMA, rows),
            {"batch": batch_id},
        )
    assert values(warehouse.table(alerts.DECLINE_ALERTS).read()) == [
        (1, "2026-10-05 23:15:00", 3, 3)
    ]


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    ids = [None, *range(-200, 200), 7]
    lookup_ids = [None, 7, 7, *range(-200, 200, 25)]
    df = create_df(spark, "id long", zip(ids))
    lookup_df = create_df(spark, "id int", zip(lookup_ids))
    candidate_ids, rejected_ids = (
        column(split_df, "id")
        for split_df in sieve.split_by_bloom_filter(df, lookup_df, ["id"])
    )
    assert sorted(candidate_ids + rejected_ids, key=str) == sorted(ids, key=str)
    assert len(rejected_ids) > 200 and not set(rejected_ids) & set(lookup_ids)
