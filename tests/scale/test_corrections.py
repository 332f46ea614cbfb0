from pyspark.sql.functions import col

from paystrata.plans.corrections import merge_corrections, restate_corrected_wide_rows
from paystrata.sources import table
from tests.rows import column, values
from tests.scale.work import measured, payments, build_star, build_dimension_warehouse


def test_corrections_shuffle_only_potentially_affected_payments(shuffling, monkeypatch):
    monkeypatch.setattr(table, "SMALL_PATCH_BYTES", 0, raising=False)
    star = build_star(payments(shuffling, 5_000))
    warehouse = build_dimension_warehouse(star)
    warehouse.fact.append(star.facts)
    warehouse.wide.append(star.wide())
    corrections_df = payments(
        shuffling, 2, tx_id="1 + 4999 * id", amount="if(id = 0, 107, null)"
    )
    with measured(shuffling) as metrics:
        assert (
            merge_corrections(
                warehouse, corrections_df.withColumn("resend_id", col("tx_id"))
            )
            == 2
        )
        restate_corrected_wide_rows(warehouse)
        assert values(warehouse.wide.read().selectExpr("count(*)", "sum(amount)")) == [
            (4_999, "499907.00")
        ]
    assert metrics.shuffled_rows < 500
    assert column(warehouse.wide.superseded_rows(), "tx_id") == [1, 5_000]
