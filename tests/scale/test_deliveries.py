import pytest
from pyspark.sql.functions import lit

from paystrata.operators import loads
from paystrata.operators.sizing import TASK_ROWS_SETTING
from paystrata.streaming.cycle import load_delivery
from tests.rows import column, create_df
from tests.scale.work import measured, payments, build_star, build_dimension_warehouse


def test_new_delivery_is_shuffled_only_for_client_join(session):
    session.conf.set(TASK_ROWS_SETTING, "10")
    staged_df = payments(session, 6_000)
    warehouse = build_dimension_warehouse(build_star(staged_df))
    with measured(session) as metrics:
        load_delivery(warehouse, staged_df.filter("tx_id <= 5000"))
    assert metrics.shuffled_rows < 2 * 5_000

    load_delivery(warehouse, staged_df.unionByName(staged_df).filter("tx_id > 4000"))
    for table in (warehouse.staging, warehouse.fact, warehouse.wide):
        assert column(table.read(), "tx_id") == list(range(1, 6_001))


@pytest.mark.parametrize(
    "ids, new",
    [
        ([0, 62, 64, 127, -2, -65, None, None], True),
        ([63], False),
        ([-1], False),
        ([127, 127], False),
    ],
)
def test_detects_duplicate_and_existing_ids(spark, warehouse, ids, new):
    warehouse.staging.append(payments(spark, 2, tx_id="64 * id - 1"))
    assert (
        loads.are_new_ids(
            warehouse.staging, create_df(spark, "tx_id long", zip(ids)), lit(True)
        )
        == new
    )
