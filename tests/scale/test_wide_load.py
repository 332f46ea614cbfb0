import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from paystrata import schemas
from paystrata.operators.sizing import TASK_ROWS_SETTING
from paystrata.plans.wide import WIDE_QUARANTINE, load_new_wide_rows
from tests.rows import values
from tests.scale.work import measured, payments, build_star, build_dimension_warehouse


def test_quarantine_joins_only_rejected_payments(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    client_id_expr = (
        "CASE id WHEN 0 THEN -1 WHEN 1 THEN null WHEN 2 THEN 77 ELSE id % 50 END"
    )
    staged_df = payments(
        session,
        100_000,
        client_id=client_id_expr,
        merchant_id="if(id = 3, 6, 0)",
        amount="nullif(id, 4)",
    )
    star = build_star(staged_df, clients=20_000)
    star = star._replace(
        clients=star.clients.withColumn("city", expr("if(client_id = 77, null, city)")),
        merchants=star.merchants.withColumn("category", expr("nullif(category, '6')")),
    )
    warehouse = build_dimension_warehouse(star)
    with measured(session) as metrics:
        assert load_new_wide_rows(warehouse, star) == 100_000 - 5
    rejected_df = star.wide_candidates().filter("reason IS NOT NULL")
    columns = [*schemas.WIDE, "reason"]
    assert values(warehouse.table(WIDE_QUARANTINE).read(), *columns) == values(
        rejected_df, *columns
    )
    assert metrics.shuffled_rows < 3 * 100_000


@pytest.mark.parametrize(
    "clients", ["nullif(id % 1001, 5)", "if(id % 2 = 0, 1, nullif(id % 1001, 5))"]
)
def test_large_load_limits_rows_sorted_per_task(session, clients):
    session.conf.set(TASK_ROWS_SETTING, "250")
    star = build_star(payments(session, 12_000, client_id=clients), clients=1_000)
    warehouse = build_dimension_warehouse(star)
    load_new_wide_rows(warehouse, star)
    stored_df = warehouse.wide.read()
    assert values(stored_df, *schemas.WIDE) == values(star.wide(), *schemas.WIDE)
    assert (
        max(pq.read_metadata(file).num_rows for file in stored_df.inputFiles()) < 1_000
    )
