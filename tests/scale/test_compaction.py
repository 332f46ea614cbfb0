import pyarrow.parquet as pq

from paystrata.operators.sizing import TASK_ROWS_SETTING
from paystrata.plans.compaction import compact
from paystrata.plans.queries import compact_wide_months
from paystrata.plans.warehouse import Warehouse
from tests.rows import column, values
from tests.scale.work import measured, payments, build_star


def test_highly_compressible_month_is_sorted_by_multiple_tasks(session):
    session.conf.set(TASK_ROWS_SETTING, "250")
    table = Warehouse.temporary(session).wide
    wide_df = build_star(payments(session, 3_000)).wide()
    for batch_id in range(4):
        table.append(wide_df.filter(f"tx_id % 4 = {batch_id}"))
    assert [(result.files_before, result.files_after) for result in compact(table)] == [
        (4, 3)
    ]
    assert (
        max(pq.read_metadata(file).num_rows for file in table.read().inputFiles())
        < 1_500
    )
    assert column(table.read(), "tx_id") == list(range(1, 3_001))


def test_large_appends_before_compaction_are_shuffled_once(session, tmp_path):
    session.conf.set(TASK_ROWS_SETTING, "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    staged_df = payments(session, 100_000, client_id="id % 20000")
    star = build_star(staged_df, clients=20_000)
    for name, df in dict(
        transactions_raw=staged_df, dim_client=star.clients, dim_merchant=star.merchants
    ).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with measured(session) as metrics:
        months = values(
            compact_wide_months(session, str(tmp_path)),
            "tx_month",
            "row_count",
            "distinct_ids",
        )
    assert months == [(202610, 100_000, 100_000)]
    # One shuffle each for the client join, the compaction and the distinct ID count.
    assert metrics.shuffled_rows < 4 * 100_000
