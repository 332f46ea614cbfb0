import re

from paystrata.operators.sizing import TASK_ROWS_SETTING
from paystrata.reports.queries import spend_cube
from paystrata.reports.spend import cube
from tests.rows import get_query_plan, values
from tests.scale.work import payments, build_star


def test_rollup_partitions_scale_with_payment_count(session):
    session.conf.set(TASK_ROWS_SETTING, "50")
    partition_counts = []
    for num_payments in (1_000, 3_000):
        totals_df = cube(build_star(payments(session, num_payments)).wide())
        partition_counts.append(
            max(
                map(
                    int,
                    re.findall(
                        r"hashpartitioning\(client_id.*?, (\d+)\)",
                        get_query_plan(totals_df),
                    ),
                )
            )
        )
        assert values(totals_df.filter("rolled_up = 15"), "tx_total", "clients") == [
            (num_payments, 50)
        ]
    assert partition_counts[1] == 3 * partition_counts[0]


def test_large_client_join_partitions_scale_with_payment_count(shuffling, tmp_path):
    shuffling.conf.set(TASK_ROWS_SETTING, "150")
    staged_df = payments(shuffling, 3_000, client_id="id % 600")
    star = build_star(staged_df, clients=600)
    for name, df in dict(
        transactions_raw=staged_df, dim_client=star.clients, dim_merchant=star.merchants
    ).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    totals_df = spend_cube(shuffling, str(tmp_path))
    partition_counts = re.findall(
        r"hashpartitioning\(client_id#\w+, (\d+)\), ENSURE_REQUIREMENTS",
        get_query_plan(totals_df),
    )
    assert partition_counts == [str(max(10, shuffling.sparkContext.defaultParallelism))]
    assert values(totals_df) == values(cube(star.wide()))
