import pyarrow.parquet as pq

from paystrata.operators.sizing import TASK_ROWS_SETTING
from paystrata.plans.fact import FACT_QUARANTINE, load_new_facts
from paystrata.plans.layers import to_facts
from tests.rows import values
from tests.scale.work import measured, payments, build_star, build_dimension_warehouse


def test_foreign_key_check_does_not_shuffle_payments(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    staged_df = payments(
        session,
        100_000,
        client_id="if(id < 2, -1, id % 50)",
        merchant_id="if(id IN (1, 2), -1, null)",
    )
    warehouse = build_dimension_warehouse(build_star(staged_df, clients=100_000))
    with measured(session) as metrics:
        assert load_new_facts(warehouse, staged_df) == 100_000 - 3
    assert values(warehouse.table(FACT_QUARANTINE).read(), "tx_id", "reason") == [
        (1, "unknown_client"),
        (2, "unknown_client,unknown_merchant"),
        (3, "unknown_merchant"),
    ]
    # Allow one shuffle each for the clients, the payment IDs (primary key check) and partitioning payments by month.
    assert metrics.shuffled_rows < 3.5 * 100_000


def test_fact_load_does_not_shuffle_derived_columns(session):
    staged_df = payments(
        session, 50_000, amount="pmod(hash(id), 1000000) / 100", currency="'USD'"
    )
    warehouse = build_dimension_warehouse(build_star(staged_df))
    facts_df = to_facts(staged_df)
    with measured(session) as full_row_metrics:
        warehouse.fact.write(facts_df)
    with measured(session) as metrics:
        assert load_new_facts(warehouse, staged_df) == 50_000
    assert facts_df.exceptAll(warehouse.fact.read().select(*facts_df.columns)).isEmpty()
    assert metrics.shuffled_bytes < 0.9 * full_row_metrics.shuffled_bytes


def test_large_month_in_single_input_partition_is_sorted_by_multiple_tasks(session):
    session.conf.set(TASK_ROWS_SETTING, "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    staged_df = payments(
        session, 6_000, tx_ts="make_date(2026, 9, 1 + id div 200)"
    ).coalesce(1)
    warehouse = build_dimension_warehouse(build_star(staged_df))
    assert load_new_facts(warehouse, staged_df) == 6_000
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in warehouse.fact.read().inputFiles()
        )
        <= 2_000
    )
