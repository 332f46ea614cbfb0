"""Tests for the batch jobs on the example dataset, including bad data and failure recovery."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from paystrata import schemas
from paystrata.plans import corrections, dimensions, fact, history, jobs, marts
from paystrata.plans.fact import FACT_QUARANTINE
from paystrata.plans.staging import stage_payments
from paystrata.plans.views import publish_views
from paystrata.plans.warehouse import CLIENT_MART, DAILY_MART, FACT, WIDE, Warehouse
from paystrata.plans.wide import WIDE_QUARANTINE
from paystrata.quality import constraints
from paystrata.quality.gates import CheckFailed
from paystrata.reports.clients import top_spenders
from paystrata.reports.spend import by_city_and_category
from paystrata.sources.table import WriteConflict
from tests import example
from tests.example import TODAY, payment, stage
from tests.rows import column, create_df, count_rows_on_disk, values
from tests.stops import Stopped, stopping_at_publish

NEW_CLIENT = (1, 99, "Клиент 99", "Казань", "mass", None, None)


def read_daily_mart(warehouse: Warehouse) -> list[tuple]:
    return values(warehouse.daily_mart.read(), *schemas.DAILY_MART)


def client_stats(warehouse: Warehouse) -> list[tuple]:
    return values(warehouse.client_mart.read(), *schemas.CLIENT_MART)


def get_failed_checks(result: jobs.JobResult) -> list[str]:
    return [check.name for check in result.checks if not check.passed]


def read_daily_withheld(warehouse: Warehouse) -> list[tuple]:
    return values(warehouse.table(marts.DAILY_WITHHELD).read(), *schemas.DAILY_MART)


def assert_marts_match_rebuild(warehouse: Warehouse) -> None:
    before_rebuild = (
        read_daily_mart(warehouse),
        read_daily_withheld(warehouse),
        client_stats(warehouse),
    )
    jobs.run_marts(warehouse, TODAY, window_days=None, strict=False)
    assert (
        read_daily_mart(warehouse),
        read_daily_withheld(warehouse),
        client_stats(warehouse),
    ) == before_rebuild


def test_star_mart_and_wide_jobs_produce_expected_tables(spark, staged_example):
    warehouse = staged_example
    jobs.run_star(
        warehouse,
        create_df(spark, "client_exports", []),
        create_df(spark, "merchant_exports", []),
    )
    totals = jobs.run_marts(warehouse, TODAY).figures
    assert jobs.run_wide(warehouse).figures == dict(
        new_wide_rows=8, fact_rows=8, wide_rows=8
    )
    assert (
        totals["fact_rub"]
        == totals["daily_rub"]
        == totals["client_rub"]
        == Decimal("3145.61")
    )
    assert read_daily_mart(warehouse) == example.DAILY_MART
    assert client_stats(warehouse) == example.CLIENT_MART
    assert warehouse.fact.watermark() == warehouse.wide.watermark() == 9
    assert values(warehouse.wide.read(), "tx_id", "tx_ts", "tx_month")[1] == (
        2,
        "2026-10-03 23:59:59",
        202610,
    )
    assert None not in column(warehouse.fact.read(), "loaded_at") + column(
        warehouse.wide.read(), "loaded_at"
    )


def test_standard_reports_are_sorted_by_spend(loaded_example):
    assert [
        row.client_id
        for row in top_spenders(loaded_example.client_mart.read()).collect()
    ] == [2, 1, 3, 4]
    spend_rows = by_city_and_category(loaded_example.wide.read()).collect()
    assert [
        (row.city, row.category, row.tx, str(row.sum_rub)) for row in spend_rows
    ] == [
        ("Казань", "Кафе", 2, "3110.60"),
        ("Москва", "Продукты", 2, "20.01"),
        ("Казань", "Продукты", 1, "15.00"),
    ]


def test_views_expose_only_committed_writes(spark, staged_example):
    def query_client_ids(table: str, condition: str) -> list:
        statement = f"SELECT client_id FROM example_{table} WHERE {condition}"
        return column(reader.sql(statement, {"city": "Казань"}), "client_id")

    publish_views(staged_example, staged_example.open_tables(), prefix="example_")
    reader = spark.newSession()
    writer = Warehouse(spark, staged_example.root)
    assert query_client_ids("mart.client_stats", "true") == []
    jobs.run_cycle(writer, TODAY)
    assert query_client_ids("mart.client_stats", "city = :city") == [2, 4]
    writer.fact.write(writer.fact.read())
    corrections.merge_corrections(
        writer, create_df(spark, "transactions_resent", [(1, *payment(6, client=4))])
    )
    assert query_client_ids("dds.fact_transactions", "tx_id = 6") == [4]


def test_hourly_job_loads_new_client_and_payment_in_same_run(spark, loaded_example):
    payments_df = create_df(
        spark,
        "incoming_payments",
        [("2026-10-10 13:00:00", *payment(0, client=99)[1:-1])],
    )
    exports = create_df(spark, "client_exports", [NEW_CLIENT]), create_df(
        spark, "merchant_exports", []
    )
    metrics = jobs.run_hour(loaded_example, TODAY, payments_df, *exports).figures
    assert [
        metrics[name]
        for name in ("new_staged", "new_clients", "new_facts", "new_wide_rows")
    ] == [1, 1, 1, 1]


def test_incremental_load_and_correction_write_only_changed_rows(spark, loaded_example):
    def count_written_rows() -> list[int]:
        return [
            count_rows_on_disk(table)
            for table in (warehouse.fact, warehouse.wide, warehouse.client_mart)
        ]

    warehouse = loaded_example
    assert count_written_rows() == [8, 8, 4]
    stage(warehouse, payment(10))
    jobs.run_cycle(warehouse, TODAY)
    assert count_written_rows() == [9, 9, 5]
    corrections.apply_corrections(
        warehouse, create_df(spark, "transactions_resent", [(1, *payment(6, client=4))])
    )
    assert count_written_rows() == [10, 10, 7]
    jobs.run_cycle(warehouse, TODAY)
    assert count_written_rows() == [10, 10, 7]
    assert_marts_match_rebuild(warehouse)


def test_cycle_is_idempotent(loaded_example):
    result = jobs.run_cycle(loaded_example, TODAY)
    assert result.added == dict(new_facts=0, new_wide_rows=0, withheld_groups=0)
    assert (read_daily_mart(loaded_example), client_stats(loaded_example)) == (
        example.DAILY_MART,
        example.CLIENT_MART,
    )
    assert column(loaded_example.table(jobs.CHECK_LOG).read(), "passed") == [True] * 6


def test_concurrent_load_raises_write_conflict_without_duplicating_rows(
    spark, staged_example
):
    stale_warehouse = Warehouse(spark, staged_example.root)
    assert stale_warehouse.fact.watermark() == 0
    fact.load_new_facts(staged_example, staged_example.staging.read())
    with pytest.raises(WriteConflict):
        fact.load_new_facts(stale_warehouse, stale_warehouse.staging.read())
    assert jobs.run_cycle(stale_warehouse, TODAY).figures["fact_rows"] == 8


def test_checks_pass_with_no_payments(spark, warehouse):
    warehouse.clients.append(create_df(spark, "dim_client", example.CLIENTS))
    assert jobs.run_cycle(warehouse, TODAY).passed
    assert (
        read_daily_mart(warehouse),
        column(warehouse.client_mart.read(), "tx_count"),
    ) == ([], [0, 0, 0, 0])


def test_fact_load_uses_custom_exchange_rates(spark, staged_example):
    warehouse = Warehouse(spark, staged_example.root, {"GBP": Decimal("120.5")})
    fact.load_new_facts(warehouse, warehouse.staging.read())
    amounts_rub = dict(values(warehouse.fact.read(), "tx_id", "amount_rub"))
    assert (amounts_rub[4], amounts_rub[7]) == ("12.34", "4820.00")


def test_staging_assigns_consecutive_ids_in_batch_order(spark, staged_example):
    late, early = [
        (f"2026-10-11 0{hour}:00:00", *payment(0, amount=f"{hour}.00")[1:-1])
        for hour in (2, 1)
    ]
    assert (
        stage_payments(
            staged_example, create_df(spark, "incoming_payments", [late, early, early])
        )
        == 3
    )
    assert (
        stage_payments(staged_example, create_df(spark, "incoming_payments", [])) == 0
    )
    staged_df = staged_example.staging.read()
    assert values(staged_df, "tx_id", "amount")[-4:] == [
        (9, "15.00"),
        (10, "1.00"),
        (11, "1.00"),
        (12, "2.00"),
    ]
    assert None not in column(staged_df, "loaded_at")


def test_late_id_below_watermark_fails_count_check_until_repaired(loaded_example):
    stage(loaded_example, payment(8))
    with pytest.raises(CheckFailed, match="staged_rows=9, fact_rows=8"):
        jobs.run_cycle(loaded_example, TODAY)
    added = jobs.run_repair(loaded_example).added
    assert added == dict(
        released_facts=0, skipped_facts=1, released_corrections=0, new_wide_rows=1
    )


def test_payment_before_refresh_window_fails_sum_check_without_rollback(loaded_example):
    stage(loaded_example, payment(10, at="2026-10-02 23:59:59.999999"))
    with pytest.raises(
        CheckFailed, match="fact_rub=3245.61, daily_rub=3145.61, client_rub=3245.61"
    ):
        jobs.run_cycle(loaded_example, TODAY)
    assert read_daily_mart(loaded_example) == example.DAILY_MART
    assert jobs.run_marts(loaded_example, TODAY, window_days=None).passed


def test_orphan_fact_is_quarantined_until_client_is_loaded(spark, loaded_example):
    warehouse = loaded_example
    stage(
        warehouse,
        payment(10),
        payment(11, client=99),
        payment(12, client=99, merchant=99),
    )
    assert [
        fact.load_new_facts(warehouse, warehouse.staging.read()) for _ in range(2)
    ] == [1, 0]
    quarantine = warehouse.table(FACT_QUARANTINE)
    reasons = values(quarantine.read(), "tx_id", "reason")
    assert reasons == [(11, "unknown_client"), (12, "unknown_client,unknown_merchant")]

    dimensions.load_dimension(
        warehouse.clients, create_df(spark, "client_exports", [NEW_CLIENT])
    )
    result = jobs.run_repair(warehouse, strict=False)
    assert (result.added["released_facts"], get_failed_checks(result)) == (
        1,
        ["staging and fact row counts"],
    )
    assert column(quarantine.read(), "tx_id") == [12]


def test_placeholders_allow_orphan_facts_and_update_marts_when_completed(
    spark, loaded_example
):
    warehouse = loaded_example
    stage(warehouse, payment(10, client=99))
    assert dimensions.add_placeholders(warehouse.clients, warehouse.staging.read()) == 1
    jobs.run_cycle(warehouse, TODAY, strict=False)
    assert client_stats(warehouse)[-1][:5] == (99, "Клиент 99", None, None, 1)

    exports = [
        (2, 99, "Later", "B", "vip", None, None),
        (1, 99, "First", "A", "mass", None, None),
        (3, 1, *[None] * 5),
    ]
    dimensions.complete_placeholders(
        warehouse.clients, create_df(spark, "client_exports", exports)
    )
    assert jobs.run_repair(warehouse).passed
    assert warehouse.table(WIDE_QUARANTINE).is_empty()
    assert client_stats(warehouse)[0] == example.CLIENT_MART[0]
    assert client_stats(warehouse)[-1][:5] == (99, "First", "A", "mass", 1)


def test_rows_with_nulls_load_into_fact_but_not_wide_table(loaded_example):
    stage(
        loaded_example,
        payment(10, merchant=None),
        payment(11, currency=None),
        payment(12, amount=None),
    )
    result = jobs.run_cycle(loaded_example, TODAY, strict=False)
    assert get_failed_checks(result) == [
        "fact and mart totals",
        "fact and wide row counts",
    ]
    assert values(loaded_example.table(WIDE_QUARANTINE).read(), "tx_id", "reason") == [
        (10, "not_null:merchant_id,not_null:category"),
        (11, "not_null:currency"),
        (12, "not_null:amount,not_null:amount_rub"),
    ]
    assert client_stats(loaded_example)[0][4:8] == (6, "220.01", "55.00", "16.67")
    with pytest.raises(CheckFailed, match="fact_rows=11, wide_rows=8"):
        jobs.run_wide(loaded_example)


def test_duplicate_staging_id_fails_fact_load(loaded_example):
    stage(loaded_example, payment(10), payment(10))
    with pytest.raises(CheckFailed, match="duplicate=2"):
        jobs.run_cycle(loaded_example, TODAY)
    assert loaded_example.fact.watermark() == 9


def test_group_with_null_key_is_withheld_and_reported(spark, loaded_example):
    loaded_example.clients.append(
        create_df(spark, "dim_client", [(5, "Клиент 5", None, "mass", None)])
    )
    stage(loaded_example, payment(10, client=5))
    assert (
        jobs.run_cycle(loaded_example, TODAY, strict=False).added["withheld_groups"]
        == 1
    )
    assert read_daily_mart(loaded_example) == example.DAILY_MART
    assert values(
        loaded_example.table(marts.DAILY_WITHHELD).read(), "city", "sum_rub"
    ) == [(None, "100.00")]


def test_withheld_groups_stay_consistent_with_daily_mart(spark, loaded_example):
    warehouse = loaded_example
    warehouse.clients.append(
        create_df(spark, "dim_client", [(5, "Клиент 5", None, "mass", None)])
    )
    stage(
        warehouse,
        payment(10, client=5, at="2026-05-01 10:00:00"),
        payment(11, at=None),
        payment(12, at=None),
    )
    jobs.run_cycle(warehouse, TODAY, window_days=None, strict=False)
    withheld_before = read_daily_withheld(warehouse)
    stage(warehouse, payment(13, client=5))
    with stopping_at_publish(table=DAILY_MART.name), pytest.raises(Stopped):
        jobs.run_cycle(warehouse, TODAY, strict=False)
    assert read_daily_withheld(warehouse) == withheld_before
    jobs.run_cycle(warehouse, TODAY, strict=False)
    assert [row[0] for row in read_daily_withheld(warehouse)] == [
        None,
        "2026-05-01",
        "2026-10-10",
    ]
    corrections.apply_corrections(
        warehouse, create_df(spark, "transactions_resent", [(1, *payment(11))])
    )
    assert_marts_match_rebuild(warehouse)


def test_window_refresh_deletes_stale_groups_and_preserves_older_rows(loaded_example):
    updated_at_before = dict(
        values(loaded_example.daily_mart.read(), "report_date", "updated_at")
    )
    star = loaded_example.star()
    without_declines = star.with_facts(star.facts.filter(col("status") != "declined"))
    marts.refresh_daily_window(
        loaded_example, without_declines, TODAY + timedelta(days=1)
    )
    assert read_daily_mart(loaded_example) == [
        example.DAILY_MART[0],
        *example.DAILY_MART[2:],
    ]
    updated_at = dict(
        values(loaded_example.daily_mart.read(), "report_date", "updated_at")
    )
    assert [day for day in updated_at if updated_at[day] == updated_at_before[day]] == [
        "2026-10-03"
    ]


def test_mart_sync_is_incremental_and_matches_rebuild(
    spark, loaded_example, monkeypatch
):
    warehouse = loaded_example
    marts.sync_daily_mart(warehouse)
    updated_at_before = dict(
        values(warehouse.client_mart.read(), "client_id", "updated_at")
    )
    warehouse.clients.append(
        create_df(spark, "dim_client", [(5, "Клиент 5", "Казань", "mass", None)])
    )
    stage(
        warehouse,
        payment(10, at="2026-10-03 01:00:00"),
        payment(11, 3, status="declined", at="2026-01-01 00:00:00"),
    )
    fact.load_new_facts(warehouse, warehouse.staging.read())
    with monkeypatch.context() as patch:
        patch.delattr(marts, "rebuild_daily_mart")
        patch.delattr(marts, "rebuild_client_mart")
        for _ in range(2):
            marts.sync_daily_mart(warehouse)
            marts.sync_client_mart(warehouse)
    updated_at = dict(values(warehouse.client_mart.read(), "client_id", "updated_at"))
    assert [
        client
        for client in updated_at
        if updated_at[client] == updated_at_before.get(client)
    ] == [2, 4]
    assert_marts_match_rebuild(warehouse)


def test_mart_sync_after_refresh_does_not_double_count(loaded_example):
    marts.sync_daily_mart(loaded_example)
    stage(loaded_example, payment(10))
    fact.load_new_facts(loaded_example, loaded_example.staging.read())
    jobs.run_marts(loaded_example, TODAY)
    assert jobs.run_repair(loaded_example).passed


@pytest.mark.parametrize(
    "layout",
    [FACT_QUARANTINE, FACT, DAILY_MART, CLIENT_MART, WIDE_QUARANTINE, WIDE],
    ids=lambda layout: layout.name,
)
def test_cycle_recovers_from_interruption_at_any_write(spark, loaded_example, layout):
    stage(
        loaded_example, payment(10, client=99), payment(11, currency=None), payment(12)
    )
    with stopping_at_publish(table=layout.name), pytest.raises(Stopped):
        jobs.run_cycle(loaded_example, TODAY)
    warehouse = Warehouse(spark, loaded_example.root)
    assert len(client_stats(warehouse)) == 4 and set(example.DAILY_MART) <= set(
        read_daily_mart(warehouse)
    )

    metrics = jobs.run_cycle(warehouse, TODAY, strict=False).figures
    assert (
        metrics["fact_rub"]
        == metrics["daily_rub"]
        == metrics["client_rub"]
        == Decimal("3345.61")
    )
    assert (metrics["fact_rows"], metrics["wide_rows"]) == (10, 9)
    assert column(warehouse.table(FACT_QUARANTINE).read(), "tx_id") == [10]
    assert column(warehouse.table(WIDE_QUARANTINE).read(), "tx_id") == [11]


CORRECTIONS = [
    (1, *payment(6, 3, 2, "30.00", at="2026-10-09 08:00:00")),
    (2, *payment(6, 3, 2, "31.00", at="2026-08-01 08:00:00")),
    (3, *payment(8, at="2026-10-03 01:00:00")),
]


def test_corrections_propagate_to_all_layers_and_ignore_stale_records(
    spark, loaded_example
):
    warehouse = loaded_example
    for records, num_changed in (
        (CORRECTIONS, 2),
        (CORRECTIONS, 0),
        (CORRECTIONS[:1], 0),
    ):
        assert (
            corrections.apply_corrections(
                warehouse, create_df(spark, "transactions_resent", records)
            )
            == num_changed
        )
    for table in (warehouse.fact, warehouse.wide):
        assert values(table.read().filter("tx_id = 6"), "tx_date", "amount_rub") == [
            ("2026-08-01", "31.00")
        ]
    jobs.run_checks(warehouse)
    assert_marts_match_rebuild(warehouse)


def test_correction_with_unknown_client_is_quarantined_until_repair(
    spark, loaded_example
):
    warehouse = loaded_example
    correction = (1, *payment(1, client=99, amount="500.00"))
    assert (
        corrections.apply_corrections(
            warehouse, create_df(spark, "transactions_resent", [correction])
        )
        == 0
    )
    constraints.require_foreign_keys(*warehouse.star())
    dimensions.load_dimension(
        warehouse.clients, create_df(spark, "client_exports", [NEW_CLIENT])
    )
    metrics = jobs.run_repair(warehouse).figures
    assert (metrics["released_corrections"], metrics["client_rub"]) == (
        1,
        Decimal("3635.61"),
    )
    assert values(warehouse.wide.read().filter("tx_id = 1"), "client_id", "city") == [
        (99, "Казань")
    ]
    assert warehouse.table(corrections.CORRECTION_QUARANTINE).read().isEmpty()


def test_correction_before_fact_load_does_not_skip_staged_payments(
    spark, loaded_example
):
    stage(loaded_example, payment(10), payment(11))
    correction_df = create_df(
        spark, "transactions_resent", [(1, *payment(11, amount="5.00"))]
    )
    corrections.apply_corrections(loaded_example, correction_df)
    metrics = jobs.run_cycle(loaded_example, TODAY).figures
    assert (metrics["wide_rows"], metrics["fact_rub"]) == (10, Decimal("3250.61"))


def test_restatement_includes_original_date_after_interruption(spark, loaded_example):
    with stopping_at_publish(table=FACT.name, after=True), pytest.raises(Stopped):
        corrections.apply_corrections(
            loaded_example, create_df(spark, "transactions_resent", CORRECTIONS[:2])
        )
    assert corrections.restate_corrected_dates(loaded_example) == [
        date(2026, 8, 1),
        date(2026, 10, 9),
    ]
    assert corrections.restate_corrected_dates(loaded_example) == []


def test_late_export_splits_history_and_turns_noop_record_into_version(
    spark, warehouse
):
    def create_export(export_id: int, city: str, month: int):
        changed_at = f"2026-0{month}-01 00:00:00"
        return create_df(
            spark,
            "client_exports",
            [(export_id, 1, "Клиент 1", city, "mass", None, changed_at)],
        )

    history.initialize_history(
        warehouse, create_df(spark, "dim_client", example.CLIENTS[:1])
    )
    batches = [
        create_export(1, "Москва", 5),
        create_export(2, "Казань", 3),
        create_export(2, "Казань", 3),
    ]
    assert [
        history.merge_into_history(warehouse, batch_df) for batch_df in batches
    ] == [1, 1, 0]
    assert values(
        warehouse.table(history.CLIENT_HISTORY).read(),
        "version_no",
        "city",
        "valid_to",
        "is_current",
    ) == [
        (1, "Москва", "2026-03-01 00:00:00", False),
        (2, "Казань", "2026-05-01 00:00:00", False),
        (3, "Москва", None, True),
    ]


def test_constraints_accept_valid_rows_and_report_violations(spark, loaded_example):
    star = loaded_example.star()
    constraints.require_foreign_keys(*star)
    constraints.require_rules(star.joined(), constraints.WIDE_RULES)
    with pytest.raises(CheckFailed, match="client=4, merchant=8"):
        constraints.require_foreign_keys(
            star.facts, star.clients.filter("client_id <> 2"), star.merchants.limit(0)
        )
    invalid_df = star.joined().withColumns(
        {"amount": col("amount") * 200_000_000, "tx_id": col("tx_id") - 3}
    )
    with pytest.raises(CheckFailed, match="in_range:amount=1, non_negative:tx_id=2"):
        constraints.require_rules(invalid_df, constraints.WIDE_RULES)
