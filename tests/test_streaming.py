"""Test that streaming results are independent of arrival order, batching and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from paystrata import schemas
from paystrata.dataset import Dataset
from paystrata.operators.loads import multi_range_filter
from paystrata.plans.jobs import CHECK_LOG
from paystrata.plans.marts import DAILY_WITHHELD, rebuild_daily_mart
from paystrata.plans.warehouse import Warehouse
from paystrata.streaming import alerts, cycle, intake, marts, reversals, sessions
from paystrata.streaming.replay import replay_deliveries
from paystrata.streaming.runner import Pace
from tests import example
from tests.example import payment
from tests.rows import column, create_df, count_rows_on_disk, values, write_rows
from tests.stops import stopping_at_publish


def with_crash_and_restart(job, table: str, on_run: int):
    """Wrap ``job`` to crash on run ``on_run`` between the ``table`` commit and Spark's batch commit, then restart."""
    runs = []

    def run(warehouse: Warehouse, *input_dirs: str):
        runs.append(input_dirs)
        if len(runs) == on_run:
            with stopping_at_publish(table=table, after=True), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job(warehouse, *input_dirs)
        job(Warehouse(warehouse.spark, warehouse.root), *input_dirs)
        warehouse.refresh()

    return run


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that adds a Parquet batch to a table's input directory and returns the directory path."""

    def write_batch(table: str, *rows) -> str:
        input_dir = tmp_path / table
        temp_path = input_dir / ".arriving"
        write_rows(temp_path, table, rows)
        temp_path.rename(
            input_dir / f"{len(list(input_dir.glob('*.parquet')))}.parquet"
        )
        return str(input_dir)

    return write_batch


def test_redelivered_payments_are_deduplicated(staged_example, deliver):
    deliver("transactions_raw", *example.PAYMENTS[4:])
    input_dir = deliver("transactions_raw", *example.PAYMENTS)
    checks = cycle.maintain_warehouse(staged_example, input_dir, Pace(max_files=1))
    assert [check.passed for check in checks] == [True] * 3
    assert column(staged_example.client_mart.read(), "tx_count") == [0, 1, 3, 4]


def test_stream_compacts_its_tables_without_rebuilding_marts(
    staged_example, deliver, monkeypatch
):
    trigger = Pace(max_writes=2)
    # Staging is preloaded with all payments, so the layers reconcile only after the last batch.
    cycle.maintain_warehouse(
        staged_example,
        deliver("transactions_raw", *example.PAYMENTS[:3]),
        trigger,
        strict=False,
    )
    for func_name in ("rebuild_daily_mart", "rebuild_client_mart"):
        monkeypatch.delattr(f"paystrata.plans.marts.{func_name}")
    for batch in (example.PAYMENTS[3:5], example.PAYMENTS[5:7], example.PAYMENTS[7:]):
        input_dir = deliver("transactions_raw", *batch)
    checks = cycle.maintain_warehouse(
        staged_example, input_dir, replace(trigger, max_files=1)
    )
    assert [check.passed for check in checks] == [True] * 3
    assert column(staged_example.client_mart.read(), "tx_count") == [0, 1, 3, 4]
    assert (
        len(staged_example.fact.folders()) == 1
        and len(staged_example.client_mart.version().patches) < 2
    )


@contextmanager
def running_continuously(job, warehouse: Warehouse, input_dir: str):
    """Run ``job`` in a background thread, yield its streaming query and stop the query on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, warehouse, input_dir, Pace(every="200 milliseconds"))
        while not warehouse.spark.streams.active and not future.done():
            wait([future], timeout=0.1)
        (query,) = warehouse.spark.streams.active
        try:
            yield query
        finally:
            query.stop()
    future.result()


def test_continuous_stream_processes_new_files_until_stopped(warehouse, deliver):
    with running_continuously(
        sessions.maintain_sessions, warehouse, deliver("transactions_raw")
    ) as query:
        query.processAllAvailable()
        deliver("transactions_raw", payment(1))
        # Wait twice: the first call may return based on a file listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    assert column(warehouse.table(sessions.SESSIONS).read(), "tx_count") == [1]


def test_checks_are_logged_while_warehouse_stream_runs(spark, staged_example, deliver):
    input_dir = deliver("transactions_raw", *example.PAYMENTS)
    with running_continuously(
        cycle.maintain_warehouse, staged_example, input_dir
    ) as query:
        query.processAllAvailable()
        assert (
            column(
                Warehouse(spark, staged_example.root).table(CHECK_LOG).read(), "passed"
            )
            == [True] * 3
        )


def test_checkpoint_reset_requires_confirmation_and_skips_no_data(
    spark, staged_example, deliver, tmp_path
):
    marts.maintain_daily_mart(staged_example, deliver("transactions_raw", payment(1)))
    copied_root = shutil.copytree(
        staged_example.root,
        tmp_path / "lost",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    warehouse = Warehouse(spark, copied_root)
    input_dir = tmp_path / "new inbox"
    write_rows(input_dir / "new.parquet", "transactions_raw", [payment(2), payment(3)])
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="not the checkpoint that fed the tables"
        ):
            marts.maintain_daily_mart(warehouse, str(input_dir))
    marts.maintain_daily_mart(warehouse, str(input_dir), Pace(new_checkpoint=True))
    assert column(warehouse.daily_mart.read(), "tx_total") == [3]


def test_withheld_groups_after_stream_restart_match_full_rebuild(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    warehouse = dataset.warehouse_with_dimensions()
    job = with_crash_and_restart(
        marts.maintain_daily_mart, "mart.daily_city_category", on_run=2
    )
    replay_deliveries(warehouse, job, dataset.staged.randomSplit([1.0, 1.0], seed=3))
    streamed_rows = values(warehouse.table(DAILY_WITHHELD).read(), *schemas.DAILY_MART)
    assert rebuild_daily_mart(warehouse, dataset.star()) > 0
    assert streamed_rows == values(
        warehouse.table(DAILY_WITHHELD).read(), *schemas.DAILY_MART
    )


def test_late_payment_merges_two_sessions(warehouse, deliver):
    def process_payments(*times: str) -> list[tuple]:
        input_dir = deliver(
            "transactions_raw", *[payment(0, at=f"2026-03-08 {time}") for time in times]
        )
        sessions.maintain_sessions(warehouse, input_dir)
        return values(
            warehouse.table(sessions.SESSIONS).read(), "started_at", "tx_count"
        )

    assert len(process_payments("01:45:00", "02:45:00", "03:15:00.000001")) == 3
    assert process_payments("02:15:00") == [
        ("2026-03-08 01:45:00", 3),
        ("2026-03-08 03:15:00.000001", 1),
    ]


def test_alert_is_retracted_when_later_payments_lower_decline_rate(warehouse, deliver):
    def process_payments(count: int, status: str, time: str) -> list[str]:
        input_dir = deliver(
            "transactions_raw",
            *[payment(0, status=status, at=f"2026-10-10 {time}:00")] * count,
        )
        alerts.maintain_decline_alerts(warehouse, input_dir)
        return [
            start[11:16]
            for start in column(
                warehouse.table(alerts.DECLINE_ALERTS).read(), "window_start"
            )
        ]

    assert process_payments(3, "declined", "12:00") == [
        "11:15",
        "11:30",
        "11:45",
        "12:00",
    ]
    assert process_payments(4, "success", "12:30") == ["11:15", "11:30"]


def test_very_late_payment_recomputes_only_affected_windows(warehouse, deliver):
    declines = [
        payment(0, merchant=2, status="declined", at=f"2026-09-{day} 12:00:00")
        for day in ("01", "20")
    ] * 3
    alerts.maintain_decline_alerts(warehouse, deliver("transactions_raw", *declines))
    late_and_new = payment(0, at="2026-09-01 12:00:00"), payment(
        0, merchant=2, at="2026-10-11 12:00:00"
    )
    alerts.maintain_decline_alerts(
        warehouse, deliver("transactions_raw", *late_and_new)
    )
    table = warehouse.table(alerts.DECLINE_ALERTS)
    assert table.read().count() == count_rows_on_disk(table) == 8


def test_multi_range_filter_uses_separate_range_for_outlier_id(spark):
    ids = create_df(spark, "id bigint", [(5,), (99_990,), (99_999,)])
    assert column(spark.range(100_000).filter(multi_range_filter(ids, "id")), "id") == [
        5,
        *range(99_990, 100_000),
    ]
    assert spark.range(10).filter(multi_range_filter(ids.limit(0), "id")).isEmpty()


def test_reversal_arriving_before_its_payment_is_matched(warehouse, deliver):
    def make_reversal(resend_id: int, loaded_at: str) -> tuple:
        return (resend_id, *payment(5, status="reversed", loaded=loaded_at))

    on_time = make_reversal(1, "2026-10-13 13:00:00")
    too_late = make_reversal(2, "2026-10-13 13:00:00.000001")
    for staged, resent in (
        ([], [on_time, too_late]),
        ([payment(5)], []),
        ([], [on_time]),
    ):
        input_dirs = deliver("transactions_raw", *staged), deliver(
            "transactions_resent", *resent
        )
        reversals.match_reversals(warehouse, *input_dirs)
        assert warehouse.table(reversals.REVERSED_PAYMENTS).is_empty() == (
            too_late in resent
        )
    assert values(warehouse.table(reversals.REVERSED_PAYMENTS).read()) == [
        (1, 5, 1, "100.00", 72 * 3600)
    ]


def test_malformed_message_is_quarantined_with_payload_and_reason(warehouse, deliver):
    # The first payload is deliberately truncated.
    messages = [
        (1, "2026-10-11 00:00:00", '{"amount":'),
        (2, "2026-10-11 00:00:00", '{"amount":2}'),
    ]
    intake.consume_feed(warehouse, deliver("payment_messages", *messages, *messages))
    assert values(
        warehouse.table(intake.BAD_MESSAGES).read(), "payload", "outcome"
    ) == [('{"amount":', "bad_json")]
    assert values(warehouse.staging.read(), "tx_id", "message_id", "amount") == [
        (1, 2, "2.00")
    ]
