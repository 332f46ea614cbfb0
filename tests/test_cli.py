from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from paystrata.catalogue import WAREHOUSE_REPORTS
from paystrata.cli import main
from paystrata.reports.clients import STATEMENTS
from tests.example import TODAY, payment, stage
from tests.rows import write_rows


def test_two_hour_demo_schedule_runs_end_to_end(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    generate_args = [
        "generate",
        root,
        "--rows",
        "300",
        "--clients",
        "40",
        "--merchants",
        "9",
        "--at",
    ]
    commands = [
        [*generate_args, "2026-10-10T12:00"],
        ["star", root],
        ["marts", root, "--as-of", "2026-10-10"],
        ["wide", root],
        [*generate_args, "2026-10-10T13:00"],
        ["cycle", root, "--as-of", "2026-10-10"],
        ["compact", root],
        ["unused", root],
        ["check", root],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert (
        capsys.readouterr()
        .out.splitlines()[-1]
        .startswith("staged_rows=600 fact_rows=600")
    )

    statement = "SELECT count(*) AS tx FROM dwh.transactions_wide WHERE tx_id > :last"
    assert (
        main(
            [
                "sql",
                root,
                statement,
                "--param",
                "last=550",
                "--output",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [{"tx": 50}]


def test_failed_check_exits_nonzero_and_repair_succeeds(loaded_example, capsys):
    stage(loaded_example, payment(8))
    assert main(["check", loaded_example.root]) == 1
    assert "staged_rows=9, fact_rows=8" in capsys.readouterr().err
    assert main(["star", loaded_example.root, "--lenient"]) == 0
    assert main(["repair", loaded_example.root]) == 0
    assert (
        main(
            [
                "sql",
                loaded_example.root,
                "SELECT detail FROM ops.check_log WHERE NOT passed",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("staged_rows=9, fact_rows=8") == 2


def test_ingestion_commands_load_input_files(loaded_example, tmp_path, capsys):
    inputs = {
        "incoming_payments": [("2026-10-11 01:00:00", *payment(0)[1:-1])],
        "transactions_resent": [(1, *payment(1))],
        "client_exports": [
            (1, 1, "Клиент 1", "Казань", "vip", None, "2026-10-11 01:00:00")
        ],
        "payment_messages": [(1, "2026-10-11 01:00:00", "{}")],
    }
    for command, (table, rows) in zip(
        (["stage"], ["correct"], ["history"], ["stream", "messages"]), inputs.items()
    ):
        write_rows(tmp_path / table / "part.parquet", table, rows)
        assert (
            main([command[0], loaded_example.root, *command[1:], str(tmp_path / table)])
            == 0
        )
    assert capsys.readouterr().out.split() == [
        "staged=1",
        "corrected=1",
        "new_records=1",
    ]
    assert loaded_example.staging.watermark() == 11


def test_statements_are_written_per_month(loaded_example, capsys):
    for as_of in ("2026-10-10", "2026-09-30", "2026-10-31"):
        assert main(["statements", loaded_example.root, "--as-of", as_of]) == 0
    assert main(["merchants", loaded_example.root]) == 0
    assert capsys.readouterr().out.split() == [
        "lines=8",
        "lines=0",
        "lines=8",
        "merchants=2",
        "sketches=3",
    ]
    assert loaded_example.table(STATEMENTS).read().count() == 8


def test_query_runs_on_data_directory(spark, data_root, capsys):
    assert main(["query", str(data_root / "sf0.001"), "top_clients"]) == 0
    assert "total_rub" in capsys.readouterr().out


def test_all_reports_run_on_persisted_warehouse(loaded_example):
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda report: report(loaded_example, TODAY).collect(),
            WAREHOUSE_REPORTS.values(),
        )
    rows = dict(zip(WAREHOUSE_REPORTS, results))
    assert (
        len(rows["top_clients"]),
        len(rows["id_gaps"]),
        len(rows["anomaly_scores"]),
    ) == (4, 1, 8)
