"""The command line. Each command is one job for a scheduler to call; a failed check exits with status 1."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from paystrata.catalogue import WAREHOUSE_REPORTS, existing_tables, folder_queries
from paystrata.functions.times import month_of
from paystrata.operators.increments import REFRESH_WINDOW_DAYS
from paystrata.plans import corrections, dimensions, history, jobs, retention
from paystrata.plans.compaction import TARGET_FILE_BYTES, compact
from paystrata.plans.export import run_export
from paystrata.plans.extract import extract_new_payments
from paystrata.plans.staging import stage_payments
from paystrata.plans.views import publish_views
from paystrata.plans.warehouse import Warehouse
from paystrata.quality.gates import CheckFailed
from paystrata.reports.clients import write_statements
from paystrata.reports.estimates import rebuild_audience_sketches
from paystrata.reports.merchants import rebuild_merchant_mart
from paystrata.schemas import INPUTS
from paystrata.session import build_session, create_literal_df
from paystrata.sources import synthetic
from paystrata.sources.database import Database
from paystrata.streaming import (
    alerts,
    clients,
    cycle,
    intake,
    marts,
    reversals,
    sessions,
)
from paystrata.streaming.runner import Pace

Options = argparse.Namespace

STREAMS = {
    "files": intake.ingest_files,
    "messages": intake.consume_feed,
    "warehouse": cycle.maintain_warehouse,
    "daily-mart": marts.maintain_daily_mart,
    "client-mart": marts.maintain_client_mart,
    "clients": clients.maintain_current_clients,
    "alerts": alerts.maintain_decline_alerts,
    "sessions": sessions.maintain_sessions,
    "reversals": reversals.match_reversals,
}


def _read_input(spark: SparkSession, table: str, path: str | None) -> DataFrame:
    """Parquet files with the schema of an input table; no rows without a path."""
    return (
        spark.read.schema(INPUTS[table]).parquet(path)
        if path
        else create_literal_df(spark, INPUTS[table])
    )


def _generate(warehouse: Warehouse, options: Options) -> dict:
    """Stage a batch of generated payments, and add the generated clients and merchants that are missing."""
    spark, seed = warehouse.spark, options.seed
    new_clients, new_merchants = dimensions.load_dimensions(
        warehouse,
        synthetic.generate_client_exports(spark, options.clients, seed),
        synthetic.generate_merchant_exports(spark, options.merchants, seed),
    )
    batch = synthetic.generate_payments(
        spark, options.at, options.rows, seed, options.clients, options.merchants
    )
    return dict(
        staged=stage_payments(warehouse, batch),
        new_clients=new_clients,
        new_merchants=new_merchants,
    )


def _stage(warehouse: Warehouse, options: Options) -> dict:
    """Append Parquet batches of incoming payments to staging."""
    return dict(
        staged=stage_payments(
            warehouse,
            _read_input(warehouse.spark, "incoming_payments", options.batches),
        )
    )


def _read_exports(spark: SparkSession, options: Options) -> list[DataFrame]:
    return [
        _read_input(spark, table, getattr(options, table))
        for table in ("client_exports", "merchant_exports")
    ]


def _star(warehouse: Warehouse, options: Options) -> dict:
    """Load the dimensions from their exports and the fact from staging."""
    return jobs.run_star(
        warehouse, *_read_exports(warehouse.spark, options), strict=options.strict
    ).figures


def _marts(warehouse: Warehouse, options: Options) -> dict:
    """Refresh the daily mart's window and rebuild the client mart."""
    return jobs.run_marts(
        warehouse, options.as_of, options.window_days, strict=options.strict
    ).figures


def _wide(warehouse: Warehouse, options: Options) -> dict:
    """Append new facts to the wide table."""
    return jobs.run_wide(warehouse, strict=options.strict).figures


def _cycle(warehouse: Warehouse, options: Options) -> dict:
    """Stage any payments and load any exports, then carry what is new through fact, marts and wide table."""
    payments = options.payments and _read_input(
        warehouse.spark, "incoming_payments", options.payments
    )
    exports = _read_exports(warehouse.spark, options)
    return jobs.run_hour(
        warehouse,
        options.as_of,
        payments,
        *exports,
        options.window_days,
        options.strict,
    ).figures


def _check(warehouse: Warehouse, options: Options) -> dict:
    """Reconcile the stored layers without loading anything."""
    return jobs.JobResult({}, jobs.run_checks(warehouse)).figures


def _repair(warehouse: Warehouse, options: Options) -> dict:
    """Load what quarantine can release or a watermark skipped, and bring all layers level."""
    return jobs.run_repair(warehouse, strict=options.strict).figures


def _correct(warehouse: Warehouse, options: Options) -> dict:
    """Apply resent payments to the fact, both marts and the wide table."""
    resent = _read_input(warehouse.spark, "transactions_resent", options.resent)
    return dict(corrected=corrections.apply_corrections(warehouse, resent))


def _history(warehouse: Warehouse, options: Options) -> dict:
    """Merge client exports into the type 2 history."""
    history.initialize_history(warehouse, warehouse.clients.read())
    exports = _read_input(warehouse.spark, "client_exports", options.client_exports)
    return dict(new_records=history.merge_into_history(warehouse, exports))


def _statements(warehouse: Warehouse, options: Options) -> dict:
    """Write the client statements of the as-of date's month."""
    return dict(
        lines=write_statements(warehouse, warehouse.star(), month_of(options.as_of))
    )


def _merchants(warehouse: Warehouse, options: Options) -> dict:
    """Rebuild the merchant mart and the daily audience sketches of the merchant categories."""
    star = warehouse.star()
    return dict(
        merchants=rebuild_merchant_mart(warehouse, star),
        sketches=rebuild_audience_sketches(warehouse, star),
    )


def _extract(warehouse: Warehouse, options: Options) -> dict:
    """Pull new payments from the database set as spark.paystrata.database.<name>.<JDBC option>."""
    return dict(
        extracted=extract_new_payments(
            warehouse, Database.from_settings(warehouse.spark, options.database)
        )
    )


def _export(warehouse: Warehouse, options: Options) -> dict:
    """Send new wide rows to the store set as spark.paystrata.target.<name>.path or .database."""
    return run_export(warehouse, options.target, strict=options.strict).figures


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job on its inbox; reversals takes the staged inbox and then the resent one."""
    STREAMS[options.job](
        warehouse,
        *options.inbox,
        pace=Pace(options.every, new_checkpoint=options.new_checkpoint),
    )


def _compact(warehouse: Warehouse, options: Options) -> dict:
    """Merge the small files of every table."""
    done = [
        each
        for table in existing_tables(warehouse)
        for each in compact(table, options.target_bytes)
    ]
    before = sum(each.files_before for each in done)
    after = sum(each.files_after for each in done)
    return dict(files_before=before, files_after=after)


def _unused(warehouse: Warehouse, options: Options) -> None:
    """List the folders that the tables stopped using long enough ago, with that age in hours. Nothing is removed."""
    hour = timedelta(hours=1)
    for table in existing_tables(warehouse):
        for folder in retention.unused_folders(table, options.min_age_hours * hour):
            print(f"{table.data / folder.name}\t{folder.age // hour}")


def _views(warehouse: Warehouse, options: Options) -> None:
    """Enter the tables in the catalog under names such as mart.client_stats, which then follow every load."""
    warehouse.open_tables()
    publish_views(warehouse, existing_tables(warehouse))


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a statement on the tables, for example: SELECT * FROM mart.client_stats WHERE city = :city"""
    _views(warehouse, options)
    return warehouse.spark.sql(
        options.statement, dict(pair.split("=", 1) for pair in options.param)
    )


def _report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a report or model on the stored tables."""
    return WAREHOUSE_REPORTS[options.name](warehouse, options.as_of)


def _add_load_commands(
    command: Callable[..., argparse.ArgumentParser], dated: argparse.ArgumentParser
) -> None:
    checked = argparse.ArgumentParser(add_help=False)
    checked.add_argument(
        "--lenient",
        dest="strict",
        action="store_false",
        help="only record a failed check",
    )
    windowed = argparse.ArgumentParser(add_help=False, parents=[dated, checked])
    windowed.add_argument("--window-days", type=int, default=REFRESH_WINDOW_DAYS)
    windowed.add_argument(
        "--all-dates", dest="window_days", action="store_const", const=None
    )
    exported = argparse.ArgumentParser(add_help=False)
    exported.add_argument("--client-exports")
    exported.add_argument("--merchant-exports")

    generate = command(_generate)
    generate.add_argument("--rows", type=int, default=synthetic.BATCH_ROWS)
    generate.add_argument("--clients", type=int, default=synthetic.CLIENT_COUNT)
    generate.add_argument("--merchants", type=int, default=synthetic.MERCHANT_COUNT)
    generate.add_argument("--seed", type=int, default=0)
    generate.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the batch's time",
    )
    command(_stage).add_argument("batches")
    command(_star, checked, exported)
    command(_marts, windowed)
    command(_wide, checked)
    command(_cycle, windowed, exported).add_argument(
        "--payments", help="Parquet batches to stage first"
    )
    command(_check)
    command(_repair, checked)
    command(_correct).add_argument("resent")
    command(_history).add_argument("client_exports")
    command(_statements, dated)
    command(_merchants)
    command(_extract).add_argument("database")
    command(_export, checked).add_argument("target")
    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", nargs="+")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument(
        "--new-checkpoint",
        action="store_true",
        help="replace a lost one; no file may be loaded yet",
    )
    command(_compact).add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )
    command(_unused).add_argument(
        "--min-age-hours", type=float, default=retention.MIN_AGE / timedelta(hours=1)
    )
    command(_views)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paystrata", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        purpose = job.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.add_argument("warehouse", help="the folder that holds the tables")
        added.set_defaults(run=job)
        return added

    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the business date",
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing the first",
    )

    _add_load_commands(command, dated)
    sql = command(_sql, shown)
    sql.add_argument("statement")
    sql.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="bound to :NAME",
    )
    command(_report, dated, shown).add_argument("name", choices=WAREHOUSE_REPORTS)
    query = commands.add_parser(
        "query", help="Run a query on a folder of input tables.", parents=[shown]
    )
    query.add_argument("data_dir")
    query.add_argument("name", choices=folder_queries())
    return parser


def _run(spark: SparkSession, options: Options) -> DataFrame | dict | None:
    if options.command == "query":
        return folder_queries()[options.name](spark, options.data_dir)
    return options.run(Warehouse(spark, options.warehouse), options)


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    spark = build_session(settings=dict(pair.split("=", 1) for pair in options.conf))
    try:
        result = _run(spark, options)
    except CheckFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    if isinstance(result, dict):
        print(" ".join(f"{name}={value}" for name, value in result.items()))
    elif result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=40)
    return 0
