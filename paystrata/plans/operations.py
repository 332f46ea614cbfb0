"""Routine warehouse operations, demonstrated on a folder of input tables: hourly job, exports, SQL and retention."""

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from paystrata.dataset import (
    AS_OF,
    FIRST_LOAD_END,
    Dataset,
    is_loaded_before,
    summarise_runs,
)
from paystrata.functions.measures import zero_if_null, total_spend
from paystrata.functions.times import midnight
from paystrata.plans import export, jobs, marts, retention
from paystrata.plans.views import publish_views
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import COUNT, FLAG, ID, INT, TEXT, TOTAL, schema
from paystrata.scratch import create_scratch_folder
from paystrata.session import create_literal_df
from paystrata.sources.table import Table

LAST_FEED_DAY = date(2026, 10, 17)
SPEND_BY_TABLE = {
    "dds.fact_transactions": "sum(amount_rub) FILTER (WHERE status = 'success')",
    "mart.client_stats": "sum(total_rub)",
    "mart.daily_city_category": "sum(sum_rub)",
    "dwh.transactions_wide": "sum(amount_rub) FILTER (WHERE status = 'success')",
}
MART_REBUILDS = [datetime(2026, 10, day) for day in (4, 6, 8, 10)]
SLOW_WRITE_START, SLOW_WRITE_END = datetime(2026, 10, 10, 1), datetime(2026, 10, 14, 12)
RETENTION_PASSES = [datetime(2026, 10, day) for day in (11, 14, 15)]


def full_hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's row count and spend for three hourly runs: early exports, all new input, no new input."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()
    runs = []
    warehouse.staging.append(dataset.staged)
    exports = dataset.client_exports, dataset.merchant_exports
    early_exports = [
        df.filter(col("changed_at") < midnight(FIRST_LOAD_END)) for df in exports
    ]
    for payments, run_exports in (
        (None, early_exports),
        (dataset.incoming, exports),
        (None, exports),
    ):
        result = jobs.run_hour(
            warehouse, LAST_FEED_DAY, payments, *run_exports, strict=False
        )
        table_metrics = dict(
            dim_client_rows=warehouse.clients.read().count(),
            dim_merchant_rows=warehouse.merchants.read().count(),
            wide_rub=warehouse.wide.read().agg(total_spend()).first()[0],
        )
        runs.append(result.figures | table_metrics)
    count_fields = dict.fromkeys(
        (
            "staged_rows",
            "dim_client_rows",
            "dim_merchant_rows",
            "fact_rows",
            "wide_rows",
        ),
        COUNT,
    )
    total_fields = dict.fromkeys(
        ("fact_rub", "daily_rub", "client_rub", "wide_rub"), TOTAL
    )
    return summarise_runs(spark, runs, **count_fields, **total_fields)


def export_wide_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export metrics and target totals for three file store exports: early facts, all facts, and a rerun."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    runs = []
    target_name = uuid.uuid4().hex
    config_key = f"{export.SETTINGS_PREFIX}.{target_name}.path"
    spark.conf.set(config_key, str(create_scratch_folder(spark)))
    try:
        for staged in (dataset.first_load, dataset.staged, dataset.staged):
            result = export.run_export(
                warehouse,
                target_name,
                dataset.star(staged).without_orphans(),
                strict=False,
            )
            id_count, spend = (
                export.open_target(spark, target_name)
                .read()
                .agg(count_distinct("tx_id"), total_spend())
                .first()
            )
            runs.append(
                dict(
                    result.figures,
                    target_ids=id_count,
                    target_rub=spend,
                    passed=result.passed,
                )
            )
    finally:
        spark.conf.unset(config_key)
    count_fields = dict.fromkeys(
        ("appended_rows", "fact_rows", "target_rows", "target_ids"), COUNT
    )
    return summarise_runs(
        spark, runs, watermark=ID, **count_fields, target_rub=TOTAL, passed=FLAG
    )


def query_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query row counts and spend after each of two cycles, using the same SQL in a session created beforehand."""
    dataset = Dataset(spark, data_dir)
    reader_session = spark.newSession()
    prefix = f"warehouse_{uuid.uuid4().hex}_"
    warehouse = dataset.warehouse_with_dimensions()
    results = []
    publish_views(warehouse, warehouse.open_tables(), prefix)
    query = " UNION ALL ".join(
        f"SELECT '{name}', count(*), coalesce({spend_expr}, 0) FROM {prefix}{name}"
        for name, spend_expr in SPEND_BY_TABLE.items()
    )
    for run_number, staged in enumerate((dataset.first_load, dataset.staged), start=1):
        jobs.run_cycle(warehouse, AS_OF, staged=staged, strict=False)
        results += [(run_number, *row) for row in reader_session.sql(query).collect()]
    for table in warehouse.open_tables():
        spark.sql(f"DROP VIEW {prefix}{table.layout.name}")
    return create_literal_df(
        spark,
        schema(run_no=INT, table_name=TEXT, row_count=COUNT, spend_rub=TOTAL),
        results,
    )


def _get_version_state(mart: Table, number: int) -> tuple[str, int | None, int | None]:
    """Return a version's state, the hours since it was superseded, and its total transaction count."""
    if not mart.exists(number):
        return "writing", None, None
    version = mart.version(number)
    state = "current"
    age_hours = None
    if mart.exists(number + 1):
        age = retention.get_version_age(mart.version(number + 1), mart.clock())
        # An empty version has no folders to check for removal, so fall back to its age.
        is_stored = [(mart.data / folder).exists() for folder in version.folders] or [
            age < retention.MIN_AGE
        ]
        if not any(is_stored):
            return "removed", None, None
        state = "kept"
        age_hours = age // timedelta(hours=1)
    return (
        state,
        age_hours,
        mart.read(version=version).agg(zero_if_null(F.sum("tx_count"))).first()[0],
    )


def expire_replaced_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of five client mart versions after each of three retention passes, two during a slow write."""
    dataset, now, states = Dataset(spark, data_dir), MART_REBUILDS[0], []
    warehouse = Warehouse(spark, str(create_scratch_folder(spark)), clock=lambda: now)
    for now in MART_REBUILDS:
        star_snapshot = dataset.star(
            dataset.staged.filter(is_loaded_before(now.date()))
        )
        marts.rebuild_client_mart(warehouse, star_snapshot.without_unknown_merchants())
    now, mart = SLOW_WRITE_START, warehouse.client_mart

    def run_retention_passes(start: datetime, end: datetime) -> None:
        nonlocal now
        for pass_number, pass_time in enumerate(RETENTION_PASSES, start=1):
            if start < pass_time < end:
                now = pass_time
                retention.expire_unused_writes(mart, retention.MIN_AGE)
                versions = range(1, len(MART_REBUILDS) + 2)
                states.extend(
                    (pass_number, number, *_get_version_state(mart, number))
                    for number in versions
                )
        now = end

    # The audit callback runs after the rows are written but before they are published.
    mart_df = marts.build_client_rows(dataset.star().without_unknown_merchants())
    mart.replace(
        mart_df, audit=lambda df: run_retention_passes(SLOW_WRITE_START, SLOW_WRITE_END)
    )
    run_retention_passes(SLOW_WRITE_END, datetime.max)
    return create_literal_df(
        spark,
        schema(
            pass_no=INT, version_no=INT, state=TEXT, age_hours=COUNT, tx_count=COUNT
        ),
        states,
    )
