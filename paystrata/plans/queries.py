"""Batch jobs that run over a folder of input tables. Loads are repeated to demonstrate idempotency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from paystrata import schemas
from paystrata.dataset import (
    AS_OF,
    FIRST_LOAD_END,
    Dataset,
    is_loaded_before,
    summarise_runs,
)
from paystrata.functions.measures import sum_money, zero_if_null, total_spend
from paystrata.functions.times import hour_start
from paystrata.operators.increments import (
    filter_above_watermark,
    filter_between_dates,
    high_watermark,
    split_by_arrival,
    window_start,
)
from paystrata.operators.keyed import (
    with_match_flag,
    semi_join,
    join_null_safe,
    all_not_null,
    union_all,
)
from paystrata.operators.loads import insert_if_absent
from paystrata.operators.sizing import repartition_by_size
from paystrata.plans import corrections, dimensions, fact, history, jobs, marts
from paystrata.plans.compaction import compact
from paystrata.plans.layers import to_facts
from paystrata.plans.staging import stage_payments
from paystrata.plans.warehouse import DAILY_MART, Warehouse
from paystrata.plans.wide import write_wide_rows
from paystrata.quality.constraints import find_orphan_keys, require_foreign_keys
from paystrata.quality.monitors import with_hourly_watermark
from paystrata.quality.reconcile import reconcile_layers_by
from paystrata.schemas import COUNT, FLAG, ID, INT, TOTAL, schema
from paystrata.scratch import pinned
from paystrata.session import run_in_parallel, create_literal_df
from paystrata.sources.table import Table

MIDDLE_RUN_DAY = date(2026, 10, 8)
MIDDLE_LOAD_END = date(2026, 10, 9)
EARLY_APPEND_END = date(2026, 9, 15)


def _flag_added(
    stored_df: DataFrame, original_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    return with_match_flag(stored_df, original_df, [key], flag_col).withColumn(
        flag_col, ~col(flag_col)
    )


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging and the dimensions, create any missing core tables, and return each table's row count."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()
    warehouse.staging.append(dataset.staged)
    return union_all(
        table.read().agg(
            lit(table.layout.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in warehouse.open_tables()
    )


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming payments to staging and return the stored rows with their new ids and load time."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.staging.append(dataset.staged)
    last_id = warehouse.staging.watermark()
    stage_payments(warehouse, dataset.incoming)
    return filter_above_watermark(warehouse.staging.read(), last_id).select(
        "tx_id", *schemas.PAYMENT, "loaded_at"
    )


def _load_dimension_twice(
    dimension: Table, original_df: DataFrame, exports: DataFrame
) -> DataFrame:
    dimension.append(original_df)
    for _ in range(2):
        dimensions.load_dimension(dimension, exports)
    return _flag_added(
        dimension.read().select(*original_df.columns),
        original_df,
        dimension.layout.key[0],
        "is_new",
    )


def load_dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client exports and return the client dimension with inserted rows flagged."""
    dataset = Dataset(spark, data_dir)
    return _load_dimension_twice(
        Warehouse.temporary(spark).clients, dataset.clients, dataset.client_exports
    )


def load_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merchant exports and return the merchant dimension with inserted rows flagged."""
    dataset = Dataset(spark, data_dir)
    return _load_dimension_twice(
        Warehouse.temporary(spark).merchants,
        dataset.merchants,
        dataset.merchant_exports,
    )


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three watermark-based loads: early rows, all rows, and a rerun."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()
    for staged in (dataset.first_load, dataset.staged, dataset.staged):
        fact.load_new_facts(warehouse, staged)
    return warehouse.fact.read().select(*schemas.FACT, "loaded_at")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging-to-star job twice and return each run's insert counts, table state and check result."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()
    runs = []
    for _ in range(2):
        result = jobs.run_star(
            warehouse,
            dataset.client_exports,
            dataset.merchant_exports,
            dataset.staged,
            strict=False,
        )
        (fact_rub,) = warehouse.fact.read().agg(sum_money("amount_rub")).first()
        runs.append(
            dict(
                result.figures,
                watermark=warehouse.fact.watermark(),
                fact_rub=fact_rub,
                passed=result.passed,
            )
        )
    count_fields = dict.fromkeys(
        ("new_clients", "new_merchants", "new_facts", "staged_rows", "fact_rows"), COUNT
    )
    return summarise_runs(
        spark, runs, **count_fields, watermark=ID, fact_rub=TOTAL, passed=FLAG
    )


def load_fact_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly batches atomically with foreign keys enforced; return each batch's outcome and loaded row count."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()
    batch_results = fact.load_atomic_batches(warehouse, dataset.staged)
    loaded_counts = (
        semi_join(dataset.staged, warehouse.fact.read(), ["tx_id"])
        .groupBy(hour_start(col("loaded_at")).alias("batch_hour"))
        .agg(count("*").alias("fact_rows"))
    )
    return join_null_safe(
        batch_results, loaded_counts, ["batch_hour"], "left"
    ).withColumn("fact_rows", zero_if_null("fact_rows"))


def insert_resent_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert resent records whose key is missing and return the stored row for each resent id, flagging inserts."""
    dataset = Dataset(spark, data_dir)
    staging = Warehouse.temporary(spark).staging
    staging.append(dataset.staged)
    for _ in range(2):
        insert_if_absent(staging, dataset.resent, first_by=["resend_id"])
    resent_df = semi_join(
        staging.read(), dataset.resent.select("tx_id").distinct(), ["tx_id"]
    )
    return _flag_added(
        resent_df.select("tx_id", *schemas.PAYMENT), dataset.staged, "tx_id", "inserted"
    )


def repair_watermark_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments skipped by hourly watermark loads, after inserting them by key and validating the facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    watermarked_df = with_hourly_watermark(dataset.staged)
    is_above_watermark = col("tx_id") > col("watermark")
    warehouse.fact.append(to_facts(watermarked_df.filter(is_above_watermark)))
    skipped_df = watermarked_df.filter(~is_above_watermark)
    for _ in range(2):
        insert_if_absent(warehouse.fact, to_facts(skipped_df))
    jobs.run_checks(
        warehouse,
        jobs.STAR_CHECK,
        staged=dataset.staged.filter(all_not_null("loaded_at")),
    )
    return skipped_df.select("tx_id", "loaded_at", "watermark")


def placeholder_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder dimension members created for orphan keys, filled in from the exports where possible."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()

    def load_placeholders(dimension: Table, exports: DataFrame) -> DataFrame:
        dimensions.add_placeholders(dimension, dataset.staged)
        dimensions.complete_placeholders(dimension, exports)
        return dimension.read()

    clients, merchants = run_in_parallel(
        spark,
        lambda: load_placeholders(warehouse.clients, dataset.client_exports),
        lambda: load_placeholders(warehouse.merchants, dataset.merchant_exports),
    )
    require_foreign_keys(dataset.staged, clients, merchants)
    members = union_all(
        df.withColumnsRenamed(
            {f"{dim_name}_id": "member_id", name_col: "member_name"}
        ).withColumn("dimension", lit(dim_name))
        for dim_name, name_col, df in (
            ("client", "full_name", clients),
            ("merchant", "merchant_name", merchants),
        )
    )
    orphan_keys = find_orphan_keys(
        dataset.staged, dataset.clients, dataset.merchants
    ).withColumnRenamed("missing_id", "member_id")
    return members.join(orphan_keys, ["dimension", "member_id"]).select(
        "dimension",
        "member_id",
        "member_name",
        "city",
        "category",
        "is_placeholder",
        "tx_count",
    )


def mart_daily_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mart rows for the trailing window without writing them."""
    star = Dataset(spark, data_dir).star()
    window_star = star.with_facts(filter_between_dates(star.facts, window_start(AS_OF)))
    valid_df = marts.build_daily_rows(window_star).filter(all_not_null(*DAILY_MART.key))
    return DAILY_MART.conform(valid_df).select(*schemas.DAILY_MART)


def mart_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client mart rows without writing them."""
    return marts.build_client_rows(
        Dataset(spark, data_dir).star().without_unknown_merchants()
    ).select(*schemas.CLIENT_MART)


def refresh_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart from the early rows, refresh its trailing window from all rows, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    marts.rebuild_daily_mart(warehouse, dataset.star(dataset.first_load))
    marts.refresh_daily_window(warehouse, dataset.star(), AS_OF)
    return warehouse.daily_mart.read().select(*schemas.DAILY_MART, "updated_at")


def backfill_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily mart from the full history, including all late-arriving payments, and return it."""
    warehouse = Warehouse.temporary(spark)
    marts.rebuild_daily_mart(warehouse, Dataset(spark, data_dir).star())
    return warehouse.daily_mart.read().select(*schemas.DAILY_MART)


def refresh_client_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client mart from the early facts, fully refresh it from all facts, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for staged in (dataset.first_load, dataset.staged):
        marts.rebuild_client_mart(
            warehouse, dataset.star(staged).without_unknown_merchants()
        )
    return warehouse.client_mart.read().select(*schemas.CLIENT_MART, "updated_at")


def merge_client_mart_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the second load into the client mart and return the updated rows with their new transaction counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    marts.rebuild_client_mart(
        warehouse, dataset.star(dataset.first_load).without_unknown_merchants()
    )
    increment = dataset.star(dataset.second_load).without_unknown_merchants()
    for _ in range(2):
        marts.add_to_client_mart(warehouse, increment, marks={"increment": 1})
    new_tx_counts = increment.facts.groupBy("client_id").agg(count("*").alias("new_tx"))
    metric_cols = [
        "tx_count",
        "total_rub",
        "avg_check_rub",
        "declined_share",
        "last_tx_ts",
    ]
    return new_tx_counts.join(
        warehouse.client_mart.read().select("client_id", *metric_cols), "client_id"
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star-to-marts job on the early facts, then on all facts, and return each run's row counts and totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    runs = []
    for staged in (dataset.first_load, dataset.staged):
        star = dataset.star(staged)
        with pinned(
            star.without_orphans().facts.drop("tx_id", "amount", "currency")
        ) as facts:
            result = jobs.run_marts(
                warehouse, AS_OF, star=star.with_facts(facts), strict=False
            )
        runs.append(
            dict(
                result.figures,
                daily_rows=warehouse.daily_mart.read().count(),
                passed=result.passed,
            )
        )
    total_fields = dict.fromkeys(("fact_rub", "daily_rub", "client_rub"), TOTAL)
    return summarise_runs(
        spark, runs, daily_rows=COUNT, client_rows=COUNT, **total_fields, passed=FLAG
    )


def load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table after three watermark-based loads: early rows, all rows, and a rerun."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for staged in (dataset.first_load, dataset.staged, dataset.staged):
        jobs.run_wide(warehouse, dataset.star(staged), strict=False)
    return warehouse.wide.read().select(*schemas.WIDE, "tx_month", "loaded_at")


def ordered_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide rows above the first load's watermark, ordered by id. The watermark is a scalar subquery."""
    dataset = Dataset(spark, data_dir)
    watermark = high_watermark(dataset.star(dataset.first_load).wide()).scalar()
    return (
        dataset.star(filter_above_watermark(dataset.staged, watermark))
        .wide()
        .select(*schemas.WIDE)
        .orderBy("tx_id")
    )


def compact_wide_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the wide table after three appends and return each month's summary statistics and file counts."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse.temporary(spark).wide
    is_early = is_loaded_before(EARLY_APPEND_END)
    for staged in (
        dataset.first_load.filter(is_early),
        dataset.first_load.filter(~is_early),
        dataset.second_load,
    ):
        table.append(write_wide_rows(table, dataset.star(staged)))
    compaction_results = [
        (result.partition, result.files_before, result.files_after)
        for result in compact(table)
    ]
    file_counts = create_literal_df(
        spark,
        schema(tx_month=INT, files_before=COUNT, files_after=COUNT),
        compaction_results,
    )
    wide_df = table.read()
    monthly_stats = (
        repartition_by_size(wide_df, ["tx_id"], wide_df.count())
        .groupBy("tx_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("tx_id").alias("distinct_ids"),
            F.min("tx_id").alias("min_tx_id"),
            F.max("tx_id").alias("max_tx_id"),
            sum_money("amount_rub").alias("sum_rub"),
        )
    )
    return monthly_stats.join(file_counts, "tx_month")


def incremental_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's row count and spend after each of four cycles. The last cycle has no new input."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()
    runs = []
    schedule = [
        (FIRST_LOAD_END, dataset.first_load),
        (MIDDLE_RUN_DAY, dataset.staged.filter(is_loaded_before(MIDDLE_LOAD_END))),
        (AS_OF, dataset.staged),
        (AS_OF, dataset.staged),
    ]
    for as_of, staged in schedule:
        result = jobs.run_cycle(warehouse, as_of, staged=staged, strict=False)
        runs.append(
            dict(
                result.figures,
                wide_rub=warehouse.wide.read().agg(total_spend()).first()[0],
            )
        )
    total_fields = dict.fromkeys(
        ("fact_rub", "daily_rub", "client_rub", "wide_rub"), TOTAL
    )
    return summarise_runs(spark, runs, fact_rows=COUNT, wide_rows=COUNT, **total_fields)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job after two cycles and a dimension load; return the recovered row counts and final totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()
    for staged in (dataset.first_load, dataset.staged):
        jobs.run_cycle(warehouse, AS_OF, staged=staged, strict=False)
    dimensions.load_dimensions(
        warehouse, dataset.client_exports, dataset.merchant_exports
    )
    metrics = jobs.run_repair(warehouse, dataset.staged, strict=False).figures
    fields = {
        **dict.fromkeys(
            (
                "released_facts",
                "skipped_facts",
                "staged_rows",
                "fact_rows",
                "wide_rows",
            ),
            COUNT,
        ),
        **dict.fromkeys(("fact_rub", "daily_rub", "client_rub"), TOTAL),
    }
    return summarise_runs(spark, [metrics], **fields).drop("run_no")


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent records into the fact table and return it with the ``resend_id`` applied to each payment."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.fact.append(to_facts(dataset.staged))
    for _ in range(2):
        corrections.merge_corrections(warehouse, dataset.resent)
    return warehouse.fact.read().select(
        "tx_id", *schemas.PAYMENT, "tx_date", "amount_rub", "resend_id"
    )


def restate_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute only the dates affected by corrections and return the daily mart rows that changed."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()
    run_in_parallel(
        spark,
        lambda: warehouse.fact.append(to_facts(dataset.staged)),
        lambda: marts.rebuild_daily_mart(warehouse, dataset.star()),
    )
    before_df = warehouse.daily_mart.read()
    corrections.merge_corrections(warehouse, dataset.resent)
    corrections.restate_corrected_dates(warehouse)
    return marts.diff_daily_marts(before_df, warehouse.daily_mart.read())


def restate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table's monthly row counts and spend before and after restating corrected payments."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_dimensions()
    run_in_parallel(
        spark,
        lambda: warehouse.fact.append(to_facts(dataset.staged)),
        lambda: warehouse.wide.append(write_wide_rows(warehouse.wide, dataset.star())),
    )
    before_df = warehouse.wide.read()
    corrections.merge_corrections(warehouse, dataset.resent)
    corrections.restate_corrected_wide_rows(warehouse)
    return reconcile_layers_by(
        "tx_month", old=before_df, new=warehouse.wide.read()
    ).drop("passed")


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 client history after merging the newer half of the exports, then the older half twice."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history.initialize_history(warehouse, dataset.clients)
    older_exports, newer_exports = split_by_arrival(dataset.client_exports, "export_id")
    for batch in (newer_exports, older_exports, older_exports):
        history.merge_into_history(warehouse, batch)
    return (
        warehouse.table(history.CLIENT_HISTORY)
        .read()
        .select(*history.CLIENT_HISTORY.schema.names)
    )
