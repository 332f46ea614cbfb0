"""Queries that run constraints, reconciliations and monitors on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paystrata.dataset import Dataset
from paystrata.operators.keyed import with_match_flag, all_not_null, union_all
from paystrata.plans import marts
from paystrata.plans.warehouse import DAILY_MART
from paystrata.quality import constraints, monitors, reconcile
from paystrata.scratch import materialize

INPUT_KEYS = {
    "transactions_raw": ("tx_id",),
    "transactions_resent": ("tx_id",),
    "client_exports": ("client_id",),
    "merchant_exports": ("merchant_id",),
    "fx_rates": ("rate_date", "currency"),
}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null keys in every keyed input table."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        constraints.find_key_violations(dataset.read(name), key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in INPUT_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan foreign keys in staged payments and whether each is present in an export."""
    dataset = Dataset(spark, data_dir)
    exported_ids = union_all(
        exports.select(
            lit(name).alias("dimension"), col(f"{name}_id").alias("missing_id")
        ).distinct()
        for name, exports in (
            ("client", dataset.client_exports),
            ("merchant", dataset.merchant_exports),
        )
    )
    orphan_keys = constraints.find_orphan_keys(
        dataset.staged, dataset.clients, dataset.merchants
    )
    return with_match_flag(
        orphan_keys, exported_ids, ["dimension", "missing_id"], "in_exports"
    )


def check_wide_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joined payments that violate each of the wide table's column rules."""
    return constraints.rule_report(
        Dataset(spark, data_dir).star().joined(), constraints.WIDE_RULES
    )


def reconcile_stage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between staging and the payments accepted into the fact table."""
    dataset = Dataset(spark, data_dir)
    return reconcile.row_counts(
        staged=dataset.staged, fact=dataset.star().without_orphans().facts
    )


def reconcile_mart_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total spend across the fact table, the daily mart and the client mart."""
    star = Dataset(spark, data_dir).star()
    accepted = materialize(
        star.accepted_and_joined().drop("tx_id", "amount", "currency", "segment")
    )
    daily_mart = marts.aggregate_daily_groups(accepted).filter(
        all_not_null(*DAILY_MART.key)
    )
    return reconcile.mart_totals(
        accepted, daily_mart, marts.build_client_rows(star.with_facts(accepted))
    )


def reconcile_fact_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the fact table and the wide table."""
    star = Dataset(spark, data_dir).star()
    return reconcile.row_counts(fact=star.without_orphans().facts, wide=star.wide())


def reconcile_layers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and spend of the staging, fact and wide tables by payment date to locate mismatches."""
    star = Dataset(spark, data_dir).star()
    return reconcile.reconcile_layers_by(
        "tx_date",
        staged=star.facts,
        fact=star.without_orphans().facts,
        wide=star.wide(),
    )


def reconcile_resent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resent payment with staging, reporting missing rows and changed columns."""
    dataset = Dataset(spark, data_dir)
    return reconcile.resent_differences(dataset.staged, dataset.resent)


def staging_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the staging id sequence and flag those within a single load."""
    return monitors.id_gaps(Dataset(spark, data_dir).staged)


def hourly_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly staged row counts week over week, including hours with no load."""
    return monitors.hourly_volumes(Dataset(spark, data_dir).staged)


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column with null, distinct, most-frequent-value and out-of-domain counts."""
    return monitors.column_profile(Dataset(spark, data_dir).staged)


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments staged under a new id, with the spend that each overstates."""
    return monitors.repeats(Dataset(spark, data_dir).payments)


def late_rows_missed_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment arrival lag in days and the late-arriving data a refresh window of each length would miss."""
    return monitors.lateness(Dataset(spark, data_dir).payments)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded sample of 25 payments per month and currency, each assigned to an audit queue."""
    return monitors.stratified_sample(Dataset(spark, data_dir).payments)
