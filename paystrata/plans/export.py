"""Incrementally export wide rows to an external target, using the target's own watermark."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from paystrata import schemas
from paystrata.operators.increments import filter_above_watermark
from paystrata.plans.jobs import JobResult, record_checks
from paystrata.plans.layers import Star
from paystrata.plans.warehouse import WIDE, Warehouse
from paystrata.quality.gates import Check
from paystrata.sources.database import Database
from paystrata.sources.table import Table

SETTINGS_PREFIX = "spark.paystrata.target"
EXPORT_LAYOUT = replace(
    WIDE, name="transactions_wide", schema=schemas.schema(**schemas.WIDE), defaults={}
)


class FileTarget(Table):
    def count(self) -> int:
        return self.read().count()


@dataclass(frozen=True)
class DatabaseTarget:
    database: Database
    table: str

    def create(self) -> "DatabaseTarget":
        self.database.create_if_missing(self.table, EXPORT_LAYOUT.schema)
        return self

    def watermark(self) -> int:
        return self.database.largest(self.table, "tx_id") or 0

    def append(self, df: DataFrame) -> int:
        return (
            0 if df.isEmpty() else self.database.append_at_once(self.table, df, "tx_id")
        )

    def count(self) -> int:
        return self.database.count(self.table)


def open_target(spark: SparkSession, name: str) -> FileTarget | DatabaseTarget:
    """Return the target table configured under ``spark.paystrata.target.<name>``, creating it if it is missing.

    ``.path`` specifies a Parquet directory. Otherwise ``.database`` names a configured database, and
    ``.table`` optionally sets the table name.
    """
    prefix = f"{SETTINGS_PREFIX}.{name}"
    path, database, table = (
        spark.conf.get(f"{prefix}.{key}", None) for key in ("path", "database", "table")
    )
    if path:
        return FileTarget(spark, path, EXPORT_LAYOUT).create()
    if database:
        return DatabaseTarget(
            Database.from_settings(spark, database), table or EXPORT_LAYOUT.name
        ).create()
    raise KeyError(f"set {prefix}.path or {prefix}.database")


def run_export(
    warehouse: Warehouse,
    target_name: str,
    star: Star | None = None,
    strict: bool = True,
) -> JobResult:
    """Append the wide rows above the target's maximum id, then reconcile the target and fact row counts.

    ``star`` defaults to the stored star schema. A failed reconciliation does not roll back the append.
    """
    warehouse.open_tables()
    star = star or warehouse.star()
    target = open_target(warehouse.spark, target_name)
    watermark = target.watermark()
    appended_count = target.append(
        star.with_facts(filter_above_watermark(star.facts, watermark))
        .wide()
        .select(*schemas.WIDE)
    )
    check = Check.of_equal(
        "fact and target row counts",
        dict(fact_rows=star.facts.count(), target_rows=target.count()),
    )
    return JobResult(
        dict(watermark=watermark, appended_rows=appended_count),
        record_checks(warehouse, [check], strict),
    )
