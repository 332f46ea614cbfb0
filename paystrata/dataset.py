"""Expose a directory of input tables as warehouse layers.

Each package's ``queries`` module runs that package's code on the directory through functions with the
signature ``(spark, data_dir)``. Queries that write tables use a temporary warehouse.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.functions.times import midnight
from paystrata.plans.layers import Star, to_facts, with_date_and_roubles
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import INT, schema
from paystrata.session import run_in_parallel, create_literal_df
from paystrata.sources.inputs import Inputs

# Business date used by the queries, and the cutoff that splits history into two loads.
AS_OF = date(2026, 10, 10)
FIRST_LOAD_END = date(2026, 10, 6)


def is_loaded_before(cutoff_date: date) -> Column:
    """Check whether a row was staged before the start of ``cutoff_date``; false if ``loaded_at`` is null."""
    return col("loaded_at").isNotNull() & (col("loaded_at") < midnight(cutoff_date))


def summarise_runs(spark: SparkSession, runs: list[dict], **columns) -> DataFrame:
    """Return one row of metrics per job run, numbered by ``run_no``. ``columns`` maps metric names to types."""
    rows = [
        (run_no, *[run[name] for name in columns])
        for run_no, run in enumerate(runs, start=1)
    ]
    return create_literal_df(spark, schema(run_no=INT, **columns), rows)


class Dataset(Inputs):
    @property
    def first_load(self) -> DataFrame:
        """Staged rows loaded before ``FIRST_LOAD_END``."""
        return self.staged.filter(is_loaded_before(FIRST_LOAD_END))

    @property
    def second_load(self) -> DataFrame:
        """Staged rows not included in ``first_load``."""
        return self.staged.filter(~is_loaded_before(FIRST_LOAD_END))

    @property
    def payments(self) -> DataFrame:
        """All staged rows with date, month and rouble amount columns added."""
        return with_date_and_roubles(self.staged)

    def star(self, staged: DataFrame | None = None) -> Star:
        """Build a star schema from ``staged`` (default: all staged rows). Orphan keys are not filtered out."""
        return Star(
            to_facts(self.staged if staged is None else staged),
            self.clients,
            self.merchants,
        )

    def warehouse_with_dimensions(self) -> Warehouse:
        """Create a temporary warehouse with only the client and merchant dimensions loaded."""
        warehouse = Warehouse.temporary(self.spark)
        run_in_parallel(
            self.spark,
            lambda: warehouse.clients.append(self.clients),
            lambda: warehouse.merchants.append(self.merchants),
        )
        return warehouse
