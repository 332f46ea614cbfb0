"""Table layouts and access for the warehouse layers: ``stg``, ``dds``, ``mart`` and ``dwh``."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from paystrata import schemas
from paystrata.functions.money import FIXED_RATES, Rates
from paystrata.functions.times import load_time, utc_now
from paystrata.plans.layers import Star
from paystrata.schemas import COUNT, FLAG, ID, TIME, schema
from paystrata.scratch import create_scratch_folder
from paystrata.sources.table import Clock, TableLayout, Table, by_month


def null() -> Column:
    return lit(None)


STAGING = TableLayout(
    "stg.transactions_raw",
    schema(tx_id=ID, **schemas.PAYMENT, loaded_at=TIME, batch_ts=TIME, message_id=ID),
    key=("tx_id",),
    sort_by=("tx_id",),
    defaults={"loaded_at": load_time, "batch_ts": null, "message_id": null},
    serial="tx_id",
)
CLIENTS = TableLayout(
    "dds.dim_client",
    schema(**schemas.CLIENT, is_placeholder=FLAG),
    key=("client_id",),
    sort_by=("client_id",),
    defaults={"is_placeholder": lambda: lit(False)},
)
MERCHANTS = TableLayout(
    "dds.dim_merchant",
    schema(**schemas.MERCHANT, is_placeholder=FLAG),
    key=("merchant_id",),
    sort_by=("merchant_id",),
    defaults={"is_placeholder": lambda: lit(False)},
)
FACT = TableLayout(
    "dds.fact_transactions",
    schema(**schemas.FACT, loaded_at=TIME, resend_id=ID),
    key=("tx_id",),
    partitioning=by_month("tx_date"),
    sort_by=("tx_date", "tx_id"),
    defaults={"loaded_at": load_time, "resend_id": null},
    serial="tx_id",
)
# Both marts also store the counts used to compute their averages and shares, so incremental updates are exact.
DAILY_MART = TableLayout(
    "mart.daily_city_category",
    schema(**schemas.DAILY_MART, updated_at=TIME, tx_priced=COUNT),
    key=("report_date", "city", "category"),
    partitioning=by_month("report_date", "report_month"),
    sort_by=("report_date", "city", "category"),
    defaults={"updated_at": load_time},
)
CLIENT_MART = TableLayout(
    "mart.client_stats",
    schema(**schemas.CLIENT_MART, updated_at=TIME, tx_declined=COUNT, tx_priced=COUNT),
    key=("client_id",),
    sort_by=("client_id",),
    defaults={"updated_at": load_time},
)
WIDE = TableLayout(
    "dwh.transactions_wide",
    schema(**schemas.WIDE, loaded_at=TIME),
    key=("tx_id",),
    partitioning=by_month("tx_date"),
    sort_by=("tx_date", "city", "category", "tx_id"),
    defaults={"loaded_at": load_time},
    serial="tx_id",
)
CORE_TABLES = (STAGING, CLIENTS, MERCHANTS, FACT, DAILY_MART, CLIENT_MART, WIDE)


class Warehouse:
    """Access to the tables under ``root``. All state is stored there, so a new instance can resume another's work.

    An instance sees a snapshot of each table, plus its own writes, until ``refresh`` is called or a job starts.
    ``clock`` provides the timestamps for published versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rates: Rates = FIXED_RATES,
        clock: Clock = utc_now,
    ):
        self.spark = spark
        self.root = str(root)
        self.rates = rates
        self.clock = clock
        self._opened: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that lasts until the application ends."""
        return cls(spark, str(create_scratch_folder(spark)))

    def path_of(self, layout: TableLayout) -> str:
        return f"{self.root}/{layout.name.replace('.', '/')}"

    def table(self, layout: TableLayout) -> Table:
        """Open a table, creating an empty one if it does not exist."""
        if layout.name not in self._opened:
            self._opened[layout.name] = Table(
                self.spark, self.path_of(layout), layout, self.clock
            ).create()
        return self._opened[layout.name]

    def has(self, layout: TableLayout) -> bool:
        return Table(self.spark, self.path_of(layout), layout).exists()

    def write_counts(self) -> dict[Table, int]:
        """Return the number of writes this instance has stored in each open table."""
        return {table: len(table.own_writes) for table in self._opened.values()}

    def refresh(self) -> None:
        """Refresh all open tables to pick up versions published by other writers."""
        for table in self._opened.values():
            table.refresh()

    def open_tables(self) -> list[Table]:
        """Return the core tables at their latest versions, creating missing ones and preserving existing rows."""
        self.refresh()
        return [self.table(layout) for layout in CORE_TABLES]

    @property
    def staging(self) -> Table:
        return self.table(STAGING)

    @property
    def clients(self) -> Table:
        return self.table(CLIENTS)

    @property
    def merchants(self) -> Table:
        return self.table(MERCHANTS)

    @property
    def fact(self) -> Table:
        return self.table(FACT)

    @property
    def daily_mart(self) -> Table:
        return self.table(DAILY_MART)

    @property
    def client_mart(self) -> Table:
        return self.table(CLIENT_MART)

    @property
    def wide(self) -> Table:
        return self.table(WIDE)

    def star(self) -> Star:
        """Return the current snapshot of the fact and dimension tables."""
        return Star(self.fact.read(), self.clients.read(), self.merchants.read())
