"""Maintain the latest record for each client from a stream of exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from paystrata import schemas
from paystrata.operators.keyed import last_per_key, all_not_null
from paystrata.operators.loads import insert_if_absent
from paystrata.plans.warehouse import Warehouse, null
from paystrata.schemas import ID, TIME, schema
from paystrata.sources.table import TableLayout, Marks
from paystrata.streaming.runner import Pace, read_inbox, run_stream

CURRENT_CLIENTS = TableLayout(
    "dds.client_current",
    schema(**schemas.CLIENT, export_id=ID, changed_at=TIME),
    key=("client_id",),
    sort_by=("client_id",),
    defaults={"export_id": null, "changed_at": null},
)


def seed_current_clients(warehouse: Warehouse, clients: DataFrame) -> int:
    """Insert dimension rows for clients that have no record yet. Any later export overwrites a seeded row."""
    return insert_if_absent(warehouse.table(CURRENT_CLIENTS), clients)


def apply_exports(warehouse: Warehouse, exports: DataFrame, marks: Marks) -> None:
    """Upsert each client's latest export if it is newer than the existing record.

    Records are ordered by ``changed_at`` (nulls are oldest), with ties broken by the higher ``export_id``.
    """
    table = warehouse.table(CURRENT_CLIENTS)
    order_cols = ["changed_at", "export_id"]
    existing_df = table.read().select("client_id", struct(*order_cols).alias("stored"))
    latest_df = last_per_key(exports, CURRENT_CLIENTS.key, order_cols).join(
        existing_df, "client_id", "left"
    )
    table.patch(
        latest_df.filter(
            col("stored").isNull() | (struct(*order_cols) > col("stored"))
        ),
        marks=marks,
    )


def maintain_current_clients(
    warehouse: Warehouse, inbox: str, pace: Pace = Pace()
) -> None:
    """Update the current clients table from the exports in ``inbox``, which may arrive out of order."""
    exports = read_inbox(warehouse.spark, inbox, "client_exports", pace).filter(
        all_not_null("client_id")
    )
    run_stream(warehouse, "current_clients", exports, apply_exports, pace)
