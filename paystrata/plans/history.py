"""Maintain an SCD Type 2 history of each client's name, city and segment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from paystrata.operators.keyed import semi_join, last_per_key, all_not_null, union_all
from paystrata.operators.loads import get_new_rows
from paystrata.operators.ordered import (
    next_row,
    previous_row,
    running_count,
    scan_in_order,
)
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import FLAG, ID, INT, TEXT, TIME, schema
from paystrata.scratch import pinned
from paystrata.sources.table import TableLayout

TRACKED_COLUMNS = dict(full_name=TEXT, city=TEXT, segment=TEXT)

CLIENT_HISTORY = TableLayout(
    "dds.client_history",
    schema(
        client_id=ID,
        version_no=INT,
        **TRACKED_COLUMNS,
        valid_from=TIME,
        valid_to=TIME,
        is_current=FLAG,
    ),
    key=("client_id", "version_no"),
    sort_by=("client_id", "version_no"),
)
# All records merged so far. No-op records are kept too, because one can become a real change when a
# late-arriving record lands just before it.
CLIENT_RECORDS = TableLayout(
    "dds.client_records",
    schema(export_id=ID, client_id=ID, **TRACKED_COLUMNS, changed_at=TIME),
    key=("export_id",),
    sort_by=("export_id",),
)


def initialize_history(warehouse: Warehouse, clients: DataFrame) -> None:
    """Seed each client's initial version with a null ``valid_from``. Does nothing if the history already has rows."""
    history = warehouse.table(CLIENT_HISTORY)
    if history.is_empty():
        initial_values = dict(
            version_no=1, valid_from=None, valid_to=None, is_current=True
        )
        history.append(
            clients.withColumns(
                {name: lit(value) for name, value in initial_values.items()}
            )
        )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate on ``client_id`` and ``changed_at``, keeping the record with the highest ``export_id``."""
    return last_per_key(records, ["client_id", "changed_at"], ["export_id"])


def _filter_changed_records(records: DataFrame) -> DataFrame:
    """Return the records whose tracked columns differ from the client's previous record."""
    with_previous = scan_in_order(
        records, ["client_id"], ["changed_at"], before=previous_row(*TRACKED_COLUMNS)
    )
    return with_previous.filter(
        ~struct(*TRACKED_COLUMNS).eqNullSafe(col("before"))
    ).drop("before")


def _build_scd2_versions(changes: DataFrame) -> DataFrame:
    versions = scan_in_order(
        changes,
        ["client_id"],
        ["changed_at"],
        version_no=running_count(),
        after=next_row("changed_at"),
    )
    return versions.withColumns(
        {
            "valid_from": col("changed_at"),
            "valid_to": col("after.changed_at"),
            "is_current": col("after").isNull(),
        }
    )


def merge_into_history(warehouse: Warehouse, exports: DataFrame) -> int:
    """Merge a batch of exports, which may be late, duplicated or out of order; return the number of new records.

    Versions are recomputed only for clients with a new record. Records are marked as merged after
    the history is published, so replaying the batch recovers from a failure between the two writes.
    """
    history = warehouse.table(CLIENT_HISTORY)
    records_table = warehouse.table(CLIENT_RECORDS)
    valid_records = CLIENT_RECORDS.conform(
        exports.filter(all_not_null("client_id", "changed_at"))
    )
    with pinned(get_new_rows(records_table, valid_records)) as new_records:
        if new_records.isEmpty():
            return 0
        initial_versions = (
            history.read()
            .filter(col("valid_from").isNull())
            .select("client_id", *TRACKED_COLUMNS)
        )
        records = union_all([records_table.read(), new_records, initial_versions])
        with (
            pinned(new_records.select("client_id").distinct()) as affected_ids,
            pinned(
                _deduplicate_records(semi_join(records, affected_ids, ["client_id"]))
            ) as deduplicated,
            pinned(_filter_changed_records(deduplicated)) as changes,
        ):
            history.patch(
                _build_scd2_versions(changes),
                removed=semi_join(history.read(), affected_ids, ["client_id"]),
            )
        return records_table.append(new_records)
