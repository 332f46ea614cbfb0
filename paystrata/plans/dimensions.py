"""Load the insert-only client and merchant dimensions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paystrata.functions.text import CLIENT_LABEL, MERCHANT_LABEL, numbered_name
from paystrata.operators.keyed import first_per_key, semi_join, all_not_null, union_all
from paystrata.operators.loads import insert_if_absent
from paystrata.plans.warehouse import CLIENTS, MERCHANTS, Warehouse
from paystrata.quality.constraints import find_missing_members
from paystrata.session import run_in_parallel
from paystrata.sources.table import Table

log = logging.getLogger(__name__)

PLACEHOLDER_NAMES = {
    CLIENTS.name: ("full_name", CLIENT_LABEL),
    MERCHANTS.name: ("merchant_name", MERCHANT_LABEL),
}


def load_dimension(dimension: Table, exports: DataFrame) -> int:
    """Insert each new member from its earliest export and return the number of inserted rows.

    Existing members are never updated. Records with a null key are rejected.
    """
    rejected_count = exports.filter(~all_not_null(*dimension.layout.key)).count()
    if rejected_count:
        log.warning(
            "%s: refused %d records without a key",
            dimension.layout.name,
            rejected_count,
        )
    return insert_if_absent(dimension, exports, first_by=["export_id"])


def load_dimensions(
    warehouse: Warehouse, client_exports: DataFrame, merchant_exports: DataFrame
) -> list[int]:
    """Load both dimensions and return the counts of new clients and new merchants."""
    return run_in_parallel(
        warehouse.spark,
        lambda: load_dimension(warehouse.clients, client_exports),
        lambda: load_dimension(warehouse.merchants, merchant_exports),
    )


def add_placeholders(dimension: Table, payments: DataFrame) -> int:
    """Insert a placeholder (id and generated name only) for each key in ``payments`` missing from the dimension.

    The payments can then load instead of being quarantined until the late-arriving member is exported.
    """
    (key,) = dimension.layout.key
    name_column, label = PLACEHOLDER_NAMES[dimension.layout.name]
    existing = dimension.read()
    placeholders = find_missing_members(payments, existing, key).select(
        key,
        numbered_name(label, col(key)).alias(name_column),
        lit(True).alias("is_placeholder"),
    )
    return dimension.append(union_all([existing.limit(0), placeholders]))


def complete_placeholders(dimension: Table, exports: DataFrame) -> None:
    """Overwrite each placeholder with its earliest export, if there is one. Other rows are left unchanged."""
    key = dimension.layout.key
    earliest = first_per_key(exports, key, ["export_id"])
    dimension.patch(semi_join(earliest, dimension.read().filter("is_placeholder"), key))
