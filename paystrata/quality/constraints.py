"""Primary keys, foreign keys and column rules, which Parquet cannot enforce by itself.

Each constraint has a report that lists its violations and a ``require_`` function that raises on them.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from paystrata import schemas
from paystrata.operators.keyed import (
    anti_join,
    all_of,
    with_match_flag,
    all_not_null,
    union_all,
)
from paystrata.operators.sieve import count_distinct_ids, is_integer, find_missing_ids
from paystrata.quality.gates import Check, enforce
from paystrata.scratch import pinned


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per duplicate key and one for all null keys combined: ``key_value, problem, row_count``."""
    key_not_null = all_not_null(*key)
    key_counts = rows.groupBy(
        *[when(key_not_null, col(name)).alias(name) for name in key]
    ).agg(F.count("*").alias("row_count"))
    key_string = concat_ws("|", *[col(name).cast("string") for name in key])
    return key_counts.filter(~key_not_null | (col("row_count") > 1)).select(
        when(key_not_null, key_string).otherwise("NULL").alias("key_value"),
        when(key_not_null, "duplicate").otherwise("null_key").alias("problem"),
        "row_count",
    )


def require_primary_key(rows: DataFrame, name: str, key: Sequence[str]) -> int:
    """Raise unless ``key`` is unique and non-null; return the row count."""
    if len(key) == 1 and is_integer(rows, *key):
        total_count, distinct_count = count_distinct_ids(rows, *key).first()
        if total_count == distinct_count:
            return total_count
    key_not_null = all_not_null(*key)
    count = col("count")
    violation_conditions = {
        "duplicate": key_not_null & (count > 1),
        "null_key": ~key_not_null,
    }
    violation_sums = [
        F.sum(when(condition, count)) for condition in violation_conditions.values()
    ]
    total_count, *violation_counts = (
        rows.groupBy(*key).count().agg(F.sum(count), *violation_sums).first()
    )
    violations = {
        kind: row_count
        for kind, row_count in zip(violation_conditions, violation_counts)
        if row_count
    }
    enforce([Check(f"primary key of {name}", not violations, violations)])
    return total_count or 0


def _unknown_keys_reason(
    is_unknown_client: Column, is_unknown_merchant: Column
) -> Column:
    return (
        when(is_unknown_client & is_unknown_merchant, "unknown_client,unknown_merchant")
        .when(is_unknown_client, "unknown_client")
        .when(is_unknown_merchant, "unknown_merchant")
        .alias("reason")
    )


def flag_unknown_keys(
    payments: DataFrame, clients: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add ``reason``, listing the foreign keys with no dimension match, or null if none. Null keys are allowed."""
    flagged = with_match_flag(payments, clients, ["client_id"], "_client")
    flagged = with_match_flag(flagged, merchants, ["merchant_id"], "_merchant")
    is_unknown_client, is_unknown_merchant = (
        all_not_null(f"{name}_id") & ~col(f"_{name}") for name in ("client", "merchant")
    )
    return flagged.select(
        *payments.columns, _unknown_keys_reason(is_unknown_client, is_unknown_merchant)
    )


@contextmanager
def unknown_keys_flagged(
    payments: DataFrame, clients: DataFrame, merchants: DataFrame
) -> Iterator[DataFrame]:
    """Context manager variant of ``flag_unknown_keys`` for payments that are expensive to shuffle.

    Only bitmaps of the payment keys are joined to the dimensions. The payments are then joined to the unknown
    keys, which are usually few enough to broadcast regardless of dimension size.
    """
    missing_ids = union_all(
        [
            find_missing_ids(payments, clients, "client_id"),
            find_missing_ids(payments, merchants, "merchant_id"),
        ]
    )
    with pinned(missing_ids) as unknown_keys:
        flagged = with_match_flag(payments, unknown_keys, ["client_id"], "_client")
        flagged = with_match_flag(flagged, unknown_keys, ["merchant_id"], "_merchant")
        yield flagged.select(
            *payments.columns, _unknown_keys_reason(col("_client"), col("_merchant"))
        )


def find_missing_members(
    payments: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return each non-null ``key`` missing from ``dimension``, with its payment count, lowest id and latest time."""
    referenced_keys = (
        payments.filter(all_not_null(key))
        .groupBy(key)
        .agg(
            F.count("*").alias("tx_count"),
            F.min("tx_id").alias("first_tx_id"),
            F.max("tx_ts").alias("last_tx_ts"),
        )
    )
    return anti_join(referenced_keys, dimension, [key])


def find_orphan_keys(
    payments: DataFrame, clients: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Union ``find_missing_members`` for both dimensions, keyed by ``dimension`` and ``missing_id``."""
    return union_all(
        find_missing_members(payments, dimension, f"{name}_id")
        .withColumnRenamed(f"{name}_id", "missing_id")
        .select(lit(name).alias("dimension"), "*")
        for name, dimension in (("client", clients), ("merchant", merchants))
    )


def require_foreign_keys(
    payments: DataFrame, clients: DataFrame, merchants: DataFrame
) -> None:
    violation_counts = (
        find_orphan_keys(payments, clients, merchants)
        .groupBy("dimension")
        .agg(F.sum("tx_count"))
    )
    enforce([Check.from_violations("foreign keys", violation_counts)])


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column; ``test`` must never evaluate to null."""

    name: str
    column: str
    test: Callable[[Column], Column]

    def holds(self) -> Column:
        return self.test(col(self.column))


def not_null(column: str) -> Rule:
    return Rule("not_null", column, lambda value: value.isNotNull())


def non_negative(column: str) -> Rule:
    return Rule("non_negative", column, lambda value: value.isNull() | (value >= 0))


def in_range(column: str, decimal_type: DecimalType) -> Rule:
    limit = Decimal(10) ** (decimal_type.precision - decimal_type.scale)
    return Rule(
        "in_range", column, lambda value: coalesce(F.abs(value) < limit, lit(True))
    )


WIDE_RULES = (
    *[not_null(column) for column in schemas.WIDE],
    *[non_negative(column) for column in ("tx_id", "client_id", "merchant_id")],
    in_range("amount", schemas.AMOUNT),
    in_range("amount_rub", schemas.ROUBLES),
)


def filter_valid_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return rows.filter(all_of(rule.holds() for rule in rules))


def flag_rule_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reason``, listing the rules that the row violates, or null if none."""
    violated_rules = concat_ws(
        ",", *[when(~rule.holds(), f"{rule.name}:{rule.column}") for rule in rules]
    )
    return rows.withColumn(
        "reason", when(~all_of(rule.holds() for rule in rules), violated_rules)
    )


def rule_report(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule, computed in a single pass: ``rule, column_name, checked_rows, violations, passed``."""
    rule_results = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.column).alias("column_name"),
            F.count("*").alias("checked_rows"),
            count_if(~rule.holds()).alias("violations"),
        )
        for rule in rules
    ]
    report = rows.agg(array(*rule_results).alias("outcomes")).select(inline("outcomes"))
    return report.withColumn("passed", col("violations") == 0)


def require_rules(rows: DataFrame, rules: Sequence[Rule]) -> None:
    violation_counts = rule_report(rows, rules).select(
        concat_ws(":", "rule", "column_name"), "violations"
    )
    enforce([Check.from_violations("column rules", violation_counts)])
