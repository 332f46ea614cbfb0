"""Reconciliation between warehouse layers. All comparisons are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, max_by, struct, when

from paystrata import schemas
from paystrata.functions.measures import (
    sum_money,
    zero_if_null,
    total_spend,
    spend_amount,
)
from paystrata.operators.keyed import all_of, union_all


def _all_equal(columns: Sequence[str]) -> Column:
    return all_of(col(columns[0]) == col(name) for name in columns[1:])


def aggregate_totals(*dfs: DataFrame) -> DataFrame:
    """Sum every column of the inputs into one row in a single aggregation, replacing null sums with 0."""
    unioned = union_all(dfs)
    return unioned.agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in unioned.columns]
    )


def _reconcile_totals(*dfs: DataFrame) -> DataFrame:
    """Return ``aggregate_totals`` of the inputs, with ``passed`` set if all totals are equal."""
    totals = aggregate_totals(*dfs)
    return totals.withColumn("passed", _all_equal(totals.columns))


def row_counts(**layers: DataFrame) -> DataFrame:
    """Return one row with ``<layer>_rows`` for each layer and ``passed`` set if the counts are equal."""
    return _reconcile_totals(
        *[df.select(lit(1).alias(f"{name}_rows")) for name, df in layers.items()]
    )


def mart_totals(
    facts: DataFrame, daily_mart: DataFrame, client_mart: DataFrame
) -> DataFrame:
    """Return one row with total spend in the fact table and each mart, and ``passed`` set if all three are equal."""
    totals = _reconcile_totals(
        facts.select(spend_amount().alias("fact_rub")),
        daily_mart.select(col("sum_rub").alias("daily_rub")),
        client_mart.select(col("total_rub").alias("client_rub")),
    )
    return totals.withColumns(
        {name: col(name).cast(schemas.TOTAL) for name in totals.columns[:-1]}
    )


def reconcile_layers_by(key: str, **layers: DataFrame) -> DataFrame:
    """Return each layer's row count and spend per ``key`` value, including null, with ``passed`` set if all match."""
    count_cols = [f"{name}_rows" for name in layers]
    sum_cols = [f"{name}_rub" for name in layers]
    unioned = union_all(
        df.groupBy(key).agg(count("*").alias(count_col), total_spend().alias(sum_col))
        for df, count_col, sum_col in zip(layers.values(), count_cols, sum_cols)
    )
    totals = unioned.groupBy(key).agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in count_cols],
        *[sum_money(name).alias(name) for name in sum_cols],
    )
    return totals.withColumn("passed", _all_equal(count_cols) & _all_equal(sum_cols))


def resent_differences(staged: DataFrame, resent: DataFrame) -> DataFrame:
    """Compare each payment's latest resent record with its staged row, column by column.

    ``verdict`` is ``missing``, ``changed`` or ``same``. This catches value mismatches that reconciling
    counts and totals would miss.
    """
    payment_struct = struct(*schemas.PAYMENT)
    latest_resent = (
        resent.dropDuplicates(["tx_id", "resend_id"])
        .groupBy("tx_id")
        .agg(
            max_by(payment_struct, "resend_id").alias("resent"),
            count("*").alias("versions"),
        )
    )
    new, old = col("resent"), col("staged")
    changed_columns = concat_ws(
        ",", *[when(~new[name].eqNullSafe(old[name]), name) for name in schemas.PAYMENT]
    )
    return latest_resent.join(
        staged.select("tx_id", payment_struct.alias("staged")), "tx_id", "left"
    ).select(
        "tx_id",
        when(old.isNull(), "missing")
        .when(new != old, "changed")
        .otherwise("same")
        .alias("verdict"),
        when(new != old, changed_columns).alias("changed_columns"),
        "versions",
    )
