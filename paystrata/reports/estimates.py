"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)
from pyspark.sql.types import BinaryType

from paystrata.functions.measures import is_success
from paystrata.operators.keyed import all_not_null, union_all
from paystrata.operators.loads import full_refresh
from paystrata.operators.ordered import running_count, scan_in_order
from paystrata.plans.layers import Star
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import DATE, TEXT, schema
from paystrata.scratch import materialize
from paystrata.sources.table import TableLayout, by_month

# 2^14 registers or entries per sketch give a standard error below 1 percent.
SKETCH_BITS = 14
# Rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000
TICKET_QUANTILES = {"p50_rub": 0.5, "p90_rub": 0.9, "p99_rub": 0.99}
# Count error is less than 0.05 percent of the month's row count.
TRACKED_MERCHANTS = 4_096

AUDIENCE_SKETCHES = TableLayout(
    "mart.audience_sketches",
    schema(tx_date=DATE, category=TEXT, clients=BinaryType()),
    key=("tx_date", "category"),
    partitioning=by_month("tx_date"),
    sort_by=("tx_date", "category"),
)


def rebuild_audience_sketches(warehouse: Warehouse, star: Star) -> int:
    """Write one HyperLogLog sketch of the paying clients per date and category."""
    sketches = (
        star.categorised()
        .filter(is_success() & all_not_null("client_id", "tx_ts"))
        .groupBy("tx_date", "category")
        .agg(hll_sketch_agg("client_id", SKETCH_BITS).alias("clients"))
    )
    return full_refresh(warehouse.table(AUDIENCE_SKETCHES), sketches)


def distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct paying clients per month and category, with all subtotals, using only the daily sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("clients")).alias("clients_estimate")
    group_keys = ["tx_month", "category"]
    # A cube would omit the grand total row for empty input.
    subtotals = sketches.groupingSets(
        [group_keys, *[[key] for key in group_keys]], *group_keys
    ).agg(estimate)
    return union_all([subtotals, sketches.agg(estimate)])


def ticket_quantiles(wide: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of successful payment amounts per city and category."""
    estimates = percentile_approx(
        "amount_rub", list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        wide.filter(is_success())
        .groupBy("city", "category")
        .agg(
            count("*").alias("tx"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(TICKET_QUANTILES)
            ],
        )
    )


def heavy_merchants(payments: DataFrame, share: float = 0.01) -> DataFrame:
    """Find monthly heavy hitters: every merchant with at least ``share`` of the payments and none below half that."""
    share_threshold = 0.75 * share
    most_frequent = call_function(
        "approx_top_k",
        col("merchant_id"),
        lit(math.ceil(2 / share)),
        lit(TRACKED_MERCHANTS),
    )
    return (
        payments.filter(all_not_null("merchant_id", "tx_ts"))
        .groupBy("tx_month")
        .agg(count("*").alias("month_rows"), most_frequent.alias("leaders"))
        .select("tx_month", "month_rows", inline("leaders"))
        .filter(col("count") >= share_threshold * col("month_rows"))
        .select(
            "tx_month",
            col("item").alias("merchant_id"),
            "month_rows",
            col("count").alias("tx_estimate"),
        )
    )


def audience_overlap(star: Star) -> DataFrame:
    """Estimate the union and intersection of paying clients for each category pair, using a theta sketch per category.

    The self-join runs on the aggregated sketches rather than on payments, producing one pair per output row.
    """
    sketches = materialize(
        star.categorised()
        .filter(is_success() & all_not_null("client_id"))
        .groupBy("category")
        .agg(theta_sketch_agg("client_id", SKETCH_BITS).alias("audience"))
    )
    numbered = scan_in_order(sketches, [], ["category"], number=running_count())
    right_sketches = numbered.filter(col("number") > 1).select(
        col("category").alias("category_b"),
        col("audience").alias("audience_b"),
        explode(sequence(lit(1), col("number") - 1)).alias("number"),
    )
    union_estimate = theta_sketch_estimate(
        theta_union("audience", "audience_b", SKETCH_BITS)
    )
    intersection_estimate = theta_sketch_estimate(
        theta_intersection("audience", "audience_b")
    )
    return numbered.join(right_sketches, "number").select(
        col("category").alias("category_a"),
        "category_b",
        union_estimate.alias("either_estimate"),
        least(intersection_estimate, union_estimate).alias("both_estimate"),
    )
