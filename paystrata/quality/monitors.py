"""Data quality monitors for the staging log: missing, skipped, late-arriving, duplicate and anomalous rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from paystrata import schemas
from paystrata.functions.draws import draw, pick
from paystrata.functions.measures import (
    DECLINED,
    SUCCESS,
    fraction,
    zero_if_null,
    total_spend,
    spend_amount,
)
from paystrata.functions.money import FIXED_RATES, HOME_CURRENCY, Rates
from paystrata.functions.times import to_date, hour_start
from paystrata.operators.increments import REFRESH_WINDOW_DAYS
from paystrata.operators.keyed import (
    join_null_safe,
    all_not_null,
    top_per_group,
    union_all,
)
from paystrata.operators.ordered import (
    previous_row,
    running_count,
    running_min,
    scan_in_order,
)
from paystrata.schemas import COUNT, ROUBLES, TOTAL
from paystrata.scratch import materialize

HOURS_PER_WEEK = 168
AUDIT_QUEUES = ("routine", "routine", "deep")


def id_gaps(staged: DataFrame) -> DataFrame:
    """Find gaps in the id sequence. ``inside_load`` flags a gap within a single load, which indicates lost rows."""
    with_previous = scan_in_order(
        staged.select("tx_id", "loaded_at"),
        [],
        ["tx_id"],
        lower=previous_row("tx_id", "loaded_at"),
    )
    gap_start = col("lower.tx_id") + 1
    return with_previous.filter(gap_start < col("tx_id")).select(
        gap_start.alias("gap_start"),
        (col("tx_id") - 1).alias("gap_end"),
        (col("tx_id") - gap_start).alias("missing_ids"),
        (col("lower.loaded_at") == col("loaded_at"))
        .eqNullSafe(True)
        .alias("inside_load"),
    )


def _hourly_loads(staged: DataFrame) -> DataFrame:
    """Aggregate loads by hour: up to 8,760 rows a year at any volume, small enough for an unpartitioned window."""
    return (
        staged.filter(all_not_null("loaded_at"))
        .groupBy(hour_start(col("loaded_at")).alias("load_hour"))
        .agg(count("*").alias("row_count"), F.max("tx_id").alias("max_tx_id"))
    )


def with_hourly_watermark(staged: DataFrame) -> DataFrame:
    """Add the hourly load's ``watermark`` as of each row's arrival, dropping rows with no load time."""
    earlier_hours = Window.orderBy("load_hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = _hourly_loads(staged).select(
        "load_hour",
        greatest(F.max("max_tx_id").over(earlier_hours), lit(0)).alias("watermark"),
    )
    with_load_hour = staged.withColumn("load_hour", hour_start(col("loaded_at")))
    return with_load_hour.join(materialize(watermarks), "load_hour").drop("load_hour")


def hourly_volumes(staged: DataFrame) -> DataFrame:
    """Return row counts for every hour from the first load to the last, alongside the counts a week earlier."""
    hour_window = Window.orderBy("load_hour")
    hours_to_next = (
        (lead("load_hour").over(hour_window) - col("load_hour"))
        .cast("interval hour")
        .cast("int")
    )
    idle_hours = col("hours_without_load")
    all_hours = (
        _hourly_loads(staged)
        .withColumns(
            {
                "max_tx_id": F.max("max_tx_id").over(hour_window),
                "span": coalesce(hours_to_next, lit(1)),
            }
        )
        .withColumn("hours_without_load", explode(sequence(lit(0), col("span") - 1)))
        .withColumns(
            {
                "load_hour": col("load_hour") + make_dt_interval(hours=idle_hours),
                "row_count": when(idle_hours == 0, col("row_count")).otherwise(0),
            }
        )
    )
    week_ago_count = lag("row_count", HOURS_PER_WEEK).over(hour_window)
    return all_hours.select(
        "load_hour",
        "row_count",
        week_ago_count.alias("week_ago_rows"),
        idle_hours.cast(COUNT),
        "max_tx_id",
    )


def _profile_column(staged: DataFrame, name: str, is_unexpected: Column) -> DataFrame:
    value_counts = staged.groupBy(name).agg(
        count("*").alias("rows"), count_if(is_unexpected).alias("unexpected")
    )
    return value_counts.agg(
        lit(name).alias("column_name"),
        zero_if_null(F.sum("rows")).alias("row_count"),
        zero_if_null(F.sum(when(~all_not_null(name), col("rows")))).alias("null_count"),
        count(name).alias("distinct_count"),
        zero_if_null(F.max(when(all_not_null(name), col("rows")))).alias("top_count"),
        zero_if_null(F.sum("unexpected")).alias("unexpected_count"),
    )


def column_profile(staged: DataFrame, rates: Rates = FIXED_RATES) -> DataFrame:
    """Profile each staging column with exact null, distinct, most-frequent-value and out-of-domain counts."""
    out_of_domain = {
        **{name: col(name) < 1 for name in ("tx_id", "client_id", "merchant_id")},
        "amount": col("amount") <= 0,
        "currency": ~col("currency").isin(HOME_CURRENCY, *rates),
        "status": ~col("status").isin(SUCCESS, DECLINED),
        "tx_ts": col("tx_ts") > col("loaded_at"),
        "loaded_at": lit(False),
    }
    return union_all(
        _profile_column(staged, name, is_unexpected)
        for name, is_unexpected in out_of_domain.items()
    )


def repeats(payments: DataFrame) -> DataFrame:
    """Find payments that duplicate a lower-id payment on all six payment columns, with the overstated spend."""
    numbered = scan_in_order(
        payments.select("tx_id", *schemas.PAYMENT, "amount_rub"),
        list(schemas.PAYMENT),
        ["tx_id"],
        original_tx_id=running_min(col("tx_id")),
        copy_no=running_count(),
    )
    overstated_spend = (
        zero_if_null(spend_amount()).cast(ROUBLES).alias("overstated_rub")
    )
    return numbered.filter(col("copy_no") > 1).select(
        "tx_id", "original_tx_id", "copy_no", overstated_spend
    )


def lateness(payments: DataFrame, window_days: int = REFRESH_WINDOW_DAYS) -> DataFrame:
    """Aggregate payments by arrival lag in days, with the rows and spend a refresh window of that length would miss."""
    lag_totals = (
        payments.filter(all_not_null("tx_ts", "loaded_at"))
        .groupBy(datediff(to_date(col("loaded_at")), "tx_date").alias("lag_days"))
        .agg(count("*").alias("tx"), total_spend().alias("sum_rub"))
    )
    # One row per lag value is small enough for an unpartitioned window.
    lag_window = Window.orderBy(desc("lag_days"))
    longer_lags = lag_window.rowsBetween(Window.unboundedPreceding, -1)
    total_tx = F.sum("tx").over(
        lag_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    later_tx = zero_if_null(F.sum("tx").over(longer_lags))
    return lag_totals.select(
        "*",
        later_tx.alias("later_tx"),
        zero_if_null(F.sum("sum_rub").over(longer_lags)).cast(TOTAL).alias("later_rub"),
        fraction(total_tx - later_tx, total_tx).alias("covered_share"),
        (col("lag_days") > window_days).alias("outside_window"),
    )


def stratified_sample(
    payments: DataFrame,
    rows_per_stratum: int = 25,
    seed: int = 42,
    queues: Sequence[str] = AUDIT_QUEUES,
) -> DataFrame:
    """Sample each month and currency deterministically and assign queues, weighted by frequency in ``queues``."""
    stratum_cols = ["tx_month", "currency"]
    tx_id = col("tx_id")
    stratum_sizes = payments.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_rows")
    )
    sampled = top_per_group(
        payments.select("tx_id", *stratum_cols, "amount"),
        stratum_cols,
        [draw(seed, "audit", tx_id), tx_id],
        rows_per_stratum,
    )
    return join_null_safe(
        sampled.drop("place"), stratum_sizes, stratum_cols
    ).withColumn("queue", pick(draw(seed, "queue", tx_id), queues))
