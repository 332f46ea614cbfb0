"""Build and refresh the daily mart (by date, city and category) and the client mart.

Each mart can be rebuilt from the facts or updated incrementally by adding new facts to its stored counts
and sums. Both are atomic: readers see either the old version or the new one.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from paystrata.functions import measures
from paystrata.operators.increments import (
    REFRESH_WINDOW_DAYS,
    filter_between_dates,
    filter_on_dates,
    window_start,
)
from paystrata.operators.keyed import semi_join, join_null_safe, all_not_null, union_all
from paystrata.operators.labels import make_label_lookup
from paystrata.operators.loads import full_refresh, replace_dates, replace_window
from paystrata.plans.compaction import read_appended_since, get_data_revision
from paystrata.plans.layers import Star
from paystrata.plans.warehouse import CLIENT_MART, DAILY_MART, Warehouse
from paystrata.scratch import materialize_and_measure, pinned, release
from paystrata.session import meanwhile
from paystrata.sources.table import Audit, Marks, Table

# Holds the groups excluded from the daily mart because their date, city or category is null.
DAILY_WITHHELD = replace(DAILY_MART, name="mart.daily_withheld")

DAILY_SUMS = ("tx_total", "tx_success", "tx_declined", "tx_priced", "sum_rub")
CLIENT_SUMS = ("tx_count", "tx_declined", "tx_priced", "total_rub")


def _with_ratios(totals: DataFrame, count: str, spend: str) -> DataFrame:
    return totals.withColumns(
        {
            "avg_check_rub": measures.average_ticket(col(spend), col("tx_priced")),
            "declined_share": measures.percentage(col("tx_declined"), col(count)),
        }
    )


def aggregate_daily_groups(enriched_facts: DataFrame) -> DataFrame:
    """Aggregate payments into daily mart measures by date, city and category, including groups with null keys."""
    totals = enriched_facts.groupBy(
        col("tx_date").alias("report_date"), "city", "category"
    ).agg(
        F.count("*").alias("tx_total"),
        measures.count_successes().alias("tx_success"),
        measures.count_declines().alias("tx_declined"),
        measures.count_priced_successes().alias("tx_priced"),
        measures.total_spend().alias("sum_rub"),
    )
    return _with_ratios(totals, "tx_total", "sum_rub")


def build_daily_rows(star: Star) -> DataFrame:
    """Apply ``aggregate_daily_groups`` to the payments that match both a client and a merchant."""
    if not star.is_large():
        return aggregate_daily_groups(star.joined())
    with_city = make_label_lookup(star.clients, "client_id", "city")
    with_category = make_label_lookup(star.merchants, "merchant_id", "category")
    return aggregate_daily_groups(with_category(with_city(star.facts)))


def aggregate_client_totals(facts: DataFrame) -> DataFrame:
    """Compute counts and sums per client. Aggregating before any join reduces a skewed client key to one row."""
    return (
        facts.filter(all_not_null("client_id"))
        .groupBy("client_id")
        .agg(
            F.count("*").alias("tx_count"),
            measures.count_declines().alias("tx_declined"),
            measures.count_priced_successes().alias("tx_priced"),
            measures.total_spend().alias("total_rub"),
            F.max("tx_ts").alias("last_tx_ts"),
        )
    )


def _enrich_client_totals(clients: DataFrame, totals: DataFrame, how: str) -> DataFrame:
    joined_df = clients.select("client_id", "full_name", "city", "segment").join(
        totals, "client_id", how
    )
    zero_filled = {
        name: measures.zero_if_null(name).cast(CLIENT_MART.schema[name].dataType)
        for name in CLIENT_SUMS
    }
    return _with_ratios(joined_df.withColumns(zero_filled), "tx_count", "total_rub")


def build_client_rows(star: Star) -> DataFrame:
    """Build one client mart row per client. Clients without payments get zero totals and null ratios."""
    return _enrich_client_totals(
        star.clients, aggregate_client_totals(star.facts), "left"
    )


def _publish_daily(
    warehouse: Warehouse, star: Star, publish: Callable[..., object]
) -> int:
    """Use ``publish`` to write groups with non-null keys to the mart and the rest to the withheld table.

    The audit callback blocks the withheld table's commit until the mart is published. Returns the withheld count.
    """
    mart = warehouse.daily_mart
    withheld_table = warehouse.table(DAILY_WITHHELD)
    has_key = all_not_null(*DAILY_MART.key)
    groups, metrics = materialize_and_measure(
        build_daily_rows(star), withheld=count_if(~has_key)
    )
    try:
        with meanwhile(
            warehouse.spark, lambda: publish(mart, groups.filter(has_key))
        ) as mart_future:
            publish(
                withheld_table,
                groups.filter(~has_key),
                audit=lambda df: mart_future.result(),
            )
    finally:
        release(groups)
    return metrics["withheld"]


def rebuild_daily_mart(
    warehouse: Warehouse, star: Star, marks: Marks | None = None
) -> int:
    """Recompute all dates, for an initial load or after very late payments. Returns the number of withheld groups."""
    return _publish_daily(warehouse, star, partial(full_refresh, marks=marks))


def refresh_daily_window(
    warehouse: Warehouse,
    star: Star,
    as_of: date,
    days: int = REFRESH_WINDOW_DAYS,
    marks: Marks | None = None,
) -> int:
    """Recompute all dates starting ``days`` before ``as_of``. Returns the number of groups withheld in that window.

    Older rows are left unchanged, so late-arriving payments dated before the window are not included.
    """
    start = window_start(as_of, days)
    window_star = star.with_facts(filter_between_dates(star.facts, start))
    return _publish_daily(
        warehouse, window_star, partial(replace_window, start=start, marks=marks)
    )


def refresh_daily_dates(
    warehouse: Warehouse,
    star: Star,
    days: Collection[date | None],
    marks: Marks | None = None,
) -> int:
    """Recompute only the given dates, regardless of age. Returns the number of groups withheld for those dates."""
    filtered_star = star.with_facts(filter_on_dates(star.facts, days))
    return _publish_daily(
        warehouse, filtered_star, partial(replace_dates, days=days, marks=marks)
    )


def add_to_daily_mart(warehouse: Warehouse, increment: Star, marks: Marks) -> None:
    """Merge new facts into the stored aggregates. ``marks`` identify the increment, making reruns idempotent."""

    def merge_increment(
        table: Table, increment_df: DataFrame, audit: Audit | None = None
    ) -> None:
        if not table.has_reached(marks):
            combined_df = union_all(
                [
                    join_null_safe(
                        table.read(), increment_df, DAILY_MART.key, "left_semi"
                    ),
                    increment_df,
                ]
            )
            totals = combined_df.groupBy(*DAILY_MART.key).agg(
                *[F.sum(name).alias(name) for name in DAILY_SUMS]
            )
            if audit:
                audit(totals)
            table.patch(_with_ratios(totals, "tx_total", "sum_rub"), marks=marks)

    if not warehouse.table(DAILY_WITHHELD).has_reached(marks):
        _publish_daily(warehouse, increment, merge_increment)


def rebuild_client_mart(
    warehouse: Warehouse, star: Star, marks: Marks | None = None
) -> int:
    """Rebuild the client mart from the full history and return its row count."""
    return full_refresh(warehouse.client_mart, build_client_rows(star), marks)


def add_to_client_mart(
    warehouse: Warehouse,
    increment: Star,
    marks: Marks,
    new_clients: DataFrame | None = None,
) -> None:
    """Merge new facts into the stored client totals and insert a row for each of ``new_clients``.

    The result matches a full rebuild, but no older facts are read and only the affected clients' rows are written.
    ``marks`` identify the increment, making reruns idempotent.
    """
    mart = warehouse.client_mart
    if mart.has_reached(marks):
        return
    new_client_dfs = [] if new_clients is None else [new_clients.select("client_id")]
    with pinned(
        union_all([aggregate_client_totals(increment.facts), *new_client_dfs])
    ) as increment_df:
        totals = (
            union_all(
                [semi_join(mart.read(), increment_df, CLIENT_MART.key), increment_df]
            )
            .groupBy("client_id")
            .agg(
                *[F.sum(name).alias(name) for name in CLIENT_SUMS],
                F.max("last_tx_ts").alias("last_tx_ts")
            )
        )
        mart.patch(
            _enrich_client_totals(increment.clients, totals, "inner"), marks=marks
        )


def _get_pending_increment(
    warehouse: Warehouse, mart: Table
) -> tuple[Star | None, Marks]:
    """Return the rows appended to the star schema since ``mart`` last synced, and the marks to record for this sync.

    The increment is ``None``, and a rebuild is required, if source rows have been replaced or
    another job has written to the mart since then. Compaction counts as neither.
    """
    sources = (warehouse.fact, warehouse.clients, warehouse.merchants)
    mart_version = mart.version()
    marks = {source.layout.name: source.version().number for source in sources} | {
        "caught_up": get_data_revision(mart_version) + 1
    }
    if mart_version.marks.get("caught_up") != get_data_revision(mart_version):
        return None, marks
    appended_dfs = [
        read_appended_since(source, mart_version.marks[source.layout.name])
        for source in sources
    ]
    return (
        None if any(df is None for df in appended_dfs) else Star(*appended_dfs)
    ), marks


def sync_daily_mart(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Sync all daily mart dates with the star schema, incrementally where possible unless ``rebuild`` is set."""
    increment, marks = _get_pending_increment(warehouse, warehouse.daily_mart)
    withheld_in_sync = warehouse.table(DAILY_WITHHELD).has_reached(
        {"caught_up": marks["caught_up"] - 1}
    )
    if rebuild or increment is None or not withheld_in_sync:
        rebuild_daily_mart(warehouse, warehouse.star(), marks)
    elif not increment.facts.isEmpty():
        add_to_daily_mart(
            warehouse, warehouse.star().with_facts(increment.facts), marks
        )


def sync_client_mart(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Sync the client mart with the star schema, incrementally where possible unless ``rebuild`` is set."""
    increment, marks = _get_pending_increment(warehouse, warehouse.client_mart)
    if rebuild or increment is None:
        rebuild_client_mart(warehouse, warehouse.star(), marks)
    elif not (increment.facts.isEmpty() and increment.clients.isEmpty()):
        add_to_client_mart(
            warehouse,
            warehouse.star().with_facts(increment.facts),
            marks,
            increment.clients,
        )


def restate_clients(warehouse: Warehouse, clients: DataFrame) -> None:
    """Recompute the mart rows for ``clients``. Assumes no other client's facts have changed since the last sync."""
    star, (_, marks) = warehouse.star(), _get_pending_increment(
        warehouse, warehouse.client_mart
    )
    filtered_star = Star(
        *[semi_join(df, clients, CLIENT_MART.key) for df in (star.facts, star.clients)],
        star.merchants
    )
    warehouse.client_mart.patch(build_client_rows(filtered_star), marks=marks)


def diff_daily_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the groups whose transaction count or spend differs between two daily mart snapshots."""
    join_keys = list(DAILY_MART.key)
    old_totals = old.select(
        *join_keys, col("tx_total").alias("old_tx"), col("sum_rub").alias("old_rub")
    )
    new_totals = new.select(
        *join_keys, col("tx_total").alias("new_tx"), col("sum_rub").alias("new_rub")
    )
    is_unchanged = col("old_tx").eqNullSafe(col("new_tx")) & col("old_rub").eqNullSafe(
        col("new_rub")
    )
    change_type = (
        when(col("old_tx").isNull(), "insert")
        .when(col("new_tx").isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_totals.join(new_totals, join_keys, "full")
        .filter(~is_unchanged)
        .select(
            *join_keys,
            change_type.alias("change_type"),
            "old_tx",
            "new_tx",
            "old_rub",
            "new_rub"
        )
    )
