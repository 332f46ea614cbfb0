"""Tests for physical plan properties that query results on small tables would not reveal."""

import re
from datetime import date

import pytest

from paystrata.dataset import Dataset
from paystrata.operators import pagerank
from paystrata.operators.increments import filter_above_watermark, filter_between_dates
from paystrata.plans import marts
from paystrata.plans.queries import mart_client_stats, ordered_increment
from paystrata.quality import monitors
from paystrata.reports import queries, spend
from paystrata.scratch import materialize_and_measure
from tests import example
from tests.rows import get_query_plan, write_inputs


@pytest.fixture
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def shuffling_session(spark):
    """Return a session with automatic broadcast joins disabled and low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_watermark_filter_is_pushed_down(data):
    assert "GreaterThan(tx_id,5)" in get_query_plan(
        filter_above_watermark(data.star().facts, 5)
    )


def test_refresh_window_prunes_partitions_and_row_groups(loaded_example):
    star = loaded_example.star()
    plan = get_query_plan(
        marts.build_daily_rows(
            star.with_facts(filter_between_dates(star.facts, date(2026, 10, 3)))
        )
    )
    assert re.search(r"PartitionFilters: .*tx_month#\d+ >= 202610", plan)
    assert "GreaterThanOrEqual(tx_date,2026-10-03)" in plan


def test_date_range_report_prunes_partitions(loaded_example):
    plan = get_query_plan(
        spend.by_day_segment_and_currency(
            loaded_example.wide.read(), date(2026, 8, 25), date(2026, 9, 7)
        )
    )
    assert re.search(r"PartitionFilters: .*>= 202608.*<= 202609", plan)


def test_spend_report_pushes_down_filter_and_prunes_columns(data):
    plan = get_query_plan(spend.by_city_and_category(data.star().wide()))
    assert "EqualTo(status,success)" in plan
    assert not re.search("ReadSchema: .*(loaded_at|full_name|merchant_name)", plan)


def test_stratified_sample_applies_limit_before_shuffle(data):
    assert re.search(
        r"row_number\(\), 25, Partial",
        get_query_plan(monitors.stratified_sample(data.payments)),
    )


def test_star_join_splits_skewed_partitions_when_broadcast_is_disabled(
    shuffling_session, data
):
    star = Dataset(shuffling_session, data.folder).star()
    facts_df = shuffling_session.range(300_000).selectExpr(
        "id",
        "if(id % 3 = 0, 1, id % 97) AS client_id",
        "if(id % 7 < 4, 1, id % 23) AS merchant_id",
    )
    joined_df = star.with_facts(facts_df).joined().selectExpr("sum(id)")
    joined_df.collect()
    assert (
        len(re.findall(r"- \* SortMergeJoin\(skew=true\)", get_query_plan(joined_df)))
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.top_clients,
        queries.spend_cube,
        queries.active_clients,
        queries.rolling_weekly_spend,
        queries.revalue_at_daily_rates,
        queries.payment_velocity,
        queries.decline_recovery,
        queries.similar_clients,
        queries.approx_audience_overlap,
    ],
)
def test_reports_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    shuffling_session, data, query
):
    plan = get_query_plan(query(shuffling_session, data.folder))
    assert not re.search("CartesianProduct|Broadcast|EvalPython|InPandas", plan)


@pytest.mark.parametrize("query", [queries.top_clients, mart_client_stats])
def test_payments_are_partially_aggregated_before_client_shuffle(
    shuffling_session, data, query
):
    plan = (
        query(shuffling_session, data.folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    exchange_inputs = re.findall(
        r"Exchange hashpartitioning\(client_id.*\n[ :+-]*(\w+)", plan
    )
    assert sorted(exchange_inputs) == ["FileScan", "HashAggregate"]


def test_ordered_increment_is_sorted_by_tx_id(spark, tmp_path):
    tables = dict(
        transactions_raw=example.PAYMENTS[::-1],
        dim_client=example.CLIENTS,
        dim_merchant=example.MERCHANTS,
    )
    ids = [
        row.tx_id
        for row in ordered_increment(spark, write_inputs(tmp_path, **tables)).collect()
    ]
    assert ids == [1, 2, 3, 4, 5, 6, 7, 9]


def test_pagerank_does_not_reshuffle_edges_each_iteration(
    shuffling_session, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize_and_measure(df, **metrics)

    monkeypatch.setattr(
        pagerank, "materialize_and_measure", capture_plan_and_materialize
    )
    edges_df = shuffling_session.range(50).selectExpr(
        "id AS source", "id * id % 50 AS target", "1L AS weight"
    )
    pagerank.pagerank(shuffling_session.range(50).toDF("node"), edges_df, iterations=1)
    between_join_and_edges = re.search(
        "SortMergeJoin(.*?)InMemoryTableScan", plans[-1], re.DOTALL
    )[1]
    assert "Exchange" not in between_join_and_edges
