"""Check the accuracy of sketch-based estimates against exact results."""

import math

import pytest

from paystrata.plans.layers import Star
from paystrata.reports import estimates, queries
from tests.comparison import query_layers
from tests.rows import values, write_inputs

AUDIENCES_SQL = """(SELECT * FROM successes JOIN dim_merchant USING (merchant_id)
                WHERE client_id IS NOT NULL AND category IS NOT NULL)"""


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_empty_input_returns_grand_total_row(spark, tmp_path):
    assert values(queries.approx_distinct_clients(spark, write_inputs(tmp_path))) == [
        (None, None, 0)
    ]


def test_distinct_client_counts_are_within_five_percent(spark, data_dir):
    exact = query_layers(
        data_dir,
        f"""SELECT tx_month, category, count(DISTINCT client_id) FROM {AUDIENCES_SQL}
            WHERE tx_ts IS NOT NULL GROUP BY CUBE (tx_month, category)""",
    )
    estimated = {
        row[:2]: row[2]
        for row in values(queries.approx_distinct_clients(spark, data_dir))
    }
    assert estimated == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_ticket_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = query_layers(
        data_dir,
        "SELECT city, category, list(spent ORDER BY spent) FROM wide WHERE spent IS NOT NULL GROUP BY ALL",
    )
    estimated = {
        row[:2]: row
        for row in queries.approx_ticket_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for city, category, tickets in exact:
        row, count = estimated[city, category], len(tickets)
        assert row.tx == count and row.p50_rub <= row.p90_rub <= row.p99_rub
        for column_name, quantile in estimates.TICKET_QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                tickets[max(min_rank, 1) - 1]
                <= row[column_name]
                <= tickets[min(max_rank, count) - 1]
            )


def test_heavy_hitters_include_all_frequent_merchants_and_exclude_rare_ones(
    spark, data_dir
):
    exact = query_layers(
        data_dir,
        """SELECT tx_month, merchant_id, count(*), sum(count(*)) OVER (PARTITION BY tx_month)
           FROM payments WHERE merchant_id IS NOT NULL AND tx_ts IS NOT NULL GROUP BY 1, 2""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in values(queries.approx_heavy_merchants(spark, data_dir))
    }
    for month, merchant, count, month_rows in exact:
        if (month, merchant) in estimated:
            assert estimated[month, merchant] == (
                month_rows,
                pytest.approx(count, abs=max(1, 0.002 * month_rows)),
            )
            assert count >= 0.005 * month_rows
        else:
            assert count < 0.01 * month_rows


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2 WHEN id % 300 = 5 THEN -3 ELSE id END"
    payments_df = spark.range(600_000).selectExpr(
        f"{id_expr} AS merchant_id", "1 AS tx_month", "1 AS tx_ts"
    )
    estimated = dict(
        values(estimates.heavy_merchants(payments_df), "merchant_id", "tx_estimate")
    )
    assert estimated == pytest.approx({-1: 200_000, -2: 6_000}, abs=1_200)


def test_audience_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    audiences = dict(
        query_layers(
            data_dir,
            f"SELECT category, list(DISTINCT client_id) FROM {AUDIENCES_SQL} GROUP BY 1",
        )
    )
    estimated = values(queries.approx_audience_overlap(spark, data_dir))
    assert (
        len({row[:2] for row in estimated})
        == len(estimated)
        == math.comb(len(audiences), 2)
    )
    for category_a, category_b, approx_union, approx_intersection in estimated:
        clients_a = set(audiences[category_a])
        clients_b = set(audiences[category_b])
        assert category_a < category_b and 0 <= approx_intersection <= approx_union
        union = len(clients_a | clients_b)
        intersection = len(clients_a & clients_b)
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=0.05 * union
        )


def test_audience_overlap_is_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    facts_df = spark.range(600_000).selectExpr(
        "id % 400000 AS client_id",
        "id div 300000 AS merchant_id",
        "'success' AS status",
    )
    merchants_df = spark.range(2).selectExpr(
        "id AS merchant_id", "string(id) AS category"
    )
    ((*_, approx_union, approx_intersection),) = values(
        estimates.audience_overlap(Star(facts_df, None, merchants_df))
    )
    assert (approx_union, approx_intersection) == pytest.approx(
        (400_000, 200_000), abs=20_000
    )
