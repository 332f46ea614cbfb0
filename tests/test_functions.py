import hashlib
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from paystrata.functions import draws, measures, money, text, times
from tests.rows import column, create_df, values


def test_conversion_requires_exact_currency_code(spark):
    codes = ["USD", "EUR", "RUB", "usd", "EUR ", "", None]
    df = create_df(
        spark,
        "amount decimal(12,2), currency string",
        [("12.34", code) for code in codes],
    )
    converted_df = df.select(
        "currency", money.to_roubles(col("amount"), col("currency"))
    )
    assert dict(values(converted_df)) == {
        **dict.fromkeys(codes, "12.34"),
        "USD": "1110.60",
        "EUR": "1234.00",
    }


def test_conversion_handles_max_amount_and_preserves_null(spark):
    df = create_df(spark, "amount decimal(12,2)", [("9999999999.99",), (None,)])
    assert values(df.select(money.to_roubles(col("amount"), lit("EUR")))) == [
        (None,),
        ("999999999999.00",),
    ]


def test_fractional_rates_round_half_away_from_zero(spark):
    df = create_df(spark, "amount decimal(12,2)", [("0.05",), ("-0.05",)])
    converted_df = df.select(
        money.to_roubles(col("amount"), lit("KZT"), {"KZT": Decimal("0.5")})
    )
    assert values(converted_df) == [("-0.03",), ("0.03",)]


def test_average_ticket_is_rounded_only_once(spark):
    amount = when(col("id") < 5000, Decimal("10.01")).otherwise(Decimal("10.00"))
    df = spark.range(10_001).select(
        amount.alias("amount_rub"), lit("success").alias("status")
    )
    assert values(
        df.agg(
            measures.average_ticket(
                measures.total_spend(), measures.count_priced_successes()
            )
        )
    ) == [("10.00",)]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [(1, 32, "3.13"), (1, 3, "33.33"), (5, 5, "100.00"), (0, 0, None)],
)
def test_percentage(spark, part, whole, expected):
    assert values(
        spark.range(1).select(measures.percentage(lit(part), lit(whole)))
    ) == [(expected,)]


def test_success_with_null_amount_is_counted_but_excluded_from_priced_count(spark):
    df = create_df(
        spark,
        "status string, amount_rub decimal(14,2)",
        [("success", "8.00"), ("success", None), (None, "1.00")],
    )
    totals_df = df.agg(
        measures.count_successes(),
        measures.count_priced_successes(),
        measures.count_declines(),
        measures.total_spend(),
    )
    assert values(totals_df) == [(2, 1, 0, "8.00")]


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2026, 3, 8, 2, 44, 59, 999_999),
        datetime(2026, 11, 1, 1, 30, 0, 1),
        datetime(2026, 12, 31, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ],
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, moment):
    timestamp_col = col("at")
    result_df = create_df(spark, "at timestamp_ntz", [(moment,)]).select(
        times.to_date(timestamp_col),
        times.month_key(times.to_date(timestamp_col)),
        times.truncate_to_seconds(timestamp_col),
        times.slot_start(timestamp_col, 15),
        times.hour_start(timestamp_col),
        times.epoch_micros(timestamp_col),
        times.minutes_before(timestamp_col, lit(59)),
    )
    assert tuple(result_df.first()) == (
        moment.date(),
        times.month_of(moment),
        moment.replace(microsecond=0),
        moment.replace(minute=moment.minute // 15 * 15, second=0, microsecond=0),
        moment.replace(minute=0, second=0, microsecond=0),
        times.to_micros(moment - datetime(1970, 1, 1)),
        moment - timedelta(minutes=59),
    )


def test_month_numbers_are_consecutive_across_years(spark):
    december, january = (times.month_number(lit(key)) for key in (202512, 202601))
    assert values(spark.range(1).select(january - december)) == [(1,)]


def test_random_draw_is_derived_from_md5_prefix(spark):
    digests = {
        row_id: hashlib.md5(f"5:f:{row_id}".encode()).hexdigest()
        for row_id in (-1, 0, 1)
    }
    expected = [
        (row_id, int(digest[:8], 16) / 2**32) for row_id, digest in digests.items()
    ]
    assert (
        values(spark.range(-1, 2).select("id", draws.draw(5, "f", col("id"))))
        == expected
    )


def test_random_draw_bounds_are_inclusive(spark):
    unit = col("unit")
    bounds_df = create_df(spark, "unit double", [(0.0,), (1 - 2**-32,)]).select(
        draws.uniform_integer(unit, 3, 9),
        draws.uniform_amount(unit, Decimal(10), Decimal(20)),
        draws.pick(unit, "abc"),
    )
    assert values(bounds_df) == [(3, "10.00", "a"), (9, "20.00", "c")]


def test_normalise_text_lowercases_and_collapses_only_ascii_spaces(spark):
    names_df = create_df(spark, "name string", [("  ПЁТР   Ёж ",), ("a\tb",), ("   ",)])
    assert column(
        names_df.select(text.normalise_text(col("name")).alias("name")), "name"
    ) == [None, "a\tb", "пётр ёж"]
