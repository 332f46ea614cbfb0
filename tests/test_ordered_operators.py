"""Compare order-dependent operators with plain Python references, with and without group slicing."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from paystrata.operators import ordered
from paystrata.operators.asof import asof_join
from paystrata.operators.increments import split_by_arrival, with_new_ids
from paystrata.operators.ranks import exact_quantiles, with_descending_rank
from paystrata.operators.trailing import TrailingSum, trailing_sums
from tests.rows import column, create_df, get_query_plan, values

SCHEMA = "id bigint, key bigint, at bigint, value bigint"


def generate_skewed_rows(
    seed: int, count: int = 300, keys=(1, 1, 1, 1, 2, 2, None, None, 3, 4, 5)
) -> list[tuple]:
    choice = random.Random(seed).choice
    rare_key_rows = [(count + i, 100 + i, 0, 1) for i in range(5)]
    times = [5] * 10 + [*range(-9, 30)]
    amounts = [None, 7, 7, *range(-4, 9)]
    return [
        (i, choice(keys), choice(times), choice(amounts)) for i in range(count)
    ] + rare_key_rows


@pytest.fixture(params=["whole", "sliced"])
def slicing(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
    return request.param


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scans_match_sequential_reference(spark, slicing, keys):
    rows = generate_skewed_rows(1)
    value_col = col("value")
    scanned_df = ordered.scan_in_order(
        create_df(spark, SCHEMA, rows),
        keys,
        ["at", "id"],
        place=ordered.running_count(),
        total=ordered.running_sum(value_col),
        lowest=ordered.running_min(value_col),
        rare=ordered.last_non_null(when(value_col == 0, col("id"))),
        before=ordered.previous_row("id"),
        after=ordered.next_row("id"),
        size=ordered.group_sum(lit(1)),
    )
    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[1] == row[1]]
        group.sort(key=lambda other: (other[2], other[0]))
        row_number = group.index(row) + 1
        prefix_values = [
            other[3] for other in group[:row_number] if other[3] is not None
        ]
        last_zero_id = [
            None,
            *[other[0] for other in group[:row_number] if other[3] == 0],
        ][-1]
        ids = [None, *[other[0] for other in group], None]
        running_min = min(prefix_values, default=None)
        neighbours = (ids[row_number - 1], ids[row_number + 1])
        expected.append(
            (
                row[0],
                row_number,
                sum(prefix_values),
                running_min,
                last_zero_id,
                *neighbours,
                len(group),
            )
        )
    assert (
        values(
            scanned_df,
            "id",
            "place",
            "total",
            "lowest",
            "rare",
            "before.id",
            "after.id",
            "size",
        )
        == expected
    )
    assert ("_slice" in get_query_plan(scanned_df)) == (slicing == "sliced")


def test_skewed_key_is_split_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(300_000).withColumn("key", key).repartition("key")
    scanned_df = ordered.scan_in_order(
        df, ["key"], ["id"], place=ordered.running_count()
    )
    stats_df = scanned_df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("place").alias("place")
    )
    assert max(column(stats_df, "place")) == 100_000
    assert max(column(stats_df, "rows")) < 30_000


def test_asof_join_matches_latest_record_at_or_before_each_row(spark, slicing):
    left_rows = generate_skewed_rows(2)
    right_rows = generate_skewed_rows(3, count=40)[:40]
    joined_df = asof_join(
        create_df(spark, SCHEMA, left_rows),
        create_df(spark, SCHEMA, right_rows),
        ["key"],
        "at",
        "id",
        "id",
    )

    def find_latest_match(row):
        candidates = [
            (at, record_id)
            for record_id, key, at, _ in right_rows
            if key == row[1] and at <= row[2]
        ]
        return max(candidates)[1] if candidates else None

    assert values(joined_df, "id", "matched.id") == [
        (row[0], find_latest_match(row)) for row in left_rows
    ]


def test_trailing_sums_include_ties_and_both_window_bounds(spark, slicing):
    rows = generate_skewed_rows(4, keys=(1, 1, 1, 2, 3))
    sums = dict(
        instant=TrailingSum("value", 0),
        recent=TrailingSum("value", 6),
        ids=TrailingSum("id", 6),
    )
    summed_df = trailing_sums(create_df(spark, SCHEMA, rows), "key", "at", "id", **sums)

    def sum_window(row, index: int, span: int) -> int:
        return sum(
            other[index] or 0
            for other in rows
            if other[1] == row[1] and 0 <= row[2] - other[2] <= span
        )

    expected = [
        (row[0], sum_window(row, 3, 0), sum_window(row, 3, 6), sum_window(row, 0, 6))
        for row in rows
    ]
    assert values(summed_df, "id", *sums) == expected


def test_exact_quantiles_use_nearest_rank(spark, slicing):
    rows = generate_skewed_rows(5)
    quantiles = dict(low=Fraction(1, 100), median=Fraction(1, 2), top=Fraction(1))
    expected = set()
    for key in {row[1] for row in rows}:
        group = sorted(row[3] for row in rows if row[1] == key and row[3] is not None)
        expected.add(
            (
                key,
                len(group),
                *[group[math.ceil(q * len(group)) - 1] for q in quantiles.values()],
            )
        )
    assert (
        set(
            values(
                exact_quantiles(
                    create_df(spark, SCHEMA, rows), ["key"], "value", **quantiles
                )
            )
        )
        == expected
    )


def test_equal_values_share_a_rank(spark, slicing):
    rows = [row for row in generate_skewed_rows(6) if row[3] is not None]
    ranked_df = with_descending_rank(
        create_df(spark, SCHEMA, rows), ["key"], "value", "rank"
    )
    expected = [
        (row[0], 1 + sum(other[1] == row[1] and other[3] > row[3] for other in rows))
        for row in rows
    ]
    assert values(ranked_df, "id", "rank") == expected


def test_new_ids_are_consecutive_even_for_identical_rows(spark, slicing):
    batches = [random.Random(seed).choice([3, 1, 1, 2]) for seed in range(200)]
    with with_new_ids(
        create_df(spark, "batch int", zip(batches)), 2**40, ["batch"]
    ) as numbered_df:
        assert values(numbered_df, "tx_id", "batch") == list(
            enumerate(sorted(batches), start=2**40 + 1)
        )


@pytest.mark.parametrize("arrivals", [[5, None, 1, 1, 1, 9, 7], [None, None], [4], []])
def test_split_by_arrival_assigns_each_row_to_one_batch(spark, arrivals):
    batches = split_by_arrival(
        create_df(spark, "id int, arrival int", enumerate(arrivals)), "arrival", count=3
    )
    assert len(batches) == 3
    assert sorted(
        row_id for batch_df in batches for row_id in column(batch_df, "id")
    ) == list(range(len(arrivals)))
