"""Skew-tolerant running totals and lag/lead values over ordered groups.

A window sends all rows of a key to one task, so a client with a third of all payments, or a global
ordering, runs on one core. ``scan_in_order`` computes the same results without that bottleneck:

1. A bounded sample identifies skewed keys and the range boundaries that split them into slices.
2. A regular window runs per key and slice.
3. Each slice of a skewed key is aggregated to one summary row. These summaries provide the values
   that each slice carries over from the others.

Sampling only affects the boundaries; the results are always exact. If no key is skewed, there are
no boundaries and only the regular window runs. The input is read more than once, so materialize it
first if it is expensive to compute.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

SLICE_ROWS_SETTING = "spark.paystrata.sliceRows"
SLICES_PER_SHUFFLE_PARTITION = 4
MIN_SLICE_ROWS = 2_000
# Caps the size of the sample, the boundary array and the broadcast carryover table, regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """One output column of ``scan_in_order``, decomposed into steps that can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> Scan:
    """Sum ``value`` up to and including each row, treating nulls as 0."""
    value = coalesce(value, lit(0))
    return Scan(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        merge=lambda slice_sum, carryover: slice_sum + coalesce(carryover, lit(0)),
    )


def running_count() -> Scan:
    """Assign a 64-bit row number within each group, starting at 1."""
    return running_sum(lit(1))


def group_sum(value: Column) -> Scan:
    """Sum ``value`` over each row's entire group."""
    return Scan(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        merge=lambda slice_sum, carryover: coalesce(carryover, slice_sum),
    )


def running_min(value: Column) -> Scan:
    """Compute the minimum ``value`` up to and including each row."""
    return Scan(
        within=lambda window: F.min(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.min(value),
        carry=lambda summary, window: F.min(summary).over(_preceding_frame(window)),
        merge=least,
    )


def last_non_null(value: Column) -> Scan:
    """Forward-fill ``value`` with the last non-null value up to and including each row."""
    return Scan(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        merge=coalesce,
    )


def previous_row(*columns: str) -> Scan:
    """Get the previous row's ``columns`` as a struct, or null for the first row of a group."""
    row = struct(*columns)
    return Scan(
        within=lambda window: lag(row).over(window),
        summary=lambda sort_key: max_by(row, sort_key),
        carry=lambda summary, window: lag(summary).over(window),
        merge=coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Get the next row's ``columns`` as a struct, or null for the last row of a group."""
    row = struct(*columns)
    return Scan(
        within=lambda window: lead(row).over(window),
        summary=lambda sort_key: min_by(row, sort_key),
        carry=lambda summary, window: lead(summary).over(window),
        merge=coalesce,
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """A constant sorted array of ``count`` split points for skewed keys, and a predicate matching those keys."""

    fences: Column
    count: int
    is_cut_key: Column


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` (empty for the whole table) and sorted by ``order_by``.

    The sort is ascending with nulls first and must have no ties within a key. Null keys form a
    group like any other.
    """
    boundaries = find_slice_boundaries(rows, keys, order_by)
    if boundaries is None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )

    sort_key = struct(*keys, *order_by)
    slice_key = [*keys, "_slice"]
    window = Window.partitionBy(*slice_key).orderBy(*order_by)
    scanned = (
        _with_slice(rows, sort_key, boundaries)
        # Input already partitioned by the keys alone would satisfy the window, leaving each key in one task.
        .repartition(*slice_key).withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
    )
    carryovers = _compute_slice_carryovers(
        _with_slice(rows.filter(boundaries.is_cut_key), sort_key, boundaries),
        keys,
        sort_key,
        scans,
    )
    return (
        scanned.join(broadcast(carryovers), struct(*slice_key) == col("_owner"), "left")
        .withColumns(
            {
                name: scan.merge(col(name), col("_carried")[name])
                for name, scan in scans.items()
            }
        )
        .drop("_slice", "_owner", "_carried")
    )


def _rows_per_slice(rows: DataFrame, row_count: int) -> int:
    conf = rows.sparkSession.conf
    num_slices = SLICES_PER_SHUFFLE_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    target_rows = int(
        conf.get(SLICE_ROWS_SETTING, None)
        or max(row_count // num_slices, MIN_SLICE_ROWS)
    )
    return max(target_rows, math.ceil(row_count / MAX_SLICES))


def find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SliceBoundaries | None:
    """Sample ``rows`` to choose split points for keys larger than one slice. Return ``None`` if there are none."""
    row_count = rows.count()
    slice_rows = _rows_per_slice(rows, row_count)
    if row_count <= slice_rows:
        return None
    step = min(SAMPLES_PER_SLICE, slice_rows)
    sort_key = struct(*keys, *order_by)

    def key_hash(row: Column) -> Column:
        return xxhash64(*[row[name] for name in keys]) if keys else lit(0)

    def is_slice_boundary(sampled: Column, index: Column) -> Column:
        return (
            (index > 0)
            & (index % step == 0)
            & (key_hash(sampled) == key_hash(get("sample", index - step)))
        )

    boundaries_df = (
        rows.select(sort_key.alias("position"))
        .sample(step / slice_rows, seed=0)
        .agg(sort_array(collect_list("position")).alias("sample"))
        .select(F.filter("sample", is_slice_boundary).alias("fences"))
    )
    boundaries_json, key_hashes = boundaries_df.select(
        to_json("fences", MICROSECOND_TIMESTAMP_OPTIONS), transform("fences", key_hash)
    ).first()
    if not key_hashes:
        return None
    boundaries = from_json(
        lit(boundaries_json),
        boundaries_df.schema["fences"].dataType,
        MICROSECOND_TIMESTAMP_OPTIONS,
    )
    return SliceBoundaries(
        boundaries, len(key_hashes), key_hash(sort_key).isin(*set(key_hashes))
    )


def _with_slice(
    rows: DataFrame, sort_key: Column, boundaries: SliceBoundaries
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below the row, by binary search with one projection per step."""
    rows = rows.withColumns({"_position": sort_key, "_slice": lit(0)})
    slice_index = col("_slice")
    for power in reversed(range(boundaries.count.bit_length())):
        candidate_index = slice_index + 2**power
        reaches_boundary = get(boundaries.fences, candidate_index - 1) <= col(
            "_position"
        )
        rows = rows.withColumn(
            "_slice", when(reaches_boundary, candidate_index).otherwise(slice_index)
        )
    return rows.drop("_position")


def _compute_slice_carryovers(
    sliced: DataFrame, keys: Sequence[str], sort_key: Column, scans: Mapping[str, Scan]
) -> DataFrame:
    """Compute each slice's carryover from the other slices of its key. Return at most two rows per boundary."""
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *[scan.summary(sort_key).alias(name) for name, scan in scans.items()]
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    return summaries.select(
        struct(*keys, "_slice").alias("_owner"),
        struct(
            *[scan.carry(col(name), window).alias(name) for name, scan in scans.items()]
        ).alias("_carried"),
    )
