"""Remove boilerplate lines shared across sites, such as menus, cookie banners, footers and licence lines.

Lines are classified by the number of distinct sites they appear on, so a line repeated within a single
site is never removed. Site cardinality is estimated with one HyperLogLog sketch per line hash. Sketches
are merged map-side and again after the shuffle, so even the most frequent line shuffles only one small
row per task. Exact counts are computed only for lines whose estimate is close to the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from paystrata.llm.corpus import (
    WHITE_SPACE,
    doc_id,
    label_column,
    sanitised_text,
    row_struct,
)
from paystrata.operators.keyed import semi_join
from paystrata.scratch import materialize, pinned

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_SIGMAS = 6


def _document_key() -> Column:
    """Build a key from the id and text hash, so rows with the same id but different text are cleaned separately."""
    return struct(doc_id(), xxhash64(sanitised_text()).alias("text_hash")).alias(
        "document"
    )


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return ``document``, ``site``, ``line_number`` and ``line_hash`` for each non-blank line."""
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    return (
        docs.select(
            _document_key(),
            xxhash64(label_column(site_col)).alias("site"),
            split(sanitised_text(), "\n").alias("lines"),
        )
        .select(
            "document", "site", posexplode_outer("lines").alias("line_number", "line")
        )
        .filter(trimmed_line != "")
        .select(
            "document", "site", "line_number", xxhash64(trimmed_line).alias("line_hash")
        )
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the ``line_hash`` of each line that appears on at least ``min_sites`` sites."""
    error_margin = math.ceil(
        min_sites * SKETCH_ERROR_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    with pinned(
        approx_counts.filter(col("sites") >= min_sites - error_margin)
    ) as candidates:
        is_above_margin = col("sites") > min_sites + error_margin
        exact_counts = (
            semi_join(lines, candidates.filter(~is_above_margin), ["line_hash"])
            .groupBy("line_hash")
            .agg(count_distinct("site").alias("sites"))
        )
        return materialize(
            candidates.filter(is_above_margin).unionByName(
                exact_counts.filter(col("sites") >= min_sites)
            )
        )


def _with_cleaned_text(
    docs: DataFrame, min_sites: int, site_col: str, sketch_bits: int
) -> DataFrame:
    """Return each input ``row`` with its ``cleaned`` text and the indices of its ``removed_lines``."""
    with pinned(_explode_lines(docs, site_col)) as lines:
        removals = materialize(
            semi_join(
                lines,
                _find_boilerplate_lines(lines, min_sites, sketch_bits),
                ["line_hash"],
            )
            .groupBy("document")
            .agg(sort_array(collect_set("line_number")).alias("removed"))
        )
    has_boilerplate = isnotnull("removed")
    original_text = col("row.text").cast("string")
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return (
        docs.select(row_struct(), _document_key())
        # Use a shuffle hash join built on the small removals side to avoid sorting the document texts.
        .join(removals.hint("shuffle_hash"), "document", "left")
        .withColumn(
            "lines", when(has_boilerplate, split(sanitised_text("row.text"), "\n"))
        )
        .select(
            "row",
            when(has_boilerplate, cleaned_text)
            .otherwise(original_text)
            .alias("cleaned"),
            coalesce("removed", array()).alias("removed_lines"),
        )
    )


def boilerplate_edits(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text`` and the zero-based indices of the ``removed_lines``.

    A line is removed if it appears on at least ``min_sites`` sites. Lines are split on ``\\n`` and trimmed
    before comparison; blank lines are always retained. ``site_col`` identifies a document's site, with all
    nulls treated as one site. Each sketch has ``2 ** sketch_bits`` registers; with fewer registers, more
    lines need an exact count.

    Returns one row per input row, including duplicates and null ids. Null and empty texts are unchanged.
    Other columns are ignored, and empty input produces empty output.
    """
    columns = (
        col("row.doc_id").cast("long").alias("doc_id"),
        col("cleaned").alias("text"),
        "removed_lines",
    )
    return _with_cleaned_text(docs, min_sites, site_col, sketch_bits).select(*columns)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Clean ``text`` as in ``boilerplate_edits`` and update ``n_chars`` if present, preserving all rows and columns.

    A document consisting entirely of boilerplate is left unchanged. It is an article mirrored across many
    sites: emptying every copy would drop it from the corpus, whereas document deduplication retains one.
    """
    should_update = (size("removed_lines") > 0) & (
        btrim("cleaned", lit(WHITE_SPACE)) != ""
    )
    updates = {"text": col("cleaned")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = length("cleaned")
    row = col("row")
    for name, value in updates.items():
        row = row.withField(
            name, when(should_update, value).otherwise(col("row")[name])
        )
    return (
        _with_cleaned_text(docs, min_sites, site_col, sketch_bits)
        .select(row.alias("row"))
        .select("row.*")
    )
