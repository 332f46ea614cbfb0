"""Evaluate text quality using fertility metrics from public tokenizers.

A vocabulary trained on natural text encodes such text in few tokens. Markup, all-caps text and encoded
data produce many short tokens, corrupt encodings trigger byte fallback, and spam has low token entropy.
Typical values vary by language and script, so each (language, script) group has its own accepted ranges
("bands"), derived from the medians of all its documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)

from paystrata.llm import text_counts
from paystrata.llm.arrays import find_equal_runs, run_indices, sort_runs, sum_runs
from paystrata.llm.corpus import doc_id, label_column, sanitised_text
from paystrata.llm.vocabularies import WORD_CACHE_BYTES, Vocabulary, load_vocabularies
from paystrata.llm.words import Words, to_string_list
from paystrata.llm.workers import make_batch_udf, to_struct_array
from paystrata.operators.keyed import join_null_safe
from paystrata.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TOKEN_METRICS = ("chars_per_token", "fallback_share", "token_entropy", "variety")
BANDED_METRICS = ("chars_per_token", "fallback_share", "variety")
GROUP_KEYS = ("lang", "script")
# In any language, entropy grows with length up to about this many tokens, so it is normalised by the
# maximum possible entropy for the token count, with the count capped at this value.
VARIETY_TOKENS = 64
MEDIAN_DECIMALS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Tolerances around the medians of each language and script, plus global thresholds.

    Characters per token must be between ``fewer_chars`` and ``more_chars`` times the median. Variety must be
    at least ``less_variety`` times the median and at least ``min_variety``. The fallback share may exceed its
    median by up to ``more_fallback``. Short texts have higher variance, so their characters-per-token band
    is widened by a factor of ``1 + scatter / sqrt(n_words)``.
    """

    fewer_chars: float = 0.85
    more_chars: float = 1.5
    more_fallback: float = 0.1
    less_variety: float = 0.75
    min_variety: float = 0.5
    scatter: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def _compute_token_metrics(
    vocabulary: Vocabulary, words: Words, char_counts: np.ndarray
) -> np.ndarray:
    """Compute ``TOKEN_METRICS`` for each text with one vocabulary. Texts without tokens get 0."""
    token_ids, token_counts = vocabulary.encode_words(words)
    token_ids = token_ids.copy()
    text_indices = run_indices(token_counts)
    safe_counts = np.maximum(token_counts, 1)
    sort_runs(token_ids, token_counts)
    starts, frequencies = find_equal_runs(text_indices, token_ids)
    probabilities = frequencies / safe_counts[text_indices[starts]]
    entropy = np.bincount(
        text_indices[starts], -probabilities * np.log2(probabilities), len(token_counts)
    )
    variety = np.minimum(entropy / np.log2(np.clip(token_counts, 2, VARIETY_TOKENS)), 1)
    return np.stack(
        [
            char_counts / safe_counts,
            sum_runs(vocabulary.is_fallback[token_ids], token_counts) / safe_counts,
            entropy,
            variety,
        ]
    )


def _measure_texts(texts: pa.Array, vocabularies: Sequence[str]) -> pa.StructArray:
    words = Words.of(texts)
    text_list = to_string_list(texts)
    word_chars, symbol_counts, content_chars = text_counts.count_characters(words)
    means = np.mean(
        [
            _compute_token_metrics(vocab, words, content_chars)
            for vocab in load_vocabularies(*vocabularies)
        ],
        axis=0,
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=symbol_counts,
        n_dup_lines=pa.array(map(text_counts.duplicate_lines, text_list), pa.int64()),
        n_repeat_words=text_counts.count_repeated_words(words),
        **{
            name: pa.array(values, mask=words.counts == 0)
            for name, values in zip(TOKEN_METRICS, means)
        },
        script=pa.array(map(text_counts.main_script, text_list), pa.string()),
    )


def measure_documents(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``script``, ``COUNT_COLUMNS``, and ``TOKEN_METRICS`` averaged over the vocabulary files.

    ``chars_per_token`` counts only letters, marks and digits, since a run of symbols is a single uninformative token.
    ``token_entropy`` is in bits, and ``variety`` is that entropy normalised for text length to the range [0, 1].
    """
    fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in TOKEN_METRICS),
        "script string",
    ]
    metrics_udf = make_batch_udf(
        docs.sparkSession,
        partial(_measure_texts, vocabularies=vocabularies),
        ", ".join(fields),
        WORD_CACHE_BYTES,
    )
    lang = (
        label_column("lang")
        if "lang" in docs.columns
        else lit(None).cast("string").alias("lang")
    )
    return docs.select(
        doc_id(), lang, metrics_udf(sanitised_text()).alias("measured")
    ).select("doc_id", "lang", "measured.*")


def fit_bands(
    metrics: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Fit the accepted range of each metric per ``lang`` and ``script``.

    Medians are computed from a histogram of rounded values, so each language needs only a few thousand rows
    regardless of its size.
    """
    histogram = (
        metrics.filter(col("n_words") > 0)
        .unpivot(list(GROUP_KEYS), list(BANDED_METRICS), "measure", "value")
        .groupBy(
            *GROUP_KEYS, "measure", F.round("value", MEDIAN_DECIMALS).alias("value")
        )
        .count()
    )
    metric_window = Window.partitionBy(*GROUP_KEYS, "measure")
    is_upper_half = 2 * F.sum("count").over(metric_window.orderBy("value")) >= F.sum(
        "count"
    ).over(metric_window)
    median_chars, median_fallback, median_variety = (
        F.min(when(col("measure") == name, col("value"))) for name in BANDED_METRICS
    )
    return (
        histogram.withColumn("upper_half", is_upper_half)
        .filter("upper_half")
        .groupBy(*GROUP_KEYS)
        .agg(
            (median_chars * thresholds.fewer_chars).alias("min_chars_per_token"),
            (median_chars * thresholds.more_chars).alias("max_chars_per_token"),
            (median_fallback + thresholds.more_fallback).alias("max_fallback_share"),
            greatest(
                median_variety * thresholds.less_variety, lit(thresholds.min_variety)
            ).alias("min_variety"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[str],
    thresholds: QualityThresholds = QualityThresholds(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return the columns of ``measure_documents`` plus ``base_failed``, ``outside`` and ``kept``.

    ``base_failed`` flags too few words or excessive repetition, ``outside`` lists the violated bands, and
    ``kept`` is true if all checks pass. ``bands`` can be precomputed with ``fit_bands`` on a trusted corpus;
    by default they are fitted on ``docs``. A language and script without bands passes all band checks.

    If ``lang`` is null or the column is missing, documents are grouped by script only. Null or blank texts
    have zero words and null token metrics, and fail. Returns one row per input row, including duplicates
    and null ids. Other columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(measure_documents(docs, vocabularies))
    bands = materialize(fit_bands(metrics, thresholds)) if bands is None else bands
    n_words = col("n_words")
    chars_per_token = col("chars_per_token")
    tolerance = 1 + try_divide(lit(thresholds.scatter), sqrt(n_words))
    violations = {
        "chars_per_token": ~chars_per_token.between(
            col("min_chars_per_token") / tolerance,
            col("max_chars_per_token") * tolerance,
        ),
        "fallback_share": col("fallback_share") > col("max_fallback_share"),
        "token_entropy": col("variety") < col("min_variety"),
    }
    violated_bands = array_compact(
        array(*[when(condition, name) for name, condition in violations.items()])
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return (
        join_null_safe(metrics, bands, GROUP_KEYS, "left")
        .select(
            *metrics.columns,
            base_failed.alias("base_failed"),
            violated_bands.alias("outside"),
        )
        .withColumn("kept", ~col("base_failed") & (size("outside") == 0))
    )
