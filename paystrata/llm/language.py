"""Language identification using kernel ridge regression with a string kernel.

Based on Ionescu, Popescu and Cahill, "String Kernels for Native Language Identification" (2016), with the
Nyström approximation of Williams and Seeger (2001). A one-vs-rest regression is fitted per language on
the kernel values between each text and a small set of landmark texts. Tasks accumulate the normal equations,
so the driver solves only a landmarks-by-landmarks system. The landmark coefficients are then expanded into
per-n-gram weights, so scoring a batch of full texts takes one matrix product and no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    posexplode,
    try_element_at,
    xxhash64,
)

from paystrata.llm.corpus import doc_id, label_column, sanitised_text, row_struct
from paystrata.llm.spectrum import Landmarks, Spectra
from paystrata.llm.words import to_string_list
from paystrata.llm.workers import (
    make_batch_udf,
    prepare_workers,
    slice_batch,
    to_struct_array,
)
from paystrata.operators.keyed import top_per_group
from paystrata.scratch import pinned

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Regression targets are one-hot; this factor converts differences between outputs into log odds.
SOFTMAX_SCALE = 12.0
OVERSAMPLING = 1.25
LONG_LANDMARK_CHARS = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over n-gram features.

    ``weights`` has one row per n-gram hash in the sorted ``vocabulary`` and one column per language.
    """

    languages: tuple[str, ...]
    longest_gram: int
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            spectra = Spectra.of(to_string_list(texts), self.longest_gram)
            has_letters = spectra.counts > 0
            outputs = spectra.times(self.vocabulary, self.weights)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                SOFTMAX_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
            ).sum(axis=1)
        return to_struct_array(lang=pa.array(labels, pa.string()), score=scores)


def _sample_training_data(
    labelled_docs: DataFrame, per_language: int, max_languages: int, seed: int
) -> DataFrame:
    """Sample up to ``per_language`` rows per language, returning ``lang``, ``text`` and ``draw``.

    Rows are pre-filtered, so only slightly more than the final sample is shuffled.
    """
    sample_key = xxhash64(lit(seed), doc_id(), sanitised_text()) / 2.0**64 + 0.5
    keyed_docs = labelled_docs.select(
        label_column("lang"), sanitised_text().alias("text"), sample_key.alias("draw")
    )
    valid_docs = keyed_docs.filter(isnotnull("lang") & col("text").rlike(LETTER))
    lang_counts = (
        valid_docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    if not lang_counts:
        return valid_docs.limit(0)
    fractions = [OVERSAMPLING * per_language / n_docs for _, n_docs in lang_counts]
    fraction = try_element_at(
        map_from_arrays(lit([lang for lang, _ in lang_counts]), lit(fractions)),
        col("lang"),
    )
    return top_per_group(
        valid_docs.filter(col("draw") <= fraction), ["lang"], ["draw"], per_language
    ).drop("place")


def _select_landmark_texts(sample: DataFrame, count: int) -> list[str]:
    """Select distinct texts round-robin across languages, ranking very long texts last within each language."""
    distinct_texts = sample.groupBy("lang", "text").agg(F.min("draw").alias("draw"))
    ranked_texts = top_per_group(
        distinct_texts, ["lang"], [length("text") > LONG_LANDMARK_CHARS, "draw"], count
    )
    return [row.text for row in ranked_texts.orderBy("place", "lang").take(count)]


def _normal_equations(
    batches: Iterator[pa.RecordBatch],
    landmarks: Broadcast,
    languages: tuple[str, ...],
    longest_gram: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of K'K and K'Y, stacked horizontally with one row per landmark."""
    total = 0
    for batch in batches:
        for labels, texts in slice_batch(batch.columns):
            kernel = landmarks.value.kernel(
                Spectra.of(to_string_list(texts), longest_gram)
            )
            targets = np.array(to_string_list(labels), object)[:, None] == np.array(
                languages, object
            )
            total = total + kernel.T @ np.hstack([kernel, targets])
    if np.ndim(total):
        yield pa.record_batch({"landmark": np.arange(len(total)), "sums": list(total)})


def train_language_model(
    labelled_docs: DataFrame,
    per_language: int = 1000,
    max_languages: int = 256,
    landmarks: int = 512,
    longest_gram: int = 4,
    ridge: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Train on the rows of ``labelled_docs`` with a non-null ``lang`` and at least one letter in ``text``.

    Training size is bounded: up to ``per_language`` full texts are sampled for each of the ``max_languages``
    most frequent languages, and ``landmarks`` of them form the basis. ``doc_id`` is used only to seed the
    sampling. If no rows qualify, the model has no languages and always predicts ``und``.
    """
    spark = labelled_docs.sparkSession
    prepare_workers(spark)
    with pinned(
        _sample_training_data(labelled_docs, per_language, max_languages, seed)
    ) as sample:
        languages = tuple(
            sorted(row.lang for row in sample.select("lang").distinct().collect())
        )
        if not languages:
            return LanguageModel(
                (), longest_gram, np.empty(0, np.uint32), np.empty((0, 0), np.float32)
            )
        spectra = Spectra.of(_select_landmark_texts(sample, landmarks), longest_gram)
        basis = spark.sparkContext.broadcast(Landmarks(spectra))
        compute_partial_sums = partial(
            _normal_equations,
            landmarks=basis,
            languages=languages,
            longest_gram=longest_gram,
        )
        matrix_entries = (
            sample.select("lang", "text")
            .mapInArrow(compute_partial_sums, "landmark long, sums array<double>")
            .select("landmark", posexplode("sums").alias("column", "value"))
            .groupBy("landmark", "column")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by([("landmark", "ascending"), ("column", "ascending")])
        )
    n_landmarks = len(spectra.counts)
    vocabulary = basis.value.vocabulary
    gram, moments = np.hsplit(
        matrix_entries["value"].to_numpy().reshape(n_landmarks, -1), [n_landmarks]
    )
    # Diagonal jitter keeps the system non-singular when two landmarks have identical n-grams.
    coefficients = np.linalg.solve(
        gram + ridge * (basis.value.kernel(spectra) + 1e-4 * np.eye(n_landmarks)),
        moments,
    )
    basis.destroy()
    return LanguageModel(
        languages, longest_gram, vocabulary, spectra.combined(vocabulary, coefficients)
    )


def predicted_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct of the predicted ``lang`` and a ``score`` in [0, 1], based only on the full ``text``.

    Null texts and texts without letters get ``und`` with score 0. Ties are broken by language sort order.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_batch_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang string, score double",
    )(sanitised_text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document; see ``predicted_language``.

    Returns one row per input row, including duplicates and null ids. Other columns are ignored,
    and empty input produces empty output.
    """
    predictions = docs.select(
        doc_id(), predicted_language(docs.sparkSession, model).alias("predicted")
    )
    return predictions.select(
        "doc_id", col("predicted.lang").alias("lang_pred"), "predicted.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with a score above ``min_score``.

    ``lang`` is set to the prediction. Null texts and texts without letters are dropped. If the model has no
    languages and ``languages`` is not given, all remaining rows pass through unchanged. Other columns and
    duplicate rows are preserved.
    """
    if not model.languages and languages is None:
        return docs.filter(sanitised_text().rlike(LETTER))
    allowed_languages = list(model.languages if languages is None else languages)
    return (
        docs.select(
            row_struct(),
            predicted_language(docs.sparkSession, model).alias("predicted"),
        )
        .filter(
            (col("predicted.score") > min_score)
            & col("predicted.lang").isin(allowed_languages)
        )
        .select(col("row").withField("lang", col("predicted.lang")).alias("row"))
        .select("row.*")
    )
