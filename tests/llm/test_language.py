import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paystrata.llm import queries, spectrum
from paystrata.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from paystrata.llm.spectrum import Landmarks, Spectra
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.rows import values


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 10 + i, lang), lang)
        for lang in SYLLABLES
        for i in range(60)
    ]
    return train_language_model(
        create_documents_df(spark, rows).repartition(3), per_language=40, landmarks=48
    )


def grams(text: str) -> set[str]:
    padded = f" {' '.join(re.findall(r'[a-zé]+', text.lower()))} "
    return {
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    }


def test_kernel_equals_cosine_similarity_of_ngram_sets(monkeypatch):
    monkeypatch.setattr(spectrum, "BLOCK_CELLS", 64)
    texts = ["The cat, the HAT!", "that café", "a", generate_text(1)]
    spectra = Spectra.of(texts, 3)
    landmarks = Landmarks(spectra)
    ngram_sets = list(map(grams, texts))
    kernel = np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
            for a in ngram_sets
        ]
    )
    assert np.allclose(landmarks.kernel(spectra), kernel)

    coefficients = np.random.default_rng(0).normal(size=(4, 2))
    weights = spectra.combined(landmarks.vocabulary, coefficients)
    assert np.allclose(
        spectra.times(landmarks.vocabulary, weights), kernel @ coefficients, atol=1e-5
    )


def test_prediction_does_not_truncate_long_text(model):
    text = "the " * 50_000 + generate_text("end", 300, "ru")
    assert model.predict(pa.array([text])).to_pylist()[0]["lang"] == "ru"


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    poisoned = [
        row | {"lang": "leak"} if row["doc_id"] in true_labels else row for row in docs
    ]
    pq.write_table(pa.Table.from_pylist(poisoned), tmp_path / "documents.parquet")
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(docs)
        and {row.doc_id for row in predictions if row.held_out} == true_labels.keys()
    )
    assert all(row.lang_pred != "leak" and 0 <= row.score <= 1 for row in predictions)
    assert sum(
        true_labels.get(row.doc_id) == row.lang_pred for row in predictions
    ) >= 0.98 * len(true_labels)


def test_rejects_unknown_scripts_and_unselected_languages(spark, model):
    rows = [
        (1, generate_text("x", 30, "de"), None),
        (2, "これは日本語の文です", "en"),
        (3, generate_text("y", 30, "fr"), "de"),
        (4, "42"),
    ]
    assert values(
        filter_by_language(create_documents_df(spark, rows), model), "doc_id", "lang"
    ) == [(1, "de"), (3, "fr")]
    assert values(
        filter_by_language(create_documents_df(spark, rows), model, languages=["fr"]),
        "doc_id",
    ) == [(3,)]


def test_handles_edge_case_rows(odd_docs, model):
    predictions = identify_languages(odd_docs, train_language_model(odd_docs)).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(n, 0.0) for n in (1, 2, 3, 4)}
    filtered = filter_by_language(odd_docs, model)
    assert filtered.dtypes == odd_docs.dtypes
    assert values(
        filtered.filter("n_chars BETWEEN 100 AND 1000"), "doc_id", "lang"
    ) == [
        (None, "fr"),
        *[(6, "en")] * 2,
        *[(7, "de")] * 2,
    ]


def test_untrained_model_predicts_und_and_keeps_documents_with_letters(
    odd_docs, no_docs, model
):
    untrained = train_language_model(no_docs)
    assert values(
        identify_languages(odd_docs, untrained).drop("doc_id").distinct()
    ) == [("und", 0)]
    assert filter_by_language(odd_docs, untrained).count() == len(EDGE_CASE_ROWS) - 4
    assert identify_languages(no_docs, model).collect() == []
