import base64
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from paystrata.llm import text_counts
from paystrata.llm.fertility import fit_bands, evaluate_quality, measure_documents
from paystrata.llm.queries import FERTILITY_VOCABULARIES
from paystrata.llm.words import Words
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    get_tokenizer_path,
    split_words,
)
from tests.rows import values


@pytest.fixture(scope="module")
def vocabularies() -> list[str]:
    return [get_tokenizer_path(name) for name in FERTILITY_VOCABULARIES]


def repeated_words(words: list[str]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b\n", "é#\t", " ", "\u00a0", "😀"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_reference_implementation(texts):
    words = Words.of(pa.array(texts))
    char_counts, symbol_counts, _ = text_counts.count_characters(words)
    assert list(
        zip(
            words.counts,
            char_counts,
            symbol_counts,
            text_counts.count_repeated_words(words),
        )
    ) == [
        (
            len(split_words(text)),
            len("".join(split_words(text))),
            text.count("#"),
            repeated_words(split_words(text)),
        )
        for text in texts
    ]


def test_token_metrics_match_tokenizer_on_full_text(spark, vocabularies):
    text = "The weather was fine , and the letter ሀ is no piece of the vocabulary"
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=vocabularies[0])
    ids = tokenizer.encode(text)
    entropy = -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )
    row = measure_documents(
        create_documents_df(spark, [(1, text)]).drop("lang"), vocabularies[:1]
    ).first()
    assert row.script == "Latin" and row.fallback_share > 0
    assert (
        row.chars_per_token,
        row.fallback_share,
        row.token_entropy,
    ) == pytest.approx(
        (
            sum(map(str.isalnum, text)) / len(ids),
            sum(map(tokenizer.is_byte, ids)) / len(ids),
            entropy,
        )
    )


def test_rejects_corrupted_text_using_per_language_bands(spark, vocabularies):
    rng = random.Random(0)
    clean = [
        (generate_text(seed, lang=lang), lang)
        for lang in ("en", "ru")
        for seed in range(15)
    ]
    amharic = [
        " ".join("".join(rng.choices("ሀለሐመሠረሰቀበተኀነአከወዐዘየደገጠ", k=4)) for _ in range(80))
        for _ in range(5)
    ]
    clean += [(text, None) for text in amharic]
    # Deliberately corrupted synthetic text.
    corrupted = {
        "chars_per_token": " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(80)
        ),
        "fallback_share": " ".join(
            word + chr(0xE000 + rng.randrange(999))
            for word in split_words(generate_text("broken"))
        ),
        "token_entropy": " ".join("7" * rng.randint(1, 30) for _ in range(80)),
    }
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*clean, *[(text, "en") for text in corrupted.values()]]
        )
    ]
    results = (
        evaluate_quality(create_documents_df(spark, rows), vocabularies)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [True] * len(clean) + [False] * len(
        corrupted
    )
    assert all(
        metric in row.outside and not row.base_failed
        for metric, row in zip(corrupted, results[len(clean) :])
    )


def test_bands_fitted_on_trusted_corpus_apply_to_another_corpus(spark, vocabularies):
    bands = fit_bands(
        measure_documents(
            create_documents_df(spark, [(1, generate_text(1, 400))]), vocabularies
        )
    )
    # Synthetic text with leftover markup.
    rows = [
        (1, generate_text(2).replace(" ", "### "), "en"),
        (2, generate_text(3), "en"),
        (3, generate_text(4).replace(" ", "### "), "xx"),
    ]
    results = evaluate_quality(
        create_documents_df(spark, rows), vocabularies, bands=bands
    )
    assert values(results, "doc_id", "kept") == [(1, False), (2, True), (3, True)]


def test_handles_edge_case_rows(odd_docs, vocabularies):
    results = evaluate_quality(odd_docs, vocabularies)
    doc_words = [(row[0], split_words(row[1])) for row in EDGE_CASE_ROWS]
    assert values(
        results, "doc_id", "n_words", "n_repeat_words", "kept"
    ) == to_sorted_tuples(
        (doc_id, len(words), repeated_words(words), len(words) >= 50)
        for doc_id, words in doc_words
    )
    assert values(results.filter("token_entropy IS NULL"), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_handles_empty_input_and_null_text(spark, no_docs, vocabularies):
    assert evaluate_quality(no_docs, vocabularies).collect() == []
    assert values(
        evaluate_quality(create_documents_df(spark, [(1, None)]), vocabularies),
        "n_words",
        "kept",
    ) == [(0, False)]
