from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from paystrata.llm.queries import TRAINING_TOKENIZER
from paystrata.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {
        100 + i: generate_text(("clean", i), 400, ("en", "de", "fr")[i % 3])
        for i in range(120)
    }
    rows = [
        (
            doc_id,
            f"Home and contact\n{text}",
            ("en", "de", "fr")[(doc_id - 100) % 3],
            f"site {doc_id % 12}",
        )
        for doc_id, text in clean_texts.items()
    ]
    duplicates = [
        (300, clean_texts[100], None, "a"),
        (301, f"{clean_texts[101]} and more", "de", "a"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, *duplicates, *EDGE_CASE_ROWS])
    )
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs[name] = docs_df.collect()

    def count_ids(stage_name: str) -> Counter:
        return Counter(row.doc_id for row in outputs[stage_name])

    assert count_ids("language_id").keys() >= {
        *clean_texts,
        300,
        301,
        5,
        6,
    } and not count_ids("language_id").keys() & {1, 2, 3, 4}
    assert count_ids("line_dedup") == count_ids("language_id")
    assert {
        row.doc_id: row.text
        for row in outputs["line_dedup"]
        if row.doc_id in clean_texts
    } == clean_texts
    assert count_ids("line_dedup") - count_ids("near_dedup") == {300: 1, 301: 1, 6: 1}
    assert (
        count_ids("source_mix").keys() < count_ids("near_dedup").keys()
        and count_ids("source_mix")[None] == 3
    )

    encoder = Tokenizer.from_file(get_tokenizer_path(TRAINING_TOKENIZER))
    token_counts = Counter()
    for row in outputs["source_mix"]:
        token_counts[row.doc_id] += (
            len(encoder.encode(row.text, add_special_tokens=False)) + 1
        )
    for row in outputs["packing"]:
        token_counts[row.doc_id] -= row.length
    assert set(token_counts.values()) == {0}


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
