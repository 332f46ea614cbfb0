from paystrata.llm.boilerplate import boilerplate_edits, remove_boilerplate
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.rows import get_query_plan, values


def test_detects_boilerplate_by_distinct_site_count_not_frequency(spark):
    rows = [
        (1, "menu\nfirst\n\nmenu\nrefrain", "en", "a"),
        (2, "second\r\n\n  menu\r\nrefrain\nrefrain", "en", "b"),
        (3, "\nMenu\nmenu", "en", None),
        (4, "refrain\nrefrain\ntwo sites", "en", "a"),
        (5, "two sites", "en", None),
        (6, "two sites\nmenu\n", "en", None),
        (7, "menu", "en", "a"),
    ]
    edits = boilerplate_edits(create_documents_df(spark, rows), min_sites=3)
    assert "Python" not in get_query_plan(edits)
    assert values(edits) == [
        (1, "first\n\nrefrain", [0, 3]),
        (2, "second\r\n\nrefrain\nrefrain", [2]),
        (3, "\nMenu", [2]),
        (4, rows[3][1], []),
        (5, "two sites", []),
        (6, "two sites\n", [1]),
        (7, "", [0]),
    ]


def test_threshold_is_exact_despite_sketch_error(spark):
    """Line n appears on n sites. A 128-register sketch has about 9% error, but 499 and 500 must be distinguished."""
    site_counts = [3, 100, *range(490, 510), 1500]
    rows = [
        (
            site,
            "\n".join(f"line {n}" for n in site_counts if site < n),
            "en",
            f"site {site}",
        )
        for site in range(1500)
    ]
    edits = boilerplate_edits(
        create_documents_df(spark, rows).repartition(4), min_sites=500, sketch_bits=7
    )
    assert edits.filter("doc_id = 0").first().text.split("\n") == [
        f"line {n}" for n in site_counts if n < 500
    ]


def test_preserves_edge_case_columns_and_mirrored_documents(spark):
    extra_rows = [
        (7, "footer\nown", "en", "x"),
        (None, f"{LONG_TEXT}\nfooter", "en", "b"),
        (30, "footer", "en", "z"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows, extra_rows[0]])
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    expected = [
        *EDGE_CASE_ROWS,
        (7, "own"),
        (7, "own"),
        (None, LONG_TEXT),
        (30, "footer"),
    ]
    assert cleaned.dtypes == docs.dtypes
    assert values(cleaned, "doc_id", "text", "n_chars", "lines") == to_sorted_tuples(
        (doc_id, text, None if text is None else len(text), "lines")
        for doc_id, text, *_ in expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert boilerplate_edits(no_docs).collect() == []
