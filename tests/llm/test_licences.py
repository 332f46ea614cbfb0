import hashlib
import textwrap

import pytest

from paystrata.llm import known_licences
from paystrata.llm.licences import built_in_licences, scan_licences
from tests.llm.samples import create_documents_df, generate_text
from tests.rows import create_df, get_query_plan, values

# The copyright holders and years in these copies are fictitious.
MIT_COPY = (
    f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Some One\r\n{known_licences.MIT}"
)
MIT_SPELLING_VARIANT = (
    known_licences.MIT.replace("sublic", "sub-\nlic")
    .replace("NONINF", "NON-INF")
    .replace(" and ", " & ")
)
BSD_COPY = "© 2001 Org\nAll rights reserved.\n" + known_licences.BODIES[
    "BSD-3-Clause"
].replace("HOLDER ", "OWNER ")
CASES = {
    "titled copy": (MIT_COPY, "MIT", "text"),
    "respelled": (MIT_SPELLING_VARIANT.upper().replace('"', "“"), "MIT", "text"),
    "bullets for numbers": (
        BSD_COPY.replace("1. ", "* ").replace("2. ", "(b) "),
        "BSD-3-Clause",
        "text",
    ),
    "secure link": (
        known_licences.APACHE_HEADER.replace("http:", "https:"),
        "Apache-2.0",
        "text",
    ),
    "one word changed": (
        MIT_COPY.replace("without restriction", "with restriction"),
        None,
        None,
    ),
    "one clause added": (f"{MIT_COPY}It shall not be used for evil.", None, None),
    "header paragraph": (
        f"{known_licences.MPL_HEADER}\n{generate_text(1)}",
        "MPL-2.0",
        "paragraph",
    ),
    "two notices": (
        f"{generate_text(2)}\nLicensed under CC BY-NC 4.0.\nreleased under MIT licence",
        "CC-BY-NC-4.0",
        "line",
    ),
    "denied notice": ("This is not released under the MIT License.", None, None),
    **{
        f"{licence} in comments {width} wide": (
            textwrap.indent(
                "\n".join(
                    textwrap.fill(paragraph, width)
                    for paragraph in body.strip().split("\n\n")
                ),
                " * ",
            ),
            licence,
            "text",
        )
        for licence, body in known_licences.BODIES.items()
        for width in (47, 72)
    },
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    results = scan_licences(
        create_documents_df(spark, enumerate(text for text, _, _ in CASES.values()))
    )
    assert "Python" not in get_query_plan(results)
    return dict(zip(CASES, results.orderBy("doc_id").collect()))


@pytest.mark.parametrize("case", CASES)
def test_matches_licences_on_normalized_text_only(scanned, case):
    assert (scanned[case].licence, scanned[case].scope) == CASES[case][1:]


def test_lists_all_licences_in_document(scanned):
    assert scanned["two notices"].licences == ["CC-BY-NC-4.0", "MIT"]


def test_every_built_in_text_matches_its_own_licence(spark):
    catalogue = built_in_licences(spark).collect()
    results = scan_licences(
        create_documents_df(spark, enumerate(row.text for row in catalogue))
    )
    assert values(results, "doc_id", "licence") == list(
        enumerate(row.licence for row in catalogue)
    )


def test_handles_edge_case_rows_and_catalogue_entries(spark, odd_docs):
    catalogue = [
        ("Own", generate_text(6).upper()),
        ("Twin", generate_text(6)),
        ("Blank", "..."),
        ("Null", None),
        (None, "12345"),
    ]
    results = scan_licences(
        odd_docs, create_df(spark, "licence string, text string", catalogue)
    ).collect()
    assert len(results) == 11
    assert [
        (row.doc_id, row.licence)
        for row in results
        if row.licence or row.scope or row.licences
    ] == [(6, "Own")]
    assert {
        row.doc_id for row in results if row.digest == hashlib.sha256(b"").hexdigest()
    } == {1, 2, 3}


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licences(no_docs).collect() == []
