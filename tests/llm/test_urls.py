import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles

from paystrata.llm.queries import URL_RULES
from paystrata.llm.urls import DigestArray, index_rules, apply_url_rules
from tests.llm.samples import to_sorted_tuples, with_conflicting_columns
from tests.rows import create_df, values

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id bigint, url string"


def test_digest_collisions_are_resolved_by_rule_text():
    array = DigestArray(
        pa.record_batch(
            {"digest": [-5, 7, 7, 7, 9], "rule": list("abcde"), "blocks": [True] * 5}
        )
    )
    keys = pa.array(list("dbxaez"))
    digests = np.array([7, 7, 7, -5, 9, 10])
    assert array.find(keys, digests).tolist() == [3, 1, -1, 0, 4, -1]


def test_edge_case_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://xwww.example.com/en/",
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("https://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (
            "x://É.net/fr/\nhttp://b.com/",
            "É.net",
            "/fr/\nhttp://b.com/",
            "net/fr/",
            "block",
        ),
        (
            f"://{'a.' * 50_000}net/es/",
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, "", "example.com/en/", "://")],
    ]
    rows = [*enumerate(cases), (1, cases[1]), (None, cases[1])]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [(page_id, case[0]) for page_id, case in rows])
    )
    index = index_rules(create_df(spark, RULES_SCHEMA, URL_RULES))
    assert values(apply_url_rules(pages_df, index)) == to_sorted_tuples(
        (page_id, *case[1:]) for page_id, case in rows
    )
    assert apply_url_rules(pages_df.limit(0), index).collect() == []


def test_multi_file_index_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_address(max_depth: int) -> tuple[str, str]:
        path = "".join(rng.choices("/xy", k=rng.randint(0, max_depth)))
        return (
            ".".join(rng.choices("abcde", k=rng.randint(2, max_depth))),
            path and f"/{path}",
        )

    rules = [(rng.choice(["allow", "block"]), *generate_address(4)) for _ in range(300)]
    addresses = [generate_address(6) for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "block"))[2:],
            )
        )
    index = index_rules(create_df(spark, RULES_SCHEMA, rules), file_bytes=2000)
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(addresses)
        ],
    )
    assert (
        len(index.files) > 1
        and values(apply_url_rules(pages_df, index, default="block")) == expected
    )


def test_index_files_store_each_rule_once_in_digest_order_and_load_zero_copy(spark):
    rules_df = spark.range(50_000).selectExpr(
        "'block' AS verdict", "'хост' || id || '.test' AS host", "'/' AS path"
    )
    index = index_rules(rules_df, file_bytes=200_000)
    allocated_before = pa.total_allocated_bytes()
    arrays = [DigestArray.mapped(SparkFiles.get(name)) for name in index.files]
    assert pa.total_allocated_bytes() <= allocated_before
    assert sorted(
        partition for array in arrays for partition in set(array.digests % index.parts)
    ) == list(range(index.parts))
    assert all((array.digests[:-1] <= array.digests[1:]).all() for array in arrays)
    stored_rules = sorted(rule for array in arrays for rule in array.rules.to_pylist())
    assert stored_rules == sorted(f"хост{i}.test/" for i in range(50_000))


def test_empty_rules_use_default_verdict_and_malformed_rules_raise(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [(1, "http://a.com/")])
    assert values(
        apply_url_rules(pages_df, index_rules(create_df(spark, RULES_SCHEMA, [])))
    ) == [(1, "a.com", "/", None, "allow")]
    for rule in [("deny", "a.com", "/"), ("block", None, "/"), ("block", "a.com", "x")]:
        with pytest.raises(ValueError, match="malformed"):
            index_rules(create_df(spark, RULES_SCHEMA, [rule]))
