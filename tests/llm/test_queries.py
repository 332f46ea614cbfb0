"""Compare the queries with their SQL definitions on the supplied tables."""

import duckdb
import pytest

from paystrata.definitions import get_sql_definition
from paystrata.llm import queries
from tests.llm.samples import to_sorted_tuples
from tests.rows import get_query_plan


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.document_secrets,
        queries.texts_without_boilerplate,
        queries.page_verdicts,
    ],
)
def test_query_matches_sql_definition(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    expected = connection.sql(get_sql_definition(query)).to_arrow_table()
    actual = query(spark, str(data_dir)).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert to_sorted_tuples(map(dict.values, actual.to_pylist())) == to_sorted_tuples(
        map(dict.values, expected.to_pylist())
    )


def test_url_filtering_prunes_html_column_and_avoids_shuffle(spark, data_root):
    plan = get_query_plan(queries.page_verdicts(spark, str(data_root / "sf0.001")))
    assert "html" not in plan and "Exchange" not in plan
