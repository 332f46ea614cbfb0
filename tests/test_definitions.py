"""Check that every query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paystrata.catalogue import folder_queries
from paystrata.definitions import get_sql_definition
from paystrata.operators.ordered import SLICE_ROWS_SETTING
from tests.comparison import assert_matches_sql

QUERIES_WITH_DEFINITIONS = {
    name: query for name, query in folder_queries().items() if get_sql_definition(query)
}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir) -> dict[str, str]:
    return {"supplied": str(data_root / "sf0.001"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Start the selected queries concurrently before their tests: one query on small tables leaves most cores idle."""

    def run_query(name: str, data: str):
        return QUERIES_WITH_DEFINITIONS[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    spark.conf.set(SLICE_ROWS_SETTING, "20")
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.mark.parametrize("data", ["supplied", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(results, folders, name, data):
    assert_matches_sql(
        results[name, data].result(),
        get_sql_definition(QUERIES_WITH_DEFINITIONS[name]),
        folders[data],
    )
