"""Helpers for comparing Spark results with DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from paystrata.definitions import with_layer_ctes
from paystrata.schemas import INPUTS


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUTS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _sorted_columns(table: pa.Table) -> dict[str, list]:
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys]).to_pydict()


def assert_matches_sql(result: pa.Table, sql: str, data_dir) -> None:
    """Assert that the result has the query's columns, with the same column order, types and rows."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    actual = result.select(
        [name for name in result.column_names if name in expected.column_names]
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual_columns = _sorted_columns(actual)
    for name, values in _sorted_columns(expected).items():
        is_float = pa.types.is_floating(expected.schema.field(name).type)
        expected_values = (
            [value and pytest.approx(value, rel=1e-9) for value in values]
            if is_float
            else values
        )
        differences = [
            pair
            for pair in zip(actual_columns[name], expected_values)
            if pair[0] != pair[1]
        ]
        assert (
            not differences
        ), f"{name} differs in {len(differences)} rows, first: {differences[:3]}"


def query_layers(data_dir, sql: str) -> list[tuple]:
    """Run a query over the input tables and the layer CTEs defined on them, and return its rows."""
    return connect(data_dir).sql(with_layer_ctes(sql)).fetchall()
