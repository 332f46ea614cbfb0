"""Helpers for building small test inputs and collecting results."""

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata.schemas import INPUTS
from paystrata.sources.table import Table


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows. Decimals, dates and timestamps may be given as strings."""
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    return pa.table(
        [
            pa.array(values).cast(field.type)
            for values, field in zip(columns, arrow_schema, strict=True)
        ],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` may be a StructType, an input table name or a DDL string."""
    if isinstance(schema, str):
        schema = INPUTS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(INPUTS[table_name], rows), path)


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in INPUTS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, converting decimals, dates and timestamps to strings."""
    rows = (df.select(*columns) if columns else df).collect()
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in rows
    ]


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in values(df, name)]


def count_rows_on_disk(table: Table) -> int:
    """Count the rows in all of a table's data files, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(str(table.data)).rglob("*.parquet")
    )


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
