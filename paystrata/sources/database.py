"""JDBC access to a relational database."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from paystrata.schemas import ID
from paystrata.session import create_literal_df

SETTINGS_PREFIX = "spark.paystrata.database"
DEFAULT_CONNECTIONS = 8


@dataclass(frozen=True)
class Database:
    """A database client configured with Spark JDBC ``options``; ``numPartitions`` limits concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "Database":
        """Create a client from the session's ``spark.paystrata.database.<name>.<JDBC option>`` settings."""
        prefix = f"{SETTINGS_PREFIX}.{name}."
        settings = spark.conf.getAll
        options = {
            key.removeprefix(prefix): value
            for key, value in settings.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise KeyError(f"{prefix}url is not set")
        return cls(spark, {"numPartitions": str(DEFAULT_CONNECTIONS), **options})

    def _reader(self, relation: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self.options, dbtable=relation, preferTimestampNTZ="true"
        )

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self.options, dbtable=table)

    def _quoted(self, table: str) -> dict[str, str]:
        """Map a table's lower-case column names to their quoted identifiers in the database's dialect."""
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.options["url"])
        return {
            name.lower(): dialect.quoteIdentifier(name)
            for name in self._reader(table).load().columns
        }

    def _aggregate(self, table: str, *expressions: str) -> Row:
        select_list = ", ".join(
            f"{expression} AS figure{index}"
            for index, expression in enumerate(expressions)
        )
        return (
            self._reader(f"(SELECT {select_list} FROM {table}) figures").load().first()
        )

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as connection:
            connection.createStatement().execute(statement)

    def largest(self, table: str, column: str) -> int | None:
        """Return the maximum value of a column, pushing the aggregation down to the database."""
        return self._aggregate(table, f"MAX({self._quoted(table)[column]})")[0]

    def count(self, table: str) -> int:
        return self._aggregate(table, "COUNT(*)")[0]

    def read_above(
        self, relation: str, column: str, last_id: int, max_id: int
    ) -> DataFrame:
        """Read rows with ``last_id < column <= max_id`` from a table or subquery in parallel range partitions.

        The bounds are pushed down as typed predicates, so only matching rows are transferred. The upper
        bound prevents a retried task from seeing rows inserted after the read began.
        """
        reader = self._reader(relation).options(
            partitionColumn=column, lowerBound=last_id, upperBound=max_id
        )
        in_range = (col(column) > lit(last_id).cast(ID)) & (
            col(column) <= lit(max_id).cast(ID)
        )
        return reader.load().filter(in_range)

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows by column name. Each task commits independently, so the table should have a primary key."""
        self._writer(table, df).mode("append").save()

    def create_if_missing(self, table: str, schema: StructType) -> None:
        self._writer(table, create_literal_df(self.spark, schema)).mode("ignore").save()

    def append_at_once(self, table: str, df: DataFrame, key: str) -> int:
        """Append rows atomically, as watermark-based loads require, and return the row count.

        Tasks write in parallel to a per-call staging table, then a single INSERT copies its rows to the target.
        """
        staging_table = f"draft_{uuid.uuid4().hex[:24]}"
        self.create_if_missing(staging_table, df.schema)
        try:
            self.append(staging_table, df)
            staging_cols = self._quoted(staging_table)
            target_cols = self._quoted(table)
            row_count, key_count = self._aggregate(
                staging_table, "COUNT(*)", f"COUNT(DISTINCT {staging_cols[key]})"
            )
            if row_count != key_count:
                raise RuntimeError(
                    f"{row_count} rows have {key_count} keys, as after a retried task; {table} is unchanged"
                )
            insert_list, select_list = (
                ", ".join(cols[name] for name in df.columns)
                for cols in (target_cols, staging_cols)
            )
            self._execute(
                f"INSERT INTO {table} ({insert_list}) SELECT {select_list} FROM {staging_table}"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")
        return row_count
