"""Batches of payments delivered as CSV files, partitioned by date."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, regexp_replace
from pyspark.sql.types import StructField, StructType

from paystrata.functions.times import to_date
from paystrata.operators.keyed import anti_join, semi_join, all_not_null, union_all
from paystrata.schemas import INPUTS, TEXT

BATCH_SCHEMA = INPUTS["incoming_payments"]
BAD_RECORD = "bad_record"
FOREIGN_HEADER = "foreign_header"

# RFC 4180 quoting, with whitespace preserved. An empty field is null and "" is an empty string.
CSV_FORMAT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_landing_files(batches: DataFrame, landing: str) -> None:
    """Append ``batch_ts`` and the payment columns to ``landing`` as CSV, partitioned by batch date."""
    dated_df = batches.select(
        *BATCH_SCHEMA.names, to_date(col("batch_ts")).alias("batch_date")
    )
    writer = (
        dated_df.hint("rebalance", "batch_date")
        .write.mode("append")
        .partitionBy("batch_date")
    )
    writer.options(
        **CSV_FORMAT, header="true", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(landing)


def stream_landing_files(
    spark: SparkSession, landing: str, max_files: int
) -> DataFrame:
    """Read all files under ``landing`` as a stream, adding a ``source_file`` column.

    ``unreadable_record`` holds the raw text of a record that does not match the schema, and is otherwise null.
    Headers also appear as corrupt records, for ``split_valid_and_rejected`` to validate.
    Both LF and CRLF line endings are supported.
    """
    schema = StructType([*BATCH_SCHEMA, StructField("unreadable_record", TEXT)])
    # Spark reads any field equal to nullValue as null, which by default includes quoted empty strings.
    # With a sentinel that no file contains, only unquoted empty fields are null.
    reader = spark.readStream.schema(schema).options(
        **CSV_FORMAT,
        nullValue=uuid.uuid4().hex,
        multiLine="true",
        recursiveFileLookup="true",
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="unreadable_record",
        maxFilesPerTrigger=max_files,
        maxFileAge="36500d",
    )
    return reader.csv(landing).withColumn("source_file", col("_metadata.file_path"))


def split_valid_and_rejected(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the records of complete files into valid payments and rejected records with a ``reason``.

    A file whose header has different columns or a different column order could be misparsed,
    so the entire file is rejected and reported as a single row.
    """
    normalized_text = lower(regexp_replace("unreadable_record", '[\\s"\ufeff]', ""))
    is_header = normalized_text == ",".join(BATCH_SCHEMA.names)
    is_valid = ~all_not_null("unreadable_record")
    valid_headers = records.filter(is_header)
    valid_file_records = semi_join(records, valid_headers, ["source_file"])
    invalid_files = anti_join(
        records.select("source_file").distinct(), valid_headers, ["source_file"]
    )
    rejected_dfs = [
        valid_file_records.filter(~is_valid & ~is_header).withColumn(
            "reason", lit(BAD_RECORD)
        ),
        invalid_files.withColumn("reason", lit(FOREIGN_HEADER)),
    ]
    return valid_file_records.filter(is_valid), union_all(rejected_dfs)
