"""Corpus table reader and column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def label_column(name: str) -> Column:
    """Cast a label column such as ``source`` or ``lang`` to string, even if it is stored untyped."""
    return col(name).cast("string").alias(name)


def sanitised_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def content_hash(text: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, enough to make accidental collisions negligible."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")
