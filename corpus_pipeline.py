"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from paystrata.llm import boilerplate, language, mixing, near_duplicates, packing
from paystrata.llm.corpus import read_table
from paystrata.llm.queries import SOURCE_WEIGHTS, TRAINING_TOKENIZER
from paystrata.llm.vocabularies import get_vocabulary_path
from paystrata.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on labelled documents, set ``lang`` to the prediction, and drop documents in unknown languages.

    Null texts and texts without letters are dropped. If no document is labelled, all other rows are kept.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources. No rows are dropped; null or empty texts are unchanged."""
    return boilerplate.remove_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id per cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match the source weights. Null counts as its own source."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, and return the chunks with their token ids and positions.

    A null text is encoded as a single end token.
    """
    return packing.pack_documents(docs, get_vocabulary_path(TRAINING_TOKENIZER))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
