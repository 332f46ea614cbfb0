"""Run each operator with production settings on a directory containing ``documents``, ``embeddings`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)
from pyspark.sql.types import StructType

from paystrata.llm import (
    boilerplate,
    fertility,
    language,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    urls,
)
from paystrata.llm.corpus import doc_id, read_table
from paystrata.llm.secret_ledger import open_ledger, scan_for_secrets
from paystrata.llm.secret_rules import BASE_RULES
from paystrata.llm.vocabularies import get_vocabulary_path
from paystrata.scratch import create_scratch_folder
from paystrata.session import create_literal_df

QUERY_ID_MODULUS = 100
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
TRAINING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
FOLDS, HELD_OUT_FOLD = 4, 2
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100, nearest first."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), queries
    ).orderBy("query_id", "rank")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences matching its full text, paragraphs or lines."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and tokenizer fertility, and whether it passes the quality filter."""
    vocabularies = [get_vocabulary_path(name) for name in FERTILITY_VOCABULARIES]
    evaluated = fertility.evaluate_quality(
        read_table(spark, data_dir, "documents"), vocabularies
    )
    return evaluated.select(
        "doc_id",
        *fertility.COUNT_COLUMNS,
        "base_failed",
        "kept",
        *fertility.TOKEN_METRICS,
        "script",
        "outside",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    clusters = near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(TRAINING_TOKENIZER),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).shares()


def _format_findings(findings: Column) -> Column:
    return array_join(
        transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, using a new ledger, with counts and a digest of the base rule findings."""
    docs = read_table(spark, data_dir, "documents").select(doc_id(), "text")
    scanned = scan_for_secrets(
        docs, open_ledger(spark, str(create_scratch_folder(spark)))
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        _format_findings(col("findings")).alias("spans"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, returning each document's cleaned text and removed line numbers."""
    return boilerplate.boilerplate_edits(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents flagged ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page URL's allow or block verdict and the matching rule. Unmatched URLs are allowed."""
    rules = create_literal_df(
        spark, StructType.fromDDL("verdict string, host string, path string"), URL_RULES
    )
    return urls.apply_url_rules(
        read_table(spark, data_dir, "pages"), urls.index_rules(rules)
    )
