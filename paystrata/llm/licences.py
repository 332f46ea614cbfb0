"""Detect licences by matching digests of normalised text.

Copies of a licence can differ in copyright holder, line wrapping, comment markers, case and spelling,
but not in wording. Documents and known licences are therefore normalised, loosely following the SPDX
matching guidelines, and joined on the SHA-256 of the result. Matching is exact, since a single changed
word may alter the terms. Only digests and matches are shuffled.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    col,
    collect_set,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from paystrata.llm.corpus import doc_id, label_column, sanitised_text
from paystrata.llm.known_licences import iter_licence_texts
from paystrata.scratch import materialize

# Maps spelling variants in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "noderivs": "noderivatives",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognised": "recognized",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

LINE_START = r"\n[^\p{L}\p{N}\n©(]*+"
# A wrapped line of licence text can also start with "copyright"; these following words distinguish it from a copyright line.
IN_RUNNING_TEXT = (
    r"\W*+(?:and|holders?|interest|laws?|licen[cs]e|notices?|owners?|statement)\b"
)
COPYRIGHT_LINE = rf"(?:copyright\b(?!{IN_RUNNING_TEXT})|©|\(c\) *+(?:\d{{4}}|copyright))[^\n]{{0,200}}+(?=\n)"
LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)][ \t]"
PUNCTUATION = r"[^a-z \n\p{L}\p{N}]++"
SCOPES = ("text", "paragraph", "line")


def _with_normalised_text(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``wording``: each line reduced to lowercase letters and digits, in canonical spelling.

    Copyright lines, list markers and articles (a, an, the) are removed.
    """
    padded = concat(lit("\n"), lower("text"), lit("\n"))
    stripped = regexp_replace(
        padded, f"{LINE_START}(?:{COPYRIGHT_LINE}|{LIST_MARKER})", "\n"
    )
    space_delimited = _replace(
        regexp_replace(_replace(stripped, "&", " and "), PUNCTUATION, " "), "\n", " \n "
    )
    respelled = words = col("words")
    variant_patterns = [
        variant.replace(" ", r"\s++") for variant in EQUIVALENT_SPELLINGS
    ]
    for variant, canonical in zip(variant_patterns, EQUIVALENT_SPELLINGS.values()):
        respelled = regexp_replace(respelled, f" {variant}(?= )", f" {canonical}")
    canonical_words = when(
        words.rlike(f" (?:{'|'.join(variant_patterns)}) "), respelled
    ).otherwise(words)
    return (
        df.withColumn("words", regexp_replace(space_delimited, " (?:an?|the)(?= )", ""))
        .withColumn("wording", _replace(canonical_words, " ", ""))
        .drop("text", "words")
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _digest(normalised_text: Column) -> Column:
    return sha2(_replace(normalised_text, "\n", ""), 256).alias("digest")


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` for common short licences, standard headers and one-line notices."""
    licences_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in iter_licence_texts()]
    )
    parsed = from_json(
        lit(licences_json), "array<struct<licence: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def licence_digests(licences: DataFrame) -> DataFrame:
    """Build a ``digest`` to ``licence`` lookup table from a table of ``licence`` and ``text``.

    If several licences share a digest, the name that sorts first is used. The result is materialized so
    that the planner knows its size and broadcasts it only when it is small.
    """
    normalised = _with_normalised_text(
        licences.select(label_column("licence"), sanitised_text().alias("text"))
    )
    lookup = materialize(
        normalised.groupBy(_digest(col("wording"))).agg(
            F.min("licence").alias("licence")
        )
    )
    return lookup.filter(isnotnull("licence") & (col("digest") != _digest(lit(""))))


def _hash_passages(docs: DataFrame) -> DataFrame:
    """Return the ``digest``, ``scope`` and position (``place``) of each document's full text, paragraphs and lines."""
    full_text = array("wording")
    paragraphs = col("paragraphs")
    lines = split("wording", "\n")
    scopes = array(
        full_text, array_except(paragraphs, full_text), array_except(lines, paragraphs)
    )
    return (
        _with_normalised_text(
            docs.select(
                doc_id(),
                xxhash64(sanitised_text()).alias("text_hash"),
                sanitised_text().alias("text"),
            )
        )
        .withColumn("wording", btrim("wording", lit("\n")))
        .withColumn("paragraphs", split("wording", r"\n\n+"))
        .select(
            "doc_id", "text_hash", posexplode_outer(scopes).alias("scope", "passages")
        )
        .select(
            "doc_id",
            "text_hash",
            "scope",
            posexplode_outer("passages").alias("place", "passage"),
        )
        .select("doc_id", "text_hash", "scope", "place", _digest(col("passage")))
    )


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against ``licences`` (default: the built-in set).

    Returns ``doc_id``, the ``digest`` of the normalised full text, the matched ``licence``, the match ``scope``
    (in order of precedence: ``text``, first ``paragraph``, first ``line``) and all ``licences`` found.

    Null texts and texts without words get the digest of the empty string and a null licence and scope.
    Rows are deduplicated by id and text, with null ids treated as equal. Other columns are ignored, and
    empty input produces empty output.
    """
    lookup = licence_digests(
        built_in_licences(docs.sparkSession) if licences is None else licences
    )
    is_full_text = col("scope") == 0
    is_match = isnotnull("licence")
    return (
        _hash_passages(docs)
        .join(lookup, "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            F.min(when(is_match, struct("scope", "place", "licence"))).alias("first"),
            sort_array(collect_set("licence")).alias("licences"),
        )
        .withColumn("scope", get(lit(list(SCOPES)), "first.scope"))
        .select("doc_id", "digest", "first.licence", "scope", "licences")
    )
