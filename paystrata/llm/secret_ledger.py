"""Incremental secret scanning across all versions of all files.

File versions are content-addressed: the content hash identifies a blob. The ledger records which rule
versions have been run on each blob and what they matched. A run scans only the (blob, rule version)
pairs missing from the ledger, appends the results atomically, and joins all findings back to every
path that references the blob. The ledger stores match offsets, never the secrets themselves.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from paystrata.llm.corpus import content_hash, sanitised_text
from paystrata.llm.secret_rules import RULES, Rule
from paystrata.llm.workers import make_batch_udf
from paystrata.operators.keyed import semi_join
from paystrata.scratch import materialize, pinned
from paystrata.sources.table import TableLayout, Table

MATCHES = "array<struct<rule: string, start: bigint, end: bigint>>"
ARROW_MATCHES = pa.list_(
    pa.struct(dict(rule=pa.string(), start=pa.int64(), end=pa.int64()))
)


def open_ledger(spark: SparkSession, path: str) -> Table:
    """Open or create the ledger in a shared folder. Rows hold a ``blob``, the ``rules`` run and their ``matches``."""
    schema = StructType.fromDDL(f"blob binary, rules array<string>, matches {MATCHES}")
    return Table(spark, str(path), TableLayout("secret_ledger", schema)).create()


def _scan(texts: pa.Array, due: pa.ListArray, rules: Sequence[Rule]) -> pa.Array:
    """Scan each text with the rules indexed by ``due``. RE2 prefilters the texts, so few need span extraction."""
    matches = [[] for _ in range(len(texts))]
    is_pending = np.zeros((len(rules), len(texts)), bool)
    is_pending[due.flatten().to_numpy(), pc.list_parent_indices(due).to_numpy()] = True
    for rule, mask in zip(rules, is_pending):
        rows = np.flatnonzero(mask)
        for row in rows[
            np.asarray(pc.match_substring_regex(texts.filter(mask), rule.pattern))
        ]:
            matches[row] += [
                (rule.version, start, end)
                for start, end in rule.spans(texts[row].as_py())
            ]
    return pa.array(matches, ARROW_MATCHES)


def _find_pending_scans(
    blobs: DataFrame, ledger: Table, rules: Sequence[Rule]
) -> DataFrame:
    """Return each ``blob`` not yet scanned by all current rule versions, with the pending rule indices in ``due``."""
    rule_versions = lit([rule.version for rule in rules])
    scanned = (
        ledger.read().groupBy("blob").agg(flatten(collect_list("rules")).alias("done"))
    )

    def is_pending(rule_idx):
        return isnull("done") | ~array_contains("done", get(rule_versions, rule_idx))

    pending = F.filter(lit(list(range(len(rules)))), is_pending)
    return (
        blobs.distinct()
        .join(scanned, "blob", "left")
        .select("blob", pending.alias("due"))
        .filter(size("due") > 0)
    )


def _scan_pending_blobs(
    texts: DataFrame, blobs: DataFrame, ledger: Table, rules: Sequence[Rule]
) -> None:
    with pinned(_find_pending_scans(blobs, ledger, rules)) as pending:
        if pending.isEmpty():
            return
        scan_udf = make_batch_udf(
            texts.sparkSession, partial(_scan, rules=rules), MATCHES
        )
        rule_versions = lit([rule.version for rule in rules])
        # Partial aggregation deduplicates blobs before the shuffle. When few are pending, as in an incremental run,
        # the optimizer pushes this semi-join below the shuffle, so already scanned texts are never shuffled.
        unscanned = semi_join(
            texts.groupBy("blob").agg(any_value("text").alias("text")),
            pending,
            ["blob"],
        )
        ledger.append(
            unscanned.join(pending, "blob").select(
                "blob",
                transform("due", lambda rule_idx: get(rule_versions, rule_idx)).alias(
                    "rules"
                ),
                scan_udf("text", "due").alias("matches"),
            )
        )


def _read_findings(ledger: Table, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``blob`` matched by the current rules, with its sorted ``findings``."""
    rule_versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])

    def to_finding(match):
        return struct(
            element_at(kinds, match.number).alias("kind"), match.start, match.end
        )

    return (
        ledger.read()
        .select("blob", inline("matches"))
        .withColumn("number", array_position(rule_versions, col("rule")).cast("int"))
        .filter(col("number") > 0)
        .groupBy("blob")
        .agg(
            sort_array(collect_list(struct("start", "number", "end"))).alias("ordered")
        )
        .select("blob", transform("ordered", to_finding).alias("findings"))
    )


def scan_for_secrets(
    file_versions: DataFrame,
    ledger: Table,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan the ``text`` of each file version and return its ``keys`` (e.g. path and commit) and ``findings``.

    A finding has ``kind``, ``start`` and an exclusive ``end`` in code points. Findings are sorted by start,
    then by rule order, and findings from different rules may overlap. Ledger entries for removed rules
    or outdated rule versions are ignored. A failed run leaves the ledger unchanged.

    Returns one row per input row, including duplicates and rows with null keys. Null text is treated as empty
    and has no findings. Other columns are ignored, and empty input produces empty output.
    """
    hashed = file_versions.select(
        struct(*keys).alias("path"), sanitised_text().alias("text")
    ).withColumn("blob", content_hash(col("text")))
    paths = materialize(hashed.drop("text"))
    _scan_pending_blobs(hashed.drop("path"), paths.select("blob"), ledger, rules)
    path_findings = paths.join(
        materialize(_read_findings(ledger, rules)), "blob", "left"
    )
    return path_findings.select(
        "path.*", coalesce("findings", array()).alias("findings")
    )
