"""URL filtering by host and path, against allowlists and blocklists of any size.

Tasks sort the rules by 64-bit xxhash and write them to Arrow files. Each executor fetches the files once and
memory-maps them, so its workers share one copy and load only the memory pages they access. Spark generates
and hashes the candidate rules for each URL, and a vectorised binary search looks up the digests. The stored
rule is then compared in full, so hash collisions cannot affect a verdict. The input pages are not shuffled.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    collect_set,
    concat,
    from_json,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from paystrata.llm.arrays import change_mask
from paystrata.llm.corpus import sanitised_text
from paystrata.llm.workers import make_batch_udf, prepare_workers, to_struct_array
from paystrata.scratch import pinned, create_scratch_folder

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
RULE_OVERHEAD_BYTES = 13


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


class DigestArray:
    """A lookup table of rules sorted by digest, with columns ``digest``, ``rule`` and a ``blocks`` flag."""

    def __init__(self, rules: pa.RecordBatch):
        self.digests = rules["digest"].to_numpy()
        self.rules = rules["rule"]
        self.blocks = rules["blocks"]

    @classmethod
    def mapped(cls, path: str) -> "DigestArray":
        return cls(pa.ipc.open_stream(pa.memory_map(path)).read_next_batch())

    def find(self, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if absent. Hash collisions are resolved by a linear scan."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        positions = np.searchsorted(self.digests, digests)
        ends = np.searchsorted(self.digests, digests, "right")
        while len(pending := pending[positions[pending] < ends[pending]]):
            is_match = np.asarray(
                pc.equal(self.rules.take(positions[pending]), keys.take(pending))
            )
            indices[pending[is_match]] = positions[pending[is_match]]
            pending = pending[~is_match]
            positions[pending] += 1
        return indices


@dataclass(frozen=True)
class RuleIndex:
    """The index ``files`` of a rule list and its distinct (host label count, path length) ``shapes``.

    Rules are hash-partitioned by digest modulo ``parts``, with one partition per file.
    """

    files: tuple[str, ...]
    parts: int
    shapes: tuple[tuple[int, int], ...]

    def candidates(self, host: Column, path: Column) -> Column:
        """Return the URL's candidate rules for all indexed shapes, most specific host first."""
        shapes = from_json(
            lit(str([list(shape) for shape in self.shapes])), "array<array<int>>"
        )

        def build_candidate(shape: Column) -> Column:
            return concat(
                call_function("substring_index", host, lit("."), -shape[0]),
                left(path, shape[1]),
            )

        return array_distinct(transform(shapes, build_candidate))


def _serialise_rules(rules: pa.Table) -> pa.Table:
    """Sort the rules by digest and serialise them as an Arrow IPC stream in a single-row ``content`` column."""
    table = rules.drop_columns("part").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _distribute_rule_files(rules: DataFrame, num_partitions: int) -> tuple[str, ...]:
    """Write one file per rule partition from tasks, distribute the files to the executors, and return their names."""
    spark = rules.sparkSession
    prepare_workers(spark)
    partitioned = rules.select(
        "digest", "rule", "blocks", pmod("digest", lit(num_partitions)).alias("part")
    )
    serialised = partitioned.groupBy("part").applyInArrow(
        _serialise_rules, "content binary"
    )
    folder = create_scratch_folder(spark) / "arrays"
    # The text sink writes bytes unchanged on any file system. Its trailing newline follows the end-of-stream marker.
    serialised.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(str(folder), "none")
    file_names = tuple(name for name, size in folder.sizes("part-*").items() if size)
    for name in file_names:
        spark.sparkContext.addFile(str(folder / name))
    return file_names


def index_rules(rules: DataFrame, file_bytes: int = 64 << 20) -> RuleIndex:
    """Build an index from rules with columns ``verdict`` (``allow`` or ``block``), ``host`` and ``path``.

    A null or empty path matches every path. If a rule has both verdicts, ``block`` takes precedence.
    Raises ``ValueError`` for a missing host, an unknown verdict or a path that does not start with ``/``.
    The rules are partitioned into files of about ``file_bytes``, and a task holds one file at a time.
    """
    host = _ascii_lower(sanitised_text("host"))
    path = sanitised_text("path")
    verdict = sanitised_text("verdict")
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & verdict.isin("allow", "block")
    )
    shape = struct(
        F.size(split(host, r"\.")).alias("labels"), length(path).alias("length")
    )
    deduplicated = rules.groupBy(
        concat(host, path).alias("rule"), shape.alias("shape")
    ).agg(F.max(verdict == "block").alias("blocks"), F.min(is_valid).alias("valid"))
    with pinned(deduplicated.withColumn("digest", xxhash64("rule"))) as hashed:
        total_bytes, shapes, malformed = hashed.agg(
            F.sum(octet_length("rule") + RULE_OVERHEAD_BYTES),
            sort_array(collect_set("shape"), asc=False),
            F.min(when(~col("valid"), col("rule"))),
        ).first()
        if malformed is not None:
            raise ValueError(f"malformed URL rule: {malformed!r}")
        num_partitions = math.ceil((total_bytes or 1) / file_bytes)
        return RuleIndex(
            _distribute_rule_files(hashed, num_partitions),
            num_partitions,
            tuple(map(tuple, shapes)),
        )


def _match_longest_rules(
    keys: pa.ListArray, digests: pa.ListArray, index: RuleIndex
) -> pa.StructArray:
    """Return the longest matching rule among each URL's candidate ``keys``, with its ``blocks`` flag."""
    flat_keys = keys.flatten()
    flat_digests = digests.flatten().to_numpy()
    is_match, is_blocked = np.zeros((2, len(flat_keys)), bool)
    partition_ids = flat_digests % index.parts
    for name in index.files:
        partition = DigestArray.mapped(SparkFiles.get(name))
        key_indices = np.flatnonzero(
            partition_ids == partition.digests[0] % index.parts
        )
        positions = partition.find(
            flat_keys.take(key_indices), flat_digests[key_indices]
        )
        is_match[key_indices[positions >= 0]] = True
        is_blocked[key_indices[positions >= 0]] = np.asarray(
            partition.blocks.take(positions[positions >= 0])
        )
    url_indices = pc.list_parent_indices(keys).to_numpy()
    lengths = pc.utf8_length(flat_keys).to_numpy()
    matches = np.flatnonzero(is_match)
    matches = matches[np.lexsort((-lengths[matches], url_indices[matches]))]
    longest_matches = matches[change_mask(url_indices[matches])]
    match_by_url = np.full(len(keys), -1)
    match_by_url[url_indices[longest_matches]] = longest_matches
    match_by_url = pa.array(match_by_url, mask=match_by_url < 0)
    return to_struct_array(
        rule=flat_keys.take(match_by_url),
        blocks=pa.array(is_blocked).take(match_by_url),
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = "allow", key: str = "page_id"
) -> DataFrame:
    """Match each page's ``url`` against the rules and return ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues
    to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest matching rule wins, with ties broken by the more specific host. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. Returns one row per input row, including
    duplicates and rows with a null key. Other columns are ignored, and empty input produces empty output.
    """
    match_udf = make_batch_udf(
        pages.sparkSession,
        partial(_match_longest_rules, index=index),
        "rule string, blocks boolean",
    )
    host, path = (
        regexp_extract(sanitised_text("url"), HOST_AND_PATH, group) for group in (1, 2)
    )
    verdict = (
        when(col("match.blocks"), "block")
        .when(~col("match.blocks"), "allow")
        .otherwise(default)
    )
    return (
        pages.select(
            col(key).alias("page"), _ascii_lower(host).alias("host"), path.alias("path")
        )
        .withColumn("keys", index.candidates(col("host"), col("path")))
        .withColumn(
            "match",
            match_udf("keys", transform("keys", lambda candidate: xxhash64(candidate))),
        )
        .select(
            col("page").alias(key),
            "host",
            "path",
            "match.rule",
            verdict.alias("verdict"),
        )
    )
