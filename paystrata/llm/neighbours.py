"""Approximate nearest neighbour search using cross-polytope LSH with exact reranking.

The number of cells (hash buckets) grows with the corpus to keep cells small. Cells are hash-partitioned into
shards of bounded size, and an oversized cell is salted across several shards. A query is shuffled once to each
shard that holds a cell it probes, and each shard returns only its top-k candidates.

The number of probes depends on the data, so it is calibrated: ground truth is computed by brute force for a
bounded sample of the queries, and the search uses the fewest probes that reach the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from paystrata.llm.arrays import find_equal_runs, run_positions
from paystrata.llm.distances import (
    NEIGHBOUR_COLUMNS,
    Neighbours,
    Vectors,
    top_k_neighbours,
    find_nearest,
)
from paystrata.llm.polytopes import CrossPolytopeLSH
from paystrata.llm.workers import to_list_array, prepare_workers
from paystrata.operators.keyed import (
    anti_join,
    first_per_key,
    semi_join,
    top_per_group,
    union_all,
)
from paystrata.scratch import materialize, release

log = logging.getLogger(__name__)

LANE_ROWS = 512
# A query is replicated to every shard it probes, so shards are as large as a task can comfortably hold.
SHARD_VALUES = 1 << 23
QUERY_BLOCK = 1024
PROBE_GROWTH_FACTOR = 4


def get_valid_vectors(rows: DataFrame) -> DataFrame:
    """Materialize ``id`` and ``vector`` for the valid rows, keeping the lowest vector for a duplicate id.

    Only the ids are shuffled unless there are duplicates.
    """
    source_type = dict(rows.dtypes)["embedding"]
    # An all-null Parquet column may have no type, in which case it is read as integers.
    vector = lit(None) if source_type == "int" else col("embedding")
    target_type = "array<float>" if source_type == "array<float>" else "array<double>"
    typed = rows.select(
        col("vec_id").cast("long").alias("id"), vector.cast(target_type).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid = materialize(
        typed.filter(
            isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
        )
    )
    duplicate_ids = valid.groupBy("id").count().filter(col("count") > 1)
    return (
        valid if duplicate_ids.isEmpty() else materialize(first_per_key(valid, ["id"]))
    )


def _rank_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_per_group(deduplicated, ["query_id"], ["score", "vec_id"], count)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _split_query_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, QUERY_BLOCK)
        for start in range(0, batch.num_rows, QUERY_BLOCK)
    )


def _with_cells(
    vectors: DataFrame, lsh: CrossPolytopeLSH, num_probes: int
) -> DataFrame:
    """Add a ``cells`` column with the top ``num_probes`` cells of every hash table."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_query_batch(batch):
                cells = lsh.probes(Vectors.of(block).values, num_probes)
                yield block.append_column(
                    "cells",
                    to_list_array(cells.ravel(), np.full(len(cells), cells[0].size)),
                )

    return vectors.mapInArrow(add_cells, f"{vectors.schema.toDDL()}, cells array<long>")


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, count: int
) -> Iterator[pa.RecordBatch]:
    top_k = Neighbours()
    for batch in batches:
        for block in _split_query_batch(batch):
            top_k = top_k_neighbours(
                [top_k, *find_nearest(queries.value, Vectors.of(block), count)], count
            )
    yield top_k.as_batch()


class _Shard:
    """In-memory index of one shard's vectors, sorted by cell, for finding ``count`` neighbours.

    Identical vectors tie for every query, so only those with the lowest ids are kept: ``count`` of them,
    plus one in case the query itself is among them. This bounds the search cost of any group of duplicates.
    """

    def __init__(self, index_batch: pa.RecordBatch, count: int):
        cells = index_batch["cells"].flatten().to_numpy()
        vectors = Vectors.of(index_batch)
        duplicate_groups = vectors.kinds()
        order = np.lexsort((vectors.ids, duplicate_groups, cells))
        order = order[
            run_positions(find_equal_runs(cells[order], duplicate_groups[order])[1])
            <= count
        ]
        self._cells = cells[order]
        self._vectors = vectors.take(order)
        self._count = count

    def search(self, query_batch: pa.RecordBatch) -> Neighbours:
        queries = Vectors.of(query_batch)
        cells = query_batch["cells"].flatten().to_numpy()
        count = self._count
        order = np.argsort(cells)
        cells = cells[order]
        query_indices = pc.list_parent_indices(query_batch["cells"]).to_numpy()[order]
        candidates = []
        for start, length in zip(*find_equal_runs(cells)):
            cell_slice = slice(
                *np.searchsorted(self._cells, [cells[start], cells[start] + 1])
            )
            if cell_slice.start < cell_slice.stop:
                candidates += find_nearest(
                    queries.take(query_indices[start : start + length]),
                    self._vectors.take(cell_slice),
                    count,
                )
        return top_k_neighbours(candidates, count)


def _search_shards(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Load each shard's vectors into memory and stream its queries. Rows must be sorted by shard, index rows first."""
    runs = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(
            *find_equal_runs(np.asarray(batch["shard"]), np.asarray(batch["is_query"]))
        )
    )
    for _, shard_runs in groupby(runs, lambda run: run["shard"][0].as_py()):
        shard = None
        for is_query, parts in groupby(
            shard_runs, lambda run: run["is_query"][0].as_py()
        ):
            if not is_query:
                shard = _Shard(pa.concat_batches(list(parts)), count)
            elif shard:
                yield from (
                    shard.search(block).as_batch()
                    for part in parts
                    for block in _split_query_batch(part)
                )


@dataclass(frozen=True)
class VectorIndex:
    """LSH index: ``vectors`` with their cell in every table, and the salt count (``lanes``) of each oversized cell."""

    hashes: CrossPolytopeLSH
    vectors: DataFrame
    lanes: DataFrame
    shards: int

    def _shard(self, salt: Column) -> Column:
        return pmod(shiftright(xxhash64("cell"), 1) + salt, lit(self.shards)).alias(
            "shard"
        )

    def probe(self, queries: DataFrame, count: int, num_probes: int) -> DataFrame:
        """Return each query's ``count`` nearest vectors within the top ``num_probes`` cells of every table."""
        index_rows = (
            self.vectors.select("id", "vector", explode("cells").alias("cell"))
            .join(self.lanes, "cell", "left")
            .withColumn(
                "shard", self._shard(pmod(xxhash64("id"), coalesce("lanes", lit(1))))
            )
            .select(
                "shard",
                lit(False).alias("is_query"),
                "id",
                "vector",
                array("cell").alias("cells"),
            )
        )
        query_rows = (
            _with_cells(queries, self.hashes, num_probes)
            .select("id", explode("cells").alias("cell"))
            .join(self.lanes, "cell", "left")
            .withColumn(
                "lane", explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1))
            )
            .groupBy("id", self._shard(col("lane")))
            .agg(collect_set("cell").alias("cells"))
            .join(queries, "id")
            .withColumn("is_query", lit(True))
        )
        partitioned = index_rows.unionByName(query_rows).repartition(
            self.shards, "shard"
        )
        sorted_rows = partitioned.sortWithinPartitions("shard", "is_query")
        return _rank_neighbours(
            sorted_rows.mapInArrow(
                partial(_search_shards, count=count), NEIGHBOUR_COLUMNS
            ),
            count,
        )

    def brute_force(self, queries: Vectors, count: int) -> DataFrame:
        """Return the exact nearest neighbours for a block of queries, using one full scan of the vectors."""
        broadcast_queries = self.vectors.sparkSession.sparkContext.broadcast(queries)
        search_partition = partial(
            _brute_force_search, queries=broadcast_queries, count=count
        )
        return _rank_neighbours(
            self.vectors.drop("cells").mapInArrow(search_partition, NEIGHBOUR_COLUMNS),
            count,
        )

    def probes_needed(
        self, queries: DataFrame, count: int, recall: float, sample_size: int
    ) -> int:
        """Return the minimum number of probes per table that reaches ``recall`` on ``sample_size`` queries."""
        sample_table = (
            queries.orderBy(xxhash64("id"), "id").limit(sample_size).toArrow()
        )
        if not sample_table.num_rows:
            return 1
        sample = Vectors.of(sample_table.combine_chunks().to_batches()[0])
        ground_truth = broadcast(
            self.brute_force(sample, count).select(
                "query_id", col("vec_id").alias("id")
            )
        )
        true_cells = dict(
            self.vectors.join(ground_truth, "id")
            .groupBy("query_id")
            .agg(collect_list("cells"))
            .collect()
        )
        num_probes = 1
        required_hits = math.ceil(recall * sum(map(len, true_cells.values())))
        while required_hits:
            num_probes = num_probes * PROBE_GROWTH_FACTOR
            hit_depths = []
            for query_id, vector in zip(*sample):
                probe_order = self.hashes.probes(vector[None], num_probes)[0]
                hit_masks = (
                    (probe_order == np.array(cells)[:, None]).any(axis=0)
                    for cells in true_cells.get(query_id, [])
                )
                hit_depths += [mask.argmax() + 1 for mask in hit_masks if mask.any()]
            if len(hit_depths) >= required_hits:
                return int(sorted(hit_depths)[required_hits - 1])
        return num_probes


def build_index(
    embeddings: DataFrame, tables: int = 6, rows_per_cell: int = 64, seed: int = 0
) -> VectorIndex:
    """Index every valid ``embedding`` in ``tables`` hash tables, with up to about ``rows_per_cell`` vectors per cell.

    Rows are dropped if their ``vec_id`` or vector is null, if the vector is all zeros or has a null or
    non-finite component, or if its dimension is not the most common one. For a duplicate id, the lowest
    vector is kept. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    valid = get_valid_vectors(embeddings)
    dimension_counts = valid.groupBy(size("vector").alias("length")).count()
    dimension, num_rows = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        1,
    )
    lsh = CrossPolytopeLSH(
        dimension, tables, max(math.ceil(math.log2(num_rows / rows_per_cell)), 1), seed
    )
    vectors = materialize(
        _with_cells(valid.filter(size("vector") == dimension), lsh, 1)
    )
    release(valid)
    num_shards = max(
        math.ceil(num_rows * tables * dimension / SHARD_VALUES),
        spark.sparkContext.defaultParallelism,
    )
    cell_sizes = vectors.select(explode("cells").alias("cell")).groupBy("cell").count()
    num_salts = least(ceil(col("count") / LANE_ROWS), lit(num_shards))
    oversized_cells = materialize(
        cell_sizes.select("cell", num_salts.alias("lanes")).filter(col("lanes") > 1)
    )
    return VectorIndex(lsh, vectors, oversized_cells, num_shards)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 10,
    recall: float = 0.97,
    sample_size: int = 128,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact Euclidean distance as ``score``.

    ``queries`` has ``vec_id`` and ``embedding``, and is cleaned as in ``build_index``. Each query gets the ``count``
    nearest vectors found, excluding its own id, with ties broken by the smaller id. A query with too few results is
    retried with more probes, so it gets fewer only if the index is exhausted. The result is empty if there are no
    queries or vectors.

    The number of probes is calibrated to reach ``recall`` on ``sample_size`` queries. Hashing is by direction,
    so vectors with widely varying norms need more probes.
    """
    pending = get_valid_vectors(queries).filter(
        size("vector") == index.hashes.dimension
    )
    num_probes = index.probes_needed(pending, count, recall, sample_size)
    results = []
    while True:
        log.info(
            "probing %d of %d cells in each table",
            num_probes,
            index.hashes.cells_per_table,
        )
        neighbours = materialize(index.probe(pending, count, num_probes))
        completed = neighbours.filter(col("rank") == count).select("query_id")
        pending = anti_join(pending, completed.toDF("id"), ["id"])
        if num_probes >= index.hashes.cells_per_table or pending.isEmpty():
            return union_all([*results, neighbours])
        results.append(semi_join(neighbours, completed, ["query_id"]))
        num_probes *= PROBE_GROWTH_FACTOR
