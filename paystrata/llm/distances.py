"""Exact nearest-neighbour search over in-memory blocks of vectors."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paystrata.llm.arrays import change_mask, find_equal_runs, run_positions

NEIGHBOUR_COLUMNS = "query_id long, vec_id long, score double"
BLOCK_PAIRS = 1 << 15
# Error bound for a squared distance computed by matrix product, relative to the sum of the two squared norms.
PRODUCT_ERROR = 1e-12


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Vectors":
        """Build float64 vectors from the ``id`` and ``vector`` columns of a non-empty batch."""
        values = batch["vector"].flatten().to_numpy().astype(np.float64)
        return cls(batch["id"].to_numpy(), values.reshape(batch.num_rows, -1))

    def take(self, indices) -> "Vectors":
        return Vectors(self.ids[indices], self.values[indices])

    def kinds(self) -> np.ndarray:
        """Dictionary-encode the vectors, so that only exact duplicates share a code."""
        binary_type = pa.binary(self.values[0].nbytes)
        rows = pa.Array.from_buffers(
            binary_type, len(self.ids), [None, pa.py_buffer(self.values.ravel())]
        )
        return rows.dictionary_encode().indices.to_numpy()


class Neighbours(NamedTuple):
    query_id: np.ndarray = np.empty(0, np.int64)
    vec_id: np.ndarray = np.empty(0, np.int64)
    score: np.ndarray = np.empty(0)

    def as_batch(self) -> pa.RecordBatch:
        return pa.record_batch(self._asdict())


def top_k_neighbours(partial_results: Iterable[Neighbours], count: int) -> Neighbours:
    """Return the ``count`` nearest distinct neighbours per query, breaking ties by ascending id."""
    query_ids, vec_ids, scores = map(
        np.concatenate, zip(Neighbours(), *partial_results)
    )
    order = np.lexsort((vec_ids, scores, query_ids))
    order = order[change_mask(query_ids[order], vec_ids[order])]
    order = order[run_positions(find_equal_runs(query_ids[order])[1]) < count]
    return Neighbours(query_ids[order], vec_ids[order], scores[order])


def _nearest_in_block(queries: Vectors, candidates: Vectors, count: int) -> Neighbours:
    """Prune pairs with a matrix product, then compute exact distances for the rest from vector differences."""
    candidate_mask = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) > count:
        sq_norm_sums = np.square(queries.values).sum(axis=1)[:, None] + np.square(
            candidates.values
        ).sum(axis=1)
        sq_distances = np.where(
            candidate_mask,
            sq_norm_sums - 2 * queries.values @ candidates.values.T,
            np.inf,
        )
        upper_bound = np.partition(
            sq_distances + PRODUCT_ERROR * sq_norm_sums, count - 1, axis=1
        )[:, count - 1 : count]
        candidate_mask &= ~(sq_distances - PRODUCT_ERROR * sq_norm_sums > upper_bound)
    rows, columns = np.nonzero(candidate_mask)
    distances = np.sqrt(
        np.square(queries.values[rows] - candidates.values[columns]).sum(axis=1)
    )
    return top_k_neighbours(
        [Neighbours(queries.ids[rows], candidates.ids[columns], distances)], count
    )


def find_nearest(queries: Vectors, candidates: Vectors, count: int) -> list[Neighbours]:
    """Find each query's ``count`` nearest candidates by Euclidean distance, excluding self-matches.

    Returns one result per block of queries.
    """
    block_size = max(BLOCK_PAIRS // len(candidates.ids), 1)
    blocks = (
        queries.take(slice(start, start + block_size))
        for start in range(0, len(queries.ids), block_size)
    )
    return [_nearest_in_block(block, candidates, count) for block in blocks]
