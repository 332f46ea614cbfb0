"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Three rounds of random
sign flips and a fast Hadamard transform approximate a random rotation, and a rotated unit vector hashes to
its nearest signed axis. Each table concatenates enough of these hashes to get ``2 ** bits`` cells; the last
hash may use only a subset of the axes.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

ROTATION_ROUNDS = 3
# In fewer dimensions the transform has too few distinct outcomes to approximate a random rotation.
MIN_WIDTH = 32
BLOCK_VALUES = 1 << 20


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape, width = values.shape, len(values)
    for step in range(width.bit_length() - 1):
        halves = values.reshape(1 << step, 2, -1)
        values = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return values.reshape(shape) / math.sqrt(width)


def _top_k(
    scores: np.ndarray, codes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` highest scores along the last axis, in descending order, and their codes."""
    order = (
        scores.argmax(-1, keepdims=True)
        if count == 1
        else np.argsort(-scores, kind="stable")[..., :count]
    )
    return np.take_along_axis(scores, order, -1), np.take_along_axis(
        np.broadcast_to(codes, scores.shape), order, -1
    )


@dataclass(frozen=True)
class CrossPolytopeLSH:
    dimension: int
    tables: int
    bits: int
    seed: int = 0

    @property
    def width(self) -> int:
        return max(1 << (self.dimension - 1).bit_length(), MIN_WIDTH)

    @property
    def cells_per_table(self) -> int:
        return 1 << self.bits

    @cached_property
    def axes(self) -> list[int]:
        """The number of axes used by each polytope in a table."""
        num_full_polytopes, remaining_bits = divmod(self.bits, self.width.bit_length())
        return [self.width] * num_full_polytopes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )

    @cached_property
    def _signs(self) -> np.ndarray:
        shape = (ROTATION_ROUNDS, self.width, len(self.axes), self.tables, 1)
        return np.random.default_rng(self.seed).choice([-1.0, 1.0], shape)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and pseudo-randomly rotate the vectors. The result has shape (polytopes, vectors, tables, axes)."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        rotated = np.zeros((self.width, 1, 1, len(vectors)))
        rotated[: self.dimension, 0, 0] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        for signs in self._signs:
            rotated = hadamard_transform(rotated * signs)
        return rotated.transpose(1, 3, 2, 0)

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` cells per table whose axes are closest to each vector, starting with its own cell.

        The result has shape (vectors, tables, probes). Cell ids are unique across all tables.
        """
        step = max(
            BLOCK_VALUES // (self.tables * self.width * max(count, len(self.axes))), 1
        )
        blocks = [
            self._probe_block(vectors[start : start + step], count)
            for start in range(0, len(vectors), step)
        ]
        return np.concatenate(blocks)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell in every table, with shape (vectors, tables)."""
        return self.probes(vectors, 1)[..., 0]

    def _probe_block(self, vectors: np.ndarray, count: int) -> np.ndarray:
        shape = (len(vectors), self.tables, -1)
        scores = np.zeros((len(vectors), self.tables, 1))
        cells = np.broadcast_to(np.arange(self.tables)[:, None], scores.shape)
        for num_axes, rotated in zip(self.axes, self.rotate(vectors)):
            projections = np.concatenate(
                [rotated[..., :num_axes], -rotated[..., :num_axes]], axis=-1
            )
            vertex_scores, vertices = _top_k(
                projections, np.arange(2 * num_axes), count
            )
            scores = (scores[..., None] + vertex_scores[..., None, :]).reshape(shape)
            cells = (cells[..., None] * 2 * num_axes + vertices[..., None, :]).reshape(
                shape
            )
            scores, cells = _top_k(scores, cells, count)
        return cells
