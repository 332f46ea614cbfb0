"""Bags (multisets) of word shingles and their BagMinHash signatures.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). A shingle's weight is its
occurrence count, so weights discretise exactly into unit steps. Each step has a Poisson process whose points
are each assigned to one signature component, and each component keeps its minimum arrival time. The
probability that two bags match in a component is exactly their weighted Jaccard similarity.

A shingle's processes form a binary tree over its steps. A process is split only if its first arrival is early
enough to affect the signature, so the cost of a high-weight shingle is roughly logarithmic in its weight.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paystrata.llm.arrays import (
    GOLDEN_RATIO,
    find_equal_runs,
    run_indices,
    run_positions,
    splitmix64,
    sort_runs,
    run_starts,
)
from paystrata.llm.words import Words, to_string_list

# The low bits of a random 64-bit value select an index; the remaining bits determine an exponential waiting time.
CHOICE_BITS = 24


@dataclass(frozen=True)
class Bags:
    """Distinct ``shingles`` of ``count`` texts, with occurrence counts (``weights``) and text indices (``owners``)."""

    count: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Build bags of hashed, lowercased ``width``-word shingles. A text with fewer words is a single shingle."""
        words = Words.of(texts)
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, to_string_list(pc.utf8_lower(words.distinct))
            ),
            np.uint64,
        )
        # Zero-pad each text so that sliding windows never cross into the next one.
        padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.codes)) + width * words.owners] = hashes[words.codes]
        windows = padded[:-width].copy()
        for shift in range(1, width):
            windows = (windows ^ (windows >> 29)) * GOLDEN_RATIO + padded[
                shift : shift - width
            ]
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        shingles = splitmix64(
            windows[
                np.repeat(run_starts(words.counts + width), counts)
                + run_positions(counts)
            ]
        )
        sort_runs(shingles, counts)
        bag_ids = run_indices(counts)
        starts, weights = find_equal_runs(bag_ids, shingles)
        return cls(len(texts), bag_ids[starts], shingles[starts], weights)

    @cached_property
    def sizes(self) -> np.ndarray:
        """Total weight of each bag."""
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)

    def tokens(self) -> np.ndarray:
        """Return one hash per shingle occurrence, ordered by bag, so that set overlap equals multiset overlap."""
        return (
            np.repeat(self.shingles, self.weights)
            + run_positions(self.weights).astype(np.uint64) * GOLDEN_RATIO
        )

    def only(self, bag_mask: np.ndarray) -> "Bags":
        """Return the bags with those not selected by ``bag_mask`` emptied, preserving bag indices."""
        mask = bag_mask[self.owners]
        return (
            self
            if mask.all()
            else Bags(
                self.count, self.owners[mask], self.shingles[mask], self.weights[mask]
            )
        )


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity (sum of minima / sum of maxima) of bags at the same index."""
    pairs = zip(
        *(np.split(bags.tokens(), run_starts(bags.sizes)[1:]) for bags in (left, right))
    )
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return intersection_sizes / np.maximum(
        left.sizes + right.sizes - intersection_sizes, 1
    )


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(
        ((random_bits >> CHOICE_BITS).view(np.int64) + 0.5) * 2.0 ** (CHOICE_BITS - 64)
    )


def _to_uniform_index(random_bits: np.ndarray, num_choices: int) -> np.ndarray:
    return (
        (random_bits.view(np.int64) & (1 << CHOICE_BITS) - 1) * num_choices
    ) >> CHOICE_BITS


def _range_seeds(
    shingles: np.ndarray, lows: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Derive the process seed for each step range from the shingle and the midpoint, which identifies the range."""
    return splitmix64(shingles + (2 * lows + widths).view(np.uint64) * GOLDEN_RATIO)


def _unit_processes(
    bags: Bags, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bag index, seed and first arrival time of each unit weight step with a point within the horizon.

    The root processes cover the steps (0, 1], (1, 2], (2, 4] and so on, each at a rate equal to its width.
    """
    range_counts = np.frexp(bags.weights - 1)[1] + 1
    elements = run_indices(range_counts)
    lows = (1 << run_positions(range_counts)) >> 1
    widths = np.maximum(lows, 1)
    times = (
        _to_exponential(_range_seeds(bags.shingles[elements], lows, widths)) / widths
    )
    while len(elements):
        active = np.flatnonzero(
            (times <= horizons[bags.owners[elements]]) & (lows < bags.weights[elements])
        )
        elements = elements[active]
        lows = lows[active]
        widths = widths[active]
        times = times[active]
        seeds = _range_seeds(bags.shingles[elements], lows, widths)
        is_unit = widths == 1
        yield bags.owners[elements[is_unit]], seeds[is_unit], times[is_unit]

        # Split each wider process: one half inherits the first point, and the other restarts from that time.
        parents = np.repeat(np.flatnonzero(~is_unit), 2)
        halves = np.arange(len(parents)) % 2
        elements = elements[parents]
        widths = widths[parents] // 2
        lows = lows[parents] + halves * widths
        wait_times = (
            _to_exponential(_range_seeds(bags.shingles[elements], lows, widths))
            / widths
        )
        times = times[parents] + np.where(
            halves == _to_uniform_index(seeds[parents], 2), 0, wait_times
        )


def _update_min_times(
    min_times: np.ndarray, horizons: np.ndarray, bag_ids, seeds, times
) -> None:
    """Advance unit processes to the horizon in blocks of doubling size, updating ``min_times`` in place."""
    num_components, block_size = min_times.shape[1], 1
    while len(times):
        random_bits = splitmix64(
            seeds
            + np.arange(block_size, 2 * block_size, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO
        )
        points = np.cumsum(np.vstack([times, _to_exponential(random_bits)]), axis=0)
        flat_indices = bag_ids * num_components + _to_uniform_index(
            random_bits, num_components
        )
        np.minimum.at(min_times.ravel(), flat_indices.ravel(), points[:-1].ravel())
        active = np.flatnonzero(points[-1] <= horizons[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = points[-1, active]
        block_size = 2 * block_size


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Compute BagMinHash signatures with shape ``(bags.count, num_components)``.

    The time horizon is only an optimisation: a bag with a component beyond it is rerun with a larger horizon.
    """
    min_times = np.full((bags.count, num_components), np.inf)
    horizons = (
        num_components * (math.log(num_components) + 3) / np.maximum(bags.sizes, 1)
    )
    is_pending = bags.sizes > 0
    while is_pending.any():
        for processes in _unit_processes(bags.only(is_pending), horizons):
            _update_min_times(min_times, horizons, *processes)
        is_pending &= min_times.max(axis=1) > horizons
        horizons = 2 * horizons
    # Cast to float32 because the last bit of a logarithm can differ between CPUs.
    return min_times.astype(np.float32).view(np.uint32)


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band's number and components, returning one row per bag and one column per band."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO
    for components in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = splitmix64(keys + components)
    return keys.view(np.int64)
