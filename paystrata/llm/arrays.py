"""Helpers for ragged arrays: variable-length runs, such as the words of each text, in one flat NumPy array."""

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(lengths.sum()) - np.repeat(run_starts(lengths), lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers in each run."""
    prefix_sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return np.diff(prefix_sums[np.append(0, np.cumsum(lengths))])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(change_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sort_runs(values: np.ndarray, lengths: np.ndarray) -> None:
    """Sort each run in place. This is many times faster than a global sort by run and value."""
    for start, length in zip(run_starts(lengths).tolist(), lengths.tolist()):
        values[start : start + length].sort()
