"""Flat word and character array representations for batches of texts."""

import sys
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from paystrata.llm.arrays import run_indices, sum_runs


def to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch, in order: ``codes`` index ``distinct``, and ``counts`` is words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        encoded = parts.flatten().filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sum_runs(is_word, parts.value_lengths().to_numpy()),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        return run_indices(self.counts)

    def total(self, per_distinct_word) -> np.ndarray:
        """Given a count for each distinct word, return the sum over the words of each text."""
        return sum_runs(np.asarray(per_distinct_word)[self.codes], self.counts)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_class_table(patterns: list[str]) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of its character class, or 0 if none matches."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros(len(characters), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", characters):
            classes[match.start() : match.end()] = class_id
    return classes
