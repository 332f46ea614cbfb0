"""Counts of symbols, repetition and scripts for a batch of texts."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paystrata.llm.arrays import sum_runs
from paystrata.llm.corpus import WHITE_SPACE
from paystrata.llm.words import (
    Words,
    build_character_class_table,
    to_code_points,
    to_string_list,
)

SYMBOL = "[#*$%&|<>]"
CONTENT = r"[\p{L}\p{M}\p{N}]"
REPEAT_WINDOW = 3
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Armenian",
    "Georgian",
    "Hebrew",
    "Arabic",
    "Ethiopic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Telugu",
    "Thai",
    "Han",
    "Hiragana",
    "Katakana",
    "Hangul",
)
OTHER_SCRIPT = "Other"


@cache
def _character_class_table() -> np.ndarray:
    return build_character_class_table([SYMBOL, CONTENT])


def count_characters(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text counts of code points in words, symbols, and content characters (letters, marks and digits)."""
    lengths = pc.utf8_length(words.distinct).to_numpy()
    classes = _character_class_table().take(
        to_code_points("".join(to_string_list(words.distinct)))
    )
    return (
        words.total(lengths),
        words.total(sum_runs(classes == 1, lengths)),
        words.total(sum_runs(classes == 2, lengths)),
    )


def duplicate_lines(text: str) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    num_windows = max(len(words.codes) - REPEAT_WINDOW + 1, 0)
    # Dictionary-encode the keys after each word so that they fit in 64 bits without collisions.
    window_ids = words.owners[:num_windows]
    for offset in range(REPEAT_WINDOW):
        keys = (
            window_ids.astype(np.int64) * len(words.distinct)
            + words.codes[offset : offset + num_windows]
        )
        window_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(
        words.owners[:num_windows] == words.owners[REPEAT_WINDOW - 1 :]
    )
    repeated_starts = starts[np.bincount(window_ids[starts])[window_ids[starts]] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))


@cache
def _script_table() -> np.ndarray:
    return build_character_class_table([rf"\p{{Script={name}}}" for name in SCRIPTS])


def main_script(text: str) -> str:
    """Return the script in ``SCRIPTS`` with the most characters in the text, or ``Other`` if none occurs."""
    counts = np.bincount(_script_table().take(to_code_points(text)), minlength=2)[1:]
    return SCRIPTS[counts.argmax()] if counts.any() else OTHER_SCRIPT
