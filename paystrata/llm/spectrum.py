"""Blended-spectrum presence kernel: cosine similarity between sets of character n-grams up to a maximum length."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from paystrata.llm.arrays import GOLDEN_RATIO, change_mask, run_indices, run_starts
from paystrata.llm.words import build_character_class_table, to_code_points

LETTER, MARK = 1, 2
SPACE = ord(" ")
BLOCK_CELLS = 1 << 21


@cache
def _character_class_table() -> np.ndarray:
    return build_character_class_table([r"\p{L}", r"\p{M}"])


def _hash_ngrams(text: str, max_n: int) -> np.ndarray:
    """Return sorted, distinct n-gram hashes after lowercasing and collapsing word separators to a single space."""
    code_points = to_code_points(f" {text.lower()} ")
    char_classes = _character_class_table().take(code_points)
    if not (char_classes == LETTER).any():
        return np.empty(0, np.uint32)
    in_word = char_classes > 0
    keep_mask = np.append(True, in_word[1:] | in_word[:-1])
    characters = np.where(in_word, code_points, SPACE)[keep_mask].astype(np.uint64)
    ngrams = [characters * GOLDEN_RATIO]
    for offset in range(1, max_n):
        prefix_hashes = ngrams[-1][:-1]
        ngrams.append(
            (prefix_hashes ^ (prefix_hashes >> 29) ^ characters[offset:]) * GOLDEN_RATIO
        )
    hashes = np.sort((np.concatenate(ngrams) >> 32).astype(np.uint32))
    return hashes[change_mask(hashes)]


@dataclass(frozen=True)
class Spectra:
    """Concatenated n-gram sets for a batch of texts. A text with no letters has an empty set."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str], max_n: int) -> "Spectra":
        ngram_sets = [_hash_ngrams(text, max_n) for text in texts]
        return cls(
            np.concatenate([np.empty(0, np.uint32), *ngram_sets]),
            np.fromiter(map(len, ngram_sets), np.int64),
        )

    @property
    def scales(self) -> np.ndarray:
        """L2 normalisation factor for each text's presence vector."""
        return 1 / np.sqrt(np.maximum(self.counts, 1))

    def _presence_blocks(self, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
        """Yield dense, bounded-size row blocks of the binary text-by-n-gram matrix. ``vocabulary`` must be sorted."""
        columns = np.searchsorted(vocabulary, self.grams).clip(max=len(vocabulary) - 1)
        in_vocabulary = vocabulary[columns] == self.grams
        text_indices = run_indices(self.counts)
        offsets = np.append(run_starts(self.counts), len(self.grams))
        step = max(BLOCK_CELLS // len(vocabulary), 1)
        for start in range(0, len(self.counts), step):
            end = min(start + step, len(self.counts))
            entries = offsets[start] + np.flatnonzero(
                in_vocabulary[offsets[start] : offsets[end]]
            )
            block = np.zeros((end - start, len(vocabulary)), np.float32)
            block[text_indices[entries] - start, columns[entries]] = 1
            yield block

    def times(self, vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply the normalised presence vectors by ``weights``, which has one row per n-gram in ``vocabulary``."""
        products = [block @ weights for block in self._presence_blocks(vocabulary)]
        return np.concatenate(products) * self.scales[:, None]

    def combined(self, vocabulary: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return weighted sums of the normalised presence vectors, one per column of ``coefficients``."""
        columns = np.searchsorted(vocabulary, self.grams)
        text_indices = run_indices(self.counts)
        sums = [
            np.bincount(columns, weights[text_indices], len(vocabulary))
            for weights in coefficients.T * self.scales
        ]
        return np.stack(sums, axis=1).astype(np.float32)


class Landmarks:
    """Reference texts for kernel evaluation, stored as a bitmap per n-gram with one bit per landmark."""

    def __init__(self, spectra: Spectra):
        self.vocabulary = np.unique(spectra.grams)
        self._scales = spectra.scales
        landmark_indices = run_indices(spectra.counts)
        self._bits = np.zeros(
            (len(self.vocabulary), -(-len(spectra.counts) // 8)), np.uint8
        )
        byte_positions = (
            np.searchsorted(self.vocabulary, spectra.grams),
            landmark_indices // 8,
        )
        np.bitwise_or.at(
            self._bits, byte_positions, (128 >> landmark_indices % 8).astype(np.uint8)
        )

    def kernel(self, spectra: Spectra) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        num_landmarks = len(self._scales)
        overlap = np.zeros((len(spectra.counts), num_landmarks))
        step = max(BLOCK_CELLS // num_landmarks, 1)
        for start in range(0, len(self.vocabulary), step):
            presence = np.unpackbits(
                self._bits[start : start + step], axis=1, count=num_landmarks
            ).astype(np.float32)
            overlap += spectra.times(self.vocabulary[start : start + step], presence)
        return overlap * self._scales
