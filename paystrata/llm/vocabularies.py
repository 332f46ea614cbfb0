"""Wrappers for public tokenizers that encode each distinct word once instead of tokenizing full texts.

Nearly every word in a corpus is a repeat, so cache lookups are an order of magnitude
faster than re-encoding. Each worker process keeps a size-bounded cache of encoded words.
"""

import base64
import os
from abc import ABC, abstractmethod
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from paystrata.llm.words import Words, to_string_list
from paystrata.llm.workers import to_list_array

TOKEN_ID = np.dtype("<u4")
REMEMBERED_BYTES = 24 << 20
# Every lookup scans the whole word cache, so use large batches of text to amortise the cost.
WORD_CACHE_BYTES = 2 << 20
WORDS_PER_CALL = 128
# Pre-tokenization pattern for byte-level BPE vocabularies in the rank-file format.
RANK_FILE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHITE_SPACE_PROBE = " One  two's,\n\nthree\t4 \r\n\v\ffive "


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary's path in ``folder`` (default: ``TOKENIZER_DIR``). Every executor must be able to read it."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts or words, with the token count of each."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, id_lists: list[list[int]]) -> "Tokens":
        return cls(
            np.fromiter(chain.from_iterable(id_lists), TOKEN_ID),
            np.fromiter(map(len, id_lists), np.int64),
        )


class Vocabulary(ABC):
    def __init__(self):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @abstractmethod
    def _encode_each(self, words: list[str]) -> Tokens:
        """Encode each word independently."""

    @property
    @abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of the token ids used as byte fallback for out-of-vocabulary characters."""

    def encode_words(self, words: Words) -> Tokens:
        """Encode each text word by word. Whitespace between words produces no tokens."""
        ids_by_word = self._look_up(words.distinct.cast(pa.string()))
        return Tokens(
            ids_by_word.take(words.codes).flatten().to_numpy(),
            words.total(ids_by_word.value_lengths()),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            keep_count = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            new_words = to_string_list(misses)
            starts = range(0, len(misses), WORDS_PER_CALL)
            encoded = [
                self._encode_each(new_words[start : start + WORDS_PER_CALL])
                for start in starts
            ]
            ids = to_list_array(*map(np.concatenate, zip(*encoded)))
            self._words = pa.concat_arrays([self._words, misses])
            self._ids = pa.concat_arrays([self._ids, ids])
        return self._ids.take(cache_indices)


class TokenizerFile(Vocabulary):
    """A vocabulary loaded from a ``tokenizers`` ``.json`` file. No special tokens are added."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_tokens = self._encode_whole([WHITE_SPACE_PROBE])
        word_tokens = self._encode_each(WHITE_SPACE_PROBE.split())
        self._drops_white_space = np.array_equal(text_tokens.ids, word_tokens.ids)

    def _encode_each(self, words: list[str]) -> Tokens:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_indices = np.array(encoding.word_ids, np.int64)
        return Tokens(
            np.array(encoding.ids, TOKEN_ID),
            np.bincount(word_indices, minlength=len(words)),
        )

    def _encode_whole(self, texts: list[str]) -> Tokens:
        return Tokens.of(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
        )

    def encode_texts(self, texts: pa.Array) -> Tokens:
        """Return the tokenizer's exact ids, using the word cache only if the tokenizer drops whitespace."""
        return (
            self.encode_words(Words.of(texts))
            if self._drops_white_space
            else self._encode_whole(to_string_list(texts))
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        ids = range(self._tokenizer.get_vocab_size())
        return np.array(
            ["\ufffd" in self._tokenizer.decode([token_id]) for token_id in ids]
        )


class SentencePieceModel(Vocabulary):
    """A vocabulary loaded from a ``sentencepiece`` ``.model`` file."""

    def __init__(self, path: str):
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)

    def _encode_each(self, words: list[str]) -> Tokens:
        return Tokens.of(self._model.encode(words, num_threads=1))

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            [
                self._model.is_byte(i) or self._model.is_unknown(i)
                for i in range(len(self._model))
            ]
        )


class RankFile(Vocabulary):
    """A vocabulary loaded from a ``.tiktoken`` file of byte-level BPE merge ranks."""

    def __init__(self, path: str):
        super().__init__()
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=RANK_FILE_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _encode_each(self, words: list[str]) -> Tokens:
        return Tokens.of([self._encoding.encode_ordinary(f" {word}") for word in words])

    @cached_property
    def is_fallback(self) -> np.ndarray:
        mask = np.zeros(self._encoding.n_vocab, bool)
        mask[
            [
                rank
                for token, rank in self._ranks.items()
                if "\ufffd" in token.decode(errors="replace")
            ]
        ] = True
        return mask


FORMATS = {".json": TokenizerFile, ".model": SentencePieceModel, ".tiktoken": RankFile}


@lru_cache(maxsize=2)
def load_vocabularies(*paths: str) -> list[Vocabulary]:
    """Load vocabulary files once per process, so that their word caches are reused across tasks."""
    return [FORMATS[Path(path).suffix](path) for path in paths]
