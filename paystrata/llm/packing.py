"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Based on Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Document chunks (pieces)
are hash-partitioned into shards of bounded size, and each shard is packed independently. A shard is a representative
sample of all lengths, so the cost is about one partly filled sequence per shard and one shuffle of the token ids.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from paystrata.llm.arrays import run_starts
from paystrata.llm.corpus import doc_id, sanitised_text
from paystrata.llm.vocabularies import WORD_CACHE_BYTES, TOKEN_ID, load_vocabularies
from paystrata.llm.workers import prepare_workers, slice_batch

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids binary"
SHARDED_PIECE_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        piece=pa.int32(),
        start=pa.int64(),
        length=pa.int64(),
        ids=pa.binary(),
        ticket=pa.int64(),
    )
)


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by size."""

    def __init__(self, sizes: Sequence[int]):
        self._items: dict[int, list[int]] = {}
        for item in reversed(range(len(sizes))):
            self._items.setdefault(sizes[item], []).append(item)
        self._sizes = sorted(self._items)

    def __bool__(self) -> bool:
        return bool(self._sizes)

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self._sizes[bisect_left(self._sizes, size)]
        return self._items[size].pop()

    def put_back(self, item: int, size: int) -> None:
        if not self._items[size]:
            insort(self._sizes, size)
        self._items[size].append(item)

    def largest_within(self, free_space: int) -> int | None:
        num_fitting = bisect_right(self._sizes, free_space)
        return self._sizes[num_fitting - 1] if num_fitting else None

    def best_two_within(self, free_space: int) -> tuple[int, ...]:
        """Return the sizes of the two items that best fill ``free_space``, or an empty tuple if no pair fits.

        Ties go to the most balanced pair, which saves small items for the final gaps.
        """
        best_pair = ()
        low = 0
        high = bisect_right(self._sizes, free_space) - 1
        while low <= high:
            small, large = self._sizes[low], self._sizes[high]
            if small + large > free_space:
                high -= 1
                continue
            if small + large >= sum(best_pair) and (
                low < high or len(self._items[small]) > 1
            ):
                best_pair = (large, small)
            low += 1
        return best_pair


def best_two_fit(sizes: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``sizes``. Each size must be between 1 and ``capacity``.

    Each bin is filled greedily with the largest item that fits. Its smallest item is then swapped for two
    unpacked items if that leaves less free space.
    """
    unpacked = _UnpackedItems(sizes)
    while unpacked:
        items, free_space = [], capacity
        while size := unpacked.largest_within(free_space):
            items.append(unpacked.take(size))
            free_space -= size
        smallest = sizes[items[-1]]
        # Skip single-item bins: an item that nothing else fits with needs its own bin anyway.
        if (
            free_space
            and len(items) > 1
            and sum(pair := unpacked.best_two_within(free_space + smallest)) > smallest
        ):
            replaced = items.pop()
            items += map(unpacked.take, pair)
            unpacked.put_back(replaced, smallest)
        yield items


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents, split them into pieces, and assign each piece a hash-based shard key (``ticket``).

    Duplicate pieces are salted with their occurrence number to spread them across shards. Since they are identical,
    the output does not depend on their order, so a retried task assigns the same rows to the same shards.
    """
    (vocabulary,), occurrences, partition_id = (
        load_vocabularies(tokenizer),
        Counter(),
        TaskContext.get().partitionId(),
    )

    def compute_shard_key(*fields) -> int:
        digest = xxhash.xxh3_64_intdigest(repr(fields[:-1]).encode() + fields[-1])
        occurrences[digest] += 1
        if occurrences[digest] > 1:
            digest = xxhash.xxh3_64_intdigest(
                f"{partition_id} {occurrences[digest]}", seed=digest
            )
        return digest >> 1

    for batch in batches:
        for doc_ids, texts in slice_batch(batch.columns, WORD_CACHE_BYTES):
            ids, counts = vocabulary.encode_texts(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype(TOKEN_ID, copy=False)
            counts = counts + 1
            pieces = []
            for document_id, offset, count in zip(
                doc_ids.to_pylist(), run_starts(counts).tolist(), counts.tolist()
            ):
                for piece, start in enumerate(range(0, count, capacity)):
                    length = min(capacity, count - start)
                    content = ids[offset + start : offset + start + length].tobytes()
                    pieces.append(
                        (
                            document_id,
                            piece,
                            start,
                            length,
                            content,
                            compute_shard_key(document_id, piece, content),
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=SHARDED_PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Pack each document's tokens, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path to a ``tokenizers`` file. Only documents longer than ``capacity`` are split,
    into full-length pieces and a remainder. Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start``
    (token offset in the document), ``length``, ``ids`` (unsigned 32-bit, little-endian), ``sequence_id``
    and ``offset`` in that sequence. A task holds at most about ``shard_pieces`` pieces at a time.

    Every input row is packed, including duplicates and rows with a null id. Null or empty text becomes the
    single token ``end_id``. Other columns are ignored, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(doc_id(), sanitised_text().alias("text"))
    max_pieces = (
        texts.agg(F.sum(floor(octet_length("text") / capacity) + 1)).first()[0] or 1
    )
    num_shards = math.ceil(max_pieces / shard_pieces)

    def pack_shard(pieces: pa.Table) -> pa.Table:
        order = np.argsort(pieces["ticket"].to_numpy())
        lengths = pieces["length"].to_numpy()[order].tolist()
        shard = pieces["shard"][0].as_py()
        sequence_ids, offsets = np.empty((2, len(order)), np.int64)
        for bin_index, items in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for item in items:
                sequence_ids[order[item]], offsets[order[item]] = (
                    bin_index * num_shards + shard,
                    offset,
                )
                offset += lengths[item]
        packed = pieces.drop_columns(["ticket", "shard"])
        return packed.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    chunk_partition = partial(
        _chunk_documents, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    return (
        texts.mapInArrow(chunk_partition, f"{PIECE_COLUMNS}, ticket long")
        .withColumn("shard", col("ticket") % num_shards)
        .groupBy("shard")
        .applyInArrow(pack_shard, f"{PIECE_COLUMNS}, sequence_id long, offset long")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``pack_documents`` sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
