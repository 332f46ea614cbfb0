import math
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paystrata.llm import queries, vocabularies
from paystrata.llm.packing import assemble_sequences, best_two_fit, pack_documents
from paystrata.llm.vocabularies import TokenizerFile
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    get_tokenizer_path,
)
from tests.rows import values


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return get_tokenizer_path(queries.TRAINING_TOKENIZER)


def compute_expected_chunks(tokenizer: str, rows, capacity: int) -> list[tuple]:
    encoder = Tokenizer.from_file(tokenizer)
    chunks = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return to_sorted_tuples(chunks)


def get_validated_sequence_lengths(chunks: list) -> list[int]:
    """Assert that each sequence's chunks are contiguous and return the sequence lengths."""
    lengths = []
    for _, group in groupby(
        sorted(chunks, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        offsets, sizes = zip(*[(row.offset, row.length) for row in group])
        assert list(offsets) == [0, *accumulate(sizes[:-1])]
        lengths.append(sum(sizes))
    return lengths


def test_replaces_smallest_item_with_tighter_fitting_pair():
    """Plain largest-first packing would need three bins."""
    sizes = [50, 40, 30, 30, 25, 25]
    assert [[sizes[item] for item in items] for items in best_two_fit(sizes, 100)] == [
        [50, 25, 25],
        [40, 30, 30],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40)))
def test_every_item_is_packed_once_and_no_bin_overflows(sizes):
    bins = list(best_two_fit(sizes, 40))
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(sum(sizes[item] for item in items) <= 40 for items in bins)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(vocabularies, "REMEMBERED_BYTES", 2000)
    vocabulary = TokenizerFile(get_tokenizer_path(name))
    encoder = Tokenizer.from_file(get_tokenizer_path(name))
    edge_cases = st.sampled_from(
        [
            " ",
            "\n",
            "\r\n",
            "\x85",
            "\u0301",
            "'s",
            "Σ",
            "İ",
            "<|endoftext|>",
            "word",
            "1",
            ".",
        ]
    )

    @settings(deadline=None, database=None)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=3)).map("".join), min_size=1)
    )
    def assert_encodings_match(texts):
        expected = [
            encoder.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = vocabulary.encode_texts(pa.array(texts))
        assert (token_ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_query_packs_all_tokens_with_minimal_padding(spark, data_root, tokenizer):
    documents = pq.read_table(
        data_root / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
    )
    expected = compute_expected_chunks(
        tokenizer, map(dict.values, documents.to_pylist()), 2048
    )
    chunks = queries.packed_pieces(spark, str(data_root / "sf0.01")).collect()
    assert to_sorted_tuples(row[:5] for row in chunks) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    lengths = get_validated_sequence_lengths(chunks)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_edge_case_rows_round_trip_across_multiple_shards(odd_docs, tokenizer):
    packed_df = pack_documents(odd_docs, tokenizer, capacity=128, shard_pieces=500)
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert max(get_validated_sequence_lengths(chunks)) <= 128
    unpacked = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in chunks
    ]
    assert to_sorted_tuples(unpacked) == compute_expected_chunks(
        tokenizer, EDGE_CASE_ROWS, 128
    )


def test_duplicate_rows_are_distributed_across_all_shards(spark, tokenizer):
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "a")] * 1000), tokenizer, shard_pieces=100
    )
    sizes = [count for _, count in values(packed_df.groupBy("sequence_id").count())]
    assert len(sizes) == 10 and max(sizes) < 150


def test_packing_is_independent_of_partitioning(spark, tokenizer):
    docs_df = create_documents_df(
        spark,
        [(doc_id, generate_text(doc_id, 10 + doc_id % 7)) for doc_id in range(200)],
    )
    first, second = (
        values(
            pack_documents(docs_df.repartition(num_partitions), tokenizer, 100, 0, 80)
        )
        for num_partitions in (1, 4)
    )
    assert first == second


def test_empty_input_returns_no_chunks(no_docs, tokenizer):
    assert pack_documents(no_docs, tokenizer).collect() == []
