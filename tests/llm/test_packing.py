import random
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.bins import best_fit_decreasing, bin_count_lower_bound
from starloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from starloom.llm.queries import packed_sequences, read_table
from starloom.llm.tokenizer import Encoder, read_definition, tokenizer_file
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset, make_df, listed

WORD_TOKENIZER = "word_bpe_49k.json"


def reference_token_chunks(text, capacity, tokenizer):
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    return [
        ids[start : start + capacity].tobytes()
        for start in range(0, len(ids), capacity)
    ]


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and fits `capacity`, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        listed(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def pack_bins_in_order(lengths, capacity):
    num_bins, remaining = 0, 0
    for length in lengths:
        num_bins, remaining = (
            (num_bins, remaining - length)
            if length <= remaining
            else (num_bins + 1, capacity - length)
        )
    return num_bins


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 25), st.lists(st.integers(0, 99), max_size=6))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, raw_lengths):
    lengths = np.array(raw_lengths, int) % capacity + 1
    optimum = min(
        pack_bins_in_order(order, capacity) for order in permutations(lengths.tolist())
    )
    loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    assert (loads <= capacity).all()
    assert (
        lengths.sum() / capacity
        <= bin_count_lower_bound(lengths, capacity)
        <= optimum
        <= len(loads)
    )


def test_lower_bound_exceeds_volume_bound_and_best_fit_picks_fullest_bin():
    assert bin_count_lower_bound(np.full(10, 34), 100) == 5
    assert bin_count_lower_bound(np.array([70, 70, 70, 31]), 100) == 4
    assert best_fit_decreasing(np.array([7, 5, 4, 1]), 10).tolist() == [0, 1, 1, 1]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    parts = [
        *"  \n\t\x0b\x1c\x85\xa0\0'aZeİΣ\u0301\u0323字7!😀",
        "'s",
        "<|endoftext|>",
        "words",
    ]
    parts += [*".,ÉßÿÞ", "Stop"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)]
    encoded = Encoder(read_definition(tokenizer_file(name)))(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_encoder_matches_reference_tokenizer_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("starloom.llm.tokenizer._CACHED_WORDS", 50)
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    encode = Encoder(read_definition(path))
    for seed in (0, 1, 1, 2):
        texts = [
            "",
            " ".join(generate_text(seed, 200)).title(),
            f" Why? so! a;b x: {seed}0.. ",
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        encoded = encode(pa.array(["sliced off", *texts])[1:])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_exchanging_pieces_between_partitions_reduces_sequence_count(spark):
    rng = random.Random(6)
    rows = [(doc_id, 0, rng.randint(15, 60), "mine", "mine") for doc_id in range(3000)]
    pieces_df = make_df(
        spark, "doc_id long, piece int, length long, key string, offset string", *rows
    )
    baseline_df, repacked_df = (
        pack_pieces(pieces_df, 100, 100, exchanges) for exchanges in (0, 2)
    )
    assert validate_and_count_sequences(
        repacked_df, 100
    ) < validate_and_count_sequences(baseline_df, 100)
    assert collect_multiset(repacked_df, "doc_id", "length", "key") == collect_multiset(
        pieces_df, "doc_id", "length", "key"
    )
    rows_by_partition = defaultdict(list)
    for row in repacked_df.collect():
        rows_by_partition[
            row.partition, row.partition_sequences, row.partition_bound
        ].append(row)
    for (_, num_sequences, lower_bound), partition_rows in rows_by_partition.items():
        assert num_sequences == len({row.sequence_id for row in partition_rows})
        assert lower_bound == bin_count_lower_bound(
            np.array([row.length for row in partition_rows]), 100
        )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    path = tokenizer_file(WORD_TOKENIZER)
    text = "a rather long text, " * 30
    tokenizer = Tokenizer.from_file(path)
    docs_df = make_edge_case_documents(spark, text)
    packed_df = pack_pieces(tokenize_into_pieces(docs_df, path, 16, 0), 16)
    actual = Counter()
    for _, ids, doc_ids, offsets in listed(assemble_sequences(packed_df)):
        byte_offsets = [4 * offset for offset in offsets] + [len(ids)]
        actual.update(
            zip(
                doc_ids,
                (
                    bytes(ids[start:end])
                    for start, end in zip(byte_offsets, byte_offsets[1:])
                ),
            )
        )
    assert actual == Counter(
        (doc_id, ids)
        for doc_id, doc_text in make_edge_case_rows(text)
        for ids in reference_token_chunks(doc_text, 16, tokenizer)
    )
    assert (
        pack_pieces(tokenize_into_pieces(docs_df.limit(0), path, 16, 0), 16).count()
        == 0
    )


def test_corpus_packing_matches_reference_chunks_and_is_near_optimal(spark, data_root):
    data_dir = data_root / "sf0.001"
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    packed_df = packed_sequences(spark, data_dir)
    expected = [
        (doc_id, piece, piece * 2048, len(ids) // 4, crc32(ids))
        for doc_id, text in listed(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
        for piece, ids in enumerate(reference_token_chunks(text, 2048, tokenizer))
    ]
    assert collect_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= sum(row[3] for row in expected) / 2048 + 2
    )
