"""Tests that sequence packing preserves every document's tokens with minimal padding."""

import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from millplan.llm import jobs, packing
from millplan.llm.word_cache import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_rows_with_ids,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, to_records


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(jobs.BYTE_TOKENIZER)


def encode_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_sequence_lengths(pieces):
    """Assert that each sequence's pieces are non-empty and contiguous, and return the lengths by sequence ID."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


@settings(max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    n_sequences = -(-sum(lengths) // 16)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    remaining = list(lengths)
    for piece, start, length, sequence, offset in packing.balance(
        lengths, 16, packing.attention_cost
    ):
        assert (
            remaining[piece] == max(remaining) == lengths[piece] - start
            and offset == used[sequence]
        )
        candidates = [i for i in range(n_sequences) if used[i] + remaining[piece] <= 16]
        if candidates:
            assert (sequence, length) == (
                min(candidates, key=costs.__getitem__),
                remaining[piece],
            )
        else:
            assert (offset, length) == (min(used), 16 - min(used))
        used[sequence] += length
        costs[sequence] += packing.attention_cost(length)
        remaining[piece] -= length
    assert not any(remaining)


def test_balances_costs_better_than_first_fit_decreasing():
    rng = random.Random(0)
    lengths = [min(int(rng.expovariate(1 / 150)) + 1, 1024) for _ in range(600)]
    balanced, first_fit = defaultdict(list), []
    for _, _, length, sequence, _ in packing.balance(
        lengths, 1024, packing.attention_cost
    ):
        balanced[sequence].append(length)
    for length in sorted(lengths, reverse=True):
        if not any(sum(piece_lengths) + length <= 1024 for piece_lengths in first_fit):
            first_fit.append([])
        next(
            piece_lengths
            for piece_lengths in first_fit
            if sum(piece_lengths) + length <= 1024
        ).append(length)

    def compute_cost_stddev(sequences):
        return np.std(
            [
                packing.attention_cost(np.array(piece_lengths)).sum()
                for piece_lengths in sequences
            ]
        )

    assert compute_cost_stddev(balanced.values()) < compute_cost_stddev(first_fit) / 2


def test_edge_case_rows_round_trip_across_multiple_pools(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    rows = make_rows_with_ids(
        [
            *EDGE_CASE_TEXTS,
            "a <|endoftext|> b",
            *(generate_text(n, 9 * n) for n in range(20)),
        ]
    )
    packed_df = packing.pack_documents(
        documents(spark, rows), definition, capacity=48, pool_bytes=8000
    )
    pieces = to_records(packed_df)

    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    expected = [(doc_id, encode_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )
    lengths = check_sequence_lengths(pieces)
    assert (
        max(lengths.values()) <= 48
        and 48 * len(lengths) - packed_tokens.total() < 6 * 48
    )

    sequences = {
        row["sequence_id"]: row
        for row in to_records(packing.assemble_sequences(packed_df, 48, padding_id=7))
    }
    for piece in pieces:
        assert sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :].startswith(
            piece["ids"]
        )
    for sequence_id, length in lengths.items():
        padding = [] if length.bit_count() == 1 else [7] * (48 - length)
        assert (
            np.frombuffer(sequences[sequence_id]["ids"], "<u4")[length:].tolist()
            == padding
        )


def test_simple_words_bypass_tokenizer_pipeline(definition):
    tokenizer = Tokenizer.from_str(definition)
    words = [" ", "The", " the", " éouèou", " Straße", " привет", "λόγος"]
    expected = [encode_token_ids(tokenizer, word)[:-1] for word in words]
    with patch.object(Tokenizer, "encode", side_effect=AssertionError):
        assert list(map(packing.make_word_encoder(tokenizer), words)) == expected


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.add_tokens(["he"]),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.Lowercase()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=True)
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.Whitespace()
        ),
    ],
)
def test_word_encoder_matches_reference_tokenizer(definition, change):
    tokenizer = Tokenizer.from_str(definition)
    change(tokenizer)
    words = [
        "",
        *(
            template.replace("_", chr(code_point))
            for code_point in range(0x600)
            for template in ("_", " __", "The_s")
        ),
    ]
    assert list(map(packing.make_word_encoder(tokenizer), words)) == [
        encode_token_ids(tokenizer, word)[:-1] for word in words
    ]


def test_output_is_independent_of_partitioning(spark, definition):
    docs_df = documents(spark, [(n, generate_text(n, 5 + n % 3)) for n in range(60)])
    single_partition_df, multi_partition_df = (
        packing.pack_documents(docs_df.repartition(n), definition, 32, pool_bytes=500)
        for n in (1, 4)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_duplicate_rows_are_distributed_across_pools(spark, definition):
    packed_df = packing.pack_documents(
        documents(spark, [(1, "the same")] * 200), definition, 4096, pool_bytes=200
    )
    assert (
        max(Counter(piece["sequence_id"] for piece in to_records(packed_df)).values())
        < 60
    )


def test_empty_input(spark, definition):
    assert packing.pack_documents(documents(spark, []), definition).count() == 0


def test_packed_pieces_job_on_sample_data(spark, samples, definition):
    tokenizer = Tokenizer.from_str(definition)
    expected = {
        row["doc_id"]: np.array(encode_token_ids(tokenizer, row["text"]), "<u4")
        for row in load_sample_rows(samples, "documents")
    }
    pieces = to_records(jobs.packed_pieces(spark, samples / "sf0.001"))
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids, start = expected[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (doc_offsets[piece["doc_id"]], len(ids))
        assert piece["ids_crc32"] == zlib.crc32(
            ids[start : start + piece["length"]].tobytes()
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = check_sequence_lengths(pieces)
    assert max(lengths.values()) == 1024 and len(lengths) == -(
        -doc_offsets.total() // 1024
    )
