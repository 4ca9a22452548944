"""Tests that compare SentencePiece encoding and decoding with the ``sentencepiece`` package run on whole texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from sentencepiece import SentencePieceProcessor

from millplan.llm import jobs, pieces
from millplan.llm.piece_model import SPACE_MARKER, SentencePieceModel
from millplan.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    documents,
    make_rows_with_ids,
    generate_text,
    load_sample_rows,
    table,
)
from tests.support import assert_same_rows

# Synthetic protobuf fields appended to the serialized model to create test variants.
VARIANTS = {
    "as_given": b"",
    "no_dummy_prefix": b"\x1a\x02\x18\x00",
    "extra_white_space_removed": b"\x1a\x02\x20\x01",
    "a_piece_that_crosses_a_marker": b"\x0a\x09\x0a\x05"
    + f"a{SPACE_MARKER}b".encode()
    + b"\x18\x04",
}


@pytest.fixture(scope="module")
def definition():
    return resolve_tokenizer_path(jobs.PIECE_MODEL).read_bytes()


@pytest.mark.parametrize("variant", VARIANTS)
def test_round_trip_matches_sentencepiece_across_multiple_batches(
    spark, definition, variant
):
    definition += VARIANTS[variant]
    processor = SentencePieceProcessor(model_proto=definition)
    rows = make_rows_with_ids(
        [
            *EDGE_CASE_TEXTS,
            " " * 100,
            generate_text(0, 60_000),
            *generate_edge_case_texts(1500),
            "ka a b lo",
        ]
    )
    encoded_df = pieces.encode_texts(
        documents(spark, rows), definition, lot_bytes=30_000
    )
    expected = [
        (doc_id, processor.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert_same_rows(
        pieces.decode_ids(encoded_df, definition),
        [(*row, processor.decode(row[1])) for row in expected],
    )


@pytest.mark.parametrize("variant", VARIANTS)
def test_decoding_random_ids_matches_sentencepiece(definition, variant):
    definition += VARIANTS[variant]
    processor = SentencePieceProcessor(model_proto=definition)
    rng = random.Random(0)
    token_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        28708,
        *(3 + byte for byte in " é€\U0001f600".encode()),
    ]
    sequences = [rng.choices(token_ids, k=rng.randint(1, 6)) for _ in range(20_000)]
    assert SentencePieceModel(definition).decode(
        pa.array(sequences)
    ).to_pylist() == processor.decode(sequences)


def test_decodes_null_and_unknown_ids(spark, definition):
    rows = [(0, None), (1, []), (2, [None, 264, None, 264]), (3, [264, -1, 99_999])]
    decoded_df = pieces.decode_ids(
        table(spark, rows, "doc_id bigint, ids array<int>"), definition
    )
    expected = [
        (0, "", "key"),
        (1, "", "key"),
        (2, "a a", "key"),
        (3, "a ⁇  ⁇ ", "key"),
    ]
    assert_same_rows(decoded_df.select("doc_id", "decoded", "key"), expected)


def test_shard_segments_each_distinct_chunk_once(definition, monkeypatch):
    model = SentencePieceModel(definition)
    segmented_chunks = []
    monkeypatch.setattr(
        model,
        "segment",
        lambda chunks: segmented_chunks.extend(chunks)
        or SentencePieceModel.segment(model, chunks),
    )
    shard = pieces.ChunkTable(model)
    for request in (b" ka\xff lo", b" lo\xff  mi", b" ka"):
        shard.answer([zstandard.compress(request)])
    assert segmented_chunks == [b" ka", b" lo", b"  mi"]


def test_encodes_heavily_duplicated_rows_without_bos_and_eos(spark, definition):
    docs_df = spark.range(25_000).selectExpr(
        "7L AS doc_id", "if(id < 5, NULL, 'a a') AS text"
    )
    encoded_df = pieces.encode_texts(docs_df, definition, begin_and_end=False)
    assert_same_rows(
        encoded_df.groupBy("doc_id", "ids").count(),
        [(7, [], 5), (7, [264, 264], 24_995)],
    )


def test_empty_input(spark, definition):
    assert (
        pieces.decode_ids(
            pieces.encode_texts(documents(spark, []), definition), definition
        ).collect()
        == []
    )


def test_sentencepiece_round_trip_job_on_sample_data(spark, samples, definition):
    processor = SentencePieceProcessor(model_proto=definition)
    expected = []
    for row in load_sample_rows(samples, "documents", "sf0.01"):
        ids = processor.encode(row["text"], add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), processor.decode(ids).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(jobs.sentencepiece_round_trip(spark, samples / "sf0.01"), expected)
