"""Tests for tokenizer alignment against a reference implementation that encodes each row in full."""

import hashlib
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millplan.llm import alignment, jobs, tasks, token_pairs
from millplan.llm.token_pairs import TokenizerDefinitions
from millplan.llm.word_cache import read_tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    documents,
    track_max_input_bytes,
    make_rows_with_ids,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, configured


@pytest.fixture(scope="module")
def definitions():
    return TokenizerDefinitions(
        read_tokenizer(jobs.BYTE_TOKENIZER),
        resolve_tokenizer_path(jobs.PIECE_MODEL).read_bytes(),
    )


def reference_alignment_rows(rows, definitions):
    tokenizer = Tokenizer.from_str(definitions.byte_bpe)
    piece_model = SentencePieceProcessor(model_proto=definitions.pieces)
    tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece_id):
        piece = piece_model.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if piece_model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        ids_b = piece_model.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, ids_b)) != f" {text}".encode():
            return []
        # Tokens in a byte-level vocabulary have one character per byte.
        encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
        boundaries_a = {
            end: n
            for n, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
        }
        boundaries_b = {
            end: n
            for n, end in enumerate(
                accumulate(map(len, map(piece_to_bytes, ids_b)), initial=0)
            )
        }
        spans = pairwise(sorted(boundaries_a.keys() & boundaries_b.keys()))
        ids_a = encoded.ids
        return [
            (
                ids_a[boundaries_a[start] : boundaries_a[end]],
                ids_b[boundaries_b[start] : boundaries_b[end]],
            )
            for start, end in spans
        ]

    aligned = [(doc_id, align_text(text)) for doc_id, text in rows]
    pair_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = {
        id_b: count for (_, id_b), count in reversed(pair_counts.most_common())
    }
    for doc_id, groups in aligned:
        pairs = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(pairs),
            sum(pair_counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(pair_counts[pair] for pair in pairs),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


def test_matches_reference_on_edge_case_random_and_duplicate_texts(
    spark, definitions, tmp_path
):
    rows = make_rows_with_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 200_000),
            *generate_edge_case_texts(3000),
            *["a much copied text"] * 1500,
        ]
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.tokenizer_alignment(spark, tmp_path),
        list(reference_alignment_rows(rows, definitions)),
    )


def test_duplicate_texts_are_aligned_once_and_counted_per_copy(spark, definitions):
    # Tokenizer A encodes " 12" and " 2" as one token each; B emits a token for the space and for each digit.
    aligned = alignment.align_distinct_texts(
        documents(spark, enumerate(["12", "12", "2 2", None, ""])), definitions
    )
    expected = [
        (2, "1105|28705,28740,28750"),
        (1, "362|28705,28750;362|28705,28750"),
        (2, ""),
    ]
    assert_same_rows(
        aligned.select("copies", alignment.format_alignment_groups()), expected
    )
    assert_same_rows(
        alignment.count_token_pairs(aligned),
        [(1105, 28750, 2, True), (362, 28750, 2, True)],
    )


def test_computes_metrics_using_token_pairs_from_another_corpus(spark, definitions):
    baseline_df, new_df = (
        alignment.align_distinct_texts(documents(spark, [(0, text)]), definitions)
        for text in ("a a", "a 1")
    )
    metrics_df = alignment.with_alignment_metrics(
        new_df, alignment.count_token_pairs(baseline_df)
    )
    assert_same_rows(metrics_df.select(*alignment.METRIC_COLUMNS), [(2, 3, 2, 2, 1, 2)])


def test_large_partition_is_processed_in_bounded_batches(spark, tmp_path, monkeypatch):
    # Each word is a single token in both tokenizers, so a text's token IDs take as many bytes as the text.
    lengths = range(500, 2500)
    rows = [(length, " ".join(["the"] * length)) for length in lengths]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    max_batch_bytes = [
        track_max_input_bytes(spark, monkeypatch, module, "slices")
        for module in (alignment, tasks)
    ]
    max_token_bytes = track_max_input_bytes(spark, monkeypatch, alignment, "_links")
    max_aligned_bytes = track_max_input_bytes(
        spark, monkeypatch, token_pairs, "strings"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        metrics_df = jobs.tokenizer_alignment(spark, tmp_path).drop("groups_sha256")
        assert_same_rows(
            metrics_df, [(*[length] * 6, length * sum(lengths)) for length in lengths]
        )
    assert (
        all(
            0 < max_bytes.value < 4.5e6
            for max_bytes in (*max_batch_bytes, max_token_bytes)
        )
        and 0 < max_aligned_bytes.value < 0.6e6
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, "▁")]], ids=["no_rows", "no_tokens"]
)
def test_handles_empty_and_unalignable_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.tokenizer_alignment(spark, tmp_path),
        [(doc_id, *[0] * 6, "") for doc_id, _ in rows],
    )


def test_matches_reference_on_sample_documents(spark, samples, definitions):
    rows = [
        (row["doc_id"], row["text"]) for row in load_sample_rows(samples, "documents")
    ]
    assert_same_rows(
        jobs.tokenizer_alignment(spark, samples / "sf0.001"),
        list(reference_alignment_rows(rows, definitions)),
    )
