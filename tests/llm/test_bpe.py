"""Tests for the streaming BPE encoder and decoder, using the tokenizers library as the reference."""

import hashlib
import json
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millplan.llm import bpe, jobs
from millplan.llm.word_cache import WordCache, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_rows_with_ids,
    generate_text,
    load_sample_rows,
    table,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t  　\x85'sé!.,7Σ漢",
    "  ",
    "'ll",
    "́",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=4)), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def definition(request):
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def coders(definition):
    return (
        Tokenizer.from_str(definition),
        bpe.Encoder(definition),
        bpe.Decoder(definition),
    )


def encode_and_decode(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=400)
@given(texts=st.lists(TEXTS, max_size=4))
def test_encoding_and_decoding_match_reference(coders, texts):
    tokenizer, encoder, decoder = coders
    cache = WordCache(lambda words: map(encoder.encode, words), capacity=3)
    for _ in range(2):
        ids, offsets = cache.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist(),
                decoder.decode(ids[start:end]),
            ) == encode_and_decode(tokenizer, text)


@pytest.mark.parametrize(
    "word",
    [
        "a" * 2001,
        "ha" * 700,
        generate_text(1, 600, "th ing er re a tion").replace(" ", ""),
    ],
)
def test_long_word_streams_in_constant_memory(coders, word):
    tokenizer, encoder, _ = coders
    transducer, tokens = encoder.transducer, []
    for start in range(0, len(word), 7):
        tokens += transducer.feed(word[start : start + 7])
        assert len(transducer.pending) < 2 * transducer.lookahead < 400
    assert tokens + transducer.finish() == tokenizer.encode(word).tokens


def test_lookahead_covers_right_to_left_merge_chain():
    transducer = bpe.Transducer([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")])
    assert transducer.lookahead == 5
    assert transducer.feed("abcd") + transducer.finish() == ["ab", "cd"]
    assert transducer.feed("abcde") + transducer.finish() == ["a", "bc", "de"]


def test_later_input_never_changes_emitted_tokens():
    merges = [
        ("b", "b"),
        ("a", "b"),
        ("a", "a"),
        ("b", "a"),
        ("ab", "bb"),
        ("aa", "ab"),
    ]
    transducer = bpe.Transducer(merges)
    for word in map("".join, product("ab", repeat=transducer.lookahead + 4)):
        expected = f" {'  '.join(word)} "
        for left, right in merges:
            expected = expected.replace(f" {left}  {right} ", f" {left}{right} ")
        assert [
            token for symbol in word for token in transducer.feed(symbol)
        ] + transducer.finish() == expected.split()


@settings(max_examples=100)
@given(
    ids=st.lists(st.one_of(st.integers(90, 260), st.integers(0, 51_000)), max_size=12)
)
def test_streaming_decode_matches_batch_decode(coders, ids):
    tokenizer, _, decoder = coders
    streamed = (
        "".join(decoder.feed(np.array([token_id])) for token_id in ids)
        + decoder.finish()
    )
    assert streamed == tokenizer.decode(ids, skip_special_tokens=False)


def test_readable_decoding_restores_original_text(definition, coders):
    ids = np.array(coders[1].encode("crème brûlée 漢字"))
    assert (
        bpe.Decoder(definition, readable=True).decode(ids).strip()
        == "crème brûlée 漢字"
    )


def test_encodes_whole_texts_when_word_splitting_is_unsupported():
    spec = json.loads(read_tokenizer(jobs.BYTE_TOKENIZER))
    prefix_space_definition = json.dumps(
        spec | {"pre_tokenizer": spec["pre_tokenizer"] | {"add_prefix_space": True}}
    )
    encoder = bpe.Encoder(prefix_space_definition)
    text = "One, two.\nThree"
    ids, _ = WordCache(lambda words: map(encoder.encode, words)).encode(
        pa.array(["", text])
    )
    assert ids.tolist() == Tokenizer.from_str(prefix_space_definition).encode(text).ids


def test_cache_encodes_each_word_once(coders):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(coders[1].encode, words)
    )
    cache_misses.clear()
    cache.encode(pa.array(["so so, so.\nso"]))
    cache.encode(pa.array(["so so"]))
    assert cache_misses == ["so", " so", ",", ".\n"]


def test_rejects_non_streamable_tokenizers(definition):
    spec = json.loads(definition)
    with pytest.raises(ValueError, match="plain merges"):
        bpe.Encoder(json.dumps(spec | {"model": spec["model"] | {"dropout": 0.1}}))
    with pytest.raises(ValueError, match="before it merges"):
        bpe.compute_required_lookahead([("ab", "c"), ("a", "b")])


def test_matches_reference_on_edge_case_rows(spark, definition, coders):
    rows = make_rows_with_ids([*EDGE_CASE_TEXTS, generate_text(2, 60_000), "last"])
    decoded = bpe.decode_ids(
        bpe.encode_texts(documents(spark, rows), definition), definition
    )
    assert_same_rows(
        decoded,
        [(doc_id, *encode_and_decode(coders[0], text)) for doc_id, text in rows],
    )


def test_handles_empty_input_and_null_or_invalid_token_ids(spark):
    definition = read_tokenizer(jobs.BYTE_TOKENIZER)
    assert bpe.encode_texts(documents(spark, []), definition).count() == 0
    encoded = table(
        spark, [(1, None), (2, [None, 64, -1, 10**6])], "doc_id bigint, ids array<int>"
    )
    assert_same_rows(
        bpe.decode_ids(encoded, definition).drop("ids"), [(1, ""), (2, "a")]
    )


def test_matches_reference_on_sample_documents(spark, samples):
    tokenizer = Tokenizer.from_str(read_tokenizer(jobs.WORD_TOKENIZER))
    expected = []
    for row in load_sample_rows(samples, "documents"):
        ids, decoded = encode_and_decode(tokenizer, row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.bpe_round_trip(spark, samples / "sf0.001"), expected)
