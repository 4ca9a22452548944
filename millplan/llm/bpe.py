"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

Later symbols in a word can only affect tokens within a bounded distance (Berglund and van der Merwe,
2023). The transducer computes this lookahead from the merge list, buffers only the symbols it requires,
and emits all earlier tokens as final. Normalisation and pre-tokenisation are delegated to the
``tokenizers`` components configured in the tokenizer file, so results match for every Unicode character.
"""

import codecs
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millplan.llm.tasks import to_list_array, cache_per_worker, iter_text_batches
from millplan.llm.word_cache import WordCache
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

IDS_PER_STEP = 1 << 16

# Bytes that byte-level vocabularies map to the same code point. The rest map, in order, to code points from U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without adding special tokens, padding or truncating.

    Special tokens that appear in the text are encoded as their own ids. Null and empty texts have no ids. Null
    and duplicate document ids are preserved, empty input gives empty output, and other columns are ignored.
    """
    # Build once on the driver so that an unsupported tokenizer fails before any task starts.
    Encoder(tokenizer_json)
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_cached_encoder, tokenizer_json
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_list_array(*get_encoder().encode(batch["text"])),
                }
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>"
    )


def decode_ids(
    encoded_df: DataFrame, tokenizer_json: str, readable: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``, with the :class:`Decoder` output in a ``decoded`` column.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Rows are otherwise
    handled as in :func:`encode_texts`.
    """
    get_decoder = cache_per_worker(
        encoded_df.sparkSession, partial(Decoder, readable=readable), tokenizer_json
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, "ids"):
            end_offsets = np.cumsum(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            id_arrays = np.split(
                batch["ids"].flatten().fill_null(-1).to_numpy(), end_offsets[:-1]
            )
            yield batch.append_column(
                "decoded", pa.array(map(get_decoder().decode, id_arrays), pa.string())
            )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        decode_batches, "doc_id bigint, ids array<int>, decoded string"
    )


def compute_required_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of symbols that must follow a token within its word before the token is stable.

    Tokens at the end of the input are unstable, and each merge propagates this from its right part to its left.
    Merges apply in order, so ``max_distance`` tracks how far from the end an unstable token can start given the
    merges seen so far. One extra symbol is needed because the last symbol may turn out to end the word.
    """
    max_distance = defaultdict(int)
    for left, right in merges:
        if left + right in max_distance:
            raise ValueError(
                f"The merge list uses or makes {left + right!r} before it merges {left!r} and {right!r}."
            )
        max_distance[left + right] = max_distance[left] = max(
            max_distance[left], len(left) + max_distance[right]
        )
    return max(max_distance.values(), default=0) + 1


class Transducer:
    """Incrementally converts the symbols of a word into tokens, using a bounded buffer."""

    def __init__(self, merges: Sequence[tuple[str, str]], end_of_word_suffix: str = ""):
        self.lookahead = compute_required_lookahead(merges)
        self.pending = ""
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._word_end = end_of_word_suffix

    def feed(self, symbols: str) -> list[str]:
        """Consume more symbols of the word and return the tokens that have become stable."""
        stable_tokens = []
        for start in range(0, len(symbols), self.lookahead):
            self.pending += symbols[start : start + self.lookahead]
            if len(self.pending) > self.lookahead:
                for token in self._merge(list(self.pending)):
                    if len(self.pending) - len(token) < self.lookahead:
                        break
                    stable_tokens.append(token)
                    self.pending = self.pending[len(token) :]
        return stable_tokens

    def finish(self) -> list[str]:
        """Flush the buffer at the end of the word and return the remaining tokens."""
        symbols, self.pending = list(self.pending), ""
        if symbols:
            symbols[-1] += self._word_end
        return self._merge(symbols)

    def _merge(self, tokens: list[str]) -> list[str]:
        get_rank = self._ranks.get
        no_merge_rank = len(self._ranks)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            merged = tokens[index] = tokens[index] + tokens.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge_rank)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), no_merge_rank)
        return tokens


class Encoder:
    """Encodes text using a byte-level BPE tokenizer file. Other tokenizer types raise ``ValueError``."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options += [
            token["normalized"] and spec["normalizer"] or " " in token["content"]
            for token in added_tokens
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or "ByteLevel" not in str(spec["pre_tokenizer"])
        ):
            raise ValueError(
                "Only byte-level BPE with plain merges and literal special tokens can be streamed."
            )

        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.transducer = Transducer(merges, model.get("end_of_word_suffix") or "")
        self._ids = model["vocab"]
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        specials_longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, specials_longest_first)) or '(?!)'})"
        )
        spec_without_vocab = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._normalise = (
            preprocessor.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        ids, transducer = [], self.transducer
        for segment in self._specials.split(text):
            if segment in self._special_ids:
                ids.append(self._special_ids[segment])
                continue
            for word, _ in self._split(self._normalise(segment)):
                ids += [
                    self._ids[token]
                    for token in transducer.feed(word) + transducer.finish()
                ]
        return ids


class Decoder:
    """Incrementally decodes token ids into text, buffering the bytes of an incomplete character.

    As in ``tokenizers``, a file with no decoder produces the raw vocabulary tokens joined by spaces. With
    ``readable``, tokens are converted to the text they represent and each end-of-word suffix becomes a space.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def __init__(self, tokenizer_json: str, readable: bool = False):
        spec = json.loads(tokenizer_json)
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"The decoder {spec['decoder']['type']} is not supported.")
        token_to_id = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        code_point_to_byte = {
            0x100 + index: byte for index, byte in enumerate(remapped_bytes)
        }
        suffix = spec["model"].get("end_of_word_suffix") if readable else None
        self._joiner = b"" if spec["decoder"] or readable else b" "

        # Reserve one extra, empty entry for unknown ids.
        token_bytes = [b""] * (max(token_to_id.values(), default=0) + 2)
        for token, token_id in token_to_id.items():
            if self._joiner or token not in spec["model"]["vocab"]:
                token_bytes[token_id] = self._joiner + token.encode()
            else:
                token_text = (
                    token.removesuffix(suffix) + " "
                    if suffix and token.endswith(suffix)
                    else token
                )
                token_bytes[token_id] = token_text.translate(code_point_to_byte).encode(
                    "latin-1"
                )
        self._contents = np.array(token_bytes, object)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = False

    def feed(self, ids: np.ndarray) -> str:
        """Consume more ids and return the characters they complete."""
        unknown_id = len(self._contents) - 1
        data = b"".join(
            self._contents[
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            ].tolist()
        )
        if data and not self._started:
            data, self._started = data[len(self._joiner) :], True
        return self._characters.decode(data)

    def finish(self) -> str:
        """Reset the decoder at the end of the text and flush any incomplete character."""
        self._started = False
        return self._characters.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        """Decode all token ids of a document."""
        chunks = [
            self.feed(ids[start : start + IDS_PER_STEP])
            for start in range(0, len(ids), IDS_PER_STEP)
        ]
        return "".join(chunks) + self.finish()


def _build_cached_encoder(tokenizer_json: str) -> WordCache:
    encoder = Encoder(tokenizer_json)
    return WordCache(lambda words: map(encoder.encode, words))
