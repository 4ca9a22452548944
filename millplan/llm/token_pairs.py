"""Align two tokenizers within a task: a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millplan.llm.piece_model import SentencePieceModel, gather_token_ids
from millplan.llm.tasks import to_binary_array, sizes_to_offsets, flatten_bytes, strings
from millplan.llm.word_cache import WordCache
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
)


class TokenizerDefinitions(NamedTuple):
    """The contents of the two tokenizer files."""

    byte_bpe: str
    pieces: bytes


class TokenizerPair:
    """Encodes texts with both tokenizers and finds the token boundaries they share, by byte offset."""

    def __init__(self, definitions: tuple[str, bytes]):
        # Spark allocates one core per task, so a thread pool would add per-thread memory without any speedup.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definitions[0])
        self._model = SentencePieceModel(definitions[1])
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache = WordCache(
            lambda words: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    words, add_special_tokens=False
                )
            ]
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        decoded = [
            (token or "").translate(_CODE_POINT_TO_BYTE).encode("latin-1", "replace")
            for token in tokens
        ]
        self._token_bytes = [
            pa.array(vocab, pa.large_binary())
            for vocab in (decoded, self._model.token_bytes())
        ]

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the ``ids_a``, ``closes_a``, ``ids_b`` and ``closes_b`` columns for the texts."""
        content, starts = flatten_bytes(texts)
        prefixed_texts = to_binary_array(
            np.insert(content, starts[:-1], ord(" ")), starts + np.arange(len(starts))
        )
        encodings = list(
            zip(
                self._token_bytes,
                [self._cache.encode(prefixed_texts), self._encode_pieces(texts)],
            )
        )

        is_lossless = np.diff(starts) > 0
        for token_bytes, (ids, offsets) in encodings:
            decoded, token_starts = flatten_bytes(token_bytes.take(ids))
            is_lossless &= pc.equal(
                to_binary_array(decoded, token_starts[offsets]), prefixed_texts
            ).to_numpy(zero_copy_only=False)

        lossless_encodings = []
        boundary_counts = np.zeros(len(content) + len(texts) + 1, np.uint8)
        for token_bytes, (ids, offsets) in encodings:
            ids = ids[np.repeat(is_lossless, np.diff(offsets))]
            ends = np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids])
            boundary_counts[ends] += 1
            lossless_encodings.append(
                (ids, ends, sizes_to_offsets(np.diff(offsets) * is_lossless))
            )

        columns = {}
        for suffix, (ids, ends, offsets) in zip("ab", lossless_encodings):
            columns[f"ids_{suffix}"] = to_binary_array(ids, offsets)
            columns[f"closes_{suffix}"] = to_binary_array(
                boundary_counts[ends] // 2, offsets
            )
        return columns

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, starts = self._model.chunks(
            pa.array(map(self._model.mark, strings(texts)), pa.large_binary())
        )
        segmented = self._model.segment(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return gather_token_ids(
            pa.array(segmented, pa.large_binary()), chunks.indices, starts
        )
