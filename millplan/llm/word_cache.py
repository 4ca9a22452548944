"""Tokenize texts word by word, with a per-worker cache that avoids re-encoding repeated words."""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from millplan.llm.tasks import to_binary_array, flatten_bytes
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 48
WORDS_PER_CALL = 4096

_PROBE_TEXT = "It's| one| of| the|  best|,| e|.g|.\n|Or| in| 12|  \nways|.\n\nEnd"


def resolve_tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file. A bare file name is resolved against ``TOKENIZER_DIR``, if set."""
    return Path(
        "" if os.path.dirname(name) else os.environ.get("TOKENIZER_DIR", ""), name
    )


def read_tokenizer(name: str) -> str:
    """Read the tokenizer JSON from the file located by :func:`resolve_tokenizer_path`."""
    return resolve_tokenizer_path(name).read_text("utf-8")


class WordCache:
    """Encodes texts with a word-level encoding function, backed by a bounded cache of encoded words.

    Texts are split only where standard byte-level tokenizers already have a token boundary. If splitting
    changes the token ids of a probe text, the tokenizer is incompatible and receives whole texts instead.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}
        text_ids, *word_ids = encode_words(
            [_PROBE_TEXT.replace("|", ""), *_PROBE_TEXT.split("|")]
        )
        self._may_cut = list(text_ids) == list(chain(*word_ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and each text's offset into it. A null text has no ids."""
        content, text_starts = flatten_bytes(texts)
        word_starts = (
            _find_word_starts(content, text_starts)
            if self._may_cut
            else np.unique(text_starts)
        )
        words = to_binary_array(content, word_starts).dictionary_encode()
        encoded = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, id_starts = flatten_bytes(encoded.take(words.indices))
        return (
            ids.view(np.int32),
            id_starts[np.searchsorted(word_starts, text_starts)] // 4,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        if len(cache) > self._capacity:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        encoded = list(map(cache.get, words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(miss_indices), WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + WORDS_PER_CALL]
            uncached_words = [
                words[index].decode(errors="replace") for index in batch_indices
            ]
            for index, ids in zip(batch_indices, self._encode_words(uncached_words)):
                encoded[index] = array("i", ids).tobytes()
                if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                    cache[words[index]] = encoded[index]
        return encoded


def _find_word_starts(content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Find split offsets: before a space following a word, between a letter and a period or comma, and after a single newline."""

    def get_bytes(positions: np.ndarray) -> np.ndarray:
        return content.take(positions, mode="clip")

    def is_letter(positions: np.ndarray) -> np.ndarray:
        return ((get_bytes(positions) | 0x20) >= ord("a")) & (
            (get_bytes(positions) | 0x20) <= ord("z")
        )

    def find_after_word(character: str) -> np.ndarray:
        positions = np.flatnonzero(content == ord(character))
        prev1 = get_bytes(positions - 1)
        prev2 = get_bytes(positions - 2)
        prev3 = get_bytes(positions - 3)
        # In UTF-8, non-ASCII whitespace has the lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
        return positions[
            (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        ]

    punctuation = np.flatnonzero((content == ord(".")) | (content == ord(",")))
    line_starts = find_after_word("\n") + 1
    is_start = np.zeros(len(content) + 1, bool)
    for positions in (
        text_starts,
        find_after_word(" "),
        punctuation[is_letter(punctuation - 1)],
        line_starts[is_letter(line_starts)],
    ):
        is_start[positions] = True
    return np.flatnonzero(is_start)
