"""Extract n-grams from a batch of texts, map them to count filter shards, and compute smoothed probabilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from millplan.llm.count_filter import LEVEL_COUNTS, mix64, tags
from millplan.llm.tasks import sizes_to_offsets, split_words
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# End-of-text token, also used as the history of a text's first word. It cannot collide, as words are never empty.
END = ""
# An n-gram key stores its history hash above these low bits, so a shard can count successors from the keys alone.
SUCCESSOR_BITS = 22


@dataclass(frozen=True)
class ShardLayout:
    """Model dimensions. The first ``gram_shards`` shards store n-gram counts, the rest successor counts per history."""

    order: int
    tokens: int
    distinct_tokens: int
    gram_shards: int

    @property
    def shards(self) -> int:
        """The total number of n-gram and history shards."""
        return 2 * self.gram_shards

    def place_grams(
        self, hashes: np.ndarray, histories: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards and keys for n-grams. Those sharing a frequent history spread over all shards."""
        shards = ((hashes >> SUCCESSOR_BITS) % self.gram_shards).astype(np.int64)
        return shards, histories << SUCCESSOR_BITS | hashes & (1 << SUCCESSOR_BITS) - 1

    def place_histories(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards and keys for the histories' distinct successor counts."""
        return (histories % self.gram_shards).astype(
            np.int64
        ) + self.gram_shards, histories


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


class Tokens:
    """The concatenated tokens of a batch of texts, dictionary-encoded as ``codes`` into the distinct ``words``."""

    def __init__(self, texts: pa.Array):
        words, word_counts = split_words(texts)
        encoded = words.dictionary_encode()
        self.words = pa.concat_arrays([encoded.dictionary, pa.array([END])])
        self.codes = np.insert(
            encoded.indices.to_numpy(), np.cumsum(word_counts), len(self.words) - 1
        )
        self.lengths = word_counts + 1
        self.starts = sizes_to_offsets(self.lengths)[:-1]

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values, self.starts)

    def longer_grams(
        self, word_hashes: np.ndarray, order: int
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return (end token indices, n-gram hashes, history hashes) for each n from 2 to ``order``."""
        positions = np.arange(len(self.codes)) - np.repeat(self.starts, self.lengths)
        hashes = unigram_hashes = word_hashes[self.codes]
        ngrams = []
        for n in range(2, order + 1):
            # np.roll wraps around, so every text, including the first, is preceded by an end token.
            histories = np.roll(hashes, 1)
            hashes = mix64(mix64(histories) + unigram_hashes)
            end_indices = np.flatnonzero(positions >= n - 2)
            ngrams.append(
                (
                    end_indices,
                    hashes[end_indices],
                    histories[end_indices] >> SUCCESSOR_BITS,
                )
            )
        return ngrams


class FilterLookups:
    """The count filter lookups needed to score a batch of tokens, as ``shards`` and ``tags``."""

    def __init__(self, tokens: Tokens, layout: ShardLayout):
        self._tokens, self._layout = tokens, layout
        word_hashes = hash_words(tokens.words)
        lookups = [layout.place_grams(word_hashes, np.zeros_like(word_hashes))]
        self._orders = []
        for end_indices, hashes, histories in tokens.longer_grams(
            word_hashes, layout.order
        ):
            unique_hashes, indices, ngram_codes = factorize(hashes)
            unique_histories, _, history_codes = factorize(histories)
            lookups += [
                layout.place_grams(unique_hashes, histories[indices]),
                layout.place_histories(unique_histories),
            ]
            self._orders.append((end_indices, ngram_codes, history_codes))
        self.shards = np.concatenate([shards for shards, _ in lookups])
        self.tags = np.concatenate([tags(keys) for _, keys in lookups])
        self._cuts = np.cumsum([len(keys) for _, keys in lookups])[:-1]

    def log_probabilities(self, levels: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability under interpolated Witten-Bell smoothing, given the filter's levels.

        An n-gram's count is capped by the counts of its two (n-1)-grams, which corrects many false positives.
        """
        estimates = iter(np.split(LEVEL_COUNTS[levels], self._cuts))
        layout = self._layout
        counts = np.minimum(next(estimates), layout.tokens)[self._tokens.codes]
        probabilities = (counts + 1) / (layout.tokens + layout.distinct_tokens + 1)
        for end_indices, ngram_codes, history_codes in self._orders:
            history_counts = np.roll(counts, 1)[end_indices]
            counts[end_indices] = np.minimum(
                next(estimates)[ngram_codes],
                np.minimum(history_counts, counts[end_indices]),
            )
            successor_counts = np.maximum(
                np.minimum(next(estimates)[history_codes], history_counts), 1
            )
            probabilities[end_indices] = (
                counts[end_indices] + successor_counts * probabilities[end_indices]
            ) / (history_counts + successor_counts)
        return self._tokens.sum_per_text(np.log10(probabilities))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique values, the index of one occurrence of each, and each input's code into the unique values."""
    uniques, codes = np.unique(values, return_inverse=True)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(values))
    return uniques, indices, codes
