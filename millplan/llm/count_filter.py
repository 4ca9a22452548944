"""A log-frequency Bloom filter (Talbot and Osborne, 2007), sharded so that it scales with the corpus.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for every level up
to that one. A lookup probes successive levels until the first miss, so it may overestimate the level but
never underestimates it. All bits of an insertion fall in one 64-bit word, so a probe is a single memory read.

Keys are shuffled in blocks: rows holding a ``shard`` and its ``keys`` and ``counts`` as packed arrays. Counting
uses the full 64-bit keys, while inserts and lookups use 32-bit fingerprints (:func:`tags`) to halve the space.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    cache_per_worker,
    flatten_bytes,
)
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

LEVELS_PER_DOUBLING = 2
# Together, these two give a false positive rate of about 1% per probe.
BITS_PER_INSERTION = 12
BITS_PER_PROBE = 5

BLOCK_SCHEMA = "shard bigint, keys binary, counts binary"
MERGE_AFTER_KEYS = 1 << 21

LEVEL_STARTS = np.unique(
    np.ceil(np.exp2(np.arange(62 * LEVELS_PER_DOUBLING) / LEVELS_PER_DOUBLING)).astype(
        np.int64
    )
)
# Estimated count for each level: 0 for level 0, otherwise the geometric mean of the level's range.
LEVEL_COUNTS = np.append(0.0, np.sqrt(LEVEL_STARTS[:-1] * (LEVEL_STARTS[1:] - 1.0)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def tags(keys: np.ndarray) -> np.ndarray:
    """Return the 32-bit fingerprint of each key. In a shard of a million keys, about one in 4,000 collides."""
    return mix64(keys).astype(np.uint32)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's bit array, as 64-bit words, from distinct keys and their counts."""
    key_tags = tags(keys)
    levels = np.searchsorted(LEVEL_STARTS, counts, side="right")
    words = np.zeros(int(levels.sum()) * BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        key_tags = key_tags[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words, *_compute_probe_masks(key_tags, level, np.uint64(len(words)))
        )
    return words


class CountFilter:
    """A log-frequency Bloom filter stored as the concatenated words of its shards, with an offset per shard."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        self._words = words
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets).astype(np.uint64)

    def levels(self, shards: np.ndarray, key_tags: np.ndarray) -> np.ndarray:
        """Look up the level of each tag in its shard, returning 0 for absent tags."""
        levels = np.zeros(len(key_tags), np.uint8)
        starts = self._starts[shards]
        sizes = self._sizes[shards]
        present = np.flatnonzero(sizes)
        for level in range(1, len(LEVEL_COUNTS)):
            word_indices, masks = _compute_probe_masks(
                key_tags[present], level, sizes[present]
            )
            present = present[
                self._words[starts[present] + word_indices] & masks == masks
            ]
            if not len(present):
                break
            levels[present] = level
        return levels


def broadcast_filter(
    shards_df: DataFrame, shard_count: int
) -> Callable[[], CountFilter]:
    """Broadcast all materialised ``shard`` and ``words`` rows to the workers. The caller must check their size first."""
    sizes = np.zeros(shard_count, np.int64)
    for shard, num_bytes in shards_df.select(
        "shard", F.octet_length("words")
    ).collect():
        sizes[shard] = num_bytes // 8
    offsets = sizes_to_offsets(sizes)
    words = np.empty(offsets[-1], np.uint64)
    for shard, shard_bytes in shards_df.select("shard", "words").toLocalIterator():
        words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            shard_bytes, np.uint64
        )
    return cache_per_worker(
        shards_df.sparkSession, lambda args: CountFilter(*args), (words, offsets)
    )


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the stable sort order used by :func:`blocks`. Downcasting lets numpy use radix sort."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def blocks(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group elements into one row per shard, packing each column's elements into a single binary value."""
    order = argsort_by_shard(shards)
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    packed = {
        name: to_binary_array(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards[order[starts]]} | packed)


def unpack_blocks(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column of blocks into one flat array of ``dtype``."""
    return flatten_bytes(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )[0].view(dtype)


def merge_block_counts(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts in one shard's blocks by key, merging incrementally so that hot keys do not pile up in memory."""
    keys, counts, num_pending = [], [], 0
    for batch in batches:
        keys.append(unpack_blocks(batch["keys"], np.uint64))
        counts.append(unpack_blocks(batch["counts"], np.int64))
        num_pending += len(keys[-1])
        if num_pending > MERGE_AFTER_KEYS:
            merged_keys, merged_counts = _sum_by_key(keys, counts)
            keys = [merged_keys]
            counts = [merged_counts]
            num_pending = 0
    return _sum_by_key(keys, counts)


def build_shards(blocks_df: DataFrame) -> DataFrame:
    """Aggregate the blocks of each shard into a single row of ``shard`` and ``words``."""

    def build(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "shard": [key[0].as_py()],
                "words": [build_shard(*merge_block_counts(batches)).tobytes()],
            }
        )

    return blocks_df.groupBy("shard").applyInArrow(build, "shard bigint, words binary")


def _sum_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, inverse, np.concatenate(counts))
    return unique_keys, totals


def _compute_probe_masks(
    key_tags: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each tag at the given level."""
    hashes = mix64(
        key_tags.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    )
    masks = np.zeros(len(key_tags), np.uint64)
    for bit in range(BITS_PER_PROBE):
        masks |= 1 << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * sizes >> 32).astype(np.int64), masks
