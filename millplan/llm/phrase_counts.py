"""Count frequent phrases exactly using Rabin-Karp fingerprints.

Each bucket of texts fingerprints all its n-grams from one polynomial prefix hash and shuffles every distinct
fingerprint to a shard, with its count and a pointer to one occurrence. The shards sum the counts and return the
pointers of the frequent fingerprints. Only those are verified against the text and converted to phrases. A hash
collision can overcount a fingerprint but never undercount it, and the final aggregation groups by the actual
phrase, so collisions do not affect the result.
"""

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.llm.lots import (
    BUCKET_BYTES,
    group_blocks_by,
    bucket_texts,
    unpack_bucket,
    pack_blocks,
    find_runs,
    unpack_blocks,
)
from millplan.llm.ngrams import hash_words
from millplan.llm.tasks import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
    iter_text_batches,
)
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED_LANG = "und"
# Number of fingerprint bits kept in addition to the shard id.
TAG_BITS = 32
# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)
# The polynomial base must be odd so that it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_ENTRY_TYPES = {"tags": np.uint32, "counts": np.int64, "pointers": np.int64}


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    bucket_bytes: int = BUCKET_BYTES,
    tag_bits: int = TAG_BITS,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases of 1 to ``max_words`` words seen at least ``min_count`` times.

    Texts are split on ``PHRASE_DELIMITERS`` and then into words on spaces and tabs, with A-Z lowercased. Overlapping
    occurrences are all counted. The empty phrase holds the language's total word count, regardless of ``min_count``.

    A null language becomes ``und``, a null text has no words, and long texts are never truncated. Duplicate rows
    are each counted, empty input gives empty output, and other columns are ignored.
    """
    lang = F.coalesce("lang", F.lit(UNDETERMINED_LANG)).cast("binary")
    buckets = bucket_texts(
        docs.select(lang.alias("key"), "text"), _normalize_text, bucket_bytes
    )
    modulus = buckets.count << tag_bits

    def fingerprint_bucket(bucket: pa.Table) -> pa.Table:
        entries = _build_shard_entries(
            BucketNgrams(unpack_bucket(bucket), max_words, modulus), tag_bits
        )
        return entries.append_column("lot", pa.repeat(bucket["lot"][0], len(entries)))

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_frequent_pointers(batches, min_count)

    def resolve_phrases(bucket: pa.Table, frequent: pa.Table) -> pa.Table:
        ngrams = BucketNgrams(unpack_bucket(bucket), max_words, modulus)
        pointers, counts = _verify_counts(
            ngrams, unpack_blocks(frequent["pointers"], np.int64)[0]
        )
        return pa.concat_tables(
            [
                ngrams.spelt(pointers).append_column("count", pa.array(counts)),
                ngrams.word_totals,
            ]
        )

    entries = buckets.groups.applyInArrow(
        fingerprint_bucket,
        "shard bigint, tags binary, counts binary, pointers binary, lot bigint",
    )
    frequent = group_blocks_by(entries, "shard").applyInArrow(
        aggregate_shard, "lot bigint, pointers binary"
    )
    cogrouped = buckets.groups.cogroup(group_blocks_by(frequent, "lot"))
    partial_counts = cogrouped.applyInArrow(
        resolve_phrases, "lang binary, phrase binary, count bigint"
    )
    by_phrase = partial_counts.groupBy(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "phrase"))
    )
    return by_phrase.agg(F.sum("count").alias("count")).where(
        (F.col("count") >= min_count) | (F.col("phrase") == "")
    )


class BucketNgrams:
    """The n-grams of one bucket. The pointer to ``n`` words at word index ``start`` is ``start * max_words + n - 1``."""

    def __init__(self, rows: pa.RecordBatch, max_words: int, modulus: int):
        self._longest = max_words
        self._modulus = np.uint64(modulus)
        content, text_starts = flatten_bytes(rows["text"])
        is_delimiter = content == ord("\n")
        in_word = ~is_delimiter & (content != ord(" "))
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        self._words = to_binary_array(
            content[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        self._codes = self._words.indices.to_numpy()
        self._pieces = np.searchsorted(np.flatnonzero(is_delimiter), starts).astype(
            np.int32
        )

        word_counts = np.diff(np.searchsorted(starts, text_starts))
        langs = rows["key"].dictionary_encode()
        self._lang_names = langs.dictionary
        self._langs = np.repeat(langs.indices.to_numpy(), word_counts)
        self._copies = np.repeat(rows["copies"].to_numpy(), word_counts)
        totals = _sum_by_group(
            langs.indices.to_numpy(),
            word_counts * rows["copies"].to_numpy(),
            len(langs.dictionary),
        )
        self.word_totals = pa.table(
            {"lang": langs.dictionary, "phrase": [b""] * len(totals), "count": totals}
        )

        word_hashes = (
            hash_words(self._words.dictionary)[self._codes]
            * (hash_words(langs.dictionary) | 1)[self._langs]
        )
        self._prefix = np.append(
            np.uint64(0), np.cumsum(word_hashes * _powers(_HASH_BASE, len(word_hashes)))
        )
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(word_hashes))

    def by_length(self) -> Iterator[np.ndarray]:
        """Yield the pointers to all unigrams, then to all bigrams, and so on."""
        for last_offset in range(self._longest):
            end_segments = self._pieces[last_offset:]
            yield np.flatnonzero(
                self._pieces[: len(end_segments)] == end_segments
            ) * self._longest + last_offset

    def fingerprints(self, pointers: np.ndarray) -> np.ndarray:
        """Return a hash below the modulus for each n-gram, which depends only on its language and words."""
        starts, last_offsets = np.divmod(pointers, self._longest)
        window_hashes = (
            self._prefix[starts + last_offsets + 1] - self._prefix[starts]
        ) * self._inverse_powers[starts]
        return (window_hashes % self._modulus).view(np.int64)

    def copies(self, pointers: np.ndarray) -> np.ndarray:
        """Return the number of input rows that each occurrence represents."""
        return self._copies[pointers // self._longest]

    def are_equal(self, pointers: np.ndarray, other_pointers: np.ndarray) -> np.ndarray:
        """Return whether each pair of n-grams has exactly the same words and language."""
        (starts, last_offsets), (other_starts, other_last_offsets) = (
            np.divmod(side, self._longest) for side in (pointers, other_pointers)
        )
        is_equal = (last_offsets == other_last_offsets) & (
            self._langs[starts] == self._langs[other_starts]
        )
        for offset in range(last_offsets.max(initial=0) + 1):
            left = starts + np.minimum(offset, last_offsets)
            right = other_starts + np.minimum(offset, other_last_offsets)
            is_equal &= self._codes[left] == self._codes[right]
        return is_equal

    def spelt(self, pointers: np.ndarray) -> pa.Table:
        """Return the ``lang`` and ``phrase`` text of each n-gram."""
        starts, last_offsets = np.divmod(pointers, self._longest)
        offsets = sizes_to_offsets(last_offsets + 1)
        word_indices = np.repeat(starts - offsets[:-1], last_offsets + 1) + np.arange(
            offsets[-1]
        )
        words = to_list_array(
            self._words.dictionary.take(self._codes[word_indices]), offsets
        )
        return pa.table(
            {
                "lang": self._lang_names.take(self._langs[starts]),
                "phrase": pc.binary_join(words, b" "),
            }
        )


def _normalize_text(text: str) -> bytes:
    """Lowercase A-Z, replace tabs with spaces and phrase delimiters with newlines, and append a newline."""
    return text.encode().translate(_NORMALIZATION_TABLE) + b"\n"


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_ids, counts)
    return sums


def _build_shard_entries(ngrams: BucketNgrams, tag_bits: int) -> pa.Table:
    """Pack the ``tags``, ``counts`` and ``pointers`` of the distinct fingerprints into blocks by ``shard``."""
    tables = []
    for pointers in ngrams.by_length():
        fingerprints = ngrams.fingerprints(pointers)
        order = np.argsort(fingerprints)
        distinct, run_offsets = find_runs(fingerprints[order])
        shards, offsets = find_runs(distinct >> tag_bits)
        columns = {
            "tags": distinct & ((1 << tag_bits) - 1),
            "counts": np.diff(
                sizes_to_offsets(ngrams.copies(pointers)[order])[run_offsets]
            ),
            "pointers": pointers[order[run_offsets[:-1]]],
        }
        packed = {
            name: pack_blocks(columns[name].astype(dtype), offsets)
            for name, dtype in _ENTRY_TYPES.items()
        }
        tables.append(pa.table({"shard": shards} | packed))
    return pa.concat_tables(tables)


def _find_frequent_pointers(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of ``pointers`` per bucket (``lot``) for the fingerprints in a shard that reach ``min_count``.

    Pointers are emitted as soon as their fingerprint is frequent, so fewer than ``min_count`` are buffered for each.
    """
    frequent_tags = np.zeros(0, np.uint32)
    pending = None
    for batch in iter_text_batches(batches, "pointers"):
        columns = {}
        for name, dtype in _ENTRY_TYPES.items():
            columns[name], offsets = unpack_blocks(batch[name], dtype)
        columns["lot"] = np.repeat(batch["lot"].to_numpy(), np.diff(offsets))
        entries = pd.concat(
            [pending, pd.DataFrame(columns, copy=False)], ignore_index=True
        )
        codes, tags = pd.factorize(entries["tags"])
        is_frequent = (
            _sum_by_group(codes, entries["counts"].to_numpy(), len(tags)) >= min_count
        ) | tags.isin(frequent_tags)
        frequent_tags = np.union1d(frequent_tags, tags[is_frequent])
        pending = entries[~is_frequent[codes]]
        ready = entries[is_frequent[codes]].sort_values(["lot", "pointers"])
        bucket_ids, offsets = find_runs(ready["lot"].to_numpy())
        yield pa.record_batch(
            {
                "lot": bucket_ids,
                "pointers": pack_blocks(ready["pointers"].to_numpy(copy=True), offsets),
            }
        )


def _verify_counts(
    ngrams: BucketNgrams, frequent_pointers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pointers and counts covering every occurrence of the frequent fingerprints in the bucket.

    An occurrence counts toward its fingerprint's representative n-gram only if the words match. Otherwise it is a
    hash collision and is returned separately.
    """
    fingerprints, first_indices = np.unique(
        ngrams.fingerprints(frequent_pointers), return_index=True
    )
    fingerprint_index = pd.Index(fingerprints)
    representatives = frequent_pointers[first_indices]
    counts = np.zeros(len(representatives), np.int64)
    collisions = []
    for pointers in ngrams.by_length():
        indices = fingerprint_index.get_indexer(ngrams.fingerprints(pointers))
        pointers = pointers[indices >= 0]
        indices = indices[indices >= 0]
        is_equal = ngrams.are_equal(pointers, representatives[indices])
        counts += _sum_by_group(
            indices[is_equal], ngrams.copies(pointers[is_equal]), len(representatives)
        )
        collisions.append(pointers[~is_equal])
    return np.concatenate([representatives, *collisions]), np.concatenate(
        [counts, *map(ngrams.copies, collisions)]
    )
