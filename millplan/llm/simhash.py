"""SimHash near-duplicate detection, with candidates generated by meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``d`` if and only if some value is within half of ``d`` of both. Each
distinct fingerprint therefore emits every value in its half-radius ball, and one shuffle on those values co-locates
all similar fingerprints. Fingerprints are deduplicated first, so the rows per key are bounded by the ball size.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millplan.llm.frames import unique_column_name
from millplan.llm.tasks import sizes_to_offsets, flatten_bytes, slices, split_words
from millplan.operators.graph import connected_components
from millplan.operators.joins import join_aggregated
from millplan.session import register_pickle_by_value
from millplan.storage.scratch import materialize

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
FINGERPRINT_BITS = 64


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Null texts and texts without words
    get fingerprint 0 and are linked like any other. Duplicate rows are preserved, a group with only null ids
    has a null ``component_id``, and empty input returns an empty result. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    representatives = _find_component_representatives(
        fingerprints.withColumnRenamed("doc_id", "member"), max_distance
    )
    labeled = join_aggregated(fingerprints, representatives, ["fingerprint"])
    return labeled.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the lowest ``doc_id`` is kept, with nulls sorted last. Ties are broken by a hash of the text,
    and arbitrarily if both id and text are equal. The documents are read twice and shuffled once.
    """
    key = unique_column_name(docs, "member")
    member = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = docs.select(
        member.alias("member"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    # Use a string join key: Spark would cast a struct key for the join, then shuffle the texts again to deduplicate.
    keys_to_keep = (
        _find_component_representatives(fingerprints, max_distance)
        .select(F.col("leader").cast("string").alias(key))
        .distinct()
    )
    return (
        join_aggregated(
            docs.withColumn(key, member.cast("string")), keys_to_keep, [key], "inner"
        )
        .dropDuplicates([key])
        .drop(key)
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, including duplicates.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for row_slice in slices(texts, max_bytes=1 << 20):
            fingerprints[row_slice] = _majority_bits(
                *_hash_shingles(texts[row_slice], shingle_words)
            )
        return pa.array(fingerprints)

    return simhash(text)


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified ``source`` and ``target`` edges that connect all fingerprints within ``max_distance``.

    Fingerprints that share a variant are each linked to one hub among them, which yields the same components
    as linking all pairs. For an odd distance the ball radius is rounded up, and the hub must be within the
    rounded-down radius. A ball has 65 points for distances up to 2, and 2,081 for distances up to 4.
    """
    if max_distance < 0:
        raise ValueError("The distance must not be negative.")
    with_masks = distinct_fingerprints.select(
        "fingerprint", F.explode(_bit_flip_masks((max_distance + 1) // 2)).alias("flip")
    )
    # Shuffle the mask instead of the fingerprint: it is mostly zeros, so it compresses better.
    variants = with_masks.select(F.expr("fingerprint ^ flip").alias("variant"), "flip")
    source = F.expr("variant ^ flip")
    hub = F.min(F.when(F.bit_count("flip") <= max_distance // 2, source)).over(
        Window.partitionBy("variant")
    )
    pairs = (
        variants.select(source.alias("source"), hub.alias("target"))
        .filter("source != target")
        .distinct()
    )
    return pairs.filter(F.bit_count(F.expr("source ^ target")) <= max_distance)


def _bit_flip_masks(radius: int) -> Column:
    """Return an array of all bigints with at most ``radius`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), size)
    ]
    return F.from_json(
        F.lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<bigint>"
    )


def _find_component_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``leader``, the minimum ``member`` of its component."""
    min_leader = F.min("leader").alias("leader")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("leader"))
    )
    components = connected_components(
        materialize(link_similar_fingerprints(distinct_fingerprints, max_distance))
    )
    linked = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    with_leaders = join_aggregated(
        linked.drop("leader"),
        linked.groupBy("component").agg(min_leader),
        ["component"],
    )
    return (
        distinct_fingerprints.unionByName(with_leaders.drop("component"))
        .groupBy("fingerprint")
        .agg(min_leader)
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count of each text."""
    words, word_counts = split_words(texts)
    joined_words, word_starts = flatten_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word_indices = np.arange(counts.sum()) + np.repeat(
        (sizes_to_offsets(word_counts) - sizes_to_offsets(counts))[:-1], counts
    )
    starts = word_starts[first_word_indices]
    ends = word_starts[first_word_indices + np.repeat(widths, counts)] - 1
    content = joined_words.tobytes()
    shingles = [
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        ),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise strict majority of each group of hashes, counting a whole byte at a time."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
