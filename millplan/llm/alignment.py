"""Align two tokenizers on a corpus, as needed to transfer a model from one vocabulary to the other.

Each text is split into groups at the token boundaries (byte offsets) that both tokenizers share. A link pairs the
last A token and the last B token of a group. Rows are deduplicated with a shuffle on the full text, so each distinct
text is tokenised and aligned once. Its links are weighted by its number of copies, and only its metrics are joined
back to the document ids.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millplan.llm.frames import use_small_batches, text_digest, text_or_empty
from millplan.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    cache_per_worker,
    flatten_bytes,
    slices,
    iter_text_batches,
)
from millplan.llm.token_pairs import TokenizerDefinitions, TokenizerPair
from millplan.operators.joins import join_aggregated
from millplan.session import register_pickle_by_value
from millplan.storage.scratch import materialize

register_pickle_by_value(__name__)

TOKEN_COLUMNS = ("ids_a", "closes_a", "ids_b", "closes_b")
METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# Processing a slice uses roughly 40 times its size in memory.
_SLICE_BYTES = 512 << 10


def align_distinct_texts(
    docs: DataFrame, definitions: TokenizerDefinitions
) -> DataFrame:
    """Materialize one row per distinct ``text``, with its ``digest``, number of ``copies`` and aligned tokens.

    Tokenizer A encodes the text with a leading space; tokenizer B adds that space itself. Special token strings
    are treated as plain text. ``ids_a`` and ``ids_b`` hold little-endian 32-bit ids. ``closes_a`` and ``closes_b``
    hold one byte per token, set to 1 for the last token of a group.

    A text has no tokens if it is null or empty, or if either side's token bytes do not exactly match the leading
    space plus the text. Texts are never truncated, empty input gives empty output, and other columns are ignored.
    """
    get_tokenizers = cache_per_worker(
        docs.sparkSession, TokenizerPair, tuple(definitions)
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], _SLICE_BYTES):
                passthrough_columns = {
                    name: batch[name][row_slice] for name in ("digest", "copies")
                }
                yield pa.record_batch(
                    passthrough_columns
                    | get_tokenizers().align(batch["text"][row_slice])
                )

    distinct_df = docs.groupBy(text_or_empty().alias("text")).agg(
        F.count("*").alias("copies")
    )
    schema = "digest binary, copies bigint, " + ", ".join(
        f"{name} binary" for name in TOKEN_COLUMNS
    )
    with use_small_batches(docs.sparkSession):
        return materialize(
            distinct_df.withColumn("digest", text_digest()).mapInArrow(
                align_batches, schema
            ),
            compression="zstd",
        )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count each linked (``id_a``, ``id_b``) pair and flag the most frequent pair per B id as ``is_best``.

    All pairs tied for the highest ``count`` are flagged. When two tokens end at the same offset, one is a suffix
    of the other, so the result size is bounded by the two vocabularies regardless of corpus size.
    """

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = pd.Series([], np.zeros(0, np.int64), np.int64)
        for batch in iter_text_batches(batches, "ids_a"):
            pair_keys, offsets = _links(batch)
            weights = pd.Series(
                np.repeat(batch["copies"].to_numpy(), np.diff(offsets)), pair_keys
            )
            totals = pd.concat([totals, weights]).groupby(level=0, sort=False).sum()
        id_a, id_b = np.divmod(totals.index.to_numpy(), 1 << 32)
        yield pa.record_batch({"id_a": id_a, "id_b": id_b, "count": totals.to_numpy()})

    partial_counts_df = aligned_df.select("copies", *TOKEN_COLUMNS).mapInArrow(
        count_partition_pairs, "id_a bigint, id_b bigint, count bigint"
    )
    counts_df = partial_counts_df.groupBy("id_a", "id_b").agg(
        F.sum("count").alias("count")
    )
    return counts_df.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("id_b"))
    )


def with_alignment_metrics(aligned_df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``METRIC_COLUMNS`` to aligned texts, using :func:`count_token_pairs` output from this or another corpus.

    The metrics are the number of tokens on each side, the numbers of groups, links and best links, and the sum of
    the links' counts. A pair missing from ``pairs`` has a count of 0.
    """
    with use_small_batches(pairs.sparkSession):
        pair_table = pairs.select("id_a", "id_b", "count", "is_best").toArrow()
    get_pair_index = cache_per_worker(
        aligned_df.sparkSession, _build_pair_index, pair_table
    )

    def compute_slice_metrics(texts: pa.RecordBatch) -> pa.Array:
        (pair_index, counts, is_best), (pair_keys, offsets) = get_pair_index(), _links(
            texts
        )
        indices = pair_index.get_indexer(pair_keys)
        token_counts = [
            pc.binary_length(texts[name]).cast(pa.int64())
            for name in ("closes_a", "closes_b")
        ]
        sums = [
            np.diff(sizes_to_offsets(values[indices])[offsets])
            for values in (is_best, counts)
        ]
        return pa.StructArray.from_arrays(
            [*token_counts, np.diff(offsets), np.diff(offsets), *sums], METRIC_COLUMNS
        )

    @F.arrow_udf(", ".join(f"{name} bigint" for name in METRIC_COLUMNS))
    def compute_metrics(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(compute_slice_metrics, _iter_batch_slices(columns)))
        )

    return aligned_df.withColumn("measures", compute_metrics(*TOKEN_COLUMNS)).select(
        *aligned_df.columns, "measures.*"
    )


def format_alignment_groups() -> Column:
    """Format an aligned text's groups as decimal ids, like ``a1,a2|b1;a3|b2,b3``. No tokens gives an empty string."""
    id_string_cache: dict[int, pa.Array] = {}

    @F.arrow_udf("string")
    def format_groups(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _format_group_strings(texts, id_string_cache)
                for texts in _iter_batch_slices(columns)
            ]
        )

    return format_groups(*TOKEN_COLUMNS)


def join_metrics_to_documents(docs: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Join metrics to each row's ``doc_id`` on the text ``digest``, preserving null and duplicate ids.

    The metrics are materialized first so that the large upstream token rows are read in small batches.
    """
    with use_small_batches(metrics_df.sparkSession):
        materialized_df = materialize(metrics_df)
    return join_aggregated(
        docs.select("doc_id", text_digest().alias("digest")),
        materialized_df,
        ["digest"],
    ).drop("digest")


def _iter_batch_slices(columns: tuple[pa.Array, ...]) -> Iterator[pa.RecordBatch]:
    batch = pa.record_batch(list(columns), names=TOKEN_COLUMNS)
    return (batch[row_slice] for row_slice in slices(batch["ids_a"], _SLICE_BYTES))


def _get_token_arrays(
    texts: pa.RecordBatch, name: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one tokenizer's flattened ids, its end-of-group flags and the per-text offsets."""
    group_end_flags, offsets = flatten_bytes(texts[f"closes_{name}"])
    return (
        flatten_bytes(texts[f"ids_{name}"])[0].view("<i4"),
        group_end_flags.view(bool),
        offsets,
    )


def _pack_id_pairs(ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
    return ids_a.astype(np.int64) << 32 | ids_b


def _links(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all links as packed id pairs, with per-text offsets. Tokens are never empty, so each group has one link."""
    (ids_a, closes_a, offsets), (ids_b, closes_b, _) = _get_token_arrays(
        texts, "a"
    ), _get_token_arrays(texts, "b")
    group_ends_a = np.flatnonzero(closes_a)
    group_ends_b = np.flatnonzero(closes_b)
    return _pack_id_pairs(ids_a[group_ends_a], ids_b[group_ends_b]), np.searchsorted(
        group_ends_a, offsets
    )


def _build_pair_index(pairs: pa.Table) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return a pair index with counts and ``is_best`` flags. Unknown pairs (index -1) map to a trailing zero sentinel."""
    ids_a, ids_b, counts, is_best = (column.to_numpy() for column in pairs.columns)
    return (
        pd.Index(_pack_id_pairs(ids_a, ids_b)),
        np.append(counts, 0),
        np.append(is_best, False),
    )


def _build_id_strings(num_bits: int) -> pa.Array:
    """Format every ``num_bits``-bit id with each delimiter: ``,`` within a side, ``|`` after A and ``;`` after B."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(1 << num_bits)
            for delimiter in ",|;"
        ],
        pa.large_string(),
    )


def _format_group_strings(
    texts: pa.RecordBatch, id_string_cache: dict[int, pa.Array]
) -> pa.Array:
    (ids_a, closes_a, offsets_a), (ids_b, closes_b, offsets_b) = _get_token_arrays(
        texts, "a"
    ), _get_token_arrays(texts, "b")
    group_sizes = np.diff(
        [np.flatnonzero(closes_a), np.flatnonzero(closes_b)], prepend=-1
    ).T
    is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
    lookup_indices = np.empty(len(is_a), np.int32)
    lookup_indices[is_a], lookup_indices[~is_a] = (
        3 * ids_a + closes_a,
        3 * ids_b + 2 * closes_b,
    )
    num_bits = int(lookup_indices.max(initial=0) // 3).bit_length()
    if num_bits not in id_string_cache:
        id_string_cache[num_bits] = _build_id_strings(num_bits)
    data, byte_offsets = flatten_bytes(id_string_cache[num_bits].take(lookup_indices))
    return pc.ascii_rtrim(
        to_binary_array(data, byte_offsets[offsets_a + offsets_b]).cast(pa.string()),
        ";",
    )
