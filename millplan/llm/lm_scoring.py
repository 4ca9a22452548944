"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, without pruning. The filter is broadcast if it fits the session's
broadcast limit. Otherwise it stays sharded and the lookups are shuffled to it, which gives the same scores.
An exact add-one unigram score is also returned as a baseline.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millplan.llm.count_filter import (
    BLOCK_SCHEMA,
    CountFilter,
    blocks,
    broadcast_filter,
    build_shard,
    build_shards,
    argsort_by_shard,
    merge_block_counts,
    unpack_blocks,
)
from millplan.llm.frames import (
    fits_broadcast_limit,
    use_small_batches,
    materialise_with_shuffle_cleanup,
    text_or_empty,
)
from millplan.llm.lots import explode_copies
from millplan.llm.ngrams import (
    SUCCESSOR_BITS,
    ShardLayout,
    FilterLookups,
    Tokens,
    factorize,
    hash_words,
)
from millplan.llm.tasks import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    cache_per_worker,
    flatten_bytes,
    iter_text_batches,
)
from millplan.session import parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

NGRAM_ORDER = 2
GRAMS_PER_SHARD = 1_000_000
BUCKET_BYTES = 8 << 20
# Exact counts are broadcast for short words with a relative frequency of at least 1 / MAX_COMMON_WORDS,
# so at most that many words qualify.
MAX_COMMON_WORDS = 2_000_000
MAX_COMMON_WORD_LENGTH = 24

# Scoring needs about 40x the batch size in memory, on a worker that also holds the entire filter.
_SCORING_BATCH_BYTES = 1 << 20
_BUCKET_SORT_KEYS = [("doc_id", "ascending"), ("text", "ascending")]
_PARTIAL_SCHEMA = "doc_id bigint, n_tokens bigint, score double, known bigint, log_counts double, rare array<string>, copies bigint"
_Scorer = Callable[[pa.Array, Tokens, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model: the materialized filter and vocabulary tables, and their dimensions."""

    layout: ShardLayout
    shards: DataFrame
    """The count filter, with one row per ``shard`` and its 64-bit ``words``."""
    vocabulary: DataFrame
    """One row per ``word``, with its exact ``count``."""


def fit_ngrams(
    docs: DataFrame, order: int = NGRAM_ORDER, grams_per_shard: int = GRAMS_PER_SHARD
) -> NgramModel:
    """Count the n-grams up to ``order`` in the full ``text`` of every row, including duplicate rows.

    Each text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or empty
    text has only the end token. A model fitted on empty input assigns probability 1 to every token.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    texts = docs.select("text")
    word_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    vocabulary = _materialize_in_small_batches(
        word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    layout = ShardLayout(
        order,
        num_tokens,
        vocab_size,
        (vocab_size + (order - 1) * num_tokens) // grams_per_shard + 1,
    )

    def build_successor_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, "keys"):
            histories, successor_counts = merge_block_counts([batch])
            shards, keys = layout.place_histories(histories)
            yield blocks(shards, keys=keys, counts=successor_counts)

    by_shard = _build_ngram_blocks(texts, vocabulary, layout).groupBy("shard")
    ngram_shards = _materialize_in_small_batches(
        by_shard.applyInArrow(_build_ngram_shard, f"{BLOCK_SCHEMA}, words binary")
    )
    successor_blocks = ngram_shards.select("keys", "counts").mapInArrow(
        build_successor_blocks, BLOCK_SCHEMA
    )
    history_shards = _materialize_in_small_batches(build_shards(successor_blocks))
    return NgramModel(
        layout,
        ngram_shards.select("shard", "words").unionByName(history_shards),
        vocabulary,
    )


def score_texts(
    docs: DataFrame, model: NgramModel, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

    ``score`` comes from the smoothed n-gram model. ``base_score`` sums ``log10((c + 1) / (N + V + 1))`` over the
    tokens, where ``c`` is the exact count, ``N`` the number of training tokens and ``V`` the vocabulary size.

    Texts are never truncated, and null text is treated as empty. Rows with null or duplicate ids are scored
    independently. Empty input gives empty output, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    filter_bytes = model.shards.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    score_fn = (
        _score_by_broadcast
        if fits_broadcast_limit(docs.sparkSession, filter_bytes)
        else _score_by_shuffle
    )
    partial_scores = score_fn(texts, model, _make_scorer(model, common_words))
    partial_scores = _materialize_in_small_batches(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_by_row = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
    )
    rare_totals = rare_by_row.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
    )
    log_total = float(np.log10(model.layout.tokens + model.layout.distinct_tokens + 1))
    return explode_copies(
        partial_scores.drop("rare").join(rare_totals, "row", "left")
    ).select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        (
            F.col("log_counts")
            + F.zeroifnull("rare_log_counts")
            - F.col("n_tokens") * log_total
        ).alias("base_score"),
        "score",
    )


def _materialize_in_small_batches(rows: DataFrame) -> DataFrame:
    with use_small_batches(rows.sparkSession):
        return materialise_with_shuffle_cleanup(rows)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        tokens = Tokens(batch["text"])
        yield pa.record_batch(
            {"word": tokens.words, "count": np.bincount(tokens.codes)}
        )


def _build_ngram_blocks(
    texts: DataFrame, vocabulary: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Build count blocks for all n-grams, pre-aggregated within each batch of texts."""

    def build_unigram_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_words(batch["word"])
            shards, keys = layout.place_grams(hashes, np.zeros_like(hashes))
            yield blocks(shards, keys=keys, counts=batch["count"].to_numpy())

    def build_higher_order_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            tokens = Tokens(batch["text"])
            for _, hashes, histories in tokens.longer_grams(
                hash_words(tokens.words), layout.order
            ):
                unique_hashes, indices, codes = factorize(hashes)
                shards, keys = layout.place_grams(unique_hashes, histories[indices])
                yield blocks(shards, keys=keys, counts=np.bincount(codes))

    return vocabulary.mapInArrow(build_unigram_blocks, BLOCK_SCHEMA).unionByName(
        texts.mapInArrow(build_higher_order_blocks, BLOCK_SCHEMA)
    )


def _build_ngram_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a shard's filter ``words``, plus a block counting each history's distinct successors in that shard."""
    keys, counts = merge_block_counts(batches)
    histories, successor_counts = np.unique(keys >> SUCCESSOR_BITS, return_counts=True)
    columns = {
        "keys": histories,
        "counts": successor_counts,
        "words": build_shard(keys, counts),
    }
    yield pa.record_batch(
        {"shard": [key[0].as_py()]}
        | {name: [values.tobytes()] for name, values in columns.items()}
    )


class _CommonWordCounts:
    """Exact counts, looked up by hash and verified against the word. On a collision, one word is treated as rare."""

    def __init__(self, table: pa.Table):
        hashes = [
            hash_words(batch["word"])
            for batch in table.to_batches(max_chunksize=1 << 16)
        ]
        self._hashes, self._rows = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *hashes]), return_index=True
        )
        self._table = table

    def counts(self, words: pa.Array) -> np.ndarray:
        """Return the count of each word, or 0 if it is not a common word."""
        if not len(self._table):
            return np.zeros(len(words), np.int64)
        candidates = self._table.take(
            self._rows.take(
                np.searchsorted(self._hashes, hash_words(words)), mode="clip"
            )
        )
        return pc.if_else(
            pc.equal(candidates["word"], words), candidates["count"], 0
        ).to_numpy()


def _make_scorer(model: NgramModel, common_words: int) -> _Scorer:
    """Return a function that builds partial results: the model score, common-word baseline terms and rare words."""
    is_common = F.col("count") >= model.layout.tokens / common_words
    common_vocab = model.vocabulary.filter(
        is_common & (F.octet_length("word") <= MAX_COMMON_WORD_LENGTH)
    ).toArrow()
    get_common_counts = cache_per_worker(
        model.vocabulary.sparkSession, _CommonWordCounts, common_vocab.combine_chunks()
    )

    def build_partial_scores(
        doc_ids: pa.Array, tokens: Tokens, scores: np.ndarray
    ) -> pa.RecordBatch:
        counts = get_common_counts().counts(tokens.words)[tokens.codes]
        num_known = tokens.sum_per_text(np.sign(counts))
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": tokens.lengths,
                "score": scores,
                "known": num_known,
                "log_counts": tokens.sum_per_text(np.log10(counts + 1)),
                "rare": to_list_array(
                    tokens.words.take(tokens.codes[counts == 0]),
                    sizes_to_offsets(tokens.lengths - num_known),
                ),
            }
        )

    return build_partial_scores


def _score_by_broadcast(
    texts: DataFrame, model: NgramModel, rows: _Scorer
) -> DataFrame:
    layout = model.layout
    get_filter = broadcast_filter(model.shards, layout.shards)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, max_bytes=_SCORING_BATCH_BYTES):
            tokens = Tokens(batch["text"])
            lookups = FilterLookups(tokens, layout)
            levels = get_filter().levels(lookups.shards, lookups.tags)
            scored = rows(batch["doc_id"], tokens, lookups.log_probabilities(levels))
            yield scored.append_column("copies", pa.repeat(1, len(scored)))

    return texts.mapInArrow(score_batches, _PARTIAL_SCHEMA)


def _score_by_shuffle(texts: DataFrame, model: NgramModel, rows: _Scorer) -> DataFrame:
    """Bucket the texts, shuffle each bucket's tags to their shards, and cogroup the returned levels with the bucket."""
    layout = model.layout

    def prepare_lookups(bucket: pa.Table) -> tuple[Tokens, FilterLookups]:
        tokens = Tokens(bucket["text"].combine_chunks())
        return tokens, FilterLookups(tokens, layout)

    def build_requests(bucket: pa.Table) -> pa.Table:
        _, lookups = prepare_lookups(bucket.sort_by(_BUCKET_SORT_KEYS))
        requests = pa.table(blocks(lookups.shards, tags=lookups.tags))
        return requests.append_column("lot", pa.repeat(bucket["lot"][0], len(requests)))

    def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(_BUCKET_SORT_KEYS)
        tokens, lookups = prepare_lookups(bucket)
        levels = np.empty(len(lookups.tags), np.uint8)
        levels[argsort_by_shard(lookups.shards)] = unpack_blocks(
            responses.sort_by("shard")["levels"], np.uint8
        )
        scored = rows(
            bucket["doc_id"].combine_chunks(), tokens, lookups.log_probabilities(levels)
        )
        return pa.table(scored).append_column("copies", bucket["copies"])

    buckets = _group_into_buckets(texts)
    requests = buckets.applyInArrow(
        build_requests, "shard bigint, tags binary, lot bigint"
    )
    colocated = requests.unionByName(
        model.shards, allowMissingColumns=True
    ).repartition("shard")
    responses = colocated.sortWithinPartitions("shard", "lot").mapInArrow(
        _lookup_levels, "lot bigint, shard bigint, levels binary"
    )
    return buckets.cogroup(responses.groupBy("lot")).applyInArrow(
        score_bucket, _PARTIAL_SCHEMA
    )


def _group_into_buckets(texts: DataFrame) -> GroupedData:
    """Deduplicate rows, counting their ``copies``, and group them into buckets (``lot``) by content hash.

    Duplicates are merged per batch and then per bucket, so the texts are shuffled only once.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            deduplicated = (
                pa.table(batch)
                .group_by(["doc_id", "text"], use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from deduplicated.to_batches()

    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    num_buckets = max(total_bytes // BUCKET_BYTES, parallelism(texts.sparkSession))
    preaggregated = texts.mapInArrow(
        deduplicate_batches, "doc_id bigint, text string, count_all bigint"
    )
    bucketed = preaggregated.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_buckets))
    ).repartition("lot")
    return (
        bucketed.groupBy("lot", "doc_id", "text")
        .agg(F.sum("count_all").alias("copies"))
        .groupBy("lot")
    )


def _lookup_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the levels for a stream of tag blocks. Each shard's ``words`` row must precede its tag blocks."""
    shard_cache: dict[int, np.ndarray] = {}
    for batch in iter_text_batches(batches, "tags"):
        for shard in pc.unique(batch["shard"]).to_pylist():
            shard_rows = batch.filter(pc.equal(batch["shard"], shard))
            if shard not in shard_cache:
                shard_cache = {
                    shard: unpack_blocks(shard_rows["words"], np.uint64).copy()
                }
            requests = shard_rows.filter(shard_rows["lot"].is_valid())
            tag_bytes, offsets = flatten_bytes(requests["tags"])
            tags = tag_bytes.view(np.uint32)
            count_filter = CountFilter(
                shard_cache[shard], np.array([0, len(shard_cache[shard])])
            )
            levels = count_filter.levels(np.zeros(len(tags), np.int64), tags)
            yield requests.select(["lot", "shard"]).append_column(
                "levels", to_binary_array(levels, offsets // tags.itemsize)
            )
