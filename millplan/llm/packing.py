"""Pack tokenised documents into training sequences of nearly equal compute cost.

With attention masked between documents, a chunk of ``n`` tokens costs a transformer layer of width ``d``
about ``24 n d^2 + 4 n^2 d`` operations. Chunks are hash-partitioned into pools. Each pool allocates the minimum
number of sequences and assigns its chunks, longest first, to the lowest-cost sequence that still has room.
"""

import heapq
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from millplan.llm.frames import text_or_empty
from millplan.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    cache_per_worker,
    iter_text_batches,
)
from millplan.llm.word_cache import WordCache
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

CAPACITY = 1024
SEPARATOR_ID = 0
MODEL_WIDTH = 768
POOL_BYTES = 2 << 20
ID_BYTES = 4

# Words that the byte-level pre-tokenizer never splits. Limited to Latin, Greek and Cyrillic letters,
# which are classified as letters in every Unicode version.
_PLAIN_WORD = re.compile(f" ?[{''.join(filter(str.isalpha, map(chr, range(0x500))))}]*")
# Byte-to-character mapping of a byte-level vocabulary: printable bytes map to themselves, the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_PIECE_SCHEMA = "doc_id bigint, row_hash bigint, repeat bigint, start bigint, doc_tokens bigint, ids binary"
_PACKED_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = CAPACITY,
    separator_id: int = SEPARATOR_ID,
    model_width: int = MODEL_WIDTH,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per chunk, with its position in its document and its sequence, its ``cost`` and its ``ids``.

    A document is encoded as its token ids followed by ``separator_id``, so null or empty text gives only that id.
    Each id is stored in exactly one chunk, as a little-endian unsigned 32-bit integer. A document is split when it
    exceeds ``capacity`` or when no sequence has room for it. Each pool holds about ``pool_bytes`` of text
    and produces less than one sequence's worth of padding.

    Rows with null or duplicate ids are packed normally, once per occurrence. Ties are broken by the lowest
    document id and the lowest sequence id. Empty input gives empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_pools = total_bytes // pool_bytes + 1
    cost_fn = partial(attention_cost, model_width=model_width)

    def pack_pool(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("doc_id", "row_hash", "start")]
        )
        lengths = (pc.binary_length(chunks["ids"]).to_numpy() // ID_BYTES).tolist()
        chunk_idx, chunk_offset, length, sequence_idx, sequence_offset = np.array(
            balance(lengths, capacity, cost_fn)
        ).T
        id_buffers = chunks["ids"].to_pylist()
        byte_ranges = zip(
            chunk_idx, chunk_offset * ID_BYTES, (chunk_offset + length) * ID_BYTES
        )
        return pa.table(
            {
                "doc_id": chunks["doc_id"].take(chunk_idx),
                "start": chunks["start"].to_numpy()[chunk_idx] + chunk_offset,
                "length": length,
                "doc_tokens": chunks["doc_tokens"].take(chunk_idx),
                "sequence_id": sequence_idx * num_pools + chunks["pool"][0].as_py(),
                "offset": sequence_offset,
                "cost": cost_fn(length),
                "ids": pa.array(
                    [id_buffers[idx][start:end] for idx, start, end in byte_ranges],
                    pa.binary(),
                ),
            }
        )

    pool_id = F.pmod(F.xxhash64("row_hash", "repeat", "start"), F.lit(num_pools))
    pooled_chunks = _split_documents(
        texts, tokenizer_json, capacity, separator_id
    ).withColumn("pool", pool_id)
    return pooled_chunks.groupBy("pool").applyInArrow(pack_pool, _PACKED_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, capacity: int = CAPACITY, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``lengths`` of its chunks for the attention mask.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        concatenated_ids,
        (padded_length * ID_BYTES).cast("int"),
        F.lit(padding_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        "cost",
        F.col("pieces.length").alias("lengths"),
        padded_ids.alias("ids"),
    )


def attention_cost(
    length: int | np.ndarray, model_width: int = MODEL_WIDTH
) -> float | np.ndarray:
    """Return the compute cost of a chunk, in units of one token's non-attention cost."""
    return length + length * length / (6 * model_width)


def balance(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float]
) -> list[tuple[int, int, int, int, int]]:
    """Assign chunks to the fewest sequences, as (chunk index, chunk offset, length, sequence index, sequence offset).

    A chunk that fits nowhere fills the sequence with the most free space, and the remainder is requeued by its own
    length. Lengths never increase, so a sequence with room for one chunk has room for any later one until it is used.
    """
    queue = sorted((-length, chunk_idx, 0) for chunk_idx, length in enumerate(lengths))
    fill_heap = [
        (0, 0.0, sequence_idx) for sequence_idx in range(-(-sum(lengths) // capacity))
    ]
    cost_heap, assignments = [], []
    while queue:
        neg_length, chunk_idx, chunk_offset = heapq.heappop(queue)
        length = -neg_length
        while fill_heap and fill_heap[0][0] + length <= capacity:
            used_tokens, total_cost, sequence_idx = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (total_cost, sequence_idx, used_tokens))
        if cost_heap:
            total_cost, sequence_idx, used_tokens = heapq.heappop(cost_heap)
        else:
            used_tokens, total_cost, sequence_idx = heapq.heappop(fill_heap)
            length = capacity - used_tokens
            heapq.heappush(
                queue, (neg_length + length, chunk_idx, chunk_offset + length)
            )
        assignments.append((chunk_idx, chunk_offset, length, sequence_idx, used_tokens))
        heapq.heappush(
            fill_heap,
            (used_tokens + length, total_cost + cost_fn(length), sequence_idx),
        )
    return assignments


def make_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Return a function that encodes a short text as token ids, without special tokens.

    For a single word, a tokenizer spends most of its time pre-tokenizing and tracking offsets. Plain words are
    therefore passed directly to the tokenizer's model when the earlier steps would only apply the byte-level mapping.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize
    can_use_fast_path = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and not pre_tokenizer.add_prefix_space
        and not any(
            _PLAIN_WORD.fullmatch(added_token.content)
            for added_token in tokenizer.get_added_tokens_decoder().values()
        )
    )

    def encode(word: str) -> list[int]:
        if can_use_fast_path and word and _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in tokenize(
                    word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                )
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return encode


def _build_cached_tokenizer(tokenizer_json: str) -> WordCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCache(partial(map, make_word_encoder(tokenizer)))


def _split_documents(
    texts: DataFrame, tokenizer_json: str, capacity: int, separator_id: int
) -> DataFrame:
    """Tokenise documents into chunks of up to ``capacity`` ids. Duplicates are numbered to spread them across pools."""
    get_tokenizer = cache_per_worker(
        texts.sparkSession, _build_cached_tokenizer, tokenizer_json
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_counts = Counter()
        for batch in iter_text_batches(batches):
            repeat_indices = []
            for row_hash in batch["row_hash"].to_pylist():
                repeat_indices.append(seen_counts[row_hash])
                seen_counts[row_hash] += 1
            ids, offsets = get_tokenizer().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], separator_id).astype("<u4")
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = (
                np.arange(len(doc_idx)) - sizes_to_offsets(chunk_counts)[doc_idx]
            ) * capacity
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "row_hash": batch["row_hash"].take(doc_idx),
                    "repeat": np.array(repeat_indices)[doc_idx],
                    "start": starts,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(
                        ids,
                        sizes_to_offsets(
                            np.minimum(doc_tokens[doc_idx] - starts, capacity)
                        ),
                    ),
                }
            )

    return texts.withColumn("row_hash", F.xxhash64("doc_id", "text")).mapInArrow(
        tokenize_and_chunk, _PIECE_SCHEMA
    )
