"""SentencePiece encoding through a sharded lookup table of distinct chunks, and decoding.

No piece spans a word boundary, so a normalized word has the same ids wherever it occurs. Each bucket of texts
deduplicates its chunks and sends them to the shards of the table. A shard encodes every chunk once for the whole
corpus and responds in request order, so the ids are joined back by position. Only the model is broadcast, and
even the most frequent word is shuffled only once per bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from millplan.llm.lots import (
    BUCKET_BYTES,
    group_blocks_by,
    bucket_texts,
    unpack_bucket,
    find_runs,
    explode_copies,
)
from millplan.llm.ngrams import hash_words
from millplan.llm.piece_model import SentencePieceModel, gather_token_ids
from millplan.llm.tasks import (
    to_binary_array,
    to_list_array,
    cache_per_worker,
    slices,
    iter_text_batches,
)
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Delimiters for chunks in a request (a byte that never occurs in UTF-8) and for their ids in a response (the id -1).
_CHUNK_END = b"\xff"
_IDS_END = b"\xff" * 4


def encode_texts(
    docs: DataFrame,
    model_proto: bytes,
    begin_and_end: bool = True,
    lot_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Tokenize each row's ``text`` with a serialized SentencePiece model, returning ``doc_id`` and ``ids``.

    The ids match the ``sentencepiece`` package without sampling, so ties between merges go to the leftmost, and
    the names of control pieces are treated as plain text. A null or empty text yields only the BOS and EOS ids,
    if they are requested and the model defines them. Long texts and words are never truncated. Rows with null or
    duplicate ``doc_id`` each get their own result, empty input gives empty output, and other columns are ignored.
    """
    model = cache_per_worker(docs.sparkSession, SentencePieceModel, model_proto)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("key"), "text")
    buckets = bucket_texts(texts, lambda text: model().mark(text), lot_bytes)
    num_shards = buckets.count

    def build_requests(bucket: pa.Table) -> pa.Table:
        chunks, _ = model().chunks(unpack_bucket(bucket)["text"])
        requests = _build_shard_requests(_assign_shards(chunks.dictionary, num_shards))
        return requests.append_column("lot", pa.repeat(bucket["lot"][0], len(requests)))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model())
        for batch in iter_text_batches(batches, "chunks"):
            yield batch.select(["lot", "shard"]).append_column(
                "ids", table.answer(batch["chunks"].to_pylist())
            )

    def join_responses(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        rows = unpack_bucket(bucket)
        chunks, starts = model().chunks(rows["text"])
        positions = np.argsort(
            _assign_shards(chunks.dictionary, num_shards)["code"].to_numpy()
        )
        ids, offsets = gather_token_ids(
            _unpack_responses(responses), positions[chunks.indices.to_numpy()], starts
        )
        if begin_and_end:
            ids, offsets = _add_bos_eos(ids, offsets, model().begin_id, model().end_id)
        return pa.table(
            {
                "doc_id": rows["key"],
                "ids": to_list_array(ids, offsets),
                "copies": rows["copies"],
            }
        )

    requests = buckets.groups.applyInArrow(
        build_requests, "shard bigint, chunks binary, lot bigint"
    )
    responses = group_blocks_by(requests, "shard").applyInArrow(
        encode_shard, "lot bigint, shard bigint, ids binary"
    )
    cogrouped = buckets.groups.cogroup(group_blocks_by(responses, "lot"))
    return explode_copies(
        cogrouped.applyInArrow(
            join_responses, "doc_id bigint, ids array<int>, copies bigint"
        )
    )


def decode_ids(encoded: DataFrame, model_proto: bytes) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Control ids, null ids and null lists produce no text. An out-of-vocabulary id decodes as the unknown piece,
    and each byte piece that is not part of a valid character decodes as U+FFFD.
    """
    model = cache_per_worker(encoded.sparkSession, SentencePieceModel, model_proto)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        # Release unused memory: this worker may have unpacked buckets earlier and now runs alongside one that does.
        pa.default_memory_pool().release_unused()
        parts = [
            model().decode(id_lists[rows])
            for rows in slices(id_lists, max_bytes=1 << 20)
        ]
        return pa.chunked_array(parts, pa.string()).combine_chunks()

    return encoded.withColumn("decoded", decode("ids"))


class ChunkTable:
    """One shard of the lookup table, which caches the token ids of each distinct chunk requested from it."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._ids: dict[bytes, bytes] = {}

    def answer(self, requests: Iterable[bytes]) -> pa.Array:
        """Return a block of token ids for each block of distinct chunks, preserving order."""
        compressor = ZstdCompressor()
        decompressor = ZstdDecompressor()
        blocks = []
        for request in requests:
            chunks = decompressor.decompress(request).split(_CHUNK_END)
            uncached = [chunk for chunk in chunks if chunk not in self._ids]
            self._ids.update(zip(uncached, self._model.segment(uncached)))
            blocks.append(
                compressor.compress(
                    _IDS_END.join(map(self._ids.get, chunks)) + _IDS_END
                )
            )
        return pa.array(blocks, pa.binary())


def _assign_shards(distinct_chunks: pa.Array, num_shards: int) -> pa.Table:
    """Return a bucket's distinct chunks in request order, each with its ``shard`` and dictionary ``code``."""
    shard_ids = (hash_words(distinct_chunks) % np.uint64(num_shards)).astype(np.int64)
    assignments = pa.table(
        {
            "shard": shard_ids,
            "chunk": distinct_chunks,
            "code": np.arange(len(distinct_chunks)),
        }
    )
    return assignments.sort_by([("shard", "ascending"), ("chunk", "ascending")])


def _build_shard_requests(assignments: pa.Table) -> pa.Table:
    shards, offsets = find_runs(assignments["shard"].to_numpy())
    chunks = assignments["chunk"].to_numpy()
    compressor = ZstdCompressor()
    blocks = [
        compressor.compress(_CHUNK_END.join(chunks[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table({"shard": shards, "chunks": pa.array(blocks, pa.binary())})


def _unpack_responses(responses: pa.Table) -> pa.Array:
    """Return the token ids of each chunk that a bucket requested, in request order."""
    blocks = map(
        ZstdDecompressor().decompress, responses.sort_by("shard")["ids"].to_pylist()
    )
    ids = np.frombuffer(b"".join(blocks), np.int32)
    ends = np.flatnonzero(ids < 0)
    return to_binary_array(ids[ids >= 0], np.append(0, ends - np.arange(len(ends))))


def _add_bos_eos(
    ids: np.ndarray, offsets: np.ndarray, bos_id: int, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    for boundaries, special_id in ((slice(None, -1), bos_id), (slice(1, None), eos_id)):
        if special_id >= 0:
            ids = np.insert(ids, offsets[boundaries], special_id)
            offsets = offsets + np.arange(len(offsets))
    return ids, offsets
