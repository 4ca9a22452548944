"""Hash-partition whole texts into buckets of a few megabytes, for jobs that look up every word in a sharded table.

One row per word would make the shuffles many times larger than the corpus. Instead, a bucket sends one compressed
block to each shard and receives one back. A text's bucket (the ``lot`` column) depends only on its row, and buckets
are always unpacked in the same order, so positions within a bucket are stable across tasks and retries.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from millplan.llm.frames import text_or_empty
from millplan.llm.tasks import sizes_to_offsets, strings
from millplan.session import parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

BUCKET_BYTES = 8 << 20

# Memory overhead per row in a task, excluding the text itself.
_ROW_BYTES = 128
_COPIES_PER_RUN = 10_000


@dataclass(frozen=True)
class TextBuckets:
    """Rows grouped by the bucket id ``lot``, which ranges from 0 to ``count - 1``."""

    count: int
    groups: GroupedData


def bucket_texts(
    texts: DataFrame, preprocess: Callable[[str], bytes], lot_bytes: int = BUCKET_BYTES
) -> TextBuckets:
    """Preprocess, compress and bucket rows of ``key`` and ``text``. Null text is treated as empty.

    Duplicate rows are merged into one with a ``copies`` count, before the shuffle where possible.
    """

    def compress_and_deduplicate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = ZstdCompressor()
        row_counts = Counter()
        buffered_bytes = 0
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), strings(batch["text"])):
                row = key, compressor.compress(preprocess(text))
                row_counts[row] += 1
                buffered_bytes += (
                    len(row[1]) + _ROW_BYTES if row_counts[row] == 1 else 0
                )
                if buffered_bytes > lot_bytes:
                    yield _build_counted_batch(row_counts, batch["key"].type)
                    row_counts, buffered_bytes = Counter(), 0
        if row_counts:
            yield _build_counted_batch(row_counts, batch["key"].type)

    total_bytes = (
        texts.agg(F.sum(F.octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
    )
    num_buckets = max(total_bytes // lot_bytes + 1, parallelism(texts.sparkSession))
    compressed = texts.mapInArrow(
        compress_and_deduplicate,
        f"key {dict(texts.dtypes)['key']}, packed binary, copies bigint",
    )
    bucketed = _repartition_by_key(
        compressed.withColumn(
            "lot", F.pmod(F.xxhash64("key", "packed"), F.lit(num_buckets))
        ),
        "lot",
    )
    return TextBuckets(
        num_buckets,
        bucketed.groupBy("lot", "key", "packed")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("lot"),
    )


def unpack_bucket(lot: pa.Table) -> pa.RecordBatch:
    """Return the ``key``, preprocessed ``text`` and ``copies`` of a bucket's rows, in a deterministic order."""
    lot, decompressor = (
        lot.sort_by([("key", "ascending"), ("packed", "ascending")]),
        ZstdDecompressor(),
    )
    texts = pa.array(
        map(decompressor.decompress, lot["packed"].to_pylist()), pa.large_binary()
    )
    return pa.record_batch(
        {"text": texts}
        | {name: lot[name].combine_chunks() for name in ("key", "copies")}
    )


def group_blocks_by(blocks: DataFrame, key: str) -> GroupedData:
    """Repartition and group blocks by their destination shard or bucket."""
    return _repartition_by_key(blocks, key).groupBy(key)


def pack_blocks(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress the integers between consecutive offsets into blocks, grouping bytes by significance (byte shuffle)."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    compressor = ZstdCompressor(level=1)
    blocks = [
        compressor.compress(byte_planes[:, start:end].tobytes())
        for start, end in pairwise(offsets)
    ]
    return pa.array(blocks, pa.binary())


def unpack_blocks(
    blocks: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress blocks into the values and offsets that were passed to :func:`pack_blocks`."""
    itemsize = np.dtype(dtype).itemsize
    decompress = ZstdDecompressor().decompress
    parts = [
        np.frombuffer(decompress(block), np.uint8).reshape(itemsize, -1)
        for block in blocks.to_pylist()
    ]
    byte_planes = np.concatenate([np.zeros((itemsize, 0), np.uint8), *parts], axis=1)
    return byte_planes.T.ravel().view(dtype), sizes_to_offsets(
        [part.shape[1] for part in parts]
    )


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_run_start], np.append(
        np.flatnonzero(is_run_start), len(sorted_values)
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Exploding in two steps avoids building a large array."""
    runs = df.withColumn(
        "run", F.explode(F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_RUN)))
    )
    exploded = runs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("run", F.lit(_COPIES_PER_RUN))))
    )
    return exploded.drop("copies", "run", "copy")


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    # Set the partition count explicitly: AQE would coalesce by byte size, which is a poor proxy for this workload.
    return df.repartition(parallelism(df.sparkSession), key)


def _build_counted_batch(row_counts: Counter, key_type: pa.DataType) -> pa.RecordBatch:
    keys, compressed_texts = zip(*row_counts)
    return pa.record_batch(
        {
            "key": pa.array(keys, key_type),
            "packed": compressed_texts,
            "copies": list(row_counts.values()),
        }
    )
