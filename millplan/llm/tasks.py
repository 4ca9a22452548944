"""Helpers for the operators' Python tasks, which process Arrow batches in slices to keep memory bounded."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096

Data = TypeVar("Data")
Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, build: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Return a function for tasks that lazily computes ``build(data)`` once per Python worker.

    The data is broadcast, so it must be bounded in size and use only types that executors can import.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> list[slice]:
    """Split texts or id lists into contiguous row slices. Only its first row can push a slice over ``max_bytes``."""
    sizes = (
        pc.multiply(pc.list_value_length(texts), 4)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    sizes = np.maximum(sizes.fill_null(0).to_numpy(), max_bytes // max_rows)
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < end
    ]


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches of up to roughly ``max_bytes`` of text."""
    for batch in batches:
        for row_slice in slices(batch[column], max_bytes):
            yield batch[row_slice]


def strings(texts: pa.Array) -> Iterator[str]:
    """Decode the texts lazily, treating null as empty. Invalid UTF-8, which Spark allows, becomes U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a flat array at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting a flat array at the given element offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A null text has no words.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return words.filter(is_non_empty), np.bincount(text_indices, minlength=len(texts))
