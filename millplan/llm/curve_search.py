"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Queries and vectors are sorted along several Hilbert curves. Each query is scored against a window of vectors
around it on each curve, and the top hits from all windows are merged. The window width is calibrated to the
smallest value that reaches the target recall on a sample of probe queries. Clustered vectors get narrow
windows, while unstructured vectors get wide windows rather than poor recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millplan.llm.hilbert import KEY_BYTES, Curves, project_to_unit_sphere
from millplan.llm.tasks import to_binary_array, to_list_array
from millplan.llm.vectors import (
    sample_vectors,
    to_matrix,
    deduplicate_vectors,
    top_k_per_query,
    search_blocks,
    squared_norm,
    filter_valid_vectors,
)
from millplan.session import parallelism, register_pickle_by_value
from millplan.storage.scratch import materialize

register_pickle_by_value(__name__)

NUM_CURVES = 8
TARGET_RECALL = 0.95
PROBE_QUERIES = 256
MIN_SEGMENT_ROWS = 1024
MAX_SEGMENT_ROWS = 16_384
QUERIES_PER_MATMUL = 128

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class CurveIndex:
    """Materialised ``queries`` and ``data``. A row's ``positions`` are the number of data rows before it on each curve."""

    queries: DataFrame
    data: DataFrame
    query_count: int
    size: int
    dims: int


def approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    curves: int = NUM_CURVES,
    probe_queries: int = PROBE_QUERIES,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours of each query by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The result has ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the ``score`` of the original vectors, summed in order as doubles. Ties are
    broken by the lowest id. The grids are fitted on a bounded sample and the window width is calibrated on
    ``probe_queries`` queries, but all rows are indexed.

    Rows with a null id, or a null, empty, zero or non-finite vector, are dropped. Duplicate ids keep the vector
    that sorts first. The result is empty if there are no queries or no vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    index = build_index(queries, vectors, curves)
    return search_windows(
        index, k, calibrate_window_radius(index, k, recall, probe_queries)
    )


def build_index(
    queries: DataFrame, vectors: DataFrame, curves: int = NUM_CURVES
) -> CurveIndex:
    """Compute the curve positions of all valid queries and vectors. The sort carries only ids and keys."""

    def prepare_vectors(df: DataFrame, is_query: bool) -> DataFrame:
        valid_df = filter_valid_vectors(
            df,
            "double",
            lambda norm_sq: norm_sq.between(5e-324, np.finfo(float).max.item()),
        )
        return deduplicate_vectors(valid_df).withColumn("is_query", F.lit(is_query))

    combined_df = materialize(
        prepare_vectors(vectors, False).unionByName(prepare_vectors(queries, True))
    )
    is_data = ~F.col("is_query")
    query_count, size, dims, max_norm = combined_df.agg(
        F.count_if("is_query"),
        F.count_if(is_data),
        F.max(F.size("vector")),
        F.sqrt(F.max(F.when(is_data, squared_norm()))),
    ).first()
    if size:
        sample = to_matrix(
            sample_vectors(combined_df.filter(is_data), size)["vector"], dims
        )
        fitted_curves = Curves.fit(project_to_unit_sphere(sample, max_norm), curves)
        indexed_df = materialize(
            combined_df.join(
                _compute_curve_positions(
                    _compute_curve_keys(combined_df, fitted_curves, dims, max_norm)
                ),
                ["vec_id", "is_query"],
            )
        )
    else:
        indexed_df = combined_df.limit(0).withColumn(
            "positions", F.array().cast("array<bigint>")
        )
    return CurveIndex(
        indexed_df.filter(~is_data),
        indexed_df.filter(is_data),
        query_count,
        size,
        dims or 0,
    )


def calibrate_window_radius(
    index: CurveIndex,
    k: int,
    recall: float = TARGET_RECALL,
    probe_queries: int = PROBE_QUERIES,
) -> int:
    """Return the window radius needed to reach ``recall`` on the probe queries, using brute force as ground truth."""
    probes = sample_vectors(index.queries, index.query_count, probe_queries)
    if not len(probes):
        return k
    probe_ids = probes["vec_id"].to_numpy()
    probe_vectors = to_matrix(probes["vector"], index.dims)
    dims = index.dims

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _select_top_k_hits(
                probe_ids,
                probe_vectors,
                batch["vec_id"].to_numpy(),
                to_matrix(batch["vector"], dims),
                k,
            )

    # Both broadcast tables have at most k rows per probe query.
    ground_truth_df = top_k_per_query(
        index.data.select("vec_id", "vector").mapInArrow(
            brute_force_search, _HITS_SCHEMA
        ),
        k,
    )
    probe_positions_df = index.data.sparkSession.createDataFrame(
        probes.select(["vec_id", "positions"])
    ).toDF("query_id", "homes")
    pairs_df = index.data.join(F.broadcast(ground_truth_df), "vec_id").join(
        F.broadcast(probe_positions_df), "query_id"
    )
    min_distance = F.array_min(
        F.zip_with("positions", "homes", lambda x, y: F.abs(x - y))
    )
    return max(
        pairs_df.agg(F.ceil(F.percentile(min_distance, recall))).first()[0] or 0, k
    )


def search_windows(index: CurveIndex, k: int, radius: int) -> DataFrame:
    """Score each query against ``radius`` rows on either side of it on every curve, and rank the merged hits.

    Each curve is split into equal-length segments, and a query is replicated to every segment its window overlaps.
    """
    width = min(2 * radius + 1, index.size)
    dims = index.dims
    segment_length = min(max(width, MIN_SEGMENT_ROWS), MAX_SEGMENT_ROWS)

    def search_segment(queries: pa.Table, segment: pa.Table) -> pa.Table:
        queries = queries.sort_by("low")
        segment = segment.sort_by("position")
        ids = segment["vec_id"].to_numpy()
        vectors = to_matrix(segment["vector"], dims)
        positions = segment["position"].to_numpy()
        hits = []
        for start in range(0, len(queries) or 1, QUERIES_PER_MATMUL):
            batch = queries.slice(start, QUERIES_PER_MATMUL)
            window_starts = batch["low"].to_numpy()[:, None]
            span = slice(
                *np.searchsorted(
                    positions,
                    [
                        window_starts.min(initial=positions[-1]),
                        window_starts.max(initial=0) + width,
                    ],
                )
            )
            in_window = (positions[span] >= window_starts) & (
                positions[span] < window_starts + width
            )
            query_arrays = batch["vec_id"].to_numpy(), to_matrix(batch["vector"], dims)
            hits.append(
                _select_top_k_hits(
                    *query_arrays, ids[span], vectors[span], k, in_window
                )
            )
        return pa.Table.from_batches(hits)

    curve_columns = (
        "vec_id",
        "vector",
        F.posexplode("positions").alias("curve", "position"),
    )
    data_df = index.data.select(*curve_columns).withColumn(
        "segment", F.expr(f"position div {segment_length}")
    )
    window_start = F.least(
        F.greatest(F.col("position") - radius, F.lit(0)), F.lit(index.size - width)
    )
    overlapping_segments = F.expr(
        f"explode(sequence(low div {segment_length}, (low + {width} - 1) div {segment_length}))"
    )
    queries = (
        index.queries.select(*curve_columns)
        .withColumn("low", window_start)
        .withColumn("segment", overlapping_segments)
    )
    return top_k_per_query(
        search_blocks(
            queries, data_df, ["curve", "segment"], search_segment, _HITS_SCHEMA
        ).distinct(),
        k,
    )


def _compute_curve_keys(
    df: DataFrame, curves: Curves, dims: int, max_norm: float
) -> DataFrame:
    @F.arrow_udf("array<binary>")
    def compute_keys(vector_array: pa.Array, is_query: pa.Array) -> pa.Array:
        vectors = to_matrix(vector_array, dims)
        scales = np.where(
            is_query.to_numpy(zero_copy_only=False),
            np.linalg.norm(vectors, axis=1),
            max_norm,
        )
        keys = curves.keys(project_to_unit_sphere(vectors, scales))
        binary_keys = to_binary_array(
            keys.ravel(), np.arange(0, keys.size + 1, KEY_BYTES)
        )
        return to_list_array(binary_keys, np.arange(len(keys) + 1) * keys.shape[1])

    return df.select(
        "vec_id",
        "is_query",
        F.posexplode(compute_keys("vector", "is_query")).alias("curve", "key"),
    )


def _compute_curve_positions(keys_df: DataFrame) -> DataFrame:
    """Range-partition the keys, and count the data rows before each key in its own and all preceding partitions."""
    sort_columns = ["key", "vec_id", "is_query"]
    partitioned_df = keys_df.repartitionByRange(
        parallelism(keys_df.sparkSession), "curve", *sort_columns
    )
    ranges_df = materialize(
        partitioned_df.withColumn("key_range", F.spark_partition_id())
    )
    is_data = (~F.col("is_query")).cast("bigint")
    # One row per curve and partition, so this is small enough to broadcast.
    sizes_df = ranges_df.groupBy("curve", "key_range").agg(F.sum(is_data).alias("size"))
    partition_offset = F.sum("size").over(
        Window.partitionBy("curve").orderBy("key_range")
    ) - F.col("size")
    local_position = (
        F.sum(is_data).over(
            Window.partitionBy("curve", "key_range").orderBy(*sort_columns)
        )
        - is_data
    )
    with_offsets_df = ranges_df.join(
        F.broadcast(sizes_df.withColumn("earlier", partition_offset)),
        ["curve", "key_range"],
    )
    grouped = with_offsets_df.withColumn(
        "position", F.col("earlier") + local_position
    ).groupBy("vec_id", "is_query")
    return grouped.agg(
        F.sort_array(F.collect_list(F.struct("curve", "position")))["position"].alias(
            "positions"
        )
    )


def _select_top_k_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    candidate_mask: np.ndarray | bool = True,
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits among the vectors allowed by ``candidate_mask``.

    Rounding in a matrix product depends on a vector's position in the matrix, so the product is only used to
    shortlist candidates. These are rescored in a fixed summation order, so that a pair gets the same score in
    every window and duplicate vectors get equal scores.
    """
    candidate_mask = candidate_mask & (query_ids[:, None] != ids)
    if len(ids) > k:
        approx_scores = np.where(candidate_mask, queries @ vectors.T, -np.inf)
        tolerance = (
            1e-11
            * np.linalg.norm(queries, axis=1)
            * np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())
        )
        candidate_mask &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    rows, columns = np.nonzero(candidate_mask)
    scores = np.zeros(len(rows))
    for dim in range(queries.shape[1]):
        scores += queries[rows, dim] * vectors[columns, dim]
    order = np.lexsort((ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": ids[columns[top_k]],
            "score": scores[top_k],
        }
    )
