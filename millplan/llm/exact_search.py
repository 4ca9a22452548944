"""Exact top-k inner product search, using a dual cover tree whose top level is distributed across the cluster.

Queries and data are indexed together: each row is assigned to the nearest of a set of well-separated centres,
and each centre's cell is split into blocks of bounded size. Each query first searches one block of its own
cell. A cell's queries are then routed only to cells whose score upper bound reaches the lowest k-th score
among those queries. Within a block, the same pruning continues down the query and data cover trees.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from millplan.llm.cover_tree import (
    NO_SCORE,
    Ball,
    DualTreeSearch,
    farthest_first_traversal,
    positions,
    score_upper_bound,
)
from millplan.llm.vectors import (
    sample_vectors,
    to_matrix,
    deduplicate_vectors,
    search_blocks,
)
from millplan.session import register_pickle_by_value
from millplan.storage.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_ROWS = 8192
MAX_CELLS = 512

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint, wide_score string"
_BLOCK_KEY = ("cell", "part")


def quantise(embedding: Column | str, scale: int = 256) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. The results are doubles, as they may overflow a bigint."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # Doubles of magnitude 2**52 or more are already integers.
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(embedding, quantise_component)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query, excluding its own id.

    Both inputs need a ``vec_id`` and an ``embedding`` of integers of any magnitude; fractional values are floored,
    and other columns are ignored. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact
    ``score``. Ties are broken by the lowest id. Scores that overflow a bigint are still ranked exactly: ``score``
    is null, and ``wide_score``, which is otherwise null, holds the value as a decimal string.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep the
    vector that sorts first. Empty and zero vectors score 0. The result is empty if there are no queries or no
    vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _prepare_quantised_vectors(queries)
    vectors = _prepare_quantised_vectors(vectors)
    count, dims = vectors.agg(
        F.approx_count_distinct("vec_id"), F.max(F.size("vector"))
    ).first()
    if not count:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _HITS_SCHEMA), k)

    sample = positions(to_matrix(sample_vectors(vectors, count)["vector"], dims))
    steps = islice(
        farthest_first_traversal(sample, 0), min(2 * count // block_rows + 1, MAX_CELLS)
    )
    centres = sample[[centre for centre, _, _ in steps]]
    data_df = _assign_cells(deduplicate_vectors(vectors), centres)
    # Truncate queries to the data's dimension, as extra components do not affect the score.
    query_df = _assign_cells(
        deduplicate_vectors(queries).withColumn("vector", F.slice("vector", 1, dims)),
        centres,
    )
    data_cells = _compute_cell_bounds(
        data_df, centres, F.ceil(F.count("*") / block_rows)
    )
    num_blocks = F.lit(
        [
            data_cells[cell][1] if cell in data_cells else 1
            for cell in range(len(centres))
        ]
    )[F.col("cell")]
    data_df, query_df = (
        df.withColumn("part", F.pmod(F.xxhash64("vec_id"), num_blocks))
        for df in (data_df, query_df)
    )

    first_pass_hits_df = materialize(
        _search_cells(query_df.withColumn("floor", F.lit(NO_SCORE)), data_df, dims, k)
    )
    approx_score = F.coalesce(
        *(F.col(name).cast("double") for name in ("score", "wide_score"))
    )
    kth_scores_df = first_pass_hits_df.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min(approx_score)).alias("floor")
    )
    with_thresholds_df = query_df.join(kth_scores_df, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(NO_SCORE))
    )
    query_df = materialize(with_thresholds_df)

    cell_pairs_df = _find_candidate_cell_pairs(
        query_df, _compute_cell_bounds(query_df, centres, F.min("floor")), data_cells
    )
    routed_df = query_df.withColumnsRenamed({"cell": "home", "part": "home_part"}).join(
        F.broadcast(cell_pairs_df), "home"
    )
    exploded_df = routed_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), (num_blocks - 1).cast("bigint")))
    )
    second_pass_hits_df = _search_cells(
        exploded_df.filter("cell != home OR part != home_part"), data_df, dims, k
    )
    return _rank_top_k(first_pass_hits_df.unionByName(second_pass_hits_df), k)


def _prepare_quantised_vectors(df: DataFrame) -> DataFrame:
    is_integral = isinstance(
        df.select("embedding").schema[0].dataType.elementType, IntegralType
    )
    vector = (
        F.col("embedding").cast("array<bigint>")
        if is_integral
        else quantise("embedding", 1)
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query. ``wide_score`` values compare by sign and length, then lexicographically."""
    wide_score = F.col("wide_score")
    is_negative = wide_score.startswith("-")
    signed_length = F.zeroifnull(
        F.when(is_negative, -1).otherwise(1) * F.length(wide_score)
    )
    sort_columns = [
        signed_length.desc(),
        F.desc("score"),
        F.when(~is_negative, wide_score).desc(),
        wide_score,
        "vec_id",
    ]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*sort_columns))
    return hits_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "wide_score"
    ).filter(F.col("rank") <= k)


def _assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Materialise each vector with the ``cell`` of its nearest centre, its ``distance`` to that centre and its ``norm``."""

    @F.arrow_udf("cell bigint, distance double, norm double")
    def find_nearest_centre(vector_array: pa.Array) -> pa.Array:
        points = positions(to_matrix(vector_array, centres.shape[1]))
        cells = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        distances = np.linalg.norm(points - centres[cells], axis=1)
        norms = np.linalg.norm(points, axis=1)
        return pa.StructArray.from_arrays(
            [cells, distances, norms], ["cell", "distance", "norm"]
        )

    return materialize(
        vectors.withColumn("located", find_nearest_centre("vector")).select(
            "vec_id", "vector", "located.*"
        )
    )


def _compute_cell_bounds(
    assigned_df: DataFrame, centres: np.ndarray, agg_expr: Column
) -> dict[int, tuple[Ball, int]]:
    """Return the bounding ball and ``agg_expr`` value of each non-empty cell. Collects at most ``MAX_CELLS`` rows."""
    cell_stats = (
        assigned_df.groupBy("cell")
        .agg(F.max("distance"), F.max("norm"), agg_expr)
        .collect()
    )
    return {
        cell: (Ball(centres[cell], radius, max_norm), value)
        for cell, radius, max_norm, value in cell_stats
    }


def _find_candidate_cell_pairs(
    query_df: DataFrame,
    query_cells: dict[int, tuple[Ball, int]],
    data_cells: dict[int, tuple[Ball, int]],
) -> DataFrame:
    """Return the pairs of query cell (``home``) and data ``cell`` that survive pruning, at most ``MAX_CELLS`` squared."""
    candidates = [
        (
            query_cell,
            [
                cell
                for cell, (data_ball, _) in data_cells.items()
                if score_upper_bound(query_ball, data_ball) >= min_threshold
            ],
        )
        for query_cell, (query_ball, min_threshold) in query_cells.items()
    ]
    schema = pa.schema({"home": pa.int64(), "cells": pa.list_(pa.int64())})
    table = pa.Table.from_pylist(
        [
            {"home": query_cell, "cells": cell_ids}
            for query_cell, cell_ids in candidates
        ],
        schema,
    )
    return query_df.sparkSession.createDataFrame(table).select(
        "home", F.explode("cells").alias("cell")
    )


def _search_cells(
    query_df: DataFrame, data_df: DataFrame, dims: int, k: int
) -> DataFrame:
    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        thresholds = queries["floor"].to_numpy()
        searcher = DualTreeSearch(
            query_ids, to_matrix(queries["vector"], dims), thresholds, k
        )
        *id_arrays, scores = searcher.run(
            block["vec_id"].to_numpy(), to_matrix(block["vector"], dims)
        )
        fits_int64 = (scores >= -(2**63)) & (scores <= 2**63 - 1)
        int64_scores = pa.array(
            np.where(fits_int64, scores, 0).astype(np.int64), mask=~fits_int64
        )
        wide_scores = pa.array(
            [None if fits else str(score) for fits, score in zip(fits_int64, scores)],
            pa.string(),
        )
        return pa.table(
            [*id_arrays, int64_scores, wide_scores],
            ["query_id", "vec_id", "score", "wide_score"],
        )

    required_columns = [*_BLOCK_KEY, "vec_id", "vector"]
    return search_blocks(
        query_df.select(*required_columns, "floor"),
        data_df.select(*required_columns),
        _BLOCK_KEY,
        search_block,
        _HITS_SCHEMA,
    )
