"""Shared helpers for the two vector search operators. Shorter vectors are treated as zero-padded."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from millplan.llm.frames import broadcast_if_small
from millplan.session import parallelism, register_pickle_by_value
from millplan.storage.scratch import materialize

register_pickle_by_value(__name__)

SAMPLE_SIZE = 4096
QUERIES_PER_TURN = 8192


def squared_norm(vector: Column | str = "vector") -> Column:
    """Return the squared L2 norm as a double: null if the vector is or contains null, NaN if it contains NaN."""
    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def filter_valid_vectors(
    df: DataFrame, element_type: str, is_valid_norm: Callable[[Column], Column]
) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as ``vector`` for rows with a non-null id and a valid squared norm."""
    typed = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )
    return typed.filter(F.col("vec_id").isNotNull() & is_valid_norm(squared_norm()))


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the vector that sorts first."""
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def sample_vectors(vectors: DataFrame, ids: int, size: int = SAMPLE_SIZE) -> pa.Table:
    """Sample up to ``size`` rows by hash, prefiltering map-side. ``ids`` is the approximate id count."""
    prefiltered = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(ids // (2 * size), 1))) == 0
    )
    return prefiltered.orderBy(F.xxhash64("vec_id"), "vector").limit(size).toArrow()


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert a column of vectors to a zero-padded matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy()
    padded = np.zeros((len(vectors), dims), values.dtype)
    padded[np.arange(dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return padded


def search_blocks(
    queries: DataFrame,
    data: DataFrame,
    block_keys: Sequence[str],
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the queries and the data rows by ``block_keys`` and apply ``search_fn`` to each group.

    A block with many queries is replicated, and its queries are salted to spread them across tasks.
    Blocks with no queries are not shuffled.
    """
    salt_counts = materialize(
        queries.groupBy(*block_keys).agg(
            F.ceil(F.count("*") / QUERIES_PER_TURN).alias("turns")
        )
    )
    salt_counts = broadcast_if_small(salt_counts, row_bytes=8 * (len(block_keys) + 1))
    salted_queries = queries.join(salt_counts, list(block_keys)).withColumn(
        "turn", F.pmod(F.hash("vec_id"), "turns")
    )
    replicated_data = data.join(salt_counts, list(block_keys)).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    )

    def group_by_keys(df: DataFrame) -> GroupedData:
        # Re-alias the columns to disambiguate the two sides when they come from the same table. Set the
        # partition count explicitly because Spark coalesces by size, which is a poor proxy for search cost.
        return (
            df.toDF(*df.columns)
            .repartition(parallelism(df.sparkSession), *keys)
            .groupBy(*keys)
        )

    keys = [*block_keys, "turn"]
    return (
        group_by_keys(salted_queries)
        .cogroup(group_by_keys(replicated_data))
        .applyInArrow(search_fn, schema)
    )


def top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring hits per query, breaking ties by lowest ``vec_id``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
