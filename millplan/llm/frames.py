"""DataFrame helpers shared by the operators."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.llm.tasks import SLICE_BYTES
from millplan.storage.scratch import materialize

BROADCAST_SETTING = "spark.millplan.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SCAN_ROWS_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
SCAN_ROWS = 128

# Per-row overhead in the hash table of a broadcast join, on top of the row's values.
_ROW_OVERHEAD_BYTES = 128


def fits_broadcast_limit(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def is_broadcastable(materialised_df: DataFrame, row_bytes: int) -> bool:
    """Return whether a materialised DataFrame with rows of at most ``row_bytes`` is small enough for a broadcast join."""
    return fits_broadcast_limit(
        materialised_df.sparkSession,
        materialised_df.count() * (row_bytes + _ROW_OVERHEAD_BYTES),
    )


def broadcast_if_small(materialised_df: DataFrame, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame :func:`is_broadcastable`; otherwise leave it to be shuffled."""
    return (
        F.broadcast(materialised_df)
        if is_broadcastable(materialised_df, row_bytes)
        else materialised_df
    )


def materialise_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame and delete its shuffle files immediately, unless the session configures otherwise.

    By default Spark keeps shuffle files until a later garbage collection, so disk usage accumulates across steps.
    """
    with _temporary_conf_defaults(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return materialize(df)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small Parquet scan and Arrow batches for actions in a ``with`` block. Explicit session settings take precedence.

    With long texts, Spark's default batches reach tens of megabytes. A task holds several copies of each batch, in
    its Python worker and in off-heap buffers, none of which Spark tracks or can spill.
    """
    return _temporary_conf_defaults(
        spark,
        {BATCH_BYTES_SETTING: str(SLICE_BYTES), SCAN_ROWS_SETTING: str(SCAN_ROWS)},
    )


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(column, F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, for use as a key where ids may be null or duplicated."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
