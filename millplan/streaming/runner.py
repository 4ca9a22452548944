"""Helpers for running a streaming query over all available data.

Offsets and state are checkpointed in the stream's folder, so each run resumes where the previous one
stopped. Sinks write each micro-batch under its batch ID, which makes replaying a batch idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millplan.storage.batches import CoPartitionedTable
from millplan.storage.scratch import scratch_step


def _run_query(writer: DataStreamWriter, folder: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID, deleting its scratch tables after each batch."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_step(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    _run_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch_with_cleanup
        ),
        folder,
    )


def consume_batch(batch_df: DataFrame) -> None:
    """Fully evaluate a micro-batch. Spark commits a batch's state only once it is consumed, even on replay."""
    batch_df.write.format("noop").mode("append").save()


def upsert_into_table(
    aggregated_df: DataFrame, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into the folder's table, and return the table."""
    table = CoPartitionedTable(aggregated_df.sparkSession, f"{folder}/table", keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.upsert(batch_id, batch_df)
        else:
            consume_batch(batch_df)

    run_foreach_batch(aggregated_df, folder, upsert_batch, "update")
    return table.read() if table.exists() else create_empty_like(aggregated_df)


def create_empty_like(stream_df: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema, for use before any data has arrived."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)
