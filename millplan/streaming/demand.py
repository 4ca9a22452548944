"""Streaming queries over component lines, schedule slots and component changes.

These results must include late data however late it arrives, so none of the streams uses a watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import total
from millplan.functions.times import SECONDS_PER_HOUR, period_start, seconds_between
from millplan.operators.demand import DEMAND_KEY, filter_demand_lines, line_pending
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import union_by_name
from millplan.session import task_count
from millplan.storage.batches import BatchLog
from millplan.storage.filesystem import exists
from millplan.streaming.runner import (
    consume_batch,
    run_foreach_batch,
    create_empty_like,
    upsert_into_table,
)

SHIFT_HOURS, FIRST_SHIFT_HOUR = 8, 6
LATE_AFTER_HOURS = 24

_SLOT_JOIN_KEY = ("machine", "order_id")
_LINE_VALUE_COLUMNS = ("material_id", "item_no", "required_qty")


def maintain_pending_demand(components: DataFrame, folder: str) -> DataFrame:
    """Maintain the pending quantity and line count per order, material and description."""
    grouped_lines = filter_demand_lines(components).groupBy(*DEMAND_KEY)
    totals_df = grouped_lines.agg(
        total(line_pending()).alias("pending_qty"), F.count("*").alias("line_count")
    )
    # Totals never decrease, so a row that has passed this filter never needs to be retracted.
    return upsert_into_table(
        totals_df.filter(F.col("pending_qty") > 0), folder, DEMAND_KEY
    )


def maintain_dated_lines(
    components: DataFrame, schedules: DataFrame, folder: str, num_salts: int
) -> DataFrame:
    """Join each component line to every dated slot with the same machine and order, regardless of arrival order.

    Rows never expire, so they are buffered in the ``arrivals`` table rather than individually in a state store.
    A match is appended to ``pairs`` by the batch that contains the later of its two rows. Spark cannot estimate
    the join fan-out per order, so lines are salted across ``num_salts`` keys and slots are replicated to each.
    """
    spark = components.sparkSession
    if exists(spark, f"{folder}/table"):
        raise FileExistsError(
            f"{folder} keeps its waiting rows in a state store. Start anew in another folder."
        )
    arrivals_log = BatchLog(spark, f"{folder}/arrivals")
    pairs_log = BatchLog(spark, f"{folder}/pairs")
    stream_df = union_by_name(
        filter_not_null(components, "order_id")
        .filter(F.col("required_qty") > 0)
        .select(*_SLOT_JOIN_KEY, *_LINE_VALUE_COLUMNS),
        filter_not_null(schedules, "order_id", "sequenced_at").select(
            *_SLOT_JOIN_KEY, "sequenced_at"
        ),
    )
    join_keys = [*_SLOT_JOIN_KEY, "salt"]

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_log.append(batch_id, batch_df)
        previous_batch_ids = [
            committed_id
            for committed_id in arrivals_log.batches()
            if committed_id < batch_id
        ]
        new_df = arrivals_log.read([batch_id])
        all_df = arrivals_log.read([*previous_batch_ids, batch_id])
        num_partitions = task_count(
            spark,
            all_df.select(
                F.count("required_qty") + num_salts * F.count("sequenced_at")
            ).first()[0],
        )
        joined_dfs = [
            _salt_lines(new_df, num_salts)
            .repartition(num_partitions, *join_keys)
            .join(_salt_slots(all_df, num_salts), join_keys)
        ]
        if previous_batch_ids:
            new_slots_df = _salt_slots(new_df, num_salts).repartition(
                num_partitions, *join_keys
            )
            joined_dfs.append(
                _salt_lines(arrivals_log.read(previous_batch_ids), num_salts).join(
                    new_slots_df, join_keys
                )
            )
        pairs_log.append(batch_id, union_by_name(*joined_dfs).drop("salt"))

    run_foreach_batch(stream_df, folder, join_batch)
    return (
        pairs_log.read().drop("batch_no")
        if pairs_log.batches()
        else create_empty_like(stream_df)
    )


def _salt_lines(arrivals_df: DataFrame, num_salts: int) -> DataFrame:
    # Hashing the row's index in its file spreads even exact duplicates, and is deterministic across task retries.
    salt = F.pmod(
        F.xxhash64(*_LINE_VALUE_COLUMNS, "_metadata.row_index"), F.lit(num_salts)
    ).cast("int")
    return filter_not_null(arrivals_df, "required_qty").select(
        *_SLOT_JOIN_KEY, *_LINE_VALUE_COLUMNS, salt.alias("salt")
    )


def _salt_slots(arrivals_df: DataFrame, num_salts: int) -> DataFrame:
    salt = F.explode(F.lit(list(range(num_salts))))
    return filter_not_null(arrivals_df, "sequenced_at").select(
        *_SLOT_JOIN_KEY, "sequenced_at", salt.alias("salt")
    )


def maintain_shift_changes(component_changes: DataFrame, folder: str) -> DataFrame:
    """Count deduplicated changes per machine and shift, and write late-arriving ones to ``late_changes``.

    Each batch is stored as per-order counts, so that the distinct order count stays exact across batches.
    """
    spark = component_changes.sparkSession
    late_changes_log = BatchLog(spark, f"{folder}/late_changes")
    counts_log = BatchLog(spark, f"{folder}/order_counts")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            consume_batch(batch_df.persist())
            late_changes_log.append(batch_id, batch_df.filter(_is_late()))
            counts_log.append(batch_id, _count_changes_per_order(batch_df))
        finally:
            batch_df.unpersist()

    run_foreach_batch(
        component_changes.dropDuplicates(["change_id"]), folder, write_batch
    )
    counts_df = (
        counts_log.read()
        if counts_log.batches()
        else _count_changes_per_order(create_empty_like(component_changes))
    )
    return counts_df.groupBy("machine", "shift_start").agg(
        F.sum("timely").alias("change_count"),
        F.sum("removed").alias("removals"),
        F.count_distinct(F.when(F.col("timely") > 0, F.col("order_id"))).alias(
            "order_count"
        ),
        F.sum("late").alias("late_changes"),
    )


def _is_late() -> Column:
    return (
        seconds_between(F.col("changed_at"), F.col("arrived_at"))
        > LATE_AFTER_HOURS * SECONDS_PER_HOUR
    )


def _count_changes_per_order(changes: DataFrame) -> DataFrame:
    shift_start = period_start(F.col("changed_at"), SHIFT_HOURS, FIRST_SHIFT_HOUR)
    return changes.groupBy("machine", shift_start.alias("shift_start"), "order_id").agg(
        F.count_if(~_is_late()).alias("timely"),
        F.count_if(~_is_late() & F.col("removed")).alias("removed"),
        F.count_if(_is_late()).alias("late"),
    )
