"""Streaming queries over stock updates. The export time is the event time, however late an update arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millplan.changes.live import IncrementalBalance
from millplan.functions.quantities import or_zero
from millplan.functions.times import SECONDS_PER_HOUR, period_start, seconds_between
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import union_by_name
from millplan.operators.netting import coverage_status
from millplan.operators.sequence import lag, scan
from millplan.operators.supply import STRIP_GROUP, typed_stock
from millplan.storage.batches import KeyedTable
from millplan.storage.scratch import materialize
from millplan.streaming.runner import (
    run_foreach_batch,
    create_empty_like,
    upsert_into_table,
)

_READING_SORT_COLUMNS = ("exported_at", "update_id")


def maintain_balance(
    balance: IncrementalBalance,
    stock_updates: DataFrame,
    changes: DataFrame,
    folder: str,
) -> DataFrame:
    """Apply both streams to the balance. They run as one query, so the table has a single writer."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_stock_update = F.isnotnull("update_id")
        balance.apply(
            batch_df.filter(is_stock_update).select(*stock_updates.columns),
            batch_df.filter(~is_stock_update).select(*changes.columns),
        )

    balance.start()
    run_foreach_batch(union_by_name(stock_updates, changes), folder, apply_batch)
    return balance.read()


def maintain_shortage_alerts(
    stock_updates: DataFrame, balances: DataFrame, folder: str
) -> DataFrame:
    """Maintain alerts for the updates that move a material with pending demand into or out of shortage.

    A late update can create or retract an alert on a subsequent update. Each batch therefore replays a material
    from its earliest new reading, starting from the status of its last alert before that. History reads are pruned
    to the affected buckets and time range. ``balances`` is stored once as a baseline and never refreshed.
    """
    spark = balances.sparkSession
    material_key = ["material_id"]
    reading_key = [*_READING_SORT_COLUMNS, "material_id"]
    baseline_table = KeyedTable(spark, f"{folder}/baseline", material_key)
    history_table = KeyedTable(
        spark, f"{folder}/readings", reading_key, bucket_by=material_key
    )
    alerts_table = KeyedTable(
        spark, f"{folder}/alerts", reading_key, bucket_by=material_key
    )
    baseline_table.upsert(0, get_initial_statuses(balances))
    sort_key = F.struct(*_READING_SORT_COLUMNS)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        history_table.upsert(batch_id, batch_df.distinct())
        replay_starts_df = materialize(
            batch_df.groupBy(*material_key).agg(F.min(sort_key).alias("start"))
        )
        min_exported_at = F.lit(
            replay_starts_df.selectExpr("string(min(start.exported_at))").first()[0]
        ).cast("timestamp_ntz")
        recent_readings_df = history_table.read(near=replay_starts_df).filter(
            F.col("exported_at") >= min_exported_at
        )
        is_replayed = sort_key >= F.col("start")
        initial_status_df = baseline_table.read(near=replay_starts_df)
        retracted_alerts_df = None
        if alerts_table.exists():
            existing_alerts_df = alerts_table.read(near=replay_starts_df).join(
                replay_starts_df, material_key
            )
            last_status_df = (
                existing_alerts_df.filter(~is_replayed)
                .groupBy(*material_key)
                .agg(F.max_by("status", sort_key).alias("last_status"))
            )
            initial_status_df = initial_status_df.join(
                last_status_df, material_key, "left"
            ).withColumn("status", F.coalesce("last_status", "status"))
            retracted_alerts_df = existing_alerts_df.filter(is_replayed)
        replayed_df = (
            recent_readings_df.join(replay_starts_df, material_key)
            .filter(is_replayed)
            .drop("start")
        )
        alerts_table.upsert(
            batch_id,
            detect_status_changes(replayed_df, initial_status_df),
            cleared=retracted_alerts_df,
        )

    stream_df = extract_strip_readings(stock_updates)
    run_foreach_batch(stream_df, folder, update_alerts)
    return (
        alerts_table.read()
        if alerts_table.exists()
        else detect_status_changes(create_empty_like(stream_df), baseline_table.read())
    )


def extract_strip_readings(stock_updates: DataFrame) -> DataFrame:
    """Return the on-hand strip quantity of each update, or 0 if the update lists another material group."""
    on_hand_qty = or_zero(
        F.when(F.col("material_group") == STRIP_GROUP, F.col("on_hand_qty"))
    )
    updates_df = typed_stock(filter_not_null(stock_updates, "material_id"))
    return updates_df.select(
        "update_id", "material_id", "exported_at", on_hand_qty.alias("on_hand_qty")
    )


def get_initial_statuses(balances: DataFrame) -> DataFrame:
    """Return the initial ``status`` of each material with pending demand, and its ``net_flow``, which no update changes."""
    return balances.filter(F.col("pending_qty") > 0).select(
        "material_id",
        (F.col("inbound_qty") - F.col("pending_qty")).alias("net_flow"),
        coverage_status(-F.col("to_produce_qty")).alias("status"),
    )


def detect_status_changes(
    readings: DataFrame, initial_status_df: DataFrame
) -> DataFrame:
    """Return the readings that change a material's status, comparing its first reading with its initial status."""
    baseline_df = initial_status_df.select(
        "material_id", "net_flow", F.col("status").alias("first_status")
    )
    projected_balance = F.col("on_hand_qty") + F.col("net_flow")
    status_df = readings.join(baseline_df, "material_id").withColumns(
        {
            "projected_balance": projected_balance,
            "status": coverage_status(projected_balance),
        }
    )
    lagged_df = scan(
        status_df,
        ["material_id"],
        _READING_SORT_COLUMNS,
        {"status_before": lag(F.col("status"))},
    )
    changed_df = lagged_df.filter(
        F.col("status") != F.coalesce("status_before", "first_status")
    )
    return changed_df.select(
        "update_id",
        "material_id",
        "exported_at",
        "on_hand_qty",
        "projected_balance",
        "status",
    )


def maintain_update_gaps(
    stock_updates: DataFrame, folder: str, hours: int
) -> DataFrame:
    """Return the gaps longer than ``hours`` between a material's updates, or since its last update.

    Such a gap cannot fit inside a tumbling window of that length, so the state holds only the first and last
    update time per material and window. State size grows with elapsed time, not with the number of updates.
    """
    # Updates with a null material still advance event time. The struct gives them a non-null key.
    material_key = F.struct("material_id").alias("material")
    event_time = F.col("exported_at")
    aggregated_df = stock_updates.groupBy(
        material_key, period_start(event_time, hours).alias("period")
    ).agg(
        F.min(event_time).alias("first_seen_at"),
        F.max(event_time).alias("last_seen_at"),
    )
    periods_df = upsert_into_table(
        aggregated_df, folder, ["material", "period"]
    ).select("material.*", "*")

    next_seen_at = F.lead("first_seen_at").over(
        Window.partitionBy("material_id").orderBy("period")
    )
    max_event_time = periods_df.agg(F.max("last_seen_at")).scalar()
    gap_seconds = seconds_between(
        F.col("last_seen_at"), F.coalesce("next_seen_at", max_event_time)
    )
    return (
        filter_not_null(periods_df, "material_id")
        .select("material_id", "last_seen_at", next_seen_at.alias("next_seen_at"))
        .filter(gap_seconds > hours * SECONDS_PER_HOUR)
        .withColumn(
            "silent_hours", F.floor(gap_seconds / SECONDS_PER_HOUR).cast("bigint")
        )
    )
