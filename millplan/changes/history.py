"""Stock and withdrawal history derived from stock updates and component changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.changes.merging import LINE_KEY
from millplan.functions.quantities import floor_at_zero, or_zero
from millplan.operators.demand import order_needs
from millplan.operators.filters import filter_not_null
from millplan.operators.grouping import last_per_key
from millplan.operators.joins import join_aggregated, union_by_name
from millplan.operators.sequence import (
    lead,
    has_hot_key,
    latest,
    lag,
    running_sum,
    scan,
)
from millplan.operators.supply import typed_stock

_STOCK_STATE_COLUMNS = ("on_hand_qty", "material_group", "forming_die", "thickness_mm")


def deduplicate_stock_updates(stock_updates: DataFrame) -> DataFrame:
    """Keep the update with the highest ``update_id`` for each material and export time."""
    keys = ["material_id", "exported_at"]
    snapshots = typed_stock(
        last_per_key(
            filter_not_null(stock_updates, "material_id"), keys, F.col("update_id")
        )
    )
    return snapshots.withColumn("on_hand_qty", or_zero("on_hand_qty")).select(
        *keys, *_STOCK_STATE_COLUMNS
    )


def build_stock_history(stock_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 stock history with contiguous periods per material. The current row has a null ``valid_to``."""
    keys = ["material_id"]
    exported_at = F.col("exported_at")
    state = F.struct(*_STOCK_STATE_COLUMNS)
    has_hot_material = has_hot_key(stock_updates, keys)
    with_previous = scan(
        deduplicate_stock_updates(stock_updates),
        keys,
        [exported_at],
        {"state_before": lag(state)},
        has_hot_material,
    )
    changes = with_previous.filter(~state.eqNullSafe(F.col("state_before"))).drop(
        "state_before"
    )
    periods = scan(
        changes, keys, [exported_at], {"valid_to": lead(exported_at)}, has_hot_material
    )
    return periods.select(
        *keys, exported_at.alias("valid_from"), "valid_to", *_STOCK_STATE_COLUMNS
    )


def stock_at_order_date(
    components: DataFrame, schedules: DataFrame, stock_updates: DataFrame
) -> DataFrame:
    """As-of join each dated order's demand to the latest stock snapshot at or before its planned start."""
    keys = ["material_id"]
    snapshot = F.struct("exported_at", "on_hand_qty").alias("report")
    demand = filter_not_null(order_needs(components, schedules), "sequenced_at")
    snapshots = deduplicate_stock_updates(stock_updates).select(
        *keys, F.col("exported_at").alias("sequenced_at"), snapshot
    )
    is_demand = F.isnull("report")
    has_hot_material = has_hot_key(
        union_by_name(components.select(*keys), stock_updates.select(*keys)), keys
    )
    forward_fill = {"known": latest(F.col("report"))}
    timeline = scan(
        union_by_name(demand, snapshots),
        keys,
        ["sequenced_at", is_demand],
        forward_fill,
        has_hot_material,
    )
    has_enough_stock = F.col("known.on_hand_qty") >= F.col("pending_qty")
    return timeline.filter(is_demand).select(
        "order_id",
        "material_id",
        "sequenced_at",
        "pending_qty",
        "known.*",
        has_enough_stock.alias("enough"),
    )


def compute_withdrawal_movements(
    components: DataFrame, component_changes: DataFrame
) -> DataFrame:
    """Compute each change's ``movement``: the delta in withdrawn quantity from the line's previous state."""
    changes = (
        filter_not_null(component_changes, *LINE_KEY, "material_id", "withdrawn_qty")
        .filter(~F.col("removed"))
        .select("change_id", *LINE_KEY, "material_id", "withdrawn_qty", "changed_at")
    )
    baseline = components.groupBy(*LINE_KEY).agg(
        F.max("withdrawn_qty").alias("exported_qty")
    )
    with_previous = scan(
        join_aggregated(changes.distinct(), baseline, LINE_KEY),
        LINE_KEY,
        ["changed_at", "change_id"],
        {"qty_before": lag(F.col("withdrawn_qty"))},
        has_hot_key(changes, LINE_KEY),
    )
    movement = F.col("withdrawn_qty") - or_zero(
        F.coalesce("qty_before", "exported_qty")
    )
    return with_previous.select("material_id", "changed_at", movement.alias("movement"))


def daily_withdrawals(movements: DataFrame) -> DataFrame:
    """Sum the issued and returned quantities per material and day."""
    movement = F.col("movement")
    return movements.groupBy(
        "material_id", F.col("changed_at").cast("date").alias("work_date")
    ).agg(
        F.count("*").alias("change_count"),
        F.sum(floor_at_zero(movement)).alias("issued_qty"),
        F.sum(floor_at_zero(-movement)).alias("returned_qty"),
    )


def reconcile_stock(stock_updates: DataFrame, movements: DataFrame) -> DataFrame:
    """Reconcile the change between consecutive parseable stock snapshots with the withdrawals in that period.

    Snapshots and movements are unioned into one timeline, so a period's withdrawals are a difference of running totals.
    A movement with the same timestamp as a snapshot belongs to the period ending at that snapshot.
    """
    keys = ["material_id"]
    is_snapshot = F.isnull("movement")
    valid_updates = filter_not_null(typed_stock(stock_updates), *keys, "on_hand_qty")
    stock_levels = valid_updates.select(
        *keys, F.col("exported_at").alias("time"), "on_hand_qty", "update_id"
    )
    snapshots = last_per_key(stock_levels, [*keys, "time"], F.col("update_id"))
    running_totals = {
        "withdrawn": running_sum("movement"),
        "changes": running_sum((~is_snapshot).cast("int")),
    }
    timeline = union_by_name(
        snapshots, movements.withColumnRenamed("changed_at", "time")
    )
    snapshot_totals = scan(
        timeline, keys, ["time", is_snapshot], running_totals
    ).filter(is_snapshot)
    periods = scan(
        snapshot_totals,
        keys,
        ["time"],
        {"before": lag(F.struct("time", "on_hand_qty", *running_totals))},
    )

    withdrawn = F.col("withdrawn") - F.col("before.withdrawn")
    unexplained = F.col("on_hand_qty") - F.col("before.on_hand_qty") + withdrawn
    return filter_not_null(periods, "before").select(
        *keys,
        F.col("before.time").alias("from_at"),
        F.col("time").alias("to_at"),
        F.col("before.on_hand_qty").alias("opening_qty"),
        F.col("on_hand_qty").alias("closing_qty"),
        (F.col("changes") - F.col("before.changes")).alias("change_count"),
        withdrawn.alias("withdrawn_qty"),
        unexplained.alias("unexplained_qty"),
        F.when(unexplained < 0, "loss")
        .when(unexplained > 0, "gain")
        .otherwise("balanced")
        .alias("finding"),
    )
