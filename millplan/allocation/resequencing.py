"""Resequence each machine's schedule to reduce die changeovers and orders waiting for strip.

Orders are only reassigned among a machine's existing slots, so its load is unchanged. Supply stays
reserved for the orders it is pegged to. There are two steps, and neither can cause an order to wait
for strip if it was not already waiting:

1. An order whose strip arrives slightly late swaps slots with one whose strip is in stock.
2. Within each period, orders are grouped by die.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.allocation.pegging import compute_strip_arrivals
from millplan.functions.times import SECONDS_PER_HOUR, period_start, seconds_between
from millplan.operators.demand import (
    ORDER_PRIORITY,
    machine_order_dates,
    pending_demand,
)
from millplan.operators.joins import join_aggregated, union_by_name
from millplan.operators.sequence import has_hot_key, with_row_number
from millplan.operators.supply import get_forming_dies
from millplan.reports.machines import main_die
from millplan.sources.exports import Exports
from millplan.storage.scratch import materialize


def compute_strip_readiness(exports: Exports, master: DataFrame) -> DataFrame:
    """Return :func:`compute_strip_arrivals` joined with the ``forming_die`` of each order's largest strip."""
    demand_with_dies = join_aggregated(
        pending_demand(exports.components),
        get_forming_dies(exports.stock),
        ["material_id"],
        "inner",
    )
    main_dies = demand_with_dies.groupBy("order_id").agg(
        main_die().alias("forming_die")
    )
    return compute_strip_arrivals(exports, master).join(main_dies, "order_id", "left")


def resequence(
    schedules: DataFrame, readiness: DataFrame, period_hours: int, max_wait_days: int
) -> DataFrame:
    """Return one row per machine and dated order, with its old and new position and start time.

    An order is not swapped if its strip is due more than ``max_wait_days`` after its start. Orders that
    are not swapped move by less than ``period_hours``. Orders that need no strip count as covered.
    """
    has_hot_machine = has_hot_key(schedules, ["machine"])
    orders = (
        machine_order_dates(schedules)
        .join(readiness, "order_id", "left")
        .fillna({"covered": True})
    )
    orders = materialize(
        with_row_number(
            orders, "old_position", ORDER_PRIORITY, ["machine"], has_hot_machine
        )
    )

    slot = F.struct(
        F.col("old_position").alias("position"), F.col("sequenced_at").alias("start")
    )
    swapped = _swap_late_orders(
        orders.withColumn("slot", slot), period_hours, max_wait_days, has_hot_machine
    )
    resequenced = _group_by_die(materialize(swapped), period_hours, has_hot_machine)

    old_start = F.col("sequenced_at")
    new_start = F.col("slot.start")
    return resequenced.select(
        "machine",
        "order_id",
        "forming_die",
        "covered",
        "ready_at",
        "old_position",
        F.col("slot.position").alias("new_position"),
        old_start.alias("old_start"),
        new_start.alias("new_start"),
        _is_waiting_for_strip(old_start).alias("waited_before"),
        _is_waiting_for_strip(new_start).alias("waits_after"),
        (seconds_between(old_start, new_start) / SECONDS_PER_HOUR).alias("delay_hours"),
    )


def _is_late(start: Column) -> Column:
    return F.col("covered") & F.isnotnull("ready_at") & (F.col("ready_at") > start)


def _is_waiting_for_strip(start: Column) -> Column:
    return ~F.col("covered") | _is_late(start)


def _swap_late_orders(
    orders: DataFrame, period_hours: int, max_wait_days: int, maybe_hot: bool
) -> DataFrame:
    """Swap the n-th late order targeting a period with the n-th order in that period whose strip is in stock."""
    start = F.col("sequenced_at")
    ready_at = F.col("ready_at")
    is_deferrable = _is_late(start) & (
        ready_at <= start + F.make_dt_interval(days=F.lit(max_wait_days))
    )
    is_in_stock = F.col("covered") & ready_at.isNull()
    due_period = period_start(ready_at, period_hours)
    target_period = F.when(due_period == ready_at, due_period).otherwise(
        due_period + F.make_dt_interval(hours=F.lit(period_hours))
    )

    candidates = orders.filter(is_deferrable | is_in_stock).select(
        "machine",
        "slot",
        is_deferrable.alias("late"),
        F.when(is_deferrable, target_period)
        .otherwise(period_start(start, period_hours))
        .alias("period"),
    )
    pairs = (
        with_row_number(
            candidates,
            "pair_no",
            ["slot.position"],
            ["machine", "period", "late"],
            maybe_hot,
        )
        .groupBy("machine", "period", "pair_no")
        .agg(F.min("slot").alias("earlier"), F.max("slot").alias("later"))
        .filter(F.col("earlier") != F.col("later"))
    )
    swap_entries = F.explode(
        F.create_map("earlier.position", "later", "later.position", "earlier")
    )
    slot_changes = pairs.select(
        "machine", swap_entries.alias("old_position", "new_slot")
    )
    joined = orders.join(slot_changes, ["machine", "old_position"], "left")
    return joined.withColumn("slot", F.coalesce("new_slot", "slot")).drop("new_slot")


def _group_by_die(orders: DataFrame, period_hours: int, maybe_hot: bool) -> DataFrame:
    """Reassign each period's slots to its orders sorted by die, with waiting orders last within each die.

    An order whose strip arrives during the period, in time for its slot, is pinned to that slot.
    """
    start = F.col("slot.start")
    period = period_start(start, period_hours)
    is_pinned = _is_late(period) & ~_is_late(start)
    movable = orders.filter(~is_pinned).withColumn("period", period)
    keys = ["machine", "period"]

    ranked_slots = with_row_number(
        movable.select(*keys, "slot"), "turn", ["slot.position"], keys, maybe_hot
    )
    ranked_orders = with_row_number(
        movable,
        "turn",
        ["forming_die", _is_waiting_for_strip(start), "slot.position"],
        keys,
        maybe_hot,
    )
    reassigned = (
        ranked_orders.drop("slot")
        .join(ranked_slots, [*keys, "turn"])
        .drop("period", "turn")
    )
    return union_by_name(reassigned, orders.filter(is_pinned))
