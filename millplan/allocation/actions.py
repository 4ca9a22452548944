"""Planner recommendations: promise dates, supply order rescheduling and planned slitting orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millplan.allocation.pegging import peg_supply, compute_strip_arrivals
from millplan.functions.quantities import floor_at_zero, or_zero
from millplan.functions.times import week_start
from millplan.operators.balance import compute_opening_balances
from millplan.operators.demand import order_needs, with_order_dates
from millplan.operators.joins import null_safe_join
from millplan.operators.supply import (
    drop_known_non_strip,
    open_supply,
    get_supply_terms,
)
from millplan.sources.exports import Exports


def compute_promise_dates(exports: Exports, master: DataFrame) -> DataFrame:
    """Return each order's strip ``outlook`` and promise date: the later of its planned start and strip arrival.

    The outlook is the first that applies: ``uncovered`` if supply is insufficient, ``unscheduled`` if there is
    no planned start, ``late`` if supply is due after the planned start, otherwise ``on_time``. Uncovered
    orders get no promise date, and unscheduled orders are promised for the due date of their last strip.
    """
    planned_start = F.col("sequenced_at")
    is_covered = F.col("covered")
    promised_at = F.when(is_covered, F.greatest(planned_start, "ready_at"))
    outlook = (
        F.when(~is_covered, "uncovered")
        .when(planned_start.isNull(), "unscheduled")
        .when(promised_at > planned_start, "late")
        .otherwise("on_time")
    )
    return with_order_dates(
        compute_strip_arrivals(exports, master), exports.schedules
    ).select(
        "order_id",
        planned_start,
        outlook.alias("outlook"),
        promised_at.alias("promised_at"),
        F.datediff(promised_at, planned_start).alias("delay_days"),
    )


def recommend_supply_actions(exports: Exports, slack_days: int) -> DataFrame:
    """Recommend an action for each open supply order by comparing its due date with its earliest pegged order.

    The ``action`` is ``cancel`` if no order needs it, ``expedite`` if it is due after it is needed,
    ``defer`` if it is due more than ``slack_days`` before it is needed, and otherwise ``keep``.
    """
    lot_keys = ["material_id", "supply_order_id", "due_at"]
    lots = open_supply(exports.receipts, ["order_id", "due_at"]).withColumnRenamed(
        "order_id", "supply_order_id"
    )
    pegged_demand = (
        with_order_dates(
            peg_supply(exports).filter(F.col("lot_no") > 0), exports.schedules
        )
        .groupBy(*lot_keys)
        .agg(
            F.sum("pegged_qty").alias("needed_qty"),
            F.min("sequenced_at").alias("needed_at"),
        )
    )
    action = (
        F.when(F.isnull("needed_qty"), "cancel")
        .when(F.col("due_at") > F.col("needed_at"), "expedite")
        .when(F.datediff("needed_at", "due_at") > slack_days, "defer")
        .otherwise("keep")
    )
    return null_safe_join(
        lots.filter(F.col("inbound_qty") > 0), pegged_demand, lot_keys, "left"
    ).select(
        *lot_keys,
        "inbound_qty",
        or_zero("needed_qty").alias("needed_qty"),
        "needed_at",
        action.alias("action")
    )


def slitting_orders(
    exports: Exports, master: DataFrame, lot_qty: int, lead_days: int
) -> DataFrame:
    """Plan one order, in whole lots, per strip and week in which the cumulative shortage exceeds earlier orders.

    Each order is due on the Monday of its week and starts one lead time earlier. ``lot_qty`` and ``lead_days``
    are defaults for materials with no value in the master. Undated shortages sort last and get null dates.
    ``spare_qty`` is the lot-rounding surplus carried over to later weeks. Duplicate stock rows are summed.
    """
    demand = order_needs(exports.components, exports.schedules)
    weekly_demand = demand.groupBy(
        "material_id", week_start(F.col("sequenced_at")).alias("due_on")
    )
    strips = (
        drop_known_non_strip(
            weekly_demand.agg(F.sum("pending_qty").alias("pending_qty")),
            exports.stock,
            master,
        )
        .join(
            compute_opening_balances(exports.stock, exports.receipts),
            "material_id",
            "left",
        )
        .join(get_supply_terms(master), "material_id", "left")
    )
    # After aggregation, each material's window partition has only one row per week.
    by_week = Window.partitionBy("material_id").orderBy(F.asc_nulls_last("due_on"))
    shortage = floor_at_zero(
        F.sum("pending_qty").over(by_week) - or_zero("opening_balance")
    )
    spare_qty = F.pmod(-shortage, F.coalesce("lot_size", F.lit(lot_qty)))
    orders = strips.withColumns(
        {"spare_qty": spare_qty, "ordered_so_far": shortage + spare_qty}
    ).select(
        "material_id",
        F.date_sub("due_on", F.coalesce("lead_days", F.lit(lead_days))).alias(
            "start_on"
        ),
        "due_on",
        (
            F.col("ordered_so_far") - or_zero(F.lag("ordered_so_far").over(by_week))
        ).alias("order_qty"),
        "spare_qty",
    )
    return orders.filter(F.col("order_qty") > 0)
