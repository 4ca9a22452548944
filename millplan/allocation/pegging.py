"""FIFO pegging of production orders to the stock or supply orders that cover them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import or_zero
from millplan.operators.demand import order_needs
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import union_by_name
from millplan.operators.sequence import lead, latest, running_sum, scan
from millplan.operators.supply import available_stock, drop_known_non_strip, open_supply
from millplan.sources.exports import Exports

UNCOVERED_LOT = -1


def peg_supply(exports: Exports) -> DataFrame:
    """Return the ``pegged_qty`` for each order, material and lot that covers part of the order's demand.

    Lot 0 is stock, supply orders follow by due date, and lot -1 is uncovered demand. Orders and lots
    each form consecutive intervals on the material's cumulative quantity. Scanning all endpoints in
    descending order, the interval below each endpoint belongs to the last order and last lot seen.
    This finds every overlap without a range join between orders and lots.
    """
    is_order = F.col("is_order")
    lot = F.struct(
        "lot_no",
        F.col("order_id").alias("supply_order_id"),
        F.col("time").alias("due_at"),
    )
    intervals = scan(
        _compute_cumulative_quantities(exports).filter(F.col("end") > 0),
        ["material_id"],
        [-F.col("end")],
        {
            "order": latest(F.when(is_order, F.col("order_id"))),
            "lot": latest(F.when(~is_order, lot)),
            "start": lead(F.col("end")),
        },
        exports.has_hot_material,
    )
    pegs = intervals.select(
        "material_id",
        F.col("order").alias("order_id"),
        F.coalesce("lot.lot_no", F.lit(UNCOVERED_LOT)).alias("lot_no"),
        "lot.supply_order_id",
        "lot.due_at",
        (F.col("end") - or_zero("start")).alias("pegged_qty"),
    )
    return filter_not_null(pegs, "order_id").filter(F.col("pegged_qty") > 0)


def compute_strip_arrivals(exports: Exports, master: DataFrame) -> DataFrame:
    """Return whether each order's strip demand is fully ``covered``, and the latest due date of its supply.

    ``ready_at`` is null for orders pegged only to stock and undated supply. Strip without a
    stock row is treated as having zero stock.
    """
    return (
        drop_known_non_strip(peg_supply(exports), exports.stock, master)
        .groupBy("order_id")
        .agg(
            F.bool_and(F.col("lot_no") != UNCOVERED_LOT).alias("covered"),
            F.max("due_at").alias("ready_at"),
        )
    )


def _compute_cumulative_quantities(exports: Exports) -> DataFrame:
    """Return the cumulative ``end`` quantity of each order and lot. Negative stock offsets the supply orders."""
    orders = order_needs(exports.components, exports.schedules)
    stock = filter_not_null(available_stock(exports.stock), "material_id").groupBy(
        "material_id"
    )
    receipts = open_supply(exports.receipts, ["order_id", "due_at"]).filter(
        F.col("inbound_qty") > 0
    )
    demand_and_supply = union_by_name(
        orders.withColumnsRenamed(
            {"sequenced_at": "time", "pending_qty": "qty"}
        ).withColumn("kind", F.lit("order")),
        stock.agg(F.sum("on_hand_qty").alias("qty")).withColumn("kind", F.lit("stock")),
        receipts.withColumnsRenamed(
            {"due_at": "time", "inbound_qty": "qty"}
        ).withColumn("kind", F.lit("receipt")),
    ).withColumn("is_order", F.col("kind") == "order")

    # Null dates sort last for orders; null dates and order ids sort first for lots.
    is_receipt = F.col("kind") == "receipt"
    sort_keys = [
        is_receipt,
        is_receipt & F.isnotnull("time"),
        "time",
        F.isnotnull("order_id"),
        "order_id",
    ]
    scan_exprs = {
        "end": running_sum("qty"),
        "lot_no": running_sum(is_receipt.cast("int")),
    }
    return scan(
        demand_and_supply,
        ["material_id", "is_order"],
        sort_keys,
        scan_exprs,
        exports.has_hot_material,
    ).drop("qty", "kind")
