"""Shortage propagation between orders, and clustering of materials that block the same orders."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millplan.functions.quantities import or_zero
from millplan.operators.filters import filter_not_null
from millplan.operators.graph import connected_components
from millplan.operators.joins import join_aggregated
from millplan.operators.netting import is_short
from millplan.operators.supply import open_supply
from millplan.storage.scratch import IterationResults, run_concurrently, materialize


def find_blocked_orders(plan: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the orders that are short, either directly or because blocked supply orders deliver nothing.

    ``blocked_round`` is the propagation round in which the order becomes blocked (0 for a direct shortage).
    Lost supply lowers all of a material's balances equally, so the plan is not recomputed: an order is
    blocked once the lost supply of one of its materials exceeds the order's minimum balance for it. Only
    supply orders can propagate a shortage, so the loop covers only those and the rest are resolved at the end.
    """
    min_balances = plan.groupBy("order_id", "material_id").agg(
        F.min("projected_balance").alias("margin")
    )
    inbound = open_supply(filter_not_null(receipts, "order_id"), ["order_id"]).filter(
        F.col("inbound_qty") > 0
    )
    margins, supplies = run_concurrently(
        plan.sparkSession,
        lambda: materialize(min_balances),
        lambda: materialize(inbound),
    )
    supply_order_margins = materialize(margins.join(supplies, "order_id", "left_semi"))

    lost_supply = IterationResults()
    newly_blocked = supply_order_margins.filter(F.col("margin") < 0)
    for round_number in count(1):
        blocked_supply = supplies.join(newly_blocked, "order_id", "left_semi")
        if lost_supply.add(
            blocked_supply.select(
                "material_id", "inbound_qty", F.lit(round_number).alias("wave")
            )
        ).isEmpty():
            break
        newly_blocked = _find_first_blocked_round(
            supply_order_margins, lost_supply.read()
        ).filter(F.col("blocked_round") == round_number)

    supply_by_order = supplies.groupBy("order_id").agg(
        F.sum("inbound_qty").alias("lost_supply_qty")
    )
    blocked_orders = _find_first_blocked_round(margins, lost_supply.read()).join(
        supply_by_order, "order_id", "left"
    )
    return blocked_orders.withColumn("lost_supply_qty", or_zero("lost_supply_qty"))


def _find_first_blocked_round(margins: DataFrame, lost_supply: DataFrame) -> DataFrame:
    """Return each blocked order with the first round in which cumulative lost supply exceeds one of its margins."""
    # Aggregating to one row per material and round bounds the size of the window and the collected list.
    cumulative_window = Window.partitionBy("material_id").orderBy("wave")
    cumulative_losses = (
        lost_supply.groupBy("material_id", "wave")
        .agg(F.sum(F.sum("inbound_qty")).over(cumulative_window).alias("qty"))
        .groupBy("material_id")
        .agg(F.collect_list(F.struct("wave", "qty")).alias("losses"))
    )
    margin = F.col("margin")
    first_round = F.array_min(
        F.transform("losses", lambda loss: F.when(loss["qty"] > margin, loss["wave"]))
    )
    order_materials = join_aggregated(
        margins, cumulative_losses, ["material_id"]
    ).withColumn("wave", F.when(margin < 0, 0).otherwise(first_round))
    return (
        filter_not_null(order_materials, "wave")
        .groupBy("order_id")
        .agg(F.min("wave").alias("blocked_round"))
    )


def find_shortage_clusters(plan: DataFrame) -> DataFrame:
    """Cluster the short materials that are connected, directly or transitively, by shared orders.

    Linking each of an order's materials to its minimum material ID gives the same connected components
    as linking all pairs.
    """
    shortages = materialize(
        plan.filter(is_short()).select("order_id", "material_id").distinct()
    )
    min_materials = shortages.groupBy("order_id").agg(
        F.min("material_id").alias("source")
    )
    order_edges = join_aggregated(
        shortages, min_materials, ["order_id"]
    ).withColumnRenamed("material_id", "target")
    edges = materialize(order_edges.groupBy("source", "target").count())

    # Each order adds exactly one self-loop, on its minimum material ID, so counting self-loops counts orders.
    order_counts = edges.filter(F.col("source") == F.col("target")).select(
        F.col("source").alias("node"), "count"
    )
    members = materialize(
        connected_components(edges).join(order_counts, "node", "left")
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_materials"),
        F.sum("count").alias("cluster_orders"),
    )
    return join_aggregated(members, clusters, ["component"]).select(
        F.col("node").alias("material_id"),
        "cluster_id",
        "cluster_materials",
        "cluster_orders",
    )
