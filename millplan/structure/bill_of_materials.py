"""Bill of materials (BOM) inferred from supply orders that have their own component lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import floor_at_zero, or_zero, total
from millplan.operators.demand import filter_material_lines, sum_pending_by
from millplan.operators.filters import filter_not_null
from millplan.operators.graph import longest_path_levels, shortest_paths
from millplan.operators.joins import join_aggregated, hint_shuffle_join, union_by_name
from millplan.operators.supply import open_quantity
from millplan.storage.scratch import IterationResults, materialize


def build_bom_edges(components: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return product (``source``) to input (``target``) edges, with ``input_qty`` summed over the product's orders."""
    order_products = filter_not_null(receipts, "order_id", "material_id").select(
        "order_id", F.col("material_id").alias("source")
    )
    order_inputs = (
        filter_material_lines(components)
        .groupBy("order_id", F.col("material_id").alias("target"))
        .agg(F.sum("required_qty").alias("required_qty"))
    )
    order_edges = order_inputs.join(
        hint_shuffle_join(order_products.distinct()), "order_id"
    ).filter(F.col("source") != F.col("target"))
    return order_edges.groupBy("source", "target").agg(
        F.sum("required_qty").alias("input_qty")
    )


def material_levels(bom_edges: DataFrame) -> DataFrame:
    """Return each BOM material's depth below the end products (``chain_level``) and its cycle flag (``looped``)."""
    levels = longest_path_levels(bom_edges).toDF("material_id", "chain_level")
    return levels.withColumn("looped", F.isnull("chain_level"))


def compute_where_used(components: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return every product that uses each input directly or transitively, with the product's own pending demand."""
    paths = shortest_paths(build_bom_edges(components, receipts)).toDF(
        "product_id", "input_id", "step_count"
    )
    pending_demand = sum_pending_by(components, "material_id").withColumnRenamed(
        "material_id", "product_id"
    )
    return join_aggregated(paths, pending_demand, ["product_id"]).select(
        "input_id",
        "product_id",
        "step_count",
        or_zero("pending_qty").alias("product_pending_qty"),
    )


def compute_unit_usages(components: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the BOM edges with ``usage``, the input quantity per ordered unit of the product."""
    ordered_totals = (
        join_aggregated(
            receipts,
            hint_shuffle_join(components.select("order_id").distinct()),
            ["order_id"],
            "left_semi",
        )
        .groupBy(F.col("material_id").alias("source"))
        .agg(total("ordered_qty").cast("double").alias("ordered_qty"))
    )
    usage = F.when(
        F.col("ordered_qty") > 0, F.col("input_qty") / F.col("ordered_qty")
    ).otherwise(0.0)
    bom_edges = join_aggregated(
        build_bom_edges(components, receipts),
        hint_shuffle_join(ordered_totals),
        ["source"],
    )
    return bom_edges.select("source", "target", usage.alias("usage"))


def compute_multi_level_requirements(
    components: DataFrame, stock: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return :func:`compute_net_requirements` for the BOM materials that are neither in nor reachable from a cycle."""
    net_requirements = compute_net_requirements(
        materialize(compute_unit_usages(components, receipts)),
        components,
        stock,
        receipts,
    )
    return filter_not_null(net_requirements, "chain_level").drop("looped")


def compute_net_requirements(
    bom_edges: DataFrame, components: DataFrame, stock: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Net each material's demand against its supply, including the ``dependent_qty`` required by its products.

    ``bom_edges`` should be materialized. A material's products all have lower level numbers, so one pass per level
    propagates demand upstream. Materials that are ``looped`` or absent from the BOM have no level and only their
    own demand. Stock from every group is included, since inputs can be coils as well as strip.
    """
    netting_inputs = union_by_name(
        sum_pending_by(components, "material_id"),
        stock.select("material_id", F.col("on_hand_qty").alias("supply")),
        receipts.select("material_id", open_quantity().alias("supply")),
        material_levels(bom_edges),
    )
    materials = netting_inputs.groupBy("material_id").agg(
        F.max("chain_level").alias("chain_level"),
        F.coalesce(F.max("looped"), F.lit(False)).alias("looped"),
        total("pending_qty").alias("pending_qty"),
        total("supply").alias("opening_balance"),
    )
    materials = materialize(filter_not_null(materials, "material_id"))

    level_results = IterationResults()
    level_results.add(
        _add_planned_qty(
            materials.filter(or_zero("chain_level") == 0).withColumn(
                "dependent_qty", F.lit(0.0)
            )
        )
    )
    for level in range(1, materials.agg(or_zero(F.max("chain_level"))).first()[0] + 1):
        products = level_results.read().select(
            F.col("material_id").alias("source"), "planned_qty"
        )
        inputs = (
            materials.filter(F.col("chain_level") == level)
            .join(
                hint_shuffle_join(bom_edges.withColumnRenamed("target", "material_id")),
                "material_id",
            )
            .join(hint_shuffle_join(products), "source")
            .groupBy(*materials.columns)
            .agg(F.sum(F.col("usage") * F.col("planned_qty")).alias("dependent_qty"))
        )
        level_results.add(_add_planned_qty(inputs))
    return level_results.read()


def _add_planned_qty(materials: DataFrame) -> DataFrame:
    net_direct_demand = F.col("pending_qty") - F.col("opening_balance")
    return materials.withColumn(
        "planned_qty", floor_at_zero(net_direct_demand + F.col("dependent_qty"))
    )
