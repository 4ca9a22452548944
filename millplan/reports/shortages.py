"""Shortage reports by material, order and forming die."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millplan.functions.quantities import total
from millplan.operators.grouping import aggregate_with_subtotals
from millplan.operators.netting import is_short, short_quantity
from millplan.operators.sequence import with_row_number


def short_rows(plan: DataFrame) -> DataFrame:
    """Return the plan rows that are short and need production."""
    return plan.filter(is_short())


def shortage_list(plan: DataFrame) -> DataFrame:
    """Return the short rows with their shortage quantity as ``short_qty``."""
    return short_rows(plan).select(
        "order_id",
        "material_id",
        "description",
        "thickness_mm",
        "forming_die",
        "sequenced_at",
        "pending_qty",
        "projected_balance",
        short_quantity().alias("short_qty"),
    )


def material_runout(plan: DataFrame) -> DataFrame:
    """Rank the short materials by run-out time, with the first order that each one blocks."""
    demand_if_short = F.when(is_short(), F.col("cumulative_demand"))
    materials = plan.groupBy("material_id").agg(
        F.min_by("order_id", demand_if_short).alias("first_short_order_id"),
        F.min_by("sequenced_at", demand_if_short).alias("runs_out_at"),
        F.count_if(~is_short()).alias("covered_rows"),
        F.count_if(is_short()).alias("short_rows"),
        F.min("projected_balance").alias("lowest_balance"),
    )
    short_materials = materials.filter(F.col("short_rows") > 0)
    return with_row_number(
        short_materials, "rank_no", ["runs_out_at", "lowest_balance", "material_id"]
    )


def order_readiness(plan: DataFrame) -> DataFrame:
    """Report whether each order's materials are all covered, and which material has the largest shortage."""
    short_qty = F.col("lacking")
    materials = plan.groupBy("order_id", "sequenced_at", "material_id").agg(
        F.sum(short_quantity()).alias("lacking")
    )
    return materials.groupBy("order_id", "sequenced_at").agg(
        F.count("*").alias("material_count"),
        F.count(short_qty).alias("short_materials"),
        (F.count(short_qty) == 0).alias("ready"),
        total(short_qty).alias("short_qty"),
        F.min_by(
            "material_id", F.when(short_qty > 0, F.struct(-short_qty, "material_id"))
        ).alias("worst_material_id"),
    )


def die_thickness_rollup(plan: DataFrame) -> DataFrame:
    """Roll up demand and shortage by die and thickness, by die, and overall; ``grain`` identifies the level."""
    materials = plan.groupBy("forming_die", "thickness_mm", "material_id").agg(
        F.count("*").alias("rows"),
        F.sum("pending_qty").alias("pending"),
        F.count_if(is_short()).alias("short"),
        F.sum(short_quantity()).alias("lacking"),
    )
    metrics = [
        total("rows").alias("plan_rows"),
        total("pending").alias("pending_qty"),
        total("short").alias("short_rows"),
        F.count_distinct(F.when(F.col("short") > 0, F.col("material_id"))).alias(
            "short_materials"
        ),
        total("lacking").alias("short_qty"),
    ]
    return aggregate_with_subtotals(
        materials,
        {"die_thickness": ["forming_die", "thickness_mm"], "die": ["forming_die"]},
        metrics,
    )


def top_shortages_per_die(plan: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` materials by shortage quantity for each die."""
    materials = (
        shortage_list(plan)
        .groupBy("forming_die", "material_id")
        .agg(
            F.sum("short_qty").alias("short_qty"),
            F.count_distinct("order_id").alias("order_count"),
            F.min("sequenced_at").alias("needed_at"),
        )
    )
    # Spark applies the row number filter in each task before the shuffle, so skew on one die is cheap.
    rank = F.row_number().over(
        Window.partitionBy("forming_die").orderBy(F.desc("short_qty"), "material_id")
    )
    ranked = materials.select(
        "forming_die", rank.alias("rank_no"), *materials.drop("forming_die").columns
    )
    return ranked.filter(F.col("rank_no") <= top_n)
