"""Summary metrics that accompany every plan. Pass a ``scope`` to compute them per run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millplan.functions.quantities import total
from millplan.operators.grouping import first_per_key
from millplan.operators.netting import is_short
from millplan.operators.sequence import with_row_number

Summary = Callable[[DataFrame, Sequence[str]], DataFrame]


def status_counts(plan: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the rows per status and rank the statuses by descending count."""
    counts = plan.groupBy(*scope, "status").agg(F.count("*").alias("row_count"))
    rank_window = Window.partitionBy(*scope).orderBy(F.desc("row_count"), "status")
    return counts.withColumn("rank_no", F.row_number().over(rank_window).cast("bigint"))


def shortage_summary(plan: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the plan's rows, materials and orders (if it has ``order_id``), plus its short rows and materials."""
    has_orders = "order_id" in plan.columns
    # Grouping sets aggregate by material and by order in a single pass over the plan.
    keys = ["material_id", "order_id"] if has_orders else ["material_id"]
    grouped = plan.groupingSets([[*scope, key] for key in keys], *scope, *keys)
    counts_by_key = grouped.agg(
        F.when(F.grouping("material_id") == 0, F.count("*")).alias("all"),
        F.when(F.grouping("material_id") == 0, F.count_if(is_short())).alias("short"),
    )
    return counts_by_key.groupBy(*scope).agg(
        total("all").alias("plan_rows"),
        F.count("material_id").alias("material_count"),
        *([F.count("order_id").alias("order_count")] if has_orders else []),
        total("short").alias("short_rows"),
        F.count(F.when(F.col("short") > 0, F.col("material_id"))).alias(
            "short_materials"
        ),
    )


def rows_with_inbound(plan: DataFrame) -> DataFrame:
    """Return the plan rows whose material has inbound supply."""
    return plan.filter(F.col("inbound_qty") > 0)


def first_row_per_material(plan: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each material's first row, ordered by cumulative demand."""
    return first_per_key(plan, [*scope, "material_id"], F.col("cumulative_demand"))


def rank_by_inbound(materials: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_no``, ordered by ``inbound_qty`` descending."""
    return with_row_number(
        materials, "rank_no", [-F.col("inbound_qty"), "material_id"], scope
    )


def inbound_impact(plan: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rank the demanded materials by how much of their opening balance is still in production, largest first."""
    output_cols = [
        *scope,
        "material_id",
        "description",
        "on_hand_qty",
        "inbound_qty",
        "opening_balance",
    ]
    materials = first_row_per_material(
        rows_with_inbound(plan).select(*output_cols, "cumulative_demand"), scope
    )
    return rank_by_inbound(materials.select(*output_cols), scope)


def get_applicable_summaries(plan: DataFrame) -> list[Summary]:
    """Return the summary functions that the plan's schema supports."""
    return [
        status_counts,
        shortage_summary,
        *([inbound_impact] if "inbound_qty" in plan.columns else []),
    ]
