"""Audits of the component and schedule exports for demand that a plan drops, splits or overstates."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import or_zero, total
from millplan.operators.demand import (
    DEMAND_KEY,
    filter_demand_lines,
    is_productive,
    line_pending,
    filter_material_lines,
    signed_pending,
    spellings,
)
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import join_aggregated, union_by_name
from millplan.operators.sequence import running_sum, scan

MISSING_VALUE_PREFIX = "no_"


def with_outcomes(components: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the first reason a line adds no demand, or ``pending`` if there is none."""
    outcome = (
        F.when(F.isnull("required_qty"), "no_required")
        .when(~is_productive(), "below_one")
        .when(F.isnull("order_id"), "no_order")
        .when(F.isnull("material_id"), "no_material")
        .when(F.isnull("description"), "no_description")
        .when(F.isnull("withdrawn_qty"), "no_withdrawn")
        .when(signed_pending() < 0, "over_withdrawn")
        .when(signed_pending() == 0, "fully_withdrawn")
        .otherwise("pending")
    )
    return components.withColumn("outcome", outcome)


def find_dropped_lines(components: DataFrame) -> DataFrame:
    """Return the lines that a plan drops because of a missing value, with their outcome."""
    return with_outcomes(components).filter(
        F.col("outcome").startswith(MISSING_VALUE_PREFIX)
    )


def outcome_counts(components: DataFrame) -> DataFrame:
    """Count lines and sum the required quantity per machine and outcome."""
    grouped = with_outcomes(components).groupBy("machine", "outcome")
    return grouped.agg(
        F.count("*").alias("line_count"), total("required_qty").alias("required_qty")
    )


def description_variants(components: DataFrame) -> DataFrame:
    """Return materials with multiple descriptions, with the most common one and the number of orders split by them."""
    split_order_counts = (
        filter_not_null(components, *DEMAND_KEY)
        .groupBy("material_id", "order_id")
        .agg(F.count_distinct("description").alias("used"))
        .filter(F.col("used") > 1)
        .groupBy("material_id")
        .agg(F.count("*").alias("split_orders"))
    )
    variants = spellings(components).filter(F.col("spellings") > 1)
    return variants.join(split_order_counts, "material_id", "left").withColumn(
        "split_orders", or_zero("split_orders")
    )


def find_order_discrepancies(components: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return the orders that are inconsistent between the two exports, with the first finding that applies."""
    combined = union_by_name(
        components.select("order_id", "machine", F.lit(1).alias("line")),
        schedules.select("order_id", "machine", F.lit(1).alias("slot"), "sequenced_at"),
    )
    orders = (
        filter_not_null(combined, "order_id")
        .groupBy("order_id", "machine")
        .agg(
            F.count("line").alias("lines"),
            F.count("slot").alias("slots"),
            F.count("sequenced_at").alias("dates"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("lines").alias("component_rows"),
            F.sum("slots").alias("schedule_rows"),
            F.sum("dates").alias("dates"),
            F.bool_or(F.least("lines", "slots") == 0).alias("one_sided"),
        )
    )
    finding = (
        F.when(F.col("schedule_rows") == 0, "not_scheduled")
        .when(F.col("component_rows") == 0, "no_components")
        .when(F.col("dates") == 0, "undated")
        .when(F.col("one_sided"), "machine_mismatch")
    )
    findings = orders.select(
        "order_id", finding.alias("finding"), "component_rows", "schedule_rows"
    )
    return filter_not_null(findings, "finding")


def find_duplicate_lines(components: DataFrame) -> DataFrame:
    """Return lines that are duplicated within or across machines, with the excess demand they add."""
    return (
        filter_demand_lines(components)
        .groupBy(*DEMAND_KEY, "item_no", "required_qty", "withdrawn_qty")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("machine").alias("machine_count"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("excess_qty", (F.col("copies") - 1) * or_zero(line_pending()))
    )


def compute_median_quantities(lines: DataFrame, min_lines: int = 1) -> DataFrame:
    """Compute the exact median ``required_qty`` of each material with at least ``min_lines`` lines.

    Uses a cumulative count over the distinct quantities, because Spark's ``median`` would
    collect all of a material's values in one task.
    """
    histogram = lines.groupBy("material_id", "required_qty").agg(
        F.count("*").alias("lines")
    )
    cumulative_counts = scan(
        histogram, ["material_id"], ["required_qty"], {"up_to": running_sum("lines")}
    )
    line_counts = (
        lines.groupBy("material_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_lines)
    )
    is_median_bin = F.col("size").between(
        2 * (F.col("up_to") - F.col("lines")), 2 * F.col("up_to")
    )
    median_bins = join_aggregated(
        cumulative_counts, line_counts, ["material_id"], "inner"
    ).filter(is_median_bin)
    return median_bins.groupBy("material_id").agg(
        F.avg("required_qty").alias("median_qty")
    )


def suspect_quantities(
    components: DataFrame, min_lines: int, factor: float
) -> DataFrame:
    """Return outlier lines whose required quantity exceeds ``factor`` times their material's median."""
    lines = filter_material_lines(components)
    return (
        join_aggregated(
            lines, compute_median_quantities(lines, min_lines), ["material_id"], "inner"
        )
        .filter(F.col("required_qty") > F.col("median_qty") * Decimal(str(factor)))
        .select(
            "machine",
            "order_id",
            "material_id",
            "item_no",
            "required_qty",
            "median_qty",
        )
    )
