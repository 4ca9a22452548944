"""Fast approximate statistics for very large exports, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import total
from millplan.functions.times import week_start
from millplan.operators.demand import (
    is_productive,
    filter_material_lines,
    pending_demand,
    with_order_dates,
)
from millplan.operators.grouping import aggregate_with_subtotals
from millplan.operators.joins import join_aggregated

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_qty": 0.5, "p90_qty": 0.9, "p99_qty": 0.99}


def estimate_demand_cardinality(
    components: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Count lines and estimate distinct orders and materials per machine and week, with subtotals and a grand total.

    HyperLogLog sketches are built once per machine and week, then unioned to produce the totals.
    """
    lines = with_order_dates(components.filter(is_productive()), schedules)
    sketches = lines.groupBy(
        "machine", week_start(F.col("sequenced_at")).alias("week_start")
    ).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("material_id", SKETCH_BITS).alias("materials"),
    )
    aggregations = [
        total("lines").alias("line_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
            for name in ("orders", "materials")
        ),
    ]
    grouping_sets = {
        "machine_week": ["machine", "week_start"],
        "machine": ["machine"],
        "week": ["week_start"],
    }
    return aggregate_with_subtotals(sketches, grouping_sets, aggregations)


def estimate_pending_quantiles(components: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 pending quantity of each material's demand rows."""
    quantiles = F.percentile_approx(
        F.col("pending_qty").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        pending_demand(components)
        .groupBy("material_id")
        .agg(
            F.count("*").alias("demand_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def heavy_materials(components: DataFrame, min_share: float) -> DataFrame:
    """Return the materials that account for at least ``min_share`` of a machine's lines.

    Partial aggregation before the shuffle makes the exact count as cheap as a sketch.
    """
    counts = (
        filter_material_lines(components)
        .groupBy("machine", "material_id")
        .agg(F.count("*").alias("lines_estimate"))
    )
    machine_totals = counts.groupBy("machine").agg(
        F.sum("lines_estimate").alias("machine_lines")
    )
    joined = join_aggregated(counts, machine_totals, ["machine"], "inner")
    return joined.filter(F.col("lines_estimate") / F.col("machine_lines") >= min_share)
