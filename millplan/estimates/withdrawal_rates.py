"""Estimate how much finished lines withdraw in excess of their required quantity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import or_zero
from millplan.operators.demand import (
    filter_material_lines,
    sum_pending_by,
    signed_pending,
)


def estimate_withdrawal_rates(components: DataFrame, min_lines: int) -> DataFrame:
    """Fit each material's withdrawn-to-required ratio by least squares, and scale its pending demand by it."""
    required = F.col("required_qty").cast("double")
    excess = -signed_pending().cast("double")
    # Fitting the excess rather than the withdrawal keeps rounding from pushing a rate below 1.
    rate = 1 + F.sum(required * excess) / F.sum(required * required)
    rates = (
        filter_material_lines(components)
        .filter(signed_pending() <= 0)
        .groupBy("material_id")
        .agg(F.count("*").alias("finished_lines"), rate.alias("withdrawal_rate"))
        .filter(F.col("finished_lines") >= min_lines)
    )
    pending = or_zero("pending_qty")
    return rates.join(
        sum_pending_by(components, "material_id"), "material_id", "left"
    ).withColumns(
        {"pending_qty": pending, "expected_qty": F.col("withdrawal_rate") * pending}
    )
