"""Match strip shortages to surplus strip that can be used as a substitute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import is_valid_size
from millplan.operators.grouping import first_per_key
from millplan.operators.joins import union_by_name
from millplan.operators.sequence import latest, scan
from millplan.operators.supply import available_stock

# Keeps the thickness limit inclusive despite floating-point error: 3.0 * 1.15 is below 3.45 in doubles.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def suggest_substitutes(
    balances: DataFrame, stock: DataFrame, max_thickness_ratio: float
) -> DataFrame:
    """Match each shortage to the thinnest surplus strip with the same die and an equal or slightly greater thickness.

    Ties are broken by largest surplus, then smallest id. Strips with multiple stock rows are
    excluded because their die and thickness are ambiguous.
    """
    strips = (
        available_stock(stock)
        .groupBy("material_id")
        .agg(
            F.count("*").alias("rows"),
            *(F.max(name).alias(name) for name in ("forming_die", "thickness_mm")),
        )
        .filter(
            (F.col("rows") == 1)
            & F.isnotnull("forming_die")
            & is_valid_size(F.col("thickness_mm"))
        )
        .join(balances, "material_id")
    )
    size_columns = ["forming_die", "thickness_mm"]
    shortages = strips.filter(F.col("to_produce_qty") > 0).select(
        "material_id", *size_columns, "to_produce_qty"
    )
    candidates = strips.filter(F.col("surplus_qty") > 0).select(
        *size_columns,
        F.struct("material_id", "thickness_mm", "surplus_qty").alias("offer"),
    )
    best_candidates = first_per_key(
        candidates,
        size_columns,
        F.struct(-F.col("offer.surplus_qty"), "offer.material_id"),
    )

    # Within a die sorted by descending thickness, the last candidate seen is the thinnest that is thick enough.
    sort_order = [-F.col("thickness_mm"), F.isnull("offer")]
    matched = scan(
        union_by_name(shortages, best_candidates),
        ["forming_die"],
        sort_order,
        {"nearest": latest(F.col("offer"))},
    )
    max_thickness = (
        F.col("thickness_mm") * max_thickness_ratio * _ROUNDING_TOLERANCE_FACTOR
    )
    substitute = F.when(
        F.col("nearest.thickness_mm") <= max_thickness, F.col("nearest")
    )
    return matched.filter(F.isnull("offer")).select(
        *shortages.columns,
        substitute["material_id"].alias("substitute_id"),
        substitute["thickness_mm"].alias("substitute_thickness_mm"),
        substitute["surplus_qty"].alias("substitute_surplus_qty"),
    )
