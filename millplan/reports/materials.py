"""Material-level reports on demand share and projected balances over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millplan.functions.quantities import floor_at_zero, or_zero
from millplan.functions.times import week_number
from millplan.operators.balance import compute_opening_balances
from millplan.operators.demand import (
    order_needs,
    pending_demand,
    sum_pending_by,
    with_order_dates,
)
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import join_aggregated, union_by_name
from millplan.operators.sequence import row_number, running_sum, scan
from millplan.operators.supply import available_stock, open_quantity
from millplan.sources.exports import Exports
from millplan.storage.scratch import materialize

CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def classify_abc(components_df: DataFrame) -> DataFrame:
    """Rank materials by pending demand, and assign each an ABC class from the cumulative share ranked above it."""
    material_totals_df = materialize(sum_pending_by(components_df, "material_id"))
    grand_total = material_totals_df.agg(F.sum("pending_qty")).scalar()
    window_columns = {"rank_no": row_number(), "up_to": running_sum("pending_qty")}
    ranked_df = scan(
        material_totals_df, [], [-F.col("pending_qty"), "material_id"], window_columns
    )

    def is_prior_share_below(percent: int) -> Column:
        return (F.col("up_to") - F.col("pending_qty")) * 100 < grand_total * percent

    abc_class = (
        F.when(is_prior_share_below(CLASS_A_PERCENT), "A")
        .when(is_prior_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    cumulative_share = F.col("up_to").cast("double") / grand_total
    return ranked_df.withColumns(
        {"cumulative_share": cumulative_share, "abc_class": abc_class}
    ).drop("up_to")


def date_tie_risk(exports: Exports) -> DataFrame:
    """Find groups of orders with the same material and timestamp where the remaining balance covers only some."""
    pending_qty = F.col("pending_qty")
    ties_df = (
        with_order_dates(pending_demand(exports.components), exports.schedules)
        .groupBy("material_id", "sequenced_at")
        .agg(
            F.count("*").alias("tied_rows"),
            F.sum(pending_qty).alias("tied_qty"),
            F.min(pending_qty).alias("least"),
        )
    )
    joined_df = join_aggregated(
        ties_df,
        compute_opening_balances(exports.stock, exports.receipts),
        ["material_id"],
    )
    window_columns = {"up_to": running_sum("tied_qty")}
    cumulative_df = scan(
        joined_df,
        ["material_id"],
        ["sequenced_at"],
        window_columns,
        exports.has_hot_material,
    )
    available_qty = or_zero("opening_balance") - F.col("up_to") + F.col("tied_qty")
    at_risk_df = cumulative_df.filter(
        (available_qty >= F.col("least")) & (available_qty < F.col("tied_qty"))
    )
    return at_risk_df.select(
        "material_id",
        "sequenced_at",
        "tied_rows",
        "tied_qty",
        available_qty.alias("available_qty"),
    )


def weekly_balances(
    exports: Exports, first_monday: date, weeks: int, demanded_only: bool = True
) -> DataFrame:
    """Compute demand, supply and closing balance per week of the horizon, for materials with demand or for all.

    Rows dated before the horizon and undated supply are bucketed into the first week. Rows dated
    after the horizon and undated demand are bucketed into the last.
    """

    def bucket_by_week(timestamp_column: str, default_week: int) -> Column:
        week_index = F.coalesce(
            week_number(F.col(timestamp_column), first_monday), F.lit(default_week)
        )
        return F.greatest(F.least(week_index, F.lit(weeks - 1)), F.lit(0)).alias("week")

    demand_df = order_needs(exports.components, exports.schedules)
    movements_df = union_by_name(
        demand_df.select(
            "material_id",
            bucket_by_week("sequenced_at", weeks - 1),
            F.col("pending_qty").alias("demand_qty"),
        ),
        exports.receipts.select(
            "material_id",
            bucket_by_week("due_at", 0),
            open_quantity().alias("supply_qty"),
        ),
        available_stock(exports.stock).select(
            "material_id", F.lit(0).alias("week"), "on_hand_qty"
        ),
    )
    quantity_columns = ("demand_qty", "supply_qty", "on_hand_qty")
    grid_df = (
        filter_not_null(movements_df, "material_id")
        .groupBy("material_id", "week")
        .agg(*(F.sum(name).alias(name) for name in quantity_columns))
        .groupBy("material_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("week", F.struct(*quantity_columns)))
            ).alias("by_week"),
            F.count("demand_qty").alias("demand_weeks"),
        )
        .filter(F.col("demand_weeks") > 0 if demanded_only else F.lit(True))
        .select(
            "material_id",
            "by_week",
            F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"),
        )
        .withColumns(
            {
                name: or_zero(F.try_element_at("by_week", F.col("week"))[name])
                for name in quantity_columns
            }
        )
    )
    net_change = F.col("on_hand_qty") + F.col("supply_qty") - F.col("demand_qty")
    return grid_df.select(
        "material_id",
        F.date_add(F.lit(first_monday), F.col("week") * 7).alias("week_start"),
        "demand_qty",
        "supply_qty",
        F.sum(net_change)
        .over(Window.partitionBy("material_id").orderBy("week"))
        .alias("closing_balance"),
    )


def available_to_promise(weekly_df: DataFrame) -> DataFrame:
    """Add ``promisable_qty``: the quantity a new order can consume without causing a shortage that week or later."""
    remaining_weeks_window = Window.partitionBy("material_id").orderBy(
        F.desc("week_start")
    )
    return weekly_df.withColumn(
        "promisable_qty",
        floor_at_zero(F.min("closing_balance").over(remaining_weeks_window)),
    )
