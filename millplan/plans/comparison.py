"""Compare coverage results across the planning rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import total
from millplan.operators.demand import (
    DEMAND_KEY,
    filter_demand_lines,
    line_pending,
    signed_pending,
    with_order_dates,
)
from millplan.operators.netting import ALLOCATION_ORDER, with_supply
from millplan.operators.sequence import running_sum, scan
from millplan.operators.supply import available_stock, open_supply
from millplan.sources.exports import Exports


def compare_rules(exports: Exports) -> DataFrame:
    """Count demands by their coverage state under the gross, signed, on-hand and inbound rules.

    All four rules use the same allocation order, so they are computed in one pass. Demand that a rule
    excludes has a quantity of 0 under that rule and does not affect its running sum.
    """
    measures = {
        "gross": F.col("required_qty"),
        "signed": signed_pending(),
        "pending": line_pending(),
    }
    demand = (
        filter_demand_lines(exports.components)
        .groupBy(*DEMAND_KEY)
        .agg(*(total(measure).alias(name) for name, measure in measures.items()))
    )
    dated_demand = with_order_dates(demand, exports.schedules)
    cumulative_df = scan(
        with_supply(
            dated_demand, available_stock(exports.stock), open_supply(exports.receipts)
        ),
        ["material_id"],
        ALLOCATION_ORDER,
        {f"{name}_so_far": running_sum(name) for name in measures},
        exports.has_hot_material,
    )

    def coverage_state(measure: str, supply_column: str) -> Column:
        return F.when(
            F.bool_or(F.col(f"{measure}_so_far") > F.col(supply_column)), "short"
        ).otherwise("covered")

    absent_case = F.when(F.max("pending") == 0, "absent")
    states = {
        "gross_state": coverage_state("gross", "on_hand_qty"),
        "signed_state": coverage_state("signed", "on_hand_qty"),
        "on_hand_state": absent_case.otherwise(
            coverage_state("pending", "on_hand_qty")
        ),
        "inbound_state": absent_case.otherwise(
            coverage_state("pending", "opening_balance")
        ),
    }
    return (
        cumulative_df.groupBy(*DEMAND_KEY)
        .agg(*(state.alias(name) for name, state in states.items()))
        .groupBy(*states)
        .agg(
            F.count("*").alias("demand_count"),
            F.count_distinct("material_id").alias("material_count"),
        )
    )
