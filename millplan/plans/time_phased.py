"""Time-phased planning, in which supply is available only from its due date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.operators import netting
from millplan.operators.demand import pending_demand, with_order_dates
from millplan.operators.joins import union_by_name
from millplan.operators.sequence import running_sum, scan
from millplan.operators.supply import available_stock, open_supply
from millplan.plans.rules import PLAN_COLUMNS
from millplan.sources.exports import Exports


def time_phased(exports: Exports) -> DataFrame:
    """Build the standard plan with ``inbound_qty`` limited to the supply due by each row's date.

    Supply with a null due date is available from the start, and undated demand can use all supply. Deliveries
    and demand are unioned into one timeline per material, so two running sums replace a range join.
    """
    demand_df = with_order_dates(pending_demand(exports.components), exports.schedules)
    demand_with_stock_df = netting.with_supply(
        demand_df, available_stock(exports.stock)
    ).drop("inbound_qty")
    deliveries_df = open_supply(exports.receipts, ["due_at"]).withColumnsRenamed(
        {"due_at": "sequenced_at", "inbound_qty": "due_qty"}
    )
    is_demand = F.isnull("due_qty")
    timeline_df = scan(
        union_by_name(demand_with_stock_df, deliveries_df),
        ["material_id"],
        [
            is_demand | F.isnotnull("sequenced_at"),
            "sequenced_at",
            is_demand,
            *netting.ALLOCATION_ORDER[1:],
        ],
        {
            "cumulative_demand": running_sum("pending_qty"),
            "inbound_qty": running_sum("due_qty"),
        },
        exports.has_hot_material,
    )
    return netting.with_projection(
        netting.with_opening_balance(timeline_df.filter(is_demand))
    ).select(*PLAN_COLUMNS)
