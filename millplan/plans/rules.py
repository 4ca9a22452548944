"""Planning rules. Each transforms the exports into a plan: demand rows with a projected balance and a status."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.operators import demand, netting
from millplan.operators.joins import salted_null_safe_join, union_by_name
from millplan.operators.sequence import has_hot_key
from millplan.operators.supply import (
    STRIP_GROUP,
    available_stock,
    open_supply,
    positive_stock,
)
from millplan.sources.exports import Exports

Rule = Callable[[Exports], DataFrame]

_MATERIAL_COLUMNS = (
    "material_id",
    "description",
    "thickness_mm",
    "forming_die",
    "sequenced_at",
)
_OUTCOME_COLUMNS = ("cumulative_demand", "projected_balance", "status")

PLAN_COLUMNS = (
    "order_id",
    *_MATERIAL_COLUMNS,
    "pending_qty",
    "on_hand_qty",
    "inbound_qty",
    "opening_balance",
    *_OUTCOME_COLUMNS,
)
ON_HAND_COLUMNS = (
    "order_id",
    *_MATERIAL_COLUMNS,
    "pending_qty",
    "on_hand_qty",
    *_OUTCOME_COLUMNS,
)
GROSS_COLUMNS = (
    "order_id",
    *_MATERIAL_COLUMNS,
    "required_qty",
    "on_hand_qty",
    *_OUTCOME_COLUMNS,
)
LINE_COLUMNS = (*_MATERIAL_COLUMNS, "required_qty", "on_hand_qty", *_OUTCOME_COLUMNS)


def with_inbound(exports: Exports, group: str = STRIP_GROUP) -> DataFrame:
    """Build the standard plan by netting pending demand against stock plus all supply still in production."""
    pending_df = demand.pending_demand(exports.components, exports.scope)
    inbound_df = open_supply(exports.receipts, exports.scope)
    return _run_netting(exports, pending_df, group, inbound_df).select(
        *exports.scope, *PLAN_COLUMNS
    )


def on_hand(exports: Exports, group: str = STRIP_GROUP) -> DataFrame:
    """Net pending demand against on-hand stock only."""
    pending_df = demand.pending_demand(exports.components, exports.scope)
    return _run_netting(exports, pending_df, group).select(
        *exports.scope, *ON_HAND_COLUMNS
    )


def signed(exports: Exports, group: str = STRIP_GROUP) -> DataFrame:
    """Net signed demand against stock, crediting over-withdrawals to the balance available to later orders."""
    pending_df = demand.signed_demand(exports.components, exports.scope)
    return _run_netting(exports, pending_df, group).select(
        *exports.scope, *ON_HAND_COLUMNS
    )


def gross(exports: Exports, group: str = STRIP_GROUP) -> DataFrame:
    """Net the full required quantity against stock, ignoring withdrawals."""
    required_df = demand.gross_demand(exports.components, exports.scope)
    plan_df = _run_netting(
        exports,
        required_df,
        group,
        quantity="required_qty",
        labels=netting.COVERAGE_LABELS,
    )
    return plan_df.select(*exports.scope, *GROSS_COLUMNS)


def line_level(exports: Exports, group: str = STRIP_GROUP) -> DataFrame:
    """Net individual component lines against positive stock, once per schedule slot of their order.

    Without positive stock the balance is null, which counts as a shortage. Joins on IDs are null-safe,
    and lines with a null material have no running total.
    """
    scope = exports.scope
    lines_df = demand.expand_lines_by_slot(
        exports.components, exports.schedules, scope
    ).drop("machine", "withdrawn_qty")
    stock_df = positive_stock(exports.stock, group, scope)
    joined_df = salted_null_safe_join(
        lines_df,
        stock_df,
        [*scope, "material_id"],
        [*demand.ORDER_PRIORITY, "required_qty"],
        "left",
    )
    sort_columns = [
        *netting.DEMAND_PRIORITY,
        "item_no",
        "required_qty",
        *netting.STOCK_TIE_BREAK,
    ]
    # Lines fan out by slot and stock row, so use those counts to detect a material too large for one task.
    fanout_df = union_by_name(
        demand.count_slots_per_line(exports.components, exports.schedules, scope),
        stock_df,
    )
    is_skewed = has_hot_key(
        fanout_df,
        [*scope, "material_id"],
        "sum(slots) * greatest(count(on_hand_qty), 1)",
    )
    cumulative_df = netting.with_cumulative_demand(
        joined_df, "required_qty", sort_columns, scope, is_skewed
    ).withColumns(
        {
            "opening_balance": F.col("on_hand_qty"),
            "cumulative_demand": F.when(
                F.col("material_id").isNotNull(), F.col("cumulative_demand")
            ),
        }
    )
    return netting.with_projection(cumulative_df, netting.COVERAGE_LABELS).select(
        *scope, *LINE_COLUMNS
    )


RULES: dict[str, Rule] = {
    rule.__name__: rule for rule in (with_inbound, on_hand, signed, gross, line_level)
}


def get_rule(name: str) -> Rule:
    """Look up a planning rule by name."""
    if name not in RULES:
        raise ValueError(
            f"Unknown planning rule {name!r}; choose one of {', '.join(RULES)}."
        )
    return RULES[name]


def _run_netting(
    exports: Exports,
    demand_df: DataFrame,
    group: str,
    inbound_df: DataFrame | None = None,
    **options,
) -> DataFrame:
    dated_demand_df = demand.with_order_dates(
        demand_df, exports.schedules, exports.scope
    )
    stock_df = available_stock(exports.stock, group, exports.scope)
    return netting.net_requirements(
        dated_demand_df,
        stock_df,
        inbound_df,
        scope=exports.scope,
        maybe_hot=exports.has_hot_material,
        **options,
    )
