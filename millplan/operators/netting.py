"""First-in-first-out netting of dated demand against supply."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import or_zero
from millplan.operators.demand import ORDER_PRIORITY
from millplan.operators.filters import filter_not_null
from millplan.operators.sequence import running_sum, scan


class StatusLabels(NamedTuple):
    """Report labels for covered and short demand."""

    covered: str
    short: str


# The two label pairs used in the planners' existing reports.
ACTION_LABELS = StatusLabels("Ok", "Programar")
COVERAGE_LABELS = StatusLabels("Atende", "Não Atende")

# Demand is allocated by date, nulls last. The remaining columns are deterministic tie-breakers.
DEMAND_PRIORITY = (*ORDER_PRIORITY, "description")
STOCK_TIE_BREAK = ("on_hand_qty", "forming_die", "thickness_mm")
ALLOCATION_ORDER = (*DEMAND_PRIORITY, *STOCK_TIE_BREAK)


def coverage_status(balance: Column, labels: StatusLabels = ACTION_LABELS) -> Column:
    """Return the covered label for a non-negative balance and the short label for a negative or null one."""
    return F.when(balance >= 0, labels.covered).otherwise(labels.short)


@cache
def is_short() -> Column:
    """Return whether a plan row has a shortage and needs production."""
    return F.col("status").isin(ACTION_LABELS.short, COVERAGE_LABELS.short)


@cache
def short_quantity() -> Column:
    """Return the uncovered part of a plan row's own demand, or null if the row is covered."""
    return F.when(is_short(), F.least("pending_qty", -F.col("projected_balance")))


def with_supply(
    demand: DataFrame,
    stock: DataFrame,
    inbound: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add the material's stock columns, ``inbound_qty`` and ``opening_balance``. Missing quantities default to 0.

    Demand is duplicated for each stock row of its material. Stock and inbound supply are joined
    first, so the much larger demand table is joined only once.
    """
    keys = [*scope, "material_id"]
    stock = filter_not_null(stock, "material_id")
    supply = (
        stock.withColumn("inbound_qty", F.lit(0))
        if inbound is None
        else stock.join(inbound, keys, "full")
    )
    return (
        demand.join(supply, keys, "left")
        .withColumns(
            {
                "on_hand_qty": or_zero("on_hand_qty"),
                "inbound_qty": or_zero("inbound_qty"),
            }
        )
        .transform(with_opening_balance)
    )


def with_opening_balance(rows: DataFrame) -> DataFrame:
    """Add ``opening_balance``, the sum of the on-hand and inbound quantities."""
    return rows.withColumn(
        "opening_balance", F.col("on_hand_qty") + F.col("inbound_qty")
    )


def with_cumulative_demand(
    demand: DataFrame,
    quantity: str = "pending_qty",
    order: Sequence[str] = ALLOCATION_ORDER,
    scope: Sequence[str] = (),
    maybe_hot: bool = True,
) -> DataFrame:
    """Add ``cumulative_demand``, the running sum of ``quantity`` per material, including the current row."""
    return scan(
        demand,
        [*scope, "material_id"],
        order,
        {"cumulative_demand": running_sum(quantity)},
        maybe_hot,
    )


def with_projection(rows: DataFrame, labels: StatusLabels = ACTION_LABELS) -> DataFrame:
    """Add ``projected_balance`` and ``status``. A short row still consumes supply, so later rows stay short."""
    balance = F.col("opening_balance") - F.col("cumulative_demand")
    return rows.withColumns(
        {"projected_balance": balance, "status": coverage_status(balance, labels)}
    )


def net_requirements(
    demand: DataFrame,
    stock: DataFrame,
    inbound: DataFrame | None = None,
    *,
    quantity: str = "pending_qty",
    labels: StatusLabels = ACTION_LABELS,
    scope: Sequence[str] = (),
    maybe_hot: bool = True,
) -> DataFrame:
    """Net each material's dated demand against its opening balance and label each row as covered or short."""
    joined_df = with_supply(demand, stock, inbound, scope)
    return with_projection(
        with_cumulative_demand(joined_df, quantity, ALLOCATION_ORDER, scope, maybe_hot),
        labels,
    )
