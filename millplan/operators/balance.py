"""Compare total demand with total supply for each material, regardless of dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import floor_at_zero, total
from millplan.operators.demand import filter_open_lines, signed_pending
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import union_by_name
from millplan.operators.netting import with_opening_balance
from millplan.operators.supply import available_stock, open_quantity

# ``entries`` counts all rows that contribute to a total, and ``stock_rows`` counts only the strip stock rows.
LEDGER_AMOUNTS = ("pending_qty", "on_hand_qty", "inbound_qty", "stock_rows", "entries")

BALANCE_COLUMNS = (
    "material_id",
    "pending_qty",
    "on_hand_qty",
    "inbound_qty",
    "opening_balance",
    "to_produce_qty",
    "surplus_qty",
)


def build_ledger(
    components: DataFrame | None = None,
    stock: DataFrame | None = None,
    receipts: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build a ledger with one entry per open line, strip stock row and supply order in the given exports.

    All amounts are additive, so a balance needs one aggregation and no join, and it can be updated
    incrementally by reversing the old entries and adding the new ones.
    """

    def to_entries(df: DataFrame, **amounts: Column) -> DataFrame:
        amounts["entries"] = F.lit(1)
        columns = [amounts.get(name, F.lit(0)).alias(name) for name in LEDGER_AMOUNTS]
        return filter_not_null(df, "material_id").select(
            *scope, "material_id", *columns
        )

    entries = []
    if components is not None:
        entries.append(
            to_entries(filter_open_lines(components), pending_qty=signed_pending())
        )
    if stock is not None:
        strip_stock = available_stock(stock, scope=scope)
        entries.append(
            to_entries(
                strip_stock, on_hand_qty=F.col("on_hand_qty"), stock_rows=F.lit(1)
            )
        )
    if receipts is not None:
        entries.append(to_entries(receipts, inbound_qty=open_quantity()))
    return union_by_name(*entries)


def reverse_entries(entries: DataFrame) -> DataFrame:
    """Negate all amounts to produce reversing entries."""
    return entries.withColumns({name: -F.col(name) for name in LEDGER_AMOUNTS})


def aggregate_ledger(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum the entries per material and derive the quantity to produce and the surplus."""
    totals = entries.groupBy(*scope, "material_id").agg(
        *(total(name).alias(name) for name in LEDGER_AMOUNTS)
    )
    net_balance = F.col("opening_balance") - F.col("pending_qty")
    return with_opening_balance(totals).withColumns(
        {
            "to_produce_qty": floor_at_zero(-net_balance),
            "surplus_qty": floor_at_zero(net_balance),
        }
    )


def material_balance(
    components: DataFrame, stock: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return one row per material with demand, strip stock or supply orders. Duplicate stock rows are summed."""
    return aggregate_ledger(build_ledger(components, stock, receipts)).select(
        *BALANCE_COLUMNS
    )


def compute_opening_balances(stock: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the ``opening_balance`` and strip ``stock_rows`` count for each material with any supply."""
    return aggregate_ledger(build_ledger(stock=stock, receipts=receipts)).select(
        "material_id", "opening_balance", "stock_rows"
    )
