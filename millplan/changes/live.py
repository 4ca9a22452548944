"""Per-material results that are maintained incrementally as stock and component lines change."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.changes.merging import ComponentTable, StockTable
from millplan.functions.quantities import widen_decimals, or_zero, total
from millplan.operators.balance import (
    BALANCE_COLUMNS,
    build_ledger,
    aggregate_ledger,
    reverse_entries,
)
from millplan.operators.demand import (
    DEMAND_KEY,
    filter_open_lines,
    order_dates,
    signed_pending,
)
from millplan.operators.joins import union_by_name
from millplan.operators.netting import net_requirements
from millplan.operators.supply import available_stock, open_supply, typed_stock
from millplan.plans.rules import PLAN_COLUMNS, with_inbound
from millplan.session import task_count
from millplan.sources.tables import SourceTables
from millplan.storage.batches import KeyedTable, KeySet
from millplan.storage.scratch import run_concurrently, materialize, scratch_step


class IncrementalResult(ABC):
    """Base class for a per-material result derived incrementally from the merged stock and component tables.

    The result is written last and applies all changes since its own version. The next batch therefore
    recovers from a failure at any point, whether it is a retry or a new batch.
    """

    name: str
    grouped = False

    def __init__(self, tables: SourceTables, folder: str):
        self.tables = tables
        self.stock = StockTable(tables.spark, f"{folder}/stock")
        self.components = ComponentTable(tables.spark, f"{folder}/components")
        self.result = KeyedTable(
            tables.spark, f"{folder}/{self.name}", ["material_id"], grouped=self.grouped
        )

    def start(self) -> None:
        """Write the initial snapshot of the exports and the result, skipping tables that already exist."""
        actions = [
            lambda: self.stock.start(self.tables.read("stock")),
            lambda: self.components.start(self.tables.components),
        ]
        if not self.result.exists():
            actions.append(lambda: self.result.upsert(0, self._initial()))
        run_concurrently(self.tables.spark, *actions)

    def apply(self, stock_updates: DataFrame, component_changes: DataFrame) -> None:
        """Merge a batch of changes and refresh the result for the affected materials."""
        version = max(self.stock.version(), self.components.version()) + 1
        run_concurrently(
            self.tables.spark,
            lambda: self.stock.merge(version, stock_updates),
            lambda: self.components.merge(version, component_changes),
        )
        since = self.result.version()
        with scratch_step(self.tables.spark):
            self._refresh(
                version,
                self.components.changes_since(since),
                typed_stock(self.stock.changes_since(since)),
            )

    @abstractmethod
    def _initial(self) -> DataFrame:
        """Compute the initial result from the original exports."""

    @abstractmethod
    def _refresh(self, version: int, lines: DataFrame, stock: DataFrame) -> None:
        """Write a result version from the before and after images of changed rows. ``is_new`` flags after images."""


class IncrementalPlan(IncrementalResult):
    """Incrementally maintained standard plan. Materials are independent, so only affected ones are replanned.

    Their demand is rebuilt from their stored plan rows plus the changed lines. Order dates and inbound supply
    are saved to keyed tables during initialization, so processing a batch never reads the exports.
    """

    name = "plan"
    grouped = True

    def __init__(self, tables: SourceTables, folder: str):
        super().__init__(tables, folder)
        self._dates = KeyedTable(tables.spark, f"{folder}/order_dates", ["order_id"])
        self._inbound = KeyedTable(tables.spark, f"{folder}/inbound", ["material_id"])

    def start(self) -> None:
        run_concurrently(
            self.tables.spark,
            super().start,
            lambda: self._dates.upsert(0, order_dates(self.tables.schedules)),
            lambda: self._inbound.upsert(0, open_supply(self.tables.receipts)),
        )

    def read(self) -> DataFrame:
        """Return the current plan."""
        return self.result.read()

    def _initial(self) -> DataFrame:
        return widen_decimals(with_inbound(self.tables.exports()))

    def _refresh(self, version: int, lines: DataFrame, stock: DataFrame) -> None:
        lines = materialize(lines)
        affected = KeySet(
            materialize(
                union_by_name(
                    lines.select("material_id"), stock.select("material_id")
                ).distinct()
            )
        )
        pending_delta = F.when(F.col("is_new"), signed_pending()).otherwise(
            -signed_pending()
        )
        deltas = filter_open_lines(lines).select(
            *DEMAND_KEY, pending_delta.alias("pending_qty")
        )
        demand = self._demand(affected, KeySet(deltas))
        strip_stock = available_stock(typed_stock(self.stock.rows_of(affected)))
        plan = net_requirements(
            demand, strip_stock, self._inbound.rows_of(affected)
        ).select(*PLAN_COLUMNS)
        self.result.upsert(version, widen_decimals(plan), cleared=affected.rows)

    def _demand(self, affected: KeySet, deltas: KeySet) -> DataFrame:
        """Return dated demand for the affected materials by applying the deltas to their stored plan rows."""
        stored_plan = self.result.rows_of(affected)
        previous_demand = stored_plan.select(
            *DEMAND_KEY, "sequenced_at", F.col("pending_qty").alias("planned_qty")
        )
        entries = union_by_name(
            previous_demand,
            deltas.rows.join(self._dates.read(near=deltas), "order_id", "left"),
        )
        max_entries = self.result.size_near(affected) + sum(
            self._dates.buckets_of(deltas).values()
        )
        # Stored rows are clustered by material, so repartition before any partial aggregation to avoid skew.
        repartitioned = entries.repartition(
            task_count(self.tables.spark, max_entries), *DEMAND_KEY
        )
        # Use max because a material with multiple stock rows has duplicate demand rows in the plan.
        pending = (or_zero(F.max("planned_qty")) + total("pending_qty")).alias(
            "pending_qty"
        )
        return (
            repartitioned.groupBy(*DEMAND_KEY, "sequenced_at")
            .agg(pending)
            .filter(F.col("pending_qty") > 0)
        )


class IncrementalBalance(IncrementalResult):
    """Material balance that applies changes as deltas, so unchanged lines are not re-aggregated."""

    name = "balance"

    def read(self) -> DataFrame:
        """Return the balance of each material that still has demand, strip stock or supply orders."""
        return self.result.read().filter(F.col("entries") > 0).select(*BALANCE_COLUMNS)

    def _initial(self) -> DataFrame:
        return self._totals(
            build_ledger(
                self.tables.components, self.tables.stock, self.tables.receipts
            )
        )

    def _refresh(self, version: int, lines: DataFrame, stock: DataFrame) -> None:
        old, new = (
            build_ledger(lines.filter(cond), stock.filter(cond))
            for cond in (~F.col("is_new"), F.col("is_new"))
        )
        deltas = materialize(self._totals(union_by_name(reverse_entries(old), new)))
        self.result.upsert(
            version, self._totals(union_by_name(self.result.rows_of(deltas), deltas))
        )

    @staticmethod
    def _totals(entries: DataFrame) -> DataFrame:
        return widen_decimals(aggregate_ledger(entries))
