"""Jobs that process the stock updates and component changes received after an export.

The merge jobs commit one batch for the events that arrived before each of their ``cutoffs``, and a final
batch for the rest. When rerun with the same ``output``, they resume from the stored state.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from millplan.changes import backtest, history
from millplan.changes.live import IncrementalPlan
from millplan.changes.merging import (
    ComponentTable,
    UpsertTable,
    StockTable,
    split_events_by_cutoff,
)
from millplan.functions.times import EXPORT_DAY
from millplan.job import job
from millplan.plans.publishing import log_summary
from millplan.sources.tables import SourceTables
from millplan.storage.scratch import resolve_output_folder, save_table

DEFAULT_CUTOFFS = (datetime(2025, 3, 31),)


@job
def upsert_stock(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: tuple[datetime, ...] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert stock updates into the stock table, keeping the latest values for each material."""
    tables = SourceTables(spark, source)
    table = StockTable(spark, f"{resolve_output_folder(spark, output)}/merged_stock")
    return _merge_event_batches(
        table,
        tables.read("stock"),
        split_events_by_cutoff(tables.read("stock_updates"), cutoffs),
    )


@job
def merge_component_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: tuple[datetime, ...] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Apply line inserts, updates and deletes to the component table."""
    tables = SourceTables(spark, source)
    table = ComponentTable(
        spark, f"{resolve_output_folder(spark, output)}/merged_components"
    )
    return _merge_event_batches(
        table,
        tables.components,
        split_events_by_cutoff(tables.read("component_changes"), cutoffs),
    )


def _merge_event_batches(
    table: UpsertTable, initial_snapshot: DataFrame, batches: list[DataFrame]
) -> DataFrame:
    table.start(initial_snapshot)
    for batch in batches:
        table.merge(table.version() + 1, batch)
    return table.read()


@job
def incremental_replan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: tuple[datetime, ...] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Update a stored plan incrementally, replanning only the materials affected by updates and changes."""
    tables = SourceTables(spark, source)
    plan = IncrementalPlan(tables, f"{resolve_output_folder(spark, output)}/live_plan")
    plan.start()
    update_batches, change_batches = (
        split_events_by_cutoff(tables.read(name), cutoffs)
        for name in ("stock_updates", "component_changes")
    )
    for batch in zip(update_batches, change_batches):
        plan.apply(*batch)
    return plan.read()


@job
def stock_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save each material's stock history as an SCD Type 2 table for point-in-time lookups."""
    periods = history.build_stock_history(
        SourceTables(spark, source).read("stock_updates")
    )
    return save_table(periods, resolve_output_folder(spark, output), "stock_history")


@job
def stock_at_order_date(spark: SparkSession, source: str) -> DataFrame:
    """Compare each order's demand with the latest reported stock as of its planned start."""
    tables = SourceTables(spark, source)
    return history.stock_at_order_date(
        tables.components, tables.schedules, tables.read("stock_updates")
    )


@job
def daily_withdrawals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the issued and returned quantities per material and day."""
    tables = SourceTables(spark, source)
    return history.daily_withdrawals(
        history.compute_withdrawal_movements(
            tables.components, tables.read("component_changes")
        )
    )


@job
def reconcile_stock_movements(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile changes in reported stock with recorded withdrawals to find unexplained losses and gains."""
    tables = SourceTables(spark, source)
    movements = history.compute_withdrawal_movements(
        tables.components, tables.read("component_changes")
    )
    return history.reconcile_stock(tables.read("stock_updates"), movements)


@job
def backtest_plan_verdicts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_day: date = EXPORT_DAY,
    days: int = 56,
) -> DataFrame:
    """Check whether orders that the plan marked as covered or short withdrew their material by their planned day.

    Also writes an ``outcome_counts`` table with the row count per status and outcome.
    """
    tables = SourceTables(spark, source)
    folder = resolve_output_folder(spark, output)
    outcomes = backtest.verdict_outcomes(
        tables.exports(), tables.read("component_changes"), first_day, days
    )
    saved_outcomes = save_table(outcomes, folder, "verdict_outcomes")
    counts = save_table(
        backtest.outcome_counts(saved_outcomes), folder, "outcome_counts"
    )
    log_summary(backtest.outcome_counts, counts, f"{folder}/outcome_counts")
    return saved_outcomes
