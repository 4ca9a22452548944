"""Jobs that report on the standard plan and on changes between a plant's planning runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millplan.functions.times import HORIZON_START, HORIZON_WEEKS
from millplan.job import job
from millplan.plans.folder_runs import plan_folders, read_folders, filter_valid_folders
from millplan.plans.rules import with_inbound
from millplan.reports import machines, materials, runs, shortages, summaries
from millplan.sources.tables import SourceTables
from millplan.sources.workbooks import read_export_rows, is_header_row


def _build_plan(spark: SparkSession, source: str) -> DataFrame:
    return with_inbound(SourceTables(spark, source).exports())


@job
def status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count plan rows by coverage status, most frequent first."""
    return summaries.status_counts(_build_plan(spark, source))


@job
def shortage_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the plan's row, material, order and shortage counts."""
    return summaries.shortage_summary(_build_plan(spark, source))


@job
def inbound_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each demanded material's opening balance is still in production."""
    return summaries.inbound_impact(_build_plan(spark, source))


@job
def shortage_list(spark: SparkSession, source: str) -> DataFrame:
    """List the plan rows that need production, with their shortage quantities."""
    return shortages.shortage_list(_build_plan(spark, source))


@job
def material_runout(spark: SparkSession, source: str) -> DataFrame:
    """Rank short materials by stockout date, with the first order each one blocks."""
    return shortages.material_runout(_build_plan(spark, source))


@job
def order_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each order is fully covered, and which material has its largest shortage."""
    return shortages.order_readiness(_build_plan(spark, source))


@job
def die_thickness_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up demand and shortage by forming die and thickness, with subtotals, to size production runs."""
    return shortages.die_thickness_rollup(_build_plan(spark, source))


@job
def top_shortages_per_die(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` materials by shortage quantity for each forming die."""
    return shortages.top_shortages_per_die(_build_plan(spark, source), count)


@job
def machine_shortage_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Count scheduled orders with a shortage per machine and day, with a seven-day look-ahead."""
    return machines.shortage_calendar(
        _build_plan(spark, source), SourceTables(spark, source).schedules
    )


@job
def die_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Group each machine's consecutive orders on the same die into campaigns, and count their short orders."""
    return machines.die_campaigns(
        _build_plan(spark, source), SourceTables(spark, source).schedules
    )


@job
def material_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign ABC classes by share of pending demand, so planners can focus on the highest-demand materials."""
    return materials.classify_abc(SourceTables(spark, source).components)


@job
def date_tie_risk(spark: SparkSession, source: str) -> DataFrame:
    """Find orders with the same timestamp whose share of the remaining stock depends only on the tie-breaker."""
    return materials.date_tie_risk(SourceTables(spark, source).exports())


@job
def weekly_balance_grid(
    spark: SparkSession,
    source: str,
    first_monday: date = HORIZON_START,
    weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Project each material's weekly demand, supply and closing balance."""
    return materials.weekly_balances(
        SourceTables(spark, source).exports(), first_monday, weeks
    )


@job
def available_to_promise(
    spark: SparkSession,
    source: str,
    first_monday: date = HORIZON_START,
    weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Compute the quantity per material and week available to new orders without affecting planned ones."""
    weekly_df = materials.weekly_balances(
        SourceTables(spark, source).exports(), first_monday, weeks, demanded_only=False
    )
    return materials.available_to_promise(weekly_df).drop("demand_qty", "supply_qty")


@job
def plan_run_diff(spark: SparkSession, source: str) -> DataFrame:
    """Diff a plant's consecutive plans to find new, resolved and removed shortages."""
    tables = SourceTables(spark, source)
    folder_runs = plan_folders(tables.files, tables.manifest)
    return runs.diff_consecutive_runs(folder_runs.plan, folder_runs.valid_runs())


@job
def explain_balance_changes(spark: SparkSession, source: str) -> DataFrame:
    """Break down each material's balance change between a plant's runs by stock, supply and order category."""
    tables = SourceTables(spark, source)
    _, validation_df, exports = read_folders(tables.files, tables.manifest)
    return runs.balance_changes(exports, filter_valid_folders(validation_df))


@job
def shortage_aging(spark: SparkSession, source: str) -> DataFrame:
    """Find material shortages that persist across consecutive planning runs, and their duration."""
    tables = SourceTables(spark, source)
    folder_runs = plan_folders(tables.files, tables.manifest)
    return runs.find_shortage_periods(folder_runs.plan, folder_runs.valid_runs())


@job
def schedule_slippage(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often and by how much each order's date changes between exports."""
    tables = SourceTables(spark, source)
    schedule_rows_df = read_export_rows(
        tables.files, tables.manifest.of_kind("schedules")
    )
    return runs.schedule_slippage(schedule_rows_df.filter(~is_header_row()))
