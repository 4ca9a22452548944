"""Jobs that read source tables as file streams.

Each job processes all available data in micro-batches of at most ``files_per_batch`` files and returns
its cumulative result. When rerun with the same ``output``, it reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from millplan.changes.live import IncrementalBalance
from millplan.job import job
from millplan.operators.balance import material_balance
from millplan.sources.folders import load_files_from_table
from millplan.sources.tables import SourceTables
from millplan.storage.scratch import resolve_output_folder
from millplan.streaming import demand, stock, workbooks


@job
def stream_workbook_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run planning for each export folder as soon as its last required workbook arrives."""
    tables = SourceTables(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/workbook_runs"
    files = load_files_from_table(tables.stream("export_files", files_per_batch))
    return workbooks.process_export_folders(files, tables.manifest, folder)


@job
def stream_pending_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update pending demand incrementally as the machines' component exports arrive."""
    components = SourceTables(spark, source).stream("components", files_per_batch)
    return demand.maintain_pending_demand(
        components, f"{resolve_output_folder(spark, output)}/live_demand"
    )


@job
def stream_dated_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    salts: int = 4,
) -> DataFrame:
    """Join schedule dates to component lines when the two exports arrive separately and in any order."""
    tables = SourceTables(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/dated_lines"
    components, schedules = (
        tables.stream(name, files_per_batch) for name in ("components", "schedules")
    )
    return demand.maintain_dated_lines(components, schedules, folder, salts)


@job
def stream_shift_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count component changes per machine and shift, writing those over a day late to a separate table."""
    changes = SourceTables(spark, source).stream("component_changes", files_per_batch)
    return demand.maintain_shift_changes(
        changes, f"{resolve_output_folder(spark, output)}/shift_changes"
    )


@job
def stream_material_balance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each material's shortage quantity incrementally from stock updates and component changes."""
    tables = SourceTables(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/live_balance"
    updates, changes = (
        tables.stream(name, files_per_batch)
        for name in ("stock_updates", "component_changes")
    )
    return stock.maintain_balance(
        IncrementalBalance(tables, folder), updates, changes, folder
    )


@job
def stream_shortage_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert whenever a stock update moves a material into or out of shortage."""
    tables = SourceTables(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/shortage_alerts"
    balances = material_balance(tables.components, tables.stock, tables.receipts)
    return stock.maintain_shortage_alerts(
        tables.stream("stock_updates", files_per_batch), balances, folder
    )


@job
def stream_stale_stock(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    hours: int = 168,
) -> DataFrame:
    """Detect materials with no stock update for more than ``hours`` (default: one week)."""
    updates = SourceTables(spark, source).stream("stock_updates", files_per_batch)
    return stock.maintain_update_gaps(
        updates, f"{resolve_output_folder(spark, output)}/stale_stock_{hours}h", hours
    )
