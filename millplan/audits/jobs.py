"""Data quality jobs for the exports, run before planning or on their own."""

from pyspark.sql import DataFrame, SparkSession

from millplan.audits import demand, folders, profiling, supply
from millplan.functions.parsing import INFER, CellFormats
from millplan.job import job
from millplan.operators.demand import DEMAND_KEY, dated_demand
from millplan.operators.joins import union_by_name
from millplan.plans.corrections import find_status_changes
from millplan.sources.date_formats import infer_date_formats
from millplan.sources.folders import FOLDER_KEY
from millplan.sources.number_formats import infer_number_separators
from millplan.sources.tables import SourceTables
from millplan.sources.workbooks import (
    QUANTITY_TEXT_COLUMNS,
    read_export_rows,
    read_quantity_texts,
    read_schedule_date_texts,
)
from millplan.storage.scratch import resolve_output_folder, save_table


@job
def missing_inputs(spark: SparkSession, source: str) -> DataFrame:
    """List the required exports missing from each folder, without reading any workbook."""
    tables = SourceTables(spark, source)
    return folders.missing_inputs(tables.files, tables.manifest)


@job
def validate_export_folders(spark: SparkSession, source: str) -> DataFrame:
    """Validate each export folder for planning and report the reason for any failure."""
    tables = SourceTables(spark, source)
    return folders.validate_folders(
        tables.files, read_export_rows(tables.files, tables.manifest), tables.manifest
    )


@job
def workbook_header_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check each workbook for missing required columns and for having no data rows."""
    tables = SourceTables(spark, source)
    return folders.audit_headers(
        read_export_rows(tables.files, tables.manifest), tables.manifest
    )


@job
def date_format_audit(spark: SparkSession, source: str) -> DataFrame:
    """Infer the format of each folder's text dates, and count the schedule slots that parse only with that format."""
    tables = SourceTables(spark, source)
    return infer_date_formats(
        read_schedule_date_texts(tables.files, tables.manifest), "date_text", FOLDER_KEY
    )


@job
def number_format_audit(spark: SparkSession, source: str) -> DataFrame:
    """Infer the format of each folder's text quantities, and count the cells that parse differently with that format."""
    tables = SourceTables(spark, source)
    return infer_number_separators(
        read_quantity_texts(tables.files, tables.manifest),
        [*QUANTITY_TEXT_COLUMNS.values()],
        FOLDER_KEY,
    )


@job
def misread_quantity_impact(spark: SparkSession, source: str) -> DataFrame:
    """Find demand that gets the wrong status because stock or supply uses a locale-specific format, such as ``1,5``."""
    locale_aware_tables = SourceTables(spark, source, CellFormats(number_format=INFER))
    return find_status_changes(
        SourceTables(spark, source).exports(),
        locale_aware_tables.stock,
        locale_aware_tables.receipts,
    )


@job
def component_line_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count component lines by outcome, and quarantine those dropped because of a missing value."""
    components = SourceTables(spark, source).components
    save_table(
        demand.find_dropped_lines(components),
        resolve_output_folder(spark, output),
        "quarantined_lines",
    )
    return demand.outcome_counts(components)


@job
def description_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find materials with inconsistent descriptions, which split an order's demand across multiple plan rows."""
    return demand.description_variants(SourceTables(spark, source).components)


@job
def order_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find orders that are inconsistent between the schedule and component exports."""
    tables = SourceTables(spark, source)
    return demand.find_order_discrepancies(tables.components, tables.schedules)


@job
def double_counted_lines(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate component lines and the excess demand they add."""
    return demand.find_duplicate_lines(SourceTables(spark, source).components)


@job
def suspect_quantities(
    spark: SparkSession, source: str, min_lines: int = 8, factor: float = 20
) -> DataFrame:
    """Flag outlier quantities that are likely typos and would cause shortages for a material's later orders."""
    return demand.suspect_quantities(
        SourceTables(spark, source).components, min_lines, factor
    )


@job
def unparsed_quantities(spark: SparkSession, source: str) -> DataFrame:
    """Report how many stock and supply quantities fail to parse and silently default to zero, and why."""
    tables = SourceTables(spark, source)
    return supply.classify_quantity_formats(
        tables.read("stock"), tables.read("receipts")
    )


@job
def duplicate_stock_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find materials duplicated in the stock export and the false demand they add to a plan."""
    tables = SourceTables(spark, source)
    return supply.find_duplicate_stock(tables.stock, tables.components)


@job
def unstocked_demand(spark: SparkSession, source: str) -> DataFrame:
    """List materials with demand that are missing from the stock export or assigned to another material group."""
    tables = SourceTables(spark, source)
    return supply.unstocked_demand(tables.components, tables.stock)


@job
def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile the exports and the dated demand: data type, row count and non-null count of every column."""
    tables = SourceTables(spark, source)
    dfs_by_name = {
        name: tables.read(name)
        for name in ("components", "schedules", "stock", "receipts")
    }
    dfs_by_name["dated_demand"] = dated_demand(tables.components, tables.schedules)
    return union_by_name(
        *(profiling.profile_table(df, name) for name, df in dfs_by_name.items())
    )


@job
def last_rows(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the last ``count`` rows of the dated demand, sorted by order number."""
    tables = SourceTables(spark, source)
    return profiling.get_last_rows(
        dated_demand(tables.components, tables.schedules), DEMAND_KEY, count
    )
