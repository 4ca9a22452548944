"""Jobs that ingest exported workbooks into tables.

The source folder contains either an ``export_files`` table, an archive of workbooks laid out as
``<plant id>/<yyyyMMdd_HHmmss>/<file>``, or the workbooks of a single run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.functions.parsing import CellFormats
from millplan.job import job
from millplan.sources.folders import FOLDER_KEY
from millplan.sources.ingest import IngestedExport
from millplan.sources.tables import SourceTables
from millplan.sources.workbooks import sheet_rows, explode_typed_cells
from millplan.storage.scratch import resolve_output_folder, save_table


@job
def ingest_workbooks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode every workbook into typed cells, regardless of its columns, and record the unreadable files."""
    folder = resolve_output_folder(spark, output)
    rows_df = save_table(
        sheet_rows(SourceTables(spark, source).files), folder, "sheet_rows"
    )
    save_table(
        rows_df.filter(F.col("cells").isNull()).select(
            "file_id", *FOLDER_KEY, "file_name"
        ),
        folder,
        "unreadable_files",
    )
    return explode_typed_cells(rows_df)


@job
def ingest_components(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    number_format: str | None = None,
) -> DataFrame:
    """Load new component workbooks for all machines into one typed table, matching columns by header."""
    return _ingest(
        spark, source, output, "components", CellFormats(number_format=number_format)
    )


@job
def ingest_schedules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    time_format: str | None = None,
    number_format: str | None = None,
) -> DataFrame:
    """Load new schedule workbooks for all machines into one typed table, parsing dates from date or text cells."""
    formats = CellFormats(time_format=time_format, number_format=number_format)
    return _ingest(spark, source, output, "schedules", formats)


@job
def ingest_stock(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    number_format: str | None = None,
) -> DataFrame:
    """Load new stock workbooks for all plants and runs into one typed table."""
    return _ingest(
        spark, source, output, "stock", CellFormats(number_format=number_format)
    )


@job
def ingest_receipts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    number_format: str | None = None,
) -> DataFrame:
    """Load new workbooks of open supply orders for all plants and runs into one typed table."""
    return _ingest(
        spark, source, output, "receipts", CellFormats(number_format=number_format)
    )


def _ingest(
    spark: SparkSession,
    source: str,
    output: str | None,
    kind: str,
    formats: CellFormats,
) -> DataFrame:
    source_tables = SourceTables(spark, source)
    folder = resolve_output_folder(spark, output)
    target_table = IngestedExport(spark, folder, kind)
    target_table.load(
        source_tables.find_files(lasting_ids=True), source_tables.manifest, formats
    )
    save_table(target_table.unreadable_files(), folder, f"unreadable_{kind}")
    return target_table.rows()
