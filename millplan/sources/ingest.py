"""Incremental ingestion of one kind of workbook into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.functions.parsing import STANDARD_FORMATS, CellFormats
from millplan.sources.folders import FOLDER_KEY
from millplan.sources.manifest import EXPORT_COLUMNS, MACHINE_KINDS, Manifest
from millplan.sources.workbooks import read_export_rows, is_header_row
from millplan.storage.batches import BatchLog


class IngestedExport:
    """An append-only table of the rows ingested from all workbooks of one export kind.

    Each file's header row is stored with its data and marks the file as loaded. Both are committed
    in a single write, so an interrupted job cannot cause a file to be loaded twice or skipped.
    """

    def __init__(self, spark: SparkSession, folder: str, kind: str):
        self.kind = kind
        self._log = BatchLog(spark, f"{folder}/{kind}")
        machine_columns = ["machine"] if kind in MACHINE_KINDS else []
        self._columns = [
            "file_id",
            "row_no",
            *FOLDER_KEY,
            *machine_columns,
            *EXPORT_COLUMNS[kind],
        ]

    def load(
        self,
        files_df: DataFrame,
        manifest: Manifest,
        formats: CellFormats = STANDARD_FORMATS,
    ) -> None:
        """Append the manifest's files that are not loaded yet. Unreadable files are retried on the next load."""
        if self._log.batches():
            loaded_df = self._log.read().filter(is_header_row() & F.col("readable"))
            # Ignore run_at when matching files on disk: a flat folder's timestamp changes with each new export.
            run_condition = files_df["file_path"].isNotNull() | (
                files_df["run_at"] == loaded_df["run_at"]
            )
            key_conditions = [
                files_df[name] == loaded_df[name] for name in ("file_id", "plant_id")
            ]
            files_df = files_df.join(
                loaded_df, [*key_conditions, run_condition], "left_anti"
            )
        rows_df = read_export_rows(files_df, manifest.of_kind(self.kind), formats)
        is_readable = (~is_header_row() | F.col("headers").isNotNull()).alias(
            "readable"
        )
        self._log.append(
            self._log.last_batch() + 1,
            rows_df.select(*self._columns, "file_name", is_readable),
        )

    def rows(self) -> DataFrame:
        """Return the typed data rows, excluding header rows."""
        return self._log.read().filter(~is_header_row()).select(*self._columns)

    def unreadable_files(self) -> DataFrame:
        """Return the files that were unreadable in every load attempt so far."""
        attempts_by_file = (
            self._log.read()
            .filter(is_header_row())
            .groupBy("file_id", *FOLDER_KEY, "file_name")
        )
        return (
            attempts_by_file.agg(F.max("readable").alias("readable"))
            .filter(~F.col("readable"))
            .drop("readable")
        )
