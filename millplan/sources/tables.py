"""Readers for a folder of export tables, each a Parquet file or directory named ``<table>.parquet``."""

import re
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.functions.parsing import INFER, STANDARD_FORMATS, CellFormats
from millplan.operators.supply import parse_receipts, typed_stock
from millplan.sources.date_formats import with_inferred_timestamps
from millplan.sources.exports import Exports
from millplan.sources.folders import (
    load_files_from_path,
    load_files_from_table,
    repartition_for_decoding,
)
from millplan.sources.manifest import Manifest
from millplan.sources.number_formats import normalize_numbers
from millplan.sources.schemas import SCHEMAS
from millplan.storage.filesystem import exists


@dataclass(frozen=True)
class SourceTables:
    """Lazily reads the tables in a source folder using their declared schemas."""

    spark: SparkSession
    source: str
    formats: CellFormats = STANDARD_FORMATS

    def _path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists in the source folder."""
        return exists(self.spark, self._path(name))

    def read(self, name: str) -> DataFrame:
        """Read a raw table as exported."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single-file table through a glob pattern.
        escaped_source = re.sub(r"([\\{}\[\]*?])", r"\\\1", self.source)
        return reader.parquet(f"{escaped_source}/{{{name}.parquet}}")

    @cached_property
    def components(self) -> DataFrame:
        """The component lines for all machines."""
        return self.read("components")

    @cached_property
    def schedules(self) -> DataFrame:
        """The schedule slots for all machines."""
        return self.read("schedules")

    @cached_property
    def stock(self) -> DataFrame:
        """The typed stock rows for all material groups."""
        stock_df = normalize_numbers(
            self.read("stock"), ["on_hand_raw"], self.formats.number_format
        )
        return typed_stock(stock_df, self.formats)

    @cached_property
    def receipts(self) -> DataFrame:
        """The typed supply orders."""
        formats = self.formats
        receipts_df = normalize_numbers(
            self.read("receipts"),
            ["ordered_raw", "delivered_raw"],
            formats.number_format,
        )
        if formats.time_format != INFER:
            return parse_receipts(receipts_df, formats)
        inferred_df = with_inferred_timestamps(
            receipts_df, "due_raw", "due_at"
        ).withColumn("due_raw", F.col("due_at").cast("string"))
        return parse_receipts(inferred_df, replace(formats, time_format=None))

    @cached_property
    def master(self) -> DataFrame:
        """The planning settings per material, or an empty DataFrame if the optional master table is missing."""
        if self.has("material_master"):
            return self.read("material_master")
        return self.spark.createDataFrame([], SCHEMAS["material_master"])

    def exports(self, with_receipts: bool = True) -> Exports:
        """Return the input tables for a plan."""
        return Exports(
            self.components,
            self.schedules,
            self.stock,
            self.receipts if with_receipts else None,
        )

    @cached_property
    def manifest(self) -> Manifest:
        """The manifest from the ``export_manifest`` table, falling back to the standard plant manifest."""
        if self.has("export_manifest"):
            return Manifest.from_table(self.read("export_manifest"))
        return Manifest.for_machines()

    @cached_property
    def files(self) -> DataFrame:
        """The ``export_files`` table, falling back to the workbooks in the source folder and its subfolders."""
        return self.find_files()

    def find_files(self, lasting_ids: bool = False) -> DataFrame:
        """Load the :attr:`files`. With ``lasting_ids``, their ids are stable across runs."""
        if self.has("export_files"):
            return repartition_for_decoding(
                load_files_from_table(self.read("export_files"))
            )
        return load_files_from_path(
            self.spark, self.source, self.manifest.lists_file, by_content=lasting_ids
        )
