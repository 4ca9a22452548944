"""Bulk workbook decoding. Files are parsed in executor tasks, and cells are cast with Spark expressions."""

from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import replace
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.parsing import (
    INFER,
    STANDARD_FORMATS,
    CellFormats,
    parse_quantity,
    parse_time,
)
from millplan.session import register_pickle_by_value
from millplan.sources.date_formats import with_inferred_timestamps
from millplan.sources.folders import FOLDER_KEY
from millplan.sources.manifest import EXPORT_COLUMNS, HEADERS, Manifest
from millplan.sources.number_formats import normalize_numbers
from millplan.sources.xlsx import (
    NUMBER,
    TEXT,
    TIME,
    SheetColumns,
    read_first_sheet,
    read_plain_columns,
)
from millplan.storage.scratch import materialize
from millplan.storage.task_files import read_file

register_pickle_by_value(__name__)

HEADER_ROW = 1
ROWS_PER_BATCH = 10_000
# Maps each export quantity column to the column that holds its raw value when the cell is text.
QUANTITY_TEXT_COLUMNS = {
    name: f"{name}_text"
    for names in EXPORT_COLUMNS.values()
    for name in names
    if name.endswith("_qty")
}

_CONTENT_COLUMNS = ("file_bytes", "file_path")
_CELLS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("col_no", pa.int32()),
            ("kind", pa.string()),
            ("value", pa.string()),
            ("header", pa.string()),
        ]
    )
)
_CELLS_SPARK_TYPE = "array<struct<col_no:int,kind:string,value:string,header:string>>"


def sheet_rows(
    files_df: DataFrame,
    headers: Collection[str] | None = None,
    ignore_others: bool = False,
    kinds: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decode each file's first sheet into rows, replacing the file content with ``row_no`` and ``cells``.

    Every file produces a header row, whose ``cells`` is null if the file is unreadable. Data rows are
    included if they have a value under any header. ``headers`` restricts the cells to the leftmost
    column matching each given header, and ``ignore_others`` skips decoding the other columns entirely.
    A row's cells are stored in one array, so casting them needs no shuffle. If ``kinds`` maps every file name to
    its export kind, each batch of files is decoded in kind order, which clusters rows by kind without sorting them.
    """
    schema = f"{files_df.drop(*_CONTENT_COLUMNS).schema.toDDL()}, row_no int, cells {_CELLS_SPARK_TYPE}"
    decode = partial(_iter_row_batches, wanted=headers, ignore_others=ignore_others)
    return files_df.mapInArrow(
        partial(_decode_batches, decode=decode, kinds=kinds), schema
    )


@cache
def is_header_row() -> Column:
    """Return a predicate for the header row, which every file has exactly once."""
    return F.col("row_no") == HEADER_ROW


def explode_typed_cells(rows_df: DataFrame) -> DataFrame:
    """Explode data rows into one row per cell, with the value in the column matching its type."""
    cells_df = rows_df.filter(~is_header_row()).select(
        "file_id", "row_no", F.inline("cells")
    )
    kind, value = F.col("kind"), F.col("value")
    return cells_df.select(
        "file_id",
        "row_no",
        "col_no",
        "header",
        F.when(kind == TEXT, value).alias("text_value"),
        F.when(kind == NUMBER, value).cast("double").alias("number_value"),
        F.when(kind == TIME, value).cast("timestamp_ntz").alias("time_value"),
    )


def get_cell_value(column: str, *kinds: str) -> Column:
    """Return the cell value under the column's header, or null if the cell type is not in ``kinds``."""
    cell = F.get(
        "cells", (F.array_position("cells.header", HEADERS[column]) - 1).cast("int")
    )
    return F.when(cell["kind"].isin(*kinds), cell["value"])


@cache
def typed_column(name: str, formats: CellFormats = STANDARD_FORMATS) -> Column:
    """Extract a typed export column from a sheet row's cells. Ids are strings, regardless of cell type."""
    if name == "thickness_mm":
        return get_cell_value(name, NUMBER).cast("double")
    if name == "sequenced_at" and formats.time_format:
        return F.coalesce(
            parse_time(get_cell_value(name, TIME)),
            parse_time(get_cell_value(name, TEXT), formats.time_format),
        )
    if name == "sequenced_at":
        return parse_time(get_cell_value(name, TIME, TEXT))
    value = get_cell_value(name, TEXT, NUMBER)
    return (
        parse_quantity(value, formats.scale) if name in QUANTITY_TEXT_COLUMNS else value
    )


def read_export_rows(
    files_df: DataFrame, manifest: Manifest, formats: CellFormats = STANDARD_FORMATS
) -> DataFrame:
    """Decode the manifest's files into one DataFrame with the typed columns of every export kind.

    ``export_kind`` and ``machine`` come from the manifest. In each file's header row, ``headers``
    holds the recognized headers, or null if the file is unreadable. A date or number format of
    ``infer`` is resolved per folder by majority vote over the given files. Formats apply only
    to text cells, never to date or number cells.
    """
    infer_time_format = formats.time_format == INFER
    rows_df = _decode_typed_rows(
        files_df,
        manifest,
        replace(formats, time_format=None) if infer_time_format else formats,
    )
    if not (infer_time_format or formats.number_format):
        return rows_df.drop("cells")
    output_columns = rows_df.drop("cells").columns
    rows_df = rows_df.select(
        *output_columns,
        *_build_text_columns({"sequenced_at": "date_text"} | QUANTITY_TEXT_COLUMNS),
    )
    if INFER in (formats.time_format, formats.number_format):
        rows_df = materialize(rows_df)
    if infer_time_format:
        inferred_df = with_inferred_timestamps(
            rows_df, "date_text", "inferred_at", FOLDER_KEY
        )
        rows_df = inferred_df.withColumn(
            "sequenced_at", F.coalesce("sequenced_at", "inferred_at")
        )
    if formats.number_format:
        rows_df = _parse_localized_quantities(rows_df, formats)
    return rows_df.select(*output_columns)


def read_schedule_date_texts(files_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the folder key and ``date_text`` (null unless the date is text) for each row of the manifest's schedules."""
    schedule_files_df = files_df.filter(manifest.of_kind("schedules").lists_file)
    rows_df = sheet_rows(
        schedule_files_df, [HEADERS["sequenced_at"]], ignore_others=True
    )
    return rows_df.select(
        *FOLDER_KEY, *_build_text_columns({"sequenced_at": "date_text"})
    )


def read_quantity_texts(files_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the folder key and text quantities (see ``QUANTITY_TEXT_COLUMNS``) for each row of the manifest's files."""
    rows_df = sheet_rows(
        files_df.filter(manifest.lists_file),
        [HEADERS[name] for name in QUANTITY_TEXT_COLUMNS],
        ignore_others=True,
    )
    return rows_df.select(*FOLDER_KEY, *_build_text_columns(QUANTITY_TEXT_COLUMNS))


def _build_text_columns(aliases: dict[str, str]) -> list[Column]:
    return [
        F.when(~is_header_row(), get_cell_value(column, TEXT)).alias(alias)
        for column, alias in aliases.items()
    ]


def _parse_localized_quantities(rows_df: DataFrame, formats: CellFormats) -> DataFrame:
    quantity_exprs = {
        name: F.when(F.isnull(text_col), F.col(name)).otherwise(
            parse_quantity(F.col(text_col), formats.scale)
        )
        for name, text_col in QUANTITY_TEXT_COLUMNS.items()
    }
    normalized_df = normalize_numbers(
        rows_df, [*QUANTITY_TEXT_COLUMNS.values()], formats.number_format, FOLDER_KEY
    )
    return normalized_df.withColumns(quantity_exprs)


def _decode_typed_rows(
    files_df: DataFrame, manifest: Manifest, formats: CellFormats
) -> DataFrame:
    columns = dict.fromkeys(name for names in EXPORT_COLUMNS.values() for name in names)
    selected_headers = {HEADERS[name] for name in columns} | {
        header for _, header in manifest.needed_headers()
    }
    kinds = {entry.file_name: entry.export_kind for entry in manifest.entries}
    rows_df = sheet_rows(
        files_df.filter(manifest.lists_file), selected_headers, kinds=kinds
    )
    return rows_df.withColumns(
        {
            "export_kind": manifest.file_entry["export_kind"],
            "machine": manifest.file_entry["machine"],
            "headers": F.when(is_header_row(), F.col("cells.header")),
            **{name: typed_column(name, formats) for name in columns},
        }
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], decode: Callable, kinds: Mapping[str, str] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns(list(_CONTENT_COLUMNS))
        file_indices = range(len(batch))
        if kinds:
            file_indices = np.argsort(
                [kinds[name] for name in batch["file_name"].to_pylist()], kind="stable"
            ).tolist()
        for index in file_indices:
            content = batch["file_bytes"][index]
            path = batch["file_path"][index]
            for row_numbers, cells in decode(
                content.as_py() if content.is_valid else read_file(path.as_py())
            ):
                file_metadata = metadata.take(np.full(len(cells), index))
                yield file_metadata.append_column("row_no", row_numbers).append_column(
                    "cells", cells
                )


def _iter_row_batches(
    content: bytes, wanted: Collection[str] | None, ignore_others: bool
) -> Iterator[tuple[pa.Array, pa.Array]]:
    if ignore_others and wanted and (columns := read_plain_columns(content, wanted)):
        yield from _columns_to_row_batches(columns)
        return
    rows = _iter_rows_with_headers(content, wanted, ignore_others)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        row_numbers, cells = zip(*chunk)
        yield pa.array(row_numbers, pa.int32()), pa.array(cells, _CELLS_ARROW_TYPE)


def _columns_to_row_batches(
    columns: SheetColumns,
) -> Iterator[tuple[pa.Array, pa.Array]]:
    distinct_cells = pa.array(columns.cells, _CELLS_ARROW_TYPE.value_type)
    non_empty_rows = np.flatnonzero((columns.places >= 0).any(axis=1))
    for row_indices in np.split(
        non_empty_rows, range(ROWS_PER_BATCH, len(non_empty_rows), ROWS_PER_BATCH)
    ):
        cell_indices = columns.places[row_indices]
        offsets = pa.array(
            np.append(0, (cell_indices >= 0).sum(axis=1).cumsum()), pa.int32()
        )
        yield pa.array(columns.row_numbers[row_indices]), pa.ListArray.from_arrays(
            offsets, distinct_cells.take(cell_indices[cell_indices >= 0])
        )


def _iter_rows_with_headers(
    content: bytes, wanted: Collection[str] | None, ignore_others: bool
) -> Iterator[tuple]:
    sheet = read_first_sheet(content, wanted if ignore_others else None)
    if sheet is None:
        yield HEADER_ROW, None
        return

    headers = {
        col_no: value
        for col_no, kind, value in sheet.setdefault(HEADER_ROW, [])
        if kind == TEXT
    }
    selected_headers = headers
    if wanted is not None:
        first_col_by_header = {
            header: col_no for col_no, header in sorted(headers.items(), reverse=True)
        }
        selected_headers = {
            col_no: header
            for header, col_no in first_col_by_header.items()
            if header in wanted
        }

    for row_no, cells in sheet.items():
        selected_cells = [
            (*cell, selected_headers[cell[0]])
            for cell in cells
            if cell[0] in selected_headers
        ]
        if (
            selected_cells
            or row_no == HEADER_ROW
            or any(cell[0] in headers for cell in cells)
        ):
            yield row_no, selected_cells
