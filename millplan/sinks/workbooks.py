"""Bulk export of a plan as workbooks. Each task writes complete workbooks of bounded size."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from millplan.functions.quantities import TOTAL_TYPE, total
from millplan.operators.joins import union_by_name
from millplan.operators.netting import is_short
from millplan.operators.sequence import Slicing, row_number
from millplan.session import parallelism
from millplan.sinks.ordering import get_sort_columns
from millplan.sinks.xlsx import (
    MAX_DATA_ROWS,
    header_xml,
    rows_xml,
    stored_value,
    build_workbook,
)
from millplan.sources.folders import list_folder_files, build_single_folder_df
from millplan.sources.manifest import HEADERS
from millplan.sources.workbooks import (
    HEADER_ROW,
    get_cell_value,
    is_header_row,
    sheet_rows,
    typed_column,
)
from millplan.sources.xlsx import NUMBER
from millplan.storage.filesystem import (
    list_child_names,
    create_folder,
    exists,
    qualify_path,
)
from millplan.storage.scratch import materialize
from millplan.storage.task_files import write_file

PREFIX, SUFFIX = "plan", ".xlsx"
CURRENT_EXPORT = "CURRENT"
_ROWS_PER_BATCH = 2048
_CONTINUATION_FILE_PATTERN = r"\Aplan_[0-9]+\.xlsx\z"


def write_workbooks(
    plan: DataFrame,
    folder: str,
    name: Column,
    by: Sequence[str] = (),
    rows_per_book: int = MAX_DATA_ROWS,
    always_for: DataFrame | None = None,
) -> DataFrame:
    """Write each group of a materialized plan in date order, split into workbooks of up to ``rows_per_book`` rows.

    ``name`` builds a group's base file name from its ``by`` columns; workbooks after the first get a
    numeric suffix. The groups in ``always_for`` get a workbook even if they have no rows. Returns the
    ``by`` columns, ``book_no`` and ``file_name`` of each workbook written.
    """
    if not 1 <= rows_per_book <= MAX_DATA_ROWS:
        raise ValueError(
            f"A workbook holds 1 to {MAX_DATA_ROWS} rows, not {rows_per_book}."
        )
    output_fields = [field for field in plan.schema if field.name in HEADERS]
    rows = Slicing.fit(plan, by, get_sort_columns(plan)).scan(
        plan, {"row_no": row_number()}
    )
    rows = rows.withColumn(
        "sheet_row", (F.col("row_no") - 1) % rows_per_book + HEADER_ROW + 1
    )
    if always_for is not None:
        rows = union_by_name(rows, always_for.select(*by, F.lit(1).alias("row_no")))

    book_no = (F.floor((F.col("row_no") - 1) / rows_per_book) + 1).cast("int")
    file_name = F.concat(
        F.concat_ws("_", name, F.when(book_no > 1, book_no.cast("string"))),
        F.lit(SUFFIX),
    )
    is_first_row = (F.col("row_no") - 1) % rows_per_book == 0
    workbook_rows = rows.withColumns(
        {"book_no": book_no, "file_name": F.when(is_first_row, file_name)}
    )
    return _write_workbook_files(workbook_rows, folder, output_fields, [*by, "book_no"])


def export_by_group(
    plan: DataFrame, folder: str, by: str, rows_per_book: int = MAX_DATA_ROWS
) -> tuple[DataFrame, str]:
    """Publish a materialized plan as the folder's current export, with one set of workbooks per value of ``by``.

    Each export is written to a versioned subfolder that contains only its workbooks. Once it is complete, the
    ``CURRENT`` pointer file is replaced atomically, so readers never see a partial export or a mix of two, and
    no file is deleted. Returns a DataFrame of the written workbooks and the subfolder path.
    """
    spark = plan.sparkSession
    latest_version = max(
        (int(name) for name in list_child_names(spark, folder) if name.isdecimal()),
        default=0,
    )
    version = f"{latest_version + 1:06d}"
    base_name = F.concat(F.lit(f"{PREFIX}_"), safe_name(F.col(by)))
    workbooks = write_workbooks(
        plan, f"{folder}/{version}", base_name, [by], rows_per_book
    )
    create_folder(spark, f"{folder}/{version}")
    write_file(qualify_path(spark, f"{folder}/{CURRENT_EXPORT}"), version.encode())
    return workbooks, f"{folder}/{version}"


def replace_workbooks(
    plan: DataFrame, folder: str, rows_per_book: int = MAX_DATA_ROWS
) -> DataFrame:
    """Overwrite the folder's ``plan.xlsx`` with a materialized plan, using continuation files for any overflow.

    No file is deleted. Stale continuation files are truncated to their header row.
    """
    spark = plan.sparkSession
    had_continuation = exists(spark, f"{folder}/{PREFIX}_2{SUFFIX}")
    workbooks = write_workbooks(
        plan, folder, F.lit(PREFIX), [], rows_per_book, always_for=spark.range(1)
    )
    if had_continuation:
        existing_files = list_folder_files(
            build_single_folder_df(spark, folder)
        ).select("file_name")
        stale_files = existing_files.filter(
            F.col("file_name").rlike(_CONTINUATION_FILE_PATTERN)
        ).join(workbooks, "file_name", "left_anti")
        empty_plan = plan.limit(0).withColumn("sheet_row", F.lit(HEADER_ROW))
        output_fields = [field for field in plan.schema if field.name in HEADERS]
        _write_workbook_files(
            union_by_name(empty_plan, stale_files), folder, output_fields, ["file_name"]
        )
    return workbooks


def safe_name(value: Column) -> Column:
    """Convert a value to a slug for use in a file name, with a hash suffix to avoid collisions."""
    text = value.cast("string")
    slug = F.substring(F.regexp_replace(text, "[^A-Za-z0-9]+", "-"), 1, 40)
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.substring(F.sha2(text, 256), 1, 16)), F.lit("none")
    )


def summarize_workbooks(workbooks: DataFrame, folder: str) -> DataFrame:
    """Read back the written workbooks and summarize the contents of each."""
    spark = workbooks.sparkSession
    path = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file_name")
    files = workbooks.repartition(parallelism(spark)).withColumns(
        {"file_bytes": F.lit(None).cast("binary"), "file_path": path}
    )
    rows = (
        sheet_rows(
            files,
            [HEADERS[name] for name in ("status", "pending_qty", "sequenced_at")],
            ignore_others=True,
        )
        .filter(~is_header_row())
        .withColumns({name: typed_column(name) for name in ("status", "sequenced_at")})
    )
    return rows.groupBy(*workbooks.columns).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_short()).alias("short_rows"),
        total(get_cell_value("pending_qty", NUMBER).cast(TOTAL_TYPE)).alias(
            "pending_qty"
        ),
        F.min("sequenced_at").alias("first_at"),
        F.max("sequenced_at").alias("last_at"),
    )


def _write_workbook_files(
    rows: DataFrame,
    folder: str,
    output_fields: Sequence[StructField],
    workbook_keys: Sequence[str],
) -> DataFrame:
    """Write one file per ``workbook_keys`` group, sorted by ``sheet_row``, and return its keys and ``file_name``.

    Only one row per workbook needs a ``file_name``. A row with a null ``sheet_row`` is a placeholder that only
    ensures the file is written. Rows are serialized to XML after the shuffle, because the XML is much larger.
    """
    output_path = qualify_path(rows.sparkSession, folder)
    headers = header_xml(HEADERS[field.name] for field in output_fields)
    value_exprs = {
        f"_value_{field.name}": stored_value(field.name, field.dataType)
        for field in output_fields
    }
    value_cols = list(value_exprs)
    metadata_cols = list(dict.fromkeys([*workbook_keys, "file_name"]))

    def write_workbook(table: pa.Table) -> pa.Table:
        data_rows = (
            table.select(["sheet_row", *value_cols])
            .filter(table["sheet_row"].is_valid())
            .sort_by("sheet_row")
        )
        xml_chunks = (
            rows_xml(batch["sheet_row"], batch.columns[1:], output_fields)
            for batch in data_rows.to_batches(_ROWS_PER_BATCH)
        )
        metadata = (
            table.select(metadata_cols)
            .filter(table["file_name"].is_valid())
            .slice(0, 1)
        )
        write_file(
            f"{output_path}/{metadata['file_name'][0].as_py()}",
            build_workbook(headers, xml_chunks),
        )
        return metadata

    partitioned = rows.repartition(
        parallelism(rows.sparkSession), *workbook_keys
    ).sortWithinPartitions(*workbook_keys)
    prepared = partitioned.withColumns(value_exprs).select(
        *metadata_cols, "sheet_row", *value_cols
    )
    return materialize(
        prepared.groupBy(*workbook_keys).applyInArrow(
            write_workbook, rows.select(*metadata_cols).schema.toNullable()
        )
    )
