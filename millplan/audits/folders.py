"""Validate that export folders are complete and readable.

Each folder is aggregated into sets of expected file names and headers. Their size is bounded by the
manifest, regardless of how many files the folder contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.operators.joins import union_by_name
from millplan.sources.folders import FOLDER_KEY
from millplan.sources.manifest import Manifest
from millplan.sources.workbooks import is_header_row

VALID_STATUS = "ok"


def is_delivered(manifest: Manifest) -> Column:
    """Return a predicate for non-empty files that are listed in the manifest."""
    return manifest.lists_file & (F.col("file_size") > 0)


def missing_inputs(files: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the manifest files that are absent or empty in each folder, without opening any workbook."""
    file_name = F.col("file_name")
    folders = files.groupBy(*FOLDER_KEY).agg(
        F.collect_set(F.when(manifest.lists_file, file_name)).alias("seen"),
        F.collect_set(F.when(is_delivered(manifest), file_name)).alias("delivered"),
    )
    missing = F.filter(
        manifest.as_array(),
        lambda entry: ~F.array_contains("delivered", entry["file_name"]),
    )
    return (
        folders.withColumn("missing", missing)
        .select(
            *FOLDER_KEY,
            "seen",
            F.size("missing").cast("bigint").alias("missing_count"),
            F.inline("missing"),
        )
        .withColumn(
            "reason",
            F.when(F.array_contains("seen", file_name), "empty").otherwise("absent"),
        )
        .select(*FOLDER_KEY, "file_name", "list_no", "reason", "missing_count")
    )


def validate_folders(
    files: DataFrame, export_rows: DataFrame, manifest: Manifest
) -> DataFrame:
    """Count each folder's validation issues and set ``verdict`` to the first one that blocks planning.

    A header counts as missing only if no readable file of that export kind has it.
    """
    file_name = F.col("file_name")
    listing = files.select(
        *FOLDER_KEY,
        F.when(is_delivered(manifest), file_name).alias("delivered"),
        (~manifest.lists_file).alias("unlisted"),
    )
    sheets = export_rows.filter(is_header_row() & (F.col("file_size") > 0)).select(
        *FOLDER_KEY,
        F.col("headers").isNull().alias("unreadable"),
        F.transform(
            "headers", lambda header: F.concat_ws("/", "export_kind", header)
        ).alias("found"),
    )
    required_headers = F.lit(
        sorted("/".join(pair) for pair in manifest.needed_headers())
    ).cast("array<string>")
    issue_counts = (
        union_by_name(listing, sheets)
        .groupBy(*FOLDER_KEY)
        .agg(
            (len(manifest.entries) - F.size(F.collect_set("delivered")))
            .cast("bigint")
            .alias("missing_files"),
            F.count_if("unreadable").alias("unreadable_files"),
            F.size(F.array_except(required_headers, F.flatten(F.collect_set("found"))))
            .cast("bigint")
            .alias("missing_headers"),
            F.count_if("unlisted").alias("unlisted_files"),
        )
    )
    return issue_counts.withColumn(
        "verdict",
        F.when(F.col("missing_files") > 0, "missing_file")
        .when(F.col("unreadable_files") > 0, "unreadable_file")
        .when(F.col("missing_headers") > 0, "missing_header")
        .otherwise(VALID_STATUS),
    )


def audit_headers(export_rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Report the data row count and missing required headers of each readable workbook."""
    file_key = ["file_id", *FOLDER_KEY, "file_name"]
    sheets = export_rows.groupBy(*file_key).agg(
        F.count_if(~is_header_row()).alias("data_rows"),
        F.max("headers").alias("headers"),
    )
    missing_headers = F.array_except(manifest.file_entry["headers"], "headers")
    return sheets.filter(F.col("headers").isNotNull()).select(
        *file_key,
        "data_rows",
        F.size(missing_headers).cast("bigint").alias("missing_count"),
        F.get(missing_headers, 0).alias("first_missing"),
    )
