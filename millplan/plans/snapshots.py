"""Snapshots of plans built from source tables, keyed by run timestamp."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.functions.times import RUN_ID_FORMAT
from millplan.operators.joins import union_by_name
from millplan.plans.publishing import publish
from millplan.sources.exports import Exports
from millplan.sources.manifest import MACHINE_KINDS, ManifestEntry, Manifest


def filter_rows_by_manifest(df: DataFrame, manifest: Manifest, kind: str) -> DataFrame:
    """Keep rows whose machine is listed in the manifest for the given export kind."""
    return df.filter(
        F.col("machine").isin(
            [entry.machine for entry in manifest.of_kind(kind).entries]
        )
    )


def filter_exports_by_manifest(exports: Exports, manifest: Manifest) -> Exports:
    """Filter the per-machine exports to the machines listed in the manifest."""
    return replace(
        exports,
        **{
            kind: filter_rows_by_manifest(getattr(exports, kind), manifest, kind)
            for kind in MACHINE_KINDS
        },
    )


def find_missing_entries(exports: Exports, manifest: Manifest) -> list[ManifestEntry]:
    """Return the manifest entries that have no rows in the exports, in manifest order."""
    filtered_exports = filter_exports_by_manifest(exports, manifest)
    export_keys_df = union_by_name(
        *(
            getattr(filtered_exports, kind).select(F.lit(kind).alias("kind"), "machine")
            for kind in MACHINE_KINDS
        ),
        *(
            getattr(filtered_exports, kind).select(F.lit(kind).alias("kind"))
            for kind in ("stock", "receipts")
        ),
    )
    # Safe to collect: unlisted machines are filtered out, leaving at most one row per manifest entry.
    present_keys = set(map(tuple, export_keys_df.distinct().collect()))
    return [
        entry
        for entry in manifest.entries
        if (
            entry.export_kind,
            entry.machine if entry.export_kind in MACHINE_KINDS else None,
        )
        not in present_keys
    ]


def write_snapshot(
    plan_df: DataFrame,
    store_path: str,
    run_at: datetime,
    report_format: str = "parquet",
) -> DataFrame:
    """Publish a plan to its run's subfolder of the store, and return the saved plan with ``run_id``.

    Rerunning overwrites that run's snapshot and leaves other runs untouched.
    """
    run_id = run_at.strftime(RUN_ID_FORMAT)
    return publish(
        plan_df.select(F.lit(run_id).alias("run_id"), "*"),
        f"{store_path}/{run_id}",
        report_format,
    )


def read_snapshots(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the plans of all runs in the store."""
    return spark.read.parquet(f"{store_path}/*/plan")
