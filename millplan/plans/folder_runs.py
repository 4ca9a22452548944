"""Build plans from folders of workbooks. All folders are planned independently in a single pass."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.audits.folders import VALID_STATUS, validate_folders, missing_inputs
from millplan.functions.parsing import STANDARD_FORMATS, CellFormats
from millplan.functions.quantities import cast_decimals_to_double, or_zero
from millplan.functions.times import run_id, format_run_timestamp
from millplan.operators.grouping import last_per_key
from millplan.operators.joins import join_aggregated
from millplan.plans.publishing import log_summary
from millplan.plans.rules import Rule, with_inbound
from millplan.reports.summaries import Summary, get_applicable_summaries
from millplan.session import parallelism
from millplan.sinks.ordering import get_sort_columns
from millplan.sinks.workbooks import PREFIX, write_workbooks
from millplan.sources.exports import Exports
from millplan.sources.folders import FOLDER_KEY
from millplan.sources.manifest import EXPORT_COLUMNS, Manifest
from millplan.sources.workbooks import read_export_rows, is_header_row
from millplan.storage.batches import BatchLog
from millplan.storage.filesystem import claim
from millplan.storage.scratch import (
    cached,
    run_concurrently,
    materialize,
    materialize_clustered,
)


class FolderRuns(NamedTuple):
    """Results for a set of folders: missing files, validation results, and the plans of the valid folders."""

    missing: DataFrame
    verdicts: DataFrame
    plan: DataFrame

    def valid_runs(self) -> DataFrame:
        """Return the folders that were planned, including those with an empty plan."""
        return filter_valid_folders(self.verdicts)


def filter_valid_folders(validation_df: DataFrame) -> DataFrame:
    """Return the keys of the folders that passed validation."""
    return validation_df.filter(F.col("verdict") == VALID_STATUS).select(*FOLDER_KEY)


def plan_folders(
    files: DataFrame,
    manifest: Manifest,
    rule: Rule = with_inbound,
    check_missing: Callable[[DataFrame], None] | None = None,
    formats: CellFormats = STANDARD_FORMATS,
) -> FolderRuns:
    """Validate every folder and plan the valid ones."""
    missing_files, validation_df, exports = read_folders(
        files, manifest, check_missing, formats
    )
    return FolderRuns(missing_files, validation_df, rule(exports))


def read_folders(
    files: DataFrame,
    manifest: Manifest,
    check_missing: Callable[[DataFrame], None] | None = None,
    formats: CellFormats = STANDARD_FORMATS,
) -> tuple[DataFrame, DataFrame, Exports]:
    """Return the missing files, the validation results, and the exports of the valid folders.

    ``check_missing`` is called with the missing files before any workbook is opened. Workbooks in
    incomplete folders are never opened.
    """
    listing = materialize(files.select(*FOLDER_KEY, "file_name", "file_size"))
    missing_files = missing_inputs(listing, manifest)
    if check_missing:
        check_missing(missing_files)
    export_rows = materialize_clustered(
        read_export_rows(
            join_aggregated(files, missing_files, FOLDER_KEY, "left_anti"),
            manifest,
            formats,
        )
    )
    validation_df = materialize(
        validate_folders(listing, export_rows, manifest).select(*FOLDER_KEY, "verdict")
    )

    valid_rows = export_rows.filter(~is_header_row()).join(
        validation_df.filter(F.col("verdict") != VALID_STATUS),
        list(FOLDER_KEY),
        "left_anti",
    )
    tables = {
        kind: valid_rows.filter(F.col("export_kind") == kind).select(
            *FOLDER_KEY, "machine", *columns
        )
        for kind, columns in EXPORT_COLUMNS.items()
    }
    return missing_files, validation_df, Exports(**tables, scope=FOLDER_KEY)


class PlanStore:
    """Storage for the plans of all plants and runs, with a commit log of processed folders.

    * ``plans/plant_id=…/run=…`` holds each plan, and ``workbooks/<plant id>`` its workbook export.
    * ``runs`` is the commit log. Each :meth:`save` call appends a batch listing the folders it processed.
    * ``reports`` holds each batch's missing files and per-run summaries under the same batch number.

    The commit log is written last. A call that fails earlier commits nothing, so its folders are
    reprocessed and their output is overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._record = BatchLog(spark, f"{folder}/runs")
        self._plan_reader = spark.read
        self._staged_missing: DataFrame | None = None

    def stage_missing(self, missing_files: DataFrame) -> tuple[DataFrame, str]:
        """Stage the missing-files report for the next batch and return the staged DataFrame and its path."""
        report = self._report("missing_inputs")
        batch_no = self._next_call()
        if missing_files is not self._staged_missing:
            report.stage(batch_no, missing_files)
            self._staged_missing = missing_files
        return self.spark.read.schema(missing_files.schema).parquet(
            report.path(batch_no)
        ), report.path(batch_no)

    def save(self, runs: FolderRuns) -> int:
        """Write the plans, workbooks and reports, replacing earlier results for the same folders, then commit.

        Returns the batch number.
        """
        batch_no = self._next_call()
        workbook_name = F.concat(
            F.col("plant_id").cast("string"),
            F.lit(f"/{PREFIX}_"),
            format_run_timestamp(F.col("run_at")),
        )
        with cached(cast_decimals_to_double(runs.plan)) as plan:
            run_concurrently(
                self.spark,
                partial(self._save_plans, plan),
                partial(
                    write_workbooks,
                    plan,
                    f"{self.folder}/workbooks",
                    workbook_name,
                    FOLDER_KEY,
                    always_for=runs.valid_runs(),
                ),
                partial(self.stage_missing, runs.missing),
                *(
                    partial(self._save_summary, batch_no, summary, plan)
                    for summary in get_applicable_summaries(plan)
                ),
            )

        run_metrics = runs.verdicts.join(
            self._report("shortage_summary").read([batch_no]), list(FOLDER_KEY), "left"
        )
        count_columns = [
            or_zero(name).alias(name)
            for name in ("plan_rows", "short_rows", "short_materials")
        ]
        self._record.append(
            batch_no, run_metrics.select(*runs.verdicts.columns, *count_columns)
        )
        self._staged_missing = None
        return batch_no

    def unrecorded(self, df: DataFrame) -> DataFrame:
        """Return the rows whose folder is not yet in the commit log."""
        return (
            df.join(self._record.read(), list(FOLDER_KEY), "left_anti")
            if self._record.batches()
            else df
        )

    def catch_up(
        self,
        files: DataFrame,
        manifest: Manifest,
        rule: Rule = with_inbound,
        formats: CellFormats = STANDARD_FORMATS,
    ) -> None:
        """Plan and save unprocessed folders. If there are none, an existing store is left unchanged."""
        files = self.unrecorded(files)
        if not (self._record.batches() and files.isEmpty()):
            self.save(plan_folders(files, manifest, rule, formats=formats))

    def runs(self) -> DataFrame:
        """Return each processed folder's latest validation result and metrics, with the batch number as ``call_no``."""
        latest_runs = last_per_key(self._record.read(), FOLDER_KEY, F.col("batch_no"))
        return latest_runs.withColumn("call_no", F.col("batch_no").cast("int")).drop(
            "batch_no"
        )

    def plans(self, batch_no: int | None = None) -> DataFrame:
        """Read the stored plans of all committed runs, or only of the runs in the given batch."""
        runs = self.runs() if batch_no is None else self._record.read([batch_no])
        stored_plans = self._plan_reader.parquet(f"{self.folder}/plans")
        committed_plans = stored_plans.join(
            runs.filter(F.col("plan_rows") > 0), list(FOLDER_KEY), "left_semi"
        )
        plan_columns = stored_plans.drop(*FOLDER_KEY, "run").columns
        return committed_plans.select(
            F.col("plant_id").cast("bigint"),
            run_id(F.col("run_at")).alias("run_id"),
            *plan_columns,
        )

    def report(self, name: str) -> DataFrame:
        """Read ``missing_inputs`` or a summary report, such as ``status_counts``, for all committed folders."""
        report_df = (
            self._report(name)
            .read(self._record.batches())
            .withColumnRenamed("batch_no", "call_no")
        )
        return report_df.join(self.runs(), [*FOLDER_KEY, "call_no"], "left_semi").drop(
            "call_no"
        )

    def _next_call(self) -> int:
        return max(self._record.last_batch(), 0) + 1

    def _report(self, name: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/reports/{name}")

    def _save_summary(self, batch_no: int, summary: Summary, plan: DataFrame) -> None:
        report = self._report(summary.__name__)
        report.stage(batch_no, summary(plan, FOLDER_KEY))
        log_summary(
            summary, report.read([batch_no]).drop("batch_no"), report.path(batch_no)
        )

    def _save_plans(self, plan: DataFrame) -> None:
        path = claim(self.spark, self.folder, "plans")
        partition_columns = ["plant_id", "run"]
        output_df = plan.withColumn("run", format_run_timestamp(F.col("run_at")))
        # Range partitioning keeps a small plan in one file and distributes a large one across many tasks.
        sort_columns = [
            *partition_columns,
            *map(F.asc_nulls_last, get_sort_columns(plan)),
        ]
        sorted_df = output_df.repartitionByRange(
            parallelism(self.spark), *sort_columns
        ).sortWithinPartitions(*sort_columns)
        sorted_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", partitionBy=partition_columns
        )
        # Set the schema explicitly, as Spark cannot infer it when all stored plans are empty.
        self._plan_reader = self.spark.read.schema(output_df.schema)
