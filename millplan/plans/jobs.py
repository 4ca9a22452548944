"""Jobs that build and publish plans.

``report_format`` is ``parquet``, or ``csv`` or ``xlsx`` to write a copy alongside the Parquet table. For
``scale``, ``time_format`` and ``number_format``, see :class:`~millplan.functions.parsing.CellFormats`.
"""

import logging
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.audits.folders import VALID_STATUS
from millplan.functions.parsing import SCALE, CellFormats
from millplan.functions.times import timestamp_ntz_lit
from millplan.job import InputError, job
from millplan.plans import rules, snapshots
from millplan.plans.comparison import compare_rules
from millplan.plans.folder_runs import FolderRuns, PlanStore, plan_folders
from millplan.plans.publishing import publish
from millplan.plans.strict_stock import quarantine_ambiguous_materials
from millplan.plans.time_phased import time_phased
from millplan.sources.folders import (
    DEFAULT_PLANT,
    FOLDER_KEY,
    list_folder_files,
    build_single_folder_df,
)
from millplan.sources.manifest import MACHINES, Manifest
from millplan.sources.tables import SourceTables
from millplan.storage.scratch import resolve_output_folder

log = logging.getLogger(__name__)

STANDARD_RULE = "with_inbound"
DEFAULT_RUN_AT = datetime(2025, 3, 3, 6, 30)
DEFAULT_BACKFILL_STOPS = (datetime(2025, 3, 8), datetime.max)


@job
def plan_with_inbound(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    report_format: str = "parquet",
    number_format: str | None = None,
) -> DataFrame:
    """Net pending demand against stock plus inbound supply in date order to identify shortages."""
    return _publish_rule(
        rules.with_inbound, spark, source, output, report_format, number_format
    )


@job
def plan_on_hand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    report_format: str = "parquet",
    number_format: str | None = None,
) -> DataFrame:
    """Net pending demand against on-hand stock only."""
    return _publish_rule(
        rules.on_hand, spark, source, output, report_format, number_format
    )


@job
def plan_signed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    report_format: str = "parquet",
    number_format: str | None = None,
) -> DataFrame:
    """Net signed demand against stock, crediting over-withdrawals back to the balance."""
    return _publish_rule(
        rules.signed, spark, source, output, report_format, number_format
    )


@job
def plan_gross(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    report_format: str = "parquet",
    number_format: str | None = None,
) -> DataFrame:
    """Net each order's gross requirement against stock, ignoring withdrawals."""
    return _publish_rule(
        rules.gross, spark, source, output, report_format, number_format
    )


@job
def plan_line_level(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    report_format: str = "parquet",
    number_format: str | None = None,
) -> DataFrame:
    """Net individual component lines against positive stock, once per schedule slot of their order."""
    return _publish_rule(
        rules.line_level, spark, source, output, report_format, number_format
    )


def _publish_rule(
    rule: rules.Rule,
    spark: SparkSession,
    source: str,
    output: str | None,
    report_format: str,
    number_format: str | None,
) -> DataFrame:
    tables = SourceTables(spark, source, CellFormats(number_format=number_format))
    exports = tables.exports(with_receipts=rule is rules.with_inbound)
    return publish(rule(exports), resolve_output_folder(spark, output), report_format)


@job
def plan_strict_stock(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    fail_on_ambiguous: bool = False,
) -> DataFrame:
    """Plan materials with at most one stock row, and either quarantine the rest or raise an error."""
    quarantine_path = f"{resolve_output_folder(spark, output)}/quarantine"
    return rules.with_inbound(
        quarantine_ambiguous_materials(
            SourceTables(spark, source).exports(), quarantine_path, fail_on_ambiguous
        )
    )


@job
def plan_time_phased(
    spark: SparkSession,
    source: str,
    time_format: str | None = None,
    number_format: str | None = None,
) -> DataFrame:
    """Plan with supply available only from its due date, to find orders whose strip arrives too late."""
    return time_phased(
        SourceTables(
            spark, source, CellFormats(SCALE, time_format, number_format)
        ).exports()
    )


@job
def policy_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare the status of each demand row across the planning rules."""
    return compare_rules(SourceTables(spark, source).exports())


@job
def write_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Write the plan for all machines as a timestamped snapshot, without validating the inputs."""
    plan_df = rules.with_inbound(SourceTables(spark, source).exports())
    return snapshots.write_snapshot(
        plan_df, resolve_output_folder(spark, output), run_at
    )


@job
def plan_validated_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    report_format: str = "parquet",
    fail_if_invalid: bool = False,
) -> DataFrame:
    """Validate the source tables against the manifest, build the plan, and write a timestamped snapshot.

    If any exports are missing, all of them are reported, nothing is written, and the result is empty.
    """
    tables = SourceTables(spark, source)
    missing_entries = snapshots.find_missing_entries(tables.exports(), tables.manifest)
    if missing_entries:
        file_names = ", ".join(entry.file_name for entry in missing_entries)
        _warn_or_raise(
            f"{len(missing_entries)} required exports are absent from {source}: {file_names}",
            fail_if_invalid,
        )

    plan_df = rules.with_inbound(
        snapshots.filter_exports_by_manifest(tables.exports(), tables.manifest)
    )
    if missing_entries:
        return plan_df.select(F.lit("").alias("run_id"), "*").limit(0)
    return snapshots.write_snapshot(
        plan_df, resolve_output_folder(spark, output), run_at, report_format
    )


@job
def plan_from_workbooks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule: str = STANDARD_RULE,
    fail_if_invalid: bool = False,
    scale: int = SCALE,
    time_format: str | None = None,
    number_format: str | None = None,
) -> DataFrame:
    """Validate every folder of exported workbooks, and save and publish a plan for each valid one.

    An invalid folder does not block the others; ``fail_if_invalid`` raises after all are processed.
    """
    tables = SourceTables(spark, source, CellFormats(scale, time_format, number_format))
    store = _get_plan_store(spark, output, rule)

    def log_missing_files(missing: DataFrame) -> None:
        staged_df, path = store.stage_missing(missing)
        if missing_count := staged_df.count():
            log.warning(
                "%d required files are missing in all. They are listed in %s.",
                missing_count,
                path,
            )
            for message in _iter_missing_file_messages(staged_df):
                log.warning(message)

    runs = plan_folders(
        tables.files,
        tables.manifest,
        rules.get_rule(rule),
        log_missing_files,
        tables.formats,
    )
    return _save_runs(runs, store, fail_if_invalid)


@job
def plan_folder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    plant_id: int = DEFAULT_PLANT,
    run_at: datetime | None = None,
    machines: tuple[str, ...] = MACHINES,
    rule: str = STANDARD_RULE,
    scale: int = SCALE,
    time_format: str | None = None,
    number_format: str | None = None,
) -> DataFrame:
    """Plan a single folder of exported workbooks, or raise an error listing its missing files."""
    files_df = list_folder_files(
        build_single_folder_df(
            spark, source, plant_id, run_at or datetime.now().replace(microsecond=0)
        )
    )
    manifest = Manifest.for_machines(machines)
    if rule != STANDARD_RULE:
        manifest = manifest.of_kind("schedules", "components", "stock")
    formats = CellFormats(scale, time_format, number_format)
    runs = plan_folders(
        files_df, manifest, rules.get_rule(rule), _raise_if_missing, formats
    )
    return _save_runs(runs, _get_plan_store(spark, output, rule), fail=True)


def _iter_missing_file_messages(missing: DataFrame) -> Iterator[str]:
    """Yield one message per incomplete folder listing its missing files. Rows are streamed, not collected."""
    rows = (
        missing.repartition(*FOLDER_KEY)
        .sortWithinPartitions(*FOLDER_KEY, "list_no")
        .toLocalIterator()
    )
    for (plant_id, run_at, missing_count), files in groupby(
        rows, attrgetter(*FOLDER_KEY, "missing_count")
    ):
        details = "".join(f"\n  {file.file_name} is {file.reason}" for file in files)
        yield f"{missing_count} required files are missing for plant {plant_id} at {run_at}:{details}"


def _raise_if_missing(missing: DataFrame) -> None:
    if error_message := "\n".join(_iter_missing_file_messages(missing)):
        raise InputError(error_message)


def _get_plan_store(spark: SparkSession, output: str | None, rule: str) -> PlanStore:
    """Return the rule's plan store. Output schemas differ, so each non-standard rule gets its own subfolder."""
    folder = resolve_output_folder(spark, output)
    return PlanStore(spark, folder if rule == STANDARD_RULE else f"{folder}/{rule}")


def _save_runs(runs: FolderRuns, store: PlanStore, fail: bool) -> DataFrame:
    call_no = store.save(runs)
    if fail and (
        rejected_counts := runs.verdicts.filter(F.col("verdict") != VALID_STATUS)
        .groupBy("verdict")
        .count()
        .collect()
    ):
        details = ", ".join(
            f"{count} as {status}" for status, count in sorted(rejected_counts)
        )
        raise InputError(
            f"Folders were rejected: {details}. They are recorded in {store.folder}/runs."
        )
    return store.plans(call_no)


def _warn_or_raise(message: str, fail: bool) -> None:
    if fail:
        raise InputError(message)
    log.warning(message)


@job
def backfill_plan_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    stops: tuple[datetime, ...] = DEFAULT_BACKFILL_STOPS,
    scale: int = SCALE,
    time_format: str | None = None,
    number_format: str | None = None,
) -> DataFrame:
    """Backfill plans for an archive of folders, skipping those already processed, and return the run log.

    The folders before each cutoff in ``stops`` are saved and recorded as a separate batch, which
    limits the work lost to an interruption. A final batch processes any remaining folders.
    """
    tables = SourceTables(spark, source)
    formats = CellFormats(scale, time_format, number_format)
    store = PlanStore(spark, resolve_output_folder(spark, output))
    for cutoff in stops:
        store.catch_up(
            tables.files.filter(F.col("run_at") < timestamp_ntz_lit(cutoff)),
            tables.manifest,
            formats=formats,
        )
    store.catch_up(tables.files, tables.manifest, formats=formats)
    return store.runs().select(
        *FOLDER_KEY, "verdict", "plan_rows", "short_rows", "call_no"
    )
