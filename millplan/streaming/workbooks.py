"""Streaming query that runs planning for each export folder as soon as its last required workbook arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.audits.folders import is_delivered
from millplan.plans.folder_runs import PlanStore
from millplan.sources.folders import FOLDER_KEY, repartition_for_decoding
from millplan.sources.manifest import Manifest
from millplan.storage.batches import BatchLog
from millplan.storage.scratch import materialize
from millplan.streaming.runner import run_foreach_batch

_RUNS_SCHEMA = (
    "plant_id bigint, run_at timestamp_ntz, ready_at timestamp_ntz, verdict string, "
    "plan_rows bigint, short_rows bigint, short_materials bigint"
)


def process_export_folders(
    files: DataFrame, manifest: Manifest, folder: str
) -> DataFrame:
    """Run planning for newly complete export folders, and return one row per folder completed so far.

    Pending workbooks are buffered in a table to keep their binary content out of streaming state.
    The plan store tracks processed folders, so no folder is planned twice.
    """
    spark = files.sparkSession
    arrivals_log = BatchLog(spark, f"{folder}/arrived")
    plan_store = PlanStore(spark, folder)

    def plan_complete_folders(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_log.append(batch_id, batch_df)
        ready_folders_df = materialize(
            plan_store.unrecorded(_find_complete_folders(arrivals_log.read(), manifest))
        )
        # Read binary content only from the earliest batch that holds these folders' files onward.
        min_batch_id = ready_folders_df.agg(
            F.coalesce(F.min("first_batch"), F.lit(batch_id))
        ).first()[0]
        recent_files_df = arrivals_log.read(
            committed_id
            for committed_id in arrivals_log.batches()
            if committed_id >= min_batch_id
        ).drop("batch_no")
        plan_store.catch_up(
            repartition_for_decoding(recent_files_df).join(
                ready_folders_df, list(FOLDER_KEY), "left_semi"
            ),
            manifest,
        )

    run_foreach_batch(
        files.filter(is_delivered(manifest)), folder, plan_complete_folders
    )
    if not arrivals_log.batches():
        return spark.createDataFrame([], _RUNS_SCHEMA)
    return (
        _find_complete_folders(arrivals_log.read(), manifest)
        .join(plan_store.runs(), list(FOLDER_KEY))
        .drop("first_batch", "call_no")
    )


def _find_complete_folders(files: DataFrame, manifest: Manifest) -> DataFrame:
    folders_df = files.groupBy(*FOLDER_KEY).agg(
        F.max("arrived_at").alias("ready_at"),
        F.min("batch_no").alias("first_batch"),
        F.size(F.collect_set("file_name")).alias("names"),
    )
    return folders_df.filter(F.col("names") == len(manifest.entries)).drop("names")
