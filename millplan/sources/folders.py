"""Load export files into a single DataFrame, from either a table or folders.

Its columns are ``file_id``, ``plant_id``, ``run_at``, ``file_name``, ``arrived_at``, ``file_size``,
and either ``file_bytes`` or ``file_path``. A folder is keyed by plant and run time. An empty folder
is represented by one row with a null ``file_name``, so that it is still audited.

Folders are listed on executors rather than through Spark's ``binaryFile`` source, which skips empty
files, fails on a missing folder and keeps the whole listing on the driver.
"""

import hashlib
import logging
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millplan.functions.times import EPOCH, parse_run_id, timestamp_ntz_lit
from millplan.session import parallelism, register_pickle_by_value
from millplan.storage.filesystem import qualify_path
from millplan.storage.scratch import materialize
from millplan.storage.task_files import list_folder, read_file

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

FOLDER_KEY = ("plant_id", "run_at")
DEFAULT_PLANT = 1

_ENTRY_ARROW_TYPE = pa.struct(
    [
        ("name", pa.string()),
        ("is_file", pa.bool_()),
        ("size", pa.int64()),
        ("modified_at", pa.timestamp("us")),
    ]
)
_ENTRY_SPARK_TYPE = (
    "struct<name:string,is_file:boolean,size:bigint,modified_at:timestamp_ntz>"
)


def load_files_from_table(export_files: DataFrame) -> DataFrame:
    """Add ``file_size`` and a null ``file_path`` to a table or stream that stores file contents."""
    return export_files.withColumns(
        {
            "file_size": F.length("file_bytes").cast("bigint"),
            "file_path": F.lit(None).cast("string"),
        }
    )


def repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Repartition a table of compressed files if it has fewer input splits than cores, so decoding uses them all."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(num_cores, "file_id")
        if files.rdd.getNumPartitions() < num_cores
        else files
    )


def load_files_from_path(
    spark: SparkSession, path: str, is_export: Column, by_content: bool = False
) -> DataFrame:
    """List the files of the archive at ``path``, or treat the path as a single folder if it is not an archive.

    A single folder's ``run_at`` changes as exports arrive. With ``by_content``, only its exports are returned,
    each with a ``file_id`` hashed from its path and contents, which is stable as the folder changes.
    """
    folders = materialize(list_archive_folders(spark, path))
    valid_folders = folders.dropna()
    if not valid_folders.isEmpty():
        for invalid_folder in (
            folders.filter(F.isnull("plant_id") | F.isnull("run_at"))
            .coalesce(1)
            .toLocalIterator()
        ):
            log.warning(
                "%s is not named <plant id>/<yyyyMMdd_HHmmss>, and is passed over.",
                invalid_folder.path,
            )
        return list_folder_files(valid_folders)

    files = list_folder_files(build_single_folder_df(spark, path), is_export)
    if not by_content:
        return files
    content_hash = F.arrow_udf(_hash_file_contents, "binary")("file_path")
    return materialize(
        files.filter(is_export).withColumn(
            "file_id", F.xxhash64("file_path", content_hash)
        )
    )


def list_folder_files(folders: DataFrame, is_export: Column | bool = True) -> DataFrame:
    """List the files in the folders given by ``plant_id``, ``run_at`` and a fully qualified ``path``.

    A null ``run_at`` defaults to the latest modification time of the files whose ``file_name`` matches ``is_export``.
    """
    num_partitions = parallelism(folders.sparkSession)
    file_name = F.when(F.col("entry.is_file"), F.col("entry.name"))
    modified_at = F.col("entry.modified_at")
    latest_export_at = F.max(F.when(F.lit(is_export), modified_at)).over(
        Window.partitionBy("path")
    )
    entries = _list_entries(
        folders.select(*FOLDER_KEY, "path").repartition(num_partitions)
    ).withColumn("file_name", file_name)
    listing = entries.withColumn(
        "run_at", F.coalesce("run_at", latest_export_at, timestamp_ntz_lit(EPOCH))
    ).select(
        F.xxhash64(*FOLDER_KEY, file_name).alias("file_id"),
        *FOLDER_KEY,
        "file_name",
        modified_at.alias("arrived_at"),
        F.lit(None).cast("binary").alias("file_bytes"),
        F.col("entry.size").alias("file_size"),
        F.concat("path", F.lit("/"), file_name).alias("file_path"),
    )
    # Materialize the listing so that downstream steps see a consistent snapshot while new files arrive.
    return materialize(listing).repartition(num_partitions, "file_id")


def build_single_folder_df(
    spark: SparkSession,
    path: str,
    plant_id: int = DEFAULT_PLANT,
    run_at: datetime | None = None,
) -> DataFrame:
    """Build a one-row DataFrame for the export folder of the given plant and run."""
    run_at_col = (
        timestamp_ntz_lit(run_at) if run_at else F.lit(None).cast("timestamp_ntz")
    )
    return _build_root_df(spark, path).withColumns(
        {"plant_id": F.lit(plant_id).cast("bigint"), "run_at": run_at_col}
    )


def list_archive_folders(spark: SparkSession, archive_path: str) -> DataFrame:
    """List the folders of an archive laid out as ``<plant id>/<yyyyMMdd_HHmmss>``.

    A name that does not parse gives a null key column. Folders where neither name parses are dropped.
    """
    entry_name = F.col("entry.name")
    child_path = F.concat("path", F.lit("/"), entry_name).alias("path")
    plants = _list_subfolders(_build_root_df(spark, archive_path)).select(
        entry_name.try_cast("bigint").alias("plant_id"), child_path
    )
    runs = _list_subfolders(plants.repartition(parallelism(spark)))
    return runs.select(
        "plant_id", parse_run_id(entry_name).alias("run_at"), child_path
    ).dropna("all", subset=list(FOLDER_KEY))


def _hash_file_contents(paths: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(read_file(path)).digest() for path in paths.to_pylist()],
        pa.binary(),
    )


def _build_root_df(spark: SparkSession, path: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.lit(qualify_path(spark, path)).alias("path")
    )


def _list_subfolders(folders: DataFrame) -> DataFrame:
    return _list_entries(folders).filter(~F.col("entry.is_file"))


def _list_entries(folders: DataFrame) -> DataFrame:
    """Return one row per ``entry`` under each folder's ``path``, or one row with a null entry if it has none."""
    return folders.mapInArrow(
        _list_entries_in_batches, f"{folders.schema.toDDL()}, entry {_ENTRY_SPARK_TYPE}"
    )


def _list_entries_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            entries = [
                (info.base_name, info.is_file, info.size, info.mtime)
                for info in list_folder(path)
            ] or [None]
            yield batch.take([row_index] * len(entries)).append_column(
                "entry", pa.array(entries, _ENTRY_ARROW_TYPE)
            )
