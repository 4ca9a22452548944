"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _open(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every executor."""
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    filesystem, hadoop_path = _open(spark, path)
    filesystem.create(hadoop_path).close()


def claim(spark: SparkSession, folder: str, name: str) -> str:
    """Mark a table path as safe for jobs to overwrite and return it. Raise if it exists but no job created it."""
    path = f"{folder}/{name}"
    marker_path = f"{folder}/_{name}.millplan"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not made by a job and will not be replaced."
            )
        touch(spark, marker_path)
    return path


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _open(spark, folder)
    filesystem.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    filesystem, hadoop_path = _create_new_folder(spark, folder)
    filesystem.deleteOnExit(hadoop_path)


@contextmanager
def created_for_block(spark: SparkSession, folder: str) -> Iterator[None]:
    """Create a new folder that is deleted when the ``with`` block exits."""
    filesystem, hadoop_path = _create_new_folder(spark, folder)
    try:
        yield
    finally:
        filesystem.delete(hadoop_path, True)


def _create_new_folder(spark: SparkSession, folder: str):
    filesystem, hadoop_path = _open(spark, folder)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(folder)
    filesystem.mkdirs(hadoop_path)
    return filesystem, hadoop_path
