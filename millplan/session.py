"""Spark session setup and job configuration."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.millplan.taskRows"
DEFAULT_TASK_ROWS = 100_000
IN_MEMORY_ROWS_SETTING = "spark.millplan.heldRows"
DEFAULT_IN_MEMORY_ROWS = 500_000

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a query several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Plans, passes and micro-batches repeat the same steps. These settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_DEFAULTS = {
    # Without this, AQE does not split a skewed join when the next operator could reuse its
    # partitioning, which is exactly when all rows of a material would end up in one task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late rows, so their state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_session(app_name: str = "millplan") -> SparkSession:
    """Get or create the Spark session. The master and resources are configured through spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default configuration that the jobs rely on, without overriding values already set."""
    defaults = dict(_DEFAULTS)
    if is_local(spark):
        # Streams cannot coalesce partitions, and Spark's default of 200 state stores is slow on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_rows(spark: SparkSession) -> int:
    """Return the row count up to which an ordered operation is not worth splitting across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a large stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for an in-memory stage, scaled with ``row_count`` to keep task size bounded."""
    max_rows_per_task = int(
        spark.conf.get(IN_MEMORY_ROWS_SETTING, str(DEFAULT_IN_MEMORY_ROWS))
    )
    return max(parallelism(spark), -(-row_count // max_rows_per_task))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
