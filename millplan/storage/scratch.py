"""Intermediate tables stored in the cluster's shared checkpoint folder, where they survive executor loss."""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millplan.session import is_local
from millplan.storage import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CLUSTERED_PAGE_ROWS = 1000

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_roots_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the warehouse folder if all executors can access it."""
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    warehouse_folder = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse_folder or (
        filesystem.qualify_path(spark, warehouse_folder).startswith("file:")
        and not is_local(spark)
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return warehouse_folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the application or the enclosing :func:`scratch_step` exits."""
    if step_folder := _step_folder.get():
        return f"{step_folder}/{uuid.uuid4().hex}"
    shared_folder = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    with _scratch_roots_lock:
        if cache_key not in _scratch_roots:
            root = f"{shared_folder.rstrip('/')}/millplan-{uuid.uuid4().hex}"
            filesystem.create_temp_folder(spark, root)
            _scratch_roots[cache_key] = root
    return f"{_scratch_roots[cache_key]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a ``with`` block on exit, so they do not accumulate in long-running jobs."""
    folder = new_scratch_path(spark)
    with filesystem.created_for_block(spark, folder):
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new scratch path."""
    return str(output) if output else new_scratch_path(spark)


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the Parquet table ``name`` in ``folder``, overwriting any previous version, and read it back."""
    path = filesystem.claim(rows.sparkSession, folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. ``compression`` overrides the session's Parquet codec.

    Writing Parquet is preferred to ``checkpoint()`` because downstream steps can prune columns, and
    because Spark then plans joins from the table's actual size.
    """
    return IterationResults().add(rows, compression)


def materialize_clustered(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for rows clustered by a column that downstream steps filter on.

    Parquet skips the pages that a predicate rules out, so small pages let it skip most non-matching rows.
    A partitioned write would instead make each task buffer and sort all of its output.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.option("parquet.page.row.count.limit", CLUSTERED_PAGE_ROWS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_in_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each result as the next stage's input. Only the final result is kept.

    Once a stage's result is written, its scratch tables and the previous stage's result are deleted.
    """
    spark = rows.sparkSession
    with ExitStack() as cleanup_stack:
        for stage_number, stage in enumerate(stages, 1):
            folder = new_scratch_path(spark)
            with cleanup_stack.pop_all(), scratch_step(spark):
                if stage_number < len(stages):
                    cleanup_stack.enter_context(
                        filesystem.created_for_block(spark, folder)
                    )
                result_df = stage(rows)
                result_df.write.parquet(f"{folder}/rows")
            rows = spark.read.schema(result_df.schema).parquet(f"{folder}/rows")
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a deterministic DataFrame within a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationResults:
    """The results of a loop's iterations, materialized separately and read back in a single scan."""

    def __init__(self):
        self._paths: list[str] = []
        self._first: DataFrame | None = None

    def add(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write a result and read it back. Its schema must match that of the first result."""
        self._first = rows if self._first is None else self._first
        self._paths.append(new_scratch_path(rows.sparkSession))
        rows.write.parquet(self._paths[-1], compression=compression)
        return self._read(self._paths[-1:])

    def read(self) -> DataFrame:
        """Read all results written so far."""
        return self._read(self._paths)

    def _read(self, paths: list[str]) -> DataFrame:
        return self._first.sparkSession.read.schema(self._first.schema).parquet(*paths)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
