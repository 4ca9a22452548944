"""Parquet tables written in numbered batches, so that a job can stop and resume at any point.

Each table supports one writer at a time. Superseded batches are not deleted; cleanup is left to the
operator's retention policy.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.functions.constants import typed_lit
from millplan.operators.joins import join_aggregated, union_by_name
from millplan.session import parallelism
from millplan.storage.filesystem import list_child_names, touch

NO_BATCH = -1

_BUCKET_COLUMN = "_bucket"
# Sentinel bucket in the first snapshot. Its single tombstone row preserves the schema even if the table is empty.
_LAYOUT_BUCKET = -1
_SHUFFLE_HASH_SUFFIX = "-murmur3"


class BatchLog:
    """An append-only table. A batch becomes visible only once committed, and is never rewritten after that."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._partition_by = partition_by
        self._schema = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name)
            for name in list_child_names(self.spark, f"{self.folder}/_committed")
            if name.isdigit()
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or ``NO_BATCH`` if there is none."""
        return max(self.batches(), default=NO_BATCH)

    def stage(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch without committing it, overwriting any incomplete earlier attempt."""
        df = df.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(batch_id), "overwrite", self._partition_by)
        self._schema = df.schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit a batch, unless its ID is already committed."""
        if batch_id not in self.batches():
            self.stage(batch_id, df)
            touch(self.spark, f"{self.folder}/_committed/{batch_id}")

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), including the ``batch_no`` column."""
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(
            *map(self.path, self.batches() if batch_ids is None else batch_ids)
        )
        self._schema = df.schema
        return df

    def path(self, batch_id: int) -> str:
        """Return the folder path of a batch."""
        return f"{self.folder}/batch-{batch_id:08d}"


class KeySet:
    """A deterministic DataFrame of lookup keys, scanned once for all tables with the same bucketing."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._counts: dict[tuple, dict[int, int]] = {}

    def per_bucket(self, columns: Sequence[str], bucket_count: int) -> dict[int, int]:
        """Return the row count of each non-empty bucket."""
        cache_key = (bucket_count, *columns)
        if cache_key not in self._counts:
            self._counts[cache_key] = dict(
                self.rows.groupBy(_compute_bucket_id(columns, bucket_count))
                .count()
                .collect()
            )
        return self._counts[cache_key]


def _compute_bucket_id(columns: Sequence[str], bucket_count: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(bucket_count))


def _filter_live_rows(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter("_live").drop("_live", "batch_no")


def _as_key_set(keys: DataFrame | KeySet) -> KeySet:
    return keys if isinstance(keys, KeySet) else KeySet(keys)


class KeyedTable:
    """A versioned merge-on-read table in which each version replaces all rows for the keys it contains.

    Rows are hash-bucketed by the key, or by the ``bucket_by`` columns. A version writes only the rows for its own
    keys, reads can be pruned to the buckets of given keys, and a bucket is compacted into a new snapshot once
    ``compact_after`` versions have changed it. The cost of all three therefore scales with the data they touch.
    The bucket count is the shuffle partition count of the session that created the table. Rows with a null key
    are never replaced.

    Set ``grouped`` if there are many rows per key. Reads then use a shuffle hash join with the keys as the build
    side, because a sort would hold all stored versions of a large key in one task. Each version also writes a
    tombstone for every key it contains, so the tombstones, which sort first in each file, identify the replaced keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = 32,
        bucket_by: Sequence[str] = (),
        grouped: bool = False,
    ):
        self.keys = list(keys)
        self._spark, self._folder = spark, folder
        self._bucket_by = list(bucket_by or keys)
        self._snapshots = BatchLog(spark, f"{folder}/snapshots", _BUCKET_COLUMN)
        self._changes = BatchLog(spark, f"{folder}/changes", _BUCKET_COLUMN)
        self._compact_after = compact_after
        self._grouped = grouped
        self._listed: dict[str, set[int]] = {}
        self._schema = None

    def version(self) -> int:
        """Return the latest version, or ``NO_BATCH`` if none has been written."""
        return max(self._snapshots.last_batch(), self._changes.last_batch())

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return self.version() != NO_BATCH

    def upsert(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df`` and ``cleared``. Does nothing if the version already exists.

        For a grouped table, ``cleared``, if given, must also include the keys of ``df``.
        """
        if not self.exists():
            self._write_snapshot(version, df, [_LAYOUT_BUCKET])
        elif version > self.version():
            if self._grouped and cleared is None:
                cleared = df.select(*self.keys).distinct()
            delta_df = df.withColumn("_live", F.lit(True))
            delta_df = (
                delta_df
                if cleared is None
                else union_by_name(delta_df, cleared.select(*self.keys))
            )
            self._write(
                self._changes,
                version,
                delta_df.withColumn(_BUCKET_COLUMN, self._bucket()),
            )
            sources = self._sources(version, self._buckets_in(self._changes, version))
            if buckets_to_compact := [
                bucket
                for bucket, (_, change_ids) in sources.items()
                if len(change_ids) >= self._compact_after
            ]:
                self._write_snapshot(
                    version, self._read(version, buckets_to_compact), buckets_to_compact
                )

    def read(
        self, version: int | None = None, near: DataFrame | KeySet | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), pruned to the buckets of the keys in ``near`` if given."""
        version = self.version() if version is None else version
        if near is None:
            return self._read(version, range(self._bucket_count))
        return self._read(version, self.buckets_of(_as_key_set(near)))

    def buckets_of(self, keys: KeySet) -> dict[int, int]:
        """Return the buckets that the keys hash to, with the number of key rows in each."""
        return keys.per_bucket(self._bucket_by, self._bucket_count)

    def rows_of(
        self, wanted: DataFrame | KeySet, version: int | None = None
    ) -> DataFrame:
        """Return the rows that match ``wanted`` on the bucketing columns."""
        wanted = _as_key_set(wanted)
        return self._matching(self.read(version, wanted), wanted.rows)

    def size_near(self, keys: KeySet) -> int:
        """Return an upper bound on the keys' row count: the rows in their buckets, counted without reading a column."""
        snapshot_partitions, change_partitions = self._parts(
            self.version(), self.buckets_of(keys)
        )
        return union_by_name(
            self._scan(self._snapshots, snapshot_partitions),
            self._scan(self._changes, change_partitions),
        ).count()

    def changed_keys(self, since_version: int) -> DataFrame:
        """Return the keys changed after ``since_version``."""
        return self._naming(
            self._scan(self._changes, self._changes_after(since_version))
        ).select(*self.keys)

    def replaced_rows(self, since_version: int) -> DataFrame:
        """Return the changed keys' rows as of ``since_version``, pruning buckets by the change log's partition folders."""
        buckets = sorted({bucket for _, bucket in self._changes_after(since_version)})
        return self._matching(
            self._read(since_version, buckets), self.changed_keys(since_version)
        )

    def changed_rows(self, since_version: int) -> DataFrame:
        """Return the current rows for the keys changed after ``since_version``, reading only the change log."""
        partitions = self._changes_after(since_version)
        changes = self._scan(self._changes, partitions)
        return (
            self._merged(changes, changes)
            if len({batch_id for batch_id, _ in partitions}) > 1
            else _filter_live_rows(changes)
        )

    @cached_property
    def _bucket_count(self) -> int:
        if not list_child_names(self._spark, f"{self._folder}/_buckets"):
            touch(self._spark, f"{self._folder}/_buckets/{parallelism(self._spark)}")
        return int(list_child_names(self._spark, f"{self._folder}/_buckets")[0])

    def _bucket(self) -> Column:
        return _compute_bucket_id(self._bucket_by, self._bucket_count)

    def _write(self, log: BatchLog, version: int, df: DataFrame) -> None:
        sort_columns = ["_live", *self.keys] if self._grouped else self.keys
        log.append(
            version,
            df.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
                _BUCKET_COLUMN, *sort_columns
            ),
        )

    def _write_snapshot(
        self, version: int, df: DataFrame, required_buckets: list[int]
    ) -> None:
        """Write a snapshot, adding placeholder rows so that ``required_buckets`` exist even if they are empty."""
        placeholder_df = self._spark.range(1, numPartitions=1).select(
            F.explode(typed_lit(required_buckets, "array<int>")).alias(_BUCKET_COLUMN)
        )
        live_df = df.withColumns({"_live": F.lit(True), _BUCKET_COLUMN: self._bucket()})
        self._write(self._snapshots, version, union_by_name(live_df, placeholder_df))

    def _buckets_in(self, log: BatchLog, batch_id: int) -> set[int]:
        """Return the non-empty buckets of a committed batch. Committed batches are immutable, so the listing is cached."""
        path = log.path(batch_id)
        if path not in self._listed:
            names = list_child_names(self._spark, path)
            self._listed[path] = {
                int(name.split("=")[1])
                for name in names
                if name.startswith(_BUCKET_COLUMN)
            }
        return self._listed[path]

    def _sources(
        self, version: int, buckets: Iterable[int]
    ) -> dict[int, tuple[int, list[int]]]:
        """Map each bucket to its latest snapshot ID and subsequent change batch IDs, as of ``version``."""
        first_snapshot_id, *later_snapshot_ids = (
            batch_id for batch_id in self._snapshots.batches() if batch_id <= version
        )
        sources = {bucket: (first_snapshot_id, []) for bucket in buckets}
        for batch_id in later_snapshot_ids:
            sources |= {
                bucket: (batch_id, [])
                for bucket in self._buckets_in(self._snapshots, batch_id)
                & sources.keys()
            }
        min_snapshot_id = min(
            (snapshot_id for snapshot_id, _ in sources.values()), default=version
        )
        for batch_id in (
            batch_id
            for batch_id in self._changes.batches()
            if min_snapshot_id < batch_id <= version
        ):
            for bucket in self._buckets_in(self._changes, batch_id) & sources.keys():
                if batch_id > sources[bucket][0]:
                    sources[bucket][1].append(batch_id)
        return sources

    def _parts(
        self, version: int, buckets: Iterable[int]
    ) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """Return the snapshot partitions and the change partitions of a version, as (batch ID, bucket) pairs."""
        sources = self._sources(version, buckets).items()
        change_partitions = [
            (batch_id, bucket)
            for bucket, (_, change_ids) in sources
            for batch_id in change_ids
        ]
        return [
            (snapshot_id, bucket) for bucket, (snapshot_id, _) in sources
        ], change_partitions

    def _read(self, version: int, buckets: Iterable[int]) -> DataFrame:
        snapshot_partitions, change_partitions = self._parts(version, buckets)
        snapshot = self._scan(self._snapshots, snapshot_partitions)
        if not change_partitions:
            return _filter_live_rows(snapshot)
        changes = self._scan(self._changes, change_partitions)
        return self._merged(union_by_name(snapshot, changes), changes)

    def _changes_after(self, since_version: int) -> list[tuple[int, int]]:
        batch_ids = [
            batch_id for batch_id in self._changes.batches() if batch_id > since_version
        ]
        return [
            (batch_id, bucket)
            for batch_id in batch_ids
            for bucket in sorted(self._buckets_in(self._changes, batch_id))
        ]

    def _scan(self, log: BatchLog, partitions: Sequence[tuple[int, int]]) -> DataFrame:
        """Read the raw rows of the given (batch ID, bucket) partitions."""
        schema_path = f"{self._snapshots.path(self._snapshots.batches()[0])}/{_BUCKET_COLUMN}={_LAYOUT_BUCKET}"
        self._schema = self._schema or self._spark.read.parquet(schema_path).schema
        existing_partitions = [
            (batch_id, bucket)
            for batch_id, bucket in partitions
            if bucket in self._buckets_in(log, batch_id)
        ]
        paths = [
            f"{log.path(batch_id)}/{_BUCKET_COLUMN}={bucket}"
            for batch_id, bucket in existing_partitions
        ]
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(*paths) if paths else reader.parquet(schema_path).limit(0)

    def _merged(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        latest_versions_df = self._for_join(
            self._naming(changes)
            .groupBy(*self.keys)
            .agg(F.max("batch_no").alias("_newest"))
        )
        current_df = join_aggregated(df, latest_versions_df, self.keys).filter(
            "_live AND batch_no = coalesce(_newest, batch_no)"
        )
        return current_df.select(*df.drop("_live", "batch_no").columns)

    def _naming(self, changes: DataFrame) -> DataFrame:
        """Return change rows that cover every replaced key. For a grouped table, the tombstones are enough."""
        return changes.filter(F.isnull("_live")) if self._grouped else changes

    def _matching(self, df: DataFrame, wanted: DataFrame) -> DataFrame:
        return df.join(
            self._for_join(wanted.select(*self._bucket_by)),
            self._bucket_by,
            "left_semi",
        )

    def _for_join(self, keys: DataFrame) -> DataFrame:
        return keys.hint("shuffle_hash") if self._grouped else keys


class CoPartitionedTable(KeyedTable):
    """A keyed table whose buckets match the partitions of a shuffle on its keys, as in a streaming aggregation.

    Spark does not rebalance the output of a stateful stream, so with any other bucketing each task would write a
    file to every bucket. Input that is partitioned differently still lands in the correct buckets, but in more files.
    A table created as a plain :class:`KeyedTable` keeps its existing bucketing.
    """

    def buckets_of(self, keys: KeySet) -> dict[int, int]:
        return dict(keys.rows.groupBy(self._bucket()).count().collect())

    @cached_property
    def _layout(self) -> str:
        folder = f"{self._folder}/_buckets"
        if not list_child_names(self._spark, folder):
            num_partitions = self._spark.conf.get("spark.sql.shuffle.partitions")
            touch(self._spark, f"{folder}/{num_partitions}{_SHUFFLE_HASH_SUFFIX}")
        return list_child_names(self._spark, folder)[0]

    @property
    def _bucket_count(self) -> int:
        return int(self._layout.removesuffix(_SHUFFLE_HASH_SUFFIX))

    def _bucket(self) -> Column:
        if self._layout.endswith(_SHUFFLE_HASH_SUFFIX):
            return F.pmod(F.hash(*self._bucket_by), F.lit(self._bucket_count))
        return super()._bucket()
