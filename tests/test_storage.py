"""Test that stored tables survive failed writes and that scratch data is written to shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millplan.storage.batches import KeyedTable, KeySet
from millplan.storage.filesystem import exists
from millplan.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    run_in_stages,
    materialize,
    new_scratch_path,
    scratch_step,
)
from tests.support import physical_plan, to_sorted_tuples


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "key int, value string").coalesce(1)


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.upsert(0, rows(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    table.upsert(1, rows(spark, (1, "f")), cleared=rows(spark, (2, None)))
    table.upsert(1, rows(spark, (1, "replayed")))
    table.upsert(2, rows(spark, (4, "g"), (4, "h")))
    table.upsert(5, rows(spark, (2, "i"), (4, "j")))

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert to_sorted_tuples(reopened.read(1)) == [(1, "f"), (3, "d"), (None, "e")]
    assert to_sorted_tuples(reopened.read()) == [
        (1, "f"),
        (2, "i"),
        (3, "d"),
        (4, "j"),
        (None, "e"),
    ]
    input_files = reopened.read(near=rows(spark, (2, None), (4, None))).inputFiles()
    assert input_files and not any(
        "batch-00000000" in path or "batch-00000001" in path for path in input_files
    )


def test_only_affected_bucket_is_read_and_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.upsert(0, rows(spark, *((key, "old") for key in range(800))))
    for version in (1, 2):
        table.upsert(version, rows(spark, (5, f"new {version}")))
    assert to_sorted_tuples(table.rows_of(rows(spark, (5, None)))) == [(5, "new 2")]
    assert (
        table.read(near=rows(spark, (5, None))).count() < 200
        and table.read().count() == 800
    )
    assert len(list(tmp_path.glob("snapshots/batch-00000002/_bucket=*"))) == 1


def test_fully_deleted_bucket_stays_empty_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=1)
    table.upsert(0, rows(spark, (1, "only")))
    table.upsert(1, rows(spark), cleared=rows(spark, (1, None)))
    assert table.read().count() == 0


def test_grouped_table_reads_replaced_keys_from_leading_rows_of_each_file(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], grouped=True)
    table.upsert(0, rows(spark, (1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.upsert(1, rows(spark, (1, "e"), (1, "e"), (None, "f")))
    cleared_df = rows(spark, *((key, None) for key in (2, *range(3, 40))))
    table.upsert(
        2,
        cleared_df.filter("key > 2").withColumn("value", F.lit("g")),
        cleared=cleared_df,
    )
    assert to_sorted_tuples(table.read()) == [
        (1, "e"),
        (1, "e"),
        *((key, "g") for key in range(3, 40)),
        (None, "d"),
        (None, "f"),
    ]
    assert "IsNull(_live)" in physical_plan(table.read())
    for file in tmp_path.glob("changes/*/*/part-*.parquet"):
        live_flags = pq.ParquetFile(file).read()["_live"].to_pylist()
        assert live_flags == sorted(live_flags, key=bool)


def test_returns_replaced_and_changed_rows_since_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(0, rows(spark, (1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.upsert(1, rows(spark, (1, "e"), (None, "f")), cleared=rows(spark, (2, None)))
    table.upsert(2, rows(spark, (1, "g"), (1, "g")))
    table.upsert(3, rows(spark))
    assert to_sorted_tuples(table.replaced_rows(0)) == [(1, "a"), (1, "a"), (2, "b")]
    assert to_sorted_tuples(table.changed_rows(0)) == [(1, "g"), (1, "g"), (None, "f")]
    assert to_sorted_tuples(table.replaced_rows(1)) == [(1, "e")]
    assert to_sorted_tuples(table.changed_rows(1)) == [
        (1, "g"),
        (1, "g"),
    ] and "Join" not in physical_plan(table.changed_rows(1))
    assert (
        to_sorted_tuples(table.replaced_rows(2))
        == to_sorted_tuples(table.changed_rows(2))
        == []
    )


def test_keys_are_scanned_once_for_tables_with_same_bucketing(spark, tmp_path):
    first, second = (
        KeyedTable(spark, f"{tmp_path}/{name}", ["key"]) for name in ("first", "second")
    )
    keys = KeySet(rows(spark, (1, None), (1, None), (None, None)))
    assert (
        first.buckets_of(keys) is second.buckets_of(keys)
        and sum(first.buckets_of(keys).values()) == 3
    )
    first.upsert(0, rows(spark, (1, "a"), (1, "b"), (None, "c")))
    assert (
        to_sorted_tuples(first.rows_of(keys)) == [(1, "a"), (1, "b")]
        and first.size_near(keys) == 3
    )


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(0, rows(spark, (1, "old")))
    with pytest.raises(PySparkException):
        table.upsert(
            1,
            rows(spark, (1, "new")).withColumn(
                "value", F.raise_error("stopped").cast("string")
            ),
        )
    assert to_sorted_tuples(table.read()) == [(1, "old")]

    table.upsert(1, rows(spark, (1, "new")))
    assert to_sorted_tuples(table.read()) == [(1, "new")]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_scratch_step_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_step(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
    assert not any(exists(spark, path) for df in scoped_dfs for path in df.inputFiles())
    assert outer_df.count() == 1


def test_scratch_path_raises_on_cluster_without_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_path_falls_back_to_warehouse_only_if_shared_with_executors(
    spark, tmp_path
):
    def make_fake_session(master):
        context = SimpleNamespace(
            master=master, applicationId="test", getCheckpointDir=lambda: None
        )
        conf = {"spark.sql.warehouse.dir": str(tmp_path)}
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert new_scratch_path(make_fake_session("local[2]")).startswith(str(tmp_path))
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_fake_session("yarn"))


def test_run_in_stages_retains_one_result_at_a_time_and_cleans_up_on_failure(spark):
    def double_ids(df):
        retained_counts.append(len(list(scratch_dir.rglob("_SUCCESS"))))
        return materialize(df).selectExpr("2 * id AS id")

    with scratch_step(spark):
        scratch_dir = Path(new_scratch_path(spark)).parent
        retained_counts = []
        with pytest.raises(ZeroDivisionError):
            run_in_stages(spark.range(2), [double_ids, lambda df: 1 / 0])
        assert to_sorted_tuples(run_in_stages(spark.range(2), [double_ids] * 3)) == [
            (0,),
            (8,),
        ]
        assert (
            retained_counts == [0, 0, 1, 1]
            and len(list(scratch_dir.rglob("_SUCCESS"))) == 1
        )
