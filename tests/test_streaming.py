"""Test that streaming jobs match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millplan.operators.supply import STRIP_GROUP
from millplan.storage import batches
from millplan.storage.batches import BatchLog, CoPartitionedTable, KeyedTable
from millplan.streaming import jobs
from tests.odd_exports import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    parquet_reads,
    run_duckdb_query,
    count_rows_under,
    run_in_parallel,
    write_tables,
)

STREAMED_TABLES = {
    "stream_pending_demand": ["components"],
    "stream_dated_lines": ["components", "schedules"],
    "stream_shift_changes": ["component_changes"],
    "stream_material_balance": ["stock_updates", "component_changes"],
    "stream_shortage_alerts": ["stock_updates"],
    "stream_stale_stock": ["stock_updates"],
}


def assert_stream_resumes(spark, base_dir, name):
    run = getattr(jobs, name)
    tables = generate_edge_case_tables()
    output_dir = base_dir / "output"
    streamed_rows = {table: tables[table] for table in STREAMED_TABLES[name]}
    source = write_tables(
        base_dir / "source",
        **tables | {table: rows[::3] for table, rows in streamed_rows.items()},
    )
    assert_matches_sql(run(spark, source, output_dir), source, name)

    for table, rows in streamed_rows.items():
        append_rows(source, table, rows[1::3])
        append_rows(source, table, rows[2::3])
    assert_matches_sql(run(spark, source, output_dir, files_per_batch=1), source, name)


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    return run_in_parallel(
        lambda name: assert_stream_resumes(spark, base_dir / name, name),
        STREAMED_TABLES,
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_handles_out_of_order_rows_across_batches_and_restarts(followed, name):
    followed[name].result()


@pytest.mark.parametrize(
    ("name", "last_write"),
    [
        ("stream_pending_demand", "table/snapshots"),
        ("stream_dated_lines", "arrivals/_committed"),
        ("stream_dated_lines", "pairs/_committed"),
        ("stream_shift_changes", "late_changes"),
        ("stream_material_balance", "balance/changes"),
        ("stream_shortage_alerts", "readings"),
    ],
)
def test_batch_replayed_after_failure_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, name, last_write
):
    run = getattr(jobs, name)
    tables = generate_edge_case_tables()
    output_dir = tmp_path / "output"
    original_touch = batches.touch
    streamed_rows = {table: tables[table] for table in STREAMED_TABLES[name]}
    source = write_tables(
        tmp_path / "source",
        **tables | {table: rows[::2] for table, rows in streamed_rows.items()},
    )

    def commit_then_fail(session, marker_path):
        original_touch(session, marker_path)
        if last_write in marker_path:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(batches, "touch", commit_then_fail)
        run(spark, source, output_dir)
    for table, rows in streamed_rows.items():
        append_rows(source, table, rows[1::2])
    assert_matches_sql(run(spark, source, output_dir), source, name)


def test_each_aggregate_batch_writes_one_file_per_bucket(spark, tmp_path):
    lines = [
        ("M", order_id, order_id % 7, "x", "10", 5, order_id % 6)
        for order_id in range(400)
    ]
    edge_case_lines = [
        ("M", None, 1, "x", "10", 5, 0),
        ("M", 1, 1, None, "10", 5, 0),
        ("M", 1, 1, "", "10", 5, None),
        lines[1],
    ]
    source = write_tables(tmp_path / "source", components=lines + edge_case_lines)
    jobs.stream_pending_demand(spark, source, tmp_path)
    append_rows(
        source, "components", [(*line[:-1], 1) for line in lines + edge_case_lines]
    )
    assert_matches_sql(
        jobs.stream_pending_demand(spark, source, tmp_path),
        source,
        "stream_pending_demand",
    )
    for log_name in ("snapshots", "changes"):
        bucket_dirs = tmp_path.glob(
            f"live_demand/table/{log_name}/batch-*/_bucket=[0-9]*"
        )
        assert {len(list(bucket_dir.glob("part-*"))) for bucket_dir in bucket_dirs} == {
            1
        }


@pytest.mark.parametrize("started_as", [KeyedTable, CoPartitionedTable])
def test_co_partitioned_table_preserves_existing_bucketing(spark, tmp_path, started_as):
    started_as(spark, str(tmp_path), ["id"]).upsert(
        0, spark.range(40).selectExpr("id", "0 AS total")
    )
    table = CoPartitionedTable(spark, str(tmp_path), ["id"], compact_after=1)
    table.upsert(1, spark.range(3).selectExpr("id", "1 AS total"))
    assert sorted(table.read().collect()) == [(key, int(key < 3)) for key in range(40)]
    assert sorted(table.rows_of(spark.range(2, 4)).collect()) == [(2, 1), (3, 0)]


def test_single_late_update_replays_small_fraction_of_history(spark, tmp_path):
    def make_stock_update(update_id, material_id, day, on_hand):
        return (
            update_id,
            material_id,
            str(on_hand),
            STRIP_GROUP,
            None,
            None,
            f"03-{day}",
            f"03-{day}",
        )

    source = write_tables(
        tmp_path / "source",
        components=[
            ("M", 1, material_id, "x", "10", 5, 0) for material_id in range(200)
        ],
        stock_updates=[
            make_stock_update(n, n % 200, 10 + n // 200, 9 * (n >= 1000))
            for n in range(2000)
        ],
    )
    jobs.stream_shortage_alerts(spark, source, tmp_path)
    append_rows(source, "stock_updates", [make_stock_update(5000, 7, 14, 9)])
    with parquet_reads() as read_paths:
        alerts_df = jobs.stream_shortage_alerts(spark, source, tmp_path)
    assert (
        0
        < count_rows_under(read_paths, tmp_path / "shortage_alerts" / "readings")
        < 2000 / 4
    )
    assert_matches_sql(alerts_df, source, "stream_shortage_alerts")


def test_buffered_join_inputs_are_stored_once_outside_state_store(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", components=[("M", 1, None, None, None, 5, 0)] * 3
    )
    assert jobs.stream_dated_lines(spark, source, tmp_path).count() == 0
    append_rows(source, "schedules", [("M", 1, "03-03", 1)] * 2)
    assert_matches_sql(
        jobs.stream_dated_lines(spark, source, tmp_path, salts=3),
        source,
        "stream_dated_lines",
    )
    output_dir = tmp_path / "dated_lines"
    assert count_rows_under([output_dir / "arrivals"], output_dir) == 5 and not list(
        output_dir.glob("checkpoint/state/*")
    )


def test_existing_state_store_layout_raises_to_prevent_data_loss(
    spark, odd_source, tmp_path
):
    (tmp_path / "dated_lines" / "table").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="state store"):
        jobs.stream_dated_lines(spark, odd_source, tmp_path)


def test_late_changes_are_quarantined_once(spark, odd_source, tmp_path):
    jobs.stream_shift_changes(spark, odd_source, tmp_path)
    late_rows = run_duckdb_query(
        odd_source,
        "SELECT DISTINCT * FROM component_changes WHERE arrived_at > changed_at + INTERVAL 1 DAY",
    )
    assert_same_rows(
        BatchLog(spark, f"{tmp_path}/shift_changes/late_changes")
        .read()
        .drop("batch_no"),
        late_rows,
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_pending_demand",
        "stream_dated_lines",
        "stream_shift_changes",
        "stream_stale_stock",
    ],
)
def test_empty_source_returns_no_rows(spark, tmp_path, name):
    for table in STREAMED_TABLES[name]:
        Path(tmp_path, f"{table}.parquet").mkdir()
    assert getattr(jobs, name)(spark, tmp_path).count() == 0
