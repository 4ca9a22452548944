"""Test that merged tables and the incremental plan are unaffected by batch boundaries, replays and partial failures."""

import re
from datetime import datetime

import pytest

from millplan.changes import jobs
from millplan.changes.live import IncrementalBalance, IncrementalPlan
from millplan.changes.merging import ComponentTable, split_events_by_cutoff
from millplan.session import IN_MEMORY_ROWS_SETTING
from millplan.sources.tables import SourceTables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    configured,
    get_expected_result,
    parquet_reads,
    parquet_writes,
    physical_plan,
    run_duckdb_query,
    count_rows_under,
    to_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize("name", ["upsert_stock", "merge_component_changes"])
def test_merge_is_idempotent_across_batch_boundaries(spark, odd_source, tmp_path, name):
    run = getattr(jobs, name)
    run(
        spark,
        odd_source,
        tmp_path,
        cutoffs=(datetime(2025, 3, 12), datetime(2025, 4, 20)),
    )
    assert_matches_sql(run(spark, odd_source, tmp_path, cutoffs=()), odd_source, name)


def test_changes_with_null_keys_are_quarantined_once(spark, odd_source, tmp_path):
    for _ in range(2):
        jobs.merge_component_changes(spark, odd_source, tmp_path, cutoffs=())
    null_key_rows = run_duckdb_query(
        odd_source,
        "SELECT DISTINCT * FROM component_changes WHERE order_id IS NULL OR item_no IS NULL",
    )
    assert_same_rows(
        ComponentTable(spark, f"{tmp_path}/merged_components").quarantine.read(),
        null_key_rows,
    )


def test_late_arriving_older_change_does_not_restore_deleted_line(spark, tmp_path):
    source = write_tables(
        tmp_path,
        components=[("M", 1, 7, "x", "10", 5, 0)] * 2,
        component_changes=[
            (1, "M", 1, None, None, "10", None, None, True, "03-10", "03-10"),
            (2, "M", 1, 7, "x", "10", 9, 0, False, "03-05", "04-15"),
            (3, "M", 1, 8, "y", "20", 2, 0, False, "03-05", "04-15"),
        ],
    )
    assert to_sorted_tuples(jobs.merge_component_changes(spark, source)) == [
        ("M", 1, 8, "y", "20", 2, 0, at("03-05"))
    ]


def test_next_batch_recovers_from_failure_between_merge_and_replan(
    spark, odd_source, tmp_path
):
    tables = SourceTables(spark, odd_source)
    update_batches, change_batches = (
        split_events_by_cutoff(tables.read(name), [at("03-20")])
        for name in ("stock_updates", "component_changes")
    )
    interrupted_plan = IncrementalPlan(tables, str(tmp_path))
    interrupted_plan.start()
    interrupted_plan.stock.merge(1, update_batches[0])
    interrupted_plan.components.merge(1, change_batches[0])
    assert_same_rows(
        interrupted_plan.read(), get_expected_result(odd_source, "plan_with_inbound")
    )

    resumed_plan = IncrementalPlan(tables, str(tmp_path))
    resumed_plan.start()
    resumed_plan.apply(update_batches[1], change_batches[1])
    assert_same_rows(
        resumed_plan.read(), get_expected_result(odd_source, "incremental_replan")
    )


def test_material_swap_replans_only_affected_materials(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        components=[("M", 1, 7, "x", "10", 5, 0), ("M", 2, 9, "z", "10", 5, 0)],
        component_changes=[(1, "M", 1, 8, "y", "10", 5, 0, False, "03-05", "03-05")],
    )
    plan_df = jobs.incremental_replan(spark, source, tmp_path, cutoffs=())
    assert to_sorted_tuples(plan_df.select("order_id", "material_id")) == [
        (1, 8),
        (2, 9),
    ]
    result_table = IncrementalPlan(
        SourceTables(spark, source), f"{tmp_path}/live_plan"
    ).result
    assert to_sorted_tuples(result_table.changed_keys(0).distinct()) == [(7,), (8,)]


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (IncrementalPlan, "incremental_replan"),
        (IncrementalBalance, "stream_material_balance"),
    ],
)
def test_single_row_batch_reads_small_fraction_of_stored_rows(
    spark, tmp_path, kind, name
):
    source = write_tables(
        tmp_path / "source",
        components=[
            ("M", order_id, order_id % 500, "x", "10", 5, 0) for order_id in range(2000)
        ],
        schedules=[("M", order_id, "03-03", 1) for order_id in range(2000)],
        component_changes=[(1, "M", 1, 1, "x", "10", 9, 0, False, "03-05", "03-05")],
    )
    store_dir = tmp_path / "store"
    tables = SourceTables(spark, source)
    kind(tables, str(store_dir)).start()
    incremental_view = kind(SourceTables(spark, source), str(store_dir))
    batch_dfs = tables.read("stock_updates"), tables.read("component_changes")
    with parquet_reads() as read_paths:
        incremental_view.apply(*batch_dfs)
    assert (
        count_rows_under(read_paths, source) == 0
        and 0
        < count_rows_under(read_paths, store_dir)
        < count_rows_under([store_dir], store_dir) / 5
    )
    assert_same_rows(incremental_view.read(), get_expected_result(source, name))


def test_skewed_material_is_split_across_partitions(spark, tmp_path):
    source = write_tables(
        tmp_path,
        components=[("M", order_id, 7, "x", "10", 5, 0) for order_id in range(999)],
        component_changes=[(1, "M", 1, 7, "x", "10", 9, 0, False, "03-05", "03-05")],
    )
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", IN_MEMORY_ROWS_SETTING: "25"},
    ):
        with parquet_writes() as written_dfs:
            plan_df = jobs.incremental_replan(spark, source, cutoffs=())
        assert "Sort" not in physical_plan(plan_df)
        write_plans = "".join(map(physical_plan, written_dfs))
    assert (
        max(
            map(
                int,
                re.findall(r"hashpartitioning\(order_id[^)]*, (\d+)\)", write_plans),
            )
        )
        >= 1000 / 25
    )
    assert_matches_sql(plan_df, source, "incremental_replan")
