"""Tests that physical plans scale to large exports: pushdown, parallelism and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millplan.allocation.pegging import peg_supply
from millplan.allocation.skip_short import allocate_skipping_short
from millplan.catalog import get_all_jobs
from millplan.operators.supply import STRIP_GROUP
from millplan.plans.rules import RULES
from millplan.plans.time_phased import time_phased
from millplan.session import TASK_ROWS_SETTING
from millplan.sources.tables import SourceTables
from tests.support import configured, to_records, run_in_parallel, write_tables

JOBS = get_all_jobs()
ORDERED_OPERATORS = [*RULES.values(), time_phased, peg_supply, allocate_skipping_short]
HOT_KEY = -1

# Disable broadcast joins and lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    ["net_requirements", "plan_time_phased", "supply_pegging", "stock_at_order_date"],
)
def test_netting_avoids_python_udfs_cross_joins_and_single_partition(
    spark, odd_source, capsys, name
):
    plan = get_final_plan(JOBS[name](spark, odd_source), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_source, capsys):
    JOBS["net_requirements"](spark, odd_source).explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters, read_schema = (
        " ".join(re.findall(f"{label}: .*", plan))
        for label in ("PushedFilters", "ReadSchema")
    )
    assert (
        "GreaterThanOrEqual(required_qty,1.000)" in pushed_filters
        and f"EqualTo(material_group,{STRIP_GROUP})" in pushed_filters
    )
    assert not re.search("machine|item_no|scheduled_qty|due_raw", read_schema)


def write_skewed_exports(folder, hot_key):
    """Write exports in which one order or material accounts for a third of 30,000 component lines."""

    def make_component_row(index):
        ids = {"order_id": index, "material_id": index} | (
            {hot_key: HOT_KEY} if index % 3 == 0 else {}
        )
        return "M", *ids.values(), f"strip {hash(index / 7)}", "10", 5, 0

    return write_tables(
        folder,
        components=[make_component_row(index) for index in range(30_000)],
        schedules=[("M", order, "03-03", 1) for order in range(HOT_KEY, 30_000)],
        stock=[(HOT_KEY, "5", STRIP_GROUP, "D1", 1.0)],
        receipts=[(HOT_KEY, "5", "0", None, None)],
    )


@pytest.fixture(scope="module")
def hot_rows_per_task(spark, tmp_path_factory):
    exports = SourceTables(
        spark, write_skewed_exports(tmp_path_factory.mktemp("hot"), "material_id")
    ).exports()

    def count_hot_rows(operator):
        rows = (
            operator(exports)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
            .select(["material_id", "task"])
        )
        return Counter(
            row["task"] for row in to_records(rows) if row["material_id"] == HOT_KEY
        )

    with configured(
        spark,
        {
            TASK_ROWS_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        return run_in_parallel(count_hot_rows, ORDERED_OPERATORS)


@pytest.mark.parametrize("operator", ORDERED_OPERATORS)
def test_skewed_material_is_netted_across_multiple_tasks(hot_rows_per_task, operator):
    rows_per_task = hot_rows_per_task[operator].result()
    assert rows_per_task.total() == 10_000
    assert max(rows_per_task.values()) < 6_000


@pytest.mark.parametrize("hot_key", ["order_id", "material_id"])
def test_hot_join_key_triggers_skew_join(spark, tmp_path, capsys, hot_key):
    with configured(spark, LARGE_CLUSTER_CONF):
        plan = get_final_plan(
            JOBS["join_inbound"](spark, write_skewed_exports(tmp_path, hot_key)), capsys
        )
    assert f"Join(skew=true) [{hot_key}" in plan


def test_null_order_join_for_one_machine_is_spread_across_tasks(spark, tmp_path):
    source = write_tables(
        tmp_path,
        components=[("M", None, material, "x", "10", 5, 0) for material in range(200)],
        schedules=[("M", None, "03-03", slot) for slot in range(50)],
    )
    with configured(spark, LARGE_CLUSTER_CONF):
        partition_ids_df = JOBS["join_machine_schedule"](spark, source).select(
            F.spark_partition_id()
        )
        rows_per_task = Counter(partition_ids_df.toArrow()[0].to_pylist())
    assert (
        rows_per_task.total() == 200 * 50 and max(rows_per_task.values()) < 200 * 50 / 4
    )
