"""Tests that window columns are independent of group slicing, and that large groups are split across tasks."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millplan.operators.sequence import (
    UNSLICED,
    Slicing,
    lead,
    has_hot_key,
    latest,
    with_row_number,
    lag,
    row_number,
    running_sum,
    scan,
)
from millplan.session import TASK_ROWS_SETTING
from tests.support import assert_same_rows, configured


def reference_sequence(rows, by_key):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["day"] is None, row["day"] or 0, row["id"])
    ):
        groups[row["key"] if by_key else None].append(row)
    for group in groups.values():
        values = [None, *(row["value"] for row in group), None]
        for row_no, row in enumerate(group, 1):
            seen = [value for value in values[: row_no + 1] if value is not None]
            yield *row.values(), row_no, sum(seen), seen[-1] if seen else None, values[
                row_no - 1
            ], values[row_no + 1]


@pytest.mark.parametrize("task_rows", ["2", "40", "50000"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_sequential_reference(spark, keys, task_rows):
    rng = random.Random(1)
    rows = [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, f"k{row_id % 40}"]),
            "day": rng.choice([None, 1, 1, 2, 3]),
            "value": (
                rng.randint(-5, 9) if row_id % 100 < 50 and rng.random() < 0.5 else None
            ),
        }
        for row_id in range(600)
    ]
    value = F.col("value")
    columns = {
        "place": row_number(),
        "total": running_sum(value),
        "latest": latest(value),
        "before": lag(value),
        "after": lead(value),
    }
    with configured(spark, {TASK_ROWS_SETTING: task_rows}):
        result = scan(
            spark.createDataFrame(pa.Table.from_pylist(rows)),
            keys,
            ["day", "id"],
            columns,
        )
    assert_same_rows(result, list(reference_sequence(rows, by_key=bool(keys))))


def test_hot_key_is_sliced_evenly_and_other_keys_stay_unsliced(spark):
    df = spark.range(90_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    with configured(spark, {TASK_ROWS_SETTING: "3000"}):
        assert has_hot_key(df, ["key"]) and not has_hot_key(df, ["id"])
        slice_no = Slicing.fit(df, ["key"], ["id"]).slice_no
    slice_sizes = dict(df.groupBy(slice_no).count().collect())
    assert slice_sizes.pop(UNSLICED) == 60_000
    assert max(slice_sizes.values()) < 6_000


def test_duplicate_rows_are_spread_across_tasks(spark):
    duplicates_df = spark.range(40_000).select(
        F.lit("same").alias("key"), F.lit(1).alias("day")
    )
    with configured(
        spark,
        {
            TASK_ROWS_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        numbered = (
            with_row_number(duplicates_df, "place", ["day"], ["key"])
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert sorted(numbered["place"].to_pylist()) == list(range(1, 40_001))
    assert max(Counter(numbered["task"].to_pylist()).values()) < 15_000


def test_slicing_scales_to_thousands_of_tasks(spark):
    df = spark.range(300_000)
    with configured(
        spark, {TASK_ROWS_SETTING: "10", "spark.sql.shuffle.partitions": "2000"}
    ):
        slice_no = Slicing.fit(df, [], ["id"]).slice_no
    slices = (
        df.groupBy(slice_no.alias("no"))
        .agg(F.min("id"), F.max("id"))
        .filter("no >= 0")
        .orderBy("no")
        .collect()
    )
    assert len(slices) > 7_000
    assert all(earlier[2] + 1 == later[1] for earlier, later in pairwise(slices))
