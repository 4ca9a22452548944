"""Tests for backtesting plan verdicts against later change events, using hand-computed expected outcomes."""

from collections import Counter
from datetime import date

import pytest

from millplan.changes.jobs import backtest_plan_verdicts
from millplan.operators.supply import STRIP_GROUP
from tests.support import assert_same_rows, at, write_tables

# Every order requires 10 units of material 1, with 25 in stock. Each entry holds the planned time, the change
# events as (material, withdrawn, removed, time), and the expected status, remaining quantity and outcome.
ORDERS = {
    1: ("03-02 23:59", [(1, 10, False, "03-01")], "Ok", None, "unobserved"),
    2: ("03-03", [(1, 10, False, "03-03 23:59")], "Ok", 0, "served"),
    3: (
        "03-05 12:00",
        [(1, 4, False, "03-04"), (1, 10, False, "03-06")],
        "Programar",
        6,
        "waiting",
    ),
    4: (
        "03-09",
        [(None, None, True, "03-05"), (1, 10, False, "03-04")],
        "Programar",
        0,
        "vanished",
    ),
    5: ("03-09", [(2, 10, False, "03-05")], "Programar", 0, "vanished"),
    6: ("03-09", [(1, None, False, "03-05")], "Programar", 0, "vanished"),
    7: (
        "03-09",
        [(1, 1, False, "03-05"), (1, 12, False, "03-05")],
        "Programar",
        0,
        "served",
    ),
    8: ("04-27 23:59", [], "Programar", 10, "waiting"),
    9: ("04-28", [(1, 10, False, "03-05")], "Programar", None, "unobserved"),
    10: (None, [(1, 10, False, "03-05")], "Programar", None, "unobserved"),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    events = enumerate(
        (order, *change)
        for order, (_, changes, *_) in ORDERS.items()
        for change in changes
    )
    changes = [
        (event_id, "M", order, material, "x", "10", 10, *rest, "06-01")
        for event_id, (order, material, *rest) in events
    ]
    null_item_change = (99, "M", 8, 1, "x", None, 10, 10, False, "03-04", "03-04")
    return write_tables(
        tmp_path_factory.mktemp("backtest"),
        components=[("M", order, 1, "x", "10", 10, 0) for order in ORDERS],
        schedules=[
            ("M", order, planned_at, 1) for order, (planned_at, *_) in ORDERS.items()
        ],
        stock=[(1, "25", STRIP_GROUP, None, None)],
        component_changes=[*changes, *changes, null_item_change],
    )


def test_backtest_classifies_outcomes_and_writes_counts(spark, source, tmp_path):
    expected = [
        (order, 1, at(planned_at), status, 10, *rest)
        for order, (planned_at, _, status, *rest) in ORDERS.items()
    ]
    assert_same_rows(backtest_plan_verdicts(spark, source, str(tmp_path)), expected)
    expected_counts = [
        (*key, count)
        for key, count in Counter((row[3], row[6]) for row in expected).items()
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "outcome_counts")), expected_counts
    )


def test_backtest_with_custom_date_range(spark, source):
    outcomes_df = backtest_plan_verdicts(
        spark, source, first_day=date(2025, 4, 28), days=1
    )
    assert_same_rows(
        outcomes_df.filter("outcome != 'unobserved'").select("order_id", "outcome"),
        [(9, "served")],
    )
