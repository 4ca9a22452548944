"""Test reports and planning proposals on small exports against hand-computed results."""

from datetime import date
from functools import partial

import pytest

from millplan.catalog import get_all_jobs
from millplan.operators.supply import STRIP_GROUP
from tests.support import (
    assert_same_rows,
    at,
    to_records,
    run_in_parallel,
    to_sorted_tuples,
    write_tables,
)

PACKAGING_GROUP = "EM - EMBALAGEM"
MARCH_3 = date(2025, 3, 3)
MARCH_10 = date(2025, 3, 10)


def update(update_id, on_hand, timestamp):
    return update_id, 1, on_hand, STRIP_GROUP, "D1", 1.0, timestamp, timestamp


def change(change_id, material, withdrawn, timestamp):
    return (
        change_id,
        "M",
        19,
        material,
        "x",
        "10",
        5,
        withdrawn,
        False,
        timestamp,
        timestamp,
    )


# Material 1 has 10 in stock, 10 due on 12 March and a demand of 30. Material 2 has two stock rows of 4
# and a demand of 6. Material 3 is strip without a stock row, 4 is packaging, and 5 has no demand.
EXPORTS = {
    "components": [
        ("M", 11, 1, "one", "10", 8, 0),
        ("M", 12, 1, "one", "10", 10, 2),
        ("M", 13, 1, "one", "10", 14, 0),
        ("M", 11, 4, "box", "20", 1, 0),
        ("M", 14, 3, "three", "10", 3, 0),
        ("M", 15, 2, "two", "10", 5, 0),
        ("M", 16, 2, "two", "10", 1, 0),
        ("M", 19, 1, "one", "10", 5, 5),
    ],
    "schedules": [
        ("M", 11, "03-04", 9),
        ("M", 12, "03-04", 9),
        ("M", 15, "03-05", 9),
        ("M", 13, "03-11", 9),
        ("M", 14, "03-13", 9),
    ],
    "stock": [
        (1, "10", STRIP_GROUP, "D1", 1.0),
        (2, "4", STRIP_GROUP, "D2", 2.0),
        (2, "4", STRIP_GROUP, "D2", 2.0),
        (4, "99", PACKAGING_GROUP, None, None),
        (5, "70", STRIP_GROUP, "D1", 1.1),
    ],
    "receipts": [(1, "10", "0", 90, "2025-03-12")],
    "material_master": [
        (1, STRIP_GROUP, 100.0, 4, 7),
        (3, STRIP_GROUP, 100.0, -1, 999),
    ],
    "stock_updates": [
        update(1, "10", "03-03"),
        update(2, "10.0", "03-05"),
        update(3, "99", "03-06"),
        update(4, "7", "03-06"),
        update(4, "7", "03-06"),
        update(5, "n/a", "03-07"),
        update(6, "2", "03-08"),
    ],
    "component_changes": [
        change(1, 1, 9, "03-05 08:00"),
        change(2, 1, 8, "03-06"),
        change(3, 2, 9, "03-06 09:00"),
        change(3, 2, 9, "03-06 09:00"),
    ],
}

EXPECTED_ROWS = {
    "order_promise_dates": [
        (11, at("03-04"), "on_time", at("03-04"), 0),
        (12, at("03-04"), "late", at("03-12"), 8),
        (13, at("03-11"), "uncovered", None, None),
        (14, at("03-13"), "uncovered", None, None),
        (15, at("03-05"), "on_time", at("03-05"), 0),
        (16, None, "unscheduled", None, None),
    ],
    "supply_order_actions": [(1, 90, at("03-12"), 10, 10, at("03-04"), "expedite")],
    "plan_slitting_orders": [
        (1, MARCH_3, MARCH_10, 12, 2),
        (3, MARCH_3, MARCH_10, 500, 497),
    ],
    "available_to_promise": [
        (1, MARCH_3, -6, 0),
        (1, MARCH_10, -10, 0),
        (2, MARCH_3, 3, 2),
        (2, MARCH_10, 2, 2),
        (3, MARCH_3, 0, 0),
        (3, MARCH_10, -3, 0),
        (4, MARCH_3, -1, 0),
        (4, MARCH_10, -1, 0),
        (5, MARCH_3, 70, 70),
        (5, MARCH_10, 70, 70),
    ],
    "policy_comparison": [
        ("covered", "covered", "covered", "covered", 1, 1),
        ("short", "short", "short", "covered", 1, 1),
        ("short", "short", "short", "short", 5, 4),
        ("short", "short", "absent", "absent", 1, 1),
    ],
    "material_runout": [
        (4, 11, at("03-04"), 0, 1, -1, 1),
        (2, 15, at("03-05"), 0, 4, -8, 2),
        (1, 13, at("03-11"), 2, 1, -10, 3),
        (3, 14, at("03-13"), 0, 1, -3, 4),
    ],
    "order_readiness": [
        (11, at("03-04"), 2, 1, False, 1, 4),
        (12, at("03-04"), 1, 0, True, 0, None),
        (13, at("03-11"), 1, 1, False, 10, 1),
        (14, at("03-13"), 1, 1, False, 3, 3),
        (15, at("03-05"), 1, 1, False, 6, 2),
        (16, None, 1, 1, False, 2, 2),
    ],
    "die_campaigns": [
        ("M", 1, "D1", at("03-04"), at("03-04"), 2, 1),
        ("M", 2, "D2", at("03-05"), at("03-05"), 1, 1),
        ("M", 3, "D1", at("03-11"), at("03-11"), 1, 1),
    ],
    "date_tie_risk": [],
    "material_abc_classes": [
        (1, 30, 1, 0.75, "A"),
        (2, 6, 2, 0.9, "A"),
        (3, 3, 3, 0.975, "B"),
        (4, 1, 4, 1.0, "C"),
    ],
    "substitute_strip": [(1, "D1", 1.0, 10, 5, 1.1, 70)],
    "stock_history": [
        (1, at("03-03"), at("03-06"), 10, STRIP_GROUP, "D1", 1.0),
        (1, at("03-06"), at("03-07"), 7, STRIP_GROUP, "D1", 1.0),
        (1, at("03-07"), at("03-08"), 0, STRIP_GROUP, "D1", 1.0),
        (1, at("03-08"), None, 2, STRIP_GROUP, "D1", 1.0),
    ],
    "reconcile_stock_movements": [
        (1, at("03-03"), at("03-05"), 10, 10, 0, 0, 0, "balanced"),
        (1, at("03-05"), at("03-06"), 10, 7, 2, 3, 0, "balanced"),
        (1, at("03-06"), at("03-08"), 7, 2, 0, 0, -5, "loss"),
    ],
    "daily_withdrawals": [
        (1, date(2025, 3, 5), 1, 4, 0),
        (1, date(2025, 3, 6), 1, 0, 1),
        (2, date(2025, 3, 6), 1, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = write_tables(tmp_path_factory.mktemp("worked"), **EXPORTS)
    jobs = get_all_jobs()
    for name in ("available_to_promise", "safety_stock_levels"):
        jobs[name] = partial(jobs[name], first_monday=MARCH_3, weeks=2)
    job_names = [*EXPECTED_ROWS, "resequence_orders", "safety_stock_levels"]
    return run_in_parallel(lambda name: jobs[name](spark, source).toArrow(), job_names)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED_ROWS[name], 1e-12)


def test_resequencing_treats_strip_without_stock_row_as_out_of_stock(results):
    covered_by_order = {
        order["order_id"]: order["covered"]
        for order in to_records(results["resequence_orders"].result())
    }
    assert covered_by_order == {11: True, 12: True, 13: False, 14: False, 15: True}


def test_strip_already_on_order_is_not_reordered(results):
    z_score = 1.6448536269514722
    assert_same_rows(
        results["safety_stock_levels"].result(),
        [
            (1, 16.0, 2.0, 10, 10, 1.0, 2 * z_score, 16 + 2 * z_score, False),
            (
                2,
                2.5,
                2.5,
                8,
                0,
                2.0,
                2.5 * z_score * 2**0.5,
                5 + 2.5 * z_score * 2**0.5,
                True,
            ),
            (
                3,
                1.5,
                1.5,
                0,
                0,
                2.0,
                1.5 * z_score * 2**0.5,
                3 + 1.5 * z_score * 2**0.5,
                True,
            ),
        ],
        1e-12,
    )


def test_date_tie_is_flagged_only_when_balance_covers_some_but_not_all_orders(
    spark, tmp_path
):
    demand_by_order = {1: 5, 2: 4, 3: 6}
    source = write_tables(
        tmp_path,
        components=[
            ("M", order, on_hand, "x", "10", demand_by_order[order], 0)
            for order in demand_by_order
            for on_hand in (8, 9, 14, 15)
        ],
        schedules=[("M", 1, "03-03", 1), ("M", 2, "03-04", 1), ("M", 3, "03-04", 1)],
        stock=[
            (on_hand, str(on_hand), STRIP_GROUP, None, None)
            for on_hand in (8, 9, 14, 15)
        ],
    )
    at_risk_df = get_all_jobs()["date_tie_risk"](spark, source)
    assert to_sorted_tuples(at_risk_df) == [
        (9, at("03-04"), 2, 10, 4),
        (14, at("03-04"), 2, 10, 9),
    ]


def test_flags_quantities_above_20x_median_given_at_least_8_samples(spark, tmp_path):
    quantities = {1: [1, 1, 1, 2, 4, 5, 60, 61, 0.5], 2: [1, 1, 1, 1, 1, 1, 900]}
    lines = [
        ("M", 7, material, "x", "10", qty, 0)
        for material in quantities
        for qty in quantities[material]
    ]
    outliers_df = get_all_jobs()["suspect_quantities"](
        spark, write_tables(tmp_path, components=lines)
    )
    assert to_sorted_tuples(outliers_df) == [("M", 7, 1, "10", 61, 3)]
