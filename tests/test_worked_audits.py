"""Test audits and shortage reports on small, dirty exports against hand-computed results."""

from datetime import date

import pytest

from millplan.catalog import get_all_jobs
from millplan.operators.supply import STRIP_GROUP
from tests.support import assert_same_rows, at, run_in_parallel, write_tables

# Material 1 has 10 in stock and successive demands of 8, 6 and 3. Material 2 has two stock rows (5 and 6), so its
# demand of 4 is planned once per row. Material 3 has zero stock and a demand of 7. Material 4 has no stock row and
# a demand of 2. Order 15 has no components.
SHORTAGE_TABLES = {
    "components": [
        ("M", order, material, "x", "10", quantity, 0)
        for order, material, quantity in [
            (11, 1, 8),
            (12, 1, 6),
            (13, 1, 3),
            (12, 2, 4),
            (14, 3, 7),
            (13, 4, 2),
        ]
    ],
    "schedules": [
        ("M", 11, "03-03", 1),
        ("M", 12, "03-04 06:00", 1),
        ("M", 12, "03-04 18:00", -1),
        ("M", 15, "03-04", 1),
        ("M", 14, "03-10", 1),
        ("M", 12, "03-11", 1),
        ("N", 12, "03-05", 1),
        ("M", 13, None, 1),
        ("M", None, "03-20", 1),
    ],
    "stock": [
        (1, "10", STRIP_GROUP, "D1", 1.0),
        (2, "5", STRIP_GROUP, "D1", 2.0),
        (2, "6", STRIP_GROUP, "D1", 2.0),
        (3, "0", STRIP_GROUP, "D1", float("nan")),
    ],
}
LINE_TABLES = {
    "components": [
        ("M", 1, 1, "strip", "10", 5, 2),
        ("M", 1, 1, "strip", "10", 5, 2),
        ("N", 1, 1, "strip", "10", 5, 2),
        ("M", 1, 1, "Strip", "10", 5, 2),
        ("M", 2, 2, "b", None, 4, None),
        ("M", 2, 2, "b", None, 4, None),
        ("M", None, 2, "", "10", 4, 0),
        ("M", None, 2, "", "10", 4, 0),
        ("M", None, 2, "c", "10", 4, 0),
        ("M", 3, 3, "only", "10", 0.5, 0),
        ("M", 3, 3, "only", "10", 0.5, 0),
        ("M", 5, 3, None, "10", 9, 0),
    ],
    "schedules": [
        ("M", 1, "03-03", 1),
        ("N", 2, None, 1),
        ("M", 4, None, 1),
        ("M", 4, None, 1),
        ("M", 5, "03-03", 0),
    ],
}
SUPPLY_TABLES = {
    "components": [
        ("M", order, material, "x", "10", 3, 1)
        for order in (1, 2)
        for material in (1, 3, 4, 5)
    ],
    "stock": [
        *[(1, "4", STRIP_GROUP, None, None)] * 2,
        (1, "1,5", STRIP_GROUP, None, None),
        (2, " ", STRIP_GROUP, "D1", float("nan")),
        (2, None, STRIP_GROUP, "D1", None),
        (3, "2.5", "in fita-slitter", None, None),
        (3, " 12- ", "OTHER", None, None),
        (4, "7", None, None, None),
        *[(None, "1,0-", STRIP_GROUP, None, None)] * 2,
    ],
    "receipts": [(1, "NaN", "", None, None)],
}
# On machine M, material 1 accounts for exactly 1% of the eligible lines and material 2 for less than 0.5%.
FREQUENT_MATERIAL_TABLES = {
    "components": [
        *[("M", 1, 1, "x", "10", 1, 0)] * 3,
        ("M", 1, 2, "x", "10", 1, 0),
        *[("M", 1, 3, "x", "10", 2, 0)] * 296,
        *[("M", 1, 2, "x", "10", 0.9, 0)] * 50,
        *[("M", 1, None, "x", "10", 1, 0)] * 50,
        ("N", 1, 2, "x", "10", 1, 0),
    ]
}
# Material 1 has three finished lines, giving a rate of (1 * 1 + 2 * 3 + 2 * 3.25) / (1 + 4 + 4). Material 2 has two.
FINISHED_LINE_TABLES = {
    "components": [
        ("M", 1, material, "x", "10", required, withdrawn)
        for material, lines in {
            1: [(1, 1), (2, 3), (2, 3.25), (9, 5), (0.5, 8), (3, None)],
            2: [(2, 2)] * 2,
        }.items()
        for required, withdrawn in lines
    ]
}

EXAMPLES = {
    "die_thickness_rollup": (
        SHORTAGE_TABLES,
        [
            ("die_thickness", "D1", 1.0, 3, 17, 2, 1, 7),
            ("die_thickness", "D1", 2.0, 2, 8, 1, 1, 2),
            ("die_thickness", "D1", None, 1, 7, 1, 1, 7),
            ("die_thickness", None, None, 1, 2, 1, 1, 2),
            ("die", "D1", None, 6, 32, 4, 3, 16),
            ("die", None, None, 1, 2, 1, 1, 2),
            ("all", None, None, 7, 34, 5, 4, 18),
        ],
    ),
    "top_shortages_per_die": (
        SHORTAGE_TABLES,
        [
            ("D1", 1, 1, 7, 2, at("03-04 06:00")),
            ("D1", 2, 3, 7, 1, at("03-10")),
            ("D1", 3, 2, 2, 1, at("03-04 06:00")),
            (None, 1, 4, 2, 1, None),
        ],
    ),
    "machine_shortage_calendar": (
        SHORTAGE_TABLES,
        [
            ("M", date(2025, 3, 3), 1, 0, 1),
            ("M", date(2025, 3, 4), 2, 1, 2),
            ("M", date(2025, 3, 10), 1, 1, 2),
            ("M", date(2025, 3, 11), 1, 1, 1),
            ("N", date(2025, 3, 5), 1, 1, 1),
        ],
    ),
    "description_variants": (LINE_TABLES, [(1, 2, "strip", 1, 1), (2, 3, "", 3, 0)]),
    "order_reconciliation": (
        LINE_TABLES,
        [
            (1, "machine_mismatch", 4, 1),
            (2, "undated", 2, 1),
            (3, "not_scheduled", 2, 0),
            (4, "no_components", 0, 2),
        ],
    ),
    "double_counted_lines": (
        LINE_TABLES,
        [(1, 1, "strip", "10", 5, 2, 3, 2, 6), (2, 2, "b", None, 4, None, 2, 1, 0)],
    ),
    "unparsed_quantities": (
        SUPPLY_TABLES,
        [
            ("on_hand_raw", "valid", 4, 3, "2.5"),
            ("on_hand_raw", "comma", 3, 1, "1,0-"),
            ("on_hand_raw", "blank", 1, 1, " "),
            ("on_hand_raw", "missing", 1, 1, None),
            ("on_hand_raw", "trailing_minus", 1, 1, " 12- "),
            ("ordered_raw", "other", 1, 1, "NaN"),
            ("delivered_raw", "blank", 1, 1, ""),
        ],
    ),
    "duplicate_stock_audit": (
        SUPPLY_TABLES,
        [(1, 3, 2, 0, 4, 4, 8), (2, 2, 1, 0, 0, 0, 0)],
    ),
    "unstocked_demand": (
        SUPPLY_TABLES,
        [
            (3, "misspelt_group", 4, 2, 2.5),
            (4, "other_group", 4, 2, 7),
            (5, "no_stock_row", 4, 2, 0),
        ],
    ),
    "heavy_materials": (
        FREQUENT_MATERIAL_TABLES,
        [("M", 1, 3, 300), ("M", 3, 296, 300), ("N", 2, 1, 1)],
    ),
    "fit_withdrawal_rates": (FINISHED_LINE_TABLES, [(1, 3, 1.5, 4, 6)]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    sources = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    jobs = get_all_jobs()
    return run_in_parallel(
        lambda name: jobs[name](spark, sources[name]).toArrow(), EXAMPLES
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
