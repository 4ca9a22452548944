"""Test thresholds, subtraction, sorting and unions against hand-computed results, including ties and nulls."""

import pytest

from millplan.audits.jobs import last_rows
from millplan.operators.jobs import dated_demand
from millplan.operators.joins import union_by_name
from millplan.operators.supply import STRIP_GROUP
from millplan.plans import rules, steps
from millplan.sources.manifest import Manifest
from millplan.sources.tables import SourceTables
from tests.support import assert_same_rows, at, write_tables

QUANTITIES = [None, -1, 0, 0.001, 0.3, 0.999, 1, 1.001]


def collect_tuples(df, *columns):
    return [tuple(row[name] for name in columns) for row in df.collect()]


@pytest.fixture(scope="module")
def boundary(tmp_path_factory):
    """Write one order per quantity, splitting each non-null quantity across two schedule rows."""
    return write_tables(
        tmp_path_factory.mktemp("boundary"),
        components=[
            ("M", order, 1, "x", "10", quantity, 0)
            for order, quantity in enumerate(QUANTITIES)
        ],
        schedules=[
            ("M", order, "03-04", partial_qty)
            for order, quantity in enumerate(QUANTITIES)
            for partial_qty in (
                [None] if quantity is None else [round(quantity + 5, 3), -5]
            )
        ],
    )


@pytest.fixture(scope="module")
def tied(tmp_path_factory):
    """Write tables where orders 9 and 10 share a start date, 11 starts earlier, and 2 and 12 are undated."""
    lines = [
        (10, 1, "b", 2),
        (10, 1, "B", 3),
        (9, 2, "x", 4),
        (9, 1, "b", 5),
        (11, 2, "x", 6),
        (2, 1, "b", 7),
    ]
    lines += [
        (12, 3, "é", 8),
        (12, 3, "z", 9),
        (None, 1, "b", 2),
        (13, None, "b", 2),
        (13, 1, None, 2),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tied"),
        components=[("M", *line[:3], "10", line[3], 0) for line in lines],
        schedules=[
            ("M", order, start, 5)
            for order, start in {9: "03-05", 10: "03-05", 11: "03-04", 2: None}.items()
        ],
        stock=[(2, "8", STRIP_GROUP, None, None), (2, "1", STRIP_GROUP, None, None)],
    )


@pytest.mark.parametrize("step", [steps.filter_min_quantity, steps.filter_group_total])
@pytest.mark.parametrize(
    ("bound", "inclusive", "least"),
    [
        (1, True, 1),
        (1, False, 1.001),
        (0, True, 0),
        (0, False, 0.001),
        (0.3, False, 0.999),
    ],
)
def test_threshold_filters_handle_boundary_values(
    spark, boundary, step, bound, inclusive, least
):
    filtered_df = step(spark, boundary, bound, inclusive).select("order_id")
    # A null quantity never meets a threshold, but an all-null group has a total of 0.
    null_orders = [0] if step is steps.filter_group_total and least == 0 else []
    assert_same_rows(
        filtered_df,
        [
            (order,)
            for order in [
                *null_orders,
                *range(QUANTITIES.index(least), len(QUANTITIES)),
            ]
        ],
    )


def test_each_rule_applies_its_own_threshold(spark, boundary):
    exports = SourceTables(spark, boundary).exports()
    expected_per_slot = [(quantity,) for quantity in QUANTITIES[3:] * 2]
    assert_same_rows(
        rules.line_level(exports).select("required_qty"), expected_per_slot
    )
    assert_same_rows(
        rules.with_inbound(exports).select("pending_qty"), [(1,), (1.001,)]
    )
    assert_same_rows(
        dated_demand(spark, boundary).select("required_qty", "sequenced_at"),
        [(1.001, at("03-04"))],
    )


def test_difference_qty_preserves_nulls_and_sign(spark, tmp_path):
    cases = [
        ("3.3", "1.1", 2.2, 2.2),
        ("5", "7", 0, -2),
        ("5", None, 5, None),
        ("1,5", "-2", 2, None),
    ]
    source = write_tables(
        tmp_path,
        receipts=[(1, *case[:2], order, None) for order, case in enumerate(cases)],
    )
    actual_df = steps.subtract_quantities(spark, source).select(
        "order_id", "open_qty", "difference_qty"
    )
    assert_same_rows(
        actual_df, [(order, *case[2:]) for order, case in enumerate(cases)]
    )


def test_plan_sorts_by_date_order_material_and_sequence_with_null_dates_last(
    spark, tied
):
    expected = [
        (11, 2, 6),
        (11, 2, 12),
        (9, 1, 5),
        (9, 2, 16),
        (9, 2, 20),
        (10, 1, 8),
        (10, 1, 10),
    ]
    expected += [(2, 1, 17), (12, 3, 9), (12, 3, 17)]
    actual = collect_tuples(
        steps.sort_by_date(spark, tied),
        "row_no",
        "order_id",
        "material_id",
        "cumulative_demand",
    )
    assert actual == [(row_no, *row) for row_no, row in enumerate(expected, 1)]


def test_keep_first_deduplicates_materials_ordered_by_date_order_description_and_stock_row(
    spark, tied
):
    columns = "material_id", "order_id", "description", "sequenced_at", "on_hand_qty"
    actual_df = steps.keep_first(spark, tied).select(*columns)
    assert_same_rows(
        actual_df,
        [
            (1, 9, "b", at("03-05"), 0),
            (2, 11, "x", at("03-04"), 1),
            (3, 12, "z", None, 0),
        ],
    )


def test_last_rows_sorts_by_order_material_and_description_bytes(spark, tied):
    assert [tuple(row) for row in last_rows(spark, tied).collect()] == [
        (1, 10, 1, "B", 3, at("03-05")),
        (2, 10, 1, "b", 2, at("03-05")),
        (3, 11, 2, "x", 6, at("03-04")),
        (4, 12, 3, "z", 9, None),
        (5, 12, 3, "é", 8, None),
    ]
    assert collect_tuples(last_rows(spark, tied, 99), "row_no", "order_id")[:3] == [
        (1, 2),
        (2, 9),
        (3, 9),
    ]


def test_inbound_ranking_breaks_ties_by_material(spark, tmp_path):
    orders = [
        (10, "5", None),
        (9, "7", "2"),
        (3, "4", "1"),
        (3, "4", "9"),
        (3, "4", "1"),
    ]
    orders += [(2, None, None), (None, "9", "0")]
    source = write_tables(tmp_path, receipts=[(*order, None, None) for order in orders])
    actual = collect_tuples(
        steps.sort_by_inbound(spark, source), "rank_no", "material_id", "inbound_qty"
    )
    assert actual == [(1, 3, 6), (2, 9, 5), (3, 10, 5), (4, 2, 0)]


def test_union_preserves_duplicates_and_nulls_for_manifest_machines(spark, tmp_path):
    line = (1, 7, "x", "10", 2, 0)
    expected = [("A", *line), ("A", *line), ("B", *line), ("B", *[None] * 6)]
    manifest = Manifest.for_machines(["A", "B", "C"]).entries
    source = write_tables(
        tmp_path,
        components=[*expected, ("a", *line), ("D", *line)],
        export_manifest=manifest,
    )
    assert_same_rows(steps.union_sources(spark, source), expected)


def test_union_by_name_aligns_columns_and_fills_missing_with_null(spark):
    dfs = (
        spark.sql("SELECT 1 AS a, 2 AS b"),
        spark.sql("SELECT 3 AS b, 4 AS a"),
        spark.sql("SELECT 5 AS b"),
    )
    assert_same_rows(union_by_name(*dfs), [(1, 2), (4, 3), (None, 5)])
