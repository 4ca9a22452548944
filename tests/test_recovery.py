"""Tests for shortage recovery dates against a hand-calculated example and a recursive reference implementation."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache

import pytest

from millplan.structure import jobs
from tests.support import (
    assert_same_rows,
    get_expected_result,
    parquet_writes,
    physical_plan,
    run_duckdb_query,
    to_records,
    write_tables,
)


def test_hand_calculated_example(spark, tmp_path):
    # Order n produces 10 of material n from 10 of each input. Materials 5 and 6 form a cycle, 4 is in stock,
    # and 8 has no BOM links. Inputs 2 and 3 tie for the critical path of material 1.
    bom_edges = [(1, 2), (1, 3), (1, 4), (3, 5), (5, 6), (6, 5)]
    demand = [(*edge, 10) for edge in bom_edges] + [(9, 1, 30), (9, 8, 2), (9, None, 2)]
    lead_days = {1: 0, 2: 9, 3: 999, 4: 90, 5: 4, 8: -1}
    source = write_tables(
        tmp_path,
        components=[
            ("M", order, material, "x", "10", quantity, 0)
            for order, material, quantity in demand
        ],
        receipts=[(material, "10", "0", material, None) for material in (1, 3, 5, 6)],
        stock=[(4, "30", "OTHER", None, None)],
        material_master=[
            (material, None, None, None, days) for material, days in lead_days.items()
        ],
    )
    assert_same_rows(
        jobs.shortage_recovery_dates(
            spark, source, today=date(2025, 5, 1), default_lead_days=5
        ),
        [
            (1, 20, False, 0, 9, 2, 2, date(2025, 5, 10)),
            (2, 30, False, 9, 9, None, 2, date(2025, 5, 10)),
            (3, 20, False, 5, 9, 5, 5, date(2025, 5, 10)),
            (5, 10, True, 4, 4, None, 5, date(2025, 5, 5)),
            (8, 2, False, 5, 5, None, 8, date(2025, 5, 6)),
        ],
    )


@pytest.mark.parametrize("name", ["odd_source", "empty_source", "samples"])
def test_matches_recursive_reference(spark, request, name):
    source = request.getfixturevalue(name)
    source = source / "sf0.01" if name == "samples" else source
    planned, inputs = Counter(), defaultdict(list)
    for table, column in {
        "material_needs": "pending",
        "typed_stock": "on_hand",
        "open_supply": "inbound",
    }.items():
        for row in to_records(get_expected_result(source, table)):
            planned[row["material_id"]] += float(row[f"{column}_qty"] or 0) * (
                1 if column == "pending" else -1
            )
    for row in to_records(jobs.multi_level_requirements(spark, source)):
        planned[row["material_id"]] = row["planned_qty"]
    shortages = {
        material: quantity
        for material, quantity in planned.items()
        if material is not None and quantity >= 0.0005
    }
    cyclic_materials = {
        row["material_id"]
        for row in to_records(get_expected_result(source, "material_levels"))
        if row["looped"]
    }
    for row in to_records(get_expected_result(source, "material_links")):
        if row["input_id"] in shortages and row["product_id"] not in cyclic_materials:
            inputs[row["product_id"]].append(row["input_id"])
    lead_time_rows = to_records(
        run_duckdb_query(
            source, "FROM material_master WHERE lead_days BETWEEN 0 AND 998"
        )
    )
    lead_days = defaultdict(
        lambda: 7, {row["material_id"]: row["lead_days"] for row in lead_time_rows}
    )

    @cache
    def find_critical_path(material):
        critical_input = min(
            inputs[material],
            key=lambda input_id: (-find_critical_path(input_id)[0], input_id),
            default=None,
        )
        days, _, start_material = (
            (0, None, material)
            if critical_input is None
            else find_critical_path(critical_input)
        )
        return days + lead_days[material], critical_input, start_material

    expected = [
        (
            material,
            quantity,
            material in cyclic_materials,
            lead_days[material],
            *find_critical_path(material),
            date(2025, 3, 3) + timedelta(find_critical_path(material)[0]),
        )
        for material, quantity in shortages.items()
    ]
    assert_same_rows(jobs.shortage_recovery_dates(spark, source), expected, 1e-9)


def test_order_and_material_tables_are_not_broadcast(spark, tmp_path):
    source = write_tables(
        tmp_path,
        components=[("M", 1, 2, "x", "10", 10, 0), ("M", 9, 1, "x", "10", 30, 0)],
        receipts=[(1, "10", "0", 1, None)],
    )
    with parquet_writes() as written_dfs:
        assert jobs.shortage_recovery_dates(spark, source).count() == 2
    assert written_dfs and not any(
        "Broadcast" in physical_plan(df) for df in written_dfs
    )
