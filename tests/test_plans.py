"""Tests for the planning rules on a hand-calculated example, and for publishing their results."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millplan.job import InputError
from millplan.operators.demand import dated_demand
from millplan.operators.supply import STRIP_GROUP
from millplan.plans import jobs, rules
from millplan.plans.snapshots import read_snapshots
from millplan.sources.manifest import Manifest
from millplan.sources.tables import SourceTables
from tests.support import (
    assert_same_rows,
    at,
    to_records,
    to_sorted_tuples,
    write_tables,
)

A, B, C, D, E, F, S, Z = range(1, 9)
EXAMPLE_TABLES = {
    "schedules": [
        ("ITL50-1", 100, "01-03", 10),
        ("ITL50-1", 100, "01-01", -5),
        ("ITL50-1", 101, "01-02", 8),
        ("ITL75-1", 102, "01-02", 1),
        ("ITL75-1", 103, "01-04", 6),
    ],
    "components": [
        ("ITL50-1", 100, A, "strip A", "10", 60, 10),
        ("ITL50-1", 100, A, "strip A", "20", 10, 25),
        ("ITL50-1", 101, A, "strip A", "10", 70, 0),
        ("ITL75-1", 102, A, "strip A", "10", 30, 0),
        ("ITL75-1", 104, A, "strip A", "10", 5, 0),
        ("ITL50-1", 100, B, "strip B", "30", 1, 0),
        ("ITL50-1", 101, B, "strip B", "20", 0.5, 0),
        ("ITL75-1", 103, B, "strip B", "10", 20, None),
        ("ITL75-1", 103, C, "coil C", "20", 15, 0),
        ("ITL75-1", 103, D, None, "30", 9, 0),
        ("ITL75-1", 102, E, "strip E", "20", 12, 12),
        ("ITL75-1", 102, F, "strip F", "30", 4, 0),
        ("ITL50-1", 100, S, "scrap", "40", -3, 0),
    ],
    "stock": [
        (A, "100", STRIP_GROUP, "D1", 1.5),
        (B, "abc", STRIP_GROUP, "D2", 2.0),
        (C, "500", "OTHER", "D3", 3.0),
        (E, "0", STRIP_GROUP, "D1", 1.2),
    ],
    "receipts": [
        (A, "30", "10", None, None),
        (A, "5", "9", None, None),
        (B, "abc", "2", None, None),
        (C, "40", None, None, None),
        (Z, "99", "0", None, None),
    ],
    "export_manifest": Manifest.for_machines(["ITL50-1", "ITL75-1"]).entries,
}
EXPECTED_PLAN = [
    (100, A, "strip A", 1.5, "D1", at("01-01"), 50, 100, 20, 120, 50, 70, "Ok"),
    (100, B, "strip B", 2.0, "D2", at("01-01"), 1, 0, 0, 0, 1, -1, "Programar"),
    (101, A, "strip A", 1.5, "D1", at("01-02"), 70, 100, 20, 120, 120, 0, "Ok"),
    (
        102,
        A,
        "strip A",
        1.5,
        "D1",
        at("01-02"),
        30,
        100,
        20,
        120,
        150,
        -30,
        "Programar",
    ),
    (102, F, "strip F", None, None, at("01-02"), 4, 0, 0, 0, 4, -4, "Programar"),
    (103, C, "coil C", None, None, at("01-04"), 15, 0, 40, 40, 15, 25, "Ok"),
    (104, A, "strip A", 1.5, "D1", None, 5, 100, 20, 120, 155, -35, "Programar"),
]
DUPLICATE_STOCK_TABLES = EXAMPLE_TABLES | {
    "stock": [*EXAMPLE_TABLES["stock"], EXAMPLE_TABLES["stock"][0]]
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **EXAMPLE_TABLES)


@pytest.fixture(scope="module")
def exports(spark, source):
    return SourceTables(spark, source).exports()


def test_standard_plan(exports):
    assert_same_rows(rules.with_inbound(exports), EXPECTED_PLAN)


@pytest.mark.parametrize(
    ("rule", "statuses"),
    [
        ("line_level", {"Atende": 2, "Não Atende": 12}),
        ("gross", {"Atende": 1, "Não Atende": 8}),
        ("signed", {"Ok": 2, "Programar": 7}),
        ("on_hand", {"Ok": 1, "Programar": 6}),
    ],
)
def test_alternative_rule_status_counts(exports, rule, statuses):
    assert (
        Counter(row["status"] for row in to_records(rules.get_rule(rule)(exports)))
        == statuses
    )


def test_dated_demand_ignores_negligible_quantities(exports):
    rows = to_records(dated_demand(exports.components, exports.schedules))
    assert len(rows) == 8
    dates = {row["order_id"]: row["sequenced_at"] for row in rows}
    assert dates == {
        100: at("01-03"),
        101: at("01-02"),
        102: None,
        103: at("01-04"),
        104: None,
    }


def test_plan_is_independent_of_partitioning(exports):
    repartitioned = replace(
        exports,
        components=exports.components.repartition(5),
        stock=exports.stock.repartition(3),
    )
    assert_same_rows(rules.with_inbound(repartitioned), EXPECTED_PLAN)


def test_zero_balance_is_covered_without_floating_point_error(spark, tmp_path):
    lines = [("M", 1, A, "a", "10", 1.1, 0), ("M", 2, A, "a", "10", 2.2, 0)]
    source = write_tables(
        tmp_path, components=lines, stock=[(A, "3.3", STRIP_GROUP, "D1", 1.0)]
    )
    assert {
        row["status"]
        for row in to_records(rules.with_inbound(SourceTables(spark, source).exports()))
    } == {"Ok"}


LINE_STRATEGY = st.tuples(
    st.integers(1, 5), st.integers(1, 2), st.integers(1, 40), st.integers(0, 30)
)


@given(lines=st.lists(LINE_STRATEGY, max_size=12), supply=st.integers(0, 80))
def test_balances_strictly_decrease_and_supply_never_causes_shortage(
    spark, tmp_path_factory, lines, supply
):
    source = write_tables(
        tmp_path_factory.mktemp("property"),
        components=[
            ("M", order, material, "x", "10", required, withdrawn)
            for order, material, required, withdrawn in lines
        ],
        stock=[(1, "25", STRIP_GROUP, "D1", 1.0)],
        receipts=[(1, str(supply), "0", None, None)],
    )
    plan = sorted(
        to_records(rules.with_inbound(SourceTables(spark, source).exports())),
        key=lambda row: row["order_id"],
    )
    for material in (1, 2):
        rows = [row for row in plan if row["material_id"] == material]
        balances = [row["projected_balance"] for row in rows]
        assert balances == sorted(set(balances), reverse=True)
        pending = sum(
            max(required - withdrawn, 0)
            for _, line_material, required, withdrawn in lines
            if line_material == material
        )
        assert max((row["cumulative_demand"] for row in rows), default=0) == pending
        assert all(
            row["status"] == "Ok"
            for row in rows
            if row["cumulative_demand"] <= row["on_hand_qty"]
        )


def test_publish_overwrites_report_and_preserves_other_files(
    spark, source, odd_source, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    jobs.plan_with_inbound(spark, odd_source, tmp_path)
    jobs.plan_with_inbound(spark, source, tmp_path, report_format="xlsx")

    files = sorted((tmp_path / "plan").glob("*.parquet"))
    assert [
        tuple(row.values()) for file in files for row in to_records(pq.read_table(file))
    ] == EXPECTED_PLAN
    assert to_sorted_tuples(pq.read_table(tmp_path / "status_counts")) == [
        ("Ok", 3, 2),
        ("Programar", 4, 1),
    ]
    assert to_sorted_tuples(pq.read_table(tmp_path / "shortage_summary")) == [
        (7, 4, 5, 4, 3)
    ]
    expected_impact = [(A, "strip A", 100, 20, 120, 2), (C, "coil C", 0, 40, 40, 1)]
    assert (
        to_sorted_tuples(pq.read_table(tmp_path / "inbound_impact")) == expected_impact
    )
    assert (tmp_path / "plan_xlsx" / "plan.xlsx").exists()
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_publish_refuses_to_overwrite_unmanaged_directory(spark, source, tmp_path):
    (tmp_path / "plan").mkdir()
    (tmp_path / "plan" / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        jobs.plan_with_inbound(spark, source, tmp_path)
    assert (tmp_path / "plan" / "notes.txt").read_text() == "kept"


def test_retry_overwrites_only_its_own_snapshot(spark, source, tmp_path):
    for run_at in (
        datetime(2025, 3, 3, 6, 30),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 30),
    ):
        jobs.plan_validated_run(spark, source, tmp_path, run_at)
    expected = [
        (run_id, *row)
        for run_id in ("20250303_063000", "20250309_023000")
        for row in EXPECTED_PLAN
    ]
    assert_same_rows(read_snapshots(spark, tmp_path), expected)


def test_missing_exports_are_all_reported_and_nothing_is_written(spark, tmp_path):
    incomplete_tables = EXAMPLE_TABLES | {
        "schedules": EXAMPLE_TABLES["schedules"][:3],
        "receipts": [],
    }
    source = write_tables(tmp_path / "source", **incomplete_tables)
    output = tmp_path / "output"
    assert jobs.plan_validated_run(spark, source, output).count() == 0
    with pytest.raises(
        InputError,
        match=r"2 required exports .*: CR-ITL75-1-EXPORT.xlsx, PROG-EXPORT.xlsx",
    ):
        jobs.plan_validated_run(spark, source, output, fail_if_invalid=True)
    assert not output.exists()


def test_duplicate_stock_row_doubles_demand(spark, tmp_path):
    plan = to_records(
        rules.with_inbound(
            SourceTables(
                spark, write_tables(tmp_path, **DUPLICATE_STOCK_TABLES)
            ).exports()
        )
    )
    assert len(plan) == 11
    assert max(row["cumulative_demand"] for row in plan) == 310


def test_strict_stock_quarantines_or_raises_on_duplicate_material(spark, tmp_path):
    source = write_tables(tmp_path / "source", **DUPLICATE_STOCK_TABLES)
    output = tmp_path / "output"
    assert_same_rows(
        jobs.plan_strict_stock(spark, source, output),
        [row for row in EXPECTED_PLAN if row[1] != A],
    )
    assert (
        to_sorted_tuples(pq.read_table(output / "quarantine" / "stock"))
        == [(A, 100, "D1", 1.5)] * 2
    )
    quarantined_demand = [(*row[:3], row[6]) for row in EXPECTED_PLAN if row[1] == A]
    assert_same_rows(
        pq.read_table(output / "quarantine" / "demand"), quarantined_demand
    )
    with pytest.raises(InputError, match=f"several stock rows: {A}"):
        jobs.plan_strict_stock(spark, source, output, fail_on_ambiguous=True)


def test_error_lists_all_ambiguous_materials(spark, tmp_path):
    source = write_tables(
        tmp_path,
        stock=[(material, "1", STRIP_GROUP, None, None) for material in range(150)] * 2,
    )
    with pytest.raises(InputError, match=", ".join(map(str, range(150)))):
        jobs.plan_strict_stock(spark, source, fail_on_ambiguous=True)
