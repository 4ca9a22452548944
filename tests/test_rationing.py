"""Tests for capacity rationing against exhaustive search and two baseline heuristics."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, product

import pytest

from millplan.allocation import jobs, rationing
from millplan.catalog import get_equivalent_sql
from millplan.operators.supply import STRIP_GROUP
from tests.support import assert_same_rows, run_duckdb_query, to_records, write_tables

SCHEMA = "order_id bigint, material_id bigint, gap decimal(38,3)"


def freed_orders(gaps, produced):
    return {order for order, _, _ in gaps} - {
        order for order, material, gap in gaps if gap > produced.get(material, 0)
    }


def group_by_material(gaps):
    gaps_by_material = defaultdict(dict)
    for order, material, gap in gaps:
        gaps_by_material[material][order] = gap
    return gaps_by_material


def assert_valid_allocation(result, gaps, share=Decimal("0.2")):
    """Validate every output column against the allocated quantities and return the number of unblocked orders."""
    rows = result.toArrow()
    produced = {
        row["material_id"]: Decimal(str(row["produce_qty"])) for row in to_records(rows)
    }
    unblocked = freed_orders(gaps, produced)
    expected = []
    for material, order_gaps in group_by_material(gaps).items():
        covered_gaps = [gap for order, gap in order_gaps.items() if order in unblocked]
        expected.append(
            (
                material,
                max(order_gaps.values()),
                len(order_gaps),
                max(covered_gaps, default=0),
                len(covered_gaps),
            )
        )
    assert_same_rows(rows, expected)
    assert sum(produced.values()) <= share * sum(row[1] for row in expected)
    return len(unblocked)


def best_heuristic_score(gaps):
    gaps_by_material = group_by_material(gaps)
    shortages = {
        material: max(order_gaps.values())
        for material, order_gaps in gaps_by_material.items()
    }
    ranked = sorted(
        shortages,
        key=lambda material: (
            shortages[material] / len(gaps_by_material[material]),
            material,
        ),
    )
    capacity = Decimal(sum(shortages.values())) / 5
    selected = (
        material
        for material, total in zip(ranked, accumulate(map(shortages.get, ranked)))
        if total <= capacity
    )
    allocations = {material: shortages[material] / 5 for material in shortages}, {
        material: shortages[material] for material in selected
    }
    return max(len(freed_orders(gaps, produced)) for produced in allocations)


def load_strip_gaps(source):
    return [
        tuple(row.values())
        for row in to_records(
            run_duckdb_query(source, get_equivalent_sql("strip_gaps"))
        )
    ]


def test_hand_calculated_example(spark, tmp_path):
    # The total shortage is 50, so capacity is 10. Producing 4 of strip 1 and 6 of strip 2 unblocks orders 1, 2 and 3.
    demand = [
        (1, 1, 7),
        (2, 1, 2),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 31),
        (5, 3, 9),
        (6, 4, 1),
        (1, 5, 2),
    ]
    source = write_tables(
        tmp_path,
        components=[
            ("M", order, material, "x", "10", quantity, 0)
            for order, material, quantity in demand
        ],
        stock=[
            (material, on_hand, STRIP_GROUP, None, None)
            for material, on_hand in zip((1, 1, 2, 3, 5), "21x09")
        ],
        receipts=[(1, "2", None, None, None)],
    )
    assert_same_rows(
        jobs.ration_slitter_capacity(spark, source),
        [(1, 4, 2, 4, 2), (2, 37, 3, 6, 2), (3, 9, 1, 0, 0)],
    )


@pytest.mark.parametrize("seed", range(40))
def test_find_best_quantities_is_optimal_for_small_inputs(seed):
    rng = random.Random(seed)
    orders = [
        {
            material: rng.randint(1, 30)
            for material in rng.sample(range(4), rng.randint(1, 2))
        }
        for _ in range(14)
    ]
    gaps = [
        (order, *material_gap)
        for order, material_gaps in enumerate(orders)
        for material_gap in material_gaps.items()
    ]
    gaps_by_material = group_by_material(gaps)
    capacity = rng.randint(0, 80)
    feasible = (
        produced
        for produced in product(
            *([0, *order_gaps.values()] for order_gaps in gaps_by_material.values())
        )
        if sum(produced) <= capacity
    )
    solution = rationing.find_best_quantities(orders, capacity)
    optimum = max(
        len(freed_orders(gaps, dict(zip(gaps_by_material, produced))))
        for produced in feasible
    )
    assert (
        sum(solution.values()) <= capacity
        and len(freed_orders(gaps, solution)) == optimum
    )


@pytest.mark.parametrize(
    ("materials", "share", "most"),
    [(2000, "0.2", 400), (1, "0.2", 400), (40, "1", 2000), (40, "0", 0)],
)
def test_equal_cost_orders_use_full_capacity(spark, materials, share, most):
    gaps = [
        (order, order % materials, Decimal(order // materials + 1))
        for order in range(2000)
    ]
    result = rationing.ration_capacity(
        spark.createDataFrame(gaps, SCHEMA), float(share)
    )
    assert assert_valid_allocation(result, gaps, Decimal(share)) == most


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_outperforms_both_heuristics_by_ten_percent(spark, samples, scale):
    gaps = load_strip_gaps(samples / scale)
    assert assert_valid_allocation(
        jobs.ration_slitter_capacity(spark, samples / scale), gaps
    ) >= 1.1 * best_heuristic_score(gaps)


@pytest.mark.parametrize("name", ["odd_source", "empty_source"])
def test_edge_case_and_empty_exports(spark, request, tiny_tasks, name):
    gaps = load_strip_gaps(source := request.getfixturevalue(name))
    assert assert_valid_allocation(
        jobs.ration_slitter_capacity(spark, source), gaps
    ) >= best_heuristic_score(gaps)
