"""Test bill-of-materials and shortage graph jobs against SQL and plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import count

import pytest
from millplan.operators.graph import connected_components
from millplan.operators.supply import STRIP_GROUP
from millplan.structure import jobs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_expected_result,
    run_duckdb_query,
    to_records,
    run_jobs,
    write_tables,
)


@pytest.fixture(scope="module")
def chained(tmp_path_factory):
    """Write a chain where order n produces material n from material n + 1, plus a shortcut edge and a cyclic branch."""
    edges = [(order, order + 1) for order in range(6)] + [
        (0, 4),
        (2, 20),
        (20, 21),
        (21, 20),
        (21, 22),
        (3, 3),
    ]
    return write_tables(
        tmp_path_factory.mktemp("chained"),
        components=[
            ("M", order, material, "x", "10", 5, 0)
            for order, material in [*edges, (99, 0), (None, 1)]
        ],
        receipts=[(order, "10", None, order, None) for order in [*range(6), 20, 21]]
        + [(None, "5", "0", 1, None)],
        stock=[(0, "-30", "OTHER", None, None), (22, "5", STRIP_GROUP, None, None)],
    )


@pytest.fixture(
    scope="module", params=["chained", "odd_source", "empty_source", "samples"]
)
def source(request):
    source_dir = request.getfixturevalue(request.param)
    return source_dir / "sf0.01" if request.param == "samples" else source_dir


@pytest.fixture(scope="module")
def result_of(spark, source):
    return run_jobs(
        spark,
        source,
        jobs.multi_level_requirements,
        jobs.shortage_propagation,
        jobs.shortage_clusters,
    )


@pytest.mark.parametrize("name", ["material_levels", "material_where_used"])
def test_bom_traversal_handles_shortcut_edges_and_cycles(spark, chained, name):
    assert_matches_sql(getattr(jobs, name)(spark, chained), chained, name)


def test_requirements_propagate_upstream_level_by_level(source, result_of):
    pending_qty = {
        row["material_id"]: row["pending_qty"]
        for row in to_records(get_expected_result(source, "material_needs"))
    }
    lines_by_order = defaultdict(list)
    opening_qty = Counter()
    ordered_qty = Counter()
    orders_by_material = defaultdict(set)
    for line in to_records(
        run_duckdb_query(source, "FROM components WHERE order_id IS NOT NULL")
    ):
        lines_by_order[line["order_id"]].append(line)
    for row in to_records(get_expected_result(source, "typed_stock")):
        opening_qty[row["material_id"]] += float(row["on_hand_qty"] or 0)
    for receipt in to_records(get_expected_result(source, "subtract_quantities")):
        opening_qty[receipt["material_id"]] += receipt["open_qty"]
        if receipt["order_id"] in lines_by_order:
            ordered_qty[receipt["material_id"]] += receipt["ordered_qty"] or 0
            orders_by_material[receipt["material_id"]].add(receipt["order_id"])

    dependent_demand, expected = Counter(), []
    levels = [
        (row["chain_level"], row["material_id"])
        for row in to_records(get_expected_result(source, "material_levels"))
    ]
    for level, material in sorted(pair for pair in levels if pair[0] is not None):
        direct_demand = float(pending_qty.get(material, 0))
        planned_qty = max(
            direct_demand + dependent_demand[material] - opening_qty[material], 0.0
        )
        expected.append(
            (
                material,
                level,
                direct_demand,
                float(opening_qty[material]),
                float(dependent_demand[material]),
                planned_qty,
            )
        )
        for line in (
            line
            for order in orders_by_material[material]
            for line in lines_by_order[order]
        ):
            if (
                (line["required_qty"] or 0) >= 1
                and line["material_id"] != material
                and ordered_qty[material] > 0
            ):
                dependent_demand[line["material_id"]] += (
                    float(line["required_qty"]) / ordered_qty[material] * planned_qty
                )
    assert_same_rows(result_of(jobs.multi_level_requirements), expected, tolerance=1e-9)


def test_shortage_clusters_match_set_merging_reference(source, result_of):
    shortages_by_order = defaultdict(set)
    for row in to_records(get_expected_result(source, "shortage_list")):
        shortages_by_order[row["order_id"]].add(row["material_id"])
    clusters = []
    for materials in shortages_by_order.values():
        overlapping = [cluster for cluster in clusters if cluster[0] & materials]
        merged = materials.union(*(cluster[0] for cluster in overlapping)), 1 + sum(
            cluster[1] for cluster in overlapping
        )
        clusters = [cluster for cluster in clusters if not cluster[0] & materials] + [
            merged
        ]
    expected = [
        (material, min(members), len(members), order_count)
        for members, order_count in clusters
        for material in members
    ]
    assert_same_rows(result_of(jobs.shortage_clusters), expected)


def test_connected_components_handles_long_paths(spark):
    nodes = random.Random(3).sample(range(10_000), 200)
    edges = [(nodes[i], nodes[i + 2]) for i in range(len(nodes) - 2)]
    nodes_by_component = defaultdict(set)
    for row in to_records(
        connected_components(
            spark.createDataFrame(edges, "source bigint, target bigint")
        )
    ):
        nodes_by_component[row["component"]].add(row["node"])
    assert sorted(nodes_by_component.values(), key=min) == sorted(
        [set(nodes[::2]), set(nodes[1::2])], key=min
    )
