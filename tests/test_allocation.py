"""Tests that allocations match sequential reference implementations and that proposals satisfy their constraints."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import groupby, pairwise, product
from operator import itemgetter

import pytest

from millplan.allocation import jobs, release
from millplan.allocation.coil_cuts import find_best_layout, plan_cuts
from millplan.operators.supply import COIL_GROUP, STRIP_GROUP
from millplan.session import TASK_ROWS_SETTING
from tests.support import (
    assert_same_rows,
    at,
    configured,
    get_expected_result,
    to_records,
    run_jobs,
    to_sorted_tuples,
    write_tables,
)

RESEQUENCE = partial(jobs.resequence_orders, period_hours=48, max_wait_days=14)
PIECES_SCHEMA = "material_id bigint, is_coil boolean, qty double, thickness_mm double, width_mm double"
CUT_COILS = partial(jobs.plan_coil_cuts, edge_trim_mm=10, max_trim_share=0.1)


def get_sorted_needs(source):
    needs = to_records(get_expected_result(source, "order_needs"))
    return sorted(
        needs,
        key=lambda need: (
            need["sequenced_at"] is None,
            need["sequenced_at"] or 0,
            need["order_id"],
        ),
    )


def get_opening_balances(source):
    return {
        row["material_id"]: row
        for row in to_records(get_expected_result(source, "opening_balance"))
    }


def to_thousandths(quantity):
    return round(quantity * 1000)


def reference_skip_short(source):
    remaining = defaultdict(
        int,
        {
            key: to_thousandths(row["opening_balance"])
            for key, row in get_opening_balances(source).items()
        },
    )
    for need in get_sorted_needs(source):
        material = need["material_id"]
        quantity = to_thousandths(need["pending_qty"])
        is_served = quantity <= remaining[material]
        remaining[material] -= quantity if is_served else 0
        yield *need.values(), is_served, remaining[material] / 1000


def reference_order_release(source):
    remaining = {
        key: to_thousandths(row["opening_balance"])
        for key, row in get_opening_balances(source).items()
        if row["stock_rows"]
    }
    strip_needs = [
        need for need in get_sorted_needs(source) if need["material_id"] in remaining
    ]
    for order, needs in groupby(strip_needs, itemgetter("order_id", "sequenced_at")):
        required = {
            need["material_id"]: to_thousandths(need["pending_qty"]) for need in needs
        }
        blocking = [
            material
            for material, quantity in required.items()
            if quantity > remaining[material]
        ]
        if not blocking:
            remaining |= {
                material: remaining[material] - quantity
                for material, quantity in required.items()
            }
        yield *order, not blocking, min(blocking, default=None)


@pytest.fixture(scope="module", params=["samples", "odd_source", "empty_source"])
def source(request):
    source_dir = request.getfixturevalue(request.param)
    return source_dir / "sf0.01" if request.param == "samples" else source_dir


@pytest.fixture(scope="module")
def result_of(spark, source, odd_source):
    """Return a lookup of job results. The edge-case source uses a low rows-per-task setting to exercise the large-table code paths."""
    allocation_jobs = (
        jobs.plan_skip_short,
        jobs.release_complete_orders,
        RESEQUENCE,
        CUT_COILS,
    )
    with configured(spark, {TASK_ROWS_SETTING: "6"} if source == odd_source else {}):
        return run_jobs(spark, source, *allocation_jobs)


def test_skip_short_matches_reference(source, result_of):
    assert_same_rows(
        result_of(jobs.plan_skip_short), list(reference_skip_short(source))
    )


def test_order_release_matches_reference(source, result_of):
    assert_same_rows(
        result_of(jobs.release_complete_orders), list(reference_order_release(source))
    )


def test_skip_short_with_many_partially_served_slices(spark, tmp_path, tiny_tasks):
    quantities = [1 if order % 10 else 2 ** (10 - order // 20) for order in range(80)]
    lines = [
        ("M", order, material, "x", "10", qty, 0)
        for order, qty in enumerate(quantities)
        for material in (1, 2)
    ]
    stock = [(1, "1990", STRIP_GROUP, "D1", 1.0), (2, "-5", STRIP_GROUP, "D1", 1.0)]
    source = write_tables(tmp_path, components=lines, stock=stock)
    assert_same_rows(
        jobs.plan_skip_short(spark, source), list(reference_skip_short(source))
    )


def test_order_release_with_chain_of_dependent_orders(spark, tmp_path, tiny_tasks):
    lines = [
        ("M", order, order + offset, "x", "10", 1, 0)
        for order in range(50)
        for offset in (0, 1)
    ]
    stock = [(material, "1", STRIP_GROUP, "D1", 1.0) for material in range(51)]
    released_df = jobs.release_complete_orders(
        spark, write_tables(tmp_path, components=lines, stock=stock)
    )
    assert to_sorted_tuples(released_df) == [
        (order, None, order % 2 == 0, order if order % 2 else None)
        for order in range(50)
    ]


def test_independent_contention_groups_are_spread_across_partitions(spark):
    uncontended_rows = [(order, 0, None, 1, 1000, order + 1) for order in range(40)]
    contended_rows = [
        (order, 1 + order // 2, None, 1, 1, 1 + order % 2) for order in range(40)
    ]
    schema = "order_id int, material_id int, sequenced_at timestamp_ntz, pending_qty int, available int, claimed int"
    groups_df = release.find_contention_groups(
        spark.createDataFrame(uncontended_rows + contended_rows, schema)
    )
    decisions = to_sorted_tuples(
        release.release_orders_by_group(groups_df).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    assert [decision[:2] for decision in decisions] == [
        (order, order % 2 == 0) for order in range(40)
    ]
    assert (
        groups_df.select("group").distinct().count() == 20
        and len({partition_id for _, _, partition_id in decisions}) > 4
    )


def count_die_changes(orders, position_col):
    orders_with_die = sorted(
        (order for order in orders if order["forming_die"]),
        key=itemgetter("machine", position_col),
    )
    return sum(
        previous["forming_die"] != current["forming_die"]
        for previous, current in pairwise(orders_with_die)
    )


def test_resequencing_only_permutes_slots_and_adds_no_waiting_orders(source, result_of):
    orders = to_records(result_of(RESEQUENCE))
    old_slots, new_slots = (
        sorted(
            map(itemgetter("machine", f"{prefix}_position", f"{prefix}_start"), orders)
        )
        for prefix in ("old", "new")
    )
    assert new_slots == old_slots == sorted(set(old_slots))
    slots = to_records(get_expected_result(source, "filter_dated"))
    scheduled = {
        (slot["machine"], slot["order_id"])
        for slot in slots
        if slot["order_id"] is not None
    }
    assert sorted(map(itemgetter("machine", "order_id"), orders)) == sorted(scheduled)

    assert not any(
        order["waits_after"] and not order["waited_before"] for order in orders
    )
    assert all(abs(order["delay_hours"]) <= 14 * 24 + 2 * 48 for order in orders)


def test_resequencing_reduces_waits_and_die_changes_on_sample_schedule(spark, samples):
    orders = to_records(jobs.resequence_orders(spark, samples / "sf0.01"))
    assert sum(order["waits_after"] for order in orders) < sum(
        order["waited_before"] for order in orders
    )
    assert count_die_changes(orders, "new_position") < 0.8 * count_die_changes(
        orders, "old_position"
    )


def test_resequencing_swaps_late_strip_order_with_in_stock_order(spark, tmp_path):
    source = write_tables(
        tmp_path,
        components=[
            ("M", 1, 1, "late", "10", 5, 0),
            ("M", 2, 2, "in stock", "10", 5, 0),
        ],
        schedules=[("M", 1, "03-03", 1), ("M", 2, "03-06 08:00", 1)],
        stock=[(1, "0", STRIP_GROUP, "D1", 1.0), (2, "5", STRIP_GROUP, "D2", 1.0)],
        receipts=[(1, "5", "0", 9, "2025-03-05 12:00:00")],
    )
    orders_df = jobs.resequence_orders(spark, source, period_hours=24)
    expected = [(1, at("03-06 08:00"), True, False), (2, at("03-03"), False, False)]
    assert (
        to_sorted_tuples(
            orders_df.select("order_id", "new_start", "waited_before", "waits_after")
        )
        == expected
    )


@pytest.mark.parametrize("usable_mm", [0, 50, 233.3, 790, 1040.5])
def test_best_layout_maximises_used_coil_width(usable_mm):
    widths = [312.5, 75.5, 133.0, 700.0]
    layouts = product(*(range(int(usable_mm // width) + 1) for width in widths))
    total_widths = (
        sum(count * width for count, width in zip(layout, widths)) for layout in layouts
    )
    used_width = sum(
        count * widths[idx]
        for idx, count in find_best_layout(widths, usable_mm).items()
    )
    assert used_width == max(total for total in total_widths if total <= usable_mm)


def test_coil_cuts_account_for_all_shortages_within_coil_capacity(source, result_of):
    rows = to_records(result_of(CUT_COILS))
    stock = to_records(get_expected_result(source, "typed_stock"))
    balances = to_records(get_expected_result(source, "material_balance"))
    other_material_ids = {
        row["material_id"]
        for row in to_records(get_expected_result(source, "other_materials"))
    }
    shortages = {
        row["material_id"]: row["to_produce_qty"]
        for row in balances
        if row["material_id"] not in other_material_ids
    }

    planned = Counter()
    layouts = defaultdict(list)
    coil_balances = Counter()
    for row in (row for row in rows if row["material_id"] is not None):
        planned[row["material_id"]] += row["strip_qty"]
        if row["outcome"] == "cut":
            layouts[row["coil_id"], row["layout_no"]].append(row)
    assert planned == pytest.approx(+Counter(shortages), abs=1e-5)

    for row in stock:
        coil_balances[row["material_id"]] += (
            float(row["on_hand_qty"] or 0) if row["material_group"] == COIL_GROUP else 0
        )
    for (coil_id, _), cuts in layouts.items():
        width = cuts[0]["coil_width_mm"]
        trim = cuts[0]["trim_mm"]
        assert sum(
            cut["cuts"] * cut["width_mm"] for cut in cuts
        ) + trim == pytest.approx(width)
        assert 10 <= trim <= 0.1 * width + 1e-6
        coil_balances[coil_id] -= cuts[0]["coil_qty"]
        assert coil_balances[coil_id] > -1e-5


def test_skewed_thickness_is_split_across_pools(spark):
    strips = [(material, False, 10.0, 1.5, 99.0) for material in range(12)]
    coils = [(material, True, 50.0, 1.5, 1000.0) for material in range(100, 104)]
    rows = to_records(
        plan_cuts(
            spark.createDataFrame(strips + coils, PIECES_SCHEMA), 10, 0.1, pool_size=3
        )
    )
    assert Counter((row["coil_id"], row["outcome"]) for row in rows) == {
        (coil[0], "cut"): 3 for coil in coils
    }


def test_large_coil_serves_more_strips_than_pool_size(spark):
    strips = [(material, False, 10.0, 1.5, 99.0) for material in range(201)]
    coils = [(900, True, 1e6, 1.5, 1000.0), (901, True, 70.0, 1.5, None)]
    rows = to_records(
        plan_cuts(spark.createDataFrame(strips + coils, PIECES_SCHEMA), 10, 0.1)
    )
    assert Counter((row["coil_id"], row["outcome"]) for row in rows) == {
        (900, "cut"): 201,
        (901, "no_size"): 1,
    }
    assert sorted(row["layout_no"] for row in rows if row["coil_id"] == 900) == list(
        range(1, 202)
    )


def test_remaining_coils_cannot_serve_remaining_strips(spark):
    rng = random.Random(3)
    # No single width fills a coil, so strips must be combined with strips from outside their initial pool.
    strips = [
        (
            n,
            False,
            1.0 * rng.randint(5, 60),
            1.0 + n % 3,
            rng.choice([380.0, 590.0, 720.0]),
        )
        for n in range(30)
    ]
    coils = [
        (n, True, float(rng.randint(50, 400)), 1.0 + n % 3, rng.choice([1000.0, 500.0]))
        for n in range(90, 99)
    ]
    remaining = {piece[0]: piece[2] for piece in strips + coils}
    rows = to_records(
        plan_cuts(
            spark.createDataFrame(strips + coils, PIECES_SCHEMA), 10, 0.1, pool_size=3
        )
    )
    cuts = [row for row in rows if row["outcome"] == "cut"]
    for row in cuts:
        remaining[row["material_id"]] -= row["strip_qty"]
    for coil_id, _, quantity in {
        (row["coil_id"], row["layout_no"], row["coil_qty"]) for row in cuts
    }:
        remaining[coil_id] -= quantity

    assert cuts and min(remaining.values()) > -1e-5
    shortages = {
        row["material_id"]: row["strip_qty"]
        for row in rows
        if row["outcome"] == "no_coil"
    }
    assert shortages == pytest.approx(
        {
            strip[0]: remaining[strip[0]]
            for strip in strips
            if remaining[strip[0]] > 1e-5
        }
    )
    for _, _, _, thickness, width in (
        coil for coil in coils if remaining[coil[0]] > 1e-5
    ):
        widths = [
            strip[4]
            for strip in strips
            if strip[0] in shortages and strip[3] == thickness
        ]
        assert (
            sum(
                widths[idx] * count
                for idx, count in find_best_layout(widths, width - 10).items()
            )
            < 0.9 * width
        )
