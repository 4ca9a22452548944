"""Tests for jobs on the sample workbook archive against pure-Python reference results from the ingested rows."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby, pairwise
from operator import itemgetter

import pytest

from millplan.allocation.jobs import plan_plant_transfers
from millplan.audits.jobs import validate_export_folders
from millplan.operators.supply import STRIP_GROUP
from millplan.plans.jobs import plan_from_workbooks
from millplan.plans.rules import PLAN_COLUMNS
from millplan.reports import jobs as reports
from millplan.sources import jobs as ingest
from millplan.sources.manifest import EXPORT_COLUMNS
from tests.support import assert_same_rows, to_records, run_jobs, to_sorted_tuples

INGEST_JOBS = {kind: getattr(ingest, f"ingest_{kind}") for kind in EXPORT_COLUMNS}


@pytest.fixture(scope="module")
def source(samples):
    return samples / "sf0.01"


@pytest.fixture(scope="module")
def result_of(spark, source):
    return run_jobs(
        spark,
        source,
        *INGEST_JOBS.values(),
        validate_export_folders,
        plan_from_workbooks,
        plan_plant_transfers,
        reports.plan_run_diff,
        reports.shortage_aging,
        reports.schedule_slippage,
    )


@pytest.fixture(scope="module")
def folders(result_of):
    """Return the ingested rows grouped by (plant, run time), then by export kind."""
    rows = defaultdict(lambda: defaultdict(list))
    for kind, ingest_job in INGEST_JOBS.items():
        for row in to_records(result_of(ingest_job)):
            rows[row["plant_id"], row["run_at"]][kind].append(row)
    return rows


@pytest.fixture(scope="module")
def plans(result_of, folders):
    """Return the expected plan rows for each valid folder, ordered by plant and run time."""
    valid_folders = [
        row[:2]
        for row in to_sorted_tuples(result_of(validate_export_folders))
        if row[-1] == "ok"
    ]
    return {
        folder: [dict(zip(PLAN_COLUMNS, row)) for row in plan_by_hand(folders[folder])]
        for folder in valid_folders
    }


def to_exact_decimal(quantity):
    return Decimal(str(quantity or 0))


def get_earliest_dates(schedules):
    dated_slots = [
        slot
        for slot in schedules
        if slot["order_id"] is not None and slot["sequenced_at"]
    ]
    return {
        slot["order_id"]: slot["sequenced_at"]
        for slot in sorted(dated_slots, key=itemgetter("sequenced_at"))[::-1]
    }


def plan_by_hand(exports):
    pending = Counter()
    inbound = Counter()
    stock = defaultdict(list)
    dates = get_earliest_dates(exports["schedules"])
    for line in exports["components"]:
        key = line["order_id"], line["description"], line["material_id"]
        if (
            None not in (*key, line["withdrawn_qty"])
            and to_exact_decimal(line["required_qty"]) >= 1
        ):
            pending[key] += max(
                to_exact_decimal(line["required_qty"])
                - to_exact_decimal(line["withdrawn_qty"]),
                0,
            )
    for receipt in exports["receipts"]:
        inbound[receipt["material_id"]] += max(
            to_exact_decimal(receipt["ordered_qty"])
            - to_exact_decimal(receipt["delivered_qty"]),
            0,
        )
    for row in exports["stock"]:
        if row["material_group"] == STRIP_GROUP:
            stock[row["material_id"]].append(
                (row["on_hand_qty"] or 0, row["forming_die"], row["thickness_mm"])
            )

    demand_rows = [
        (dates.get(key[0]), *key, *stock_row, quantity)
        for key, quantity in (+pending).items()
        for stock_row in stock[key[2]] or [(0, None, None)]
    ]
    cumulative_demand = Counter()
    for (
        sequenced_at,
        order,
        description,
        material,
        on_hand,
        die,
        thickness,
        quantity,
    ) in to_sorted_tuples(demand_rows):
        cumulative_demand[material] += to_exact_decimal(quantity)
        opening_balance = to_exact_decimal(on_hand) + inbound[material]
        amounts = (
            quantity,
            on_hand,
            inbound[material],
            opening_balance,
            cumulative_demand[material],
            opening_balance - cumulative_demand[material],
        )
        yield order, material, description, thickness, die, sequenced_at, *amounts, (
            "Ok" if amounts[-1] >= 0 else "Programar"
        )


def test_plan_from_workbooks(plans, result_of):
    expected = [
        (plant, f"{run:%Y%m%d_%H%M%S}", *row.values())
        for (plant, run), rows in plans.items()
        for row in rows
    ]
    assert_same_rows(result_of(plan_from_workbooks), expected)


def test_plan_run_diff(plans, result_of):
    def get_demand_states(rows):
        by_demand = defaultdict(lambda: ("absent", 0))
        for row in rows:
            state, quantity = by_demand[row["order_id"], row["material_id"]]
            state = (
                "short"
                if state == "short" or row["status"] == "Programar"
                else "covered"
            )
            by_demand[row["order_id"], row["material_id"]] = (
                state,
                quantity + to_exact_decimal(row["pending_qty"]),
            )
        return by_demand

    expected = []
    for earlier, later in (
        pair for pair in pairwise(plans) if pair[0][0] == pair[1][0]
    ):
        old, new = get_demand_states(plans[earlier]), get_demand_states(plans[later])
        changed_keys = [key for key in {*old, *new} if old[key] != new[key]]
        expected += [
            (
                *later,
                *key,
                earlier[1],
                old[key][0],
                new[key][0],
                old[key][1],
                new[key][1],
            )
            for key in changed_keys
        ]
    assert_same_rows(result_of(reports.plan_run_diff), expected)


def test_shortage_aging(plans, result_of):
    balances = defaultdict(lambda: defaultdict(list))
    for (plant, run), rows in plans.items():
        for row in (row for row in rows if row["status"] == "Programar"):
            balances[plant, row["material_id"]][run].append(row["projected_balance"])

    expected = []
    for (plant, material), shortages_by_run in balances.items():
        runs = [run for run_plant, run in plans if run_plant == plant]
        for streak in (
            list(group)
            for is_short, group in groupby(runs, shortages_by_run.__contains__)
            if is_short
        ):
            min_balance = min(
                balance for run in streak for balance in shortages_by_run[run]
            )
            expected.append(
                (
                    plant,
                    material,
                    streak[0],
                    streak[-1],
                    len(streak),
                    min_balance,
                    streak[-1] == runs[-1],
                )
            )
    assert_same_rows(result_of(reports.shortage_aging), expected)


def test_schedule_slippage(folders, result_of):
    dates = defaultdict(list)
    for (plant, _), exports in sorted(folders.items()):
        for order, sequenced_at in get_earliest_dates(exports["schedules"]).items():
            dates[plant, order].append(sequenced_at)

    expected = []
    for order, times in dates.items():
        if len(times) > 1:
            postponed_count = sum(old < new for old, new in pairwise(times))
            advanced_count = sum(old > new for old, new in pairwise(times))
            slippage = times[-1].date() - times[0].date()
            expected.append(
                (
                    *order,
                    len(times),
                    times[0],
                    times[-1],
                    postponed_count,
                    advanced_count,
                    slippage.days,
                )
            )
    assert_same_rows(result_of(reports.schedule_slippage), expected)


def test_plan_plant_transfers(folders, plans, result_of):
    deficits = defaultdict(list)
    surpluses = defaultdict(list)
    for plant, run in dict(plans.keys()).items():
        on_hand = Counter()
        net_balance = Counter()
        exports = folders[plant, run]
        for row in exports["stock"]:
            on_hand[row["material_id"]] += to_exact_decimal(row["on_hand_qty"]) * (
                row["material_group"] == STRIP_GROUP
            )
        for row in exports["receipts"]:
            net_balance[row["material_id"]] += max(
                to_exact_decimal(row["ordered_qty"])
                - to_exact_decimal(row["delivered_qty"]),
                0,
            )
        for _, material, _, quantity in set(
            map(itemgetter(*PLAN_COLUMNS[:3], "pending_qty"), plans[plant, run])
        ):
            net_balance[material] -= to_exact_decimal(quantity)
        net_balance.update(on_hand)
        for material in net_balance.keys() - {None}:
            deficits[material] += [[net_balance[material], plant]] * (
                net_balance[material] < 0
            )
            surpluses[material].append(
                [-max(min(net_balance[material], on_hand[material]), 0), plant]
            )

    expected = []
    for material, plant_deficits in deficits.items():
        senders = [*sorted(surpluses[material]), [Decimal("-inf"), None]]
        for deficit, plant in sorted(plant_deficits):
            for sender in senders:
                if transferred := max(deficit, sender[0]):
                    expected.append((material, plant, sender[1], -transferred))
                    deficit, sender[0] = deficit - transferred, sender[0] - transferred
    assert expected
    assert_same_rows(result_of(plan_plant_transfers), expected)
