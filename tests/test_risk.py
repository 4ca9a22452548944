"""Tests for estimated shortage probabilities against the exact distribution of deliveries."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from millplan.estimates import jobs, risk
from millplan.sources.tables import SourceTables
from tests.support import (
    assert_same_rows,
    get_expected_result,
    to_records,
    to_sorted_tuples,
    write_tables,
)


def compute_total_distribution(amounts, delivery_probability):
    """Return the probability of each possible total when every amount is delivered independently."""
    distribution = {0: 1.0}
    for amount in amounts:
        previous, distribution = distribution, Counter()
        for total, probability in previous.items():
            distribution[total] += probability * (1 - delivery_probability)
            distribution[total + amount] += probability * delivery_probability
    return distribution


def test_estimates_match_exact_distribution_on_edge_case_exports(spark, odd_source):
    lots = defaultdict(list)
    estimates_by_material = defaultdict(list)
    for lot in to_records(get_expected_result(odd_source, "supply_order_actions")):
        lots[lot["material_id"]].append(round(lot["inbound_qty"] * 1000))
    on_hand = {
        row["material_id"]: row["on_hand_qty"]
        for row in to_records(get_expected_result(odd_source, "material_balance"))
    }
    rows = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            jobs.shortage_risk(spark, odd_source, delivery_chance=0.7)
        )
    }

    cumulative_demand = Counter()
    demand = get_expected_result(odd_source, "order_needs")
    for _, order, material, quantity in to_sorted_tuples(demand.select([2, 0, 1, 3])):
        cumulative_demand[material] += quantity
        net_demand = max(cumulative_demand[material] - on_hand[material], 0)
        *amounts, estimate = rows.pop((order, material))
        assert amounts == pytest.approx(
            [quantity, cumulative_demand[material], net_demand], abs=1e-9
        )
        shortage_probabilities = [
            probability
            for total, probability in compute_total_distribution(
                lots[material], 0.7
            ).items()
            if total < round(net_demand * 1000)
        ]
        assert abs(estimate - sum(shortage_probabilities)) <= 0.03
        if not net_demand or net_demand * 1000 > sum(lots[material]):
            assert estimate == bool(net_demand)
        estimates_by_material[material].append(estimate)
    assert (
        not rows
        and sum(
            0 < estimate < 1
            for estimates in estimates_by_material.values()
            for estimate in estimates
        )
        > 5
    )
    assert all(
        earlier <= later
        for estimates in estimates_by_material.values()
        for earlier, later in pairwise(estimates)
    )


def test_simulation_split_across_tasks_is_deterministic_and_accurate(spark, tmp_path):
    receipts = SourceTables(
        spark,
        write_tables(tmp_path, receipts=[(1, "0.1", "0", n, None) for n in range(60)]),
    ).receipts
    first_df, second_df = (
        risk.simulate_delivery_quantiles(receipts.repartition(n), 0.9, lots_per_task=7)
        for n in (1, 3)
    )
    assert_same_rows(first_df, second_df)
    quantiles = first_df.first()["delivered"]
    cumulative_probability = 0
    for total, probability in sorted(
        compute_total_distribution([100] * 60, 0.9).items()
    ):
        assert (
            abs(
                sum(quantile < total for quantile in quantiles) / risk.NUM_QUANTILES
                - cumulative_probability
            )
            <= 0.03
        )
        cumulative_probability += probability


def test_empty_exports_return_no_rows(spark, empty_source):
    assert jobs.shortage_risk(spark, empty_source).count() == 0
