"""Tests that sketches stay within their error bounds and models beat naive baselines on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from millplan.estimates import jobs
from millplan.operators.supply import STRIP_GROUP
from tests.support import (
    assert_same_rows,
    at,
    get_expected_result,
    run_duckdb_query,
    to_records,
    run_jobs,
    to_sorted_tuples,
    write_tables,
)

DATED_LINES_SQL = """
    (SELECT *, floor(date_diff('day', DATE '2025-01-06', start) / 7)::INTEGER AS week
     FROM components
     LEFT JOIN (SELECT order_id, min(sequenced_at) AS start FROM schedules GROUP BY ALL) USING (order_id)
     WHERE required_qty >= 1)
"""


@pytest.fixture(scope="module", params=["samples", "odd_source", "empty_source"])
def source(request):
    folder = request.getfixturevalue(request.param)
    return folder / "sf0.01" if request.param == "samples" else folder


@pytest.fixture(scope="module")
def result_of(spark, source):
    return run_jobs(
        spark,
        source,
        jobs.approx_demand_breadth,
        jobs.approx_pending_quantiles,
        jobs.forecast_material_demand,
        jobs.predict_forming_die,
        jobs.demand_pattern_clusters,
    )


def test_approx_distinct_counts_are_within_five_percent(source, result_of):
    exact_counts = run_duckdb_query(
        source,
        f"""SELECT ['machine_week', 'machine', 'week', 'all'][grouping(machine, monday) + 1], machine, monday,
                   count(*), count(DISTINCT order_id), count(DISTINCT material_id)
            FROM (SELECT *, date_trunc('week', start)::DATE AS monday FROM {DATED_LINES_SQL})
            GROUP BY CUBE (machine, monday)""",
    )
    for approx_row, exact_row in zip(
        to_sorted_tuples(result_of(jobs.approx_demand_breadth)),
        to_sorted_tuples(exact_counts),
        strict=True,
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(source, result_of):
    quantities = defaultdict(list)
    for row in to_records(get_expected_result(source, "pending_demand")):
        quantities[row["material_id"]].append(row["pending_qty"])
    rows = to_sorted_tuples(result_of(jobs.approx_pending_quantiles))
    assert [row[:2] for row in rows] == sorted(
        (material, len(values)) for material, values in quantities.items()
    )
    for material, line_count, *estimates in rows:
        values, rank_tolerance = sorted(quantities[material]), 0.005 * line_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - rank_tolerance
                <= quantile * line_count
                <= bisect_right(values, estimate) + rank_tolerance
            )


def test_forecast_beats_last_period_and_zero_baselines(source, result_of):
    rows = to_sorted_tuples(result_of(jobs.forecast_material_demand))
    expected_totals = run_duckdb_query(
        source,
        f"""SELECT material_id, coalesce(sum(required_qty) FILTER (week BETWEEN 18 AND 21), 0),
                   coalesce(sum(required_qty) FILTER (week BETWEEN 22 AND 25), 0)
            FROM {DATED_LINES_SQL} WHERE material_id IS NOT NULL GROUP BY ALL HAVING bool_or(week BETWEEN 0 AND 21)""",
    )
    assert_same_rows([row[:3] for row in rows], expected_totals)
    assert all(math.isfinite(row[3]) and row[3] >= 0 for row in rows)
    if len(rows) >= 500:
        _, last_period, actual, forecast = np.array(rows).T
        assert abs(forecast - actual).sum() < min(
            abs(last_period - actual).sum(), actual.sum()
        )


def test_forecast_does_not_leak_future_demand(spark, tmp_path):
    def run_forecast(future_qty):
        components = [
            ("M", week, 1, "x", "10", 10 + week if week < 22 else future_qty, 0)
            for week in range(26)
        ]
        schedules = [
            ("M", week, at("01-06") + timedelta(weeks=week), 1) for week in range(26)
        ]
        source = write_tables(
            tmp_path / str(future_qty), components=components, schedules=schedules
        )
        return jobs.forecast_material_demand(spark, source).first().forecast_qty

    assert run_forecast(0) == run_forecast(5000) > 0


def test_die_prediction_beats_majority_class_baseline(source, result_of):
    rows = to_records(result_of(jobs.predict_forming_die))
    described_materials_sql = "SELECT DISTINCT material_id FROM components WHERE material_id IS NOT NULL AND description IS NOT NULL"
    assert_same_rows(
        [(row["material_id"],) for row in rows],
        run_duckdb_query(source, described_materials_sql),
    )
    train_label_counts = Counter(
        row["known_die"] for row in rows if row["data_role"] == "train"
    )
    assert all(row["predicted_die"] in train_label_counts for row in rows)

    test_rows = [row for row in rows if row["data_role"] == "test"]
    if len(test_rows) >= 100:
        model_correct = sum(
            row["predicted_die"] == row["known_die"] for row in test_rows
        )
        baseline_correct = sum(
            row["known_die"] == train_label_counts.most_common(1)[0][0]
            for row in test_rows
        )
        assert (model_correct - baseline_correct) / len(test_rows) > 0.5


def test_held_out_dies_are_excluded_from_training_and_empty_string_is_valid_label(
    spark, tmp_path
):
    components = [
        ("M", material, material, description, "10", 5, 0)
        for material, description in [(5, "RD25"), (7, ""), (8, "QD40")]
    ]
    stock = [(5, "1", STRIP_GROUP, "held out", 1.0), (8, "1", STRIP_GROUP, "", 1.0)]
    untrained_df = jobs.predict_forming_die(
        spark, write_tables(tmp_path / "a", components=components, stock=stock[:1])
    )
    assert {row["predicted_die"] for row in to_records(untrained_df)} == {None}
    assert to_sorted_tuples(
        jobs.predict_forming_die(
            spark, write_tables(tmp_path / "b", components=components, stock=stock)
        )
    ) == [
        (5, "test", "held out", ""),
        (7, "unknown", None, ""),
        (8, "train", "", ""),
    ]


def test_demand_clusters_have_lower_inertia_than_equal_size_bins_by_mean(
    source, result_of
):
    weekly_demand = defaultdict(lambda: np.zeros(26))
    horizon_lines_sql = f"FROM {DATED_LINES_SQL} WHERE material_id IS NOT NULL AND week BETWEEN 0 AND 25"
    for line in to_records(run_duckdb_query(source, horizon_lines_sql)):
        weekly_demand[line["material_id"]][line["week"]] += float(line["required_qty"])
    totals = [
        (material, np.count_nonzero(qty), qty.sum())
        for material, qty in weekly_demand.items()
    ]
    eligible_totals = sorted(row for row in totals if row[1] >= 4)
    rows = to_sorted_tuples(result_of(jobs.demand_pattern_clusters))
    assert_same_rows([row[:3] for row in rows], eligible_totals, tolerance=1e-9)
    if not rows:
        return

    curves = np.array(
        [
            weekly_demand[material].cumsum() / total
            for material, _, total in eligible_totals
        ]
    )
    clusters, distances = np.array([row[3:] for row in rows]).T
    centroid_distances = {
        cluster_id: np.linalg.norm(
            curves - curves[clusters == cluster_id].mean(axis=0), axis=1
        )
        for cluster_id in set(clusters)
    }
    assert set(clusters) <= set(range(5))
    assert distances == pytest.approx(
        [
            centroid_distances[cluster_id][index]
            for index, cluster_id in enumerate(clusters)
        ],
        abs=1e-9,
    )
    if len(rows) >= 500:
        assert (
            np.mean(
                distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9
            )
            >= 0.95
        )
        baseline_groups = np.array_split(
            curves[np.argsort(curves.mean(axis=1), kind="stable")], 5
        )
        assert (distances**2).sum() < sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in baseline_groups
        )
