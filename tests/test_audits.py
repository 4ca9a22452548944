"""Tests for audit side outputs that the equivalent SQL does not cover."""

import pyarrow.parquet as pq
import pytest

from millplan.audits import jobs
from millplan.catalog import get_equivalent_sql
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    to_sorted_tuples,
    write_tables,
)


def test_lines_dropped_due_to_nulls_are_quarantined(spark, tmp_path):
    quarantined = [("M", 1, 7, "x", "10", 5, None), ("M", None, None, "x", "10", 5, 0)]
    not_quarantined = [("M", 1, 7, "", "10", 5, 0), ("M", None, 7, "x", "10", 0.5, 0)]
    jobs.component_line_audit(
        spark,
        write_tables(tmp_path / "source", components=quarantined + not_quarantined),
        tmp_path,
    )
    assert to_sorted_tuples(pq.read_table(tmp_path / "quarantined_lines")) == [
        (*quarantined[0], "no_withdrawn"),
        (*quarantined[1], "no_order"),
    ]


@pytest.mark.parametrize("fixture", ["odd_source", "empty_source"])
def test_column_profiles_treat_null_and_nan_as_missing(spark, request, fixture):
    source = request.getfixturevalue(fixture)
    queries = {
        name: f"FROM {name}"
        for name in ("components", "schedules", "stock", "receipts")
    }
    expected = []
    for name, query in (
        queries | {"dated_demand": get_equivalent_sql("dated_demand")}
    ).items():
        for column_no, (column, values) in enumerate(
            run_duckdb_query(source, query).to_pydict().items(), 1
        ):
            non_missing_count = sum(
                value is not None and value == value for value in values
            )
            expected.append((name, column, column_no, len(values), non_missing_count))
    assert_same_rows(jobs.profile_columns(spark, source).drop("data_type"), expected)
