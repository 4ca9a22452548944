"""Tests that the CLI exposes every job with its parameters and exits with a non-zero code on invalid input."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from millplan.catalog import get_all_jobs
from millplan.cli import build_parser, main
from millplan.plans.publishing import log_summary
from millplan.reports.summaries import status_counts
from tests.support import assert_same_rows, get_expected_result


def test_every_job_has_subcommand_with_typed_options():
    parser = build_parser()
    assert all(
        parser.parse_args([name, "in", "--output", "out"]).job == name
        for name in get_all_jobs()
    )
    grid_args = parser.parse_args(
        ["weekly_balance_grid", "in", "--first-monday", "2026-01-05"]
    )
    assert grid_args.first_monday == date(2026, 1, 5)
    upsert_args = parser.parse_args(
        [
            "upsert_stock",
            "in",
            "--output=out",
            "--cutoffs",
            "2025-04-01",
            "2025-05-01 06:00",
        ]
    )
    assert upsert_args.cutoffs == [datetime(2025, 4, 1), datetime(2025, 5, 1, 6)]


def test_unknown_rule_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["plan_folder", "in", "--output", "out", "--rule", "cheapest"])
    assert "with_inbound" in capsys.readouterr().err


def test_plan_job_publishes_plan_and_logs_summaries(
    spark, odd_source, tmp_path, caplog
):
    assert (
        main(
            [
                "plan_with_inbound",
                odd_source,
                "--output",
                str(tmp_path),
                "--report-format",
                "csv",
            ]
        )
        == 0
    )
    assert_same_rows(
        pq.read_table(tmp_path / "plan"),
        get_expected_result(odd_source, "plan_with_inbound"),
    )
    assert list(tmp_path.glob("plan_csv/*.csv"))
    assert all(
        word in caplog.text
        for word in ("Programar", "short_materials", "opening_balance")
    )


def test_report_is_written_when_output_folder_is_given(spark, odd_source, tmp_path):
    assert main(["open_supply", odd_source, "--output", str(tmp_path)]) == 0
    assert_same_rows(
        pq.read_table(tmp_path / "results" / "open_supply"),
        get_expected_result(odd_source, "open_supply"),
    )


def test_validated_run_fails_on_missing_exports(spark, empty_source, tmp_path, capsys):
    assert main(["plan_validated_run", empty_source, "--output", str(tmp_path)]) == 1
    assert "16 required exports are absent" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_report_format_defaults_to_xlsx():
    assert (
        build_parser()
        .parse_args(["plan_on_hand", "in", "--output", "out"])
        .report_format
        == "xlsx"
    )


def test_truncated_summary_logs_omitted_row_count_and_table_path(spark, caplog):
    caplog.set_level("INFO", "millplan")
    log_summary(status_counts, spark.range(50), "out/status_counts")
    assert "30 more rows. The whole table is in out/status_counts" in caplog.text
