"""Tests for inferring each export's date format from all of its date strings."""

import random
from datetime import datetime, timedelta

import pytest

from millplan.audits.jobs import date_format_audit
from millplan.cli import main
from millplan.functions.parsing import INFER
from millplan.operators.supply import STRIP_GROUP
from millplan.plans import jobs, steps
from millplan.sources.date_formats import (
    DATE_FORMATS,
    infer_date_formats,
    with_inferred_timestamps,
)
from millplan.sources.jobs import ingest_schedules
from millplan.sources.manifest import Manifest
from tests.support import append_rows, assert_same_rows, at, write_tables
from tests.workbook_builder import build_export_workbooks

MANIFEST = Manifest.for_machines(["M"])
# Scheduled dates of orders 1 to 3, by plant. "04/03/2025" means March 4 for plant 1 and April 3 for plant 2.
SLOTS = {
    1: ["04/03/2025", "31/03/2025", at("03-20")],
    2: ["04/03/2025", "03/31/2025", "soon"],
    3: ["2025-03-04", "31.03.2025", None],
}


def receipts(spark, folder, texts_by_material):
    """Write a receipts table with the given raw due dates per material and return it as a DataFrame."""
    rows = [
        (material, "1", "0", None, text)
        for material, texts in texts_by_material.items()
        for text in texts
    ]
    return spark.read.parquet(f"{write_tables(folder, receipts=rows)}/receipts.parquet")


def format_timestamp(timestamp, date_format, time_format):
    token_values = {
        "yyyy": timestamp.year,
        "yy": f"{timestamp:%y}",
        "MM": f"{timestamp:%m}",
        "M": timestamp.month,
        "dd": f"{timestamp:%d}",
    }
    for token, value in (token_values | {"d": timestamp.day}).items():
        date_format = date_format.replace(token, str(value))
    return date_format + timestamp.strftime(time_format)


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    root = tmp_path_factory.mktemp("archive")
    for plant, slots in SLOTS.items():
        exports = {
            "components": [("M", order, 7, "x", "10", 4, 0) for order in (1, 2, 3)],
            "schedules": [("M", order, slot, 5) for order, slot in enumerate(slots, 1)],
            "stock": [(7, 5, STRIP_GROUP, "D1", 1.5)],
        }
        folder = root / str(plant) / "20250303_060000"
        folder.mkdir(parents=True)
        for name, content in build_export_workbooks(exports, MANIFEST).items():
            (folder / name).write_bytes(content)
    append_rows(root, "export_manifest", MANIFEST.entries)
    return str(root)


def test_timestamps_round_trip_in_every_supported_format(spark, tmp_path):
    rng, expected = random.Random(0), []
    for group, date_format in enumerate(DATE_FORMATS):
        for time_format, step_seconds in [
            ("", 86_400),
            (" %H:%M", 60),
            ("T%H:%M:%S", 1),
            (" %I:%M:%S %p", 1),
        ] * 10:
            timestamp = datetime(2024, 1, 1) + timedelta(
                seconds=rng.randrange(0, 800 * 86_400, step_seconds)
            )
            expected.append(
                (
                    group,
                    format_timestamp(timestamp, date_format, time_format),
                    timestamp,
                )
            )
    texts_by_material = {
        group: [text for row_group, text, _ in expected if row_group == group]
        for group in range(len(DATE_FORMATS))
    }
    raw_df = receipts(spark, tmp_path, texts_by_material).select(
        "material_id", "due_raw"
    )
    assert_same_rows(
        with_inferred_timestamps(raw_df, "due_raw", "due_at", ["material_id"]), expected
    )
    formats_df = infer_date_formats(raw_df, "due_raw", ["material_id"])
    assert_same_rows(
        formats_df.select("material_id", "date_format"), list(enumerate(DATE_FORMATS))
    )


def test_inference_counts_duplicates_prefers_day_first_on_ties_and_skips_invalid_dates(
    spark, tmp_path
):
    texts_by_material = {
        1: ["31/03/2025", "30/03/2025", *["03/29/2025"] * 3, "2025-03-01"],
        2: ["04/03/2025", " 05/03/2025 ", None, " "],
        3: [
            "soon",
            "01.01.0000",
            "1/1/+999999999",
            "1/1/-999999999",
            "30/02/2025",
            "9" * 10_000,
            "31.03.2025",
        ],
        4: [None, ""],
    }
    assert_same_rows(
        infer_date_formats(
            receipts(spark, tmp_path, texts_by_material), "due_raw", ["material_id"]
        ),
        [
            (1, "M/d/yyyy", False, 6, 1, 3, 2),
            (2, "d/M/yyyy", True, 2, 0, 2, 0),
            (3, None, False, 7, 1, 0, 6),
        ],
    )


def test_coerce_timestamp_infers_one_format_for_whole_table(
    spark, tmp_path, empty_source
):
    # The first timestamp falls in a DST gap in the session time zone.
    expected = {
        "3/9/2025 2:30": at("03-09 02:30"),
        "3/31/2025": at("03-31"),
        "04.03.2025": at("03-04"),
        None: None,
    }
    receipts(spark, tmp_path, {1: expected})
    assert_same_rows(
        steps.coerce_timestamp(spark, tmp_path, INFER).select("due_raw", "due_at"),
        list(expected.items()),
    )
    assert steps.coerce_timestamp(spark, empty_source, INFER).collect() == []


def test_plan_infers_date_format_per_folder(spark, archive):
    plan_df = jobs.plan_from_workbooks(spark, archive, time_format=INFER)
    covered_df = plan_df.filter("status = 'Ok'").select(
        "plant_id", "order_id", "sequenced_at"
    )
    assert_same_rows(
        covered_df,
        [(1, "1", at("03-04")), (2, "2", at("03-31")), (3, "1", at("03-04"))],
    )


def test_cli_infers_date_format_for_plain_folder(spark, archive, tmp_path):
    options = ["--output", str(tmp_path), "--machines", "M", "--time-format", INFER]
    assert main(["plan_folder", f"{archive}/2/20250303_060000", *options]) == 0
    plan_df = spark.read.parquet(str(tmp_path / "plans")).select(
        "order_id", "sequenced_at", "status"
    )
    assert_same_rows(
        plan_df,
        [
            ("2", at("03-31"), "Ok"),
            ("1", at("04-03"), "Programar"),
            ("3", None, "Programar"),
        ],
    )


def test_ingest_schedules_preserves_date_cells(spark, archive):
    expected = {
        1: ["03-04", "03-31", "03-20"],
        2: ["04-03", "03-31", None],
        3: ["03-04", "03-31", None],
    }
    assert_same_rows(
        ingest_schedules(spark, archive, time_format=INFER).select(
            "plant_id", "order_id", "sequenced_at"
        ),
        [
            (plant, str(order), day and at(day))
            for plant, days in expected.items()
            for order, day in enumerate(days, 1)
        ],
    )


def test_date_format_audit_reports_inference_impact(spark, archive):
    assert_same_rows(
        date_format_audit(spark, archive).drop("run_at"),
        [
            (1, "d/M/yyyy", False, 2, 0, 2, 0),
            (2, "M/d/yyyy", False, 3, 0, 2, 1),
            (3, None, False, 2, 2, 0, 0),
        ],
    )
