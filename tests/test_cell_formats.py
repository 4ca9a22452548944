"""Exports with more decimal places or other date formats than the standard ones."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from millplan.cli import main
from millplan.functions.parsing import MAX_SCALE, parse_quantity, parse_time
from millplan.operators.supply import STRIP_GROUP
from millplan.plans import jobs, steps
from millplan.sources.jobs import ingest_schedules
from millplan.sources.manifest import Manifest
from tests.support import append_rows, assert_same_rows, at, write_tables
from tests.test_functions import apply_parser
from tests.workbook_builder import build_export_workbooks

MANIFEST = Manifest.for_machines(["M"])
RESULT_COLUMNS = ("order_id", "sequenced_at", "projected_balance", "status")
# At scale 4, order 1 counts as scrap. Once its date is parsed, order 3 sorts first and leaves order 2 short.
EXPORTS = {
    "components": [
        ("M", order, 7, "x", "10", required, 0)
        for order, required in {1: 0.9996, 2: 4, 3: 5.0001}.items()
    ],
    "schedules": [
        ("M", 1, at("03-01"), 5),
        ("M", 2, at("04-02"), 5),
        ("M", 3, "31/03/2025", 5),
    ],
    "stock": [(7, 9, STRIP_GROUP, "D1", 1.5)],
}
STANDARD_PLAN = [
    ("1", at("03-01"), 8, "Ok"),
    ("2", at("04-02"), 4, "Ok"),
    ("3", None, -1, "Programar"),
]
EXPLICIT_FORMAT_PLAN = [
    ("3", at("03-31"), 3.9999, "Ok"),
    ("2", at("04-02"), -0.0001, "Programar"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("formats")
    for name, content in build_export_workbooks(EXPORTS, MANIFEST).items():
        (path / name).write_bytes(content)
    append_rows(path, "export_manifest", MANIFEST.entries)
    return str(path)


@pytest.mark.parametrize("scale", [0, 4, MAX_SCALE])
def test_parse_quantity_rounds_to_scale_and_preserves_range(spark, scale):
    texts = [
        "0.9996",
        "-0.00005",
        "2.5",
        "1.2345678e2",
        "5e-7",
        "1e-999",
        "999999999999999.4",
    ]
    expected = {
        text: Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        for text in texts
    }
    expected |= dict.fromkeys(["1e15", "1,5", None])
    assert (
        apply_parser(spark, partial(parse_quantity, scale=scale), expected) == expected
    )


def test_parse_quantity_rejects_scale_above_max(spark):
    with pytest.raises(ValueError, match="decimal places"):
        parse_quantity(F.lit("1"), MAX_SCALE + 1)


def test_explicit_time_format_takes_precedence_over_defaults(spark):
    # In the session time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
    expected = {
        "09/03/2025 02:30": at("03-09 02:30"),
        "02/11/2025 01:30": at("11-02 01:30"),
    }
    expected |= {
        " 31/03/2025 ": at("03-31"),
        "31/12/9999": datetime(9999, 12, 31),
        "2025-03-04": at("03-04"),
    }
    expected |= dict.fromkeys(
        ["30/02/2025", "03/31/2025", "31/03/2025 soon", "1/3/25", "", None]
    )
    assert (
        apply_parser(
            spark, partial(parse_time, time_format="dd/MM/yyyy[ HH:mm]"), expected
        )
        == expected
    )
    assert apply_parser(
        spark, partial(parse_time, time_format="MM.dd.yyyy"), ["03.04.2025"]
    ) == {"03.04.2025": at("03-04")}


def test_coerce_steps_accept_scale_and_time_format(spark, tmp_path):
    source = write_tables(
        tmp_path,
        stock=[(1, "0.9996", None, None, None)],
        receipts=[(1, "1", "0", 2, "31/03/2025")],
    )
    assert [
        steps.coerce_number(spark, source, *scale_args).first().on_hand_qty
        for scale_args in ([], [4])
    ] == [1, 0.9996]
    assert steps.coerce_timestamp(spark, source).first().due_at is None
    assert steps.coerce_timestamp(spark, source, "dd/MM/yyyy").first().due_at == at(
        "03-31"
    )


def test_scale_and_time_format_affect_scrap_filter_and_allocation_order(spark, folder):
    assert_same_rows(
        jobs.plan_from_workbooks(spark, folder).select(*RESULT_COLUMNS), STANDARD_PLAN
    )
    explicit_format_df = jobs.plan_from_workbooks(
        spark, folder, scale=4, time_format="dd/MM/yyyy"
    )
    assert_same_rows(explicit_format_df.select(*RESULT_COLUMNS), EXPLICIT_FORMAT_PLAN)


def test_cli_accepts_scale_and_time_format(spark, folder, tmp_path):
    options = ["--machines", "M", "--scale", "4", "--time-format", "dd/MM/yyyy"]
    assert main(["plan_folder", folder, "--output", str(tmp_path), *options]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "plans")).select(*RESULT_COLUMNS),
        EXPLICIT_FORMAT_PLAN,
    )


def test_time_format_does_not_apply_to_date_cells(spark, folder):
    schedules_df = ingest_schedules(
        spark, folder, time_format="[yyyy-dd-MM HH:mm:ss][dd/MM/yyyy]"
    )
    assert_same_rows(
        schedules_df.select("sequenced_at"),
        [(at("03-01"),), (at("04-02"),), (at("03-31"),)],
    )
