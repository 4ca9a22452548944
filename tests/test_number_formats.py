"""Tests for parsing locale-formatted quantities with an explicit format or one inferred per export by majority vote."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millplan.audits.jobs import misread_quantity_impact, number_format_audit
from millplan.cli import main
from millplan.functions.parsing import INFER, parse_quantity
from millplan.operators.supply import STRIP_GROUP
from millplan.plans import jobs, steps
from millplan.sources.jobs import ingest_components, ingest_receipts, ingest_stock
from millplan.sources.manifest import Manifest
from millplan.sources.number_formats import (
    COMMA,
    POINT,
    infer_number_separators,
    normalize_numbers,
)
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    at,
    get_expected_result,
    write_tables,
)
from tests.workbook_builder import build_export_workbooks

MANIFEST = Manifest.for_machines(["M"])
# Quantities by plant: (required by order 1, required by order 2, on hand, ordered). Numbers become numeric cells.
QUANTITIES = {
    1: ("1.200", 1.125, "1.000,5", "200"),
    2: ("1.200", "1,200", "1,000.5", "200"),
    3: ("1.200", 1.125, "1,200", "none"),
}


def write_stock_source(folder, texts_by_material):
    """Write a stock table with the given raw quantities per material and return the source folder."""
    rows = [
        (material, text, STRIP_GROUP, None, None)
        for material, texts in texts_by_material.items()
        for text in texts
    ]
    return write_tables(folder, stock=rows)


def make_stock_text_df(spark, folder, texts_by_material):
    return spark.read.parquet(
        f"{write_stock_source(folder, texts_by_material)}/stock.parquet"
    ).select("material_id", "on_hand_raw")


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    root = tmp_path_factory.mktemp("archive")
    for plant, (
        first_required,
        second_required,
        on_hand,
        ordered,
    ) in QUANTITIES.items():
        exports = {
            "components": [
                ("M", 1, 7, "x", "10", first_required, 0),
                ("M", 2, 7, "x", "10", second_required, 0),
            ],
            "schedules": [("M", 1, "31/03/2025", 5), ("M", 2, at("04-01"), 5)],
            "stock": [(7, on_hand, STRIP_GROUP, "D1", 1.5)],
            "receipts": [(7, ordered, 0)],
        }
        folder = root / str(plant) / "20250303_060000"
        folder.mkdir(parents=True)
        for name, content in build_export_workbooks(exports, MANIFEST).items():
            (folder / name).write_bytes(content)
    append_rows(root, "export_manifest", MANIFEST.entries)
    return str(root)


@pytest.mark.parametrize(
    ("number_format", "own"),
    [
        (
            COMMA,
            {
                "1.234,5": 1234.5,
                "1.234": 1234,
                "1,234": 1.234,
                "1 234,567": 1234.567,
                "1,234.5": None,
            },
        ),
        (
            POINT,
            {
                "1,234.5": 1234.5,
                "1.234": 1.234,
                "1,234": 1234,
                "1'234.567": 1234.567,
                "1.234,5": None,
            },
        ),
    ],
)
def test_explicit_number_format_takes_precedence_over_default(
    spark, tmp_path, number_format, own
):
    expected = own | {
        " 12- ": -12,
        "(12)": -12,
        "+12": 12,
        "12.5": 12.5,
        "0.125": 0.125,
        "1e3": 1000,
    }
    expected |= dict.fromkeys(
        [
            "-12-",
            "(12",
            "1.23.456",
            "12 KG",
            "-",
            "",
            None,
            "1" + ".000" * 20_000,
            "9" * 16 + "-",
        ]
    )
    parsed_df = steps.coerce_number(
        spark, write_stock_source(tmp_path, {1: expected}), number_format=number_format
    )
    assert_same_rows(
        parsed_df.select("on_hand_raw", "on_hand_qty"), list(expected.items())
    )


def test_unknown_number_format_is_rejected(spark, empty_source):
    with pytest.raises(ValueError, match="point, comma or infer"):
        steps.coerce_number(spark, empty_source, number_format="roman")


def test_numbers_round_trip_in_every_separator_style(spark, tmp_path):
    rng = random.Random(0)
    expected = []
    texts_by_material = {}
    styles = [
        (".", ","),
        (",", "."),
        (",", " "),
        (".", "'"),
        (",", "\N{NO-BREAK SPACE}"),
        (",", ""),
        (".", ""),
    ]
    for group, (decimal_sep, thousands_sep) in enumerate(styles):
        for _ in range(200):
            magnitude = Decimal(rng.randrange(1, 10 ** rng.randint(1, 12))).scaleb(
                -rng.randrange(4)
            )
            sign_template = rng.choice(["{}", "-{}", "{}-", "({})"])
            text = f"{magnitude:,f}".translate(
                str.maketrans({".": decimal_sep, ",": thousands_sep})
            )
            texts_by_material.setdefault(group, []).append(sign_template.format(text))
            expected.append((group, magnitude if sign_template == "{}" else -magnitude))
    normalized_df = normalize_numbers(
        make_stock_text_df(spark, tmp_path, texts_by_material),
        ["on_hand_raw"],
        INFER,
        ["material_id"],
    )
    assert_same_rows(
        normalized_df.select("material_id", parse_quantity(F.col("on_hand_raw"))),
        expected,
    )


def test_inference_votes_per_separator_counts_duplicates_and_returns_null_on_ties(
    spark, tmp_path
):
    texts_by_material = {
        1: ["12.5", "13.5", "1.234", "1,5", "1,234", "12-"],
        2: ["12.5", *["1.000,5"] * 2, "1.234", "1.234-", "KG"],
        3: ["1,5", "1,000.5", "1,234", "1.234", None, " ", "9" * 16 + "-"],
        4: [None, ""],
    }
    assert_same_rows(
        infer_number_separators(
            make_stock_text_df(spark, tmp_path, texts_by_material),
            ["on_hand_raw"],
            ["material_id"],
        ),
        [
            (1, "decimal", "decimal", 6, 3, 0, 3, 0),
            (2, "thousands", "decimal", 6, 1, 1, 3, 1),
            (3, "decimal", None, 5, 1, 0, 2, 2),
        ],
    )


def test_parsing_random_strings_matches_sql_reference(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "1",
        "20",
        "345",
        "007",
        "0",
        ".",
        ",",
        ".678",
        ",901",
        " 234",
        "-",
        "(",
        ")",
        "+",
    ]
    source = write_stock_source(
        tmp_path,
        {1: ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(5000)]},
    )
    parsed_df = (
        steps.coerce_number(spark, source, number_format=INFER)
        .select("on_hand_raw", "on_hand_qty")
        .distinct()
    )
    assert_same_rows(
        parsed_df,
        get_expected_result(source, "meant_quantities").select(["raw", "meant_qty"]),
    )


def test_misparsed_supply_causes_false_and_hidden_shortages(spark, tmp_path):
    source = write_tables(
        tmp_path,
        components=[
            ("M", order, material, "x", "10", 600, 0)
            for order in (1, 2, 3)
            for material in (7, 8, 9)
        ],
        schedules=[("M", 2, "03-01", 5), ("M", 1, "03-02", 5)],
        stock=[
            (material, raw, STRIP_GROUP, None, None)
            for material, raw in {7: "1.200,0", 8: "5-", 9: "5"}.items()
        ],
        receipts=[(8, "1200", "0", None, None)],
    )
    impact_df = misread_quantity_impact(spark, source)
    assert_same_rows(
        impact_df.drop("description", "pending_qty"),
        [
            (2, 7, at("03-01"), -600, 600, "false_shortage"),
            (1, 7, at("03-02"), -1200, 0, "false_shortage"),
            (1, 8, at("03-02"), 0, -5, "hidden_shortage"),
        ],
    )
    assert_matches_sql(impact_df, source, "misread_quantity_impact")
    covered_df = jobs.plan_with_inbound(spark, source, number_format=INFER).filter(
        "status = 'Ok'"
    )
    assert_same_rows(
        covered_df.select("order_id", "material_id"), [(2, 7), (1, 7), (2, 8)]
    )


def test_time_phased_plan_uses_inferred_date_and_number_formats(spark, tmp_path):
    def run_plan(name, receipts, **format_options):
        components = [("M", order, 7, "x", "10", 1000, 0) for order in (1, 2)]
        schedules = [("M", 1, "03-10", 5), ("M", 2, "03-20", 5)]
        receipt_rows = [(7, ordered, "0", None, due) for ordered, due in receipts]
        source = write_tables(
            tmp_path / name,
            components=components,
            schedules=schedules,
            receipts=receipt_rows,
        )
        return jobs.plan_time_phased(spark, source, **format_options)

    localized_plan_df = run_plan(
        "local",
        [("1.000", "04/03/2025"), ("1.000,5", "31/03/2025")],
        time_format=INFER,
        number_format=INFER,
    )
    assert_same_rows(
        localized_plan_df,
        run_plan("standard", [("1000", "2025-03-04"), ("1000.5", "2025-03-31")]),
    )


def test_plan_infers_separators_per_folder_and_preserves_numeric_cells(spark, archive):
    plan_df = jobs.plan_from_workbooks(
        spark, archive, time_format=INFER, number_format=INFER
    )
    assert_same_rows(
        plan_df.select("plant_id", "order_id", "pending_qty", "projected_balance"),
        [
            *[(1, "1", 1200, 0.5), (1, "2", 1.125, -0.625)],
            *[(2, "1", 1.2, 1199.3), (2, "2", 1200, -0.7)],
            *[(3, "1", 1.2, -1.2), (3, "2", 1.125, -2.325)],
        ],
    )


def test_cli_accepts_number_format(spark, archive, tmp_path):
    options = ["--output", str(tmp_path), "--machines", "M", "--number-format", COMMA]
    assert main(["plan_folder", f"{archive}/3/20250303_060000", *options]) == 0
    plan_df = spark.read.parquet(str(tmp_path / "plans")).select(
        "order_id", "pending_qty", "on_hand_qty"
    )
    assert_same_rows(plan_df, [("1", 1200, 1.2), ("2", 1.125, 1.2)])


@pytest.mark.parametrize(
    ("load", "column", "wanted"),
    [
        (ingest_components, "required_qty", [1200, 1.125]),
        (ingest_stock, "on_hand_qty", [1000.5]),
        (ingest_receipts, "ordered_qty", [200]),
    ],
)
def test_ingest_jobs_accept_number_format(spark, archive, load, column, wanted):
    ingested_df = load(spark, archive, number_format=COMMA).filter("plant_id = 1")
    assert_same_rows(ingested_df.select(column), [(quantity,) for quantity in wanted])


def test_number_format_audit_reports_inference_impact(spark, archive, empty_source):
    assert_same_rows(
        number_format_audit(spark, archive).drop("run_at"),
        [
            (1, "thousands", "decimal", 3, 1, 1, 1, 0),
            (2, "decimal", "thousands", 4, 2, 0, 2, 0),
            (3, "decimal", None, 3, 1, 0, 0, 2),
        ],
    )
    assert number_format_audit(spark, empty_source).collect() == []
