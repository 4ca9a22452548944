"""Round-trip tests for the CSV report and workbook sinks."""

import csv
import io
import zipfile
from collections import defaultdict
from datetime import datetime
from xml.etree import ElementTree

import pytest

from millplan.plans.rules import PLAN_COLUMNS
from millplan.sinks import jobs
from millplan.sinks.csv_report import write_csv_report
from millplan.sinks.workbooks import export_by_group, replace_workbooks
from millplan.sources.manifest import HEADERS
from millplan.sources.workbooks import sheet_rows
from millplan.sources.xlsx import read_first_sheet, read_plain_columns
from tests.odd_exports import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_expected_result, to_records

SCHEMA = "order_id bigint, description string, thickness_mm double, sequenced_at timestamp_ntz"
# Synthetic edge-case strings that exercise quoting, escaping and encoding.
TEXTS = [*EDGE_CASE_TEXTS, '"', '""', '\\"', "\r", "\n", "\t", "null", "\x00\x1b"]
TEXTS += ["_x0041_", "_x0041\x01", "\ufeff", "x" * 9000]


def read_sheet_values(path):
    return [
        [value for _, _, value in cells]
        for cells in read_first_sheet(path.read_bytes()).values()
    ]


@pytest.mark.parametrize("in_slices", [False, True])
def test_csv_preserves_values_and_row_order(request, spark, tmp_path, in_slices):
    if in_slices:
        request.getfixturevalue("tiny_tasks")
    thicknesses = [None, 0.1 + 0.2, float("inf"), -1e-300]
    rows = [
        (
            index,
            text,
            thicknesses[index % 4],
            datetime(2025, 3, 9, 2, 30, 0, 999_999 - index) if index else None,
        )
        for index, text in enumerate([None, *TEXTS])
    ]
    write_csv_report(spark.createDataFrame(rows * 2, SCHEMA), tmp_path)
    report = write_csv_report(spark.createDataFrame(rows, SCHEMA), tmp_path)
    assert_same_rows(
        report, [(row_no, *row) for row_no, row in enumerate(reversed(rows), 1)]
    )

    written_descriptions = []
    for path in sorted((tmp_path / "plan_csv").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            written_descriptions += [row["description"] for row in csv.DictReader(file)]
    assert written_descriptions == [*reversed(TEXTS), ""]


def test_workbooks_preserve_strings_and_timestamps(spark, tmp_path):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 1),
        datetime(2099, 12, 31),
        datetime(1900, 2, 28, 12),
        datetime(1900, 3, 1),
    ]
    rows = [
        (index, text, 1.55, timestamps[index % 4])
        for index, text in enumerate(TEXTS)
        if text not in ("", "null")
    ]
    replace_workbooks(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "books"))
    _, *written = read_sheet_values(tmp_path / "books" / "plan.xlsx")
    assert sorted(written) == sorted([str(value) for value in row] for row in rows)


def test_export_splits_each_die_into_workbooks_in_date_order(
    spark, odd_source, tmp_path, tiny_tasks
):
    rows_by_die = defaultdict(list)
    for row in sorted(
        to_records(get_expected_result(odd_source, "write_plan")),
        key=lambda row: row["row_no"],
    ):
        rows_by_die[row["forming_die"]].append(row)

    books = to_records(
        jobs.export_workbooks(spark, odd_source, tmp_path, rows_per_book=25)
    )
    assert len({book["file_name"].lower() for book in books}) == sum(
        -(-len(rows) // 25) for rows in rows_by_die.values()
    )
    for book in books:
        rows = rows_by_die[book["forming_die"]][(book["book_no"] - 1) * 25 :][:25]
        headers, *written = read_sheet_values(
            tmp_path / "workbooks_by_die" / "000001" / book["file_name"]
        )
        assert headers == [HEADERS[name] for name in PLAN_COLUMNS]
        expected = [(row["order_id"], row["projected_balance"]) for row in rows]
        assert [(int(row[0]), float(row[-2])) for row in written] == expected
        timestamps = [row["sequenced_at"] for row in rows if row["sequenced_at"]]
        assert (book["first_at"], book["last_at"]) == (
            min(timestamps, default=None),
            max(timestamps, default=None),
        )
        assert (book["row_count"], book["short_rows"]) == (
            len(rows),
            sum(row["status"] == "Programar" for row in rows),
        )
        assert book["pending_qty"] == pytest.approx(
            sum(row["pending_qty"] for row in rows)
        )


def test_smaller_rerun_leaves_no_stale_files_in_current_export(spark, tmp_path):
    (tmp_path / "plan_by_hand.xlsx").write_bytes(b"someone else's")
    rows = [(index, f"group {index % 2}", None, None) for index in range(6)]
    for row_count, book_count in ((6, 4), (1, 1), (0, 0)):
        books, _ = export_by_group(
            spark.createDataFrame(rows[:row_count], SCHEMA),
            str(tmp_path),
            "description",
            2,
        )
        files = list((tmp_path / (tmp_path / "CURRENT").read_text()).iterdir())
        assert sorted(file.name for file in files) == sorted(
            book["file_name"] for book in to_records(books)
        )
        assert (
            len(files),
            sum(len(read_sheet_values(file)) - 1 for file in files),
        ) == (book_count, row_count)
    assert (tmp_path / "plan_by_hand.xlsx").read_bytes() == b"someone else's"


def test_current_marker_is_replaced_not_modified_in_place(spark, tmp_path):
    plan = spark.createDataFrame([(1, "strip", None, None)], SCHEMA)
    export_by_group(plan, str(tmp_path), "description")
    with open(tmp_path / "CURRENT") as old_marker:
        export_by_group(plan, str(tmp_path), "description")
        assert (old_marker.read(), (tmp_path / "CURRENT").read_text()) == (
            "000001",
            "000002",
        )


def test_shorter_report_leaves_no_stale_rows_in_overflow_workbooks(spark, tmp_path):
    rows = [(index, "strip", None, None) for index in range(5)]
    for row_count in (5, 1):
        replace_workbooks(
            spark.createDataFrame(rows[:row_count], SCHEMA),
            str(tmp_path),
            rows_per_book=2,
        )
    assert [
        row for path in tmp_path.glob("*.xlsx") for row in read_sheet_values(path)[1:]
    ] == [["0", "strip"]]


def test_workbook_is_valid_under_standard_xml_parser(spark, tmp_path):
    rows = [(7, " a<b ", None, datetime(2025, 1, 1, 18))]
    replace_workbooks(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    with zipfile.ZipFile(tmp_path / "plan.xlsx") as package:
        parts = {
            name: ElementTree.fromstring(package.read(name))
            for name in package.namelist()
        }
    assert {
        part.get("PartName")[1:]
        for part in parts["[Content_Types].xml"].findall("{*}Override")
    } <= set(parts)
    targets = {
        rel.get("Type").split("/")[-1]: rel.get("Target")
        for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    _, row = parts[f"xl/{targets['worksheet']}"].findall("{*}sheetData/{*}row")
    assert [(cell.attrib, "".join(cell.itertext())) for cell in row] == [
        ({"r": "A2"}, "7"),
        ({"r": "B2", "t": "inlineStr"}, " a<b "),
        ({"r": "D2", "s": "1"}, "45658.75"),
    ]
    assert (
        parts[f"xl/{targets['styles']}"].findall("{*}cellXfs/{*}xf")[1].get("numFmtId")
        == "22"
    )


@pytest.fixture(scope="module")
def odd_workbook(spark, tmp_path_factory):
    thicknesses = [
        None,
        0.1 + 0.2,
        float("inf"),
        -1e-300,
        float("nan"),
        1e21,
        -float("inf"),
    ]
    timestamps = [None, datetime(2025, 3, 9, 2, 30, 1), datetime(1900, 2, 28, 12)]
    rows = [
        (n, text, thicknesses[n % 7], timestamps[n % 3])
        for n, text in enumerate([None, "</row>", *TEXTS] * 2)
    ]
    folder = tmp_path_factory.mktemp("workbook")
    replace_workbooks(spark.createDataFrame(rows, SCHEMA), str(folder))
    return (folder / "plan.xlsx").read_bytes()


def test_numbers_keep_full_precision_and_infinity_becomes_text(odd_workbook):
    _, *rows = read_first_sheet(odd_workbook, [HEADERS["thickness_mm"]]).values()
    thicknesses = {
        float(value) if kind == "number" else value
        for cells in rows
        for _, kind, value in cells
    }
    assert thicknesses == {0.1 + 0.2, -1e-300, 1e21, "Infinity", "-Infinity"}


@pytest.mark.parametrize(
    "names", [["description"], ["thickness_mm", "sequenced_at", "status"]]
)
def test_columnar_read_matches_full_parse(spark, odd_workbook, names):
    headers = [HEADERS[name] for name in names]
    expected = {
        row_no: cells
        for row_no, cells in read_first_sheet(odd_workbook, headers).items()
        if cells
    }
    expected[1] = [cell for cell in expected[1] if cell[2] in headers]
    assert len(read_plain_columns(odd_workbook, headers).cells) < sum(
        map(len, expected.values())
    )

    files_df = spark.createDataFrame(
        [(1, odd_workbook, None)], "file_id int, file_bytes binary, file_path string"
    )
    rows = to_records(sheet_rows(files_df, headers, ignore_others=True))
    assert {
        row["row_no"]: [tuple(cell.values())[:3] for cell in row["cells"]]
        for row in rows
    } == expected


# Synthetic cases of corrupt XML and unusual markup.
@pytest.mark.parametrize(
    ("old", "new"),
    [
        (b'<c r="A3">', b'<c r="A3"><f>1+1</f>'),
        (b'<c r="A3">', b'<c r="A3"><'),
        (b'<row r="3">', b'<row r="2">'),
        (b'<row r="3">', b'<!-- </row> --><row r="3">'),
        (b"</sheetData>", b'<row r="999"/></sheetData>'),
        (b"</worksheet>", b""),
        (b"xxxx", b"\xff"),
    ],
)
def test_unsupported_sheet_falls_back_to_full_parse(odd_workbook, old, new):
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(odd_workbook)) as package, zipfile.ZipFile(
        buffer, "w"
    ) as modified_package:
        for name in package.namelist():
            modified_package.writestr(name, package.read(name).replace(old, new))
    assert read_plain_columns(buffer.getvalue(), [HEADERS["thickness_mm"]]) is None


def test_rejects_rows_per_book_above_excel_row_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="1048575"):
        replace_workbooks(
            spark.createDataFrame([], SCHEMA), str(tmp_path), rows_per_book=1_048_576
        )
