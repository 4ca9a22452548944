"""Tests for decoding workbooks into cells and typed tables."""

import html
import io
import os
import random
import re
import zipfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from millplan.sources import jobs
from millplan.sources.tables import SourceTables
from millplan.sources.xlsx import NULL_TEXTS, read_first_sheet
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    to_records,
    to_sorted_tuples,
    write_tables,
)
from tests.workbook_builder import (
    build_export_file_rows,
    package,
    build_sheet_xml,
    workbook,
)

FOLDER = (1, at("03-03"))


def write_export_source(folder, files):
    return write_tables(folder, export_files=build_export_file_rows({FOLDER: files}))


def test_decodes_all_cell_types():
    shared_strings = "<si><t>plain</t></si>"
    shared_strings += '<si><r><t xml:space="preserve">rich </t></r><r><t>text</t></r><rPh><t>x</t></rPh></si>'
    cells = {
        '<c t="s"><v>0</v></c>': ("text", "plain"),
        '<c t="s"><v>1</v></c>': ("text", "rich text"),
        '<c t="inlineStr"><is><t> NA </t></is></c>': ("text", " NA "),
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>': (
            "text",
            "a\rb_x0041_",
        ),
        '<c t="str"><f>A1</f><v>D01</v></c>': ("text", "D01"),
        '<c t="b"><v>0</v></c>': ("text", "FALSE"),
        "<c><v>100.0</v></c>": ("number", "100"),
        "<c><f>1*1</f><v>1.5E-7</v></c>": ("number", "0.00000015"),
        "<c><v>1E+21</v></c>": ("number", "1" + "0" * 21),
        '<c s="3"><v>2.5</v></c>': ("number", "2.5"),
        '<c s="1"><v>45719.9999999</v></c>': ("time", "2025-03-04 00:00:00"),
        '<c s="2"><v>45719.2708333333</v></c>': ("time", "2025-03-03 06:30:00"),
        '<c s="1"><v>1</v></c>': ("time", "1900-01-01 00:00:00"),
        '<c t="d"><v>2025-03-03T06:30:00Z</v></c>': ("time", "2025-03-03 06:30:00"),
        '<c s="1"><v>1E+30</v></c>': None,
        '<c t="e"><v>#REF!</v></c>': None,
        '<c t="inlineStr"><is><t>NA</t></is></c>': None,
        '<c t="inlineStr"><is><t/></is></c>': None,
        '<c s="3"/>': None,
    }
    sheet = read_first_sheet(
        package(
            f'<row r="4">{"".join(cells)}</row><row><c r="AB5"><v>7</v></c></row>',
            shared_strings,
        )
    )
    assert sheet[4] == [
        (col_no, *value) for col_no, value in enumerate(cells.values(), 1) if value
    ]
    assert sheet[5] == [(28, "number", "7")]


def test_decodes_sheet_spanning_multiple_chunks():
    rows = [[f"ação {number}", number + 0.25] for number in range(5_000)]
    sheet = read_first_sheet(workbook(rows))
    assert [[value for _, _, value in cells] for cells in sheet.values()] == [
        list(map(str, row)) for row in rows
    ]


def test_supports_1904_date_system():
    sheet = read_first_sheet(
        package('<row><c s="1"><v>44257.5</v></c></row>', from_1904=True)
    )
    assert sheet == {1: [(1, "time", "2025-03-03 12:00:00")]}


def test_single_byte_corruption_never_raises_or_returns_wrong_values():
    valid_bytes = workbook([["a", "b"], [1, "x"]])
    rng = random.Random(0)
    # The corruption is synthetic.
    for offset in rng.choices(range(len(valid_bytes)), k=2_000):
        corrupt_bytes = (
            valid_bytes[:offset] + rng.randbytes(1) + valid_bytes[offset + 1 :]
        )
        assert read_first_sheet(corrupt_bytes) in (None, read_first_sheet(valid_bytes))


def test_corrupt_files_are_skipped_and_recorded_as_unreadable(spark, tmp_path):
    valid_bytes = workbook(
        [["Name", 5, None], ["a", "under a number", "under nothing"]]
    )
    # The corruption is synthetic.
    corrupt_files = {
        "empty": b"",
        "cut": valid_bytes[:200],
        "text": b"no zip",
        "broken": package(build_sheet_xml([["h"], [1]]) + "<row"),
    }
    cells_df = jobs.ingest_workbooks(
        spark,
        write_export_source(
            tmp_path / "source", {"whole": valid_bytes, **corrupt_files}
        ),
        tmp_path,
    )
    assert to_sorted_tuples(cells_df) == [(0, 2, 1, "Name", "a", None, None)]
    assert {
        row["file_name"]
        for row in to_records(pq.read_table(tmp_path / "unreadable_files"))
    } == set(corrupt_files)


def test_columns_are_mapped_by_header_and_cast(spark, tmp_path):
    files = {
        "ITENS-ITL50-1-EXPORT.xlsx": workbook(
            [
                [
                    "Extra",
                    "Qtd.necessária (EINHEIT)",
                    "Ordem",
                    "Material",
                    "Ordem",
                    "Lista comp.item",
                ],
                [None, 2.0005, 100.0, " M1", 999, "0010"],
                [None, " 1e1 ", None, at("03-03"), 999, 20],
                [],
                ["only this", None],
                [None, "1,5", "007"],
            ]
        ),
        "CR-ITL75-1-EXPORT.xlsx": workbook(
            [
                ["Data sequenciamento", "Quantidade"],
                [at("03-09 02:30"), -8],
                ["05.03.2025", at("03-03")],
                [45719],
            ]
        ),
        "ZPP001-EXPORT.xlsx": workbook(
            [["Espessura Padrão (mm)", "Utilização livre"], [1.23456, "x"], ["1.5", 3]]
        ),
        "PROG-EXPORT.xlsx": workbook(
            [["Material", "Qtd.fornecida (GMEIN)"], [12.5, "4"]]
        ),
        "prog-export.xlsx": workbook([["Material"], ["not listed"]]),
    }
    source = write_export_source(tmp_path, files)
    assert to_sorted_tuples(jobs.ingest_components(spark, source)) == [
        (0, 2, *FOLDER, "ITL50-1", "100", " M1", None, "0010", 2.001, None),
        (0, 3, *FOLDER, "ITL50-1", None, None, None, "20", 10, None),
        (0, 5, *FOLDER, "ITL50-1", None, None, None, None, None, None),
        (0, 6, *FOLDER, "ITL50-1", "007", None, None, None, None, None),
    ]
    assert to_sorted_tuples(jobs.ingest_schedules(spark, source)) == [
        (1, 2, *FOLDER, "ITL75-1", None, at("03-09 02:30"), -8),
        (1, 3, *FOLDER, "ITL75-1", None, at("03-05"), None),
        (1, 4, *FOLDER, "ITL75-1", None, None, None),
    ]
    expected_stock = [
        (2, 2, *FOLDER, None, None, None, None, 1.23456),
        (2, 3, *FOLDER, None, 3, None, None, None),
    ]
    assert to_sorted_tuples(jobs.ingest_stock(spark, source)) == expected_stock
    assert to_sorted_tuples(jobs.ingest_receipts(spark, source)) == [
        (3, 2, *FOLDER, "12.5", None, 4)
    ]


def test_incremental_ingest_appends_only_new_files(spark, tmp_path):
    name = "PROG-EXPORT.xlsx"
    output = tmp_path / "output"
    source = write_export_source(
        tmp_path / "source", {name: workbook([["Material"], ["a"], ["a"]])}
    )
    jobs.ingest_receipts(spark, source, output)
    new_exports = {
        (1, at("03-10")): {name: workbook([["Material"], ["b"]])},
        (2, at("03-10")): {name: b"made-up damage"},
    }
    append_rows(source, "export_files", build_export_file_rows(new_exports, first_id=1))

    assert sorted(
        row["material_id"]
        for row in to_records(jobs.ingest_receipts(spark, source, output))
    ) == ["a", "a", "b"]
    assert to_sorted_tuples(pq.read_table(output / "unreadable_receipts")) == [
        (2, 2, at("03-10"), name)
    ]


def test_plain_folder_ingests_each_file_version_once(spark, tmp_path):
    source = tmp_path / "exports"
    output = tmp_path / "output"
    source.mkdir()

    def write_and_ingest(name, content, mtime):
        (source / name).write_bytes(content)
        os.utime(source / name, (mtime, mtime))
        return sorted(
            row["material_id"]
            for row in to_records(jobs.ingest_components(spark, source, output))
        )

    first_workbook = workbook([["Material"], ["a"]])
    assert write_and_ingest("ITENS-ITL50-1-EXPORT.xlsx", first_workbook, 1000) == ["a"]
    assert write_and_ingest("notes.txt", b"a stray file", 2000) == ["a"]
    assert to_sorted_tuples(
        SourceTables(spark, str(source)).files.select("run_at").distinct()
    ) == [(datetime(1970, 1, 1, 0, 16, 40),)]
    os.utime(source / "ITENS-ITL50-1-EXPORT.xlsx", (2500, 2500))
    assert write_and_ingest("ITENS-ITL50-2-EXPORT.xlsx", first_workbook, 3000) == [
        "a",
        "a",
    ]
    assert write_and_ingest(
        "ITENS-ITL50-1-EXPORT.xlsx", workbook([["Material"], ["b"]]), 4000
    ) == ["a", "a", "b"]


def test_sample_workbooks_match_regex_reference_decoder(spark, samples):
    source = samples / "sf0.01"
    expected = []
    for file in to_records(pq.read_table(source / "export_files.parquet")):
        if zipfile.is_zipfile(io.BytesIO(file["file_bytes"])):
            values = decode_with_regex(zipfile.ZipFile(io.BytesIO(file["file_bytes"])))
            for (row_no, col_no), value in values.items():
                if row_no > 1 and isinstance(header := values.get((1, col_no)), str):
                    typed_values = [
                        value if isinstance(value, value_type) else None
                        for value_type in (str, float, datetime)
                    ]
                    expected.append(
                        (file["file_id"], row_no, col_no, header, *typed_values)
                    )
    assert_same_rows(jobs.ingest_workbooks(spark, source), expected)


def decode_with_regex(archive):
    """Decode cells with regexes as an independent reference. Supports only the layout of the sample workbooks."""
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_path = (
        "xl/"
        + re.search(
            r'Id="rId1"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    )
    epoch = (
        datetime(1904, 1, 1)
        if "date1904" in parts["xl/workbook.xml"]
        else datetime(1899, 12, 30)
    )
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    def extract_text(xml):
        return html.unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))

    values = {}
    cells = re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[sheet_path], re.DOTALL
    )
    for col_letter, row_no, attributes, inner_xml in cells:
        if 't="s"' in attributes:
            value = extract_text(shared_strings[int(extract_text(inner_xml))])
        elif "t=" in attributes:
            value = "" if 't="e"' in attributes else extract_text(inner_xml)
        elif re.search('s="[12]"', attributes):
            value = epoch + timedelta(
                seconds=round(float(extract_text(inner_xml)) * 86400)
            )
        else:
            value = float(extract_text(inner_xml))
        if value not in NULL_TEXTS:
            values[int(row_no), ord(col_letter) - ord("A") + 1] = value
    return values
