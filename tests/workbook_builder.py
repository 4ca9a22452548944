"""Build xlsx test files from hand-written XML, independently of the library's own writer."""

import io
import zipfile
from datetime import datetime
from string import ascii_uppercase
from xml.sax.saxutils import escape

from millplan.sources.manifest import EXPORT_COLUMNS, HEADERS

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Style 1 is a built-in date format, 2 a custom date format, and 3 a numeric format that contains date pattern letters.
STYLES_XML = (
    f'<styleSheet {MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;mm&quot;"/></numFmts><cellStyleXfs><xf/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


def package(rows_xml, shared_strings_xml="", from_1904=False):
    """Return xlsx bytes with ``rows_xml`` in the first sheet, which is deliberately not ``sheet1.xml``."""
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    targets += [("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
    relationships_xml = "".join(
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    parts = {
        "xl/workbook.xml": (
            f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="Data" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{build_sheet_xml([['no'], [1]])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_sheet_xml(rows):
    """Serialize rows of strings, numbers, datetimes and nulls to worksheet XML."""

    def build_cell_xml(address, value):
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        if isinstance(value, datetime):
            return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row_xml(row_no, values):
        cells = "".join(
            build_cell_xml(f"{letter}{row_no}", value)
            for letter, value in zip(ascii_uppercase, values)
        )
        return f'<row r="{row_no}">{cells}</row>'

    return "".join(
        build_row_xml(row_no, values) for row_no, values in enumerate(rows, 1)
    )


def workbook(rows):
    """Return xlsx bytes for the given rows, where the first row is the header."""
    return package(build_sheet_xml(rows))


def build_export_workbooks(tables, manifest):
    """Build a workbook from the export tables for each manifest entry, keyed by file name."""
    files = {}
    for entry in manifest.entries:
        columns, rows = EXPORT_COLUMNS[entry.export_kind], tables.get(
            entry.export_kind, []
        )
        if entry.machine:
            rows = [row[1:] for row in rows if row[0] == entry.machine]
        files[entry.file_name] = workbook(
            [
                [HEADERS[name] for name in columns],
                *(row[: len(columns)] for row in rows),
            ]
        )
    return files


def build_export_file_rows(files_by_run, first_id=0):
    """Build ``export_files`` rows from a mapping of ``(plant_id, run_at)`` to ``{file_name: content}``."""
    files = [
        (*run_key, name, content)
        for run_key, run_files in files_by_run.items()
        for name, content in run_files.items()
    ]
    return [
        (file_id, plant_id, run_at, name, run_at, content)
        for file_id, (plant_id, run_at, name, content) in enumerate(files, first_id)
    ]
