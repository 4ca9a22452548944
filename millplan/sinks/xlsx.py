"""XLSX encoding. Spark expressions prepare the cell values, and tasks serialize them column by column."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from functools import cache
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField, TimestampNTZType

from millplan.functions.constants import typed_lit
from millplan.functions.times import timestamp_ntz_lit, seconds_between
from millplan.session import register_pickle_by_value
from millplan.sources.xlsx import (
    EPOCH_1900,
    MAX_ROWS,
    FAKE_LEAP_DAY_SERIAL,
    SECONDS_PER_DAY,
)

register_pickle_by_value(__name__)

MAX_DATA_ROWS = MAX_ROWS - 1

# The parts of a minimal ECMA-376 package with one sheet. Cell style 1 is the datetime format.
_OOXML = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OOXML}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_OOXML}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_OOXML}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_OOXML}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet {_MAIN_XMLNS}><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf numFmtId="0"/></cellStyleXfs>'
        '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CODE_POINTS = [
    *range(0x09),
    0x0B,
    0x0C,
    *range(0x0E, 0x20),
    0xFFFE,
    0xFFFF,
]
_ESCAPES = _ENTITIES | {
    chr(code): f"_x{code:04X}_" for code in _INVALID_XML_CODE_POINTS
}
_NEEDS_ESCAPE = r"[&<>\x00-\x08\x0B-\x1F\uFFFE\uFFFF]|_x"


@cache
def stored_value(name: str, data_type: DataType) -> Column:
    """Encode a column as cell values: timestamps as Excel serial dates, numbers as is, the rest as escaped text."""
    value = F.col(name)
    if isinstance(data_type, TimestampNTZType):
        days = (
            seconds_between(timestamp_ntz_lit(EPOCH_1900), value).cast("double")
            / SECONDS_PER_DAY
        )
        return F.when(
            (days > 1) & (days < FAKE_LEAP_DAY_SERIAL + 1), days - 1
        ).otherwise(days)
    return (
        value
        if isinstance(data_type, NumericType)
        else _escape_xml(value.cast("string"))
    )


def rows_xml(
    row_numbers: pa.Array, columns: Iterable[pa.Array], fields: Iterable[StructField]
) -> pa.Buffer:
    """Serialize :func:`stored_value` columns to XML rows of typed cells. Nulls are left blank."""
    row_refs = row_numbers.cast(pa.string())
    cells = [
        _cells_xml(column_letter, row_refs, values, field.dataType).fill_null("")
        for column_letter, (values, field) in _with_column_letters(
            zip(columns, fields, strict=True)
        )
    ]
    rows = _concat_elementwise('<row r="', row_refs, '">', *cells, "</row>")
    return pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows), "")[
        0
    ].as_buffer()


def _with_column_letters(items: Iterable) -> Iterator[tuple]:
    return ((ascii_uppercase[index], item) for index, item in enumerate(items))


def _cells_xml(
    column_letter: str, row_refs: pa.Array, values: pa.Array, data_type: DataType
) -> pa.Array:
    def inline_string_cells(strings: pa.Array) -> pa.Array:
        opening_tags = '" t="inlineStr"><is><t xml:space="preserve">'
        return _concat_elementwise(
            f'<c r="{column_letter}', row_refs, opening_tags, strings, "</t></is></c>"
        )

    if not isinstance(data_type, NumericType | TimestampNTZType):
        # Spark allows invalid UTF-8 in strings, which would make the whole sheet unreadable.
        values.validate(full=True)
        return inline_string_cells(values.cast(pa.string()))
    style = ' s="1"' if isinstance(data_type, TimestampNTZType) else ""
    strings = values.cast(pa.string())
    cells = _concat_elementwise(
        f'<c r="{column_letter}', row_refs, f'"{style}><v>', strings, "</v></c>"
    )
    if pa.types.is_floating(values.type) and pc.is_finite(values).false_count:
        non_finite_labels = pc.if_else(
            pc.is_nan(values),
            "NaN",
            pc.if_else(pc.greater(values, 0), "Infinity", "-Infinity"),
        )
        return pc.if_else(
            pc.is_finite(values), cells, inline_string_cells(non_finite_labels)
        )
    return cells


def _concat_elementwise(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _escape_xml(text: Column) -> Column:
    # Escape the leading underscore of literal text that would otherwise be read as an _xHHHH_ escape sequence.
    pre_escaped = F.regexp_replace(text, "_(?=x[0-9a-fA-F]{4})", "_x005F_")
    replacements = typed_lit(list(_ESCAPES.items()), "array<array<string>>")
    escaped = F.aggregate(
        replacements, pre_escaped, lambda acc, pair: F.replace(acc, pair[0], pair[1])
    )
    return F.when(text.rlike(_NEEDS_ESCAPE), escaped).otherwise(text)


def header_xml(headers: Iterable[str]) -> str:
    """Return the XML for the cells of the header row."""
    return "".join(
        f'<c r="{letter}1" t="inlineStr"><is><t>{escape(header)}</t></is></c>'
        for letter, header in _with_column_letters(headers)
    )


def build_workbook(header_cells: str, row_chunks: Iterable[pa.Buffer]) -> bytes:
    """Build a single-sheet workbook from its :func:`header_xml` and the :func:`rows_xml` of each batch of rows."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        for part_name, xml in _FIXED_PARTS.items():
            package.writestr(part_name, _XML_DECLARATION + xml)
        with package.open(_SHEET_PART, "w") as sheet:
            sheet.write(f"{_XML_DECLARATION}<worksheet {_MAIN_XMLNS}>".encode())
            sheet.write(
                b'<sheetFormatPr defaultColWidth="20" defaultRowHeight="15"/><sheetData>'
            )
            sheet.write(f'<row r="1">{header_cells}</row>'.encode())
            sheet.writelines(row_chunks)
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()
