"""Parses the first sheet of an xlsx file into cells. Runs on the executors during bulk ingestion."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase
from typing import NamedTuple
from xml.etree import ElementTree

import numpy as np

from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

TEXT, NUMBER, TIME = "text", "number", "time"

# (column number, cell type, value), where the value is a plain decimal, an ISO timestamp or the original text.
Cell = tuple[int, str, str]

# Strings that are treated as null in an export.
NULL_TEXTS = frozenset(
    {
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "#NA",
        "<NA>",
        "NULL",
        "null",
        "NaN",
        "nan",
        "None",
    }
)

EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)
# Serial number of 29 February 1900, a nonexistent date that the 1900 date system counts (Excel's leap year bug).
FAKE_LEAP_DAY_SERIAL = 60
SECONDS_PER_DAY = 86_400
MAX_ROWS = 1_048_576

# The built-in number formats that ECMA-376 defines as dates or times.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
# Plain decimals short enough to round-trip through a double without losing precision.
_SHORT_DECIMAL = re.compile(r"(?=.{1,15}\Z)-?[1-9][0-9]*(?:\.[0-9]*[1-9])?")

# Patterns for the XML after the address of a well-formed cell that contains only a value or one inline string.
_PLAIN_RUN = r"[^<>&\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]*+"
_PLAIN_TEXT = rf"{_PLAIN_RUN}(?:&(?:amp|lt|gt|#13);{_PLAIN_RUN})*+"
_PLAIN_CELL = (
    r'(?: s="[0-9]++"|)(?: t="[A-Za-z]++"|)>'
    rf'(?:<v>[-+.0-9Ee]*+</v>|<is><t(?: xml:space="preserve"|)>{_PLAIN_TEXT}</t></is>)</c>'
)

_CHUNK_BYTES = 1 << 16
# Lookup for columns A to Z by the first two characters of a cell address. Avoids a function call for most cells.
_COLUMN_NUMBER_BY_PREFIX = {
    f"{letter}{digit}": col_no
    for col_no, letter in enumerate(ascii_uppercase, 1)
    for digit in range(10)
}
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)


def read_first_sheet(
    content: bytes, selected_headers: Collection[str] | None = None
) -> dict[int, list[Cell]] | None:
    """Return the first sheet's non-null cells by row number, or None if the file is not a valid, complete workbook.

    If ``selected_headers`` is given, data cells are decoded only for columns with one of these headers in the first row.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            return dict(_FirstSheet(package).rows(selected_headers))
    except _CORRUPT_FILE_ERRORS:
        return None


class SheetColumns(NamedTuple):
    """A dictionary-encoded subset of a sheet's columns, including the header row."""

    cells: list[tuple[int, str, str, str]]
    """The distinct cells of the selected columns, each with its header."""
    row_numbers: np.ndarray
    places: np.ndarray
    """The index into ``cells`` for each row and column, or -1 for null."""


def read_plain_columns(content: bytes, headers: Collection[str]) -> SheetColumns | None:
    """Read the columns with these headers. Returns the same cells as :func:`read_first_sheet`, several times faster.

    This fast path returns None unless the file is valid, has each header at most once, and contains only
    plain cells in ascending row order, as report workbooks do.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            return _FirstSheet(package).plain_columns(headers)
    except _CORRUPT_FILE_ERRORS:
        return None


class _FirstSheet:
    """Parser for the first sheet in workbook order. Resolves the shared strings and date styles its cells reference."""

    def __init__(self, package: zipfile.ZipFile):
        self.package = package
        workbook_part = dict(self._relations("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        workbook = ElementTree.fromstring(package.read(workbook_part))
        relations = self._relations(workbook_part)
        parts = dict(relations.values())
        self.namespace = workbook.tag[: workbook.tag.find("}") + 1]
        self.value_tag, self.inline_tag = self.namespace + "v", self.namespace + "is"
        self.text_tag, self.run_tag = self.namespace + "t", self.namespace + "r"

        sheet_ids = [
            value
            for sheet in workbook.iter(self.namespace + "sheet")
            for key, value in sheet.items()
            if "}id" in key
        ]
        self.part = [
            part
            for kind, part in (relations[key] for key in sheet_ids)
            if kind == "worksheet"
        ][0]
        self.from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in workbook.iter(self.namespace + "workbookPr")
        )
        self.date_styles = (
            _parse_date_styles(package.read(parts["styles"]))
            if "styles" in parts
            else frozenset()
        )
        self.strings = []
        if "sharedStrings" in parts:
            self.strings = [
                self._joined_text(item)
                for item in self._children(parts["sharedStrings"], "sst")
            ]

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and path of each existing part that ``part`` references, keyed by relationship id."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        existing_parts = self.package.namelist()
        relations = {}
        for relation in (
            ElementTree.fromstring(self.package.read(rels_path))
            if rels_path in existing_parts
            else ()
        ):
            target = posixpath.normpath(
                posixpath.join(folder, relation.attrib["Target"])
            ).lstrip("/")
            kind = posixpath.basename(relation.attrib["Type"])
            if target in existing_parts or kind.endswith("sheet"):
                relations[relation.attrib["Id"]] = (kind, target)
        return relations

    def _children(self, part: str, parent_tag: str) -> Iterator[ElementTree.Element]:
        """Stream the children of a part's ``parent_tag`` element, keeping only one chunk in memory at a time."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        children = []
        with self.package.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                children = next(document.iter(self.namespace + parent_tag), [])
                # The last child may continue in the next chunk.
                yield from children[:-1]
                del children[:-1]
        parser.close()
        yield from children

    def _joined_text(self, item: ElementTree.Element) -> str:
        text = item.findtext(self.text_tag, "")
        for run in item.findall(self.run_tag):
            text += run.findtext(self.text_tag, "")
        return _unescape(text)

    def rows(
        self, selected_headers: Collection[str] | None
    ) -> Iterator[tuple[int, list[Cell]]]:
        return self._decoded(self._children(self.part, "sheetData"), selected_headers)

    def plain_columns(self, selected_headers: Collection[str]) -> SheetColumns | None:
        """Validate each row and extract the selected cells with a regex, then parse only the distinct cells."""
        with self.package.open(self.part) as stream:
            head, row_end, remainder = stream.read(_CHUNK_BYTES).partition(b"</row>")
            ((first_row_no, header_cells),) = self._decoded(
                self._rows_in(head + row_end + b"</sheetData></worksheet>"), None
            )
            headers = {
                col_no: value
                for col_no, kind, value in header_cells
                if kind == TEXT and value in selected_headers
            }
            if first_row_no != 1 or not 0 < len(headers) == len(set(headers.values())):
                return None
            pattern, rows = _build_row_pattern(max(header_cells)[0], headers), []
            while (chunk := stream.read(_CHUNK_BYTES)) or row_end in remainder:
                complete_rows, delimiter, remainder = (remainder + chunk).rpartition(
                    row_end
                )
                rows += pattern.findall((complete_rows + delimiter).decode())
                if rows and not rows[-1][0]:
                    return None
        raw_row_numbers, *columns = zip(*rows)
        row_numbers = np.array([1, *map(int, raw_row_numbers)], np.int32)
        if (
            row_numbers[-1] > MAX_ROWS
            or (np.diff(row_numbers) <= 0).any()
            or header_cells != sorted(header_cells)
        ):
            return None

        cells, cell_indices = [], []
        for (col_no, header), raw_cells in zip(headers.items(), columns):
            index_by_xml, header_index = dict.fromkeys(raw_cells, -1), len(cells)
            cells.append((col_no, TEXT, header, header))
            distinct_xml = "".join(f"<c{xml or '/>'}" for xml in index_by_xml)
            _, parsed_row = self._rows_in(
                head + f"</row><row>{distinct_xml}</row>".encode() + remainder
            )
            for xml, (kind, value) in zip(
                index_by_xml, map(self._value, parsed_row), strict=True
            ):
                if value not in NULL_TEXTS:
                    index_by_xml[xml] = len(cells)
                    cells.append((col_no, kind, value, header))
            cell_indices.append([header_index, *map(index_by_xml.get, raw_cells)])
        return SheetColumns(cells, row_numbers, np.array(cell_indices).T)

    def _rows_in(self, sheet_xml: bytes) -> list[ElementTree.Element]:
        return list(
            next(
                ElementTree.fromstring(sheet_xml).iter(self.namespace + "sheetData"), []
            )
        )

    def _decoded(
        self,
        rows: Iterable[ElementTree.Element],
        selected_headers: Collection[str] | None,
    ) -> Iterator[tuple[int, list[Cell]]]:
        row_no, selected_columns = 0, None
        for row in rows:
            row_no, col_no, cells = int(row.get("r", row_no + 1)), 0, []
            if not 1 <= row_no <= MAX_ROWS:
                raise ValueError(f"No sheet has a row {row_no}.")
            for cell in row:
                address = cell.get("r")
                col_no = (
                    (
                        _COLUMN_NUMBER_BY_PREFIX.get(address[:2])
                        or _parse_column_number(address)
                    )
                    if address
                    else col_no + 1
                )
                if selected_columns is None or col_no in selected_columns:
                    kind, value = self._value(cell)
                    if value not in NULL_TEXTS:
                        cells.append((col_no, kind, value))
            if row_no == 1 and selected_headers is not None:
                selected_columns = {
                    col_no for col_no, _, value in cells if value in selected_headers
                }
            yield row_no, cells

    def _value(self, cell: ElementTree.Element) -> tuple[str, str]:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self.value_tag)
        if not raw_value or cell_type == "e":
            inline = cell.find(self.inline_tag)
            return TEXT, "" if inline is None else self._joined_text(inline)
        if cell_type == "n":
            if cell.get("s", "0") in self.date_styles:
                return TIME, _serial_to_timestamp(float(raw_value), self.from_1904)
            return NUMBER, _normalize_decimal(raw_value)
        if cell_type == "s":
            return TEXT, self.strings[int(raw_value)]
        if cell_type == "b":
            return TEXT, "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "d":
            timestamp = datetime.fromisoformat(raw_value).replace(
                tzinfo=None
            ) + timedelta(seconds=0.5)
            return TIME, timestamp.isoformat(" ", "seconds")
        return TEXT, _unescape(raw_value)


def _build_row_pattern(num_columns: int, wanted: Collection[int]) -> re.Pattern:
    """Build a regex capturing a plain row's number and ``wanted`` cells. Other input matches with an empty row number."""
    cells_pattern = ""
    for col_no in range(1, num_columns + 1):
        content_pattern = f"({_PLAIN_CELL})" if col_no in wanted else _PLAIN_CELL
        cells_pattern += (
            f'(?:<c r="{ascii_uppercase[col_no - 1]}[0-9]++"{content_pattern}|)'
        )
    return re.compile(f'<row r="([0-9]{{1,7}})">{cells_pattern}</row>|.+', re.DOTALL)


def _parse_date_styles(styles_xml: bytes) -> frozenset[str]:
    """Return the indices of the cell styles that have a date or time number format."""
    styles = ElementTree.fromstring(styles_xml)
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        pattern = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).split(
            ";"
        )[0]
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            letter in "dmyhs" for letter in pattern.lower()
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return frozenset(
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address[:3].rstrip("0123456789"):
        number = number * 26 + ascii_uppercase.index(letter) + 1
    return number


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _normalize_decimal(raw_value: str) -> str:
    if _SHORT_DECIMAL.fullmatch(raw_value):
        return raw_value
    number = float(raw_value)
    if not math.isfinite(number):
        return ""
    text = repr(number + 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def _serial_to_timestamp(days: float, uses_1904_epoch: bool) -> str:
    if not uses_1904_epoch and 0 < days < FAKE_LEAP_DAY_SERIAL:
        days += 1
    try:
        elapsed = timedelta(seconds=math.floor(days * SECONDS_PER_DAY + 0.5))
        return ((EPOCH_1904 if uses_1904_epoch else EPOCH_1900) + elapsed).isoformat(
            " "
        )
    except (OverflowError, ValueError):
        return ""
