"""Reading the first sheet of one XLSX workbook as rows of text. Runs inside tasks, one workbook at a time."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# The ids of the built-in number formats that show a date or a time (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_ERROR_CELL = "#N/A"
# The size of a sheet. A damaged address beyond it would otherwise be filled up to with empty rows or cells.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384


class _Workbook(NamedTuple):
    # The prefix of all tags. Looking up a full tag is many times faster than matching it with a wildcard.
    namespace: str
    first_sheet: str
    shared_strings: list[str]
    date_styles: set[int]
    counts_from_1904: bool


def iter_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet in tab order, from row 1 to the last one that holds a value."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _read_workbook_metadata(archive)
        row_tag, row_number, rows_given = f"{workbook.namespace}row", 0, 0
        for _, element in ElementTree.iterparse(archive.open(workbook.first_sheet)):
            if element.tag != row_tag:
                continue
            row_number = int(element.get("r", row_number + 1))
            if not rows_given < row_number <= _MAX_ROWS:
                raise ValueError(f"row {row_number} is out of place")
            values = _parse_row_values(element, workbook)
            element.clear()
            if values:
                yield from ([] for _ in range(row_number - rows_given - 1))
                yield values
                rows_given = row_number


def _read_workbook_metadata(archive: zipfile.ZipFile) -> _Workbook:
    def parse(part: str | None) -> Element:
        return ElementTree.fromstring(archive.read(part)) if part else Element("absent")

    def linked_from(part: str) -> dict[str, str]:
        """The parts that a part links to, under the id of the link and under its kind."""
        folder, name = posixpath.split(part)
        return {
            key: posixpath.normpath(
                posixpath.join(folder, link.attrib["Target"])
            ).lstrip("/")
            for link in parse(posixpath.join(folder, "_rels", f"{name}.rels"))
            for key in (link.attrib["Id"], posixpath.basename(link.attrib["Type"]))
        }

    main_part = linked_from("")["officeDocument"]
    main = parse(main_part)
    parts = linked_from(main_part)
    first_tab = main.findall("{*}sheets/{*}sheet")[0]
    [link_id] = [
        value for key, value in first_tab.attrib.items() if key.endswith("}id")
    ]
    namespace = main.tag.removesuffix("workbook")
    return _Workbook(
        namespace=namespace,
        first_sheet=parts[link_id],
        shared_strings=[
            _extract_text(item, namespace)
            for item in parse(parts.get("sharedStrings")).findall(f"{namespace}si")
        ],
        date_styles=_find_date_styles(parse(parts.get("styles"))),
        counts_from_1904=any(
            item.get("date1904") in ("1", "true")
            for item in main.iterfind("{*}workbookPr")
        ),
    )


def _find_date_styles(styles: Element) -> set[int]:
    shows_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERAL_PATTERN.sub(
            "", custom.get("formatCode", "")
        ).lower()
        shows_date[int(custom.attrib["numFmtId"])] = any(
            letter in placeholders for letter in "ymdhs"
        )
    formats = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, number_format in enumerate(formats)
        if shows_date.get(number_format)
    }


def _parse_row_values(row: Element, workbook: _Workbook) -> list[str | None]:
    values: dict[int, str] = {}
    column = 0
    for cell in row.findall(f"{workbook.namespace}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        if column > _MAX_COLUMNS:
            raise ValueError(f"cell {cell.get('r')} lies outside the sheet")
        if value := _parse_cell_value(cell, workbook):
            values[column] = value
    return [values.get(number) for number in range(1, max(values, default=0) + 1)]


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(cell: Element, workbook: _Workbook) -> str | None:
    kind = cell.get("t", "n")
    stored = cell.findtext(f"{workbook.namespace}v")
    if kind == "inlineStr":
        return "".join(
            [
                _extract_text(item, workbook.namespace)
                for item in cell.findall(f"{workbook.namespace}is")
            ]
        )
    if not stored:
        return None
    if kind == "s":
        return workbook.shared_strings[int(stored)]
    if kind == "b":
        return str(stored in ("1", "true"))
    if kind == "e":
        return _ERROR_CELL
    if kind == "n" and int(cell.get("s", 0)) in workbook.date_styles:
        return _format_serial_date(stored, workbook.counts_from_1904)
    return stored


def _extract_text(item: Element, namespace: str) -> str:
    """Plain or rich text, without the phonetic hints that may be stored beside it."""
    text = "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda code: chr(int(code[1], 16)), text)
        if "_x" in text
        else text
    )


def _format_serial_date(stored: str, counts_from_1904: bool) -> str:
    serial = float(stored)
    # The 1900 system counts a 29 February 1900 that never was, as day 60.
    day_zero = (
        datetime(1904, 1, 1)
        if counts_from_1904
        else datetime(1899, 12, 31 if serial < 60 else 30)
    )
    try:
        return (day_zero + timedelta(seconds=round(serial * 86_400))).isoformat(" ")
    except OverflowError:
        return stored
