"""Read cell values from an `.xlsx` file. This is the per-file step of `workbooks.read_sheets`."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from array import array
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import cached_property
from itertools import pairwise
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from panelspark.sources.slices import SheetSlice, split_sheet

CellValue = float | str | datetime | bool | None

# Exceptions raised when reading a corrupt, encrypted or non-XLSX file.
UNREADABLE_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Built-in date and time number formats: Western, East Asian and Thai.
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
# Quoted text, escaped characters, colours and locales are ignored when detecting date formats.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DEFAULT_PART_PATHS = {
    "sharedStrings": "xl/sharedStrings.xml",
    "styles": "xl/styles.xml",
}
_MAX_ROWS, _MAX_COLUMNS = 2**31, 16_384
_SECONDS_PER_DAY = 86_400


class Directory(NamedTuple):
    """A workbook's byte ranges: one for each of its `tabs`, plus those `common` to all tabs."""

    tabs: list[range]
    common: list[range]


def read_rows(
    file: bytes | BinaryIO,
    tabs: Iterable[int] | None = None,
    sheet_slice: SheetSlice | None = None,
) -> Iterator[tuple[int, int, list[CellValue]]]:
    """Yield `(sheet_no, row_no, values)` for each non-empty row of the selected tabs.

    A row ends at its last value or error. Errors and empty cells are `None`. If a `sheet_slice` of
    one tab is given, rows come from it and the file supplies only the shared strings and styles.
    """
    with zipfile.ZipFile(
        io.BytesIO(file) if isinstance(file, bytes) else file
    ) as archive:
        workbook = _Workbook(archive)
        for sheet_no in range(len(workbook.tabs)) if tabs is None else tabs:
            with (
                sheet_slice.open()
                if sheet_slice
                else archive.open(workbook.tabs[sheet_no])
            ) as sheet:
                for row_no, values in workbook.rows(
                    sheet, sheet_slice.rows_before if sheet_slice else 0
                ):
                    yield sheet_no, row_no, values


def split_tab(file: BinaryIO, tab: int, slice_bytes: int) -> Iterator[SheetSlice]:
    """Split a tab into slices in a single pass, without decoding cells. See `split_sheet`."""
    with zipfile.ZipFile(file) as archive, archive.open(
        _Workbook(archive).tabs[tab]
    ) as sheet:
        yield from split_sheet(sheet, slice_bytes)


def read_directory(file: BinaryIO) -> Directory:
    """Return the workbook's byte ranges, without reading any tab or the shared strings."""
    n_bytes = file.seek(0, io.SEEK_END)
    with zipfile.ZipFile(file) as archive:
        workbook = _Workbook(archive)
        members = sorted(archive.infolist(), key=lambda member: member.header_offset)
    member_bounds = pairwise([*[member.header_offset for member in members], n_bytes])
    byte_ranges = {
        member.filename: range(*bounds)
        for member, bounds in zip(members, member_bounds)
    }
    central_directory = range(
        members[-1].header_offset + members[-1].compress_size, n_bytes
    )
    common_ranges = [
        byte_ranges[name] for name in workbook.common_members if name in byte_ranges
    ]
    return Directory(
        [byte_ranges[name] for name in workbook.tabs],
        [*common_ranges, central_directory],
    )


class _StringTable:
    """A string table backed by a single buffer, which uses a fraction of the memory of a list."""

    def __init__(self, texts: Iterable[str]):
        self._buffer = bytearray()
        self._borders = array("q", [0])
        for text in texts:
            self._buffer += text.encode()
            self._borders.append(len(self._buffer))

    def __getitem__(self, number: int) -> str:
        if not 0 <= number < len(self._borders) - 1:
            raise IndexError(f"no shared string {number}")
        return self._buffer[self._borders[number] : self._borders[number + 1]].decode()


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        self.members = set(archive.namelist())
        workbook_path = dict(self._links("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        root = self._parse(workbook_path)
        self.ns = root.tag.removesuffix("workbook")
        if self.ns == root.tag:
            raise ValueError("the archive holds no workbook")
        rels = self._links(workbook_path)
        targets = dict(rels.values())
        self.parts = {
            rel_type: targets.get(rel_type, default)
            for rel_type, default in _DEFAULT_PART_PATHS.items()
        }
        self.common_members = [
            _get_rels_path(""),
            workbook_path,
            _get_rels_path(workbook_path),
            *self.parts.values(),
        ]
        self.tabs = [
            rels[value][1]
            for tab in root.iterfind("{*}sheets/{*}sheet")
            for name, value in tab.items()
            if name.endswith("}id")
        ]
        options = root.iterfind("{*}workbookPr")
        self.from_1904 = any(
            option.get("date1904") in ("1", "true") for option in options
        )

    @cached_property
    def strings(self) -> _StringTable:
        if (member := self.parts["sharedStrings"]) not in self.members:
            return _StringTable(())
        with self.archive.open(member) as xml:
            return _StringTable(map(self._text, self._stream(xml, "si")))

    @cached_property
    def date_styles(self) -> set[str]:
        return _find_date_styles(self._parse(self.parts["styles"]))

    def rows(
        self, sheet: BinaryIO, row_offset: int
    ) -> Iterator[tuple[int, list[CellValue]]]:
        cell_tag, row_no = self.ns + "c", row_offset - 1
        for row in self._stream(sheet, "row"):
            row_no = int(row.get("r", row_no + 2)) - 1
            if not 0 <= row_no < _MAX_ROWS:
                raise ValueError(f"impossible row number {row_no + 1}")
            values_by_col, col_no = {}, -1
            for cell in row.findall(cell_tag):
                address = cell.get("r")
                col_no = _parse_column_number(address) if address else col_no + 1
                if (value := self._value(cell)) != "":
                    values_by_col[col_no] = value
            if values_by_col:
                yield row_no, [
                    values_by_col.get(i) for i in range(max(values_by_col) + 1)
                ]

    def _stream(self, xml: BinaryIO, name: str) -> Iterator[Element]:
        """Yield the elements with the given tag name, clearing each when the next is requested."""
        tag = self.ns + name
        for _, element in ElementTree.iterparse(xml):
            if element.tag == tag:
                yield element
                element.clear()

    def _value(self, cell: Element) -> CellValue:
        """Return the cell's value or cached formula result: `None` for an error, `""` if empty."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self.ns + "is")))
        raw_value = cell.findtext(self.ns + "v") or ""
        if cell_type == "str" or not raw_value:
            return raw_value
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return raw_value in ("1", "true")
        if cell_type == "d":
            return datetime.fromisoformat(raw_value).replace(tzinfo=None)
        if cell_type == "e" or not math.isfinite(number := float(raw_value)):
            return None
        return (
            self._moment(number) if cell.get("s", "0") in self.date_styles else number
        )

    def _moment(self, serial: float) -> datetime | None:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        if self.from_1904:
            epoch = datetime(1904, 1, 1)
        try:
            return epoch + timedelta(seconds=round(serial * _SECONDS_PER_DAY))
        except OverflowError:
            return None

    def _text(self, item: Element) -> str:
        """Concatenate the plain text and rich text runs, excluding phonetic hints."""
        elements = [item, *item.findall(self.ns + "r")]
        return "".join(element.findtext(self.ns + "t") or "" for element in elements)

    def _links(self, member: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of `member` to its type and target path in the archive."""
        folder = posixpath.dirname(member)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(_get_rels_path(member))
        }

    def _parse(self, member: str) -> Element:
        if member not in self.members:
            return Element("absent")
        return ElementTree.fromstring(self.archive.read(member))


def _get_rels_path(member: str) -> str:
    folder, name = posixpath.split(member)
    return posixpath.join(folder, "_rels", name + ".rels")


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of date and time styles, as strings to match a cell's `s` attribute."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            letter in code for letter in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"impossible cell address {address!r}")
    return number - 1
