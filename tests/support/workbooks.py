"""Write minimal XLSX workbooks and parse workbooks independently of the library's reader."""

import html
import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.tables import Grid, grids_to_sheet_rows, write_table

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_DATE_STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'


def build_workbook_from_xml(
    sheets: Sequence[str],
    styles: str = _DATE_STYLES,
    strings: str = "",
    options: str = "",
) -> bytes:
    """Build a workbook from each sheet's row XML. Sheet files are numbered in reverse tab order."""
    sheet_paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    targets = [("worksheet", path) for path in sheet_paths]
    targets += [("styles", "/xl/s.xml"), ("sharedStrings", "t.xml")]
    tabs = "".join(f'<sheet name="t{i}" r:id="r{i}"/>' for i in range(len(sheets)))
    members = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(targets),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{options}<sheets>{tabs}</sheets></workbook>'
        ),
        "xl/s.xml": f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>",
        "xl/t.xml": f"<sst {_MAIN_XMLNS}>{strings}</sst>",
    }
    for path, rows in zip(sheet_paths, sheets):
        members[f"xl/{path}"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in members.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def build_workbook(grids: Sequence[Grid]) -> bytes:
    """Build a workbook with one sheet per grid of Python values."""
    return build_workbook_from_xml(
        [
            "".join(f"<row>{''.join(map(_cell_xml, row))}</row>" for row in grid)
            for grid in grids
        ]
    )


def write_workbooks(root: Path, files: Mapping[str, Sequence[Grid] | bytes]) -> str:
    """Write workbooks or raw bytes under `root` and return its path."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content if isinstance(content, bytes) else build_workbook(content)
        )
    return str(root)


def decode_sample_workbooks(data_dir: str, folder: Path) -> str:
    """Parse the sample `workbooks` table with regexes and write the result as `sheet_rows`."""
    files = pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    zip_files = [
        file for file in files if zipfile.is_zipfile(io.BytesIO(file["content"]))
    ]
    rows = grids_to_sheet_rows(
        {file["path"]: _parse_sample_grids(file["content"]) for file in zip_files}
    )
    return write_table(folder, "sheet_rows", [row for row in rows if row["cells"]])


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{relationships}</Relationships>"


def _cell_xml(value: object) -> str:
    match value:
        case bool():
            return f'<c t="b"><v>{int(value)}</v></c>'
        case str():
            return f'<c t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        case datetime():
            return f'<c s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
        case int() | float():
            return f"<c><v>{value}</v></c>"
    return "<c/>"


def _parse_sample_grids(content: bytes) -> list[Grid]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    workbook_xml = parts["xl/workbook.xml"]
    rels_xml = parts["xl/_rels/workbook.xml.rels"]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )
    format_ids = re.findall(
        r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"].split("<cellXfs")[1]
    )

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub(r"(?s)<f>.*?</f>|<[^>]*>", "", xml))

    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )

    def parse_value(attributes: dict, raw_value: str) -> object:
        cell_type = attributes.get("t")
        if cell_type is None and format_ids[int(attributes.get("s", 0))] in (
            "14",
            "22",
            "31",
            "164",
        ):
            return epoch + timedelta(seconds=round(float(raw_value) * 86400))
        parsers = {
            None: float,
            "s": lambda i: extract_text(shared_strings[int(i)]),
            "b": "1".__eq__,
        }
        return None if cell_type == "e" else parsers.get(cell_type, str)(raw_value)

    grids = []
    for rel_id in re.findall(r'r:id="(\w+)"', workbook_xml):
        sheet_xml = parts[
            "xl/"
            + re.search(rf'Id="{rel_id}"[^>]*Target="(?:/xl/)?([^"]*)"', rels_xml)[1]
        ]
        grid = []
        cell_pattern = r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(?!</c>)(.*?)</c>'
        for letters, row, attributes, body in re.findall(cell_pattern, sheet_xml):
            column = sum((ord(c) - 64) * 26**i for i, c in enumerate(reversed(letters)))
            grid += [[] for _ in range(int(row) - len(grid))]
            grid[-1] += [None] * (column - len(grid[-1]))
            grid[-1][-1] = parse_value(
                dict(re.findall(r'(\w+)="(\w+)"', attributes)), extract_text(body)
            )
        grids.append(grid)
    return grids
