import io
import re
import tracemalloc
import zipfile
from random import Random

import pytest

from panelspark.sources import slices
from panelspark.sources.workbooks import read_sheets
from panelspark.sources.xlsx import UNREADABLE_FILE_ERRORS, split_tab, read_rows
from tests.support.tables import make_staged_df
from tests.support.workbooks import build_workbook_from_xml

SHEET_PATH = "xl/worksheets/sheet1.xml"
ROW_TEMPLATES = [
    '<row r="{n}"><c r="B{n}"><v>{n}</v></c></row>',
    "<row\nspans='1:2' note=' r=\"1\">' r = '{n}' ht=\"9\"><c><v>-{n}</v></c></row>",
    '<row><c t="inlineStr"><is><t>第 {n} 行</t></is></c></row>',
    '<row><c t="str"><v><![CDATA[</row><row r="7"></sheetData>]]></v></c></row>',
    "<row/>",
    '<row r="{n}" />',
    '<!-- <row r="5"><c><v>5</v></c></row> -->',
    "<?note <row> ?>",
]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(slices, "XML_BYTES_AT_ONCE", 157)


def generate_rows_xml(seed: int) -> str:
    return "".join(
        row.format(n=9 * n)
        for n, row in enumerate(Random(seed).choices(ROW_TEMPLATES, k=99), 1)
    )


def rewrite_workbook(content: bytes, transform) -> bytes:
    source = zipfile.ZipFile(io.BytesIO(content))
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w") as archive:
        for name in source.namelist():
            xml = source.read(name)
            archive.writestr(name, transform(xml) if name == SHEET_PATH else xml)
    return target.getvalue()


def read_in_slices(content: bytes, slice_bytes: int = 1) -> list[list]:
    parts = split_tab(io.BytesIO(content), 0, slice_bytes)
    return [list(read_rows(content, [0], part)) for part in parts]


@pytest.mark.parametrize("slice_bytes", [1, 400])
def test_sliced_read_matches_full_read_at_any_block_boundary(slice_bytes):
    for seed in range(30):
        content = build_workbook_from_xml([generate_rows_xml(seed)])
        parts = read_in_slices(content, slice_bytes)
        assert len(parts) > 1 and sum(parts, []) == list(read_rows(content))


def test_slicing_handles_namespace_prefix_and_elements_outside_sheet_data():
    def add_prefix_and_siblings(xml: bytes) -> bytes:
        xml = xml.replace(b"<sheetData>", b"<cols><col/></cols><sheetData>")
        xml = xml.replace(
            b"</sheetData>", b"</sheetData><from>%b</from>" % (b"<row/>" * 200)
        )
        xml = re.sub(rb"(</?)(?=\w)", rb"\1x:", xml).replace(b"xmlns=", b"xmlns:x=")
        return b'<?xml version="1.0"?>\n' + xml

    content = rewrite_workbook(
        build_workbook_from_xml([generate_rows_xml(1)]), add_prefix_and_siblings
    )
    parts = read_in_slices(content)
    assert len(parts) > 9 and sum(parts, []) == list(read_rows(content)) != []


def test_unsplittable_sheet_falls_back_to_full_read(spark):
    utf8_content = build_workbook_from_xml([generate_rows_xml(2)])
    utf16_content = rewrite_workbook(
        utf8_content, lambda xml: xml.decode().encode("utf-16")
    )
    assert read_in_slices(utf16_content) == []
    files_df = make_staged_df(
        spark, "workbooks", [{"path": "a.xlsx", "content": utf16_content}]
    )
    decoded = read_sheets(files_df, bytes_per_task=1, max_tab_bytes=1)
    assert decoded.rows.count() == len(list(read_rows(utf8_content)))


@pytest.mark.parametrize(
    "damage", ["<row>", "</row>", "<c>", "<!--", '<row r="x"/>', "&"]
)
def test_sliced_read_raises_on_mid_sheet_corruption(damage):
    # The corruption is synthetic.
    content = build_workbook_from_xml([generate_rows_xml(3) + damage + "<row/>" * 200])
    with pytest.raises(UNREADABLE_FILE_ERRORS):
        read_in_slices(content)


def test_split_tab_keeps_one_slice_in_memory_at_a_time(monkeypatch):
    monkeypatch.setattr(slices, "XML_BYTES_AT_ONCE", 10_000)
    rows_xml = "".join(ROW_TEMPLATES[0].format(n=n) for n in range(1, 100_000))
    file = io.BytesIO(build_workbook_from_xml([rows_xml]))
    tracemalloc.start()
    n_slices = sum(1 for _ in split_tab(file, 0, 10_000))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_slices > 9 and peak < len(rows_xml) / 20
