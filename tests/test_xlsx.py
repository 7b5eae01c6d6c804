"""XLSX decoder tests. The XML is hand-written so a test writer bug cannot mask a decoder bug."""

from datetime import datetime

import pytest

from panelspark.sources.xlsx import UNREADABLE_FILE_ERRORS, read_rows
from tests.support.workbooks import build_workbook_from_xml


def read_single_row(cells: str, **parts: str) -> list:
    ((_, _, values),) = read_rows(
        build_workbook_from_xml([f"<row>{cells}</row>"], **parts)
    )
    return values


def test_reads_all_string_types_verbatim():
    strings = (
        '<si><t xml:space="preserve"> a_x000D_b </t></si>'
        "<si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    )
    cells = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c>'
        '<c t="inlineStr"><is><r><t>1</t></r><r><t>&amp;2</t></r></is></c>'
        '<c t="str"><f>A1</f><v>007</v></c>'
    )
    assert read_single_row(cells, strings=strings) == [
        " a_x000D_b ",
        "rich",
        "1&2",
        "007",
    ]


def test_reads_numbers_booleans_and_formula_results():
    cells = '<c><v>1.5E3</v></c><c t="b"><v>0</v></c><c><f>1+1</f><v>2</v></c><c><f>B9</f></c>'
    assert repr(read_single_row(cells)) == "[1500.0, False, 2.0]"


def test_error_cell_extends_row_but_formatted_empty_cell_does_not():
    cells = '<c r="B1"><v>1</v></c><c r="D1" t="e"><v>#DIV/0!</v></c><c r="Z1" s="1"/>'
    assert read_single_row(cells) == [None, 1.0, None, None]


def test_positions_follow_tab_order_and_cell_references():
    sheets = [
        '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>',
        '<row r="1"><c r="A1" s="1"/></row>',
        "<row><c><v>4</v></c></row>",
    ]
    assert list(read_rows(build_workbook_from_xml(sheets))) == [
        (0, 2, [None] * 27 + [1.0, 2.0]),
        (0, 3, [3.0]),
        (2, 0, [4.0]),
    ]


@pytest.mark.parametrize(
    ("format_id", "code", "is_date"),
    [
        (14, None, True),
        (31, None, True),
        (57, None, True),
        (4, None, False),
        (164, "yyyy&quot;年&quot;m&quot;月&quot;", True),
        (164, "[$-804]d-mmm", True),
        (164, "[h]", True),
        (164, r"0.00;[Red]\-0.00", False),
        (164, r"0 &quot;days&quot; \m", False),
        (164, "General", False),
        (31, "0.0", False),
    ],
)
def test_detects_dates_from_number_format(format_id, code, is_date):
    custom_format = (
        f'<numFmt numFmtId="{format_id}" formatCode="{code}"/>' if code else ""
    )
    styles = f'<numFmts>{custom_format}</numFmts><cellXfs><xf/><xf numFmtId="{format_id}"/></cellXfs>'
    expected = datetime(2021, 1, 1, 12) if is_date else 44197.5
    assert read_single_row('<c s="1"><v>44197.5</v></c>', styles=styles) == [expected]


@pytest.mark.parametrize(
    ("options", "serial", "expected"),
    [
        ("", 44197.9999999, datetime(2021, 1, 2)),
        ("", 1, datetime(1900, 1, 1)),
        ("", 61, datetime(1900, 3, 1)),
        ("", 1e12, None),
        ('<workbookPr date1904="1"/>', 42735, datetime(2021, 1, 1)),
        ('<workbookPr date1904="true"/>', 1, datetime(1904, 1, 2)),
    ],
)
def test_converts_serials_in_1900_and_1904_date_systems(options, serial, expected):
    assert read_single_row(f'<c s="1"><v>{serial}</v></c>', options=options) == [
        expected
    ]


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"<html>not a workbook</html>",
        b"PK\x05\x06" + bytes(18),
        build_workbook_from_xml(["<row><c><v>1</v></c></row>"])[:-40],
        build_workbook_from_xml(["<row><c><v>1</v></row>"]),
        build_workbook_from_xml(['<row><c t="s"><v>9</v></c></row>']),
        build_workbook_from_xml(['<row><c r="ZZZZZZ1"><v>1</v></c></row>']),
    ],
    ids=[
        "empty",
        "web page",
        "bare zip",
        "cut off",
        "broken xml",
        "bad string",
        "bad column",
    ],
)
def test_corrupt_files_are_unreadable(content):
    with pytest.raises(UNREADABLE_FILE_ERRORS):
        list(read_rows(content))
