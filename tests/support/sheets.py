"""Synthetic sample sheets, one per layout."""

from datetime import date, datetime

FOOTER = ["数据来源：示例终端"]
JAN_28 = date(2021, 1, 28)
JAN_29 = date(2021, 1, 29)
FEB_1 = date(2021, 2, 1)
MAR_31 = date(2021, 3, 31)
JUN_30 = date(2021, 6, 30)
DEC_31 = date(2021, 12, 31)

SERIES_SHEET = [
    ["title"],
    [
        None,
        None,
        None,
        datetime(2021, 1, 28),
        datetime(2021, 1, 29, 15),
        datetime(2021, 2, 1),
    ],
    ["S1", "Alpha", "close", 10, 11, 12],
    ["S1", "Alpha", "volume", 500, None, 700],
    ["S2", "Beta", "close", "N/A", 20],
    [],
    FOOTER,
]
TAGGED_SHEET = [
    ["title"],
    [
        None,
        None,
        "r_x000D_[日期]2021-03-31 [单位]%",
        "r [日期]2021-06-30 [单位]%",
        "sector",
        "listed",
    ],
    ["skipped"] * 6,
    ["S1", "Alpha", 40.5, 41, "Banks", datetime(2001, 5, 10)],
    ["S2", "Beta", None, 12, "Energy"],
    FOOTER,
]
SUMMARY_SHEET = [
    ["title"],
    ["id", "name", "2021年一季", None, "2021年二季", None, "x", "y", "z"],
    [None, None, "return", "同类排名", "return", "同类排名"],
    ["F1", "Growth", 1.5, "15/200", -0.5, datetime(2000, 3, 1)],
    ["F2", "Income", 0.2, "80/200", None, "90/200", 1, 2, 3],
    FOOTER,
]
HOLDINGS_SHEET = [
    ["title"],
    ["代码", "name", "period", "stock", "stock name", "shares", "weight", "x", "y"],
    ["F1", "Growth", "2021年中报", "S1", "Alpha", 1000, 6.5, 1, 2],
    ["F1", "Growth", "2021年年报", "S2", "Beta", 300],
    ["F2", "Income", "2021年年报", None, None, 50, 1],
    FOOTER,
]

SAMPLE_EXPORTS = {
    "stock.prices.xlsx": [SERIES_SHEET],
    "stock.static_info.xlsx": [TAGGED_SHEET],
    "funds.value_indicator.xlsx": [SERIES_SHEET],
    "funds.static_info.xlsx": [TAGGED_SHEET],
    "funds.perf_summary.xlsx": [SUMMARY_SHEET],
    "funds.topn_stocks_detail.xlsx": [HOLDINGS_SHEET],
}


def replace_cell(
    grid: list[list], row_no: int, col_no: int, value: object
) -> list[list]:
    """Return a copy of the grid with one cell replaced."""
    updated_grid = [list(row) for row in grid]
    updated_grid[row_no][col_no] = value
    return updated_grid
