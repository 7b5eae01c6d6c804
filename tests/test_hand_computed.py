"""Test queries against hand-computed results: ties, gaps, zeros, NaN, renames and redeliveries."""

from datetime import datetime, timedelta
from functools import partial
from math import log, sqrt

import pytest

from panelspark.queries import funds, ingest, merging, quality, snapshots, steps, stocks
from panelspark.sources.snapshots import open_snapshot
from tests.support import by_hand
from tests.support.by_hand import (
    APR,
    FEB,
    JAN,
    MAR,
    NAN,
    Q1,
    Q2,
    Q3,
    Q4,
    day,
    export_metadata,
    holding_row,
    nav_row,
    price_row,
    summary_row,
    tagged_row,
)
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.sheets import (
    FEB_1,
    FOOTER,
    HOLDINGS_SHEET,
    JAN_28,
    JAN_29,
    SERIES_SHEET,
    SUMMARY_SHEET,
    TAGGED_SHEET,
    replace_cell,
)
from tests.support.tables import make_cell, grids_to_sheet_rows

D1, D2, D3, D4, D5, D6 = [day(1, number) for number in (4, 5, 6, 7, 11, 12)]
PEER_RANK_LABEL = "同类排名"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: by_hand.run(
        query, spark, tmp_path / "tables", **tables
    )


@pytest.fixture
def output(tmp_path, monkeypatch) -> str:
    """Redirect query output to a temporary directory and return its path."""
    for module in (merging, quality):
        monkeypatch.setattr(module, "new_folder", lambda *_: str(tmp_path / "saved"))
    return str(tmp_path / "saved")


def test_month_end_stock_panel(run):
    rows = [
        price_row("S", D2, NAN),
        price_row("S", D2, 2.0),
        price_row("S", D2, 9.0, path="b"),
        price_row("S", D1, 1.0),
        price_row("S", D1, 0.0, "pe"),
        price_row("S", day(2, 1), 5.0, "PE"),
        price_row("S", day(3, 1), 3.0, stock_name="new"),
    ]
    result_df = run(merging.month_end_stock_panel, stock_obs=rows)
    expected = [("n", JAN, 2.0, 0.0, None), ("new", MAR, 3.0, None, None)]
    assert_same_rows(
        result_df.select("stock_name", "month_end", "close", "pe", "pb"), expected
    )


def test_filled_month_end_panel(run):
    rows = [
        price_row("S", D1, 1.0),
        price_row("S", D2, 2.0),
        price_row("S", day(2, 9), NAN),
    ]
    rows += [
        price_row("S", day(4, 2), 0.0, stock_name="new"),
        price_row("S", day(5, 2), None),
    ]
    assert_same_rows(
        run(merging.filled_month_end_panel, stock_obs=rows).drop(
            "stock_id", "indicator"
        ),
        [
            (JAN, 2.0, D2, 0),
            (FEB, 2.0, D2, 1),
            (MAR, 2.0, D2, 2),
            (APR, 0.0, day(4, 2), 0),
        ],
    )


def test_pivot_static_profiles(run):
    stock_row = partial(tagged_row, "stock")
    rows = [
        stock_row("S", "sector", "N/A"),
        stock_row("S", "sector", " Banks"),
        stock_row("S", "sector", "Oil"),
    ]
    rows += [stock_row("S", "employees", "+12.5"), stock_row("S", "marginable", False)]
    rows += [
        stock_row("T", "employees", "1e3"),
        stock_row("T", "employees", 7),
        stock_row("T", "Sector", "x"),
    ]
    result_df = run(
        merging.pivot_static_profiles,
        tagged_cells=[*rows, tagged_row("fund", "F", "sector", "x")],
    )
    assert_same_rows(
        result_df.select("stock_id", "employees", "marginable", "sector"),
        [("S", 12.5, False, " Banks"), ("T", None, None, None)],
    )


def test_infer_panel_schema(run):
    values = [
        ("a", 1),
        ("a", "2e3"),
        ("b", 1),
        ("b", "--"),
        ("c", True),
        ("d [x]2021-02-30", 1),
    ]
    result_df = run(
        merging.infer_panel_schema,
        stock_obs=[
            price_row("S", D1, 1.0, "pe"),
            price_row("S", D1, 1.0, "PE"),
            price_row("S", D1, NAN, "pb"),
        ],
        tagged_cells=[
            tagged_row("fund", "F", header, value) for header, value in values
        ],
        holding_rows=[
            holding_row("F", Q1, "S", weight=0.0),
            holding_row("F", "2021Q1", "S", shares=1.0),
        ],
    )
    expected = [
        ("stock_series", "PE", 1, "double", 1, True),
        ("stock_series", "pe", 2, "double", 1, True),
        ("fund_static", "a", 1, "double", 2, False),
        ("fund_static", "b", 2, "string", 2, False),
        ("fund_static", "c", 3, "boolean", 1, False),
        ("fund_holdings", "weight", 1, "double", 1, False),
    ]
    assert_same_rows(result_df, expected)


def test_snapshot_diff(run):
    runs = [
        {
            "snapshot_id": snapshot_id,
            "written_at": datetime(2023, 1, day_of_month),
            "finished": finished,
        }
        for snapshot_id, day_of_month, finished in [
            (9, 1, True),
            (1, 2, True),
            (2, 2, True),
            (3, 3, False),
        ]
    ]
    values_by_snapshot = {
        1: {"a": 5, "b": 5, "c": 5},
        2: {"a": 5, "b": "5", "d": 0},
        3: {"e": 1},
        9: {"f": 1},
    }
    key = {"grain": "stock_static", "stock_id": "S", "stock_name": "n"}
    cells = [
        key | {"snapshot_id": snapshot_id, "indicator": name, "cell": make_cell(value)}
        for snapshot_id, values in values_by_snapshot.items()
        for name, value in values.items()
    ]
    result_df = run(snapshots.snapshot_diff, snapshot_runs=runs, snapshot_cells=cells)
    expected = [
        ("b", "changed", 5.0, None, "5"),
        ("c", "removed", 5.0, None, None),
        ("d", "added", None, 0.0, None),
    ]
    assert_same_rows(
        result_df.select("indicator", "outcome", "old_num", "new_num", "new_text"),
        expected,
    )


OVERLAPPING_PRICES = [
    price_row("S", D1, 2.0, path="B"),
    price_row("S", D1, 9.0, path="B"),
    price_row("S", D1, 1.0, path="a"),
    price_row("S", D1, 2.0, path="c"),
    price_row("S", D2, NAN, path="B"),
    price_row("S", D2, 0.0, path="a"),
    price_row("S", D2, 0.0, path="c"),
]


def test_merge_conflicts(run):
    result_df = run(merging.merge_conflicts, stock_obs=OVERLAPPING_PRICES)
    assert to_tuples(result_df) == [
        ("S", "n", D1, "close", 3, 2, 1.0, 2.0, 2.0, "B", 1)
    ]


def test_export_contribution(run):
    assert_same_rows(
        run(merging.export_contribution, stock_obs=OVERLAPPING_PRICES),
        [
            ("B", 3, 1, 1, 0, 1, False),
            ("a", 2, 0, 1, 0, 1, False),
            ("c", 2, 0, 0, 2, 0, True),
        ],
    )


def test_merge_as_known_on(run):
    rows = [
        nav_row("F", D1, 1.0, **export_metadata(2022)),
        nav_row("F", D1, 2.0, **export_metadata(2023)),
        nav_row("F", D1, 9.0, **export_metadata(2023)),
        nav_row("F", D1, None, **export_metadata(2024)),
        nav_row("F", D1, 3.0, **export_metadata(2024, 7)),
        nav_row("F", D2, 4.0, **export_metadata(2022)),
        nav_row("F", D2, 4.0, **export_metadata(2025)),
        nav_row("F", D3, 5.0, **export_metadata(2025)),
    ]
    result_df = run(merging.merge_as_known_on, fund_obs=rows)
    expected = [(D1, 2.0, "2023-1", True), (D2, 4.0, "2022-1", False)]
    assert_same_rows(
        result_df.select("obs_date", "num", "path", "restated_later"), expected
    )


def test_value_revision_history(spark, run, output):
    reports = [
        (2021, 1.0),
        (2022, 1.0),
        (2022, 7.0),
        (2023, 2.0),
        (2024, NAN),
        (2025, 1.0),
    ]
    rows = [
        price_row("S", D1, num, stock_name=str(year), **export_metadata(year))
        for year, num in reports
    ]
    result_df = run(merging.value_revision_history, stock_obs=rows)
    v1_start, v2_start, v3_start = [datetime(year, 1, 1) for year in (2021, 2023, 2025)]
    expected = [
        (1, 1.0, v1_start, v2_start, 2),
        (2, 2.0, v2_start, v3_start, 1),
        (3, 1.0, v3_start, None, 1),
    ]
    for df in (result_df, spark.read.parquet(output)):
        assert_same_rows(df.drop("stock_id", "obs_date", "indicator"), expected)


def test_security_name_history(run):
    name_history = [("A", 2021), ("A", 2022), ("b", 2023), ("b ", 2023), (None, 2024)]
    result_df = run(
        merging.security_name_history,
        stock_obs=[
            price_row("X", None, None, stock_name=name, **export_metadata(year))
            for name, year in name_history
        ],
        fund_obs=[nav_row("X", D1, 1.0)],
    )
    year_exprs = ["year(first_seen)", "year(last_seen)"]
    assert_same_rows(
        result_df.selectExpr("entity_name", *year_exprs, "n_files", "is_current"),
        [
            ("A", 2021, 2022, 2, False),
            ("b", 2023, 2023, 1, True),
            ("b ", 2023, 2023, 1, False),
        ],
    )


MALFORMED_HEADER_FILES = {
    "stock.xlsx": [replace_cell(SERIES_SHEET, 1, 4, "soon")],
    "funds.static_info.xlsx": [replace_cell(TAGGED_SHEET, 1, 3, "r [日期]2021-06-31")],
    "funds.perf_summary.xlsx": [
        replace_cell(replace_cell(SUMMARY_SHEET, 1, 4, "2021Q2"), 3, 3, "9/0")
    ],
    "funds.topn_stocks_detail.xlsx": [HOLDINGS_SHEET, SERIES_SHEET],
}


def test_sheet_header_catalog(run):
    result_df = run(
        ingest.sheet_header_catalog,
        sheet_rows=grids_to_sheet_rows(MALFORMED_HEADER_FILES),
    )
    unparsed_columns = [("series", 4), ("tagged", 3), ("summary", 4), ("summary", 5)]
    expected = [
        ("series", 3, JAN_28, None, True),
        ("series", 5, FEB_1, None, True),
        ("tagged", 2, Q1, "r [单位]%", True),
        ("tagged", 4, None, "sector", True),
        ("tagged", 5, None, "listed", True),
        ("summary", 2, Q1, "return", True),
        ("summary", 3, Q1, PEER_RANK_LABEL, True),
        ("holdings", 5, None, "shares", True),
        ("holdings", 6, None, "weight", True),
        *[(*column, None, None, False) for column in unparsed_columns],
    ]
    assert_same_rows(
        result_df.select("layout", "col_no", "obs_date", "indicator", "understood"),
        expected,
    )


def test_sheet_row_accounting(run):
    result_df = run(
        ingest.sheet_row_accounting,
        sheet_rows=grids_to_sheet_rows(MALFORMED_HEADER_FILES),
    )
    expected = [
        ("stock_series", 5, 3, 1, 1, 0, 0),
        ("fund_tagged", 3, 2, 0, 1, 0, 0),
        ("fund_summary", 3, 1, 0, 1, 0, 1),
        ("fund_holdings", 4, 2, 0, 1, 1, 0),
    ]
    assert_same_rows(result_df.drop("path", "sheet_no"), expected)


def test_bind_header_skips_spacer_row_in_tagged_sheets(run):
    sheets = {
        "stock.xlsx": [SERIES_SHEET[:3]],
        "stock.static_info.xlsx": [[*TAGGED_SHEET[:3], TAGGED_SHEET[4]]],
    }
    result_df = run(steps.bind_header, sheet_rows=grids_to_sheet_rows(sheets))
    expected = [
        (2, obs_date, None, num, None)
        for obs_date, num in [(JAN_28, 10), (JAN_29, 11), (FEB_1, 12)]
    ]
    expected += [(3, Q2, "r [单位]%", 12, None), (3, None, "sector", None, "Energy")]
    assert_same_rows(
        result_df.select("row_no", "obs_date", "indicator", "num", "text"), expected
    )


def test_name_key_columns_supports_all_six_loaders(run):
    sheets = {
        "stock.xlsx": [SERIES_SHEET[:3]],
        "stock.static_info.xlsx": [TAGGED_SHEET[:4]],
        "funds.value_indicator.xlsx": [replace_cell(SERIES_SHEET[:3], 2, 0, 7)],
        "funds.static_info.xlsx": [[*TAGGED_SHEET[:3], FOOTER]],
        "funds.perf_summary.xlsx": [SUMMARY_SHEET[:4]],
        "funds.topn_stocks_detail.xlsx": [HOLDINGS_SHEET[:3]],
    }
    expected = [
        (None, None, "S1", "Alpha", "close", None),
        (None, None, "S1", "Alpha", None, None),
        (None, "Alpha", None, None, "close", None),
        (FOOTER[0], None, None, None, None, None),
        ("F1", "Growth", None, None, None, None),
        ("F1", "Growth", "S1", "Alpha", None, "2021年中报"),
    ]
    result_df = run(steps.name_key_columns, sheet_rows=grids_to_sheet_rows(sheets))
    assert_same_rows(result_df.drop("path", "sheet_no", "row_no"), expected)


def test_unpivot_dates_keeps_values_with_invalid_date_header(run):
    result_df = run(
        steps.unpivot_dates, sheet_rows=grids_to_sheet_rows(MALFORMED_HEADER_FILES)
    )
    expected = [
        ("S1", "close", JAN_28, 10, None),
        ("S1", "close", None, 11, "bad_date"),
        ("S1", "close", FEB_1, 12, None),
        ("S1", "volume", JAN_28, 500, None),
        ("S1", "volume", FEB_1, 700, None),
        ("S2", "close", None, 20, "bad_date"),
    ]
    assert_same_rows(
        result_df.select("stock_id", "indicator", "obs_date", "num", "date_fault"),
        expected,
    )


def test_unpivot_two_level_keeps_raw_cells_and_skips_undated_columns(run):
    result_df = run(
        steps.unpivot_two_level, sheet_rows=grids_to_sheet_rows(MALFORMED_HEADER_FILES)
    )
    expected = [
        ("S1", Q1, "r [单位]%", 40.5, None, None, None),
        ("S1", None, None, 41.0, None, None, "bad_tag"),
        ("S2", None, None, 12.0, None, None, "bad_tag"),
        ("F1", Q1, "return", 1.5, None, None, None),
        ("F1", Q1, PEER_RANK_LABEL, None, "9/0", None, None),
        ("F1", None, "return", -0.5, None, None, "bad_period"),
        ("F1", None, PEER_RANK_LABEL, None, None, datetime(2000, 3, 1), "bad_period"),
    ]
    columns = ["fund_id", "obs_date", "indicator", "num", "text", "ts", "date_fault"]
    assert_same_rows(result_df.select(*columns), expected)


def test_check_keys_across_sheets(run):
    rows = [
        price_row("S", D1, 1.0),
        price_row("S", D1, 1.0),
        price_row("S", D1, 0.0, "pe", sheet_no=2),
    ]
    rows += [price_row("S", D2, 1.0), price_row("S", D2, NAN, sheet_no=1)]
    rows += [
        price_row("S", D2, 1.0, path="b", sheet_no=1),
        price_row("S", D2, 1.0, stock_name="", sheet_no=1),
    ]
    result_df = run(quality.check_keys_across_sheets, stock_obs=rows)
    assert to_tuples(result_df, ["obs_date", "sheets", "n_cells"]) == [(D1, [0, 2], 3)]


def test_check_duplicate_cells(run):
    rows = [
        holding_row("F", Q2, "S", shares=1.0, weight=2.0),
        holding_row("F", "2021年中报", "S", shares=1.0),
    ]
    rows += [
        holding_row("F", Q2, "S", market_value=1.0, weight=NAN),
        holding_row("F", Q2, "S", weight=2, sheet_no=1),
    ]
    result_df = run(quality.check_duplicate_cells, holding_rows=rows)
    columns = ["obs_date", "indicator", "n_cells", "n_values", "n_labels", "row_nos"]
    assert to_tuples(result_df, columns) == [(Q2, "shares", 2, 1, 2, [0, 1])]


def test_indicator_profile(run):
    result_df = run(
        quality.indicator_profile,
        stock_obs=[
            price_row("S", D2, 0),
            price_row("S", D3, 2),
            price_row(None, None, 4),
            price_row("T", D1, NAN),
        ],
        fund_obs=[
            nav_row("F", D1, None),
            nav_row("F", D1, 3.0, "units"),
            nav_row("F", D1, 1.0, None),
        ],
    )
    expected = [
        ("close", 4, 1, 1, 1, D2, D3, 0.0, 4.0, 2.0, 2.0),
        ("nav", 1, 1, 0, 0, None, None, None, None, None, None),
        ("units", 1, 0, 0, 1, D1, D1, 3.0, 3.0, 3.0, None),
    ]
    coverage_columns = [
        "n_cells",
        "n_missing",
        "n_zero",
        "n_securities",
        "first_date",
        "last_date",
    ]
    assert_same_rows(
        result_df.select("indicator", *coverage_columns, "low", "high", "mean", "std"),
        expected,
    )


def test_series_gaps(run):
    rows = [price_row("T", obs_date, 0.0) for obs_date in (D1, D3, D4, D5)]
    rows += [
        price_row("S", D3, 1.0),
        price_row("S", D4, NAN),
        price_row("S", D6, 1.0, stock_name="new"),
    ]
    result_df = run(
        quality.series_gaps, stock_obs=[*rows, price_row("U", D2, 1.0, "pe")]
    )
    assert to_tuples(result_df, ["stock_id", "gap_start", "gap_end", "n_days"]) == [
        ("S", D4, D5, 2)
    ]


def test_value_outliers(run):
    nums = [0.0, 0.5, 8.0, 12.0, 200.0, -201.0]
    rows = [
        price_row("S", obs_date, num)
        for obs_date, num in zip((D1, D2, D3, D4, D5, D6), nums)
    ]
    rows += [
        price_row("S", D3, 1e6, path="b"),
        price_row("T", D1, 1.0),
        price_row("T", D2, 1e6),
    ]
    result_df = run(quality.value_outliers, stock_obs=rows)
    assert_same_rows(
        result_df.select("obs_date", "num", "typical", "n_readings", "direction"),
        [(D1, 0.0, 10.0, 6, "low"), (D6, -201.0, 10.0, 6, "high")],
    )


def test_unmatched_holdings(run):
    holdings = [holding_row("F", Q1, stock) for stock in "STU"] + [
        holding_row("F", Q2, "T"),
        holding_row("G", Q1, "T"),
    ]
    result_df = run(
        quality.unmatched_holdings,
        holding_rows=[*holdings, holding_row("F", "2021Q1", "V")],
        stock_obs=[
            price_row("S", D1, 0.0),
            price_row("T", D1, NAN),
            price_row("U", D1, 1.0),
        ],
        tagged_cells=[
            tagged_row("stock", *fields)
            for fields in zip("STU", ["sector"] * 3, ["x", "x", "NA"])
        ],
    )
    columns = [
        "stock_id",
        "has_prices",
        "has_sector",
        "n_positions",
        "n_funds",
        "last_period",
    ]
    expected = [("T", False, True, 3, 2, Q2), ("U", True, False, 1, 1, Q1)]
    assert_same_rows(result_df.select(*columns), expected)


def test_monthly_stock_returns(run):
    rows = [
        price_row("S", obs_date, num)
        for obs_date, num in [(D1, 5.0), (D2, 9.0), (D3, 4.0), (D4, 0.0)]
    ]
    rows += [
        price_row("S", D4, 7.0, path="b"),
        price_row("S", day(2, 1), 6.0),
        price_row("S", day(4, 1), 8.0),
    ]
    rows += [
        price_row("S", obs_date, 10.0, "volume", path=path)
        for obs_date in (D1, D4)
        for path in "ab"
    ]
    columns = [
        "first_close",
        "last_close",
        "low",
        "high",
        "n_days",
        "volume",
        "month_return",
    ]
    expected = [
        (JAN, 5.0, 4.0, 4.0, 9.0, 3, 20.0, None),
        (FEB, 6.0, 6.0, 6.0, 6.0, 1, None, 0.5),
        (APR, 8.0, 8.0, 8.0, 8.0, 1, None, None),
    ]
    result_df = run(stocks.monthly_stock_returns, stock_obs=rows)
    assert_same_rows(result_df.select("month_end", *columns), expected)


def test_rolling_volatility(run):
    rows = [
        price_row("S", D1 + timedelta(weeks=week), 1.0 + week % 2) for week in range(21)
    ]
    result_df = run(
        stocks.rolling_volatility,
        stock_obs=[*rows, price_row("S", D2, 0.0), price_row("R", D1, 9.0)],
    )
    series = to_tuples(
        result_df.sort("stock_id", "obs_date"),
        ["log_return", "mean_20", "volatility_20"],
    )
    assert series[:2] == [(None, None, None)] * 2 and len(series) == 22
    expected = [
        (-log(2), None, None),
        (log(2), 1.5, None),
        (-log(2), 1.5, log(2) * sqrt(20 / 19)),
    ]
    assert_same_rows(series[-3:], expected)


def test_cross_section_scores(run):
    rows = [
        price_row(stock, D2, num) for stock, num in zip("ABCD", [0.0, 0.0, 0.0, 4.0])
    ]
    rows += [
        price_row("A", D1, 99.0),
        price_row("A", FEB, 0.1),
        price_row("B", FEB, 0.1),
        price_row("A", MAR, 1.0),
    ]
    expected = [(stock, JAN, 4, 0.0, -0.5) for stock in "ABC"] + [
        ("D", JAN, 4, 1.0, 1.5)
    ]
    expected += [
        ("A", FEB, 2, 0.0, None),
        ("B", FEB, 2, 0.0, None),
        ("A", MAR, 1, None, None),
    ]
    result_df = run(stocks.cross_section_scores, stock_obs=rows)
    columns = ["stock_id", "month_end", "n_peers", "percentile", "z_score"]
    assert_same_rows(result_df.select(*columns), expected)


def test_valuation_quintile_returns(run):
    rows = [
        price_row(stock, D1, pb, "pb")
        for stock, pb in zip("ABCDEFG", [1, 1, 1, 1, 2, 3, 0])
    ]
    rows += [price_row(stock, D1, 10.0) for stock in "ABCDEF"] + [
        price_row("F", MAR, 20.0)
    ]
    rows += [
        price_row(stock, FEB, close)
        for stock, close in zip("ABCDE", [10, 20, 30, 100, 5])
    ]
    result_df = run(stocks.valuation_quintile_returns, stock_obs=rows)
    columns = [
        "month_end",
        "quintile",
        "n_stocks",
        "n_returns",
        "mean_return",
        "median_return",
    ]
    expected = [
        (JAN, 1, 4, 4, 3.0, 1.5),
        (JAN, 4, 1, 1, -0.5, -0.5),
        (JAN, 5, 1, 0, None, None),
    ]
    assert_same_rows(result_df.select(*columns), expected)


def test_indicator_correlations(run):
    values = {"a": [0, 1, 2, 8], "b": [1, NAN, 1, 4], "c": [None, 5, None, None]}
    rows = [
        price_row(stock, D1, num, name)
        for name, nums in values.items()
        for stock, num in zip("STUV", nums)
    ]
    assert_same_rows(
        run(stocks.indicator_correlations, stock_obs=rows),
        [("a", "b", 3, 14 / sqrt(208), sqrt(3) / 2), ("a", "c", 1, None, None)],
    )


def test_reconcile_fund_returns(run):
    returns = [(Q1, 0), (Q2, "--"), (Q2, 51), (Q2, 0), (Q3, 98.5), (Q4, 1)]
    result_df = run(
        funds.reconcile_fund_returns,
        summary_cells=[summary_row("F", quarter, value) for quarter, value in returns],
        fund_obs=[
            nav_row("F", *obs) for obs in [(D1, 1), (Q1, 2), (APR, 3), (Q2, 0), (Q3, 6)]
        ],
    )
    expected = [
        (Q1, 0.0, None, "unchecked"),
        (Q2, 51.0, 50.0, "match"),
        (Q3, 98.5, 100.0, "mismatch"),
        (Q4, 1.0, None, "unchecked"),
    ]
    assert_same_rows(
        result_df.select("quarter_end", "reported", "implied", "status"), expected
    )


def test_fund_drawdowns(run):
    navs_by_fund = {"F": [4, 4, 2, 4, 8, 4], "G": [1, 0, 1, 2], "H": [4, 3]}
    dates = (D1, D2, D3, D4, D5, D6)
    rows = [
        nav_row(fund, *obs)
        for fund, navs in navs_by_fund.items()
        for obs in zip(dates, navs)
    ]
    columns = [
        "n_readings",
        "max_drawdown",
        "peak_date",
        "trough_date",
        "recovery_date",
    ]
    assert_same_rows(
        run(funds.fund_drawdowns, fund_obs=rows).select(*columns),
        [(6, 0.5, D1, D3, D4), (3, 0.0, None, None, None), (2, 0.25, D1, D2, None)],
    )


def test_peer_rank_transitions(run):
    ranks_by_fund = {
        "F": ["1/4", "2/4"],
        "G": ["-1/4", "1/2"],
        "H": [datetime(2000, 3, 1), "4/4"],
    }
    rows = [
        summary_row("F", Q2, "5/4", PEER_RANK_LABEL),
        summary_row("F", Q4, "1/4", PEER_RANK_LABEL),
    ]
    rows += [
        summary_row(f, q, rank, PEER_RANK_LABEL)
        for f, ranks in ranks_by_fund.items()
        for q, rank in zip((Q1, Q2), ranks)
    ]
    result_df = run(
        funds.peer_rank_transitions,
        summary_cells=[*rows, summary_row("G", Q2, "3/4", PEER_RANK_LABEL)],
    )
    columns = ["quarter_end", "from_quartile", "to_quartile", "n_funds", "share"]
    assert_same_rows(
        result_df.select(*columns), [(Q2, 1, 2, 2, 2 / 3), (Q2, 1, 4, 1, 1 / 3)]
    )


def test_top_funds_by_type(run):
    bond_funds = "aBCDEFGHIJKL"
    result_df = run(
        funds.top_funds_by_type,
        summary_cells=[
            summary_row("L", Q1, 2),
            *[summary_row(fund, Q1, 1) for fund in f"{bond_funds}Z"],
        ],
        tagged_cells=[
            tagged_row("fund", fund, "fund_type", "bond") for fund in bond_funds
        ],
    )
    expected = [
        ("bond", rank, fund, 12) for rank, fund in enumerate("LBCDEFGHIJ", start=1)
    ]
    columns = ["fund_type", "place", "fund_id", "n_peers"]
    assert_same_rows(result_df.select(*columns), [*expected, (None, 1, "Z", 1)])


def test_fund_quarter_panel(run):
    result_df = run(
        funds.fund_quarter_panel,
        fund_obs=[
            nav_row("F", D1, 1.0),
            nav_row("F", FEB, 0.0),
            nav_row("F", D1, 7.0, "net_assets"),
        ],
        summary_cells=[
            summary_row("F", Q1, 3),
            summary_row("G", Q2, "1/4", PEER_RANK_LABEL),
            summary_row("G", Q3, "--"),
        ],
        holding_rows=[
            holding_row("F", Q2, "S", weight=2),
            holding_row("F", Q2, "S", weight=9),
            holding_row("F", Q2, "T"),
        ],
        tagged_cells=[tagged_row("fund", fund, "fund_type", "bond") for fund in "FH"],
    )
    columns = [
        "fund_type",
        "nav",
        "net_assets",
        "fund_return",
        "peer_rank",
        "n_positions",
    ]
    expected = [
        ("F", Q1, "bond", 0.0, 7.0, 3.0, None, 0, None),
        ("F", Q2, "bond", None, None, None, None, 2, 2.0),
        ("G", Q2, None, None, None, None, 0.25, 0, None),
    ]
    assert_same_rows(
        result_df.select("fund_id", "quarter_end", *columns, "total_weight"), expected
    )


def test_fit_fund_market_betas(run):
    # S alternates between returns of 3 and -0.75 and T is flat, so market returns are 1.5 and -0.375.
    months = [day(month, 9) for month in range(1, 8)]
    price_rows = [
        price_row(stock, obs_date, growth_factor ** (i % 2))
        for i, obs_date in enumerate(months)
        for stock, growth_factor in zip("ST", (4, 1))
    ]
    navs_by_fund = {
        "F": [1, 5, 6.25, 31.25, 39.0625, 195.3125, 244.140625],
        "G": [2] * 7,
        "H": [1, 2] * 3,
    }
    nav_rows = [
        nav_row(fund, *obs)
        for fund, navs in navs_by_fund.items()
        for obs in zip(months, navs)
    ]
    result_df = run(
        funds.fit_fund_market_betas, fund_obs=nav_rows, stock_obs=price_rows
    )
    columns = ["fund_id", "n_months", "alpha", "beta", "r_squared"]
    assert_same_rows(
        result_df.select(*columns), [("F", 6, 1.0, 2.0, 1.0), ("G", 6, 0.0, 0.0, None)]
    )


def test_value_holdings_as_of(run):
    holdings = [
        holding_row("F", Q1, "S", shares=NAN),
        holding_row("F", Q1, "S", shares=3.0),
        holding_row("F", Q4, "S"),
    ]
    result_df = run(
        funds.value_holdings_as_of,
        holding_rows=[
            *holdings,
            holding_row("F", Q1, "T", shares=1.0),
            holding_row("F", Q2, "T", shares=1.0),
        ],
        stock_obs=[
            price_row("S", D1, 2),
            price_row("S", Q1, 0),
            price_row("S", APR, 5),
            price_row("T", Q2, 7),
        ],
    )
    expected = [
        ("S", Q1, 2.0, D1, 6.0),
        ("S", Q4, 5.0, APR, None),
        ("T", Q1, None, None, None),
        ("T", Q2, 7.0, Q2, 7.0),
    ]
    assert_same_rows(
        result_df.select("stock_id", "quarter_end", "close", "price_date", "worth"),
        expected,
    )


def test_fund_sector_exposure(run):
    weights = zip("STUV", [1.0, 2.0, 1.0, None])
    sectors = zip("SSTV", ["Banks", "Oil", "Banks", "Oil"])
    result_df = run(
        funds.fund_sector_exposure,
        holding_rows=[
            *[holding_row("F", Q1, stock, weight=weight) for stock, weight in weights],
            holding_row("G", Q1, "S", weight=0),
        ],
        tagged_cells=[
            tagged_row("stock", stock, "sector", sector) for stock, sector in sectors
        ],
    )
    expected = [
        ("F", "Banks", 2, 3.0, 0.75),
        ("F", None, 1, 1.0, 0.25),
        ("F", "Oil", 1, None, None),
        ("G", "Banks", 1, 0.0, None),
    ]
    assert_same_rows(
        result_df.select("fund_id", "sector", "n_positions", "weight", "share"),
        expected,
    )


def test_holdings_changes(run):
    rows = [
        holding_row("F", Q1, stock, shares=shares)
        for stock, shares in zip("ABCDE", [1, 2, 3, None, 5])
    ]
    rows += [
        holding_row("F", Q2, stock, shares=shares)
        for stock, shares in zip("ABCDG", [2, 0, 3, 4, 6])
    ]
    result_df = run(
        funds.holdings_changes,
        holding_rows=[*rows, holding_row("F", Q4, "A", shares=9)],
    )
    expected = [
        ("A", 1.0, 2.0, "increased"),
        ("B", 2.0, 0.0, "decreased"),
        ("C", 3.0, 3.0, "unchanged"),
        ("D", None, 4.0, "unknown"),
        ("E", 5.0, None, "exited"),
        ("G", None, 6.0, "entered"),
    ]
    assert_same_rows(
        result_df.select("stock_id", "shares_before", "shares_after", "move"), expected
    )


def test_stock_fund_ownership(run):
    positions = [
        ("f", "S", 2),
        ("G", "S", 2),
        ("f", "T", 1),
        ("G", "T", NAN),
        ("H", "U", None),
    ]
    rows = [
        holding_row(fund, Q1, stock, shares=shares) for fund, stock, shares in positions
    ]
    result_df = run(funds.stock_fund_ownership, holding_rows=rows)
    columns = [
        "stock_id",
        "n_funds",
        "fund_share",
        "total_shares",
        "top_fund_id",
        "crowding_rank",
    ]
    assert_same_rows(
        result_df.select(*columns),
        [
            ("S", 2, 2 / 3, 4.0, "G", 1),
            ("T", 2, 2 / 3, 1.0, "f", 1),
            ("U", 1, 1 / 3, None, None, 3),
        ],
    )


UNCONVERTIBLE_ROWS = {
    "tagged_cells": [
        tagged_row("stock", "S", "x [d]2021-02-30", 1),
        tagged_row("stock", "S", "y", "2"),
    ],
    "summary_cells": [
        summary_row("F", Q1, rank, PEER_RANK_LABEL)
        for rank in ("1/4", 0.5, "a/b", "1/0", "5/4")
    ],
    "holding_rows": [
        holding_row("F", Q1, "S", weight=2.0),
        holding_row("F", "2021Q1", "S", weight=3.0),
    ],
}
EXPECTED_PROBLEMS = [
    ("tagged_cells", 0, "bad_tag", "x [d]2021-02-30"),
    ("summary_cells", 1, "rank_kind", "0.5"),
    ("summary_cells", 2, "rank_form", "a/b"),
    ("summary_cells", 3, "rank_zero", "1/0"),
    ("summary_cells", 4, "rank_above_one", "5/4"),
    ("holding_rows", 1, "bad_period", "2021Q1"),
]
PROBLEM_COLUMNS = ("source_table", "row_no", "problem", "raw_value")


def test_check_conversions_counts_and_writes_invalid_rows(spark, run, output):
    result_df = run(quality.check_conversions, **UNCONVERTIBLE_ROWS)
    counts_df = result_df.select("source_table", "first_row_no", "problem", "n_rows")
    assert_same_rows(counts_df, [(*problem[:3], 1) for problem in EXPECTED_PROBLEMS])
    assert_same_rows(
        spark.read.parquet(output).select(*PROBLEM_COLUMNS), EXPECTED_PROBLEMS
    )


def test_consolidate_dataset_writes_typed_tables_and_quarantine(spark, run, output):
    run(
        merging.consolidate_dataset,
        stock_obs=OVERLAPPING_PRICES,
        fund_obs=[],
        **UNCONVERTIBLE_ROWS,
    )
    snapshot = open_snapshot(spark, output)
    assert {grain: to_tuples(snapshot.panel(grain)) for grain in snapshot.tables} == {
        "stock_series": [("S", "n", D1, 2.0), ("S", "n", D2, 0.0)],
        "stock_static": [("S", "n", 2.0)],
        "fund_series": [("F", "n", Q1, 0.25)],
        "fund_holdings": [("F", "n", Q1, "S", "n", 2.0)],
    }
    assert_same_rows(
        snapshot.report("quarantine").select(*PROBLEM_COLUMNS), EXPECTED_PROBLEMS
    )


def test_unpivot_holdings_quarantines_rows_with_invalid_period(spark, run, output):
    result_df = run(merging.unpivot_holdings, **UNCONVERTIBLE_ROWS)
    assert to_tuples(result_df, ["obs_date", "indicator", "num"]) == [
        (Q1, "weight", 2.0)
    ]
    quarantined_rows = to_tuples(
        spark.read.parquet(output), ["period_label", "weight", "problem"]
    )
    assert quarantined_rows == [("2021Q1", 3.0, "bad_period")]


def test_pivot_stock_panel_writes_rows_sorted_by_key(spark, run, output):
    run(
        merging.pivot_stock_panel,
        stock_obs=[*OVERLAPPING_PRICES, price_row("R", D3, 5.0, "pe")],
    )
    saved_rows = to_tuples(
        spark.read.parquet(output), ["row_index", "obs_date", "close", "pe"]
    )
    assert saved_rows == [(1, D3, None, 5.0), (2, D1, 2.0, None), (3, D2, 0.0, None)]
