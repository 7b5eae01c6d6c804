import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from panelspark.functions import cells, ranks
from panelspark.operators import normalize
from panelspark.operators.checks import check_conversions
from tests.support.compare import to_tuples
from tests.support.sheets import DEC_31, JUN_30, MAR_31
from tests.support.tables import make_cell, make_staged_df


def evaluate_on_cells(spark, values, column_fn):
    df = make_staged_df(
        spark, "summary_cells", [{"cell": make_cell(value)} for value in values]
    )
    return [
        result
        for (result,) in to_tuples(df.select(column_fn(F.col("cell")).alias("result")))
    ]


def test_headings_split_into_indicator_and_date(spark):
    undated = [
        "上市日期",
        "ROE [报告期]2020年年报",
        "x[日期]2021-03-31",
        "x [日期] 2021-03-31",
        "x [日期]2021-3-31",
        "x [a][b]2021-03-31",
        "x []2021-03-31",
        "x [日期]２０２１-03-31",
    ]
    invalid = [
        None,
        "x [日期]2021-02-30",
        "x [日期]2021-03-31.1",
        "x [日期]2021-03-31T10",
        "x [日期]0000-01-01",
        "x [起始]2021-13-01 [截止]2021-03-31",
    ]
    expected = {
        "持股比例_x000D_[交易日期]2021-03-31_x000D_\n[单位]%": (
            "持股比例 [单位]%",
            MAR_31,
        ),
        "均价　[起始]2021-01-01\xa0[截止]2021-03-31": ("均价", MAR_31),
        " \t[日期]2021-03-31 ": ("", MAR_31),
        **{heading: (heading, None) for heading in undated},
        **dict.fromkeys(invalid, (None, None)),
    }
    df = make_staged_df(
        spark, "tagged_cells", [{"heading": heading} for heading in expected]
    )
    parsed_rows = normalize.split_tagged_labels(df).collect()
    assert {
        row.heading: (row.indicator, row.obs_date) for row in parsed_rows
    } == expected


def test_report_periods_resolve_to_end_dates(spark):
    expected = {
        **dict.fromkeys(["2021年一季", "2021年一季报"], MAR_31),
        **dict.fromkeys(["2021年二季度", "2021年中报", "2021年二季/中报"], JUN_30),
        "2021年三季报\n": date(2021, 9, 30),
        **dict.fromkeys(["2021年四季报", "2021年年报(更正)"], DEC_31),
        **dict.fromkeys(
            ["2021年报", "2021年半年报", "2021年第一季度", "2021Q1", " 2021年一季"]
        ),
        **dict.fromkeys(["2021年中报/二季", "2021年年报快报", "0000年一季", "", None]),
    }
    df = make_staged_df(
        spark, "summary_cells", [{"period_label": label} for label in expected]
    )
    resolved_df = normalize.resolve_report_periods(df)
    assert dict(to_tuples(resolved_df, ["period_label", "obs_date"])) == expected


def test_ranks_parse_to_ratios(spark):
    expected = {
        "15/200": 0.075,
        "7/7": 1.0,
        " 3 / 4.0 ": 0.75,
        "-1/4": -0.25,
        datetime(2000, 3, 1): 0.0015,
        datetime(2021, 3, 15): 3 / 15 / 2021,
    }
    assert evaluate_on_cells(spark, expected, ranks.parse_rank_ratio) == pytest.approx(
        list(expected.values())
    )


def test_invalid_ranks_return_null_ratio_and_error_reason(spark):
    expected = {
        "5/4": "rank_above_one",
        "1/0": "rank_zero",
        **dict.fromkeys(["1/2/3", "1／2", "--", "1/2\n"], "rank_form"),
        **dict.fromkeys([0.5, True], "rank_kind"),
    }
    assert evaluate_on_cells(spark, expected, ranks.parse_rank_ratio) == [None] * len(
        expected
    )
    assert evaluate_on_cells(spark, expected, ranks.get_invalid_rank_reason) == list(
        expected.values()
    )


def test_conversion_check_flags_failures_and_values_above_upper_bound(spark):
    df = make_staged_df(
        spark, "tagged_cells", [{"heading": h} for h in ["1/2", "5/4", "x", None]]
    )
    converted_df = normalize.rank_text_to_ratio(df, "heading")
    assert to_tuples(
        check_conversions(converted_df, "heading", "ratio"), ["heading"]
    ) == [("x",)]
    violations_df = check_conversions(converted_df, "heading", "ratio", upper=1)
    assert to_tuples(violations_df, ["heading"]) == [("5/4",), ("x",)]


def test_detects_missing_cells(spark):
    missing = [None, {}, math.nan, "", "N/A", "#N/A N/A", "null"]
    present = [0.0, False, "--", " ", "Null", " N/A", datetime(1970, 1, 1)]
    expected = [False] * len(missing) + [True] * len(present)
    assert evaluate_on_cells(spark, missing + present, cells.is_present) == expected


def test_as_number_parses_only_strictly_numeric_text(spark):
    expected = {"+12": 12.0, "-1.5e2": -150.0, 3.0: 3.0}
    expected |= dict.fromkeys(
        [" 12", "12\n", "1,200", "１２", "Infinity", "1d", "--", True]
    )
    assert evaluate_on_cells(spark, expected, cells.as_number) == list(
        expected.values()
    )


def test_dates_snap_to_period_ends(spark):
    expected = [
        (date(2020, 2, 10), date(2020, 2, 29), date(2020, 3, 31)),
        (MAR_31, MAR_31, MAR_31),
        (date(2021, 10, 1), date(2021, 10, 31), DEC_31),
        (None, None, None),
    ]
    df = make_staged_df(
        spark, "fund_obs", [{"obs_date": obs_date} for obs_date, _, _ in expected]
    )
    snapped_df = normalize.snap_to_quarter_end(
        normalize.snap_to_month_end(df, into="m"), into="q"
    )
    assert to_tuples(snapped_df, ["obs_date", "m", "q"]) == expected
