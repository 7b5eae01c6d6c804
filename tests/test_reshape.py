import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from panelspark.operators import reshape
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import make_cell, make_staged_df

CELLS_STRATEGY = st.dictionaries(
    st.tuples(
        st.sampled_from(["S1", "s1", ""]),
        st.sampled_from(["a.b", "c`d", "振幅 (%)", "e"]),
    ),
    st.floats(allow_nan=False, allow_infinity=False),
    min_size=1,
)


def make_long_df(spark, cells):
    rows = [
        {"stock_id": stock_id, "indicator": indicator, "num": num}
        for (stock_id, indicator), num in cells
    ]
    return make_staged_df(spark, "stock_obs", rows)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(CELLS_STRATEGY)
def test_pivot_unpivot_round_trip(spark, cells):
    wide_df = reshape.pivot_indicators(make_long_df(spark, cells.items()), ["stock_id"])
    assert wide_df.columns[1:] == sorted({name for _, name in cells})
    long_df = reshape.unpivot_indicators(wide_df, ["stock_id"])
    assert_same_rows(long_df, [(*key, make_cell(num)) for key, num in cells.items()])


def test_pivot_rejects_duplicate_keys_with_equal_values(spark):
    duplicates_df = make_long_df(spark, [(("S1", "close"), 1.0)] * 2)
    with pytest.raises(SparkRuntimeException, match="occurs twice"):
        reshape.pivot_indicators(duplicates_df, ["stock_id"]).collect()


def test_pivot_adds_suffix_to_colliding_column_names(spark):
    cells = [
        (("S1", name), float(i)) for i, name in enumerate(["PE", "pe", "stock_id"])
    ]
    (row,) = reshape.pivot_indicators(
        make_long_df(spark, cells), ["stock_id"]
    ).collect()
    assert row.asDict() == {"stock_id": "S1", "PE": 0, "pe__2": 1, "stock_id__2": 2}


def test_unpivot_preserves_types_and_drops_null_and_nan(spark):
    wide_df = spark.sql(
        "SELECT 'S1' id, 1 a, double(NULL) b, double('nan') c, '5' d, date'2001-05-10' e, false f"
    )
    expected = {"a": 1, "d": "5", "e": datetime(2001, 5, 10), "f": False}
    long_df = reshape.unpivot_indicators(wide_df, ["id"])
    assert to_tuples(long_df) == [
        ("S1", name, make_cell(value)) for name, value in expected.items()
    ]


def test_prunes_empty_columns_and_sorts_indicator_columns(spark):
    rows = [{"weight": 0.0, "market_value": math.nan}, {"shares": 1.0}]
    keys = ["stock_id", "fund_id"]
    wide_df = make_staged_df(spark, "holding_rows", rows).selectExpr(
        "weight as `w.x`", *keys, "locked_shares", "market_value", "shares as Z"
    )
    pruned_df = reshape.prune_empty_columns(wide_df, keys)
    assert reshape.sort_indicator_columns(pruned_df, keys).columns == [
        *keys,
        "Z",
        "w.x",
    ]


def test_rows_sort_by_code_point(spark, as_if_large):
    ids = ["b", "𠀀", "B", "～", "", "a ", "a"]
    df = make_staged_df(
        spark, "stock_obs", [{"stock_id": stock_id} for stock_id in ids]
    )
    assert to_tuples(reshape.sort_by_key(df, ["stock_id"]), ["stock_id"]) == sorted(
        zip(ids)
    )


def test_pivot_first_selects_first_non_null_value_per_indicator(spark):
    observations = [
        ("S1", "a.b", "late", 2.0),
        ("S1", "a.b", "early", 3.0),
        ("S1", "pe", "early", None),
        ("S1", "pe", "late", 4.0),
        ("S2", "PE", "late", 5.0),
        ("S3", "other", "early", 6.0),
        ("S4", "pe", "early", None),
    ]
    rows = [
        dict(zip(("stock_id", "indicator", "path", "num"), row)) for row in observations
    ]
    long_df = make_staged_df(spark, "stock_obs", rows)
    wide_df = reshape.pivot_first(long_df, ["stock_id"], ["a.b", "pe", "PE"], ["path"])
    assert wide_df.columns == ["stock_id", "a.b", "pe", "PE__2"]
    assert_same_rows(wide_df, [("S1", 3.0, 4.0, None), ("S2", None, None, 5.0)])
