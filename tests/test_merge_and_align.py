import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.grains import FUND_STATIC, STOCK_SERIES
from panelspark.operators.cleaning import count_source_cells
from panelspark.operators.merge import merge_first_non_null, union_by_grain
from panelspark.operators.resample import align_dataset
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.sheets import FEB_1, JAN_28, JAN_29, MAR_31
from tests.support.tables import make_cell, make_staged_df

OBSERVATIONS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "path": st.sampled_from(["a", "B", "补"]),
            "stock_id": st.sampled_from(["S1", "S2", None]),
            "indicator": st.sampled_from(["pe", "PE", None]),
            "num": st.sampled_from([0.0, 1.0, 2.0, math.nan, None]),
        }
    ),
    min_size=20,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(OBSERVATIONS_STRATEGY, st.integers(1, 5))
def test_merge_keeps_first_value_in_source_order_for_any_partitioning(
    spark, observations, num_partitions
):
    expected = {}
    for obs in sorted(observations, key=lambda obs: obs["path"]):
        if None not in obs.values() and not math.isnan(obs["num"]):
            expected.setdefault((obs["stock_id"], obs["indicator"]), obs["num"])
    df = make_staged_df(spark, "stock_obs", observations)
    merged_df = merge_first_non_null(
        df.union(df).repartition(num_partitions), ["stock_id"]
    )
    assert_same_rows(merged_df, [(*key, num) for key, num in expected.items()])


def test_union_by_grain_uses_common_long_schema(spark):
    profile_df = spark.sql(
        "SELECT 'F1' fund_id, 'Growth' fund_name, 'fee' indicator, 1.5D num"
    )
    union_df = union_by_grain([(STOCK_SERIES, None), (FUND_STATIC, profile_df)])
    assert to_tuples(union_df) == [
        ("fund_static", "F1", "Growth", None, None, None, "fee", 1.5)
    ]


def test_counts_distinct_source_cells_across_full_column_range(spark):
    rows = [
        {"row_no": 2, "col_no": col_no}
        for col_no in [0, 0, 63, 63, 64, 127, 128, 16_383]
    ]
    assert to_tuples(
        count_source_cells(make_staged_df(spark, "stock_obs", rows), ["path"])
    ) == [("a.xlsx", 6)]


@pytest.fixture(scope="module")
def dataset(spark):
    stock = {"stock_id": "S1", "stock_name": "A"}
    fund = {"fund_id": "F1", "fund_name": "G"}
    cells = [
        ("stock_series", stock, JAN_28, "close", 10),
        ("stock_series", stock, JAN_29, "close", 11),
        ("stock_series", stock, JAN_28, "volume", 500),
        ("stock_series", stock, FEB_1, "close", 12),
        ("stock_series", {"stock_id": "S2"}, FEB_1, "close", 1),
        ("fund_series", fund, JAN_28, "nav", 1),
        ("fund_series", fund, FEB_1, "nav", 2),
        ("fund_holdings", fund | stock, JAN_29, "shares", 3),
        ("stock_static", stock, None, "employees", 4),
        ("stock_static", stock, None, "age", 5),
    ]
    rows = [
        {
            "grain": grain,
            **keys,
            "obs_date": obs_date,
            "indicator": indicator,
            "cell": make_cell(value),
        }
        for grain, keys, obs_date, indicator, value in cells
    ]
    return make_staged_df(spark, "snapshot_cells", rows).drop("snapshot_id")


EXPECTED_ALIGNED_ROWS = [
    ("stock_series", date(2021, 1, 31), "close", 11.0),
    ("stock_series", date(2021, 1, 31), "volume", 500.0),
    ("stock_series", date(2021, 2, 28), "close", 12.0),
    ("fund_series", MAR_31, "nav", 2.0),
    ("fund_holdings", MAR_31, "shares", 3.0),
    ("stock_static", None, "employees", 4.0),
    ("stock_static", None, "age", 5.0),
]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("per_indicator", EXPECTED_ALIGNED_ROWS),
        ("last_cell", EXPECTED_ALIGNED_ROWS[1:]),
    ],
)
def test_align_dataset_resamples_to_period_end_and_is_idempotent(
    dataset, mode, expected
):
    aligned_df = align_dataset(dataset, mode)
    for df in (aligned_df, align_dataset(aligned_df, mode)):
        assert_same_rows(
            df.select("grain", "obs_date", "indicator", "cell.num"), expected
        )


def test_align_dataset_rejects_unknown_mode(dataset):
    with pytest.raises(ValueError, match="unknown alignment mode"):
        align_dataset(dataset, "mean")
