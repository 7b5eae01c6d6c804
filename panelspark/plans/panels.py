"""Predefined stock panels with fixed schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.cells import PLAIN_NUMBER_PATTERN, as_number
from panelspark.grains import SOURCE_ORDER, STOCK_SERIES, STOCK_STATIC
from panelspark.operators.merge import merge_first_non_null
from panelspark.operators.ranking import number_rows
from panelspark.operators.resample import resample_last
from panelspark.operators.reshape import pivot_first, pivot_indicators
from panelspark.plans.staged import (
    MAIN_INDICATORS,
    filter_indicators,
    get_period_end_values,
    filter_valid_observations,
)


def month_end_stock_panel(
    stock_obs: DataFrame, indicators: Sequence[str] = MAIN_INDICATORS
) -> DataFrame:
    """Return each stock's latest merged values per month, pivoted to one column per indicator."""
    valid_obs = filter_valid_observations(
        filter_indicators(stock_obs, indicators), STOCK_SERIES
    )
    latest = resample_last(
        valid_obs, STOCK_SERIES.keys, "month", ties=SOURCE_ORDER, keep=["num"]
    )
    panel = pivot_indicators(latest, STOCK_SERIES.keys, indicators)
    return panel.withColumnRenamed("obs_date", "month_end")


def daily_stock_panel(
    stock_obs: DataFrame, indicators: Sequence[str] = MAIN_INDICATORS
) -> DataFrame:
    """Pivot merged daily values to one column per indicator, sorted by key with a `row_index`."""
    valid_obs = filter_valid_observations(
        filter_indicators(stock_obs, indicators), STOCK_SERIES
    )
    panel = pivot_first(valid_obs, STOCK_SERIES.keys, indicators, SOURCE_ORDER)
    return number_rows(panel, STOCK_SERIES.keys)


def static_stock_profiles(tagged_cells: DataFrame) -> DataFrame:
    """Build one typed profile per stock. A merged value of the wrong type becomes null."""
    typed_cols = {
        "business": F.col("business.text"),
        "employees": as_number(F.col("employees"), PLAIN_NUMBER_PATTERN),
        "listed": F.col("listed.ts"),
        "marginable": F.col("marginable.flag"),
        "sector": F.col("sector.text"),
    }
    cells = tagged_cells.where(F.col("entity_type") == "stock").withColumnsRenamed(
        {"entity_id": "stock_id", "entity_name": "stock_name", "heading": "indicator"}
    )
    merged = merge_first_non_null(
        filter_indicators(cells, list(typed_cols)), STOCK_STATIC.keys, "cell"
    )
    return pivot_indicators(
        merged, STOCK_STATIC.keys, list(typed_cols), "cell"
    ).withColumns(typed_cols)


def filled_month_end_panel(stock_obs: DataFrame) -> DataFrame:
    """Return a row for every month in each series' date range, forward-filling missing months."""
    values = get_period_end_values(stock_obs, "stock_id", "month")
    series_window = Window.partitionBy("stock_id", "indicator").orderBy("month_end")
    months_to_next = F.months_between(
        F.lead("month_end").over(series_window), "month_end"
    ).cast("int")
    return (
        values.withColumn("n_months", F.coalesce(months_to_next, F.lit(1)))
        .withColumn("months_stale", F.explode(F.expr("sequence(0, n_months - 1)")))
        .withColumn("month_end", F.last_day(F.add_months("month_end", "months_stale")))
        .select(
            "stock_id", "indicator", "month_end", "num", "source_date", "months_stale"
        )
    )
