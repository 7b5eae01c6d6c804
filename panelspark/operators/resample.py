"""Resample irregular time series to month or quarter ends. Empty periods produce no rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.periods import period_end, shift_period_end
from panelspark.grains import GRAINS, ROW_KEY, Period
from panelspark.operators.columns import other_columns
from panelspark.operators.merge import first_by, has_complete_key

LATEST_FIRST = "-unix_date(source_date)"

_DATED_GRAINS = [spec for spec in GRAINS.values() if spec.period]


def resample_last(
    long_df: DataFrame,
    keys: Sequence[str],
    period: Period | Column,
    ties: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the latest row per key, indicator and period, using `ties` as tiebreaker columns.

    `period` is a period name or an expression for its end date. `obs_date` must be one of the
    keys and is set to the period end, with the original date kept as `source_date`. All rows must
    have a non-null value.
    """
    cell_key = [*keys, "indicator"]
    keep = other_columns(long_df, [*cell_key, "source_date"]) if keep is None else keep
    end_date = period if isinstance(period, Column) else period_end("obs_date", period)
    aligned_df = long_df.withColumn("source_date", F.col("obs_date")).withColumn(
        "obs_date", end_date
    )
    return first_by(
        aligned_df, cell_key, [F.expr(LATEST_FIRST), *ties], [*keep, "source_date"]
    )


def resample_last_cell(
    long_df: DataFrame, keys: Sequence[str], period: Period | Column
) -> DataFrame:
    """Keep one cell per key and period: the latest value of the indicator that sorts last.

    `n_lost` counts the other indicators dropped from the period. Rows with a null date belong to
    no period, so all their indicators are kept.
    """
    latest_df = resample_last(long_df, keys, period)
    last_cell = F.max_by(F.struct(*other_columns(latest_df, keys)), "indicator")
    return (
        latest_df.groupBy(*keys, F.when(F.isnull("obs_date"), F.col("indicator")))
        .agg(last_cell.alias("_last"), (F.count("*") - 1).alias("n_lost"))
        .select(*keys, "_last.*", "n_lost")
    )


def aligned_date() -> Column:
    """Return each row's period end date according to its grain, or null for static grains."""
    end_dates = [
        F.when(F.col("grain") == g.name, period_end("obs_date", g.period))
        for g in _DATED_GRAINS
    ]
    return F.coalesce(*end_dates)


def align_dataset(
    cells: DataFrame,
    mode: Literal["per_indicator", "last_cell"] = "per_indicator",
    within: Sequence[str] = (),
) -> DataFrame:
    """Resample stock series to month ends, and fund series and holdings to quarter ends.

    `mode` selects `resample_last` or `resample_last_cell`. Static grains pass through.
    No shuffle is needed if the input is partitioned by `within`, which must be determined by the
    key and its `aligned_date`. Those columns are dropped.
    """
    keys = [*within, *ROW_KEY]
    end_date = aligned_date()
    is_valid = has_complete_key() | ~F.col("grain").isin(
        *[spec.name for spec in _DATED_GRAINS]
    )
    valid_df = cells.drop("source_date", "n_lost").where(is_valid)
    if mode == "per_indicator":
        return resample_last(valid_df, keys, end_date).drop(*within)
    if mode == "last_cell":
        return resample_last_cell(valid_df, keys, end_date).drop(*within)
    raise ValueError(f"unknown alignment mode: {mode!r}")


def value_in_adjacent_period(
    value_col: str, series_keys: Sequence[str], period: Period, offset: Literal[-1, 1]
) -> Column:
    """Return the series' value in the previous or next period, or null if that period is missing.

    The table must have a `month_end` or `quarter_end` column and one row per series and period,
    so the window size is bounded by the number of calendar periods.
    """
    end_col = f"{period}_end"
    window = Window.partitionBy(*series_keys).orderBy(end_col)
    is_adjacent = F.lead(end_col, offset).over(window) == shift_period_end(
        end_col, period, offset
    )
    return F.when(is_adjacent, F.lead(value_col, offset).over(window))
