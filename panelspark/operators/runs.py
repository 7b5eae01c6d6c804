"""Run-length encoding for ordered series of any length."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.columns import other_columns
from panelspark.operators.joins import (
    Lookup,
    find_hot_keys,
    join_lookup,
    get_rows_per_task,
)
from panelspark.operators.ranking import number_rows
from panelspark.workspace import materialize


def run_length_encode(
    df: DataFrame,
    series: Sequence[str],
    time: str,
    value_column: str,
    max_series_length: int | None = None,
    prepartitioned: bool = False,
) -> DataFrame:
    """Collapse consecutive equal values in each series into one row per run.

    Each run has a 1-based `run_no`, the value, `start`, `end` (the next run's start) and `length`.
    `time` must be unique within a series. Most series use a window, but those too long for one task
    (hot keys) are distributed across tasks. Hot key detection is skipped if `max_series_length`
    fits in one task, or if the input is `prepartitioned` with each series in a single partition.
    """
    if prepartitioned or (
        max_series_length is not None and max_series_length <= get_rows_per_task(df)
    ):
        return _build_runs(df, series, time, value_column, _add_neighbours_by_window)
    df = materialize(df)
    hot_keys = Lookup.of_stored(find_hot_keys(df, series).select(*series))
    regular_df, skewed_df = (
        join_lookup(df, hot_keys, series, [time], how)
        for how in ("left_anti", "left_semi")
    )
    return _build_runs(
        regular_df, series, time, value_column, _add_neighbours_by_window
    ).union(_build_runs(skewed_df, series, time, value_column, _add_neighbours_by_join))


def _build_runs(
    df: DataFrame,
    series: Sequence[str],
    time: str,
    value_column: str,
    add_neighbours: Callable,
) -> DataFrame:
    run_starts_df = (
        add_neighbours(df, series, time, step=-1)
        .where(
            F.isnull("neighbour")
            | ~F.col(value_column).eqNullSafe(F.col("neighbour")[value_column])
        )
        .selectExpr(
            *series,
            value_column,
            f"{time} as start",
            "position as first",
            "n_rows + 1 as beyond",
        )
    )
    return add_neighbours(run_starts_df, series, "start", step=1).selectExpr(
        *series,
        "position as run_no",
        value_column,
        "start",
        "neighbour.start as end",
        "coalesce(neighbour.first, beyond) - first as length",
    )


def _add_neighbours_by_window(
    df: DataFrame, series: Sequence[str], time: str, step: int
) -> DataFrame:
    """Add `position` (row number), `n_rows` (series length) and `neighbour` (row at offset `step`)."""
    time_window = Window.partitionBy(*series).orderBy(time)
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.row_number().over(time_window),
            "n_rows": F.count("*").over(unbounded_window),
            "neighbour": F.lead(F.struct(*other_columns(df, series)), step).over(
                time_window
            ),
        }
    )


def _add_neighbours_by_join(
    df: DataFrame, series: Sequence[str], time: str, step: int
) -> DataFrame:
    """Add `position`, `n_rows` and `neighbour` via a self-join, for series too long for a window."""
    numbered_df = number_rows(df, [*series, time])
    row_index = F.col("row_index")
    neighbour = F.struct(*other_columns(df, series)).alias("neighbour")
    neighbours_df = numbered_df.select(
        *series, (row_index - step).alias("row_index"), neighbour
    )
    series_stats_df = numbered_df.groupBy(*series).agg(
        F.min(row_index).alias("base"), F.count("*").alias("n_rows")
    )
    with_stats_df = join_lookup(numbered_df, series_stats_df, series, ["row_index"])
    joined_df = with_stats_df.join(
        neighbours_df.hint("merge"), [*series, "row_index"], "left"
    )
    return joined_df.withColumn("position", row_index - F.col("base") + 1)
