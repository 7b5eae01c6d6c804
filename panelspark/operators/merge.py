"""Union tables and deduplicate overlapping sources at the cell level."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.grains import CELL_KEY, GRAINS, KEY_TYPES, SOURCE_ORDER, Grain
from panelspark.operators.blocks import (
    BLOCK,
    BlockedRows,
    PreAggregation,
    repartition_by_series,
)
from panelspark.operators.cleaning import drop_null_observations
from panelspark.operators.columns import all_not_null, other_columns


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keep: Sequence[str] | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the `keep` columns (default: all) of the first row per key, sorted by `order_by`.

    Implemented as an aggregation, so it gets a map-side combine before the shuffle and supports
    streaming. `extra_aggs` are additional aggregates over the same groups.
    """
    keep = other_columns(df, keys) if keep is None else keep
    sort_cols = [
        col if isinstance(col, str) else col.alias(f"_{i}")
        for i, col in enumerate(order_by)
    ]
    sort_names = {col for col in order_by if isinstance(col, str)}
    row = F.struct(*sort_cols, *[name for name in keep if name not in sort_names])
    grouped_df = df.groupBy(*keys).agg(F.min(row).alias("_first"), *extra_aggs)
    output_cols = [f"_first.{name}" for name in keep]
    return grouped_df.select(
        *keys, *output_cols, *other_columns(grouped_df, [*keys, "_first"])
    )


def first_row_pre_aggregation(
    keys: Sequence[str], order_by: Sequence[str], spread_by: Sequence[str] = ()
) -> PreAggregation:
    """Build a pre-aggregation that keeps an oversized block's first row per key by `order_by`.

    Rows are distributed by `keys`, unless `spread_by` names columns that colocate similar rows.
    """
    return PreAggregation(
        lambda df: first_by(df, [BLOCK, *keys], order_by), spread_by or keys
    )


def merge_first_non_null(
    long_df: DataFrame,
    keys: Sequence[str],
    value_col: str = "num",
    priority: Sequence[Column | str] = SOURCE_ORDER,
    keep: Sequence[str] = (),
    series: Sequence[str] = (),
) -> DataFrame:
    """Return the first non-null value by `priority` per key and indicator, plus `keep` columns.

    Indicators are resolved independently, so one key may get values from several files.
    `long_df` is read up to three times, so it should be stored or materialized.

    `series` is a subset of the keys. Each series is merged in one partition, which later windows
    over it can reuse. The number of cells per series should be bounded by the calendar.
    """
    cell_key = [*keys, "indicator"]
    order_by, derived_cols = _alias_expressions(long_df, priority)
    non_null_df = drop_null_observations(long_df, cell_key, value_col).withColumns(
        derived_cols
    )
    candidates_df = non_null_df.select(
        *dict.fromkeys([*cell_key, *order_by, value_col, *keep])
    )
    pre_agg = first_row_pre_aggregation(cell_key, order_by)
    if series:
        return first_by(
            repartition_by_series(candidates_df, series, pre_agg),
            cell_key,
            order_by,
            [value_col, *keep],
        )
    blocks = BlockedRows.of(candidates_df, cell_key, thinning=pre_agg)
    return first_by(blocks.rows, [BLOCK, *cell_key], order_by, [value_col, *keep]).drop(
        BLOCK
    )


def union_sheets(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_grain(long_df: DataFrame, grain: Grain) -> DataFrame:
    """Conform one grain's long table to the dataset schema, adding `grain` and null unused keys."""
    unused_keys = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in KEY_TYPES.items()
        if name not in grain.keys
    }
    conformed_df = long_df.withColumns({"grain": F.lit(grain.name), **unused_keys})
    return conformed_df.select(*CELL_KEY, *other_columns(conformed_df, CELL_KEY))


def union_by_grain(tables: Iterable[tuple[Grain, DataFrame | None]]) -> DataFrame:
    """Union long tables of any grain into one long-format dataset, skipping `None`."""
    return union_sheets(
        as_grain(long_df, grain) for grain, long_df in tables if long_df is not None
    )


def has_complete_key() -> Column:
    """Return a predicate that checks all key columns of the row's grain are non-null."""
    grain = F.col("grain")
    checks = [
        F.when(grain == name, all_not_null(spec.keys)) for name, spec in GRAINS.items()
    ]
    return F.coalesce(*checks, F.lit(False))


def consolidate(
    datasets: Iterable[DataFrame],
    priority: Sequence[Column | str] = ("path",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Union datasets and deduplicate to one `cell` and its `path` per grain, key and indicator.

    Long format avoids empty columns and handles all five grains in one shuffle. No shuffle is
    needed if the input is partitioned by `within`, which must be determined by the cell key.
    Those columns are retained so that later steps can reuse the partitioning.
    """
    return first_by(
        union_sheets(datasets), [*within, *CELL_KEY], priority, ["cell", "path"]
    )


def _alias_expressions(
    df: DataFrame, exprs: Sequence[Column | str]
) -> tuple[list[str], dict[str, Column]]:
    """Return a column name for each expression, and the derived columns to add to `df`."""
    names, derived_cols = [], {}
    for i, expr in enumerate(exprs):
        if isinstance(expr, str) and expr in df.columns:
            names.append(expr)
        else:
            names.append(f"_term_{i}")
            derived_cols[names[-1]] = F.col(expr) if isinstance(expr, str) else expr
    return names, derived_cols
