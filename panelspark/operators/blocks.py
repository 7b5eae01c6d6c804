"""Shuffle a long table once, in blocks of related rows, for reuse by several keyed operations.

Shuffling by a cell's full key spreads a series across all partitions. Repeated long names and
paths then compress poorly, more so as the partition count grows, and each scan task sorts all of
its input. A block instead co-locates one month of a security's rows. Aggregations and windows whose
keys include `BLOCK` need no further shuffle, and run in tasks with a bounded row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.joins import Lookup, join_lookup, get_rows_per_task
from panelspark.workspace import materialize

BLOCK = "_block"

# The maximum rows a task sorts in memory, and the minimum that justifies launching a task.
MOST_ROWS_PER_TASK = 800_000
MIN_ROWS_PER_TASK = 20_000
# A block is hot if it exceeds this fraction of the rows per core.
HOT_BLOCK_FRACTION = 0.25
# A block is skewed if it exceeds this fraction of the maximum rows per task.
CROWDED_SHARE = 0.25

_MAX_DAYS_IN_MONTH = 31


@dataclass(frozen=True)
class PreAggregation:
    """Pre-aggregation settings for skewed blocks, e.g. for a security repeated in every export.

    Rows are repartitioned by `spread_by`. `reduce` then aggregates them to the rows needed
    downstream, preserving the columns.
    """

    reduce: Callable[[DataFrame], DataFrame]
    spread_by: Sequence[str]


@dataclass(frozen=True)
class BlockedRows:
    """Rows with a `BLOCK` column. `gathered` indicates whether they are partitioned by block.

    Streams and tables with a hot block are not repartitioned. Aggregations over them return the
    same results, using map-side partial aggregation before the shuffle.
    """

    rows: DataFrame
    gathered: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[Column | str],
        expansion_factor: int = 1,
        sizing_df: DataFrame | None = None,
        thinning: PreAggregation | None = None,
        bounds: Sequence[int] = (),
    ) -> Self:
        """Co-locate rows with the same `keys`, ignoring `indicator` and the day of the month.

        Block sizes are computed in an extra scan of the keys, using `sizing_df` if provided.
        Each counted row is expected to produce about `expansion_factor` rows in its task.
        If `thinning` is set, skewed blocks are pre-aggregated at the cost of another scan.
        Both scans are skipped if `bounds`, from `block_size_aggregates`, rule out a hot block.
        """
        rows = df.withColumn(BLOCK, _block_hash(df, keys))
        if df.isStreaming:
            return cls(rows, gathered=False)
        if bounds:
            n_rows, max_block_rows = (expansion_factor * bound for bound in bounds)
            if not _is_hot_block(df, max_block_rows, n_rows):
                return cls(
                    _repartition_by_row_count(rows, n_rows, BLOCK), gathered=True
                )
        sizes = _BlockSizes.of(
            rows
            if sizing_df is None
            else sizing_df.withColumn(BLOCK, _block_hash(sizing_df, keys))
        )
        if thinning:
            rows, sizes = _pre_aggregate_skewed_blocks(rows, sizes, thinning)
        n_rows = expansion_factor * sizes.n_rows
        max_block_rows = expansion_factor * sizes.largest
        if _is_hot_block(df, max_block_rows, n_rows):
            return cls(rows, gathered=False)
        return cls(_repartition_by_row_count(rows, n_rows, BLOCK), gathered=True)

    def with_totals(
        self,
        keys: Sequence[str],
        spread_by: Sequence[str],
        having: str = "true",
        **aggregates: Column,
    ) -> DataFrame:
        """Add per-key aggregates to each row, keeping only the keys that satisfy `having`.

        The keys must be non-null and must determine the block.
        """
        if self.gathered:
            key_window = Window.partitionBy(BLOCK, *keys)
            window_columns = {
                name: agg.over(key_window) for name, agg in aggregates.items()
            }
            return self.rows.withColumns(window_columns).where(having)
        totals_df = self.rows.groupBy(*keys).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        return join_lookup(self.rows, totals_df.where(having), keys, spread_by)


def block_size_aggregates(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return aggregates for the row count and an approximate upper bound on block size.

    Assumes `keys` are unique, so rows within a block differ only by indicator and day of the month.
    The bounds of several tables can be summed to get the bounds of their union.
    """
    n_days = _MAX_DAYS_IN_MONTH ** sum(
        dtype == "date" for name, dtype in df.dtypes if name in keys
    )
    # The distinct count excludes null, but a null indicator is still a key value.
    n_indicators = (
        F.approx_count_distinct("indicator") + 1 if "indicator" in keys else F.lit(1)
    )
    return [F.count("*"), F.least(F.count("*"), n_indicators * n_days)]


def repartition_by_series(
    df: DataFrame, series_keys: Sequence[str], thinning: PreAggregation
) -> DataFrame:
    """Repartition by `series_keys`, co-locating all dates of each series.

    Each series is one block and is pre-aggregated if skewed. Aggregations and windows whose keys
    include `series_keys` need no further shuffle, and run in tasks with a bounded row count.
    """
    if df.isStreaming:
        return df
    rows = df.withColumn(BLOCK, F.xxhash64(*series_keys))
    rows, sizes = _pre_aggregate_skewed_blocks(rows, _BlockSizes.of(rows), thinning)
    return _repartition_by_row_count(rows.drop(BLOCK), sizes.n_rows, *series_keys)


def semi_join_on_keys(
    df: DataFrame, key_lookup: Lookup, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Semi join on `keys`, pre-filtering by block if the lookup is too large to broadcast."""
    if not key_lookup.small:
        blocks = key_lookup.table.select(
            _block_hash(key_lookup.table, keys).alias(BLOCK)
        ).distinct()
        blocked_df = df.withColumn(BLOCK, _block_hash(df, keys))
        df = join_lookup(blocked_df, blocks, [BLOCK], spread_by, "left_semi").drop(
            BLOCK
        )
    return join_lookup(df, key_lookup, keys, spread_by, "left_semi")


@dataclass(frozen=True)
class _BlockSizes:
    """Row counts for a table, its `largest` block, and each of its few skewed blocks (`crowded`)."""

    n_rows: int
    largest: int
    crowded: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        size = F.col("count")
        skewed_entry = F.when(
            size > CROWDED_SHARE * MOST_ROWS_PER_TASK, F.struct(BLOCK, size)
        )
        aggregates = [F.sum(size), F.max(size), F.collect_list(skewed_entry)]
        n_rows, max_block_rows, skewed_blocks = (
            rows.groupBy(BLOCK).count().agg(*aggregates).first()
        )
        return cls(n_rows or 0, max_block_rows or 0, dict(skewed_blocks))


def _pre_aggregate_skewed_blocks(
    rows: DataFrame, sizes: _BlockSizes, thinning: PreAggregation
) -> tuple[DataFrame, _BlockSizes]:
    """Pre-aggregate skewed blocks and recompute `largest` from those blocks only."""
    if not sizes.crowded:
        return rows, sizes
    is_skewed = F.col(BLOCK).isin(list(sizes.crowded))
    n_skewed_rows = sum(sizes.crowded.values())
    # The input partition ID is stable across retries and spreads even exact duplicates over tasks.
    repartitioned_df = _repartition_by_row_count(
        rows.where(is_skewed),
        n_skewed_rows,
        *thinning.spread_by,
        F.spark_partition_id(),
    )
    aggregated_df = materialize(thinning.reduce(repartitioned_df))
    aggregated_sizes = _BlockSizes.of(aggregated_df)
    n_rows = sizes.n_rows - n_skewed_rows + aggregated_sizes.n_rows
    return rows.where(~is_skewed).unionByName(aggregated_df), replace(
        aggregated_sizes, n_rows=n_rows
    )


def _is_hot_block(df: DataFrame, block_rows: int, n_rows: int) -> bool:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return block_rows > max(
        get_rows_per_task(df), HOT_BLOCK_FRACTION * n_rows / n_cores
    )


def _repartition_by_row_count(
    rows: DataFrame, n_rows: int, *partition_keys: Column | str
) -> DataFrame:
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(n_cores, n_rows // MIN_ROWS_PER_TASK)
    n_partitions = max(min_partitions, ceil(n_rows / MOST_ROWS_PER_TASK))
    return (
        rows.repartition(n_partitions, *partition_keys)
        if n_partitions > 1
        else rows.repartition(*partition_keys)
    )


def _block_hash(df: DataFrame, keys: Sequence[Column | str]) -> Column:
    months = {
        name: F.trunc(name, "month") for name, dtype in df.dtypes if dtype == "date"
    }
    key_overrides = {**months, "indicator": F.lit(0)}
    return F.xxhash64(
        *[key_overrides.get(key, key) if isinstance(key, str) else key for key in keys]
    )
