"""Order statistics over groups of any size.

A window function sends an entire group to one task. These operators instead range-partition the
rows, compute within each partition, and add offsets from the preceding partitions. Sort columns
must be deterministic across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.constants import complex_literal
from panelspark.operators.joins import join_lookup
from panelspark.operators.reshape import sort_by_key
from panelspark.workspace import materialize

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], into: str = "row_index"
) -> DataFrame:
    """Sort by a unique key and add consecutive row numbers starting at 1. Reads `df` twice."""
    partitioned_df = materialize(
        sort_by_key(df, order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                into: F.monotonically_increasing_id() % _IDS_PER_PARTITION,
            }
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = complex_literal(list(offsets), "array<long>")[F.col("_range")]
    return partitioned_df.withColumn(into, offset + F.col(into)).drop("_range")


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """For each weight column `w`, add its exclusive running sum `w_before` and total `w_total`.

    Sums are per group. `group_by` must be non-null, and `order_by` must be unique within a group.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    range_key = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    offsets_df = (
        partitioned_df.groupBy(*range_key)
        .agg(*[F.sum(w).alias(w) for w in weight_cols])
        .select(
            *range_key,
            *[
                _sum_before(w, group_by, ["_range"]).alias(f"{w}_before")
                for w in weight_cols
            ],
            *[F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols],
        )
    )
    prefix_sums = {
        f"{w}_before": F.col(f"{w}_before") + _sum_before(w, range_key, order_by)
        for w in weight_cols
    }
    return (
        partitioned_df.join(offsets_df.hint("shuffle_hash"), range_key)
        .withColumns(prefix_sums)
        .drop("_range")
    )


def value_distribution(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Per group and non-null value, count equal (`n`), lower (`n_before`) and all (`n_total`) values."""
    counts_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("n"))
    )
    return running_totals(counts_df, group_by, [value_col], ["n"])


def rank_values(
    df: DataFrame, group_by: Sequence[str], value_col: str, row_key: Sequence[str]
) -> DataFrame:
    """Add per-group counts of strictly lower values (`n_before`) and all values (`n_total`).

    `df` is read twice, so it should be materialized. Rows with a null value are dropped.
    """
    ranks_df = value_distribution(df, group_by, value_col).drop("n")
    return join_lookup(df, ranks_df, [*group_by, value_col], spread_by=row_key)


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, into: str
) -> DataFrame:
    """Return the median of each group with non-null values. Even counts average the middle two."""

    def value_at(position: str) -> Column:
        contains_position = F.expr(f"{position} between n_before + 1 and n_before + n")
        return F.max(F.when(contains_position, F.col(value_col)))

    median = (value_at("(n_total + 1) div 2") + value_at("n_total div 2 + 1")) / 2
    return (
        value_distribution(df, group_by, value_col)
        .groupBy(*group_by)
        .agg(median.alias(into))
    )


def top_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    into: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(into, row_number).where(F.col(into) <= k)


def _sum_before(
    weight_col: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(weight_col)
