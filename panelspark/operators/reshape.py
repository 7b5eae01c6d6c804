"""Reshape between wide format (a column per indicator or date) and long format (a row per value)."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelspark.functions.cells import CELL_TYPE, build_cell_sql
from panelspark.functions.constants import complex_literal
from panelspark.operators.columns import exact_column, other_columns, quote_identifier


def unpivot_cells(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot sheet rows with attached headers into one row per non-null value cell.

    The output has `id_columns`, `col_no`, `cell` and the column's `label`. Cells are matched to
    labels by position, so one query plan handles any number of sheets with different headers.
    """
    values = F.slice("cells", F.col("key_columns") + 1, F.size("labels"))
    pairs = F.arrays_zip(values.alias("cell"), F.col("labels").alias("label"))
    return (
        df.select(*id_columns, "key_columns", F.posexplode(pairs))
        .select(
            *id_columns,
            F.expr("key_columns + pos").alias("col_no"),
            "col.cell",
            "col.label",
        )
        .where(F.isnotnull("cell"))
    )


def unpivot_indicators(
    df: DataFrame, keys: Sequence[str], indicators: Mapping[str, str] | None = None
) -> DataFrame:
    """Unpivot indicator columns of any type into `indicator` and `cell` rows, dropping nulls.

    `indicators` maps column names to indicator names. By default, every non-key column is treated
    as an indicator with the same name.
    """
    if indicators is None:
        indicators = {name: name for name in other_columns(df, keys)}
    # `DataFrame.unpivot` takes the nullability of struct fields from the first column, which turns
    # later nulls into zeros. Casting an array to the nullable type avoids this.
    cells_sql = ", ".join(
        build_cell_sql(quote_identifier(name), df.schema[name].dataType)
        for name in indicators
    )
    pairs = F.arrays_zip(
        complex_literal(list(indicators.values()), "array<string>").alias("indicator"),
        F.expr(f"cast(array({cells_sql}) as array<{CELL_TYPE}>)").alias("cell"),
    )
    return df.select(*keys, F.inline(pairs)).where(F.isnotnull("cell"))


def pivot_indicators(
    df: DataFrame,
    keys: Sequence[str],
    indicators: Sequence[str] | None = None,
    value_column: str = "num",
) -> DataFrame:
    """Pivot `value_column` to one column per indicator, with a row per key that has any of them.

    `indicators` defaults to all indicators in the data, in code point order. Duplicate values for
    the same key and indicator fail the job instead of being aggregated.
    """
    names = indicator_names(df) if indicators is None else list(indicators)
    unique_value = F.when(F.count(value_column) > 1, raise_duplicate_error()).otherwise(
        F.first(value_column, True)
    )
    return (
        df.where(F.col("indicator").isin(names) & F.isnotnull(value_column))
        # Repartition first so that both of the pivot's aggregations share one shuffle.
        .repartition(*keys)
        .groupBy(*keys)
        .pivot("indicator", names)
        .agg(unique_value)
        .toDF(*keys, *column_names(names, keys).values())
    )


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    indicators: Sequence[str],
    order_by: Sequence[str],
    value_column: str = "num",
) -> DataFrame:
    """Pivot like `pivot_indicators`, but deduplicate by keeping the first value by `order_by`.

    Deduplication and pivoting share one shuffle, with a single row per key and task. Every row is
    tested against every indicator, so this is best suited to a small number of indicators.
    """
    candidate = F.struct(*order_by, F.col(value_column).alias("_value"))
    first_values = [
        F.min(F.when(F.col("indicator") == name, candidate))["_value"]
        for name in indicators
    ]
    return (
        df.where(F.col("indicator").isin(list(indicators)) & F.isnotnull(value_column))
        .groupBy(*keys)
        .agg(*first_values)
        .toDF(*keys, *column_names(indicators, keys).values())
    )


def column_names(indicators: Sequence[str], keys: Sequence[str]) -> dict[str, str]:
    """Map each indicator to a unique column name, using the indicator name where possible.

    Spark column names are case-insensitive, so `pe` becomes `pe__2` if it collides with an earlier
    `PE` or with a key column.
    """
    reserved_names = {indicator.casefold() for indicator in indicators}
    used_names = {"", *[key.casefold() for key in keys]}
    names = {}
    for indicator in indicators:
        name = indicator
        if name.casefold() in used_names:
            candidates = (f"{indicator}__{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.casefold() not in used_names | reserved_names
            )
        used_names.add(name.casefold())
        names[indicator] = name
    return names


def raise_duplicate_error() -> Column:
    """Return an expression that fails a pivot instead of silently dropping a duplicate value."""
    return F.raise_error(
        "an indicator occurs twice for one key; merge the rows before pivoting"
    )


def indicator_names(df: DataFrame) -> list[str]:
    """Return the distinct indicators of a long-format table in code point order."""
    rows = collect_column_rows(df.select("indicator").dropna().distinct())
    return sorted(row.indicator for row in rows)


def collect_column_rows(columns_df: DataFrame, n_grains: int = 1) -> list[Row]:
    """Fetch a row per future column, failing if a `grain` has over `spark.sql.pivotMaxValues`."""
    limit = int(columns_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = columns_df.limit(n_grains * limit + 1).collect()
    columns_per_grain = Counter(row.asDict().get("grain") for row in rows)
    if (
        len(rows) > n_grains * limit
        or max(columns_per_grain.values(), default=0) > limit
    ):
        raise ValueError(
            f"over {limit} indicators; raise spark.sql.pivotMaxValues to pivot them"
        )
    return rows


def prune_empty_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the indicator columns that are null or NaN in every row."""
    names = other_columns(df, keys)
    count_exprs = [
        f"count({build_cell_sql(quote_identifier(name), df.schema[name].dataType)})"
        for name in names
    ]
    empty_columns = {
        name
        for name, n in zip(names, df.selectExpr(*count_exprs).first() or ())
        if n == 0
    }
    return df.select(*map(exact_column, other_columns(df, empty_columns)))


def sort_indicator_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Put the keys first and the other columns after them in code point order."""
    return df.select(*keys, *map(exact_column, sorted(other_columns(df, keys))))


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by the full key and sort within each partition."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
