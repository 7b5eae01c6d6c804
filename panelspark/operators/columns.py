"""Helpers for column names, predicates and projections."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain dots or backticks, as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Return the column with this exact name, treating dots and backticks literally."""
    return F.col(quote_identifier(name))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all of the named columns are non-null."""
    return F.expr(
        " and ".join(f"{quote_identifier(name)} is not null" for name in names)
    )


def other_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of `df` that are not in `names`, preserving their order."""
    excluded = set(names)
    return [name for name in df.columns if name not in excluded]


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, blocking predicate pushdown for expensive expressions.

    Catalyst inlines a projected expression into every filter that it pushes down. It cannot do so
    with the output of a generator, even one that yields a single row.
    """
    computed_struct = F.struct(
        *[column.alias(name) for name, column in columns.items()]
    )
    replaced_sql = ", ".join(
        quote_identifier(name) for name in df.columns if name in columns
    )
    passthrough_columns = F.expr(f"* except ({replaced_sql})" if replaced_sql else "*")
    return df.select(passthrough_columns, F.inline(F.array(computed_struct)))
