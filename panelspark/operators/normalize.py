"""Normalize columns of raw labels, ranks and dates. Unparseable values become null."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.headings import parse_heading
from panelspark.functions.periods import period_end, report_period_end
from panelspark.functions.ranks import recover_ratio_from_date, parse_text_ratio
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.columns import with_columns_no_pushdown


def split_tagged_labels(df: DataFrame, heading_col: str = "heading") -> DataFrame:
    """Parse headings into `indicator` and `obs_date`. Both are null for invalid headings."""
    parsed_df = with_columns_no_pushdown(df, _parsed=parse_heading(F.col(heading_col)))
    return parsed_df.select("*", "_parsed.*").drop("_parsed")


def resolve_report_periods(
    df: DataFrame,
    label_col: str = "period_label",
    into: str = "obs_date",
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the end date for each report period label."""
    return with_columns_no_pushdown(
        df, **{into: report_period_end(F.col(label_col), rules.period_months)}
    )


def rank_text_to_ratio(df: DataFrame, text_col: str, into: str = "ratio") -> DataFrame:
    """Parse ranks written as `a/b` into a ratio column."""
    return df.withColumn(into, parse_text_ratio(F.col(text_col)))


def rank_date_to_ratio(
    df: DataFrame, timestamp_col: str, into: str = "ratio"
) -> DataFrame:
    """Recover a ratio column from ranks that the spreadsheet auto-converted to dates."""
    return df.withColumn(into, recover_ratio_from_date(F.col(timestamp_col)))


def transform_indicator(
    long_df: DataFrame,
    indicator: str,
    convert: Callable[[Column], Column],
    value_col: str = "cell",
    among: Column | bool = True,
) -> DataFrame:
    """Apply `convert` to one indicator's values in rows matching `among`. Others are unchanged."""
    is_target = F.lit(among) & (F.col("indicator") == indicator)
    return long_df.withColumn(
        value_col,
        F.when(is_target, convert(F.col(value_col))).otherwise(F.col(value_col)),
    )


def truncate_to_date(
    df: DataFrame, timestamp_col: str, into: str | None = None
) -> DataFrame:
    """Truncate timestamps to dates, in place or into a new column."""
    return df.withColumn(into or timestamp_col, F.to_date(timestamp_col))


def snap_to_month_end(
    df: DataFrame, date_col: str = "obs_date", into: str | None = None
) -> DataFrame:
    """Move dates to the last calendar day of their month, in place or into a new column."""
    return df.withColumn(into or date_col, period_end(date_col, "month"))


def snap_to_quarter_end(
    df: DataFrame, date_col: str = "obs_date", into: str | None = None
) -> DataFrame:
    """Move dates to the last calendar day of their quarter, in place or into a new column."""
    return df.withColumn(into or date_col, period_end(date_col, "quarter"))


def split_timed_static(long_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into time series (with an `obs_date`) and static (without one)."""
    return long_df.where(F.isnotnull("obs_date")), long_df.where(F.isnull("obs_date"))


def assign_grain(long_df: DataFrame, entity_type_col: str) -> DataFrame:
    """Assign each row a series or static grain and map `entity_id` and `entity_name` to its keys.

    `entity_type_col` names the column that holds either `stock` or `fund`.
    """
    keys = {
        f"{entity_type}_{field}": F.when(
            F.col(entity_type_col) == entity_type, F.col(f"entity_{field}")
        )
        for entity_type in ("fund", "stock")
        for field in ("id", "name")
    }
    suffix = F.when(F.isnull("obs_date"), "_static").otherwise("_series")
    return long_df.withColumns({"grain": F.concat(entity_type_col, suffix), **keys})
