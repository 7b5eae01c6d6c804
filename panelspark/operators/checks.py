"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.grains import SHEET_KEY
from panelspark.operators.statistics import has_multiple_values


def check_layout(sheets_df: DataFrame) -> DataFrame:
    """Return sheets whose shape or header does not match their loader, with the reason."""
    invalid_df = sheets_df.where(F.isnotnull("problem"))
    return invalid_df.select(
        *SHEET_KEY, "loader", "problem", F.col("problem_col").alias("col_no")
    )


def check_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur in multiple sheets of a file, even with different indicators."""
    return (
        df.groupBy("path", *keys)
        .agg(
            F.min("sheet_no").alias("first_sheet_no"),
            F.max("sheet_no").alias("last_sheet_no"),
        )
        .where("first_sheet_no != last_sheet_no")
    )


def check_unique_cells(
    df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return key/indicator pairs found in multiple cells of a sheet, even with equal values.

    A redelivered row has the same cell position as the original and does not count as a
    duplicate. `extra_aggs` are additional aggregations over the duplicate rows.
    """
    has_duplicates = has_multiple_values(_encode_cell_position()).alias("_collides")
    return (
        df.groupBy(*SHEET_KEY, *keys, "indicator")
        .agg(has_duplicates, F.min("row_no").alias("first_row_no"), *extra_aggs)
        .where("_collides")
        .drop("_collides")
    )


def check_conversions(
    df: DataFrame,
    raw: Column | str,
    converted: Column | str,
    upper: float | None = None,
) -> DataFrame:
    """Return rows whose non-null raw value failed to convert or exceeds `upper` once converted."""
    converted = F.col(converted) if isinstance(converted, str) else converted
    is_invalid = (
        converted.isNull()
        if upper is None
        else converted.isNull() | (converted > upper)
    )
    return df.where(F.isnotnull(raw) & is_invalid)


def evaluate_key_checks(
    df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the cell and key uniqueness checks in a single scan and shuffle.

    Returns one row per cell (key and indicator) of a sheet and one per key of a file. Each has a
    `fault` (null if valid), the location and `detail` to report, and, for cells, `n_values`.
    The shuffle is skipped if the input is already partitioned by the `within` columns, which
    must be functionally dependent on the file and key.
    """
    file_keys = ["path", *keys]
    is_cell = F.col("is_cell")
    sheet, indicator = (
        F.when(is_cell, F.col(name)) for name in ("sheet_no", "indicator")
    )
    aggregated_df = (
        df.withColumn("is_cell", F.expr("explode(array(false, true))"))
        .groupBy(*within, *file_keys, is_cell, sheet, indicator.alias("indicator"))
        .agg(
            F.count("*").alias("n"),
            has_multiple_values(_encode_cell_position()).alias("collides"),
            has_multiple_values("sheet_no").alias("splits"),
            F.max("sheet_no").alias("sheet_no"),
            F.min("row_no").alias("row_no"),
        )
    )
    return aggregated_df.selectExpr(
        *file_keys,
        "sheet_no",
        "if(is_cell, row_no, null) as row_no",
        "if(is_cell, if(collides, 'duplicate_cell', null), if(splits, 'split_key', null)) as fault",
        f"if(is_cell, indicator, concat_ws(' ', {', '.join(keys)})) as detail",
        "if(is_cell, n, 0) as n_values",
    )


def find_key_faults(
    df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return cell and key uniqueness violations in the schema `summarize_faults` expects."""
    violations_df = evaluate_key_checks(df, keys, within).where(F.isnotnull("fault"))
    return violations_df.select(*SHEET_KEY, "row_no", "fault", "detail")


def summarize_faults(violations_df: DataFrame) -> DataFrame:
    """Count violations per `path` and `fault`, with the location and `detail` of the first."""
    first_violation = F.min(F.struct("sheet_no", "row_no", "detail"))
    return (
        violations_df.groupBy("path", "fault")
        .agg(F.count("*").alias("n_cases"), first_violation.alias("first"))
        .select("path", "fault", "n_cases", "first.*")
    )


def _encode_cell_position() -> Column:
    return F.shiftleft(F.col("row_no").cast("long"), 32) + F.col("col_no")
