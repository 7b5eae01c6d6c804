"""Filters and projections that remove non-data content from an export.

The row operators expect sheet rows: a `cells` array column with nulls for missing cells, and the
sheet's `width`. Arguments that accept a column instead of a constant allow sheets with different
layouts to be processed in a single pass.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from panelspark.functions.cells import MISSING_TEXTS, is_valid_number, is_present
from panelspark.grains import SOURCE_ORDER, SOURCE_ROW_KEY
from panelspark.layouts import FOOTER_MARKER
from panelspark.operators.columns import all_not_null


def deduplicate_by_source_position(rows: DataFrame) -> DataFrame:
    """Keep one row per source position."""
    return deduplicate_by_keys(
        rows, [name for name in SOURCE_ORDER if name in rows.columns]
    )


def deduplicate_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `dropDuplicates`, adding the map-side deduplication that Spark omits for streams."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_batch = batch.select(keys).append_column(
                "_at", pa.array(range(len(batch)))
            )
            first_indices = (
                pa.table(indexed_batch)
                .group_by(keys)
                .aggregate([("_at", "min")])["_at_min"]
            )
            yield batch.take(first_indices.combine_chunks())

    prepared_df = (
        rows.mapInArrow(deduplicate_batches, rows.schema) if rows.isStreaming else rows
    )
    return prepared_df.dropDuplicates(list(keys))


def count_source_cells(
    cells: DataFrame, group_keys: Sequence[str], output_col: str = "n_cells"
) -> DataFrame:
    """Count distinct source cells per group, so redelivered cells count once.

    Each spreadsheet row's column numbers are packed into bitmasks before the shuffle, so shuffle
    size scales with rows rather than cells.
    """
    return (
        cells.groupBy(
            *dict.fromkeys([*group_keys, *SOURCE_ROW_KEY]), F.shiftright("col_no", 6)
        )
        .agg(F.expr("bit_or(shiftleft(1L, col_no & 63))").alias("_seen"))
        .groupBy(*group_keys)
        .agg(F.sum(F.bit_count("_seen")).alias(output_col))
    )


def drop_trailing_columns(rows: DataFrame, n: Column | int) -> DataFrame:
    """Drop the sheet's last `n` columns regardless of content. Short rows may be unaffected."""
    width = F.greatest(F.col("width") - n, F.lit(0))
    return rows.withColumns({"cells": F.slice("cells", 1, width), "width": width})


def name_key_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract the leading cells' text into named columns. Missing or non-text cells yield null."""
    return rows.withColumns(
        {name: F.get("cells", i)["text"] for i, name in enumerate(names)}
    )


def is_blank_row() -> Column:
    """Return true where every cell is missing."""
    return ~F.exists("cells", F.isnotnull)


def is_footer_row(marker: str = FOOTER_MARKER) -> Column:
    """Return true where the first cell is text containing the attribution marker."""
    return F.coalesce(F.get("cells", 0)["text"].contains(marker), F.lit(False))


def is_complete_row() -> Column:
    """Return true where no cell up to the sheet's width is missing."""
    return (F.size("cells") == F.col("width")) & F.forall("cells", F.isnotnull)


def drop_blank_rows(rows: DataFrame) -> DataFrame:
    """Drop the rows in which every cell is missing."""
    return rows.where(~is_blank_row())


def drop_footer_rows(
    rows: DataFrame, marker: str = FOOTER_MARKER, among: Column | bool = True
) -> DataFrame:
    """Where `among` is true, drop attribution footers and rows whose first cell is not text."""
    starts_with_text = F.get("cells", 0)["text"].isNotNull()
    return rows.where(~F.lit(among) | (starts_with_text & ~is_footer_row(marker)))


def keep_complete_rows(rows: DataFrame, among: Column | bool = True) -> DataFrame:
    """Where `among` is true, drop rows with any missing cell."""
    return rows.where(~F.lit(among) | is_complete_row())


def is_observation(
    long_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    missing_texts: Sequence[str] = MISSING_TEXTS,
) -> Column:
    """Return true where all keys are non-null and the value (cell struct or scalar) is present."""
    match long_df.schema[value_col].dataType:
        case StructType():
            has_value = is_present(F.col(value_col), missing_texts)
        case DoubleType() | FloatType():
            has_value = is_valid_number(F.col(value_col))
        case _:
            has_value = F.isnotnull(value_col)
    return all_not_null(keys) & has_value


def drop_null_observations(
    long_df: DataFrame,
    keys: Sequence[str],
    value_col: str = "cell",
    missing_texts: Sequence[str] = MISSING_TEXTS,
) -> DataFrame:
    """Drop the rows of a long table that have a null key or a missing value."""
    return long_df.where(is_observation(long_df, keys, value_col, missing_texts))
