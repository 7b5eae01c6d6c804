"""Spreadsheet cells as structs with at most one of four fields set, so a column can mix types."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from panelspark.functions.constants import complex_literal

CELL_FIELDS = ("num", "text", "ts", "flag")
CELL_TYPE = "struct<num:double,text:string,ts:timestamp_ntz,flag:boolean>"

# Strings treated as missing values. A double dash, `--`, is not treated as missing.
MISSING_TEXTS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

PLAIN_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
SCIENTIFIC_NUMBER_PATTERN = PLAIN_NUMBER_PATTERN + r"([eE][+-]?[0-9]+)?"


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def is_valid_number(number: Column) -> Column:
    """Return true if the number is neither null nor NaN."""
    return number.isNotNull() & ~F.isnan(number)


def get_cell_text(cell: Column, missing_texts: Sequence[str] = MISSING_TEXTS) -> Column:
    """Return the cell's text, or null if the cell is missing or holds another type."""
    text = cell["text"]
    return F.when(
        ~F.array_contains(complex_literal(missing_texts, "array<string>"), text), text
    )


def is_present(cell: Column, missing_texts: Sequence[str] = MISSING_TEXTS) -> Column:
    """Return whether the cell holds a value. The result is never null."""
    return (
        is_valid_number(cell["num"])
        | get_cell_text(cell, missing_texts).isNotNull()
        | cell["ts"].isNotNull()
        | cell["flag"].isNotNull()
    )


def nullify_missing_cells(
    cells: Column, missing_texts: Sequence[str] = MISSING_TEXTS
) -> Column:
    """Normalize every missing value in an array of cells to null."""
    return F.transform(
        cells, lambda cell: F.when(is_present(cell, missing_texts), cell)
    )


def to_number_cell(number: Column) -> Column:
    """Wrap a number in a cell struct, or return null if the number is null or NaN."""
    null = F.lit(None)
    return F.when(
        is_valid_number(number), F.struct(number, null, null, null).cast(CELL_TYPE)
    )


def build_cell_sql(value: str, data_type: DataType) -> str:
    """Build SQL that wraps a scalar in a cell of the matching type. Existing cells pass through.

    Returns a string rather than a `Column` so hundreds of columns can go to the JVM in one call.
    """
    match data_type:
        case StructType():
            return f"cast({value} as {CELL_TYPE})"
        case NumericType():
            target_field, value = "num", f"nanvl(double({value}), null)"
        case BooleanType():
            target_field = "flag"
        case DateType() | TimestampType() | TimestampNTZType():
            target_field = "ts"
        case _:
            target_field = "text"
    fields = ", ".join(
        value if field == target_field else "null" for field in CELL_FIELDS
    )
    return f"if({value} is null, null, cast(struct({fields}) as {CELL_TYPE}))"


def as_number(cell: Column, spelling: str = SCIENTIFIC_NUMBER_PATTERN) -> Column:
    """Return the cell as a number or null, parsing text that fully matches the `spelling` regex."""
    text = cell["text"]
    return F.coalesce(
        cell["num"], F.when(text.rlike(rf"^{spelling}\z"), text.try_cast("double"))
    )


def as_text(cell: Column) -> Column:
    """Cast the cell's value to a string, regardless of its type."""
    return F.coalesce(*[cell[field].cast("string") for field in CELL_FIELDS])


def flatten_cell(cell: str = "cell", prefix: str = "") -> list[Column]:
    """Flatten the four fields of a cell struct into separate columns."""
    return [F.col(f"{cell}.{field}").alias(prefix + field) for field in CELL_FIELDS]
