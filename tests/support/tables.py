"""Build staged test tables from plain Python values."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.cells import CELL_TYPE
from panelspark.sources.tables import SCHEMAS

Grid = Sequence[Sequence[object]]

_CELL_TYPE = pa.struct(
    {
        "num": pa.float64(),
        "text": pa.string(),
        "ts": pa.timestamp("us"),
        "flag": pa.bool_(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    CELL_TYPE: _CELL_TYPE,
    f"array<{CELL_TYPE}>": pa.list_(_CELL_TYPE),
}
_CELL_FIELD_BY_TYPE = {
    int: "num",
    float: "num",
    str: "text",
    datetime: "ts",
    bool: "flag",
}


def make_cell(value: object) -> dict | None:
    """Convert a value to the dict that Arrow uses to read and write a cell struct."""
    if value is None or isinstance(value, dict):
        return value
    return dict.fromkeys(_CELL_TYPE.names) | {_CELL_FIELD_BY_TYPE[type(value)]: value}


def grids_to_sheet_rows(grids_by_path: Mapping[str, Sequence[Grid]]) -> list[dict]:
    """Flatten each file's grids into `sheet_rows` records."""
    return [
        {
            "path": path,
            "sheet_no": sheet_no,
            "row_no": row_no,
            "cells": list(map(make_cell, row)),
        }
        for path, grids in grids_by_path.items()
        for sheet_no, grid in enumerate(grids)
        for row_no, row in enumerate(grid)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a staged Arrow table. Rows default to distinct source positions in a single file."""
    columns = re.findall(r"(\w+) (\S+?)(?:, |$)", SCHEMAS[table_name])
    schema = pa.schema({column: _ARROW_TYPES[sql_type] for column, sql_type in columns})
    defaults = {
        "path": "a.xlsx",
        "sheet_no": 0,
        "col_no": 3,
        "exported_at": datetime(2024, 1, 1),
    }
    return pa.Table.from_pylist(
        [{**defaults, "row_no": i, **r} for i, r in enumerate(rows)], schema
    )


def make_staged_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the given staged table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_table(
    folder: Path, table_name: str, rows: Iterable[dict], file: str | None = None
) -> str:
    """Write a staged table to `folder` as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), folder / f"{file or table_name}.parquet"
    )
    return str(folder)
