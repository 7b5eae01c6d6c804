"""Schemas and readers for the staged Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.cells import CELL_TYPE
from panelspark.session import TABLE_DEFAULTS, apply_defaults

_ROW_FIELDS = "path string, sheet_no int, row_no int"
_CELL_FIELDS = f"{_ROW_FIELDS}, col_no int, exported_at timestamp_ntz"
_STOCK_FIELDS = "stock_id string, stock_name string"
_FUND_FIELDS = "fund_id string, fund_name string"
_TAGGED_FIELDS = (
    f"{_CELL_FIELDS}, entity_type string, entity_id string, entity_name string, heading string, "
    f"cell {CELL_TYPE}"
)

SCHEMAS = {
    "workbooks": "path string, modified_at timestamp_ntz, content binary",
    "sheet_rows": f"{_ROW_FIELDS}, cells array<{CELL_TYPE}>",
    "stock_obs": f"{_CELL_FIELDS}, {_STOCK_FIELDS}, obs_date date, indicator string, num double",
    "fund_obs": f"{_CELL_FIELDS}, {_FUND_FIELDS}, obs_date date, indicator string, num double",
    "tagged_cells": _TAGGED_FIELDS,
    "vendor_cells": _TAGGED_FIELDS,
    "summary_cells": f"{_CELL_FIELDS}, {_FUND_FIELDS}, period_label string, indicator string, cell {CELL_TYPE}",
    "holding_rows": (
        f"{_ROW_FIELDS}, exported_at timestamp_ntz, {_FUND_FIELDS}, period_label string, {_STOCK_FIELDS}, "
        "shares double, market_value double, weight double, locked_shares double"
    ),
    "snapshot_runs": "snapshot_id long, folder string, written_at timestamp_ntz, finished boolean",
    "snapshot_cells": (
        f"snapshot_id long, grain string, {_FUND_FIELDS}, {_STOCK_FIELDS}, obs_date date, indicator string, "
        f"cell {CELL_TYPE}"
    ),
}
STAGED_TABLES = (
    "stock_obs",
    "fund_obs",
    "tagged_cells",
    "summary_cells",
    "holding_rows",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with the table's declared schema."""
    apply_defaults(spark, TABLE_DEFAULTS)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}
