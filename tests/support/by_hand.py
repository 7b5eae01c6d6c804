"""Row builders for small test cases with hand-computed expected results."""

from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import make_cell, write_table

NAN = float("nan")
Q1 = date(2021, 3, 31)
Q2 = date(2021, 6, 30)
Q3 = date(2021, 9, 30)
Q4 = date(2021, 12, 31)
PERIOD_LABELS = {Q1: "2021年一季", Q2: "2021年二季", Q3: "2021年三季", Q4: "2021年四季"}
JAN = date(2021, 1, 31)
FEB = date(2021, 2, 28)
MAR = Q1
APR = date(2021, 4, 30)


def day(month: int, day_of_month: int) -> date:
    """Return the given date in 2021."""
    return date(2021, month, day_of_month)


def price_row(
    stock: str | None, as_of: date | None, num: float | None, indicator="close", **more
) -> dict:
    """Build a `stock_obs` row."""
    key = {
        "stock_id": stock,
        "stock_name": "n",
        "obs_date": as_of,
        "indicator": indicator,
    }
    return key | {"num": num} | more


def nav_row(fund: str, as_of: date, num: float | None, indicator="nav", **more) -> dict:
    """Build a `fund_obs` row."""
    key = {"fund_id": fund, "fund_name": "n", "obs_date": as_of, "indicator": indicator}
    return key | {"num": num} | more


def holding_row(fund: str, quarter: date | str, stock: str, **measures) -> dict:
    """Build a `holding_rows` row."""
    ids = {"fund_id": fund, "fund_name": "n", "stock_id": stock, "stock_name": "n"}
    return ids | {"period_label": PERIOD_LABELS.get(quarter, quarter)} | measures


def summary_row(
    fund: str, quarter: date | str, value: object, indicator="return", **more
) -> dict:
    """Build a `summary_cells` row."""
    key = {
        "fund_id": fund,
        "fund_name": "n",
        "period_label": PERIOD_LABELS.get(quarter, quarter),
    }
    return key | {"indicator": indicator, "cell": make_cell(value)} | more


def tagged_row(
    kind: str, entity: str | None, heading: str, value: object, **more
) -> dict:
    """Build a `tagged_cells` row."""
    key = {"entity_type": kind, "entity_id": entity, "entity_name": "n"}
    return key | {"heading": heading, "cell": make_cell(value)} | more


def export_metadata(year: int, month: int = 1) -> dict:
    """Return the source metadata columns for a file exported in the given month."""
    return {"path": f"{year}-{month}", "exported_at": datetime(year, month, 1)}


def run(query, spark: SparkSession, folder: Path, **tables: list[dict]) -> DataFrame:
    """Write the input tables and run a query, using list position as the source order.

    Rows are written in reverse and every staged row is duplicated. Neither should affect the result.
    """
    for name, rows in tables.items():
        numbered_rows = [{"row_no": row_no} | row for row_no, row in enumerate(rows)][
            ::-1
        ]
        write_table(
            folder,
            name,
            numbered_rows if name.startswith("snapshot") else numbered_rows * 2,
        )
    return query(spark, str(folder))
