"""Grains of the five keyed tables in a dataset, and the long format that the jobs use.

In long format, a dataset is a single DataFrame with one row per `CELL_KEY` and the value in `cell`.
Key columns that are not part of a row's grain are null.
"""

from dataclasses import dataclass
from typing import Literal

Period = Literal["month", "quarter"]


@dataclass(frozen=True)
class Grain:
    """A table's key columns and, if it has dates, the calendar period they are aligned to."""

    name: str
    keys: tuple[str, ...]
    period: Period | None = None

    @property
    def cell_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a value in this table."""
        return (*self.keys, "indicator")


STOCK_STATIC = Grain("stock_static", ("stock_id", "stock_name"))
STOCK_SERIES = Grain("stock_series", ("stock_id", "stock_name", "obs_date"), "month")
FUND_STATIC = Grain("fund_static", ("fund_id", "fund_name"))
FUND_SERIES = Grain("fund_series", ("fund_id", "fund_name", "obs_date"), "quarter")
FUND_HOLDINGS = Grain(
    "fund_holdings",
    ("fund_id", "fund_name", "obs_date", "stock_id", "stock_name"),
    "quarter",
)

GRAINS = {
    grain.name: grain
    for grain in (STOCK_STATIC, STOCK_SERIES, FUND_STATIC, FUND_SERIES, FUND_HOLDINGS)
}

KEY_TYPES = {
    "fund_id": "string",
    "fund_name": "string",
    "stock_id": "string",
    "stock_name": "string",
    "obs_date": "date",
}
ROW_KEY = ("grain", *KEY_TYPES)
CELL_KEY = (*ROW_KEY, "indicator")

# Source lineage columns. When sources overlap, the lowest position takes precedence.
SHEET_KEY = ("path", "sheet_no")
SOURCE_ROW_KEY = (*SHEET_KEY, "row_no")
SOURCE_ORDER = (*SOURCE_ROW_KEY, "col_no")
