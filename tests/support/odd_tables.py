"""Small random tables covering edge cases: nulls, ties, duplicates, hot keys and unusual strings."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from panelspark.grains import GRAINS, SOURCE_ORDER
from tests.support.tables import Grid, make_cell, grids_to_sheet_rows, write_table
from tests.support.workbooks import build_workbook

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = ["", " ", "a", "A", "a ", "～", "𠀀"]
STOCKS = [f"S{i}" for i in range(8)]
FUNDS = [f"F{i}" for i in range(14)]
STOCK_INDICATORS = ["close"] * 4 + ["volume", "pb", "pe", "mkt_cap", "turnover"]
EDGE_CASE_INDICATORS = ["PE", "div.yield", "a`b'c", "stock_id", "", "振幅 (%)", "pe__2"]
PERIODS = [
    "2023年三季报",
    "2023年年报",
    "2023年四季度",
    "2024年一季",
    "2024年中报",
    "2024年二季/中报",
]
INVALID_PERIODS = [
    "2024Q1",
    "2023年报",
    "0000年一季",
    " 2024年一季",
    "2024年一季二季",
    "2024年中报报",
    "",
]
RANKS = [
    "1/4",
    "2/4",
    " 3 / 4 ",
    "4/4",
    "-1/4",
    "+.5/8.",
    "30/97",
    datetime(2000, 3, 1),
]
INVALID_RANKS = ["5/4", "1/0", "0/-0.0", "1/2/3", "1／2", "--", "1e0/2", 0.5, True]
HEADINGS = [
    "sector",
    "fund_type",
    "employees",
    "listed",
    "marginable",
    "business",
    "Sector",
]
DATED_HEADINGS = ["close [d]2024-03-28", "x_x000D_[a]2023-01-01　[b]2024-03-31 [单位]%"]
EDGE_CASE_HEADINGS = [
    "[d]2024-03-31",
    " ",
    "x[d]2024-03-31",
    "x []]2024-03-31",
    "x []2024-03-31",
]
INVALID_HEADINGS = [
    "x [d]2023-02-30 [e]2023-03-31",
    "x [d]2024-03-31.1",
    "x [d]0000-01-01",
]
SAMPLE_VALUES = [
    1.0,
    2.5,
    0.0,
    "Banks",
    "Power",
    "12",
    "1e3",
    "--",
    True,
    False,
    datetime(2001, 5, 10),
]
MISSING_VALUES = [None, math.nan, "", "N/A", "null", {}]
FOOTER = "数据来源：示例"
FILE_NAMES = {
    "series": ["stock.prices", "stocks", "funds.value_indicator"],
    "tagged": ["stock.static_info", "funds.dynamic_indicators"],
    "summary": ["funds.perf_summary"],
    "holdings": ["funds.topn_stocks_detail"],
}


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all ten tables to `folder` and return its path."""
    for name, rows in _EdgeCaseRowGenerator(seed).tables().items():
        write_table(folder, name, rows)
    return str(folder)


class _EdgeCaseRowGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        files = dict(self.file(file_no) for file_no in range(160))
        tables = {
            "stock_obs": self.staged(
                5000, lambda: self.series_row("stock", STOCK_INDICATORS)
            ),
            "fund_obs": self.staged(
                2500, lambda: self.series_row("fund", ["nav", "net_assets"])
            ),
            "tagged_cells": self.staged(700, self.tagged_row),
            "summary_cells": self.staged(500, self.summary_row),
            "holding_rows": self.staged(500, self.holding_row),
            "sheet_rows": self.redelivered(
                [r for r in grids_to_sheet_rows(files) if self.random() > 0.02]
            ),
            "workbooks": [
                {
                    "path": path,
                    "modified_at": datetime(2024, 1, 1),
                    "content": build_workbook(grids),
                }
                for path, grids in files.items()
            ],
            "snapshot_runs": [
                {
                    "snapshot_id": i,
                    "folder": "x",
                    "written_at": datetime(2024, 1, d),
                    "finished": f,
                }
                for i, d, f in [(1, 5, True), (2, 5, True), (3, 9, False), (7, 1, True)]
            ],
            "snapshot_cells": self.snapshot_cells(),
        }
        by_priority = sorted(
            tables["stock_obs"], key=lambda row: [row[col] for col in SOURCE_ORDER]
        )
        deduplicated = {
            (r["stock_id"], r["obs_date"], r["indicator"]): r
            for r in reversed(by_priority)
        }
        stock_rows = list(deduplicated.values())
        return tables | {
            "vendor_cells": self.staged(1500, lambda: self.vendor_row(stock_rows))
        }

    def mostly(
        self, common_values: list, edge_cases: list, odds: float = 0.1
    ) -> object:
        return self.choice(edge_cases if self.random() < odds else common_values)

    def security(self, entity_type: str, prefix: str | None = None) -> dict:
        ids = STOCKS if entity_type == "stock" else FUNDS
        entity_id = self.mostly([*ids, *ids[:1] * 4], [None, *EDGE_CASE_NAMES])
        name = self.mostly([f"name {entity_id}"], [None, f"old name {entity_id}"[:10]])
        return {
            f"{prefix or entity_type}_id": entity_id,
            f"{prefix or entity_type}_name": name,
        }

    def day(self) -> date:
        return date(2023, 9, 30) + timedelta(days=self.randrange(0, 400, 9))

    def number(self) -> float | None:
        common_values = [1.0, 2.0, self.randint(1, 900) / 100]
        return self.mostly(common_values, [None, math.nan, 0.0, -3.0, 500.0])

    def staged(self, n_rows: int, make_row) -> list[dict]:
        # Daylight saving transitions make one export time nonexistent and another ambiguous.
        times = [
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 3, 10),
            datetime(2024, 7, 1),
        ]
        times += [datetime(2023, 11, 5, 1, 30), datetime(2025, 1, 1)]
        files = [
            (f"{name}{i}.xlsx", self.choice(times))
            for name in EDGE_CASE_NAMES
            for i in range(30)
        ]
        rows = []
        for row_no in range(n_rows):
            path, exported_at = self.mostly(files, files[:1], odds=1 / 3)
            position = {
                "sheet_no": self.mostly([0], [1]),
                "row_no": row_no,
                "col_no": row_no % 70,
            }
            rows.append(
                {"path": path, "exported_at": exported_at, **position, **make_row()}
            )
        return self.redelivered(rows)

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def series_row(self, entity_type: str, indicators: list[str]) -> dict:
        return self.security(entity_type) | {
            "obs_date": self.mostly([self.day()], [None], 0.02),
            "indicator": self.mostly(indicators, [None, *EDGE_CASE_INDICATORS]),
            "num": self.number(),
        }

    def tagged_row(self) -> dict:
        entity_type = self.choice(["stock", "fund"])
        edge_case_headings = [None, *EDGE_CASE_HEADINGS, *INVALID_HEADINGS]
        return self.security(entity_type, "entity") | {
            "entity_type": entity_type,
            "heading": self.mostly(HEADINGS + DATED_HEADINGS, edge_case_headings, 0.2),
            "cell": make_cell(self.mostly(SAMPLE_VALUES, MISSING_VALUES)),
        }

    def vendor_row(self, stock_rows: list[dict]) -> dict:
        """Build a vendor row, usually a rescaled stock value under one of two indicator aliases."""
        row, (prefix, scale) = self.choice(stock_rows), self.choice(
            [("A", 1000), ("B", -0.5)]
        )
        if self.random() < 0.2 or row["num"] is None:
            return self.tagged_row()
        obs_date = self.mostly([row["obs_date"]], [date(2025, 1, 1)])
        return {
            "entity_type": "stock",
            "entity_id": row["stock_id"],
            "heading": f"{prefix}_{row['indicator']} [d]{obs_date}",
            "cell": make_cell(self.mostly([row["num"] * scale], [0.0, 7.0], 0.12)),
        }

    def summary_row(self) -> dict:
        indicator = self.mostly(["return", "同类排名"], [None, "nav"])
        common_values = RANKS if indicator == "同类排名" else [self.number()]
        return self.security("fund") | {
            "period_label": self.mostly(PERIODS, [None, *INVALID_PERIODS]),
            "indicator": indicator,
            "cell": make_cell(
                self.mostly(common_values, INVALID_RANKS + MISSING_VALUES, 0.25)
            ),
        }

    def holding_row(self) -> dict:
        measures = {
            measure: self.number() for measure in ("shares", "market_value", "weight")
        }
        label = self.mostly(PERIODS, [None, *INVALID_PERIODS])
        return (
            self.security("fund")
            | self.security("stock")
            | measures
            | {"period_label": label}
        )

    def snapshot_cells(self) -> list[dict]:
        cells = {}
        for _ in range(1500):
            grain = self.choice(list(GRAINS.values()))
            key_values = (
                self.security("stock")
                | self.security("fund")
                | {"obs_date": self.day()}
            )
            cell_key = {key: key_values[key] or "" for key in grain.keys} | {
                "snapshot_id": self.choice([1, 2, 2, 3]),
                "grain": grain.name,
                "indicator": self.mostly(["close", "pe"], EDGE_CASE_INDICATORS, 0.3),
            }
            value = self.mostly([1.0, 2.0], SAMPLE_VALUES, 0.3)
            cells[tuple(cell_key.values())] = cell_key | {"cell": make_cell(value)}
        return list(cells.values())

    def file(self, file_no: int) -> tuple[str, list[Grid]]:
        layout = self.choice(list(FILE_NAMES))
        name = self.mostly(
            FILE_NAMES[layout], ["Stock", "funds.other", "funds.perf_summary"]
        )
        folder = self.mostly(["a", "B b", "补", "_x"], [".trash"], 0.03)
        sheets = [
            self.sheet(layout, sheet_no) for sheet_no in range(self.choice([1, 1, 2]))
        ]
        return f"{folder}/{name}.{file_no}.xlsx", sheets

    def sheet(self, layout: str, sheet_no: int) -> Grid:
        ids = self.sample(STOCKS[4 * sheet_no :][:5], 3)
        values = [self.mostly(SAMPLE_VALUES, MISSING_VALUES) for _ in range(3)]
        if layout == "series":
            days = [datetime.combine(self.day(), datetime.max.time()) for _ in range(3)]
            grid = [[None, None, None, *[day.replace(microsecond=0) for day in days]]]
            grid += [[i, "n", self.choice(["close", "PE", "pe"]), *values] for i in ids]
        elif layout == "tagged":
            headings = self.sample(HEADINGS + DATED_HEADINGS + EDGE_CASE_HEADINGS, 2)
            grid = [
                [None, None, *headings, self.mostly(["y"], INVALID_HEADINGS)],
                ["spacer"] * 3,
            ]
            grid += [[i, "n", *values] for i in ids]
        elif layout == "summary":
            first_period, second_period = (
                self.mostly(PERIODS, INVALID_PERIODS, 0.05) for _ in range(2)
            )
            grid = [
                ["id", "name", first_period, None, second_period, None, "x", "y", "z"]
            ]
            grid += [[None, None, "return", "同类排名", "return", "nav"]]
            grid += [
                [i, "n", 1.5, self.mostly(RANKS, INVALID_RANKS, 0.05), *values[:2]]
                for i in ids
            ]
        else:
            grid = [
                [
                    "代码",
                    "name",
                    "period",
                    "stock",
                    "name",
                    "shares",
                    "weight",
                    "x",
                    "y",
                ]
            ]
            grid += [
                ["F", "n", self.mostly(PERIODS, INVALID_PERIODS), i, "n", *values]
                for i in ids
            ]
        noise = [None, None, "NA", 7.0, FOOTER, " "]
        grid = [["title"], *grid, [], [FOOTER]]
        grid = [[self.mostly([value], noise, 0.03) for value in row] for row in grid]
        return self.mostly(
            [grid], [grid[:1], grid[:2], [row[:2] for row in grid]], 0.05
        )
