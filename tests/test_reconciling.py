"""Test vendor merging, misnamed file recovery and security ID resolution on hand-computed cases."""

from datetime import datetime

import pytest

from panelspark.cli import main
from panelspark.functions.cells import flatten_cell
from panelspark.grains import CELL_KEY
from panelspark.plans import identities, recovery, vendors
from panelspark.plans.loading import load_sheet_rows
from panelspark.sources.snapshots import open_snapshot
from tests.support.by_hand import (
    Q1,
    day,
    export_metadata,
    nav_row,
    price_row,
    tagged_row,
)
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.sheets import (
    HOLDINGS_SHEET,
    SERIES_SHEET,
    SUMMARY_SHEET,
    TAGGED_SHEET,
    replace_cell,
)
from tests.support.tables import make_staged_df, grids_to_sheet_rows
from tests.support.workbooks import build_workbook, write_workbooks


@pytest.fixture(scope="module")
def two_vendors(spark, tmp_path_factory) -> str:
    """Merge sample data from two vendors and return the output directory.

    Thirty stocks close at 100. The second vendor's indicators are named after the cases they test.
    """
    vendor_values = {
        "lower_median": [100.0] * 10 + [99.5] * 10,
        "too_few": [1.0] * 19 + [0.0] * 5,
        "just_agrees": [2.0] * 18 + [9.0] * 2,
        "just_disagrees": [2.0] * 17 + [9.0] * 3,
        "unrelated": [1.5**n for n in range(30)],
        "most_ratios": [-50.0] * 30,
    }
    stock_obs = [price_row("zero", Q1, 0.0, "adjusted")]
    stock_obs += [price_row(f"S{n}", Q1, 100.0) for n in range(30)]
    stock_obs += [price_row(f"S{n}", Q1, 100.0, "adjusted") for n in range(20)]
    vendor_cells = [
        tagged_row("stock", stock, f"{name} [d]{Q1}", num, path="v")
        for name, nums in vendor_values.items()
        for stock, num in zip(
            ["hole", "zero", *[f"S{n}" for n in range(30)]], [3.0, 3.0, *nums]
        )
    ]
    vendor_cells += [
        tagged_row("fund", f"F{n}", "staff", 0.5, path="v") for n in range(21)
    ]
    vendor_cells.append(tagged_row("fund", "text", "staff", "0.5"))
    vendor_cells.append(tagged_row("fund", "F", "x [d]2021-02-30", 1))
    tables = {
        "stock_obs": stock_obs,
        "tagged_cells": [
            tagged_row("fund", f"F{n}", "employees", 500.0) for n in range(20)
        ],
        "vendor_cells": vendor_cells,
    }
    output_dir = str(tmp_path_factory.mktemp("vendors") / "merged")
    vendors.merge_second_vendor(
        {name: make_staged_df(spark, name, rows) for name, rows in tables.items()},
        output_dir,
    )
    return output_dir


def test_indicators_match_when_enough_ratios_agree_with_lower_median(
    spark, two_vendors
):
    columns = [
        "indicator",
        "status",
        "known_indicator",
        "factor",
        "n_ratios",
        "n_agreeing",
    ]
    unmatched = ("unmatched", None, None, None, None)
    assert_same_rows(
        spark.read.parquet(f"{two_vendors}/translations").select(*columns),
        [
            ("lower_median", "matched", "adjusted", 1.0, 20, 20),
            ("just_agrees", "matched", "adjusted", 50.0, 20, 18),
            ("most_ratios", "matched", "close", -2.0, 30, 30),
            ("staff", "matched", "employees", 1000.0, 20, 20),
            *[
                (name, *unmatched)
                for name in ("too_few", "just_disagrees", "unrelated")
            ],
        ],
    )


def test_converted_values_only_fill_missing_values(spark, two_vendors):
    def read_saved_rows(grain: str, *entity_ids: str) -> list[tuple]:
        columns = ["entity_id", "indicator", "num", "source_indicator", "path"]
        rows = to_tuples(spark.read.parquet(f"{two_vendors}/{grain}"), columns)
        return [
            row
            for row in rows
            if row[0] in entity_ids and row[1] != "too_few" and "_d" not in row[1]
        ]

    assert_same_rows(
        read_saved_rows("stock_series", "hole", "zero"),
        [
            ("hole", "adjusted", 150.0, "just_agrees", "v"),
            ("zero", "adjusted", 0.0, "adjusted", "a.xlsx"),
            *[(stock, "close", -6.0, "most_ratios", "v") for stock in ("hole", "zero")],
            *[
                (stock, "unrelated", 3.0, "unrelated", "v")
                for stock in ("hole", "zero")
            ],
        ],
    )
    assert read_saved_rows("fund_static", "F20", "text") == [
        ("F20", "employees", 500.0, "staff", "v")
    ]
    assert read_saved_rows("fund_series", "F") == []


def test_merge_second_vendor_handles_malformed_and_duplicate_rows(spark, tmp_path):
    stocks = [f"S{n}" for n in range(20)]
    stock_obs = [price_row(stock, Q1, 2.0) for stock in [*stocks, None]]
    stock_obs += [
        price_row("S0", None, 2.0),
        price_row("S0", Q1, 2.0, None),
        price_row("hole", Q1, None),
    ]
    stock_obs += [
        price_row("S0", Q1, 1.0, "overruled", path="z"),
        price_row("S0", day(1, 4), 1.0, "both"),
    ]
    vendor_rows = [
        ("stock", stock, f"cents [d]{Q1}", 200) for stock in [*stocks, "hole", None]
    ]
    vendor_rows += [
        ("stock", "S0", f"{name} [d]{Q1}", 7) for name in ("overruled", "both")
    ]
    vendor_rows += [
        ("stock", "S0", f"cents [d]{day(1, 4)}", 0),
        ("stock", "S0", None, 1),
    ]
    vendor_rows += [("fund", "", "", 3), ("fund", "F", "blank", None)]
    vendor_rows += [
        (entity_type, "X", "size", 1) for entity_type in (None, "债/=" * 99)
    ]
    vendor_cells = [
        tagged_row(*row, path="v", row_no=n) for n, row in enumerate(vendor_rows)
    ]
    rows_by_table = {"stock_obs": stock_obs, "vendor_cells": vendor_cells}
    tables = {
        name: make_staged_df(spark, name, rows * 2)
        for name, rows in rows_by_table.items()
    }

    merged = vendors.merge_second_vendor(tables, str(tmp_path))
    assert_same_rows(
        merged.translations.select("grain", "indicator", "factor"),
        [
            ("stock_series", "cents", 0.01),
            ("stock_series", "overruled", None),
            ("fund_static", "", None),
            (None, "size", None),
            ("债/=" * 99 + "_static", "size", None),
        ],
    )
    expected_cells = [
        *[
            ("stock_series", stock, Q1, "close", 2.0, "close", "a.xlsx")
            for stock in stocks
        ],
        ("stock_series", "hole", Q1, "close", 2.0, "cents", "v"),
        ("stock_series", "S0", day(1, 4), "close", 0.0, "cents", "v"),
        ("stock_series", "S0", Q1, "overruled", 7.0, "overruled", "v"),
        ("stock_series", "S0", Q1, "both", 7.0, "both", "v"),
        ("stock_series", "S0", day(1, 4), "both", 1.0, "both", "a.xlsx"),
        ("fund_static", "", None, "", 3.0, "", "v"),
    ]
    assert_same_rows(merged.cells, expected_cells)
    translated_df = vendors.translate(
        vendors.get_measurements(tables), merged.translations
    )
    assert_same_rows(translated_df.where("entity_id != 'X'"), expected_cells)


def test_merge_second_vendor_writes_empty_tables_for_empty_input(spark, tmp_path):
    tables = {
        name: make_staged_df(spark, name, []) for name in ("stock_obs", "vendor_cells")
    }
    merged = vendors.merge_second_vendor(tables, str(tmp_path))
    assert to_tuples(merged.cells) == to_tuples(merged.translations) == []
    assert (
        spark.read.parquet(str(tmp_path / "fund_static")).columns
        == merged.cells.columns
    )


def replace_values(grid: list[list], **replacements: str) -> list[list]:
    return [[replacements.get(value, value) for value in row] for row in grid]


NAV_SHEET = replace_values(SERIES_SHEET, close="nav", volume="units")
EXPORTS = {
    "stock.prices.xlsx": [SERIES_SHEET],
    "funds.value_indicator.xlsx": [NAV_SHEET],
    "funds.perf_summary.xlsx": [SUMMARY_SHEET],
    "stock.static_info.xlsx": [TAGGED_SHEET],
    "funds.static_info.xlsx": [TAGGED_SHEET],
    "funds.topn_stocks_detail.xlsx": [replace_cell(HOLDINGS_SHEET, 2, 2, "no period")],
}
# Misnamed file path -> (expected loader, file name that would select that loader, sheets).
RECOVERABLE_FILES = {
    "a/b/prices.bak": (
        "stock_series",
        "stock.1.xlsx",
        [replace_values(SERIES_SHEET, S2="S3")],
    ),
    "navs.xlsx": (
        "fund_series",
        "funds.perf_indicator.xlsx",
        [replace_values(NAV_SHEET, units="volume")],
    ),
    "ranks.XLSX": ("fund_summary", "funds.perf_summary.xlsx", [SUMMARY_SHEET]),
    "tie.xlsx": ("fund_tagged", "funds.static_info.xlsx", [TAGGED_SHEET]),
}
UNRECOVERABLE_FILES = {
    "page.xlsx": ("unreadable", b"<html>"),
    "twice.xlsx": ("faulty", [SERIES_SHEET, SERIES_SHEET]),
    "bad_rank.xlsx": ("faulty", [replace_cell(SUMMARY_SHEET, 3, 3, "9/2")]),
    "strange.xlsx": (
        "unrecognised",
        [replace_values(SERIES_SHEET, close="x", volume="y")],
    ),
    "like_a_faulty_file.xlsx": ("unrecognised", [HOLDINGS_SHEET]),
    "bare.xlsx": ("unrecognised", []),
}
FILES = {
    **EXPORTS,
    **{
        path: case[-1]
        for path, case in (RECOVERABLE_FILES | UNRECOVERABLE_FILES).items()
    },
    ".trash/prices.xlsx": [SERIES_SHEET],
}


def test_misnamed_files_load_same_rows_as_correctly_named_files(spark, as_if_large):
    contents = {
        p: data if isinstance(data, bytes) else build_workbook(data)
        for p, data in FILES.items()
    }
    files_df = make_staged_df(
        spark, "workbooks", [{"path": p, "content": c} for p, c in contents.items()]
    )
    recovered = recovery.recover_misnamed_exports(files_df)

    renamed_files = {
        f"{path}/{name}": grids for path, (_, name, grids) in RECOVERABLE_FILES.items()
    }
    loaded_df = load_sheet_rows(
        make_staged_df(spark, "sheet_rows", grids_to_sheet_rows(renamed_files))
    ).observations()
    expected = []
    for name, *row in to_tuples(loaded_df.select("path", *CELL_KEY, *flatten_cell())):
        path = name.rpartition("/")[0]
        is_new = "S3" in row or (path == "navs.xlsx" and "volume" in row)
        expected.append((path, RECOVERABLE_FILES[path][0], *row, is_new))
    result_df = recovered.cells.select(
        "path", "loader", *CELL_KEY, *flatten_cell(), "is_new"
    )
    assert_same_rows(result_df, expected)

    scores_df = recovered.trials.where(
        "path in ('navs.xlsx', 'tie.xlsx') and score > 0"
    )
    assert_same_rows(
        scores_df.select("loader", "score"),
        [
            ("fund_series", 4),
            ("stock_series", 2),
            ("fund_tagged", 6),
            ("stock_tagged", 6),
        ],
    )


def test_recover_command_writes_cells_and_reports_unrecoverable_files(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "recover",
                "--input",
                write_workbooks(tmp_path / "in", FILES),
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    snapshot = open_snapshot(spark, output_dir)
    unrecoverable_df = snapshot.report("unfit").select("path", "reason")
    assert_same_rows(
        unrecoverable_df,
        [(path, reason) for path, (reason, _) in UNRECOVERABLE_FILES.items()],
    )
    assert set(to_tuples(snapshot.panel("stock_series"), ["path"])) == {
        ("a/b/prices.bak",)
    }


def make_price_series(
    stock_id: str, stock_name: str | None, export_year: int, prices: dict[int, float]
) -> list[dict]:
    metadata = {"stock_name": stock_name, **export_metadata(export_year)}
    return [
        price_row(stock_id, day(1, day_of_month), price, **metadata)
        for day_of_month, price in prices.items()
    ]


def test_ids_are_linked_transitively_by_matching_names_and_values(spark, tmp_path):
    stock_obs = [
        *make_price_series(
            "old", "Alpha", 2021, {1: 1.0, 2: 2.0, 3: 3.0, 4: 9.0, 5: 5.0}
        ),
        *make_price_series("mid", "Alpha", 2022, {2: 2.0, 3: 3.0, 4: 4.0, 5: 0.0}),
        *make_price_series("mid", "Beta", 2023, {6: 6.0}),
        *make_price_series("new", "Beta", 2022, {6: 6.0}),
        *make_price_series("new", None, 2024, {7: 7.0}),
        *make_price_series("half", "Alpha", 2025, {1: 8.0, 2: 2.0, 6: 8.0}),
        *make_price_series("apart", "Beta", 2025, {9: 1.0}),
    ]
    # The first timestamp falls in the session time zone's DST gap and would sort last in that zone.
    renames = {
        "Early": datetime(2024, 3, 10, 2, 30),
        "Late": datetime(2024, 3, 10, 3, 10),
    }
    fund_obs = [
        nav_row("F", Q1, 2.0, fund_name=name, exported_at=ts)
        for name, ts in renames.items()
    ]
    fund_obs.append(
        nav_row("old", Q1, 1.0, fund_name=None, exported_at=datetime(2030, 1, 1))
    )
    stitched_df = identities.stitch_security_histories(
        make_staged_df(spark, "stock_obs", stock_obs),
        make_staged_df(spark, "fund_obs", fund_obs),
        str(tmp_path),
    )

    mapping_df = spark.read.parquet(str(tmp_path / "stock_identities"))
    assert_same_rows(
        mapping_df.select("id", "security_id", "security_name"),
        [
            *[(stock_id, "new", "Beta") for stock_id in ("old", "mid", "new")],
            ("half", "half", "Alpha"),
        ]
        + [("apart", "apart", "Beta")],
    )
    series_df = spark.read.parquet(str(tmp_path / "stock_series")).where(
        "security_id = 'new'"
    )
    assert to_tuples(series_df.orderBy("obs_date"), ["num", "source_id"]) == [
        (1.0, "old"),
        *[(num, "mid") for num in (2.0, 3.0, 4.0, 0.0)],
        *[(num, "new") for num in (6.0, 7.0)],
    ]
    funds_df = stitched_df.where("entity_type = 'fund'")
    assert sorted(to_tuples(funds_df)) == [
        ("fund", "F", "Late", Q1, "nav", 2.0, "F"),
        ("fund", "old", None, Q1, "nav", 1.0, "old"),
    ]


def test_link_ids_handles_unlinked_representatives_and_large_groups(spark, as_if_large):
    values_by_id = {
        "a": (1, 7, 7),
        "b": (7, 2, 8),
        "c": (8, 8, 3),
        "x": (1, 2, 3),
        "y": (1, 2, 4),
    }
    values_by_id |= {f"z{n}": (5, 5, n + 10) for n in range(60)}
    rows = [
        price_row(stock, Q1, num, str(i))
        for stock, nums in values_by_id.items()
        for i, num in enumerate(nums)
    ]
    observations_df = make_staged_df(spark, "stock_obs", rows)
    observations_df = observations_df.selectExpr(
        "stock_id as id", "obs_date", "indicator", "num"
    )

    components_df = identities.link_ids(
        observations_df.selectExpr("id", "'n' as name").distinct(), observations_df
    )

    components = dict(to_tuples(components_df, ["id", "component"]))
    assert components.keys() == values_by_id.keys() - set("abc")
    assert (
        components["x"] == components["y"] != components["z0"]
        and len(set(components.values())) == 2
    )
