from datetime import date, datetime
from pathlib import Path

import pytest

from panelspark import cli
from panelspark.grains import GRAINS
from panelspark.layouts import ExportRules
from panelspark.plans.build import build_dataset, build_strictly_with_retry, load_as
from panelspark.plans.consolidation import merge_staged
from panelspark.plans.incremental import ResumableBuild
from panelspark.plans.loading import load_sheet_rows
from panelspark.plans.staged import get_peer_ranks
from panelspark.sources.snapshots import open_snapshot
from panelspark.sources.workbooks import scan_workbooks
from panelspark.workspace import get_shared_folder
from tests.support.by_hand import summary_row
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.sheets import (
    FEB_1,
    JAN_28,
    JAN_29,
    MAR_31,
    SAMPLE_EXPORTS,
    SERIES_SHEET,
    SUMMARY_SHEET,
    replace_cell,
)
from tests.support.tables import make_staged_df, grids_to_sheet_rows
from tests.support.workbooks import build_workbook, write_workbooks

SOURCE_FILES = SAMPLE_EXPORTS | {
    "z late/_补/stocks.xlsx": [
        replace_cell(replace_cell(SERIES_SHEET, 2, 4, 99), 3, 4, 600)
    ],
    "Redo/stock.prices.xlsx": [[*SERIES_SHEET, SERIES_SHEET[2]]],
    "stock.empty.xlsx": b"",
    "~$stock.prices.xlsx": b"lock",
    ".trash/stock.prices.xlsx": [replace_cell(SERIES_SHEET, 2, 3, -1)],
}


def read_all_files(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    return write_workbooks(tmp_path_factory.mktemp("exports"), SOURCE_FILES)


@pytest.fixture(scope="module")
def snapshot(spark, tree, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store") / "first")
    build_dataset(spark, tree, folder)
    return open_snapshot(spark, folder)


def test_overlapping_files_merge_cell_by_cell_into_sorted_tables(snapshot):
    assert set(snapshot.tables) == set(GRAINS)
    series_df = snapshot.panel("stock_series")
    assert series_df.columns == [
        "stock_id",
        "stock_name",
        "obs_date",
        "close",
        "r [单位]%",
        "volume",
    ]
    assert to_tuples(series_df)[:4] == [
        ("S1", "Alpha", JAN_28, 10, None, 500),
        ("S1", "Alpha", JAN_29, 11, None, 600),
        ("S1", "Alpha", FEB_1, 12, None, 700),
        ("S1", "Alpha", MAR_31, None, 40.5, None),
    ]
    assert to_tuples(snapshot.panel("fund_static")) == [
        ("S1", "Alpha", datetime(2001, 5, 10), "Banks"),
        ("S2", "Beta", None, "Energy"),
    ]


def test_quarantined_and_skipped_files_are_reported(snapshot):
    assert_same_rows(
        snapshot.report("quarantine").select("path", "fault"),
        [
            ("Redo/stock.prices.xlsx", "duplicate_cell"),
            ("stock.empty.xlsx", "unreadable"),
        ],
    )
    assert_same_rows(
        snapshot.report("skipped"),
        [("~$stock.prices.xlsx", "unmatched"), (".trash/stock.prices.xlsx", "ignored")],
    )


def test_failed_strict_build_leaves_output_unchanged(tree, snapshot, caplog):
    files_before = read_all_files(snapshot.folder)
    assert (
        cli.main(["build", "--strict", "--input", tree, "--output", snapshot.folder])
        == 1
    )
    assert "Redo/stock.prices.xlsx: duplicate_cell" in caplog.text
    assert read_all_files(snapshot.folder) == files_before


def test_strict_build_succeeds_on_retry_without_rejected_files(spark, tmp_path):
    files = {
        "stock.xlsx": build_workbook([SERIES_SHEET]),
        "b/stock.xlsx": b"",
        "B/stock.xlsx": b"",
        "x": b"",
    }
    workbooks_df = make_staged_df(
        spark, "workbooks", [{"path": p, "content": c} for p, c in files.items()]
    )
    assert to_tuples(build_strictly_with_retry(workbooks_df, str(tmp_path))) == [
        (1, 3, 1, 2, "B/stock.xlsx", False, 0, 0),
        (2, 1, 1, 0, None, True, 1, 6),
    ]


def test_directory_without_exports_builds_empty_dataset(spark, tmp_path):
    tree = write_workbooks(tmp_path / "in", {"notes.txt": b"x"})
    assert (
        cli.main(
            ["build", "--strict", "--input", tree, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert open_snapshot(spark, str(tmp_path / "out")).cells().isEmpty()


def test_align_command_resamples_latest_snapshot_to_period_ends(
    spark, snapshot, tmp_path
):
    assert (
        cli.main(["align", "--store", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    store_dir = str(Path(snapshot.folder).parent)
    assert (
        cli.main(["align", "--store", store_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    aligned_df = open_snapshot(spark, str(tmp_path / "out")).panel("stock_series")
    assert to_tuples(aligned_df)[0] == ("S1", "Alpha", date(2021, 1, 31), 11, None, 600)


def test_resumed_build_skips_processed_files(spark, snapshot, tmp_path):
    tree = write_workbooks(tmp_path / "in", SOURCE_FILES)
    output_dir = str(tmp_path / "out")
    partial_build = ResumableBuild(scan_workbooks(spark, tree), output_dir)
    assert partial_build.run(files_per_step=4, max_steps=1) is None
    assert open_snapshot(spark, output_dir) is None

    processed_paths = [
        path for (path,) in to_tuples(partial_build.dataset.ledger.read(), ["path"])
    ]
    assert len(processed_paths) == 4
    # Corrupt the processed files so that re-reading any of them would change the result.
    write_workbooks(tmp_path / "in", dict.fromkeys(processed_paths, b"spoiled"))

    assert cli.main(["resume", "--input", tree, "--output", output_dir]) == 0
    resumed = open_snapshot(spark, output_dir)
    assert_same_rows(resumed.cells(), to_tuples(snapshot.cells()))
    assert_same_rows(
        resumed.report("quarantine"), to_tuples(snapshot.report("quarantine"))
    )


def test_build_retains_only_merged_cells_in_workspace(spark, tree, tmp_path):
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    dataset = build_dataset(spark, tree, str(tmp_path))
    (retained_dir,) = set(Path(get_shared_folder(spark)).iterdir()) - paths_before
    assert all(retained_dir.name in file for file in dataset.cells.inputFiles())


def test_explicit_loader_reads_misnamed_export(spark, tmp_path):
    tree = write_workbooks(
        tmp_path / "导 入",
        {"stock 副本.bak": [SUMMARY_SHEET], "stock.xlsx": [SERIES_SHEET]},
    )
    command = [
        "load",
        "--input",
        f"{tree}/stock 副本.bak",
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main([*command, "--loader", "fund_summary"]) == 0
    reference_df = make_staged_df(
        spark,
        "sheet_rows",
        grids_to_sheet_rows({"funds.perf_summary.xlsx": [SUMMARY_SHEET]}),
    )
    expected = to_tuples(load_sheet_rows(reference_df).observations().drop("path"))
    assert len(expected) == 4
    assert_same_rows(
        open_snapshot(spark, str(tmp_path / "out")).cells().drop("path"), expected
    )
    with pytest.raises(ValueError, match="unknown loader"):
        load_as(spark, tree, "bonds", str(tmp_path / "other"))


def test_custom_export_rules_apply_consistently_to_sheets_and_staged_tables(spark):
    rules = ExportRules(
        period_months={"春季": 3}, rank_indicator="place", missing_texts=("?",)
    )
    sheet = [
        ["title"],
        ["id", "name", "2021年春季", None, "x", "y", "z"],
        [None, None, "note", "place"],
        ["F", "n", "N/A", "1/4"],
        ["G", "n", "?", "?"],
    ]
    sheet_df = make_staged_df(
        spark, "sheet_rows", grids_to_sheet_rows({"funds.perf_summary.xlsx": [sheet]})
    )
    staged_rows = [
        summary_row(row[0], "2021年春季", row[i], sheet[2][i])
        for row in sheet[3:]
        for i in (2, 3)
    ]
    cells_df = make_staged_df(spark, "summary_cells", staged_rows)
    expected = [(MAR_31, "note", None, "N/A"), (MAR_31, "place", 0.25, None)]
    for actual_df in (
        load_sheet_rows(sheet_df, rules=rules).observations(),
        merge_staged({"summary_cells": cells_df}, rules),
    ):
        assert_same_rows(
            actual_df.select("obs_date", "indicator", "cell.num", "cell.text"), expected
        )
    assert to_tuples(get_peer_ranks(cells_df, rules)) == [("F", MAR_31, 0.25)]
