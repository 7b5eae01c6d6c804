from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from panelspark.plans import archive, maintenance
from panelspark.session import temporary_conf
from panelspark.sources.journal import Journal
from panelspark.sources.snapshots import (
    NoSnapshotError,
    open_snapshot,
    read_latest_snapshot,
    unreferenced_folders,
    write_snapshot,
)
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.sheets import JAN_28
from tests.support.tables import make_cell, make_staged_df

PROFILES = {
    "PE": [1.0, None],
    "pe": [2.0, "3e1"],
    "pe__2": [4.0, "--"],
    "div.yield": ["5", "6"],
    "振幅 (%)": [True, False],
    "stock_id": [datetime(2001, 5, 10), None],
    "": ["x", datetime(2001, 5, 10)],
}
EXPECTED_COLUMNS = {
    "__2": ["x", "2001-05-10 00:00:00"],
    "PE": [1.0, None],
    "div.yield": [5.0, 6.0],
    "pe__3": [2.0, 30.0],
    "pe__2": ["4.0", "--"],
    "stock_id__2": [datetime(2001, 5, 10), None],
    "振幅 (%)": [True, False],
}


def dataset(spark, values_by_indicator, grain="stock_static", **keys):
    rows = [
        {"grain": grain, "stock_id": f"S{i}", "stock_name": "n", **keys}
        | {"indicator": indicator, "cell": make_cell(value)}
        for indicator, values in values_by_indicator.items()
        for i, value in enumerate(values)
        if value is not None
    ]
    return make_staged_df(spark, "snapshot_cells", rows).drop("snapshot_id")


def test_snapshot_round_trips_indicator_names_and_value_types(spark, tmp_path):
    cells_df = dataset(spark, PROFILES)
    write_snapshot(cells_df, str(tmp_path / "trial 一"))
    snapshot = read_latest_snapshot(spark, str(tmp_path))
    assert_same_rows(snapshot.cells(), to_tuples(cells_df))
    (folder,) = tmp_path.glob("*/data-*/stock_static")
    for panel in (snapshot.panel("stock_static").toArrow(), pq.read_table(folder)):
        assert list(panel.to_pydict().items())[2:] == list(EXPECTED_COLUMNS.items())


def test_all_grains_pivot_into_typed_columns(spark):
    prices_df = dataset(spark, {"PE": [7.0]}, "stock_series", obs_date=JAN_28)
    pivoted = (
        archive.pivot_dataset(dataset(spark, PROFILES).union(prices_df))
        .toArrow()
        .to_pydict()
    )
    assert pivoted["grain"] == ["stock_series", "stock_static", "stock_static"]
    assert pivoted["PE"][0] == 7.0
    assert {name: pivoted[name][1:] for name in EXPECTED_COLUMNS} == EXPECTED_COLUMNS


def test_rows_are_sorted_by_key_across_files(spark, tmp_path, as_if_large):
    write_snapshot(dataset(spark, {"n": list(range(200))}), str(tmp_path))
    files = sorted(tmp_path.glob("data-*/stock_static/*.parquet"))
    ids = [i for file in files for i in pq.read_table(file)["stock_id"].to_pylist()]
    assert len(files) > 1 and ids == sorted(f"S{i}" for i in range(200))


def test_reads_latest_committed_snapshot(spark, tmp_path):
    with pytest.raises(NoSnapshotError):
        read_latest_snapshot(spark, str(tmp_path))
    for folder, snapshot_id, day, finish in [
        ("a", 2, 5, True),
        ("b", 1, 5, True),
        ("c", 3, 4, True),
        ("d", 4, 6, False),
    ]:
        write_snapshot(
            dataset(spark, {"n": [snapshot_id]}),
            str(tmp_path / folder),
            snapshot_id=snapshot_id,
            written_at=datetime(2023, 1, day),
            finish=finish,
        )
    assert read_latest_snapshot(spark, str(tmp_path)).snapshot_id == 2


def test_snapshot_overwrite_is_atomic(spark, tmp_path):
    folder = str(tmp_path)
    write_snapshot(
        dataset(spark, {"old": [1.0]}, "stock_series", obs_date=JAN_28), folder
    )
    new_df = dataset(spark, {"new": [2.0]})
    with pytest.raises(SparkRuntimeException):
        write_snapshot(new_df.union(new_df), folder)
    assert to_tuples(open_snapshot(spark, folder).cells(), ["indicator"]) == [("old",)]
    write_snapshot(new_df, folder)
    assert to_tuples(open_snapshot(spark, folder).cells(), ["indicator"]) == [("new",)]


def test_upsert_creates_new_snapshot_and_preserves_previous(spark, tmp_path):
    prices_df = dataset(
        spark, {"close": [1.0, "2", 3.0]}, "stock_series", obs_date=JAN_28
    )
    profiles_df = dataset(spark, {"sector": ["Banks"]})
    future_ts = datetime(2999, 1, 1)
    old_snapshot = write_snapshot(
        prices_df.union(profiles_df), str(tmp_path / "snapshot_1"), written_at=future_ts
    )
    key = {"stock_name": "n", "obs_date": JAN_28, "indicator": "close"}
    incoming = {"S0": 1.0, "S1": 2.0, "S2": None, "S3": 4.0}
    rows = [
        key | {"stock_id": stock_id, "num": num} for stock_id, num in incoming.items()
    ]

    outcomes_df = maintenance.upsert_snapshot(
        old_snapshot, make_staged_df(spark, "stock_obs", rows), str(tmp_path)
    )

    expected = [(1.0, "unchanged"), (2.0, "updated"), (3.0, "kept"), (4.0, "inserted")]
    assert_same_rows(outcomes_df.select("num", "outcome"), expected)
    new_snapshot = read_latest_snapshot(spark, str(tmp_path))
    assert Path(new_snapshot.folder).name == "snapshot_2"
    assert to_tuples(new_snapshot.panel("stock_series"), ["close"]) == [
        (1.0,),
        (2.0,),
        (3.0,),
        (4.0,),
    ]
    assert_same_rows(new_snapshot.cells(["stock_static"]), to_tuples(profiles_df))
    assert_same_rows(
        open_snapshot(spark, old_snapshot.folder).cells(),
        to_tuples(prices_df.union(profiles_df)),
    )


def test_only_overwritten_and_uncommitted_tables_are_unreferenced(spark, tmp_path):
    store = tmp_path / "库 1"
    prices_df = dataset(spark, {"n": [1.0]}, "stock_series", obs_date=JAN_28)
    base = write_snapshot(dataset(spark, PROFILES).union(prices_df), str(store / "a"))
    derived = write_snapshot(prices_df, str(store / "b"), base=base)
    write_snapshot(prices_df, base.folder)
    uncommitted = write_snapshot(prices_df, str(store / "c"), finish=False)
    expected = [
        snapshot.locate(snapshot.tables["stock_series"].path)
        for snapshot in (base, uncommitted)
    ]
    assert unreferenced_folders(spark, str(store)) == expected
    assert_same_rows(
        derived.cells(["stock_static"]), to_tuples(dataset(spark, PROFILES))
    )


def test_pivot_column_limit_applies_per_table(spark, tmp_path):
    indicators = {"a": [1.0], "b": [1.0]}
    cells_df = dataset(spark, indicators).union(
        dataset(spark, indicators, "stock_series", obs_date=JAN_28)
    )
    with temporary_conf(spark, "spark.sql.pivotMaxValues", "2"):
        assert len(write_snapshot(cells_df, str(tmp_path)).tables) == 2
        with pytest.raises(ValueError, match="over 2 indicators"):
            write_snapshot(dataset(spark, indicators | {"c": [1.0]}), str(tmp_path))


def test_journal_returns_latest_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(18):
        journal.append({"number": number, "text": "振幅"})
        assert journal.latest() == {"number": number, "text": "振幅"}
