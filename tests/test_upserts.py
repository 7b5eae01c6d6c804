from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelspark.grains import STOCK_SERIES
from panelspark.operators.merge import merge_first_non_null
from panelspark.plans import maintenance
from panelspark.sources import upserts
from panelspark.sources.journal import Journal
from panelspark.sources.tables import read_table
from panelspark.sources.upserts import UpsertTable
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.traffic import track_shuffle_metrics


def rows(spark, *values: str):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(values)} AS t(key, value)")


def create(spark, folder, priority=()):
    return UpsertTable.create(
        spark, str(folder), "key string, value int", ["key"], priority
    )


def test_upsert_updates_deletes_and_reinserts_rows(spark, tmp_path):
    table = create(spark, tmp_path)
    assert to_tuples(table.read()) == []
    table.upsert(rows(spark, "('a', 1)", "('b', 1)", "(NULL, 1)"))
    snapshot_df = table.read()
    table.upsert(rows(spark, "('a', NULL)", "(NULL, 2)"), deleted=F.isnull("value"))
    assert_same_rows(table.read(), [("b", 1), (None, 2)])
    table.upsert(rows(spark, "('a', 3)"))
    assert_same_rows(
        UpsertTable(spark, str(tmp_path)).read(), [("a", 3), ("b", 1), (None, 2)]
    )
    assert_same_rows(snapshot_df, [("a", 1), ("b", 1), (None, 1)])


def test_priority_overrides_write_order_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "SEGMENTS_PER_FOLD", 2)
    for value in [5, 3, 9, 7, 8]:
        table = create(spark, tmp_path, priority=["value"])
        table.upsert(rows(spark, f"('a', {value})", f"('{value}', 0)"))
    assert_same_rows(table.read(), [("a", 3), *[(key, 0) for key in "53978"]])
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 2
    unreferenced = {Path(folder).name for folder in table.unreferenced_folders()}
    live = {Path(file).parent.name for file in table.read().inputFiles()}
    assert (
        unreferenced
        == {folder.name for folder in tmp_path.glob("segment-*")} - live
        != set()
    )


def test_read_and_compaction_scan_each_segment_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "SEGMENTS_PER_FOLD", 4)
    table = create(spark, tmp_path)
    table.upsert(rows(spark, "('a', 1)", "('', NULL)", "(NULL, 1)"))
    table.upsert(rows(spark, "('b', 1)").where("false"))
    table.upsert(rows(spark, "('a', 2)", "(NULL, 2)"))
    with track_shuffle_metrics(spark) as read_metrics:
        actual = {tuple(row) for row in table.read().collect()}
    with track_shuffle_metrics(spark) as compaction_metrics:
        table.upsert(rows(spark, "('a', 2)", "(NULL, 2)"))
    assert (read_metrics.n_scanned, compaction_metrics.n_scanned) == (5, 7)
    assert actual == {("a", 2), ("", None), (None, 2)}
    assert_same_rows(table.read(), list(actual))


def test_reads_segments_without_size_metadata(spark, tmp_path):
    table = create(spark, tmp_path)
    table.upsert(rows(spark, "('a', 1)", "('b', 1)"))
    journal = Journal(spark, f"{tmp_path}/_versions")
    state = journal.latest()
    segments_without_size = [
        {"name": seg["name"], "level": seg["level"]} for seg in state["segments"]
    ]
    journal.append({**state, "segments": segments_without_size})
    table.upsert(rows(spark, "('a', 2)"))
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])


def test_skewed_key_is_read_by_multiple_tasks(spark, tmp_path, as_if_large):
    cells_df = spark.range(1000).selectExpr(
        "'a' as key", "string(id) as indicator", "id as value"
    )
    table = UpsertTable.create(
        spark, str(tmp_path), cells_df.schema, ["key", "indicator"]
    )
    table.upsert(cells_df)
    table.upsert(cells_df)
    with track_shuffle_metrics(spark) as read_metrics:
        assert len(table.read().collect()) == 1000
    assert read_metrics.largest_task < 1000


def test_read_raises_when_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        UpsertTable(spark, str(tmp_path)).read()


def test_repaired_table_matches_merge_without_retracted_files(spark, odd_dir, tmp_path):
    obs_df = read_table(spark, odd_dir, "stock_obs")
    table = maintenance.save_merged_series(obs_df, str(tmp_path / "table"))
    repairs_df = maintenance.retract_faulty_exports(
        table, obs_df, str(tmp_path / "withdrawn")
    )
    assert {path is None for (path,) in to_tuples(repairs_df, ["new_path"])} == {
        True,
        False,
    }
    remaining_df = obs_df.join(
        spark.read.parquet(str(tmp_path / "withdrawn")), "path", "left_anti"
    )
    expected_df = merge_first_non_null(remaining_df, STOCK_SERIES.keys, keep=["path"])
    assert_same_rows(table.read(), to_tuples(expected_df))


def test_refresh_quarter_ends_is_idempotent(spark, odd_dir, tmp_path):
    obs_df = read_table(spark, odd_dir, "fund_obs")
    initial_rows = to_tuples(maintenance.refresh_quarter_ends(obs_df, str(tmp_path)))
    rerun_df = maintenance.refresh_quarter_ends(obs_df, str(tmp_path))
    assert_same_rows(rerun_df, [(*row[:-1], "unchanged") for row in initial_rows])
