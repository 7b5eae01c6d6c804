"""Queries that read, align, publish and update saved datasets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.cells import flatten_cell
from panelspark.grains import CELL_KEY
from panelspark.operators.resample import align_dataset
from panelspark.plans import archive, maintenance
from panelspark.plans.provenance import exported_before
from panelspark.sources import snapshots
from panelspark.sources.tables import read_table
from panelspark.workspace import new_folder

INCREMENTAL_LOAD_START = datetime(2024, 7, 1)


def align_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the latest snapshot to month and quarter ends, keeping each indicator's latest value."""
    aligned = align_dataset(archive.get_latest_dataset(*_read_archive(spark, data_dir)))
    return aligned.select(*CELL_KEY, *flatten_cell(), "source_date")


def align_latest_snapshot_last_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the latest snapshot to month and quarter ends, keeping one cell per key and period."""
    aligned = align_dataset(
        archive.get_latest_dataset(*_read_archive(spark, data_dir)), "last_cell"
    )
    return aligned.select(*CELL_KEY, *flatten_cell(), "source_date", "n_lost")


def pivot_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest snapshot's grains into wide panels with one typed column per indicator."""
    return archive.pivot_dataset(
        archive.get_latest_dataset(*_read_archive(spark, data_dir))
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between the two latest completed snapshots."""
    runs, cells = _read_archive(spark, data_dir)
    new_cells, old_cells = (
        archive.get_run_cells(cells, run) for run in archive.get_latest_runs(runs, 2)
    )
    return archive.diff_datasets(old_cells, new_cells)


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every run as wide tables, then list the store contents visible to readers."""
    store_path = new_folder(spark, "snapshots")
    archive.publish_runs(*_read_archive(spark, data_dir), store_path)
    return archive.describe_store(spark, store_path)


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save only the latest run and return the sizes of the tables written."""
    store_path = new_folder(spark, "snapshots")
    archive.publish_latest_run(*_read_archive(spark, data_dir), store_path)
    return archive.describe_store(spark, store_path)


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every run, then read the latest completed run's cells back from its wide tables."""
    store_path = new_folder(spark, "snapshots")
    archive.publish_runs(*_read_archive(spark, data_dir), store_path)
    try:
        cells = snapshots.read_latest_snapshot(spark, store_path).cells()
    except snapshots.NoSnapshotError:
        cells = snapshots.empty_dataset(spark)
    return cells.select(*CELL_KEY, *flatten_cell())


def upsert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged stock exports into the latest snapshot and save the result as a new one."""
    store_path = new_folder(spark, "snapshots")
    previous_snapshot = archive.publish_latest_run(
        *_read_archive(spark, data_dir), store_path
    )
    return maintenance.upsert_snapshot(
        previous_snapshot, read_table(spark, data_dir, "stock_obs"), store_path
    )


def refresh_quarter_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save quarter-end fund values exported before July 2024, then load later exports incrementally."""
    fund_obs = read_table(spark, data_dir, "fund_obs")
    is_initial_load = exported_before(INCREMENTAL_LOAD_START)
    folder = new_folder(spark, "quarter_ends")
    maintenance.refresh_quarter_ends(fund_obs.where(is_initial_load), folder)
    return maintenance.refresh_quarter_ends(fund_obs.where(~is_initial_load), folder)


def retract_faulty_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the merged stock series, then retract the data from files that fail the key checks."""
    stock_obs = read_table(spark, data_dir, "stock_obs")
    folder = new_folder(spark, "stock_series")
    table = maintenance.save_merged_series(stock_obs, f"{folder}/table")
    return maintenance.retract_faulty_exports(table, stock_obs, f"{folder}/withdrawn")


def _read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = read_table(spark, data_dir, "snapshot_runs")
    return runs, read_table(spark, data_dir, "snapshot_cells")
