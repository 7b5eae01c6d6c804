"""Archive of previous builds, stored as two tables: runs and their cells in long format."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.cells import flatten_cell
from panelspark.functions.constants import create_literal_df
from panelspark.grains import CELL_KEY, ROW_KEY
from panelspark.operators.merge import union_sheets
from panelspark.operators.panels import pivot_cells, plan_columns
from panelspark.session import run_concurrently
from panelspark.sources.snapshots import (
    Snapshot,
    list_snapshots,
    snapshot_folder,
    write_snapshot,
)

log = logging.getLogger(__name__)

_STORE_LISTING_SCHEMA = (
    "snapshot_id long, grain string, n_rows long, n_indicators long, n_cells long, "
    "is_newest boolean"
)


def get_latest_runs(runs_df: DataFrame, n: int) -> list[Row | None]:
    """Return the latest `n` finished runs, newest first, padded with None. IDs only break ties."""
    latest_runs = (
        runs_df.where("finished")
        .orderBy(F.desc("written_at"), F.desc("snapshot_id"))
        .take(n)
    )
    if not latest_runs:
        log.warning("no snapshot is finished")
    for run in latest_runs:
        log.info(
            "chose snapshot %d (%s) of %s", run.snapshot_id, run.folder, run.written_at
        )
    return latest_runs + [None] * (n - len(latest_runs))


def get_run_cells(cells: DataFrame, run: Row | None) -> DataFrame:
    """Return the cells saved by `run`, or an empty DataFrame if `run` is None."""
    run_filter = (
        F.lit(False) if run is None else F.col("snapshot_id") == run.snapshot_id
    )
    return cells.where(run_filter).drop("snapshot_id")


def get_latest_dataset(runs_df: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the dataset of the latest finished run."""
    (run,) = get_latest_runs(runs_df, 1)
    return get_run_cells(cells, run)


def diff_datasets(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the cells `added`, `removed` or `changed` in kind or value, with old and new values."""
    renamed_dfs = [
        old_df.withColumnRenamed("cell", "old"),
        new_df.withColumnRenamed("cell", "new"),
    ]
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        union_sheets(renamed_dfs)
        .groupBy(*CELL_KEY)
        .agg(
            F.any_value("old", True).alias("old"), F.any_value("new", True).alias("new")
        )
        .where("not (old <=> new)")
        .select(
            *CELL_KEY,
            change_type.alias("outcome"),
            *flatten_cell("old", "old_"),
            *flatten_cell("new", "new_"),
        )
    )


def pivot_dataset(cells: DataFrame) -> DataFrame:
    """Pivot all grains into a single wide table with one typed column per indicator.

    An indicator that occurs in multiple grains gets one column, with a type compatible with each.
    """
    columns = plan_columns(cells.withColumn("grain", F.lit("all"))).get("all", [])
    return pivot_cells(cells, ROW_KEY, columns)


def publish_run(cells: DataFrame, run: Row, store: str) -> Snapshot:
    """Write a run as wide tables to its own folder in `store`.

    The completion marker is written only if the run is finished.
    """
    return write_snapshot(
        get_run_cells(cells, run),
        snapshot_folder(store, run.snapshot_id),
        snapshot_id=run.snapshot_id,
        written_at=run.written_at,
        finish=run.finished,
    )


def publish_latest_run(
    runs_df: DataFrame, cells: DataFrame, store: str
) -> Snapshot | None:
    """Publish the latest finished run, if there is one."""
    (run,) = get_latest_runs(runs_df, 1)
    return None if run is None else publish_run(cells, run, store)


def publish_runs(runs_df: DataFrame, cells: DataFrame, store: str) -> None:
    """Publish every run. `runs_df` has only one row per build, so it is safe to collect."""
    publish_jobs = [
        partial(publish_run, cells, run, store) for run in runs_df.collect()
    ]
    run_concurrently(runs_df.sparkSession, publish_jobs)


def describe_store(spark: SparkSession, store: str) -> DataFrame:
    """Return the table sizes of every finished snapshot in `store`."""
    snapshots = list_snapshots(spark, store)
    if not snapshots:
        return create_literal_df(spark, [], _STORE_LISTING_SCHEMA)
    return union_sheets(
        snapshot.sizes().select(
            F.lit(snapshot.snapshot_id).cast("long").alias("snapshot_id"),
            "*",
            F.lit(snapshot is snapshots[-1]).alias("is_newest"),
        )
        for snapshot in snapshots
    )
