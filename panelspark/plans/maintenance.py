"""Incremental table maintenance: upsert new exports and retract invalid ones without a rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.cells import flatten_cell, to_number_cell
from panelspark.grains import FUND_SERIES, SOURCE_ORDER, STOCK_SERIES
from panelspark.operators.blocks import BLOCK, BlockedRows, semi_join_on_keys
from panelspark.operators.checks import find_key_faults, summarize_faults
from panelspark.operators.joins import Lookup, join_lookup
from panelspark.operators.merge import as_grain, merge_first_non_null
from panelspark.operators.resample import LATEST_FIRST, resample_last
from panelspark.plans.staged import filter_valid_observations
from panelspark.sources.snapshots import Snapshot, add_snapshot, empty_dataset
from panelspark.sources.upserts import UpsertTable
from panelspark.workspace import materialize, save_table

_QUARTER_KEY = ["fund_id", "fund_name", "quarter_end", "indicator"]


def upsert_snapshot(
    previous: Snapshot | None, stock_obs: DataFrame, store: str
) -> DataFrame:
    """Upsert staged stock values into the previous snapshot's data and save a new snapshot.

    Only the stock series is rewritten. The other grains are carried over without copying, and the
    previous snapshot is not modified. Returns the new stock series with each cell's `outcome`.
    """
    key_cols = list(STOCK_SERIES.cell_key)
    spark = stock_obs.sparkSession
    existing = previous.cells([STOCK_SERIES.name]) if previous else empty_dataset(spark)
    incoming = merge_first_non_null(stock_obs, STOCK_SERIES.keys)
    outcome = (
        F.when(F.isnull("cell"), "inserted")
        .when(F.isnull("num"), "kept")
        .when(F.col("cell.num") == F.col("num"), "unchanged")
        .otherwise("updated")
    )
    cell = F.coalesce(to_number_cell(F.col("num")), "cell")
    joined = existing.select(*key_cols, "cell").join(incoming, key_cols, "full")
    merged = materialize(
        joined.select(*key_cols, cell.alias("cell"), outcome.alias("outcome"))
    )
    add_snapshot(as_grain(merged, STOCK_SERIES), store, base=previous)
    return merged.select(*key_cols, *flatten_cell(), "outcome")


def refresh_quarter_ends(fund_obs: DataFrame, table_folder: str) -> DataFrame:
    """Upsert a batch of fund rows into the quarter-end table, creating the table if needed.

    Each row stores its source date and position, so earlier batches are never reread.
    Returns the table with an `outcome` column describing this batch's effect on each row.
    """
    valid_obs = filter_valid_observations(fund_obs, FUND_SERIES)
    latest = resample_last(
        valid_obs,
        FUND_SERIES.keys,
        "quarter",
        ties=SOURCE_ORDER,
        keep=["num", *SOURCE_ORDER],
    ).withColumnRenamed("obs_date", "quarter_end")
    table = UpsertTable.create(
        valid_obs.sparkSession,
        table_folder,
        latest.schema,
        _QUARTER_KEY,
        [LATEST_FIRST, *SOURCE_ORDER],
    )
    value = F.struct("num", "source_date")
    previous_values = table.read().select(*_QUARTER_KEY, value.alias("before"))
    table.upsert(latest)
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == value, "unchanged")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(previous_values, _QUARTER_KEY, "left")
        .select(*_QUARTER_KEY, "num", "source_date", "path", outcome.alias("outcome"))
    )


def save_merged_series(stock_obs: DataFrame, table_folder: str) -> UpsertTable:
    """Save the merged stock series, keeping each value's source `path` to support retractions."""
    merged = merge_first_non_null(stock_obs, STOCK_SERIES.keys, keep=["path"])
    table = UpsertTable.create(
        merged.sparkSession, table_folder, merged.schema, STOCK_SERIES.cell_key
    )
    table.upsert(merged)
    return table


def retract_faulty_exports(
    table: UpsertTable, stock_obs: DataFrame, faults_folder: str
) -> DataFrame:
    """Retract files that fail the key checks from a merged table, and save their faults.

    Only cells sourced from those files are rewritten: each falls back to its next source, or is
    deleted if there is none. Returns the affected cells with their old and new values and paths.
    """
    key_cols = list(STOCK_SERIES.cell_key)
    valid_obs = filter_valid_observations(stock_obs, STOCK_SERIES)
    blocked_rows = BlockedRows.of(valid_obs, ["path", *STOCK_SERIES.keys]).rows
    fault_cases = find_key_faults(blocked_rows, STOCK_SERIES.keys, within=[BLOCK])
    faults = save_table(summarize_faults(fault_cases), faults_folder)
    retracted_paths = Lookup.of_stored(faults.select("path"))

    affected = Lookup.of(
        join_lookup(table.read(), retracted_paths, ["path"], key_cols, "left_semi")
    )
    remaining = join_lookup(
        valid_obs, retracted_paths, ["path"], SOURCE_ORDER, "left_anti"
    )
    candidates = materialize(
        semi_join_on_keys(remaining, affected.select(*key_cols), key_cols, SOURCE_ORDER)
    )
    changes = materialize(
        affected.table.withColumnsRenamed({"num": "old_num", "path": "old_path"}).join(
            merge_first_non_null(candidates, STOCK_SERIES.keys, keep=["path"]),
            key_cols,
            "left",
        )
    )
    table.upsert(changes, deleted=F.isnull("path"))
    return changes.selectExpr(
        *key_cols, "old_num", "old_path", "num as new_num", "path as new_path"
    )
