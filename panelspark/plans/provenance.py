"""Lineage of merged values, conflicts between sources, and value and name history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.grains import SOURCE_ORDER, Grain
from panelspark.operators.blocks import BLOCK, BlockedRows
from panelspark.operators.cleaning import (
    count_source_cells,
    drop_null_observations,
    is_observation,
)
from panelspark.operators.columns import all_not_null
from panelspark.operators.joins import join_lookup
from panelspark.operators.merge import first_by, union_sheets
from panelspark.operators.runs import run_length_encode
from panelspark.plans.staged import filter_valid_observations
from panelspark.workspace import materialize

# Sorts newer export times first. Subtracting TIMESTAMP_NTZ values ignores the session time zone.
LATEST_EXPORT_FIRST = "timestamp_ntz'1970-01-01' - exported_at"


def exported_before(cutoff: datetime) -> Column:
    """Return a predicate for rows exported strictly before `cutoff`, ignoring any time zone."""
    return F.col("exported_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def merge_with_sources(obs: DataFrame, grain: Grain) -> DataFrame:
    """Return each cell's first value in source order, its `path`, and the cell's file count."""
    n_files = F.count("*").alias("n_files")
    rows = BlockedRows.of(filter_valid_observations(obs, grain), grain.cell_key).rows
    cell_key = [BLOCK, *grain.cell_key]
    values = _first_value_per_file(rows, cell_key)
    return first_by(values, cell_key, ["path"], ["num", "path"], [n_files]).drop(BLOCK)


def find_merge_conflicts(obs: DataFrame, grain: Grain) -> DataFrame:
    """Find cells whose values conflict across files, with the value range and the merged value."""
    key = grain.cell_key
    # Conflicts are rare, so filter to conflicting cells before ordering by file and value.
    conflicts = BlockedRows.of(filter_valid_observations(obs, grain), key).with_totals(
        key, SOURCE_ORDER, "low != high", low=F.min("num"), high=F.max("num")
    )
    value_counts = (
        _first_value_per_file(conflicts, [BLOCK, *key])
        .groupBy(BLOCK, *key, "num")
        .agg(F.count("*").alias("n_files"), F.min("path").alias("path"))
    )
    return (
        value_counts.groupBy(BLOCK, *key)
        .agg(
            F.sum("n_files").alias("n_files"),
            F.count("*").alias("n_values"),
            F.min("num").alias("low"),
            F.max("num").alias("high"),
            F.min_by("num", "path").alias("kept_num"),
            F.min("path").alias("kept_path"),
            (F.sum("n_files") - F.min_by("n_files", "path")).alias("n_overruled"),
        )
        .where("n_values > 1")
        .drop(BLOCK)
    )


def export_contribution(obs: DataFrame, grain: Grain) -> DataFrame:
    """Count each file's cells that supply, match or conflict with the merged value.

    Files that supply no values are `redundant`: dropping them all leaves the merge unchanged.
    """
    key = grain.cell_key
    blocks = BlockedRows.of(filter_valid_observations(obs, grain), key)
    candidate = F.struct(*SOURCE_ORDER, "num")
    candidates = blocks.with_totals(key, SOURCE_ORDER, won=F.min(candidate))
    outcome = (
        F.when(candidate == F.col("won"), "won")
        .when(F.col("num") == F.col("won.num"), "agreed")
        .otherwise("overruled")
    )
    invalid_rows = obs.where(~is_observation(obs, key, "num")).select(
        *SOURCE_ORDER, F.lit("unusable")
    )
    rows = candidates.select(*SOURCE_ORDER, outcome.alias("fate")).union(invalid_rows)
    counts = [
        F.expr(f"sum(if(fate = '{name}', n, 0)) as n_{name}")
        for name in ("unusable", "won", "agreed", "overruled")
    ]
    return (
        count_source_cells(rows, ["path", "fate"], "n")
        .groupBy("path")
        .agg(F.sum("n").alias("n_cells"), *counts)
        .withColumn("redundant", F.col("n_won") == 0)
    )


def merge_as_of(obs: DataFrame, grain: Grain, cutoff: datetime) -> DataFrame:
    """Build a point-in-time series from each cell's latest value exported before `cutoff`.

    Only `restated_later` uses look-ahead data: it flags values that differ in any later export.
    """
    is_before_cutoff = exported_before(cutoff)
    sort_key = F.when(
        is_before_cutoff, F.struct(F.expr(LATEST_EXPORT_FIRST), *SOURCE_ORDER)
    )
    later_value = F.when(~is_before_cutoff, F.col("num"))
    return (
        filter_valid_observations(obs, grain)
        .groupBy(*grain.cell_key)
        .agg(
            F.min_by(F.struct("num", "path", "exported_at"), sort_key).alias("known"),
            F.min(later_value).alias("later_low"),
            F.max(later_value).alias("later_high"),
        )
        .where(F.isnotnull("known"))
        .selectExpr(
            *grain.cell_key,
            "known.*",
            "coalesce(later_low != known.num or later_high != known.num, false) as restated_later",
        )
    )


def value_revision_history(obs: DataFrame, id_col: str) -> DataFrame:
    """Return every version of each value with its validity interval in export time (SCD type 2)."""
    cell_key = [id_col, "obs_date", "indicator"]
    blocks = BlockedRows.of(drop_null_observations(obs, cell_key, "num"), cell_key)
    series_key = [BLOCK, *cell_key]
    exports = first_by(blocks.rows, [*series_key, "exported_at"], SOURCE_ORDER, ["num"])
    max_length = (
        None if blocks.gathered else obs.select("exported_at").distinct().count()
    )
    runs = run_length_encode(
        exports, series_key, "exported_at", "num", max_length, blocks.gathered
    )
    return runs.selectExpr(
        *cell_key,
        "int(run_no) as version_no",
        "num",
        "start as valid_from",
        "end as valid_to",
        "length as n_exports",
    )


def security_name_history(stock_obs: DataFrame, fund_obs: DataFrame) -> DataFrame:
    """List the names of each renamed security, when each was seen, and which is current."""
    entity_key = ["entity_type", "entity_id"]
    name_rows = union_sheets(
        obs.select(
            F.lit(entity_type).alias("entity_type"),
            F.col(f"{entity_type}_id").alias("entity_id"),
            F.col(f"{entity_type}_name").alias("entity_name"),
            "path",
            "exported_at",
        )
        for entity_type, obs in {"stock": stock_obs, "fund": fund_obs}.items()
    )
    names = materialize(
        name_rows.where(all_not_null(["entity_id", "entity_name"]))
        .groupBy(*entity_key, "entity_name")
        .agg(
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("exported_at"),
            F.count_distinct("path").alias("n_files"),
        )
    )
    current_name = F.min_by(
        "entity_name", F.struct(F.expr(LATEST_EXPORT_FIRST), "entity_name")
    )
    name_stats = names.groupBy(*entity_key).agg(
        current_name.alias("current"), F.count("*").alias("n_names")
    )
    return join_lookup(
        names, name_stats.where("n_names > 1"), entity_key, ["entity_name"]
    ).selectExpr(
        *entity_key,
        "entity_name",
        "first_seen",
        "exported_at as last_seen",
        "n_files",
        "entity_name = current as is_current",
    )


def _first_value_per_file(rows: DataFrame, cell_key: Sequence[str]) -> DataFrame:
    """Return the first value of each cell within each file."""
    return first_by(rows, [*cell_key, "path"], SOURCE_ORDER[1:], ["num"])
