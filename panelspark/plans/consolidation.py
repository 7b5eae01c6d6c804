"""Convert the staged tables into observations, and merge those into one dataset."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.cells import as_text, flatten_cell, is_present, to_number_cell
from panelspark.functions.ranks import (
    normalize_rank_cell,
    get_invalid_rank_reason,
    parse_rank_ratio,
)
from panelspark.grains import (
    CELL_KEY,
    FUND_HOLDINGS,
    FUND_SERIES,
    SHEET_KEY,
    SOURCE_ORDER,
    SOURCE_ROW_KEY,
    STOCK_SERIES,
    Grain,
)
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators import normalize
from panelspark.operators.blocks import BLOCK, BlockedRows
from panelspark.operators.checks import check_conversions
from panelspark.operators.cleaning import (
    count_source_cells,
    drop_null_observations,
    deduplicate_by_source_position,
)
from panelspark.operators.columns import with_columns_no_pushdown
from panelspark.operators.merge import (
    as_grain,
    consolidate,
    first_row_pre_aggregation,
    union_sheets,
)
from panelspark.operators.panels import cell_type_features, profile_indicators
from panelspark.operators.resample import aligned_date
from panelspark.plans.build import BuildResult
from panelspark.plans.staged import unpivot_holding_rows, filter_valid_observations
from panelspark.sources.snapshots import write_snapshot
from panelspark.workspace import materialize_partitions, save_table

# One file can feed two staged tables, so ties are broken by table name before cell position.
STAGED_PRIORITY = ("path", "source_table", "sheet_no", "row_no", "col_no")


def staged_observations(
    tables: Mapping[str, DataFrame], rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Union the staged tables, keyed by name, into long-format observations without merging.

    Cells with an incomplete key, a missing value or a failed conversion are dropped individually.
    """
    converters = {
        "stock_obs": lambda rows: _series_observations(rows, STOCK_SERIES),
        "fund_obs": lambda rows: _series_observations(rows, FUND_SERIES),
        "tagged_cells": lambda rows: _tagged_observations(rows, rules),
        "summary_cells": lambda rows: _summary_observations(rows, rules),
        "holding_rows": lambda rows: as_grain(
            unpivot_holding_rows(rows, rules), FUND_HOLDINGS
        ),
    }
    columns = [*SOURCE_ORDER, *CELL_KEY, "cell"]
    return union_sheets(
        converters[name](rows).select(F.lit(name).alias("source_table"), *columns)
        for name, rows in tables.items()
    )


def merge_staged(
    tables: Mapping[str, DataFrame],
    rules: ExportRules = DEFAULT_RULES,
    keep_blocks: bool = False,
) -> DataFrame:
    """Merge the staged tables, keeping each cell's highest-priority value and its source `path`.

    `keep_blocks` retains the `BLOCK` column, so cells can be aligned within a block without
    another shuffle.
    """
    # Prefer fund_id so that a fund's holdings stay co-located, as they are in the exports.
    block_key = ["grain", F.coalesce("fund_id", "stock_id"), aligned_date()]
    pre_aggregation = first_row_pre_aggregation(
        CELL_KEY, STAGED_PRIORITY, spread_by=["path"]
    )
    blocks = BlockedRows.of(
        staged_observations(tables, rules), block_key, thinning=pre_aggregation
    )
    merged = consolidate([blocks.rows], STAGED_PRIORITY, within=[BLOCK])
    return merged if keep_blocks else merged.drop(BLOCK)


def consolidate_dataset(
    tables: Mapping[str, DataFrame],
    output_folder: str,
    rules: ExportRules = DEFAULT_RULES,
) -> BuildResult:
    """Merge the staged tables into a snapshot and quarantine cells that fail conversion."""
    cells = materialize_partitions(merge_staged(tables, rules), "grain")
    problems = find_conversion_problems(tables, rules)
    reports = {} if problems is None else {"quarantine": problems}
    return BuildResult(write_snapshot(cells, output_folder, reports=reports), cells)


def infer_panel_schema(
    tables: Mapping[str, DataFrame], rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Infer the wide tables' column order and types, and flag case-insensitive name collisions."""
    type_features = cell_type_features()
    cells = staged_observations(tables, rules).withColumns(type_features)
    counts = count_source_cells(
        cells, ["source_table", "grain", "indicator", *type_features]
    )
    lower_name = F.translate(
        "indicator", string.ascii_uppercase, string.ascii_lowercase
    )
    return profile_indicators(counts, F.sum("n_cells").alias("n_values")).select(
        "grain",
        "indicator",
        F.row_number()
        .over(Window.partitionBy("grain").orderBy("indicator"))
        .alias("column_no"),
        "value_type",
        "n_values",
        (F.count("*").over(Window.partitionBy("grain", lower_name)) > 1).alias(
            "case_clash"
        ),
    )


def find_conversion_problems(
    tables: Mapping[str, DataFrame], rules: ExportRules = DEFAULT_RULES
) -> DataFrame | None:
    """Return each invalid date tag, period and rank with its `raw_value`.

    Returns None if no check applies to the given tables.
    """
    checks = {
        "tagged_cells": [_find_invalid_tags],
        "summary_cells": [_find_invalid_periods, _find_invalid_ranks],
        "holding_rows": [_find_invalid_periods],
    }
    problem_dfs = [
        check(rows, rules).select(F.lit(name).alias("source_table"), "*")
        for name, rows in tables.items()
        for check in checks.get(name, [])
    ]
    return union_sheets(problem_dfs).distinct() if problem_dfs else None


def report_conversions(
    tables: Mapping[str, DataFrame],
    quarantine_folder: str,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine rows that fail conversion, and count them per sheet and problem."""
    return (
        save_table(find_conversion_problems(tables, rules), quarantine_folder)
        .groupBy("source_table", *SHEET_KEY, "problem")
        .agg(F.count("*").alias("n_rows"), F.min("row_no").alias("first_row_no"))
    )


def label_tagged_cells(tagged_cells: DataFrame) -> DataFrame:
    """Derive each tagged cell's `indicator`, `obs_date` and `grain` (null for invalid headings)."""
    labelled = normalize.split_tagged_labels(
        deduplicate_by_source_position(tagged_cells)
    )
    grain = F.when(F.isnotnull("indicator"), F.col("grain")).alias("grain")
    with_grain = normalize.assign_grain(labelled, "entity_type")
    return with_grain.select(*SOURCE_ORDER, "indicator", "obs_date", grain)


def unpivot_holdings(
    holding_rows: DataFrame, quarantine_folder: str, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot each holdings row into one observation per metric, quarantining invalid periods."""
    dated = normalize.resolve_report_periods(holding_rows, rules=rules)
    invalid = check_conversions(dated, "period_label", "obs_date").drop("obs_date")
    quarantined = deduplicate_by_source_position(invalid).withColumn(
        "problem", F.lit("bad_period")
    )
    quarantined.write.parquet(quarantine_folder)
    cells = unpivot_holding_rows(deduplicate_by_source_position(holding_rows), rules)
    return cells.select(*SOURCE_ROW_KEY, "indicator", *FUND_HOLDINGS.keys, "cell.num")


def normalize_peer_ranks(
    summary_cells: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Convert ranks to ratios, returning every summary value with its period end and `outcome`."""
    cell = F.col("cell")
    is_rank = F.col("indicator").eqNullSafe(rules.rank_indicator)
    rows = deduplicate_by_source_position(
        summary_cells.where(is_present(cell, rules.missing_texts))
    )
    rows = with_columns_no_pushdown(
        rows, converted=F.when(is_rank, normalize_rank_cell(cell))
    )
    outcome = (
        F.when(~is_rank, "untouched")
        .when(F.isnull("converted"), "invalid")
        .when(cell["text"].isNotNull(), "from_text")
        .otherwise("from_date")
    )
    return (
        normalize.resolve_report_periods(rows, rules=rules)
        .withColumns({"outcome": outcome, "cell": F.coalesce("converted", cell)})
        .select(
            *SOURCE_ORDER,
            "fund_id",
            "obs_date",
            "indicator",
            "outcome",
            *flatten_cell()
        )
    )


def _series_observations(obs: DataFrame, grain: Grain) -> DataFrame:
    return as_grain(
        filter_valid_observations(obs, grain).withColumn(
            "cell", to_number_cell(F.col("num"))
        ),
        grain,
    )


def _tagged_observations(tagged_cells: DataFrame, rules: ExportRules) -> DataFrame:
    entity_cols = ["entity_id", "entity_name"]
    non_null = drop_null_observations(
        tagged_cells, entity_cols, missing_texts=rules.missing_texts
    )
    labelled = normalize.split_tagged_labels(non_null).where(F.isnotnull("indicator"))
    return normalize.assign_grain(labelled, "entity_type")


def _summary_observations(summary_cells: DataFrame, rules: ExportRules) -> DataFrame:
    dated = normalize.resolve_report_periods(summary_cells, rules=rules)
    non_null = drop_null_observations(
        dated, FUND_SERIES.cell_key, missing_texts=rules.missing_texts
    )
    converted = normalize.transform_indicator(
        non_null, rules.rank_indicator, normalize_rank_cell
    )
    return as_grain(converted.where(F.isnotnull("cell")), FUND_SERIES)


def _find_invalid_tags(tagged_cells: DataFrame, _rules: ExportRules) -> DataFrame:
    invalid = check_conversions(
        normalize.split_tagged_labels(tagged_cells), "heading", "indicator"
    )
    return _to_problem_rows(invalid, F.lit("bad_tag"), F.col("heading"))


def _find_invalid_periods(rows: DataFrame, rules: ExportRules) -> DataFrame:
    dated = normalize.resolve_report_periods(rows, rules=rules)
    invalid = check_conversions(dated, "period_label", "obs_date")
    return _to_problem_rows(invalid, F.lit("bad_period"), F.col("period_label"))


def _find_invalid_ranks(summary_cells: DataFrame, rules: ExportRules) -> DataFrame:
    cell = F.col("cell")
    is_rank = F.col("indicator") == rules.rank_indicator
    ranks = summary_cells.where(is_rank & is_present(cell, rules.missing_texts))
    invalid = check_conversions(ranks, cell, parse_rank_ratio(cell))
    return _to_problem_rows(invalid, get_invalid_rank_reason(cell), as_text(cell))


def _to_problem_rows(rows: DataFrame, problem: Column, raw_value: Column) -> DataFrame:
    position_cols = [name for name in SOURCE_ORDER if name in rows.columns]
    return rows.select(
        *position_cols, problem.alias("problem"), raw_value.alias("raw_value")
    )
