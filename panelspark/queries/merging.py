"""Queries that convert, merge and pivot the staged tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.cells import flatten_cell
from panelspark.grains import CELL_KEY, FUND_SERIES, STOCK_SERIES
from panelspark.plans import consolidation, identities, panels, provenance, vendors
from panelspark.sources.tables import STAGED_TABLES, read_table, read_tables
from panelspark.workspace import new_folder, save_table

AS_OF_DATE = datetime(2024, 7, 1)


def month_end_stock_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a month-end panel of the main stock indicators from overlapping exports."""
    return panels.month_end_stock_panel(read_table(spark, data_dir, "stock_obs"))


def filled_month_end_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled monthly stock panel, including the age of each filled value."""
    return panels.filled_month_end_panel(read_table(spark, data_dir, "stock_obs"))


def pivot_stock_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel of the main stock indicators and save it with rows numbered in key order."""
    panel = panels.daily_stock_panel(read_table(spark, data_dir, "stock_obs"))
    panel.write.parquet(new_folder(spark, "stock_panel"))
    return panel


def pivot_static_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot static indicators into one typed profile row per stock."""
    return panels.static_stock_profiles(read_table(spark, data_dir, "tagged_cells"))


def consolidate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all five staged tables by cell key and save one wide table per grain."""
    tables = read_tables(spark, data_dir, *STAGED_TABLES)
    cells = consolidation.consolidate_dataset(
        tables, new_folder(spark, "dataset")
    ).cells
    return cells.select(*CELL_KEY, *flatten_cell(), "path")


def infer_panel_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the wide tables' column order and types, and flag case-insensitive name collisions."""
    tables = read_tables(spark, data_dir, "stock_obs", "tagged_cells", "holding_rows")
    return consolidation.infer_panel_schema(tables)


def split_tagged_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tagged cell's heading into an indicator, date and grain."""
    return consolidation.label_tagged_cells(read_table(spark, data_dir, "tagged_cells"))


def unpivot_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot holdings to one dated observation per metric, quarantining rows with invalid periods."""
    holding_rows = read_table(spark, data_dir, "holding_rows")
    return consolidation.unpivot_holdings(holding_rows, new_folder(spark, "quarantine"))


def normalize_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary values with peer ranks converted from text or dates to ratios."""
    return consolidation.normalize_peer_ranks(
        read_table(spark, data_dir, "summary_cells")
    )


def merge_first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock cell's first non-null value in source order, its file and the file count."""
    return provenance.merge_with_sources(
        read_table(spark, data_dir, "stock_obs"), STOCK_SERIES
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock cells with conflicting values across exports, and the value the merge selects."""
    return provenance.find_merge_conflicts(
        read_table(spark, data_dir, "stock_obs"), STOCK_SERIES
    )


def export_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock export's contribution to the merged table and whether it is redundant."""
    return provenance.export_contribution(
        read_table(spark, data_dir, "stock_obs"), STOCK_SERIES
    )


def merge_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time fund series as of the start of July 2024."""
    fund_obs = read_table(spark, data_dir, "fund_obs")
    return provenance.merge_as_of(fund_obs, FUND_SERIES, AS_OF_DATE)


def value_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the revision history of each stock value, with validity intervals."""
    stock_obs = read_table(spark, data_dir, "stock_obs")
    history = provenance.value_revision_history(stock_obs, "stock_id")
    return save_table(history, new_folder(spark, "revision_history"))


def security_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities that appear under multiple names, and the current name of each."""
    return provenance.security_name_history(
        **read_tables(spark, data_dir, "stock_obs", "fund_obs")
    )


def merge_second_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all numeric values with a second vendor's, saving the result and indicator mappings."""
    tables = read_tables(
        spark, data_dir, "stock_obs", "fund_obs", "tagged_cells", "vendor_cells"
    )
    return vendors.merge_second_vendor(tables, new_folder(spark, "two_vendors")).cells


def stitch_security_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stock and fund series to one canonical ID per security, saving the result and ID mapping."""
    tables = read_tables(spark, data_dir, "stock_obs", "fund_obs")
    folder = new_folder(spark, "stitched")
    return identities.stitch_security_histories(**tables, output_folder=folder)
