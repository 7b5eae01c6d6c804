"""Data quality checks and profiling queries for the staged tables."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.grains import FUND_SERIES, STOCK_SERIES
from panelspark.plans import consolidation, quality
from panelspark.sources.tables import read_table, read_tables
from panelspark.workspace import new_folder


def check_keys_across_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock keys that appear in more than one sheet of the same workbook."""
    return quality.find_keys_across_sheets(
        read_table(spark, data_dir, "stock_obs"), STOCK_SERIES
    )


def check_duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings cells that are duplicated within a sheet."""
    return quality.find_duplicate_holding_cells(
        read_table(spark, data_dir, "holding_rows")
    )


def check_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid date tags, periods and ranks per sheet, and quarantine the invalid rows."""
    tables = read_tables(
        spark, data_dir, "tagged_cells", "summary_cells", "holding_rows"
    )
    return consolidation.report_conversions(tables, new_folder(spark, "quarantine"))


def indicator_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage, missing values, date range and distribution of each series indicator."""
    stock_obs, fund_obs = read_tables(spark, data_dir, "stock_obs", "fund_obs").values()
    return quality.indicator_profile({STOCK_SERIES: stock_obs, FUND_SERIES: fund_obs})


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days in each stock's price series."""
    return quality.find_series_gaps(read_table(spark, data_dir, "stock_obs"))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merged values that are likely unit errors or placeholder zeros."""
    return quality.value_outliers(read_table(spark, data_dir, "stock_obs"))


def unmatched_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find held stocks that have no prices or no sector."""
    tables = read_tables(spark, data_dir, "holding_rows", "stock_obs", "tagged_cells")
    return quality.unmatched_holdings(**tables)


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles for each stock indicator."""
    return quality.approx_indicator_quantiles(read_table(spark, data_dir, "stock_obs"))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stocks and stock-days in the exports."""
    return quality.approx_distinct_coverage(read_table(spark, data_dir, "stock_obs"))


def sample_cells_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five cells per stock export."""
    return quality.sample_cells_for_audit(read_table(spark, data_dir, "stock_obs"))
