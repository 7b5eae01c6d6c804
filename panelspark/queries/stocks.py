"""Stock analytics and modeling queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans import aggregates, indicators, models, networks, stocks
from panelspark.sources.tables import read_table, read_tables
from panelspark.workspace import new_folder

OUT_OF_SAMPLE_START = date(2024, 7, 1)


def monthly_stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly price bars with total volume and month-over-month return."""
    return stocks.monthly_stock_returns(read_table(spark, data_dir, "stock_obs"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, 20-day mean and 20-day volatility for each price observation."""
    return stocks.rolling_volatility(read_table(spark, data_dir, "stock_obs"))


def cross_section_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize and rank each indicator across all stocks at each month end."""
    return stocks.cross_section_scores(read_table(spark, data_dir, "stock_obs"))


def valuation_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns for each price-to-book quintile."""
    return stocks.valuation_quintile_returns(read_table(spark, data_dir, "stock_obs"))


def build_sector_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily market-cap-weighted price indices for each sector and the overall market."""
    tables = read_tables(spark, data_dir, "stock_obs", "tagged_cells")
    return aggregates.build_sector_indices(**tables)


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between stock indicators."""
    return indicators.indicator_correlations(read_table(spark, data_dir, "stock_obs"))


def indicator_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the main stock indicators."""
    return indicators.principal_components(read_table(spark, data_dir, "stock_obs"))


def match_indicator_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators that are aliases of the same measure by comparing their values."""
    tables = read_tables(spark, data_dir, "stock_obs", "fund_obs", "tagged_cells")
    return indicators.match_indicator_aliases(**tables)


def security_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock IDs that are linked through shared names."""
    tables = read_tables(spark, data_dir, "stock_obs", "holding_rows")
    return networks.security_identity_groups(**tables)


def approx_correlated_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five approximate nearest neighbors by daily return correlation."""
    return networks.approx_correlated_stocks(read_table(spark, data_dir, "stock_obs"))


def fit_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on data before July 2024, then predict out-of-sample price growth."""
    stock_obs = read_table(spark, data_dir, "stock_obs")
    return models.fit_return_model(
        stock_obs, OUT_OF_SAMPLE_START, new_folder(spark, "return_model")
    )


def cluster_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into six peer groups by valuation and trading activity."""
    return models.cluster_stocks(read_table(spark, data_dir, "stock_obs"))


def predict_stock_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's actual sector and the one predicted from its indicators; report accuracy."""
    tables = read_tables(spark, data_dir, "stock_obs", "tagged_cells")
    return models.predict_stock_sector(
        **tables, report_folder=new_folder(spark, "accuracy")
    )


def impute_month_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing month-end price-to-book values, and include estimates for observed ones."""
    return models.impute_month_end_values(read_table(spark, data_dir, "stock_obs"))
