"""Analytics queries for funds and their holdings."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans import (
    aggregates,
    funds,
    holdings,
    models,
    networks,
    next_holdings,
    portfolios,
)
from panelspark.sources.tables import read_table, read_tables
from panelspark.workspace import new_folder


def reconcile_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported quarterly returns with the returns implied by NAV per unit."""
    return funds.reconcile_fund_returns(
        **read_tables(spark, data_dir, "summary_cells", "fund_obs")
    )


def fund_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown and recovery date."""
    return funds.fund_drawdowns(read_table(spark, data_dir, "fund_obs"))


def peer_rank_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter fund transitions between peer-rank quartiles."""
    return funds.peer_rank_transitions(read_table(spark, data_dir, "summary_cells"))


def top_funds_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten funds by return for each fund type and quarter."""
    return funds.top_funds_by_type(
        **read_tables(spark, data_dir, "summary_cells", "tagged_cells")
    )


def fund_quarter_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine series, summary, holdings and fund type into one row per fund and quarter."""
    table_names = ("fund_obs", "summary_cells", "holding_rows", "tagged_cells")
    return funds.fund_quarter_panel(**read_tables(spark, data_dir, *table_names))


def fit_fund_market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each fund's alpha and beta against monthly stock market returns."""
    return models.fit_fund_market_betas(
        **read_tables(spark, data_dir, "fund_obs", "stock_obs")
    )


def value_holdings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each holding at the latest stock price as of the report date."""
    tables = read_tables(spark, data_dir, "holding_rows", "stock_obs")
    return holdings.value_holdings_as_of(**tables)


def fund_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fund's holdings by stock sector and quarter."""
    tables = read_tables(spark, data_dir, "holding_rows", "tagged_cells")
    return holdings.fund_sector_exposure(**tables)


def holdings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the positions that each fund opened, closed, increased or reduced between quarters."""
    return holdings.holdings_changes(read_table(spark, data_dir, "holding_rows"))


def stock_fund_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fund crowding and the largest holder for each stock and quarter."""
    return holdings.stock_fund_ownership(read_table(spark, data_dir, "holding_rows"))


def similar_fund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of funds that have at least 60% of their stocks in common in a quarter."""
    return networks.similar_fund_pairs(read_table(spark, data_dir, "holding_rows"))


def fund_clone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funds into connected components linked by near-identical holdings."""
    return networks.fund_clone_groups(read_table(spark, data_dir, "holding_rows"))


def holdings_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each fund and stock in each quarter's holdings graph."""
    return networks.holdings_network_rank(read_table(spark, data_dir, "holding_rows"))


def holdings_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio value at risk from a year of daily returns and backtest on the next quarter."""
    tables = read_tables(spark, data_dir, "holding_rows", "stock_obs")
    return portfolios.holdings_value_at_risk(**tables)


def backtest_copied_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily value of portfolios that replicate each fund's holdings.

    Each portfolio starts at 100 and is rebalanced whenever a new report becomes available.
    """
    tables = read_tables(spark, data_dir, "holding_rows", "stock_obs")
    return portfolios.backtest_copied_portfolios(**tables)


def attribute_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly fund returns into market, sector allocation, stock selection and residual."""
    table_names = ("holding_rows", "stock_obs", "fund_obs", "tagged_cells")
    return portfolios.attribute_fund_returns(
        **read_tables(spark, data_dir, *table_names)
    )


def fund_look_through_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdings-weighted mean of every stock indicator per fund and quarter."""
    tables = read_tables(spark, data_dir, "holding_rows", "stock_obs")
    return portfolios.fund_look_through_panel(**tables)


def fund_asset_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly changes in fund assets into market gain and net flows, with subtotals."""
    return aggregates.fund_asset_flows(
        **read_tables(spark, data_dir, "fund_obs", "tagged_cells")
    )


def predict_next_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten stocks each fund is most likely to add next, and save the hits per quarter."""
    holding_rows = read_table(spark, data_dir, "holding_rows")
    return next_holdings.predict_next_holdings(
        holding_rows, new_folder(spark, "hits")
    ).predictions
