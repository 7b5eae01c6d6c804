"""Graph and similarity analysis of securities by shared names, holdings and correlated returns."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.graph import connected_components, page_rank
from panelspark.operators.joins import join_lookup
from panelspark.operators.neighbours import nearest_by_cosine
from panelspark.operators.similarity import cluster_similar_sets, find_similar_pairs
from panelspark.plans import staged
from panelspark.plans.stocks import log_return
from panelspark.workspace import materialize

CLONE_OVERLAP_THRESHOLD = Fraction(3, 5)
# Larger daily returns indicate a unit error or a long gap in the data rather than a market move.
MAX_DAILY_LOG_RETURN = 0.25


def security_identity_groups(
    stock_obs: DataFrame, holding_rows: DataFrame
) -> DataFrame:
    """Group stock ids into connected components linked by shared names.

    The graph is bipartite (ids and names), so a name shared by many ids needs only one edge per id.
    """
    pair_cols = ["stock_id", "stock_name"]
    pairs = (
        stock_obs.select(*pair_cols)
        .union(holding_rows.select(*pair_cols))
        .dropna()
        .distinct()
    )
    edges = pairs.selectExpr("'i' || stock_id as src", "'n' || stock_name as dst")
    stock_id = F.expr("if(startswith(node, 'i'), substr(node, 2), null)").alias(
        "stock_id"
    )
    nodes = materialize(connected_components(edges).select("component", stock_id))
    groups = nodes.groupBy("component").agg(
        F.min("stock_id").alias("group_id"),
        F.count("stock_id").alias("n_ids"),
        F.count_if(F.isnull("stock_id")).alias("n_names"),
    )
    return join_lookup(nodes.dropna(), groups, ["component"], ["stock_id"]).drop(
        "component"
    )


def similar_fund_pairs(
    holding_rows: DataFrame,
    threshold: Fraction = CLONE_OVERLAP_THRESHOLD,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Find fund pairs whose quarterly holdings have a Jaccard similarity of at least `threshold`."""
    return find_similar_pairs(
        _fund_holding_sets(holding_rows, rules=rules), threshold
    ).selectExpr(
        "scope as quarter_end",
        "owner_a as fund_a",
        "owner_b as fund_b",
        "n_shared",
        "n_either",
        "n_shared / n_either as similarity",
    )


def fund_clone_groups(
    holding_rows: DataFrame,
    threshold: Fraction = CLONE_OVERLAP_THRESHOLD,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Group each quarter's funds into families: connected components linked by similar holdings."""
    members = materialize(
        cluster_similar_sets(_fund_holding_sets(holding_rows, rules=rules), threshold)
    )
    families = members.groupBy("family").agg(
        F.min("owner").alias("family_id"), F.count("*").alias("n_funds")
    )
    return join_lookup(members, families, ["family"], ["owner"]).selectExpr(
        "owner as fund_id", "scope as quarter_end", "family_id", "n_funds"
    )


def holdings_network_rank(
    holding_rows: DataFrame, iterations: int = 20, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute PageRank for the funds and stocks in each quarter's weighted holdings graph."""
    edges = (
        staged.get_positions(holding_rows, ["weight"], rules=rules)
        .where("weight > 0")
        .selectExpr(
            "quarter_end as graph",
            "'fund ' || fund_id as src",
            "'stock ' || stock_id as dst",
            "weight",
        )
    )
    return page_rank(edges, iterations).selectExpr(
        "graph as quarter_end",
        "substring_index(node, ' ', 1) as node_type",
        "substr(node, instr(node, ' ') + 1) as node_id",
        "n_edges",
        "score",
    )


def approx_correlated_stocks(
    stock_obs: DataFrame, k: int = 5, recall: float = 0.9
) -> DataFrame:
    """Find each stock's approximate `k` nearest neighbours by cosine similarity of daily returns.

    `recall` is the minimum fraction of true neighbours returned; 1 gives exact results.
    """
    prices = staged.get_positive_readings(
        stock_obs, "stock_id", ["close"], whole_series=True
    )
    returns = prices.select(
        F.col("stock_id").alias("id"),
        F.unix_date("obs_date").alias("dimension"),
        log_return().alias("value"),
    )
    filtered_returns = returns.where(
        (F.col("value") != 0) & (F.abs("value") <= MAX_DAILY_LOG_RETURN)
    )
    return nearest_by_cosine(filtered_returns, k, recall=recall).withColumnRenamed(
        "id", "stock_id"
    )


def _fund_holding_sets(holding_rows: DataFrame, rules: ExportRules) -> DataFrame:
    positions = staged.get_positions(holding_rows, rules=rules)
    return positions.selectExpr(
        "quarter_end as scope", "fund_id as owner", "stock_id as item"
    )
