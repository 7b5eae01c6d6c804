"""Fund performance metrics that combine the series, summary and static exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.ranking import top_rows
from panelspark.operators.resample import value_in_adjacent_period
from panelspark.operators.reshape import pivot_indicators
from panelspark.plans import staged

_FUND_QUARTER_KEY = ["fund_id", "quarter_end"]


def reconcile_fund_returns(
    summary_cells: DataFrame,
    fund_obs: DataFrame,
    tolerance: float = 1.0,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each reported quarterly return with the NAV-implied return, both in percent."""
    quarterly_nav = staged.build_positive_panel(fund_obs, "fund_id", "quarter", ["nav"])
    prev_nav = value_in_adjacent_period("nav", ["fund_id"], "quarter", -1)
    implied = quarterly_nav.select(
        *_FUND_QUARTER_KEY, (100 * (F.col("nav") / prev_nav - 1)).alias("implied")
    )
    status = (
        F.when(F.isnull("implied"), "unchecked")
        .when(F.abs(F.col("reported") - F.col("implied")) > tolerance, "mismatch")
        .otherwise("match")
    )
    returns = staged.get_first_reported_returns(summary_cells, rules=rules)
    reported = returns.withColumnRenamed("fund_return", "reported")
    return reported.join(implied, _FUND_QUARTER_KEY, "left").withColumn(
        "status", status
    )


def fund_drawdowns(fund_obs: DataFrame) -> DataFrame:
    """Compute each fund's maximum NAV drawdown, with its peak, trough and recovery dates."""
    running_window = Window.partitionBy("fund_id").orderBy("obs_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nav, date = F.col("num"), F.col("obs_date")
    trough = F.min_by(
        F.struct("obs_date", "peak"), F.struct(-F.col("drawdown"), "obs_date")
    )
    drawdowns = (
        staged.get_positive_readings(fund_obs, "fund_id", ["nav"], whole_series=True)
        .withColumn("peak", F.max(nav).over(running_window))
        .withColumn("drawdown", 1 - nav / F.col("peak"))
        .withColumn(
            "trough",
            F.when(F.max("drawdown").over(full_window) > 0, trough.over(full_window)),
        )
    )
    peak = F.col("trough.peak")
    trough_date = F.col("trough.obs_date")
    return drawdowns.groupBy("fund_id").agg(
        F.count("*").alias("n_readings"),
        F.max("drawdown").alias("max_drawdown"),
        F.min(F.when(nav == peak, date)).alias("peak_date"),
        F.min(trough_date).alias("trough_date"),
        F.min(F.when((date > trough_date) & (nav >= peak), date)).alias(
            "recovery_date"
        ),
    )


def peer_rank_transitions(
    summary_cells: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Count fund transitions between peer-rank quartiles across consecutive quarters."""
    quartile = F.greatest(F.ceil(F.greatest("peer_rank", F.lit(0)) * 4), F.lit(1)).cast(
        "int"
    )
    prev_quartile = value_in_adjacent_period("to_quartile", ["fund_id"], "quarter", -1)
    from_quartile_window = Window.partitionBy("quarter_end", "from_quartile")
    return (
        staged.get_peer_ranks(summary_cells, rules=rules)
        .withColumn("to_quartile", quartile)
        .withColumn("from_quartile", prev_quartile)
        .where(F.isnotnull("from_quartile"))
        .groupBy("quarter_end", "from_quartile", "to_quartile")
        .agg(F.count("*").alias("n_funds"))
        .withColumn(
            "share", F.col("n_funds") / F.sum("n_funds").over(from_quartile_window)
        )
    )


def top_funds_by_type(
    summary_cells: DataFrame,
    tagged_cells: DataFrame,
    k: int = 10,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Select the top `k` funds by return per type and quarter. Null types form one peer group."""
    fund_types = staged.get_entity_attribute(
        tagged_cells, "fund", "fund_type", rules=rules
    )
    returns = staged.get_first_reported_returns(summary_cells, rules=rules).join(
        fund_types, "fund_id", "left"
    )
    # Wrap the join key in a struct so that the join below is null-safe on fund_type.
    returns = returns.withColumn("league", F.struct("quarter_end", "fund_type"))
    top_funds = top_rows(returns, ["league"], [F.desc("fund_return"), "fund_id"], k)
    peer_counts = returns.groupBy("league").agg(F.count("*").alias("n_peers"))
    output_cols = ["league.*", "place", "fund_id", "fund_return", "n_peers"]
    return top_funds.join(peer_counts, "league").select(*output_cols)


def fund_quarter_panel(
    fund_obs: DataFrame,
    summary_cells: DataFrame,
    holding_rows: DataFrame,
    tagged_cells: DataFrame,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Join fund series, summaries, holdings and types into one row per fund and quarter."""
    indicators = ["nav", "net_assets"]
    quarter_end_values = staged.get_period_end_values(
        fund_obs, "fund_id", "quarter", indicators
    )
    holdings = (
        staged.get_positions(holding_rows, ["weight"], rules=rules)
        .groupBy(*_FUND_QUARTER_KEY)
        .agg(F.count("*").alias("n_positions"), F.sum("weight").alias("total_weight"))
    )
    metric_cols = [
        *indicators,
        "fund_return",
        "peer_rank",
        "n_positions",
        "total_weight",
    ]
    return (
        pivot_indicators(quarter_end_values, _FUND_QUARTER_KEY, indicators)
        .join(
            staged.get_first_reported_returns(summary_cells, rules=rules),
            _FUND_QUARTER_KEY,
            "full",
        )
        .join(
            staged.get_peer_ranks(summary_cells, rules=rules), _FUND_QUARTER_KEY, "full"
        )
        .join(holdings, _FUND_QUARTER_KEY, "full")
        .join(
            staged.get_entity_attribute(tagged_cells, "fund", "fund_type", rules=rules),
            "fund_id",
            "left",
        )
        .fillna({"n_positions": 0})
        .select(*_FUND_QUARTER_KEY, "fund_type", *metric_cols)
    )
