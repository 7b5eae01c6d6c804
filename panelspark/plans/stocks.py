"""Return, risk and cross-sectional analyses of the merged stock series.

Windows are partitioned by stock, so partition size is bounded by the number of dates. Comparisons
across all stocks in a month use the distributed operators in `operators.ranking`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.joins import join_lookup
from panelspark.operators.normalize import snap_to_month_end
from panelspark.operators.ranking import exact_median, rank_values
from panelspark.operators.resample import value_in_adjacent_period
from panelspark.operators.statistics import has_multiple_values
from panelspark.plans import staged
from panelspark.workspace import materialize


def log_return() -> Column:
    """Compute the log return relative to the stock's previous price."""
    stock_window = Window.partitionBy("stock_id").orderBy("obs_date")
    return F.log(F.col("num") / F.lag("num").over(stock_window))


def monthly_stock_returns(stock_obs: DataFrame) -> DataFrame:
    """Build monthly price bars with total volume and month-over-month return, where available."""
    indicator = F.col("indicator")
    value = F.col("num")
    is_price = (indicator == "close") & (value > 0)
    price = F.when(is_price, value)
    price_date = F.when(is_price, F.col("obs_date"))
    readings = staged.get_readings(stock_obs, "stock_id", ["close", "volume"])
    bars = (
        snap_to_month_end(readings, into="month_end")
        .groupBy("stock_id", "month_end")
        .agg(
            F.min_by(value, price_date).alias("first_close"),
            F.max_by(value, price_date).alias("last_close"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            F.count(price).alias("n_days"),
            F.sum(F.when(indicator == "volume", value)).alias("volume"),
        )
        .where("n_days > 0")
    )
    previous_close = value_in_adjacent_period("last_close", ["stock_id"], "month", -1)
    return bars.withColumn("month_return", F.col("last_close") / previous_close - 1)


def rolling_volatility(stock_obs: DataFrame, days: int = 20) -> DataFrame:
    """Compute log returns and the rolling mean price and volatility over the last `days` prices."""
    prices = staged.get_positive_readings(
        stock_obs, "stock_id", ["close"], whole_series=True
    )
    stock_window = Window.partitionBy("stock_id").orderBy("obs_date")
    rolling_window = stock_window.rowsBetween(1 - days, 0)
    n_prices = F.row_number().over(stock_window)
    return prices.select(
        "stock_id",
        "obs_date",
        F.col("num").alias("close"),
        log_return().alias("log_return"),
    ).withColumns(
        {
            f"mean_{days}": F.when(
                n_prices >= days, F.avg("close").over(rolling_window)
            ),
            f"volatility_{days}": F.when(
                n_prices > days, F.stddev_samp("log_return").over(rolling_window)
            ),
        }
    )


def cross_section_scores(stock_obs: DataFrame) -> DataFrame:
    """Compute each month-end value's percentile and z-score across all stocks in that month."""
    group_keys = ["indicator", "month_end"]
    values = materialize(staged.get_period_end_values(stock_obs, "stock_id", "month"))
    group_stats = values.groupBy(*group_keys).agg(
        F.avg("num").alias("mean"),
        F.when(has_multiple_values("num"), F.stddev_samp("num")).alias("std"),
    )
    ranked = rank_values(values, group_keys, "num", ["stock_id"])
    return join_lookup(ranked, group_stats, group_keys, ["stock_id"]).selectExpr(
        "stock_id",
        *group_keys,
        "num",
        "n_total as n_peers",
        "try_divide(n_before, n_total - 1) as percentile",
        "try_divide(num - mean, std) as z_score",
    )


def valuation_quintile_returns(stock_obs: DataFrame) -> DataFrame:
    """Sort stocks into monthly price-to-book quintiles and compare one-month forward returns."""
    panel = staged.build_positive_panel(stock_obs, "stock_id", "month", ["close", "pb"])
    next_close = value_in_adjacent_period("close", ["stock_id"], "month", 1)
    panel = materialize(panel.withColumn("forward", next_close / F.col("close") - 1))
    quintiles = materialize(
        rank_values(panel, ["month_end"], "pb", ["stock_id"]).selectExpr(
            "month_end", "int(1 + 5 * n_before div n_total) as quintile", "forward"
        )
    )
    group_keys = ["month_end", "quintile"]
    return (
        quintiles.groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_stocks"),
            F.count("forward").alias("n_returns"),
            F.avg("forward").alias("mean_return"),
        )
        .join(
            exact_median(quintiles, group_keys, "forward", "median_return"),
            group_keys,
            "left",
        )
    )
