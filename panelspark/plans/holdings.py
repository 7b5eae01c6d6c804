"""Fund holdings analytics. Popular stocks are in most portfolios, so joins on stock are skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.periods import shift_period_end
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.joins import join_lookup
from panelspark.operators.merge import union_sheets
from panelspark.operators.resample import resample_last
from panelspark.plans import staged
from panelspark.workspace import materialize

_REPORT_KEY = ["fund_id", "quarter_end"]
_POSITION_KEY = [*_REPORT_KEY, "stock_id"]
_STOCK_QUARTER_KEY = ["stock_id", "quarter_end"]


def value_holdings_as_of(
    holding_rows: DataFrame, stock_obs: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Value each position at the stock's last price on or before the quarter end.

    The as-of lookup runs once per stock and quarter, not once per position.
    """
    positions = materialize(staged.get_positions(holding_rows, ["shares"], rules=rules))
    closes = staged.get_positive_readings(stock_obs, "stock_id", ["close"])
    prices = resample_last(closes, ["stock_id", "obs_date"], "quarter").selectExpr(
        "stock_id", "obs_date as quarter_end", "struct(source_date, num) as price"
    )
    held_stocks = (
        positions.select(*_STOCK_QUARTER_KEY).distinct().withColumn("held", F.lit(True))
    )
    as_of_window = Window.partitionBy("stock_id").orderBy("quarter_end")
    as_of_prices = (
        union_sheets([prices, held_stocks])
        .withColumn("price", F.max("price").over(as_of_window))
        .where("held")
    )
    return join_lookup(
        positions, as_of_prices, _STOCK_QUARTER_KEY, ["fund_id"]
    ).selectExpr(
        *_POSITION_KEY,
        "shares",
        "price.num as close",
        "price.source_date as price_date",
        "shares * price.num as worth",
    )


def fund_sector_exposure(
    holding_rows: DataFrame, tagged_cells: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Sum each fund's reported weights per sector and quarter. Null sectors form one group."""
    sectors = staged.get_entity_attribute(tagged_cells, "stock", "sector", rules=rules)
    positions = staged.get_positions(holding_rows, ["weight"], rules=rules)
    total_weight = F.sum("weight").over(Window.partitionBy(*_REPORT_KEY))
    return (
        join_lookup(positions, sectors, ["stock_id"], _REPORT_KEY, "left")
        .groupBy(*_REPORT_KEY, "sector")
        .agg(F.count("*").alias("n_positions"), F.sum("weight").alias("weight"))
        .withColumn("share", F.try_divide("weight", total_weight))
    )


def holdings_changes(
    holding_rows: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Classify position changes between a fund's reports for consecutive quarters.

    A missing report is not treated as a sale.
    """
    positions = materialize(staged.get_positions(holding_rows, ["shares"], rules=rules))
    prev_positions = positions.withColumn(
        "quarter_end", shift_period_end("quarter_end", "quarter", 1)
    )
    comparable_reports = (
        positions.select(*_REPORT_KEY)
        .distinct()
        .join(prev_positions.select(*_REPORT_KEY).distinct(), _REPORT_KEY)
    )
    joined = prev_positions.selectExpr(
        *_POSITION_KEY, "shares as shares_before", "true as was_held"
    ).join(
        positions.selectExpr(
            *_POSITION_KEY, "shares as shares_after", "true as is_held"
        ),
        _POSITION_KEY,
        "full",
    )
    shares_before = F.col("shares_before")
    shares_after = F.col("shares_after")
    change_type = (
        F.when(F.isnull("was_held"), "entered")
        .when(F.isnull("is_held"), "exited")
        .when(shares_after > shares_before, "increased")
        .when(shares_after < shares_before, "decreased")
        .when(shares_after == shares_before, "unchanged")
        .otherwise("unknown")
    )
    changes = join_lookup(
        joined, comparable_reports, _REPORT_KEY, ["stock_id"], "left_semi"
    )
    return changes.select(
        *_POSITION_KEY, shares_before, shares_after, change_type.alias("move")
    )


def stock_fund_ownership(
    holding_rows: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fund count, largest holder and crowding rank per stock and quarter."""
    positions = materialize(staged.get_positions(holding_rows, ["shares"], rules=rules))
    holder_sort_key = F.when(
        F.isnotnull("shares"), F.struct(-F.col("shares"), "fund_id")
    )
    ownership = positions.groupBy(*_STOCK_QUARTER_KEY).agg(
        F.count("*").alias("n_funds"),
        F.sum("shares").alias("total_shares"),
        F.min_by("fund_id", holder_sort_key).alias("top_fund_id"),
    )
    # Rank distinct fund counts to keep the window small: n positions yield fewer than sqrt(2n).
    crowding_window = Window.partitionBy("quarter_end").orderBy(F.desc("n_funds"))
    report_counts = positions.groupBy("quarter_end").agg(
        F.count_distinct("fund_id").alias("n_reports")
    )
    crowding_ranks = (
        ownership.groupBy("quarter_end", "n_funds")
        .count()
        .withColumn(
            "crowding_rank", F.sum("count").over(crowding_window) - F.col("count") + 1
        )
        .join(report_counts, "quarter_end")
    )
    return join_lookup(
        ownership, crowding_ranks, ["quarter_end", "n_funds"], ["stock_id"]
    ).selectExpr(
        *_STOCK_QUARTER_KEY,
        "n_funds",
        "n_funds / n_reports as fund_share",
        "total_shares",
        "top_fund_id",
        "crowding_rank",
    )
