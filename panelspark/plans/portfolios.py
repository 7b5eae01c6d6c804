"""Value at risk, backtesting and return attribution for reported fund portfolios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.cells import is_valid_number
from panelspark.functions.periods import shift_period_end
from panelspark.grains import SOURCE_ROW_KEY
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.columns import all_not_null, with_columns_no_pushdown
from panelspark.operators.joins import Lookup, join_lookup, join_many_to_many
from panelspark.operators.merge import first_by, union_sheets
from panelspark.operators.normalize import resolve_report_periods
from panelspark.operators.ranking import exact_median
from panelspark.operators.resample import value_in_adjacent_period
from panelspark.plans import staged
from panelspark.plans.market import MarketData, PagedSeries
from panelspark.session import run_concurrently
from panelspark.workspace import materialize

# A loss must exceed the value at risk by more than this rounding tolerance to count as a breach.
BREACH_TOLERANCE = 1e-6

_PORTFOLIO_KEY = ["fund_id", "quarter_end"]
_HOLDING_PERIOD_KEY = ["fund_id", "period_end"]


def holdings_value_at_risk(
    holding_rows: DataFrame,
    stock_obs: DataFrame,
    n_scenarios: int = 250,
    tail_divisor: int = 20,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each portfolio's historical-simulation VaR and backtest it on the next quarter.

    The scenarios are up to `n_scenarios` most recent trading days through quarter end, and `n_days`
    is the number used. Portfolios with no scenarios are excluded. The daily loss is the negated sum
    of weight times return, in percent of assets. The tail is the ceil(n_days / tail_divisor)
    largest losses: `value_at_risk` is its minimum and `expected_shortfall` its mean. `n_breaches`
    counts the losses that exceed the VaR over the next quarter's `n_test_days`.
    """
    positions, market = run_concurrently(
        stock_obs.sparkSession,
        [
            lambda: _weighted_positions(holding_rows, rules),
            lambda: MarketData.of(stock_obs),
        ],
    )
    positions = positions.withColumn(
        "next_end", shift_period_end("quarter_end", "quarter", 1)
    )
    days = market.days_through(
        positions.select(F.explode(F.array("quarter_end", "next_end")))
    )
    for date_col, day_col in (("quarter_end", "report_day"), ("next_end", "last_day")):
        day_lookup = days.select(**{date_col: "date", day_col: "day"})
        positions = join_lookup(
            positions, day_lookup, [date_col], ["fund_id", "stock_id"]
        )
    holdings = positions.where("report_day > 0").withColumn(
        "first_day", F.greatest(F.col("report_day") - n_scenarios + 1, F.lit(1))
    )
    daily_returns = market.returns().weighted_sums(
        materialize(holdings), [*_PORTFOLIO_KEY, "report_day"]
    )

    # The collected arrays stay small: one loss per scenario and per day of the next quarter.
    loss = 0 - F.col("total")
    is_scenario = F.col("day") <= F.col("report_day")
    losses = daily_returns.groupBy(*_PORTFOLIO_KEY, "report_day").agg(
        F.sort_array(F.collect_list(F.when(is_scenario, loss)), asc=False).alias(
            "past"
        ),
        F.collect_list(F.when(~is_scenario, loss)).alias("later"),
    )
    tail = F.slice("past", 1, F.ceil(F.size("past") / tail_divisor).cast("int"))
    return with_columns_no_pushdown(
        losses, tail=tail, value_at_risk=F.array_min(tail)
    ).selectExpr(
        *_PORTFOLIO_KEY,
        "bigint(size(past)) as n_days",
        "value_at_risk",
        "aggregate(tail, 0D, (sum, loss) -> sum + loss) / size(tail) as expected_shortfall",
        "bigint(size(later)) as n_test_days",
        f"bigint(size(filter(later, it -> it > value_at_risk + {BREACH_TOLERANCE}))) as n_breaches",
    )


def backtest_copied_portfolios(
    holding_rows: DataFrame,
    stock_obs: DataFrame,
    capital: float = 100.0,
    cost_rate: float = 0.001,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the daily `value` of an account that replicates each fund's reported holdings.

    A report is the first export for a period. It is traded at the next trading day's close, unless
    a later `period_end` is available by then. The account rebalances to the reported weights and
    pays `cost_rate` on the traded amount. Positions then drift with prices until the next report.

    To avoid a day-by-day dependency, each holding period is valued per unit of capital. A single
    cumulative product over a fund's holding periods gives the capital invested in each.
    """
    reports, market = run_concurrently(
        stock_obs.sparkSession,
        [
            lambda: _first_exported_reports(holding_rows, rules),
            lambda: MarketData.of(stock_obs),
        ],
    )
    levels = market.levels()
    holding_periods = Lookup.of(_build_holding_periods(reports, market))
    allocations = _compute_allocations(
        join_lookup(reports, holding_periods, _HOLDING_PERIOD_KEY, ["stock_id"]), levels
    )
    invested = _compute_invested_capital(allocations, capital, cost_rate)
    units = allocations.selectExpr(
        *_HOLDING_PERIOD_KEY, "stock_id", "first_day", "last_day", "units as weight"
    )
    valuations = join_lookup(
        levels.weighted_sums(units, _HOLDING_PERIOD_KEY),
        invested,
        _HOLDING_PERIOD_KEY,
        ["day"],
    )
    return join_lookup(valuations, market.calendar, ["day"], ["fund_id"]).selectExpr(
        "fund_id", "obs_date", "period_end", "invested * total as value"
    )


def attribute_fund_returns(
    holding_rows: DataFrame,
    stock_obs: DataFrame,
    fund_obs: DataFrame,
    tagged_cells: DataFrame,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Attribute each fund's quarterly return, in percent, to its start-of-quarter holdings.

    Market and sector returns are median stock returns; stocks with no sector form their own group.
    Each position with a return contributes its weight times the market return to `market_part`,
    times the sector's excess over the market to `sector_part`, and times the stock's excess over
    its sector to `stock_part`. `unexplained` is the residual of `fund_return`, if available.
    """
    sectors = staged.get_entity_attribute(tagged_cells, "stock", "sector", rules)
    returns = materialize(_quarterly_returns(stock_obs, "stock_id", "close"))
    # Wrap the sector in a struct to make the join key null-safe.
    stocks = join_lookup(
        returns, sectors, ["stock_id"], ["quarter_end"], "left"
    ).withColumn("sector", F.struct("sector"))
    peer_groups = {"market": ["quarter_end"], "of_sector": ["quarter_end", "sector"]}
    medians = {
        name: exact_median(stocks, keys, "gain", name)
        for name, keys in peer_groups.items()
    }
    for name, keys in peer_groups.items():
        stocks = join_lookup(stocks, medians[name], keys, ["stock_id"])

    opening_positions = _weighted_positions(holding_rows, rules).withColumn(
        "quarter_end", shift_period_end("quarter_end", "quarter", 1)
    )
    attribution = (
        join_lookup(
            opening_positions,
            stocks.drop("sector"),
            ["stock_id", "quarter_end"],
            ["fund_id"],
        )
        .groupBy(*_PORTFOLIO_KEY)
        .agg(
            F.expr("count(*) as n_positions"),
            F.expr("sum(weight * market) as market_part"),
            F.expr("sum(weight * (of_sector - market)) as sector_part"),
            F.expr("sum(weight * (gain - of_sector)) as stock_part"),
        )
    )
    fund_returns = _quarterly_returns(fund_obs, "fund_id", "nav")
    return attribution.join(fund_returns, _PORTFOLIO_KEY, "left").selectExpr(
        *attribution.columns,
        "100 * gain as fund_return",
        "100 * gain - market_part - sector_part - stock_part as unexplained",
    )


def fund_look_through_panel(
    holding_rows: DataFrame, stock_obs: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each stock indicator to fund level as the `weighted_mean` over positions.

    A stock's value is its latest reading in the quarter's last month. `n_covered` counts positions
    with a value, and `coverage` is their share of portfolio weight. Nothing is imputed or clipped.
    """
    positions = _weighted_positions(holding_rows, rules)
    final_month_obs = stock_obs.where(F.month("obs_date") % 3 == 0)
    values = staged.get_period_end_values(final_month_obs, "stock_id", "quarter").drop(
        "source_date"
    )
    sums = (
        join_many_to_many(
            positions, values, ["stock_id", "quarter_end"], ["fund_id", "stock_id"]
        )
        .groupBy(*_PORTFOLIO_KEY, "indicator")
        .agg(
            F.expr("count(*) as n_covered"),
            F.expr("sum(weight) as covered"),
            F.expr("sum(weight * num) as weighted"),
        )
    )
    totals = positions.groupBy(*_PORTFOLIO_KEY).agg(F.sum("weight").alias("total"))
    return join_lookup(
        materialize(sums), totals, _PORTFOLIO_KEY, ["indicator"]
    ).selectExpr(
        *_PORTFOLIO_KEY,
        "indicator",
        "n_covered",
        "covered / total as coverage",
        "weighted / covered as weighted_mean",
    )


def _weighted_positions(holding_rows: DataFrame, rules: ExportRules) -> DataFrame:
    return materialize(
        staged.get_positions(holding_rows, ["weight"], rules).where("weight > 0")
    )


def _quarterly_returns(obs: DataFrame, id_col: str, indicator: str) -> DataFrame:
    """Compute the quarter-over-quarter `gain` from each quarter's last positive reading."""
    levels = staged.build_positive_panel(obs, id_col, "quarter", [indicator])
    gain = (
        F.col(indicator) / value_in_adjacent_period(indicator, [id_col], "quarter", -1)
        - 1
    )
    return levels.select(id_col, "quarter_end", gain.alias("gain")).where(
        "gain is not null"
    )


def _first_exported_reports(holding_rows: DataFrame, rules: ExportRules) -> DataFrame:
    """Return the stock weights and export time of the earliest export per fund and period."""
    position_key = [*_HOLDING_PERIOD_KEY, "stock_id"]
    rows = resolve_report_periods(holding_rows, into="period_end", rules=rules).where(
        all_not_null(position_key)
        & is_valid_number(F.col("weight"))
        & (F.col("weight") > 0)
    )
    positions = materialize(
        first_by(
            rows,
            position_key,
            ["exported_at", *SOURCE_ROW_KEY],
            ["exported_at", "weight"],
        )
    )
    first_exports = positions.groupBy(*_HOLDING_PERIOD_KEY).agg(
        F.min("exported_at").alias("exported_at")
    )
    return materialize(
        join_lookup(
            positions,
            first_exports,
            [*_HOLDING_PERIOD_KEY, "exported_at"],
            ["stock_id"],
        )
    )


def _build_holding_periods(reports: DataFrame, market: MarketData) -> DataFrame:
    """Return `first_day`, `last_day` and `next_period` for each report that is actually traded."""
    report_dates = materialize(
        reports.groupBy(*_HOLDING_PERIOD_KEY).agg(
            F.min("exported_at").cast("date").alias("date"),
            F.sum("weight").alias("total_weight"),
        )
    )
    fund_window = Window.partitionBy("fund_id").orderBy("period_end")
    superseded_on = F.min("first_day").over(
        fund_window.rowsBetween(1, Window.unboundedFollowing)
    )
    return (
        join_lookup(
            report_dates,
            market.days_through(report_dates.select("date")),
            ["date"],
            _HOLDING_PERIOD_KEY,
        )
        .select(
            *_HOLDING_PERIOD_KEY, "total_weight", (F.col("day") + 1).alias("first_day")
        )
        .withColumn("last_day", F.least(superseded_on - 1, F.lit(market.n_days)))
        .where("first_day <= last_day")
        .withColumn("next_period", F.lead("period_end").over(fund_window))
    )


def _compute_allocations(positions: DataFrame, levels: PagedSeries) -> DataFrame:
    """Add each stock's `target` weight, `units` and exit value (`traded`) per unit of capital."""
    priced = levels.on_day(positions, "first_day", "bought_at", _HOLDING_PERIOD_KEY)
    priced = priced.withColumn("trading_day", F.col("last_day") + 1)
    priced = levels.on_day(priced, "trading_day", "sold_at", _HOLDING_PERIOD_KEY)
    target = F.col("weight") / F.col("total_weight")
    units = target / F.col("bought_at")
    return materialize(
        priced.withColumns(
            {"target": target, "units": units, "traded": units * F.col("sold_at")}
        )
    )


def _compute_invested_capital(
    allocations: DataFrame, capital: float, cost_rate: float
) -> DataFrame:
    """Compute the capital `invested` at the start of each holding period, net of trading costs."""
    carried_over = allocations.where("next_period is not null").selectExpr(
        "fund_id", "next_period as period_end", "stock_id", "traded"
    )
    growth = carried_over.groupBy(*_HOLDING_PERIOD_KEY).agg(
        F.sum("traded").alias("growth")
    )
    changes = (
        union_sheets(
            [
                allocations.select(*_HOLDING_PERIOD_KEY, "stock_id", "target"),
                carried_over,
            ]
        )
        .groupBy(*_HOLDING_PERIOD_KEY, "stock_id")
        .agg(*[F.zeroifnull(F.max(name)).alias(name) for name in ("target", "traded")])
    )
    turnover = F.sum(F.abs(F.col("target") * F.col("growth") - F.col("traded")))
    fund_window = Window.partitionBy("fund_id").orderBy("period_end")
    return (
        join_lookup(changes, growth, _HOLDING_PERIOD_KEY, ["stock_id"], "left")
        .fillna({"growth": 1.0})
        .groupBy(*_HOLDING_PERIOD_KEY)
        .agg((F.max("growth") - cost_rate * turnover).alias("kept"))
        .select(
            *_HOLDING_PERIOD_KEY,
            (capital * F.product("kept").over(fund_window)).alias("invested"),
        )
    )
