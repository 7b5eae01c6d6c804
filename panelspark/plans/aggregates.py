"""Aggregates over groups of securities: price indices and fund asset flows.

Each is a single grouping-sets aggregation with partial aggregation before the shuffle, so it scales
to a sector or fund house of any size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.periods import shift_period_end
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.joins import join_lookup
from panelspark.operators.merge import union_sheets
from panelspark.plans import staged
from panelspark.plans.market import plausible_growth
from panelspark.workspace import materialize


def build_sector_indices(
    stock_obs: DataFrame,
    tagged_cells: DataFrame,
    base_level: float = 100.0,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Build chain-linked daily price indices for the `market` and each `sector`, including null.

    A stock is a constituent on a date if the change from its previous close is plausible and it has
    an earlier market cap, the latest of which is its weight. An index's `growth` is the weighted
    mean over its constituents, and its `level` is `base_level` times the cumulative growth. Dates
    without constituents are skipped, and no row depends on a later observation.
    """
    indicators = ["close", "mkt_cap"]
    readings_df = staged.get_positive_readings(
        stock_obs, "stock_id", indicators, whole_series=True
    )
    # Only SQL supports a range frame directly on dates, which reuses the sort order from the merge.
    prior_days_window = "partition by stock_id order by obs_date range between unbounded preceding and 1 preceding"
    previous_close, weight = (
        F.expr(
            f"last(if(indicator = '{name}', num, null), true) over ({prior_days_window})"
        )
        for name in indicators
    )
    constituents_df = materialize(
        readings_df.withColumns(
            {"growth": plausible_growth(F.col("num"), previous_close), "weight": weight}
        )
        .where("indicator = 'close' and growth is not null and weight is not null")
        .select("stock_id", "obs_date", "growth", "weight")
    )
    sector_lookup = staged.get_entity_attribute(tagged_cells, "stock", "sector", rules)
    # Each index has one row per date, so the number of dates bounds the window partition size.
    cumulative_window = Window.partitionBy("scope", "sector").orderBy("obs_date")
    return (
        join_lookup(constituents_df, sector_lookup, ["stock_id"], ["obs_date"], "left")
        .groupingSets([["obs_date"], ["sector", "obs_date"]], "sector", "obs_date")
        .agg(
            F.expr("if(grouping(sector) = 1, 'market', 'sector') as scope"),
            F.expr("count(*) as n_stocks"),
            F.expr("sum(weight * growth) / sum(weight) as growth"),
        )
        .select("scope", "sector", "obs_date", "n_stocks", "growth")
        .withColumn("level", base_level * F.product("growth").over(cumulative_window))
    )


def fund_asset_flows(
    fund_obs: DataFrame, tagged_cells: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile quarterly `opening` to `closing` assets by `house`, `fund_type`, both and overall.

    `market_gain` is the return on opening assets from the change in NAV per unit, and `net_flow` is
    the remainder. If a fund lacks assets or NAV in either quarter (e.g. at launch or closure), its
    change is reported as `other_change`. Quarters in which no fund reports assets are excluded.
    """
    fund_quarter_key = ["fund_id", "quarter_end"]
    panel_df = staged.build_positive_panel(
        fund_obs, "fund_id", "quarter", ["net_assets", "nav"]
    )
    closing_df = materialize(
        panel_df.withColumnRenamed("net_assets", "closing").dropna(subset="closing")
    )
    opening_df = closing_df.select(
        "fund_id",
        shift_period_end("quarter_end", "quarter", 1).alias("quarter_end"),
        F.col("closing").alias("opening"),
        F.col("nav").alias("nav_before"),
    )
    reported_quarters_df = closing_df.select("quarter_end").distinct()
    funds_df = materialize(
        union_sheets(
            [
                closing_df,
                join_lookup(
                    opening_df, reported_quarters_df, ["quarter_end"], ["fund_id"]
                ),
            ]
        )
        .groupBy(*fund_quarter_key)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("opening", "closing", "nav_before", "nav")
            ]
        )
    )
    for attribute in ("house", "fund_type"):
        attribute_lookup = staged.get_entity_attribute(
            tagged_cells, "fund", attribute, rules
        )
        funds_df = join_lookup(
            funds_df, attribute_lookup, ["fund_id"], ["quarter_end"], "left"
        )

    opening = F.zeroifnull("opening")
    closing = F.zeroifnull("closing")
    gain = F.expr("nvl2(closing, opening * (nav / nav_before - 1), null)")
    amounts = {
        "opening": opening,
        "market_gain": F.zeroifnull(gain),
        "net_flow": F.zeroifnull(closing - opening - gain),
        "other_change": F.when(gain.isNull(), closing - opening).otherwise(0.0),
        "closing": closing,
    }
    keys_by_scope = {
        "both": ["house", "fund_type"],
        "house": ["house"],
        "fund_type": ["fund_type"],
        "market": [],
    }
    group_columns = ["quarter_end", "house", "fund_type"]
    scope = F.lit(list(keys_by_scope))[
        2 * F.grouping("house") + F.grouping("fund_type")
    ]
    return (
        funds_df.withColumns(amounts)
        .groupingSets(
            [["quarter_end", *keys] for keys in keys_by_scope.values()], *group_columns
        )
        .agg(
            scope.alias("scope"),
            F.count("*").alias("n_funds"),
            *[F.sum(name).alias(name) for name in amounts],
        )
        .select("quarter_end", "scope", "house", "fund_type", "n_funds", *amounts)
    )
