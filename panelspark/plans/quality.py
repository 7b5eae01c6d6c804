"""Data quality and coverage reports for staged exports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.cells import nan_to_null
from panelspark.grains import (
    FUND_HOLDINGS,
    SHEET_KEY,
    SOURCE_ORDER,
    STOCK_SERIES,
    Grain,
)
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.blocks import BLOCK, BlockedRows, semi_join_on_keys
from panelspark.operators.checks import check_unique_cells, check_unique_keys
from panelspark.operators.cleaning import (
    count_source_cells,
    drop_null_observations,
    deduplicate_by_source_position,
)
from panelspark.operators.joins import Lookup, join_lookup
from panelspark.operators.merge import union_sheets
from panelspark.operators.normalize import resolve_report_periods, snap_to_month_end
from panelspark.operators.ranking import number_rows, top_rows
from panelspark.operators.statistics import has_multiple_values
from panelspark.plans import staged
from panelspark.workspace import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# A rank error of at most 1 in 2,000.
QUANTILE_ACCURACY = 2_000
# 2^14 buckets per HyperLogLog sketch, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def find_keys_across_sheets(obs: DataFrame, grain: Grain) -> DataFrame:
    """Find keys that appear in multiple sheets of a file, with their `sheets` and cell count."""
    key = ["path", *grain.keys]
    rows = staged.filter_valid_observations(obs, grain)
    duplicate_keys = check_unique_keys(
        BlockedRows.of(rows, key).rows, [BLOCK, *grain.keys]
    ).select(*key)
    return (
        deduplicate_by_source_position(
            semi_join_on_keys(rows, Lookup.of(duplicate_keys), key, SOURCE_ORDER)
        )
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_set("sheet_no")).alias("sheets"),
            F.count("*").alias("n_cells"),
        )
    )


def find_duplicate_holding_cells(
    holding_rows: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate holdings cells in a sheet, even under different labels for one period end.

    The size of `row_nos` is bounded by the number of rows in one sheet.
    """
    aggregations = [
        F.count("*").alias("n_cells"),
        F.size(F.collect_set(F.col("cell.num") + 0.0)).cast("long").alias("n_values"),
        F.size(F.collect_set("period_label")).cast("long").alias("n_labels"),
        F.sort_array(F.collect_list("row_no")).alias("row_nos"),
    ]
    # Only rows with a duplicate key need to be unpivoted.
    key = [*SHEET_KEY, *FUND_HOLDINGS.keys]
    rows = resolve_report_periods(holding_rows, rules=rules)
    duplicate_keys = (
        rows.groupBy(*key)
        .agg(has_multiple_values("row_no").alias("repeated"))
        .where("repeated")
    )
    candidates = join_lookup(rows, duplicate_keys, key, ["row_no"], "left_semi")
    cells = staged.unpivot_holding_rows(
        deduplicate_by_source_position(candidates), rules=rules
    )
    return check_unique_cells(cells, FUND_HOLDINGS.keys, aggregations).drop(
        "first_row_no"
    )


def indicator_profile(obs_by_grain: Mapping[Grain, DataFrame]) -> DataFrame:
    """Profile pre-merge coverage, missing values, dates and distribution by grain and indicator."""
    value = nan_to_null(F.col("num"))
    rows = union_sheets(
        obs.where(F.isnotnull("indicator")).select(
            F.lit(grain.name).alias("grain"),
            *SOURCE_ORDER,
            "indicator",
            F.when(value.isNotNull(), F.col(grain.keys[0])).alias("security"),
            F.when(value.isNotNull(), F.col("obs_date")).alias("obs_date"),
            value.alias("num"),
        )
        for grain, obs in obs_by_grain.items()
    )
    cells = BlockedRows.of(rows, SHEET_KEY).rows.distinct()
    return cells.groupBy("grain", "indicator").agg(
        F.count("*").alias("n_cells"),
        F.count_if(F.isnull("num")).alias("n_missing"),
        F.count_if(F.col("num") == 0).alias("n_zero"),
        F.count_distinct("security").alias("n_securities"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.min("num").alias("low"),
        F.max("num").alias("high"),
        F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("std"),
    )


def find_series_gaps(stock_obs: DataFrame) -> DataFrame:
    """Find runs of missing trading days per stock. A trading day is any date with a price."""
    stock_days = materialize(_get_priced_stock_days(stock_obs).distinct())
    trading_days = stock_days.select("obs_date").distinct()
    calendar = Lookup.of_stored(number_rows(trading_days, ["obs_date"], "day"))
    next_day = F.lead("day").over(Window.partitionBy("stock_id").orderBy("day"))
    gaps = (
        join_lookup(stock_days, calendar, ["obs_date"], ["stock_id"])
        .select(
            "stock_id", (F.col("day") + 1).alias("start"), (next_day - 1).alias("end")
        )
        .where("start <= end")
    )
    for bound in ("start", "end"):
        dates = calendar.select(
            F.col("day").alias(bound), F.col("obs_date").alias(f"gap_{bound}")
        )
        gaps = join_lookup(gaps, dates, [bound], ["stock_id"])
    return gaps.selectExpr(
        "stock_id", "gap_start", "gap_end", "end - start + 1 as n_days"
    )


def value_outliers(
    stock_obs: DataFrame, factor: float = 20, min_readings: int = 3
) -> DataFrame:
    """Find readings whose magnitude is over `factor` times above or below the monthly median.

    The median is taken over absolute values. A stock has one reading per indicator and day, so a
    window partition has at most 31 rows.
    """
    magnitude, median = F.abs("num"), F.col("typical")
    month_window = Window.partitionBy("stock_id", "indicator", "month_end")
    # Only the few months whose max/min magnitude ratio reaches the factor can contain an outlier.
    is_candidate = (
        F.max(magnitude).over(month_window)
        >= F.min(magnitude).over(month_window) * factor
    )
    direction = F.when(magnitude > median * factor, "high").when(
        magnitude < median / factor, "low"
    )
    return (
        snap_to_month_end(staged.get_readings(stock_obs, "stock_id"), into="month_end")
        .withColumns(
            {"n_readings": F.count("*").over(month_window), "suspect": is_candidate}
        )
        .where(F.col("suspect") & (F.col("n_readings") >= min_readings))
        .withColumn("typical", F.median(magnitude).over(month_window))
        .select("stock_id", "obs_date", "indicator", "num", "typical", "n_readings")
        .withColumn("direction", direction)
        .where((median > 0) & F.isnotnull("direction"))
    )


def unmatched_holdings(
    holding_rows: DataFrame,
    stock_obs: DataFrame,
    tagged_cells: DataFrame,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Find held stocks that have no prices or no sector in the other exports."""
    held_stocks = (
        staged.get_positions(holding_rows, rules=rules)
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("n_positions"),
            F.count_distinct("fund_id").alias("n_funds"),
            F.max("quarter_end").alias("last_period"),
        )
    )
    priced_stocks = (
        _get_priced_stock_days(stock_obs)
        .selectExpr("stock_id", "true as has_prices")
        .distinct()
    )
    sectors = staged.get_entity_attribute(tagged_cells, "stock", "sector", rules=rules)
    return (
        held_stocks.join(priced_stocks, "stock_id", "left")
        .join(sectors.selectExpr("stock_id", "true as has_sector"), "stock_id", "left")
        .fillna(False, ["has_prices", "has_sector"])
        .where("not (has_prices and has_sector)")
        .select(
            "stock_id",
            "has_prices",
            "has_sector",
            "n_positions",
            "n_funds",
            "last_period",
        )
    )


def approx_indicator_quantiles(stock_obs: DataFrame) -> DataFrame:
    """Estimate the quantiles of each indicator's readings per month using mergeable sketches."""
    estimates = F.percentile_approx("num", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        snap_to_month_end(staged.get_readings(stock_obs, "stock_id"), into="month_end")
        .groupBy("indicator", "month_end")
        .agg(
            F.count("*").alias("n_readings"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def approx_distinct_coverage(stock_obs: DataFrame) -> DataFrame:
    """Estimate distinct stocks and stock-days per indicator and month, per indicator, and overall.

    HyperLogLog sketches are built once at month level and merged for the rollup totals.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
            f"n_{sketch_col}"
        )

    rows = drop_null_observations(
        stock_obs, ["stock_id", "obs_date", "indicator"], "num"
    )
    return (
        snap_to_month_end(rows, into="month_end")
        .groupBy("indicator", "month_end")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("stock_id"), SKETCH_BITS).alias("stocks"),
            F.hll_sketch_agg(F.xxhash64("stock_id", "obs_date"), SKETCH_BITS).alias(
                "stock_days"
            ),
        )
        .rollup("indicator", "month_end")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            estimate_distinct("stocks"),
            estimate_distinct("stock_days"),
        )
    )


def sample_cells_for_audit(
    stock_obs: DataFrame, per_file: int = 5, seed: int = 0
) -> DataFrame:
    """Sample each file's valid cells uniformly, hashing the source position for reproducibility."""
    output_cols = [*SOURCE_ORDER[1:], "stock_id", "obs_date", "indicator", "num"]
    rows = staged.filter_valid_observations(stock_obs, STOCK_SERIES).select(
        "path", *output_cols
    )
    position_hash = F.xxhash64(F.lit(seed), *SOURCE_ORDER)
    cells = BlockedRows.of(rows, SHEET_KEY).rows.distinct().drop(BLOCK)
    sample = top_rows(
        cells, ["path"], [position_hash, *SOURCE_ORDER[1:]], per_file, "draw_no"
    )
    cell_counts = count_source_cells(rows, ["path"])
    return sample.join(cell_counts, "path").select(
        "path", "draw_no", "n_cells", *output_cols
    )


def _get_priced_stock_days(stock_obs: DataFrame) -> DataFrame:
    keys = ["stock_id", "obs_date"]
    closes = staged.filter_indicators(stock_obs, ["close"])
    return drop_null_observations(closes, keys, "num").select(*keys)
