"""Models fitted to the merged data. All scoring is out of sample."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.cells import CELL_FIELDS, nullify_missing_cells
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.classify import classify_leave_one_out, report_accuracy
from panelspark.operators.cleaning import deduplicate_by_source_position
from panelspark.operators.clustering import k_means
from panelspark.operators.joins import join_lookup
from panelspark.operators.ranking import exact_median
from panelspark.operators.resample import value_in_adjacent_period
from panelspark.operators.routing import keep_routed
from panelspark.operators.statistics import (
    correlation,
    fit_ridge,
    compute_moments,
    has_multiple_values,
)
from panelspark.plans import staged
from panelspark.workspace import materialize

VALUATION_FEATURES = ("pb", "mkt_cap", "turnover")
CLUSTER_FEATURES = ("pe", "pb", "turnover")
GROWTH_LIMITS = (0.5, 1.5)

# Row and column indices are capped at these values, as the sheet body is uniform and forms one zone.
BODY_ROW, BODY_COLUMN = 3, 5


def fit_fund_market_betas(
    fund_obs: DataFrame, stock_obs: DataFrame, min_months: int = 6
) -> DataFrame:
    """Regress each fund's monthly return on the market return (the median stock return)."""
    stock_returns = _monthly_returns(stock_obs, "stock_id", "close")
    market_returns = exact_median(
        materialize(stock_returns), ["month_end"], "change", "market"
    )
    fund_returns = _monthly_returns(fund_obs, "fund_id", "nav")
    slope = F.try_divide(F.covar_pop("change", "market"), F.var_pop("market"))
    beta = F.when(has_multiple_values("market"), slope)
    return (
        join_lookup(fund_returns, market_returns, ["month_end"], ["fund_id"])
        .groupBy("fund_id")
        .agg(
            F.count("*").alias("n_months"),
            (F.avg("change") - beta * F.avg("market")).alias("alpha"),
            beta.alias("beta"),
            (correlation("change", "market") ** 2).alias("r_squared"),
        )
        .where(F.col("n_months") >= min_months)
    )


def fit_return_model(
    stock_obs: DataFrame, score_from: date, model_folder: str
) -> DataFrame:
    """Predict next month's price growth from valuation features using ridge regression.

    Trains on months before `score_from` and scores the rest. The model is saved to `model_folder`
    and can be loaded with `LinearModel.load`.
    """
    indicators = ["close", *VALUATION_FEATURES]
    features = {f"log_{name}": F.log(name) for name in VALUATION_FEATURES}
    growth = value_in_adjacent_period("close", ["stock_id"], "month", 1) / F.col(
        "close"
    )
    examples = materialize(
        staged.build_positive_panel(stock_obs, "stock_id", "month", indicators)
        .withColumns({"actual": _clip(growth, *GROWTH_LIMITS), **features})
        .dropna(subset=indicators)
    )
    is_holdout = F.col("month_end") >= F.lit(score_from)
    model = fit_ridge(examples.where(~is_holdout), list(features), "actual")
    model.save(stock_obs.sparkSession, model_folder)
    return examples.where(is_holdout).select(
        "stock_id", "month_end", "actual", model.predict().alias("predicted")
    )


def cluster_stocks(stock_obs: DataFrame, k: int = 6) -> DataFrame:
    """Cluster stocks with k-means on their standardized mean log valuation and turnover."""
    mean_logs = [
        F.avg(F.when(F.col("indicator") == name, F.log("num"))).alias(f"z_{name}")
        for name in CLUSTER_FEATURES
    ]
    readings = staged.get_positive_readings(stock_obs, "stock_id", CLUSTER_FEATURES)
    points = materialize(readings.groupBy("stock_id").agg(*mean_logs).dropna())
    feature_cols = points.columns[1:]
    if moments := compute_moments(points, feature_cols):
        stats = zip(feature_cols, moments.mean.tolist(), moments.std.tolist())
        points = points.withColumns(
            {
                name: (F.col(name) - mean) / std if std else F.lit(0.0)
                for name, mean, std in stats
            }
        )
    return k_means(points, "stock_id", feature_cols, k)


def predict_stock_sector(
    stock_obs: DataFrame,
    tagged_cells: DataFrame,
    report_folder: str,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each stock's sector from its indicators using leave-one-out classification.

    The features are each indicator's mean log magnitude, which is robust to occasional unit errors.
    """
    features = materialize(
        staged.get_readings(stock_obs, "stock_id")
        .groupBy(F.col("stock_id").alias("item"), F.col("indicator").alias("feature"))
        .agg(F.avg(F.log(F.abs("num"))).alias("x"))
    )
    labels = staged.get_entity_attribute(
        tagged_cells, "stock", "sector", rules=rules
    ).toDF("item", "label")
    predictions = materialize(classify_leave_one_out(features, labels))
    report_accuracy(predictions, report_folder)
    return predictions.toDF("stock_id", "known_sector", "predicted_sector")


def predict_export_layout(
    sheet_rows: DataFrame, report_folder: str, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Predict each file's layout from its cells, training on the other routed files.

    The features are the proportions of each cell type in each zone of a file's sheets. Each header
    and key position is a zone, as is the remainder of each such row or column, and the sheet body.
    """
    cells = deduplicate_by_source_position(sheet_rows).select(
        "path",
        "row_no",
        F.posexplode_outer(nullify_missing_cells(F.col("cells"), rules.missing_texts)),
    )
    zone = F.concat_ws(
        ",", F.least("row_no", F.lit(BODY_ROW)), F.least("pos", F.lit(BODY_COLUMN))
    )
    kind_flags = {kind: F.isnotnull(f"col.{kind}") for kind in CELL_FIELDS} | {
        "none": F.isnull("col")
    }
    features = materialize(
        cells.groupBy("path", zone.alias("zone"))
        .agg(
            *[
                F.avg(is_kind.cast("double")).alias(kind)
                for kind, is_kind in kind_flags.items()
            ]
        )
        .unpivot(["path", "zone"], list(kind_flags), "kind", "x")
        .selectExpr("path as item", "zone || kind as feature", "x")
    )
    layouts = {loader.name: loader.layout.name for loader in rules.loaders}
    routed = keep_routed(features.select(F.col("item").alias("path")).distinct(), rules)
    labels = routed.replace(layouts, subset=["loader"]).toDF("item", "label")
    predictions = materialize(classify_leave_one_out(features, labels))
    report_accuracy(predictions, report_folder)
    return predictions.toDF("path", "known_layout", "predicted_layout")


def impute_month_end_values(stock_obs: DataFrame) -> DataFrame:
    """Compute a leave-one-out price-to-book estimate for every stock and month with a price.

    Book value changes slowly, so the estimate is the month's price times the ratio of price-to-book
    to price in the stock's other months. Weights for the previous, next and long-run mean ratios
    are cross-fitted on two folds of stocks. If no other month has a ratio, the estimate falls back
    to the stock's geometric mean price-to-book, then to the market's.
    """
    panel = staged.build_positive_panel(stock_obs, "stock_id", "month", ["close", "pb"])
    months = materialize(_with_leave_one_out_ratios(panel))
    baseline = F.col("base_ratio")
    features = {
        f"{name}_gap": _clip(F.coalesce(f"{name}_ratio", baseline) - baseline, -1, 1)
        for name in ("earlier", "later", "mean")
    }
    months = months.withColumns(
        {**features, "gap": _clip(F.col("ratio") - baseline, -1, 1)}
    )
    fold = F.pmod(F.xxhash64("stock_id"), F.lit(2))
    corrections = [
        F.when(
            fold == i,
            fit_ridge(months.where(fold != i), list(features), "gap").predict(),
        )
        for i in range(2)
    ]
    log_pb = F.log("pb")
    total, n_observed = months.agg(F.sum(log_pb), F.count(log_pb)).first()
    market_mean = F.try_divide(
        F.lit(total or 0.0) - F.coalesce(log_pb, F.lit(0)),
        n_observed - log_pb.isNotNull().cast("int"),
    )
    predicted_log_pb = F.log("close") + baseline + F.coalesce(*corrections, F.lit(0))
    estimate = F.exp(
        _clip(F.coalesce(predicted_log_pb, "mean_log_pb", market_mean), -700, 700)
    )
    return (
        months.where(F.isnotnull("close"))
        .select(
            "stock_id",
            "month_end",
            F.col("pb").alias("actual"),
            estimate.alias("estimate"),
        )
        .withColumn("filled", F.coalesce("actual", "estimate"))
    )


def _with_leave_one_out_ratios(panel: DataFrame) -> DataFrame:
    """Add the log `ratio` of price-to-book to price, along with its leave-one-out estimates."""
    stock_window = Window.partitionBy("stock_id").orderBy("month_end")
    preceding = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    following = stock_window.rowsBetween(1, Window.unboundedFollowing)

    def leave_one_out_mean(value: Column) -> Column:
        total = F.zeroifnull(F.sum(value).over(preceding)) + F.zeroifnull(
            F.sum(value).over(following)
        )
        return F.try_divide(
            total, F.count(value).over(preceding) + F.count(value).over(following)
        )

    ratio = F.log("pb") - F.log("close")
    estimates = {
        "earlier_ratio": F.last(ratio, True).over(preceding),
        "later_ratio": F.first(ratio, True).over(following),
        "mean_ratio": leave_one_out_mean(ratio),
    }
    # Use the median of the three estimates, which is robust to a unit error in one adjacent month.
    median = F.sort_array(
        F.array(*[F.coalesce(name, "mean_ratio") for name in estimates])
    )[1]
    return panel.withColumns(
        {"ratio": ratio, "mean_log_pb": leave_one_out_mean(F.log("pb")), **estimates}
    ).withColumn("base_ratio", median)


def _monthly_returns(obs: DataFrame, id_col: str, indicator: str) -> DataFrame:
    levels = staged.build_positive_panel(obs, id_col, "month", [indicator])
    monthly_return = (
        F.col(indicator) / value_in_adjacent_period(indicator, [id_col], "month", -1)
        - 1
    )
    return levels.select(id_col, "month_end", monthly_return.alias("change")).dropna()


def _clip(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
