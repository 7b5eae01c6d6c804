"""Analyze relationships between indicators over the month-end panel.

Indicator pairs are generated within each panel row, whose width depends on the number of
indicators, not securities. The pairs feed directly into an aggregation and are never shuffled.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.cells import as_number
from panelspark.functions.constants import create_literal_df
from panelspark.grains import SOURCE_ORDER
from panelspark.operators.cleaning import drop_null_observations
from panelspark.operators.columns import exact_column, other_columns
from panelspark.operators.joins import join_lookup, repartition_across_cores
from panelspark.operators.merge import first_by, union_sheets
from panelspark.operators.normalize import split_tagged_labels
from panelspark.operators.ranking import value_distribution
from panelspark.operators.statistics import correlation, compute_moments
from panelspark.plans import staged
from panelspark.workspace import materialize

_COMPONENT_SCHEMA = (
    "component int, indicator string, loading double, explained double, n_examples long"
)
_QUARTILES = [0.25, 0.5, 0.75]


def indicator_correlations(stock_obs: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per indicator pair over shared stock-months.

    Ranks use pairwise-complete rows, so a value's rank depends on the other indicator (`partner`).
    Values are ranked in long format, once for all partners with the same `coverage`, a hash of the
    set of rows in which an indicator is present.
    """
    row_key = ["stock_id", "month_end"]
    month_end_values = staged.get_period_end_values(
        stock_obs, "stock_id", "month"
    ).drop("source_date")
    values = materialize(month_end_values)
    coverage_hashes = values.groupBy("indicator").agg(
        F.bit_xor(F.xxhash64(*row_key)).alias("coverage")
    )
    with_coverage = repartition_across_cores(
        join_lookup(values, coverage_hashes, ["indicator"], row_key), *row_key
    )
    cells = (
        materialize(_panel_rows(with_coverage, row_key))
        .selectExpr(
            *row_key, "cells", "explode(array_distinct(cells.coverage)) as partner"
        )
        .selectExpr(*row_key, "partner", "inline(cells)")
    )
    rank_key = ["indicator", "partner"]
    ranks = value_distribution(cells, rank_key, "num").selectExpr(
        *rank_key, "num", "n_before + (n + 1) / 2 as rank"
    )
    ranked = (
        repartition_across_cores(
            join_lookup(cells, ranks, [*rank_key, "num"], row_key), *row_key
        )
        .groupBy(*row_key, "indicator", "num")
        .agg(
            F.sort_array(F.collect_list(F.struct("partner", "rank")))["rank"].alias(
                "ranks"
            ),
            F.count_if(F.col("partner") < F.col("coverage")).cast("int").alias("slot"),
        )
    )
    return (
        _indicator_pairs(ranked, row_key)
        .groupBy("indicator_a", "indicator_b")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation("a.num", "b.num").alias("pearson"),
            correlation(F.expr("a.ranks[b.slot]"), F.expr("b.ranks[a.slot]")).alias(
                "spearman"
            ),
        )
    )


def principal_components(
    stock_obs: DataFrame, indicators: Sequence[str] = staged.MAIN_INDICATORS
) -> DataFrame:
    """Run PCA on the correlation matrix of log-transformed indicators, largest eigenvalue first.

    The result is empty if an indicator is constant or there are no more samples than indicators.
    """
    panel = staged.build_positive_panel(stock_obs, "stock_id", "month", indicators)
    log_values = panel.select(*[F.log(exact_column(name)) for name in indicators])
    log_values = log_values.toDF(*[f"log_{i}" for i in range(len(indicators))]).dropna()
    moments = compute_moments(log_values, log_values.columns)
    rows = []
    if moments is not None and moments.n > len(indicators) and moments.std.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments.covariance / np.outer(moments.std, moments.std)
        )
        for component, (eigenvalue, eigenvector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), 1
        ):
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (
                    component,
                    indicator,
                    loading,
                    float(eigenvalue) / len(indicators),
                    moments.n,
                )
                for indicator, loading in zip(indicators, loadings.tolist())
            ]
    return create_literal_df(stock_obs.sparkSession, rows, _COMPONENT_SCHEMA)


def match_indicator_aliases(
    stock_obs: DataFrame,
    fund_obs: DataFrame,
    tagged_cells: DataFrame,
    tolerance: float = 0.05,
    min_shared: int = 10,
) -> DataFrame:
    """Suggest pairs of indicators that measure the same quantity, possibly in different units.

    Names are ignored. Values are paired by security and date, or by security if both are undated.
    Two indicators match if their ratio is nearly constant while their values vary: the ratio's
    relative interquartile range (`spread`) is within `tolerance` and under a fifth of each
    indicator's own. Quartiles are robust to unit errors and stale values. `indicator_b` is
    approximately `scale` times `indicator_a`.
    """
    tagged = split_tagged_labels(tagged_cells).withColumn(
        "num", as_number(F.col("cell"))
    )
    series = [
        obs.withColumnRenamed(f"{entity_type}_id", "entity_id").withColumn(
            "entity_type", F.lit(entity_type)
        )
        for entity_type, obs in {"stock": stock_obs, "fund": fund_obs}.items()
    ]
    entity = F.when(
        F.isnotnull("entity_id"), F.struct("entity_type", "entity_id")
    ).alias("entity")
    observations = union_sheets(
        source.select(entity, "obs_date", "indicator", "num", *SOURCE_ORDER)
        for source in [*series, tagged]
    )
    non_null = drop_null_observations(observations, ["entity", "indicator"], "num")
    deduplicated = first_by(
        non_null, ["entity", "obs_date", "indicator"], SOURCE_ORDER, ["num"]
    )
    quartiles = (
        _indicator_pairs(deduplicated.where("num != 0"), ["entity", "obs_date"])
        .groupBy("entity.entity_type", "indicator_a", "indicator_b")
        .agg(
            F.count("*").alias("n_shared"),
            F.percentile_approx(F.expr("b.num / a.num"), _QUARTILES).alias("ratio"),
            F.percentile_approx("a.num", _QUARTILES, 100).alias("a"),
            F.percentile_approx("b.num", _QUARTILES, 100).alias("b"),
        )
    )
    ratio_spread, spread_a, spread_b = (
        F.expr(f"try_divide({q}[2] - {q}[0], abs({q}[1]))") for q in ("ratio", "a", "b")
    )
    scale = F.col("ratio")[1]
    exponent = F.round(F.log10(scale))
    is_power_of_ten = F.abs(scale / F.pow(10, exponent) - 1) <= tolerance
    relation = (
        F.when(is_power_of_ten & (exponent == 0), "same_units")
        .when(is_power_of_ten, "other_units")
        .otherwise("proportional")
    )
    has_stable_ratio = (ratio_spread <= tolerance) & (
        ratio_spread < F.least(spread_a, spread_b) / 5
    )
    return quartiles.where((F.col("n_shared") >= min_shared) & has_stable_ratio).select(
        "entity_type",
        "indicator_a",
        "indicator_b",
        "n_shared",
        scale.alias("scale"),
        ratio_spread.alias("spread"),
        relation.alias("relation"),
    )


def _panel_rows(df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Collect each key's values into a `cells` array, sorted by indicator in code point order."""
    cell = F.struct("indicator", *other_columns(df, [*row_key, "indicator"]))
    return df.groupBy(*row_key).agg(F.sort_array(F.collect_list(cell)).alias("cells"))


def _indicator_pairs(df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Explode each panel row into all unordered indicator pairs, as cells `a` and `b`."""
    return (
        _panel_rows(df, row_key)
        .select(*row_key, "cells", F.posexplode("cells").alias("pos", "a"))
        .select(
            *row_key,
            "a",
            F.explode(F.expr("slice(cells, pos + 2, size(cells))")).alias("b"),
        )
        .withColumns(
            {"indicator_a": F.col("a.indicator"), "indicator_b": F.col("b.indicator")}
        )
    )
