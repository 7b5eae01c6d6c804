"""A linear classifier with leave-one-out predictions, which exclude each item's own label.

The model is diagonal linear discriminant analysis: a mean per class and feature, and a variance per
feature. These statistics are built from sums, so an item's contribution can be subtracted. Exact
leave-one-out validation therefore costs an aggregation and a few joins instead of a fit per item.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.joins import Lookup, join_lookup
from panelspark.workspace import materialize, save_table

log = logging.getLogger(__name__)

# Fraction of a feature's overall variance added to its within-class variance, so that a feature
# with zero within-class variance cannot dominate the score.
VARIANCE_SMOOTHING = 0.01
_MIN_VARIANCE = 1e-12


def classify_leave_one_out(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the known `label`, if any, and the `predicted` label for each `item` with features.

    `features` has one row per `item` and `feature` with a value `x`; null values are ignored.
    `labels` has one row per labelled `item`. A prediction is null only if no other item is labelled.
    """
    prefixed_features = features.select(
        "item", F.concat(F.lit(":"), "feature").alias("feature"), "x"
    ).dropna()
    # A constant feature supplies the class priors and makes every class a candidate for every item.
    prior_features = features.selectExpr(
        "item", "'prior' as feature", "double(0) as x"
    ).distinct()
    rows = materialize(
        prefixed_features.union(prior_features).join(
            labels.hint("merge"), "item", "left"
        )
    )
    class_stats, overall_stats = _fit_feature_stats(rows)

    own_class_stats = class_stats.select("feature", "label", own_n="n", own_mean="mean")
    candidate_stats = class_stats.select("feature", "n", "mean", candidate="label")
    joined_df = join_lookup(rows, overall_stats, ["feature"], ["item"])
    joined_df = join_lookup(
        joined_df, own_class_stats, ["feature", "label"], ["item"], "left"
    )
    joined_df = join_lookup(joined_df, candidate_stats, ["feature"], ["item"], "left")
    sort_key = F.when(F.isnotnull("score"), F.struct(-F.round("score", 6), "candidate"))
    return (
        joined_df.groupBy("item", "label", "candidate")
        .agg(F.sum(_log_likelihood_ratio()).alias("score"))
        .groupBy("item", "label")
        .agg(F.min_by("candidate", sort_key).alias("predicted"))
    )


def report_accuracy(predictions: DataFrame, folder: str) -> float | None:
    """Save, log and return the held-out accuracy, which is None if no items are labelled."""
    report = predictions.where(F.isnotnull("label")).agg(
        F.count("*").alias("n_labelled"),
        F.avg(F.expr("int(predicted <=> label)")).alias("accuracy"),
    )
    n_labelled, accuracy = save_table(report, folder).first()
    log.info("held-out accuracy on %d labelled items: %s", n_labelled, accuracy)
    return accuracy


def _log_likelihood_ratio() -> Column:
    """Return a value's log-likelihood ratio under the candidate class versus all items.

    The item is excluded from its own class's count and mean, and from the within-class variance.
    """
    x, variance = F.col("x"), F.col("variance")
    n_held_out = F.expr("int(candidate <=> label)")
    n = F.col("n") - n_held_out
    mean = F.try_divide(F.col("n") * F.col("mean") - n_held_out * x, n)
    item_scatter = F.expr(
        "coalesce(try_divide(own_n * pow(x - own_mean, 2), own_n - 1), 0)"
    )
    n_train = F.expr("n_labelled - int(label is not null)")
    within_class_variance = (F.col("scatter") - item_scatter + variance) / (n_train + 1)
    error_reduction = (x - F.col("centre")) ** 2 - (x - mean) ** 2
    return F.when(F.col("feature") == "prior", F.log(n)).when(
        variance > _MIN_VARIANCE,
        error_reduction / (2 * (within_class_variance + VARIANCE_SMOOTHING * variance)),
    )


def _fit_feature_stats(rows: DataFrame) -> tuple[Lookup, Lookup]:
    """Compute per-feature class counts and means, overall mean and variance, and pooled scatter."""
    class_stats = Lookup.of(
        rows.groupBy("feature", "label").agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean"),
            F.var_pop("x").alias("variance"),
        )
    )
    overall_mean = F.expr("sum(n * mean) / sum(n)")
    overall_stats = class_stats.table.groupBy("feature").agg(
        overall_mean.alias("centre"),
        (
            F.expr("sum(n * (variance + mean * mean)) / sum(n)") - overall_mean**2
        ).alias("variance"),
        F.expr("sum(if(label is null, 0, n * variance))").alias("scatter"),
        F.expr("sum(if(label is null, 0, n))").alias("n_labelled"),
    )
    return class_stats.where(F.isnotnull("label")), Lookup.of(overall_stats)
