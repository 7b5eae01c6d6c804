"""Aggregates and small closed-form fits. Spark aggregates the rows; only moments are collected."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.journal import Journal


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group's values differ, without the rounding error of a variance check."""
    return F.min(value) != F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances for a set of columns."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.covariance))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of non-null columns in one pass, or return None if `df` is empty."""
    upper_indices = np.triu_indices(len(columns))
    n, mean, non_constant_mask, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*map(has_multiple_values, columns)),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices)]),
    ).first()
    if n == 0:
        return None
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = covariances
    return Moments(
        n, np.array(mean), covariance * np.outer(non_constant_mask, non_constant_mask)
    )


@dataclass(frozen=True)
class LinearModel:
    """Linear model with one slope per feature column. `intercept` is None if it is untrained."""

    intercept: float | None
    slopes: dict[str, float]
    n_examples: int

    def predict(self) -> Column:
        """Return the prediction column, which is null if the model is untrained."""
        terms = [F.col(feature) * slope for feature, slope in self.slopes.items()]
        return sum(terms, F.lit(self.intercept).cast("double"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the latest version in `folder`."""
        Journal(spark, folder).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model saved in `folder`."""
        params = Journal(spark, folder).latest()
        if params is None:
            raise FileNotFoundError(f"no model in {folder}")
        return cls(**params)


def fit_ridge(
    training_df: DataFrame, features: Sequence[str], target: str, penalty: float = 1.0
) -> LinearModel:
    """Fit ridge regression in closed form.

    Minimises the sum of squared errors plus `penalty` times the sum of squared slopes.
    """
    moments = compute_moments(
        training_df.where(F.isnotnull(target)), [*features, target]
    )
    if moments is None:
        return LinearModel(None, {}, 0)
    scatter = moments.n * moments.covariance
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(len(features)), scatter[:-1, -1]
    )
    intercept = moments.mean[-1] - slopes @ moments.mean[:-1]
    return LinearModel(
        float(intercept), dict(zip(features, slopes.tolist())), moments.n
    )
