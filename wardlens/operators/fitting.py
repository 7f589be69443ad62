"""Fit small models from aggregates, collecting only a fixed number of sums to the driver."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

# Eigenvalues below this fraction of the largest are treated as floating-point summation noise.
_SINGULARITY_TOLERANCE = 1e-10


class LinearModel(NamedTuple):
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        terms = [
            f"{weight!r}d * ({feature})" for feature, weight in self.weights.items()
        ]
        return expr(" + ".join([f"{self.intercept!r}d", *terms]))


class LeastSquaresFit(NamedTuple):
    """A least-squares solution. If it is not unique, the minimum-norm solution is used."""

    model: LinearModel
    rows: int
    is_unique: bool


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str], weight: str = "1d"
) -> LeastSquaresFit:
    """Regress ``target`` on the features and an intercept in one pass. All are SQL expressions."""
    terms = ["1d", *features]
    sum_exprs = [
        f"sum(({weight}) * ({a}) * ({b}))" for a in terms for b in [*terms, target]
    ]
    count, totals = df.selectExpr("count(*)", _sql_array(sum_exprs)).first()
    moments = np.array([total or 0.0 for total in totals]).reshape(len(terms), -1)
    gram, rhs = moments[:, :-1], moments[:, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    solution, _, rank, _ = np.linalg.lstsq(
        gram / np.outer(scale, scale), rhs / scale, _SINGULARITY_TOLERANCE
    )
    intercept, *weights = (solution / scale).tolist()
    model = LinearModel(intercept, dict(zip(features, weights)))
    return LeastSquaresFit(model, count, is_unique=bool(rank == len(terms)))


class ScalingStats(NamedTuple):
    """Mean and population standard deviation of each feature, and their correlation matrix."""

    features: tuple[str, ...]
    means: list[float]
    deviations: list[float]
    correlation: np.ndarray

    def standardised(self) -> dict[str, Column]:
        """Return a z-score column for each feature, or 0 if the feature is constant."""
        return {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        }


def fit_scaling(df: DataFrame, features: Sequence[str]) -> ScalingStats:
    """Compute scaling statistics for the non-null feature columns in one pass."""
    means, has_variance, covariances = df.selectExpr(
        _sql_array(f"zeroifnull(avg({a}))" for a in features),
        _sql_array(f"min({a}) < max({a})" for a in features),
        _sql_array(
            f"zeroifnull(covar_pop({a}, {b}))" for a in features for b in features
        ),
    ).first()
    has_variance = np.array(has_variance, dtype=bool)
    covariance = np.reshape(covariances, (len(features), -1)) * np.outer(
        has_variance, has_variance
    )
    stddevs = np.sqrt(covariance.diagonal())
    divisors = np.where(has_variance, stddevs, 1)
    correlation = covariance / np.outer(divisors, divisors)
    return ScalingStats(tuple(features), means, stddevs.tolist(), correlation)


def first_principal_component(
    scaling: ScalingStats,
) -> tuple[LinearModel, float | None]:
    """Return the standardised features' first principal component and explained variance ratio.

    The first non-zero weight is positive. The ratio is None if all features are constant.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(scaling.correlation)
    weights = np.where(np.abs(eigenvectors[:, -1]) > 1e-9, eigenvectors[:, -1], 0)
    weights = weights * np.sign(weights[weights != 0][0])
    total_variance = scaling.correlation.trace()
    model = LinearModel(0.0, dict(zip(scaling.features, weights.tolist())))
    return model, float(eigenvalues[-1] / total_variance) if total_variance else None


def _sql_array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"
