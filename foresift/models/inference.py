"""Unpenalised regressions for statistical inference. Degenerate fits return None instead of an arbitrary solution."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from foresift.functions import quoted
from foresift.functions.numeric import sum_columns, sigmoid
from foresift.models import NotConverged

# Correlation matrix eigenvalues and unexplained variance fractions up to this threshold are numerically zero.
NEGLIGIBLE = 1e-11
MAX_NEWTON_STEPS = 40


@dataclass(frozen=True)
class Moments:
    """The count, means and population covariances of columns without missing values."""

    columns: Sequence[str]
    n: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments in one pass. A constant column gets a variance of exactly 0."""
        quoted_names = [quoted(name) for name in columns]
        pairs = list(combinations_with_replacement(range(len(quoted_names)), 2))
        n, means, pair_covariances = df.selectExpr(
            "count(*)",
            f"array({', '.join(f'avg(double({name}))' for name in quoted_names)})",
            f"array({', '.join(f'covar_pop({quoted_names[i]}, {quoted_names[j]})' for i, j in pairs)})",
        ).first()
        covariance = np.zeros((len(quoted_names), len(quoted_names)))
        for (i, j), value in zip(pairs, pair_covariances):
            covariance[i, j] = covariance[j, i] = value or 0.0
        return cls(
            list(columns), n, np.array([mean or 0.0 for mean in means]), covariance
        )

    def whitening(self, columns: Sequence[str]) -> np.ndarray | None:
        """Return a matrix that decorrelates the centred ``columns`` to unit variance, or None if they are collinear."""
        indices = [self.columns.index(name) for name in columns]
        covariance = self.covariance[np.ix_(indices, indices)]
        scale = np.sqrt(np.diag(covariance))
        if not (np.isfinite(covariance).all() and scale.all()):
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
        return (
            (eigenvectors / np.sqrt(eigenvalues)).T / scale
            if (eigenvalues > NEGLIGIBLE).all()
            else None
        )

    def combination(
        self, columns: Sequence[str], weights: Sequence[float], constant: float = 0.0
    ) -> Column:
        """Return a constant plus the weighted sum of the centred ``columns``."""
        means = dict(zip(self.columns, self.means.tolist()))
        terms = [
            f"({quoted(name)} - {means[name]!r}D) * {float(weight)!r}D"
            for name, weight in zip(columns, weights)
        ]
        return expr(" + ".join([f"{float(constant)!r}D", *terms]))

    def regress(
        self, target: str, features: Sequence[str]
    ) -> tuple[np.ndarray, float] | None:
        """Return the OLS slopes and R-squared, or None for a singular system, perfect fit or constant target."""
        whitening = self.whitening(features)
        target_index = self.columns.index(target)
        if (
            whitening is None
            or not 0 < self.covariance[target_index, target_index] < np.inf
        ):
            return None
        whitened_slopes = (
            whitening
            @ self.covariance[
                [self.columns.index(name) for name in features], target_index
            ]
        )
        r_squared = float(
            whitened_slopes
            @ whitened_slopes
            / self.covariance[target_index, target_index]
        )
        return (
            (whitening.T @ whitened_slopes, r_squared)
            if 1 - r_squared > NEGLIGIBLE
            else None
        )


@dataclass(frozen=True)
class LogisticFit:
    """A maximum-likelihood logistic regression. Parameters are the intercept at the feature means, then the slopes."""

    moments: Moments
    parameters: np.ndarray
    covariance_root: np.ndarray

    def standard_errors(self) -> np.ndarray:
        """Return the standard error of each parameter, from the inverse information matrix."""
        return np.linalg.norm(self.covariance_root, axis=1)

    def log_odds(self) -> Column:
        """Return each row's fitted log-odds."""
        return self._linear(self.parameters)

    def probability(self) -> Column:
        """Return each row's fitted probability."""
        return sigmoid(self.log_odds())

    def leverage(self) -> Column:
        """Return each row's diagonal entry of the weighted hat matrix."""
        log_odds_variance = sum_columns(
            F.pow(self._linear(direction), 2) for direction in self.covariance_root.T
        )
        return self.probability() * sigmoid(-self.log_odds()) * log_odds_variance

    def _linear(self, weights: np.ndarray) -> Column:
        return self.moments.combination(self.moments.columns, weights[1:], weights[0])


def _fit_cached(
    estimator: GeneralizedLinearRegression, design_df: DataFrame
) -> GeneralizedLinearRegressionModel:
    """Fit with the design matrix cached, since MLlib reads it once per iteration."""
    design_df.persist()
    try:
        return estimator.fit(design_df)
    finally:
        design_df.unpersist()


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str]
) -> LogisticFit | None:
    """Fit a logistic regression of a 0/1 label on an intercept and features without missing values.

    Returns None if there is no unique finite fit: either the features are collinear, or they separate the classes and
    the likelihood has no maximum.
    """
    joint_moments = Moments.of(df, [*features, label])
    whitening = joint_moments.whitening(features)
    if whitening is None or not joint_moments.covariance[-1, -1]:
        return None
    moments = Moments(
        list(features),
        joint_moments.n,
        joint_moments.means[:-1],
        joint_moments.covariance[:-1, :-1],
    )
    whitened_cols = [
        moments.combination(features, weights).alias(f"z{i + 1}")
        for i, weights in enumerate(whitening)
    ]
    whitened_df = df.select(
        col(label).cast("double").alias("label"), lit(1.0).alias("z0"), *whitened_cols
    )
    design_df = whitened_df.select(
        "label", array_to_vector(array(*whitened_df.columns[2:])).alias("features")
    )
    model = _fit_cached(
        GeneralizedLinearRegression(
            family="binomial", maxIter=MAX_NEWTON_STEPS, tol=1e-9
        ),
        design_df,
    )
    solution = np.append(model.intercept, model.coefficients.toArray())
    if not np.isfinite(solution).all():
        raise NotConverged("The logistic regression has diverged.")

    log_odds = " + ".join(
        f"z{i} * {value!r}D" for i, value in enumerate(solution.tolist())
    )
    information_exprs = [
        f"sum(w * z{i} * z{j})" for i in range(len(solution)) for j in range(i + 1)
    ]
    weighted_df = whitened_df.selectExpr(
        "*", f"0.25 / pow(cosh(({log_odds}) / 2), 2) AS w"
    )
    information = np.zeros((len(solution), len(solution)))
    information[np.tril_indices(len(solution))] = weighted_df.selectExpr(
        *information_exprs
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(information, UPLO="L")
    # Detect separation: rows are fitted perfectly along a separating direction, so its Fisher information vanishes.
    if eigenvalues[0] <= NEGLIGIBLE * joint_moments.n:
        return None
    if model.summary.numIterations >= MAX_NEWTON_STEPS:
        raise NotConverged(
            f"The logistic regression has not settled after {MAX_NEWTON_STEPS} steps."
        )
    to_original = np.eye(len(solution))
    to_original[1:, 1:] = whitening.T
    return LogisticFit(
        moments,
        to_original @ solution,
        to_original @ (eigenvectors / np.sqrt(eigenvalues)),
    )
