"""Minimum covariance determinant (MCD) estimation for many groups at once, using built-in DataFrame functions only.

Concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) refit the mean and covariance on the rows closest to the
previous fit. Each covariance is regularized by adding the identity (Boudt et al., 2020), so a near-constant feature
does not make it singular. Scale each feature so that a difference of 1 represents ordinary variation.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, row_number, sqrt

from foresift.functions.distributions import chi_square_p
from foresift.operators.skew import salted_join
from foresift.sources.workspace import store

# Rows are pre-aggregated into log-scale bins of squared distance before the shuffle, with this many per factor of e.
SHELLS = 64
REWEIGHTING_TAIL = 0.025
LOG_DETERMINANT_TOLERANCE = 0.01
FIT_KEYS = ["cohort", "start"]


def chi_square_cutoff(alpha: float, dof: int) -> float:
    """Return the chi-square critical value for upper-tail probability ``alpha`` and ``dof`` degrees of freedom."""
    low, high = 0.0, 1000.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_p(middle, dof) > alpha else (low, middle)
        )
    return high


class _Estimator:
    """DataFrame operations for MCD estimation.

    Each fit is a row with a centre ``m<i>``, the Cholesky factor ``l<i>_<j>`` of a scatter matrix, and its ``log_det``.
    """

    def __init__(self, feature_cols: Sequence[str]) -> None:
        self.coordinates = feature_cols
        self.axes = range(len(feature_cols))
        self.cells = [(i, j) for i in self.axes for j in range(i + 1)]
        self.moments = {
            "n": "1D",
            **{f"s{i}": name for i, name in enumerate(feature_cols)},
            **{
                f"s{i}_{j}": f"{feature_cols[i]} * {feature_cols[j]}"
                for i, j in self.cells
            },
        }

    def summed(self, points: DataFrame, *keys) -> DataFrame:
        return points.groupBy(*keys).agg(
            *(expr(f"sum({term}) AS {name}") for name, term in self.moments.items())
        )

    def fitted(self, moments: DataFrame, support: float) -> DataFrame:
        """Fit from the moments of the closest ``support`` fraction of rows, with a bias correction for normal data."""
        dof = len(self.axes)
        correction = (
            1
            if support == 1
            else support
            / (1 - chi_square_p(chi_square_cutoff(1 - support, dof), dof + 2))
        )
        cholesky = []
        for i, j in self.cells:
            scatter = (
                f"{correction}D * (s{i}_{j} / n - s{i} * s{j} / n / n) + {int(i == j)}"
            )
            residual = " - ".join(
                [scatter, *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
            )
            cholesky.append(
                f"sqrt({residual}) AS l{i}_{j}"
                if i == j
                else f"({residual}) / l{j}_{j} AS l{i}_{j}"
            )
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self.axes)
        keys = [name for name in moments.columns if name not in self.moments]
        return moments.selectExpr(
            *keys,
            *(f"s{i} / n AS m{i}" for i in self.axes),
            *cholesky,
            f"{log_det} AS log_det",
        )

    def measured(
        self, points: DataFrame, fits: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join each point to every fit of its cohort and add the squared Mahalanobis distance ``d2``."""
        whitened = [
            f"({' - '.join([name, f'm{i}', *(f'l{i}_{k} * z{k}' for k in range(i))])}) / l{i}_{i} AS z{i}"
            for i, name in enumerate(self.coordinates)
        ]
        squared_distance = " + ".join(f"z{i} * z{i}" for i in self.axes)
        return salted_join(points, fits, ["cohort"], how).selectExpr(
            "*", *whitened, f"{squared_distance} AS d2"
        )

    def starts(self, points: DataFrame) -> DataFrame:
        """Build two initial fits per cohort: the classical estimate, and an identity covariance around the medians.

        Medians are computed on rounded values to bound the aggregation state.
        """
        classical = self.fitted(
            self.summed(points, "cohort", lit("mean").alias("start")), 1
        )
        medians = [
            expr(f"median(round({name}, 1)) AS m{i}")
            for i, name in enumerate(self.coordinates)
        ]
        spherical = points.groupBy("cohort", lit("median").alias("start")).agg(*medians)
        spherical = spherical.withColumns(
            {f"l{i}_{j}": lit(float(i == j)) for i, j in self.cells}
        )
        return (
            classical.drop("log_det")
            .unionByName(spherical)
            .withColumn("log_det", lit(float("inf")))
        )

    def concentrated(
        self, points: DataFrame, fits: DataFrame, support: float
    ) -> DataFrame:
        """Run one C-step. The bin at the ``support`` cutoff gets a fractional weight, which also handles ties."""
        distance_bin = expr(f"floor({SHELLS} * ln(d2 + 1e-3)) AS shell")
        binned = self.summed(
            self.measured(points, fits),
            *FIT_KEYS,
            col("log_det").alias("previous"),
            distance_bin,
        )
        fit_window = Window.partitionBy(*FIT_KEYS)
        n_closer = F.sum("n").over(fit_window.orderBy("shell")) - col("n")
        weight = least(
            (F.sum("n").over(fit_window) * support - n_closer) / col("n"), lit(1.0)
        )
        nearest = (
            binned.withColumn("weight", weight)
            .filter("weight > 0")
            .groupBy(*FIT_KEYS, "previous")
        )
        return self.fitted(
            nearest.agg(
                *(expr(f"sum(weight * {name}) AS {name}") for name in self.moments)
            ),
            support,
        )


def with_robust_distances(
    points: DataFrame, feature_cols: Sequence[str], support: float = 0.75
) -> DataFrame:
    """Add each row's Mahalanobis ``distance`` from the reweighted MCD estimate of its ``cohort``, fitted on all rows.

    The estimate is based on the most concentrated ``support`` fraction of each cohort. Rows with a null cohort are
    excluded from fitting and get a null distance. ``points`` is scanned once per C-step, so it should be materialized.
    Termination is guaranteed because a fit is only refined while its non-negative log determinant keeps decreasing.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("The support must be between half and all of the rows.")
    estimator = _Estimator(feature_cols)
    valid_points = points.filter("cohort IS NOT NULL").select("cohort", *feature_cols)
    is_improving = col("log_det") < col("previous") - LOG_DETERMINANT_TOLERANCE
    steps = [
        store(
            estimator.concentrated(
                valid_points, store(estimator.starts(valid_points)), support
            )
        )
    ]
    while not (
        unconverged := steps[-1].filter(is_improving).drop("previous")
    ).isEmpty():
        steps.append(store(estimator.concentrated(valid_points, unconverged, support)))

    converged = reduce(DataFrame.unionByName, steps).filter(~is_improving)
    fit_rank = row_number().over(
        Window.partitionBy("cohort").orderBy("log_det", "start")
    )
    best_fits = store(converged.withColumn("place", fit_rank).filter("place = 1"))
    flagged = estimator.measured(valid_points, best_fits).withColumn(
        "inside", col("d2") <= chi_square_cutoff(REWEIGHTING_TAIL, len(feature_cols))
    )
    inlier_moments = (
        store(estimator.summed(flagged, "cohort", "inside"))
        .filter("inside")
        .drop("inside")
    )
    reweighted_fits = store(estimator.fitted(inlier_moments, 1 - REWEIGHTING_TAIL))
    return estimator.measured(points, reweighted_fits, "left").select(
        *points.columns, sqrt("d2").alias("distance")
    )
