"""Statistical tests for grouped time series.

Spark collects each series into one array, whose size is bounded by its date range. The small regressions run in NumPy.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)

from foresift.functions.distributions import chi_square_p
from foresift.functions.numeric import is_finite
from foresift.operators.batches import to_numbers

# MacKinnon (2010), regression with a constant: critical values as polynomials in 1 / observations.
DICKEY_FULLER_CRITICAL = {
    "1pct": (-3.43035, -6.5393, -16.786, -79.433),
    "5pct": (-2.86154, -2.8903, -4.234, -40.040),
    "10pct": (-2.56677, -1.5384, -2.809, 0.0),
}
# Kwiatkowski, Phillips, Schmidt and Shin (1992), level stationarity.
KPSS_CRITICAL = {"1pct": 0.739, "5pct": 0.463, "10pct": 0.347}

RESIDUAL_TESTS = (
    "ljung_box",
    "box_pierce",
    "jarque_bera",
    "anderson_darling",
    "arch_lm",
)
SINGULARITY_TOLERANCE = 1e-10


def collect_series(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collect each series' ``n`` finite ``values`` into one row in time order, ignoring gaps and duplicate rows."""
    sorted_points = sort_array(
        collect_set(struct(time_col, (col(value_col) + 0.0).alias("value")))
    )
    series_df = (
        df.filter(is_finite(value_col))
        .groupBy(*keys)
        .agg(sorted_points["value"].alias("values"))
    )
    return series_df.withColumn("n", array_size("values").cast("long"))


def _with_statistics(
    series_df: DataFrame,
    stats_fn: Callable[[np.ndarray], dict],
    stat_names: Sequence[str],
) -> DataFrame:
    """Replace ``values`` with one column per statistic. Statistics that ``stats_fn`` omits are null."""

    @arrow_udf(", ".join(f"{name} double" for name in stat_names))
    def compute_statistics(batch: pa.Array) -> pa.Array:
        results = [stats_fn(to_numbers(values.values)) for values in batch]
        return pa.array(
            results, pa.struct([(name, pa.float64()) for name in stat_names])
        )

    # Mark the UDF nondeterministic so Spark cannot evaluate it before the filters that remove unsupported series.
    stats_df = series_df.withColumn(
        "_statistics", compute_statistics.asNondeterministic()("values")
    )
    return stats_df.select("*", "_statistics.*").drop("values", "_statistics")


def _triangular_factor(features: np.ndarray, target: np.ndarray) -> np.ndarray | None:
    """Return the QR factor R of the standardised columns, or None if the fit is singular or the target is constant.

    The squared entries of its last column decompose the target's variance: one per added feature, then the residual.
    """
    matrix = np.column_stack([features, target])
    if (np.ptp(matrix, axis=0) <= 1e-13 * np.abs(matrix).max(axis=0)).any():
        return None
    matrix = matrix - matrix.mean(axis=0)
    r_factor = np.linalg.qr(matrix / np.linalg.norm(matrix, axis=0), mode="r")
    return (
        r_factor
        if np.abs(np.diag(r_factor)[:-1]).min() > SINGULARITY_TOLERANCE
        else None
    )


def _autocovariances(values: np.ndarray, lags: int) -> np.ndarray:
    deviations = values - values.mean()
    return np.array(
        [deviations[lag:] @ deviations[: len(values) - lag] for lag in range(lags + 1)]
    ) / len(values)


def _log_normal_cdf(z: float) -> float:
    return (
        math.log(math.erfc(-z / math.sqrt(2)) / 2)
        if z > -37
        else -z * z / 2 - math.log(-z * math.sqrt(2 * math.pi))
    )


def _anderson_darling_p(statistic: float, n: int) -> float:
    """Return the normality p-value for an estimated mean and variance (D'Agostino and Stephens, 1986, table 4.9)."""
    a = min(statistic * (1 + 0.75 / n + 2.25 / n**2), 150.0)
    if a < 0.2:
        return 1 - math.exp(-13.436 + 101.14 * a - 223.73 * a**2)
    if a < 0.34:
        return 1 - math.exp(-8.318 + 42.796 * a - 59.938 * a**2)
    return math.exp(
        0.9177 - 4.279 * a - 1.38 * a**2
        if a < 0.6
        else 1.2937 - 5.709 * a + 0.0186 * a**2
    )


def _residual_statistics(residuals: np.ndarray, lags: int) -> dict:
    n = len(residuals)
    covariances = _autocovariances(residuals, lags)
    squared_correlations = (covariances[1:] / covariances[0]) ** 2
    z = (residuals - residuals.mean()) / residuals.std()
    sorted_z = np.sort(z) * math.sqrt((n - 1) / n)
    log_tails = [
        _log_normal_cdf(low) + _log_normal_cdf(-high)
        for low, high in zip(sorted_z, sorted_z[::-1])
    ]
    stats = {
        "durbin_watson": np.sum(np.diff(residuals) ** 2) / np.sum(residuals**2),
        "ljung_box": n
        * (n + 2)
        * np.sum(squared_correlations / (n - np.arange(1, lags + 1))),
        "box_pierce": n * np.sum(squared_correlations),
        "jarque_bera": n / 6 * (np.mean(z**3) ** 2 + (np.mean(z**4) - 3) ** 2 / 4),
        "anderson_darling": -n - np.arange(1, 2 * n, 2) @ log_tails / n,
    }
    lagged_squares = sliding_window_view(residuals**2, lags + 1)
    r_factor = _triangular_factor(lagged_squares[:, :-1], lagged_squares[:, -1])
    if r_factor is not None:
        stats["arch_lm"] = len(lagged_squares) * np.sum(r_factor[:-1, -1] ** 2)
    dof_by_test = {
        "ljung_box": lags,
        "box_pierce": lags,
        "jarque_bera": 2,
        "arch_lm": lags,
    }
    p_values = {
        f"{name}_p": chi_square_p(stats[name], dof)
        for name, dof in dof_by_test.items()
        if name in stats
    }
    return {
        **stats,
        **p_values,
        "anderson_darling_p": _anderson_darling_p(stats["anderson_darling"], n),
    }


def residual_diagnostics(
    series_df: DataFrame, lags: int = 10, min_length: int = 30
) -> DataFrame:
    """Test residuals from :func:`collect_series` for autocorrelation, non-normality and heteroscedasticity.

    Returns ``durbin_watson`` and each of ``RESIDUAL_TESTS`` with its p-value (suffix ``_p``). Short and constant series
    are excluded.
    """
    eligible_df = series_df.filter(
        (col("n") >= max(min_length, 2 * lags + 2))
        & (array_min("values") < array_max("values"))
    )
    stat_names = [
        "durbin_watson",
        *RESIDUAL_TESTS,
        *(f"{name}_p" for name in RESIDUAL_TESTS),
    ]
    return _with_statistics(
        eligible_df, lambda values: _residual_statistics(values, lags), stat_names
    )


def _dickey_fuller_factor(values: np.ndarray, lags: int) -> np.ndarray | None:
    lagged_diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return _triangular_factor(
        np.column_stack([values[lags:-1], lagged_diffs[:, 1:]]), lagged_diffs[:, 0]
    )


def _stationarity_statistics(values: np.ndarray) -> dict:
    n = len(values)
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    full_r_factor = _dickey_fuller_factor(values, max_lags)
    if full_r_factor is None or abs(full_r_factor[-1, -1]) <= SINGULARITY_TOLERANCE:
        return {}
    rss_by_lag = np.cumsum(full_r_factor[::-1, -1] ** 2)[::-1][1:]
    lags = int(
        np.argmin((n - 1 - max_lags) * np.log(rss_by_lag) + 2 * np.arange(max_lags + 1))
    )

    r_factor = _dickey_fuller_factor(values, lags)
    level_row = np.linalg.inv(r_factor[:-1, :-1])[0]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt((n - 1 - lags) - (lags + 2))
    covariances = _autocovariances(values, lags)
    long_run_variance = (
        covariances[0] + 2 * (1 - np.arange(1, lags + 1) / (lags + 1)) @ covariances[1:]
    )
    return {
        "n_lags": lags,
        "adf_stat": level_row
        @ r_factor[:-1, -1]
        / (residual_std * np.linalg.norm(level_row)),
        "kpss_stat": np.sum(np.cumsum(values - values.mean()) ** 2)
        / (n**2 * long_run_variance),
    }


def stationarity(
    series_df: DataFrame, min_length: int = 30, min_distinct: int = 10
) -> DataFrame:
    """Compute augmented Dickey-Fuller and KPSS statistics and critical values for :func:`collect_series` rows.

    ``n_lags`` is selected by AIC. It and both statistics are null if the maximum-lag regression is singular or a
    perfect fit.
    """
    eligible_df = series_df.filter(
        (col("n") >= min_length)
        & (array_size(array_distinct("values")) >= min_distinct)
    )
    stats_df = _with_statistics(
        eligible_df, _stationarity_statistics, ["n_lags", "adf_stat", "kpss_stat"]
    )
    n_obs = col("n") - 1 - col("n_lags")
    critical_values = {
        f"adf_critical_{level}": sum(
            coef / F.pow(n_obs, power) for power, coef in enumerate(coefficients)
        )
        for level, coefficients in DICKEY_FULLER_CRITICAL.items()
    } | {f"kpss_critical_{level}": lit(value) for level, value in KPSS_CRITICAL.items()}
    return stats_df.withColumns(
        {"n_lags": col("n_lags").cast("int"), **critical_values}
    )


def _rescaled_range_statistics(values: np.ndarray) -> dict:
    max_power = (len(values) - 1).bit_length() - 1
    diffs = np.diff(values)[-(2**max_power) :]
    points = []
    for power in range(2, max_power + 1):
        blocks = diffs.reshape(-1, 2**power)
        blocks = blocks[np.ptp(blocks, axis=1) > 0]
        if len(blocks):
            cumulative_deviations = np.cumsum(
                blocks - blocks.mean(axis=1, keepdims=True), axis=1
            )
            points.append(
                (
                    power,
                    np.log2(
                        np.mean(
                            np.ptp(cumulative_deviations, axis=1) / blocks.std(axis=1)
                        )
                    ),
                )
            )
    return {
        "n_used": len(diffs),
        "hurst": np.polyfit(*zip(*points), 1)[0] if len(points) > 1 else None,
    }


def hurst_exponents(series_df: DataFrame, min_diffs: int = 16) -> DataFrame:
    """Estimate ``hurst`` by rescaled-range analysis of each series' last ``n_used`` differences (a power of two)."""
    estimates_df = _with_statistics(
        series_df.filter(col("n") > min_diffs),
        _rescaled_range_statistics,
        ["n_used", "hurst"],
    )
    return estimates_df.withColumn("n_used", col("n_used").cast("int"))
