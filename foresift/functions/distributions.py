"""P-values and critical values. Spark has no special functions, so these run in Python on aggregated rows."""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from numpy.polynomial.polynomial import polyval
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from foresift.functions import ColumnOrName

EXPANSION_DEGREES = 1000
# Royston's published polynomial coefficients, lowest power first: corrections to the two outer weights, then the mean
# and log standard deviation of the transformed statistic for n <= 11 ("few") and n > 11 ("many").
ROYSTON_COEFFICIENTS = {
    "weights": (
        (0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
        (0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
    ),
    "few": (
        (0.5440, -0.39978, 0.025054, -0.0006714),
        (1.3822, -0.77857, 0.062767, -0.0020322),
    ),
    "many": (
        (-1.5861, -0.31082, -0.083751, 0.0038915),
        (-0.4803, -0.082676, 0.0030302),
    ),
}


def two_sided_normal_p(z: float) -> float:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_p(statistic: float, dof: int) -> float:
    """Return the upper-tail probability of the chi-square distribution (Abramowitz and Stegun 26.4.4 and 26.4.5)."""
    if statistic <= 0:
        return 1.0
    half, start = statistic / 2, dof % 2 / 2
    powers = (start + i for i in range(dof // 2))
    series = math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


def shapiro_wilk_p(values: Sequence[float]) -> float:
    """Return the Shapiro-Wilk normality test p-value (Royston, 1992). Requires 3 to 5000 values, not all equal."""
    n = len(values)
    centered = np.sort(values) - np.mean(values)
    scores = np.array(
        [NormalDist().inv_cdf((rank + 0.625) / (n + 0.25)) for rank in range(n)]
    )
    weights = scores / np.linalg.norm(scores)
    if n_outer := (n > 3) + (n > 5):
        outer = weights[::-1][:n_outer] + [
            polyval(n**-0.5, coeffs)
            for coeffs in ROYSTON_COEFFICIENTS["weights"][:n_outer]
        ]
        weights *= math.sqrt(
            (1 - 2 * outer @ outer) / (1 - 2 * weights[:n_outer] @ weights[:n_outer])
        )
        weights[:n_outer], weights[-n_outer:] = -outer, outer[::-1]
    one_minus_w = max(1 - (weights @ centered) ** 2 / (centered @ centered), 1e-15)
    if n == 3:
        return max(6 / math.pi * math.asin(math.sqrt(1 - one_minus_w)) - 2, 0.0)
    if n <= 11:
        statistic, size, (mean, log_std) = (
            -math.log(0.459 * n - 2.273 - math.log(one_minus_w)),
            n,
            ROYSTON_COEFFICIENTS["few"],
        )
    else:
        statistic, size, (mean, log_std) = (
            math.log(one_minus_w),
            math.log(n),
            ROYSTON_COEFFICIENTS["many"],
        )
    return 1 - NormalDist(polyval(size, mean), math.exp(polyval(size, log_std))).cdf(
        statistic
    )


def _t_coverage(angle: float, dof: int) -> float:
    """Return ``P(|t| < sqrt(dof) * tan(angle))`` (Abramowitz and Stegun 26.7.3 and 26.7.4)."""
    odd = dof % 2
    term, series = math.cos(angle) ** odd, 0.0
    for power in range(odd, dof - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    return (
        (angle + math.sin(angle) * series) * 2 / math.pi
        if odd
        else math.sin(angle) * series
    )


def t_critical_value(confidence: float, dof: int) -> float:
    """Return the two-sided critical value of Student's t-distribution with ``dof`` degrees of freedom."""
    if dof > EXPANSION_DEGREES:
        z = NormalDist().inv_cdf((1 + confidence) / 2)
        corrections = (
            (z**3 + z) / 4,
            (5 * z**5 + 16 * z**3 + 3 * z) / 96,
            (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        )
        return z + sum(
            correction / dof ** (order + 1)
            for order, correction in enumerate(corrections)
        )
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _t_coverage(middle, dof) < confidence else (low, middle)
        )
    return math.sqrt(dof) * math.tan(low)


def t_critical(confidence: float, dof: ColumnOrName) -> Column:
    """Apply :func:`t_critical_value` to a column of degrees of freedom, returning null where ``dof < 1``."""

    @pandas_udf("double")
    def t_critical_udf(dofs: pd.Series) -> pd.Series:
        return dofs.map(
            {n: t_critical_value(confidence, int(n)) for n in dofs.unique() if n >= 1}
        ).astype(float)

    return t_critical_udf(dof)
