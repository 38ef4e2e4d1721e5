"""Numeric functions with explicit handling of null, NaN, infinity and division by zero."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    exp,
    floor,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    when,
)

from foresift.functions import ColumnOrName, column

INFINITY = float("inf")


def is_finite(value: ColumnOrName) -> Column:
    """Return true if finite, false if NaN or infinite, and null if null. Relies on Spark sorting NaN above infinity."""
    return F.abs(column(value).cast("double")) < INFINITY


def all_finite(*values: ColumnOrName) -> Column:
    """Check that all ``values`` are finite."""
    return reduce(operator.and_, map(is_finite, values))


def finite_or_default(value: ColumnOrName, default: float | None = None) -> Column:
    """Return ``value`` if it is finite, otherwise ``default``."""
    finite_value = when(is_finite(value), column(value))
    return finite_value if default is None else finite_value.otherwise(default)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregate functions skip both."""
    return when(~isnan(value), column(value))


def clip(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value to optional lower and upper bounds, preserving null and NaN."""
    value = clipped = column(value)
    if lower is not None:
        clipped = when(value < lower, lower).otherwise(clipped)
    if upper is not None:
        clipped = when((value > upper) & ~isnan(value), upper).otherwise(clipped)
    return clipped


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum columns row-wise, using a balanced expression tree that stays shallow with hundreds of terms."""
    terms = list(terms)
    if len(terms) <= 1:
        return terms[0] if terms else lit(0.0)
    middle = len(terms) // 2
    return sum_columns(terms[:middle]) + sum_columns(terms[middle:])


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, for counts and sums over empty groups."""
    return coalesce(value, lit(0))


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``, or null if ``previous`` is null or 0."""
    return (try_divide(current, previous) - 1) * 100


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-column(log_odds)))


def stable_round(value: ColumnOrName, decimals: int = 12) -> Column:
    """Round off floating-point noise caused by nondeterministic summation order on a cluster."""
    return F.round(value, decimals)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the weighted mean, or null if the weights sum to 0.

    Rows with a null value or weight are ignored.
    """
    value, weight = column(value), column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for dividends up to 2 ** 53."""
    return floor(column(dividend) / divisor)


def ceil_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards positive infinity. Exact for dividends up to 2 ** 53."""
    return ceil(column(dividend) / divisor)


def quantile_bin(
    n_below: ColumnOrName, n_rows: ColumnOrName, n_bins: Column | int
) -> Column:
    """Return the 1-based, right-closed quantile bin of a value greater than ``n_below`` of the ``n_rows`` values.

    Equivalent to binning by interpolated quantile edges, without computing the edges. Ties share a bin.
    """
    n_intervals = greatest(column(n_rows) - 1, lit(1))
    return greatest(ceil_div(column(n_below) * n_bins, n_intervals), lit(1)).cast("int")


def equal_width_bin(
    value: ColumnOrName, lower: float, upper: float, n_bins: int
) -> Column:
    """Return the 1-based equal-width bin of a value, or null if it is out of range.

    Bins are left-closed, and the last bin also includes ``upper``.
    """
    value = column(value)
    bin_index = least(
        floor((value - lower) * (n_bins / (upper - lower))) + 1, lit(n_bins)
    )
    return when(value.between(lower, upper), bin_index.cast("int"))


def scale_to_total(
    components: Mapping[str, Column], total: ColumnOrName
) -> dict[str, Column]:
    """Rescale each row's components to sum to ``total``. Components that sum to 0 are all set to 0."""
    factor = coalesce(try_divide(total, sum_columns(components.values())), lit(0.0))
    return {name: component * factor for name, component in components.items()}
