"""Forecast error metrics, directional accuracy and conformal prediction intervals."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    greatest,
    least,
    map_from_entries,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from foresift.functions import ColumnOrName, column
from foresift.functions.numeric import sum_columns
from foresift.operators.ordered import group_quantiles
from foresift.operators.reshape import melt

SIGNS = (-1, 0, 1)


def error_metrics(
    actual: ColumnOrName, predicted: ColumnOrName, *names: str
) -> list[Column]:
    """Return the named aggregates over rows where both values are non-null. Defaults to all of ``n``, ``mse``,
    ``rmse``, ``mae``, ``smape`` (in percent, skipping rows where both are 0) and ``r2`` (null for constant actuals).
    """
    predicted = column(predicted)
    actual = when(predicted.isNotNull(), column(actual))
    error = predicted - actual
    mse = avg(error * error)
    metrics = {
        "n": F.count(error),
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "smape": 200 * avg(try_divide(F.abs(error), F.abs(predicted) + F.abs(actual))),
        "r2": when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))),
    }
    return [metrics[name].alias(name) for name in names or metrics]


def asymmetric_loss(
    actual: ColumnOrName,
    predicted: ColumnOrName,
    missed_loss: float,
    missed_gain: float,
) -> Column:
    """Return an aggregate for MAE with extra weight on overpredicted negative and underpredicted positive actuals."""
    actual = column(actual)
    predicted = column(predicted)
    weight = when((actual < 0) & (predicted > actual), missed_loss).when(
        (actual > 0) & (predicted < actual), missed_gain
    )
    return avg(F.abs(predicted - actual) * weight.otherwise(1.0))


def sign_confusion(
    df: DataFrame, keys: Sequence[str], actual: Column, predicted: Column
) -> DataFrame:
    """Return the row count ``n`` for each pair of ``actual_sign`` and ``predicted_sign``: at most nine per group."""
    signs = signum(actual).cast("int").alias("actual_sign"), signum(predicted).cast(
        "int"
    ).alias("predicted_sign")
    return df.groupBy(*keys, *signs).agg(F.count("*").alias("n"))


def direction_metrics(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy, hit ratio and Somers' D from a :func:`sign_confusion`, deriving pair counts from its cells."""
    cells = {
        (a, p): expr(
            f"sum(if(actual_sign = {a} AND predicted_sign = {p}, double(n), 0D))"
        )
        for a, p in product(SIGNS, SIGNS)
    }
    pairs = [
        (n1 * n2, p2 - p1)
        for ((a1, p1), n1), ((a2, p2), n2) in product(cells.items(), repeat=2)
        if a1 < a2
    ]
    concordance = sum_columns(
        count if sign_diff > 0 else -count for count, sign_diff in pairs if sign_diff
    )
    somers_d = try_divide(concordance, sum_columns(count for count, _ in pairs))
    hits = cells[-1, -1] + cells[1, 1]
    return confusion.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        ((hits + cells[0, 0]) / F.sum("n")).alias("accuracy"),
        try_divide(hits, hits + cells[-1, 1] + cells[1, -1]).alias("hit_ratio"),
        somers_d.alias("somers_d"),
        ((somers_d + 1) / 2).alias("generalized_auc"),
    )


def conformal_bounds(
    forecasts: DataFrame,
    calibration: DataFrame,
    keep_cols: Sequence[str],
    coverage: float,
) -> DataFrame:
    """Compute three prediction intervals per forecast, one per ``method``, calibrated to the target ``coverage``.

    Both DataFrames have ``prediction`` and quantile forecasts ``low`` and ``high``; ``calibration`` also has
    ``actual``. 'absolute' is symmetric, 'signed' adapts to skewed errors, and 'quantile' widens or narrows the quantile
    forecasts while always including the prediction.
    """
    actual, prediction, low, high = map(col, ("actual", "prediction", "low", "high"))
    nonconformity = {
        "absolute": F.abs(actual - prediction),
        "signed": actual - prediction,
        "quantile": greatest(low - actual, actual - high),
    }
    scores = melt(
        calibration,
        [],
        "method",
        {method: {"miss": score} for method, score in nonconformity.items()},
    )
    levels = {
        "below": (1 - coverage) / 2,
        "above": (1 + coverage) / 2,
        "within": coverage,
    }
    quantiles = group_quantiles(scores, ["method"], "miss", levels)
    margins = quantiles.agg(
        map_from_entries(collect_list(struct("method", struct(*levels))))
    ).scalar()
    absolute, signed, quantile = (col("_margins")[method] for method in nonconformity)

    def null_if_uncalibrated(bound: Column) -> Column:
        return when(quantile.isNotNull(), bound)

    bounds = {
        "absolute": (prediction - absolute["within"], prediction + absolute["within"]),
        "signed": (prediction + signed["below"], prediction + signed["above"]),
        "quantile": (
            null_if_uncalibrated(least(low - quantile["within"], prediction)),
            null_if_uncalibrated(greatest(high + quantile["within"], prediction)),
        ),
    }
    intervals = {
        method: {"lower_bound": lower, "upper_bound": upper}
        for method, (lower, upper) in bounds.items()
    }
    return melt(
        forecasts.withColumn("_margins", margins), keep_cols, "method", intervals
    )


def interval_quality(actual: ColumnOrName) -> list[Column]:
    """Return aggregates over ``lower_bound`` and ``upper_bound``: ``coverage`` of known actuals and ``mean_width``."""
    is_covered = column(actual).between(col("lower_bound"), col("upper_bound"))
    return [
        avg(is_covered.cast("int")).alias("coverage"),
        expr("avg(upper_bound - lower_bound) AS mean_width"),
    ]
