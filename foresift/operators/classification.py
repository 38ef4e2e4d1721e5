"""Exact binary classification metrics, computed per model.

Most are aggregates over :func:`threshold_table`, which has one row per distinct score. It is built with distributed
running totals, so it scales even when the predictions are heavily skewed towards one model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    covar_pop,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from foresift.functions import ColumnOrName, column
from foresift.functions.numeric import ceil_div, quantile_bin, weighted_mean
from foresift.operators.ordered import running_totals


@dataclass(frozen=True)
class PayoffMatrix:
    """The payoff for each of the four confusion matrix outcomes."""

    true_positive: int
    false_positive: int
    true_negative: int
    false_negative: int

    def total(self, tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
        """Return the total payoff for a confusion matrix."""
        return (
            tp * self.true_positive
            + fp * self.false_positive
            + tn * self.true_negative
            + fn * self.false_negative
        )


def confusion_counts(
    positives: str = "positives", negatives: str = "negatives"
) -> dict[str, Column]:
    """Derive ``tp``, ``fp``, ``tn`` and ``fn`` from running totals of both classes in descending score order."""
    tp = col(f"{positives}_running")
    fp = col(f"{negatives}_running")
    return {
        "tp": tp,
        "fp": fp,
        "tn": col(f"{negatives}_total") - fp,
        "fn": col(f"{positives}_total") - tp,
    }


def threshold_table(
    scored: DataFrame, keys: Sequence[str], score: ColumnOrName, actual: ColumnOrName
) -> DataFrame:
    """Return one row per group and distinct score, with the score as ``threshold``.

    ``positives`` and ``negatives`` count the rows with exactly that score. ``tp``, ``fp``, ``tn`` and ``fn`` are the
    confusion counts when rows at or above the threshold are classified as positive.
    """
    actual = column(actual)
    counts = scored.groupBy(*keys, column(score).alias("threshold")).agg(
        count_if(actual == 1).alias("positives"),
        count_if(actual == 0).alias("negatives"),
    )
    totals = running_totals(
        counts, keys, [desc("threshold")], ["positives", "negatives"]
    )
    return totals.select(
        *counts.columns,
        *(count.alias(name) for name, count in confusion_counts().items()),
    )


def curve_rates() -> dict[str, Column]:
    """Return the ROC and precision-recall coordinates of a :func:`threshold_table` row."""
    return {
        "recall": expr("try_divide(tp, tp + fn)"),
        "false_positive_rate": expr("try_divide(fp, fp + tn)"),
        "precision": expr("try_divide(tp, tp + fp)"),
    }


def area_under_roc() -> Column:
    """Return an aggregate for ROC AUC, counting ties as half; null unless both classes are present."""
    return expr(
        "try_divide(sum(positives * (tn + negatives / 2)), double(sum(positives)) * sum(negatives))"
    )


def average_precision() -> Column:
    """Return an aggregate for mean precision weighted by the increase in recall; null unless both classes are present."""
    return when(
        F.sum("negatives") > 0, weighted_mean(curve_rates()["precision"], "positives")
    )


def brier_score() -> Column:
    """Return an aggregate for the mean squared error of the scores. Decimal sums make it independent of row order."""
    squared_error = "positives * pow(1 - threshold, 2) + negatives * pow(threshold, 2)"
    return expr(
        f"try_divide(double(sum(CAST({squared_error} AS DECIMAL(38, 24)))), sum(positives + negatives))"
    )


def brier_skill() -> Column:
    """Return an aggregate for the Brier skill score against the base rate; null unless both classes are present."""
    base_rate = expr("try_divide(sum(positives), sum(positives + negatives))")
    return 1 - try_divide(brier_score(), base_rate * (1 - base_rate))


def rate_at_top(top_fraction: Fraction) -> Column:
    """Return an aggregate for the positive rate among rows at or above the score quantile ``1 - top_fraction``."""
    quantile = 1 - top_fraction
    cutoff_rank = 1 + ceil_div(
        expr("tp + fp + tn + fn - 1") * quantile.numerator, quantile.denominator
    )
    is_top = expr("tn + fn + positives + negatives") >= cutoff_rank
    return try_divide(
        F.sum(when(is_top, col("positives"))),
        F.sum(when(is_top, expr("positives + negatives"))),
    )


def score_bin(n_bins: Column | int) -> Column:
    """Return the quantile bin of a :func:`threshold_table` row, numbered in ascending score order."""
    return quantile_bin(expr("tn + fn"), expr("tp + fp + tn + fn"), n_bins)


def lift_bins(
    thresholds: DataFrame, keys: Sequence[str], bin_counts: Sequence[int]
) -> DataFrame:
    """Compare actual and predicted means per quantile ``bin`` of a :func:`threshold_table`, for each ``n_bins``."""
    weight = expr("positives + negatives")
    score = col("threshold")
    # Derive the weighted sum of squared deviations from Spark's numerically stable co-moments, rather than by
    # subtracting large sums of squares.
    sum_sq_dev = F.count("*") * (
        covar_pop(weight * score, score)
        - weighted_mean(score, weight) * covar_pop(weight, score)
    )
    return (
        thresholds.withColumn("n_bins", explode(lit(list(bin_counts))))
        .groupBy(*keys, "n_bins", score_bin(col("n_bins")).alias("bin"))
        .agg(
            F.sum(weight).alias("bin_weight"),
            (F.sum("positives") / F.sum(weight)).alias("actual_mean"),
            weighted_mean(score, weight).alias("predicted_mean"),
            sqrt(try_divide(greatest(sum_sq_dev, lit(0.0)), F.sum(weight) - 1)).alias(
                "predicted_std"
            ),
        )
    )


def grid_threshold_table(
    scored: DataFrame,
    keys: Sequence[str],
    score: ColumnOrName,
    actual: ColumnOrName,
    steps: int = 100,
) -> DataFrame:
    """Compute confusion counts at thresholds ``0, 1/steps, ...`` below 1, keeping the lowest of equivalent ones."""
    score, actual = column(score), column(actual)
    nearest = F.round(score * steps)
    bucket = least(
        when(nearest / steps <= score, nearest).otherwise(nearest - 1), lit(steps - 1)
    )
    bucket_counts = scored.groupBy(*keys, bucket.alias("cell")).agg(
        count_if(actual == 1).alias("positives"),
        count_if(actual == 0).alias("negatives"),
    )
    running_window = Window.partitionBy(*keys).orderBy("cell")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_below = {
        name: F.sum(name).over(running_window) - col(name)
        for name in ("positives", "negatives")
    }
    return bucket_counts.select(
        *keys,
        ((lag("cell", default=-1).over(running_window) + 1) / steps).alias("threshold"),
        (F.sum("positives").over(full_window) - counts_below["positives"]).alias("tp"),
        (F.sum("negatives").over(full_window) - counts_below["negatives"]).alias("fp"),
        counts_below["negatives"].alias("tn"),
        counts_below["positives"].alias("fn"),
    )


def holdout_report(
    scored: DataFrame, score: ColumnOrName, actual: ColumnOrName
) -> DataFrame:
    """Return one row with ``n``, ``accuracy`` at 0.5, ``auc`` and ``brier`` over the rows labelled 0 or 1."""
    thresholds = threshold_table(
        scored.filter(column(actual).isin(0, 1)), [], score, actual
    )
    return thresholds.agg(
        expr("coalesce(sum(positives + negatives), 0) AS n"),
        expr(
            "try_divide(sum(if(threshold >= 0.5, positives, negatives)), sum(positives + negatives)) AS accuracy"
        ),
        area_under_roc().alias("auc"),
        brier_score().alias("brier"),
    )
