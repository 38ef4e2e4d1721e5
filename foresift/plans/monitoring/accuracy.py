"""Evaluation metrics and threshold tuning for deployed classifiers."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct, to_date

from foresift.catalog import job
from foresift.operators import classification
from foresift.operators.classification import PayoffMatrix, confusion_counts
from foresift.operators.ordered import running_totals
from foresift.plans.monitoring.requests import (
    DEPLOYMENT_KEYS,
    MODEL_KEYS,
    read_outcomes,
)

HOLDOUT_FROM = date(2024, 4, 1)
# True and false positives incur the same intervention cost; a false negative costs four times as much.
PAYOFFS = PayoffMatrix(
    true_positive=-50, false_positive=-50, true_negative=0, false_negative=-200
)
TOP_SHARES = {
    "rate_top_10": Fraction(1, 10),
    "rate_top_5": Fraction(1, 20),
    "rate_top_01": Fraction(1, 1000),
}


def _build_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.threshold_table(
        read_outcomes(spark, data_dir), MODEL_KEYS, "score", "actual"
    )


@job
def model_leaderboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each deployment's models by Brier score, and report AUC, average precision and top-quantile rates."""
    metrics = (
        _build_threshold_table(spark, data_dir)
        .groupBy(*MODEL_KEYS)
        .agg(
            expr("sum(positives + negatives) AS n"),
            classification.area_under_roc().alias("auc"),
            classification.average_precision().alias("average_precision"),
            classification.brier_score().alias("brier"),
            classification.brier_skill().alias("brier_skill"),
            *(
                classification.rate_at_top(share).alias(name)
                for name, share in TOP_SHARES.items()
            ),
        )
    )
    return metrics.withColumn(
        "model_rank",
        row_number().over(
            Window.partitionBy(*DEPLOYMENT_KEYS).orderBy("brier", "model_name")
        ),
    )


@job
def roc_pr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's ROC and precision-recall curves."""
    return (
        _build_threshold_table(spark, data_dir)
        .withColumns(classification.curve_rates())
        .drop("positives", "negatives")
    )


@job
def profit_threshold(
    spark: SparkSession,
    data_dir: str,
    holdout_from: date = HOLDOUT_FROM,
    payoffs: PayoffMatrix = PAYOFFS,
) -> DataFrame:
    """Select each model's most profitable threshold on the validation period, and report its holdout profit."""
    outcomes = read_outcomes(
        spark, data_dir, (to_date("ts") >= holdout_from).alias("held_out")
    )
    count_exprs = {
        f"{split}_{name}": f"count_if({condition} AND actual = {actual})"
        for split, condition in (
            ("validation", "NOT held_out"),
            ("holdout", "held_out"),
        )
        for name, actual in (("positives", 1), ("negatives", 0))
    }
    counts = outcomes.groupBy(*MODEL_KEYS, col("score").alias("threshold")).agg(
        *(expr(sql).alias(name) for name, sql in count_exprs.items())
    )
    validation_profit, holdout_profit = (
        payoffs.total(
            **confusion_counts(f"{split}_positives", f"{split}_negatives")
        ).alias(f"{split}_profit")
        for split in ("validation", "holdout")
    )
    candidate = struct(
        validation_profit,
        "threshold",
        holdout_profit,
        expr("holdout_positives_total + holdout_negatives_total AS n_holdout"),
    )
    return (
        running_totals(counts, MODEL_KEYS, [desc("threshold")], list(count_exprs))
        .filter("validation_positives + validation_negatives > 0")
        .groupBy(*MODEL_KEYS)
        .agg(F.max(candidate).alias("best"))
        .select(
            *MODEL_KEYS,
            "best.threshold",
            "best.validation_profit",
            "best.holdout_profit",
            "best.n_holdout",
        )
    )


@job
def threshold_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search thresholds in steps of 0.01 for each model's best F1 and best true negative rate at 100% recall."""
    grid = classification.grid_threshold_table(
        read_outcomes(spark, data_dir), MODEL_KEYS, "score", "actual"
    )
    best = grid.groupBy(*MODEL_KEYS).agg(
        expr(
            "max(struct(2 * tp / (2 * tp + fp + fn) AS value, -threshold, threshold)) AS f1"
        ),
        expr(
            "max(if(fn = 0 AND tp > 0, struct(try_divide(tn, tn + fp) AS value, -threshold, threshold), NULL)) AS tnr"
        ),
    )
    return best.selectExpr(
        *MODEL_KEYS,
        "f1.value AS best_f1",
        "f1.threshold AS f1_threshold",
        "coalesce(tnr.value, 0D) AS best_tnr",
        "coalesce(tnr.threshold, 0D) AS recall_threshold",
        "1 - best_tnr AS cost",
    )


@job
def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's actual and predicted positive rates by score quantile, using 10 and 60 bins."""
    return classification.lift_bins(
        _build_threshold_table(spark, data_dir), MODEL_KEYS, [10, 60]
    )


@job
def calibration_chi_square(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Test each model's calibration by comparing observed with expected positives in score quantiles."""
    binned = (
        _build_threshold_table(spark, data_dir)
        .groupBy(*MODEL_KEYS, classification.score_bin(bins))
        .agg(
            expr("sum(positives + negatives) AS n"),
            expr("sum(positives) AS observed"),
            expr("sum((positives + negatives) * threshold) AS expected"),
        )
    )
    return binned.groupBy(*MODEL_KEYS).agg(
        F.sum("n").alias("n"),
        expr("int(count_if(expected > 0)) AS n_bins"),
        expr("sum(try_divide(pow(observed - expected, 2), expected)) AS chi_square"),
        F.sum("observed").alias("observed_total"),
        F.sum("expected").alias("expected_total"),
    )
