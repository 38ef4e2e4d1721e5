"""Conformal prediction intervals, calibrated on past forecast errors instead of an assumed distribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
)

from foresift.catalog import job
from foresift.functions.arrays import uncross_quantiles
from foresift.functions.numeric import all_finite, is_finite
from foresift.models.grouped import fit_per_group, feature_contribution
from foresift.operators.forecast_errors import conformal_bounds, interval_quality
from foresift.operators.ordered import group_quantiles
from foresift.operators.sampling import group_fold
from foresift.plans.demand.inputs import (
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    read_actuals,
    read_forecasts,
)
from foresift.sources.tables import log_report
from foresift.sources.workspace import materialize

CALIBRATION_UNTIL = date(2022, 2, 1)
NUM_FOLDS = 5
# Errors grow with forecast magnitude (partly as its square root, like Poisson noise, partly linearly) and with horizon.
ERROR_FEATURE_EXPRS = {
    "size": "abs(prediction)",
    "root_size": "sqrt(abs(prediction))",
    "size_by_distance": "abs(prediction) * abs(datediff(week_start, forecast_point)) / 7",
}
MIN_ERROR_SCALE = 0.05


@job
def conformal_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Compute three types of prediction interval for the first model's forecasts, calibrated on backtest errors."""
    low, high = uncross_quantiles({0.05: col("q05"), 0.95: col("q95")}).values()
    runs = read_forecasts(spark, data_dir, "prediction", "q05", "q95").filter(
        "run_name IN ('backtest', 'first model')"
    )
    forecasts = materialize(
        runs.filter(all_finite("prediction", "q05", "q95"))
        .withColumns({"low": low, "high": high, "crossed": expr("q05 > q95")})
        .join(
            read_actuals(spark, data_dir).withColumnRenamed("units", "actual"),
            SERIES_WEEK_KEYS,
            "left",
        )
    )
    calibration = forecasts.filter("run_name = 'backtest' AND actual IS NOT NULL")
    bounds = conformal_bounds(
        forecasts.filter("run_name = 'first model'"),
        calibration,
        [*SERIES_WEEK_KEYS, "actual"],
        coverage,
    )
    intervals = materialize(bounds)
    log_report(
        "Crossed quantiles repaired",
        forecasts.agg(count_if("crossed").alias("forecasts")),
    )
    log_report(
        "Intervals", intervals.groupBy("method").agg(*interval_quality("actual"))
    )
    return intervals.drop("actual")


@job
def adaptive_conformal_intervals(
    spark: SparkSession,
    data_dir: str,
    coverage: float = 0.9,
    calibration_until: date = CALIBRATION_UNTIL,
) -> DataFrame:
    """Compute conformal intervals scaled by each forecast's predicted absolute error.

    Calibration errors are normalized by out-of-fold predictions, with folds grouped by series. Forecasts after the
    calibration period are assigned to fold 0, whose model is trained on all series.
    """
    is_calibration = col("week_start") < calibration_until
    fold = when(
        is_calibration, group_fold(SERIES_KEYS, NUM_FOLDS, holdout=0.0, seed=0)
    ).otherwise(0)
    forecasts = materialize(
        read_forecasts(spark, data_dir, "forecast_point", "prediction", run="backtest")
        .filter(is_finite("prediction"))
        .join(
            read_actuals(spark, data_dir).filter(is_calibration),
            SERIES_WEEK_KEYS,
            "left",
        )
        .withColumns({"fold": fold, "error": expr("abs(units - prediction)")})
        .withColumns(
            {name: expr(formula) for name, formula in ERROR_FEATURE_EXPRS.items()}
        )
    )
    features = list(ERROR_FEATURE_EXPRS)
    is_labeled = col("error").isNotNull()
    other_folds = explode(array_remove(sequence(lit(0), lit(NUM_FOLDS)), col("fold")))
    training = forecasts.filter(is_labeled).withColumn("fold", other_folds)
    models = materialize(
        fit_per_group(
            training,
            ["fold"],
            features,
            "error",
            expr("pow(size + 1, -1.5)"),
            non_negative=features,
        )
    )

    predicted_error = greatest(
        "intercept", lit(MIN_ERROR_SCALE)
    ) + feature_contribution(features)
    # Safe to broadcast: there is only one model per fold.
    scored = forecasts.join(broadcast(models), "fold", "left").withColumn(
        "error_scale", coalesce(predicted_error, lit(1.0))
    )
    conformal_quantile = group_quantiles(
        scored.filter(is_labeled),
        [],
        expr("error / error_scale"),
        {"multiple": coverage},
    ).scalar()
    return (
        scored.filter(~is_calibration)
        .withColumn("margin", conformal_quantile * col("error_scale"))
        .selectExpr(
            *SERIES_WEEK_KEYS,
            "prediction",
            "error_scale",
            "prediction - margin AS lower_bound",
            "prediction + margin AS upper_bound",
        )
    )
