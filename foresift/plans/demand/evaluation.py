"""Demand forecast evaluation: error metrics, directional accuracy and the effect of retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, count, datediff, expr, median

from foresift.catalog import job
from foresift.functions.numeric import finite_or_default, growth_pct, is_finite
from foresift.operators.forecast_errors import (
    asymmetric_loss,
    direction_metrics,
    error_metrics,
    sign_confusion,
)
from foresift.operators.ordered import with_quantile_bin
from foresift.operators.reshape import pivot_values, with_margins
from foresift.plans.demand.inputs import (
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    read_actuals,
    read_forecasts,
)
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize


@job
def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for every forecast run against actual demand, by series type and in total."""
    forecasts = read_forecasts(spark, data_dir, "prediction").filter(
        is_finite("prediction")
    )
    metrics = with_margins(
        forecasts.join(read_actuals(spark, data_dir, "series_type"), SERIES_WEEK_KEYS),
        {"series_type": ["series_type"], "total": []},
        *error_metrics("units", "prediction"),
        asymmetric_loss("units", "prediction", missed_loss=2.0, missed_gain=3.0).alias(
            "asymmetric_loss"
        ),
        keep=["run_name"],
    )
    return metrics.selectExpr(
        "run_name", "grain = 'total' AS is_total", "* EXCEPT (run_name, grain)"
    )


@job
def forecast_direction_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each run's directional accuracy relative to actual demand at the forecast point."""
    actuals = read_actuals(spark, data_dir)
    joined = (
        read_forecasts(spark, data_dir, "forecast_point", "prediction")
        .filter(is_finite("prediction"))
        .join(actuals, SERIES_WEEK_KEYS)
        .join(
            actuals.toDF("store_sku", "forecast_point", "base"),
            ["store_sku", "forecast_point"],
        )
    )
    confusion = sign_confusion(
        joined, ["run_name"], expr("units - base"), expr("prediction - base")
    )
    return direction_metrics(
        save_table(
            confusion, f"{resolve_job_folder(spark, output_dir)}/sign_confusion"
        ),
        ["run_name"],
    )


@job
def retraining_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare RMSE before and after retraining, per store and in total, on weeks that both models forecast."""
    run_aliases = {"first model": "first", "retrained model": "retrained"}
    predictions = pivot_values(
        read_table(spark, data_dir, "demand_forecasts"),
        SERIES_WEEK_KEYS,
        "run_name",
        finite_or_default("prediction"),
        run_aliases,
    )
    joined = read_actuals(spark, data_dir, "store").join(
        predictions.select(*SERIES_WEEK_KEYS, *run_aliases.values()).dropna(),
        SERIES_WEEK_KEYS,
    )
    summary = with_margins(
        save_table(
            joined, f"{resolve_job_folder(spark, output_dir)}/paired_predictions"
        ),
        {"store": ["store"], "total": []},
        count("*").alias("n"),
        *(
            error_metrics("units", name, "rmse")[0].alias(f"rmse_{name}")
            for name in run_aliases.values()
        ),
    )
    return summary.withColumn("change_pct", growth_pct("rmse_retrained", "rmse_first"))


@job
def forecast_accuracy_by_distance(
    spark: SparkSession, data_dir: str, size_classes: int = 5
) -> DataFrame:
    """Compute each run's error metrics by forecast horizon in weeks and by quantile bin of median series demand."""
    actuals = materialize(read_actuals(spark, data_dir))
    median_demand = materialize(
        actuals.groupBy(*SERIES_KEYS).agg(median("units").alias("size"))
    )
    binned_actuals = actuals.join(
        with_quantile_bin(median_demand, [], "size", size_classes, "size_class"),
        SERIES_KEYS,
    )
    forecasts = read_forecasts(spark, data_dir, "forecast_point", "prediction").filter(
        is_finite("prediction")
    )
    weeks_ahead = (
        ceil(datediff("week_start", "forecast_point") / 7)
        .cast("int")
        .alias("weeks_ahead")
    )
    grouped = forecasts.join(binned_actuals, SERIES_WEEK_KEYS).groupBy(
        "run_name", weeks_ahead, "size_class"
    )
    return grouped.agg(
        *error_metrics("units", "prediction", "n", "rmse", "mae", "smape")
    )
