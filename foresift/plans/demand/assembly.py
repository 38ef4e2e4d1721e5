"""Combine forecast runs: cold-start fallbacks, scenario comparisons and upserts into the prediction table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from foresift.catalog import job
from foresift.functions.numeric import finite_or_default, nan_to_null
from foresift.operators.forecast_errors import error_metrics
from foresift.operators.reshape import (
    ALL,
    melt,
    pivot_values,
    normalize_scored_columns,
    with_margins,
)
from foresift.operators.skew import salted_join
from foresift.plans.demand.inputs import (
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    read_demand,
    read_forecasts,
)
from foresift.sources.files import clean_column_names, write_csv
from foresift.sources.keyed_table import KeyedTable
from foresift.sources.locations import Location
from foresift.sources.tables import log_report, read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize

COLD_START_RUNS = {
    "ongoing": "own",
    "warm_cold": "pred_warm_cold",
    "warm_cold_inp": "pred_warm_cold_inp",
}
COLD_START_METHODS = (
    "pred_ongoing",
    "pred_warm_cold",
    "pred_warm_cold_inp",
    "pred_combined",
)


@job
def cold_start_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine forecasts for established and new series, falling back to the category mean for new series."""
    runs = read_table(spark, data_dir, "demand_forecasts")
    predictions = pivot_values(
        runs, SERIES_WEEK_KEYS, "run_name", nan_to_null("prediction"), COLD_START_RUNS
    )
    demand = read_demand(
        spark,
        data_dir,
        "series_type",
        "sku_category",
        nan_to_null("units").alias("units"),
    )
    series_weeks = materialize(
        demand.join(
            predictions.filter("has_pred_warm_cold AND has_pred_warm_cold_inp"),
            SERIES_WEEK_KEYS,
        )
    )
    category_means = (
        read_forecasts(spark, data_dir, "sku_category", "prediction", run="ongoing")
        .groupBy("sku_category", "week_start")
        .agg(avg(nan_to_null("prediction")).alias("category_mean"))
    )
    combined = salted_join(
        series_weeks, category_means, ["sku_category", "week_start"], "left"
    ).selectExpr(
        *SERIES_WEEK_KEYS,
        "series_type",
        "units",
        "if(series_type = 'ongoing', own, coalesce(own, category_mean)) AS pred_ongoing",
        "pred_warm_cold",
        "pred_warm_cold_inp",
        "if(series_type = 'ongoing', own, pred_warm_cold) AS pred_combined",
    )
    folder = resolve_job_folder(spark, output_dir)
    saved_predictions = save_table(combined, f"{folder}/combined_predictions")
    rmse_columns = (
        error_metrics("units", method, "rmse")[0].alias(method)
        for method in COLD_START_METHODS
    )
    report = with_margins(
        saved_predictions, {"series_type": ["series_type"], "total": []}, *rmse_columns
    ).drop("grain")
    log_report("RMSE", save_table(report, f"{folder}/rmse_report"))
    return saved_predictions


@job
def what_if_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export: Location | None = None,
) -> DataFrame:
    """Combine demand history and the forecasts with and without promotion into one table for planners.

    Forecasts are read from a scoring service's ``export`` if given, otherwise from the stored forecast table.
    """
    runs = normalize_scored_columns(
        export.read(spark)
        if export
        else read_table(spark, data_dir, "demand_forecasts")
    )
    scenarios = ("promo_off", "promo_on")
    pivoted = pivot_values(
        runs,
        SERIES_WEEK_KEYS,
        "run_name",
        nan_to_null("prediction"),
        dict(zip(scenarios, scenarios)),
    )
    forecasts = pivoted.filter("has_promo_off").selectExpr(
        *SERIES_WEEK_KEYS,
        "1 AS is_pred_period",
        *scenarios,
        "promo_on - promo_off AS promo_gain",
    )
    forecast_start = (
        runs.filter("run_name = 'promo_off'").agg(F.min("week_start")).scalar()
    )
    demand = read_demand(
        spark,
        data_dir,
        lit(0).alias("is_pred_period"),
        nan_to_null("units").alias("units"),
    )
    table = materialize(
        demand.filter(col("week_start") < forecast_start).unionByName(
            forecasts, allowMissingColumns=True
        )
    )
    write_csv(
        clean_column_names(table), f"{resolve_job_folder(spark, output_dir)}/scenarios"
    )
    return table


@job
def demand_levels_summary(
    spark: SparkSession, data_dir: str, run: str = "first model"
) -> DataFrame:
    """Aggregate weekly actuals, predictions, and active and new series counts at total, category and series level."""
    predictions = read_forecasts(
        spark, data_dir, finite_or_default("prediction").alias("predicted"), run=run
    )
    series_weeks = (
        read_demand(
            spark, data_dir, "sku_category", finite_or_default("units").alias("actual")
        )
        .withColumn(
            "is_new",
            col("week_start")
            == F.min("week_start").over(Window.partitionBy(*SERIES_KEYS)),
        )
        .join(predictions, SERIES_WEEK_KEYS, "left")
    )
    members = {
        "total": {"member": lit(ALL)},
        "category": {"member": "sku_category"},
        "series": {"member": "store_sku"},
    }
    levels = melt(
        series_weeks, ["week_start", "is_new", "actual", "predicted"], "grain", members
    ).dropna(subset=["member"])
    return levels.groupBy("grain", "member", "week_start").agg(
        count("*").alias("n_series"),
        count_if("is_new").alias("n_new"),
        *(
            when(F.abs(F.sum(name)) > 1e-9, F.sum(name)).alias(name)
            for name in ("actual", "predicted")
        ),
    )


@job
def forecast_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[str] = ("first model", "warm_cold", "retrained model"),
) -> DataFrame:
    """Upsert forecast runs in order into a table that keeps the latest prediction per series and week."""
    forecasts = read_forecasts(spark, data_dir, "forecast_point", "prediction")
    table = KeyedTable(
        spark,
        f"{resolve_job_folder(spark, output_dir)}/current_forecasts",
        forecasts.schema,
        SERIES_WEEK_KEYS,
    )
    for run in runs:
        table.upsert(forecasts.filter(col("run_name") == run))
    return table.read()
