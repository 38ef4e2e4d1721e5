"""Daily deployment health monitoring: service levels, accuracy and drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lead, to_date, when

from foresift.catalog import job
from foresift.functions.numeric import flag
from foresift.models.linear import MAX_DEVIATIONS, fit_linear_model
from foresift.operators.classification import area_under_roc
from foresift.operators.drift import drift_by_period, drift_risk
from foresift.operators.joins import join_all
from foresift.operators.ordered import (
    group_quantiles,
    interpolated_quantile,
    running_totals,
)
from foresift.operators.series import has_upcoming_drop, series_window
from foresift.operators.skew import with_group_aggregates
from foresift.plans.monitoring.requests import (
    DEPLOYMENT_KEYS,
    is_server_error,
    is_user_error,
    read_requests,
    valid_score,
)
from foresift.sources.tables import save_table
from foresift.sources.workspace import (
    resolve_job_folder,
    materialize,
    materialize_with_size_stats,
)

DEPLOYMENT_DAY_KEYS = [*DEPLOYMENT_KEYS, "log_day"]
SLOW_THRESHOLD_MS = 1000
SERVICE_FAILURE_CONDITION = """slow_rate > 0.9 OR server_error_rate > 0.1 OR user_error_rate > 0.1 OR response_median > 9000
    OR cache_hit_ratio < 0.5"""
# A drop is significant if accuracy falls below DROP_SHARE of the current day's value within DROP_DAYS logged days.
DROP_SHARE = 0.6
DROP_DAYS = 6
WARNING_FROM = date(2024, 4, 1)
BASELINE_DAYS = 7
FEATURE_IMPORTANCE = {"amount": 1.0, "score": 1.0, "channel": 0.2}


def _compute_daily_score_metrics(requests: DataFrame) -> DataFrame:
    counts = (
        requests.dropna(subset=["score"])
        .groupBy(*DEPLOYMENT_DAY_KEYS, col("score").alias("value"))
        .agg(
            count("*").alias("n"),
            expr("count_if(actual = 1) AS positives"),
            expr("count_if(actual = 0) AS negatives"),
        )
    )
    cumulative_counts = running_totals(
        counts, DEPLOYMENT_DAY_KEYS, ["value"], ["n", "negatives"]
    )
    predicted_positives = "sum(if(value >= 0.5, positives + negatives, 0))"
    return (
        cumulative_counts.withColumn("tn", expr("negatives_running - negatives"))
        .groupBy(*DEPLOYMENT_DAY_KEYS)
        .agg(
            interpolated_quantile(0.1).alias("score_p10"),
            interpolated_quantile(0.9).alias("score_p90"),
            area_under_roc().alias("auc"),
            expr(
                f"try_divide(2 * sum(if(value >= 0.5, positives, 0)), sum(positives) + {predicted_positives}) AS f1"
            ),
        )
    )


@job
def deployment_health_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build daily service and accuracy metrics for risk forecasting, labelled with failures and accuracy drops."""
    log_cols = (
        "status_code",
        "response_ms",
        "cache_hit",
        valid_score().alias("score"),
        "actual",
    )
    requests = materialize(
        read_requests(spark, data_dir, to_date("ts").alias("log_day"), *log_cols)
    )
    conditions = {
        "server_error_rate": is_server_error(),
        "user_error_rate": is_user_error(),
        "slow_rate": col("response_ms") > SLOW_THRESHOLD_MS,
        "cache_hit_ratio": col("cache_hit"),
    }
    service_metrics = requests.groupBy(*DEPLOYMENT_DAY_KEYS).agg(
        count("*").alias("n_requests"),
        *(avg(flag(condition)).alias(name) for name, condition in conditions.items()),
    )
    latency = group_quantiles(
        requests, DEPLOYMENT_DAY_KEYS, "response_ms", {"response_median": 0.5}
    )
    has_auc_drop, has_f1_drop = (
        has_upcoming_drop(
            name, DROP_DAYS, DROP_SHARE, series_window(DEPLOYMENT_KEYS, "log_day")
        )
        for name in ("auc", "f1")
    )
    labelled = join_all(
        [service_metrics, latency, _compute_daily_score_metrics(requests)],
        DEPLOYMENT_DAY_KEYS,
        "left",
    ).withColumns(
        {
            "service_fail": flag(expr(SERVICE_FAILURE_CONDITION)),
            "significant_drop": flag(has_auc_drop | has_f1_drop),
        }
    )
    return save_table(
        labelled, f"{resolve_job_folder(spark, output_dir)}/deployment_health"
    )


@job
def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature and score drift against each deployment's first week, and assign a risk level."""
    requests = materialize_with_size_stats(
        read_requests(
            spark,
            data_dir,
            to_date("ts").alias("day"),
            "features.amount",
            "features.channel",
            "score",
        )
    )
    with_launch_date = with_group_aggregates(
        requests, DEPLOYMENT_KEYS, launch=F.min("day")
    )
    periods = with_launch_date.selectExpr(
        *DEPLOYMENT_KEYS,
        f"if(datediff(day, launch) >= {BASELINE_DAYS}, day, NULL) AS log_day",
        *FEATURE_IMPORTANCE,
    )
    drift = drift_by_period(
        periods, DEPLOYMENT_KEYS, "log_day", ["amount", "score"], ["channel"]
    )
    return drift.withColumn("risk", drift_risk(FEATURE_IMPORTANCE))


@job
def deployment_risk_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warning_from: date = WARNING_FROM,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Predict each deployment's daily risk of a next-day service failure and of an upcoming accuracy drop.

    Scoring starts at ``warning_from``. A day is used for training only if its label window ends before that date.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    window = series_window(DEPLOYMENT_KEYS, "log_day")
    health = deployment_health_daily(spark, data_dir, job_dir)
    metric_cols = [
        name
        for name in health.columns
        if name not in (*DEPLOYMENT_DAY_KEYS, "significant_drop")
    ]
    rolling_means = {
        f"{name}_recent": avg(name).over(window.rowsBetween(-DROP_DAYS, 0))
        for name in metric_cols
    }

    def mask_future_label(label: Column, horizon_days: int) -> Column:
        return when(lead("log_day", horizon_days).over(window) < warning_from, label)

    labels = {
        "failure_risk": mask_future_label(lead("service_fail").over(window), 1),
        "drop_risk": mask_future_label(col("significant_drop"), DROP_DAYS),
    }
    examples = materialize(health.withColumns(rolling_means | labels))
    risks = examples.filter(col("log_day") >= warning_from)
    for name in labels:
        model = fit_linear_model(
            examples,
            col(name),
            [*metric_cols, *rolling_means],
            max_deviations=max_deviations,
        )
        risks = model.transform(risks, name)
    return save_table(
        risks.select(*DEPLOYMENT_DAY_KEYS, *labels), f"{job_dir}/deployment_risks"
    )
