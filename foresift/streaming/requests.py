"""Streaming metrics for requests to deployed models. Results stay exact with late or duplicate requests."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    explode,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
)

from foresift.catalog import job
from foresift.functions.dates import floor_timestamp, to_utc_instant
from foresift.functions.numeric import flag
from foresift.operators.ranking import first_per_group
from foresift.plans.monitoring.requests import (
    DEPLOYMENT_KEYS,
    MODEL_KEYS,
    has_outcome,
    is_server_error,
    is_user_error,
    valid_score,
)
from foresift.sources.keyed_table import BatchTable, KeyedTable
from foresift.sources.workspace import resolve_job_folder
from foresift.streaming.runner import StreamJob, read_table_stream
from foresift.streaming.sessions import Sessionizer

REQUEST_SCHEMA = """request_id long, deployment_id string, model_name string,
    ts timestamp_ntz, received_at timestamp_ntz,
    username string, status_code int, response_ms int, cache_hit boolean,
    features struct<amount: double, tenure: int, channel: string>, score double, actual int,
    explanations array<struct<feature: string, strength: double>>"""
USER_KEYS = [*DEPLOYMENT_KEYS, "username"]
SESSION_GAP = timedelta(minutes=30)
LONG_SESSION_THRESHOLD = timedelta(minutes=20)
LATENESS_THRESHOLD = timedelta(hours=1)
FLAG_THRESHOLD = 0.45


def _count(condition: Column) -> tuple:
    return F.sum, flag(condition)


def _mean(name: str, value: Column) -> dict[str, tuple]:
    """Return the sum and count measures from which :func:`_with_means` computes a mean."""
    return {
        f"{name}_sum": (F.sum, value.cast("double")),
        f"{name}_count": _count(value.isNotNull()),
    }


def _with_means(stored: DataFrame) -> DataFrame:
    def to_output_column(name: str) -> Column | str:
        mean_name = name.removesuffix("_sum")
        return (
            name
            if mean_name == name
            else try_divide(name, f"{mean_name}_count").alias(mean_name)
        )

    return stored.select(
        *(
            to_output_column(name)
            for name in stored.columns
            if not name.endswith("_count")
        )
    )


def _deduplicate_requests(stream_job: StreamJob) -> StreamJob:
    return stream_job.once_per("request_id", to_date("ts"))


def service_statistics(requests: DataFrame, folder: str) -> StreamJob:
    """Aggregate request, error and cache hit counts, response times and mean score per deployment and day."""
    requests_df = requests.select(
        "request_id",
        *DEPLOYMENT_KEYS,
        "ts",
        "status_code",
        "cache_hit",
        "response_ms",
        "score",
    )
    measures = {
        "n_requests": _count(lit(True)),
        "n_user_errors": _count(is_user_error()),
        "n_server_errors": _count(is_server_error()),
        "n_cache_hits": _count(col("cache_hit")),
        **_mean("response_mean", col("response_ms")),
        "response_max": (F.max, col("response_ms")),
        **_mean("score_mean", valid_score()),
    }
    group_keys = [*DEPLOYMENT_KEYS, to_date("ts").alias("log_day")]
    return _deduplicate_requests(
        StreamJob.accumulating(requests_df, folder, group_keys, measures)
    ).presented(_with_means)


def sliding_accuracy(requests: DataFrame, folder: str, days: int = 7) -> StreamJob:
    """Compute each model's accuracy and Brier score over sliding windows of ``days`` days, starting at each midnight.

    The stream stores daily sums, which are rolled up into windows on read.
    """
    labeled_df = requests.filter(has_outcome()).select(
        "request_id", *MODEL_KEYS, "ts", "score", "actual"
    )
    metric_exprs = {
        "accuracy": "int((score >= 0.5) = (actual = 1))",
        "brier": "pow(score - actual, 2)",
        "score_mean": "score",
        "actual_mean": "actual",
    }

    def aggregate_windows(stored: DataFrame) -> DataFrame:
        windowed_df = stored.withColumn(
            "window_start", explode(sequence(date_sub("day", days - 1), col("day")))
        )
        averages = ((F.sum(name) / F.sum("n")).alias(name) for name in metric_exprs)
        return windowed_df.groupBy(*MODEL_KEYS, "window_start").agg(
            F.sum("n").alias("n"), *averages
        )

    measures = {
        "n": _count(lit(True)),
        **{name: (F.sum, F.expr(expr)) for name, expr in metric_exprs.items()},
    }
    daily_job = StreamJob.accumulating(
        labeled_df, folder, [*MODEL_KEYS, to_date("ts").alias("day")], measures
    )
    return _deduplicate_requests(daily_job).presented(aggregate_windows)


def user_sessions(
    requests: DataFrame,
    folder: str,
    gap: timedelta = SESSION_GAP,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> StreamJob:
    """Group requests at most ``gap`` apart into sessions per deployment and user, including open sessions."""

    def format_sessions(sessions_df: DataFrame) -> DataFrame:
        return sessions_df.select(
            *USER_KEYS,
            col("first").alias("session_start"),
            col("last").alias("session_end"),
            col("n").alias("n_requests"),
            flag(col("last") > col("first") + lit(LONG_SESSION_THRESHOLD)).alias(
                "long_session"
            ),
        )

    user_requests_df = requests.dropna(subset=["username"])
    return (
        Sessionizer(folder, USER_KEYS, "request_id", "ts", gap, late_after)
        .job(user_requests_df)
        .presented(format_sessions)
    )


def timely_requests(
    requests: DataFrame, folder: str, late_after: timedelta = LATENESS_THRESHOLD
) -> StreamJob:
    """Compute hourly metrics for on-time requests, and write late ones in full to ``<folder>/late_requests``."""
    is_late = col("received_at") > col("ts") + lit(late_after)
    hour_start = to_utc_instant(floor_timestamp("ts", timedelta(hours=1))).alias(
        "hour_start"
    )
    counts = {"n_on_time": _count(~is_late), "n_late": _count(is_late)}
    hourly_job = StreamJob.accumulating(
        requests,
        folder,
        [*DEPLOYMENT_KEYS, hour_start],
        counts | _mean("score_mean", when(~is_late, valid_score())),
    )
    late_table = BatchTable(
        requests.sparkSession, f"{folder}/late_requests", requests.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.append(batch_df.filter(is_late), batch_id)
        hourly_job.store(batch_df, batch_id)

    return _deduplicate_requests(replace(hourly_job, store=write_batch)).presented(
        _with_means
    )


def latest_scores(requests: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest score per model and user. The table is the only state; older rows never replace newer ones."""
    key_cols = [*MODEL_KEYS, "username"]
    order_cols = ["ts", "request_id"]
    scores_df = requests.filter(
        col("username").isNotNull() & col("score").between(0, 1)
    ).select(
        *key_cols,
        "request_id",
        to_utc_instant("ts").alias("ts"),
        "score",
        flag(col("score") > FLAG_THRESHOLD).alias("flagged"),
    )
    table = KeyedTable(
        requests.sparkSession, f"{folder}/table", scores_df.schema, key_cols, order_cols
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            first_per_group(batch_df, key_cols, [desc(name) for name in order_cols])
        )

    return StreamJob(scores_df, folder, upsert_batch, table.read)


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "prediction_log", REQUEST_SCHEMA)


@job
def stream_service_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each deployment's daily service statistics from the request stream."""
    return service_statistics(
        _read_request_stream(spark, data_dir),
        f"{resolve_job_folder(spark, output_dir)}/service_stats",
    ).catch_up()


@job
def stream_sliding_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's accuracy over sliding seven-day windows from the request stream."""
    return sliding_accuracy(
        _read_request_stream(spark, data_dir),
        f"{resolve_job_folder(spark, output_dir)}/sliding_accuracy",
    ).catch_up()


@job
def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the streamed requests into sessions per user, and flag long sessions."""
    return user_sessions(
        _read_request_stream(spark, data_dir),
        f"{resolve_job_folder(spark, output_dir)}/user_sessions",
    ).catch_up()


@job
def stream_late_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count on-time and late requests per hour, and route late requests to a side table."""
    return timely_requests(
        _read_request_stream(spark, data_dir),
        f"{resolve_job_folder(spark, output_dir)}/timely_requests",
    ).catch_up()


@job
def stream_latest_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest score per deployment, model and user by upserting from the request stream."""
    return latest_scores(
        _read_request_stream(spark, data_dir),
        f"{resolve_job_folder(spark, output_dir)}/latest_scores",
    ).catch_up()
