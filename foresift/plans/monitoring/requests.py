"""Readers for the prediction log of deployed classifiers. Requests can be logged twice, so the readers deduplicate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from foresift.functions import ColumnOrName
from foresift.sources.tables import read_table

DEPLOYMENT_KEYS = ["deployment_id"]
MODEL_KEYS = ["deployment_id", "model_name"]


def valid_score() -> Column:
    """Return the score if it is in [0, 1], otherwise null."""
    return when(col("score").between(0, 1), col("score"))


def has_outcome() -> Column:
    """Check whether a request has a valid score and a known outcome."""
    return col("score").between(0, 1) & col("actual").isin(0, 1)


def is_user_error() -> Column:
    """Check whether a request failed with a client error (HTTP 4xx)."""
    return col("status_code").between(400, 499)


def is_server_error() -> Column:
    """Check whether a request failed with a server error (HTTP 500 or above)."""
    return col("status_code") >= 500


def read_requests(
    spark: SparkSession, data_dir: str, *extra_cols: ColumnOrName
) -> DataFrame:
    """Read deduplicated requests with their ID, deployment keys and ``extra_cols``."""
    return (
        read_table(spark, data_dir, "prediction_log")
        .select("request_id", *DEPLOYMENT_KEYS, *extra_cols)
        .distinct()
    )


def read_outcomes(
    spark: SparkSession, data_dir: str, *extra_cols: ColumnOrName
) -> DataFrame:
    """Read requests with a valid score and a known outcome, including ``model_name``, ``score`` and ``actual``."""
    return read_requests(
        spark, data_dir, "model_name", "score", "actual", *extra_cols
    ).filter(has_outcome())
