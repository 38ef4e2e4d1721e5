"""Metrics for comparing the model variants in a request trace."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, when

from foresift.catalog import job
from foresift.plans.monitoring.requests import MODEL_KEYS, has_outcome, read_requests


def compute_variant_means(
    trace: DataFrame, variant_keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute ``n_requests`` and each metric's mean and non-null count (``n_<metric>``) per variant."""
    counts = (count(value).alias(f"n_{name}") for name, value in metrics.items())
    means = (avg(value).alias(name) for name, value in metrics.items())
    return trace.groupBy(*variant_keys).agg(
        count("*").alias("n_requests"), *counts, *means
    )


@job
def variant_trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployment's models by accuracy and mean latency."""
    trace = read_requests(
        spark, data_dir, "model_name", "score", "actual", "response_ms"
    )
    is_correct = when(has_outcome(), expr("int((score >= 0.5) = (actual = 1))"))
    means = compute_variant_means(
        trace,
        MODEL_KEYS,
        {"correctness": is_correct, "latency_mean": col("response_ms")},
    )
    return means.withColumnRenamed("n_correctness", "n_judged").drop("n_latency_mean")
