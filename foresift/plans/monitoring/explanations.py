"""Prediction explanations: feature attribution summaries and a flattened, pseudonymized export."""

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    avg,
    col,
    count,
    inline,
    struct,
    transform,
    try_divide,
)

from foresift.catalog import job
from foresift.functions.dates import to_utc_instant
from foresift.functions.numeric import is_finite
from foresift.functions.text import pseudonymize
from foresift.operators.reshape import (
    explanation_strength,
    flatten,
    gather_explanations,
    last_explanations,
    strengths_by_feature,
)
from foresift.plans.monitoring.requests import (
    DEPLOYMENT_KEYS,
    MODEL_KEYS,
    read_requests,
)
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder

logger = logging.getLogger(__name__)

SECRET_ENV_VAR = "FORESIFT_PSEUDONYM_SECRET"
EXPLAINED_FEATURES = ("amount", "tenure", "channel")


@job
def score_band_reasons(
    spark: SparkSession, data_dir: str, lowest: float = 0.5, highest: float = 1.0
) -> DataFrame:
    """Count how often each feature is the strongest explanation for a deployment's predictions in a score band."""
    valid_entries = F.filter(
        "explanations",
        lambda entry: entry["feature"].isNotNull() & is_finite(entry["strength"]),
    )
    sortable_entries = transform(
        valid_entries,
        lambda e: struct(
            -F.abs(e["strength"]), e["feature"], -e["strength"], e.alias("reason")
        ),
    )
    requests = read_requests(
        spark, data_dir, "score", array_min(sortable_entries)["reason"].alias("top")
    )
    top_reasons = (
        requests.filter(col("score").between(lowest, highest))
        .select(*DEPLOYMENT_KEYS, "top.*")
        .dropna()
    )
    counts = top_reasons.groupBy(*DEPLOYMENT_KEYS, "feature").agg(
        count("*").alias("n_requests"), avg("strength").alias("mean_strength")
    )
    share = col("n_requests") / F.sum("n_requests").over(
        Window.partitionBy(*DEPLOYMENT_KEYS)
    )
    return counts.select(
        *DEPLOYMENT_KEYS, "feature", "n_requests", share.alias("share"), "mean_strength"
    )


@job
def explanation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's explanations by feature: count, mean signed and absolute strength, and share of total."""
    entries = read_requests(spark, data_dir, "model_name", "explanations").select(
        *MODEL_KEYS, inline("explanations")
    )
    feature_stats = (
        entries.filter(col("feature").isNotNull() & is_finite("strength"))
        .groupBy(*MODEL_KEYS, "feature")
        .agg(
            count("*").alias("n"),
            avg("strength").alias("mean_strength"),
            avg(F.abs("strength")).alias("mean_size"),
        )
    )
    weight = col("n") * col("mean_size")
    return feature_stats.withColumn(
        "share", try_divide(weight, F.sum(weight).over(Window.partitionBy(*MODEL_KEYS)))
    )


@job
def request_log_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export the request log as a flat table, with explanations as columns and usernames pseudonymized.

    The pseudonyms are keyed by ``secret``, falling back to the ``FORESIFT_PSEUDONYM_SECRET`` environment variable. If
    neither is set, a one-time secret is generated and the pseudonyms cannot be linked across exports. The key appears
    in the query plan, so Spark event logs must be protected like the secret itself.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        logger.warning(
            "%s is not set, so the aliases of this export will match no other",
            SECRET_ENV_VAR,
        )
        secret = secrets.token_hex(32)
    strengths = (
        explanation_strength("explanations", name).alias(f"strength_{name}")
        for name in EXPLAINED_FEATURES
    )
    requests = flatten(
        read_requests(
            spark,
            data_dir,
            to_utc_instant("ts").alias("ts"),
            "status_code",
            "features",
            *strengths,
            "username",
        )
    )
    export_df = requests.withColumn(
        "user_alias", pseudonymize("username", secret)
    ).drop("username")
    return save_table(
        export_df, f"{resolve_job_folder(spark, output_dir)}/request_export"
    )


@job
def explanation_columns_gather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the explanation arrays into numbered columns for export, then unpivot them by feature.

    If a request has duplicate entries for a feature, the last one is kept. The strengths are also saved with one column
    per feature, split into an additional numbered table for each additional 1,000 features.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    array_cols = ("explanations_feature", "explanations_strength")
    requests = read_requests(
        spark,
        data_dir,
        *(col(name.replace("_", ".")).alias(name) for name in array_cols),
    )
    [max_length] = (
        read_table(spark, data_dir, "prediction_log")
        .agg(F.max(array_size("explanations")))
        .first()
    )
    flat_df = save_table(
        flatten(requests, dict.fromkeys(array_cols, max_length or 1)),
        f"{job_dir}/flat_explanations",
    )
    col_templates = [f"{name}_{{}}" for name in array_cols]
    for index, strengths_df in enumerate(strengths_by_feature(flat_df, *col_templates)):
        save_table(
            strengths_df,
            f"{job_dir}/strengths_by_feature{f'_{index + 1}' if index else ''}",
        )
    return flat_df.select(
        "request_id",
        inline(last_explanations(gather_explanations(flat_df, *col_templates))),
    )
