"""Model comparison within projects: leaderboards, feature impact and tuned hyperparameters."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    greatest,
    inline,
    lit,
    max_by,
    try_divide,
    when,
)

from foresift.catalog import job
from foresift.functions.numeric import is_finite
from foresift.operators.importance import group_impacts, pool_feature_ranks
from foresift.operators.ordered import group_quantiles
from foresift.operators.ranking import top_k_per_group
from foresift.operators.skew import find_hot_keys, salted_join
from foresift.sources.locations import Location
from foresift.sources.tables import read_table
from foresift.sources.workspace import materialize

PROJECT_KEYS = ["project_id"]
GROUPS_BY_SUFFIX = {"_avg": "Averages", "_count": "Counts"}
# Keywords that identify metrics where a higher score is better, such as "Weighted AUC" or "Gini Norm".
HIGHER_IS_BETTER = (
    *(
        "auc",
        "area under",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "mcc",
        "kolmogorov-smirnov",
        "rate@top",
        "lift",
    ),
    *("gini", "r squared", "r2", "fve", "silhouette"),
)


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model assets that belong to a project."""
    return read_table(spark, data_dir, "ml_assets").filter(
        "asset_type = 'model' AND project_id IS NOT NULL"
    )


def get_top_models(models: DataFrame, k: int, higher_is_better: Column) -> DataFrame:
    """Return each project's top ``k`` models with their ``model_rank``, accounting for the metric's direction."""
    loss = when(higher_is_better, -col("validation_score")).otherwise(
        col("validation_score")
    )
    return top_k_per_group(
        models.filter(is_finite("validation_score")),
        PROJECT_KEYS,
        [loss + 0.0, "asset_id"],
        k,
        "model_rank",
    )


def aggregate_feature_impacts(models: DataFrame) -> DataFrame:
    """Sum the finite ``impact`` values per model and ``feature``."""
    impacts = models.select(*PROJECT_KEYS, "asset_id", inline("impacts")).filter(
        col("feature").isNotNull() & is_finite("impact")
    )
    return impacts.groupBy(*PROJECT_KEYS, "asset_id", "feature").agg(
        F.sum("impact").alias("impact")
    )


@job
def project_leaderboard(
    spark: SparkSession,
    data_dir: str,
    models: int = 3,
    higher_is_better: Sequence[str] = HIGHER_IS_BETTER,
) -> DataFrame:
    """List each project's top models by validation score, with each model's gap to the best score.

    Lower is better unless a word in the metric name starts with a ``higher_is_better`` keyword (case-insensitive).
    """
    is_higher_better = col("metric").rlike(
        rf"(?i)\b({'|'.join(map(re.escape, higher_is_better)) or '(?!)'})"
    )
    scores = read_models(spark, data_dir).select(
        *PROJECT_KEYS, "asset_id", "metric", "validation_score"
    )
    ranked = get_top_models(scores, models, is_higher_better)
    best_score = first("validation_score").over(
        Window.partitionBy(*PROJECT_KEYS).orderBy("model_rank")
    )
    return ranked.withColumn("gap_to_best", F.abs(col("validation_score") - best_score))


@job
def feature_rank_ensemble(
    spark: SparkSession, data_dir: str, models: int = 5, impact_share: float = 0.95
) -> DataFrame:
    """Select features for each project by aggregating feature impact ranks across its top models."""
    top_models = get_top_models(
        read_models(spark, data_dir), models, col("metric") == "AUC"
    )
    return pool_feature_ranks(
        aggregate_feature_impacts(top_models), PROJECT_KEYS, "asset_id", impact_share
    )


@job
def feature_impact_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each feature's impact varies across a project's models, treating a missing feature as 0."""
    model_window = Window.partitionBy("asset_id")
    feature_keys = [*PROJECT_KEYS, "feature"]
    clipped_impact = greatest("impact", lit(0.0))
    scaled = materialize(
        aggregate_feature_impacts(read_models(spark, data_dir))
        .withColumns(
            {
                "greatest": F.max("impact").over(model_window),
                "share": try_divide(
                    clipped_impact, F.sum(clipped_impact).over(model_window)
                ),
            }
        )
        .filter("greatest > 0")
        .selectExpr(*feature_keys, "asset_id", "impact / greatest AS scaled", "share")
    )
    model_counts = scaled.groupBy(*PROJECT_KEYS).agg(
        count_distinct("asset_id").alias("all_models")
    )
    feature_totals = scaled.groupBy(*feature_keys).agg(
        count("*").alias("n_models"), F.sum("share").alias("shares")
    )
    features = materialize(
        salted_join(
            feature_totals,
            model_counts,
            PROJECT_KEYS,
            hot=find_hot_keys(scaled, PROJECT_KEYS)[0],
        )
    )
    zero_impacts = features.selectExpr(
        *feature_keys, "0D AS scaled", "all_models - n_models AS models"
    )
    quantile_levels = {"impact_min": 0.0, "impact_median": 0.5, "impact_max": 1.0}
    quantiles = group_quantiles(
        scaled.selectExpr(*feature_keys, "scaled", "1L AS models").unionByName(
            zero_impacts
        ),
        feature_keys,
        "scaled",
        quantile_levels,
        "models",
    )
    return features.join(quantiles, feature_keys).selectExpr(
        *feature_keys, "n_models", *quantile_levels, "shares / all_models AS mean_share"
    )


@job
def feature_group_impact(
    spark: SparkSession, data_dir: str, mapping: Location | None = None
) -> DataFrame:
    """Compute each feature group's share of total impact per model.

    ``mapping`` is a table of ``feature`` and ``feature_group``. If omitted, features are grouped by name suffix.
    """
    models = read_table(spark, data_dir, "ml_assets").filter("asset_type = 'model'")
    impacts = models.select("asset_id", *PROJECT_KEYS, inline("impacts")).filter(
        is_finite("impact")
    )
    suffix_group = coalesce(
        *(
            when(col("feature").endswith(suffix), name)
            for suffix, name in GROUPS_BY_SUFFIX.items()
        )
    )
    groups = (
        mapping.read(spark)
        if mapping
        else impacts.select("feature", suffix_group.alias("feature_group"))
    )
    shares = group_impacts(impacts, ["asset_id", *PROJECT_KEYS], groups)
    return shares.select("asset_id", "feature_group", *PROJECT_KEYS, "impact", "share")


@job
def tuned_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hyperparameters that differ between a project's models and list their values for each model."""
    models = read_models(spark, data_dir)
    param_entries = (
        models.selectExpr(
            *PROJECT_KEYS, "asset_id", "posexplode(params) AS (place, entry)"
        )
        .select("*", "entry.*")
        .dropna()
    )
    settings = materialize(
        param_entries.groupBy(*PROJECT_KEYS, "asset_id", "param").agg(
            max_by("setting", "place").alias("setting")
        )
    )
    tuned_params = (
        settings.groupBy(*PROJECT_KEYS, "param")
        .agg(count_distinct("setting").alias("n_settings"))
        .filter("n_settings > 1")
    )
    model_params = salted_join(
        models.select(*PROJECT_KEYS, "asset_id"), tuned_params, PROJECT_KEYS
    )
    return model_params.join(
        settings, [*PROJECT_KEYS, "asset_id", "param"], "left"
    ).select("asset_id", "param", *PROJECT_KEYS, "setting", "n_settings")
