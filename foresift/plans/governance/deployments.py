"""Deployment compliance auditing and paginated search."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat_ws, desc, expr, lit

from foresift.catalog import job
from foresift.functions import constant
from foresift.operators.filters import RowFilter
from foresift.operators.ranking import paginate
from foresift.sources.tables import read_table

TIERS = ("Low", "Moderate", "High", "Critical")
MODEL_FAMILIES = {
    "TextGeneration": "Generative",
    "Agentic": "Agentic",
    "AgenticWorkflow": "Agentic",
}
DEFAULT_FAMILY = "Predictive"
# Mandatory capabilities added at each tier, per model family. Each tier also inherits those of the lower tiers.
ADDED_CAPABILITIES = {
    "Predictive": (
        ["notifications", "data_drift"],
        ["accuracy_monitoring", "custom_metric"],
        ["retraining_policy", "monitoring_job", "compliance_report"],
        ["challenger_model", "segment_analysis", "humility", "fairness"],
    ),
    "Generative": (
        ["accuracy_monitoring", "notifications"],
        ["compliance_report", "compliance_test"],
        ["guard_configuration"],
        ["custom_metric"],
    ),
    "Agentic": (
        ["tracing", "notifications"],
        ["custom_metric"],
        ["guard_configuration"],
        [],
    ),
}
DEFAULT_SEARCH = RowFilter(
    include={"model_type": ["Binary", "Regression"]},
    exclude={"importance": ["LOW"]},
    between={"quality_score": (25, 100)},
    has_all={"enabled": ["notifications"]},
    has_ending={"owners": ["@corp.example"]},
    has_none={"owners": ["baba.quavezor@corp.example"]},
)


def read_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deployments, adding ``enabled`` capabilities and ``quality_score`` (percent of listed ones enabled)."""
    deployments = read_table(spark, data_dir, "ml_assets").filter(
        "asset_type = 'deployment'"
    )
    return deployments.selectExpr(
        "*",
        "array_distinct(array_compact(checks.capability)) AS listed",
        "coalesce(array_intersect(listed, filter(checks, check -> check.enabled).capability), array()) AS enabled",
        "coalesce(try_divide(100 * size(enabled), array_size(listed)), 0D) AS quality_score",
    )


@job
def deployment_compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each deployment against the mandatory capabilities for its model family and importance tier."""
    mandatory_by_family_tier = {
        f"{family}/{tier}": capabilities
        for family, additions in ADDED_CAPABILITIES.items()
        for tier, capabilities in zip(TIERS, accumulate(additions))
    }
    classified = read_deployments(spark, data_dir).withColumns(
        {
            "family": coalesce(
                constant(MODEL_FAMILIES, "map<string,string>")[col("model_type")],
                lit(DEFAULT_FAMILY),
            ),
            "tier": expr(
                f"coalesce(nullif(upper(left(importance, 1)) || lower(substr(importance, 2)), ''), '{TIERS[0]}')"
            ),
        }
    )
    mandatory = constant(mandatory_by_family_tier, "map<string,array<string>>")[
        concat_ws("/", "family", "tier")
    ]
    return classified.withColumn("mandatory", coalesce(mandatory, array())).selectExpr(
        "asset_id",
        "family",
        "tier",
        "size(mandatory) AS n_mandatory",
        """round(coalesce(try_divide(100 * size(array_intersect(mandatory, enabled)), n_mandatory), 100D), 2)
            AS compliance_score""",
        "round(quality_score, 2) AS quality_score",
    )


@job
def deployment_search_pages(
    spark: SparkSession,
    data_dir: str,
    search: RowFilter = DEFAULT_SEARCH,
    page_size: int = 10,
) -> DataFrame:
    """Filter deployments and paginate the results by descending quality score."""
    matches = (
        read_deployments(spark, data_dir)
        .filter(search.condition())
        .select("asset_id", "quality_score")
    )
    return paginate(matches, [desc("quality_score"), "asset_id"], page_size)
