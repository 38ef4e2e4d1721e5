"""Portfolio analysis: partial dependence, local explanations, Pareto-optimal policies and nearest neighbours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from foresift.catalog import job
from foresift.functions import constant
from foresift.functions.distributions import t_critical
from foresift.functions.numeric import (
    sum_columns,
    all_finite,
    finite_or_default,
    flag,
    sigmoid,
    weighted_mean,
)
from foresift.operators.neighbors import nearest_neighbors
from foresift.operators.ordered import bin_edges
from foresift.operators.pareto import pareto_optimal
from foresift.operators.profiling import stack_columns
from foresift.operators.ranking import most_frequent_values, collapse_rare_values
from foresift.operators.reshape import melt, with_margins
from foresift.operators.scoring import FormulaModel, RowModel, conditional_curves
from foresift.operators.skew import with_group_aggregates
from foresift.operators.surrogates import local_surrogates
from foresift.sources.tables import read_table, save_table, spread
from foresift.sources.workspace import resolve_job_folder, materialize

PARAMETERS = ("no_claim_bonus", "engine_capacity", "model_year")
SIMILARITY_FEATURES = ("sum_insured", "current_premium", "engine_capacity")


def _build_claim_risk_columns() -> dict[str, Column]:
    bonus, engine, tenure = (
        finite_or_default(name, 0) for name in CLAIM_RISK_MODEL.inputs
    )
    return {"score": sigmoid(-1 - 0.02 * bonus + 0.3 * engine - 0.05 * tenure)}


CLAIM_RISK_MODEL = FormulaModel(
    ("no_claim_bonus", "engine_capacity", "customer_tenure"), _build_claim_risk_columns
)


@job
def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: RowModel = CLAIM_RISK_MODEL,
    levels: int = 10,
) -> DataFrame:
    """Compute partial dependence at the most frequent no-claim bonus levels, overall and by top vehicle makes."""
    policies = read_table(spark, data_dir, "policies")
    weight = when(
        col("current_premium") > 0, finite_or_default("current_premium")
    ).alias("weight")
    make_group = collapse_rare_values(
        "vehicle_make", most_frequent_values(policies, "vehicle_make", 2)
    ).alias("make_group")
    curves = conditional_curves(
        policies,
        model,
        "score",
        "no_claim_bonus",
        most_frequent_values(policies, "no_claim_bonus", levels),
    )
    curves = curves.select(
        "policy_id",
        make_group,
        weight,
        col("no_claim_bonus").alias("bonus_level"),
        "score",
        "centered",
    )
    summary = with_margins(
        save_table(curves, f"{resolve_job_folder(spark, output_dir)}/policy_curves"),
        {"two_way": ["make_group"], "one_way": []},
        count("*").alias("n"),
        avg("score").alias("score_mean"),
        stddev_samp("score").alias("score_std"),
        weighted_mean("score", "weight").alias("weighted_mean"),
        avg("centered").alias("centered"),
        keep=["bonus_level"],
    )
    return summary.selectExpr("grain = 'two_way' AS two_way", "* EXCEPT (grain)")


@job
def partial_dependence_binned(
    spark: SparkSession,
    data_dir: str,
    model: RowModel = CLAIM_RISK_MODEL,
    binned: str = "customer_tenure",
    bins: int = 3,
    levels: int = 10,
) -> DataFrame:
    """Compute partial dependence on the no-claim bonus by equal-width and quantile bins of a second numeric feature.

    Bins are right-inclusive, and the first bin also includes its lower edge. Duplicate edges are merged.
    """
    policies = read_table(spark, data_dir, "policies")
    valid_policies = policies.filter(all_finite(binned))
    curves = conditional_curves(
        valid_policies,
        model,
        "score",
        "no_claim_bonus",
        most_frequent_values(policies, "no_claim_bonus", levels),
    )

    def build_bin_columns(edges: list[float]) -> dict[str, Column]:
        index = sum_columns(
            [lit(1), *(flag(col(binned) > edge) for edge in edges[1:-1])]
        ).cast("int")
        edge_array = constant(edges + edges[-1:], "array<double>")
        return {
            "bin_index": index,
            "bin_lower": get(edge_array, index - 1),
            "bin_upper": get(edge_array, index),
        }

    binnings = {
        name: build_bin_columns(edges)
        for name, edges in bin_edges(valid_policies, binned, bins).items()
    }
    melted = melt(curves, ["no_claim_bonus", "score", "centered"], "binning", binnings)
    return melted.groupBy(
        "binning",
        "bin_index",
        expr("no_claim_bonus AS bonus_level"),
        "bin_lower",
        "bin_upper",
    ).agg(
        count("*").alias("n"),
        avg("score").alias("score_mean"),
        stddev_samp("score").alias("score_std"),
        avg("centered").alias("centered"),
    )


@job
def local_surrogate_explanations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explain each policy's claim risk using the coefficients of a local linear surrogate model."""
    explanations = local_surrogates(
        spread(read_table(spark, data_dir, "policies")), CLAIM_RISK_MODEL
    ).selectExpr(
        *("policy_id", "score", "local_score"),
        "no_claim_bonus_weight AS bonus_weight",
        "engine_capacity_weight AS engine_weight",
        "customer_tenure_weight AS tenure_weight",
    )
    return save_table(
        explanations, f"{resolve_job_folder(spark, output_dir)}/local_explanations"
    )


def _read_pareto_optimal_policies(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    policies = read_table(spark, data_dir, "policies").select(
        *columns, "current_premium", "sum_insured", "customer_tenure"
    )
    return pareto_optimal(
        policies,
        maximize=["current_premium", "customer_tenure"],
        minimize=["sum_insured"],
    )


@job
def pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal policies, maximising premium and tenure and minimising sum insured."""
    return _read_pareto_optimal_policies(spark, data_dir, "policy_id")


def compute_parameter_reliability(
    solutions: DataFrame, parameters: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute each parameter's dispersion over ``solutions``, t-interval for the mean and relative ``stability``."""
    values = stack_columns(solutions, parameters, "double").filter(all_finite("value"))
    stats = values.groupBy(col("column_name").alias("parameter_name")).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        expr("coalesce(stddev_samp(value), 0D) AS std"),
        expr("max(value) - min(value) AS value_range"),
    )
    margin = coalesce(
        t_critical(confidence, col("n") - 1) * expr("std / sqrt(n)"), lit(0.0)
    )
    with_intervals = stats.withColumns(
        {
            "cv": expr("coalesce(try_divide(std, abs(mean)), 0D)"),
            "ci_lower": col("mean") - margin,
            "ci_upper": col("mean") + margin,
        }
    )
    with_max_cv = with_group_aggregates(
        materialize(with_intervals), [], greatest_cv=F.max("cv")
    )
    return with_max_cv.select(
        *with_intervals.columns,
        expr("1 - coalesce(try_divide(cv, greatest_cv), 0D) AS stability"),
    )


@job
def pareto_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of no-claim bonus, engine size and model year across Pareto-optimal policies."""
    return compute_parameter_reliability(
        _read_pareto_optimal_policies(spark, data_dir, *PARAMETERS), PARAMETERS
    )


@job
def knn_graph(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Link each policy to its ``k`` nearest neighbours by standardised sum insured, premium and engine size."""
    policies = read_table(spark, data_dir, "policies").filter(
        all_finite(*SIMILARITY_FEATURES)
    )
    stats = policies.agg(
        *(struct(avg(name), stddev_pop(name)) for name in SIMILARITY_FEATURES)
    ).first()
    feature_vector = array(
        *(
            (col(name) - mean) / std if std else lit(0.0)
            for name, (mean, std) in zip(SIMILARITY_FEATURES, stats)
        )
    )
    graph = nearest_neighbors(
        policies.select(col("policy_id").alias("id"), feature_vector.alias("point")), k
    )
    return graph.withColumnRenamed("id", "policy_id")
