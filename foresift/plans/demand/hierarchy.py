"""Demand rollups by region, store and product, and hierarchical forecast reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    expr,
    least,
    lit,
    sort_array,
    transform,
    try_divide,
    when,
)

from foresift.catalog import job
from foresift.functions import constant, evaluate_once
from foresift.functions.arrays import sorted_quantile, vector_sum
from foresift.functions.numeric import finite_or_default, null_to_zero
from foresift.operators.hierarchy import (
    NODE_KEYS,
    WEIGHTINGS,
    check_coherence,
    explode_node_path,
    compare_on_holdout,
    reconcile_least_squares,
    reconcile_minimum_trace,
    node_path,
    sum_over_leaves,
)
from foresift.plans.demand.inputs import read_demand
from foresift.sources.tables import log_report, read_table, save_table
from foresift.sources.workspace import (
    resolve_job_folder,
    materialize,
    materialize_with_size_stats,
)

LEVELS = ("store_region", "store", "sku")
LEAF_DEPTH = len(LEVELS)
BASE_WEEKS = 8


def _read_weekly_node_demand(
    spark: SparkSession, data_dir: str, *node_columns: str
) -> DataFrame:
    node_demand = explode_node_path(
        read_demand(
            spark, data_dir, *LEVELS, finite_or_default("units").alias("units")
        ),
        node_path(LEVELS),
    )
    return node_demand.groupBy(*node_columns, "week_start").agg(
        count("*").alias("n_rows"), null_to_zero(F.sum("units")).alias("units")
    )


def build_node_histories(
    spark: SparkSession, data_dir: str, num_weeks: int
) -> DataFrame:
    """Return each node's levels, ``path``, ``history`` (the table's last ``num_weeks``, latest first) and ``mean_share``.

    ``mean_share`` is the node's share of root demand, averaged over all weeks with nonzero root demand.
    """
    demand = materialize_with_size_stats(
        read_demand(spark, data_dir, *LEVELS, finite_or_default("units").alias("units"))
    )
    totals = demand.groupBy("week_start").agg(
        null_to_zero(F.sum("units")).alias("total")
    )
    # Safe to collect to the driver: there is only one row per week.
    weekly_totals = sorted(
        totals.selectExpr("string(week_start)", "total").collect(), reverse=True
    )
    week_key = col("week_start").cast("string")
    recent_sums = (
        expr(f"coalesce(sum(if(week_start = '{week_start}', units, NULL)), 0D)")
        for week_start, _ in weekly_totals[:num_weeks]
    )
    share_sum = null_to_zero(
        F.sum(
            try_divide(
                "units", constant(dict(weekly_totals), "map<string,double>")[week_key]
            )
        )
    )
    leaves = demand.groupBy(*LEVELS).agg(array(share_sum, *recent_sums).alias("sums"))
    level_columns = (
        F.min(when(col("depth") > index, col(name))).alias(name)
        for index, name in enumerate(LEVELS)
    )
    nodes = (
        explode_node_path(leaves, node_path(LEVELS))
        .groupBy(*NODE_KEYS, "path")
        .agg(vector_sum("sums").alias("sums"), *level_columns)
    )
    return nodes.selectExpr(
        *NODE_KEYS,
        *LEVELS,
        "path",
        f"slice(sums, 2, {num_weeks}) AS history",
        f"try_divide(sums[0], {sum(total != 0 for _, total in weekly_totals)}) AS mean_share",
    )


def _base_forecast(weeks_ago: Column | int = 0) -> Column:
    """Return a node's median demand over the trailing ``BASE_WEEKS`` weeks, offset by ``weeks_ago``."""
    return evaluate_once(
        sort_array(F.slice("history", weeks_ago + 1, BASE_WEEKS)),
        lambda values: sorted_quantile(values, 0.5),
    )


@job
def hierarchy_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up weekly demand to store, region and total level, and save the node-to-leaf mapping."""
    folder = resolve_job_folder(spark, output_dir)
    leaves = read_table(spark, data_dir, "store_demand").select(*LEVELS).distinct()
    node_leaves = explode_node_path(
        leaves.withColumn("leaf_id", node_path(LEVELS)[LEAF_DEPTH]), node_path(LEVELS)
    )
    save_table(node_leaves.select(*NODE_KEYS, "leaf_id"), f"{folder}/node_leaves")
    return save_table(
        _read_weekly_node_demand(spark, data_dir, *NODE_KEYS).orderBy(
            *NODE_KEYS, "week_start"
        ),
        f"{folder}/node_series",
    )


@job
def hierarchy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week for every node and reconcile the forecasts bottom-up, top-down and by least squares."""
    histories = build_node_histories(spark, data_dir, BASE_WEEKS)
    nodes = materialize(
        histories.select(
            *NODE_KEYS, "path", _base_forecast().alias("base"), "mean_share"
        )
    )
    top_down = nodes.filter("depth = 0").select("base").scalar() * col("mean_share")
    node_totals = sum_over_leaves(
        reconcile_least_squares(nodes, "base", LEAF_DEPTH),
        [],
        bottom_up=col("base"),
        least_squares=col("value"),
    )
    methods = ("bottom_up", "top_down", "least_squares")
    reconciled = materialize(
        nodes.withColumn("top_down", top_down)
        .join(node_totals, NODE_KEYS)
        .select(*NODE_KEYS, "base", *methods)
    )
    check_coherence(reconciled, methods)
    return reconciled


@job
def hierarchy_weighted_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    error_weeks: int = 26,
) -> DataFrame:
    """Reconcile next week's forecasts using non-negative minimum trace (MinT) with five weighting schemes.

    Weights are estimated from the base forecast's errors over the last ``error_weeks`` weeks.
    """
    actuals = F.slice("history", 1, least(array_size("history") - 1, lit(error_weeks)))
    errors = transform(
        actuals, lambda units, weeks_ago: units - _base_forecast(weeks_ago + 1)
    )
    histories = build_node_histories(spark, data_dir, error_weeks + BASE_WEEKS)
    nodes = materialize(
        histories.select(
            *NODE_KEYS, "path", _base_forecast().alias("base"), errors.alias("errors")
        )
    )
    num_periods = nodes.agg(null_to_zero(F.max(array_size("errors")))).first()[0]
    leaves = reconcile_minimum_trace(nodes, "base", "errors", LEAF_DEPTH, num_periods)
    node_totals = sum_over_leaves(
        leaves,
        [],
        **{name: when(col("method") == name, col("value")) for name in WEIGHTINGS},
    )
    reconciled = save_table(
        nodes.select(*NODE_KEYS, "base").join(node_totals, NODE_KEYS),
        f"{resolve_job_folder(spark, output_dir)}/reconciled_forecasts",
    )
    check_coherence(reconciled, WEIGHTINGS)
    return reconciled


@job
def reconciliation_holdout_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate base and reconciled forecasts at each hierarchy level, using the latest week as the holdout."""
    histories = materialize(
        build_node_histories(spark, data_dir, BASE_WEEKS + 1).filter(
            "size(history) > 1"
        )
    )
    forecasts = histories.select(*LEVELS, _base_forecast(weeks_ago=1).alias("base"))
    metrics = compare_on_holdout(
        forecasts, histories.selectExpr(*LEVELS, "history[0] AS actual"), LEVELS
    )
    report = save_table(
        metrics, f"{resolve_job_folder(spark, output_dir)}/holdout_report"
    )
    overall_mae = report.groupBy("method_name").agg(
        expr("sum(mae * n_nodes) / sum(n_nodes) AS mae")
    )
    log_report("Error over all nodes", overall_mae.orderBy("mae", "method_name"))
    return report
