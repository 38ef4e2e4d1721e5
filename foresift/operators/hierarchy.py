"""Time series hierarchies and forecast reconciliation across their levels.

Least-squares reconciliation is usually expressed with a nodes-by-leaves summing matrix. On a tree, the same solution
takes one aggregation per level in an upward pass and one join per level in a downward pass, so there is no matrix to
build and no limit on the number of leaves.

The upward pass combines each node's forecast with the sum of its children's using inverse-variance weighting. The
downward pass distributes the remaining residual: a node's ``pull`` is the adjustment to each child per unit of that
child's variance. Both passes are linear, so they process a whole ``vector`` per node and can take a linear combination
of its entries afterwards. Entry 0 is the forecast; the others are loadings on error factors shared between nodes.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from foresift.functions import constant, evaluate_once
from foresift.functions.arrays import array_sum, dot, vector_sum
from foresift.functions.draws import uniform
from foresift.models import NotConverged
from foresift.models.grouped import cross_products
from foresift.operators.reshape import melt
from foresift.operators.skew import HotKeys, find_hot_keys, null_safe_join, salted_join
from foresift.sources.workspace import materialize, materialize_with_size_stats

logger = logging.getLogger(__name__)

ROOT = "total"
NODE_KEYS = ["depth", "node_id"]
WEIGHTINGS = ("ordinary", "structural", "variance", "shrunk", "covariance")

# With more nodes than periods the covariance matrix is singular; shrinking it towards its diagonal makes it invertible.
MIN_SHRINKAGE = 0.01
MIN_VARIANCE = 1e-6
DAMPED_SHARE = 0.8
MAX_PASSES = 60


def node_path(levels: Sequence[str]) -> Column:
    """Return a row's node ids from the root down: ``total``, ``total/<first level>`` and so on."""
    return array(
        *(
            concat_ws("/", lit(ROOT), *levels[:depth])
            for depth in range(len(levels) + 1)
        )
    )


def with_node_columns(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add ``depth``, ``node_id`` and ``path`` to rollup rows, where aggregated trailing ``levels`` are null."""
    depth = coalesce(
        *(when(col(name).isNull(), i) for i, name in enumerate(levels)),
        lit(len(levels)),
    )
    ids = array(
        lit(ROOT), *(to_json(struct(*levels[: i + 1])) for i in range(len(levels)))
    )
    return df.withColumns(
        {"depth": depth, "node_id": ids[depth], "path": F.slice(ids, 1, depth + 1)}
    )


def explode_node_path(df: DataFrame, path: Column) -> DataFrame:
    """Explode each row into one row per node on its path, with that node's ``depth``, ``node_id`` and ``path``."""
    nodes = df.withColumn("path", path).select(
        "*", posexplode("path").alias(*NODE_KEYS)
    )
    return nodes.withColumn("path", F.slice("path", 1, col("depth") + 1))


def sum_over_leaves(
    leaves: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Sum ``values`` over the leaves under each node. ``leaves`` must have a ``path`` column."""
    nodes = explode_node_path(leaves.drop(*NODE_KEYS), col("path"))
    return nodes.groupBy(*keys, *NODE_KEYS).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )


def _parent_id() -> Column:
    return get("path", col("depth") - 1)


def _run_upward_pass(
    nodes: DataFrame, leaves: DataFrame, depth: int, vector_size: int
) -> DataFrame:
    """Compute each internal node's ``excess`` (its ``vector`` minus the bottom-up estimate) and ``excess_variance``."""
    zero_vector = f"array_repeat(0D, {vector_size})"
    child_estimates, level_dfs = leaves, []
    for level in reversed(range(depth)):
        parents = nodes.filter(col("depth") == level).selectExpr(
            "method",
            "path",
            "vector",
            "variance",
            f"{zero_vector} AS children",
            "0D AS children_variance",
        )
        children = child_estimates.selectExpr(
            "method",
            f"slice(path, 1, {level + 1})",
            zero_vector,
            "0D",
            "vector",
            "variance",
        )
        aggregated = (
            parents.union(children)
            .groupBy("method", "path")
            .agg(
                *(vector_sum(name).alias(name) for name in ("vector", "children")),
                *(
                    F.sum(name).alias(name)
                    for name in ("variance", "children_variance")
                ),
            )
        )
        internal_nodes = aggregated.selectExpr(
            "*",
            f"{level} AS depth",
            f"path[{level}] AS node_id",
            "zip_with(vector, children, (own, sum) -> own - sum) AS excess",
            "variance + children_variance AS excess_variance",
        )
        level_dfs.append(
            internal_nodes.select(
                "method", *NODE_KEYS, "path", "variance", "excess", "excess_variance"
            )
        )
        child_estimates = internal_nodes.selectExpr(
            "method",
            "path",
            "zip_with(children, excess, (sum, more) -> sum + more * children_variance / excess_variance) AS vector",
            "variance * children_variance / excess_variance AS variance",
        )
    return materialize_with_size_stats(reduce(DataFrame.unionByName, level_dfs))


def _run_downward_pass(
    internal_nodes: DataFrame,
    leaves: DataFrame,
    depth: int,
    weights: Column,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add each leaf's reconciled ``value``: its forecast plus the adjustment from its ancestors times its variance."""
    adjustment = (dot("excess", weights) + col("variance") * col("pull")) / col(
        "excess_variance"
    )
    adjusted = internal_nodes.filter("depth = 0").withColumn("pull", lit(0.0))
    for level in range(1, depth + 1):
        parents = adjusted.select(
            "method", col("node_id").alias("parent_id"), adjustment.alias("pull")
        )
        children = (
            leaves if level == depth else internal_nodes.filter(col("depth") == level)
        )
        adjusted = salted_join(
            children.withColumn("parent_id", _parent_id()),
            parents,
            ["method", "parent_id"],
            hot=hot_keys,
        )
    return adjusted.select(
        *leaves.columns,
        (dot("vector", weights) + col("variance") * col("pull")).alias("value"),
    )


def _find_hot_parents(nodes: DataFrame) -> HotKeys:
    return find_hot_keys(nodes.select(_parent_id().alias("parent_id")), ["parent_id"])[
        0
    ]


def reconcile_least_squares(
    nodes: DataFrame, forecast_col: str, depth: int
) -> DataFrame:
    """Return the leaves with a ``value`` whose sums are the least-squares fit to ``forecast_col`` over all nodes."""
    nodes = nodes.withColumns(
        {"method": lit("ordinary"), "variance": lit(1.0), "vector": array(forecast_col)}
    )
    leaves = nodes.filter(col("depth") == depth)
    return _run_downward_pass(
        _run_upward_pass(nodes, leaves, depth, 1),
        leaves,
        depth,
        array(lit(1.0)),
        _find_hot_parents(nodes),
    )


def estimate_shrinkage_intensity(
    nodes: DataFrame, errors_col: str, n_periods: int
) -> float:
    """Estimate how much to shrink the error correlations between nodes towards 0 (Schaefer and Strimmer, 2005).

    The required sums over pairs of nodes are computed as equivalent sums over the far fewer pairs of periods.
    """
    rmse = sqrt(dot(errors_col, errors_col) / max(n_periods, 1))
    standardized = evaluate_once(
        rmse,
        lambda scale: transform(errors_col, lambda error: try_divide(error, scale)),
    )
    with_fourth_powers = evaluate_once(
        standardized, lambda z: array_append(z, array_sum(transform(z, lambda x: x**4)))
    )
    row = cross_products(nodes, [], with_fourth_powers).first()
    if row is None or n_periods < 2:
        return 1.0
    products = np.reshape(row["products"], (n_periods + 2, n_periods + 2))
    period_products = products[1:-1, 1:-1]
    sum_squared_corr = np.sum(period_products**2) / n_periods**2 - products[0, 0]
    sum_corr_variance = (
        np.sum(np.diag(period_products) ** 2)
        - products[0, -1]
        - n_periods * sum_squared_corr
    ) / (n_periods * (n_periods - 1))
    return (
        float(np.clip(sum_corr_variance / sum_squared_corr, MIN_SHRINKAGE, 1.0))
        if sum_squared_corr > 1e-12
        else 1.0
    )


def _build_error_models(
    shrinkage: float, forecast_col: str, errors_col: str, n_periods: int
) -> dict[str, dict[str, Column]]:
    """Map each weighting to a node's independent ``variance`` and its ``vector`` of forecast and error loadings."""
    mse = greatest(dot(errors_col, errors_col) / max(n_periods, 1), lit(MIN_VARIANCE))

    def build_model(
        variance: Column, diagonal_weight: float = 1.0
    ) -> dict[str, Column]:
        scale = ((1 - diagonal_weight) / max(n_periods, 1)) ** 0.5
        loadings = transform(errors_col, lambda error: error * scale)
        return {
            "variance": variance * diagonal_weight,
            "vector": concat(array(forecast_col), loadings),
        }

    diagonal_models = [
        build_model(lit(1.0)),
        build_model(col("n_leaves")),
        build_model(mse),
    ]
    return dict(
        zip(
            WEIGHTINGS,
            [
                *diagonal_models,
                build_model(mse, shrinkage),
                build_model(mse, MIN_SHRINKAGE),
            ],
        )
    )


def _solve_shared_error_weights(
    internal_nodes: DataFrame, leaves: DataFrame, vector_size: int
) -> Column:
    """Solve for each method's ``vector`` weights, which subtract the most likely shared errors from a forecast."""
    pinned_leaves = leaves.filter("pinned").selectExpr(
        "method", "vector AS excess", "variance AS excess_variance"
    )
    residuals = internal_nodes.select(pinned_leaves.columns).unionByName(pinned_leaves)
    weights = {}
    for method, products in cross_products(
        residuals, ["method"], "excess", 1 / col("excess_variance")
    ).collect():
        products = np.reshape(products, (vector_size + 1, vector_size + 1))
        weights[method] = [
            1.0,
            *(
                -np.linalg.solve(
                    np.eye(vector_size - 1) + products[2:, 2:], products[2:, 1]
                )
            ).tolist(),
        ]
    return constant(weights, "map<string,array<double>>")[col("method")]


def _update_active_set(
    violates_kkt: Column, flip_fractions: Mapping[str, float], iteration: int
) -> Column:
    """Return the next ``pinned`` flag, flipped for a random fraction of each method's KKT-violating leaves."""
    is_sampled = (
        uniform(iteration, "switch", "node_id")
        < constant(flip_fractions, "map<string,double>")[col("method")]
    )
    return col("pinned") != (violates_kkt & is_sampled)


def reconcile_minimum_trace(
    nodes: DataFrame,
    forecast_col: str,
    errors_col: str,
    depth: int,
    n_periods: int,
    methods: Sequence[str] = WEIGHTINGS,
) -> DataFrame:
    """Run non-negative minimum-trace (MinT) reconciliation and return each leaf's ``value`` per ``method``.

    ``errors_col`` holds each node's past forecast errors over the same ``n_periods`` periods. Their covariance is a
    diagonal plus one shared error factor per period, which adds only one small linear system to the tree solution.

    Each iteration is a semismooth Newton step (Hintermueller, Ito and Kunisch, 2002): all leaves that would be negative
    are pinned at 0, and all pinned leaves that would be positive are released. If an iteration fails to reduce the
    number of these KKT violations, the step is damped to a random fraction of them (Gu and Gao, 2021). This breaks
    cycles while still updating a fixed fraction, so the iteration count does not grow with the number of pinned leaves.
    The result is the exact optimum.
    """
    shrinkage = (
        estimate_shrinkage_intensity(nodes, errors_col, n_periods)
        if "shrunk" in methods
        else 1.0
    )
    models = _build_error_models(shrinkage, forecast_col, errors_col, n_periods)
    with_leaf_counts = nodes.join(
        sum_over_leaves(nodes.filter(col("depth") == depth), [], n_leaves=lit(1.0)),
        NODE_KEYS,
    )
    weighted = materialize(
        melt(
            with_leaf_counts,
            [*NODE_KEYS, "path"],
            "method",
            {name: models[name] for name in methods},
        )
    )
    hot_keys = _find_hot_parents(nodes)
    vector_size = n_periods + 1
    leaves = weighted.filter(col("depth") == depth).withColumn("pinned", lit(False))
    violates_kkt, converged_dfs, min_violations = (
        expr("if(pinned, value >= 1e-9, value < -1e-9)"),
        [],
        dict.fromkeys(methods, np.inf),
    )
    for iteration in range(1, MAX_PASSES + 1):
        masked_leaves = leaves.selectExpr(
            "method",
            "path",
            f"if(pinned, array_repeat(0D, {vector_size}), vector) AS vector",
            "if(pinned, 0D, variance) AS variance",
        )
        internal_nodes = _run_upward_pass(
            weighted.filter(col("method").isin(*min_violations)),
            masked_leaves,
            depth,
            vector_size,
        )
        solved = materialize_with_size_stats(
            _run_downward_pass(
                internal_nodes,
                leaves,
                depth,
                _solve_shared_error_weights(internal_nodes, leaves, vector_size),
                hot_keys,
            )
        )
        violation_counts = dict(
            solved.filter(violates_kkt).groupBy("method").count().collect()
        )
        converged_dfs.append(solved.filter(~col("method").isin(list(violation_counts))))
        if not violation_counts:
            logger.info(
                "Reconciled in %d passes, with a shrinkage of %.3f",
                iteration,
                shrinkage,
            )
            solutions = reduce(DataFrame.unionByName, converged_dfs)
            return solutions.selectExpr(
                "method",
                *NODE_KEYS,
                "path",
                "if(pinned, 0D, greatest(value, 0D)) AS value",
            )
        flip_fractions = {
            method: 1.0 if n < min_violations[method] or n == 1 else DAMPED_SHARE
            for method, n in violation_counts.items()
        }
        min_violations = {
            method: min(n, min_violations[method])
            for method, n in violation_counts.items()
        }
        unconverged = solved.filter(col("method").isin(*violation_counts))
        leaves = unconverged.withColumn(
            "pinned", _update_active_set(violates_kkt, flip_fractions, iteration)
        ).drop("value")
    raise NotConverged(
        f"Reconciliation by {sorted(min_violations)} has not settled after {MAX_PASSES} passes."
    )


def compare_on_holdout(
    forecasts: DataFrame, actuals: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Evaluate the ``base``, ``bottom_up`` and non-negative ``ols`` forecasts against ``actual``.

    Both inputs have one row per node, in the format :func:`with_node_columns` expects. Returns one row per
    ``method_name`` and ``n_missing_levels``, with ``n_nodes``, ``forecast_total``, ``mae``, ``relative_mae`` (the ratio
    to the base MAE) and ``similarity`` (the correlation with the base forecasts over all nodes).
    """
    nodes = materialize(
        with_node_columns(null_safe_join(forecasts, actuals, levels), levels)
    )
    with_empty_errors = nodes.withColumn("errors", array().cast("array<double>"))
    reconciled = reconcile_minimum_trace(
        with_empty_errors, "base", "errors", len(levels), 0, ["ordinary"]
    )
    leaves = reconciled.join(nodes.select(*NODE_KEYS, "base"), NODE_KEYS)
    sums = sum_over_leaves(leaves, [], bottom_up=col("base"), ols=col("value"))
    methods = {name: {"forecast": name} for name in ("base", "bottom_up", "ols")}
    method_forecasts = materialize(
        melt(
            nodes.join(sums, NODE_KEYS),
            ["depth", "base", "actual"],
            "method_name",
            methods,
        )
    )
    metrics = method_forecasts.groupBy(
        "method_name", (len(levels) - col("depth")).alias("n_missing_levels")
    ).agg(
        *map(
            expr,
            (
                "count(*) AS n_nodes",
                "sum(forecast) AS forecast_total",
                "avg(abs(forecast - actual)) AS mae",
            ),
        )
    )
    correlation = expr(
        "try_divide(covar_pop(forecast, base), stddev_pop(forecast) * stddev_pop(base)) AS similarity"
    )
    relative_mae = expr(
        "try_divide(mae, max(if(method_name = 'base', mae, NULL)) OVER (PARTITION BY n_missing_levels))"
    )
    similarities = method_forecasts.groupBy("method_name").agg(correlation)
    return metrics.withColumn("relative_mae", relative_mae).join(
        similarities, "method_name"
    )


def check_coherence(
    nodes: DataFrame, forecast_cols: Sequence[str], tolerance: float = 1e-6
) -> None:
    """Raise a ``ValueError`` unless each forecast has the same total at every depth."""
    sum_exprs = (
        struct(F.sum(name), F.sum(F.abs(name))).alias(name) for name in forecast_cols
    )
    depth_rows = nodes.groupBy("depth").agg(*sum_exprs).collect()
    for name in forecast_cols:
        non_null_sums = [row[name] for row in depth_rows if row[name][0] is not None]
        totals = [total for total, _ in non_null_sums]
        if non_null_sums and max(totals) - min(totals) > tolerance * max(
            1.0, *(abs_total for _, abs_total in non_null_sums)
        ):
            raise ValueError(
                f"The {name} forecasts don't add up: their totals by depth are {totals}."
            )
        logger.info(
            "The %s forecasts add up to %s at every depth",
            name,
            totals[0] if totals else None,
        )
