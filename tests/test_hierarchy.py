"""Test tree-based forecast reconciliation against the textbook formulas using a dense summing matrix."""

import numpy as np
import pandas as pd
import pytest

from foresift.operators.hierarchy import (
    MIN_SHRINKAGE,
    MIN_VARIANCE,
    check_coherence,
    reconcile_minimum_trace,
    with_node_columns,
)
from foresift.plans.demand.hierarchy import (
    LEVELS,
    hierarchy_reconciliation,
    hierarchy_rollup,
    hierarchy_weighted_reconciliation,
)
from tests.support import assert_rows_equal, data_dir, read_pandas_table


def build_dense_hierarchy(input_dir):
    """Return the node IDs, the summing matrix and a node-by-week matrix of demand."""
    demand = read_pandas_table(input_dir, "store_demand").drop_duplicates(
        ["store_sku", "week_start"]
    )
    demand["leaf"] = "total/" + demand[list(LEVELS)].agg("/".join, axis=1)
    demand["units"] = demand["units"].where(np.isfinite(demand["units"]), 0.0)
    leaves = demand.pivot_table("units", "leaf", "week_start", "sum", fill_value=0.0)
    nodes = sorted(
        {
            leaf.rsplit("/", levels_up)[0]
            for leaf in leaves.index
            for levels_up in range(4)
        }
    )
    summing_matrix = np.array(
        [
            [f"{leaf}/".startswith(f"{node}/") for leaf in leaves.index]
            for node in nodes
        ],
        dtype=float,
    )
    return nodes, summing_matrix, summing_matrix @ leaves.to_numpy()


def test_reconciliation_matches_matrix_formulas(spark, rough_dir):
    nodes, summing_matrix, values = build_dense_hierarchy(rough_dir)
    base = np.median(values[:, -8:], axis=1)
    depths = np.array([node.count("/") for node in nodes])
    has_sales = values[0] != 0
    top_down = base[0] * (values[:, has_sales] / values[0, has_sales]).mean(axis=1)
    expected = zip(
        depths,
        nodes,
        base,
        summing_matrix @ base[depths == 3],
        top_down,
        summing_matrix @ np.linalg.lstsq(summing_matrix, base)[0],
    )
    assert_rows_equal(hierarchy_reconciliation(spark, rough_dir), expected)


def test_weighted_reconciliation_finds_non_negative_optimum(spark):
    nodes, summing_matrix, values = build_dense_hierarchy(data_dir("sf0.01"))
    result = (
        hierarchy_weighted_reconciliation(spark, data_dir("sf0.01"))
        .toPandas()
        .set_index("node_id")
        .loc[nodes]
    )
    n_weeks = values.shape[1]
    errors = np.column_stack(
        [
            values[:, t] - np.median(values[:, t - 8 : t], axis=1)
            for t in range(n_weeks - 26, n_weeks)
        ]
    )
    covariance = errors @ errors.T / 26
    variances = np.diag(np.maximum(np.diag(covariance), MIN_VARIANCE))
    nonzero_errors = errors[errors.any(axis=1)]
    z = nonzero_errors / np.sqrt(np.mean(nonzero_errors**2, axis=1, keepdims=True))
    off_diagonal = ~np.eye(len(z), dtype=bool)
    shrinkage = np.sum(
        (z[:, None] * z).var(axis=2, ddof=1)[off_diagonal] / 26
    ) / np.sum((z @ z.T / 26)[off_diagonal] ** 2)
    weight_matrices = {
        "ordinary": np.eye(len(nodes)),
        "structural": np.diag(summing_matrix.sum(axis=1)),
        "variance": variances,
        "shrunk": shrinkage * variances + (1 - shrinkage) * covariance,
        "covariance": MIN_SHRINKAGE * variances + (1 - MIN_SHRINKAGE) * covariance,
    }
    n_active_constraints = 0
    for method, weight_matrix in weight_matrices.items():
        leaves = result.query("depth == 3")[method].to_numpy()
        assert leaves.min() >= 0 and np.allclose(
            summing_matrix @ leaves, result[method]
        )
        # KKT conditions: the gradient is zero for positive leaves and non-negative for leaves at 0.
        hessian_diag = np.diag(
            summing_matrix.T @ np.linalg.solve(weight_matrix, summing_matrix)
        )
        scaled_gradient = (
            summing_matrix.T
            @ np.linalg.solve(weight_matrix, result[method] - result["base"])
            / hessian_diag
        )
        assert (
            np.abs(scaled_gradient[leaves > 0]).max() < 1e-5
            and scaled_gradient.min() > -1e-5
        )
        n_active_constraints += np.sum(scaled_gradient > 1e-3)
    assert n_active_constraints


def test_iteration_count_stays_bounded_as_active_constraints_grow(table, caplog):
    rng = np.random.default_rng(0)
    caplog.set_level("INFO", "foresift.operators.hierarchy")
    for n_stores, n_products in ((5, 8), (30, 50)):
        summing_matrix = np.vstack(
            [
                np.ones(n_stores * n_products),
                np.eye(n_stores).repeat(n_products, 1),
                np.eye(n_stores * n_products),
            ]
        )
        node_keys = [
            (None, None),
            *((store, None) for store in range(n_stores)),
            *np.ndindex(n_stores, n_products),
        ]
        base = rng.normal(0, 1, len(node_keys)) * summing_matrix.sum(axis=1) ** 0.5
        rows = [(*key, forecast, []) for key, forecast in zip(node_keys, base)]
        nodes = with_node_columns(
            table(rows, "store int, sku int, base double, errors array<double>"),
            ["store", "sku"],
        )
        result = (
            reconcile_minimum_trace(nodes, "base", "errors", 2, 0, ["ordinary"])
            .join(nodes, "node_id")
            .toPandas()
        )
        leaves = result.sort_values(["store", "sku"])["value"].to_numpy()

        assert leaves[leaves > 0] == pytest.approx(
            np.linalg.lstsq(summing_matrix[:, leaves > 0], base)[0]
        )
        assert (
            leaves.min() == 0
            and ((summing_matrix @ leaves - base) @ summing_matrix).min() > -1e-8
        )
        assert (leaves == 0).mean() > 0.4 and caplog.records[-1].args[0] <= 10


def test_rollup_maps_every_node_to_its_leaves(spark, rough_dir, tmp_path):
    hierarchy_rollup(spark, rough_dir, str(tmp_path))
    nodes, summing_matrix, _ = build_dense_hierarchy(rough_dir)
    node_leaves = pd.read_parquet(tmp_path / "node_leaves")
    assert np.array_equal(
        pd.crosstab(node_leaves["node_id"], node_leaves["leaf_id"]).loc[nodes],
        summing_matrix,
    )


def test_rejects_incoherent_forecasts(table):
    nodes = table(
        [(0, 10.0, 10.0), (1, 4.0, 4.0), (1, 6.0, 7.0)],
        "depth int, right double, wrong double",
    )
    check_coherence(nodes, ["right"])
    with pytest.raises(ValueError, match="wrong"):
        check_coherence(nodes, ["wrong"])
