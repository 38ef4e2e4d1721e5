"""Test k-NN, Pareto fronts and graph algorithms against brute-force results, including with very small partitions."""

import random

import numpy as np
import pytest

from foresift.operators.detection import average_precision_by_label
from foresift.operators.graph import (
    connected_components,
    json_graph_statistics,
    shortest_paths,
)
from foresift.operators.pareto import pareto_optimal
from foresift.operators.spatial import covering_cells
from foresift.plans.insurance.portfolio import SIMILARITY_FEATURES, knn_graph
from foresift.plans.insurance.sites import site_exclusion_grid, site_overlap_suitability
from foresift.plans.signals.detectors import evaluate_detector
from tests.support import assert_matches_sql, assert_rows_equal, read_pandas_table


def make_skewed_points():
    """Return skewed 3D points: a sparse cluster, a dense cluster, a third of all points at the origin, and an outlier."""
    rng = np.random.default_rng(0)
    return np.vstack(
        [
            rng.normal(size=(900, 3)).round(1),
            rng.normal(1, 0.02, (700, 3)),
            np.zeros((800, 3)),
            [[50, 0, 0]],
        ]
    )


def assert_nearest_neighbors(graph, ids, points, k):
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        np.full(len(points), np.inf)
    )
    node_index = {node: i for i, node in enumerate(ids)}
    rows = graph.collect()
    expected = [
        (node, rank + 1, d)
        for node, nearest_distances in zip(ids, np.sort(distances)[:, :k])
        for rank, d in enumerate(nearest_distances)
        if d < np.inf
    ]
    assert_rows_equal(
        [(node, rank, distance) for node, rank, _, distance in rows], expected
    )
    assert len({(node, neighbor) for node, _, neighbor, _ in rows}) == len(rows)
    assert np.allclose(
        [
            distances[node_index[node], node_index[neighbor]]
            for node, _, neighbor, _ in rows
        ],
        [row[3] for row in rows],
    )


def test_knn_graph_uses_standardized_features(spark, rough_dir):
    features = read_pandas_table(rough_dir, "policies").set_index("policy_id")[
        list(SIMILARITY_FEATURES)
    ]
    features = features[np.isfinite(features).all(axis=1)]
    assert_nearest_neighbors(
        knn_graph(spark, rough_dir),
        features.index,
        (features / features.std(ddof=0)).to_numpy(),
        10,
    )


@pytest.mark.parametrize("job", [site_exclusion_grid, site_overlap_suitability])
def test_distances_handle_antimeridian_and_poles(spark, tables_dir, job):
    rng = random.Random(0)
    coordinates = [
        (rng.uniform(-180, 180), 90 - rng.uniform(0, 0.03)) for _ in range(150)
    ]
    coordinates += [
        (rng.choice([-1, 1]) * rng.uniform(179.99, 180), rng.uniform(-0.05, 0.05))
        for _ in range(150)
    ]
    coordinates += [(180.0, 0.0), (-180.0, 0.0), (0.0, 90.0), (181.0, 0.0)]
    policies = [
        {
            "policy_id": n,
            "longitude": x,
            "latitude": y,
            "claim_count": int(n % 15 == 0),
            "distribution_channel": "ab"[n % 2],
        }
        for n, (x, y) in enumerate(coordinates)
    ]
    data_dir = tables_dir(policies=policies)
    assert_matches_sql(job, job(spark, data_dir), data_dir)


def test_grid_covers_bounding_box(spark):
    expected = [(x, y, x / 2 + 0.25, y / 2 + 0.25) for x in (-1, 0, 1) for y in (2, 3)]
    assert_rows_equal(
        covering_cells(spark, -0.1, 1.2, 0.6, 1.7, cells_per_degree=2), expected
    )


@pytest.mark.parametrize("cell_points", [300, 100_000])
def test_pareto_front_with_mostly_non_dominated_rows(table, cell_points):
    rng = np.random.default_rng(1)
    xy = rng.integers(0, 60, (2500, 2))
    points = np.column_stack([xy, rng.integers(0, 3, 2500) - xy.sum(axis=1)])
    dominated = (
        (points <= points[:, None]).all(axis=2) & (points < points[:, None]).any(axis=2)
    ).any(axis=1)
    rows = [(n, float(-a), b, c) for n, (a, b, c) in enumerate(points.tolist())] + [
        (-1, float("nan"), 0, -999),
        (-2, 0.0, None, -999),
    ]
    front = pareto_optimal(
        table(rows, "id int, a double, b int, c int"), ["a"], ["b", "c"], cell_points
    )
    assert_rows_equal(front.select("id"), zip(np.flatnonzero(~dominated)))


@pytest.mark.parametrize("chunk_edges", [200, 2_000_000])
def test_connected_components_on_long_paths_stars_and_cycles(table, chunk_edges):
    permuted_nodes = random.Random(0).sample(range(1000, 2500), 1500)
    components = {
        0: [(n + 1, n) for n in range(800)],
        1000: list(zip(permuted_nodes, permuted_nodes[1:])),
        3000: [(n, 3500) for n in range(3000, 4500)],
        -3: [(-1, -2), (-2, -3), (-3, -1), (-1, -2)],
        2**60: [(2**60, 2**60)],
    }
    edges = table(
        [edge for edge_list in components.values() for edge in edge_list] + [(5, None)],
        "src long, dst long",
    )
    expected = {
        (node, min_node)
        for min_node, edge_list in components.items()
        for edge in edge_list
        for node in edge
    }
    assert_rows_equal(connected_components(edges, chunk_edges), expected)


def test_shortest_paths_with_cycles_and_shortcuts(table):
    edges = [(n, n + 1) for n in range(40)] + [(40, 0), (3, 20), (7, 7), (3, 20)]
    distance = np.full((41, 41), np.inf)
    distance[tuple(zip(*edges))] = 1
    for via in range(41):
        distance = np.minimum(distance, distance[:, [via]] + distance[via])
    expected = [
        (a, b, int(distance[a, b])) for a in range(41) for b in range(41) if a != b
    ]
    assert_rows_equal(shortest_paths(table(edges, "src int, dst int")), expected)


def test_json_graph_statistics(table):
    json_graphs = [
        '{"edges": [[0, 3], [3, 3], [0, 3]]}',
        '{"edges": []}',
        '{"vertices": [0, 1, 2], "edges": [[0, 1]]}',
    ]
    expected = [(0, 4, 3, 1, 4, 2), (1, 0, 0, 0, 0, 0), (2, 3, 1, 0, 1, 1)]
    graphs = table(enumerate(json_graphs), "id int, graph string")
    assert_rows_equal(json_graph_statistics(graphs, "graph", ["id"]), expected)
    with pytest.raises(ValueError, match="network"):
        json_graph_statistics(graphs, "network", ["id"])


@pytest.mark.parametrize(
    "cell",
    [
        None,
        "{",
        "{}",
        '{"edges": [[1]]}',
        '{"edges": [[1, -2]]}',
        '{"edges": [[1, null]]}',
        '{"edges": []} x',
    ],
)
def test_malformed_graph_json_raises(table, cell):
    with pytest.raises(Exception, match="Malformed graph"):
        json_graph_statistics(table([(cell,)], "graph string"), "graph", []).collect()


def test_average_precision_interpolates_and_matches_each_box_once(table):
    left = [250.0, 0.0, 260.0, 10.0]
    right = [500.0, 500.0, 1100.0, 900.0]
    unmatched = [0.0, 0.0, 5.0, 5.0]
    ground_truth = table(
        [(1, "cat", left), (1, "cat", left), (1, "cat", right), (2, "dog", left)],
        "image int, label string, box array<double>",
    )
    detections = [
        (
            1,
            ["cat"] * 5 + ["fox"],
            [0.9, 0.8, 0.7, 0.6, 0.4, 0.9],
            [left, left, unmatched, [400.0, 500.0, 1000.0, 900.0], right, left],
        )
    ]
    predictions = table(
        detections,
        "image int, labels array<string>, scores array<double>, boxes array<array<double>>",
    )
    assert_rows_equal(
        evaluate_detector(predictions, ground_truth),
        [("cat", 2, 4, 2, 0.5 * 1 + 0.5 * 0.5), ("dog", 1, 0, 0, 0.0)],
    )
    low_iou_df = table(
        [(2, "dog", 1.0, [257.0, 0.0, 267.0, 10.0])],
        "image int, label string, score double, box array<double>",
    )
    assert_rows_equal(
        average_precision_by_label(
            low_iou_df, ground_truth.where("image = 2"), min_overlap=0.15
        ),
        [("dog", 1, 1, 1, 1.0)],
    )
