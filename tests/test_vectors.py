"""Validate vector search, clustering and projections against dense NumPy reference computations."""

import numpy as np
import pytest

from foresift.models import vector_cells
from foresift.models.kmeans import assign_clusters, fit_kmeans
from foresift.models.vector_index import VectorIndex
from foresift.plans.corpus.short_texts import char_ngram_tfidf, tfidf_svd_features
from tests.event_log import recorded
from tests.support import assert_rows_equal, data_dir

VECTOR_SCHEMA = "id long, vector array<double>"


def assert_close_neighbors(hits, ids, matrix, k):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(ids))
    hits = (
        hits.toDF("id", "rank", "other", "similarity")
        .toPandas()
        .sort_values(["id", "rank"])
    )
    assert (
        list(hits["id"]) == list(np.repeat(ids, k))
        and not hits.duplicated(["id", "other"]).any()
    )
    assert np.allclose(
        hits["similarity"],
        similarities[ids.searchsorted(hits["id"]), ids.searchsorted(hits["other"])],
        atol=1e-5,
    )
    assert not (hits.groupby("id")["similarity"].diff() > 0).any()
    assert hits["similarity"].mean() >= 0.9 * np.sort(similarities)[:, -k:].mean()


def recall(hits, ids, matrix, queries):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_neighbors = ids[np.argsort(unit_vectors[queries] @ unit_vectors.T)[:, -5:-1]]
    hits = hits.toDF("id", "rank", "other", "similarity").toPandas()
    return (
        len(
            set(zip(hits["id"], hits["other"]))
            & set(zip(ids[queries].repeat(4), exact_neighbors.ravel()))
        )
        / exact_neighbors.size
    )


def test_fraction_of_pairs_compared_decreases_with_index_size(table, tmp_path):
    rng = np.random.default_rng(0)
    compared_fractions = []
    for n in (2000, 10_000):
        matrix = rng.normal(size=(n, 8)) @ rng.normal(size=(8, 32))
        index = VectorIndex.open(
            table(enumerate(matrix.tolist()), VECTOR_SCHEMA),
            f"{tmp_path}/{n}",
            degree=10,
        )
        assert (
            recall(
                index.neighbors(4), np.arange(n), matrix, queries=np.arange(0, n, 20)
            )
            >= 0.9
        )
        compared_fractions.append(
            index.report.first()["pairs_compared"] / (n * (n - 1) / 2)
        )
    assert (
        compared_fractions[1] < 0.4 * compared_fractions[0]
        and compared_fractions[1] < 0.15
    )


def test_indexing_random_vectors_has_bounded_shuffle_volume(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_cells, "CELL_VECTORS", 30)
    matrix = np.random.default_rng(0).normal(size=(5000, 64))
    with recorded(spark) as metrics:
        index = VectorIndex.open(
            table(enumerate(matrix.tolist()), VECTOR_SCHEMA), str(tmp_path)
        )
    assert metrics.shuffled_rows < 100 * len(matrix)
    hits = index.neighbors(4)
    ids = np.arange(len(matrix))
    assert_close_neighbors(hits, ids, matrix, 4)
    assert recall(hits, ids, matrix, queries=ids) >= 0.9


def test_index_with_fewer_vectors_than_requested_neighbors(table, tmp_path):
    matrix = np.array([[1.0, 0.1], [0.1, 1.0], [1.0, 1.0]])
    index = VectorIndex.open(
        table(enumerate(matrix.tolist()), VECTOR_SCHEMA), str(tmp_path)
    )
    assert_close_neighbors(index.neighbors(4), np.arange(3), matrix, 2)


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_index_with_at_most_one_distinct_vector(table, tmp_path, copies):
    index = VectorIndex.open(
        table(enumerate([[1.0, 2.0]] * copies), VECTOR_SCHEMA), str(tmp_path)
    )
    assert_rows_equal(
        index.neighbors(4), [(0, 1, 1, 1.0), (1, 1, 0, 1.0)] if copies == 2 else []
    )


def test_cluster_count_is_capped_at_distinct_vector_count(table):
    vectors = table(enumerate([[0.0, 1.0], [5.0, 5.0], [0.0, 1.0]]), VECTOR_SCHEMA)
    assert_rows_equal(
        assign_clusters(vectors, fit_kmeans(vectors, [2, 3])),
        [(2, 0, 0, 2, 0.0), (2, 1, 1, 1, 0.0), (2, 2, 0, 2, 0.0)],
    )


def test_svd_features_capture_leading_singular_values(spark):
    weights = (
        char_ngram_tfidf(spark, data_dir("sf0.01"))
        .toPandas()
        .pivot(index="asset_id", columns="ngram", values="weight")
    )
    svd_features = (
        tfidf_svd_features(spark, data_dir("sf0.01"))
        .toPandas()
        .pivot(index="asset_id", columns="component", values="coordinate")
    )
    matrix = weights.reindex(svd_features.index).fillna(0.0).to_numpy()
    component_energy = (svd_features**2).sum().to_numpy()
    assert (
        np.diff(component_energy) <= 0
    ).all() and component_energy.sum() >= 0.98 * np.sum(
        np.linalg.svd(matrix, compute_uv=False)[:10] ** 2
    )
    components = np.linalg.lstsq(matrix, svd_features.to_numpy())[0]
    assert np.allclose(matrix @ components, svd_features) and np.allclose(
        components.T @ components, np.eye(10), atol=1e-6
    )
