"""K-means for several values of k at once. One pass updates every model, whereas MLlib needs one pass per k."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from foresift.functions.arrays import vector_sum
from foresift.models import NotConverged
from foresift.operators.batches import from_matrix, group_rows, to_matrix, to_numbers
from foresift.operators.vectors import row_blocks

MIN_SEED_SAMPLE = 256


@dataclass(frozen=True)
class Clustering:
    """Clusters formed by assigning vectors to their nearest ``centres``, with the mean, size and minimum id of each."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    first_ids: np.ndarray


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each vector."""
    origin = centres.mean(axis=0)
    centres = centres - origin
    half_sq_norms = (centres**2).sum(axis=1) / 2
    blocks = row_blocks(len(vectors), len(centres))
    return np.concatenate(
        [
            (half_sq_norms - (vectors[block] - origin) @ centres.T).argmin(axis=1)
            for block in blocks
        ]
    )


def seed_sample(vectors_df: DataFrame, size: int, seed: int) -> np.ndarray:
    """Randomly sample up to ``size`` distinct vectors. Each batch emits only those with its ``size`` lowest hashes."""

    def take_lowest_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(to_numbers(batch["draw"]), return_index=True)[1][:size]
            )

    hashed_df = vectors_df.select("vector", xxhash64("vector", lit(seed)).alias("draw"))
    sample = (
        hashed_df.mapInArrow(take_lowest_hashes, hashed_df.schema)
        .distinct()
        .orderBy("draw")
        .limit(size)
        .toArrow()
    )
    return to_matrix(sample["vector"]).astype(np.float64)


def _kmeans_plus_plus(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres by k-means++, sampling in proportion to squared distance from the nearest chosen one."""
    centres = [sample[0]]
    min_sq_distances = np.full(len(sample), np.inf)
    while len(centres) < k:
        min_sq_distances = np.minimum(
            min_sq_distances, ((sample - centres[-1]) ** 2).sum(axis=1)
        )
        centres.append(
            sample[rng.choice(len(sample), p=min_sq_distances / min_sq_distances.sum())]
        )
    return np.array(centres)


def lloyd_pass(
    vectors_df: DataFrame,
    centres: dict[int, np.ndarray],
    previous: dict[int, Clustering],
) -> dict[int, tuple[Clustering, int]]:
    """Run one Lloyd iteration. Return each k's clustering and the number of vectors reassigned since ``previous``."""
    broadcast_centres = vectors_df.sparkSession.sparkContext.broadcast(
        [
            (k, current, previous[k].centres if k in previous else None)
            for k, current in centres.items()
        ]
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = to_numbers(batch["id"])
            matrix = to_matrix(batch["vector"]).astype(np.float64)
            for k, current, prev in broadcast_centres.value:
                cluster = nearest_centre(matrix, current)
                reassigned = (
                    np.ones(len(ids), dtype=bool)
                    if prev is None
                    else cluster != nearest_centre(matrix, prev)
                )
                groups = group_rows(cluster)
                yield pa.record_batch(
                    {
                        "k": [k] * len(groups),
                        "cluster": [cluster[members[0]] for members in groups],
                        "n": [len(members) for members in groups],
                        "moved": [reassigned[members].sum() for members in groups],
                        "id": [ids[members].min() for members in groups],
                        "total": from_matrix(
                            np.array(
                                [matrix[members].sum(axis=0) for members in groups]
                            )
                        ),
                    }
                )

    cluster_stats = (
        vectors_df.select(col("id").cast("long"), "vector")
        .mapInArrow(
            compute_partial_sums,
            "k long, cluster long, n long, moved long, id long, total array<double>",
        )
        .groupBy("k", "cluster")
        .agg(F.sum("n"), F.sum("moved"), F.min("id"), vector_sum("total"))
        .collect()
    )
    broadcast_centres.unpersist()
    clusterings = {
        k: Clustering(
            current, current.copy(), *np.zeros((2, len(current)), dtype=np.int64)
        )
        for k, current in centres.items()
    }
    reassigned_counts = dict.fromkeys(centres, 0)
    for k, cluster, n, n_reassigned, min_id, total in cluster_stats:
        clusterings[k].means[cluster] = np.divide(total, n)
        clusterings[k].sizes[cluster] = n
        clusterings[k].first_ids[cluster] = min_id
        reassigned_counts[k] += n_reassigned
    return {k: (clusterings[k], reassigned_counts[k]) for k in centres}


def fit_kmeans(
    vectors_df: DataFrame,
    k_values: Sequence[int],
    seed: int = 0,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> dict[int, Clustering]:
    """Fit k-means on a materialized DataFrame of ``id`` and ``vector``, returning non-empty clusters for each k.

    Values of k above the number of distinct vectors are skipped. A model has converged once the fraction of vectors
    nearer to another cluster's mean is at most ``tolerance``.
    """
    sample = seed_sample(vectors_df, max(MIN_SEED_SAMPLE, *k_values), seed)
    rng = np.random.default_rng(seed)
    centres = {
        k: _kmeans_plus_plus(sample, k, rng) for k in k_values if k <= len(sample)
    }
    clusterings: dict[int, Clustering] = {}
    for _ in range(max_passes):
        if not centres:
            return clusterings
        # Reassignments measure convergence only if this pass starts from the previous means, not from new seeds.
        previous = {
            k: last for k, last in clusterings.items() if centres.get(k) is last.means
        }
        for k, (clustering, n_reassigned) in lloyd_pass(
            vectors_df, centres, previous
        ).items():
            if k in previous and n_reassigned <= tolerance * clustering.sizes.sum():
                del centres[k]
            elif clustering.sizes.all():
                clusterings[k], centres[k] = clustering, clustering.means
            else:
                centres[k] = _reseed_empty_clusters(clustering, sample)
    if centres:
        raise NotConverged(
            f"K-means for k in {sorted(centres)} has not settled after {max_passes} passes."
        )
    return clusterings


def _reseed_empty_clusters(clustering: Clustering, sample: np.ndarray) -> np.ndarray:
    """Return the means, with each empty cluster reseeded at the sampled vector farthest from its nearest centre."""
    centres = clustering.means.copy()
    for cluster in np.flatnonzero(clustering.sizes == 0):
        centres[cluster] = sample[
            ((sample - centres[nearest_centre(sample, centres)]) ** 2)
            .sum(axis=1)
            .argmax()
        ]
    return centres


def assign_clusters(
    vectors_df: DataFrame, clusterings: dict[int, Clustering]
) -> DataFrame:
    """Return ``cluster_id``, ``cluster_size`` and ``distance`` to the cluster mean for each ``k`` and ``id``.

    Clusters are numbered in order of their minimum member id.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["vector"]).astype(np.float64)
            for k, clustering in clusterings.items():
                cluster = nearest_centre(matrix, clustering.centres)
                yield pa.record_batch(
                    {
                        "k": np.full(len(matrix), k, dtype=np.int32),
                        "id": batch["id"],
                        "cluster_id": clustering.first_ids.argsort()
                        .argsort()
                        .astype(np.int32)[cluster],
                        "cluster_size": clustering.sizes[cluster],
                        "distance": np.linalg.norm(
                            matrix - clustering.means[cluster], axis=1
                        ),
                    }
                )

    schema = "k int, id long, cluster_id int, cluster_size long, distance double"
    return vectors_df.select(col("id").cast("long"), "vector").mapInArrow(
        assign, schema
    )
