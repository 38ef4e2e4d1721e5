"""Nearest-neighbour candidate generation for large sets of unit vectors, using an inverted file (IVF) search.

Each vector is assigned to the cell of its nearest centroid and compared with the members of its nearest few cells.
Cells are grouped into large shards, and a vector is sent once to each shard that contains a cell it probes, so each
shuffled copy yields thousands of comparisons. Input DataFrames have a ``node`` ID and a packed ``unit`` vector.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from foresift.functions.draws import uniform
from foresift.operators.batches import from_bytes, group_rows, to_numbers
from foresift.operators.vectors import row_blocks
from foresift.sources.workspace import store

# Centroids are fitted on a sample of up to roughly SAMPLE_VECTORS. All vectors are still assigned and searched.
SAMPLE_VECTORS = 40_000
SAMPLES_PER_CELL = 8
FITTING_STEPS = 4
# Each task holds about SHARD_VECTORS members and as many queries, subject to a minimum of LEAST_SHARDS shards.
SHARD_VECTORS, LEAST_SHARDS = 100_000, 4
# Cells larger than this are split across multiple shards.
CELL_VECTORS = 10_000
QUERY_BATCH_SIZE = 8_192
# Floating-point tolerance between two computations of the same dot product.
ROUNDING_TOLERANCE = 1e-6


def _assign_cells(units: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (units[block] @ centroids.T).argmax(axis=1)
            for block in row_blocks(len(units), len(centroids))
        ]
    )


def fit_centroids(nodes: DataFrame, n: int, seed: int) -> np.ndarray:
    """Fit cell centroids for ``n`` nodes with a few iterations of spherical k-means on a bounded sample."""
    sample_df = nodes.withColumn("draw", uniform(seed, "centre", "node")).filter(
        col("draw") < SAMPLE_VECTORS / n
    )
    sample = from_bytes(sample_df.toArrow().sort_by("draw")["unit"], np.float32)
    centroids = sample[
        : min(2 * math.isqrt(n), math.ceil(len(sample) / SAMPLES_PER_CELL))
    ]
    for _ in range(FITTING_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_cells(sample, centroids), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def estimate_probe_count(
    centroids: np.ndarray, queries: np.ndarray, neighbors: np.ndarray, recall: float
) -> int:
    """Estimate how many cells to probe to reach ``recall``, given row-aligned ``queries`` and true ``neighbors``."""
    neighbor_cells = _assign_cells(neighbors, centroids)
    cell_ranks = []
    for block in row_blocks(len(queries), len(centroids)):
        similarity = queries[block] @ centroids.T
        cell_ranks.append(
            (
                similarity
                > np.take_along_axis(similarity, neighbor_cells[block, None], 1)
            ).sum(axis=1)
        )
    return int(np.quantile(np.concatenate(cell_ranks), recall, method="higher")) + 1


def _update_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge candidate ``scores`` (one column per ID in ``ids``) into the top-k results for ``rows``, in place."""
    while len(rows):
        best = scores.argmax(axis=1)
        worst = top_scores[rows].argmin(axis=1)
        improved = np.flatnonzero(
            scores[np.arange(len(rows)), best] > top_scores[rows, worst]
        )
        rows = rows[improved]
        best = best[improved]
        worst = worst[improved]
        scores = scores[improved]
        idx = np.arange(len(improved))
        top_scores[rows, worst], top_ids[rows, worst] = scores[idx, best], ids[best]
        scores[idx, best] = -np.inf


def _search_cells(
    queries: pa.Table,
    members: pa.Table,
    centroids: np.ndarray,
    k: int,
    pairs_compared: Accumulator,
) -> pa.Table:
    """Return each query's top edges from the cells whose centroid similarity is at least its ``reach`` threshold."""
    cells = to_numbers(members["cell"])
    ids = to_numbers(members["node"])
    units = from_bytes(members["unit"], np.float32)
    groups = group_rows(cells)
    centroids = centroids[[cells[group[0]] for group in groups]]
    query_ids = to_numbers(queries["node"])
    top_scores = np.full((len(query_ids), k + 1), -np.inf, np.float32)
    top_ids = np.repeat(query_ids[:, None], k + 1, axis=1)
    for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        query_vectors = from_bytes(batch["unit"], np.float32)
        for group, probe_mask in zip(
            groups, centroids @ query_vectors.T >= to_numbers(batch["reach"])
        ):
            query_idx = np.flatnonzero(probe_mask)
            for block in row_blocks(len(query_idx), len(group)):
                _update_top_k(
                    top_scores,
                    top_ids,
                    start + query_idx[block],
                    query_vectors[query_idx[block]] @ units[group].T,
                    ids[group],
                )
            pairs_compared.add(len(query_idx) * len(group))
    row_idx, col_idx = np.nonzero(top_ids != query_ids[:, None])
    return pa.table(
        {
            "node": query_ids[row_idx],
            "neighbor": top_ids[row_idx, col_idx],
            "similarity": top_scores[row_idx, col_idx],
        }
    )


def find_cell_candidates(
    nodes: DataFrame,
    centroids: np.ndarray,
    n_probes: int,
    k: int,
    pairs_compared: Accumulator,
) -> DataFrame:
    """Return ``node``-``neighbor`` edges that include each node's top ``k`` in its ``n_probes`` nearest cells."""
    centroids_bc = nodes.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("long")
    def assign_cell(packed: pa.Array) -> pa.Array:
        return pa.array(
            _assign_cells(from_bytes(packed, np.float32), centroids_bc.value)
        )

    assigned = store(nodes.withColumn("cell", assign_cell("unit")))
    cell_sizes = np.zeros(len(centroids), np.int64)
    for cell, size in assigned.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    n_shards = max(math.ceil(cell_sizes.sum() / SHARD_VECTORS), LEAST_SHARDS)
    n_splits = cell_sizes // CELL_VECTORS + 1
    n_buckets = max(min(n_probes, n_shards), LEAST_SHARDS)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A split cell occupies consecutive shards.
        shard_mask = (
            (np.arange(n_shards) - np.arange(len(cell_sizes))[:, None]) % n_shards
            < n_splits[:, None]
        ).astype("f4")
        for rows in (
            batch[block]
            for batch in batches
            for block in row_blocks(len(batch), len(cell_sizes))
        ):
            similarity = from_bytes(rows["unit"], np.float32) @ centroids_bc.value.T
            thresholds = (
                np.partition(similarity, -n_probes)[:, -n_probes] - ROUNDING_TOLERANCE
            )
            row_idx, shards = np.nonzero(
                (similarity >= thresholds[:, None]) @ shard_mask
            )
            yield rows.take(row_idx).append_column(
                "reach", pa.array(thresholds[row_idx])
            ).append_column("shard", pa.array(shards))

    @arrow_udf("long")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            (to_numbers(cells) + to_numbers(hashes) % n_splits[to_numbers(cells)])
            % n_shards
        )

    def search_shard(queries: pa.Table, members: pa.Table) -> pa.Table:
        return (
            _search_cells(queries, members, centroids_bc.value, k, pairs_compared)
            if len(queries) and len(members)
            else pa.table({})
        )

    queries = nodes.select("node", "unit").mapInArrow(
        route_queries, "node long, unit binary, reach float, shard long"
    )
    queries = queries.withColumn("lot", pmod(xxhash64("node"), lit(n_buckets)))
    members = assigned.withColumn("shard", assign_shard("cell", xxhash64("node")))
    members = members.withColumn("lot", expr(f"explode(sequence(0L, {n_buckets - 1}))"))
    cogrouped = queries.groupBy("shard", "lot").cogroup(members.groupBy("shard", "lot"))
    return cogrouped.applyInArrow(
        search_shard, "node long, neighbor long, similarity float"
    )
