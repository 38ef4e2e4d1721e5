"""Approximate cosine nearest neighbours using join-based NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Each pass therefore groups a hub node's neighbours with a sample of
its reverse neighbours, compares them in one matrix product, and keeps each node's top edges. A pair is compared only if
at least one of the two is new (``fresh``) at that hub. The per-vector cost of a pass is independent of dataset size.

Recall is estimated after each pass against exact results for a few hundred sampled vectors. If it plateaus below the
target, the graph degree is increased, so the intrinsic dimensionality of the data affects only cost, not recall.

Each pass shuffles every vector to dozens of hubs, and randomly initialised graphs need more passes and a higher degree
as they grow. Large graphs are instead initialised with an IVF cell search, with the probe count tuned on the exact
results.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    broadcast,
    collect_list,
    desc,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from foresift.functions.draws import random_bits
from foresift.models import NotConverged
from foresift.models.vector_cells import (
    find_cell_candidates,
    fit_centroids,
    estimate_probe_count,
)
from foresift.operators.batches import from_bytes, from_matrix, to_bytes, to_numbers
from foresift.operators.neighbors import closest_found, ranked_others
from foresift.operators.ordered import row_numbers
from foresift.operators.ranking import top_k_per_group
from foresift.operators.skew import find_hot_keys, salted_join, shuffle_partitions
from foresift.operators.vectors import cosine_search, unit_rows
from foresift.sources.tables import save_table, create_local_dataframe
from foresift.sources.workspace import is_write_complete, store

logger = logging.getLogger(__name__)

DEGREE = 24
# Fraction of true nearest neighbours to find, and the maximum number of exact queries used to measure it.
TARGET_RECALL = 0.9
MAX_EVAL_QUERIES = 500
# Maximum number of candidates a node receives from each hub per pass.
CANDIDATES_PER_NODE = 4
# Number of random-projection orderings used to group nearby vectors for the initial comparisons.
RANDOM_ORDERINGS = 2
# Graphs above this size are initialised by cell search, with a higher recall target so a second pass is rarely needed.
RANDOM_START_VECTORS, START_RECALL = 4096, 0.95
# The graph has plateaued when the fraction of missing neighbours found in a pass is below LEAST_PROGRESS and the
# fraction of edges replaced is below LEAST_CHURN.
LEAST_PROGRESS, LEAST_CHURN = 0.15, 0.25
MAX_PASSES = 60
REPORT_SCHEMA = "k int, n_distinct long, degree int, passes int, pairs_compared long, trial_recall double"


@dataclass(frozen=True)
class VectorIndex:
    """A nearest-neighbour graph of deduplicated vectors, each identified by the minimum ``id`` among its duplicates.

    ``members`` maps each ``id`` to its ``node``, ``edges`` has ``node``, ``neighbor``, ``similarity`` and ``rank``, and
    ``report`` is a single row of build statistics.
    """

    members: DataFrame
    edges: DataFrame
    report: DataFrame

    @classmethod
    def open(
        cls,
        vectors: DataFrame,
        path: str,
        k: int = 4,
        degree: int = DEGREE,
        seed: int = 0,
    ) -> "VectorIndex":
        """Load the index at ``path``, first building it from ``vectors`` for ``k`` neighbours if it does not exist."""
        if is_write_complete(vectors.sparkSession, f"{path}/report"):
            logger.info("Using the saved index at %s", path)
        else:
            _build_index(vectors, path, k, max(degree, k), seed)
        return cls.load(vectors.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Read a saved index."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}")
                for name in ("members", "edges", "report")
            )
        )

    def neighbors(self, k: int) -> DataFrame:
        """Return ``k`` approximate neighbours per ``id``: ``hit_rank``, ``neighbor_id`` and cosine ``similarity``."""
        if k > (max_k := self.report.first()["k"]):
            raise ValueError(
                f"The index was built for at most {max_k} neighbours, not {k}."
            )
        # A row needs at most k duplicates of any vector, excluding itself.
        grouped_ids = top_k_per_group(self.members, ["node"], ["id"], k + 1).groupBy(
            F.col("node").alias("neighbor")
        )
        member_ids = store(grouped_ids.agg(collect_list("id").alias("ids")))
        top_edges = self.edges.filter(F.col("rank") <= k).select(
            "node", "neighbor", "similarity"
        )
        joined = salted_join(
            top_edges.union(member_ids.selectExpr("neighbor", "neighbor", "1D")),
            member_ids,
            ["neighbor"],
        )
        candidates = joined.selectExpr(
            "node", "array_repeat(-similarity, size(ids)) AS distances", "ids"
        )
        nearest = store(candidates.groupBy("node").agg(closest_found(k + 1)))
        return ranked_others(
            salted_join(self.members, nearest, ["node"]), k
        ).selectExpr(
            "id", "neighbor_rank AS hit_rank", "neighbor_id", "-distance AS similarity"
        )


def _find_top_similar(
    units: np.ndarray, n_new: int, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find each vector's top ``k`` neighbours above its threshold, among pairs involving one of the first ``n_new``."""
    similarity = np.full((len(units), len(units)), -np.inf, np.float32)
    similarity[:n_new] = units[:n_new] @ units.T
    similarity[n_new:, :n_new] = similarity[:n_new, n_new:].T
    np.fill_diagonal(similarity, -np.inf)
    top_idx = np.argsort(-similarity)[:, :k]
    row_idx, col_idx = np.nonzero(
        np.take_along_axis(similarity, top_idx, 1) > thresholds[:, None]
    )
    return (
        row_idx,
        top_idx[row_idx, col_idx],
        similarity[row_idx, top_idx[row_idx, col_idx]],
    )


def _generate_candidate_edges(
    hub_members: DataFrame, max_candidates: int, pairs_compared: Accumulator
) -> DataFrame:
    """Generate candidate edges within each ``hub`` from its members' ``unit`` vectors and ``floor`` thresholds."""

    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_old, nodes, thresholds, units = batch["guests"].flatten().flatten()
            is_old, nodes, thresholds, units = *map(
                to_numbers, (is_old, nodes, thresholds)
            ), from_bytes(units, np.float32)
            candidates = []
            for start, end in pairwise(
                np.cumsum([0, *to_numbers(batch["guests"].value_lengths())]).tolist()
            ):
                n_new = end - start - int(is_old[start:end].sum())
                src, dst, similarity = _find_top_similar(
                    units[start:end], n_new, thresholds[start:end], max_candidates
                )
                candidates.append((nodes[start + src], nodes[start + dst], similarity))
                pairs_compared.add(n_new * (end - start) - n_new * (n_new + 1) // 2)
            edges = pa.table(
                [np.concatenate(parts) for parts in zip(*candidates)],
                ["node", "neighbor", "similarity"],
            )
            deduplicated = edges.group_by(
                ["node", "neighbor"], use_threads=False
            ).aggregate([("similarity", "max")])
            yield from deduplicated.rename_columns(edges.column_names).to_batches()

    member = struct((~F.col("fresh")).alias("known"), "node", "floor", "unit")
    grouped = hub_members.repartition(shuffle_partitions(hub_members), "hub").groupBy(
        "hub"
    )
    hubs = grouped.agg(sort_array(collect_list(member)).alias("guests")).filter(
        "NOT guests[0].known"
    )
    return hubs.select("guests").mapInArrow(
        compare_members, "node long, neighbor long, similarity float"
    )


def _build_random_projection_hubs(
    nodes: DataFrame, n: int, degree: int, seed: int
) -> DataFrame:
    """Sort nodes by random-hyperplane hash and group consecutive nodes into buckets larger than ``degree``."""

    @arrow_udf("array<long>")
    def hash_vectors(packed: pa.Array) -> pa.Array:
        units = from_bytes(packed, np.float32)
        planes = np.random.default_rng(seed).normal(
            size=(units.shape[1], RANDOM_ORDERINGS * 64)
        )
        return from_matrix(
            np.packbits(units @ planes > 0, axis=1).view(">i8").astype(np.int64)
        )

    hashed = store(
        nodes.select(
            "node", posexplode_outer(hash_vectors("unit")).alias("order", "code")
        )
    )
    n_buckets = max(n // (degree + 1), 1)
    hub_expr = f"order * {n_buckets}L + least((place - 1) DIV {degree + 1}, {n_buckets - 1}) AS hub"
    ranked = row_numbers(hashed, ["order"], ["code", "node"], "place")
    return ranked.selectExpr(hub_expr, "node", "true AS fresh", "-2F AS floor").join(
        nodes, "node"
    )


def _build_neighbor_hubs(
    nodes: DataFrame, edges: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Build one hub per node, containing the node, its neighbours and up to ``degree`` sampled reverse neighbours."""
    reverse_edges = top_k_per_group(
        edges, ["neighbor"], [random_bits(seed, "pointing", "node", "neighbor")], degree
    )
    thresholds = edges.filter("is_last").selectExpr("node", "similarity AS floor")
    hub_members = (
        edges.selectExpr("node AS hub", "neighbor AS node", "fresh")
        .union(reverse_edges.select("neighbor", "node", "fresh"))
        .union(thresholds.selectExpr("node", "node", "false"))
        .groupBy("hub", "node")
        .agg(bool_or("fresh").alias("fresh"))
    )
    [hot_keys] = find_hot_keys(edges.selectExpr("neighbor AS node"), ["node"])
    return salted_join(
        hub_members, nodes.join(thresholds, "node"), ["node"], hot=hot_keys
    )


def _merge_top_edges(
    edges: DataFrame | None, candidates: DataFrame, degree: int
) -> DataFrame:
    """Merge existing and candidate edges, keeping the top ``degree`` per node. New edges are flagged ``fresh``."""
    combined = candidates.withColumn("fresh", lit(True))
    if edges is not None:
        combined = combined.union(edges.select(*candidates.columns, lit(False)))
    agg_exprs = (
        F.max("similarity").alias("similarity"),
        bool_and("fresh").alias("fresh"),
    )
    deduplicated = combined.groupBy("node", "neighbor").agg(*agg_exprs)
    top_edges = top_k_per_group(
        deduplicated, ["node"], [desc("similarity"), "neighbor"], degree
    )
    return store(
        top_edges.withColumn(
            "is_last", F.col("rank") == F.max("rank").over(Window.partitionBy("node"))
        )
    )


def _sample_eval_queries(nodes: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample up to ``MAX_EVAL_QUERIES`` nodes with their exact ``hits`` and minimum hit similarity (``needed``)."""

    @arrow_udf("array<float>")
    def unpack_vectors(packed: pa.Array) -> pa.Array:
        return from_matrix(from_bytes(packed, np.float32))

    sample_df = nodes.orderBy(random_bits(seed, "trial", "node"), "node").limit(
        MAX_EVAL_QUERIES
    )
    corpus, queries = (
        df.select("node", unpack_vectors("unit")).toDF("id", "vector")
        for df in (nodes, sample_df)
    )
    hits = cosine_search(corpus, queries, k + 1).groupBy(
        F.col("query_id").alias("node")
    )
    return store(
        hits.agg(
            expr("min(similarity) - 1e-6 AS needed"), collect_list("id").alias("hits")
        )
    )


def _init_edges_from_cells(
    nodes: DataFrame,
    n: int,
    eval_queries: DataFrame,
    k: int,
    seed: int,
    pairs_compared: Accumulator,
) -> DataFrame:
    """Generate initial candidate edges, probing enough cells to reach ``START_RECALL`` on ``eval_queries``."""
    # Small enough to broadcast: k pairs per evaluation query.
    pairs = eval_queries.selectExpr("node", "explode(hits) AS hit").filter(
        "hit <> node"
    )
    query_vectors = nodes.join(broadcast(pairs), "node").selectExpr(
        "unit AS query", "hit AS node"
    )
    vector_pairs = (
        nodes.join(broadcast(query_vectors), "node").select("query", "unit").toArrow()
    )
    centroids = fit_centroids(nodes, n, seed)
    n_probes = estimate_probe_count(
        centroids,
        *(from_bytes(col, np.float32) for col in vector_pairs.columns),
        START_RECALL,
    )
    logger.info("Each vector searches %d of %d cells", n_probes, len(centroids))
    return find_cell_candidates(nodes, centroids, n_probes, k, pairs_compared)


def _build_index(vectors: DataFrame, path: str, k: int, degree: int, seed: int) -> None:
    @arrow_udf("binary")
    def normalize_and_pack(raw_vectors: pa.Array) -> pa.Array:
        return to_bytes(unit_rows(raw_vectors).astype(np.float32))

    spark = vectors.sparkSession
    normalized = store(
        vectors.select(
            F.col("id").cast("long"), normalize_and_pack("vector").alias("unit")
        )
    )
    nodes = store(normalized.groupBy("unit").agg(F.min("id").alias("node")))
    save_table(
        salted_join(normalized, nodes, ["unit"]).select("id", "node"), f"{path}/members"
    )

    n = nodes.count()
    eval_queries = _sample_eval_queries(nodes, k, seed)
    pairs_compared = spark.sparkContext.accumulator(0)
    n_expected = min(n, MAX_EVAL_QUERIES) * min(k, n - 1)
    recall_threshold = TARGET_RECALL + 2 * math.sqrt(
        TARGET_RECALL * (1 - TARGET_RECALL) / MAX_EVAL_QUERIES
    )
    edges, recall, restart = None, 0.0, True
    for n_passes in range(1, MAX_PASSES + 1):
        if edges is None and n > RANDOM_START_VECTORS:
            candidates = _init_edges_from_cells(
                nodes, n, eval_queries, k, seed, pairs_compared
            )
        elif restart:
            candidates = _generate_candidate_edges(
                _build_random_projection_hubs(nodes, n, degree, seed + n_passes),
                degree,
                pairs_compared,
            )
        else:
            candidates = _generate_candidate_edges(
                _build_neighbor_hubs(nodes, edges, degree, seed + n_passes),
                CANDIDATES_PER_NODE,
                pairs_compared,
            )
        edges = _merge_top_edges(edges, candidates, degree)
        prev_recall = recall
        eval_edges = edges.join(broadcast(eval_queries), "node", "left")
        n_found, churn = eval_edges.selectExpr(
            f"count_if(rank <= {k} AND similarity >= needed)", "avg(int(fresh))"
        ).first()
        recall = n_found / n_expected if n_expected > 0 else 1.0
        logger.info(
            "Pass %d at degree %d has a recall of %.3f", n_passes, degree, recall
        )
        if recall >= recall_threshold:
            save_table(
                edges.selectExpr("node", "neighbor", "double(similarity)", "rank"),
                f"{path}/edges",
            )
            # Write the report last, since it marks the index as complete.
            report = create_local_dataframe(
                spark,
                [(k, n, degree, n_passes, pairs_compared.value, recall)],
                REPORT_SCHEMA,
            )
            save_table(report, f"{path}/report")
            return
        restart = (
            not restart
            and churn < LEAST_CHURN
            and recall - prev_recall < LEAST_PROGRESS * (1 - prev_recall)
        )
        degree = math.ceil(1.5 * degree) if restart else degree
    raise NotConverged(
        f"The graph has reached a recall of only {recall:.3f} in {MAX_PASSES} passes."
    )
