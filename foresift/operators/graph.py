"""Connected components, transitive closure and statistics for small graphs stored in a JSON column.

The iterative operators need a number of iterations logarithmic in the longest path, and materialize each iteration
to shared storage.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    format_string,
    lit,
    min_by,
    raise_error,
    when,
    xxhash64,
)

from foresift.functions.arrays import sorted_mode
from foresift.functions.json import parse_json_strict
from foresift.operators.batches import to_numbers
from foresift.operators.skew import salted_join
from foresift.sources.tables import require_columns
from foresift.sources.workspace import materialize, materialize_with_size_stats

EDGES_PER_CHUNK = 2_000_000


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-priority node in its connected component, using only the given edges."""
    endpoints = np.concatenate([to_numbers(edges["src"]), to_numbers(edges["dst"])])
    priorities = np.concatenate(
        [to_numbers(edges["src_priority"]), to_numbers(edges["dst_priority"])]
    )
    nodes, first_idx, inverse_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    order = np.argsort(priorities[first_idx], kind="stable")
    nodes = nodes[order]
    left, right = np.argsort(order)[inverse_idx].reshape(2, -1)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def _label_components(edges: DataFrame, level: int, chunk_size: int) -> DataFrame:
    """Label each node with a representative node of its component.

    Each task contracts the components within its partition. Nodes shared between tasks link their local roots, and
    those links form a much smaller graph for the next level. Random priorities make it shrink regardless of node IDs.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield _find_local_roots(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield _find_local_roots(pa.Table.from_batches(buffer))

    bidirectional = edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    ordered = bidirectional.repartitionByRange("src", "dst").sortWithinPartitions("src")
    prioritised = ordered.withColumns(
        {f"{name}_priority": xxhash64(name, lit(level)) for name in ("src", "dst")}
    )
    roots = prioritised.mapInArrow(contract_partition, "node long, root long").groupBy(
        "node"
    )
    representative = min_by("root", xxhash64("root", lit(level))).alias("component")
    labelled = materialize(
        roots.agg(representative, collect_set("root").alias("roots"))
    )
    root_edges = labelled.selectExpr(
        "component AS src", "explode(roots) AS dst"
    ).filter("src <> dst")
    if root_edges.isEmpty():
        return labelled.drop("roots")
    merged = _label_components(root_edges.distinct(), level + 1, chunk_size).toDF(
        "component", "merged"
    )
    relabelled = salted_join(labelled, merged, ["component"], "left")
    return materialize(
        relabelled.select("node", coalesce("merged", "component").alias("component"))
    )


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``, given integer ``src`` and ``dst`` columns."""
    valid_edges = edges.select(
        col("src").cast("long"), col("dst").cast("long")
    ).dropna()
    labelled = _label_components(valid_edges, 0, chunk_size)
    min_nodes = labelled.groupBy("component").agg(F.min("node").alias("smallest"))
    return salted_join(labelled, min_nodes, ["component"]).select(
        "node", col("smallest").alias("component")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each pair of distinct nodes with a path from ``src`` to ``dst``, and the minimum hop count as ``distance``.

    Each iteration doubles the search depth. Any longer shortest path starts with one of exactly the current depth, so
    only those are extended, and a chain produces each of its pairs once.
    """
    paths = materialize_with_size_stats(
        edges.filter("src <> dst")
        .select("src", "dst", lit(1).alias("distance"))
        .distinct()
    )
    depth = 1
    while True:
        frontier = paths.filter(col("distance") == depth).selectExpr(
            "src", "dst AS via"
        )
        if frontier.isEmpty():
            return paths
        suffixes = paths.selectExpr(
            "src AS via", "dst", f"distance + {depth} AS distance"
        )
        extended = salted_join(frontier, suffixes, ["via"]).filter("src <> dst")
        candidates = paths.unionByName(extended.drop("via"))
        paths = materialize_with_size_stats(
            candidates.groupBy("src", "dst").agg(F.min("distance").alias("distance"))
        )
        depth *= 2


def json_graph_statistics(
    df: DataFrame, graph_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Compute structural features of JSON graphs: ``{"edges": [[u, v], ...]}`` with an optional ``"vertices"`` list.

    Node IDs run from 0 to the largest ID referenced. A self-loop adds 2 to the degree. A malformed graph fails the job.
    """
    require_columns(df, [graph_col, *keep_cols], "The table of graphs")
    parsed = df.withColumn(
        "_graph",
        parse_json_strict(
            graph_col, "struct<edges: array<array<int>>, vertices: array<int>>"
        ),
    )
    is_valid = expr(
        "forall(_graph.edges, edge -> size(edge) = 2 AND get(edge, 0) >= 0 AND get(edge, 1) >= 0)"
    )
    error_message = format_string(
        f"Malformed graph in column {graph_col}: %s", col(graph_col)
    )
    edges = when(is_valid, col("_graph.edges")).otherwise(raise_error(error_message))
    graphs = parsed.select(
        *keep_cols, edges.alias("edges"), "_graph.vertices"
    ).selectExpr("*", "sort_array(flatten(edges)) AS ends")
    n_nodes = "greatest(array_max(ends), array_max(vertices), -1) + 1"
    return graphs.withColumn("busiest", sorted_mode("ends")).selectExpr(
        *keep_cols,
        f"{n_nodes} AS n_nodes",
        "bigint(size(edges)) AS n_edges",
        "bigint(size(filter(edges, edge -> edge[0] = edge[1]))) AS n_loops",
        "bigint(busiest.length) AS max_degree",
        f"{n_nodes} - size(array_distinct(ends)) AS n_isolated",
    )
