"""Near-duplicate document clustering using an exact Jaccard similarity join of word shingles over prefix trees.

Shingles are ordered from rare to common, so similar sets must share a token in their prefixes. The tree is therefore
partitioned into one subtree per prefix token, and each pair is assigned to the subtree of its first shared token. Large
subtrees are split into tiles. Edges are counted and merged in the task that finds them, so pairs are never materialised
as rows. Counting edges requires every tile of a subtree; clustering alone skips tiles within a connected component.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from foresift.llm.arrays import from_lists, run_offsets
from foresift.llm.documents import (
    IDENTITY_COLUMNS,
    MAX_RANK,
    WORD_PATTERN,
    wrap_documents,
    distinct_texts,
    document_id,
    identity,
)
from foresift.llm.prefix_tree import PrefixTree, TokenSet
from foresift.llm.shared_fingerprints import find_shared_fingerprints
from foresift.llm.tasks import chunk_by_group
from foresift.llm.words import shingle_hashes, split_words
from foresift.operators.graph import connected_components
from foresift.operators.skew import salted_join
from foresift.sources.workspace import store

BYTES_PER_WORD = 6
# Approximate maximum number of sets and tokens per bucket. A tile joins two buckets, one on each side.
TILE_SETS = 1024
TILE_TOKENS = 1 << 19
TILE_KEYS = ["subtree", "low", "high"]
HASH_BUCKET_SQL = "pmod(xxhash64(text_no), sides)"


def _join_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's matched texts, with their matching document count and component ``root`` within that tile."""
    for rows in chunk_by_group(batches, TILE_KEYS, "tokens", TILE_TOKENS):
        (tokens, offsets), (positions, _) = from_lists(rows["tokens"]), from_lists(
            rows["positions"]
        )
        text_ids, sizes, copies, sides, subtrees, lows, highs = (
            rows[name].to_numpy()
            for name in ("text_no", "size", "copies", "side", *TILE_KEYS)
        )
        next_positions = np.roll(positions, -1)
        next_positions[offsets[1:] - 1] = sizes
        weights = next_positions - positions
        sets = [
            TokenSet(size, tokens[a:b], weights[a:b])
            for size, (a, b) in zip(sizes, pairwise(offsets))
        ]
        roots = text_ids.copy()
        n_links = np.zeros(len(rows), np.int64)
        for start, end in pairwise(run_offsets(subtrees, lows, highs)):
            tile_rows, is_diagonal = np.arange(start, end), lows[start] == highs[start]
            build_rows, probe_rows = (
                tile_rows[sides[start:end] == side[start]] for side in (lows, highs)
            )
            if not len(build_rows):
                continue
            tree = PrefixTree([sets[row] for row in build_rows])
            probe_rows = build_rows[tree.order] if is_diagonal else probe_rows
            for index, matches in tree.join(
                [sets[row] for row in probe_rows], percent, subtrees[start], is_diagonal
            ):
                build_row = build_rows[index]
                matched_rows = probe_rows[matches]
                n_links[build_row] += copies[matched_rows].sum()
                n_links[matched_rows] += copies[build_row]
                roots_to_merge = np.append(roots[matched_rows], roots[build_row])
                tile_roots = roots[start:end]
                for root in set(
                    roots_to_merge[roots_to_merge > roots_to_merge.min()].tolist()
                ):
                    tile_roots[tile_roots == root] = roots_to_merge.min()
        matches = rows.select([*TILE_KEYS, "side", "text_no"]).append_column(
            "root", pa.array(roots)
        )
        yield matches.append_column("n_links", pa.array(n_links)).filter(n_links > 0)


def _run_tile_join(tiles: DataFrame, percent: int) -> DataFrame:
    schema = ", ".join(
        f"{name} long" for name in (*TILE_KEYS, "side", "text_no", "root", "n_links")
    )
    partitioned = tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS)
    return store(partitioned.mapInArrow(partial(_join_tiles, percent=percent), schema))


def _subtree_members(sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``text_no`` with every ``subtree`` where it may match and that subtree's bucket count, ``sides``."""
    # Prefix filter: a match may lack (100 - p)% of a set, or only (100 - p) / (100 + p) if it is at least as large.
    prefix_tokens = sets.selectExpr(
        "text_no",
        "size",
        "size(tokens) AS n_tokens",
        f"inline(filter(arrays_zip(tokens, positions), at -> 100L * at.positions <= {100 - percent} * size))",
    ).selectExpr(
        *("text_no", "n_tokens", "tokens AS subtree"),
        f"{100 + percent}L * positions <= {100 - percent} * size AS is_early",
    )
    n_buckets = expr(
        f"ceil(greatest(count(*) / {TILE_SETS}, sum(n_tokens) / {TILE_TOKENS})) AS sides"
    )
    subtrees = prefix_tokens.groupBy("subtree").agg(
        n_buckets, expr("count(*) > 1 AND bool_or(is_early) AS can_link")
    )
    members = salted_join(
        prefix_tokens, store(subtrees.filter("can_link").drop("can_link")), ["subtree"]
    )
    return members.select("text_no", "subtree", "sides")


def _find_edges(
    sets: DataFrame,
    members: DataFrame,
    percent: int,
    other_buckets_sql: str,
    bucket_sql: str = HASH_BUCKET_SQL,
) -> DataFrame:
    """Join the tiles that pair each member's bucket, ``bucket_sql``, with every bucket in ``other_buckets_sql``."""
    tiles = (
        members.selectExpr("*", f"{bucket_sql} AS side")
        .selectExpr("*", f"explode({other_buckets_sql}) AS other")
        .selectExpr(
            "text_no",
            "subtree",
            "side",
            "least(side, other) AS low",
            "greatest(side, other) AS high",
        )
    )
    # Near-duplicates co-occur in many subtrees but are assigned to few. A first pass over just the prefixes ending at
    # the subtree's token finds the sets with a candidate match there, and only those are sent to the tile in full.
    prefixes = tiles.join(sets.select("text_no", "tokens"), "text_no").selectExpr(
        *tiles.columns,
        "slice(tokens, 1, array_position(tokens, subtree)) AS tokens",
        "array_repeat(0, int(array_position(tokens, subtree))) AS positions",
        "1L AS size",
        "1L AS copies",
    )
    candidates = _run_tile_join(prefixes, 100).select(tiles.columns)
    return _run_tile_join(
        candidates.join(sets.drop(*IDENTITY_COLUMNS), "text_no"), percent
    )


def _components(links: DataFrame) -> DataFrame:
    edges = (
        links.selectExpr("text_no AS src", "root AS dst")
        .filter("src <> dst")
        .distinct()
    )
    return connected_components(edges).toDF("text_no", "component")


def _find_spanning_edges(
    sets: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Find enough edges to recover every connected component.

    Each bucket is first joined only with itself and bucket 0. After that, only the texts outside a subtree's largest
    component need comparing with all others, so a cluster of near-duplicates takes linear time regardless of its size.
    """
    links = _find_edges(
        sets, members, percent, "IF(side = 0, sequence(0, sides - 1), array(0, side))"
    )
    large_subtree_members = store(members.filter("sides > 2"))
    if large_subtree_members.isEmpty():
        return links
    labelled = store(large_subtree_members.join(_components(links), "text_no", "left"))
    component_sizes = labelled.groupBy(
        "subtree", "sides", coalesce("component", "text_no").alias("component")
    ).count()
    largest_components = component_sizes.groupBy("subtree").agg(
        max_by("component", "count").alias("largest"),
        expr("ceil(max(sides) * (1 - max(count) / sum(count))) AS stray_sides"),
    )
    second_pass_members = salted_join(
        labelled, store(largest_components.filter("stray_sides > 0")), ["subtree"]
    )
    bucket_sql = f"IF(coalesce(component, text_no) = largest, stray_sides + {HASH_BUCKET_SQL}, pmod(xxhash64(text_no), stray_sides))"
    other_buckets_sql = (
        "sequence(0, stray_sides - 1 + IF(side < stray_sides, sides, 0))"
    )
    return links.union(
        _find_edges(sets, second_pass_members, percent, other_buckets_sql, bucket_sql)
    )


def _cluster_texts(
    docs: DataFrame, shingle_words: int, percent: int, count_links: bool
) -> DataFrame:
    """Return each distinct text's identity, ``size``, cluster representative (``leader``) and ``n_links`` found."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity is a percentage above 0."
        )

    def hash_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return shingle_hashes(split_words(pc.ascii_lower(texts)), shingle_words)

    texts = distinct_texts(docs)
    shared_shingles = find_shared_fingerprints(
        texts, hash_shingles, BYTES_PER_WORD, by_holders=True
    )
    can_link = expr(f"100L * get(positions, 0) <= {100 - percent} * size")
    pruned = shared_shingles.withColumns(
        {name: when(can_link, col(name)) for name in ("tokens", "positions")}
    )
    sets = store(
        pruned.join(texts.select("text_no", "copies", *IDENTITY_COLUMNS), "text_no")
    )

    members = _subtree_members(sets, percent)
    if count_links:
        links = _find_edges(sets, members, percent, "sequence(0, sides - 1)")
    else:
        links = _find_spanning_edges(sets, members, percent)
    degrees = links.groupBy("text_no").agg(F.sum("n_links").alias("n_links"))
    text_metadata = sets.drop("tokens", "positions")
    linked = store(
        _components(links).join(degrees, "text_no").join(text_metadata, "text_no")
    )
    representatives = store(
        linked.groupBy("component").agg(
            F.min(struct(*IDENTITY_COLUMNS)).alias("leader")
        )
    )
    assignments = salted_join(linked, representatives, ["component"]).select(
        "text_no", "n_links", "leader"
    )
    return text_metadata.join(assignments, "text_no", "left").selectExpr(
        *IDENTITY_COLUMNS,
        "size",
        "IF(size = 0, 0, copies - 1 + coalesce(n_links, 0)) AS n_links",
        "coalesce(leader, struct(rank, digest)) AS leader",
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its cluster) and ``n_links``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct shingles of
    ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two rows are linked when their
    Jaccard similarity is at least ``percent`` percent. Repeated rows are linked like any other duplicates, and a text
    without words is never linked. Shingles are compared by hash, with a collision probability of 1 in 2 ** 48 per pair.

    Counting links is quadratic in the number of distinct near-duplicates of a text. With ``count_links=False``,
    ``n_links`` is omitted and such a cluster takes linear time.
    """
    clusters = store(
        _cluster_texts(docs, shingle_words, percent, count_links).drop("rank")
    )
    rows = store(docs.select(document_id(), *identity()))
    return salted_join(rows, clusters, ["digest"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        f"IF(size = 0 OR leader.rank = {MAX_RANK}, doc_id, leader.rank) AS component_id",
        *(["n_links"] if count_links else []),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id row of each :func:`cluster_near_duplicates` cluster, plus all documents without words."""
    clusters = _cluster_texts(docs, shingle_words, percent, count_links=False)
    representatives = store(
        clusters.filter("leader = struct(rank, digest)").select(
            *IDENTITY_COLUMNS, lit(True).alias("leads")
        )
    )
    rows = wrap_documents(docs).join(
        representatives.hint("shuffle_hash"), IDENTITY_COLUMNS, "left"
    )
    retained = rows.filter(
        col("leads") | ~coalesce(col("doc.text").rlike(WORD_PATTERN), lit(False))
    )
    return retained.dropDuplicates(IDENTITY_COLUMNS).select("doc.*")
