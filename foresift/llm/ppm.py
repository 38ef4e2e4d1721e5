"""A pretrained byte-level PPM model (Cleary and Witten, 1984) with its context trie stored as a distributed table.

An n-gram is a byte and the ``order`` bytes before it, packed into a long with the predicted byte least significant.
``BOUNDARY_BYTE``, which never occurs in UTF-8, pads the context at the start of a text and is predicted at its end.

Escapes follow method D: in a context seen ``total`` times with ``kinds`` distinct successors, a successor seen ``n``
times has probability (n - 1/2) / total. The model escapes to the next shorter context with probability
kinds / 2 / total, excluding the successors already ruled out.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    desc,
    expr,
    lag,
    map_from_entries,
    struct,
    try_element_at,
)

from foresift.llm.arrays import sliding_uint64, from_blobs, concat_ranges
from foresift.llm.words import Tokens
from foresift.operators.skew import salted_join
from foresift.sources.workspace import store

BOUNDARY_BYTE = 0xFF
ALPHABET_SIZE = 256
MAX_ORDER = 6


def byte_grams(texts: pa.Array, order: int) -> Tokens:
    """Extract the byte n-grams of each text: one per byte, plus one for the end marker."""
    data, offsets = from_blobs(texts)
    padded = np.insert(data, np.repeat(offsets, order + 1), BOUNDARY_BYTE)
    packed = (sliding_uint64(padded, ">") >> 8 * (7 - order)).view(np.int64)
    text_indices = np.arange(len(offsets))
    grams = packed[
        concat_ranges(
            (offsets + text_indices * (order + 1) + 1)[:-1], np.diff(offsets) + 1
        )
    ]
    return Tokens.of(pa.array(grams), offsets + text_indices)


def _explode_contexts(grams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per trie ``depth``. ``node`` is the context's bytes prefixed with a 1 bit."""
    return grams.selectExpr("*", f"explode(sequence(0, {order})) AS depth").selectExpr(
        "*",
        f"int(gram % {ALPHABET_SIZE}) AS symbol",
        "shiftleft(1L, 8 * depth) + shiftright(gram, 8) % shiftleft(1L, 8 * depth) AS node",
    )


def build_context_trie(grams: DataFrame, order: int) -> DataFrame:
    """Aggregate the training counts (``gram``, ``n_train``) into ``followers``, ``total`` and ``kinds`` per context.

    A context's successors are a subset of its parent's, so an escape excludes exactly those symbols. The parent's
    counts after exclusion are stored as ``total_left`` and ``kinds_left``. No row or group exceeds the alphabet size.
    """
    edges = _explode_contexts(grams.filter("n_train > 0"), order).groupBy(
        "depth", "node", "symbol"
    )
    counts_by_node = edges.agg(F.sum("n_train").alias("n")).groupBy("depth", "node")
    followers = map_from_entries(collect_list(struct("symbol", "n"))).alias("followers")
    nodes = store(
        counts_by_node.agg(
            followers, F.sum("n").alias("total"), count("*").alias("kinds")
        )
    )
    parent_expr = "IF(depth > 0, shiftleft(1L, 8 * depth - 8) + node % shiftleft(1L, 8 * depth - 8), NULL) AS parent"
    parents = nodes.selectExpr(
        "node AS parent", "struct(followers, total, kinds) AS above"
    )
    return (
        nodes.selectExpr("*", parent_expr)
        .join(parents, "parent", "left")
        .selectExpr(
            "node",
            "followers",
            "total",
            "kinds",
            "aggregate(map_keys(followers), above.total, (rest, symbol) -> rest - above.followers[symbol]) AS total_left",
            "above.kinds - kinds AS kinds_left",
        )
    )


def score_ngrams(grams: DataFrame, order: int) -> DataFrame:
    """Add ``score`` to each distinct ``gram``: the log10 probability of its last byte under the ``n_train`` counts.

    An n-gram seen in training is scored from its longest context. Unseen n-grams back off to shorter contexts until
    one contains their byte. If the root does not either, the fallback is uniform over all unseen bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
    trie = store(build_context_trie(grams, order))
    contexts = _explode_contexts(grams, order).filter(f"n_train = 0 OR depth = {order}")
    joined = salted_join(contexts, trie, ["node"], "left").withColumn(
        "seen", try_element_at("followers", "symbol")
    )
    backoff_window = Window.partitionBy("gram").orderBy(desc("depth"))
    backoff_steps = joined.withColumns(
        {
            "found_before": lag("seen").over(backoff_window).isNotNull(),
            "open_total": coalesce(lag("total_left").over(backoff_window), "total"),
            "open_kinds": coalesce(lag("kinds_left").over(backoff_window), "kinds"),
        }
    ).filter("NOT found_before")
    context_log_prob = "IF(open_kinds > 0, log10(coalesce(seen - 0.5D, open_kinds / 2) / open_total), 0)"
    fallback_log_prob = f"IF(depth = 0 AND seen IS NULL, -log10({ALPHABET_SIZE} - coalesce(kinds, 0)), 0)"
    return backoff_steps.groupBy(*grams.columns).agg(
        expr(f"sum({context_log_prob} + {fallback_log_prob}) AS score")
    )
