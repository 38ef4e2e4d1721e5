"""Audit the vocabulary divergence between the sources of a corpus, per language.

A single ``bytes.translate`` lowercases a text and replaces its separators with spaces, ``bytes.split`` tokenizes it,
and a ``Counter`` counts the terms. Only nonzero counts become rows. Probabilities are fixed-point integers (billionths)
and the chi-square divergence uses integer arithmetic, so results do not depend on the aggregation order.

Sources are compared in tiles of a few dozen sources by a few thousand terms. Each tile computes its terms' delta from
a baseline in which neither source contains them, so terms absent from both sources need no work.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, row_number

from foresift.llm.tasks import chunks, partial_sum_by_key
from foresift.operators.ranking import top_k_per_group
from foresift.operators.skew import salted_join
from foresift.sources.workspace import store

GROUP = ["lang", "source"]
PROBABILITY_SCALE = 1_000_000_000
# Translation table: lowercases ASCII letters, maps other ASCII bytes to a space, and preserves non-ASCII bytes.
TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
SPLIT_BYTES = 1 << 20
TILE_SOURCES = 32
TILE_TERMS = 8192


def count_terms(text: bytes) -> Counter[bytes]:
    """Count the occurrences of each term in a UTF-8 text. Long texts are split in chunks to keep the lists short."""
    normalized = text.translate(TERM_BYTES)
    counts = Counter()
    start = 0
    while (end := normalized.find(b" ", start + SPLIT_BYTES)) >= 0:
        counts.update(normalized[start:end].split())
        start = end
    counts.update(normalized[start:].split())
    return counts


def _count_document_terms(docs: pa.RecordBatch) -> pa.Table:
    terms, counts, sizes = [], [], []
    for term_counts in map(count_terms, docs["text"].cast(pa.binary()).to_pylist()):
        terms += term_counts
        counts += term_counts.values()
        sizes.append(len(term_counts))
    doc_idx = np.repeat(np.arange(len(docs)), sizes)
    return pa.table(
        {
            **{name: docs[name].take(doc_idx) for name in GROUP},
            "term": pa.array(terms, pa.binary()).view(pa.string()),
            "n": pa.array(counts, pa.int64()),
            "n_docs": np.ones(len(terms), np.int64),
        }
    )


def _count_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each group's count ``n`` of its retained terms. ``stands_for`` flags one row per language and term."""
    partial_counts = docs.mapInArrow(
        lambda batches: partial_sum_by_key(
            map(_count_document_terms, chunks(batches)), [*GROUP, "term"]
        ),
        "lang string, source string, term string, n long, n_docs long",
    )
    # The aggregation and the window share one shuffle. Each window partition has one row per source.
    grouped = partial_counts.repartition("lang", "term").groupBy(*GROUP, "term")
    term_window = Window.partitionBy("lang", "term")
    term_stats = grouped.agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    ).withColumns(
        {
            "n_docs": F.sum("n_docs").over(term_window),
            "lang_n": F.sum("n").over(term_window),
            "stands_for": col("source") == F.min("source").over(term_window),
        }
    )
    return store(term_stats.filter(col("n_docs") >= min_documents).drop("n_docs"))


def _group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's ``total`` of retained terms and its language's ``lang_total``, ``n_terms`` and tiling."""
    sums = counts.groupBy(*GROUP).agg(
        F.sum("n").alias("total"), count_if("stands_for").alias("stood_for")
    )
    groups = docs.select(*GROUP).distinct().join(sums, GROUP, "left").fillna(0)
    lang_window = "OVER (PARTITION BY lang)"
    return store(
        groups.selectExpr(
            *GROUP,
            "total",
            f"sum(total) {lang_window} AS lang_total",
            f"sum(stood_for) {lang_window} AS n_terms",
            f"sum(stood_for) {lang_window} DIV {TILE_TERMS} + 1 AS n_shards",
            f"ceil(count(*) {lang_window} / {TILE_SOURCES}) AS n_sides",
        )
    )


def _smoothed_probability_sql(count: str, total: str) -> str:
    """Build SQL for a smoothed probability scaled by ``PROBABILITY_SCALE``, at least 1. Decimals prevent overflow."""
    return (
        f"1 + {PROBABILITY_SCALE}BD * ({count} + 1) DIV greatest({total} + n_terms, 1)"
    )


def _chi_square(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return (observed - expected) ** 2 // expected


def _tile_sums(tile: pa.Table) -> pa.Table:
    """Compute a tile's partial sum for each ordered pair of sources. Rows with a null term hold source metadata."""
    sources = tile.filter(tile["term"].is_null())
    entries = tile.filter(tile["term"].is_valid())
    names = sources["source"].combine_chunks()
    baselines = sources["p"].to_numpy()
    sides = sources["side"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(baselines[:, None], len(terms.dictionary), axis=1)
    probs[
        pc.index_in(entries["source"], names).to_numpy(), terms.indices.to_numpy()
    ] = entries["p"].to_numpy()

    # Shard 0 adds the baseline for every term of the language, and each shard subtracts it for its own terms.
    baseline_weight = (
        sources["n_terms"][0].as_py() * (sources["shard"][0].as_py() == 0)
        - probs.shape[1]
    )
    sums = np.array(
        [_chi_square(source_probs, probs).sum(axis=1) for source_probs in probs]
    )
    sums += baseline_weight * _chi_square(baselines[:, None], baselines)
    is_diagonal = sources["low"][0] == sources["high"][0]
    left, right = np.nonzero(
        ~np.eye(len(names), dtype=bool) if is_diagonal else sides[:, None] != sides
    )
    return (
        sources.select(GROUP)
        .take(left)
        .append_column("item", names.take(right))
        .append_column("value", pa.array(sums[left, right]))
    )


def _source_distances(probs: DataFrame, groups: DataFrame) -> DataFrame:
    common_cols = [*GROUP, "n_terms", "n_sides"]
    entries = probs.selectExpr(
        *common_cols, "term", "p", "pmod(xxhash64(term), n_shards) AS shard"
    )
    baselines = groups.selectExpr(
        *common_cols,
        "NULL",
        _smoothed_probability_sql("0", "total"),
        "explode(sequence(0, n_shards - 1))",
    )
    replicated = entries.union(baselines).selectExpr(
        "*",
        "pmod(xxhash64(source), n_sides) AS side",
        "explode(sequence(0, n_sides - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        "* EXCEPT (other, n_sides)",
        "least(side, other) AS low",
        "greatest(side, other) AS high",
    )
    partial_sums = tiles.groupBy("lang", "shard", "low", "high").applyInArrow(
        _tile_sums, "lang string, source string, item string, value long"
    )
    return partial_sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return two rankings of ``item`` and ``value`` per ``lang`` and ``source``, distinguished by ``part``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Each language retains the terms that
    occur in at least ``min_documents`` of its documents. A term's probability p in a group uses add-one smoothing and
    is expressed in billionths, rounded down, plus 1. Its divergence from a probability q is ``(p - q) ** 2 // q``.

    - ``pair``: every other source of the language, with the divergence summed over all retained terms (0 if none).
    - ``term``: the source's ``top_terms`` most overrepresented terms relative to the language.

    ``rank`` starts at 1 and orders by descending value, with ties broken by the byte order of the item. A null text,
    language or source is treated as an empty string, and sources without terms are still compared. Texts are never
    truncated. Every row counts as a document, including duplicates; ids and other columns are ignored. Empty input
    returns no rows.
    """
    sanitized = docs.selectExpr(
        *(
            f"make_valid_utf8(coalesce(string({name}), '')) AS {name}"
            for name in (*GROUP, "text")
        )
    )
    counts = _count_frequent_terms(sanitized, min_documents)
    groups = _group_totals(sanitized, counts)
    probs = salted_join(counts, groups, GROUP).selectExpr(
        "*",
        f"{_smoothed_probability_sql('n', 'total')} AS p",
        f"{_smoothed_probability_sql('lang_n', 'lang_total')} AS q",
    )
    order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*GROUP).orderBy(*order))
    pairs = _source_distances(probs, groups).withColumns(
        {"part": lit("pair"), "rank": rank}
    )
    overrepresented = probs.filter("p > q").selectExpr(
        *GROUP, "term AS item", "(p - q) * (p - q) DIV q AS value"
    )
    terms = top_k_per_group(overrepresented, GROUP, order, top_terms).withColumn(
        "part", lit("term")
    )
    return pairs.unionByName(terms).select(*GROUP, "part", "item", "value", "rank")
