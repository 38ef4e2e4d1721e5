"""Exact substring deduplication: remove long byte spans that occur in an earlier document, using run-length indexes.

An index of the whole corpus does not fit in one task, so the data is partitioned by content. A window's anchor is its
minimizer, the minimum hash of its shorter substrings, so equal windows have equal anchors. Consecutive windows with the
same anchor form a segment, and segments whose anchor occurs in multiple texts are shuffled by anchor. Each task indexes
the earlier segments of many anchors together, streams the later ones through the index, and marks positions where the
matching statistics reach the window length. Hashes are only used for partitioning; matches are exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from foresift.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    sliding_uint64,
    from_blobs,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    sums,
    to_blobs,
    to_lists,
)
from foresift.llm.documents import (
    IDENTITY_COLUMNS,
    distinct_texts,
    document_id,
    identity,
    sanitized_text,
)
from foresift.llm.run_length_index import RunLengthIndex
from foresift.llm.shared_fingerprints import (
    FINGERPRINT_ID_BITS,
    fingerprint_ids,
    find_shared_fingerprints,
)
from foresift.llm.tasks import chunks, chunk_by_group
from foresift.operators.skew import find_hot_keys
from foresift.sources.workspace import store

MIN_WINDOW_BYTES = 16
# Hashing makes about a dozen passes over the data, so chunks are sized to fit in the CPU cache.
CHUNK_BYTES = 1 << 15


def _anchor_bytes(window: int) -> int:
    """Return the anchor length in bytes, about half a window.

    Longer anchors match by chance less often, while shorter ones produce fewer segments.
    """
    return window // 16 * 8


def _window_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor (minimizer) of every full window in ``data``."""
    words = sliding_uint64(data)[:-8].copy()
    anchor_size = _anchor_bytes(window)
    hashes = np.zeros(len(data) - anchor_size + 1, np.uint64)
    for start in range(0, anchor_size, 8):
        hashes += words[start : start + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
    covered = 1
    while step := min(covered, window - anchor_size + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _split_by_anchor(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into segments and return their anchors, per-text offsets, starts in the text, and window counts."""
    data, offsets = from_blobs(texts)
    anchors = np.zeros(len(data) + 1, np.uint64)
    for start in range(0, len(data) - window + 1, CHUNK_BYTES):
        minimizers = _window_minimizers(
            data[start : start + CHUNK_BYTES + window - 1], window
        )
        anchors[start : start + len(minimizers)] = minimizers
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = changes(anchors)
    is_boundary[offsets], is_boundary[limits] = True, True
    bounds = np.flatnonzero(is_boundary)
    text_idx = owners(bounds.searchsorted(offsets))
    valid = np.flatnonzero(bounds[:-1] < limits[text_idx])
    starts = bounds[valid]
    return (
        mix64(anchors[starts]),
        starts.searchsorted(offsets),
        starts - offsets[text_idx[valid]],
        np.diff(bounds)[valid],
    )


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the texts that share an anchor, with the corresponding segments listed in ``pieces``.

    Segments overlap, so their bytes are extracted later.
    """

    def select_shared_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            anchors, offsets, starts, n_windows = _split_by_anchor(
                chunk["text"], window
            )
            shared_ids = pc.bit_wise_and(
                chunk["tokens"].flatten(), (1 << FINGERPRINT_ID_BITS) - 1
            )
            selected = np.flatnonzero(pc.is_in(fingerprint_ids(anchors), shared_ids))
            fields = [
                anchors.view(np.int64),
                starts.astype(np.int32),
                n_windows.astype(np.int32),
            ]
            segments = pa.StructArray.from_arrays(
                fields, ["anchor", "first", "n_windows"]
            ).take(selected)
            yield chunk.drop_columns("tokens").append_column(
                "pieces", to_lists(segments, selected.searchsorted(offsets))
            )

    bytes_per_anchor = (window - _anchor_bytes(window)) // 2
    shared = find_shared_fingerprints(
        texts,
        lambda batch: _split_by_anchor(batch, window)[:2],
        bytes_per_anchor,
        by_holders=False,
    )
    shared_anchors = store(
        shared.filter("size(tokens) > 0").select("text_no", "tokens")
    )
    schema = "text_no long, rank long, text string, pieces array<struct<anchor: long, first: int, n_windows: int>>"
    candidates = texts.select("text_no", "rank", "text").join(
        shared_anchors.hint("shuffle_hash"), "text_no"
    )
    return store(candidates.mapInArrow(select_shared_segments, schema), "zstd")


def _duplicate_window_mask(
    segments: pa.Array, group_offsets: np.ndarray, ranks: np.ndarray, window: int
) -> np.ndarray:
    """Return a per-byte mask marking the start of each window found in a lower-ranked segment of the same group.

    Segments must be sorted by rank within each group. The later half of each group is matched against the earlier half,
    then each half is split recursively in its own index section. Fully matched segments are skipped from then on.
    """
    offsets = from_blobs(segments)[1]
    encoded = segments.dictionary_encode()
    group_ids = owners(group_offsets)
    sizes = np.diff(offsets)
    codes = encoded.indices.to_numpy()
    dense_ranks = np.cumsum(changes(group_ids, ranks))
    dense_ranks -= dense_ranks[group_offsets[:-1]][group_ids]
    max_dense_ranks = dense_ranks[group_offsets[1:] - 1][group_ids]
    matched = np.zeros(offsets[-1], bool)
    is_active = np.ones(len(segments), bool)
    for level in reversed(range(int(dense_ranks.max()).bit_length())):
        half_ids = dense_ranks >> level
        keys = half_ids >> 1 << 32 | codes
        query_idx = np.flatnonzero(is_active & (half_ids & 1 == 1))
        index_keys = np.unique(
            keys[
                is_active & (half_ids & 1 == 0) & (half_ids < max_dense_ranks >> level)
            ]
        )
        if len(query_idx) and len(index_keys):
            index = RunLengthIndex(
                encoded.dictionary.take(index_keys & 0xFFFFFFFF), index_keys >> 32
            )
            query_keys, inverse = np.unique(keys[query_idx], return_inverse=True)
            patterns = encoded.dictionary.take(query_keys & 0xFFFFFFFF)
            is_match = index.matching_statistics(patterns, query_keys >> 32) >= window
            positions = concat_ranges(offsets[query_idx], sizes[query_idx])
            found = (
                matched[positions]
                | is_match[
                    concat_ranges(from_blobs(patterns)[1][inverse], sizes[query_idx])
                ]
            )
            matched[positions] = found
            is_active[query_idx] = (
                sums(found, lengths_to_offsets(sizes[query_idx]))
                <= sizes[query_idx] - window
            )
    return matched


def _search_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of matched windows, plus the unmatched spans of salted anchors.

    Unmatched spans include their bytes because they may still match in another salt bucket.
    """
    for chunk in chunk_by_group(batches, ["part", "anchor"], "piece"):
        # Different salt buckets of the same anchor must not share an index.
        salt_offsets = run_offsets(chunk["part"].to_numpy())
        for rows in (
            chunk[start:end] for start, end in zip(salt_offsets, salt_offsets[1:])
        ):
            data, offsets = from_blobs(rows["piece"])
            group_offsets = run_offsets(rows["anchor"].to_numpy())
            matched = _duplicate_window_mask(
                rows["piece"], group_offsets, rows["rank"].to_numpy(), window
            )
            salted_idx = np.flatnonzero(rows["is_split"])
            is_salted = np.zeros(len(data), bool)
            is_salted[
                concat_ranges(
                    offsets[salted_idx], np.diff(offsets)[salted_idx] - window + 1
                )
            ] = True
            for mask, is_resolved in ((matched, True), (is_salted & ~matched, False)):
                run_starts, run_ends = (
                    np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
                )
                segment_idx, lengths = (
                    offsets.searchsorted(run_starts, "right") - 1,
                    run_ends - run_starts + window - 1,
                )
                starts = (
                    rows["start"].to_numpy()[segment_idx]
                    + run_starts
                    - offsets[segment_idx]
                )
                if is_resolved:
                    span_bytes = pa.nulls(len(segment_idx), pa.binary())
                else:
                    span_bytes = to_blobs(
                        data[concat_ranges(run_starts, lengths)],
                        lengths_to_offsets(lengths),
                    )
                spans = {
                    "start": starts.astype(np.int32),
                    "end": (starts + lengths).astype(np.int32),
                }
                id_columns = {
                    name: rows[name].take(segment_idx) for name in ("text_no", "rank")
                }
                yield pa.record_batch({**id_columns, **spans, "doubtful": span_bytes})


def _search_segments(segments: DataFrame, window: int) -> DataFrame:
    partitioned = segments.repartition("anchor", "part").sortWithinPartitions(
        "part", "anchor", "rank"
    )
    schema = "text_no long, rank long, start int, end int, doubtful binary"
    return store(
        partitioned.mapInArrow(partial(_search_batches, window=window), schema)
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Find non-nested byte ranges (``text_no``, ``start``, ``end``) whose windows all occur in earlier texts."""
    shared = _find_shared_segments(texts, window)
    exploded = shared.selectExpr(
        "text_no", "rank", "binary(text) AS bytes", "pieces"
    ).selectExpr("*", "inline(pieces)")
    # Split long segments, since a single anchor can cover a very long run of periodic text.
    segments = exploded.selectExpr(
        "*",
        f"explode(sequence(first, first + n_windows - 1, {window // 2 + 8})) AS start",
    )
    length_expr = f"least({window // 2 + 8}, first + n_windows - start) + {window - 1}"
    [hot_keys] = find_hot_keys(segments.select("anchor"), ["anchor"])
    spans = _search_segments(
        segments.select(
            "text_no",
            "rank",
            "anchor",
            "start",
            expr(f"substring(bytes, start + 1, {length_expr}) AS piece"),
            pmod(xxhash64("text_no"), hot_keys.salts()).alias("part"),
            (hot_keys.salts() > 1).alias("is_split"),
        ),
        window,
    )
    if hot_keys.parts:
        # In each salt bucket of a hot anchor, only the earliest copy of a window is still unmatched. Compare these
        # across buckets in a second pass, keyed by a hash of the full window.
        unresolved = spans.filter("doubtful IS NOT NULL")
        positions = unresolved.selectExpr(
            "*", f"explode(sequence(0, end - start - {window})) AS at"
        )
        windows = positions.selectExpr(
            "text_no",
            "rank",
            "start + at AS start",
            f"substring(doubtful, at + 1, {window}) AS piece",
        )
        rekeyed = windows.selectExpr(
            "*", "xxhash64(piece) AS anchor", "0L AS part", "false AS is_split"
        )
        spans = spans.unionByName(_search_segments(rekeyed, window))
    return spans.filter("doubtful IS NULL").select("text_no", "start", "end")


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries. Repeats within a document or
    between rows with the same id are ignored. Returns each row's ``doc_id``, its UTF-8 length ``n_bytes``, the maximal
    ``removed`` ranges as ``start`` and ``end``, and the ``kept`` bytes, which may be cut inside a multi-byte character.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"The window must be at least {MIN_WINDOW_BYTES} bytes long.")
    texts = distinct_texts(docs)
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    merged = (
        _find_duplicate_spans(texts, window)
        .groupBy("text_no")
        .agg(spans)
        .selectExpr(
            "text_no",
            """zip_with(
            filter(spans, (span, at) -> at = 0 OR span.start > spans[at - 1].end),
            filter(spans, (span, at) -> at = size(spans) - 1 OR span.end < spans[at + 1].start),
            (opening, closing) -> named_struct('start', opening.start, 'end', closing.end)
        ) AS removed""",
        )
    )
    originals = texts.select("text_no", *IDENTITY_COLUMNS).join(
        merged, "text_no", "left"
    )
    removals = store(
        originals.selectExpr(*IDENTITY_COLUMNS, "coalesce(removed, array()) AS removed")
    )
    rows = docs.select(
        document_id(), *identity(), sanitized_text().cast("binary").alias("bytes")
    )
    # A row with no match in `removals` is an exact duplicate of an earlier text.
    full_span = f"filter(array(named_struct('start', 0, 'end', length(bytes))), span -> span.end >= {window})"
    gaps = """zip_with(
        array_prepend(removed.end, 0),
        array_append(removed.start, length(bytes)),
        (first, beyond) -> string(substring(bytes, first + 1, beyond - first))
    )"""
    return (
        rows.join(removals.hint("shuffle_hash"), IDENTITY_COLUMNS, "left")
        .withColumn("removed", coalesce("removed", expr(full_span)))
        .selectExpr(
            "doc_id",
            "bigint(length(bytes)) AS n_bytes",
            "removed",
            f"binary(array_join({gaps}, '')) AS kept",
        )
    )
