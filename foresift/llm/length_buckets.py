"""Length-bucketed training batches that minimise padding for a given number of buckets."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from foresift.functions import constant
from foresift.llm.arrays import lengths_to_offsets, to_blobs
from foresift.llm.documents import document_id, sanitized_text
from foresift.llm.tasks import chunks
from foresift.llm.tokenizer import broadcast_encoder
from foresift.operators.skew import shuffle_partitions
from foresift.sources.workspace import store


def token_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row. The count includes one end token."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": encoder().lengths(chunk["text"]) + 1,
                }
            )

    return docs.select(document_id(), sanitized_text()).mapInArrow(
        count_tokens, "doc_id long, n_tokens long"
    )


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return the columns of :func:`token_lengths` plus the token ``ids``.

    The ids are packed as little-endian uint16 if every possible id fits, otherwise as uint32.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = (
            "<u2" if max(encoder().vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
        )
        for chunk in chunks(batches):
            ids, offsets = encoder().ids(chunk["text"])
            lengths = np.diff(offsets) + 1
            packed_ids = to_blobs(
                np.insert(ids, offsets[1:], end_id).astype(dtype),
                lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_tokens": lengths, "ids": packed_ids}
            )

    return docs.select(document_id(), sanitized_text()).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary"
    )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket boundaries that minimise the total number of padding tokens.

    Uses divide-and-conquer dynamic programming over the distinct lengths. The optimal start of the last bucket is
    non-decreasing in its end, so each additional bucket costs O(n log n). Ties go to the earliest split point.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = np.cumsum([histogram.get(length, 0) for length in lengths.tolist()])
    costs = lengths * cum_counts
    split_table = [np.zeros(len(lengths), int)]
    for _ in range(1, min(n_buckets, len(histogram))):
        next_costs = np.zeros_like(costs)
        splits = np.zeros(len(lengths), int)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low < high:
                end = (low + high) // 2
                starts = slice(min_start, min(max_start + 1, end))
                candidate_costs = costs[starts] + lengths[end] * (
                    cum_counts[end] - cum_counts[starts]
                )
                next_costs[end], splits[end] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                stack += [
                    (low, end, min_start, splits[end]),
                    (end + 1, high, splits[end], max_start),
                ]
        costs = next_costs
        split_table.append(splits)
    boundaries, end = [], len(histogram)
    while end:
        boundaries.append(int(lengths[end]))
        end = split_table.pop()[end]
    return boundaries[::-1]


def _assign_shuffled_positions(sequences: DataFrame) -> DataFrame:
    """Add ``place``, each sequence's zero-based position in its bucket by ``draw``, shuffling the tokens only once.

    ``draw`` is a uniform hash, so its leading bits split a bucket into evenly sized ranges (``lot``). The cumulative
    row counts give each range's starting offset.
    """
    ranged = sequences.withColumn(
        "lot", shiftright("draw", 64 - (4 * shuffle_partitions(sequences)).bit_length())
    )
    offset_expr = "sum(count) OVER (PARTITION BY bucket ORDER BY lot) - count AS before"
    offsets = (
        ranged.groupBy("bucket", "lot").count().selectExpr("bucket", "lot", offset_expr)
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "lot").orderBy("draw", *sequences.columns)
    )
    # The offsets are small enough to broadcast: each bucket has at most eight ranges per shuffle partition.
    return ranged.join(broadcast(offsets), ["bucket", "lot"]).withColumn(
        "place", col("before") + row_number - 1
    )


def assign_bucketed_batches(
    lengths: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of the documents in ``lengths`` (``doc_id``, ``n_tokens``) to batches, one row per sequence.

    Each document is split into sequences of ``max_length`` plus a remainder, each covering ``n_tokens`` tokens from
    ``token_start``. A sequence goes to the ``bucket`` with the smallest ``padded_length`` that fits it. Within a
    bucket, sequences are shuffled by ``seed`` and assigned a ``batch_id`` and ``slot`` in order. A batch holds as many
    padded sequences as fit in ``batch_tokens``; only a bucket's last batch may be partial. Duplicate rows and rows
    with a null id are included, and rows without tokens produce no sequence. Only the length histogram, at most
    ``max_length`` rows, is collected to the driver.

    If the input comes from :func:`token_ids`, each sequence also has its ``ids``, padded with the end token id.
    Stacking a batch's ``ids`` in slot order gives the model's input matrix.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "Packing needs at least one bucket, and batches that hold a sequence of max_length."
        )
    starts = sequence(lit(0), col("n_tokens").cast("long") - 1, lit(max_length))
    token_cols = [name for name in lengths.columns if name == "ids"]
    exploded = lengths.filter("n_tokens > 0").select(
        document_id(), explode(starts).alias("token_start"), "n_tokens", *token_cols
    )
    id_bytes = "int(length(ids) DIV n_tokens)"
    token_exprs = [
        f"substr(ids, token_start * {id_bytes} + 1, {max_length} * {id_bytes}) AS ids",
        f"substr(ids, -{id_bytes}) AS pad",
    ]
    columns = [
        "doc_id",
        "token_start",
        f"least(n_tokens - token_start, {max_length}) AS n_tokens",
    ]
    sequences = store(
        exploded.selectExpr(*columns, *(token_exprs if token_cols else [])), "zstd"
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())

    boundaries = np.array(optimal_boundaries(histogram, n_buckets), np.int64)
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        np.array(list(histogram.values()), np.int64),
    )
    batch_offsets = constant(
        lengths_to_offsets(-(-bucket_sizes // (batch_tokens // boundaries))).tolist(),
        "array<long>",
    )
    padded_lengths = constant(boundaries.tolist(), "array<long>")

    bucketed = sequences.withColumns(
        {
            "bucket": size(
                F.filter(padded_lengths, lambda length: length < col("n_tokens"))
            ),
            "draw": xxhash64(lit(seed), "doc_id", "token_start"),
        }
    )
    return (
        _assign_shuffled_positions(bucketed)
        .withColumns(
            {
                "padded_length": padded_lengths[col("bucket")],
                "first_batch": batch_offsets[col("bucket")],
            }
        )
        .selectExpr(
            *("doc_id", "token_start", "n_tokens", "bucket", "padded_length"),
            f"first_batch + place DIV ({batch_tokens} DIV padded_length) AS batch_id",
            f"place % ({batch_tokens} DIV padded_length) AS slot",
            *(
                ["rpad(ids, padded_length * length(pad), pad) AS ids"]
                if token_cols
                else []
            ),
        )
    )
