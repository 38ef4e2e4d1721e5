"""Find the fingerprints that each text shares with other texts.

A corpus has about one fingerprint per word, too many to shuffle as rows. They are shuffled as packed arrays instead:
each block of texts sends them to range-partitioned shards, which return only the shared ones to the block.

A shared fingerprint is returned as a token, with its document frequency in the high bits and its id in the low
``FINGERPRINT_ID_BITS``. Sorting tokens in ascending order therefore gives a global order from rare to frequent.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, pmod, xxhash64

from foresift.llm.arrays import (
    from_blobs,
    mix64,
    owners,
    concat_ranges,
    run_offsets,
    sorted_distinct,
    to_blobs,
    to_lists,
)
from foresift.llm.tasks import chunks
from foresift.operators.skew import min_hot_rows, shuffle_partitions

# A posting is a fingerprint whose lowest bits are replaced by its text's slot (index within the block).
SLOT_BITS = 9
SLOT_MASK = np.uint64((1 << SLOT_BITS) - 1)
FINGERPRINT_ID_BITS = 48
MAX_DOC_FREQUENCY = (1 << 63 - FINGERPRINT_ID_BITS) - 1
SHARD_POSTINGS = 1 << 20
MAX_FREQUENT_FINGERPRINTS = 1 << 20
# A fingerprint frequent enough to skew its shard is expected to occur in twice this many sampled texts.
SAMPLED_DOC_FREQUENCY = 8
_MESSAGE_SCHEMA = "shard long, block long, payload binary, slots binary"

# Maps texts to uniformly distributed 64-bit fingerprints and their per-text offsets.
FingerprintFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def fingerprint_ids(fingerprints: np.ndarray) -> np.ndarray:
    """Return the high bits of each fingerprint, which serve as its id in a token."""
    return (fingerprints >> 64 - FINGERPRINT_ID_BITS).view(np.int64)


def _iter_postings(
    batches: Iterator[pa.RecordBatch], fingerprint_fn: FingerprintFunction
) -> Iterator[tuple]:
    """Yield the block id, slots and sorted distinct postings for each chunk of texts within a block."""
    for batch in batches:
        block_ranges = pairwise(run_offsets(batch["text_no"].to_numpy() >> SLOT_BITS))
        for chunk in chunks(batch[start:end] for start, end in block_ranges):
            text_ids = chunk["text_no"].to_numpy()
            slots = text_ids.view(np.uint64) & SLOT_MASK
            hashes, offsets = fingerprint_fn(chunk["text"])
            yield text_ids[0] >> SLOT_BITS, slots, sorted_distinct(
                hashes & ~SLOT_MASK | slots.repeat(np.diff(offsets))
            )


def _find_frequent_fingerprints(
    texts: DataFrame, fingerprint_fn: FingerprintFunction, min_docs: int
) -> np.ndarray:
    """Sample for fingerprints that occur in about ``min_docs`` texts or more. Used only to distribute the work."""

    def extract_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *_, postings in _iter_postings(batches, fingerprint_fn):
            yield pa.record_batch(
                {"fingerprint": (postings & ~SLOT_MASK).view(np.int64)}
            )

    sample = texts.filter(
        pmod(xxhash64("digest"), lit(min_docs)) < 2 * SAMPLED_DOC_FREQUENCY
    ).select("text_no", "text")
    counts = (
        sample.mapInArrow(extract_fingerprints, "fingerprint long")
        .groupBy("fingerprint")
        .count()
    )
    frequent = (
        counts.filter(col("count") >= SAMPLED_DOC_FREQUENCY)
        .orderBy(desc("count"))
        .limit(MAX_FREQUENT_FINGERPRINTS)
    )
    return np.sort(frequent.toArrow()["fingerprint"].to_numpy().view(np.uint64))


def _build_messages(
    shards, blocks, payload: np.ndarray, offsets: np.ndarray, slots: np.ndarray | None
) -> pa.RecordBatch:
    packed_slots = (
        pa.nulls(len(shards), pa.binary())
        if slots is None
        else to_blobs(slots.astype(np.uint16), offsets)
    )
    columns = {
        "shard": shards,
        "block": blocks,
        "payload": to_blobs(payload, offsets),
        "slots": packed_slots,
    }
    return pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _resolve_shared_postings(parcels: pa.Table, by_holders: bool) -> pa.Table:
    """Convert a shard's shared postings to tokens and drop the rest. Messages that already hold tokens pass through."""
    shards = parcels["shard"].to_numpy()
    blocks = parcels["block"].to_numpy()
    if shards[0] < 0:
        return parcels
    postings, offsets = from_blobs(parcels["payload"], np.uint64)
    order = np.argsort(postings)
    runs = run_offsets(postings[order] >> SLOT_BITS)
    is_shared = np.diff(runs) > 1
    doc_freqs = np.diff(runs)[is_shared]
    shared_idx = order[concat_ranges(runs[:-1][is_shared], doc_freqs)]
    slots = postings[shared_idx] & SLOT_MASK
    run_starts = np.cumsum(doc_freqs) - doc_freqs
    if by_holders:
        text_ids = (
            blocks[owners(offsets)[shared_idx]].view(np.uint64) << SLOT_BITS | slots
        )
        ids = fingerprint_ids(np.add.reduceat(mix64(~text_ids), run_starts))
    else:
        ids = fingerprint_ids(postings[shared_idx[run_starts]])
    tokens = np.repeat(
        np.minimum(doc_freqs, MAX_DOC_FREQUENCY) << FINGERPRINT_ID_BITS | ids, doc_freqs
    )
    input_order = np.argsort(shared_idx)
    return pa.table(
        _build_messages(
            shards,
            blocks,
            tokens[input_order],
            shared_idx[input_order].searchsorted(offsets),
            slots[input_order],
        )
    )


def _group_tokens_by_text(parcels: pa.Table) -> pa.Table:
    """Group a block's tokens into one row per text. A text's smallest token has frequency 0 and stores its size."""
    tokens = from_blobs(parcels["payload"], np.int64)[0]
    slots = from_blobs(parcels["slots"], np.uint16)[0]
    order = np.argsort(tokens)
    order = order[np.argsort(slots[order], kind="stable")]
    tokens, slots = tokens[order], slots[order]
    text_offsets = run_offsets(slots)
    sizes = tokens[text_offsets[:-1]]
    run_starts = run_offsets(slots, tokens)[:-1]
    run_starts = run_starts[tokens[run_starts] >> FINGERPRINT_ID_BITS > 0]
    offsets = run_starts.searchsorted(text_offsets)
    positions = (sizes - text_offsets[1:])[owners(offsets)] + run_starts
    return pa.table(
        {
            "text_no": parcels["block"][0].as_py() << SLOT_BITS
            | slots[text_offsets[:-1]].astype(np.int64),
            "size": sizes,
            "tokens": to_lists(tokens[run_starts], offsets),
            "positions": to_lists(positions.astype(np.int32), offsets),
        }
    )


def find_shared_fingerprints(
    texts: DataFrame,
    fingerprint_fn: FingerprintFunction,
    bytes_per_fingerprint: int,
    by_holders: bool,
) -> DataFrame:
    """Return ``text_no``, ``size`` (distinct fingerprints) and sorted ``tokens`` per row of :func:`distinct_texts`.

    With ``by_holders``, fingerprints that occur in exactly the same texts are merged into one token. ``positions`` is
    the number of the text's fingerprints that precede each token, with unshared fingerprints ordered first.
    ``bytes_per_fingerprint`` estimates the amount of text per fingerprint and is used to size the shards. Very
    frequent fingerprints bypass the shards and sort last.
    """
    n_texts, n_bytes = texts.agg(count("*"), coalesce(F.sum("n_bytes"), lit(0))).first()
    n_shards = max(
        math.ceil(n_bytes / bytes_per_fingerprint / SHARD_POSTINGS),
        4 * shuffle_partitions(texts),
    )
    hot_threshold = max(
        min_hot_rows(texts),
        2 * n_bytes // bytes_per_fingerprint // MAX_FREQUENT_FINGERPRINTS,
    )
    frequent = (
        _find_frequent_fingerprints(texts, fingerprint_fn, hot_threshold)
        if n_texts > hot_threshold
        else np.zeros(0, np.uint64)
    )
    frequent_bc = texts.sparkSession.sparkContext.broadcast(frequent)

    def route_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, slots, postings in _iter_postings(batches, fingerprint_fn):
            sizes = np.bincount(
                (postings & SLOT_MASK).view(np.int64), minlength=1 << SLOT_BITS
            )[slots]
            starts = postings.searchsorted(frequent_bc.value)
            frequent_idx = concat_ranges(
                starts,
                postings.searchsorted(frequent_bc.value | SLOT_MASK, "right") - starts,
            )
            tokens = np.concatenate(
                [
                    sizes,
                    MAX_DOC_FREQUENCY << FINGERPRINT_ID_BITS
                    | fingerprint_ids(postings[frequent_idx]),
                ]
            )
            token_slots = np.concatenate([slots, postings[frequent_idx] & SLOT_MASK])
            yield _build_messages(
                [-1 - block], [block], tokens, np.array([0, len(tokens)]), token_slots
            )
            postings = np.delete(postings, frequent_idx)
            shards = ((postings >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
            offsets = run_offsets(shards)
            yield _build_messages(
                shards[offsets[:-1]],
                np.full(len(offsets) - 1, block),
                postings,
                offsets,
                None,
            )

    def resolve_shard(parcels: pa.Table) -> pa.Table:
        return _resolve_shared_postings(parcels, by_holders)

    resolved = (
        texts.select("text_no", "text")
        .mapInArrow(route_postings, _MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(resolve_shard, _MESSAGE_SCHEMA)
    )
    schema = "text_no long, size long, tokens array<long>, positions array<int>"
    return resolved.groupBy("block").applyInArrow(_group_tokens_by_text, schema)
