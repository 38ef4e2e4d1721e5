"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it. As in LSH
Ensemble (Zhu, Nargesian, Pu and Miller, 2016), sets are therefore partitioned by size, and each partition converts the
containment threshold to a Jaccard threshold that determines the number of hashes. Each partition is compared with
document windows of twice its maximum item size and 50% overlap, so a copied item always fits in one window. A single
MinHash collision produces a candidate, which is then verified against the words of the whole document. An item shorter
than a shingle is treated as one shingle, and its hash is matched against all document n-grams of the same length.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    concat,
    explode,
    expr,
    monotonically_increasing_id,
)

from foresift.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_lists,
)
from foresift.llm.documents import (
    IDENTITY_COLUMNS,
    wrap_documents,
    document_id,
    identity,
    sanitized_text,
)
from foresift.llm.tasks import chunks, cache_per_worker
from foresift.llm.words import Tokens, shingle_hashes, unicode_words
from foresift.operators.skew import salted_join
from foresift.sources.workspace import store

# The Bloom filter of item keys only prunes windows before the join. Saturation just lets more false positives through.
FILTER_BITS = range(12, 27)
FILTER_SLOTS_PER_KEY = 128
FILTER_PROBES = 5
# Every hash function scans all of a chunk's shingles, so they should fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def _words(texts: pa.Array) -> Tokens:
    return unicode_words(pc.utf8_lower(texts))


def _tokenize(texts: pa.Array) -> pa.Array:
    words = _words(texts)
    return to_lists(words.vocabulary.take(words.codes), words.offsets)


def _shingles(size: int) -> Column:
    ngrams_sql = f"transform(sequence(1, size(words) - {size - 1}), at -> concat_ws(' ', slice(words, at, {size})))"
    return expr(
        f"IF(size(words) < {size}, array(concat_ws(' ', words)), array_distinct({ngrams_sql})) AS shingles"
    )


def _permutations(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _minhash_keys(minima: np.ndarray, capacity: int) -> np.ndarray:
    return (minima + np.uint64(capacity)) * GOLDEN_RATIO_64


def required_num_hashes(
    min_size: int, capacity: int, threshold: float, miss_rate: float
) -> int:
    """Return the hash count that caps false negatives at ``miss_rate`` for items of at least ``min_size`` shingles."""
    overlap = threshold * min_size
    jaccard = overlap / (2 * capacity + min_size - overlap)
    return math.ceil(math.log(miss_rate) / math.log1p(-jaccard))


def _window_keys(
    shingles: np.ndarray, offsets: np.ndarray, hashes: Mapping[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's text index and MinHash keys per size partition. Larger blocks reuse smaller ones' minima."""
    minima, block_size = None, 1
    for capacity, n_hashes in sorted(hashes.items()):
        step = capacity // block_size
        n_blocks = -(-np.diff(offsets) // step)
        text_idx = owners(lengths_to_offsets(n_blocks))
        members = (
            offsets[text_idx]
            + concat_ranges(0, n_blocks) * step
            + np.arange(step)[:, None]
        )
        members = np.minimum(members, offsets[text_idx + 1] - 1)
        if minima is None:
            blocks = shingles[members]
            minima = np.stack(
                [
                    (blocks * factor).min(axis=0)
                    for factor in _permutations(max(hashes.values()))
                ],
                axis=1,
            )
        else:
            minima = (
                np.minimum.reduceat(minima, members[0])
                if step > 2
                else np.minimum(*minima[members])
            )
        offsets = lengths_to_offsets(n_blocks)
        block_size = capacity
        next_block = np.minimum(np.arange(len(text_idx)) + 1, offsets[text_idx + 1] - 1)
        yield text_idx, _minhash_keys(
            np.minimum(minima[:, :n_hashes], minima[next_block, :n_hashes]), capacity
        )


@dataclass(frozen=True)
class _KeyFilter:
    bits: int
    slots: np.ndarray

    @classmethod
    def unpack(cls, bits: int, numbers: np.ndarray, words: np.ndarray) -> "_KeyFilter":
        packed = np.zeros(1 << bits - 6, "<i8")
        packed[numbers] = words
        return cls(
            bits, np.unpackbits(packed.view(np.uint8), bitorder="little").view(bool)
        )

    @staticmethod
    def gather(keys: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
        """Aggregate keys into :meth:`unpack` arguments. Collects at most 2 ** 20 bitmap words for any key count."""
        bits = min(
            max((keys.count() * FILTER_SLOTS_PER_KEY).bit_length() - 1, FILTER_BITS[0]),
            FILTER_BITS[-1],
        )

        def hash_to_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probes = batch["key"].to_numpy().view(np.uint64)
                for _ in range(FILTER_PROBES):
                    yield pa.record_batch(
                        {"slot": (probes >> 64 - bits).astype(np.int32)}
                    )
                    probes = mix64(probes)

        grouped = keys.mapInArrow(hash_to_slots, "slot int").groupBy(
            expr("slot DIV 64")
        )
        bitmap_words = grouped.agg(expr("bit_or(shiftleft(1L, slot % 64))")).toArrow()
        return bits, *(column.to_numpy() for column in bitmap_words.columns)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the positions of the keys that pass the Bloom filter, including any false positives."""
        positions = np.flatnonzero(self.slots[(keys >> 64 - self.bits).view(np.int64)])
        probes = keys[positions]
        for _ in range(1, FILTER_PROBES):
            probes = mix64(probes)
            is_set = self.slots[(probes >> 64 - self.bits).view(np.int64)]
            positions = positions[is_set]
            probes = probes[is_set]
        return positions


def _partition_items(items: DataFrame, size: int) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk.append_column("words", _tokenize(chunk["text"]))
            for chunk in chunks(batches)
        )

    deduped = items.select(col("item_id").cast("long"), sanitized_text()).distinct()
    shingled = deduped.mapInArrow(
        tokenize_batches, "item_id long, text string, words array<string>"
    ).select("*", _shingles(size))
    return store(
        shingled.filter(F.size("words") > 0).selectExpr(
            "monotonically_increasing_id() AS item_no",
            "item_id",
            "text",
            "shingles AS item_shingles",
            f"least(size(words), {size}) AS run",
            "shiftleft(1, length(bin(size(shingles) - 1))) AS capacity",
        )
    )


def _item_keys(items: DataFrame, size: int, hashes: Mapping[int, int]) -> DataFrame:
    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            is_short = pc.less(chunk["run"], size)
            short_items = chunk.filter(is_short)
            regular_items = chunk.filter(pc.invert(is_short))
            for n_words in pc.unique(short_items["run"]).to_pylist():
                rows = short_items.filter(pc.equal(short_items["run"], n_words))
                keys, _ = shingle_hashes(_words(rows["text"]), n_words)
                yield pa.record_batch(
                    {"item_no": rows["item_no"], "key": keys.view(np.int64)}
                )
            for capacity in pc.unique(regular_items["capacity"]).to_pylist():
                rows = regular_items.filter(
                    pc.equal(regular_items["capacity"], capacity)
                )
                shingles, offsets = shingle_hashes(_words(rows["text"]), size)
                for factor in _permutations(hashes[capacity]):
                    keys = _minhash_keys(
                        np.minimum.reduceat(shingles * factor, offsets[:-1]), capacity
                    )
                    yield pa.record_batch(
                        {"item_no": rows["item_no"], "key": keys.view(np.int64)}
                    )

    return store(
        items.select("item_no", "text", "run", "capacity").mapInArrow(
            hash_items, "item_no long, key long"
        )
    )


def _prefilter_documents(
    docs: DataFrame,
    item_keys: DataFrame,
    size: int,
    hashes: Mapping[int, int],
    short_lengths: Sequence[int],
) -> DataFrame:
    """Keep documents whose window or short n-gram ``keys`` pass the Bloom filter. The rest are never shuffled."""
    bloom_filter = cache_per_worker(
        docs.sparkSession,
        _KeyFilter.unpack,
        *_KeyFilter.gather(item_keys.select("key")),
    )

    def generate_keys(words: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield from _window_keys(*shingle_hashes(words, size), hashes)
        for n_words in short_lengths:
            keys, offsets = shingle_hashes(words, n_words)
            yield owners(offsets), keys[:, None]

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=CHUNK_BYTES):
            hits = [np.zeros((0, 2), np.int64)]
            for text_idx, keys in generate_keys(_words(chunk["text"])):
                passed = bloom_filter().passing(keys.ravel())
                hits.append(
                    np.stack(
                        [
                            text_idx[passed // keys.shape[1]],
                            keys.ravel()[passed].view(np.int64),
                        ],
                        axis=1,
                    )
                )
            text_idx, keys = np.unique(np.concatenate(hits), axis=0).T
            row_idx, counts = np.unique(text_idx, return_counts=True)
            rows = chunk.take(row_idx).append_column(
                "keys", to_lists(keys.copy(), lengths_to_offsets(counts))
            )
            yield rows.append_column("words", _tokenize(rows["text"]))

    schema = "doc_id long, text string, keys array<long>, words array<string>"
    candidates = docs.select(document_id(), sanitized_text()).mapInArrow(
        filter_batches, schema
    )
    return store(
        candidates.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            *identity(),
            "keys",
            "words",
        )
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, size: int, threshold: float, miss_rate: float
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold must be in (0, 1] and the miss rate in (0, 1).")
    items = _partition_items(items, size)
    groups = (
        items.groupBy("run", "capacity").agg(F.min(F.size("item_shingles"))).collect()
    )
    partitions = [
        (capacity, min_size)
        for n_words, capacity, min_size in groups
        if n_words == size
    ]
    hashes = {
        capacity: required_num_hashes(min_size, capacity, threshold, miss_rate)
        for capacity, min_size in partitions
    }
    item_keys = _item_keys(items, size, hashes)
    short_lengths = [n_words for n_words, _, _ in groups if n_words < size]
    candidate_docs = _prefilter_documents(docs, item_keys, size, hashes, short_lengths)

    doc_keys = candidate_docs.select("row", explode("keys").alias("key"))
    candidate_pairs = store(
        salted_join(doc_keys, item_keys, ["key"]).select("row", "item_no").distinct()
    )
    pairs = salted_join(
        candidate_pairs,
        items.select("item_no", "item_id", "item_shingles"),
        ["item_no"],
    )
    containment = F.size(array_intersect("shingles", "item_shingles")) / F.size(
        "item_shingles"
    )
    shingles = concat(*map(_shingles, [size, *short_lengths])).alias("shingles")
    joined = pairs.join(
        candidate_docs.select("row", "doc_id", *IDENTITY_COLUMNS, shingles), "row"
    )
    return joined.withColumn("containment", containment).filter(
        col("containment") >= threshold
    )


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each benchmark item (``item_id``, ``text``) in a document.

    Containment is the exact fraction of the item's distinct shingles present in the document, and must reach
    ``threshold``. Case, whitespace and punctuation are ignored in all scripts, and in scripts without spaces each
    character is a word. The false negative rate is at most ``miss_rate`` for an item copied contiguously, and somewhat
    higher for one scattered across a document. An item with fewer than ``shingle_words`` words matches wherever all of
    them appear consecutively, and one without words never matches. Duplicate rows in either input produce a single
    output row. The benchmark may be of any size.
    """
    matches = _find_matches(docs, items, shingle_words, threshold, miss_rate)
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def remove_contaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_benchmark_items` finds no match."""
    contaminated = store(
        _find_matches(docs, items, shingle_words, threshold, miss_rate)
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
    return (
        wrap_documents(docs)
        .join(contaminated, IDENTITY_COLUMNS, "left_anti")
        .select("doc.*")
    )
