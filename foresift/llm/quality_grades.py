"""An ordinal quality classifier trained on graded ratings: one weight per hashed text feature, and ordered thresholds.

Features are binary. Each indicates that a word (lowercased, with surrounding punctuation stripped) or a stem occurs at
least 1, 2, 4, ... times, or that a word shape accounts for at least a given fraction of the words. Ratings and training
use whole texts. Scoring takes the minimum over a text's sliding windows, so that good text cannot mask a bad passage.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, xxhash64

from foresift.llm.arrays import (
    changes,
    from_blobs,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    sorted_distinct,
    sums,
    to_blobs,
)
from foresift.llm.documents import document_id, sanitized_text
from foresift.llm.ordinal_regression import fit_cumulative_link, sigmoid
from foresift.llm.tasks import chunks
from foresift.llm.words import Tokens, hash_strings, split_words
from foresift.sources.workspace import store

FEATURE_BITS = 22
STEM_CHARS = 5
WINDOW_WORDS = 400
SHAPE_SHARES = (1 / 32, 1 / 8, 1 / 4)


def _char_class(byte: int) -> int:
    """Map uppercase to ``A``, digits to ``0``, and lowercase or non-ASCII to ``a``. Other bytes are unchanged."""
    char = chr(byte)
    if char.islower() or not char.isascii():
        return ord("a")
    return ord("A" if char.isupper() else "0" if char.isdigit() else char)


def _word_shapes(words: Tokens) -> np.ndarray:
    """Encode the character classes of each word's last two bytes, and whether it repeats the previous word."""
    data, offsets = from_blobs(words.vocabulary)
    char_classes = np.array([_char_class(byte) for byte in range(256)])
    suffixes = (
        char_classes[data[np.maximum(offsets[1:] - 2, offsets[:-1])]] << 8
        | char_classes[data[offsets[1:] - 1]]
    )
    return suffixes[words.codes] << 1 | changes(owners(words.offsets), words.codes)


def _sliding_windows(words: Tokens) -> tuple[Tokens, np.ndarray]:
    """Return sliding windows with 50% overlap, and their offsets by text.

    Every text has at least one window, and its last window is aligned with the end of the text.
    """
    lengths = np.diff(words.offsets)
    stride = WINDOW_WORDS // 2
    max_starts = np.maximum(lengths - WINDOW_WORDS, 0)
    offsets = lengths_to_offsets(-(-max_starts // stride) + 1)
    text_indices = owners(offsets)
    starts = words.offsets[text_indices] + np.minimum(
        concat_ranges(0, np.diff(offsets)) * stride, max_starts[text_indices]
    )
    sizes = np.minimum(lengths, WINDOW_WORDS)[text_indices]
    return (
        Tokens(
            words.codes[concat_ranges(starts, sizes)],
            words.vocabulary,
            lengths_to_offsets(sizes),
        ),
        offsets,
    )


def extract_text_features(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature ids of each word sequence, and their offsets."""

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes.view(np.uint64)) >> 64 - FEATURE_BITS).view(np.int64)

    row_bits = owners(words.offsets) << FEATURE_BITS
    mask = (1 << FEATURE_BITS) - 1
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    stems = pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS)
    feature_groups = [
        (to_feature_ids(hash_strings(normalized))[words.codes], ()),
        (to_feature_ids(~hash_strings(stems))[words.codes], ()),
        (_word_shapes(words), SHAPE_SHARES),
    ]
    entries = []
    for term_ids, fractions in feature_groups:
        keys, counts = np.unique(row_bits | term_ids, return_counts=True)
        powers_of_two = 1 << np.arange(int(counts.max(initial=0)).bit_length())
        min_counts = [
            fraction * np.diff(words.offsets)[keys >> FEATURE_BITS]
            for fraction in fractions
        ] or powers_of_two
        for level, min_count in enumerate(min_counts):
            frequent_keys = keys[counts >= min_count]
            entries.append(
                frequent_keys & ~mask
                | to_feature_ids(frequent_keys & mask | level << FEATURE_BITS)
            )
    entries = sorted_distinct(np.concatenate(entries))
    return (entries & mask).astype(np.int32), np.searchsorted(
        entries, np.arange(len(words.offsets)) << FEATURE_BITS
    )


@dataclass(frozen=True)
class GradeModel:
    """A fitted model: ascending ``grades``, ``thresholds`` between them, and ``weights`` of selected ``features``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.8
    ) -> DataFrame:
        """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row, without a shuffle.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if it is at least ``min_probability``.
        An empty text has no features and is scored from the thresholds alone. A model trained without ratings returns
        null scores and keeps every row.
        """
        texts = docs.select(document_id(), sanitized_text())
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )
        grades, thresholds = self.grades, self.thresholds

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = np.zeros(1 << FEATURE_BITS)
            np.put(weights, *broadcast_weights.value)
            for chunk in chunks(batches):
                windows, text_offsets = _sliding_windows(split_words(chunk["text"]))
                features, offsets = extract_text_features(windows)
                min_scores = np.minimum.reduceat(
                    sums(weights[features], offsets), text_offsets[:-1]
                )
                tail_probs = sigmoid(
                    min_scores[:, None] - [-np.inf, *thresholds, np.inf]
                )
                columns = [
                    chunk["doc_id"],
                    -np.diff(tail_probs) @ grades,
                    tail_probs[:, grades.searchsorted(min_grade)],
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "expected_grade", "tail_probability"]
                )

        if len(grades):
            scored = texts.mapInArrow(
                predict, "doc_id long, expected_grade double, tail_probability double"
            )
        else:
            scored = texts.selectExpr(
                "doc_id",
                "double(NULL) AS expected_grade",
                "double(NULL) AS tail_probability",
            )
        return scored.withColumn(
            "kept", coalesce(col("tail_probability") >= min_probability, lit(True))
        )


def _sample_examples(
    docs: DataFrame, ratings: DataFrame, max_examples: int, max_entries: int, seed: int
) -> pa.Table:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            features = to_blobs(*extract_text_features(split_words(chunk["text"])))
            yield chunk.select(["draw", "grade"]).append_column("features", features)

    valid_ratings = (
        ratings.select(document_id(), col("grade").cast("double")).dropna().distinct()
    )
    matched = valid_ratings.join(docs.select(document_id()).distinct(), "doc_id")
    sampled = (
        matched.withColumn("draw", xxhash64(lit(seed), "doc_id", "grade"))
        .orderBy("draw")
        .limit(max_examples)
    )
    texts = docs.select(document_id(), sanitized_text()).join(
        broadcast(sampled), "doc_id"
    )
    featurized = store(
        texts.mapInArrow(
            featurize, "draw long, grade double, features binary"
        ).distinct()
    )
    sizes = featurized.groupBy("draw").agg(
        F.sum(length("features") / 4 + 1).alias("entries")
    )
    # The unpartitioned window is safe because sizes has at most max_examples rows.
    running_total = F.sum("entries").over(Window.orderBy("draw"))
    within_budget = sizes.withColumn("fits", running_total <= max_entries).filter(
        "fits"
    )
    examples = featurized.join(broadcast(within_budget), "draw", "left_semi").toArrow()
    return examples.sort_by([("draw", "ascending"), ("features", "ascending")])


def _feature_association_stats(
    features: np.ndarray, offsets: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the observed feature ids, their counts, and their G-test statistics for independence from the grade."""
    feature_ids, occurrences = np.unique(features, return_counts=True)
    entry_grades = np.repeat(grades.astype(np.int32), np.diff(offsets))
    base_rates = occurrences / len(grades)
    statistic = np.zeros(len(feature_ids))
    for grade, n_examples in enumerate(np.bincount(grades)):
        counts = np.bincount(
            features[entry_grades == grade], minlength=1 << FEATURE_BITS
        )[feature_ids]
        for observed, expected in (
            (counts, n_examples * base_rates),
            (n_examples - counts, n_examples * (1 - base_rates)),
        ):
            statistic += (
                2
                * observed
                * np.log(
                    np.divide(
                        observed,
                        expected,
                        out=np.ones(len(observed)),
                        where=observed > 0,
                    )
                )
            )
    return feature_ids, occurrences, statistic


def train_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 8_000_000,
    seed: int = 0,
) -> GradeModel:
    """Fit the model to ``ratings`` (``doc_id``, ``grade``). Grades take a few numeric values, and higher is better.

    Training uses a sample, determined by ``seed``, of at most ``max_examples`` ratings whose full texts have at most
    ``max_entries`` features in total. Ratings with a null or no matching document are dropped, duplicate rows count
    once, and conflicting ratings of a document are all kept. To limit overfitting to noise, a feature is selected only
    if it is individually associated with the grade. Its prior scale is its G-test statistic per occurrence, so more
    informative features are regularized less.
    """
    examples = _sample_examples(docs, ratings, max_examples, max_entries, seed)
    grade_values, grades = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grade_values) < 2:
        return GradeModel(grade_values, np.zeros(0), np.zeros(0, np.int32), np.zeros(0))
    features, offsets = from_blobs(examples["features"], np.int32)
    feature_ids, occurrences, statistic = _feature_association_stats(
        features, offsets, grades
    )
    is_selected = statistic > (len(grade_values) - 1) * np.log(len(grades)) / 2
    selected_ids = feature_ids[is_selected]
    entry_indices = np.flatnonzero(np.isin(features, selected_ids))
    weights, thresholds = fit_cumulative_link(
        selected_ids.searchsorted(features[entry_indices]),
        entry_indices.searchsorted(offsets),
        grades,
        (statistic / occurrences)[is_selected],
    )
    return GradeModel(grade_values, thresholds, selected_ids, weights)
