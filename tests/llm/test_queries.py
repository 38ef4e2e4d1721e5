"""Test the jobs end to end against Python references, including their configured parameters and derived columns."""

import hashlib
import math
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from foresift.llm import queries
from tests.llm.conftest import generate_text
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_rows_equal

PASSAGE = generate_text(99, 20, "de")
TEXTS = [
    None,
    "",
    *(
        f"{generate_text(n, 9 * n)} {PASSAGE * (n % 3)} {generate_text(n, n).upper()}"
        for n in range(20)
    ),
    generate_text(50, 999),
]


@pytest.fixture
def folder(tables_dir):
    return tables_dir(
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(TEXTS)],
        benchmark=[{"item_id": 5, "text": " ".join(PASSAGE.split()[1:-1])}],
        labels=[
            {"doc_id": n, "quality": int(PASSAGE not in TEXTS[n]), "toxic": 0}
            for n in range(2, 19)
        ],
    )


def test_base_scores(spark, folder):
    doc_tokens = [[*(text or "").encode().lower().split(), None] for text in TEXTS]
    held_out = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(TEXTS))]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out)
        if not is_held_out
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    expected = []
    for n, tokens in enumerate(doc_tokens):
        score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        expected.append(
            (
                n,
                held_out[n],
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                score,
            )
        )
    columns = [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    ]
    assert_rows_equal(queries.ppm_scores(spark, folder).select(columns), expected)


def test_token_checksums(spark, folder):
    ids_by_doc = [
        np.array([*ids, queries.END_ID], "<u4") for ids in reference_token_ids(TEXTS)
    ]
    expected = [
        (n, sum(map(len, ids_by_doc[:n])), len(ids), zlib.crc32(ids))
        for n, ids in enumerate(ids_by_doc)
    ]
    assert_rows_equal(queries.addressable_tokens(spark, folder), expected)


def test_padded_batches_round_trip_token_ids(spark, folder):
    reconstructed = [[] for _ in TEXTS]
    sequences = sorted(queries.length_bucket_batches(spark, folder).collect())
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u2").tolist()
        assert ids[row.n_tokens :] == [queries.END_ID] * (
            row.padded_length - row.n_tokens
        )
        reconstructed[row.doc_id] += ids[: row.n_tokens]
    assert reconstructed == [
        [*expected_ids, queries.END_ID] for expected_ids in reference_token_ids(TEXTS)
    ]
    assert len(sequences) > len(TEXTS) and any(
        row.n_tokens < row.padded_length for row in sequences
    )


def test_benchmark_leaks_and_quality_grades(spark, folder):
    has_passage = [PASSAGE in (text or "") for text in TEXTS]
    assert_rows_equal(
        queries.benchmark_leaks(spark, folder),
        [(n, 5, 1.0) for n in np.flatnonzero(has_passage)],
    )
    grades = dict(
        queries.quality_grades(spark, folder)
        .select("doc_id", "expected_grade")
        .collect()
    )
    assert len(grades) == len(TEXTS) and grades[20] > max(grades[19], grades[21])


def test_repeated_span_removal_counts_and_checksums(spark, folder):
    seen, expected = set(), []
    for n, text in enumerate((text or "").encode() for text in TEXTS):
        windows = [text[pos : pos + 50] for pos in range(len(text) - 49)]
        removed_mask = [
            any(window in seen for window in windows[max(pos - 49, 0) : pos + 1])
            for pos in range(len(text))
        ]
        remaining = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        n_spans = sum(removed for removed, _ in groupby(removed_mask))
        expected.append(
            (
                n,
                len(text),
                sum(removed_mask),
                n_spans,
                hashlib.sha256(remaining).hexdigest(),
            )
        )
        seen.update(windows)
    assert_rows_equal(queries.repeated_span_removal(spark, folder), expected)
