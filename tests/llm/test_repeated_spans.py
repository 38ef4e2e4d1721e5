"""Test the run-length index and repeated span removal against brute-force substring search."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm.documents import MAX_RANK
from foresift.llm.repeated_spans import remove_repeated_spans
from foresift.llm.run_length_index import RunLengthIndex
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

SECTION_ENTRIES_STRATEGY = st.lists(
    st.tuples(st.integers(0, 2), st.text("ab\x00é", max_size=25).map(str.encode)),
    min_size=1,
)


def build_run_length_index(entries):
    sections, strings = zip(*sorted(entries))
    return RunLengthIndex(pa.array(strings, pa.binary()), np.array(sections))


@settings(deadline=None, database=None, max_examples=300)
@given(SECTION_ENTRIES_STRATEGY, SECTION_ENTRIES_STRATEGY)
def test_matching_statistics_return_longest_match_within_section(entries, patterns):
    def longest_match_length(section, suffix):
        candidates = [
            string for entry_section, string in entries if entry_section == section
        ]
        return max(
            n
            for n in range(len(suffix) + 1)
            if not n or any(suffix[:n] in string for string in candidates)
        )

    patterns += [(section, string[1:] + b"a" + string) for section, string in entries]
    sections, strings = zip(*patterns)
    actual = build_run_length_index(entries).matching_statistics(
        pa.array(strings, pa.binary()), np.array(sections)
    )
    assert actual.tolist() == [
        longest_match_length(section, text[pos:])
        for section, text in patterns
        for pos in range(len(text))
    ]


def test_duplicate_texts_add_few_runs():
    text = generate_text(1, 100).encode()
    assert (
        build_run_length_index([(0, text)] * 50).n_runs
        <= build_run_length_index([(0, text)]).n_runs + 3
    )


def brute_force_remove_spans(rows, window):
    texts = [
        (MAX_RANK if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(texts):
        for pos in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[pos : pos + window], rank)
    for row, (rank, data) in zip(rows, texts):
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if min_rank_by_window[data[pos : pos + window]] < rank:
                removed_mask[pos : pos + window] = True
        yield row[0], len(data), sum(
            value for value, _ in groupby(removed_mask)
        ), np.frombuffer(data, "u1")[~removed_mask].tobytes()


def assert_matches_brute_force(docs, rows, window):
    actual = remove_repeated_spans(docs, window).selectExpr(
        "doc_id", "n_bytes", "size(removed)", "kept"
    )
    assert_rows_equal(actual, brute_force_remove_spans(rows, window))


@pytest.mark.parametrize("window", [16, 50])
def test_spliced_periodic_and_edge_case_texts_match_brute_force(corpus, window):
    rng = random.Random(window)
    source_texts = [
        generate_text(1, 80),
        generate_text(2, 60, "el"),
        "ab" * 150,
        "x" * 200,
    ]

    def sample_excerpt():
        text = rng.choice(source_texts)
        return text[rng.randrange(len(text)) :][
            : rng.choice([window - 1, window, window + 1, 3 * window])
        ]

    texts = [
        "".join(
            sample_excerpt() + generate_text(n, rng.randint(0, 2), "de")
            for _ in range(n % 5)
        )
        for n in range(200)
    ]
    rows = [
        *zip(rng.sample(range(1000), 220), texts + texts[:20]),
        (5, "short"),
        (6, "short"),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(corpus(rows), rows, window)


def test_splitting_skewed_anchor_preserves_exact_results(corpus):
    rng = random.Random(0)
    rows = [
        (n, f"{n % 23:02d}{'=' * 46}{rng.randrange(30):02d}{n}") for n in range(1500)
    ]
    assert_matches_brute_force(corpus(rows), rows, 50)


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Deliberately corrupted text.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "concat(repeat(string(X'FF'), 20), id) AS text"
    )
    assert_matches_brute_force(
        docs, [(n, "\ufffd" * 20 + str(n)) for n in range(2)], 50
    )


def test_empty_table(corpus):
    assert remove_repeated_spans(corpus([])).count() == 0
