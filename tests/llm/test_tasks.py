"""Test that the helpers that bound task memory preserve all data regardless of batch boundaries."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm import tasks
from foresift.llm.documents import WORD_PATTERN
from foresift.llm.words import shingle_hashes, split_words

ROWS = st.lists(
    st.tuples(st.integers(0, 8), st.text("ab", max_size=6)), min_size=1
).map(sorted)
TEXTS_STRATEGY = st.lists(st.text("aé \n\x0b\xa0", max_size=14))


def make_record_batches(rows, batch_rows):
    keys, texts = zip(*rows)
    return pa.table({"key": keys, "text": texts}).to_batches(batch_rows)


@settings(deadline=None, database=None)
@given(ROWS, st.integers(1, 5), st.integers(1, 20))
def test_groups_are_not_split_and_only_single_group_chunks_exceed_limit(
    rows, batch_rows, max_size
):
    chunks = [
        chunk.to_pydict()
        for chunk in tasks.chunk_by_group(
            make_record_batches(rows, batch_rows), ["key"], "text", max_size
        )
    ]
    assert [row for chunk in chunks for row in zip(*chunk.values())] == rows
    assert sum(len(set(chunk["key"])) for chunk in chunks) == len(dict(rows))
    assert all(
        len("".join(chunk["text"])) <= max_size or len(set(chunk["key"])) == 1
        for chunk in chunks
    )


@settings(deadline=None, database=None)
@given(ROWS, st.integers(1, 12))
def test_merged_partial_sums_match_totals(rows, limit):
    actual, expected = Counter(), Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tasks, "TALLY_ROWS", limit)
        for batch in tasks.partial_sum_by_key(
            map(pa.table, make_record_batches(rows, 3)), ["text"]
        ):
            actual.update({row["text"]: row["key"] for row in batch.to_pylist()})
    for key, text in rows:
        expected[text] += key
    assert actual == expected


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = shingle_hashes(split_words(pa.array(["skipped", *texts])[1:]), 3)
    doc_words = [re.findall(WORD_PATTERN, text) for text in texts]
    doc_shingles = [
        [tuple(words[pos : pos + 3]) for pos in range(max(len(words) - 2, bool(words)))]
        for words in doc_words
    ]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, doc_shingles))
    all_shingles = [shingle for shingles in doc_shingles for shingle in shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )
