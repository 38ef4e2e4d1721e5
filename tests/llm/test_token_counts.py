"""Test that token counts for split and batched texts match the tokenizer libraries' counts for unsplit texts."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foresift.llm import queries
from foresift.llm.token_counts import TokenCounter, count_tokens
from foresift.llm.tokenizer import resolve_vocabulary_path
from tests.event_log import recorded
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, read_rows

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [*"a's.1É́Σ漢😀▁\xa0\x85　\n\t\x00    ", "the", "<|endoftext|>", "</s>"]


@cache
def plain_count(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=resolve_vocabulary_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@cache
def counter(name):
    return TokenCounter(
        Path(name).suffix,
        Path(resolve_vocabulary_path(name)).read_bytes(),
        batch_bytes=16,
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)))
def test_splitting_preserves_token_counts(name, texts):
    assert counter(name)(pa.array(texts, pa.string())).tolist() == list(
        map(plain_count(name), texts)
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_text_is_encoded_in_small_batches(name):
    token_counter = TokenCounter(
        Path(name).suffix,
        Path(resolve_vocabulary_path(name)).read_bytes(),
        batch_bytes=1000,
    )
    batch_sizes = []
    encode = token_counter._encode
    text = generate_text(1, 20_000, "el")
    token_counter._encode = lambda words: batch_sizes.append(
        len("".join(words).encode())
    ) or encode(words)
    assert token_counter(pa.array([text])).tolist() == [plain_count(name)(text)]
    assert max(batch_sizes) < 1100


def test_text_is_not_split_when_vocabulary_has_multiword_token():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["New York"])
    assert TokenCounter(".json", tokenizer.to_str().encode(), batch_bytes=4)(
        pa.array(["New York"])
    ).tolist() == [1]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_edge_cases_and_text_exactly_at_token_limit(corpus, name):
    rows = make_edge_case_rows()
    count = plain_count(name)
    limit = count(rows[3][1])
    expected = [
        (doc_id, len((text or "").encode()), count(text), count(text) > limit)
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(
        count_tokens(
            corpus(rows), resolve_vocabulary_path(name), limit, batch_bytes=5000
        ),
        expected,
    )


def test_query_counts_every_document_without_a_shuffle(spark, rough_dir):
    count = plain_count(queries.TOKENIZER)
    rows = read_rows(rough_dir, "documents")
    sizes = [
        (row["doc_id"], len((row["text"] or "").encode()), count(row["text"]))
        for row in rows
    ]
    with recorded(spark) as recording:
        assert_rows_equal(
            queries.token_counts(spark, rough_dir),
            [(*size, size[2] > 2048) for size in sizes],
        )
    assert recording.operators and not recording.shuffled_rows


def test_empty_table_and_unknown_format(corpus):
    assert (
        count_tokens(corpus([]), resolve_vocabulary_path(VOCABULARIES[0])).count() == 0
    )
    with pytest.raises(ValueError, match="vocabulary"):
        count_tokens(corpus([]), resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
