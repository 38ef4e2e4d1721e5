"""Test token chunking against tokenizing the full joined text, and overlapping chunking against a Python reference."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from foresift.functions.text import SPACES
from foresift.operators.chunking import DEFAULT_SEPARATORS, overlapping_chunks
from foresift.operators.token_chunks import token_chunks
from foresift.plans.corpus.documents import knowledge_base_chunks, token_budget_chunks
from tests.support import assert_rows_equal, read_rows

BYTE_LEVEL, WORD_LEVEL = (
    f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    for name in ("byte_bpe_50k", "word_bpe_49k")
)
BYTE_RANKS = BYTE_LEVEL.removesuffix(".json") + ".tiktoken"
FRAGMENTS = [
    "the",
    "'s",
    "é",
    "漢字",
    "😀",
    ".",
    " ",
    " ",
    "\n",
    "\n\n",
    "\xa0",
    "\x1f",
    "x" * 9,
    "<|endoftext|>",
]


def make_edge_case_texts(n, max_fragments):
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, max_fragments])))
        for _ in range(n)
    ]


def reference_token_chunks(rows, budget, overlap=0, vocabulary=BYTE_LEVEL):
    tokenizer = Tokenizer.from_file(vocabulary)
    groups = defaultdict(list)
    tokenizer.encode_special_tokens = True
    for _, group, text in sorted(rows):
        groups[group] += [] if text is None else [text]
    for group, texts in groups.items():
        joined = " ".join(texts)
        ends = [end for _, end in tokenizer.encode(joined).offsets]
        boundaries = [0, *ends[:-1], *[len(joined)] * budget]
        for index, start in enumerate(
            range(0, max(len(ends) - overlap, bool(joined)), budget - overlap)
        ):
            yield group, index, min(budget, len(ends) - start), joined[
                boundaries[start] : boundaries[start + budget]
            ]


@pytest.mark.parametrize(
    "budget, overlap, vocabulary",
    [(5, 0, BYTE_LEVEL), (7, 5, BYTE_LEVEL), (3, 0, WORD_LEVEL)],
)
def test_token_chunks_match_tokenization_of_joined_text(
    table, budget, overlap, vocabulary
):
    rows = [
        (n, "hot" if n % 2 else [None, f"g{n % 60}"][n > 9], text)
        for n, text in enumerate(make_edge_case_texts(300, 12))
    ]
    rows += [
        (300, "hot", None),
        (301, "empty", ""),
        (302, "blank", ""),
        (303, "blank", ""),
        (304, "none", None),
    ]
    documents = table(rows, "id int, `text kind` string, body string")
    chunks = token_chunks(
        documents, "body", "text kind", "id", vocabulary, budget, overlap
    ).collect()
    assert_rows_equal(chunks, reference_token_chunks(rows, budget, overlap, vocabulary))
    assert max(chunk.n_tokens for chunk in chunks) == budget
    if not overlap:
        reconstructed = "".join(
            chunk.chunk_text
            for chunk in sorted(row for row in chunks if row[0] == "hot")
        )
        assert reconstructed == " ".join(
            text for _, group, text in rows[:300] if group == "hot"
        )


def test_tiktoken_and_json_vocabularies_produce_same_chunks(table):
    rows = [
        (n, f"g{n % 3}", text)
        for n, text in enumerate([*make_edge_case_texts(200, 12), None])
    ]
    chunks = token_chunks(
        table(rows, "id int, kind string, body string"),
        "body",
        "kind",
        "id",
        BYTE_RANKS,
        5,
        2,
    )
    assert_rows_equal(chunks, reference_token_chunks(rows, 5, 2))


def test_rejects_unsupported_split_pattern_and_vocabulary_format(table):
    documents = table([], "id int, text string")
    with pytest.raises(ValueError, match="new token"):
        token_chunks(documents, "text", "id", "id", BYTE_RANKS, 5, split=r"(?s).{1,3}")
    with pytest.raises(ValueError, match="pieces.model"):
        token_chunks(documents, "text", "id", "id", "pieces.model", 5)


def test_multibyte_character_is_assigned_to_chunk_of_first_byte(spark, tables_dir):
    data_dir = tables_dir(documents=[{"doc_id": 7, "text": "a😀b"}])
    expected = [(7, index, 1, text) for index, text in enumerate(["a", "😀", "", "b"])]
    assert_rows_equal(
        token_budget_chunks(spark, data_dir, budget=1, group="doc_id"), expected
    )


def test_token_budget_chunks_groups_by_source(spark, rough_dir):
    rows = [
        (row["doc_id"], row["source"] or "", row["text"])
        for row in read_rows(rough_dir, "documents")
    ]
    assert_rows_equal(
        token_budget_chunks(spark, rough_dir, budget=2000),
        reference_token_chunks(rows, 2000),
    )


def test_rejects_tokenizer_that_adds_prefix_space(table, tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/other.json")
    with pytest.raises(ValueError, match="new token"):
        token_chunks(
            table([], "id int, text string"),
            "text",
            "id",
            "id",
            f"{tmp_path}/other.json",
            5,
        )


def reference_chunks(text, size, overlap, separators):
    sep = next((separator for separator in separators if separator in text), None)
    pieces = (
        [sep * bool(i) + part for i, part in enumerate(text.split(sep))]
        if sep
        else list(text)
    )
    chunks, current = [], []
    for piece in pieces:
        if sep and len(piece) >= size:
            chunks += [
                "".join(current),
                *reference_chunks(
                    piece, size, overlap, separators[separators.index(sep) + 1 :]
                ),
            ]
            current = []
            continue
        if len("".join(current) + piece) > size:
            chunks.append("".join(current))
            while len("".join(current)) > min(overlap, size - len(piece)):
                current.pop(0)
        current.append(piece)
    return [
        chunk.strip(SPACES)
        for chunk in [*chunks, "".join(current)]
        if chunk.strip(SPACES)
    ]


@pytest.mark.parametrize(
    "size, overlap, separators",
    [(20, 10, DEFAULT_SEPARATORS), (8, 8, ["xx", "."]), (1, 0, [])],
)
def test_overlapping_chunks_match_reference(table, size, overlap, separators):
    rows = list(enumerate([*make_edge_case_texts(200, 40), None]))
    actual = overlapping_chunks(
        table(rows, "id int, text string"), "text", size, overlap, separators
    )
    doc_chunks = (
        (n, reference_chunks(text or "", size, overlap, separators)) for n, text in rows
    )
    assert_rows_equal(
        actual, [(n, *chunk) for n, chunks in doc_chunks for chunk in enumerate(chunks)]
    )


def test_knowledge_base_chunks_from_table_and_text_files(spark, rough_dir, tmp_path):
    rows = read_rows(rough_dir, "documents")
    doc_chunks = (
        (row, reference_chunks(row["text"] or "", 2000, 1000, DEFAULT_SEPARATORS))
        for row in rows
    )
    expected = [
        (row["doc_id"], i, row["source"], chunk)
        for row, chunks in doc_chunks
        for i, chunk in enumerate(chunks)
    ]
    knowledge_base_chunks(spark, rough_dir, str(tmp_path))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/knowledge_base"), expected)
    (tmp_path / "note.md").write_text("aa bb cc dd\n\nee")
    chunks = knowledge_base_chunks(
        spark, str(tmp_path), size=8, overlap=3, text_files="*.md"
    ).drop("doc_id")
    assert_rows_equal(
        chunks,
        [(0, "note.md", "aa bb cc"), (1, "note.md", "cc dd"), (2, "note.md", "ee")],
    )
