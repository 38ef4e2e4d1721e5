"""Tests for text chunking, extraction and assembly. All sample text is synthetic."""

import json
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from foresift.operators.chunking import (
    split_fixed_chunks,
    natural_chunks,
    overlapping_chunks,
)
from foresift.plans.corpus.conversations import (
    assemble_pages,
    json_from_text,
    support_threads,
)
from foresift.plans.corpus.documents import (
    corpus_char_budget,
    document_chunks,
    extract_live_blog_articles,
    recursive_chunks,
)
from foresift.sources.files import write_csv
from foresift.sources.locations import Location
from foresift.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, read_rows

RNG = random.Random(0)
TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x" * 700,
    *("".join(RNG.choices("ab😀é  \n\r", k=n)) for n in (1, 9, 10, 11, 14, 900)),
]


def reference_pack_chunks(text, max_chars):
    segments = re.findall(r"[^\n]*\n|[^\n]+", text)
    segments = [
        part
        for segment in segments
        for part in (
            re.findall("[^ ]* |[^ ]+", segment)
            if len(segment) > max_chars
            else [segment]
        )
    ]
    chunks = []
    for part in (
        segment[offset : offset + max_chars]
        for segment in segments
        for offset in range(0, len(segment), max_chars)
    ):
        if chunks and len(chunks[-1] + part) <= max_chars:
            chunks[-1] += part
        else:
            chunks.append(part)
    return chunks


def test_recursive_chunks_match_greedy_packing_reference(spark, rough_dir, table):
    documents = [
        (row["doc_id"], row["text"] or "") for row in read_rows(rough_dir, "documents")
    ]
    expected = [
        (doc_id, *chunk)
        for doc_id, text in documents
        for chunk in enumerate(reference_pack_chunks(text, 256))
    ]
    assert_rows_equal(recursive_chunks(spark, rough_dir), expected)
    expected = [
        (doc_id, *chunk)
        for doc_id, text in enumerate(TEXTS)
        for chunk in enumerate(reference_pack_chunks(text or "", 4))
    ]
    assert_rows_equal(
        natural_chunks(table(enumerate(TEXTS), "id int, text string"), "text", 4),
        expected,
    )


@pytest.mark.parametrize(
    "chunker, sizes", [(natural_chunks, [256]), (overlapping_chunks, [256, 0])]
)
def test_chunking_peak_memory_is_below_twice_input_size(
    table, monkeypatch, chunker, sizes
):
    original_arrow_udf = arrow_udf
    captured_funcs = []
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: captured_funcs.append(func)
        or original_arrow_udf(return_type)(func),
    )
    chunker(table([], "text string"), "text", *sizes)
    texts = pa.array(["😀" + "a line of some forty characters or so\n" * 50] * 500)
    tracemalloc.start()
    try:
        assert len(captured_funcs[0](texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 2 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_text_within_size_limit_yields_single_chunk(table):
    documents = table(
        enumerate([None, "", " ", "a 😀b", "a 😀bc"]), "id int, text string"
    )
    assert_rows_equal(
        natural_chunks(documents, "text", 4),
        [(2, 0, " "), (3, 0, "a 😀b"), (4, 0, "a "), (4, 1, "😀bc")],
    )


@pytest.mark.parametrize("size, overlap", [(10, 6), (3, 0), (1, 0)])
def test_fixed_chunking_emits_no_redundant_trailing_chunks(table, size, overlap):
    expected = [
        (doc_id, chunk_index, text[start : start + size], start)
        for doc_id, text in enumerate(TEXTS)
        for chunk_index, start in enumerate(range(0, len(text or ""), size - overlap))
        if start == 0 or start + overlap < len(text)
    ]
    assert_rows_equal(
        split_fixed_chunks(
            table(enumerate(TEXTS), "id int, text string"), "text", size, overlap
        ),
        expected,
    )


def test_fixed_chunking_splits_by_word_and_rejects_invalid_overlap(table):
    documents = table([(" one two\nthree  four five",), ("  ",)], "text string")
    assert_rows_equal(
        split_fixed_chunks(documents, "text", 3, 1, "word"),
        [(0, " one two\nthree  ", 0), (1, "three  four five", 2)],
    )
    with pytest.raises(ValueError, match="overlap"):
        split_fixed_chunks(documents, "text", 5, 5)


def test_reads_documents_from_directory(spark, tmp_path):
    for file_name, content in {
        "b.md": "héllo wörld".encode(),
        "a.md": b"abc",
        "broken.md": b"\xff\xfe",
        "c.md": b"late",
        "x.bin": b"x",
    }.items():
        (tmp_path / file_name).write_bytes(content)
    expected = [("a.md", 0, 3, "abc"), ("b.md", 3, 5, "héllo"), ("c.md", 14, 0, None)]
    assert_rows_equal(
        corpus_char_budget(spark, str(tmp_path), budget=8, text_files="*.md").drop(
            "doc_id"
        ),
        expected,
    )
    chunks = document_chunks(
        spark, str(tmp_path), size=8, overlap=2, text_files="b*.md"
    )
    assert_rows_equal(
        chunks.select("source", "chunk_text"), [("b.md", "héllo wö"), ("b.md", "wörld")]
    )


def test_extracts_json_from_code_fences_and_prose(spark, tables_dir):
    null_fields = (None, None, None, None)
    expected_by_text = {
        ' ```json\n{"status": "ok", "reason": "a \\"b\\" }", "issues": [1, {}]}\n``` ': (
            "object",
            "ok",
            'a "b" }',
            2,
        ),
        '```\n[{"status": "inside"}]': ("array", None, None, None),
        'Here: {"status": 3, "reason": "\\u00e9😀", "issues": "[1]", "more": {"status": "x"}} or {}': (
            "object",
            None,
            "é😀",
            None,
        ),
        'See {below}: {"status": "ok", "issues": []}': ("array", None, None, None),
        '{"status": "a", "status": "b", "issues": [], "n": 1e999}': (
            "object",
            "b",
            None,
            0,
        ),
        'So {"status": "flat", "issues": [1, 2], "n": 1e999} and {"status": "later"}': (
            "object",
            "flat",
            None,
            2,
        ),
        '[1] then {"status": "after a list"}': ("object", "after a list", None, None),
        '{"status": "trailing comma",}': null_fields,
        "no brackets": null_fields,
        "": null_fields,
        '{"reason": "a } b"}': null_fields,
        "{'status': 'single'} [1,]": null_fields,
        '{"status": NaN}': null_fields,
        '```json\n"just text"\n```': null_fields,
        '} {"status": "cut': null_fields,
        None: null_fields,
    }
    events = [
        {"event_id": n, "event_type": "CHUNK", "delta_text": text}
        for n, text in enumerate(expected_by_text)
    ]
    input_dir = tables_dir(
        agent_events=[
            *events,
            *events,
            {"event_id": -1, "event_type": "CONTENT", "delta_text": "{}"},
        ]
    )
    assert_rows_equal(
        json_from_text(spark, input_dir),
        [(n, *fields) for n, fields in enumerate(expected_by_text.values())],
    )


def test_extracts_articles_from_last_json_ld_script(table):
    def make_script_tag(content, attributes='type="application/ld+json"'):
        return f"<script {attributes}>{content}</script>"

    def make_blog_json(*bodies):
        return json.dumps(
            {"liveBlogUpdate": [{"articleBody": body} for body in bodies]}
        ).replace("<", "\\u003c")

    expected_by_html = {
        make_script_tag(make_blog_json("old"))
        + make_script_tag(
            make_blog_json('é "</script>', "", "b"), "id=x TYPE='application/ld+json'"
        )
        + make_script_tag("f()", ""): (3, 'é "</script>b'),
        make_script_tag(make_blog_json()): (0, ""),
        make_script_tag(make_blog_json("fine"))
        + make_script_tag(make_blog_json("cut")[:-2]): (0, None),
        make_script_tag('{"liveBlogUpdate": {"articleBody": "no list"}}'): (0, None),
        make_script_tag(
            make_blog_json("other type"), 'data-type="application/ld+json"'
        ): (0, None),
        None: (0, None),
    }
    assert_rows_equal(
        extract_live_blog_articles(
            table(enumerate(expected_by_html), "id int, html string")
        ),
        [(n, *fields) for n, fields in enumerate(expected_by_html.values())],
    )


def test_concatenates_pages_in_numeric_order(table):
    pages = [
        ("scans/q1_report_10.txt", "ten"),
        ("scans/q1_report_2.txt", "two"),
        ("q1_report_3", None),
        ("memo_1.md", "one"),
        ("readme", "no"),
    ]
    assert_rows_equal(
        assemble_pages(table(pages, "file_name string, text string")),
        [("q1_report", 3, 10, "two\n\nten"), ("memo", 1, 1, "one")],
    )


def test_reads_threads_from_multiline_csv(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    write_csv(read_table(spark, input_dir, "support_posts"), str(tmp_path))
    csv_threads_df = support_threads(
        spark, "unused", posts=Location("csv", str(tmp_path))
    )
    # CSV cannot distinguish an empty body from null. This only affects paragraph breaks, so ignore newlines.
    compare_exprs = ("thread_id", "n_posts", "replace(conversation, '\n')")
    assert_rows_equal(
        csv_threads_df.selectExpr(*compare_exprs),
        support_threads(spark, input_dir).selectExpr(*compare_exprs).collect(),
    )
    assert_matches_sql(support_threads, support_threads(spark, input_dir), input_dir)
