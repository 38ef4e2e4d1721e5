"""Test the containment search against a brute-force comparison of all benchmark items and documents."""

import random
import re

import pytest

from foresift.llm import decontamination
from foresift.llm.decontamination import (
    find_benchmark_items,
    remove_contaminated_documents,
)
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id long, text string"


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(size))))


@pytest.mark.parametrize("filter_bits", [decontamination.FILTER_BITS, range(6, 7)])
def test_matches_brute_force_even_with_saturated_filter(
    corpus, table, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items = [
        (item_id, generate_text(100 + item_id, length))
        for item_id, length in enumerate([4, 5, 8, 14, 20, 21, 36, 59, 300])
    ]
    rows = []
    for doc_id in range(120):
        words = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = "changed"
        quoted_item = rng.choice([" ", ",\n"]).join(words)
        padding = [
            generate_text(2 * doc_id + seed_offset, rng.choice([0, 3, 50, 3000]))
            for seed_offset in (1000, 1001)
        ]
        rows.append(
            (
                doc_id,
                f"{padding[0]} ({quoted_item.upper() if doc_id % 2 else quoted_item}) {padding[1]}",
            )
        )
    rows += make_edge_case_rows()
    item_shingles = [(item_id, shingles(text)) for item_id, text in items[1:]]
    doc_shingles = [(row[0], shingles(row[1])) for row in rows]
    containment_scores = [
        (doc_id, item_id, len(doc_set & item_set) / len(item_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    ]
    expected = [match for match in containment_scores if match[2] >= 0.8]
    assert 40 < len(expected) < 110
    expected += [
        (row[0], 0, 1.0)
        for row in rows
        if shingles(items[0][1], 4) <= shingles(row[1], 4)
    ]
    assert_rows_equal(
        find_benchmark_items(corpus(rows), table(items, ITEM_SCHEMA)), expected
    )


def test_short_items_require_exact_word_sequence(corpus, table):
    items_df = table(
        [(1, "Zebra"), (2, "red fox"), (3, "what is a prime?"), (4, "?!")], ITEM_SCHEMA
    )
    texts = [
        "zebra",
        f"{generate_text(1, 500)} RED,\nfox",
        "What is a prime",
        "zebras bred foxes",
        "fox red",
        "what is a",
        "",
    ]
    docs_df = corpus(list(enumerate(texts)))
    assert_rows_equal(
        find_benchmark_items(docs_df, items_df), [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)]
    )
    assert_rows_equal(
        remove_contaminated_documents(docs_df, items_df).select("doc_id"),
        [(3,), (4,), (5,), (6,)],
    )


def test_handles_unicode_punctuation_and_unspaced_scripts(corpus, table):
    item = generate_text(1, 13)
    chinese = "三角形的内角和是多少度"
    variants = [
        f"“{item}”",
        f"see«{item}»here",
        item.replace(" ", "\xa0"),
        f"so—{item}…",
        item.replace("h", "h\xad"),
    ]
    docs_df = corpus(
        list(
            enumerate(
                [
                    *variants,
                    f"老师问{chinese}，没有人回答。",
                    "三角形有三条边",
                    f"é{item}ß",
                ]
            )
        )
    )
    expected = [*((doc_id, 1, 1.0) for doc_id in range(5)), (5, 2, 1.0)]
    assert_rows_equal(
        find_benchmark_items(
            docs_df, table([(1, item), (2, f"{chinese}？")], ITEM_SCHEMA)
        ),
        expected,
    )


def test_handles_edge_case_documents_and_items(corpus, table):
    rows = make_edge_case_rows()
    leaked_text = " ".join(rows[3][1].split()[5:25])
    docs_df = corpus(rows)
    items_df = table(
        [(1, leaked_text), (1, leaked_text), (None, leaked_text), (2, None), (3, "")],
        ITEM_SCHEMA,
    )
    assert_rows_equal(
        find_benchmark_items(docs_df, items_df),
        [(doc_id, item_id, 1.0) for doc_id in (9004, None) for item_id in (1, None)],
    )
    clean_df = remove_contaminated_documents(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select(docs_df.columns[:4]),
        [row for row in rows if row[1] != rows[3][1]],
    )


def test_empty_tables(corpus, table):
    assert (
        find_benchmark_items(
            corpus([]), table([(1, generate_text(1, 20))], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert remove_contaminated_documents(
        corpus(make_edge_case_rows()), table([], ITEM_SCHEMA)
    ).count() == len(make_edge_case_rows())
