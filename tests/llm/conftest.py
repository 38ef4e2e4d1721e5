"""Fixtures and small corpora for testing the corpus operators. All texts are synthetic."""

import random
import re

import pytest

from tests.event_log import recorded

SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "rank",
    "digest",
    "kept",
    "key",
    "line",
    "n_tokens",
    "row",
    "score",
    "size",
    "words",
    "odd.name",
]
SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ea", "st", "ly"],
    "de": ["sch", "ung", "ä", "keit", "ß", "pf", "ei"],
    "el": ["λο", "γος", "πα", "θη", "μα", "ς"],
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random synthetic words from the syllables of ``lang``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, duplicates and an ID collision."""
    duplicate_text = generate_text(900, 40)
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \n\t\r\n", "en", None),
        (9004, duplicate_text, None, "web"),
        (9004, duplicate_text, None, "web"),
        (9004, generate_text(901, 30), "en", "web"),
        (None, duplicate_text, "en", "web"),
        (None, generate_text(902, 30), "en", "web"),
        (None, None, None, None),
        (-7, "😀 𝒳y z\x00 É\x0bé İ", "en", "web"),
        (9005, generate_text(903, 20_000), "en", "books"),
        (9006, "x" * 30_000, "en", "books"),
        (9007, "12345 67890 !!", "de", "web"),
    ]


@pytest.fixture
def without_python(spark):
    """Fail the test if any plan ran Python on the executors."""
    with recorded(spark) as metrics:
        yield
    assert metrics.operators
    assert not [
        node
        for node in metrics.operators
        if re.match(r"\w*(Python|Arrow|Pandas)", node)
    ]


@pytest.fixture
def corpus(table):
    """Build a documents DataFrame from ``(doc_id, text)`` or longer rows, adding columns to test name collisions."""

    def create_corpus(rows):
        docs_df = table([(*row, "en", "web")[:4] for row in rows], SCHEMA).repartition(
            3
        )
        return docs_df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
        )

    return create_corpus
