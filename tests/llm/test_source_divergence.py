"""Test the sparse, tiled source divergence audit against a dense computation over all sources and terms."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm import queries, source_divergence
from foresift.llm.source_divergence import audit_sources, count_terms
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import assert_matches_sql, assert_rows_equal


def terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )


def brute_force_divergence(rows, min_documents, top_k):
    docs = [
        (lang or "", source or "", terms(text or "")) for _, text, lang, source in rows
    ]
    for language in {lang for lang, *_ in docs}:
        lang_docs = [
            (source, doc_terms) for lang, source, doc_terms in docs if lang == language
        ]
        doc_frequencies = Counter(
            term for _, doc_terms in lang_docs for term in set(doc_terms)
        )
        vocabulary = [term for term, n in doc_frequencies.items() if n >= min_documents]

        def compute_distribution(source_filter):
            counts = Counter(
                term
                for source, doc_terms in lang_docs
                if source_filter in (None, source)
                for term in doc_terms
            )
            total = sum(counts[term] + 1 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            }, counts

        sources, (q, _) = {
            source: compute_distribution(source) for source, _ in lang_docs
        }, compute_distribution(None)
        for source, (p, counts) in sources.items():
            other_sources = {
                name: distribution
                for name, (distribution, _) in sources.items()
                if name != source
            }
            divergences = {
                name: sum((p[t] - r[t]) ** 2 // r[t] for t in vocabulary)
                for name, r in other_sources.items()
            }
            overrepresented = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in vocabulary
                if counts[t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", divergences, None),
                ("term", overrepresented, top_k),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                yield from (
                    (language, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                )


@settings(deadline=None, database=None)
@given(st.text("aZ@[`{ \x00\x1f\x7f\x85\xa0É😀1"))
def test_term_counts_match_regex_across_chunk_boundaries(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(source_divergence, "SPLIT_BYTES", 3)
        assert count_terms(text.encode()) == Counter(map(str.encode, terms(text)))


@pytest.mark.parametrize("tile_sources, tile_terms", [(32, 8192), (2, 40)])
def test_audit_matches_brute_force_on_edge_cases(
    corpus, monkeypatch, tile_sources, tile_terms
):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile_sources)
    monkeypatch.setattr(source_divergence, "TILE_TERMS", tile_terms)
    rows = [
        (n, generate_text(n, n, lang).title(), lang, f"site {n % 7}")
        for n in range(40)
        for lang in ("en", "el")
    ]
    tied = [(50, "b a é z", "xx", source) for source in ("é", "z", "Z")] + [
        (51, None, "xx", "silent")
    ]
    rows += [
        *tied,
        (60, "rare", "yy", "a"),
        (61, "rarer", "yy", "b"),
        (62, "x", "", ""),
        *make_edge_case_rows(),
    ]
    assert_rows_equal(
        audit_sources(corpus(rows).selectExpr("*", "1 AS n", "2 AS term"), 3, 3),
        brute_force_divergence(rows, 3, 3),
    )


def test_smoothed_probability_is_exact_for_large_counts(table):
    count, total = 7 * 10**12, 3 * 10**14 + 1
    counts_df = table([(count, total, 5)], "n long, total long, n_terms long")
    assert_rows_equal(
        counts_df.selectExpr(source_divergence._smoothed_probability_sql("n", "total")),
        [(1 + 10**9 * (count + 1) // (total + 5),)],
    )


def test_query_matches_reference_sql(spark, rough_dir):
    result = queries.source_divergence(spark, rough_dir)
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_matches_sql(queries.source_divergence, result, rough_dir)


def test_empty_table(corpus):
    assert audit_sources(corpus([])).count() == 0
