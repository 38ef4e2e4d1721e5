"""Test document scores against a reference PPM implementation and unigram counts."""

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from foresift.llm.documents import WORD_PATTERN, in_fold
from foresift.llm.lm_scoring import score_documents
from foresift.llm.ppm import score_ngrams
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal


def extract_ngrams(text, order):
    padded = b"\xff" * order + (text or "").encode() + b"\xff"
    return [padded[i : i + order + 1] for i in range(len(padded) - order)]


def build_ppm_scorer(texts, order):
    counts_by_context = defaultdict(Counter)
    for ngram, n in Counter(
        ngram for text in texts for ngram in extract_ngrams(text, order)
    ).items():
        for offset in range(order + 1):
            counts_by_context[ngram[offset:-1]][ngram[-1]] += n

    @cache
    def log_probability(ngram):
        excluded, escape_prob = set(), 1.0
        for offset in range(order + 1):
            counts = {
                symbol: n
                for symbol, n in counts_by_context[ngram[offset:-1]].items()
                if symbol not in excluded
            }
            if ngram[-1] in counts:
                return math.log10(
                    escape_prob * (counts[ngram[-1]] - 0.5) / sum(counts.values())
                )
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
            excluded |= counts.keys()
        return math.log10(escape_prob / (256 - len(excluded)))

    return log_probability


def tokens(text):
    return [*re.findall(WORD_PATTERN, (text or "").encode().lower().decode()), None]


@pytest.mark.parametrize("order, broadcast_bytes", [(4, 64 << 20), (6, 3000)])
def test_scores_match_reference_implementation(corpus, order, broadcast_bytes):
    rows = [
        (
            n,
            generate_text(n, 25, ["en", "de", "el"][n % 3]).title()
            + f" {chr(300 + n)}",
        )
        for n in range(60)
    ] + make_edge_case_rows()
    held_out_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, *_ in rows
    ]
    training_texts = [
        row[1] for row, is_held_out in zip(rows, held_out_mask) if not is_held_out
    ]
    ppm_scorer = build_ppm_scorer(training_texts, order)
    token_counts = Counter(token for text in training_texts for token in tokens(text))
    total_tokens = token_counts.total()
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens(text)),
            sum(token in token_counts for token in tokens(text)),
            total_tokens,
            sum(
                math.log10(
                    (token_counts[token] + 1) / (total_tokens + len(token_counts) + 1)
                )
                for token in tokens(text)
            ),
            sum(map(ppm_scorer, extract_ngrams(text, order))),
        )
        for (doc_id, text, *_), is_held_out in zip(rows, held_out_mask)
    ]
    assert any(held_out_mask)
    assert_rows_equal(
        score_documents(corpus(rows), in_fold(7, 2), order, broadcast_bytes).drop(
            "bits_per_byte"
        ),
        expected,
    )


def test_probabilities_sum_to_one_for_each_context(table):
    train_counts = Counter(
        int.from_bytes(ngram) for ngram in extract_ngrams("abracadabra, a cadaver", 2)
    )
    contexts = [int.from_bytes(context) for context in (b"ab", b"ra", b"xa", b"zz")]
    ngrams_to_score = {
        *train_counts,
        *(context << 8 | symbol for context in contexts for symbol in range(256)),
    }
    scores_df = score_ngrams(
        table(
            [(ngram, train_counts[ngram]) for ngram in ngrams_to_score],
            "gram long, n_train long",
        ),
        2,
    )
    totals = dict(
        scores_df.groupBy(expr("gram DIV 256"))
        .agg(F.sum(F.pow(lit(10), "score")))
        .collect()
    )
    assert [totals[context] for context in contexts] == pytest.approx([1] * 4)


def test_byte_distribution_is_uniform_without_training_rows(corpus):
    scores_df = score_documents(corpus([(1, "a b")]), lit(True))
    assert_rows_equal(scores_df, [(1, True, 3, 0, 0, 0.0, -4 * math.log10(256), 8.0)])


def test_empty_table(corpus):
    assert score_documents(corpus([]), lit(False)).count() == 0
