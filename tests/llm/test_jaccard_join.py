"""Test the prefix-tree join against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm import jaccard_join, prefix_tree
from foresift.llm.documents import WORD_PATTERN
from foresift.llm.jaccard_join import cluster_near_duplicates, remove_near_duplicates
from foresift.llm.prefix_tree import PrefixTree, TokenSet
from foresift.llm.queries import near_duplicate_groups
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

SET_ROWS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=25,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    SET_ROWS_STRATEGY,
    st.integers(1, 100),
    st.integers(0, 3),
    st.sampled_from([30, 1 << 20]),
)
def test_tree_finds_each_similar_pair_once(set_rows, percent, first_token, max_cells):
    def sum_weights(tokens):
        return sum(token % 3 + 1 for token in tokens)

    token_sets = [
        TokenSet(
            sum_weights(tokens) + extra_weight,
            np.array(sorted(tokens)),
            np.array(sorted(tokens)) % 3 + 1,
        )
        for tokens, extra_weight in set_rows
    ]
    expected = []
    for a, b in combinations(range(len(token_sets)), 2):
        common_tokens = set_rows[a][0] & set_rows[b][0]
        if (100 + percent) * sum_weights(common_tokens) >= percent * (
            token_sets[a].size + token_sets[b].size
        ) and min(common_tokens) >= first_token:
            expected.append([a, b])
    tree = PrefixTree(token_sets)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "MAX_CELLS", max_cells)
        matches = list(
            tree.join(
                [token_sets[i] for i in tree.order],
                percent,
                first_token,
                only_later=True,
            )
        )
    assert (
        sorted(
            sorted([set_id, tree.order[probe_id]])
            for set_id, probe_ids in matches
            for probe_id in probe_ids
        )
        == expected
    )


def brute_force_jaccard_join(rows, shingle_size, percent):
    tokenized_docs = [
        re.findall(WORD_PATTERN, (row[1] or "").encode().lower().decode())
        for row in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    clusters = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a], n_links[b], merged = (
                n_links[a] + 1,
                n_links[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingles), cluster_id, degree)
        for row, shingles, cluster_id, degree in zip(
            rows, shingle_sets, cluster_ids, n_links
        )
    ]


@pytest.mark.parametrize(
    "size, percent, tile_sets, counted",
    [(4, 85, 1024, True), (2, 60, 8, True), (3, 80, 2, False)],
)
def test_clusters_and_link_counts_match_brute_force(
    corpus, monkeypatch, size, percent, tile_sets, counted
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile_sets)
    rng = random.Random(size)
    texts = [
        generate_text(seed, length)
        for seed, length in enumerate([1, 3, 4, 12, 40, 120, 300])
    ]
    for i in range(200):
        words = rng.choice(texts).split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[words[pos].upper()], [f"new{i}"], ["a", "b"]]
        )
        texts.append(rng.choice([" ", "\n"]).join(words))
    rows = [
        *zip(rng.sample(range(1000), 217), texts + texts[:10]),
        *make_edge_case_rows(),
    ]
    expected = [
        row if counted else row[:-1]
        for row in brute_force_jaccard_join(rows, size, percent)
    ]
    assert_rows_equal(
        cluster_near_duplicates(corpus(rows), size, percent, counted), expected
    )


def test_similarity_threshold_is_inclusive(corpus):
    rows = [(1, "a b c d e"), (2, "a b c d"), (3, "k l m n"), (4, "k l m")]
    assert_rows_equal(
        cluster_near_duplicates(corpus(rows), 1, 80),
        [(1, 5, 1, 1), (2, 4, 1, 1), (3, 4, 3, 0), (4, 3, 4, 0)],
    )


def test_query_matches_reference_sql(spark):
    assert_matches_sql(
        near_duplicate_groups,
        near_duplicate_groups(spark, data_dir("sf0.01")),
        data_dir("sf0.01"),
    )


def test_deduplication_keeps_one_row_per_cluster(corpus):
    rows = make_edge_case_rows()
    docs_df = corpus([*rows, (9100, rows[10][1] + " more")])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select(docs_df.columns[:4]),
        [row for i, row in enumerate(rows) if i not in (4, 6)],
    )


def test_empty_table(corpus):
    assert cluster_near_duplicates(corpus([])).count() == 0
