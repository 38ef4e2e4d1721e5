"""Test the duplicate report against brute-force duplicate counts for each column combination."""

import random
from itertools import combinations

import pytest

from foresift.operators import profiling
from tests.event_log import recorded
from tests.support import assert_rows_equal


def test_shuffles_rows_only_for_top_candidate_column_sets(spark):
    hash_exprs = (f"hex(xxhash64(id % 19000, {i})) AS w{i}" for i in range(2))
    df = spark.range(20_000, numPartitions=2).selectExpr(
        *hash_exprs, "id % 2 AS a", "id % 4 AS b", "id % 5 AS c"
    )
    with recorded(spark) as recording:
        report = profiling.duplicate_report(df)
    expected = [
        (0, "w0,w1,a,b,c", 1000),
        (1, "a,b", 19_996),
        (2, "a,c", 19_990),
        (3, "b,c", 19_980),
    ]
    assert_rows_equal(report.drop("pct"), expected)
    assert recording.shuffled_rows < 21_000


@pytest.mark.parametrize("top", [3, 12])
def test_ranks_are_exact_with_hash_collisions_and_ties(table, monkeypatch, top):
    monkeypatch.setattr(profiling, "SHARD_HASHES", 50, raising=False)
    rng = random.Random(top)
    values = [None, *range(5)]
    # Force hash collisions: (null, n) and (n, null) have the same hash, and array columns are not hashed.
    rows = [(*rng.choices(values, k=4), (rng.randrange(100),)) for _ in range(200)] * 2
    column_sets = [
        (0, 1, 2, 3, 4),
        *(cols for size in (2, 3, 4) for cols in combinations(range(5), size)),
    ]
    dup_counts = {
        cols: len(rows) - len({tuple(row[i] for i in cols) for row in rows})
        for cols in column_sets
    }
    ranked = sorted(
        (cols for cols in column_sets if dup_counts[cols] > dup_counts[column_sets[0]]),
        key=lambda cols: -dup_counts[cols],
    )
    expected = [
        (
            rank,
            ",".join("abcde"[i] for i in cols),
            dup_counts[cols],
            dup_counts[cols] / 4,
        )
        for rank, cols in enumerate([column_sets[0], *ranked[:top]])
    ]
    assert_rows_equal(
        profiling.duplicate_report(
            table(rows, "a int, b int, c int, d int, e array<int>"), top
        ),
        expected,
    )
