"""Ordered operators and joins return exact results on skewed data."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from foresift.operators.joins import asof_join, join_all, lookup_join
from foresift.operators.ordered import (
    group_quantiles,
    row_numbers,
    running_maxima,
    running_totals,
    with_quantile_bin,
)
from foresift.operators.ranking import deduplicate_by_key, paginate, top_k_per_group
from foresift.operators.skew import (
    SMALL_LOOKUP_SETTING,
    estimated_bytes,
    find_hot_keys,
    null_safe_join,
    salted_join,
    with_group_aggregates,
)
from foresift.sources.workspace import session_setting, store
from tests.event_log import recorded
from tests.support import assert_rows_equal

RNG = random.Random(0)
ROWS = [
    (RNG.choice(["hot"] * 6 + [None, None, "a", f"k{n}"]), n, RNG.randrange(-20, 50))
    for n in range(3000)
]


@pytest.fixture
def skewed(table):
    return table(ROWS, "key string, id long, value long")


def group_values_by_key():
    return pd.DataFrame(ROWS, columns=["key", "id", "value"]).groupby(
        "key", dropna=False
    )["value"]


def test_running_totals_carry_across_partitions(skewed):
    expected = [
        (*row, *sums)
        for row, *sums in zip(
            ROWS, group_values_by_key().cumsum(), group_values_by_key().transform("sum")
        )
    ]
    totals = running_totals(skewed, ["key"], ["id"], ["value"])
    assert_rows_equal(totals, expected)
    assert (
        totals.withColumn("task", spark_partition_id())
        .where("key = 'hot'")
        .select("task")
        .distinct()
        .count()
        > 1
    )


def test_running_maxima_carry_across_partitions(skewed):
    expected = [
        (*row, *maxima)
        for row, *maxima in zip(
            ROWS, group_values_by_key().cummax(), group_values_by_key().transform("max")
        )
    ]
    assert_rows_equal(running_maxima(skewed, ["key"], ["id"], ["value"]), expected)


def test_global_row_numbers_and_pagination(skewed):
    assert_rows_equal(
        row_numbers(skewed, [], [desc("id")], "n").select("id", "n"),
        [(n, 3000 - n) for n in range(3000)],
    )
    pages = paginate(skewed, ["id"], 7).select("id", "page_no", "total_pages")
    assert_rows_equal(pages, [(n, n // 7 + 1, 429) for n in range(3000)])


def test_weighted_quantiles_are_exact(skewed):
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "most": 1.0}
    samples = {}
    for key, row_id, value in ROWS:
        samples.setdefault(key, []).extend([value] * (row_id % 3))
    expected = [
        (key, *np.quantile(values, list(quantiles.values())))
        for key, values in samples.items()
        if values
    ]
    assert_rows_equal(
        group_quantiles(skewed, ["key"], "value", quantiles, col("id") % 3), expected
    )


def test_quantile_bins_match_pandas_qcut(skewed):
    expected = pd.qcut([value for *_, value in ROWS], 8, labels=False) + 1
    assert_rows_equal(
        with_quantile_bin(skewed, [], "value", 8).select("id", "bin"),
        enumerate(expected),
    )


@pytest.mark.parametrize("k", [2, 1200])
def test_top_k_per_group(skewed, k):
    expected = [
        (*row, rank)
        for row, rank in zip(ROWS, group_values_by_key().cumcount() + 1)
        if rank <= k
    ]
    assert_rows_equal(top_k_per_group(skewed, ["key"], ["id"], k), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, table, how):
    lookup = table(
        [("hot", 1), ("hot", 2), (None, 3), ("k7", 4), ("absent", 5)],
        "key string, extra int",
    )
    [hot_keys] = find_hot_keys(skewed, ["key"])
    assert len(hot_keys.parts) == 3
    assert_rows_equal(
        salted_join(skewed, lookup, ["key"], how, hot_keys),
        skewed.join(lookup, "key", how).collect(),
    )
    expected = null_safe_join(skewed, lookup, ["key"], how).collect()
    assert_rows_equal(
        salted_join(skewed, lookup, ["key"], how, hot_keys, null_safe=True), expected
    )


def test_salted_join_distributes_hot_key_with_mismatched_key_types(spark, table):
    facts = spark.range(4000).selectExpr("id", "int(if(id % 4 = 0, id, 7)) AS key")
    lookup = spark.range(4000).selectExpr("id AS key").hint("merge")
    partition_counts = (
        salted_join(facts, lookup, ["key"])
        .groupBy(spark_partition_id())
        .agg(count("id"))
        .collect()
    )
    assert (
        sum(n for _, n in partition_counts) == 4000
        and max(n for _, n in partition_counts) < 1600
    )
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, lookup, ["key"], "full")


def test_salted_join_distributes_duplicate_rows(spark):
    duplicates = spark.range(4000, numPartitions=40).selectExpr(
        "if(id % 4 = 0, id, 7) AS key"
    )
    lookup = spark.range(4000).selectExpr("id AS key").hint("merge")
    partition_counts = (
        salted_join(duplicates, lookup, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_counts) == 4000
        and max(n for _, n in partition_counts) < 1600
    )


@pytest.mark.parametrize(
    "copies, stored, broadcast",
    [(9, False, True), (9000, False, False), (9000, True, False)],
)
def test_lookup_with_underestimated_size_is_not_broadcast(
    spark, copies, stored, broadcast
):
    lookup = spark.range(2).selectExpr(
        "id AS key", f"explode(array_repeat(0, {copies})) AS extra"
    )
    lookup = store(lookup) if stored else lookup
    facts = spark.range(50_000).selectExpr("id AS key")
    assert estimated_bytes(lookup) < 100_000
    with session_setting(spark, SMALL_LOOKUP_SETTING, "100000"), recorded(
        spark
    ) as recording:
        assert salted_join(facts, lookup, ["key"]).count() == 2 * copies
    assert (
        any(operator.startswith("Broadcast") for operator in recording.operators)
        == broadcast
    )


def test_group_aggregates_are_added_to_every_row(skewed):
    expected = [
        (*row, group_max)
        for row, group_max in zip(ROWS, group_values_by_key().transform("max"))
    ]
    assert_rows_equal(
        with_group_aggregates(skewed, ["key"], peak=F.max("value")), expected
    )


def test_deduplication_is_independent_of_partitioning(skewed):
    deduplicated = deduplicate_by_key(skewed.coalesce(1), ["key"]).collect()
    assert_rows_equal(
        deduplicate_by_key(skewed.repartition(5, "value"), ["key"]), deduplicated
    )
    assert set(map(tuple, deduplicated)) <= set(ROWS)


def test_lookup_join_avoids_fan_out_and_fills_defaults(table):
    facts = table([(1,), (1,), (2,), (None,)], "key int")
    rates = table([(1, 0.5), (1, 0.5), (None, 0.9)], "key int, rate double")
    assert_rows_equal(
        lookup_join(facts, rates, ["key"], {"rate": 0.0}),
        [(1, 0.5), (1, 0.5), (2, 0.0), (None, 0.0)],
    )
    metric_dfs = [table([(1, n), (n, n)], f"key int, metric{n} int") for n in (2, 3, 4)]
    assert_rows_equal(join_all(metric_dfs, ["key"]), [(1, 2, 3, 4)])


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_join_across_days(table, direction):
    def random_timestamp():
        return datetime(2024, 1, 1) + timedelta(hours=rng.randrange(400))

    rng = random.Random(1)
    tolerance = timedelta(hours=60)
    rows = [(n, rng.choice("aab"), random_timestamp()) for n in range(300)] + [
        (300, None, random_timestamp()),
        (301, "a", None),
    ]
    events = list({(rng.choice("ac"), random_timestamp()) for _ in range(16)})

    def find_expected_match(key, ts):
        predicates = {
            "backward": lambda event_ts: event_ts <= ts,
            "forward": lambda event_ts: event_ts >= ts,
            "nearest": lambda event_ts: True,
        }
        candidates = [
            event_ts
            for event_key, event_ts in events
            if ts
            and event_key == key
            and predicates[direction](event_ts)
            and abs(event_ts - ts) <= tolerance
        ]
        return min(
            candidates,
            key=lambda event_ts: (abs(event_ts - ts), event_ts),
            default=None,
        )

    left = table(rows, "id int, key string, ts timestamp_ntz")
    right = table(events, "key string, at timestamp_ntz")
    assert_rows_equal(
        asof_join(left, right, ["key"], "ts", "at", direction, tolerance),
        [(*row, find_expected_match(*row[1:])) for row in rows],
    )


def test_salt_count_is_proportional_to_hot_key_row_count(spark):
    df = spark.range(36_000).selectExpr("IF(id < 30000, id % 300, -1) AS key")
    with session_setting(spark, "spark.sql.shuffle.partitions", "400"):
        [hot_keys] = find_hot_keys(df, ["key"])
        [empty_hot_keys] = find_hot_keys(df.where("key < -1"), ["key"])
    salt_counts = dict(df.distinct().select("key", hot_keys.salts()).collect())
    assert salt_counts == {-1: 512, **dict.fromkeys(range(300), 8)}
    assert not empty_hot_keys.parts
