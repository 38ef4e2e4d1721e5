"""Hot key detection and salted joins for skewed data."""

import math
import operator
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from foresift.functions import quoted

# Keys with fewer rows than this are never worth salting, regardless of their share of the data.
MIN_HOT_ROWS_SETTING = "spark.foresift.hotKey.minRows"
MIN_HOT_ROWS = 20_000
# Lookup tables up to this size are broadcast and need no salting. Defaults to Spark's auto-broadcast threshold.
SMALL_LOOKUP_SETTING = "spark.foresift.hotKey.smallLookupBytes"
LOOKUP_ROW_BYTES = 32
SKETCH_SIZES = range(4096, 1_000_001)
SKETCHES_PER_MERGE = 256
# Limit the columns hashed into a salt: Spark's constraint inference is exponential in an expression's column count.
SALT_COLUMNS = 6


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def min_hot_rows(df: DataFrame) -> int:
    """Return the session's minimum row count for a hot key."""
    return int(df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@dataclass(frozen=True)
class HotKeys:
    """Values of ``columns`` that would overload a task. ``parts`` maps each key hash to its number of salt buckets."""

    columns: tuple[tuple[str, str], ...]
    parts: dict[int, int] = field(default_factory=dict)

    @classmethod
    def none(cls) -> "HotKeys":
        """Return an empty instance for joins known to have no skew, such as with one row per key and day."""
        return cls(())

    @property
    def hash_sql(self) -> str:
        """SQL for a row's key hash. Casting makes int and bigint keys hash the same on both sides of a join."""
        return f"xxhash64({', '.join(f'try_cast({quoted(name)} AS {dtype})' for name, dtype in self.columns)})"

    def salts(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, n_buckets in sorted(self.parts.items()):
            hashes_by_bucket_count[n_buckets].append(f"{key_hash}L")
        cases = [
            f"WHEN {self.hash_sql} IN ({', '.join(hashes)}) THEN {n_buckets}"
            for n_buckets, hashes in hashes_by_bucket_count.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """For each key set, find the keys with over half the rows of an average partition (at most two per partition).

    A key's salt bucket count is proportional to its row count, rounded up to a power of two. Detection takes one pass
    with a frequent-items sketch per key set, and is skipped if ``df`` is known to be small. No input rows are shuffled.
    """
    dtypes = dict(df.dtypes)
    n_partitions = shuffle_partitions(df)
    candidates = [
        HotKeys(tuple((name, dtypes[name]) for name in keys)) for keys in key_sets
    ]
    if 8 * estimated_bytes(df) <= _get_small_lookup_bytes(df):
        return candidates
    sketch_size = min(max(16 * n_partitions, SKETCH_SIZES[0]), SKETCH_SIZES[-1])
    coalesced_df = df.coalesce(n_partitions)
    if n_partitions <= SKETCHES_PER_MERGE:
        top_k_exprs = [
            f"approx_top_k({keys.hash_sql}, {2 * n_partitions}, {sketch_size})"
            for keys in candidates
        ]
        top_k_df = coalesced_df.selectExpr("count(*)", *top_k_exprs)
    else:
        sketches = [
            expr(f"approx_top_k_accumulate({k.hash_sql}, {sketch_size}) AS s{i}")
            for i, k in enumerate(candidates)
        ]
        partition_groups = coalesced_df.withColumn(
            "_lot", expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}")
        ).groupBy("_lot")
        top_k_exprs = [
            f"approx_top_k_estimate(approx_top_k_combine(s{i}, {sketch_size}), {2 * n_partitions})"
            for i in range(len(sketches))
        ]
        # Spark cannot combine zero sketches, so group by a constant: empty input then produces no group at all.
        global_group = partition_groups.agg(count("*").alias("n"), *sketches).groupBy(
            lit("all").alias("_all")
        )
        top_k_df = global_group.agg(F.sum("n"), *map(expr, top_k_exprs)).drop("_all")
    n_rows, *frequent_items = top_k_df.first() or (0, *[[]] * len(candidates))
    threshold = max(n_rows / (2 * n_partitions), min_hot_rows(df))
    return [
        HotKeys(
            keys.columns,
            {
                key_hash: 2 ** math.ceil(math.log2(2 * n / threshold))
                for key_hash, n in items
                if n >= threshold
            },
        )
        for keys, items in zip(candidates, frequent_items)
    ]


def _get_small_lookup_bytes(df: DataFrame) -> int:
    spark = df.sparkSession
    default = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(spark.conf.get(SMALL_LOOKUP_SETTING, str(default)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, (col(key).eqNullSafe(col(right_aliases[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``facts_df``, whose keys may be skewed, to a ``lookup_df`` that has few rows per key.

    Fact rows with a hot key are spread across salt buckets, and only that key's lookup rows are replicated, once per
    bucket. Unless the lookup is small enough to broadcast, detecting hot keys takes a pass over ``facts_df``. Pass
    ``hot`` to reuse hot keys detected earlier or on a cheaper DataFrame; its contents never affect correctness. It may
    cover a subset of ``keys``, provided the lookup also has few rows per value of that subset.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join repeats lookup rows, so it cannot be a {how!r} join."
        )
    join = null_safe_join if null_safe else type(facts_df).join
    if hot is None and estimated_bytes(lookup_df) <= (
        broadcast_threshold := _get_small_lookup_bytes(lookup_df)
    ):
        # The size estimate ignores compression and exploded arrays, so check the row count before broadcasting.
        if lookup_df.count() * LOOKUP_ROW_BYTES <= broadcast_threshold:
            return join(facts_df, broadcast(lookup_df), list(keys), how)
        lookup_df = lookup_df.hint("merge")
    hot = hot or find_hot_keys(facts_df, keys)[0]
    if not hot.parts:
        return join(facts_df, lookup_df, list(keys), how)
    non_key_cols = [
        quoted(f.name)
        for f in facts_df.schema
        if isinstance(f.dataType, AtomicType) and f.name not in keys
    ]
    # Use a hash instead of a random salt so that a retried task assigns rows to the same buckets. Including the
    # partition ID spreads out even exact duplicates.
    row_hash = xxhash64(spark_partition_id(), *non_key_cols[:SALT_COLUMNS])
    salted_df = facts_df.withColumn("_salt", pmod(row_hash, hot.salts()).cast("int"))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot.salts() - 1))
    )
    return join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like an unbounded window but without shuffling a whole group to one task.

    If ``keys`` is empty, the aggregates are computed over the whole table in a scalar subquery.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if keys:
        return salted_join(df, df.groupBy(*keys).agg(*agg_exprs), keys, null_safe=True)
    return (
        df.withColumn("_overall", df.agg(struct(*agg_exprs)).scalar())
        .select("*", "_overall.*")
        .drop("_overall")
    )
