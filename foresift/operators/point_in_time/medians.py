"""Exact medians per window, without replicating every value for every cutoff whose window contains it.

A coarse histogram of each window locates the buckets of its two middle values, and usually determines the values too.
When it does not, only the values in the relevant bucket are fetched and ranked, distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    count,
    floor,
    lit,
    log2,
    rint,
    signum,
    when,
)

from foresift.functions import quoted
from foresift.functions.arrays import interpolate
from foresift.functions.numeric import null_to_zero
from foresift.operators.ordered import value_at, value_distribution
from foresift.operators.point_in_time.history import History, split_by_weight
from foresift.sources.workspace import materialize

BUCKETS_PER_DOUBLING = 8
# Every positive double is greater than 2 ** -MIN_EXPONENT_OFFSET.
MIN_EXPONENT_OFFSET = 1075
MEDIAN_SIDES = {"lower": floor, "upper": ceil}


def _bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonic in ``value`` at any magnitude."""
    return null_to_zero(
        signum(value)
        * rint(BUCKETS_PER_DOUBLING * (log2(F.abs(value)) + MIN_EXPONENT_OFFSET))
    )


def _find_median_buckets(
    history: History, values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """For each of ``MEDIAN_SIDES``, return the value if its bucket's min or max determines it, else its rank there."""
    slots = values_df.groupBy(*history.keys, "_slot", "attribute", "bucket").agg(
        count("*").alias("n"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    histogram = (
        history.by_window(slots)
        .groupBy(*group_cols, "bucket")
        .agg(
            F.sum("n").alias("n"),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )
    )
    n = col("n")
    bucket_min = col("least")
    bucket_max = col("most")
    bucket_window = Window.partitionBy(*group_cols).orderBy("bucket")
    total = F.sum(n).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    positions = histogram.withColumn(
        "middle", (total + 1) / 2 - (F.sum(n).over(bucket_window) - n)
    )
    median_cols = []
    for side, round_fn in MEDIAN_SIDES.items():
        rank = round_fn("middle")
        is_max = (rank == n) | (rank.between(1, n) & (bucket_min == bucket_max))
        median_cols.append(
            when(rank == 1, bucket_min).when(is_max, bucket_max).alias(side)
        )
        median_cols.append(
            when((rank > 1) & (rank < n) & (bucket_min < bucket_max), rank).alias(
                f"{side}_rank"
            )
        )
    return materialize(
        positions.filter("middle > 0 AND middle < n + 1").select(
            *group_cols, "bucket", *median_cols
        )
    )


@split_by_weight
def window_medians(history: History, measures: Sequence[str]) -> DataFrame:
    """Compute the interpolated ``<measure>_median_<window>`` of event columns. Missing values must be null."""
    group_cols = [*history.point_columns, "window", "attribute"]
    values_df = history.values(
        {name: array(col(quoted(name)).cast("double")) for name in measures}
    )
    values_df = values_df.withColumn("bucket", _bucket(col("value")))
    median_buckets = _find_median_buckets(history, values_df, group_cols)

    unresolved = median_buckets.filter(
        "lower_rank IS NOT NULL OR upper_rank IS NOT NULL"
    ).drop(*MEDIAN_SIDES)
    candidates = history.pairs(values_df, unresolved).filter(
        array_contains(history.window_labels(), col("window"))
    )
    ranked = value_distribution(candidates, unresolved.columns, "value")
    resolved = ranked.groupBy(*group_cols).agg(
        *(value_at(col(f"{side}_rank")).alias(side) for side in MEDIAN_SIDES)
    )

    median = interpolate(F.max("lower"), F.max("upper"), lit(0.5))
    middle_values = median_buckets.select(resolved.columns).unionByName(resolved)
    # Repartition explicitly, or Spark would let this small DataFrame set the parallelism of all later feature joins.
    middle_values = (
        middle_values.repartition(history.tasks, *history.keys)
        if history.tasks
        else middle_values
    )
    medians = middle_values.groupBy(*group_cols).agg(median.alias("median"))
    return history.widen(medians, dict.fromkeys(measures, ["median"]))
