"""Running totals, row numbers and exact quantiles within groups of any size.

A plain window sorts each group in a single task. These operators range-partition the rows into similarly sized
partitions, apply the window within each one, and add the other partitions' totals to the few groups that span several.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from foresift.functions import ColumnOrName, column
from foresift.functions.arrays import interpolate
from foresift.functions.numeric import ceil_div, null_to_zero, quantile_bin
from foresift.operators.skew import null_safe_join, salted_join
from foresift.sources.workspace import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_running`` (the cumulative sum including the row) and ``<measure>_total`` (the group total).

    ``order`` should be unique within each group, and the measures should not be null.
    """
    return _running(
        df,
        keys,
        order,
        measures,
        F.sum,
        lambda local_sum, offset: local_sum + null_to_zero(offset),
    )


def running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Sequence[str],
) -> DataFrame:
    """Like :func:`running_totals`, but compute the maximum instead of the sum."""
    return _running(df, keys, order, measures, F.max, greatest)


def _running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both branches of the plan the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )

    # This window processes one row per range partition of a group, regardless of the group's size.
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spanning_groups = (
        partitioned.groupBy("_slice", *keys)
        .agg(*(aggregate(name).alias(name) for name in measures))
        .select(
            "_slice",
            *keys,
            F.count("*").over(full_group_window).alias("_slices"),
            *(
                aggregate(name).over(preceding_window).alias(f"_{name}_before")
                for name in measures
            ),
            *(
                aggregate(name).over(full_group_window).alias(f"_{name}_whole")
                for name in measures
            ),
        )
        .filter("_slices > 1")
    )

    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = local_window.rowsBetween(Window.unboundedPreceding, 0)
    full_local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_exprs = {
        name: combine(aggregate(name).over(running_window), col(f"_{name}_before"))
        for name in measures
    }
    total_exprs = {
        name: coalesce(f"_{name}_whole", aggregate(name).over(full_local_window))
        for name in measures
    }
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    return null_safe_join(
        partitioned, broadcast(spanning_groups), ["_slice", *keys], "left"
    ).select(
        *df.columns,
        *(expr.alias(f"{name}_running") for name, expr in running_exprs.items()),
        *(expr.alias(f"{name}_total") for name, expr in total_exprs.items()),
    )


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``; ``size`` names an optional group size column."""
    numbered = running_totals(df.withColumn("_one", lit(1)), keys, order, ["_one"])
    return numbered.withColumnsRenamed(
        {"_one_running": output_col, "_one_total": size or "_size"}
    ).drop("_one", "_size")


def value_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    weight_col: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its count ``n``, ``n_running`` and ``n_total``.

    ``weight_col`` is an optional frequency weight for each input row.
    """
    count = F.count("*") if weight_col is None else F.sum(weight_col)
    value_counts = df.groupBy(*keys, column(value_col).alias("value")).agg(
        count.alias("n")
    )
    return running_totals(
        value_counts.filter("value IS NOT NULL AND n > 0"), keys, ["value"], ["n"]
    )


def value_at(position: Column) -> Column:
    """Aggregate a :func:`value_distribution` to the value at a 1-based position in sort order."""
    return F.min(when(col("n_running") >= position, col("value")))


def interpolated_quantile(probability: float) -> Column:
    """Aggregate a :func:`value_distribution` to the exact quantile, interpolating between adjacent values."""
    offset = (col("n_total") - 1) * probability
    lower, upper = (
        value_at(round_fn(offset) + 1).cast("double") for round_fn in (floor, ceil)
    )
    return interpolate(lower, upper, F.max(offset - floor(offset)))


def discrete_quantile(probability: Fraction) -> Column:
    """Aggregate a :func:`value_distribution` to the smallest value whose empirical CDF is at least ``probability``."""
    return value_at(
        ceil_div(col("n_total") * probability.numerator, probability.denominator)
    )


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    probabilities: Mapping[str, float],
    weight_col: ColumnOrName | None = None,
) -> DataFrame:
    """Compute exact interpolated quantiles per group, with one column per entry of ``probabilities``.

    Unlike Spark's ``percentile``, this never holds all of a group's distinct values in one task.
    """
    quantiles = [
        interpolated_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        value_distribution(df, keys, value_col, weight_col)
        .groupBy(*keys)
        .agg(*quantiles)
    )


def distribution_bin(n_bins: Column | int) -> Column:
    """Return a row's quantile bin from ``n``, ``n_running`` and ``n_total``, accumulated in ascending value order."""
    return quantile_bin(col("n_running") - col("n"), "n_total", n_bins)


def with_quantile_bin(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n_bins: int,
    output_col: str = "bin",
) -> DataFrame:
    """Add the quantile bin of ``value_col`` within each group. Ties share a bin, and null values get a null bin."""
    binned = value_distribution(df, keys, value_col).select(
        *keys, col("value").alias(value_col), distribution_bin(n_bins).alias(output_col)
    )
    return salted_join(df, binned, [*keys, value_col], "left", null_safe=True)


def bin_edges(df: DataFrame, value_col: str, n_bins: int) -> dict[str, list[float]]:
    """Return sorted, distinct edges for equal-``width`` and ``quantile`` bins; empty lists if there are no values."""

    def quantile(edge_index: int) -> Column:
        # Use integer arithmetic so that an edge that falls on a value equals it exactly.
        offset, remainder = (
            F.expr(f"(n_total - 1) * {edge_index} {op} {n_bins}") for op in ("DIV", "%")
        )
        lower, upper = (value_at(offset + step).cast("double") for step in (1, 2))
        return lower + (coalesce(upper, lower) - lower) * F.max(remainder) / n_bins

    quantile_edges = list(
        value_distribution(df, [], value_col)
        .agg(*map(quantile, range(n_bins + 1)))
        .first()
    )
    min_value = quantile_edges[0]
    max_value = quantile_edges[-1]
    if min_value is None:
        return {"width": [], "quantile": []}
    equal_width_edges = [
        *(min_value + (max_value - min_value) * i / n_bins for i in range(n_bins)),
        max_value,
    ]
    return {
        "width": sorted(set(equal_width_edges)),
        "quantile": sorted(set(quantile_edges)),
    }
