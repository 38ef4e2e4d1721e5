"""Ranking operators: top-k per group, deduplication, most frequent values and pagination."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from foresift.functions import ColumnOrName, column
from foresift.functions.numeric import ceil_div
from foresift.operators.ordered import row_numbers

# Largest k for which Spark limits each group before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
PARTIAL_TOP_K_LIMIT = 1000


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    A large group is never shuffled in full to a single task.
    """
    if k > PARTIAL_TOP_K_LIMIT:
        ranked = row_numbers(df, keys, order, rank_col).filter(col(rank_col) <= k)
        return ranked.withColumn(rank_col, col(rank_col).cast("int"))
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by ``order``, e.g. the latest message per chat or best model per project."""
    return top_k_per_group(df, keys, order, 1, "_rank").drop("_rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, selected by content hash so that the result is deterministic."""
    row = struct("*")
    deduplicated = df.groupBy(*keys).agg(
        min_by(row, xxhash64(to_json(row))).alias("_row")
    )
    return deduplicated.select(
        *(
            name if name in keys else col("_row")[name].alias(name)
            for name in df.columns
        )
    )


def most_frequent_values(
    df: DataFrame, value: ColumnOrName, k: int, weight: ColumnOrName | None = None
) -> list:
    """Return the ``k`` most frequent non-null values by descending frequency, breaking ties by ascending value."""
    count = F.count("*") if weight is None else F.sum(weight)
    value_counts = (
        df.groupBy(column(value).alias("value"))
        .agg(count.alias("n"))
        .filter("value IS NOT NULL")
    )
    return [row["value"] for row in value_counts.orderBy(desc("n"), "value").take(k)]


def collapse_rare_values(
    value: ColumnOrName, frequent_values: Sequence[str], other_label: str = "OTHER"
) -> Column:
    """Replace nulls and values not in ``frequent_values`` with ``other_label``."""
    return when(column(value).isin(list(frequent_values)), column(value)).otherwise(
        other_label
    )


def category_sort_order(value: ColumnOrName, levels: Iterable[str]) -> Column:
    """Return a sort expression that follows the order of ``levels``, with unlisted values and nulls last."""
    return nullif(
        array_position(lit(list(levels)), column(value)), lit(0)
    ).asc_nulls_last()


def paginate(df: DataFrame, order: Sequence[ColumnOrName], page_size: int) -> DataFrame:
    """Add 1-based ``row_no`` and ``page_no`` columns, along with ``total_pages``."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one row, not {page_size}.")
    numbered = row_numbers(df, [], order, "row_no", size="_rows")
    page_cols = {
        "page_no": ceil_div("row_no", page_size),
        "total_pages": ceil_div("_rows", page_size),
    }
    return numbered.withColumns(page_cols).drop("_rows")
