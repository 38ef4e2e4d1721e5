"""Detect spelling variants among the frequent values of text columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    first,
    map_from_entries,
    monotonically_increasing_id,
    struct,
)

from foresift.functions.text import normalize_text
from foresift.operators.graph import connected_components
from foresift.sources.workspace import materialize

FREQUENT_SHARE = 0.001


def group_spelling_variants(
    values: DataFrame, min_share: float = FREQUENT_SHARE, threshold: float = 0.8
) -> DataFrame:
    """Cluster each column's frequent values by spelling similarity. ``values`` has the ``profiling.Cells`` schema.

    A value is frequent if it occurs in at least two rows and ``min_share`` of its column, nulls included, so a column
    has at most ``1 / min_share`` frequent values regardless of table size. Two values are linked if their token sets
    (the normalized value plus its words) have a Jaccard similarity of at least ``threshold``. Returns each ``variant``
    in a cluster with its ``n_rows``, the cluster's most frequent value as ``representative``, and ``group_rows``.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"The share of a frequent value must be above 0 and at most 1, not {min_share}."
        )
    counts = values.groupBy("column_name", col("value").alias("variant")).agg(
        F.sum("n").alias("n_rows")
    )
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("rows"))
    total_rows = totals.agg(
        map_from_entries(collect_list(struct("column_name", "rows")))
    ).scalar()[col("column_name")]
    frequent = materialize(
        counts.filter(
            col("variant").isNotNull()
            & (col("n_rows") >= 2)
            & (col("n_rows") / total_rows >= min_share)
        )
        .withColumn("form", normalize_text("variant"))
        .withColumn(
            "parts",
            expr(
                "sort_array(array_union(array(form), array_remove(split(form, ' '), '')))"
            ),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    # Prefix filtering: under any fixed ordering, sets that meet the threshold must share a token in their prefixes.
    prefix_tokens = f"explode(slice(parts, 1, size(parts) - int({threshold} * size(parts)) + 1)) AS part"
    left = frequent.selectExpr(
        "column_name", prefix_tokens, "node AS src", "parts AS a"
    )
    right = frequent.selectExpr(
        "column_name", prefix_tokens, "node AS dst", "parts AS b"
    )
    is_similar = f"src < dst AND size(array_intersect(a, b)) / size(array_union(a, b)) >= {threshold}D"
    clustered = frequent.join(
        connected_components(
            left.join(right, ["column_name", "part"]).filter(is_similar)
        ),
        "node",
    )
    cluster_window = Window.partitionBy("component").orderBy(desc("n_rows"), "variant")
    return clustered.select(
        "column_name",
        "variant",
        "n_rows",
        first("variant").over(cluster_window).alias("representative"),
        F.sum("n_rows")
        .over(
            cluster_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("group_rows"),
    )
