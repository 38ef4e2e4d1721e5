"""Feature importance: impacts aggregated across models, and mutual information between columns."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    median,
    struct,
    when,
)

from foresift.functions import quoted
from foresift.operators.ordered import row_numbers, running_totals
from foresift.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from foresift.sources.tables import create_local_dataframe
from foresift.sources.workspace import materialize

OTHER = "Other Features"


def pool_feature_ranks(
    impacts: DataFrame, keys: Sequence[str], model_col: str, impact_share: float
) -> DataFrame:
    """Aggregate each ``feature``'s ``impact`` into ``total_impact``, ``median_rank`` and a ``selected`` flag.

    Each group is assumed to have few models. The number of features selected is the number that fit within
    ``impact_share`` of the cumulative impact. They are chosen by median rank, which is robust to an outlier model.
    Ties are broken by ascending feature name.
    """
    ranked = row_numbers(
        impacts, [*keys, model_col], [desc("impact"), "feature"], "rank"
    )
    # Sum in sorted order so that features with equal impacts get equal totals regardless of row order.
    total = expr(
        "aggregate(sort_array(collect_list(impact)), 0D, (sum, impact) -> sum + impact) AS total_impact"
    )
    pooled = materialize(
        ranked.groupBy(*keys, "feature").agg(total, median("rank").alias("median_rank"))
    )
    cumulative = materialize(
        running_totals(
            pooled, keys, [desc("total_impact"), "feature"], ["total_impact"]
        )
    )
    is_within_share = (
        col("total_impact_running") <= col("greatest") * impact_share + 1e-9
    )
    quota = with_group_aggregates(
        cumulative, keys, greatest=F.max("total_impact_running")
    )
    quota = quota.groupBy(*keys).agg(count_if(is_within_share).alias("quota"))
    ranked_with_quota = salted_join(
        row_numbers(pooled, keys, ["median_rank", "feature"], "place"),
        quota,
        keys,
        hot=find_hot_keys(pooled, keys)[0],
    )
    return ranked_with_quota.select(*pooled.columns, expr("place <= quota AS selected"))


def _compute_joint_entropies(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], float]:
    """Compute the joint entropy in nats of each column pair, including self-pairs. Null counts as a distinct value."""
    pairs = [
        struct(
            lit(first).alias("first"),
            lit(second).alias("second"),
            expr(f"string({quoted(first)}) AS a"),
            expr(f"string({quoted(second)}) AS b"),
        )
        for first, second in combinations_with_replacement(columns, 2)
    ]
    joint_counts = (
        df.select(inline(array(*pairs)))
        .groupBy("first", "second", "a", "b")
        .agg(count("*").alias("n"))
    )
    entropies = joint_counts.groupBy("first", "second").agg(
        expr("ln(sum(n)) - sum(n * ln(n)) / sum(n)")
    )
    return defaultdict(
        float,
        {(first, second): entropy for first, second, entropy in entropies.collect()},
    )


def find_redundant_pairs(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute the mutual information of each feature pair, and of each feature with ``target`` (its relevance).

    The more relevant feature is listed first; if the pair has high mutual information, drop the second. Mutual
    information is the sum of the marginal entropies minus the joint entropy, so a single table scan is enough.
    """
    features = sorted(features)
    entropy = _compute_joint_entropies(df, [*features, target])

    def mutual_information(first: str, second: str) -> float:
        return max(
            entropy[first, first] + entropy[second, second] - entropy[first, second],
            0.0,
        )

    rows = []
    for pair in combinations(features, 2):
        first, second = (
            reversed(pair)
            if mutual_information(pair[1], target) - mutual_information(pair[0], target)
            > 1e-12
            else pair
        )
        rows.append(
            (
                first,
                second,
                mutual_information(first, target),
                mutual_information(second, target),
                mutual_information(*pair),
            )
        )
    schema = "feature_1 string, feature_2 string, relevance_1 double, relevance_2 double, mutual_information double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def group_impacts(
    impacts: DataFrame, model_keys: Sequence[str], mapping: DataFrame
) -> DataFrame:
    """Sum ``impact`` per model and ``feature_group``, and add each group's ``share`` of the model total.

    ``mapping`` assigns each ``feature`` to a ``feature_group``. A feature with several groups gets the first by name,
    and unmapped features get ``OTHER``.
    """
    groups = mapping.groupBy("feature").agg(
        F.min("feature_group").alias("feature_group")
    )
    mapped = salted_join(impacts, groups, ["feature"], "left").fillna(
        {"feature_group": OTHER}
    )
    sums = mapped.groupBy(*model_keys, "feature_group").agg(
        F.sum("impact").alias("impact")
    )
    total = F.sum("impact").over(Window.partitionBy(*model_keys))
    return sums.withColumn("share", when(F.abs(total) > 1e-9, col("impact") / total))
