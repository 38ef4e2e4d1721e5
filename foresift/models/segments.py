"""Cluster mixed numeric and categorical data: choose the number of segments, assign rows and profile each segment.

Each row is a point with standardised numeric features and one-hot encoded categorical features. Under squared Euclidean
distance, a point's mean distance to a segment follows from the segment's moments and from how many of its members share
each of the point's categorical values. Silhouette scores are therefore exact, with no pairwise row comparisons.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    transform,
    zip_with,
)
from pyspark.sql.types import NumericType

from foresift.functions import constant, quoted
from foresift.functions.arrays import vector_sum
from foresift.functions.numeric import finite_or_default
from foresift.models.kmeans import fit_kmeans, nearest_centre
from foresift.models.scaling import Scaling
from foresift.operators.batches import from_matrix, to_matrix
from foresift.operators.ranking import top_k_per_group
from foresift.operators.skew import salted_join
from foresift.sources.tables import create_local_dataframe
from foresift.sources.workspace import materialize_with_size_stats

# K-means fits candidates on this many of each categorical feature's most frequent values. Evaluation uses all values.
PROPOSAL_VALUES = 64
# A clustering whose largest segment exceeds this fraction of rows only isolates outliers, so it is the last resort.
MAX_SEGMENT_SHARE = 0.9


@dataclass(frozen=True)
class Segmentation:
    """The ``members`` with ``segment_id``, ``segment_size`` and ``silhouette``, and ``scores`` for every clustering."""

    members: DataFrame
    scores: DataFrame
    numbers: Sequence[str]
    categories: Sequence[str]

    def _coordinates(self) -> DataFrame:
        """Return the count, sum and sum of squares per segment, feature and value (null for numeric features)."""
        numeric_structs = (
            F.struct(lit(name), lit(None), finite_or_default(quoted(name)))
            for name in self.numbers
        )
        categorical_structs = (
            F.struct(lit(name), quoted(name), lit(1)) for name in self.categories
        )
        structs = (
            struct.cast("struct<feature: string, value: string, x: double>")
            for struct in (*numeric_structs, *categorical_structs)
        )
        unpivoted_df = self.members.select(
            "segment_id", inline(array(*structs))
        ).dropna(subset="x")
        agg_exprs = ("count(*) AS n", "sum(x) AS total", "sum(x * x) AS squares")
        return unpivoted_df.groupBy("feature", "value", "segment_id").agg(
            *map(expr, agg_exprs)
        )

    def feature_ranking(self) -> DataFrame:
        """Rank each ``feature`` by ``separation``, the ratio of between-segment variance to total variance."""
        stats_df = materialize_with_size_stats(self._coordinates())
        segment_stats_df = stats_df.groupBy("feature", "segment_id").agg(
            expr("sum(total * total) / sum(n) AS explained")
        )
        value_stats_df = stats_df.groupBy("feature", "value").agg(
            *(F.sum(name).alias(name) for name in stats_df.columns[3:])
        )
        pooled_df = value_stats_df.groupBy("feature").agg(
            expr("sum(total * total) / sum(n) AS base"), F.sum("squares")
        )
        joined_df = (
            segment_stats_df.groupBy("feature")
            .sum("explained")
            .join(pooled_df, "feature")
        )
        separation_df = joined_df.toDF(
            "feature", "explained", "base", "squares"
        ).selectExpr(
            "feature",
            "IF(squares - base > 1e-12 * squares, (explained - base) / (squares - base), 0D) AS separation",
        )
        # An unpartitioned window is safe here: there is only one row per feature.
        return separation_df.withColumn(
            "feature_rank",
            row_number().over(Window.orderBy(desc("separation"), "feature")),
        )

    def profiles(self, features: Sequence[str], top_k: int = 3) -> DataFrame:
        """Return each feature's ``mean`` per segment; for categorical features, the proportion of each top value."""
        stats_df = materialize_with_size_stats(
            self._coordinates().filter(col("feature").isin(list(features)))
        )
        sizes_df = stats_df.groupBy("feature", "segment_id").agg(
            F.sum("n").alias("size")
        )
        top_values_df = top_k_per_group(
            stats_df,
            ["feature", "segment_id"],
            [desc("n"), "value"],
            top_k,
            "value_rank",
        )
        return top_values_df.join(sizes_df, ["feature", "segment_id"]).selectExpr(
            "segment_id", "feature", "value_rank", "value", "total / size AS mean"
        )


def _indicators(points_df: DataFrame) -> list[Column]:
    counts_df = (
        points_df.select(posexplode("values").alias("category", "value"))
        .groupBy("category", "value")
        .count()
    )
    top_values = top_k_per_group(
        counts_df, ["category"], [desc("count"), "value"], PROPOSAL_VALUES
    ).collect()
    vocabulary = sorted(
        (row["category"], row["rank"], row["value"]) for row in top_values
    )
    return [
        col("values")[category].eqNullSafe(value).cast("double")
        for category, _, value in vocabulary
    ]


def _assign_segments(
    points_df: DataFrame, k_values: Sequence[int], seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Add ``slots``, the point's segment index in each candidate clustering.

    Indices run consecutively across clusterings, and the returned offsets mark where each clustering starts.
    """
    vectors_df = materialize_with_size_stats(
        points_df.withColumn(
            "vector", concat("x", array(lit(0.0), *_indicators(points_df)))
        )
    )
    clusterings = fit_kmeans(vectors_df.withColumn("id", lit(0)), k_values, seed)
    centre_sets = [clustering.centres for _, clustering in sorted(clusterings.items())]
    if not centre_sets:
        return vectors_df.withColumn("slots", array(lit(0))), np.array([0, 1])
    offsets = np.cumsum([0, *map(len, centre_sets)])

    @arrow_udf("array<long>")
    def predict_segments(batch: pa.Array) -> pa.Array:
        return from_matrix(
            np.column_stack(
                [nearest_centre(to_matrix(batch), centres) for centres in centre_sets]
            )
            + offsets[:-1]
        )

    return (
        materialize_with_size_stats(
            vectors_df.withColumn("slots", predict_segments("vector")).drop("vector")
        ),
        offsets,
    )


def _with_category_matches(
    points_df: DataFrame, n_categories: int, n_segments: int
) -> DataFrame:
    """Add ``matches``: per segment, the number of members sharing the point's value, summed over categorical features."""
    exploded_df = points_df.select(
        posexplode("values").alias("category", "value"), explode("slots").alias("slot")
    )
    segment_counts = array(
        *(expr(f"count_if(slot = {i})") for i in range(n_segments))
    ).alias("more")
    counts_df = materialize_with_size_stats(
        exploded_df.groupBy("category", "value").agg(segment_counts)
    )
    points_df = points_df.withColumn(
        "matches", array_repeat(lit(0).cast("long"), n_segments)
    )
    for category in range(n_categories):
        lookup_df = counts_df.filter(col("category") == category).drop("category")
        joined_df = salted_join(
            points_df.withColumn("value", col("values")[category]),
            lookup_df,
            ["value"],
            null_safe=True,
        )
        points_df = joined_df.withColumn(
            "matches", zip_with("matches", "more", lambda a, b: a + b)
        ).drop("value", "more")
    return points_df


def find_segments(
    df: DataFrame,
    id_col: str,
    exclude_cols: Sequence[str] = (),
    k_values: Sequence[int] = range(2, 11),
    seed: int = 0,
) -> Segmentation:
    """Cluster rows on all columns except ``id_col`` and ``exclude_cols``, choosing the best k from ``k_values``.

    Missing and infinite numeric values are imputed with the mean, and null is its own categorical value. The best
    clustering has the highest mean silhouette, and its segments are numbered in order of their minimum ``id_col``.
    Identical points share a segment. The silhouette is 0 for a singleton segment, and for every row if all points are
    identical and form a single segment.
    """
    feature_fields = [
        field for field in df.schema if field.name not in (id_col, *exclude_cols)
    ]
    numeric = [
        field.name
        for field in feature_fields
        if isinstance(field.dataType, NumericType)
    ]
    categorical = [field.name for field in feature_fields if field.name not in numeric]
    features_df = df.select(*map(quoted, [id_col, *numeric, *categorical]))
    points_df = features_df.select(
        F.struct("*").alias("row"),
        array_append(Scaling.fit(features_df, numeric).point(), lit(0.0)).alias("x"),
        array(*(col(quoted(name)).cast("string") for name in categorical))
        .cast("array<string>")
        .alias("values"),
    )
    points_df, offsets = _assign_segments(points_df, k_values, seed)
    moments = (vector_sum(transform("x", lambda x: x**power)) for power in (1, 2))
    by_segment = points_df.withColumn("slot", explode("slots")).groupBy("slot")
    segment_stats = (
        by_segment.agg(count("*"), F.min(col("row")[id_col]), *moments)
        .toArrow()
        .sort_by("slot")
    )
    sizes, min_ids, sums, sum_squares = (
        segment_stats[1].to_numpy(),
        segment_stats[2].to_pylist(),
        *map(to_matrix, segment_stats.columns[3:]),
    )

    @arrow_udf("array<double>")
    def compute_silhouettes(
        x: pa.Array, matches: pa.Array, segment_indices: pa.Array
    ) -> pa.Array:
        x = to_matrix(x)
        assignments = to_matrix(segment_indices)
        segment_terms = 2 * (x @ sums.T + to_matrix(matches)) - sum_squares.sum(axis=1)
        mean_distances = np.maximum(
            (x**2).sum(axis=1, keepdims=True)
            + 2 * len(categorical)
            - segment_terms / sizes,
            0,
        )
        within = (
            np.take_along_axis(mean_distances, assignments, 1)
            * sizes[assignments]
            / np.maximum(sizes[assignments] - 1, 1)
        )
        np.put_along_axis(mean_distances, assignments, np.inf, 1)
        between = np.minimum.reduceat(mean_distances, offsets[:-1], axis=1)
        between = np.where(
            (sizes[assignments] > 1) & np.isfinite(between), between, within
        )
        return from_matrix(
            (between - within) / np.maximum(np.maximum(between, within), 1e-300)
        )

    matches_df = _with_category_matches(points_df, len(categorical), int(offsets[-1]))
    scored_df = materialize_with_size_stats(
        matches_df.select(
            "row", "slots", compute_silhouettes("x", "matches", "slots").alias("fits")
        )
    )
    candidates = []
    if len(sizes):
        mean_silhouettes = np.divide(
            scored_df.agg(vector_sum("fits")).first()[0], sizes[: offsets[1]].sum()
        )
        largest_shares = (
            np.maximum.reduceat(sizes, offsets[:-1]) / sizes[: offsets[1]].sum()
        )
        candidates = list(
            zip(
                np.diff(offsets).tolist(),
                mean_silhouettes.tolist(),
                largest_shares.tolist(),
            )
        )
    best_idx = max(
        range(len(candidates)),
        key=lambda i: (candidates[i][2] <= MAX_SEGMENT_SHARE, candidates[i][1]),
        default=0,
    )

    best_slice = slice(*offsets[best_idx : best_idx + 2])
    local_idx = (col("slots")[best_idx] - int(offsets[best_idx])).cast("int")
    members_df = scored_df.select(
        "row.*",
        constant(
            list(map(sorted(min_ids[best_slice]).index, min_ids[best_slice])),
            "array<int>",
        )[local_idx].alias("segment_id"),
        constant(sizes[best_slice].tolist(), "array<long>")[local_idx].alias(
            "segment_size"
        ),
        col("fits")[best_idx].alias("silhouette"),
    )
    scores = [(*candidate, i == best_idx) for i, candidate in enumerate(candidates)]
    schema = "n_segments int, mean_silhouette double, largest_share double, is_chosen boolean"
    return Segmentation(
        members_df,
        create_local_dataframe(df.sparkSession, scores, schema),
        numeric,
        categorical,
    )
