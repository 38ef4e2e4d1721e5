"""Feature distribution drift from a baseline, measured per period."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    when,
)

from foresift.functions.numeric import sum_columns, finite_or_default
from foresift.operators.ordered import discrete_quantile, value_distribution
from foresift.operators.reshape import melt
from foresift.operators.skew import salted_join
from foresift.sources.workspace import materialize_with_size_stats

# Distances between period proportions p and baseline proportions q. Each row represents `bins` bins with equal counts.
DISTANCES = {
    "psi": "sum(bins * (p - q) * ln(p / q))",
    "kl": "sum(bins * p * ln(p / q))",
    "js": "sum(bins * (p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q)))) / 2",
    "hellinger": "sqrt(sum(bins * pow(sqrt(p) - sqrt(q), 2)) / 2)",
    "dissimilarity": "sum(bins * abs(p - q)) / 2",
}


def _count_by_bin(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    n_bins: int,
) -> DataFrame:
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    features = {
        name: {"number": finite_or_default(name).cast("double"), "text": null_string}
        for name in numeric
    }
    features |= {
        name: {"number": null_double, "text": col(name).cast("string")}
        for name in categorical
    }
    values = melt(df, [*keys, period], "feature", features)
    baseline = value_distribution(
        values.filter(col(period).isNull()), [*keys, "feature"], "number"
    )
    edges = baseline.groupBy(*keys, "feature").agg(
        array(
            *(discrete_quantile(Fraction(edge, n_bins)) for edge in range(1, n_bins))
        ).alias("edges")
    )
    bin_idx = sum_columns(
        expr(f"if(edges[{i}] < number, 1, 0)") for i in range(n_bins - 1)
    )
    label = when(col("number").isNotNull(), bin_idx.cast("string")).otherwise(
        col("text")
    )
    binned = salted_join(
        values, materialize_with_size_stats(edges), [*keys, "feature"], "left"
    )
    # The prefix stops real values from colliding with the missing-value bin, which avoids a null join key.
    bin_key = coalesce(concat(lit("="), label), lit("missing"))
    return materialize_with_size_stats(
        binned.groupBy(*keys, "feature", period, bin_key.alias("bin")).agg(
            count("*").alias("n")
        )
    )


def drift_by_period(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    n_bins: int = 10,
) -> DataFrame:
    """Compute the five ``DISTANCES`` per group, period and ``feature``. Rows with a null ``period`` are the baseline.

    Numeric features are binned by baseline quantile and categorical features by value; missing values get their own
    bin. A pseudocount of 0.5 is added to every bin that is non-empty in the baseline or the period.
    """
    counts = _count_by_bin(df, keys, period, numeric, categorical, n_bins)
    feature_keys = [*keys, "feature"]
    group_keys = [*keys, period, "feature"]
    period_counts = counts.filter(col(period).isNotNull())
    periods = period_counts.groupBy(*feature_keys).agg(
        collect_set(period).alias("periods")
    )
    baseline = salted_join(
        counts.filter(col(period).isNull()), periods, feature_keys
    ).select(
        *feature_keys,
        explode("periods").alias(period),
        "bin",
        col("n").alias("expected"),
    )
    joined = period_counts.join(baseline, [*group_keys, "bin"], "full").fillna(
        0, ["n", "expected"]
    )
    # Bins with the same pair of counts contribute equally, so even high-cardinality features reduce to a few rows.
    grouped_bins = joined.groupBy(*group_keys, "n", "expected").agg(
        count("*").alias("bins")
    )

    def smoothed_proportion(count_col: str) -> Column:
        smoothed = col(count_col) + 0.5
        return smoothed / F.sum(col("bins") * smoothed).over(
            Window.partitionBy(*group_keys)
        )

    proportions = grouped_bins.withColumns(
        {"p": smoothed_proportion("n"), "q": smoothed_proportion("expected")}
    )
    return proportions.groupBy(*group_keys).agg(
        *(expr(formula).alias(name) for name, formula in DISTANCES.items())
    )


def drift_risk(
    importance: Mapping[str, float],
    psi_threshold: float = 0.2,
    min_importance: float = 0.5,
) -> Column:
    """Return 'green' if ``psi`` is below the threshold, else 'orange' for a low-importance ``feature``, else 'red'."""
    low_importance = [
        name for name, weight in importance.items() if weight < min_importance
    ]
    return (
        when(col("psi") < psi_threshold, "green")
        .when(col("feature").isin(low_importance), "orange")
        .otherwise("red")
    )
