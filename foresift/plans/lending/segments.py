"""Borrower segment summaries and sampling for external tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, concat_ws, count, desc

from foresift.catalog import job
from foresift.functions.arrays import ordered_concat
from foresift.functions.numeric import finite_or_default
from foresift.operators.ranking import deduplicate_by_key, top_k_per_group
from foresift.operators.reshape import fill_by_type
from foresift.operators.sampling import sample_rows
from foresift.sources.tables import read_table


def describe_segments(
    df: DataFrame,
    segment_column: str,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str],
    top_k: int = 3,
) -> DataFrame:
    """Return each segment's row count, numeric means, and a text summary of its most frequent categorical values.

    This lets a person or a language model name the segment or cluster without access to row-level data.
    """
    segmented_df = df.dropna(subset=[segment_column])
    value_counts = (
        segmented_df.unpivot(
            [segment_column], list(categorical_columns), "feature", "value"
        )
        .dropna()
        .groupBy(segment_column, "feature", "value")
        .count()
    )
    top_values = top_k_per_group(
        value_counts, [segment_column, "feature"], [desc("count"), "value"], top_k
    )
    feature_summaries = top_values.groupBy(segment_column, "feature").agg(
        ordered_concat("value", ["rank"], ", ").alias("values")
    )
    segment_summaries = feature_summaries.groupBy(segment_column).agg(
        ordered_concat(concat_ws(": ", "feature", "values"), ["feature"], "; ").alias(
            "typical_values"
        )
    )
    segment_stats = segmented_df.groupBy(segment_column).agg(
        count("*").alias("n_rows"),
        *(
            avg(finite_or_default(name)).alias(f"{name}_mean")
            for name in numeric_columns
        ),
    )
    return segment_stats.join(segment_summaries, segment_column, "left")


@job
def grade_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize borrowers in each credit grade by their most frequent categorical values and numeric means."""
    profiles = read_table(spark, data_dir, "loan_profiles")
    return describe_segments(
        profiles,
        "grade",
        ["emp_length", "home_ownership", "purpose"],
        ["annual_inc", "loan_amnt", "int_rate"],
    )


@job
def borrower_sample(
    spark: SparkSession, data_dir: str, rows: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw a reproducible borrower sample and fill missing values, for tools that need small, null-free inputs."""
    borrowers = deduplicate_by_key(
        read_table(spark, data_dir, "loan_profiles").drop("email"), ["customer_id"]
    )
    return fill_by_type(sample_rows(borrowers, ["customer_id"], rows, seed))
