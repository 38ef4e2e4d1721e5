"""Data-quality reports and column profiles of the stored tables."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from foresift.catalog import job
from foresift.functions import quoted
from foresift.operators import profiling
from foresift.operators.checks import (
    TEXT_ISSUE_PATTERNS,
    profile_findings,
    run_row_checks,
    schema_findings,
    count_special_characters,
)
from foresift.operators.dictionary import describe_columns
from foresift.operators.importance import find_redundant_pairs
from foresift.operators.profiling import Cells
from foresift.operators.variants import FREQUENT_SHARE, group_spelling_variants
from foresift.sources.locations import CSV_KINDS, Location, parquet_tables
from foresift.sources.tables import log_report, read_table, save_table, spread
from foresift.sources.workspace import resolve_job_folder, materialize

ID_COLUMNS = ("customer_id", "policy_id")
CATEGORICAL_PROFILE_COLUMNS = (
    "addr_state",
    "emp_length",
    "grade",
    "home_ownership",
    "loan_term",
    "purpose",
    "sub_grade",
)


def run_quality_report(
    spark: SparkSession, source: Location, output: Location, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Run all quality checks on a table and save the findings. Profile and schema findings include a ``detail``."""
    # The checks scan the table four times, so materialize CSV input to avoid reparsing it.
    df = (
        materialize(source.read(spark))
        if source.kind in CSV_KINDS
        else source.read(spark)
    )
    overview = profiling.column_overview(df, FREQUENT_SHARE)
    cells = Cells.condensed(df, overview, id_cols, TEXT_ISSUE_PATTERNS.values())
    findings = [
        run_row_checks(cells, id_cols),
        schema_findings(df),
        profile_findings(cells, overview, id_cols),
    ]
    report = output.overwrite(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            findings,
        )
    )
    log_report(
        "Missing cells",
        report.filter("check_name = 'missing'").selectExpr(
            "coalesce(sum(n_rows), 0) AS total"
        ),
    )
    return report


@job
def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "loan_profiles",
) -> DataFrame:
    """Save a table's full quality report, and return its missing, malformed, outlier and duplicate row counts."""
    output = Location(
        "parquet", f"{resolve_job_folder(spark, output_dir)}/quality_report"
    )
    return (
        run_quality_report(
            spark, parquet_tables(data_dir, table)[table], output, ID_COLUMNS
        )
        .filter("detail IS NULL")
        .drop("detail")
    )


@job
def data_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "loan_profiles",
) -> DataFrame:
    """Describe each column's type, counts, typical values and normality, ordered by most missing values first."""
    df = read_table(spark, data_dir, table)
    log_report(
        table, df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")
    )
    dictionary_df = describe_columns(df).orderBy("report_rank")
    return save_table(
        dictionary_df, f"{resolve_job_folder(spark, output_dir)}/data_dictionary"
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    profiles = (
        profile_fn(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return reduce(DataFrame.unionByName, profiles)


@job
def numeric_column_profile(
    spark: SparkSession, data_dir: str, table: str = "policies"
) -> DataFrame:
    """Profile every numeric column and flag those that are skewed, heavy-tailed or highly variable."""
    df = read_table(spark, data_dir, table)
    numeric_df = df.select(*map(quoted, profiling.columns_of_type(df, NumericType)))
    return profiling.numeric_profile(Cells.counted(numeric_df), ID_COLUMNS)


@job
def approx_column_profile(
    spark: SparkSession, data_dir: str, table: str = "loan_transactions"
) -> DataFrame:
    """Profile a very large table in one pass without a shuffle, with approximate distinct counts and quantiles."""
    return profiling.approximate_profile(read_table(spark, data_dir, table), ID_COLUMNS)


@job
def correlated_columns(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("loan_profiles", "policies"),
) -> DataFrame:
    """Compute pairwise correlations between numeric columns and flag highly correlated pairs."""
    return _profile_tables(
        spark,
        data_dir,
        tables,
        lambda df: profiling.column_correlations(df, ID_COLUMNS),
    )


@job
def duplicate_subsets(
    spark: SparkSession, data_dir: str, table: str = "loan_transactions"
) -> DataFrame:
    """Count exact duplicate rows, and find the column subsets with the most additional duplicates."""
    return profiling.duplicate_report(spread(read_table(spark, data_dir, table)))


@job
def column_type_suggestions(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("loan_profiles", "policies"),
) -> DataFrame:
    """Suggest a narrower data type for each column whose values can all be safely cast."""
    return _profile_tables(spark, data_dir, tables, profiling.type_suggestions)


@job
def date_format_detection(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("flights", "loan_profiles", "loan_transactions"),
) -> DataFrame:
    """Detect string columns containing dates, infer their format, and count the values that do not match it."""
    return _profile_tables(
        spark, data_dir, tables, lambda df: profiling.detect_date_formats(Cells(df))
    )


@job
def format_consistency(
    spark: SparkSession, data_dir: str, table: str = "loan_profiles"
) -> DataFrame:
    """Report string columns with inconsistent casing or where only some values match a common pattern."""
    return profiling.detect_text_patterns(Cells(read_table(spark, data_dir, table)))


@job
def special_characters(
    spark: SparkSession, data_dir: str, table: str = "loan_transactions"
) -> DataFrame:
    """Count each special character in a table's string columns that could break SQL, a shell or a file format."""
    return count_special_characters(spread(read_table(spark, data_dir, table)))


@job
def text_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of frequent purchase descriptions and job titles."""
    descriptions = Cells(read_table(spark, data_dir, "loan_transactions")).of(
        ["description"], "string"
    )
    titles = Cells(read_table(spark, data_dir, "loan_profiles")).of(
        ["emp_title"], "string"
    )
    return group_spelling_variants(descriptions.unionByName(titles))


@job
def redundant_feature_pairs(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = CATEGORICAL_PROFILE_COLUMNS,
    target: str = "fraud_case",
) -> DataFrame:
    """Measure redundancy for each pair of loan profile features, naming the more predictive of the two first."""
    return find_redundant_pairs(
        read_table(spark, data_dir, "loan_profiles"), features, target
    )
