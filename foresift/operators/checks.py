"""Data-quality checks for any table. Checks are selected by column type."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    regexp_extract_all,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, TimestampNTZType

from foresift.functions import quoted
from foresift.operators import profiling
from foresift.operators.profiling import (
    Cells,
    count_cells_where,
    column_moments,
    columns_of_type,
    stack_columns,
)
from foresift.operators.variants import group_spelling_variants
from foresift.sources.files import clean_name
from foresift.sources.tables import create_local_dataframe

# Characters that tend to break SQL, shell commands and file formats.
SPECIAL_CHARACTERS = ";'\"`*/\\#&$%^~|><"
SPECIAL_PATTERN = (
    "[" + "".join(f"\\x{ord(character):02x}" for character in SPECIAL_CHARACTERS) + "]"
)

TEXT_ISSUE_PATTERNS = {
    "leading_space": r"\A ",
    "trailing_space": r" (?![\s\S])",
    "double_space": "  ",
    "special_character": SPECIAL_PATTERN,
}
# Missing-value percentage above which each severity applies, ordered from most to least severe.
SEVERITY_THRESHOLDS = {"High": 25, "Moderate": 5, "Low": 0}
OUTLIER_DEVIATIONS = 3
INLIER_DEVIATIONS = 0.1
INLIER_SHARE = 0.2
INLIER_MIN_VALUES = 10


def _unpivot_findings(counts: DataFrame, checks: Sequence[str]) -> DataFrame:
    return counts.unpivot(["column_name", "base"], list(checks), "check_name", "n_rows")


def missing_severity(pct: Column) -> Column:
    """Map a missing-value percentage to a severity level, or null if no values are missing."""
    return coalesce(
        *(
            when(pct > threshold, severity)
            for severity, threshold in SEVERITY_THRESHOLDS.items()
        )
    )


def _check_missing(cells: Cells) -> DataFrame:
    grouped = cells.of(cells.table.columns, "string").groupBy("column_name")
    null_count = count_cells_where(col("value").isNull()).alias("missing")
    return _unpivot_findings(
        grouped.agg(F.sum("n").alias("base"), null_count), ["missing"]
    )


def _check_text(cells: Cells) -> DataFrame:
    issue_counts = (
        count_cells_where(col("value").rlike(pattern)).alias(name)
        for name, pattern in TEXT_ISSUE_PATTERNS.items()
    )
    return _unpivot_findings(
        cells.texts()
        .dropna()
        .groupBy("column_name")
        .agg(F.sum("n").alias("base"), *issue_counts),
        TEXT_ISSUE_PATTERNS,
    )


def _check_numeric(cells: Cells, id_cols: Sequence[str]) -> DataFrame:
    value = col("value")
    numeric_df = cells.numbers(id_cols).dropna()
    deviation = F.abs(value - col("mean"))
    # The statistics have one row per column, so they are small enough to broadcast.
    counts = (
        numeric_df.join(
            broadcast(column_moments(numeric_df).drop("n", "g1", "g2").dropna()),
            "column_name",
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("base"),
            count_cells_where(deviation > OUTLIER_DEVIATIONS * col("std")).alias(
                "outlier"
            ),
            count_cells_where(deviation < INLIER_DEVIATIONS * col("std")).alias(
                "central"
            ),
            bool_or((value > col("min_value")) & (value < col("max_value"))).alias(
                "has_a_third_value"
            ),
        )
    )
    has_excess_inliers = (col("base") >= INLIER_MIN_VALUES) & (
        col("central") / col("base") > INLIER_SHARE
    )
    non_binary = counts.filter("has_a_third_value").withColumn(
        "inlier", when(has_excess_inliers, col("central"))
    )
    return _unpivot_findings(non_binary, ["outlier", "inlier"])


def _check_duplicates(df: DataFrame) -> DataFrame:
    hash_inputs = [
        (
            quoted(field.name)
            if isinstance(field.dataType, AtomicType)
            else to_json(quoted(field.name))
        )
        for field in df.schema
    ]
    # Shuffle 128-bit hashes instead of full rows. xxhash64 skips nulls, so include a null flag for each column.
    hashes = (
        xxhash64(lit(seed), *hash_inputs, *map(isnull, hash_inputs)).alias(seed)
        for seed in "ab"
    )
    hash_counts = df.groupBy(*hashes).agg(count("*").alias("_copies"))
    counts = hash_counts.selectExpr(
        "'*' AS column_name", "sum(_copies) AS base", "sum(_copies - 1) AS duplicate"
    )
    return _unpivot_findings(counts, ["duplicate"])


def run_row_checks(cells: Cells, id_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per failing ``check_name`` and ``column_name``, with ``n_rows``, ``pct`` and ``severity``.

    Checks for missing values, extra spaces, special characters, outliers, values concentrated at the mean, and
    duplicate rows. ``cells`` must be condensed (pre-aggregated). ``id_cols`` are numeric identifier columns to exclude
    from distribution checks.
    """
    findings = [
        _check_missing(cells),
        _check_text(cells),
        _check_numeric(cells, id_cols),
    ]
    pct = 100 * col("n_rows") / col("base")
    return (
        reduce(DataFrame.unionByName, [*findings, _check_duplicates(cells.table)])
        .filter("n_rows > 0")
        .select(
            "check_name",
            "column_name",
            "n_rows",
            pct.alias("pct"),
            when(col("check_name") == "missing", missing_severity(pct)).alias(
                "severity"
            ),
        )
    )


def count_special_characters(df: DataFrame) -> DataFrame:
    """Count affected rows and ``occurrences`` per string column and special ``character``, with an ``example``."""
    strings_df = stack_columns(df, columns_of_type(df, StringType), "string")
    matches = strings_df.withColumn(
        "found", regexp_extract_all("value", lit(SPECIAL_PATTERN), 0)
    )
    return (
        matches.withColumn("character", explode(array_distinct("found")))
        .groupBy("column_name", "character")
        .agg(
            count("*").alias("n_rows"),
            expr(
                "sum(size(found) - size(array_remove(found, character))) AS occurrences"
            ),
            F.min("value").alias("example"),
        )
    )


def schema_findings(df: DataFrame) -> DataFrame:
    """Flag column names with extra spaces or special characters (suggesting a fix), and timezone-naive timestamps."""
    findings = []
    for name in df.columns:
        issues = [
            issue
            for issue, pattern in TEXT_ISSUE_PATTERNS.items()
            if re.search(pattern, name)
        ]
        if issues:
            findings.append(
                (
                    "column_name",
                    name,
                    f"{', '.join(issues)}; rename to {clean_name(name)}",
                )
            )
    findings += [
        ("time_zone", name, "timestamps have no time zone")
        for name in columns_of_type(df, TimestampNTZType)
    ]
    return create_local_dataframe(
        df.sparkSession,
        findings,
        "check_name string, column_name string, detail string",
    )


def profile_findings(
    cells: Cells, overview: DataFrame, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Combine date, type, distribution, correlation, format and spelling-variant findings, each with a ``detail``."""

    def to_findings(
        profile: DataFrame, check: str, n_rows: str, detail: str
    ) -> DataFrame:
        return profile.selectExpr(
            f"'{check}' AS check_name",
            "column_name",
            f"{n_rows} AS n_rows",
            f"{detail} AS detail",
        )

    correlations = profiling.column_correlations(
        cells.table, id_cols
    ).withColumnRenamed("column_1", "column_name")
    variants = group_spelling_variants(cells.distinct_texts())
    findings = [
        to_findings(
            profiling.detect_date_formats(cells),
            "date_format",
            "n_failing",
            "'dates written as ' || date_format",
        ),
        to_findings(overview, "type", "n_values", "'could be ' || suggested_type"),
        to_findings(
            profiling.numeric_profile(cells, id_cols),
            "distribution",
            "n",
            "nullif(issues, '')",
        ),
        to_findings(
            correlations, "correlation", "n", "lower(strength) || ' with ' || column_2"
        ),
        to_findings(
            profiling.detect_text_patterns(cells), "format", "n_matching", "shape"
        ),
        to_findings(
            variants.filter("variant <> representative"),
            "text_variant",
            "n_rows",
            "variant || ' -> ' || representative",
        ),
    ]
    return reduce(DataFrame.unionByName, findings).filter("detail IS NOT NULL")
