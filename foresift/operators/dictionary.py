"""Data dictionary generation: a profile of each column in a table, ranked by missing values."""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    pandas_udf,
    row_number,
)

from foresift.functions.distributions import shapiro_wilk_p
from foresift.functions.numeric import is_finite
from foresift.operators.checks import SEVERITY_THRESHOLDS, missing_severity
from foresift.operators.profiling import Cells, count_cells_where, column_moments
from foresift.operators.ranking import category_sort_order, top_k_per_group
from foresift.sources.tables import create_local_dataframe

SAMPLE_VALUES = 5
SHAPIRO_WILK_VALUES = 5000
SIGNIFICANCE = 0.05


def normality_flags(cells: Cells) -> DataFrame:
    """Compute a ``non_normal`` flag for each numeric column with more than two distinct finite values.

    All finite values are tested, using Shapiro-Wilk up to its sample size limit and Jarque-Bera above it.
    """

    @pandas_udf("double")
    def shapiro_wilk_udf(samples: pd.Series) -> pd.Series:
        return samples.map(shapiro_wilk_p).astype("float64")

    finite_values = cells.numbers().where(is_finite("value"))
    eligible = (
        finite_values.groupBy("column_name")
        .agg(count_distinct("value").alias("kinds"))
        .where("kinds > 2")
    )
    moments = column_moments(finite_values).join(eligible, "column_name")
    is_small = col("n") <= SHAPIRO_WILK_VALUES
    # Safe to broadcast: there is only one row of moments per column.
    grouped = finite_values.join(
        broadcast(moments.where(is_small)), "column_name", "left_semi"
    ).groupBy("column_name")
    sample_arrays = grouped.agg(
        expr("flatten(collect_list(array_repeat(value, int(n)))) AS sample")
    )
    jarque_bera_rejects = expr("n / 6 * (g1 * g1 + g2 * g2 / 4)") >= -2 * math.log(
        SIGNIFICANCE
    )
    return sample_arrays.select(
        "column_name", (shapiro_wilk_udf("sample") <= SIGNIFICANCE).alias("non_normal")
    ).union(moments.where(~is_small).select("column_name", jarque_bera_rejects))


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: type, exact counts, most frequent values, normality and ``report_rank`` by missing values."""
    cells = Cells.counted(df)
    value_counts = cells.of(df.columns, "string")
    counts = value_counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        count_cells_where(col("value").isNull()).alias("n_missing"),
        count("value").alias("n_distinct"),
    )
    top_values = top_k_per_group(
        value_counts.dropna(), ["column_name"], [desc("n"), "value"], SAMPLE_VALUES
    )
    samples = top_values.groupBy("column_name").agg(
        expr("sort_array(collect_list(struct(rank, value, n))) AS top")
    )
    profile = create_local_dataframe(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    for stats in (counts, samples, normality_flags(cells)):
        profile = profile.join(stats, "column_name", "left")
    report = profile.fillna(0, ["n_missing", "n_distinct"]).select(
        *("column_name", "data_type", "n_missing", "n_distinct"),
        expr("if(data_type = 'string', top[0].value, NULL) AS top_value"),
        expr("if(data_type = 'string', top[0].n, NULL) AS top_count"),
        expr("coalesce(to_json(top.value), '[]') AS sample_values"),
        "non_normal",
        missing_severity(100 * col("n_missing") / col("n_rows")).alias("severity"),
    )
    window = Window.orderBy(
        category_sort_order("severity", SEVERITY_THRESHOLDS),
        desc("n_missing"),
        "column_name",
    )
    return report.withColumn("report_rank", row_number().over(window))
