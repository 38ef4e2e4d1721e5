"""Helpers for reading job inputs and writing job results as Parquet tables."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from foresift.functions import constant

logger = logging.getLogger(__name__)

MAX_SPREAD_PARTITIONS = 64


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back to avoid recomputation downstream."""
    df.write.mode("overwrite").parquet(path)
    logger.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``, creating it if it does not exist."""
    df.write.mode("append").parquet(path)
    logger.info("Appended to %s", path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from JVM literals, so that evaluating it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_literal = constant(
        [dict(zip(struct_type.names, row)) for row in rows],
        f"array<{struct_type.simpleString()}>",
    )
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def spread(source_df: DataFrame) -> DataFrame:
    """Repartition data read from storage before expensive work if it has too few partitions to use most cores."""
    num_partitions = min(
        source_df.sparkSession.sparkContext.defaultParallelism, MAX_SPREAD_PARTITIONS
    )
    return (
        source_df.repartition(num_partitions)
        if 2 * source_df.rdd.getNumPartitions() <= num_partitions
        else source_df
    )


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str = "The input"
) -> None:
    """Raise a ``ValueError`` listing the missing and available columns if any of ``required_cols`` are absent."""
    missing_cols = sorted(set(required_cols) - set(df.columns))
    if missing_cols:
        raise ValueError(
            f"{source_name} lacks the columns {missing_cols}; it has {df.columns}."
        )


def log_report(title: str, report_df: DataFrame) -> None:
    """Log every row of a summary DataFrame."""
    for row in report_df.toLocalIterator():
        logger.info("%s: %s", title, row.asDict())
