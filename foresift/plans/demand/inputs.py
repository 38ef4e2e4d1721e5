"""Readers for weekly demand and forecasts. Source rows can arrive more than once, so each reader deduplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foresift.functions import ColumnOrName
from foresift.functions.numeric import is_finite
from foresift.sources.tables import read_table

SERIES_KEYS = ["store_sku"]
SERIES_WEEK_KEYS = ["store_sku", "week_start"]


def read_demand(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read deduplicated demand per series and week, with the given additional columns."""
    return (
        read_table(spark, data_dir, "store_demand")
        .select(*SERIES_WEEK_KEYS, *columns)
        .distinct()
    )


def read_actuals(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Like :func:`read_demand`, but include ``units`` and keep only rows where it is finite."""
    return read_demand(spark, data_dir, "units", *columns).filter(is_finite("units"))


def read_forecasts(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName, run: str | None = None
) -> DataFrame:
    """Read deduplicated forecasts per series and week for one ``run``, or for all runs with a ``run_name`` column."""
    forecasts = read_table(spark, data_dir, "demand_forecasts")
    if run is None:
        return forecasts.select(*SERIES_WEEK_KEYS, "run_name", *columns).distinct()
    return (
        forecasts.filter(col("run_name") == run)
        .select(*SERIES_WEEK_KEYS, *columns)
        .distinct()
    )
