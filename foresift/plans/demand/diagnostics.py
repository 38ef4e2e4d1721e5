"""Statistical tests for demand series and their forecast residuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from foresift.catalog import job
from foresift.operators.series_tests import (
    RESIDUAL_TESTS,
    collect_series,
    hurst_exponents,
    residual_diagnostics,
    stationarity,
)
from foresift.plans.demand.inputs import (
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    read_actuals,
    read_forecasts,
)
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder


def _read_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect_series(
        read_table(spark, data_dir, "store_demand"), SERIES_KEYS, "week_start", "units"
    )


@job
def residual_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str = "backtest",
) -> DataFrame:
    """Test whether each series' forecast residuals are white noise. The saved table also includes the p-values."""
    joined = read_forecasts(spark, data_dir, "prediction", run=run).join(
        read_actuals(spark, data_dir), SERIES_WEEK_KEYS
    )
    residuals = collect_series(
        joined.withColumn("residual", expr("units - prediction")),
        SERIES_KEYS,
        "week_start",
        "residual",
    )
    results = save_table(
        residual_diagnostics(residuals),
        f"{resolve_job_folder(spark, output_dir)}/residual_tests",
    )
    return results.select(*SERIES_KEYS, "n", "durbin_watson", *RESIDUAL_TESTS)


@job
def stationarity_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ADF and KPSS stationarity tests on each series. The saved table also includes the critical values."""
    results = save_table(
        stationarity(_read_demand_series(spark, data_dir)),
        f"{resolve_job_folder(spark, output_dir)}/stationarity_tests",
    )
    return results.select(*SERIES_KEYS, "n", "n_lags", "adf_stat", "kpss_stat")


@job
def hurst_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' Hurst exponent: above 0.5 indicates persistence, below 0.5 mean reversion."""
    return hurst_exponents(_read_demand_series(spark, data_dir)).select(
        *SERIES_KEYS, "n_used", "hurst"
    )
