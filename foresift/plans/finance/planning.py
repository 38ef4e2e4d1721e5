"""Financial planning: monthly resampling, year-over-year growth and twelve-month revenue forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    try_divide,
    when,
)

from foresift.catalog import job
from foresift.functions.dates import month_number, month_start, parse_date
from foresift.functions.numeric import (
    clip,
    floor_div,
    growth_pct,
    is_finite,
    null_to_zero,
)
from foresift.operators.reshape import melt
from foresift.operators.series import fill_periods, growth_metrics, resample
from foresift.operators.skew import salted_join
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize

SERIES_KEYS = ["is_total", "segment"]
# Fraction of last year's growth applied to the forecast, after clipping the growth to +/- MAX_GROWTH.
TREND_DAMPING = 0.5
MAX_GROWTH = 0.5
MAX_SEASONAL_FACTOR = 12.0
# Prior weight, in years, that shrinks each seasonal index toward 1 so one outlier year is not treated as seasonality.
NEUTRAL_YEARS = 2


@job
def monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each customer's transactions to a gap-filled monthly series."""
    transactions = read_table(spark, data_dir, "loan_transactions").withColumn(
        "day", parse_date("txn_date")
    )
    monthly = resample(
        transactions.dropna(subset=["customer_id", "day"]),
        keys=["customer_id"],
        day="day",
        unit="month",
        numbers=["amount"],
        categories=["account_id"],
        texts=["description"],
    )
    return monthly.withColumnsRenamed(
        {"account_id": "last_account", "description": "description_length"}
    )


def read_monthly_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``revenue`` by market ``segment`` and ``month`` number, omitting months without orders."""
    orders = read_table(spark, data_dir, "orders").filter(is_finite("o_totalprice"))
    sales = orders.select(
        "o_custkey", month_number("o_orderdate").alias("month"), "o_totalprice"
    ).dropna()
    segments = (
        read_table(spark, data_dir, "customer")
        .selectExpr("c_custkey AS o_custkey", "c_mktsegment AS segment")
        .dropna()
    )
    return (
        salted_join(sales, segments, ["o_custkey"])
        .groupBy("segment", "month")
        .agg(F.sum("o_totalprice").alias("revenue"))
    )


def _add_total_series(monthly: DataFrame, *extra_keys: str) -> DataFrame:
    melted = melt(
        monthly,
        ["month", *extra_keys, "revenue"],
        "is_total",
        {False: {"segment": "segment"}, True: {"segment": lit("Total")}},
    )
    return melted.groupBy(*SERIES_KEYS, "month", *extra_keys).agg(
        F.sum("revenue").alias("revenue")
    )


@job
def segment_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per segment and in total, with month-over-month, year-over-year and YTD growth."""
    filled = fill_periods(
        _add_total_series(read_monthly_segment_revenue(spark, data_dir)),
        SERIES_KEYS,
        "month",
    )
    monthly = filled.select(
        *SERIES_KEYS,
        month_start("month").alias("month_start"),
        null_to_zero("revenue").alias("revenue"),
    )
    return growth_metrics(monthly, SERIES_KEYS, "month_start", "revenue")


def _year_offset() -> Column:
    """Return a month's twelve-month period: 0 for the forecast year, -1 for the prior year, and so on."""
    return floor_div("ahead", 12)


def _revenue_in_year(year_offset: int) -> Column:
    return when(_year_offset() == year_offset, col("revenue"))


def forecast_next_year(
    monthly: DataFrame,
    max_growth: float = MAX_GROWTH,
    max_season: float = MAX_SEASONAL_FACTOR,
) -> DataFrame:
    """Return each segment's actuals for complete months, plus a twelve-month forecast.

    The latest month is treated as incomplete and is the first forecast month (``ahead`` = 0). Each forecast is the
    trailing twelve-month mean, adjusted by a damped trend and multiplied by the month's seasonal index.
    """
    actuals = monthly.withColumn(
        "ahead", col("month") - monthly.agg(F.max("month")).scalar()
    ).filter("ahead < 0")
    calendar = fill_periods(actuals, ["segment"], "ahead", until=lit(11))
    segment_window = Window.partitionBy("segment")
    year_window = Window.partitionBy("segment", _year_offset())
    month_window = Window.partitionBy("segment", pmod("ahead", lit(12)))
    smoothed_ratio_sum = null_to_zero(F.sum("ratio").over(month_window)) + NEUTRAL_YEARS
    with_seasonality = (
        calendar.withColumn("revenue", when(col("ahead") < 0, null_to_zero("revenue")))
        .withColumn(
            "month", F.max(expr("month - ahead")).over(segment_window) + col("ahead")
        )
        .withColumn(
            "ratio",
            clip(
                try_divide("revenue", avg("revenue").over(year_window)), 0.0, max_season
            ),
        )
        .withColumn(
            "index",
            smoothed_ratio_sum / (count("ratio").over(month_window) + NEUTRAL_YEARS),
        )
    )
    level, prior_level = (
        avg(_revenue_in_year(offset)).over(segment_window) for offset in (-1, -2)
    )
    growth = clip(
        null_to_zero(try_divide(level, prior_level) - 1), -max_growth, max_growth
    )
    seasonal_factor = col("index") / avg(when(_year_offset() == 0, col("index"))).over(
        segment_window
    )
    revenue = coalesce(
        "revenue", level * (1 + TREND_DAMPING * growth) * seasonal_factor
    )
    return with_seasonality.select(
        "segment", "month", "ahead", revenue.alias("revenue")
    )


@job
def segment_plan_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_growth: float = MAX_GROWTH,
    max_season: float = MAX_SEASONAL_FACTOR,
) -> DataFrame:
    """Forecast each segment's revenue for the next twelve months and compare it with the previous two years.

    Last year's growth is clipped to +/- ``max_growth``. Each month's ratio to its year's monthly mean is capped at
    ``max_season``.
    """
    plan = _add_total_series(
        forecast_next_year(
            materialize(read_monthly_segment_revenue(spark, data_dir)),
            max_growth,
            max_season,
        ),
        "ahead",
    )
    monthly_plan = plan.select(
        *SERIES_KEYS,
        month_start("month").alias("month_start"),
        "ahead",
        expr("ahead >= 0 AS is_forecast"),
        "revenue",
    )
    year_offsets = {"forecast_total": 0, "prior_total": -1, "earlier_total": -2}
    totals = (
        save_table(
            monthly_plan, f"{resolve_job_folder(spark, output_dir)}/monthly_plan"
        )
        .filter("NOT is_total")
        .groupBy("segment")
        .agg(
            *(
                null_to_zero(F.sum(_revenue_in_year(offset))).alias(name)
                for name, offset in year_offsets.items()
            )
        )
    )
    return totals.select(
        "*",
        growth_pct("forecast_total", "prior_total").alias("forecast_growth_pct"),
        growth_pct("prior_total", "earlier_total").alias("prior_growth_pct"),
    )
