"""Inputs for marketing-mix models: date validation, lagged revenue, adstock and holiday features."""

import re
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, posexplode

from foresift.catalog import job
from foresift.functions import constant
from foresift.functions.numeric import finite_or_default
from foresift.operators.joins import with_adjacent_events
from foresift.operators.profiling import count_missing_values
from foresift.operators.ranking import first_per_group
from foresift.operators.reshape import melt
from foresift.operators.series import (
    Adstock,
    adstock,
    repartition_by_series,
    find_date_issues,
    recent_values,
    series_window,
    trailing_mean,
)
from foresift.operators.skew import HotKeys
from foresift.sources.tables import log_report, read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize

MARKET_KEYS = ["market_id"]
MARKET_WEEK_KEYS = ["market_id", "week_start"]
CHANNELS = ("tv", "ooh", "print", "search", "social")
SPEND_COLUMNS = tuple(f"{channel}_spend" for channel in CHANNELS)
MIN_ADSTOCK = 1.0
# Column names often use an underscore in place of the decimal point.
ADSTOCK_NAME_PATTERN = re.compile(
    rf"({'|'.join(CHANNELS)})(?![a-z]).*L=(\d+), P=(\d+), D=(\d+(?:[._]\d+)?)"
)
CARRY_OVER_GRID = tuple(
    Adstock(*params) for params in product((4, 8, 12), range(4), (0.6, 0.8))
)


def read_market_weeks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the market and week keys plus the given columns, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, "marketing_weeks")
        .select(*MARKET_WEEK_KEYS, *columns)
        .distinct()
    )


def named_carry_over(feature: str) -> tuple[str, Adstock]:
    """Parse the channel prefix and adstock parameters (length, peak and decay) from a feature name."""
    if not (match := ADSTOCK_NAME_PATTERN.match(feature)):
        raise ValueError(
            f"{feature!r} does not name one of {CHANNELS} with L=, P= and D=."
        )
    return match[1], Adstock(
        int(match[2]), int(match[3]), float(match[4].replace("_", "."))
    )


@job
def marketing_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each market's reporting frequency and list missing or off-schedule dates."""
    return find_date_issues(
        read_table(spark, data_dir, "marketing_weeks"), MARKET_KEYS, "week_start"
    )


@job
def marketing_mix_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = 7,
    peak: int = 1,
    decay: float = 0.8,
    tuned: Sequence[str] = (),
) -> DataFrame:
    """Build the marketing-mix training table: revenue lags, trailing revenue means, and each channel's adstock.

    ``tuned`` overrides the adstock parameters per channel using model feature names such as ``tv (L=8, P=2, D=0_6)``.
    """
    adstock_params = dict.fromkeys(CHANNELS, Adstock(length, peak, decay)) | dict(
        map(named_carry_over, tuned)
    )
    weekly_df = materialize(
        read_market_weeks(spark, data_dir, "revenue", *SPEND_COLUMNS)
    )
    log_report(
        "Missing values", count_missing_values(weekly_df).filter("n_missing > 0")
    )
    log_report(
        "Irregular dates",
        find_date_issues(weekly_df, MARKET_KEYS, "week_start")
        .groupBy("problem")
        .count(),
    )
    window = series_window(MARKET_KEYS, "week_start")
    max_length = max(adstock_params.values()).length
    revenue = finite_or_default("revenue")
    with_spend_lags = weekly_df.withColumns(
        {spend: recent_values(spend, max_length, window) for spend in SPEND_COLUMNS}
    )
    features = with_spend_lags.select(
        *MARKET_WEEK_KEYS,
        *(
            F.lag(revenue, lag).over(window).alias(f"revenue_lag_{lag}")
            for lag in (1, 4, 12)
        ),
        *(
            trailing_mean(revenue, span, 7, MARKET_KEYS, "week_start").alias(
                f"revenue_avg_{span}"
            )
            for span in (4, 12)
        ),
        *(
            params.adstock(f"{channel}_spend", MIN_ADSTOCK).alias(f"{channel}_adstock")
            for channel, params in adstock_params.items()
        ),
    )
    return save_table(features, f"{resolve_job_folder(spark, output_dir)}/mix_features")


@job
def nearest_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days between each week's start and its market's nearest, previous and next holiday."""
    holiday_weeks = read_table(spark, data_dir, "marketing_weeks").dropna(
        subset=["holiday", "holiday_date"]
    )
    holidays = holiday_weeks.groupBy(*MARKET_KEYS, "holiday_date").agg(
        min_by("holiday", "week_start").alias("holiday")
    )
    with_holidays = with_adjacent_events(
        read_market_weeks(spark, data_dir),
        holidays,
        MARKET_KEYS,
        "week_start",
        "holiday_date",
        HotKeys.none(),
    )
    distances = with_holidays.selectExpr(
        "*",
        "datediff(week_start, previous.holiday_date) AS days_since",
        "datediff(next.holiday_date, week_start) AS days_until",
    )
    next_is_nearer = "days_since IS NULL OR days_until < days_since"
    return distances.selectExpr(
        *MARKET_WEEK_KEYS,
        f"if({next_is_nearer}, -days_until, days_since) AS days_from_holiday",
        f"if({next_is_nearer}, next.holiday, previous.holiday) AS holiday",
        "days_since",
        "days_until",
    )


@job
def adstock_grid_search(
    spark: SparkSession, data_dir: str, grid: Sequence[Adstock] = CARRY_OVER_GRID
) -> DataFrame:
    """Find the simplest adstock parameters that maximize correlation with revenue for each market and channel."""
    grid, max_length, window = (
        sorted(grid),
        max(grid).length,
        series_window(MARKET_KEYS, "week_start"),
    )
    weekly_df = repartition_by_series(
        read_market_weeks(spark, data_dir, "revenue", *SPEND_COLUMNS), MARKET_KEYS
    ).withColumns(
        {
            "revenue": finite_or_default("revenue"),
            **{
                spend: recent_values(spend, max_length, window)
                for spend in SPEND_COLUMNS
            },
        }
    )
    columns_by_channel = {
        channel: {"recent": spend} for channel, spend in zip(CHANNELS, SPEND_COLUMNS)
    }
    channel_df = melt(
        weekly_df.dropna(subset=["revenue"]),
        [*MARKET_KEYS, "revenue"],
        "channel",
        columns_by_channel,
    )
    weights = constant(
        [(params.weights + [0.0] * max_length)[:max_length] for params in grid],
        "array<array<double>>",
    )
    correlation = "try_divide(covar_pop(adstock, revenue), stddev_pop(adstock) * stddev_pop(revenue))"
    scored = (
        channel_df.select("*", posexplode(weights).alias("setting", "weights"))
        .withColumn(
            "adstock",
            adstock(
                "recent", [f"weights[{lag}]" for lag in range(max_length)], MIN_ADSTOCK
            ),
        )
        .groupBy(*MARKET_KEYS, "channel", "setting")
        .agg(expr(correlation).alias("correlation"))
        .withColumn(
            "best",
            F.max("correlation").over(Window.partitionBy(*MARKET_KEYS, "channel")),
        )
    )
    best_df = first_per_group(
        scored.filter("correlation >= best - 1e-6"),
        [*MARKET_KEYS, "channel"],
        ["setting"],
    )
    params = constant(
        list(map(vars, grid)), "array<struct<length: int, peak: int, decay: double>>"
    )[col("setting")]
    return best_df.withColumn("setting", params).selectExpr(
        *MARKET_KEYS,
        "channel",
        "setting.length AS length_weeks",
        "setting.peak",
        "setting.decay",
        "correlation",
    )
