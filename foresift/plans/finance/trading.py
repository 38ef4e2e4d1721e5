"""Intraday volume profiles per symbol, used by trading desks to schedule large orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    hour,
    lit,
    map_from_entries,
    map_zip_with,
    minute,
    struct,
    to_date,
    try_divide,
    unix_date,
)

from foresift.catalog import job
from foresift.functions import constant
from foresift.functions.dates import to_utc_instant
from foresift.functions.numeric import is_finite, null_to_zero
from foresift.models.grouped import fit_per_group, group_prediction
from foresift.operators.series import series_window, time_bars, trailing_sum
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize

MINUTES_PER_DAY = 1440
HISTORY_DAYS = 14
FEATURES = ["mean_share", "recent_share"]


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events as trades, mapping ``event_type`` to ``symbol`` and ``value`` to ``volume``."""
    trades = read_table(spark, data_dir, "events").selectExpr(
        "event_type AS symbol", "ts", "value AS volume"
    )
    return trades.dropna().filter(is_finite("volume"))


@job
def volume_profile_bars(
    spark: SparkSession,
    data_dir: str,
    minutes: int = 1,
    radius: int = 1,
    detailed: bool = False,
) -> DataFrame:
    """Aggregate trades into minute bars, with the share of daily volume for each bar and its neighbouring bars.

    ``detailed`` adds each bar's mean volume and first trade volume. Timestamp ties resolve to the smallest volume.
    """
    detail_aggs = map(
        expr,
        (
            "avg(volume) AS volume_mean",
            "min(struct(ts, volume)).volume AS volume_first",
        ),
    )
    trades = read_trades(spark, data_dir)
    bar_width = timedelta(minutes=minutes)
    bars = time_bars(
        trades,
        ["symbol"],
        "ts",
        "volume",
        bar_width,
        radius,
        *(detail_aggs if detailed else ()),
    )
    return bars.withColumn("bar_start", to_utc_instant("bar_start"))


def build_minute_features(trades: DataFrame) -> DataFrame:
    """Compute the ``share`` of daily volume and the lagged ``FEATURES`` per symbol, day and minute.

    The latest day is flagged ``is_target``. It includes every recently traded symbol, even with no trades that day.
    """
    minute_of_day = (hour("ts") * 60 + minute("ts")).alias("minute_of_day")
    minute_volumes = trades.groupBy(
        "symbol", unix_date(to_date("ts")).alias("day"), minute_of_day
    ).agg(F.sum("volume").alias("volume"))
    daily_volumes = materialize(
        minute_volumes.groupBy("symbol", "day").agg(
            map_from_entries(collect_list(struct("minute_of_day", "volume"))).alias(
                "volumes"
            ),
            F.sum("volume").alias("total"),
        )
    )
    target_day = daily_volumes.agg(F.max("day")).first()[0]
    calendar = daily_volumes.join(
        daily_volumes.select(
            "symbol", lit(target_day).cast("int").alias("day")
        ).distinct(),
        ["symbol", "day"],
        "full",
    )
    has_trades = col("total").isNotNull().cast("int")
    with_history = calendar.withColumn(
        "history",
        trailing_sum(has_trades, HISTORY_DAYS, series_window(["symbol"], "day")),
    )
    zeros_by_minute = constant(
        dict.fromkeys(range(MINUTES_PER_DAY), 0.0), "map<string,double>"
    ).cast("map<int,double>")
    volumes_by_minute = coalesce("volumes", create_map())
    shares = map_zip_with(
        zeros_by_minute,
        volumes_by_minute,
        lambda _, zero, volume: coalesce(volume / col("total"), zero),
    )
    minute_window = series_window(["symbol", "minute_of_day"], "day")
    return (
        with_history.select(
            "symbol", "day", "history", explode(shares).alias("minute_of_day", "share")
        )
        .select(
            "*",
            (col("day") == target_day).alias("is_target"),
            try_divide(
                trailing_sum("share", HISTORY_DAYS, minute_window), "history"
            ).alias("mean_share"),
            null_to_zero(trailing_sum("share", 1, minute_window)).alias("recent_share"),
        )
        .filter("history > 0")
    )


@job
def volume_profile_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one model per minute of the day and forecast each symbol's volume curve for the latest day in the data."""
    folder = resolve_job_folder(spark, output_dir)
    features = materialize(
        build_minute_features(read_trades(spark, data_dir).filter("volume > 0"))
    )
    fitted = fit_per_group(
        features.filter("NOT is_target"),
        ["minute_of_day"],
        FEATURES,
        "share",
        non_negative=FEATURES,
    )
    models = save_table(fitted, f"{folder}/minute_models")
    raw_prediction = greatest(
        coalesce(group_prediction(FEATURES), "mean_share"), lit(0.0)
    )
    # The model table is small enough to broadcast: one row per minute of the day.
    curves = (
        features.filter("is_target")
        .join(broadcast(models), "minute_of_day", "left")
        .withColumn("raw", raw_prediction)
    )
    predicted_share = coalesce(
        try_divide("raw", F.sum("raw").over(Window.partitionBy("symbol"))), "mean_share"
    )
    forecast = curves.select(
        "symbol",
        "minute_of_day",
        predicted_share.alias("predicted_share"),
        col("share").alias("actual_share"),
    )
    return save_table(forecast, f"{folder}/volume_curves")
