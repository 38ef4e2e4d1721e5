"""Resampling, lag features and rolling statistics for grouped time series.

A series has one row per period, so its date range bounds its size and window functions over it are safe. Callers
aggregate raw events by period first, which benefits from Spark's partial aggregation before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    mode,
    row_number,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    year,
)

from foresift.functions import ColumnOrName, column
from foresift.functions.dates import month_number, month_start, floor_timestamp
from foresift.functions.numeric import (
    finite_or_default,
    floor_div,
    growth_pct,
    nan_to_null,
    null_to_zero,
)
from foresift.operators.skew import shuffle_partitions, with_group_aggregates

# Converters for each unit: (date to period index, period index to period start date). Weeks start on Monday.
PERIODS = {
    "day": (unix_date, date_from_unix_date),
    "week": (
        lambda day: floor_div(unix_date(day) + 3, 7),
        lambda index: date_from_unix_date((column(index) * 7 - 3).cast("int")),
    ),
    "month": (month_number, month_start),
}


def series_window(keys: Sequence[str], time_col: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by time."""
    return Window.partitionBy(*keys).orderBy(time_col)


def repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the series keys before an operation that increases the row count.

    A window needs this shuffle anyway, but the explicit partition count stops AQE from coalescing small partitions.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def fill_periods(
    df: DataFrame, keys: Sequence[str], period_col: str, until: Column | None = None
) -> DataFrame:
    """Add a row of nulls for each period index missing from a series.

    If ``until`` is given, gaps are filled only up to that period, and series that end earlier are extended to it.
    """
    gap_end = lead(period_col).over(series_window(keys, period_col)) - 1
    fill_end = greatest(period_col, gap_end if until is None else least(gap_end, until))
    filled_df = df.withColumn("_last", fill_end).withColumn(
        "_period", explode(sequence(period_col, "_last"))
    )
    value_cols = [name for name in df.columns if name not in (*keys, period_col)]
    value_exprs = (
        when(F.col("_period") == F.col(period_col), F.col(name)).alias(name)
        for name in value_cols
    )
    return filled_df.select(*keys, F.col("_period").alias(period_col), *value_exprs)


def resample(
    events_df: DataFrame,
    keys: Sequence[str],
    day: str,
    unit: str,
    numbers: Sequence[str] = (),
    categories: Sequence[str] = (),
    texts: Sequence[str] = (),
) -> DataFrame:
    """Resample events by 'day', 'week' or 'month', filling gaps between each key's first and last event.

    ``n_rows`` is the event count. ``numbers`` are summed, with 0 for empty periods. ``categories`` take their latest
    value (the smallest on ties) and are forward-filled. ``texts`` are aggregated to their mean length.
    """
    to_period, to_start_date = PERIODS[unit]

    def get_latest_value(name: str) -> Column:
        sort_key = struct((-unix_date(day)).alias("age"), F.col(name).alias("value"))
        return F.min(when(F.col(name).isNotNull(), sort_key))["value"]

    periods_df = events_df.groupBy(*keys, to_period(day).alias("_number")).agg(
        count("*").alias("n_rows"),
        *(F.sum(finite_or_default(name)).alias(name) for name in numbers),
        *(get_latest_value(name).alias(name) for name in categories),
        *(avg(F.length(name)).alias(name) for name in texts),
    )
    return fill_periods(periods_df, keys, "_number").select(
        *keys,
        to_start_date("_number").alias(f"{unit}_start"),
        *(null_to_zero(name).alias(name) for name in ("n_rows", *numbers)),
        *(
            last(name, ignorenulls=True)
            .over(series_window(keys, "_number"))
            .alias(name)
            for name in categories
        ),
        *texts,
    )


def extend_into_future(
    df: DataFrame, keys: Sequence[str], day: str, horizon: int, step_days: int
) -> DataFrame:
    """Append ``horizon`` rows of nulls after the last date of each series, flagged with ``is_future``."""
    last_dates_df = df.groupBy(*keys).agg(F.max(day).alias(day))
    future_date = explode(
        array(*(date_add(day, step * step_days) for step in range(1, horizon + 1)))
    )
    future_df = last_dates_df.select(
        *keys, future_date.alias(day), lit(True).alias("is_future")
    )
    return df.withColumn("is_future", lit(False)).unionByName(
        future_df, allowMissingColumns=True
    )


def trailing_sum(value_col: ColumnOrName, periods: int, window: WindowSpec) -> Column:
    """Return the sum over the ``periods`` before the current one. ``window`` must be ordered by period index."""
    return F.sum(value_col).over(window.rangeBetween(-periods, -1))


def trailing_mean(
    value_col: ColumnOrName,
    periods: int,
    period_days: int,
    keys: Sequence[str],
    day: str,
) -> Column:
    """Return the mean over the previous ``periods`` full periods by date, or null with fewer values than that."""
    window = series_window(keys, unix_date(day)).rangeBetween(
        1 - (periods + 1) * period_days, -period_days
    )
    return when(count(value_col).over(window) >= periods, avg(value_col).over(window))


def has_upcoming_drop(
    value_col: ColumnOrName,
    horizon: int,
    ratio: float,
    window: WindowSpec,
    tolerance: float = 1e-9,
) -> Column:
    """Return a degradation label: whether any of the next ``horizon`` values is below ``ratio`` times this one."""
    return (
        F.min(value_col).over(window.rowsBetween(1, horizon))
        < column(value_col) * ratio - tolerance
    )


def recent_values(value_col: ColumnOrName, length: int, window: WindowSpec) -> Column:
    """Return an array of the current value and its ``length - 1`` lags. Missing values and rows default to 0."""
    filled_value = finite_or_default(value_col, 0.0)
    return array(
        filled_value,
        *(F.lag(filled_value, lag, 0.0).over(window) for lag in range(1, length)),
    )


@dataclass(frozen=True, order=True)
class Adstock:
    """Advertising carryover for ``length`` periods. Spend at lag ``l`` has weight ``decay ** ((l - peak) ** 2)``."""

    length: int
    peak: int
    decay: float

    def __post_init__(self) -> None:
        if not (0 <= self.peak < self.length and 0 < self.decay < 1):
            raise ValueError(
                f"A carry-over needs 0 <= peak < length and 0 < decay < 1, got {self}."
            )

    @property
    def weights(self) -> list[float]:
        """The weight of each lag, starting with the current period."""
        return [self.decay ** ((lag - self.peak) ** 2) for lag in range(self.length)]

    def adstock(self, lags_col: str, threshold: float | None = None) -> Column:
        """Return the weighted mean of a :func:`recent_values` column, or 0 if it is below ``threshold``."""
        return adstock(lags_col, [f"{weight!r}D" for weight in self.weights], threshold)


def adstock(
    lags_col: str, weights: Sequence[str], threshold: float | None = None
) -> Column:
    """Compute :meth:`Adstock.adstock` with the weights given as SQL expressions, so they can vary by row."""
    weighted_sum_sql = " + ".join(
        f"{weight} * {lags_col}[{lag}]" for lag, weight in enumerate(weights)
    )
    # Sum the weights in the same order as the terms so that a constant spend of 1 yields exactly 1.
    mean_sql = f"({weighted_sum_sql}) / ({' + '.join(weights)})"
    return expr(
        mean_sql
        if threshold is None
        else f"if({mean_sql} < {threshold!r}, 0D, {mean_sql})"
    )


def growth_metrics(
    monthly_df: DataFrame, keys: Sequence[str], month_col: str, value_col: str
) -> DataFrame:
    """Add rolling 12-month totals, year-to-date totals and percentage growth to gap-free monthly series."""
    window = series_window(keys, month_col)
    ytd_window = Window.partitionBy(*keys, year(month_col)).orderBy(month_col)
    rolling_sum = when(
        row_number().over(window) >= 12,
        F.sum(value_col).over(window.rowsBetween(-11, 0)),
    )
    comparisons = {
        "mom": (value_col, 1),
        "yoy": (value_col, 12),
        "rolling_yoy": ("rolling_12", 12),
        "ytd_yoy": ("ytd", 12),
    }
    return monthly_df.withColumns(
        {"rolling_12": rolling_sum, "ytd": F.sum(value_col).over(ytd_window)}
    ).withColumns(
        {
            f"{name}_pct": growth_pct(col, F.lag(col, lag).over(window))
            for name, (col, lag) in comparisons.items()
        }
    )


def series_statistics(
    df: DataFrame, keys: Sequence[str], day: str, value_col: str, step_days: int
) -> DataFrame:
    """Profile each series in one row: date range, gaps, duplicates, and missing, zero and negative values."""
    deduped_df = df.groupBy(*keys, day).agg(
        count("*").alias("copies"), F.max(nan_to_null(value_col)).alias("value")
    )
    gaps_df = deduped_df.withColumn(
        "gap", datediff(day, F.lag(day).over(series_window(keys, day)))
    )
    summary_df = gaps_df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        avg("value").alias(f"{value_col}_mean"),
        array_size(collect_set(F.col("value") + 0)).cast("long").alias("n_unique"),
        count_if(F.col("value").isNull()).alias("n_missing"),
        count_if(F.col("value") == 0).alias("n_zeros"),
        count_if(F.col("value") < 0).alias("n_negatives"),
        F.max("gap").alias("gap_max"),
        mode("gap", deterministic=True).alias("gap_mode"),
        collect_list("gap").alias("gaps"),
    )
    global_range = df.agg(
        struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    duration = (floor_div(datediff("last_day", "first_day"), step_days) + 1).cast("int")
    return summary_df.withColumns(
        {
            "n_uncommon_gaps": array_size(
                F.filter("gaps", lambda gap: gap != F.col("gap_mode"))
            ).cast("long"),
            "duration": duration,
            "rows_to_duration": F.col("n_rows") / duration,
            "missing_rate": F.col("n_missing") / F.col("n_rows"),
            "zeros_rate": F.col("n_zeros") / F.col("n_rows"),
            "starts_late": F.col("first_day") > global_range["first"],
            "ends_early": F.col("last_day") < global_range["last"],
        }
    ).drop("gaps")


def find_date_issues(
    df: DataFrame, keys: Sequence[str], day: str, step_days: int | None = None
) -> DataFrame:
    """Find the 'missing' and 'extra' dates of each series, given a frequency of ``step_days`` or its most common gap.

    Gaps of about a month, quarter or year are treated as that calendar unit. Series with a single date are skipped.
    """
    series_df = (
        df.groupBy(*keys)
        .agg(sort_array(collect_set(day)).alias("days"))
        .filter("size(days) > 1")
    )
    gaps_sql = "sort_array(zip_with(slice(days, 2, size(days)), slice(days, 1, size(days) - 1), (b, a) -> datediff(b, a)))"
    gap_mode_sql = "array_min(transform(array_distinct(gaps), g -> struct(size(array_remove(gaps, g)) AS others, g))).g"
    step_months_sql = """CASE WHEN step_days BETWEEN 28 AND 31 THEN 1 WHEN step_days BETWEEN 90 AND 92 THEN 3
        WHEN step_days IN (365, 366) THEN 12 END"""
    expected_dates_sql = """CASE WHEN months IS NULL
        THEN transform(sequence(0, datediff(last, first), step_days), offset -> date_add(first, offset))
        ELSE filter(
            transform(
                sequence(0, 12 * (year(last) - year(first) + 1), months),
                offset -> date_sub(add_months(trunc(first, 'year'), offset), if(months = 12 OR day(first) = 1, 0, 1))
            ),
            candidate -> candidate BETWEEN first AND last
        ) END"""
    issues_sql = """inline(concat(
        transform(array_except(expected, days), d -> struct(d AS problem_date, 'missing' AS problem)),
        transform(array_except(days, expected), d -> struct(d AS problem_date, 'extra' AS problem))))"""
    return (
        series_df.selectExpr(
            "*",
            "days[0] AS first",
            "element_at(days, -1) AS last",
            f"{gaps_sql} AS gaps",
        )
        .withColumn("step_days", lit(step_days) if step_days else expr(gap_mode_sql))
        .withColumn("months", expr(step_months_sql))
        .withColumn("expected", expr(expected_dates_sql))
        .select(*keys, expr(issues_sql), "step_days")
    )


def time_bars(
    ticks_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    volume_col: str,
    interval: timedelta,
    radius: int = 0,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate ticks into time bars with their share of daily volume, plus leads and lags up to ``radius`` bars.

    ``extra_aggs`` are additional aggregates per bar, such as price statistics.
    """
    bars_df = ticks_df.groupBy(
        *keys, floor_timestamp(time_col, interval).alias("bar_start")
    ).agg(
        count("*").alias("n_trades"),
        F.sum(volume_col).alias("volume_sum"),
        F.min(volume_col).alias("volume_min"),
        F.max(volume_col).alias("volume_max"),
        stddev_samp(volume_col).alias("volume_std"),
        *extra_aggs,
    )
    day_window = Window.partitionBy(*keys, to_date("bar_start"))
    bar_number = row_number().over(day_window.orderBy("bar_start"))
    boundary_distance = least(bar_number, count("*").over(day_window) + 1 - bar_number)
    shares_df = bars_df.withColumns(
        {
            "day_share": try_divide("volume_sum", F.sum("volume_sum").over(day_window)),
            "_edge": boundary_distance,
        }
    )

    def build_lead_lag_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{direction}_{offset}": shift(source_col, offset).over(window)
            for offset in range(1, radius + 1)
            for direction, shift in (("fwd", lead), ("bwd", F.lag))
            for name, source_col in (("share", "day_share"), ("trades", "n_trades"))
        }

    # Only bars near a day boundary depend on other days, so only those need a window over the whole series.
    interior_df = shares_df.withColumns(
        build_lead_lag_cols(day_window.orderBy("bar_start"))
    ).filter(F.col("_edge") > radius)
    boundary_df = shares_df.filter(F.col("_edge") <= 2 * radius).withColumns(
        build_lead_lag_cols(series_window(keys, "bar_start"))
    )
    return interior_df.unionByName(boundary_df.filter(F.col("_edge") <= radius)).drop(
        "_edge"
    )


def scale_by_group_maximum(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` divided by its group maximum, which makes seasons of different lengths comparable."""
    with_max_df = with_group_aggregates(
        df, keys, _greatest=F.max(finite_or_default(value_col))
    )
    return with_max_df.withColumn(
        output_col, try_divide(finite_or_default(value_col), "_greatest")
    ).drop("_greatest")
