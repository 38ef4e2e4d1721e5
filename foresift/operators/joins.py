"""Joins not built into Spark: lookups against tables with duplicate keys, as-of joins and multi-way joins."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import DateType

from foresift.functions.dates import MICROSECOND, epoch_micros
from foresift.operators.ranking import deduplicate_by_key
from foresift.operators.skew import HotKeys, salted_join

DIRECTIONS = ("backward", "forward", "nearest")


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join ``facts`` to the deduplicated ``lookup_df``, preserving the row count. ``defaults`` fill nulls."""
    joined = salted_join(
        facts, deduplicate_by_key(lookup_df, keys), keys, "left", hot_keys
    )
    return joined.fillna(dict(defaults)) if defaults else joined


def join_all(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join DataFrames that are each unique on ``keys``, such as one table per group of metrics."""
    return reduce(lambda left, right: left.join(right, list(keys), how), dfs)


def with_adjacent_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the structs ``previous`` (the key's last event at or before ``time_col``) and ``next`` (first at or after).

    Ties on event time resolve to the greatest struct. The lookup runs once per distinct key and time, not per row.
    """
    event = struct(*(name for name in events.columns if name not in keys))
    lookup_times = df.select(*keys, time_col)
    event_rows = events.select(
        *keys, col(event_time_col).alias(time_col), event.alias("_event")
    )
    timeline = (
        lookup_times.unionByName(event_rows, allowMissingColumns=True)
        .dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(F.max("_event").alias("_event"))
    )
    filled = timeline
    for name, order in (("previous", asc), ("next", desc)):
        filled = _propagate_events(filled, timeline, keys, time_col, name, order)
    return salted_join(df, filled.drop("_event"), [*keys, time_col], "left", hot_keys)


def _propagate_events(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    order: Callable[[str], Column],
) -> DataFrame:
    """Forward-fill events in the given sort ``order``. Timestamps are filled within each day, then across days."""

    def last_event(
        partition_cols: Sequence[str], order_col: str, frame_end: int
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order(order_col))
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return last("_event", ignorenulls=True).over(window)

    if isinstance(timeline.schema[time_col].dataType, DateType):
        return df.withColumn(output_col, last_event(keys, time_col, 0))
    day_keys = [*keys, "_day"]
    last_event_of_day = (max_by if order is asc else min_by)(
        "_event", when(col("_event").isNotNull(), col(time_col))
    )
    daily_events = timeline.groupBy(*keys, to_date(time_col).alias("_day")).agg(
        last_event_of_day.alias("_event")
    )
    carryover = daily_events.select(
        *day_keys, last_event(keys, "_day", -1).alias("_brought_in")
    )
    joined = df.withColumn("_day", to_date(time_col)).join(carryover, day_keys)
    return joined.withColumn(
        output_col, coalesce(last_event(day_keys, time_col, 0), "_brought_in")
    ).drop("_day", "_brought_in")


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    direction: str = "backward",
    tolerance: timedelta | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the closest event in ``direction`` within ``tolerance``; ties go to the earlier event."""
    if direction not in DIRECTIONS:
        raise ValueError(f"The direction is one of {DIRECTIONS}, not {direction!r}.")

    def distance(event: Column) -> Column:
        return F.abs(epoch_micros(time_col) - epoch_micros(event[event_time_col]))

    previous_event = col("previous")
    next_event = col("next")
    nearest_event = when(
        previous_event.isNull() | (distance(next_event) < distance(previous_event)),
        next_event,
    ).otherwise(previous_event)
    match = dict(zip(DIRECTIONS, (previous_event, next_event, nearest_event)))[
        direction
    ]
    if tolerance is not None:
        match = when(distance(match) <= tolerance // MICROSECOND, match)
    with_events = with_adjacent_events(
        df, events, keys, time_col, event_time_col, hot_keys
    )
    return with_events.select(*df.columns, match.alias("_match")).select(
        *df.columns, "_match.*"
    )
