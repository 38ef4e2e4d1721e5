"""Strict date parsing and calendar arithmetic that doesn't depend on the session's time zone."""

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    lit,
    make_date,
    month,
    regexp_replace,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    weekday,
    when,
    year,
)

from foresift.functions import ColumnOrName, column
from foresift.functions.numeric import floor_div

ISO_DATE_FORMAT = "yyyy-MM-dd"
MICROSECOND = timedelta(microseconds=1)

# Strict regex for each date format field.
FIELD_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "yy": "(?<year>[0-9]{2})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def parse_date(text: ColumnOrName, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse a date, returning null unless it is valid and matches ``date_format`` exactly.

    Two-digit years are read as 20xx. Spark's built-in parsers tolerate padding, signs and short fields, and their
    leniency depends on the session configuration.
    """
    text = column(text).cast("string")
    pattern = (
        r"\A"
        + re.sub(
            "|".join(FIELD_PATTERNS),
            lambda field: FIELD_PATTERNS[field[0]],
            re.escape(date_format),
        )
        + r"\z"
    )
    century = "" if "yyyy" in date_format else "20"
    iso_text = (
        text
        if date_format == ISO_DATE_FORMAT
        else regexp_replace(text, pattern, century + "${year}-${month}-${day}")
    )
    return when(text.rlike(pattern), iso_text.try_cast("date"))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def month_number(day: ColumnOrName) -> Column:
    """Return the month index counted from year 0, so that consecutive months differ by 1."""
    return year(day) * 12 + month(day) - 1


def month_start(number: ColumnOrName) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return make_date(
        floor_div(number, 12).cast("int"), (column(number) % 12 + 1).cast("int"), lit(1)
    )


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since the epoch for a date or a timestamp with or without a time zone."""
    return timestamp_diff(
        "MICROSECOND", _epoch(), column(timestamp).cast("timestamp_ntz")
    )


def to_utc_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a wall-clock timestamp as UTC. A plain cast would use the session time zone instead."""
    return timestamp_micros(epoch_micros(timestamp))


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return a timestamp's bucket index: the number of full intervals since the epoch."""
    return floor_div(epoch_micros(timestamp), interval // MICROSECOND)


def time_bucket_start(bucket: ColumnOrName, interval: timedelta) -> Column:
    """Return the wall-clock start time of a :func:`time_bucket`."""
    return timestamp_add(
        "MICROSECOND", column(bucket) * (interval // MICROSECOND), _epoch()
    )


def floor_timestamp(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``, such as five minutes or a day."""
    return time_bucket_start(time_bucket(timestamp, interval), interval)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional days."""
    return (epoch_micros(end) - epoch_micros(start)) / float(
        timedelta(days=1) // MICROSECOND
    )
