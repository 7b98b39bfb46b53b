"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_DATE_AND_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _to_micros(duration: timedelta) -> Column:
    return F.lit(duration // timedelta(microseconds=1))


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, _to_micros(width)), _to_micros(width)
    )


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the given time bucket."""
    return F.timestamp_micros(bucket_index * _to_micros(width))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``. Unlike Spark's day intervals, this ignores daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + _to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp. Return null for other formats or invalid dates."""
    return F.when(
        text.rlike(_DATE_AND_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
