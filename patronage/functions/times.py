"""Helpers for timezone-naive timestamps. Nothing here depends on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a date from year 1 onwards, with an optional time of day. Spark's cast alone is much more lenient.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]``, or the given format. Invalid input yields null instead of raising."""
    if time_format:
        return to_wall_clock(
            F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X"))
        )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC instant, since watermarks do not accept timezone-naive timestamps."""
    return F.timestamp_seconds((timestamp - _epoch()).cast("decimal(20,6)"))


def to_wall_clock(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC. This is the inverse of :func:`to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval for timestamp arithmetic. A day is always 24 hours."""
    return F.make_interval(secs=F.lit(int(duration.total_seconds())))


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.floor(F.unix_seconds(to_instant(timestamp)) / bucket_width.total_seconds())


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(day_of(timestamp), "yyyy-MM")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start)).cast("long")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``. For example, 31 January to 1 February is 1."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "long"
    )
