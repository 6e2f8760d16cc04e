"""Time expressions over epoch-millisecond event times.

Event times are stored as epoch milliseconds and presented as zone-less
(``timestamp_ntz``) UTC wall-clock times. Adding milliseconds to the zone-less
epoch keeps the result independent of the session time zone, which
``timestamp_millis`` or ``from_unixtime`` would not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``ts`` milliseconds, as a zone-less timestamp."""
    return F.timestamp_add("MILLISECOND", _c(ts), _epoch())


def utc_date(ts: Column | str) -> Column:
    """Calendar date (UTC) of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_timestamp(ts))


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the UTC date of an epoch-millisecond time."""
    day = utc_date(ts)
    return F.date_sub(day, F.weekday(day))


def iso_week(t: Column | str) -> Column:
    """ISO-8601 week number of a timestamp."""
    return F.weekofyear(_c(t))


def weekday_sunday0(t: Column | str) -> Column:
    """Day of the week, 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(_c(t)) - 1


def weekday_monday0(t: Column | str) -> Column:
    """Day of the week, 0 for Monday to 6 for Sunday."""
    return F.weekday(_c(t))


def calendar_parts(start_time: Column | str) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and Sunday-0 weekday."""
    t = _c(start_time)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        iso_week(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_sunday0(t).alias("weekday"),
    ]
