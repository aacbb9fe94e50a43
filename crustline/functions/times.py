"""Date and time arithmetic on ``timestamp_ntz`` columns.

``timestamp_diff``, ``date_trunc`` and ``date_format`` convert through the session time zone, which
shifts a wall-clock time that falls in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    datediff,
    expr,
    floor,
    get,
    hour,
    lit,
    pmod,
    trunc,
)

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def minutes_interval(minutes: Column | int) -> Column:
    """Return an interval of ``minutes`` minutes that can be added to a timestamp."""
    return expr("INTERVAL 1 MINUTE") * minutes


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return whole minutes from ``start`` to ``end``, truncated toward zero."""
    return (seconds_between(start, end) / 60).cast("bigint")


def time_slot(time: Column, seconds: float) -> Column:
    """Return the timestamp's bucket index, for buckets of ``seconds`` from the Unix epoch."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return floor(seconds_between(epoch, time) / seconds)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return day_start(time) + minutes_interval(hour(time) * 60)


def day_start(time: Column) -> Column:
    """Truncate a date or timestamp to midnight at the start of its day."""
    return time.cast("date").cast("timestamp_ntz")


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(time.cast("date"), "month")


def week_start(time: Column, anchor: date | None = None) -> Column:
    """Return the first day of the timestamp's week.

    Weeks start on Monday, or on the weekday of ``anchor`` if given, including for earlier dates.
    """
    day = time.cast("date")
    day_offset = (
        F.weekday(day) if anchor is None else pmod(datediff(day, lit(anchor)), 7)
    )
    return date_sub(day, day_offset)


def weekday_number(time: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(time.cast("date"))


def weekday_name(weekday: Column) -> Column:
    """Return the full English name for a `weekday_number`."""
    return get(lit(list(WEEKDAY_NAMES)), weekday)
