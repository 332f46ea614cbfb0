"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    localtimestamp,
    make_dt_interval,
    month,
    year,
)

from paystrata.schemas import DATE, TIME

MICROS_PER_SECOND = 1_000_000


def load_time() -> Column:
    """Return the load timestamp, which is the same for all rows in a write."""
    return localtimestamp()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_date(timestamp: Column) -> Column:
    return timestamp.cast(DATE)


def midnight(day: date) -> Column:
    return lit(day.isoformat()).cast(TIME)


def month_key(day: Column) -> Column:
    """Return the month as a YYYYMM integer, such as 202610, or 0 for a null date."""
    return coalesce(year(day) * 100 + month(day), lit(0))


def month_of(day: date | None) -> int:
    """Return the ``month_key`` of a Python date."""
    return day.year * 100 + day.month if day else 0


def month_number(key: Column) -> Column:
    """Convert a YYYYMM key to a sequential index in which consecutive months differ by 1."""
    return (floor(key / 100) * 12 + key % 100).cast("int")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    origin = midnight(date.min)
    return origin + seconds_between(origin, timestamp).cast("interval second")


def slot_start(timestamp: Column, minutes: int) -> Column:
    """Return the start of the tumbling window containing ``timestamp``; ``minutes`` should divide a day evenly."""
    origin = midnight(date.min)
    seconds = seconds_between(origin, timestamp)
    return origin + (seconds - seconds % (60 * minutes)).cast("interval second")


def hour_start(timestamp: Column) -> Column:
    return slot_start(timestamp, 60)


def minutes_before(timestamp: Column, minutes: Column) -> Column:
    return timestamp - make_dt_interval(mins=minutes)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, treating every day as 24 hours."""
    seconds = (timestamp - midnight(date(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return (end - start).cast("bigint")
