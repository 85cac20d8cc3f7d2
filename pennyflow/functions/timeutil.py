"""UTC calendar buckets of an instant, independent of the session time zone.

Each helper works on epoch microseconds, so a day, hour or week boundary is the
UTC one whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the whole UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def truncate_micros(ts: Column, step: int) -> Column:
    """``ts`` rounded down to a multiple of ``step`` microseconds since the epoch."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))


def utc_week(ts: Column) -> Column:
    """Date of the Monday starting the ISO week of ``ts`` in UTC."""
    day = F.floor(micros(ts) / MICROS_PER_DAY).cast("int")
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts``."""
    return F.trunc(utc_day(ts), "month")


def parse_duration_micros(text: str) -> int:
    """Microseconds in a duration such as '10 minutes', '1 hour' or '2 hours'."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1000, "second": MICROS_PER_SECOND,
             "minute": MICROS_PER_MINUTE, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}[unit]
    return int(float(amount) * scale)
