"""Column expressions for local times stored as hhmm integers, where 2400 is end-of-day midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def clock_hour(name: str) -> Column:
    """Extract the hour from an hhmm column without validation: 5 gives 0 and 2400 gives 24."""
    return (F.col(name) / 100).cast("int")


def is_valid_clock(name: str) -> Column:
    """Check that an hhmm value is between 0 and 2400 with minutes below 60; null for null input."""
    hhmm = F.col(name)
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def clock_minutes(name: str) -> Column:
    """Convert an hhmm value to minutes since midnight (0 to 1440), or null if it is invalid."""
    return F.when(is_valid_clock(name), clock_hour(name) * 60 + F.col(name) % 100)


def wrap_minutes(minutes: Column, earliest: int = 0) -> Column:
    """Wrap a time difference in minutes into the 24-hour range starting at ``earliest``."""
    return F.pmod(minutes - earliest, F.lit(MINUTES_PER_DAY)) + earliest


def minutes_between(start_col: str, end_col: str, earliest: int = 0) -> Column:
    """Return the minutes between two hhmm columns, handling midnight rollover."""
    return wrap_minutes(clock_minutes(end_col) - clock_minutes(start_col), earliest)


def add_minutes(timestamp: Column, minutes: Column) -> Column:
    """Add minutes to a timestamp without time zone, ignoring daylight saving."""
    return F.timestamp_add("MINUTE", minutes, timestamp)


def local_timestamp(date_col: str, time_col: str) -> Column:
    """Combine a date column and an hhmm column into a timestamp without time zone."""
    return add_minutes(F.col(date_col).cast("timestamp_ntz"), clock_minutes(time_col))


def year_month_key(date_col: str) -> Column:
    """Build an integer year-month partition key, such as 201901."""
    return F.year(date_col) * 100 + F.month(date_col)
