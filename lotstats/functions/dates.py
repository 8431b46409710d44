"""Dates and zone-less timestamps.

The sources write "no date" as a timestamp early in 1900 or before (``1899-12-31 00:00``,
sometimes ``1900-01-01``). Every timestamp dated before 1900-12-31, and every null, is
such a zero date. All literals here are ``timestamp_ntz`` so the session time zone can
never move a date.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Timestamps dated before this day stand for "no date".
ZERO_BEFORE = date(1900, 12, 31)


def as_date(value: date | datetime | str) -> date:
    """Accept a date, a datetime or an ISO string and return a date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def ntz(value: datetime | date | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = datetime.combine(value, time()).isoformat(sep=" ")
    else:
        text = str(value)
    return F.lit(text).cast(TimestampNTZType())


def date_lit(value: date | datetime | str) -> Column:
    """A date literal."""
    return F.lit(as_date(value))


def start_of_day(value: date | datetime | str) -> Column:
    """Midnight at the start of a day, as a zone-less timestamp."""
    return ntz(datetime.combine(as_date(value), time()))


def end_of_day(value: date | datetime | str) -> Column:
    """23:59:59 on a day, as a zone-less timestamp; an open stay is closed there."""
    return ntz(datetime.combine(as_date(value), time(23, 59, 59)))


def is_zero(ts: Column) -> Column:
    """True when a timestamp is null or dated before 1900-12-31. Never null itself.

    Written as a plain range test on the raw column so that it reaches Parquet
    as a pushed filter.
    """
    return ts.isNull() | (ts < start_of_day(ZERO_BEFORE))


def zero_to_null(ts: Column) -> Column:
    """The timestamp, or null when it is a zero date."""
    return F.when(~is_zero(ts), ts)
