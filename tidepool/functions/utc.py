"""Calendar boundaries in UTC, whatever the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; reports defined on
UTC days, hours and weeks use these instead, computed from microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400_000_000
_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / _HOUR) * _HOUR)


def utc_week(ts: Column | str) -> Column:
    """The Monday (UTC) of the week holding a timestamp."""
    day = F.floor(F.unix_micros(_col(ts)) / _DAY)
    # Day 0 of the epoch, 1970-01-01, was a Thursday: three days after a Monday.
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the day (0-23) in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _HOUR), F.lit(24)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of the week in UTC, Monday = 0."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _DAY) + 3, F.lit(7)).cast("int")
