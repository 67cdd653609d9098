"""UTC calendar arithmetic that does not depend on the session time zone.

Spark's ``date_trunc``, ``to_date`` and ``year`` read timestamps in the
session time zone.  Reports here are defined in UTC, so they work from
epoch seconds and epoch days instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts: str | Column) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp."""
    return F.floor(F.unix_micros(_col(ts)) / (_SECONDS_PER_DAY * 1_000_000)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_date_of_seconds(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / _SECONDS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / (_SECONDS_PER_HOUR * 1_000_000))
    return F.timestamp_seconds(hours * _SECONDS_PER_HOUR)


def utc_week_start(ts: str | Column) -> Column:
    """Monday (UTC) of the week holding the timestamp.  Day 0 of the epoch
    was a Thursday, three days after a Monday."""
    d = epoch_day(ts)
    return F.date_from_unix_date(d - F.pmod(d + 3, F.lit(7)))


def next_utc_midnight(day: str | Column) -> Column:
    """The instant at which the given UTC date ends."""
    return F.timestamp_seconds(
        (F.unix_date(_col(day)).cast("long") + 1) * _SECONDS_PER_DAY
    )
