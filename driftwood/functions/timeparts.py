"""UTC calendar parts of timestamps, independent of the session time zone.

Spark renders timestamps in the session time zone, so ``to_date(ts)`` depends
on a setting the caller controls. These helpers work from epoch seconds
instead, so a UTC day or hour is the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400
_HOUR = 3_600


def utc_day_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of a count of unix seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(_DAY)).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_day_of_seconds(F.unix_seconds(ts))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(_HOUR)) * F.lit(_HOUR))
