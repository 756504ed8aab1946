"""UTC calendar buckets of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = 3_600_000_000
_DAY = 86_400_000_000


def utc_day(col: str | Column) -> Column:
    """The UTC date of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY)).cast("int"))


def utc_hour(col: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(_HOUR)) * F.lit(_HOUR))
