"""Calendar parts of timestamps in UTC, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp (from epoch microseconds, so the session time
    zone setting does not move day boundaries)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """'yyyy-MM' of the UTC date of a timestamp."""
    return F.date_format(utc_date(ts), "yyyy-MM")
