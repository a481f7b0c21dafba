"""Calendar days and months in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(at: str | Column) -> Column:
    """The UTC date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86_400).cast("int"))


def utc_month(at: str | Column) -> Column:
    """The first day of the UTC month of a timestamp column."""
    return F.trunc(utc_day(at), "month")
