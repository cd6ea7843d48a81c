"""Batch stamps: instants written as the integer ``yyyyMMddHHmm`` in UTC.

The conversions use day arithmetic on epoch seconds, so they give the same
stamp whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def minute_stamp(ts: Column | str) -> Column:
    """UTC ``yyyyMMddHHmm`` of a timestamp column, as bigint (null stays null)."""
    secs = F.unix_seconds(_c(ts))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    minute_of_day = F.pmod(secs, F.lit(86400)) / 60
    return (
        F.year(day).cast("long") * 100_000_000
        + F.month(day).cast("long") * 1_000_000
        + F.dayofmonth(day).cast("long") * 10_000
        + F.floor(minute_of_day / 60).cast("long") * 100
        + F.floor(F.pmod(minute_of_day, F.lit(60))).cast("long")
    )


def stamp_of(instant: datetime) -> int:
    """UTC ``yyyyMMddHHmm`` of a Python datetime (naive values are taken as UTC)."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return int(instant.astimezone(timezone.utc).strftime("%Y%m%d%H%M"))


def instant_of(stamp: int) -> datetime:
    """The UTC instant of a ``yyyyMMddHHmm`` stamp."""
    return datetime.strptime(str(stamp), "%Y%m%d%H%M").replace(tzinfo=timezone.utc)


def shift_stamp(stamp: int, hours: float) -> int:
    """A stamp moved by a number of hours."""
    return stamp_of(instant_of(stamp) + timedelta(hours=hours))


def year_of(stamp: Column | str) -> Column:
    """Year of an encoded stamp, truncating."""
    return F.floor(_c(stamp) / 100_000_000).cast("int")


def month_of(stamp: Column | str) -> Column:
    """Month of an encoded stamp, truncating."""
    return F.pmod(F.floor(_c(stamp) / 1_000_000), F.lit(100)).cast("int")


def day_of(stamp: Column | str) -> Column:
    """Day of month of an encoded stamp, truncating."""
    return F.pmod(F.floor(_c(stamp) / 10_000), F.lit(100)).cast("int")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp in UTC, whatever the session time zone."""
    secs = F.unix_seconds(_c(ts))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = F.pmod(secs, F.lit(86400))
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
        _two(F.floor(sod / 3600)), F.lit(":"), _two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"), _two(F.pmod(sod, F.lit(60))),
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))
