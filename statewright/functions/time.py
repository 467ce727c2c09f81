"""Event-time expressions.

Event times are epoch milliseconds (UTC).  All conversions here are
independent of the session time zone: days and months are derived from the
millisecond count, never by formatting a local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Open end of the last version of a record: 2999-12-31 00:00:00 UTC, in epoch seconds.
SENTINEL_EPOCH_SECONDS = 32503593600


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_millis(ts: str | Column) -> Column:
    """Epoch milliseconds as a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(col_(ts))


def ts_second(ts: str | Column) -> Column:
    """Epoch milliseconds cut to whole seconds, as a timestamp."""
    return F.timestamp_seconds(F.floor(col_(ts) / MS_PER_SECOND))


def sentinel() -> Column:
    """The open end of a current version."""
    return F.timestamp_seconds(F.lit(SENTINEL_EPOCH_SECONDS))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of an epoch-millisecond time, as a date."""
    return F.date_from_unix_date(F.floor(col_(ts) / MS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of an epoch-millisecond time."""
    return F.trunc(utc_day(ts), "month")


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour of an epoch-millisecond time, as a timestamp."""
    return F.timestamp_seconds(F.floor(col_(ts) / MS_PER_HOUR) * 3600)


def micros(t: str | Column) -> Column:
    """A timestamp as epoch microseconds."""
    return F.unix_micros(col_(t))
