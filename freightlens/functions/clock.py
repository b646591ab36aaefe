"""Time literals and conversions that do not depend on the session time zone.

Capture times are São Paulo wall times without a zone (``timestamp_ntz``); FX fetch
times and console log times are instants (``timestamp``). Parameters such as ``as_of``
are turned into literals of the right kind here.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SAO_PAULO = ZoneInfo("America/Sao_Paulo")


def to_datetime(value: datetime | date | str) -> datetime:
    """Accept ``datetime``, ``date`` or ISO text; return a ``datetime`` (naive unless the text has a zone)."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("Z", "+00:00")
    return datetime.fromisoformat(text)


def wall_literal(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal holding the wall time of ``value``."""
    dt = to_datetime(value).replace(tzinfo=None)
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_instant(value: datetime | date | str, wall_zone: ZoneInfo | None = None) -> datetime:
    """The UTC instant of ``value``; naive values are read as wall time in ``wall_zone`` (UTC by default)."""
    dt = to_datetime(value)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=wall_zone or timezone.utc)
    return dt.astimezone(timezone.utc)


def instant_literal(value: datetime | date | str, wall_zone: ZoneInfo | None = None) -> Column:
    """A ``timestamp`` (instant) literal; naive values are read in ``wall_zone`` (UTC by default)."""
    dt = utc_instant(value, wall_zone).replace(tzinfo=None)
    return F.lit(dt.isoformat(sep="T") + "Z").cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def minute_number(ts: Column) -> Column:
    """Whole minutes since the epoch, so differences count minute boundaries crossed."""
    return F.floor(F.unix_seconds(ts) / 60)


def days_before(value: datetime | date | str, days: float) -> datetime:
    return to_datetime(value) - timedelta(days=days)


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall time, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz"))
