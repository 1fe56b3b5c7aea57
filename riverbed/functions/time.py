"""Event-time arithmetic on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start_ms(ts_ms: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts_ms``.

    ``pmod`` keeps the result right for negative times: -1 falls in
    ``[-size, 0)``.
    """
    t = _col(ts_ms)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def window_end_ms(ts_ms: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    return window_start_ms(ts_ms, size_ms, offset_ms) + F.lit(size_ms)


def ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp instant."""
    return F.timestamp_millis(_col(ms))


def timestamp_to_micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def has_calendar_date(ms: str | Column) -> Column:
    """True for epoch milliseconds within the years 1 to 9999, false for others and for a null.

    A time in nanoseconds, say, is a valid number but no such date."""
    return F.coalesce(_col(ms).between(-62_135_596_800_000, 253_402_300_799_999), F.lit(False))


def utc_date_of_ms(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of session time zone.

    Null where ``has_calendar_date`` is false."""
    day = F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))
    return F.when(has_calendar_date(ms), day)


def floor_timestamp(ts: str | Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``size_seconds`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    size = size_seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``text`` read as UTC wall-clock time,
    independent of the session time zone."""
    import datetime as dt

    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    micros = int(round(parsed.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
