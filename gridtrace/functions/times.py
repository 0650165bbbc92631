"""Time helpers that do not depend on the session time zone where possible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """Parse or normalise a point in time to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


NO_ZONE = "timestamp_ntz"


def ts_literal(value: dt.datetime | str | None, kind: str = "timestamp") -> Column:
    """A literal for an instant (null when ``value`` is None); of kind "timestamp_ntz" it is the instant's UTC time."""
    if value is None:
        return F.lit(None).cast(kind)
    if kind == NO_ZONE:
        return F.lit(as_utc(value).replace(tzinfo=None).isoformat(" ")).cast(kind)
    micros = int((as_utc(value) - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def utc_instant(wall_clock: Column) -> Column:
    """The instant of a UTC time without a time zone, whatever the session's zone."""
    parts = [part(wall_clock) for part in (F.year, F.month, F.dayofmonth, F.hour, F.minute)]
    return F.make_timestamp_ltz(*parts, F.date_part(F.lit("SECOND"), wall_clock), F.lit("UTC"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC time of an instant, without a time zone."""
    seconds = F.unix_micros(ts).cast("decimal(20, 0)") / F.lit(1_000_000).cast("decimal(7, 0)")
    epoch = F.lit("1970-01-01 00:00:00").cast(NO_ZONE)
    return epoch + F.make_dt_interval(secs=seconds.cast("decimal(18, 6)"))


def whole_seconds(ts: Column) -> Column:
    """Cut a timestamp down to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` cut to whole seconds plus a whole number of seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts) + seconds.cast("long"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(86_400_000_000.0)


def hour_start(ts: Column) -> Column:
    """The instant truncated to the whole UTC hour."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour_us)) * F.lit(hour_us))


def _utc_label_sql(c: str, pattern: str) -> str | None:
    """SQL text formatting an instant as UTC wall-clock text, for common patterns."""
    us = f"unix_micros({c})"
    day = f"date_format(date_from_unix_date(CAST(floor({us} / 86400000000D) AS INT)), 'yyyy-MM-dd')"
    in_day = f"({us} - floor({us} / 86400000000D) * 86400000000L)"
    hour = f"CAST(floor({in_day} / 3600000000D) AS INT)"
    minute = f"lpad(CAST(CAST(floor(pmod({in_day}, 3600000000L) / 60000000D) AS INT) AS STRING), 2, '0')"
    hh24 = f"lpad(CAST({hour} AS STRING), 2, '0')"
    hh12 = f"lpad(CAST(pmod({hour} + 11, 12) + 1 AS STRING), 2, '0')"
    forms = {
        "yyyy-MM-dd HH:mm": f"concat({day}, ' ', {hh24}, ':', {minute})",
        "yyyy-MM-dd hh:mm": f"concat({day}, ' ', {hh12}, ':', {minute})",
        "yyyy-MM-dd": day,
        "yyyy-MM": f"substring({day}, 1, 7)",
    }
    return forms.get(pattern)


def label(ts: Column | str, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text.

    The patterns the reports use are computed from the instant's epoch
    micros; for others the instant is shifted so that the session time zone
    shows UTC wall-clock time.
    """
    if isinstance(ts, str):
        text = _utc_label_sql(f"`{ts}`", pattern)
        if text is not None:
            return F.expr(f"CASE WHEN `{ts}` IS NULL THEN NULL ELSE {text} END")
        ts = F.col(ts)
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)
