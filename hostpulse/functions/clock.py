"""Clock-time rendering and event-time construction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400 * 1_000_000


def format_clock(c: Column | str) -> Column:
    """A ``timestamp_ntz`` as 24-hour ``HH:MM:SS`` wall-clock text (time zone independent)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "HH:mm:ss")


def clock_text_of_instant(c: Column | str) -> Column:
    """A ``timestamp`` instant as ``HH:MM:SS`` of its UTC wall clock, whatever the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    secs = F.pmod(F.floor(F.unix_micros(col) / 1_000_000), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))


def utc_day_start_micros(instant: Column | str) -> Column:
    """Epoch microseconds of midnight UTC of the day holding ``instant``."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.floor(F.unix_micros(col) / _MICROS_PER_DAY).cast("bigint") * _MICROS_PER_DAY


def event_time_on_arrival_day(clock_us: Column, arrived_at: Column | str) -> Column:
    """Event instant: the clock time (microseconds since midnight) on the UTC date of arrival."""
    return F.timestamp_micros(utc_day_start_micros(arrived_at) + clock_us)


def instant_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microseconds, for two ``timestamp`` instants."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0


def ntz_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds for two ``timestamp_ntz`` values, time zone independent."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 1_000_000.0


def utc_instant(text: str) -> Column:
    """A ``timestamp`` literal for ``YYYY-MM-DD HH:MM:SS`` read as UTC, whatever the session zone."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
