"""Time arithmetic in UTC, independent of the session and host time zones."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# How often the station feed is polled and the dashboard is refreshed.
POLL_INTERVAL = timedelta(minutes=5)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


@dataclass(frozen=True)
class Span:
    """The length of a lookback window, in calendar months and minutes."""

    months: int = 0
    minutes: int = 0

    def start(self, end: datetime) -> datetime:
        """Return the start of the window ending at `end`, clamping the day in shorter months."""
        end = as_utc(end)
        year, month = divmod(end.year * 12 + end.month - 1 - self.months, 12)
        day = min(end.day, calendar.monthrange(year, month + 1)[1])
        return end.replace(year=year, month=month + 1, day=day) - self.minutes * MINUTE

    def __str__(self) -> str:
        parts = ((self.months, "months"), (self.minutes, "minutes"))
        return " ".join(f"{amount} {unit}" for amount, unit in parts if amount)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift(ts: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(duration))


def floor_time(ts: Column | str, step: timedelta) -> Column:
    """Round `ts` down to a multiple of `step`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(step))))


def ceil_time(ts: Column | str, step: timedelta) -> Column:
    """Round `ts` up to a multiple of `step`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros + F.pmod(-epoch_micros, F.lit(micros(step))))


def time_steps(first: Column | str, last: Column | str, step: timedelta) -> Column:
    """Return timestamps from `first` to `last` inclusive, `step` apart; null if `last < first`."""
    start = F.unix_micros(first)
    stop = F.unix_micros(last)
    timestamps = F.transform(
        F.sequence(start, stop, F.lit(micros(step))), F.timestamp_micros
    )
    return F.when(start <= stop, timestamps)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86_400)) / 3_600).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Return the UTC day of the week, 1 for Monday to 7 for Sunday."""
    return F.weekday(utc_date(ts)) + 1


def format_at_offset(ts: Column | str, hours: int = 1) -> Column:
    """Format `ts` to whole seconds at a fixed UTC offset, e.g. `2020-09-30T13:00:00.000+01:00`."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    local_ts = F.timestamp_add("SECOND", F.unix_seconds(ts) + 3_600 * hours, epoch)
    return F.concat(
        F.translate(local_ts.cast("string"), " ", "T"), F.lit(f".000{hours:+03d}:00")
    )
