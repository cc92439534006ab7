"""Time arithmetic on epoch values, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# A logger whose clock was never set reports timestamps before this cutoff.
EARLIEST_EVENT_TIME = datetime(2000, 1, 1, tzinfo=timezone.utc)

# Epoch values at or above this threshold are treated as milliseconds; smaller ones as seconds.
EPOCH_MILLIS_THRESHOLD = 10_000_000_000

# Epoch seconds at the end of the year 9999.
EPOCH_SECONDS_LIMIT = 253_402_300_800

Instant = datetime | date | str | int | float


def epoch_micros(instant: Instant) -> int:
    """Convert a datetime, date, ISO string or epoch seconds to epoch microseconds. Naive values are UTC."""
    if isinstance(instant, (int, float)):
        return round(instant * MICROS_PER_SECOND)
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    if not isinstance(instant, datetime):
        instant = datetime.combine(instant, time())
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return (instant - EPOCH) // timedelta(microseconds=1)


def micros_literal(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.expr(f"timestamp_micros({micros})")


def time_literal(instant: Instant) -> Column:
    """Create a timestamp literal from an instant."""
    return micros_literal(epoch_micros(instant))


def epoch_to_time(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp (nearest microsecond); null outside years 1970-9999."""
    epoch = as_column(epoch)
    scale = F.when(
        epoch >= EPOCH_MILLIS_THRESHOLD, MICROS_PER_SECOND // 1000
    ).otherwise(MICROS_PER_SECOND)
    # Scale the integer part separately, because the product can exceed a double's precision.
    integer_part = F.floor(epoch)
    micros = integer_part * scale + F.floor((epoch - integer_part) * scale + 0.5)
    return F.when(
        (epoch >= 0) & (epoch < EPOCH_SECONDS_LIMIT * 1000), F.timestamp_micros(micros)
    )


def period_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the number of complete periods of the given length since the epoch."""
    return F.floor(F.unix_seconds(as_column(timestamp)) / seconds)


def floor_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    return F.timestamp_seconds(period_number(timestamp, _width(seconds)) * seconds)


def centred_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the second, then round to the nearest multiple of ``seconds``; ties round up."""
    shifted = F.unix_seconds(as_column(timestamp)) + _width(seconds) // 2
    return F.timestamp_seconds(F.floor(shifted / seconds) * seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds."""
    return F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, truncated to an integer."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_SECOND))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed minutes, including the fractional part."""
    return micros_between(start, end) / (MINUTE * MICROS_PER_SECOND)


def _width(seconds: int) -> int:
    if not isinstance(seconds, int) or seconds < 1:
        raise ValueError(
            f"a bucket is a positive whole number of seconds wide, not {seconds!r}"
        )
    return seconds
