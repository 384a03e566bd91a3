"""Expressions for ``TIMESTAMP_NTZ`` values in UTC.

Several of Spark's time functions convert through the session time zone, which shifts values that fall in a
daylight-saving gap. These helpers use interval arithmetic instead, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
DAYS_PER_WEEK = 7
EPOCH = datetime(1970, 1, 1)

_HOUR_AND_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_AND_MINUTE}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_AND_MINUTE})\z"


def at(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return F.expr(f"INTERVAL {int(count)} SECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def epoch_micros(time: Column) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    return micros_between(at(EPOCH), time)


def time_bucket(time: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the Unix epoch."""
    return floor_div(epoch_micros(time), max(width_seconds * MICROS_PER_SECOND, 1))


def start_of_hour(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return at(EPOCH) + seconds(SECONDS_PER_HOUR) * time_bucket(time, SECONDS_PER_HOUR)


def parse_instant(text: Column) -> Column:
    """Parse a timestamp like ``2024-01-05T07:30:00.25Z`` or ``2024-01-05T09:30:00+02:00`` to UTC, or return null."""
    is_utc = text.endswith("Z")
    local_time = F.left(
        text, F.length(text) - F.when(is_utc, len("Z")).otherwise(len("+HH:MM"))
    )
    offset_minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    signed_offset = (
        F.when(is_utc, 0)
        .when(F.substring(text, -6, 1) == "-", -offset_minutes)
        .otherwise(offset_minutes)
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP),
        local_time.try_cast("timestamp_ntz") - seconds(60) * signed_offset,
    )
