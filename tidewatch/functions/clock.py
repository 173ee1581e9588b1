"""Time arithmetic that does not depend on the session time zone.

Day partitions, minute windows and hour-of-day buckets are all defined in UTC.
Spark's ``to_date``, ``hour`` and ``date_trunc`` follow
``spark.sql.session.timeZone``, so these helpers work on epoch microseconds
instead; the results are the same whatever zone the caller's session uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def as_timestamp(value: datetime | str | Column) -> Column:
    """A timestamp literal for an instant given as a datetime or ISO text.

    Naive datetimes and texts without an offset are read as UTC.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def to_datetime(value: datetime | str) -> datetime:
    """The UTC-aware datetime for a clock value given as a datetime or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts`` (start included, end excluded)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        F.floor(micros / F.lit(_MICROS_PER_MINUTE)) * F.lit(_MICROS_PER_MINUTE)
    )


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """UTC hour of day of ``ts``, 0 to 23."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    seconds = F.when(diff >= 0, F.floor(diff / F.lit(_MICROS_PER_SECOND))).otherwise(
        F.ceil(diff / F.lit(_MICROS_PER_SECOND))
    )
    return seconds.cast("bigint")
