"""Calendar columns from epoch seconds, computed by integer arithmetic.

Every value here is independent of the session time zone: dates come from whole
days since the epoch and hours from the seconds within a day, never from a
timestamp rendered in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from meteolake import settings as S

_DAY = 86400


def epoch_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(_DAY)).cast("int"))


def epoch_hour(seconds: Column) -> Column:
    """UTC hour 0-23 of an epoch-seconds value."""
    return F.floor(F.pmod(seconds, F.lit(_DAY)) / F.lit(3600)).cast("int")


def utc_parts(dt: Column) -> dict[str, Column]:
    """event_ts, event_date, hour, event_year, event_month, event_day from epoch seconds."""
    date = epoch_date(dt)
    return {
        "event_ts": F.timestamp_seconds(dt),
        "event_date": date,
        "hour": epoch_hour(dt),
        "event_year": F.year(date),
        "event_month": F.month(date),
        "event_day": F.dayofmonth(date),
    }


def daylight_flag(local_hour: Column, first: int = S.DAYLIGHT_FIRST_HOUR, last: int = S.DAYLIGHT_LAST_HOUR) -> Column:
    """1 when first <= hour <= last, 0 otherwise, null for a null hour."""
    return F.when(local_hour.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(local_hour.between(first, last), F.lit(1)).otherwise(F.lit(0)))


def local_parts(dt: Column, timezone: Column) -> dict[str, Column]:
    """timezone_off, local_ts, local_hour, is_daylight from epoch seconds and an offset.

    A null offset counts as 0; a null dt gives null local columns.
    """
    off = F.coalesce(timezone.cast("int"), F.lit(0))
    local = dt + off
    hour = epoch_hour(local)
    return {
        "timezone_off": off,
        "local_ts": F.timestamp_seconds(local),
        "local_hour": hour,
        "is_daylight": daylight_flag(hour),
    }
