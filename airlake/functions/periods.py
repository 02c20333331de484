"""Fixed-length periods counted from the Unix epoch: UTC minutes, hours, days and weeks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800


def period_number(time: Column, period_seconds: int) -> Column:
    """Return the index of the period containing ``time``; negative before 1970."""
    micros = unix_micros(time)
    period_micros = lit(period_seconds * 1_000_000).cast("long")
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the given period."""
    return timestamp_seconds(period_index * period_seconds)


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_literal(time: datetime) -> Column:
    """Build a timestamp literal, treating a naive ``time`` as UTC rather than system local time."""
    return lit(time if time.tzinfo else time.replace(tzinfo=timezone.utc))
