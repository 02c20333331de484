"""Parse station-local timestamps: ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or ``±HH:mm``.

The *written* date and hour are in the station's local time. They are used for partitioning and
ranking, and often differ from the UTC date and hour of the same instant. Any other format is
malformed, and every function here returns null for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, month, when, year

from airlake.schemas import DATE_PARTS

# Spark's casts accept many looser formats, so check the format before the cast validates the date.
_WELL_FORMED = (
    r"^\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(?:[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)|Z)\z"
)


def written_date(text: Column) -> Column:
    """Parse the station-local date."""
    return when(text.rlike(_WELL_FORMED), text.try_cast("date"))


def wall_clock(text: Column) -> Column:
    """Parse the local date and time as a ``timestamp_ntz``, ignoring the offset."""
    return when(text.rlike(_WELL_FORMED), text.substr(1, 19).try_cast("timestamp_ntz"))


def instant(text: Column) -> Column:
    """Parse the text as a ``timestamp``, applying its UTC offset."""
    return when(text.rlike(_WELL_FORMED), text.try_cast("timestamp"))


def offset_minutes(text: Column) -> Column:
    """Return the signed UTC offset in minutes, or 0 for ``Z``."""
    minutes = text.substr(21, 2).try_cast("int") * 60 + text.substr(24, 2).try_cast(
        "int"
    )
    sign = text.substr(20, 1)
    signed_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return when(written_date(text).isNotNull(), signed_minutes)


def date_parts(date: Column) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` of a date as a mapping for ``withColumns``."""
    return dict(zip(DATE_PARTS, (year(date), month(date), dayofmonth(date))))
