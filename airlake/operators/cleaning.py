"""Classify raw readings as clean or incoherent, and prepare them for storage and analysis."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, lit, when
from pyspark.sql.types import ArrayType, DoubleType, StringType, TimestampType

from airlake.functions.local_time import date_parts, wall_clock, written_date
from airlake.functions.parsing import parse_attribution, parse_number, parse_utc
from airlake.functions.pollutants import (
    POLLUTANTS,
    is_clean,
    is_valid_concentration,
    is_incoherent,
    standard_value,
)
from airlake.operators.columns import with_column_no_pushdown
from airlake.schemas import MEASUREMENT_SCHEMA

# The routing column and its possible values.
DESTINATION = "destination"
CLEAN = "clean"
INCOHERENT = "incoherent"

Arrange = Callable[[DataFrame], DataFrame]

_TEXT_PARSERS = {DoubleType(): parse_number, TimestampType(): parse_utc}


def cast_to_schema(raw: DataFrame) -> DataFrame:
    """Cast the measurement columns to their schema types. Values that cannot be cast become null."""
    casts = {}
    for field in MEASUREMENT_SCHEMA:
        column = col(field.name)
        actual_type = raw.schema[field.name].dataType
        if actual_type == StringType() and field.dataType in _TEXT_PARSERS:
            casts[field.name] = _TEXT_PARSERS[field.dataType](column)
        elif actual_type != field.dataType and not isinstance(actual_type, ArrayType):
            casts[field.name] = column.try_cast(field.dataType)
    return raw.withColumns(casts)


def staged_readings(readings: DataFrame, arrange: Arrange | None = None) -> DataFrame:
    """Convert readings to the storage schema: add local date parts, drop ``utc`` and ``location``.

    Readings with a malformed local time are kept with a null date. Load jobs pass their shuffle as
    ``arrange`` so that it runs while the attribution is still a string, which is smaller than the
    parsed array.
    """
    has_file_key = "file_key" in readings.columns
    renamed = readings.select(
        "city",
        col("country").alias("alpha_2_code"),
        col("local").alias("local_time"),
        "parameter",
        "unit",
        "latitude",
        "longitude",
        "attribution",
        "value",
        (col("file_key") if has_file_key else lit(None).cast("string")).alias(
            "file_key"
        ),
    )
    with_date = with_column_no_pushdown(
        renamed, "date", written_date(col("local_time"))
    )
    staged = with_date.withColumns(date_parts(col("date"))).drop("date")
    staged = arrange(staged) if arrange else staged
    if isinstance(readings.schema["attribution"].dataType, ArrayType):
        return staged
    return staged.withColumn("attribution", parse_attribution(col("attribution")))


def clean_readings(
    raw: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    arrange: Arrange | None = None,
) -> DataFrame:
    """Return the positive readings of ``pollutants``, in the storage schema."""
    return staged_readings(cast_to_schema(raw).filter(is_clean(pollutants)), arrange)


def incoherent_readings(
    raw: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return the non-positive readings of parameters not in ``pollutants``, in the storage schema."""
    return staged_readings(cast_to_schema(raw).filter(is_incoherent(pollutants)))


def routed_readings(
    raw: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    arrange: Arrange | None = None,
) -> DataFrame:
    """Select clean and incoherent readings in a single pass and tag each with its `DESTINATION`."""
    filtered = cast_to_schema(raw).filter(
        is_clean(pollutants) | is_incoherent(pollutants)
    )
    destination = when(is_clean(pollutants), CLEAN).otherwise(INCOHERENT)
    return staged_readings(filtered, arrange).withColumn(DESTINATION, destination)


def concentrations(raw: DataFrame, pollutants: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Return the finite, positive readings of ``pollutants``, with CO and SO2 converted to ppm."""
    is_valid = is_valid_concentration(col("value")) & col("parameter").isin(*pollutants)
    return raw.filter(is_valid).withColumn("value", standard_value())


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows filter pushdown."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def with_local_time_parts(df: DataFrame, time_column: str = "local") -> DataFrame:
    """Add local ``year``, ``month``, ``day`` and ``hour``, dropping rows with a malformed time."""
    local_timestamp = col("wall_clock")
    return (
        with_column_no_pushdown(df, "wall_clock", wall_clock(col(time_column)))
        .filter(local_timestamp.isNotNull())
        .withColumns({**date_parts(local_timestamp), "hour": hour(local_timestamp)})
        .drop("wall_clock")
    )
