"""Explicit schemas and key columns. Source files are never read with schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(*names: str) -> StructType:
    """Build a schema whose columns are all strings."""
    return StructType([StructField(name, StringType()) for name in names])


DATE_PARTS = ("year", "month", "day")
CITY_KEYS = ("country", "city")
STATION_KEYS = ("country", "city", "location")

DATE_PARTITION_SCHEMA = _struct(
    year=IntegerType(), month=IntegerType(), day=IntegerType()
)

# A source measurement. `local` stays a string because no Spark type preserves a UTC offset.
MEASUREMENT_SCHEMA = _struct(
    location=StringType(),
    city=StringType(),
    country=StringType(),
    utc=TimestampType(),
    local=StringType(),
    parameter=StringType(),
    value=DoubleType(),
    unit=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    attribution=StringType(),
)

# A measurement with its source file metadata.
RAW_READING_SCHEMA = StructType(
    [
        *_struct(file_key=StringType()),
        *MEASUREMENT_SCHEMA,
        *_struct(arrived_at=TimestampType()),
    ]
)

ATTRIBUTION_SCHEMA = ArrayType(_struct(name=StringType(), url=StringType()))

# Maps the headers of the source ISO 3166 list to column names.
COUNTRY_HEADERS = {
    "English short name": "english_short_name",
    "Alpha-2 code": "alpha_2_code",
    "Alpha-3 code": "alpha_3_code",
    "Numeric code": "numeric_code",
    "ISO 3166-2": "iso_3166_2",
}
RAW_COUNTRY_SCHEMA = text_schema(*COUNTRY_HEADERS)
COUNTRY_SCHEMA = text_schema(*COUNTRY_HEADERS.values())
COUNTRY_DETAIL_COLUMNS = tuple(
    name for name in COUNTRY_SCHEMA.names if name != "alpha_2_code"
)

_READING_SCHEMA = _struct(
    alpha_2_code=StringType(),
    city=StringType(),
    local_time=StringType(),
    parameter=StringType(),
    unit=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    attribution=ATTRIBUTION_SCHEMA,
    value=DoubleType(),
    # The source file, when known, so that its readings can be retracted.
    file_key=StringType(),
)
STAGED_SCHEMA = StructType([*_READING_SCHEMA, *DATE_PARTITION_SCHEMA])
CURATED_SCHEMA = StructType(
    [*_READING_SCHEMA, *text_schema(*COUNTRY_DETAIL_COLUMNS), *DATE_PARTITION_SCHEMA]
)
