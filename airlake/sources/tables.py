"""Readers for input tables, each stored as a ``NAME.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from airlake.sources import filesystem

# Maps source country list columns to country dimension columns.
_COUNTRY_COLUMNS = {
    "short_name": "english_short_name",
    "alpha2": "alpha_2_code",
    "alpha3": "alpha_3_code",
    "num_code": "numeric_code",
    "iso_code": "iso_3166_2",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw measurements, including their source ``file_key`` and ``arrived_at`` time."""
    return read_table(spark, data_dir, "readings")


def read_countries(
    spark: SparkSession, data_dir: str, table_name: str = "country_codes"
) -> DataFrame:
    """Read a country list table and map it to the country dimension schema."""
    columns = [col(source).alias(target) for source, target in _COUNTRY_COLUMNS.items()]
    return read_table(spark, data_dir, table_name).select(columns)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Create a file stream reader with effectively no file age limit.

    By default, Spark ignores files more than a week older than the newest one, such as files
    copied in with their original modification time.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_parquet(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a Parquet file or directory as a stream, passing ``options`` to the file source."""
    schema = spark.read.parquet(path).schema
    if filesystem.is_file(spark, path):
        # The file source rejects a single file path but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_file_stream_reader(spark, schema).options(**options).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(spark, get_table_path(data_dir, table_name), **options)
