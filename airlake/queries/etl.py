"""Queries that run each ETL job once into an empty directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from airlake.plans import etl
from airlake.queries import shared_sql as sql
from airlake.schemas import CURATED_SCHEMA, MEASUREMENT_SCHEMA, STAGED_SCHEMA
from airlake.scratch import scratch_folder
from airlake.sources.catalog import declare_table, scratch_database
from airlake.sources.dated import read_date_partitions
from airlake.sources.tables import read_countries, get_table_path


def _run_staging_job(
    spark: SparkSession, data_dir: str, job: Callable[..., None]
) -> str:
    output_path = scratch_folder(spark, "staged")
    with scratch_database(spark) as database:
        declare_table(
            spark,
            database,
            "readings",
            get_table_path(data_dir, "readings"),
            MEASUREMENT_SCHEMA,
        )
        job(spark, database, "readings", output_path)
    return output_path


def _count_sources(df: DataFrame) -> DataFrame:
    counts_df = df.drop("file_key").withColumn("attribution", array_size("attribution"))
    return counts_df.withColumnRenamed("attribution", "source_count")


def _read_staged(spark: SparkSession, path: str) -> DataFrame:
    staged_df = _count_sources(read_date_partitions(spark, path, STAGED_SCHEMA))
    return staged_df.select("city", *staged_df.drop("city").columns)


_STAGED_COLUMNS = f"""
    city, country AS alpha_2_code, local AS local_time, parameter, unit, latitude, longitude,
    len({sql.SOURCES})::INT AS source_count, value, year, month, day
"""


def etl_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage positive PM2.5, CO and SO2 readings, partitioned by local date, and return them."""
    return _read_staged(spark, _run_staging_job(spark, data_dir, etl.stage_clean))


ETL_CLEAN_SQL = f"SELECT {_STAGED_COLUMNS} FROM {sql.CLEAN}"


def etl_incoherent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-positive readings of other pollutants separately and return them."""
    return _read_staged(spark, _run_staging_job(spark, data_dir, etl.stage_incoherent))


ETL_INCOHERENT_SQL = f"SELECT {_STAGED_COLUMNS} FROM {sql.INCOHERENT}"


def etl_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage readings and countries, join them into the curated table, and return its rows."""
    countries_path = scratch_folder(spark, "countries")
    curated_path = scratch_folder(spark, "curated")
    etl.write_country_dimension(read_countries(spark, data_dir), countries_path)
    etl.curate(
        spark,
        _run_staging_job(spark, data_dir, etl.stage_clean),
        countries_path,
        curated_path,
    )
    return _count_sources(read_date_partitions(spark, curated_path, CURATED_SCHEMA))


ETL_CURATE_SQL = f"""
    SELECT country AS alpha_2_code, city, local AS local_time, parameter, unit, latitude, longitude,
        len({sql.SOURCES})::INT AS source_count, value, short_name AS english_short_name,
        alpha3 AS alpha_3_code, num_code AS numeric_code, iso_code AS iso_3166_2, year, month, day
    FROM {sql.CURATED}
"""
