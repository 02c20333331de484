"""The four ETL jobs that build the curated table from raw tables.

The jobs that load readings are append-only, so rerunning them creates duplicates. For idempotent
loads, see `airlake.plans.incremental` and `airlake.plans.refresh`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airlake.operators.cleaning import clean_readings, incoherent_readings
from airlake.operators.columns import drop_null_columns
from airlake.operators.countries import build_country_dimension, with_country
from airlake.schemas import COUNTRY_SCHEMA, DATE_PARTS, STAGED_SCHEMA
from airlake.sources import dated, editions
from airlake.sources.catalog import read_raw_table
from airlake.sources.csv_files import read_country_list


def stage_clean(
    spark: SparkSession,
    database: str,
    table: str,
    output: str,
    drop_empty_columns: bool = False,
) -> None:
    """Append a raw table's positive PM2.5, CO and SO2 readings to a date-partitioned folder.

    With ``drop_empty_columns``, columns that are entirely null in this load are omitted from its
    files, at the cost of a second scan. They still read back as null.
    """
    clean = clean_readings(
        read_raw_table(spark, database, table), arrange=dated.grouped
    )
    if drop_empty_columns:
        clean = drop_null_columns(clean, keep=("value", *DATE_PARTS))
    dated.append(clean, output, regroup=False)


def stage_incoherent(
    spark: SparkSession, database: str, table: str, output: str
) -> None:
    """Append a raw table's non-positive readings of other pollutants to a date-partitioned folder."""
    dated.append(incoherent_readings(read_raw_table(spark, database, table)), output)


def stage_countries(spark: SparkSession, source: str, output: str) -> None:
    """Overwrite the country dimension with the list in a CSV file or folder."""
    write_country_dimension(read_source_countries(spark, source), output)


def stage_country_table(
    spark: SparkSession, database: str, table: str, output: str
) -> None:
    """Overwrite the country dimension with the list in a raw table."""
    write_country_dimension(
        build_country_dimension(read_raw_table(spark, database, table)), output
    )


def curate(
    spark: SparkSession, clean_folder: str, countries_folder: str, output: str
) -> None:
    """Enrich the staged clean readings with country details and append them to the curated folder."""
    clean = dated.grouped(
        dated.read_date_partitions(spark, clean_folder, STAGED_SCHEMA)
    )
    countries = read_country_dimension(spark, countries_folder)
    dated.append(with_country(clean, countries), output, regroup=False)


def read_source_countries(spark: SparkSession, source: str) -> DataFrame:
    """Build the country dimension from a CSV file or folder."""
    return build_country_dimension(read_country_list(spark, source))


def write_country_dimension(countries: DataFrame, folder: str) -> None:
    """Overwrite the country dimension, failing on duplicate codes that would fan out joins."""
    editions.store(countries, folder, check=_validate_unique_codes)


def read_country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored country dimension."""
    return editions.read(spark, folder, COUNTRY_SCHEMA)


def _validate_unique_codes(countries: DataFrame) -> None:
    duplicate = (
        countries.groupBy("alpha_2_code").count().filter(col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(
            f"The country list has the code {duplicate.alpha_2_code!r} more than once"
        )
