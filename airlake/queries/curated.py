"""Queries on the curated table. Each one first builds the table from the raw readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from airlake.functions.pollutants import is_finite
from airlake.operators.arrivals import parse_event_records, find_deleted_files
from airlake.operators.countries import curated_readings, with_dimension_change
from airlake.plans import etl, maintenance
from airlake.queries import shared_sql as sql
from airlake.queries.arrivals import OBJECT_INVENTORY_SQL, RECORDS
from airlake.schemas import CURATED_SCHEMA, DATE_PARTS
from airlake.scratch import scratch_folder
from airlake.sources import catalog, dated, exports
from airlake.sources.tables import read_countries, read_readings, read_table

# Default end date (inclusive) for `scan_recent_partitions`.
DEFAULT_AS_OF = date(2024, 1, 30)

COUNTRY_DAYS_REPORT = """
    SELECT english_short_name, year, month, day,
        count(*) AS reading_count, count(DISTINCT city) AS city_count, max(value) AS pm25_max
    FROM curated
    WHERE parameter = 'pm25'
    GROUP BY english_short_name, year, month, day
"""


def _build_curated(spark: SparkSession, data_dir: str) -> str:
    curated_path = scratch_folder(spark, "curated")
    raw_df = read_readings(spark, data_dir)
    countries_df = read_countries(spark, data_dir)
    dated.append(
        curated_readings(raw_df, countries_df, dated.grouped),
        curated_path,
        regroup=False,
    )
    return curated_path


def scan_recent_partitions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Read the curated table's recent date partitions without scanning the others."""
    recent_df = dated.read_recent(
        spark, _build_curated(spark, data_dir), CURATED_SCHEMA, as_of, days
    )
    reading_columns = ("city", "local_time", "parameter", "unit", "value")
    return recent_df.select(
        "alpha_2_code", "english_short_name", *reading_columns, *DATE_PARTS
    )


SCAN_RECENT_PARTITIONS_SQL = f"""
    SELECT country AS alpha_2_code, short_name AS english_short_name, city, local AS local_time,
        parameter, unit, value, year, month, day
    FROM {sql.CURATED} WHERE wall::DATE BETWEEN '2023-12-31' AND '2024-01-30'
"""


def sql_query_export(
    spark: SparkSession, data_dir: str, query: str = COUNTRY_DAYS_REPORT
) -> DataFrame:
    """Run SQL against the ``curated`` table, export the result as CSV and read it back."""
    output_path = scratch_folder(spark, "export")
    with catalog.scratch_database(spark) as database:
        catalog.register_dated_table(
            spark, database, "curated", _build_curated(spark, data_dir)
        )
        schema = exports.export_query(spark, database, query, output_path)
    return exports.read_export(spark, output_path, schema)


SQL_QUERY_EXPORT_SQL = f"""
    SELECT short_name AS english_short_name, year, month, day,
        count(*) AS reading_count, count(DISTINCT city) AS city_count, max(value) AS pm25_max
    FROM {sql.CURATED} WHERE parameter = 'pm25' GROUP BY ALL
"""


def dedupe_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the curated table and return each row with its original occurrence count."""
    curated_path = _build_curated(spark, data_dir)
    duplicates_df = maintenance.remove_copies(spark, curated_path)
    deduped_df = dated.read_date_partitions(spark, curated_path, CURATED_SCHEMA)
    country_column, *reading_columns = maintenance.COPY_KEY
    counts_df = maintenance.with_duplicate_counts(deduped_df, duplicates_df)
    return counts_df.select(
        country_column, "english_short_name", *reading_columns, "copies"
    )


DEDUPE_CURATED_SQL = f"""
    SELECT country AS alpha_2_code, short_name AS english_short_name, city, local AS local_time,
        parameter, unit, latitude, longitude, value, count(*) AS copies
    FROM {sql.CURATED} GROUP BY ALL
"""


def restate_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next country dimension version to the curated table and report changes per code."""
    curated_path = _build_curated(spark, data_dir)
    countries_path = scratch_folder(spark, "countries")
    old_dim_df = read_countries(spark, data_dir)
    etl.write_country_dimension(old_dim_df, countries_path)
    new_dim_df = read_countries(spark, data_dir, "country_codes_next")
    maintenance.restate_countries(new_dim_df, countries_path, curated_path)
    restated_df = (
        dated.read_date_partitions(spark, curated_path, CURATED_SCHEMA)
        .groupBy("alpha_2_code", "english_short_name")
        .agg(count("*").alias("row_count"))
    )
    return with_dimension_change(
        restated_df, old_dim_df, etl.read_country_dimension(spark, countries_path)
    ).select(
        "alpha_2_code",
        "old_name",
        col("english_short_name").alias("new_name"),
        "outcome",
        "row_count",
    )


RESTATE_COUNTRIES_SQL = f"""
    SELECT country AS alpha_2_code, was.short_name AS old_name, now.short_name AS new_name,
        CASE WHEN was.alpha2 ISNULL THEN if(now.alpha2 ISNULL, 'unmatched', 'added')
             WHEN now.alpha2 ISNULL THEN 'withdrawn'
             ELSE if(was = now, 'unchanged', 'changed') END AS outcome,
        count(*) AS row_count
    FROM {sql.CLEAN}
    LEFT JOIN country_codes AS was ON country = was.alpha2
    LEFT JOIN country_codes_next AS now ON country = now.alpha2
    GROUP BY ALL
"""


def retract_removed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete curated rows whose source files were removed and return a summary per date."""
    curated_path = _build_curated(spark, data_dir)
    deleted_files_df = find_deleted_files(
        parse_event_records(read_table(spark, data_dir, "arrival_events"))
    )
    removed_counts_df = maintenance.retract_files(deleted_files_df, curated_path)
    remaining_df = dated.read_date_partitions(spark, curated_path, "value double")
    value = col("value")
    return (
        remaining_df.unionByName(removed_counts_df, allowMissingColumns=True)
        .groupBy(*DATE_PARTS)
        .agg(
            coalesce(F.sum("rows_removed"), lit(0)).alias("rows_removed"),
            count(value).alias("row_count"),
            F.sum(when(is_finite(value), value)).alias("value_sum"),
        )
    )


RETRACT_REMOVED_FILES_SQL = f"""
    WITH withdrawn AS (
        SELECT object_key FROM {RECORDS}
        WHERE bucket NOTNULL AND object_key NOTNULL AND sequencer NOTNULL
            AND regexp_matches(event_name, '^Object(Created|Removed):')
        EXCEPT SELECT object_key FROM ({OBJECT_INVENTORY_SQL})
    )
    SELECT year, month, day, count(object_key) AS rows_removed,
        count(*) - count(object_key) AS row_count,
        sum(value) FILTER (object_key ISNULL AND isfinite(value)) AS value_sum
    FROM {sql.CLEAN} LEFT JOIN withdrawn ON file_key = object_key GROUP BY ALL
"""
