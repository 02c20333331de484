"""Intermediate tables of the jobs and views, for tracing a result back to its source readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, hour, posexplode_outer

from airlake.functions import local_time
from airlake.functions.object_keys import key_prefix, route_label
from airlake.functions.parsing import parse_attribution
from airlake.functions.pollutants import highest_level, standard_value
from airlake.operators import air_index, arrivals, metrics, slots
from airlake.operators.city_stats import MONTH_KEYS
from airlake.operators.cleaning import clean_readings
from airlake.operators.countries import with_country
from airlake.operators.joins import null_safe_join
from airlake.queries import shared_sql as sql
from airlake.queries.arrivals import ANNOUNCEMENTS, RECORDS
from airlake.queries.monitoring import DEFAULT_AS_OF, IS_RECENT
from airlake.queries.streams import STREAM_CITY_INDEX_SQL
from airlake.schemas import DATE_PARTS
from airlake.sources.tables import read_countries, read_readings, read_table


def _read_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(read_readings(spark, data_dir))


def _read_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.parse_event_records(read_table(spark, data_dir, "arrival_events"))


def parsed_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct local time into date, hour, offset and instant, all null if malformed."""
    local_col = col("local")
    counts_df = (
        read_readings(spark, data_dir)
        .groupBy(local_col)
        .agg(count("*").alias("row_count"))
    )
    return counts_df.withColumns(
        {
            **local_time.date_parts(local_time.written_date(local_col)),
            "hour": hour(local_time.wall_clock(local_col)),
            "offset_minutes": local_time.offset_minutes(local_col),
            "instant": local_time.instant(local_col),
        }
    )


PARSED_LOCAL_TIMES_SQL = f"""
    SELECT local, count(*) AS row_count, year, month, day, hour, offset_minutes,
        timezone('UTC', instant) AS instant
    FROM {sql.READINGS} GROUP BY ALL
"""


def parsed_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct attribution into one row per entry, or a null entry if it has none."""
    attribution_col = col("attribution")
    counts_df = (
        read_readings(spark, data_dir)
        .groupBy(attribution_col)
        .agg(count("*").alias("row_count"))
    )
    exploded_df = counts_df.select(
        "*", posexplode_outer(parse_attribution(attribution_col))
    )
    return exploded_df.select(attribution_col, "row_count", "pos", "col.*")


PARSED_ATTRIBUTIONS_SQL = f"""
    SELECT attribution, row_count, pos::INT AS pos,
        sources[pos + 1] ->> 'name' AS name, sources[pos + 1] ->> 'url' AS url
    FROM (
        SELECT *, unnest(if(len(sources) > 0, range(len(sources)), [NULL])) AS pos
        FROM (
            SELECT attribution, count(*) AS row_count, {sql.SOURCES} AS sources
            FROM readings GROUP BY attribution
        )
    )
"""


def readings_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated rows, excluding attribution and file key, without writing them."""
    curated_df = with_country(
        _read_clean_readings(spark, data_dir), read_countries(spark, data_dir)
    )
    return curated_df.drop("attribution", "file_key")


READINGS_WITH_COUNTRY_SQL = f"""
    SELECT country AS alpha_2_code, city, local AS local_time, parameter, unit, latitude, longitude,
        value, year, month, day, short_name AS english_short_name, alpha3 AS alpha_3_code,
        num_code AS numeric_code, iso_code AS iso_3166_2
    FROM {sql.CURATED}
"""


def readings_in_ppm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean reading with its value in the standard units used by the views."""
    reading_cols = ("city", "local_time", "parameter", "unit", "value")
    return _read_clean_readings(spark, data_dir).select(
        *reading_cols, standard_value().alias("standard_value")
    )


READINGS_IN_PPM_SQL = f"""
    SELECT city, local AS local_time, parameter, unit, value, standard AS standard_value
    FROM {sql.CLEAN}
"""


def country_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per country name and instant, the input to the air index view."""
    slots_df = slots.instant_slots(
        readings_with_country(spark, data_dir), "english_short_name"
    )
    return slots_df.withColumnRenamed("english_short_name", "country")


COUNTRY_SLOTS_SQL = f"""
    SELECT short_name AS country, year, month, day, timezone('UTC', instant) AS instant,
        min(hour) AS hour, {sql.SLOT_COLUMNS}
    FROM {sql.CURATED} GROUP BY ALL
"""


def country_slot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country slot with the highest index level it exceeds, or 0 if none."""
    return country_slots(spark, data_dir).withColumn("index", highest_level())


COUNTRY_SLOT_LEVELS_SQL = (
    f"SELECT *, {sql.HIGHEST_LEVEL} AS index FROM ({COUNTRY_SLOTS_SQL})"
)


def city_hour_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceeded index levels per city and local hour (batch version of the alert stream)."""
    return air_index.exceeded_levels(read_readings(spark, data_dir))


CITY_HOUR_LEVELS_SQL = STREAM_CITY_INDEX_SQL

_MEANS = "count(*) AS slot_count, avg(co) AS co_avg, avg(so2) AS so2_avg, avg(pm25) AS pm25_avg"


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slot count and pollutant means per city and local month."""
    return slots.slot_means(
        slots.city_slots(_read_clean_readings(spark, data_dir)), MONTH_KEYS
    )


MONTHLY_MEANS_SQL = (
    f"SELECT city, year, month, {_MEANS} FROM {sql.CITY_SLOTS} GROUP BY ALL"
)


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slot count and pollutant means per city and local day."""
    return slots.slot_means(
        slots.city_slots(_read_clean_readings(spark, data_dir)), DATE_PARTS
    )


DAILY_MEANS_SQL = (
    f"SELECT city, year, month, day, {_MEANS} FROM {sql.CITY_SLOTS} GROUP BY ALL"
)


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slot count and pollutant means per city and local hour."""
    return slots.hourly_means(_read_clean_readings(spark, data_dir))


HOURLY_MEANS_SQL = f"""
    SELECT city, year, month, day, hour, {_MEANS} FROM {sql.INSTANT_SLOTS} GROUP BY ALL
"""


def daily_ranks(
    spark: SparkSession, data_dir: str, top_n: int = slots.DAILY_TOP_N
) -> DataFrame:
    """Return each day's most polluted cities, including the rank column that the view omits."""
    return slots.rank_cities(daily_means(spark, data_dir), DATE_PARTS, top_n)


DAILY_RANKS_SQL = f"""
    SELECT city, year, month, day, pm25_avg,
        rank() OVER (PARTITION BY year, month, day ORDER BY pm25_avg DESC)::INT AS pm25_rank
    FROM ({DAILY_MEANS_SQL}) QUALIFY pm25_rank <= 5
"""


def hotspot_slots(
    spark: SparkSession, data_dir: str, top_n: int = slots.HOURLY_TOP_N
) -> DataFrame:
    """Return all slots of city-days that reached an hourly top N, the input to the hotspot view."""
    # Both uses of `slots_df` need the same columns and rows, so they share one scan and shuffle.
    slots_df = slots.instant_slots(_read_clean_readings(spark, data_dir)).filter(
        col("hour").isNotNull() & (greatest("co", "so2", "pm25") >= 0)
    )
    top_cities_df = slots.rank_cities(
        slots.slot_means(slots_df, slots.LOCAL_HOUR_KEYS), slots.LOCAL_HOUR_KEYS, top_n
    )
    join_keys = ["city", *DATE_PARTS]
    hotspots_df = top_cities_df.filter(col("city").isNotNull()).select(join_keys)
    return null_safe_join(slots_df, hotspots_df, join_keys, "left_semi")


HOTSPOT_SLOTS_SQL = f"""
    SELECT * REPLACE (timezone('UTC', instant) AS instant) FROM {sql.INSTANT_SLOTS}
    SEMI JOIN (FROM {sql.HOURLY_RANKS} WHERE pm25_rank <= 10) USING (city, year, month, day)
"""


def routed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's object key with its trimmed two-segment prefix and routing label."""
    object_key = col("object_key")
    return _read_event_records(spark, data_dir).select(
        "message_id",
        object_key,
        key_prefix(object_key, 2).alias("prefix"),
        route_label(col("bucket"), object_key).alias("route"),
    )


ROUTED_RECORDS_SQL = f"""
    SELECT message_id, object_key, segments[1] || '/' || segments[2] AS prefix,
        bucket || '-' || segments[1] || '-raw-data-created' AS route
    FROM {RECORDS}
"""


def announced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all event records for new measurement files, not just the first in each message."""
    return arrivals.filter_new_file_events(_read_event_records(spark, data_dir))


ANNOUNCED_FILES_SQL = f"SELECT * EXCLUDE (segments) FROM {ANNOUNCEMENTS}"


def recent_points(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the past week's metric points, which the dashboards aggregate."""
    return read_table(spark, data_dir, "metric_points").filter(metrics.is_recent(as_of))


RECENT_POINTS_SQL = f"SELECT * FROM metric_points WHERE {IS_RECENT}"
