"""The four analysis views and their underlying slot tables, computed directly from raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import slots
from airlake.operators.cleaning import clean_readings
from airlake.operators.countries import with_country
from airlake.plans import views
from airlake.queries import shared_sql as sql
from airlake.sources.tables import read_countries, read_readings


def _read_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(read_readings(spark, data_dir))


def city_monthly_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean CO and SO2 in ppm per city and month, most polluted first."""
    return views.create_session_view(
        views.CITY_MONTHLY_GAS, _read_clean_readings(spark, data_dir)
    )


CITY_MONTHLY_GAS_SQL = f"""
    SELECT city, year, month, avg(co) AS co_avg, avg(so2) AS so_avg
    FROM {sql.CITY_SLOTS} GROUP BY ALL
"""


def daily_top_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by mean PM2.5 for each local day, including ties."""
    return views.create_session_view(
        views.DAILY_TOP_PM25, _read_clean_readings(spark, data_dir)
    )


DAILY_TOP_PM25_SQL = f"""
    SELECT *
    FROM (SELECT city, year, month, day, avg(pm25) AS pm25_avg FROM {sql.CITY_SLOTS} GROUP BY ALL)
    QUALIFY rank() OVER (PARTITION BY year, month, day ORDER BY pm25_avg DESC) <= 5
"""


def hotspot_gas_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily CO and SO2 statistics for cities in the PM2.5 top ten of any local hour."""
    return views.create_session_view(
        views.HOTSPOT_GAS_STATS, _read_clean_readings(spark, data_dir)
    )


HOTSPOT_GAS_STATS_SQL = f"""
    SELECT city, year, month, day, avg(so2) AS mean_so2, avg(co) AS mean_co,
        count(DISTINCT co) AS mode_co, count(DISTINCT so2) AS mode_so2,
        list_sort(list(so2))[(count(*) + 1) // 2] AS median_so2,
        list_sort(list(co))[(count(*) + 1) // 2] AS median_co
    FROM {sql.INSTANT_SLOTS}
    SEMI JOIN (FROM {sql.HOURLY_RANKS} WHERE pm25_rank <= 10) USING (city, year, month, day)
    GROUP BY city, year, month, day
"""


def country_air_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each air index level exceeded by a country's simultaneous readings, highest first."""
    curated = with_country(
        _read_clean_readings(spark, data_dir), read_countries(spark, data_dir)
    )
    return views.create_session_view(views.COUNTRY_AIR_INDEX, curated)


COUNTRY_AIR_INDEX_SQL = f"""
    SELECT DISTINCT short_name AS country, hour, year, month, day, co, so2, pm25, status, index
    FROM (
        SELECT short_name, year, month, day, instant, min(hour) AS hour, {sql.SLOT_COLUMNS}
        FROM {sql.CURATED} GROUP BY ALL
    )
    JOIN {sql.LEVELS} ON pm25 > max_pm25 OR co > max_co OR so2 > max_so2
"""


def pivot_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per city and local time, with each pollutant's maximum (0 if missing)."""
    return slots.city_slots(_read_clean_readings(spark, data_dir))


PIVOT_CITY_SQL = f"SELECT * FROM {sql.CITY_SLOTS}"


def hourly_top_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by mean PM2.5 for each local hour, with their ranks."""
    hourly_means = slots.hourly_means(_read_clean_readings(spark, data_dir))
    return slots.rank_cities(hourly_means, slots.LOCAL_HOUR_KEYS, slots.HOURLY_TOP_N)


HOURLY_TOP_PM25_SQL = f"SELECT * FROM {sql.HOURLY_RANKS} WHERE pm25_rank <= 10"
