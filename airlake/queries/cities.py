"""City- and country-level pollution queries that supplement the four analytical views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import air_index, city_stats, sketches, trends, units
from airlake.operators.cleaning import clean_readings
from airlake.queries import shared_sql as sql
from airlake.schemas import STATION_KEYS
from airlake.sources.tables import read_countries, read_readings, read_table

_POINTS = f"""(
    SELECT country, city, local, parameter, wall, year, month, day, hour, max(standard) AS value
    FROM {sql.MEASURED} GROUP BY ALL
)"""

_CITY_HOURS = f"""(
    SELECT country, city, {sql.period("utc", 3600)} AS utc_hour, avg(value) AS pm25,
        max(value) AS peak
    FROM {sql.CLEAN}
    WHERE parameter = 'pm25' AND isfinite(value)
        AND country NOTNULL AND city NOTNULL AND utc NOTNULL
    GROUP BY ALL
)"""


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, converted to ppm where a gas conversion factor applies."""
    columns = [*STATION_KEYS, "local", "parameter", "value", "unit"]
    factors = units.get_valid_factors(read_table(spark, data_dir, "gas_factors"))
    return units.convert_units(read_readings(spark, data_dir).select(columns), factors)


CONVERT_UNITS_SQL = f"""
    WITH factors AS (SELECT gas, max(factor) AS factor FROM {sql.GAS_FACTORS} GROUP BY gas)
    SELECT country, city, location, local, parameter, value, unit,
        value * coalesce(factor, 1) AS std_value, if(factor IS NULL, unit, 'ppm') AS std_unit,
        factor IS NOT NULL AS converted
    FROM readings LEFT JOIN factors ON gas = if(unit = 'µg/m³', parameter, NULL)
"""


def top_decile_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities in each month's top decile for both CO and SO2."""
    return city_stats.top_decile_cities(clean_readings(read_readings(spark, data_dir)))


TOP_DECILE_CITIES_SQL = f"""
    WITH means AS (
        SELECT city, year, month, avg(co) AS co_avg, avg(so2) AS so_avg
        FROM (SELECT city, local, year, month, {sql.SLOT_COLUMNS} FROM {sql.MEASURED} GROUP BY ALL)
        GROUP BY ALL
    ),
    cuts AS (
        SELECT year, month, list_sort(list(co_avg))[(9 * count(*) + 9) // 10] AS co_p90,
            list_sort(list(so_avg))[(9 * count(*) + 9) // 10] AS so_p90
        FROM means GROUP BY year, month
    )
    SELECT * FROM means JOIN cuts USING (year, month) WHERE co_avg >= co_p90 AND so_avg >= so_p90
"""


def city_daily_gas_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true daily mean, median and mode of CO and SO2 per city, without zero filling."""
    return city_stats.daily_gas_modes(read_readings(spark, data_dir))


CITY_DAILY_GAS_MODES_SQL = f"""
    SELECT city, year, month, day, parameter, count(*) AS point_count, avg(value) AS mean_ppm,
        list_sort(list(value))[(count(*) + 1) // 2] AS median_ppm,
        first(value ORDER BY frequency DESC, value) AS mode_ppm
    FROM (
        SELECT *, count(*) OVER (PARTITION BY city, year, month, day, parameter, value) AS frequency
        FROM (
            SELECT city, local, year, month, day, parameter, max(standard) AS value
            FROM {sql.MEASURED} WHERE parameter <> 'pm25' GROUP BY ALL
        )
    )
    GROUP BY city, year, month, day, parameter
"""


def country_peak_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest air quality index level per country and local hour."""
    countries_df = read_countries(spark, data_dir)
    return air_index.country_peak_index(read_readings(spark, data_dir), countries_df)


COUNTRY_PEAK_INDEX_SQL = f"""
    SELECT peaks.*, status
    FROM (
        SELECT *, {sql.HIGHEST_LEVEL} AS index
        FROM (
            SELECT country AS alpha_2_code, short_name AS country_name, year, month, day, hour,
                max(standard) FILTER (parameter = 'pm25') AS pm25,
                max(standard) FILTER (parameter = 'co') AS co,
                max(standard) FILTER (parameter = 'so2') AS so2
            FROM {sql.MEASURED} LEFT JOIN country_codes ON country = alpha2 GROUP BY ALL
        )
    ) AS peaks
    LEFT JOIN {sql.LEVELS} USING (index)
"""


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days at each air quality index level per city and month, based on daily means."""
    return air_index.exceedance_days(read_readings(spark, data_dir))


EXCEEDANCE_DAYS_SQL = f"""
    SELECT country, city, year, month, count(*) AS day_count,
        count(*) FILTER (level = 1) AS low_days, count(*) FILTER (level = 2) AS medium_days,
        count(*) FILTER (level = 3) AS high_days
    FROM (
        SELECT *, {sql.HIGHEST_LEVEL} AS level
        FROM (
            SELECT country, city, year, month, day,
                round(avg(value) FILTER (parameter = 'pm25'), 9) AS pm25,
                round(avg(value) FILTER (parameter = 'co'), 9) AS co,
                round(avg(value) FILTER (parameter = 'so2'), 9) AS so2
            FROM {_POINTS} GROUP BY ALL
        )
    )
    GROUP BY ALL
"""


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly pollutant statistics to city, country and global level."""
    countries_df = read_countries(spark, data_dir)
    return city_stats.geography_rollup(read_readings(spark, data_dir), countries_df)


GEOGRAPHY_ROLLUP_SQL = f"""
    SELECT scope, if(scope = 'world', NULL, short_name) AS country,
        if(scope = 'city', city, NULL) AS city, year, month, parameter,
        count(*) AS reading_count, avg(standard) AS mean_value, max(standard) AS max_value
    FROM (
        SELECT *, unnest(['city', 'country', 'world']) AS scope
        FROM {sql.MEASURED} LEFT JOIN country_codes ON country = alpha2
    )
    GROUP BY ALL
"""


def rolling_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean PM2.5 per city and hour."""
    return city_stats.rolling_means(read_readings(spark, data_dir))


ROLLING_CITY_MEANS_SQL = f"""
    WITH hours AS {_CITY_HOURS}
    SELECT now.country, now.city, {sql.period_start("now.utc_hour", 3600)} AS hour_start, now.pm25,
        avg(past.pm25) AS pm25_24h, count(*) AS hour_count
    FROM hours AS now JOIN hours AS past USING (country, city)
    WHERE now.utc_hour - past.utc_hour BETWEEN 0 AND 23
    GROUP BY ALL
"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of consecutive hours with PM2.5 above the HIGH threshold."""
    return air_index.pollution_episodes(read_readings(spark, data_dir))


POLLUTION_EPISODES_SQL = f"""
    SELECT country, city, {sql.period_start("min(utc_hour)", 3600)} AS started_at,
        {sql.period_start("max(utc_hour) + 1", 3600)} AS ended_at,
        count(*) AS hour_count, max(peak) AS peak_pm25
    FROM (
        SELECT *, utc_hour - row_number() OVER (PARTITION BY country, city ORDER BY utc_hour) AS run
        FROM {_CITY_HOURS} WHERE peak > 55
    )
    GROUP BY country, city, run
"""


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pollutant means per city and local hour, separately for weekdays and weekends."""
    return city_stats.diurnal_profile(read_readings(spark, data_dir))


DIURNAL_PROFILE_SQL = f"""
    SELECT country, city, parameter, isodow(wall) >= 6 AS is_weekend, hour,
        count(*) AS point_count, avg(value) AS mean_value
    FROM {_POINTS} GROUP BY ALL
"""


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each pollutant per country and month."""
    return sketches.pollutant_percentiles(read_readings(spark, data_dir))


# Exact count and sorted values per group, used to look up the rank of an estimated percentile.
POLLUTANT_VALUES_SQL = f"""
    SELECT country, parameter, year, month, count(*), list(standard ORDER BY standard)
    FROM {sql.MEASURED} GROUP BY ALL
"""


def pollutant_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend direction and slope of the daily median per city and pollutant."""
    return trends.pollutant_trends(
        trends.daily_median_levels(read_readings(spark, data_dir))
    )


POLLUTANT_TRENDS_SQL = f"""
    WITH days AS (
        SELECT country, city, parameter, wall::DATE AS date, quantile_disc(standard, 0.5) AS level
        FROM {sql.MEASURED} WHERE country NOTNULL AND city NOTNULL GROUP BY ALL
    ), pairs AS (
        SELECT country, city, parameter,
            quantile_disc((b.level - a.level) / (b.date - a.date), 0.5) AS slope_per_day,
            sum(sign(b.level - a.level))::BIGINT AS kendall_s
        FROM days AS a JOIN days AS b USING (country, city, parameter)
        WHERE a.date < b.date GROUP BY ALL
    ), ties AS (
        SELECT country, city, parameter, sum(t)::BIGINT AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied
        FROM (SELECT country, city, parameter, level, count(*) AS t FROM days GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT country, city, parameter, n AS day_count, slope_per_day, kendall_s,
        CASE WHEN abs(kendall_s) - 1 <= 1.96e0 * sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18)
             THEN 'unclear' WHEN kendall_s > 0 THEN 'rising' ELSE 'falling' END AS trend
    FROM pairs JOIN ties USING (country, city, parameter)
"""
