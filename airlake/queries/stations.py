"""Station activity, source attribution and geospatial queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import (
    attribution,
    maps,
    neighbours,
    regions,
    sensors,
    sites,
    sketches,
)
from airlake.queries import shared_sql as sql
from airlake.sources.tables import read_readings

_IS_VALID_POSITION = """
    abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(latitude) + abs(longitude) > 0
"""

_POSITIONS = f"""(
    SELECT DISTINCT latitude + 0e0 AS latitude, longitude + 0e0 AS longitude
    FROM readings WHERE {_IS_VALID_POSITION}
)"""

_DISTANCE_KM = """
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )))
"""

# Labels each node with its minimum reachable id. Requires `nodes(id)` and symmetric
# `links(source, target)`.
_CONNECTED_COMPONENTS = """
    reached(root, id) AS (
        SELECT id, id FROM nodes WHERE id NOT IN (SELECT source FROM links WHERE target < source)
        UNION SELECT root, target FROM reached JOIN links ON source = id
    ),
    components AS (SELECT id, min(root) AS root FROM reached GROUP BY id)
"""


def attribution_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings attributed to each data source."""
    return attribution.summarize_attribution_sources(read_readings(spark, data_dir))


ATTRIBUTION_SOURCES_SQL = f"""
    SELECT source ->> 'name' AS source_name, source ->> 'url' AS source_url,
        count(DISTINCT reading) AS reading_count, count(*) FILTER (place = 1) AS lead_count,
        count(DISTINCT country) AS country_count
    FROM (
        SELECT reading, country, unnest(sources) AS source, generate_subscripts(sources, 1) AS place
        FROM (SELECT *, row_number() OVER () AS reading, {sql.SOURCES} AS sources FROM readings)
    )
    GROUP BY ALL
"""


def station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations with their activity and latest position; the curated table omits their names."""
    return sensors.station_registry(read_readings(spark, data_dir))


STATION_REGISTRY_SQL = f"""
    SELECT country, city, location, min(utc) AS first_utc, max(utc) AS last_utc,
        count(*) AS reading_count, count(DISTINCT parameter) AS parameter_count,
        last(latitude ORDER BY utc, latitude, longitude) FILTER ({_IS_VALID_POSITION}) AS latitude,
        last(longitude ORDER BY utc, latitude, longitude) FILTER ({_IS_VALID_POSITION}) AS longitude
    FROM readings WHERE location NOTNULL AND utc NOTNULL GROUP BY country, city, location
"""


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages by comparing gaps in a station's readings to its usual reporting interval."""
    return sensors.station_outages(read_readings(spark, data_dir))


STATION_OUTAGES_SQL = """
    WITH gaps AS (
        SELECT country, city, location,
            lag(utc) OVER (PARTITION BY country, city, location ORDER BY utc) AS last_seen,
            utc AS next_seen, (epoch_us(next_seen) - epoch_us(last_seen)) // 1000000 AS gap_seconds
        FROM (
            SELECT DISTINCT country, city, location, utc
            FROM readings WHERE location NOTNULL AND utc NOTNULL
        )
        QUALIFY last_seen NOTNULL
    )
    SELECT * EXCLUDE (frequency), first(gap_seconds) OVER (
        PARTITION BY country, city, location ORDER BY frequency DESC, gap_seconds
    ) AS usual_seconds
    FROM (
        SELECT *, count(*) OVER (PARTITION BY country, city, location, gap_seconds) AS frequency
        FROM gaps
    )
    QUALIFY gap_seconds > 3 * usual_seconds
"""


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active stations per country and worldwide, both daily and overall."""
    return sketches.estimate_active_stations(read_readings(spark, data_dir))


EXACT_STATION_COUNTS_SQL = f"""
    SELECT ['country_day', 'country', 'day', 'all'][grouping(country, utc_date) + 1] AS scope,
        country, utc_date, count(*) AS reading_count, count(DISTINCT station) AS station_estimate
    FROM (
        SELECT country, {sql.utc_date("utc")} AS utc_date, (country, city, location) AS station
        FROM readings WHERE location NOTNULL AND utc NOTNULL
    )
    GROUP BY CUBE (country, utc_date)
"""


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours within 25 km of each station position."""
    return neighbours.find_nearest_neighbours(read_readings(spark, data_dir))


NEAREST_STATIONS_SQL = f"""
    SELECT latitude, longitude,
        row_number() OVER (
            PARTITION BY latitude, longitude
            ORDER BY round(distance_km, 6), neighbour_latitude, neighbour_longitude
        )::INT AS neighbour_no,
        neighbour_latitude, neighbour_longitude, distance_km
    FROM (
        SELECT a.*, b.latitude AS neighbour_latitude, b.longitude AS neighbour_longitude,
            {_DISTANCE_KM} AS distance_km
        FROM {_POSITIONS} AS a JOIN {_POSITIONS} AS b ON a <> b
    )
    WHERE distance_km <= 25 QUALIFY neighbour_no <= 3
"""


def colocated_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group positions into physical sites so that colocated stations are counted once."""
    return sites.colocated_sites(read_readings(spark, data_dir))


COLOCATED_SITES_SQL = f"""
    WITH RECURSIVE
    nodes AS (SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS id FROM {_POSITIONS}),
    links AS (
        SELECT a.id AS source, b.id AS target
        FROM nodes AS a JOIN nodes AS b ON {_DISTANCE_KM} <= 0.2
    ),
    {_CONNECTED_COMPONENTS}
    SELECT member.latitude, member.longitude, site.latitude AS site_latitude,
        site.longitude AS site_longitude, count(*) OVER (PARTITION BY root) AS site_size
    FROM nodes AS member JOIN components USING (id) JOIN nodes AS site ON site.id = root
"""


def pollution_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regional smog events: grid cells with high daily PM2.5 connected in space and time."""
    return regions.pollution_regions(read_readings(spark, data_dir))


POLLUTION_REGIONS_SQL = f"""
    WITH RECURSIVE
    nodes AS (
        SELECT *, row_number() OVER (ORDER BY utc_date, cell_y, cell_x) AS id
        FROM (
            SELECT {sql.utc_date("utc")} AS utc_date, floor(4 * latitude)::INT AS cell_y,
                floor(4 * longitude)::INT AS cell_x, avg(value) AS pm25_avg
            FROM {sql.CLEAN}
            WHERE parameter = 'pm25' AND isfinite(value) AND utc NOTNULL
                AND {_IS_VALID_POSITION} AND longitude < 180
            GROUP BY ALL HAVING pm25_avg > 30
        )
    ),
    links AS (
        SELECT a.id AS source, b.id AS target
        FROM nodes AS a JOIN nodes AS b ON abs(a.utc_date - b.utc_date) <= 1
            AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 1439)
    ),
    {_CONNECTED_COMPONENTS}
    SELECT member.* EXCLUDE (id), origin.utc_date AS region_date, origin.cell_y AS region_y,
        origin.cell_x AS region_x, count(*) OVER (PARTITION BY root) AS region_size
    FROM nodes AS member JOIN components USING (id) JOIN nodes AS origin ON origin.id = root
"""


def pm25_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 onto a 0.1-degree grid from the positions within 25 km."""
    return maps.pm25_map(read_readings(spark, data_dir))


PM25_MAP_SQL = f"""
    WITH reach AS (
        SELECT a.*, cell_y, cell_x, {_DISTANCE_KM} AS distance
        FROM {_POSITIONS} AS a, LATERAL (
            SELECT y::INT AS cell_y, x::INT AS cell_x,
                (y + 0.5e0) / 10 AS latitude, (x + 0.5e0) / 10 AS longitude
            FROM (SELECT unnest(range(-3, 4)) + floor(a.latitude * 10) AS y),
                range(-1800, 1800) t(x)
            WHERE y BETWEEN -900 AND 899
        ) AS b
        WHERE distance <= 25
    )
    SELECT utc_date, cell_y, cell_x, count(*) AS source_count,
        sum(mean / greatest(distance, 1) ^ 2) / sum(1 / greatest(distance, 1) ^ 2) AS pm25
    FROM (
        SELECT {sql.utc_date("utc")} AS utc_date, latitude, longitude, avg(value) AS mean
        FROM {sql.CLEAN} WHERE parameter = 'pm25' AND isfinite(value) AND utc NOTNULL GROUP BY ALL
    )
    JOIN reach USING (latitude, longitude)
    GROUP BY ALL
"""


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's readings hourly, linearly interpolating gaps of up to three hours."""
    return sensors.hourly_grid(read_readings(spark, data_dir))


RESAMPLE_HOURLY_SQL = f"""
    WITH points AS (
        SELECT country, city, location, parameter, unit, utc, max(value) AS value FROM readings
        WHERE isfinite(value) AND value > 0
            AND location NOTNULL AND utc NOTNULL AND parameter NOTNULL
        GROUP BY ALL
    ), hours AS (
        SELECT country, city, location, parameter, unit, {sql.period("utc", 3600)} AS hour,
            avg(value) AS value, count(*) AS point_count
        FROM points GROUP BY ALL
    ), spans AS (
        SELECT *, lag(hour) OVER series AS last_hour, lag(value) OVER series AS last_value
        FROM hours
        WINDOW series AS (PARTITION BY country, city, location, parameter, unit ORDER BY hour)
    )
    SELECT country, city, location, parameter, unit,
        {sql.period_start("hour", 3600)} AS hour_start, value, point_count
    FROM (
        FROM hours UNION ALL
        SELECT country, city, location, parameter, unit, last_hour + step,
            last_value + (value - last_value) * step / (hour - last_hour), 0
        FROM spans, range(1, 4) t(step) WHERE hour - last_hour BETWEEN step + 1 AND 4
    )
"""
