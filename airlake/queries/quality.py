"""Data quality checks on the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import countries, quality, sensors, units
from airlake.plans.intake import quarantine_readings
from airlake.queries import shared_sql as sql
from airlake.schemas import STATION_KEYS
from airlake.scratch import scratch_folder
from airlake.sources.tables import read_countries, read_readings, read_table


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each raw reading and return it with its destination and reason."""
    accepted_dir = scratch_folder(spark, "accepted")
    quarantine_dir = scratch_folder(spark, "quarantine")
    validated_df = quarantine_readings(
        read_readings(spark, data_dir), accepted_dir, quarantine_dir
    )
    return validated_df.select(
        "file_key",
        *STATION_KEYS,
        "local",
        "parameter",
        "value",
        "destination",
        "reason",
    )


VALIDATE_READINGS_SQL = f"""
    SELECT file_key, country, city, location, local, parameter, value,
        CASE WHEN value > 0 AND parameter IN ('pm25', 'co', 'so2') THEN 'clean'
             WHEN value <= 0 AND parameter NOT IN ('pm25', 'co', 'so2') THEN 'incoherent'
             ELSE 'lost' END AS destination,
        CASE WHEN parameter IS NULL THEN 'no_parameter'
             WHEN value IS NULL THEN 'no_value'
             WHEN NOT isfinite(value) THEN 'not_finite'
             WHEN value <= 0 THEN 'non_positive'
             WHEN parameter NOT IN ('pm25', 'co', 'so2') THEN 'other_pollutant'
             WHEN wall IS NULL THEN 'bad_local'
             ELSE 'ok' END AS reason
    FROM {sql.READINGS}
"""


def load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per source file that the load jobs keep, mark as incoherent or drop."""
    return quality.loss_report(read_readings(spark, data_dir))


LOAD_LOSSES_SQL = f"""
    SELECT file_key, count(*) AS row_count,
        count(*) FILTER (destination = 'clean') AS clean_rows,
        count(*) FILTER (destination = 'incoherent') AS incoherent_rows,
        count(*) FILTER (destination = 'lost') AS lost_rows
    FROM ({VALIDATE_READINGS_SQL}) GROUP BY file_key
"""


def audit_gas_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check manual conversion factors against molecular weights and count the affected readings."""
    factors_df = read_table(spark, data_dir, "gas_factors")
    return units.audit_factors(read_readings(spark, data_dir), factors_df)


AUDIT_GAS_FACTORS_SQL = f"""
    SELECT DISTINCT gas AS parameter, factor, 0.02445 / weight AS expected_factor,
        CASE WHEN factor IS NULL THEN 'unusable' WHEN weight IS NULL THEN 'unverified'
             WHEN abs(factor / expected_factor - 1) > 0.1 THEN 'inconsistent'
             ELSE 'ok' END AS verdict,
        (SELECT count(*) FROM readings WHERE parameter = gas AND unit = 'µg/m³') AS reading_count
    FROM {sql.GAS_FACTORS}
"""


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country codes missing from the dimension table, with the affected cities."""
    raw_df = read_readings(spark, data_dir)
    return countries.unmatched_countries(raw_df, read_countries(spark, data_dir))


UNMATCHED_COUNTRIES_SQL = f"""
    SELECT country AS alpha_2_code, city, count(*) AS row_count, meant.alpha2 AS suggested_code
    FROM (SELECT country, city FROM {sql.CURATED} WHERE alpha2 IS NULL)
    LEFT JOIN country_codes AS meant ON meant.alpha2 =
        translate(trim(country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    GROUP BY ALL
"""


def local_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check local times against UTC per country and offset, since partitioning depends on them."""
    return quality.local_time_audit(read_readings(spark, data_dir))


LOCAL_TIME_AUDIT_SQL = f"""
    SELECT country, offset_minutes, count(*) AS row_count,
        count(*) FILTER (wall::DATE <> instant::DATE) AS other_date_rows,
        count(*) FILTER (epoch_us(instant) <> epoch_us(utc)) AS mismatch_rows
    FROM {sql.READINGS} GROUP BY ALL
"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving readings per country to show when a day's data is complete."""
    return quality.delivery_lateness(read_readings(spark, data_dir))


DELIVERY_LATENESS_SQL = f"""
    SELECT country, {sql.utc_date("utc")} AS utc_date, count(*) AS row_count,
        count(*) FILTER ({sql.utc_date("arrived_at")} - {sql.utc_date("utc")} >= 2) AS late_rows,
        count(DISTINCT file_key) AS file_count, max(arrived_at) AS last_arrived_at
    FROM readings WHERE utc IS NOT NULL GROUP BY ALL
"""

_VALID_READINGS = f"""(
    SELECT * FROM {sql.READINGS}
    WHERE isfinite(value) AND value > 0 AND location NOTNULL AND utc NOTNULL AND parameter NOTNULL
)"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of twelve or more consecutive identical values from a sensor."""
    return sensors.stuck_sensors(read_readings(spark, data_dir))


STUCK_SENSORS_SQL = f"""
    SELECT country, city, location, parameter,
        min(utc) AS first_utc, max(utc) AS last_utc, count(*) AS point_count, value
    FROM (
        SELECT *,
            rank() OVER (PARTITION BY country, city, location, parameter ORDER BY utc)
            - rank() OVER (PARTITION BY country, city, location, parameter, value ORDER BY utc)
            AS run
        FROM (
            SELECT country, city, location, parameter, utc, max(value) AS value
            FROM {_VALID_READINGS} GROUP BY ALL
        )
    )
    GROUP BY country, city, location, parameter, value, run HAVING count(*) >= 12
"""


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers far above their sensor's median, since one spike can set a city's maximum."""
    return sensors.spike_readings(read_readings(spark, data_dir))


SPIKE_READINGS_SQL = f"""
    WITH points AS (
        SELECT country, city, location, parameter, unit, utc, max(value) AS value
        FROM {_VALID_READINGS} GROUP BY ALL
    ),
    centred AS (
        SELECT *, quantile_disc(value, 0.5)
            OVER (PARTITION BY country, city, location, parameter, unit) AS series_median
        FROM points
    )
    SELECT *, quantile_disc(abs(value - series_median), 0.5)
        OVER (PARTITION BY country, city, location, parameter, unit) AS series_mad
    FROM centred
    QUALIFY series_mad > 0 AND value - series_median > 10 * series_mad
"""
