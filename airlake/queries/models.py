"""Queries that train models on the readings and return their predictions.

Model output cannot be reproduced in SQL, so the reference queries return the input data instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from airlake.models import faults, forecasts, imputation, profiles
from airlake.queries import shared_sql as sql
from airlake.sources.tables import read_readings

# Default train/test cutoff: models are trained on earlier data and applied to later data.
DEFAULT_TRAIN_UNTIL = datetime(2024, 1, 1, tzinfo=timezone.utc)

_VALID_READINGS = f"""(
    SELECT *, {sql.period_start(sql.period("utc", 3600), 3600)} AS hour_start,
        {sql.utc_date("utc")} AS utc_date
    FROM {sql.CLEAN} WHERE isfinite(value) AND country NOTNULL AND city NOTNULL
)"""


def forecast_pm25(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Forecast each city's PM2.5 six hours ahead and return it with the actual value."""
    return forecasts.forecast_hourly(read_readings(spark, data_dir), train_until)


HOURLY_EXAMPLES_SQL = f"""
    WITH means AS (
        SELECT country, city, hour_start, avg(value) AS actual
        FROM {_VALID_READINGS} WHERE parameter = 'pm25' GROUP BY ALL
    )
    SELECT now.*, past.actual AS baseline
    FROM means AS now JOIN means AS past USING (country, city)
    WHERE now.hour_start = past.hour_start + INTERVAL 6 HOURS
"""


def predict_high_pm25(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability that a city's next-day mean PM2.5 exceeds the MEDIUM threshold."""
    return forecasts.predict_exceedance(
        read_readings(spark, data_dir), train_until.date()
    )


DAILY_EXAMPLES_SQL = f"""
    WITH means AS (
        SELECT country, city, utc_date, avg(value) AS pm25
        FROM {_VALID_READINGS} WHERE parameter = 'pm25' GROUP BY ALL
    )
    SELECT country, city, now.utc_date, past.pm25 AS previous_pm25, now.pm25 > 30 AS exceeded
    FROM means AS now JOIN means AS past USING (country, city)
    WHERE now.utc_date = past.utc_date + 1
"""


def impute_pm25(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Impute PM2.5 from CO and SO2 for every city-hour with readings for both gases."""
    return imputation.impute_pm25(read_readings(spark, data_dir), train_until)


GAS_HOURS_SQL = f"""
    SELECT country, city, hour_start,
        avg(standard) FILTER (parameter = 'co') AS co,
        avg(standard) FILTER (parameter = 'so2') AS so2,
        avg(standard) FILTER (parameter = 'pm25') AS pm25
    FROM {_VALID_READINGS} WHERE utc NOTNULL AND (parameter = 'pm25' OR unit IN ('ppm', 'µg/m³'))
    GROUP BY ALL HAVING co NOTNULL AND so2 NOTNULL
"""


def cluster_city_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by their diurnal PM2.5 profile."""
    return profiles.cluster_profiles(
        profiles.build_city_profiles(read_readings(spark, data_dir))
    )


HOURLY_LEVELS_SQL = f"""
    SELECT country, city, list(level ORDER BY hour) AS levels
    FROM (
        SELECT country, city, hour, avg(ln(value)) AS level
        FROM {_VALID_READINGS} WHERE parameter = 'pm25' AND hour NOTNULL GROUP BY ALL
    )
    GROUP BY ALL HAVING count(*) = 24
"""


def score_faulty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by how inconsistent their readings are, internally and with neighbours."""
    return faults.score_stations(read_readings(spark, data_dir))
