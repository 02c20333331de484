"""Air quality index levels computed from raw readings, using only finite, positive values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from airlake.functions.periods import HOUR, period_number, period_start
from airlake.functions.pollutants import (
    HIGH,
    INDEX_LEVELS,
    POLLUTANTS,
    highest_level,
    level_status,
    explode_levels,
    pollutant_value,
)
from airlake.operators.city_stats import MONTH_KEYS, points
from airlake.operators.cleaning import (
    concentrations,
    drop_null_rows,
    with_local_time_parts,
)
from airlake.operators.countries import with_country
from airlake.operators.sequences import find_consecutive_runs
from airlake.operators.slots import LOCAL_HOUR_KEYS
from airlake.schemas import CITY_KEYS, DATE_PARTS


def hourly_peaks(raw: DataFrame, location_keys: Sequence[str]) -> DataFrame:
    """Compute each pollutant's maximum and the resulting ``index`` per location and local hour."""
    return (
        with_local_time_parts(concentrations(raw))
        .groupBy(*location_keys, *LOCAL_HOUR_KEYS)
        .agg(*[F.max(pollutant_value(name)).alias(name) for name in POLLUTANTS])
        .withColumn("index", highest_level())
    )


def country_peak_index(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the highest index level per country code and local hour, or 0 if none is reached."""
    peaks = hourly_peaks(raw, ["country"]).withColumnRenamed("country", "alpha_2_code")
    return with_country(peaks, countries).select(
        "alpha_2_code",
        col("english_short_name").alias("country_name"),
        *LOCAL_HOUR_KEYS,
        *POLLUTANTS,
        "index",
        level_status(col("index")).alias("status"),
    )


def exceeded_levels(raw: DataFrame) -> DataFrame:
    """Return one row per city, local hour and index level exceeded by at least one reading."""
    levels = hourly_peaks(raw, CITY_KEYS).select(
        *CITY_KEYS, *LOCAL_HOUR_KEYS, explode_levels(col("index"))
    )
    return levels.select(*CITY_KEYS, *LOCAL_HOUR_KEYS, "index", "status")


def exceedance_days(raw: DataFrame) -> DataFrame:
    """Count the days at each index level per city and month, based on daily means of `points`."""
    # Round so that floating-point summation order cannot push a mean above a threshold it equals.
    daily_means = [
        F.round(avg(pollutant_value(name)), 9).alias(name) for name in POLLUTANTS
    ]
    days_at_level = [
        count_if(col("index") == level.index).alias(f"{level.status.lower()}_days")
        for level in INDEX_LEVELS
    ]
    return (
        points(raw)
        .groupBy(*CITY_KEYS, *DATE_PARTS)
        .agg(*daily_means)
        .withColumn("index", highest_level())
        .groupBy(*CITY_KEYS, *MONTH_KEYS)
        .agg(count("*").alias("day_count"), *days_at_level)
    )


def pollution_episodes(raw: DataFrame, threshold: float = HIGH.pm25) -> DataFrame:
    """Find each city's runs of consecutive UTC hours with a PM2.5 reading above ``threshold``."""
    exceedance_hours = (
        drop_null_rows(
            concentrations(raw.filter(col("value") > threshold), ["pm25"]),
            *CITY_KEYS,
            "utc",
        )
        .groupBy(*CITY_KEYS, period_number(col("utc"), HOUR).alias("hour"))
        .agg(F.max("value").alias("pm25"))
    )
    runs = find_consecutive_runs(
        exceedance_hours, CITY_KEYS, col("hour"), F.max("pm25").alias("peak_pm25")
    )
    return runs.select(
        *CITY_KEYS,
        period_start(col("first"), HOUR).alias("started_at"),
        period_start(col("first") + col("length"), HOUR).alias("ended_at"),
        col("length").alias("hour_count"),
        "peak_pm25",
    )
