"""Approximate statistics from mergeable sketches, which use bounded memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    grouping_id,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from airlake.functions.periods import utc_date
from airlake.operators.cleaning import (
    concentrations,
    drop_null_rows,
    with_local_time_parts,
)
from airlake.operators.metrics import FUNCTION, entity_points

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A percentile's rank error is at most n / ACCURACY.
ACCURACY = 1_000

# Distinct counts are exact up to 2**15; beyond that their standard error is 0.55%.
LOG_SKETCH_SIZE = 15


def aggregate_percentiles(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per group, plus p50, p90 and p99 of ``value`` from a single sketch."""
    percentiles = percentile_approx("value", list(PERCENTILES.values()), ACCURACY)
    percentile_cols = [
        percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return df.groupBy(*keys).agg(*aggregates, *percentile_cols)


def pollutant_percentiles(raw: DataFrame) -> DataFrame:
    """Estimate percentiles of each pollutant's readings per country code and local month."""
    readings = with_local_time_parts(concentrations(raw))
    keys = ("country", "parameter", "year", "month")
    return aggregate_percentiles(readings, keys, count("*").alias("reading_count"))


def duration_percentiles(points: DataFrame) -> DataFrame:
    """Estimate percentiles of each function's execution time per UTC day."""
    durations = entity_points(points, FUNCTION).filter(col("metric") == "duration_ms")
    return aggregate_percentiles(
        durations.withColumn("utc_date", utc_date(col("ts"))),
        ("entity", "utc_date"),
        count("*").alias("point_count"),
        F.max("value").alias("max_ms"),
    )


def estimate_active_stations(raw: DataFrame) -> DataFrame:
    """Estimate distinct station counts per country and worldwide, per UTC day and over all days.

    One theta sketch is built per country and day, and the totals are unions of those sketches.
    """
    # Spark's hash functions skip nulls, so the flag distinguishes a null country from a null city.
    station_hash = xxhash64(
        "country", col("country").isNull(), "city", lit(0), "location"
    )
    keys = ("country", "utc_date")
    daily_sketches = (
        drop_null_rows(raw, "location", "utc")
        .groupBy("country", utc_date(col("utc")).alias("utc_date"))
        .agg(
            count("*").alias("count"),
            theta_sketch_agg(station_hash, LOG_SKETCH_SIZE).alias("stations"),
        )
    )
    scopes = array(*map(lit, ("country_day", "country", "day", "all")))
    estimate = theta_sketch_estimate(theta_union_agg("stations", LOG_SKETCH_SIZE))
    return (
        daily_sketches.cube(*keys)
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            F.sum("count").alias("reading_count"),
            estimate.alias("station_estimate"),
        )
        .select("scope", *keys, "reading_count", "station_estimate")
    )
