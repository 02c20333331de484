"""Station and sensor monitoring: station registry, outages, stuck sensors and spike detection.

A station is keyed by ``(country, city, location)``; country and city are nullable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lead,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from airlake.functions.geo import is_valid_position
from airlake.functions.periods import HOUR, period_number, period_start
from airlake.functions.pollutants import is_valid_concentration
from airlake.operators.cleaning import drop_null_rows
from airlake.operators.columns import with_column_no_pushdown
from airlake.operators.joins import null_safe_join, lookup_table
from airlake.operators.quantiles import MEDIAN, array_median, exact_quantile
from airlake.operators.sequences import (
    find_equal_value_runs,
    explode_gap_runs,
    run_length_encode_gaps,
)
from airlake.schemas import STATION_KEYS
from airlake.scratch import materialize

SENSOR_KEYS = (*STATION_KEYS, "parameter")
SERIES_KEYS = (*SENSOR_KEYS, "unit")

# Maximum readings per series to collect into a single array. A task holds up to 128 such arrays
# at a time.
MAX_SERIES_ROWS = 50_000


def station_registry(raw: DataFrame) -> DataFrame:
    """Return one row per station, with its activity statistics and latest valid position."""
    sensor_stats = (
        drop_null_rows(raw, "location", "utc")
        .groupBy(*SENSOR_KEYS, "latitude", "longitude")
        .agg(
            F.min("utc").alias("first"),
            F.max("utc").alias("last"),
            count("*").alias("count"),
        )
    )
    valid_position = when(is_valid_position(), struct("last", "latitude", "longitude"))
    return sensor_stats.groupBy(*STATION_KEYS).agg(
        F.min("first").alias("first_utc"),
        F.max("last").alias("last_utc"),
        F.sum("count").alias("reading_count"),
        count_distinct("parameter").alias("parameter_count"),
        F.max(valid_position)["latitude"].alias("latitude"),
        F.max(valid_position)["longitude"].alias("longitude"),
    )


def station_outages(raw: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps longer than ``factor`` times a station's most frequent reporting interval.

    Gaps are stored and counted in run-length encoded form; only outages are exploded into rows.
    """
    reports = (
        drop_null_rows(raw, "location", "utc").select(*STATION_KEYS, "utc").distinct()
    )
    gap_seconds = call_function("div", col("step"), lit(1_000_000))
    gap_runs = run_length_encode_gaps(reports, STATION_KEYS, "utc").withColumn(
        "gap_seconds", gap_seconds
    )
    gap_runs = materialize(gap_runs)
    most_frequent_gap = min_by("gap_seconds", struct(-col("count"), "gap_seconds"))
    reporting_intervals = (
        gap_runs.groupBy(*STATION_KEYS, "gap_seconds")
        .agg(F.sum("length").alias("count"))
        .groupBy(*STATION_KEYS)
        .agg(most_frequent_gap.alias("usual_seconds"))
    )
    outage_runs = null_safe_join(
        gap_runs, lookup_table(reporting_intervals), STATION_KEYS
    ).filter(col("gap_seconds") > factor * col("usual_seconds"))
    return explode_gap_runs(outage_runs).select(
        *STATION_KEYS,
        col("earlier").alias("last_seen"),
        col("later").alias("next_seen"),
        "gap_seconds",
        "usual_seconds",
    )


def stuck_sensors(raw: DataFrame, min_points: int = 12) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive identical values from a sensor."""
    points = _max_per_timestamp(_filter_valid_readings(raw), SENSOR_KEYS)
    return find_equal_value_runs(
        points, SENSOR_KEYS, "utc", "value", min_points
    ).select(
        *SENSOR_KEYS,
        col("first").alias("first_utc"),
        col("last").alias("last_utc"),
        col("length").alias("point_count"),
        "value",
    )


def spike_readings(
    raw: DataFrame, factor: float = 10, max_series_rows: int = MAX_SERIES_ROWS
) -> DataFrame:
    """Find points more than ``factor`` median absolute deviations (MAD) above their series median.

    Series are counted first. Those with at most ``max_series_rows`` rows are collected into arrays,
    and the few larger ones use distributed medians. Both paths are exact.
    """
    readings = _filter_valid_readings(raw)
    series_counts = readings.groupBy(*SERIES_KEYS).count()
    large_keys = lookup_table(
        series_counts.filter(col("count") > max_series_rows).drop("count")
    )
    if large_keys.isEmpty():
        with_stats = _series_stats_via_arrays(readings)
    else:
        small_series = null_safe_join(readings, large_keys, SERIES_KEYS, "left_anti")
        large_series = null_safe_join(readings, large_keys, SERIES_KEYS, "left_semi")
        with_stats = _series_stats_via_arrays(small_series).unionByName(
            _series_stats_via_joins(large_series)
        )
    deviation = col("value") - col("series_median")
    mad = col("series_mad")
    return with_stats.filter((mad > 0) & (deviation > factor * mad))


def hourly_grid(raw: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Resample each series to UTC hours, filling short gaps by linear interpolation.

    Readings are deduplicated to the maximum value per timestamp, then averaged per hour. Gaps of up
    to ``max_gap_hours`` between measured hours are filled, with a ``point_count`` of 0. Aggregating
    first means the window sorts only one row per series and hour.
    """
    hourly_means = (
        _max_per_timestamp(_filter_valid_readings(raw), SERIES_KEYS)
        .groupBy(*SERIES_KEYS, period_number(col("utc"), HOUR).alias("hour"))
        .agg(avg("value").alias("value"), count("*").alias("point_count"))
    )
    series_window = Window.partitionBy(xxhash64(*SERIES_KEYS), *SERIES_KEYS).orderBy(
        "hour"
    )
    hours_to_next = col("next.hour") - col("hour")
    offset = col("step")
    value = col("value")
    offsets = sequence(
        lit(0), when(hours_to_next <= max_gap_hours + 1, hours_to_next - 1).otherwise(0)
    )
    interpolated = value + (col("next.value") - value) * (offset / hours_to_next)
    return (
        hourly_means.withColumn(
            "next", lead(struct("hour", "value")).over(series_window)
        )
        .withColumn("step", explode(offsets))
        .select(
            *SERIES_KEYS,
            period_start(col("hour") + offset, HOUR).alias("hour_start"),
            when(offset == 0, value).otherwise(interpolated).alias("value"),
            when(offset == 0, col("point_count")).otherwise(0).alias("point_count"),
        )
    )


def _filter_valid_readings(raw: DataFrame) -> DataFrame:
    return drop_null_rows(raw, "location", "utc", "parameter").filter(
        is_valid_concentration(col("value"))
    )


def _max_per_timestamp(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return readings.groupBy(*keys, "utc").agg(F.max("value").alias("value"))


def _series_stats_via_arrays(readings: DataFrame) -> DataFrame:
    readings_desc = sort_array(collect_list(struct("utc", "value")), asc=False)
    # Spark sorts by the grouping keys, which is much faster with a hash before the string columns.
    series = readings.groupBy(xxhash64(*SERIES_KEYS), *SERIES_KEYS).agg(
        readings_desc.alias("readings")
    )
    deduplicated = F.filter(
        "readings",
        lambda reading, index: ~reading["utc"].eqNullSafe(
            get("readings", index - 1)["utc"]
        ),
    )
    values = col("points.value")
    deviations = transform(values, lambda value: F.abs(value - col("series_median")))
    series = with_column_no_pushdown(series, "points", deduplicated)
    series = with_column_no_pushdown(series, "series_median", array_median(values))
    series = with_column_no_pushdown(series, "series_mad", array_median(deviations))
    return series.select(*SERIES_KEYS, inline("points"), "series_median", "series_mad")


def _series_stats_via_joins(readings: DataFrame) -> DataFrame:
    points = _with_median(
        materialize(_max_per_timestamp(readings, SERIES_KEYS)), "value", "series_median"
    )
    deviations = points.withColumn(
        "deviation", F.abs(col("value") - col("series_median"))
    )
    return _with_median(deviations, "deviation", "series_mad").drop("deviation")


def _with_median(points: DataFrame, value_col: str, output_col: str) -> DataFrame:
    medians = exact_quantile(points, SERIES_KEYS, value_col, MEDIAN, output_col)
    return null_safe_join(points, lookup_table(medians), SERIES_KEYS)
