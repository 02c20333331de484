"""Sensor fault detection: rank stations by how far their readings deviate from their peers.

Weather drives correlated changes in neighbouring sensors and in the pollutants at one station. A
model learns how closely a sensor typically tracks these two signals. A stuck, noisy or clock-skewed
sensor tracks neither, while a wrong unit or calibration shows up as a level offset.

A station is compared within its peer groups (the ``circle`` column): the stations at the nearest
positions, its city, its country and the world. The narrowest group with comparable data is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    exp,
    first,
    greatest,
    inline,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    size,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from airlake.functions.geo import is_valid_position
from airlake.functions.periods import DAY, HOUR, period_number
from airlake.functions.pollutants import (
    MICROGRAMS,
    PPM,
    PPM_FACTORS,
    is_valid_concentration,
    standard_value,
)
from airlake.models.linear import LinearModel, clamp, fit_least_squares
from airlake.operators.cleaning import drop_null_rows
from airlake.operators.joins import null_safe_join, lookup_table
from airlake.operators.neighbours import find_nearest_neighbours
from airlake.operators.sizing import spread
from airlake.schemas import STATION_KEYS
from airlake.scratch import materialize

# Peer group scopes, narrowest first. Only the first two are local enough to share weather.
_NEARBY, _CITY, _COUNTRY, _WORLD = range(4)

# Placeholder that source feeds use for an unknown city.
_UNKNOWN_CITY = "N/A"

# Anomalies are on a log scale and clamped so that a single spike cannot dominate the score.
_MAX_ANOMALY = 2.0

# Scores based on little data are shrunk towards zero. At this many hours, the score is halved.
_EVIDENCE_HOURS = 12

# A log offset of this size from the peer median (about 20x) scores like an uncorrelated sensor.
_LEVEL_SCALE = 3.0

_SENSOR_KEYS = ["station", "parameter", "unit"]


def score_stations(
    raw: DataFrame, num_neighbours: int = 8, within_km: float = 50
) -> DataFrame:
    """Return one row per station, ordered by descending ``fault_score``.

    A sensor is identified by station, pollutant and unit. Each row describes the station's worst
    sensor: its ``parameter``, ``unit``, ``hour_count``, ``coherence`` (correlation with the model's
    predictions) and ``level_ratio`` to the peer group median. ``fault_score`` is near 0 for a
    healthy sensor and near 1 for one that is uncorrelated with its peers, and ``reason`` indicates
    whether ``coherence`` or ``level`` determined it. If a station cannot be scored, the score is
    null and the reason is ``no_usable_readings`` or ``nothing_to_compare``.
    """
    readings = drop_null_rows(raw, "location").withColumn("name", struct(*STATION_KEYS))
    stations = materialize(
        _latest_station_positions(readings).withColumn(
            "station", monotonically_increasing_id()
        )
    )
    peer_groups = materialize(_build_peer_groups(stations, num_neighbours, within_km))

    daily = materialize(_aggregate_sensor_days(readings, raw.count()))
    hourly = _build_hourly_features(
        materialize(_with_peer_anomalies(daily, stations, peer_groups, num_neighbours))
    )
    features = ["neighbours", "siblings", "lone_signal"]
    default = LinearModel(dict.fromkeys(features, 0.5))
    model = fit_least_squares(
        hourly.filter("compared"), features, col("anomaly"), default
    )
    anomaly = when(col("compared"), col("anomaly"))
    predicted = when(col("compared"), model.score())
    stddev_product = stddev_pop(anomaly) * stddev_pop(predicted)
    correlation = when(stddev_product <= 1e-9, 0.0).otherwise(
        covar_pop(anomaly, predicted) / stddev_product
    )
    sensors = hourly.groupBy(_SENSOR_KEYS).agg(
        count("*").alias("hour_count"),
        count_if("compared").alias("compared_hours"),
        correlation.alias("coherence"),
        F.max("usual_level").alias("usual_level"),
    )

    coherence_penalty = (1 - col("coherence")) * _shrinkage_weight("compared_hours")
    level_penalty = F.abs("offset") / _LEVEL_SCALE * _shrinkage_weight("hour_count")
    score = greatest(coherence_penalty, level_penalty)
    reason = when(score == coherence_penalty, "coherence").when(
        score == level_penalty, "level"
    )
    sensor_result = struct(
        score.alias("fault_score"),
        reason.otherwise("nothing_to_compare").alias("reason"),
        "parameter",
        "unit",
        "hour_count",
        "coherence",
        exp("offset").alias("level_ratio"),
    )
    sensor_metrics = _with_peer_median_offset(materialize(sensors), peer_groups)
    worst_sensors = sensor_metrics.groupBy("station").agg(
        F.max(sensor_result).alias("worst")
    )
    return (
        stations.join(worst_sensors, "station", "left")
        .select("name.*", "worst.*")
        .fillna({"reason": "no_usable_readings"})
        .orderBy(desc("fault_score"), *STATION_KEYS)
    )


def _latest_station_positions(readings: DataFrame) -> DataFrame:
    """Return each station's ``name`` and latest valid position.

    Spark uses a sort aggregate for ``max`` over a struct, so rows are pre-aggregated by position.
    """
    positions = readings.groupBy("name", "latitude", "longitude").agg(
        F.max("utc").alias("utc")
    )
    latest = F.max(
        when(is_valid_position(), struct("utc", "latitude", "longitude"))
    ).alias("fix")
    return (
        positions.groupBy("name")
        .agg(latest)
        .select("name", "fix.latitude", "fix.longitude")
    )


def _build_peer_groups(
    stations: DataFrame, num_neighbours: int, within_km: float
) -> DataFrame:
    """Map each ``station`` to its peer groups (``circle``); ``own`` marks those it is scored in."""

    def build_group(scope: int, *keys: str) -> Column:
        return struct(
            lit(scope).alias("scope"), xxhash64(lit(scope), *keys).alias("circle")
        )

    groups = array(
        when(
            col("latitude").isNotNull(), build_group(_NEARBY, "latitude", "longitude")
        ),
        when(
            col("name.city") != _UNKNOWN_CITY,
            build_group(_CITY, "name.country", "name.city"),
        ),
        when(col("name.country").isNotNull(), build_group(_COUNTRY, "name.country")),
        build_group(_WORLD),
    )
    own_groups = stations.select(
        "station", inline(array_compact(groups)), lit(True).alias("own")
    )
    neighbours = find_nearest_neighbours(stations, num_neighbours, within_km).select(
        build_group(_NEARBY, "latitude", "longitude").alias("around"),
        col("neighbour_latitude").alias("latitude"),
        col("neighbour_longitude").alias("longitude"),
    )
    neighbour_groups = stations.join(neighbours, ["latitude", "longitude"])
    return own_groups.unionByName(
        neighbour_groups.select("station", "around.*", lit(False).alias("own"))
    )


def _aggregate_sensor_days(readings: DataFrame, row_count: int) -> DataFrame:
    """Aggregate to one row per sensor and UTC ``day``, with hourly mean log values in ``levels``."""
    is_converted = col("parameter").isin(*PPM_FACTORS) & (col("unit") == MICROGRAMS)
    valid_readings = drop_null_rows(readings, "utc", "parameter").filter(
        is_valid_concentration(standard_value())
    )
    log_readings = valid_readings.select(
        "name",
        "parameter",
        when(is_converted, PPM).otherwise(col("unit")).alias("unit"),
        period_number(col("utc"), DAY).alias("day"),
        pmod(period_number(col("utc"), HOUR), DAY // HOUR).alias("hour"),
        log(standard_value()).alias("level"),
    )
    levels = _hourly_array(lambda hour: avg(when(col("hour") == hour, col("level"))))
    return (
        spread(log_readings, row_count, "name", "day")
        .groupBy("name", "parameter", "unit", "day")
        .agg(levels.alias("levels"))
    )


def _with_anomaly(daily: DataFrame) -> DataFrame:
    """Replace ``levels`` with the sensor mean (``usual_level``) and the hourly ``anomaly``."""
    sensor_window = Window.partitionBy("name", "parameter", "unit")
    non_null_levels = array_compact("levels")
    total = aggregate(non_null_levels, lit(0.0), lambda acc, level: acc + level)
    mean_level = F.sum(total).over(sensor_window) / F.sum(size(non_null_levels)).over(
        sensor_window
    )

    def compute_anomaly(level: Column) -> Column:
        return when(level.isNotNull(), clamp(level - col("usual_level"), _MAX_ANOMALY))

    daily = daily.withColumn("usual_level", mean_level)
    return daily.withColumn("anomaly", transform("levels", compute_anomaly)).drop(
        "levels"
    )


def _with_peer_anomalies(
    daily: DataFrame, stations: DataFrame, peer_groups: DataFrame, num_neighbours: int
) -> DataFrame:
    """Compute each sensor's hourly ``anomaly`` and the means of its ``siblings`` and ``neighbours``.

    Siblings are the other sensors at the same station. Each sensor is replicated to all of its
    local peer groups, so hourly values are packed into one array per day to reduce the shuffle.
    """
    row_count = daily.count()
    local_groups = peer_groups.filter(col("scope") <= _CITY)
    # A station with no local peer group gets a null-scope placeholder, which yields no signal.
    memberships = stations.join(local_groups, "station", "left").select(
        "name",
        "station",
        "scope",
        coalesce("circle", "station").alias("circle"),
        coalesce("own", lit(True)).alias("own"),
    )
    members = _with_anomaly(spread(daily, row_count, "name")).join(
        lookup_table(memberships), "name"
    )
    peer_keys = ["circle", "scope", "parameter", "day"]
    peer_means = (
        spread(members.drop("name"), row_count * (num_neighbours + 2), *peer_keys)
        .withColumn("others", _leave_one_out_mean(*peer_keys))
        .filter("own")
    )

    def get_peer_means(scope: int) -> Column:
        return first(when(col("scope") == scope, col("others")), ignorenulls=True)

    nearby_means = get_peer_means(_NEARBY)
    city_means = get_peer_means(_CITY)
    neighbour_means = _hourly_array(
        lambda hour: coalesce(nearby_means[hour], city_means[hour])
    )
    return (
        spread(peer_means, row_count * 2, "station")
        .groupBy("station", "day", "parameter", "unit")
        .agg(
            first("usual_level").alias("usual_level"),
            first("anomaly").alias("anomaly"),
            neighbour_means.alias("neighbours"),
        )
        .withColumn("siblings", _leave_one_out_mean("station", "day"))
    )


def _build_hourly_features(daily: DataFrame) -> DataFrame:
    """Explode the daily arrays into one row of model features per sensor and observed hour."""
    hourly = daily.select(
        *_SENSOR_KEYS,
        "usual_level",
        inline(arrays_zip("anomaly", "neighbours", "siblings")),
    )
    neighbours = col("neighbours")
    siblings = col("siblings")
    available_signal = coalesce(neighbours, siblings)
    lone_signal = when(neighbours.isNull() | siblings.isNull(), available_signal)
    signals = {
        "neighbours": neighbours,
        "siblings": siblings,
        "lone_signal": lone_signal,
    }
    return drop_null_rows(hourly, "anomaly").select(
        *_SENSOR_KEYS,
        "usual_level",
        "anomaly",
        available_signal.isNotNull().alias("compared"),
        *[coalesce(signal, lit(0.0)).alias(name) for name, signal in signals.items()],
    )


def _with_peer_median_offset(sensors: DataFrame, peer_groups: DataFrame) -> DataFrame:
    """Add each sensor's level ``offset`` from the median of its narrowest peer group of 3 or more.

    If only two sensors disagree, either could be faulty, so a wider group is used instead.
    """
    peer_keys = ["circle", "parameter", "unit"]
    members = materialize(sensors.join(peer_groups, "station"))
    medians = members.groupBy(peer_keys).agg(
        percentile_approx("usual_level", 0.5).alias("median"), count("*").alias("count")
    )
    offsets = (
        members.filter("own")
        .join(lookup_table(medians.filter(col("count") > 2)), peer_keys)
        .groupBy(_SENSOR_KEYS)
        .agg(min_by(col("usual_level") - col("median"), "scope").alias("offset"))
    )
    return null_safe_join(sensors, offsets, _SENSOR_KEYS, "left")


def _shrinkage_weight(hours_col: str) -> Column:
    return col(hours_col) / (col(hours_col) + _EVIDENCE_HOURS)


def _hourly_array(expr_for_hour: Callable[[int], Column]) -> Column:
    return array(*[expr_for_hour(hour) for hour in range(DAY // HOUR)])


def _leave_one_out_mean(*keys: str) -> Column:
    """Return the hourly mean ``anomaly`` of the other rows with the same ``keys``.

    Subtracting the current row from the group total avoids a self-join of sensors.
    """
    group_window = Window.partitionBy(*keys)

    def compute_mean(hour: int) -> Column:
        anomaly = col("anomaly")[hour]
        return try_divide(
            F.sum(anomaly).over(group_window) - anomaly,
            count(anomaly).over(group_window) - 1,
        )

    return _hourly_array(compute_mean)
