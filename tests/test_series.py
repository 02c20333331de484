"""Tests that compare runs, gaps, quantiles, spikes and alarms with plain Python results."""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from airlake.operators import alarms, sensors
from airlake.operators.quantiles import exact_quantile
from airlake.operators.sequences import (
    find_equal_value_runs,
    explode_gap_runs,
    run_length_encode_gaps,
)
from airlake.queries.quality import SPIKE_READINGS_SQL
from airlake.sources.tables import read_readings
from tests.support import (
    METRIC_POINTS_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    point,
    reading,
)


@pytest.fixture(scope="module")
def series() -> dict:
    """Return two (hour, value) series, keyed by city, with gaps and runs of varying length."""
    rng = random.Random(3)

    def generate_series() -> list[tuple]:
        runs = (
            [float(rng.randrange(3))] * rng.choice([1, 1, 2, 5, 30]) for _ in range(60)
        )
        return list(
            zip(sorted(rng.sample(range(-300, 300), 350)), itertools.chain(*runs))
        )

    return {"Alpha": generate_series(), None: generate_series()}


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [
        reading(hour, city=city, value=value)
        for city in series
        for hour, value in series[city]
    ]
    return create_df(spark, rows)


@pytest.mark.parametrize(
    "chunk_hours, min_length", [(1, 4), (7, 1), (7, 6), (10_000, 2)]
)
def test_runs_are_independent_of_chunk_size(series, points, chunk_hours, min_length):
    expected = []
    for city, values in series.items():
        for value, run in itertools.groupby(values, key=lambda entry: entry[1]):
            hours = [hour for hour, _ in run]
            if len(hours) >= min_length:
                expected.append(
                    (
                        city,
                        timestamp_at(hours[0]),
                        value,
                        timestamp_at(hours[-1]),
                        len(hours),
                    )
                )
    runs_df = find_equal_value_runs(
        points, ["city"], "utc", "value", min_length, chunk_hours * 3600
    )
    assert_same_rows(runs_df, expected)


@pytest.mark.parametrize("chunk_hours", [1, 7, 10_000])
def test_gaps_are_independent_of_chunk_size(series, points, chunk_hours):
    expected = [
        (city, timestamp_at(start_hour), timestamp_at(end_hour))
        for city, values in series.items()
        for (start_hour, _), (end_hour, _) in itertools.pairwise(values)
    ]
    gap_runs_df = run_length_encode_gaps(points, ["city"], "utc", chunk_hours * 3600)
    assert_same_rows(explode_gap_runs(gap_runs_df), expected)


def test_consecutive_equal_gaps_are_encoded_as_one_run(spark):
    raw_df = create_df(spark, [reading(hour) for hour in (0, 1, 2, 3, 5, 7, 8)])
    gap_runs_df = run_length_encode_gaps(
        raw_df, ["city"], "utc", chunk_seconds=10**10
    ).drop("city")
    hour_micros = 3_600_000_000
    assert_same_rows(
        gap_runs_df,
        [
            (timestamp_at(0), hour_micros, 3),
            (timestamp_at(3), 2 * hour_micros, 2),
            (timestamp_at(7), hour_micros, 1),
        ],
    )


def test_consecutive_equal_outages_are_reported_separately(spark):
    raw_df = create_df(
        spark, [reading(quarter / 4) for quarter in (0, 1, 2, 3, 7, 11, 14)]
    )
    outages_df = sensors.station_outages(raw_df).drop("country", "city", "location")
    assert_same_rows(
        outages_df,
        [
            (timestamp_at(0.75), timestamp_at(1.75), 3600, 900),
            (timestamp_at(1.75), timestamp_at(2.75), 3600, 900),
        ],
    )


@pytest.mark.parametrize(
    "quantile", [Fraction(ratio) for ratio in ("1/1000", "1/2", "9/10", "1")]
)
def test_quantile_is_exact_with_low_accuracy_sketch(spark, quantile):
    rng = random.Random(5)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(20_000)],
        "tied": [float(rng.randrange(3)) for _ in range(5_000)],
        "ten": [float(number) for number in range(10)],
        None: [7.0],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(8)
    expected = [
        (key, sorted(values)[math.ceil(quantile * len(values)) - 1])
        for key, values in groups.items()
    ]
    quantiles_df = exact_quantile(df, ["key"], "value", quantile, "cut", accuracy=50)
    assert_same_rows(quantiles_df, expected)


@pytest.mark.parametrize("max_series_rows", [0, 10])
def test_spikes_in_oversized_series_match_reference_sql(
    spark, awkward_tables, max_series_rows
):
    raw_df = read_readings(spark, awkward_tables)
    spikes_df = sensors.spike_readings(raw_df, max_series_rows=max_series_rows)
    assert_matches_sql(spikes_df, awkward_tables, SPIKE_READINGS_SQL)


def test_missing_period_resets_consecutive_breach_count(spark):
    breach_minutes = [0, 5, 15, 20, 25, 30, 35, 45]
    points = [point("errors", minute, 0.5) for minute in breach_minutes * 2] + [
        point("errors", 31, 2.0)
    ]
    firing_df = alarms.firing_periods(create_df(spark, points, METRIC_POINTS_SCHEMA))
    assert_same_rows(
        firing_df.select("period_start"),
        [(timestamp_at(minute / 60),) for minute in (25, 30, 35)],
    )
    expected_incident = (
        "loader",
        "errors",
        timestamp_at(25 / 60),
        timestamp_at(40 / 60),
        3,
        3.0,
    )
    assert_same_rows(alarms.group_into_incidents(firing_df), [expected_incident])


def test_rules_on_same_metric_fire_independently(spark):
    rules = [
        alarms.AlarmRule("warning", "function", "errors", 1, periods=2),
        alarms.AlarmRule("page", "function", "errors", 5),
    ]
    points_df = create_df(
        spark, [point("errors", 0, 9.0), point("errors", 5, 1.0)], METRIC_POINTS_SCHEMA
    )
    firing_df = alarms.firing_periods(points_df, rules).select("alarm", "period_sum")
    assert_same_rows(firing_df, [("page", 9.0), ("warning", 1.0)])
