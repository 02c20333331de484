"""Tests that approximate results stay within their error bounds."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from airlake.operators import sketches
from airlake.queries import cities, monitoring, stations
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    run_sql,
    get_sample_data_dir,
)


@pytest.fixture(params=["sample", "awkward"])
def tables(request, awkward_tables) -> str:
    return (
        awkward_tables if request.param == "awkward" else get_sample_data_dir("sf0.1")
    )


def assert_percentiles(result_df, exact_table, num_key_columns: int) -> None:
    """Assert rank error is at most 1%. ``exact_table`` has the non-percentile columns, then the sorted values."""
    exact_by_key = {
        tuple(row.values())[:num_key_columns]: list(row.values())
        for row in exact_table.to_pylist()
    }
    rows = result_df.collect()
    assert len(rows) == len(exact_by_key)
    for row in rows:
        *expected_fields, values = exact_by_key[row[:num_key_columns]]
        assert list(row[:-3]) == expected_fields
        assert row.p50 <= row.p90 <= row.p99
        tolerance = len(values) // 100
        for percentile in (50, 90, 99):
            rank = math.ceil(Fraction(percentile, 100) * len(values))
            assert (
                row[f"p{percentile}"]
                in values[max(rank - 1 - tolerance, 0) : rank + tolerance]
            )


def test_pollutant_percentiles_are_within_one_percent_rank_error(spark, tables):
    exact_sql = cities.POLLUTANT_VALUES_SQL
    result_df = cities.approx_pollutant_percentiles(spark, tables)
    assert_percentiles(result_df, run_sql(tables, exact_sql), 4)


def test_duration_percentiles_are_within_one_percent_rank_error(spark, tables):
    exact_sql = monitoring.DURATION_VALUES_SQL
    result_df = monitoring.approx_duration_percentiles(spark, tables)
    assert_percentiles(result_df, run_sql(tables, exact_sql), 2)


def test_low_cardinality_station_estimate_is_exact(spark, tables):
    exact_sql = stations.EXACT_STATION_COUNTS_SQL
    assert_matches_sql(
        stations.approx_active_stations(spark, tables), tables, exact_sql
    )


def test_high_cardinality_station_estimate_is_accurate_and_ignores_duplicates(spark):
    raw_df = spark.range(200_000).select(
        (col("id") % 2).cast("string").alias("country"),
        lit("Alpha").alias("city"),
        col("id").cast("string").alias("location"),
        lit(timestamp_at(0)).alias("utc"),
    )
    estimates = (
        sketches.estimate_active_stations(raw_df).drop("reading_count").collect()
    )
    for row in estimates:
        assert row.station_estimate == pytest.approx(
            100_000 if row.country else 200_000, rel=0.05
        )
    duplicated_df = raw_df.union(raw_df.filter("location < '5'")).repartition(5)
    assert_same_rows(
        sketches.estimate_active_stations(duplicated_df).drop("reading_count"),
        estimates,
    )
