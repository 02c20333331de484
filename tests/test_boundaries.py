"""Boundary tests for the built-in queries, using synthetic rows and hand-calculated results."""

from __future__ import annotations

import json
import math
import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airlake.queries import all_queries
from tests.support import (
    MICROGRAMS_PER_M3,
    assert_same_rows,
    timestamp_at,
    point,
    reading,
)
from tests.test_reports import make_s3_event

QUERIES = all_queries()
COUNTRIES = [{"alpha2": "QA", "short_name": "Aland"}]
CONVERSION_FACTORS = [
    {"gas": " co\t", "ug_m3": "1000", "ppm": "1", "molecular_weight": "24.45"},
    {"gas": "co", "ug_m3": " 1000 ", "ppm": "2", "molecular_weight": "24.45"},
    {"gas": "no2", "ug_m3": "0", "ppm": "1", "molecular_weight": "48.9"},
    {"gas": "so2", "ug_m3": "100", "ppm": "1"},
]
WEEK_START, WEEK_END = 6 * 24 * 60, 13 * 24 * 60


@pytest.fixture
def run(spark, empty_tables, tmp_path):
    """Return a function that seeds empty tables with default countries and the given rows, then runs a query."""

    def run_query(name: str, **tables: list[dict]):
        data_dir = shutil.copytree(empty_tables, tmp_path / name)
        for table, rows in {"country_codes": COUNTRIES, **tables}.items():
            path = data_dir / f"{table}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
        return QUERIES[name](spark, str(data_dir))

    return run_query


def make_message(message_id: int, *events: dict) -> dict:
    return {
        "message_id": message_id,
        "sent_at": timestamp_at(0),
        "payload": json.dumps({"Records": events}),
    }


def test_route_arrivals_trims_segments_and_counts_only_create_events(run):
    created = [
        make_s3_event("Created:Put", " a / b /1", size=5),
        make_s3_event("Created:Copy", "a/b", size=7),
    ]
    other_events = [
        make_s3_event("Created:Put", "a"),
        make_s3_event("Removed:Delete", "a/b/2"),
    ]
    routes_df = run(
        "route_arrivals", arrival_events=[make_message(1, *created, *other_events)]
    )
    label = "lake-a-raw-data-created"
    assert_same_rows(routes_df, [(label, "a/b", 2, 12), (label, None, 1, None)])


def test_reconcile_arrivals_deduplicates_redelivered_messages(run):
    loaded, not_loaded, not_announced = (
        f"ingest/readings/{name}.csv" for name in ("both", "missed", "quiet")
    )
    message = make_message(
        1,
        make_s3_event("Created:Put", loaded),
        make_s3_event("Created:Put", not_loaded),
    )
    rows = [reading(file_key=key) for key in (loaded, loaded, not_announced)]
    assert_same_rows(
        run("reconcile_arrivals", arrival_events=[message] * 2, readings=rows),
        [
            (loaded, "loaded", 1, 2),
            (not_loaded, "not_loaded", 1, 0),
            (not_announced, "not_announced", 0, 1),
        ],
    )


def test_unmatched_countries_suggests_code_only_if_normalized_code_matches(run):
    rows = [reading(country=code) for code in ("QA", " qa ", " qa ", "XK", None)]
    unmatched_df = run(
        "unmatched_countries", readings=[*rows, reading(country="ZZ", value=0.0)]
    )
    assert_same_rows(
        unmatched_df.drop("city"), [(" qa ", 2, "QA"), ("XK", 1, None), (None, 1, None)]
    )


def test_local_time_audit_distinguishes_date_shifts_from_timestamp_mismatches(run):
    rows = [
        reading(-5.5, local="2024-01-01T00:00:00+05:30"),
        reading(0, local="2024-01-01T12:00:00+05:30"),
        reading(utc=None, local="2023-12-31T23:00:00-01:00"),
        reading(local="noon"),
    ]
    audit_df = run("local_time_audit", readings=rows).drop("country")
    assert_same_rows(audit_df, [(330, 2, 1, 1), (-60, 1, 1, 0), (None, 1, 0, 0)])


def test_convert_units_uses_max_valid_factor_and_requires_exact_unit(run):
    cases = [("co", MICROGRAMS_PER_M3), ("co", "µg/m3"), ("no2", MICROGRAMS_PER_M3)]
    rows = [reading(parameter=name, unit=unit) for name, unit in cases]
    converted_df = run("convert_units", readings=rows, gas_factors=CONVERSION_FACTORS)
    assert_same_rows(
        converted_df.select("std_value", "std_unit", "converted"),
        [(0.02, "ppm", True), (10.0, "µg/m3", False), (10.0, MICROGRAMS_PER_M3, False)],
    )


def test_gas_factors_are_validated_against_molecular_weight(run):
    rows = [reading(parameter="co"), reading(parameter="co", unit="ppm")]
    assert_same_rows(
        run("audit_gas_factors", readings=rows, gas_factors=CONVERSION_FACTORS),
        [
            ("co", 0.001, 0.001, "ok", 1),
            ("co", 0.002, 0.001, "inconsistent", 1),
            ("no2", None, 0.0005, "unusable", 0),
            ("so2", 0.01, None, "unverified", 0),
        ],
    )


def test_load_losses_accounts_for_every_reading_in_file(run):
    cases = [("pm25", math.nan), ("o3", 0.0), ("o3", 1.0), ("co", 0.0), ("co", None)]
    losses_df = run(
        "load_losses", readings=[reading(parameter=name, value=v) for name, v in cases]
    )
    assert_same_rows(losses_df.drop("file_key"), [(5, 1, 1, 3)])


def test_country_peak_index_thresholds_are_exclusive(run):
    rows = [reading(0, value=15.0), reading(1, value=55.0), reading(2, value=16.0)]
    rows.append(reading(2.5, parameter="co", unit="ppm", value=8.5))
    peaks_df = run("country_peak_index", readings=rows).select(
        "hour", "co", "index", "status"
    )
    assert_same_rows(
        peaks_df, [(0, None, 0, None), (1, None, 2, "MEDIUM"), (2, 8.5, 3, "HIGH")]
    )


def test_exceedance_days_uses_mean_of_maxima(run):
    values = [(0, 10.0), (0, 40.0), (1, 20.0), (24, 30.5), (48, 15.0), (72, 56.0)]
    days_df = run(
        "exceedance_days",
        readings=[reading(hour, value=value) for hour, value in values],
    )
    assert_same_rows(days_df, [("QA", "Alpha", 2024, 1, 4, 1, 1, 1)])


def test_geography_rollup_distinguishes_null_city_from_country_subtotal(run):
    rows = [
        reading(value=10.0),
        reading(city=None, value=30.0),
        reading(country="XK", value=50.0),
    ]
    assert_same_rows(
        run("geography_rollup", readings=rows).select(
            "scope", "country", "city", "mean_value"
        ),
        [
            ("city", "Aland", "Alpha", 10.0),
            ("city", "Aland", None, 30.0),
            ("city", None, "Alpha", 50.0),
            ("country", "Aland", None, 20.0),
            ("country", None, None, 50.0),
            ("world", None, None, 30.0),
        ],
    )


def test_diurnal_profile_determines_weekend_from_local_time(run):
    sunday_rows = [
        reading(0, local="2023-12-31T23:00:00-01:00", value=value)
        for value in (1.0, 3.0)
    ]
    profile_df = run(
        "diurnal_profile", readings=[*sunday_rows, reading(0), reading(24, value=20.0)]
    )
    assert_same_rows(
        profile_df.drop("country", "city", "parameter"),
        [(True, 23, 1, 3.0), (False, 0, 2, 15.0)],
    )


def test_station_registry_keeps_latest_valid_coordinates(run):
    rows = [reading(0), reading(1, latitude=11.0, parameter=None), reading(utc=None)]
    rows.append(reading(2, latitude=0.0, longitude=0.0, parameter="o3"))
    registry_df = run("station_registry", readings=rows).drop(
        "country", "city", "location"
    )
    assert_same_rows(
        registry_df, [(timestamp_at(0), timestamp_at(2), 3, 2, 11.0, 20.0)]
    )


def test_function_dashboard_includes_week_start_and_excludes_week_end(run):
    values_by_minute = {
        WEEK_START - 0.5: 9.0,
        WEEK_START: 1.0,
        WEEK_START + 0.5: 3.0,
        WEEK_END: 9.0,
    }
    points = [
        point("duration_ms", minute, value)
        for minute, value in values_by_minute.items()
    ]
    dashboard_df = run("function_dashboard", metric_points=points)
    assert_same_rows(
        dashboard_df, [("loader", timestamp_at(6 * 24), *[None] * 5, 3.0, 2.0)]
    )


def test_job_outcomes_include_account_level_metrics_within_week(run):
    points = [
        point("job_failed", WEEK_START, 2.0, namespace="job", entity=None),
        point("job_succeeded", WEEK_END - 1, 3.0, namespace="job"),
        point("job_succeeded", WEEK_END, 9.0, namespace="job"),
        point("job_failed", WEEK_START, 9.0),
    ]
    assert_same_rows(
        run("metric_job_outcomes", metric_points=points), [(2.0, 3.0, 5.0)]
    )


def test_hourly_top_pm25_keeps_ties_at_rank_ten(run):
    values = [*range(20, 11, -1), 5, 5, 4]
    rows = [
        reading(city=f"City {n}", value=float(value)) for n, value in enumerate(values)
    ]
    ranks_df = run("hourly_top_pm25", readings=rows).select("pm25_rank")
    assert_same_rows(ranks_df, [(rank,) for rank in [*range(1, 11), 10]])


def test_resample_hourly_interpolates_gaps_of_at_most_three_hours(run):
    values = [(-2, 1.0), (-2, 8.0), (-1.5, 12.0), (2, 50.0), (7, 1.0)]
    hourly_df = run(
        "resample_hourly",
        readings=[reading(hour, value=value) for hour, value in values],
    )
    expected = [
        (-2, 10.0, 2),
        (-1, 20.0, 0),
        (0, 30.0, 0),
        (1, 40.0, 0),
        (2, 50.0, 1),
        (7, 1.0, 1),
    ]
    assert_same_rows(
        hourly_df.select("hour_start", "value", "point_count"),
        [(timestamp_at(h), *rest) for h, *rest in expected],
    )


def test_pollutant_trends_are_robust_to_outliers(run):
    series = {"Up": [1, 2, 3, 900, 5, 6, 7, 8], "Flat": [4, 4, 4], "Once": [1]}
    rows = [
        reading(48 * step, city=city, value=float(value))
        for city, values in series.items()
        for step, value in enumerate(values)
    ]
    trends_df = run("pollutant_trends", readings=rows).drop("country", "parameter")
    assert_same_rows(
        trends_df, [("Up", 8, 0.5, 20, "rising"), ("Flat", 3, 0.0, 0, "unclear")]
    )


def test_pm25_map_weights_by_inverse_distance_across_antimeridian_and_pole(run):
    values_by_coords = {(0.05, 179.95): 10.0, (0.05, -179.95): 20.0, (90.0, 0.0): 7.0}
    rows = [
        reading(latitude=y, longitude=x, value=value)
        for (y, x), value in values_by_coords.items()
    ]
    cells_df = run("pm25_map", readings=rows)
    # The neighbouring source is 0.1 degrees away; the cell's own source is treated as 1 km away.
    weight = 1 / 11.1195**2
    expected_mean = pytest.approx((10 + 20 * weight) / (1 + weight))
    easternmost_cell = cells_df.filter("cell_y = 0 AND cell_x = 1799").first()
    assert easternmost_cell == (date(2024, 1, 1), 0, 1799, 2, expected_mean)
    polar_counts_df = cells_df.filter("cell_y > 100").groupBy("cell_y").count()
    assert_same_rows(polar_counts_df, [(898, 3600), (899, 3600)])
