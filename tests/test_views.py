"""Test the four views against hand-computed results and check their query plans."""

from __future__ import annotations

import pytest

from airlake.operators.countries import curated_readings
from airlake.plans import views
from airlake.queries import views as queries
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    reading,
    get_sample_data_dir,
)

DAY = (2024, 3, 1)


def make_measurement(city, time, parameter, value, unit="µg/m³", country="QA"):
    local = f"2024-03-01T{time[:5]}:00{time[5:]}"
    return reading(
        city=city,
        country=country,
        local=local,
        parameter=parameter,
        value=float(value),
        unit=unit,
    )


ROWS = [
    make_measurement("Alpha", "00:00+03:00", "pm25", 60),
    make_measurement("Alpha", "00:00+03:00", "pm25", 40),
    make_measurement("Alpha", "00:00+03:00", "co", 1000),
    make_measurement("Alpha", "01:00+03:00", "so2", 0.03, "ppm"),
    make_measurement("Beta", "00:00+03:00", "pm25", 30),
    make_measurement("Gamma", "00:00+01:00", "pm25", 15, country="XK"),
    make_measurement("Gamma", "01:00+01:00", "co", 7, "ppm", country="XK"),
    make_measurement("Alpha", "00:00+03:00", "pm25", -1),
    make_measurement("Alpha", "02:00+03:00", "o3", 0.02, "ppm"),
]


@pytest.fixture
def view_of(spark, countries):
    def evaluate(view, rows):
        return views.create_session_view(
            view, curated_readings(create_df(spark, rows), countries)
        )

    return evaluate


def test_monthly_means_treat_missing_gases_as_zero_and_are_sorted(view_of):
    rows = view_of(views.CITY_MONTHLY_GAS, ROWS).collect()
    assert [row.city for row in rows] == ["Gamma", "Alpha", "Beta"]
    assert [row.co_avg for row in rows] == pytest.approx([3.5, 0.4365, 0])
    assert [row.so_avg for row in rows] == pytest.approx([0, 0.015, 0])


def test_daily_top_keeps_every_city_that_ties_for_fifth(view_of):
    means = {"A": 9, "B": 8, None: 7, "D": 6, "E": 5, "F": 5, "G": 4}
    rows = [
        make_measurement(city, "12:00Z", "pm25", value) for city, value in means.items()
    ]
    expected = [
        (city, *DAY, float(value)) for city, value in means.items() if value >= 5
    ]
    assert_same_rows(view_of(views.DAILY_TOP_PM25, rows), expected)


def test_hotspot_statistics_cover_the_whole_day(view_of):
    expected = [
        ("Alpha", *DAY, 0.015, 0.4365, 2, 2, 0.0, 0.0),
        ("Beta", *DAY, 0.0, 0.0, 1, 1, 0.0, 0.0),
        ("Gamma", *DAY, 0.0, 3.5, 2, 1, 0.0, 0.0),
    ]
    assert_same_rows(view_of(views.HOTSPOT_GAS_STATS, ROWS), expected)


def test_hotspots_rank_null_city_but_exclude_it_from_output(view_of):
    cities = [None, *"ABCDEFGHIJ"]
    rows = [
        make_measurement(city, "12:00Z", "pm25", 99 - rank)
        for rank, city in enumerate(cities)
    ]
    hotspot_cities = {
        row.city for row in view_of(views.HOTSPOT_GAS_STATS, rows).collect()
    }
    assert hotspot_cities == set("ABCDEFGHI")


def test_air_index_returns_one_row_per_level_strictly_exceeded(view_of):
    levels = [("LOW", 1), ("MEDIUM", 2), ("HIGH", 3)]
    expected = [("Aland", 0, *DAY, 0.873, 0.0, 60.0, *level) for level in levels]
    expected += [("Aland", 1, *DAY, 0.0, 0.03, 0.0, "LOW", 1)]
    expected += [(None, 1, *DAY, 7.0, 0.0, 0.0, *level) for level in levels[:2]]
    result = view_of(views.COUNTRY_AIR_INDEX, ROWS).collect()
    assert_same_rows(result, expected)
    assert [row["index"] for row in result] == [3, 2, 2, 1, 1, 1]


def test_air_index_groups_same_instant_across_time_zones_under_earliest_hour(view_of):
    rows = [
        make_measurement("East", "12:00+03:00", "pm25", 20),
        make_measurement("West", "10:00+01:00", "co", 1000),
    ]
    expected = [("Aland", 10, *DAY, 0.873, 0.0, 20.0, "LOW", 1)]
    assert_same_rows(view_of(views.COUNTRY_AIR_INDEX, rows), expected)


@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.dataset)
def test_duplicate_readings_do_not_affect_views(view_of, view):
    assert_same_rows(view_of(view, ROWS + ROWS[::2]).collect(), view_of(view, ROWS))


def test_daily_top_is_sorted_by_day_only_with_nulls_last(spark):
    days = [
        row.day
        for row in queries.daily_top_pm25(
            spark, get_sample_data_dir("sf0.01")
        ).collect()
    ]
    assert None in days
    assert days == sorted(days, key=lambda day: day or 99)


def test_hotspots_scan_readings_once_and_rank_before_shuffle(spark):
    plan = get_final_plan(
        queries.hotspot_gas_stats(spark, get_sample_data_dir("sf0.001"))
    )
    assert plan.count("FileScan") == 1
    assert (
        "Partial"
        in [line for line in plan.splitlines() if "WindowGroupLimit" in line][-1]
    )
    assert "attribution" not in plan
    assert "PushedFilters: [In(parameter, [co,pm25,so2])]" in plan
