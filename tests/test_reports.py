"""Report tests with hand-computed results, since the reference SQL could share the code's bugs."""

from __future__ import annotations

import json

from airlake.operators import air_index, arrivals, city_stats, metrics, quality, sensors
from airlake.operators.attribution import summarize_attribution_sources
from airlake.operators.cleaning import clean_readings
from airlake.plans.intake import quarantine_readings
from tests.support import (
    ARRIVAL_EVENTS_SCHEMA,
    METRIC_POINTS_SCHEMA,
    assert_same_rows,
    timestamp_at,
    create_df,
    point,
    reading,
)


def make_s3_event(
    event_type: str, key: str, sequencer: str = "1", size: int | None = None
) -> dict:
    s3_object = {"key": key, "sequencer": sequencer, "size": size}
    return {
        "eventName": f"Object{event_type}",
        "s3": {"bucket": {"name": "lake"}, "object": s3_object},
    }


def create_event_records_df(spark, *messages: list[dict]):
    rows = [
        {
            "message_id": message_id,
            "sent_at": timestamp_at(0),
            "payload": json.dumps({"Records": events}),
        }
        for message_id, events in enumerate(messages)
    ]
    return arrivals.parse_event_records(create_df(spark, rows, ARRIVAL_EVENTS_SCHEMA))


def test_only_first_record_in_message_triggers_load(spark):
    tsv_event = make_s3_event("Created:Put", "drop/a.tsv")
    csv_event = make_s3_event("Created:Put", "drop/a.csv")
    triggers_df = arrivals.filter_load_triggers(
        create_event_records_df(spark, [csv_event, tsv_event], [tsv_event]),
        "drop",
        ".tsv",
    )
    assert_same_rows(triggers_df, [(1, "lake", "drop/a.tsv")])


def test_payload_with_trailing_data_yields_no_records(spark):
    payload = json.dumps(
        {"Records": [make_s3_event("Created:Put", "ingest/readings/a.csv")]}
    )
    rows = [
        {
            "message_id": message_id,
            "sent_at": timestamp_at(0),
            "payload": payload + suffix,
        }
        for message_id, suffix in enumerate(
            [" \n", ',"x":1', ',"complete":true}', ",{}", "]}"]
        )
    ]
    records_df = arrivals.parse_event_records(
        create_df(spark, rows, ARRIVAL_EVENTS_SCHEMA)
    )
    assert_same_rows(records_df.select("message_id"), [(0,)])


def test_inventory_uses_latest_sequencer_and_prefers_delete_on_tie(spark):
    events = [
        make_s3_event("Created:Put", "back", "3", 30),
        make_s3_event("Removed:Delete", "back", "2"),
        make_s3_event("Created:Put", "back", "1", 99),
        make_s3_event("Removed:Delete", "tied", "5"),
        make_s3_event("Created:Put", "tied", "5", 50),
    ]
    inventory_df = arrivals.object_inventory(create_event_records_df(spark, events))
    assert_same_rows(inventory_df, [("lake", "back", "3", 30)])


def test_weeks_start_on_thursday_in_utc(spark):
    thursday_minute = 3 * 24 * 60
    points = [
        point("executors", thursday_minute - offset, 1.0, namespace="job")
        for offset in (1, 0)
    ]
    weekly_df = metrics.weekly_job_totals(
        create_df(spark, points, METRIC_POINTS_SCHEMA)
    )
    expected = [(timestamp_at(-4 * 24), 1.0, None), (timestamp_at(3 * 24), 1.0, None)]
    assert_same_rows(
        weekly_df.select("period_start", "executors", "read_bytes"), expected
    )


def test_entities_are_ordered_by_code_point(spark):
    names = ["Z", "a", "￮", "\U0001f600"]
    points = [point("errors", 0, 1.0, entity=name) for name in [None, *reversed(names)]]
    summary_rows = metrics.summarize_entities(
        create_df(spark, points, METRIC_POINTS_SCHEMA)
    ).collect()
    assert [row.entity for row in summary_rows] == names


def test_reading_is_late_from_second_utc_day_after_measurement(spark):
    rows = [
        reading(0, arrived_at=timestamp_at(47.9)),
        reading(23.9, arrived_at=timestamp_at(48)),
    ]
    lateness_df = quality.delivery_lateness(create_df(spark, rows)).select(
        "row_count", "late_rows"
    )
    assert_same_rows(lateness_df, [(2, 1)])


def test_quarantine_splits_readings_without_data_loss(spark, tmp_path):
    raw_df = create_df(
        spark, [reading(), reading(), reading(local="noon"), reading(parameter=None)]
    )
    folders = [str(tmp_path / name) for name in ("accepted", "quarantine")]
    assert_same_rows(
        quarantine_readings(raw_df, *folders).select(raw_df.columns), raw_df
    )
    reasons = [
        sorted(row.reason for row in spark.read.parquet(path).collect())
        for path in folders
    ]
    assert reasons == [["ok", "ok"], ["bad_local", "no_parameter"]]


def test_duplicate_attribution_source_is_counted_once_per_reading(spark):
    rows = [reading(attribution='[{"name":"A"},{"name":"B"},{"name":"A"}]')] * 2
    expected = [("A", None, 2, 2, 1), ("B", None, 2, 0, 1)]
    assert_same_rows(summarize_attribution_sources(create_df(spark, rows)), expected)


def test_outage_exceeds_three_times_shortest_modal_gap(spark):
    outages_df = sensors.station_outages(
        create_df(spark, map(reading, [17, 18, 19, 21, 23, 26, 30]))
    )
    assert_same_rows(
        outages_df.drop("country", "city", "location"),
        [(timestamp_at(26), timestamp_at(30), 14_400, 3_600)],
    )


def test_mode_and_median_use_lower_value_on_tie(spark):
    values = [5.0, 5.0, 2.0, 2.0, 1.0, 9.0]
    rows = [
        reading(hour, parameter="co", unit="ppm", value=values[hour])
        for hour in range(6)
    ]
    daily_df = city_stats.daily_gas_modes(create_df(spark, rows))
    assert_same_rows(
        daily_df.select("mean_ppm", "median_ppm", "mode_ppm"), [(4.0, 2.0, 2.0)]
    )


def test_top_decile_city_must_qualify_for_both_gases(spark):
    so2 = [1, 2, 3, 4, 5, 6, 7, 10, 9, 8]
    rows = [
        reading(city=str(city_index), parameter=gas, unit="ppm", value=float(value))
        for city_index in range(10)
        for gas, value in (("co", city_index + 1), ("so2", so2[city_index]))
    ]
    top_cities_df = city_stats.top_decile_cities(clean_readings(create_df(spark, rows)))
    assert_same_rows(top_cities_df, [("8", 2024, 1, 9.0, 9.0, 9.0, 9.0)])


def test_episode_spans_midnight_but_ends_on_missing_hour_or_threshold_value(spark):
    values = {23: 56.0, 24: 70.0, 26: 60.0, 27: 55.0}
    rows = [reading(hour, value=value) for hour, value in values.items()]
    episodes_df = air_index.pollution_episodes(create_df(spark, rows)).drop(
        "country", "city"
    )
    assert_same_rows(
        episodes_df,
        [
            (timestamp_at(23), timestamp_at(25), 2, 70.0),
            (timestamp_at(26), timestamp_at(27), 1, 60.0),
        ],
    )


def test_rolling_mean_uses_24_hour_window_and_skips_missing_hours(spark):
    rows = [reading(0, value=10.0), reading(23, value=20.0), reading(24, value=40.0)]
    rolling_df = city_stats.rolling_means(create_df(spark, rows)).select(
        "pm25_24h", "hour_count"
    )
    assert_same_rows(rolling_df, [(10.0, 1), (15.0, 2), (30.0, 2)])
