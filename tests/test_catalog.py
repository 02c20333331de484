"""Tests for tables, exports and published datasets."""

from __future__ import annotations

import math
import shutil
from pathlib import Path

import pyarrow as pa
import pytest

from airlake.operators.countries import curated_readings
from airlake.plans import publish
from airlake.sources import dated, editions
from tests.support import (
    METRIC_POINTS_SCHEMA,
    timestamp_at,
    create_df,
    point,
    reading,
    write_file,
)


@pytest.fixture
def load(spark, countries, folder):
    def append_readings(*hours, **columns):
        curated_df = curated_readings(create_df(spark, map(reading, hours)), countries)
        dated.append(curated_df.withColumns(columns), folder)

    return append_readings


def test_refresh_monitoring_reports_failed_dataset_and_publishes_others(spark, folder):
    points = [
        point(name, -1, 2.0, namespace="job") for name in ("job_failed", "failed_tasks")
    ]
    write_file(Path(folder, "function_dashboard"), "a file where a folder should be")
    with pytest.raises(publish.PublishError) as exc_info:
        publish.refresh_monitoring(
            create_df(spark, points, METRIC_POINTS_SCHEMA), folder, timestamp_at(0)
        )
    assert list(exc_info.value.reasons) == ["function_dashboard"]
    assert editions.read(spark, f"{folder}/metric_job_outcomes").collect() == [
        (2.0, 0.0, 2.0)
    ]
    assert editions.read(spark, f"{folder}/job_dashboard").first().failed_tasks == 2.0
    assert (
        editions.read(spark, f"{folder}/alarm_incidents").first().alarm
        == "number_failed_tasks"
    )


def test_refresh_overwrites_dashboard_with_week_before_report_time(spark, folder):
    week_minutes = 7 * 24 * 60
    values_by_minute = {-1: 1.0, 0: 2.0, week_minutes - 1: 4.0, week_minutes: 8.0}
    points = [
        point("executors", minute, value, namespace="job")
        for minute, value in values_by_minute.items()
    ]
    points.append(point("executors", -5, 3.0, namespace="job", entity="Quiet"))
    metrics_df = create_df(spark, points, METRIC_POINTS_SCHEMA)
    publish.refresh_job_dashboard(metrics_df, timestamp_at(0), folder)
    dashboard_df = publish.refresh_job_dashboard(
        metrics_df, timestamp_at(7 * 24).replace(tzinfo=None), folder
    )
    assert dashboard_df.select("entity", "executors").collect() == [
        ("Quiet", None),
        ("loader", 6.0),
    ]
