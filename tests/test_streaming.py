"""Test that streams match batch results regardless of arrival order, batch size or restarts."""

from __future__ import annotations

import itertools
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from airlake.queries import streams
from airlake.sources import dated, filesystem
from airlake.sources.tables import read_countries
from airlake.streaming import conditions, ingest, monitoring, partials
from tests.awkward import CSV_HEADER
from tests.support import (
    METRIC_POINTS_SCHEMA,
    READINGS_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    point,
    reading,
    run_sql,
    stopping_at,
    write_file,
)


class FileStreamFixture:
    """A Parquet source directory and a stream that reads one file per micro-batch."""

    def __init__(self, spark, root: Path, schema: pa.Schema):
        self.folder = root / "feed"
        self.schema = schema
        self.checkpoint = str(root / "checkpoint")
        self.folder.mkdir()
        self._numbers = itertools.count()
        reader = spark.readStream.schema(from_arrow_schema(schema)).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(self.folder))

    def deliver(self, rows: list[dict]) -> None:
        table = pa.Table.from_pylist(rows, self.schema)
        pq.write_table(table, self.folder / f"{next(self._numbers)}.parquet")


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the batch was written."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def rough_ride(spark, awkward_tables, tmp_path, monkeypatch):
    """Stream a shuffled table in three micro-batches, with a mid-write failure and a replay."""
    monkeypatch.setattr(partials, "MAX_WRITES", 2)

    def run(table_name: str, start_query) -> None:
        table = pq.read_table(f"{awkward_tables}/{table_name}.parquet")
        rows = random.Random(1).sample(table.to_pylist(), table.num_rows)
        source = FileStreamFixture(spark, tmp_path, table.schema)
        source.deliver(rows[0::3])
        start_query(source.stream, source.checkpoint).awaitTermination()
        source.deliver(rows[1::3])
        with stopping_at(filesystem, "move"):
            start_query(source.stream, source.checkpoint).awaitTermination()
        start_query(source.stream, source.checkpoint).awaitTermination()
        delete_last_commit(source.checkpoint)
        source.deliver(rows[2::3])
        start_query(source.stream, source.checkpoint).awaitTermination()

    return run


@pytest.mark.parametrize(
    "table, job, read, sql",
    [
        (
            "metric_points",
            monitoring.track_function_minutes,
            monitoring.read_function_minutes,
            streams.STREAM_METRIC_WINDOWS_SQL,
        ),
        (
            "metric_points",
            monitoring.track_alarms,
            monitoring.read_firing_periods,
            streams.STREAM_ALARMS_SQL,
        ),
        (
            "arrival_events",
            ingest.request_loads,
            lambda spark, path: ingest.read_load_requests(spark, path).drop(
                "requested_at"
            ),
            streams.STREAM_UNIQUE_ARRIVALS_SQL,
        ),
        (
            "readings",
            conditions.track_current_conditions,
            conditions.read_current_conditions,
            streams.STREAM_CURRENT_CONDITIONS_SQL,
        ),
        (
            "readings",
            conditions.raise_index_alerts,
            conditions.read_index_alerts,
            streams.STREAM_CITY_INDEX_SQL,
        ),
        (
            "readings",
            conditions.track_daily_top,
            lambda spark, path: conditions.read_daily_top(spark, path).drop(
                "pm25_rank"
            ),
            streams.STREAM_DAILY_TOP_PM25_SQL,
        ),
    ],
    ids=["minutes", "alarms", "requests", "conditions", "alerts", "daily top"],
)
def test_stream_output_matches_batch_query(
    spark, awkward_tables, rough_ride, folder, table, job, read, sql
):
    rough_ride(table, lambda df, checkpoint: job(df, folder, checkpoint))
    assert_matches_sql(read(spark, folder), awkward_tables, sql)


def test_curation_writes_each_row_exactly_once(
    spark, awkward_tables, rough_ride, tmp_path
):
    countries = read_countries(spark, awkward_tables)
    paths = {sink: str(tmp_path / sink) for sink in ("curated", "incoherent")}
    rough_ride(
        "readings",
        lambda df, checkpoint: ingest.curate_readings(
            df, countries, *paths.values(), checkpoint
        ),
    )
    columns = ["city", "local_time", "parameter", "value", "day"]
    for sink, path in paths.items():
        sql = f"SELECT * FROM ({streams.STREAM_CURATE_SQL}) WHERE sink = '{sink}'"
        expected = run_sql(awkward_tables, sql).select(columns)
        assert_same_rows(
            dated.read_date_partitions(spark, path).select(columns), expected
        )


def test_curation_reads_each_micro_batch_once(spark, countries, tmp_path, folder):
    source = FileStreamFixture(spark, tmp_path, READINGS_SCHEMA)
    source.deliver([reading(), reading(parameter="o3", value=0.0)])
    query = ingest.curate_readings(
        source.stream, countries, folder, f"{folder}-2", source.checkpoint
    )
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 2


def test_each_landed_file_is_ingested_once_regardless_of_age(spark, tmp_path, folder):
    landing_dir = tmp_path / "landing"
    checkpoint = str(tmp_path / "checkpoint")
    for names in (
        ["2024/01/01/a.csv", "a.csv.tmp", "a.CSV"],
        ["2019/05/05/restored.csv"],
    ):
        for name in names:
            write_file(
                landing_dir / "ingest/readings" / name, f"{CSV_HEADER}\nQuay,Alpha,NA"
            )
        if "restored" in name:
            os.utime(landing_dir / "ingest/readings" / name, (1e9, 1e9))
        ingest.ingest_files(
            spark, str(landing_dir), folder, checkpoint
        ).awaitTermination()
        delete_last_commit(checkpoint)
    keys = [
        Path(row.file_key).name for row in ingest.read_ingested(spark, folder).collect()
    ]
    assert sorted(keys) == ["a.csv", "restored.csv"]


def test_late_points_trigger_then_retract_alarm_across_midnight(
    spark, tmp_path, folder
):
    source = FileStreamFixture(spark, tmp_path, METRIC_POINTS_SCHEMA)
    steps = [
        ([point("errors", 0, 1.0), point("errors", 5, 1.0)], []),
        ([point("errors", -5, 1.0)], [(timestamp_at(5 / 60),)]),
        ([point("errors", 6, 1.0)], [(timestamp_at(5 / 60),)]),
        ([point("errors", -4, -1.0)], []),
    ]
    query = monitoring.track_alarms(
        source.stream, folder, source.checkpoint, every="100 milliseconds"
    )
    try:
        for points, expected_periods in steps:
            source.deliver(points)
            query.processAllAvailable()
            result_df = monitoring.read_firing_periods(spark, folder)
            assert_same_rows(result_df.select("period_start"), expected_periods)
    finally:
        query.stop()


def test_only_points_beyond_allowed_lateness_are_dropped(spark, tmp_path, folder):
    source = FileStreamFixture(spark, tmp_path, METRIC_POINTS_SCHEMA)
    for minutes in ([600], [601], [0, 590]):
        source.deliver([point("invocations", minute, 1.0) for minute in minutes])
        query = monitoring.track_function_minutes(
            source.stream, folder, source.checkpoint, "1 hour"
        )
        query.awaitTermination()
    result_df = monitoring.read_function_minutes(spark, folder).select("period_start")
    assert_same_rows(
        result_df, [(timestamp_at(minute / 60),) for minute in (590, 600, 601)]
    )


def test_micro_batches_append_until_partition_is_compacted(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(partials, "MAX_WRITES", 2)
    source = FileStreamFixture(spark, tmp_path, READINGS_SCHEMA)
    snapshots = []
    for hour, station_count in enumerate([200, 1, 1]):
        source.deliver([reading(hour, location=str(i)) for i in range(station_count)])
        conditions.track_current_conditions(
            source.stream, folder, source.checkpoint
        ).awaitTermination()
        snapshots.append(list_data_files(folder))
    first, second, third = snapshots
    assert first < second and len(second - first) == 1
    assert len(third) == len(first) and len(third - first) == 1
    counts_df = conditions.read_current_conditions(spark, folder).groupBy("utc").count()
    assert_same_rows(counts_df, [(timestamp_at(0), 199), (timestamp_at(2), 1)])


@pytest.mark.parametrize(
    "job", [monitoring.track_function_minutes, monitoring.track_alarms]
)
def test_metric_streams_are_stateless(spark, tmp_path, folder, job):
    source = FileStreamFixture(spark, tmp_path, METRIC_POINTS_SCHEMA)
    source.deliver([point("errors", minute, 1.0) for minute in range(100)])
    query = job(source.stream, folder, source.checkpoint)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []


def test_alert_is_emitted_immediately_and_only_once(spark, tmp_path, folder):
    source = FileStreamFixture(spark, tmp_path, READINGS_SCHEMA)
    for value, expected_statuses in ((20.0, ["LOW"]), (40.0, ["LOW", "MEDIUM"])):
        source.deliver([reading(value / 60, value=value)])
        conditions.raise_index_alerts(
            source.stream, folder, source.checkpoint
        ).awaitTermination()
        alerts = conditions.read_index_alerts(spark, folder).collect()
        assert sorted(alert.status for alert in alerts) == expected_statuses
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
