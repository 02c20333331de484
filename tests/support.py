"""Helpers for building test data and comparing results."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

UTC = timezone.utc
MICROGRAMS_PER_M3 = "µg/m³"
UTC_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")

READINGS_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "city": pa.string(),
        "country": pa.string(),
        "utc": UTC_TIMESTAMP_TYPE,
        "local": pa.string(),
        "parameter": pa.string(),
        "value": pa.float64(),
        "unit": pa.string(),
        "latitude": pa.float64(),
        "longitude": pa.float64(),
        "attribution": pa.string(),
        "file_key": pa.string(),
        "arrived_at": UTC_TIMESTAMP_TYPE,
    }
)
METRIC_POINTS_SCHEMA = pa.schema(
    {
        "namespace": pa.string(),
        "entity": pa.string(),
        "metric": pa.string(),
        "ts": UTC_TIMESTAMP_TYPE,
        "value": pa.float64(),
        "received_at": UTC_TIMESTAMP_TYPE,
    }
)
ARRIVAL_EVENTS_SCHEMA = pa.schema(
    {"message_id": pa.int64(), "sent_at": UTC_TIMESTAMP_TYPE, "payload": pa.string()}
)


def get_sample_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def timestamp_at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def reading(hours: float = 0, **fields) -> dict:
    """Build a valid PM2.5 reading at ``timestamp_at(hours)``; ``fields`` override any column."""
    return {
        "location": "Main Street",
        "city": "Alpha",
        "country": "QA",
        "utc": timestamp_at(hours),
        "local": timestamp_at(hours).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "parameter": "pm25",
        "value": 10.0,
        "unit": MICROGRAMS_PER_M3,
        "latitude": 10.0,
        "longitude": 20.0,
        "attribution": '[{"name":"Air Office","url":"https://air.example"}]',
        "file_key": f"ingest/readings/{timestamp_at(hours):%Y/%m/%d}/feed.csv",
        "arrived_at": timestamp_at(hours // 24 * 24 + 26),
        **fields,
    }


def point(metric: str, minutes: float, value: float, **fields) -> dict:
    """Build a metric point in the ``function`` namespace, ``minutes`` after 2024-01-01 00:00 UTC."""
    timestamp = timestamp_at(minutes / 60)
    series_key = {"namespace": "function", "entity": "loader", "metric": metric}
    return {
        **series_key,
        "ts": timestamp,
        "value": value,
        "received_at": timestamp,
        **fields,
    }


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = READINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def collect_sorted(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by their values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files visible to readers of ``directory``."""
    files = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return {str(file) for file in files if not str(file).startswith(("_", "."))}


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit with the plan of each action or write that ran jobs in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    plans, first_id = [], get_last_execution_id() + 1
    yield plans
    for execution in map(
        status_store.execution, range(first_id, get_last_execution_id() + 1)
    ):
        if execution.nonEmpty() and execution.get().jobs().nonEmpty():
            plans.append(execution.get().physicalPlanDescription())


@contextmanager
def executed_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list, populated on exit with the metrics of each stage that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages += [
        stage
        for stage in map(status_store.lastStageAttempt, stage_ids)
        if stage.numCompleteTasks()
    ]


def count_scans(plans: Iterable[str], path: str) -> int:
    """Count the scans in plans from `executed_plans` whose location ends in ``path``."""
    total = 0
    for plan in plans:
        tree = plan.partition("\n\n")[0].partition("== Initial Plan ==")[0]
        for node_id in set(re.findall(r"Scan \w+ .*\((\d+)\)", tree)):
            total += (
                f"{path}]"
                in plan.partition(f"\n({node_id}) Scan")[2].partition("\n\n")[0]
            )
    return total


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(
    owner: object, function: str, call: int = 1, ending: str = ""
) -> Iterator[None]:
    """Patch ``owner.function`` to crash on call number ``call`` and assert that the crash propagates.

    Only calls whose last positional argument ends with ``ending`` are counted.
    """
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if str(args[-1]).endswith(ending) and next(call_counter) == call:
            raise SimulatedCrash("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, inject_crash):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    null_mask = [value is None for value in row]
    floats = [value for value in row if isinstance(value, float)]
    rounded = [f"{number + 0.0:.9e}" for number in floats]
    return (
        exact_values,
        null_mask,
        rounded,
        [0.0 if math.isnan(number) else number for number in floats],
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted
