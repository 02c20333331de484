"""Tests for column functions on hand-picked values. The malformed strings are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import hour

from airlake.functions import local_time, object_keys, parsing, periods, pollutants
from tests.awkward import MALFORMED_TIMESTAMPS
from tests.support import timestamp_at, create_df, reading, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, request):
    def apply_to_values(column_fn, values):
        df = spark.createDataFrame(pa.table({"input": list(values)}))
        return df.select(column_fn(F.col("input"))).toArrow().column(0).to_pylist()

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply_to_values


def assert_cases(apply, column_fn, cases: dict):
    assert apply(column_fn, cases) == list(cases.values())


def test_local_time_parsing_ignores_session_time_zone(apply):
    # The last wall-clock time falls in a DST gap in the session time zone.
    timestamps = [
        "2024-01-01T00:30:00+03:00",
        "2023-12-31T23:00:00-09:30",
        "2024-03-10T02:30:00Z",
    ]
    expected_dates = [date(2024, 1, 1), date(2023, 12, 31), date(2024, 3, 10)]
    assert apply(local_time.written_date, timestamps) == expected_dates
    assert apply(lambda col: hour(local_time.wall_clock(col)), timestamps) == [0, 23, 2]
    assert apply(local_time.offset_minutes, timestamps) == [180, -570, 0]
    assert apply(local_time.instant, timestamps[:2]) == [
        timestamp_at(-2.5),
        timestamp_at(8.5),
    ]


@pytest.mark.parametrize(
    "name", ["written_date", "wall_clock", "instant", "offset_minutes"]
)
def test_malformed_local_time_returns_null(apply, name):
    assert set(apply(getattr(local_time, name), MALFORMED_TIMESTAMPS)) == {None}


def test_parse_number_accepts_only_standard_notation(apply):
    valid_cases = {"1": 1.0, "-2.5": -2.5, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01}
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "1d", "0x10", "1,5", "inf", "nan", "e5", ".", "٣"]
    )
    assert_cases(apply, parsing.parse_number, {**valid_cases, **invalid_cases})
    assert math.isnan(apply(parsing.parse_number, ["NaN"])[0])


def test_parse_utc_requires_valid_timestamp_with_z_suffix(apply):
    invalid = [
        "2024-01-01T09:00:00",
        "2024-01-01T09:00:00+00:00",
        "2023-02-29T09:00:00Z",
        "2024",
    ]
    assert_cases(
        apply,
        parsing.parse_utc,
        {"2024-01-01T09:00:00.000Z": timestamp_at(9), **dict.fromkeys(invalid)},
    )


def test_parse_attribution_requires_single_json_array_of_objects(apply):
    valid_cases = {
        "[]": [],
        ' [{"name":"\\u00e9","x":1}] ': [{"name": "é", "url": None}],
    }
    invalid = [
        '{"name":"A"}',
        "[1]",
        "[null]",
        "[{}] x",
        "[{}",
        "[{'name':'A'}]",
        "null",
        "",
    ]
    assert_cases(
        apply, parsing.parse_attribution, {**valid_cases, **dict.fromkeys(invalid)}
    )


def test_parse_attribution_rejects_json_injection(apply):
    suffixes = [
        ',"x":1',
        ',"value":[{"name":"B"}]',
        ',"complete":true}',
        ",[]",
        '],"x":[1',
        ",[]]}",
    ]
    assert_cases(
        apply,
        parsing.parse_attribution,
        {f'[{{"name":"A"}}]{suffix}': None for suffix in suffixes},
    )


@pytest.mark.parametrize("padding", [0, 13, 14, 15, 30_000])
def test_csv_lines_split_consistently_for_any_field_count(apply, padding):
    line = 'a,"b, ""c""",, d\\ ,""' + ",x" * padding + ","
    fields = ["a", 'b, "c"', None, " d\\ ", None, *["x"] * padding, None]
    assert_cases(
        apply,
        parsing.csv_fields,
        {line: fields, "#alone": ["#alone"], ",": [None, None]},
    )


def test_utc_date_floors_pre_epoch_timestamps(apply):
    pre_epoch_ts = timestamp_at(0).replace(
        year=1969, month=12, day=31, hour=23, microsecond=999_999
    )
    assert_cases(
        apply,
        periods.utc_date,
        {pre_epoch_ts: date(1969, 12, 31), timestamp_at(0): date(2024, 1, 1)},
    )


def test_object_keys_are_matched_by_trimmed_segments(apply):
    cases = {
        "in/box/a.csv": True,
        "\tin / box /acsv": True,
        "in/boxes/a.csv": False,
        "/in/box/a.csv": False,
        "in/box/a.CSV": False,
        "a.csv": None,
    }
    assert_cases(
        apply,
        lambda key: object_keys.matches_prefix_and_suffix(key, "in/box/", "csv"),
        cases,
    )


def test_standard_value_converts_only_gases_with_exact_microgram_unit(spark):
    units = ["µg/m³", "ppm", "µg/m3", "μg/m³", None]
    rows = [reading(parameter="co", value=1000.0, unit=unit) for unit in units]
    rows += [reading(parameter=name, value=1000.0) for name in ("so2", "pm25")]
    values = [
        row[0]
        for row in create_df(spark, rows).select(pollutants.standard_value()).collect()
    ]
    assert values == pytest.approx([0.873, 1000, 1000, 1000, 1000, 0.382, 1000])
