"""Small input tables covering edge cases. All data, including malformed text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    ARRIVAL_EVENTS_SCHEMA,
    UTC_TIMESTAMP_TYPE,
    METRIC_POINTS_SCHEMA,
    MICROGRAMS_PER_M3,
    READINGS_SCHEMA,
    timestamp_at,
)

CSV_HEADER = "location,city,country,utc,local,parameter,value,unit,latitude,longitude,attribution"

MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T01:00:00+01:00",
    "2024-01-01T24:00:00Z",
    "2024-01-01T23:59:60Z",
    "2024-01-01 01:00:00Z",
    "2024-01-01T01:00:00",
    "2024-01-01T01:00:00.000Z",
    "2024-01-01T01:00:00+18:01",
    "2024-01-01T01:00:00+0100",
    "2024-01-01T01:00:00Z\n",
    " 2024-01-01T01:00:00Z",
    "2024-1-1T01:00:00Z",
]

ATTRIBUTIONS = [
    '[{"name":"A","url":"https://a.example"}]',
    '[{"name":"\\u0041","url":"https://a.example"},{"name":"B"},{"name":"B","extra":[1]}]',
    ' [ {"url":"https://c.example"}, {} ] ',
    "[]",
    None,
    "Plain text",
    '{"name":"lone object"}',
    '[{"name":"cut short"',
    '[{"name":"A"}] trailing',
    '[{"name":"A"},null]',
    '[{"name":"A"},7]',
    "[{'name':'single quotes'}]",
    '[{"name":"A"}],"value":[{"name":"B"},{"name":"C"}]',
]

_COORDINATES = [
    (10.0, 20.0),
    (10.001, 20.0),
    (10.002, 20.0),
    (9.999, 20.0),
    (10.0, 20.3),
    (-0.1, 179.9995),
    (-0.1, -179.9995),
    (-0.1, 180.0),
    (-0.1, -180.0),
    (90.0, 10.0),
    (90.0, -70.0),
    (89.999, 100.0),
    (0.0, 5.0),
    (-0.0, 5.0),
    (0.0, 0.0),
    (95.0, 10.0),
    (math.nan, 10.0),
    (None, 10.0),
]

_COUNTRY_SCHEMA = pa.schema(
    dict.fromkeys(["alpha2", "short_name", "alpha3", "num_code", "iso_code"], "string")
)
_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "metric_points": METRIC_POINTS_SCHEMA,
    "arrival_events": ARRIVAL_EVENTS_SCHEMA,
    "csv_files": pa.schema(
        {"file_key": pa.string(), "arrived_at": UTC_TIMESTAMP_TYPE, "body": pa.string()}
    ),
    "country_codes": _COUNTRY_SCHEMA,
    "country_codes_next": _COUNTRY_SCHEMA,
    "gas_factors": pa.schema(
        dict.fromkeys(["gas", "ug_m3", "ppm", "molecular_weight"], "string")
    ),
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    unchanged_countries = [
        ("QA", ' Åland, "Outer" Isles ', "QAA", "004", "ISO 3166-2:QA"),
        ("NA", "Back\\slash", "NAM", "516", "ISO 3166-2:NA"),
    ]
    tables = {
        "readings": [_generate_reading(rng) for _ in range(4_000)]
        + _generate_regular_series(),
        "metric_points": [_generate_metric_point(rng) for _ in range(3_000)],
        "arrival_events": _generate_arrival_events(rng),
        "csv_files": _generate_csv_files(rng),
        "country_codes": [
            *unchanged_countries,
            ("QB", "Old", "QBB", "010", "B"),
            ("QC", "Gone", "C", "1", "C"),
        ],
        "country_codes_next": [
            *unchanged_countries,
            ("QB", "Old", "QBB", "011", "B"),
            ("XK", "New", "X", "2", "X"),
        ],
        "gas_factors": [
            (" co\t", " 2", "0.002 ", "28"),
            ("co", "1", "0.0005", None),
            ("so2", "0", "0.0004", "64"),
            ("o3", "1", "NaN", "48"),
            ("no2", "\t1e3", "n/a", "46"),
            (None, "1", "1", "1"),
        ],
    }
    _write_tables(output_dir, tables)


def write_empty_tables(output_dir: Path) -> None:
    _write_tables(output_dir, dict.fromkeys(_SCHEMAS, []))


def _write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        schema = _SCHEMAS[name]
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_reading(rng: random.Random) -> tuple:
    utc = timestamp_at(rng.randrange(-60, 60) / 2)
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 60, 330, -570, 1080])))
    local = utc.astimezone(tz).isoformat()
    local = rng.choice(
        [local] * 6 + [local.replace("+00:00", "Z"), rng.choice(MALFORMED_TIMESTAMPS)]
    )
    typical_value = rng.randrange(1, 300) / rng.choice([4, 4, 2048])
    edge_value = rng.choice([None, 0.0, -0.0, -999.0, -math.inf, 15.0, 30.0, 55.0])
    value = rng.choices(
        [typical_value, edge_value, math.nan, math.inf], [400, 100, 1, 1]
    )[0]
    return (
        rng.choice(["Main", "Main", 'Quay, "North"', "測点", "", None]),
        rng.choice(
            ["Alpha"] * 6 + ["alpha", "Alpha ", "N/A", "", None, *"BCDEFGHIJKL"]
        ),
        rng.choice(["QA", "QA", "QA", "NA", "QB", "QC", "XK", " qa ", "", None]),
        rng.choice(
            [utc] * 12
            + [None, utc + timedelta(microseconds=1_500_000), timestamp_at(-500_000.5)]
        ),
        local,
        rng.choice(
            [
                "pm25",
                "pm25",
                "pm25",
                "co",
                "co",
                "so2",
                "so2",
                "o3",
                "PM25",
                " co",
                None,
            ]
        ),
        value,
        rng.choice(
            [MICROGRAMS_PER_M3, MICROGRAMS_PER_M3, "ppm", "µg/m3", "\u03bcg/m³", None]
        ),
        *rng.choice(_COORDINATES),
        rng.choice(ATTRIBUTIONS),
        f"ingest/readings/{rng.randrange(6)}.csv",
        timestamp_at(rng.choice([-30, -1e-9, 0, 24, 47, 48, 100])),
    )


def _generate_regular_series() -> list[tuple]:
    """Generate hourly readings for one sensor.

    Includes runs of 11 and 12 identical values around midnight, an outage and a spike.
    """
    values = [8.0, 9.0, 10.0] * 6 + [7.0] * 12 + [9.0] * 11 + [900.0, 8.0, 11.0, 12.0]
    timestamps = [
        timestamp_at(hour - 24 + 5 * (hour > 35)) for hour in range(len(values))
    ]
    common_fields = (
        MICROGRAMS_PER_M3,
        50.0,
        5.0,
        "[]",
        "ingest/readings/0.csv",
        timestamp_at(50),
    )
    return [
        ("Steady", "Beta", None, ts, ts.isoformat(), "pm25", value, *common_fields)
        for ts, value in zip(timestamps, values)
    ]


def _generate_metric_point(rng: random.Random) -> tuple:
    job_metrics = "read_bytes write_bytes elapsed_ms failed_tasks cpu_load job_failed job_succeeded"
    function_metrics = "invocations throttles duration_ms" + " errors concurrency" * 4
    metric = rng.choice(f"{job_metrics} {function_metrics}".split())
    ts = timestamp_at(rng.choice([0, 0, 0, 72, 144, 312, -500_000])) + timedelta(
        seconds=150 * rng.randrange(-6, 6), microseconds=rng.choice([0, 0, -1])
    )
    value = rng.randrange(-1, 6) * (100.0 if metric == "concurrency" else 0.25)
    entity = rng.choice(["load", "load", "Load", "é", "\U0001f600", "\uffee", None])
    return (
        rng.choice(["job", "function", "function", "Job"]),
        entity,
        metric,
        ts,
        value,
        ts,
    )


def _generate_arrival_events(rng: random.Random) -> list[tuple]:
    def drop_random_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.92}

    def generate_record() -> dict:
        keys = [f"ingest/readings/{rng.randrange(3, 9)}.csv"] * 8 + [
            " ingest\t/\u00a0readings /xcsv",
            "ingest/readings",
            "ingest/readings/a%20b.CSV",
            "ingest/readings_old/a.csv",
            "/ingest/readings/a.csv",
            "one-segment.csv",
            "",
        ]
        s3_object = {
            "key": rng.choice(keys),
            "size": rng.randrange(3),
            "sequencer": rng.choice("9Aa"),
        }
        bucket = drop_random_fields({"name": rng.choice(["lake", "lake", "lake\n"])})
        event_name = rng.choice(
            ["ObjectCreated:Put"] * 4 + ["ObjectRemoved:Delete", "Test"]
        )
        event_time = rng.choice(
            ["2024-01-01T09:00:00.125Z", "2024-02-30T09:00:00Z", "noon"]
        )
        s3_entity = {"bucket": bucket, "object": drop_random_fields(s3_object)}
        return drop_random_fields(
            {"eventName": event_name, "eventTime": event_time, "s3": s3_entity}
        )

    payloads = ["", "null", "[]", '{"Event":"Test"}', '{"Records":null}']
    for _ in range(300):
        records = [generate_record() for _ in range(rng.choice([0, 1, 1, 1, 3]))]
        text = json.dumps({"Records": records}, indent=rng.choice([None, 1]))
        payloads.append(
            rng.choice([text] * 9 + [text[:-1], text[: len(text) // 2], text + "}"])
        )
    messages = [(i, timestamp_at(i), payload) for i, payload in enumerate(payloads)]
    return messages + rng.sample(messages, 40)


def _generate_csv_files(rng: random.Random) -> list[tuple]:
    def generate_line(header: str) -> str:
        ts = timestamp_at(rng.randrange(-6, 6))
        raw_values = [
            "12.5",
            "40",
            "7e1",
            "+.5",
            "3.",
            "-1",
            "",
            '"8"',
            '"1,5"',
            " 1",
            "1d",
            "inf",
        ]
        fields = [
            rng.choice(
                ["Main", '"Quay, ""North"""', " padded ", "#hash", '""', "back\\slash"]
            ),
            rng.choice(["Alpha", "Béta", ""]),
            rng.choice(["QA", "NA", "xk", ""]),
            rng.choice(
                [f"{ts:%Y-%m-%dT%H:%M:%S}.000Z"] * 5 + ["2024-02-30T00:00:00Z", "x", ""]
            ),
            ts.isoformat(),
            rng.choice(["pm25", "co", "so2", "o3"]),
            rng.choice(raw_values),
            MICROGRAMS_PER_M3,
            rng.choice(["1.5", "1.5", "NaN", "5°3'N"]),
            "2.5",
            rng.choice(['"[{""name"":""A \\""B\\"", C""}]"', "[]", ""]),
            *[rng.choice(["1", "24", ""]), "fixed", ""][: header.count(",") - 10],
        ]
        row_variants = [fields] * 12 + [
            fields[:3],
            fields[:8],
            [*fields, "surplus"],
            [header],
            [""],
        ]
        return ",".join(rng.choice(row_variants))

    def generate_body(header: str, newline: str) -> str:
        return newline.join(
            [header, *[generate_line(header) for _ in range(60)]]
        ) + rng.choice(["", newline])

    duplicate_body = generate_body(CSV_HEADER, "\n")
    bodies = {
        "ingest/readings/2024/01/01/a.csv": duplicate_body,
        "ingest/readings/2024/01/02/a.csv": duplicate_body,
        "ingest/readings/2024/01/02/b é+%20.csv": generate_body(
            f"{CSV_HEADER},averaging_hours", "\r\n"
        ),
        "ingest/readings/c.CSV": generate_body(
            f"{CSV_HEADER},averaging_hours,source_type,remark", "\n"
        ),
        "ingest/readings/d.csv.tmp": generate_body(
            f"{CSV_HEADER},source_type,parameter", "\n"
        ),
        "ingest/readings/_e/../.f:g.csv": generate_body(CSV_HEADER, "\n"),
        "ingest/readings/empty.csv": "",
        "ingest/readings/header-only.csv": f"{CSV_HEADER},never_filled",
        "ingest/readings_old/a.csv": duplicate_body,
    }
    return [
        (key, timestamp_at(rng.choice([-5, 5])), text) for key, text in bodies.items()
    ]
