"""Tests for reading and validating landing zone files. The malformed lines are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airlake.plans import intake
from airlake.sources.csv_files import explode_file_bodies, read_lines, read_measurements
from airlake.streaming import ingest
from tests.awkward import CSV_HEADER
from tests.support import assert_same_rows, timestamp_at, settings, write_file

VALID_LINE = (
    "Quay,Alpha,NA,2024-01-01T09:00:00.000Z,2024-01-01T09:00:00Z,co,1.5,ppm,,2,[]"
)


def create_lines_df(spark, *bodies: str):
    keys = [f"ingest/readings/{i}.csv" for i in range(len(bodies))]
    return explode_file_bodies(
        spark.createDataFrame(pa.table({"file_key": keys, "body": bodies}))
    )


def test_fields_are_parsed_by_position_and_invalid_field_does_not_affect_others(
    spark, tmp_path
):
    key = "ingest/readings/2024/01/01/a +é%41.txt"
    lines = [
        CSV_HEADER,
        VALID_LINE.replace("1.5", "n/a") + ",surplus",
        "",
        '" x, ""y""",,NA',
        CSV_HEADER,
    ]
    write_file(tmp_path / "my landing" / key, "\r\n".join(lines))
    write_file(
        tmp_path / "my landing/ingest/readings_old/b.csv", f"{CSV_HEADER}\n{VALID_LINE}"
    )
    readings_df = read_measurements(spark, f"{tmp_path}/my landing/")
    assert_same_rows(
        readings_df.select(
            "file_key", "location", "country", "utc", "value", "longitude"
        ),
        [
            (key, "Quay", "NA", timestamp_at(9), None, 2.0),
            (key, ' x, "y"', "NA", None, None, None),
            (key, "location", "country", None, None, None),
        ],
    )


def test_hidden_files_skipped_by_spark_are_logged(spark, tmp_path, caplog):
    for key in ("2024/01/01/_feed.csv", ".old/a.csv", "_SUCCESS", "a.csv"):
        write_file(tmp_path / "ingest/readings" / key, f"{CSV_HEADER}\n{VALID_LINE}")
    assert read_measurements(spark, str(tmp_path)).count() == 1
    assert (
        "2 hidden" in caplog.text
        and "01/_feed.csv" in caplog.text
        and ".old" in caplog.text
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    bodies = [
        "\r\n".join(
            [CSV_HEADER, *(f"{VALID_LINE},{i}" if i % 7 else "" for i in range(200))]
        ),
        f"\n{VALID_LINE}",
    ]
    for i, body in enumerate(bodies):
        write_file(tmp_path / f"ingest/readings/{i}.csv", body)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(
            read_lines(spark, str(tmp_path)), create_lines_df(spark, *bodies)
        )


def test_quarantine_records_first_failure_reason_per_line(spark, folder):
    bad_utc_and_value = VALID_LINE.replace(".000Z", "").replace("1.5", "x")
    bad_longitude = VALID_LINE.replace(",2,", ",E,")
    body = "\n".join(
        [
            CSV_HEADER,
            VALID_LINE,
            "",
            CSV_HEADER,
            bad_utc_and_value + ",",
            bad_utc_and_value,
            bad_longitude,
        ]
    )
    quarantined_df = intake.quarantine_lines(create_lines_df(spark, body, ""), folder)
    expected = [
        (4, "repeated_header"),
        (5, "field_count"),
        (6, "bad_utc"),
        (7, "bad_number"),
    ]
    assert_same_rows(quarantined_df.select("line_no", "reason"), expected)


def test_only_mixed_type_columns_become_structs(spark, folder):
    body = "\n".join(
        [CSV_HEADER, VALID_LINE, VALID_LINE.replace("1.5,ppm,", "<0.5,ppm,north")]
    )
    intake.store_with_mixed_types(create_lines_df(spark, body), folder)
    output_df = spark.read.parquet(folder).select("value", "latitude", "longitude")
    expected_types = ["struct<double:double,string:string>", "string", "double"]
    assert [data_type for _, data_type in output_df.dtypes] == expected_types
    assert_same_rows(output_df.select("value.*"), [(1.5, None), (None, "<0.5")])


def test_drops_all_null_columns_and_preserves_rows(spark, folder):
    lines_df = create_lines_df(
        spark, "a,b.c,a,A\n1,,2,x\n,,,\ntoo,short", "b.c,d`e,\n,3,4", "unused"
    )
    report = intake.store_without_null_columns(lines_df, folder)
    retained_column_stats = [(name, 1, 2, False) for name in ("a", "A", "d`e", "")]
    assert_same_rows(
        report, [*retained_column_stats, ("b.c", 0, 3, True), ("unused", 0, 3, True)]
    )
    output_df = spark.read.parquet(folder)
    assert output_df.columns == ["a", "d`e", "_", "A_"]
    assert_same_rows(
        output_df, [("1", None, None, "x"), (None,) * 4, (None, "3", "4", None)]
    )
