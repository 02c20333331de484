"""ETL tests, from landing zone files through the raw tables and the four jobs to published datasets."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airlake.operators.cleaning import clean_readings
from airlake.operators.quality import with_validation_result
from airlake.plans import etl
from airlake.plans.views import VIEWS
from airlake.schemas import COUNTRY_HEADERS, CURATED_SCHEMA
from tests.awkward import CSV_HEADER
from tests.support import (
    READINGS_SCHEMA,
    assert_same_rows,
    create_df,
    reading,
    write_file,
)

CSV_LINES = [
    "Quay,Alpha,NA,2023-12-31T21:00:00.000Z,2024-01-01T00:00:00+03:00,pm25,60,µg/m³,,,"
    + '"[{""name"":""A, B""}]"',
    "Quay,Alpha,XK,2023-12-31T21:00:00.000Z,yesterday,co,1,ppm,,,[]",
    "Quay,Alpha,NA,2023-12-31T21:00:00.000Z,2024-01-01T00:00:00+03:00,o3,0,ppm,,,[]",
    "Quay,Alpha,NA,2023-12-31T21:00:00.000Z,2024-01-01T00:00:00+03:00,so2,n/a,ppm,,,[]",
]


@pytest.fixture
def landing(tmp_path) -> str:
    root = tmp_path / "landing"
    write_file(
        root / "ingest/readings/2023/12/31/feed.csv",
        "\n".join([CSV_HEADER, *CSV_LINES]),
    )
    country_line = '"Namib, ""Coast""",NA,NAM,016,ISO 3166-2:NA'
    write_file(
        root / "ingest/countries/list.csv",
        f"{','.join(COUNTRY_HEADERS)}\n{country_line}\n",
    )
    return str(root)


@pytest.mark.parametrize(
    "parameter, destinations",
    [
        ("pm25", ["clean", "clean", "lost", "lost", "lost"]),
        ("PM25", ["lost", "lost", "incoherent", "incoherent", "lost"]),
        (None, ["lost"] * 5),
    ],
)
def test_readings_can_be_neither_clean_nor_incoherent(spark, parameter, destinations):
    rows = [
        reading(parameter=parameter, value=value)
        for value in (1.0, math.nan, 0.0, -1.0, None)
    ]
    assert [
        row.destination
        for row in with_validation_result(create_df(spark, rows)).collect()
    ] == destinations


def test_clean_readings_keeps_nan_when_file_has_no_positive_values(spark, tmp_path):
    table = pa.Table.from_pylist(
        [reading(value=math.nan), reading(value=-1.0)], READINGS_SCHEMA
    )
    pq.write_table(table, tmp_path / "readings.parquet")
    assert clean_readings(spark.read.parquet(str(tmp_path))).count() == 1


def test_duplicate_country_codes_are_rejected_without_overwriting_dimension(
    spark, countries, folder
):
    etl.write_country_dimension(countries, folder)
    with pytest.raises(ValueError, match="QA"):
        etl.write_country_dimension(countries.union(countries), folder)
    assert etl.read_country_dimension(spark, folder).count() == 1


def test_read_source_countries_preserves_raw_values(spark, tmp_path):
    body = ",".join(COUNTRY_HEADERS) + '\r\n" Two\nlines ",NA,"",007,É\r\n'
    write_file(tmp_path / "list.csv", body)
    countries_df = etl.read_source_countries(spark, str(tmp_path))
    assert_same_rows(countries_df, [(" Two\nlines ", "NA", "", "007", "É")])
