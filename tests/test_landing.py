"""Tests for the jobs that process the landing zone incrementally: the lake update and the crawler."""

from __future__ import annotations

import gzip
import os
from datetime import date
from pathlib import Path

import pytest
from airlake.plans.crawl import crawl_landing
from airlake.schemas import COUNTRY_HEADERS
from airlake.sources import csv_files
from tests.awkward import CSV_HEADER
from tests.support import (
    get_final_plan,
    settings,
    write_file,
)


class LandingZone:
    """A test landing directory seeded with a country list, with a helper for writing synthetic readings."""

    def __init__(self, root: Path):
        self.path = str(root)
        self.name_country("Aland")

    def name_country(self, name: str) -> None:
        body = f"{','.join(COUNTRY_HEADERS)}\n{name},QA,QAA,004,QA"
        write_file(Path(self.path, "ingest/countries/list.csv"), body)

    def deliver(self, key: str, day: int, value: int = 20) -> Path:
        line_prefix = f"Quay,Alpha,QA,,2024-01-0{day}T09:00:00Z"
        path = Path(self.path, "ingest/readings", key)
        write_file(
            path, f"{CSV_HEADER}\n{line_prefix},pm25,{value}\n{line_prefix},o3,0\n"
        )
        return path


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "my landing")


def corrupt_file(path: Path) -> None:
    """Overwrite a file while preserving its size and mtime, so tests can detect whether it is reread."""
    original_stat = path.stat()
    path.write_bytes(b"\n" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_small_files_are_read_unsplit_alongside_large_and_compressed_files(
    spark, landing
):
    small_file = landing.deliver("small.csv", day=1)
    assert "Scan text" not in get_final_plan(
        csv_files.read_measurements(spark, landing.path)
    )
    small_file.with_name("packed.csv.gz").write_bytes(
        gzip.compress(small_file.read_bytes())
    )
    write_file(
        small_file.with_name("large [1].csv"), CSV_HEADER + "\r\nQuay,Alpha\r\n" * 500
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        readings_df = csv_files.read_measurements(spark, landing.path)
        counts = {
            Path(key).name: n
            for key, n in readings_df.groupBy("file_key").count().collect()
        }
    assert counts == {"small.csv": 2, "packed.csv.gz": 2, "large [1].csv": 500}
