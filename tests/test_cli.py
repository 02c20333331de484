"""Tests that the CLI passes options to jobs and reports job failures."""

from __future__ import annotations

from datetime import date

import pytest

from airlake import cli
from airlake.plans import etl
from tests.awkward import CSV_HEADER
from tests.support import write_file


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(command: str, /, **options) -> int:
        flags = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        return cli.main([command, *flags])

    return run_command


def test_options_are_parsed_to_job_parameter_types():
    parse = cli.build_parser().parse_args
    path_args = ["--raw=a", "--countries=b", "--folder=c"]
    assert parse(["rebuild-day", *path_args, "--day=2024-01-31"]).day == date(
        2024, 1, 31
    )
    assert (
        parse(["compact", "--folder=a", "--max-rows-per-file=5"]).max_rows_per_file == 5
    )
    assert not parse(
        ["refresh", "--landing=a", "--output=b", "--database=c", "--no-resume"]
    ).resume


def test_ingested_files_feed_downstream_streaming_and_batch_jobs(
    spark, run, countries, tmp_path
):
    raw_dir = tmp_path / "raw"
    countries_dir = tmp_path / "countries"
    line = "Quay,Alpha,QA,2024-01-01T09:00:00.000Z,2024-01-01T09:00:00Z,pm25,20,µg/m³,1,2,[]"
    write_file(tmp_path / "ingest/readings/a.csv", f"{CSV_HEADER}\n{line}")
    etl.write_country_dimension(countries, str(countries_dir))

    run("ingest", landing=tmp_path, output=raw_dir, checkpoint=tmp_path / "1")
    run(
        "stream",
        job="daily-top",
        source=raw_dir,
        output=tmp_path / "top",
        checkpoint=tmp_path / "2",
    )
    sinks = {name: tmp_path / name for name in ("curated", "incoherent")}
    run(
        "stream-curate",
        raw=raw_dir,
        countries=countries_dir,
        **sinks,
        checkpoint=tmp_path / "3",
    )
    run(
        "load-new",
        raw=raw_dir,
        countries=countries_dir,
        folder=tmp_path / "new",
        progress=tmp_path / "4",
    )
    for table in ("top", "curated", "new"):
        assert spark.read.parquet(str(tmp_path / table)).select("city").collect() == [
            ("Alpha",)
        ]


def test_query_command_prints_or_writes_result(
    spark, run, awkward_tables, folder, capsys
):
    assert run("query", name="metric_job_outcomes", data_dir=awkward_tables) == 0
    assert "total_jobs" in capsys.readouterr().out
    assert (
        run("query", name="metric_job_outcomes", data_dir=awkward_tables, output=folder)
        == 0
    )
    assert spark.read.parquet(folder).count() == 1
