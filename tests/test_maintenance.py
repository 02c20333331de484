"""Tests for curated table maintenance and idempotent incremental loads."""

from __future__ import annotations

import itertools
import math
import re
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from airlake.functions.parsing import parse_attribution
from airlake.operators import attribution, sizing
from airlake.operators.cleaning import clean_readings
from airlake.operators.countries import curated_readings
from airlake.operators.joins import lookup_table
from airlake.plans import etl, incremental, maintenance
from airlake.schemas import DATE_PARTS
from airlake.sources import dated, filesystem, partitioned
from tests.support import (
    MICROGRAMS_PER_M3,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    executed_plans,
    executed_stages,
    create_df,
    reading,
    collect_sorted,
    settings,
    stopping_at,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Synthetic attribution strings, both valid and malformed.
ATTRIBUTIONS = [
    '[{"name":"A","url":"https://a.example"},{"name":"\\"B\\""}]',
    '[{"name":"A"}]',
    '[{"name":"a"}]',
    '{"name":"A"}',
    "[null]",
    "[{}] x",
    "[]",
    "",
    None,
]


@pytest.fixture
def load(spark, countries, folder):
    def append_readings(*rows, **extra_columns):
        dated.append(
            curated_readings(create_df(spark, rows), countries).withColumns(
                extra_columns
            ),
            folder,
        )

    return append_readings


def list_files_for_day(folder: str, day: int) -> set[str]:
    return {file for file in list_data_files(folder) if f"/day={day}/" in file}


def count_sorts_per_write(plans: list[str], folder: str) -> list[int]:
    write_plans = (plan for plan in plans if "WriteFiles" in plan and folder in plan)
    return [plan.partition("\n\n")[0].count("Sort (") for plan in write_plans]


def create_single_partition_readings(spark, row_count: int):
    values = explode(sequence(lit(1), lit(row_count)).cast("array<double>"))
    return create_df(spark, [reading(0)]).withColumn("value", values)


def load_and_verify(raw_df, countries, folder: str) -> str:
    """Load readings, assert the table matches their curated rows, and return the write plan."""
    with executed_plans(raw_df.sparkSession) as plans:
        incremental.load_new_readings(raw_df, countries, folder, f"{folder}-progress")
    stored_df = dated.read_date_partitions(raw_df.sparkSession, folder)
    expected_df = curated_readings(raw_df, countries)
    assert stored_df.drop(*DATE_PARTS).dtypes == expected_df.drop(*DATE_PARTS).dtypes
    assert_same_rows(stored_df, expected_df.select(stored_df.columns))
    (write_plan,) = (
        plan for plan in plans if "WriteFiles" in plan and f"{folder}/" in plan
    )
    return write_plan


def create_attributed_readings(spark, copies: int = 2):
    rows = [reading(attribution=text, city=repr(text)) for text in ATTRIBUTIONS]
    return create_df(spark, [*rows, reading(country=None, local=None)] * copies)


def merge_as_large_batch(batch_df, folder: str, monkeypatch) -> list:
    """Merge a batch into a one-row table at 400 rows per task and return the executed stages."""
    spark = batch_df.sparkSession
    rejects_path = f"{folder}-rejects"
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(incremental, "MAX_BROADCAST_KEYS", 0)
    incremental.merge_corrections(
        create_df(spark, [reading(arrived_at=timestamp_at(1))]),
        folder,
        rejects_path,
        "a",
    )
    with executed_stages(spark) as stages:
        incremental.merge_corrections(batch_df, folder, rejects_path, "b")
    return stages


def get_peak_shuffle_memory(stages: list, row_count: int) -> int:
    (stage,) = (stage for stage in stages if stage.shuffleWriteRecords() == row_count)
    return stage.peakExecutionMemory()


def get_peak_write_memory(stages: list, row_count: int) -> int:
    (stage,) = (stage for stage in stages if stage.outputRecords() == row_count)
    return stage.peakExecutionMemory()


def test_compaction_respects_max_rows_per_file_and_preserves_rows(spark, folder, load):
    for _ in range(5):
        load(reading(0), *[reading(24)] * 4, reading(local=None))
    load(reading(48), *[reading(72)] * 25, reading(0), note=lit("a later column"))
    original_rows = collect_sorted(dated.read_date_partitions(spark, folder))
    unaffected_files = list_files_for_day(folder, 3)

    with stopping_at(partitioned, "finish_rewrites", call=2):
        maintenance.compact(spark, folder, max_rows_per_file=10)
    assert_same_rows(dated.read_date_partitions(spark, folder), original_rows)
    maintenance.compact(spark, folder, max_rows_per_file=10)

    assert_same_rows(dated.read_date_partitions(spark, folder), original_rows)
    assert (
        len(list_files_for_day(folder, 1)) == 1
        and list_files_for_day(folder, 3) == unaffected_files
    )
    assert (
        len(list_files_for_day(folder, 2)) <= 4
        and len(list_files_for_day(folder, 4)) <= 6
    )
    assert (
        max(
            pq.read_metadata(f"{folder}/{file}").num_rows
            for file in list_data_files(folder)
        )
        <= 10
    )
    assert maintenance.compact(spark, folder, max_rows_per_file=10) == []


def test_compacting_many_partitions_streams_and_preserves_rows(spark, folder, load):
    rows = [reading(24 * day, city=None) for day in range(210)] + [reading(local=None)]
    load(*rows)
    load(*rows)
    original_rows = collect_sorted(dated.read_date_partitions(spark, folder))
    with executed_plans(spark) as plans:
        assert len(maintenance.compact(spark, folder)) == 211

    (write_plan,) = (plan for plan in plans if "WriteFiles" in plan)
    partition_counts = re.findall(
        r"direct_shuffle_partition_id\(.*, (\d+)\), REPARTITION", write_plan
    )
    assert set(map(int, partition_counts)) == {200, 11}
    assert len(list_data_files(folder)) == 211
    assert_same_rows(dated.read_date_partitions(spark, folder), original_rows)


def test_deduplication_preserves_corrections_and_other_partitions(spark, folder, load):
    null_city_row = reading(0, city=None, value=math.nan)
    load(
        reading(0),
        reading(0, attribution="[]"),
        reading(0, value=11.0),
        null_city_row,
        reading(24),
    )
    load(reading(0), null_city_row)
    unaffected_files = list_files_for_day(folder, 2)

    duplicates_df = maintenance.remove_copies(spark, folder)
    assert_same_rows(duplicates_df.select("city", "copies"), [("Alpha", 3), (None, 2)])
    assert dated.read_date_partitions(spark, folder).count() == 4
    assert list_files_for_day(folder, 2) == unaffected_files
    files = list_data_files(folder)
    assert (
        maintenance.remove_copies(spark, folder).isEmpty()
        and list_data_files(folder) == files
    )


def test_deduplication_shuffles_rows_once_when_lookup_exceeds_broadcast_limit(
    spark, folder, load, monkeypatch
):
    monkeypatch.setattr(
        maintenance, "lookup_table", partial(lookup_table, max_bytes=1_000)
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    rows = [reading(0, value=float(value)) for value in range(1, 1_001)]
    load(*rows, *rows[:200], note=lit("kept"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with executed_stages(spark) as stages:
            duplicates_df = maintenance.remove_copies(spark, folder)

    # Allow one shuffle of the keys, one of the full rows, and a few records for counts.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * 1_200 + 50
    assert len(list_data_files(folder)) == 3
    counts_df = maintenance.with_duplicate_counts(
        dated.read_date_partitions(spark, folder), duplicates_df
    )
    expected = [(float(value), "kept", 1 + (value <= 200)) for value in range(1, 1_001)]
    assert_same_rows(counts_df.select("value", "note", "copies"), expected)


def test_large_duplicate_group_is_not_shuffled(spark, folder, load):
    load(
        *[reading(0, city=None)] * 12_000,
        reading(0, latitude=0.0),
        reading(0, latitude=-0.0),
    )
    with executed_stages(spark) as stages:
        duplicates_df = maintenance.remove_copies(spark, folder)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 50
    counts_df = maintenance.with_duplicate_counts(
        dated.read_date_partitions(spark, folder), duplicates_df
    )
    assert_same_rows(counts_df.select("city", "copies"), [(None, 12_000), ("Alpha", 2)])


def test_duplicate_counting_splits_large_partition_across_tasks(
    spark, folder, load, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    rows = [reading(0, value=float(value)) for value in range(1, 1_001)]
    load(*rows, *rows[:10], *[reading(0, city="Beta", value=math.nan)] * 3)
    columns = dated.read_date_partitions(spark, folder).columns
    duplicates_df = maintenance.remove_copies(spark, folder)

    counts_df = maintenance.with_duplicate_counts(
        dated.read_date_partitions(spark, folder), duplicates_df
    )
    assert sorted(counts_df.columns) == sorted([*columns, "copies"])
    rows_per_task = (
        counts_df.groupBy(spark_partition_id()).agg(F.sum("copies")).collect()
    )
    assert max(row_count for _, row_count in rows_per_task) <= 400
    expected = [("Alpha", 1, 990), ("Alpha", 2, 10), ("Beta", 3, 1)]
    assert_same_rows(counts_df.groupBy("city", "copies").count(), expected)


def test_retracting_files_deletes_their_rows_despite_interruption(spark, folder, load):
    load(
        reading(0, file_key="gone"),
        reading(0),
        reading(24, file_key="gone"),
        reading(48),
    )
    unaffected_files = list_files_for_day(folder, 3)
    file_keys_df = spark.sql(
        "VALUES ('gone'), ('gone'), ('never loaded') AS files(file_key)"
    )
    with stopping_at(filesystem, "move", call=2):
        maintenance.retract_files(file_keys_df, folder)
    assert maintenance.retract_files(file_keys_df, folder).isEmpty()
    assert sorted(
        row.day for row in dated.read_date_partitions(spark, folder).collect()
    ) == [1, 3]
    assert list_files_for_day(folder, 3) == unaffected_files

    deleted_counts_df = maintenance.retract_files(
        create_df(spark, [reading(0), reading(48)]), folder
    )
    assert_same_rows(deleted_counts_df, [(2024, 1, 1, 1), (2024, 1, 3, 1)])
    assert (
        dated.read_date_partitions(spark, folder).isEmpty()
        and maintenance.compact(spark, folder) == []
    )


def test_restatement_rewrites_only_affected_partitions(
    spark, countries, folder, load, tmp_path
):
    load(
        reading(0),
        reading(24, country="XK"),
        reading(48, country="ZZ"),
        note=lit("kept"),
    )
    unaffected_files = list_files_for_day(folder, 3)
    new_countries_df = countries.replace({"QA": "XK", "Aland": "New"})
    dimension_path = str(tmp_path / "countries")

    assert maintenance.restate_countries(new_countries_df, dimension_path, folder) == [
        20240101,
        20240102,
    ]
    stored_df = dated.read_date_partitions(spark, folder).select(
        "day", "english_short_name", "note"
    )
    assert_same_rows(
        stored_df, [(1, None, "kept"), (2, "New", "kept"), (3, None, "kept")]
    )
    assert_same_rows(
        etl.read_country_dimension(spark, dimension_path), new_countries_df
    )
    assert list_files_for_day(folder, 3) == unaffected_files
    assert maintenance.restate_countries(new_countries_df, dimension_path, folder) == []


def test_load_and_restatement_write_without_sorting(
    spark, countries, folder, load, tmp_path
):
    new_countries_df = countries.replace({"Aland": "New"})
    with executed_plans(spark) as plans:
        load(*map(reading, range(72)))
        maintenance.restate_countries(
            new_countries_df, str(tmp_path / "countries"), folder
        )
    assert count_sorts_per_write(plans, folder) == [0, 0]
    restated_df = (
        dated.read_date_partitions(spark, folder)
        .groupBy("day", "english_short_name")
        .count()
    )
    assert_same_rows(restated_df, [(day, "New", 24) for day in (1, 2, 3)])


def test_load_and_restatement_shuffle_memory_does_not_grow_with_row_count(
    spark, countries, tmp_path
):
    def measure_peak_memory(row_count):
        folder = f"{tmp_path}/{row_count}"
        new_countries_df = countries.replace({"Aland": "New"})
        raw_df = create_single_partition_readings(spark, row_count)
        with executed_stages(spark) as stages:
            dated.append(
                curated_readings(raw_df, countries, dated.grouped),
                folder,
                regroup=False,
            )
            maintenance.restate_countries(
                new_countries_df, f"{tmp_path}/countries", folder
            )
        restated_df = (
            dated.read_date_partitions(spark, folder)
            .groupBy("day", "english_short_name")
            .count()
        )
        assert_same_rows(restated_df, [(1, "New", row_count)])
        return get_peak_shuffle_memory(stages, row_count)

    with settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        assert measure_peak_memory(100_000) <= measure_peak_memory(1_000)


def test_writes_one_file_per_date_when_dates_exceed_max_file_writers(
    spark, folder, load
):
    load(*[reading(24 * day + hour) for hour in range(3) for day in range(40)])
    assert (
        len(list_data_files(folder)) == 40
        and dated.read_date_partitions(spark, folder).count() == 120
    )


def test_rebuild_day_uses_only_readings_with_matching_local_date(
    spark, countries, folder, load
):
    load(reading(0, value=1.0), reading(24, value=2.0))
    unaffected_files = list_files_for_day(folder, 2)
    raw_rows = [
        reading(-3, local="2024-01-01T00:00:00+03:00", value=3.0),
        reading(1, local="2023-12-31T20:00:00-05:00", value=4.0),
        reading(2, local="2024-01-01 malformed", value=5.0),
    ]
    for rows, expected in (
        (raw_rows, [2.0, 3.0]),
        (raw_rows, [2.0, 3.0]),
        (raw_rows[1:], [2.0]),
    ):
        maintenance.rebuild_day(
            create_df(spark, rows), countries, folder, date(2024, 1, 1)
        )
        assert (
            sorted(
                row.value for row in dated.read_date_partitions(spark, folder).collect()
            )
            == expected
        )
        assert list_files_for_day(folder, 2) == unaffected_files


def test_rebuild_day_writes_without_sorting_in_new_session(spark, countries, folder):
    session = spark.newSession()
    raw_df = create_df(session, map(reading, range(48)))
    dimension_df = session.createDataFrame(countries.toArrow())
    with executed_plans(session) as plans:
        maintenance.rebuild_day(raw_df, dimension_df, folder, date(2024, 1, 1))
    assert count_sorts_per_write(plans, folder) == [0]
    assert_same_rows(
        dated.read_date_partitions(spark, folder).groupBy("day").count(), [(1, 24)]
    )


def test_rebuild_day_shuffle_memory_does_not_grow_with_row_count(
    spark, countries, folder
):
    def measure_peak_memory(row_count):
        raw_df = create_single_partition_readings(spark, row_count)
        with executed_stages(spark) as stages:
            maintenance.rebuild_day(raw_df, countries, folder, date(2024, 1, 1))
        assert_same_rows(
            dated.read_date_partitions(spark, folder).groupBy("day").count(),
            [(1, row_count)],
        )
        return get_peak_shuffle_memory(stages, row_count)

    with settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        assert measure_peak_memory(100_000) <= measure_peak_memory(1_000)


@pytest.mark.parametrize("job", ["load", "rebuild"])
def test_write_memory_does_not_grow_with_row_count_when_max_file_writers_is_zero(
    spark, countries, tmp_path, job
):
    def measure_peak_memory(row_count):
        folder = f"{tmp_path}/{row_count}"
        raw_df = create_single_partition_readings(spark, row_count)
        with settings(spark, {MAX_FILE_WRITERS_KEY: "0"}), executed_stages(
            spark
        ) as stages:
            if job == "load":
                dated.append(curated_readings(raw_df, countries), folder)
            else:
                maintenance.rebuild_day(raw_df, countries, folder, date(2024, 1, 1))
        assert_same_rows(
            dated.read_date_partitions(spark, folder).groupBy("day").count(),
            [(1, row_count)],
        )
        return get_peak_write_memory(stages, row_count)

    assert measure_peak_memory(100_000) <= measure_peak_memory(1_000)


def test_rebuild_day_preserves_configured_max_file_writers(spark, countries, folder):
    with settings(spark, {MAX_FILE_WRITERS_KEY: "1"}):
        raw_df = create_df(spark, map(reading, range(48)))
        maintenance.rebuild_day(raw_df, countries, folder, date(2024, 1, 1))
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "1"
    assert_same_rows(
        dated.read_date_partitions(spark, folder).groupBy("day").count(), [(1, 24)]
    )


@pytest.mark.parametrize(
    "step, call", [("touch", 1), ("touch", 2), ("move", 2), ("touch", 3)]
)
def test_interrupted_load_recovers_when_source_has_new_rows(
    spark, countries, folder, tmp_path, step, call
):
    def run_load(rows):
        incremental.load_new_readings(
            create_df(spark, rows), countries, folder, f"{tmp_path}/progress"
        )

    initial_rows = [reading(0), reading(0), reading(24)]
    # Add a redelivery of the same file and another file that arrives out of order.
    out_of_order_row = reading(1, file_key="slow.csv", arrived_at=timestamp_at(2))
    all_rows = [
        *initial_rows,
        reading(0, arrived_at=timestamp_at(99)),
        out_of_order_row,
    ]
    with stopping_at(filesystem, step, call):
        run_load(initial_rows)
    run_load(all_rows)
    run_load(all_rows)
    assert sorted(
        row.day for row in dated.read_date_partitions(spark, folder).collect()
    ) == [1, 1, 1, 1, 2]


def test_load_skips_deliveries_before_cutoff(spark, countries, folder, tmp_path):
    raw_df = create_df(spark, [reading(0), reading(24)])
    incremental.load_new_readings(
        raw_df, countries, folder, f"{tmp_path}/progress", not_before=timestamp_at(50)
    )
    assert [row.day for row in dated.read_date_partitions(spark, folder).collect()] == [
        2
    ]


def test_load_avoids_per_row_parsing_of_repeated_attributions(spark, countries, folder):
    assert "from_json" not in load_and_verify(
        create_attributed_readings(spark), countries, folder
    )


@pytest.mark.parametrize(
    "name, value",
    [
        ("MAX_LOOKUP_TEXTS", 3),
        ("MAX_BROADCAST_BYTES", 10),
        ("attribution_id", lambda: lit(1).alias("attribution_id")),
    ],
    ids=["too many", "too large", "equal ids"],
)
def test_load_falls_back_to_per_row_parsing_when_attribution_lookup_is_unusable(
    spark, countries, folder, monkeypatch, name, value
):
    monkeypatch.setattr(attribution, name, value)
    assert "from_json" in load_and_verify(
        create_attributed_readings(spark), countries, folder
    )


def test_lookup_is_skipped_for_unique_or_already_parsed_attributions(spark):
    assert (
        attribution.build_attribution_lookup(
            create_attributed_readings(spark, copies=1)
        )
        is None
    )
    parsed_col = parse_attribution(col("attribution"))
    parsed_df = create_attributed_readings(spark).withColumn("attribution", parsed_col)
    assert attribution.build_attribution_lookup(parsed_df) is None


@pytest.mark.parametrize("order, limit", [("abb", 100), ("bab", 100), ("aba", 0)])
def test_merge_corrections_is_idempotent_and_order_independent(
    spark, folder, tmp_path, monkeypatch, order, limit
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_KEYS", limit)
    batches = {
        "a": [
            reading(0, value=50.0),
            reading(1, city=None, value=math.nan),
            reading(utc=None),
        ],
        "b": [
            reading(0, value=None, arrived_at=timestamp_at(99)),
            reading(1, city=None),
            reading(24),
        ],
    }
    rejects_path = str(tmp_path / "rejects")
    for batch_id in order:
        incremental.merge_corrections(
            create_df(spark, batches[batch_id]), folder, rejects_path, batch_id
        )
    current_df = incremental.read_current_measurements(spark, folder)
    assert_same_rows(
        current_df.select("utc", "value", "arrived_at", "first_arrived_at"),
        [
            (timestamp_at(0), None, timestamp_at(99), timestamp_at(26)),
            (timestamp_at(1), math.nan, timestamp_at(26), timestamp_at(26)),
            (timestamp_at(24), 10.0, timestamp_at(50), timestamp_at(50)),
        ],
    )
    assert spark.read.parquet(rejects_path).count() == 1


@pytest.mark.parametrize(
    "varied", ["location", "utc"], ids=["many sensors", "one busy sensor"]
)
def test_large_merge_sorts_only_in_tasks_of_bounded_size(
    spark, folder, monkeypatch, varied
):
    key_exprs = {
        "location": col("value").cast("string"),
        "utc": timestamp_seconds(unix_seconds("utc") + col("value")),
    }
    batch_df = create_single_partition_readings(spark, 8_000).withColumn(
        varied, key_exprs[varied]
    )
    stages = merge_as_large_batch(batch_df, folder, monkeypatch)

    shuffle_stages = [stage for stage in stages if stage.shuffleWriteRecords() == 8_001]
    scan_stage, sort_stage = sorted(shuffle_stages, key=lambda stage: stage.stageId())
    assert scan_stage.peakExecutionMemory() == 0
    assert sort_stage.numCompleteTasks() >= 8_001 / 400
    assert incremental.read_current_measurements(spark, folder).count() == 8_001


def test_merge_preaggregates_hot_key_before_shuffle(spark, folder, monkeypatch):
    other_stations_df = create_df(
        spark, [reading(location=f"Station {number}") for number in range(100)]
    )
    batch_df = create_single_partition_readings(spark, 8_000).unionByName(
        other_stations_df
    )
    stages = merge_as_large_batch(batch_df, folder, monkeypatch)

    assert max(stage.shuffleWriteRecords() for stage in stages) < 400
    current_df = incremental.read_current_measurements(spark, folder)
    expected = [(8_000.0, timestamp_at(1), 1), (10.0, timestamp_at(26), 100)]
    assert_same_rows(current_df.groupBy("value", "first_arrived_at").count(), expected)


@pytest.mark.parametrize("copies", [2, 600], ids=["repeated", "hot"])
def test_large_merge_preserves_null_handling_and_tie_breaking(
    spark, folder, monkeypatch, copies
):
    rows = [
        reading(country=None, city=None, value=value)
        for value in (None, math.nan, math.inf)
    ]
    rows += [reading(city="", value=None, unit=unit) for unit in (None, "ppm", "PPM")]
    rows += [reading(city=None, unit=None), reading(value=None)]
    rows += [reading(location=None), reading(utc=None), reading(parameter=None)]
    merge_as_large_batch(create_df(spark, rows * copies), folder, monkeypatch)
    incremental.merge_corrections(
        create_df(spark, []), folder, f"{folder}-rejects", "empty"
    )

    assert_same_rows(
        incremental.read_current_measurements(spark, folder).drop(
            "location", "utc", "parameter"
        ),
        [
            (
                None,
                None,
                math.nan,
                MICROGRAMS_PER_M3,
                timestamp_at(26),
                timestamp_at(26),
            ),
            ("QA", "", None, "ppm", timestamp_at(26), timestamp_at(26)),
            ("QA", None, 10.0, None, timestamp_at(26), timestamp_at(26)),
            ("QA", "Alpha", None, MICROGRAMS_PER_M3, timestamp_at(26), timestamp_at(1)),
        ],
    )
    assert spark.read.parquet(f"{folder}-rejects").count() == 3 * copies


def test_late_reading_updates_its_slot_and_rewrites_only_its_partition(
    spark, folder, tmp_path
):
    def run_update(*rows):
        clean_df = clean_readings(create_df(spark, rows))
        incremental.update_city_daily(clean_df, f"{tmp_path}/slots", folder)

    run_update(reading(0), reading(1), reading(24))
    unaffected_files = list_files_for_day(folder, 2)
    for late_row in itertools.repeat(reading(0, value=30.0), 2):
        run_update(late_row)
        daily_df = incremental.read_city_daily(spark, folder).select(
            "day", "slot_count", "pm25_avg"
        )
        assert_same_rows(daily_df, [(1, 2, 20.0), (2, 1, 10.0)])
    assert list_files_for_day(folder, 2) == unaffected_files
