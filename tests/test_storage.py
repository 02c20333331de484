"""Test date-partitioned storage, scratch directories and size-limited broadcasts."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error

from airlake import scratch
from airlake.operators.cleaning import clean_readings
from airlake.operators.joins import broadcast_if_small, lookup_table
from airlake.schemas import STAGED_SCHEMA
from airlake.sources import dated, filesystem, partitioned
from tests.support import (
    assert_same_rows,
    list_data_files,
    executed_plans,
    get_final_plan,
    create_df,
    reading,
    settings,
    stopping_at,
)


@pytest.fixture
def rows(spark):
    """Return cleaned readings for 30 and 31 December and 1 January, plus one with a null date."""
    raw_df = create_df(
        spark, [reading(-48), reading(-24), reading(0), reading(local="?")]
    )
    return clean_readings(raw_df)


def read_stored_values(spark, path):
    return dated.read_date_partitions(spark, path, STAGED_SCHEMA).select("day", "value")


@pytest.mark.parametrize("step, call", [("touch", 1), ("move", 1), ("move", 3)])
def test_append_is_idempotent_after_failure_at_any_step(
    spark, rows, folder, step, call
):
    with stopping_at(filesystem, step, call):
        dated.append_idempotent(rows, folder, "first")
    for _ in range(2):
        dated.append_idempotent(rows, folder, "first")
        assert_same_rows(read_stored_values(spark, folder), rows.select("day", "value"))
    dated.append_idempotent(rows, folder, "second")
    assert read_stored_values(spark, folder).count() == 8


def test_task_retries_do_not_duplicate_rows(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    df = spark.range(0, 100, 1, 2).selectExpr(
        "id", "2024 AS year", "1 AS month", "1 AS day"
    )
    partitioned.rewrite(
        df.mapInArrow(fail_first_attempt, df.schema), folder, df.columns[1:]
    )
    assert_same_rows(dated.read_date_partitions(spark, folder), df)


def test_loads_in_a_series_share_one_commit_marker(spark, rows, folder):
    for batch_id in (1, 2, 2, 3):
        dated.append_idempotent(rows, folder, f"stream/{batch_id}")
    assert read_stored_values(spark, folder).count() == 12
    assert len(list(Path(folder, "_loads").glob("*/[!.]*"))) == 1


@pytest.mark.parametrize(
    "step, call", [("move", 1), ("touch", 2), ("move", 6), ("move", 9)]
)
def test_overwrite_interrupted_during_commit_loses_no_data(
    spark, rows, folder, step, call
):
    dated.append(rows, folder)
    doubled_df = dated.read_for_rewrite(spark, folder).withColumn(
        "value", col("value") * 2
    )
    with executed_plans(spark) as plans, stopping_at(filesystem, step, call):
        dated.overwrite_date_partitions(doubled_df, folder)
    assert len(plans) == 1

    dated.append(rows.filter("day = 1"), folder)
    expected = [(30, 20.0), (31, 20.0), (1, 20.0), (None, 20.0), (1, 10.0)]
    assert_same_rows(read_stored_values(spark, folder), expected)
    assert_same_rows(
        dated.read_for_rewrite(spark, folder).select("day", "value"), expected
    )


def test_full_overwrite_keeps_existing_rows_until_it_succeeds(spark, rows, folder):
    dated.overwrite_all_partitions(rows, folder)
    failing_df = rows.withColumn("unit", raise_error("broken").cast("string"))
    with pytest.raises(Exception, match="broken"):
        dated.overwrite_all_partitions(failing_df, folder)
    assert read_stored_values(spark, folder).count() == 4
    dated.overwrite_all_partitions(
        rows.filter("day = 1").withColumn("value", lit(2.0)), folder
    )
    assert_same_rows(read_stored_values(spark, folder), [(1, 2.0)])


def test_read_recent_prunes_old_and_null_date_partitions(spark, rows, folder):
    dated.append(rows, folder)
    for file in list_data_files(folder):
        if "day=30" in file or "DEFAULT" in file:
            Path(folder, file).write_text("deliberately not Parquet")
    recent_df = dated.read_recent(
        spark, folder, STAGED_SCHEMA, as_of=date(2024, 1, 30), days=30
    )
    assert sorted(row.day for row in recent_df.collect()) == [1, 31]


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, folder):
    date_exprs = ["2024 AS year", "1 AS month", "if(id % 50 = 0, 2, 1) AS day"]
    df = spark.range(0, 200_000, 1, 8).selectExpr("id", *date_exprs)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}):
        dated.append(df, folder)
    assert len([file for file in list_data_files(folder) if "day=1" in file]) > 2
    assert dated.read_date_partitions(spark, folder).count() == 200_000


def test_partition_columns_are_integers_when_all_dates_are_null(spark, rows, folder):
    dated.append(rows.filter("year IS NULL"), folder)
    assert dict(dated.read_date_partitions(spark, folder).dtypes)["day"] == "int"


def test_scratch_space_requires_shared_directory_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert scratch.scratch_folder(cluster_session, "job").startswith("hdfs:///shared/")
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(cluster_session)


@pytest.mark.parametrize("checked", [broadcast_if_small, lookup_table])
@pytest.mark.parametrize("max_bytes, is_broadcast", [(100_000, True), (100, False)])
def test_broadcast_join_is_used_only_within_size_limit(
    spark, checked, max_bytes, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(10).join(checked(spark.range(1_000), max_bytes), "id")
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
