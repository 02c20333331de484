"""Scale shuffle partitions with the row count to keep task sizes bounded."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from airlake.session import default_settings

ROWS_PER_TASK = 500_000

# Hash partitioning is never perfectly even, so allow a task this multiple of `ROWS_PER_TASK`.
_MAX_TASK_LOAD = 1.25


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count at `ROWS_PER_TASK` rows each, at least the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(row_count / ROWS_PER_TASK))


def spread(df: DataFrame, row_count: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into `task_count` partitions, given an estimated ``row_count``."""
    return df.repartition(task_count(df.sparkSession, row_count), *keys)


def in_skewed_partition(df: DataFrame, row_count: int, *keys: Column | str) -> Column:
    """Return a predicate for rows `spread` would put in a skewed partition. Scans the ``keys``."""
    partition_id = pmod(F.hash(*keys), task_count(df.sparkSession, row_count))
    skewed_counts = (
        df.groupBy(partition_id)
        .count()
        .filter(col("count") > ROWS_PER_TASK * _MAX_TASK_LOAD)
    )
    skewed_ids = [skewed_id for skewed_id, _ in skewed_counts.collect()]
    return partition_id.isin(skewed_ids) if skewed_ids else lit(False)


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small input splits, for tasks that buffer their rows for a wide shuffle."""
    return default_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"})


def small_aggregation_tasks(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily use small map and reduce tasks for a high-cardinality aggregation.

    Unlike `spread`, this lets Spark partially aggregate hot keys before the shuffle.
    """
    num_partitions = str(task_count(spark, row_count))
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    return default_settings(spark, settings)
