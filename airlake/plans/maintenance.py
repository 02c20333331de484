"""Idempotent maintenance jobs for date-partitioned tables. Only affected partitions are rewritten."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    left,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from airlake.operators import sizing
from airlake.operators.countries import curated_readings, find_stale_rows, with_country
from airlake.operators.joins import null_safe_join, lookup_table
from airlake.plans.etl import write_country_dimension, read_country_dimension
from airlake.schemas import COUNTRY_DETAIL_COLUMNS, CURATED_SCHEMA, DATE_PARTS
from airlake.scratch import materialize
from airlake.sources import dated, partitioned

# Deduplication key for curated rows. It includes the value, so corrections are not duplicates.
COPY_KEY = (
    "alpha_2_code",
    "city",
    "local_time",
    "parameter",
    "unit",
    "latitude",
    "longitude",
    "value",
)

_FILE = "_metadata.file_path"

# A shuffle key is considered skewed if its rows exceed this fraction of the target rows per task.
_MAX_TASK_SHARE = 0.02


def compact(
    spark: SparkSession,
    folder: str,
    max_rows_per_file: int = partitioned.MAX_ROWS_PER_FILE,
) -> list[int]:
    """Compact fragmented partitions into files within the row limit, and return their date keys.

    A partition within the limit becomes a single file. A larger one is written by one task per
    required file, and ends up with at most twice that many files. Large sets of partitions are split
    across several concurrent, smaller shuffles, because a single shuffle with many output partitions
    would make each map task buffer its rows.
    """
    stored = dated.read_for_rewrite(spark, folder)
    if stored.columns == list(DATE_PARTS):
        return []
    fragmented = lookup_table(_find_fragmented_dates(stored, max_rows_per_file))
    writers_per_date = dict(fragmented.select("_date", "_writers").collect())
    if writers_per_date:
        batches = partitioned.plan_partition_batches(spark, writers_per_date)
        repartitioned = [
            _repartition_for_compaction(stored, fragmented, batch) for batch in batches
        ]
        partitioned.rewrite(
            reduce(DataFrame.union, repartitioned),
            folder,
            DATE_PARTS,
            max_rows_per_file,
        )
    return sorted(writers_per_date)


def remove_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the curated table, keeping one row per `COPY_KEY`.

    Only the key columns are shuffled to find duplicate groups. The affected partitions are then
    shuffled once, regardless of the number of groups; large groups are deduplicated map-side first.
    Returns the `COPY_KEY` and row count (``copies``) of each group that had duplicates.
    """
    stored = _read_curated_for_rewrite(spark, folder, with_place=True)
    join_keys = [*COPY_KEY, *DATE_PARTS]
    row_count = stored.count()
    keyed = _with_group_key(stored, row_count)
    duplicate_groups = _find_duplicate_groups(keyed, row_count)
    if affected_dates := dated.collect_date_keys(duplicate_groups):
        df = dated.filter_by_dates(keyed, affected_dates).drop("_is_crowded")
        large_groups = duplicate_groups.filter(_exceeds_task_limit(col("copies"))).drop(
            "copies"
        )
        if not large_groups.isEmpty():
            joined = null_safe_join(df, lookup_table(large_groups), join_keys, "left")
            df = joined.filter(coalesce("_keeper", "_place") == col("_place"))
        dated.overwrite_date_partitions(
            _deduplicate(df.drop("_keeper", "_place")), folder, regroup=False
        )
    return duplicate_groups.select(*COPY_KEY, "copies")


def with_duplicate_counts(df: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Add a ``copies`` count to curated rows from the groups returned by `remove_copies`.

    Rows and groups are co-partitioned by sensor and day. A join would shuffle the rows by their
    full key, which compresses far worse, into a fixed number of partitions.
    """
    combined = df.withColumn("_is_row", lit(True)).unionByName(
        duplicate_groups, allowMissingColumns=True
    )
    row_count = combined.count()
    group_size = F.max("copies").over(Window.partitionBy("_group", *COPY_KEY))
    return (
        sizing.spread(
            _with_group_key(combined, row_count).drop("_is_crowded"),
            row_count,
            "_group",
        )
        .withColumn("copies", coalesce(group_size, lit(1)))
        .filter("_is_row")
        .drop("_is_row", "_group")
    )


def retract_files(files: DataFrame, folder: str) -> DataFrame:
    """Delete all curated rows loaded from the given files, matching on ``file_key``.

    Partitions with no matching rows are not rewritten. Returns ``rows_removed`` per affected date.
    """
    stored = _read_curated_for_rewrite(files.sparkSession, folder)
    file_keys = lookup_table(files.select("file_key").distinct())
    matched_by_date = stored.join(file_keys, "file_key", "left_semi").groupBy(
        *DATE_PARTS
    )
    removed_counts = lookup_table(matched_by_date.agg(count("*").alias("rows_removed")))
    if affected_dates := dated.collect_date_keys(removed_counts):
        remaining = dated.filter_by_dates(stored, affected_dates).join(
            file_keys, "file_key", "left_anti"
        )
        dated.overwrite_date_partitions(
            remaining.select(stored.columns), folder, affected_dates
        )
    return removed_counts


def restate_countries(
    countries: DataFrame, countries_folder: str, folder: str
) -> list[int]:
    """Write a new version of the country dimension and update the curated rows to match.

    Stale partitions are detected from the rows themselves, so an interrupted run is safe to retry.
    Returns the date keys of the rewritten partitions.
    """
    spark = countries.sparkSession
    write_country_dimension(countries, countries_folder)
    countries = read_country_dimension(spark, countries_folder)
    stored = _read_curated_for_rewrite(spark, folder)
    affected_dates = dated.collect_date_keys(find_stale_rows(stored, countries))
    if affected_dates:
        readings = dated.filter_by_dates(stored, affected_dates).drop(
            *COUNTRY_DETAIL_COLUMNS
        )
        dated.overwrite_date_partitions(
            with_country(readings, countries), folder, regroup=False
        )
    return affected_dates


def rebuild_day(raw: DataFrame, countries: DataFrame, folder: str, day: date) -> None:
    """Rebuild the curated partition for one local date from the current raw readings.

    A local date can span up to three UTC dates and include late-arriving files, so ``raw`` should be
    the full table. The prefix filter on the local time string is pushed down to skip other dates.
    """
    candidates = raw.filter(col("local").startswith(day.isoformat()))
    date_keys = [dated.to_date_key(day)]
    curated = dated.filter_by_dates(curated_readings(candidates, countries), date_keys)
    partitioned.finish_rewrites(raw.sparkSession, folder, DATE_PARTS)
    dated.overwrite_date_partitions(curated, folder, date_keys)


def _find_fragmented_dates(stored: DataFrame, max_rows_per_file: int) -> DataFrame:
    """Find dates with too many or oversized files, and assign one writer task per required file."""
    min_files = ceil(F.sum("count") / max_rows_per_file)
    needs_compaction = (count("*") >= 2 * min_files) | (
        F.max("count") > max_rows_per_file
    )
    cumulative_writers = F.sum("_writers").over(Window.orderBy("_date"))
    return (
        stored.groupBy(dated.date_key().alias("_date"), _FILE)
        .count()
        .groupBy("_date")
        .agg(min_files.alias("_writers"), needs_compaction.alias("is_untidy"))
        .filter("is_untidy")
        .select(
            "_date",
            "_writers",
            (cumulative_writers - col("_writers")).alias("_first_writer"),
        )
    )


def _repartition_for_compaction(
    stored: DataFrame, fragmented: DataFrame, writers_per_date: dict[int, int]
) -> DataFrame:
    """Repartition the rows of consecutive fragmented dates into one task per writer."""
    # Salting by position in the file distributes even identical rows and is stable across retries.
    salt = F.hash(_FILE) + col("_metadata.row_index")
    writer_id = col("_first_writer") + pmod("_place", "_writers")
    num_partitions = sum(writers_per_date.values())
    return (
        dated.filter_by_dates(stored, writers_per_date)
        .withColumns({"_date": dated.date_key(), "_place": salt})
        .join(fragmented, "_date")
        .repartitionById(num_partitions, (writer_id % num_partitions).cast("int"))
        .drop("_place", *fragmented.columns)
    )


def _exceeds_task_limit(row_count: Column) -> Column:
    return row_count > sizing.ROWS_PER_TASK * _MAX_TASK_SHARE


def _with_group_key(df: DataFrame, row_count: int) -> DataFrame:
    """Add a ``_group`` hash that duplicates share with few other rows, to reduce sort comparisons.

    The hash covers sensor and day, because those rows compress well when shuffled together. Skewed
    sensor-days are flagged as ``_is_crowded`` and hashed by `COPY_KEY` instead.
    """
    sensor_day_hash = F.hash(
        "city", "latitude", "longitude", "parameter", left("local_time", lit(10))
    )
    df = df.withColumn("_group", sensor_day_hash)
    sensor_days = df.groupBy("_group").agg(
        _exceeds_task_limit(count("*")).alias("_is_crowded")
    )
    with sizing.small_aggregation_tasks(df.sparkSession, row_count):
        skewed_groups = lookup_table(sensor_days.filter("_is_crowded"))
    group_key = when(col("_is_crowded"), F.hash(*COPY_KEY)).otherwise(col("_group"))
    return df.join(skewed_groups, "_group", "left").withColumn("_group", group_key)


def _find_duplicate_groups(keyed: DataFrame, row_count: int) -> DataFrame:
    """Return the groups with more than one row, with their row count as ``copies``.

    Groups in skewed sensor-days are pre-aggregated before the shuffle, and record the ``_place`` of
    the row to retain in ``_keeper``.
    """
    group_keys = ["_group", *COPY_KEY, *DATE_PARTS]
    group_size = count("*").alias("copies")
    non_skewed = sizing.spread(
        keyed.filter(col("_is_crowded").isNull()), row_count, "_group"
    )
    skewed = keyed.filter("_is_crowded").groupBy(group_keys)
    group_counts = skewed.agg(group_size, F.min("_place").alias("_keeper")).unionByName(
        non_skewed.groupBy(group_keys).agg(group_size), allowMissingColumns=True
    )
    with sizing.small_aggregation_tasks(keyed.sparkSession, row_count):
        return materialize(group_counts.filter(col("copies") > 1).drop("_group"))


def _deduplicate(df: DataFrame) -> DataFrame:
    """Keep one row per `COPY_KEY`, with each task handling a bounded number of rows from one date."""
    df = df.withColumn("_date", dated.date_key())
    num_writers = ceil(count("*") / sizing.ROWS_PER_TASK).alias("_writers")
    writer_offset = F.sum("_writers").over(Window.orderBy("_date")) - col("_writers")
    date_writers = lookup_table(
        df.groupBy("_date").agg(num_writers).withColumn("_first_writer", writer_offset)
    )
    writer_id = col("_first_writer") + pmod("_group", "_writers")
    dedup_window = Window.partitionBy("_group", *COPY_KEY, "_writer").orderBy(
        "file_key"
    )
    return (
        df.join(date_writers, "_date")
        .withColumn("_writer", writer_id.cast("int"))
        .drop(*date_writers.columns)
        .repartitionById(date_writers.agg(F.sum("_writers")).first()[0], "_writer")
        .withColumn("_number", row_number().over(dedup_window))
        .filter(col("_number") == 1)
        .drop("_group", "_writer", "_number")
    )


def _read_curated_for_rewrite(
    spark: SparkSession, folder: str, with_place: bool = False
) -> DataFrame:
    """Read the curated table, including any added columns so that a rewrite preserves them."""
    stored = dated.read_for_rewrite(spark, folder)
    if with_place:
        has_files = stored.columns != list(DATE_PARTS)
        row_id = xxhash64(_FILE).bitwiseXOR(col("_metadata.row_index"))
        stored = stored.withColumn("_place", row_id if has_files else lit(0))
    empty_curated = dated.read_date_partitions(spark, folder, CURATED_SCHEMA, dates=[])
    return empty_curated.unionByName(stored, allowMissingColumns=True)
