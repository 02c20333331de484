"""Register landing date folders as partitions of a raw table and maintain partition statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
)

from airlake.functions.object_keys import landing_date
from airlake.operators.joins import null_safe_join
from airlake.plans.publish import publish_extract
from airlake.scratch import materialize
from airlake.sources import catalog, csv_files, filesystem

log = logging.getLogger(__name__)

_DATE_KEYS = [catalog.LANDING_DATE]
_LISTING_COLUMNS = ("file_count", "size_bytes", "last_arrival")


def crawl_landing(
    spark: SparkSession, landing: str, database: str, table: str
) -> DataFrame:
    """Register each ``yyyy/MM/dd`` landing folder as a table partition and store its statistics.

    No files are moved, and only files in changed partitions are read. The statistics are published
    as ``<table>_statistics`` and returned. Each ``landing_date`` has file, byte and record counts,
    and a ``status`` relative to the previous crawl: ``added``, ``unchanged``, ``grown`` or
    ``changed`` (files were replaced or removed). Files outside a date folder are logged and
    counted under a null date.
    """
    catalog.create_database(spark, database)
    files = _list_landing_files(spark, landing)
    listing_stats = files.groupBy(_DATE_KEYS).agg(
        count("*").alias("file_count"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("size_bytes"),
        F.max("arrived_at").alias("last_arrival"),
    )
    stats_table = f"{table}_statistics"
    partitions = materialize(
        _compare_with_statistics(
            listing_stats, catalog.table_name(database, stats_table)
        )
    )

    file_counts = dict(partitions.select(*_DATE_KEYS, "file_count").collect())
    if undated_count := file_counts.pop(None, 0):
        example_key = (
            files.filter(isnull(*_DATE_KEYS)).agg(F.min("file_key")).first()[0]
        )
        log.warning(
            "%d files lie outside a dated folder, such as %s",
            undated_count,
            example_key,
        )
    catalog.register_landing_dates(spark, database, table, landing, file_counts)

    changed = partitions.filter(col("status") != "unchanged")
    file_keys = null_safe_join(
        files, changed.select(_DATE_KEYS), _DATE_KEYS, "left_semi"
    ).select("file_key")
    new_counts = _count_records(file_keys, landing)
    record_count = coalesce("known_records", "counted", lit(0))
    avg_record_bytes = when(
        record_count > 0, call_function("div", "size_bytes", record_count)
    )
    stats = null_safe_join(partitions, new_counts, _DATE_KEYS, "left").select(
        *_DATE_KEYS,
        "status",
        *_LISTING_COLUMNS,
        record_count.alias("record_count"),
        avg_record_bytes.alias("average_record_bytes"),
    )
    folder = f"{catalog.database_folder(spark, database)}/{stats_table}"
    return publish_extract(stats, database, stats_table, folder)


def _with_landing_date(files: DataFrame) -> DataFrame:
    return files.withColumn(catalog.LANDING_DATE, landing_date(col("file_key")))


def _list_landing_files(spark: SparkSession, landing: str) -> DataFrame:
    """List all files with their landing date.

    Empty files produce no rows in a scan, so their metadata is null.
    """
    non_empty_files = csv_files.list_files(spark, landing)
    all_files = filesystem.get_input_file_keys(non_empty_files, landing)
    return materialize(
        _with_landing_date(all_files.join(non_empty_files, "file_key", "left"))
    )


def _count_records(files: DataFrame, landing: str) -> DataFrame:
    """Return the record count per landing date as ``counted``, reading the files in batches."""
    per_file = files.select("file_key", lit(0).cast("long").alias("count")).limit(0)
    for file_keys in csv_files.iter_key_batches(files):
        lines = csv_files.read_data_lines(files.sparkSession, landing, file_keys)
        per_file = per_file.union(materialize(lines.groupBy("file_key").count()))
    return (
        _with_landing_date(per_file)
        .groupBy(_DATE_KEYS)
        .agg(F.sum("count").alias("counted"))
    )


def _compare_with_statistics(listing_stats: DataFrame, stats_table: str) -> DataFrame:
    """Add each partition's ``status`` and, if unchanged, its stored count as ``known_records``."""
    spark = listing_stats.sparkSession
    if spark.catalog.tableExists(stats_table):
        stored = spark.table(stats_table)
    else:
        stored = listing_stats.withColumn("record_count", lit(0).cast("long")).limit(0)
    previous_stats = stored.select(
        *_DATE_KEYS, struct(*_LISTING_COLUMNS).alias("earlier"), "record_count"
    )
    is_unchanged = col("earlier") == struct(*_LISTING_COLUMNS)
    status = (
        when(col("earlier").isNull(), "added")
        .when(is_unchanged, "unchanged")
        .when(col("file_count") > col("earlier.file_count"), "grown")
        .otherwise("changed")
    )
    known_records = when(is_unchanged, col("record_count")).alias("known_records")
    joined = null_safe_join(listing_stats, previous_stats, _DATE_KEYS, "left")
    return joined.select(*listing_stats.columns, status.alias("status"), known_records)
