"""Streaming ingestion: notifications to load requests, files to readings, readings to the lake.

These jobs use no watermarks, so late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from airlake.operators.arrivals import filter_new_file_events, parse_event_records
from airlake.operators.cleaning import CLEAN, DESTINATION, INCOHERENT
from airlake.operators.countries import routed_with_country
from airlake.schemas import RAW_READING_SCHEMA, text_schema
from airlake.sources import dated
from airlake.sources.csv_files import stream_measurements
from airlake.streaming import runner

FILE_VERSION_KEY = ("bucket", "object_key", "sequencer")


def ingest_files(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Parse incoming measurement files and append their rows to a Parquet table exactly once.

    ``options``, such as ``maxFilesPerTrigger``, are passed to the file source. The table uses
    Spark's file sink commit log, so this query must be the only writer to its directory.
    """
    writer = stream_measurements(spark, landing, **options).writeStream.format(
        "parquet"
    )
    return runner.start(writer.option("path", output), checkpoint, every)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows committed by `ingest_files`."""
    return spark.read.schema(RAW_READING_SCHEMA).parquet(output)


def curate_readings(
    raw: DataFrame,
    countries: DataFrame,
    curated_dir: str,
    incoherent_dir: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming readings to the curated or incoherent table, partitioned by reading date.

    Each micro-batch is read and written once, so both tables must be on the same filesystem. They
    remain plain date-partitioned directories that batch jobs can register, compact and restate
    while the stream is stopped. Updates to ``countries`` take effect on restart.
    """
    output_dirs = {CLEAN: curated_dir, INCOHERENT: incoherent_dir}

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        routed_df = routed_with_country(batch_df, countries, dated.grouped)
        dated.append_routed(routed_df, DESTINATION, output_dirs, load_id)

    return runner.for_each_batch(raw, write_batch, checkpoint, every)


def request_loads(
    messages: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append one load request per file version, deduplicating notifications with no time limit.

    Uses an aggregation instead of ``dropDuplicates`` so that bursts of duplicates are combined
    before the shuffle. A version is new if it was first and last seen in the same micro-batch.
    """
    versions = (
        filter_new_file_events(parse_event_records(messages))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*FILE_VERSION_KEY)
        .agg(
            F.min("batch_time").alias("requested_at"),
            F.max("batch_time").alias("last_seen"),
        )
    )

    def write_batch(updates_df: DataFrame, load_id: str) -> None:
        new_requests = updates_df.filter(col("requested_at") == col("last_seen")).drop(
            "last_seen"
        )
        dated.append_idempotent(
            dated.with_utc_date(new_requests, "requested_at"), output, load_id
        )

    return runner.for_each_update(versions, write_batch, checkpoint, every)


def read_load_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the requests written by `request_loads`, including their timestamps."""
    schema = text_schema(*FILE_VERSION_KEY).add("requested_at", "timestamp")
    return dated.read_date_partitions(spark, output, schema).select(schema.names)
