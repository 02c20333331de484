"""Object-store event notifications: ``(message_id, payload)`` messages with a JSON ``Records`` array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DataType

from airlake.functions.object_keys import (
    CSV_SUFFIX,
    READINGS_PREFIX,
    matches_prefix_and_suffix,
    key_prefix,
    route_label,
)
from airlake.functions.parsing import parse_instant, parse_json
from airlake.operators.cleaning import drop_null_rows

# Only the notification fields that the pipeline uses.
_PAYLOAD_SCHEMA = """
    struct<Records: array<struct<
        eventName: string,
        eventTime: string,
        s3: struct<
            bucket: struct<name: string>,
            object: struct<key: string, size: bigint, sequencer: string>
        >
    >>>
"""


def is_creation() -> Column:
    """Check whether an event record reports a new or overwritten object."""
    return col("event_name").startswith("ObjectCreated:")


def is_removal() -> Column:
    """Check whether an event record reports a deleted object."""
    return col("event_name").startswith("ObjectRemoved:")


def parse_event_records(messages: DataFrame) -> DataFrame:
    """Parse messages into one typed row per event record, leaving string values unchanged.

    Invalid JSON produces no rows. Supports streaming input.
    """
    records = parse_json(col("payload"), DataType.fromDDL(_PAYLOAD_SCHEMA))["Records"]
    return messages.select(
        "message_id", posexplode(records).alias("pos", "record")
    ).select(
        "message_id",
        "pos",
        col("record.eventName").alias("event_name"),
        parse_instant(col("record.eventTime")).alias("event_time"),
        col("record.s3.bucket.name").alias("bucket"),
        col("record.s3.object.key").alias("object_key"),
        col("record.s3.object.size").alias("size_bytes"),
        col("record.s3.object.sequencer").alias("sequencer"),
    )


def filter_new_file_events(
    records: DataFrame, prefix: str = READINGS_PREFIX, suffix: str = CSV_SUFFIX
) -> DataFrame:
    """Return the creation events whose object key matches ``prefix`` and ``suffix``."""
    return records.filter(
        is_creation() & matches_prefix_and_suffix(col("object_key"), prefix, suffix)
    )


def filter_load_triggers(
    records: DataFrame, prefix: str = READINGS_PREFIX, suffix: str = CSV_SUFFIX
) -> DataFrame:
    """Return the messages that trigger a load, checking only the first record of each."""
    first_records = records.filter(col("pos") == 0)
    return filter_new_file_events(first_records, prefix, suffix).select(
        "message_id", "bucket", "object_key"
    )


def traffic_by_route(records: DataFrame) -> DataFrame:
    """Count creation events and sum their sizes per routing label and two-segment key prefix."""
    key = col("object_key")
    return (
        drop_null_rows(records.filter(is_creation()), "bucket", "object_key")
        .withColumns(
            {"route": route_label(col("bucket"), key), "prefix": key_prefix(key, 2)}
        )
        .groupBy("route", "prefix")
        .agg(count("*").alias("record_count"), F.sum("size_bytes").alias("total_bytes"))
    )


def object_inventory(records: DataFrame) -> DataFrame:
    """Return the objects that exist after applying all events, regardless of delivery order.

    The highest sequencer identifies an object's latest event. Ties prefer a deletion, then the
    largest size.
    """
    return _get_latest_changes(records).filter(~col("removed")).drop("removed")


def find_deleted_files(records: DataFrame) -> DataFrame:
    """Return the ``file_key`` of each deleted object that no longer exists in any bucket."""
    changes_by_key = _get_latest_changes(records).groupBy(
        col("object_key").alias("file_key")
    )
    return (
        changes_by_key.agg(every("removed").alias("gone"))
        .filter("gone")
        .select("file_key")
    )


def reconcile_loads(file_events: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile file events with loaded files to find missed loads and lost notifications."""
    message_counts = file_events.groupBy(col("object_key").alias("file_key")).agg(
        count_distinct("message_id").alias("message_count")
    )
    row_counts = readings.groupBy("file_key").agg(count("*").alias("row_count"))
    status = (
        when(col("row_count") == 0, "not_loaded")
        .when(col("message_count") == 0, "not_announced")
        .otherwise("loaded")
    )
    return (
        message_counts.join(row_counts, "file_key", "full")
        .fillna(0)
        .select("file_key", status.alias("status"), "message_count", "row_count")
    )


def _get_latest_changes(records: DataFrame) -> DataFrame:
    change = struct("sequencer", is_removal().alias("removed"), "size_bytes")
    return (
        drop_null_rows(
            records.filter(is_creation() | is_removal()),
            "bucket",
            "object_key",
            "sequencer",
        )
        .groupBy("bucket", "object_key")
        .agg(F.max(change).alias("last"))
        .select("bucket", "object_key", "last.*")
    )
