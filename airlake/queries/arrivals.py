"""Queries over object store event notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.functions.object_keys import CSV_SUFFIX, READINGS_PREFIX
from airlake.operators import arrivals
from airlake.sources.tables import read_table


def _read_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.parse_event_records(read_table(spark, data_dir, "arrival_events"))


RECORDS = r"""(
    SELECT message_id, pos::INT AS pos,
        record ->> '$.eventName' AS event_name,
        CASE WHEN regexp_full_match(record ->> '$.eventTime', '.{10}T[\d:.]{8,}(Z|[+-]\d\d:\d\d)')
             THEN try_cast(record ->> '$.eventTime' AS TIMESTAMPTZ) END AS event_time,
        record ->> '$.s3.bucket.name' AS bucket,
        record ->> '$.s3.object.key' AS object_key,
        try_cast(record ->> '$.s3.object.size' AS BIGINT) AS size_bytes,
        record ->> '$.s3.object.sequencer' AS sequencer,
        list_transform(
            string_split(object_key, '/'),
            lambda part: regexp_replace(part, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        ) AS segments
    FROM (
        SELECT message_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS pos
        FROM (
            SELECT message_id,
                CASE WHEN json_valid(payload) THEN payload -> '$.Records[*]' END AS records
            FROM arrival_events
        )
    )
)"""

ANNOUNCEMENTS = f"""(
    SELECT * FROM {RECORDS}
    WHERE starts_with(event_name, 'ObjectCreated:') AND ends_with(object_key, 'csv')
        AND segments[1:2] = ['ingest', 'readings']
)"""


def event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested notification JSON into one typed row per record."""
    return _read_event_records(spark, data_dir).drop("sequencer")


EVENT_RECORDS_SQL = f"SELECT * EXCLUDE (sequencer, segments) FROM {RECORDS}"


def arrival_triggers(
    spark: SparkSession,
    data_dir: str,
    prefix: str = READINGS_PREFIX,
    suffix: str = CSV_SUFFIX,
) -> DataFrame:
    """Return the notifications that trigger a load of a new measurement file."""
    return arrivals.filter_load_triggers(
        _read_event_records(spark, data_dir), prefix, suffix
    )


ARRIVAL_TRIGGERS_SQL = (
    f"SELECT message_id, bucket, object_key FROM {ANNOUNCEMENTS} WHERE pos = 0"
)


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total size of created objects per route and key prefix."""
    return arrivals.traffic_by_route(_read_event_records(spark, data_dir))


ROUTE_ARRIVALS_SQL = f"""
    SELECT bucket || '-' || segments[1] || '-raw-data-created' AS route,
        segments[1] || '/' || segments[2] AS prefix,
        count(*) AS record_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM {RECORDS}
    WHERE starts_with(event_name, 'ObjectCreated:') AND bucket NOTNULL AND object_key NOTNULL
    GROUP BY ALL
"""


def object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the current object inventory from out-of-order create and delete events."""
    return arrivals.object_inventory(_read_event_records(spark, data_dir))


OBJECT_INVENTORY_SQL = f"""
    SELECT bucket, object_key, sequencer, size_bytes
    FROM (
        SELECT *, starts_with(event_name, 'ObjectRemoved:') AS removed FROM {RECORDS}
        WHERE bucket NOTNULL AND object_key NOTNULL AND sequencer NOTNULL
            AND regexp_matches(event_name, '^Object(Created|Removed):')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY bucket, object_key
            ORDER BY sequencer DESC, removed DESC, size_bytes DESC NULLS LAST
        )
    )
    WHERE NOT removed
"""


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notifications with loads, flagging each file that is missing either one."""
    new_file_events_df = arrivals.filter_new_file_events(
        _read_event_records(spark, data_dir)
    )
    return arrivals.reconcile_loads(
        new_file_events_df, read_table(spark, data_dir, "readings")
    )


RECONCILE_ARRIVALS_SQL = f"""
    SELECT file_key,
        CASE WHEN row_count = 0 THEN 'not_loaded' WHEN message_count = 0 THEN 'not_announced'
             ELSE 'loaded' END AS status,
        message_count, row_count
    FROM (
        SELECT file_key, count(DISTINCT message_id) AS message_count,
            count(*) - count(message_id) AS row_count
        FROM (
            SELECT object_key AS file_key, message_id FROM {ANNOUNCEMENTS}
            UNION ALL SELECT file_key, NULL FROM readings
        )
        GROUP BY file_key
    )
"""
