"""Streaming jobs over readings: current conditions, index alerts and daily city rankings.

Readings can arrive days late and must still be included, so state lives in the stored tables.
Each micro-batch is aggregated and written only to the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from airlake.operators.air_index import exceeded_levels
from airlake.operators.cleaning import clean_readings, concentrations, drop_null_rows
from airlake.operators.joins import null_safe_join
from airlake.operators.sensors import SENSOR_KEYS
from airlake.operators.slots import (
    DAILY_TOP_N,
    LOCAL_HOUR_KEYS,
    rank_cities,
    slot_means,
)
from airlake.plans.incremental import update_city_slots
from airlake.schemas import CITY_KEYS, DATE_PARTS, STATION_KEYS
from airlake.scratch import materialize
from airlake.sources import dated
from airlake.streaming import runner
from airlake.streaming.partials import PartialAggregateTable

_ALERTS_SCHEMA = "country string, city string, hour int, index int, status string"


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest = F.max(struct("utc", "arrived_at", "value")).alias("winner")
    return (
        readings.groupBy(*SENSOR_KEYS, "bucket")
        .agg(latest)
        .select(*SENSOR_KEYS, "winner.*", "bucket")
    )


_CONDITIONS_TABLE = PartialAggregateTable(
    """
    country string, city string, location string, parameter string,
    utc timestamp, arrived_at timestamp, value double
    """,
    ["bucket"],
    _get_latest_readings,
)


def track_current_conditions(
    raw: DataFrame,
    output: str,
    checkpoint: str,
    buckets: int = 16,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the latest value for each station and pollutant.

    Readings are ordered by ``utc``, then arrival time, then value, so a correction replaces a
    reading but late data never replaces newer data. Each micro-batch appends only its own latest
    readings. The table is hash-partitioned by station; ``buckets`` must not change once written.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        readings = drop_null_rows(concentrations(batch_df), "location", "utc")
        bucket = pmod(F.hash(*STATION_KEYS), lit(buckets))
        _CONDITIONS_TABLE.add(
            _get_latest_readings(readings.withColumn("bucket", bucket)), output, load_id
        )

    return runner.for_each_batch(raw, write_batch, checkpoint, every)


def read_current_conditions(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest values written by `track_current_conditions`."""
    return _CONDITIONS_TABLE.read(spark, output).drop("bucket")


def raise_index_alerts(
    raw: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert the first time a city exceeds an index level in a local hour."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        levels = materialize(exceeded_levels(batch_df))
        existing_alerts = dated.read_date_partitions(
            batch_df.sparkSession,
            output,
            _ALERTS_SCHEMA,
            dated.collect_date_keys(levels),
        )
        new_alerts = null_safe_join(
            levels, existing_alerts, levels.columns, "left_anti"
        )
        dated.append_idempotent(new_alerts, output, load_id)

    return runner.for_each_batch(raw, write_batch, checkpoint, every)


def read_index_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by `raise_index_alerts`."""
    return dated.read_date_partitions(spark, output, _ALERTS_SCHEMA).select(
        *CITY_KEYS, *LOCAL_HOUR_KEYS, "index", "status"
    )


def track_daily_top(
    raw: DataFrame,
    output: str,
    checkpoint: str,
    top: int = DAILY_TOP_N,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite a local day's ranking of the most polluted cities whenever its readings change.

    Rankings are recomputed from the slots of all cities, stored under the checkpoint directory.
    """

    def write_batch(batch_df: DataFrame, _: str) -> None:
        slots = update_city_slots(clean_readings(batch_df), f"{checkpoint}/slots")
        dated.overwrite_partitions(
            rank_cities(slot_means(slots, DATE_PARTS), DATE_PARTS, top), output
        )

    return runner.for_each_batch(raw, write_batch, checkpoint, every)


def read_daily_top(spark: SparkSession, output: str) -> DataFrame:
    """Read the rankings written by `track_daily_top`."""
    rankings = dated.read_date_partitions(
        spark, output, "city string, pm25_avg double, pm25_rank int"
    )
    return rankings.select("city", *DATE_PARTS, "pm25_avg", "pm25_rank")
