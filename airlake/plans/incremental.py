"""Incremental, idempotent loads that are safe to interrupt and rerun."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from airlake.functions.periods import utc_literal
from airlake.operators import sizing
from airlake.operators.attribution import attribution_id, build_attribution_lookup
from airlake.operators.cleaning import drop_null_rows
from airlake.operators.countries import curated_readings
from airlake.operators.joins import broadcast_if_small
from airlake.operators.slots import city_slots, merge_city_slots, slot_means
from airlake.plans.parallel import run_all
from airlake.schemas import DATE_PARTS, STATION_KEYS
from airlake.scratch import cached, materialize
from airlake.sources import dated, filesystem

DELIVERY = ["file_key", "arrived_at"]
MEASUREMENT_KEY = (*STATION_KEYS, "utc", "parameter")
MAX_BROADCAST_KEYS = 1_000_000

_SENSOR_DAY = (*STATION_KEYS, "parameter", *DATE_PARTS)
_PLANNED = "_PLANNED"
_LOADED = "_LOADED"


def load_new_readings(
    raw: DataFrame,
    countries: DataFrame,
    folder: str,
    progress: str,
    not_before: datetime | None = None,
) -> None:
    """Append unprocessed deliveries to the curated table.

    A delivery is identified by ``file_key`` and ``arrived_at``, and must be added to ``raw``
    atomically. Each run checkpoints its deliveries in the ``progress`` folder and then loads exactly
    those, so the next run can complete an interrupted one.

    Finding new deliveries scans those two columns across all of ``raw``. Pass ``not_before`` to
    avoid the full scan if no older deliveries can still appear.
    """
    spark = raw.sparkSession
    run_ids = [
        marker.partition("/")[0]
        for marker in filesystem.glob_paths(spark, progress, f"*/{_PLANNED}")
    ]
    if run_ids and not filesystem.exists(spark, f"{progress}/{run_ids[-1]}/{_LOADED}"):
        _load_run(raw, countries, folder, progress, run_ids[-1])

    recent = (
        raw.filter(col("arrived_at") >= utc_literal(not_before)) if not_before else raw
    )
    pending = recent.select(DELIVERY).distinct()
    if run_ids:
        processed = spark.read.schema(pending.schema).parquet(
            *[f"{progress}/{run_id}" for run_id in run_ids]
        )
        pending = pending.join(processed, DELIVERY, "left_anti")
    pending = materialize(pending)
    if pending.isEmpty():
        return
    run_id = f"run-{len(run_ids) + 1:08d}-{uuid4().hex}"
    pending.write.parquet(f"{progress}/{run_id}")
    filesystem.touch(spark, f"{progress}/{run_id}/{_PLANNED}")
    _load_run(raw, countries, folder, progress, run_id)


def merge_corrections(
    batch: DataFrame, folder: str, rejects_folder: str, batch_id: str
) -> None:
    """Upsert raw readings into a table with one current row per station, time and pollutant.

    The latest arrival is kept, with ties broken by greatest value and then greatest unit, so batches
    can be replayed or applied out of order. The table is partitioned by UTC date. Readings with an
    incomplete key are written to a subfolder of ``rejects_folder`` named after ``batch_id``.
    """
    has_key = col("location").isNotNull() & col("utc").isNotNull()
    has_key &= col("parameter").isNotNull()
    updates = batch.filter(has_key).select(
        *MEASUREMENT_KEY,
        "value",
        "unit",
        "arrived_at",
        col("arrived_at").alias("first_arrived_at"),
    )
    updates = dated.with_utc_date(updates, "utc")
    with sizing.small_input_splits(batch.sparkSession), cached(batch):
        run_all(
            batch.sparkSession,
            lambda: dated.merge_date_partitions(
                updates, folder, _merged, regroup=False
            ),
            lambda: batch.filter(~has_key).write.parquet(
                f"{rejects_folder}/batch={batch_id}", "overwrite"
            ),
        )


def update_city_slots(clean: DataFrame, slots_folder: str) -> DataFrame:
    """Merge clean readings into the stored slots and return all slots for the affected dates.

    Means cannot be updated incrementally on their own, because a late reading may increase an
    existing slot's value instead of adding a slot. Slots can be merged, and there are far fewer
    slots than readings. Readings without a date are excluded.
    """
    updates = materialize(city_slots(drop_null_rows(clean, "year")))
    affected_dates = dated.merge_date_partitions(
        updates, slots_folder, merge_city_slots
    )
    return dated.read_date_partitions(
        clean.sparkSession, slots_folder, updates.schema, affected_dates
    )


def update_city_daily(clean: DataFrame, slots_folder: str, summary_folder: str) -> None:
    """Update the stored daily city means with new or late-arriving clean readings."""
    slots = update_city_slots(clean, slots_folder)
    dated.overwrite_partitions(slot_means(slots, DATE_PARTS), summary_folder)


def read_current_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current measurements maintained by `merge_corrections`."""
    schema = """
        country string, city string, location string, utc timestamp, parameter string,
        value double, unit string, arrived_at timestamp, first_arrived_at timestamp
    """
    return dated.read_date_partitions(spark, folder, schema).drop(*DATE_PARTS)


def read_city_daily(spark: SparkSession, summary_folder: str) -> DataFrame:
    """Read the daily means maintained by `update_city_daily`."""
    schema = (
        "city string, slot_count long, co_avg double, so2_avg double, pm25_avg double"
    )
    stored = dated.read_date_partitions(spark, summary_folder, schema)
    return stored.select(
        "city", *DATE_PARTS, "slot_count", "co_avg", "so2_avg", "pm25_avg"
    )


def _load_run(
    raw: DataFrame, countries: DataFrame, folder: str, progress: str, run_id: str
) -> None:
    spark = raw.sparkSession
    deliveries = spark.read.schema(raw.select(DELIVERY).schema).parquet(
        f"{progress}/{run_id}"
    )
    min_arrival_micros = deliveries.agg(unix_micros(F.min("arrived_at"))).first()[0]
    recent = raw.filter(col("arrived_at") >= timestamp_micros(lit(min_arrival_micros)))
    new_readings = recent.join(broadcast_if_small(deliveries), DELIVERY, "left_semi")
    curated = _build_curated_by_date(
        new_readings, countries, build_attribution_lookup(recent)
    )
    dated.append_idempotent(curated, folder, run_id, regroup=False)
    filesystem.touch(spark, f"{progress}/{run_id}/{_LOADED}")


def _build_curated_by_date(
    raw: DataFrame, countries: DataFrame, lookup: DataFrame | None
) -> DataFrame:
    """Build curated rows partitioned by date, taking attribution from ``lookup`` if provided.

    With a lookup, each row's attribution text is unused, so Spark neither shuffles nor parses it.
    """
    if lookup is None:
        return curated_readings(raw, countries, dated.grouped)

    def repartition_with_attribution_id(staged: DataFrame) -> DataFrame:
        return dated.grouped(staged.select("*", attribution_id()))

    df = curated_readings(raw, countries, repartition_with_attribution_id).join(
        lookup, "attribution_id", "left"
    )
    return df.withColumn("attribution", col("sources")).drop(*lookup.columns)


def _merged(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``stored`` and return the current rows, partitioned by date.

    For a small batch, stored rows are shuffled only if their key hash matches an update.
    """
    if not stored.inputFiles() or updates.count() > MAX_BROADCAST_KEYS:
        subsets = _split_and_repartition(stored.unionByName(updates))
        return dated.grouped(
            reduce(DataFrame.unionByName, map(_get_latest_records, subsets))
        )
    keys = broadcast(
        updates.select(xxhash64(*MEASUREMENT_KEY).alias("_key")).distinct()
    )
    key_matches = xxhash64(*MEASUREMENT_KEY) == col("_key")
    candidates = stored.join(keys, key_matches, "left_semi").unionByName(updates)
    return dated.grouped(_get_latest_records(candidates)).unionByName(
        stored.join(keys, key_matches, "left_anti")
    )


def _split_and_repartition(df: DataFrame) -> list[DataFrame]:
    """Split rows into subsets with disjoint measurement keys, repartitioned to keep sorts small.

    Otherwise `_get_latest_records` sorts all rows before and after a shuffle with a fixed partition
    count, even though few share a key. Rows are therefore repartitioned first: by sensor and day,
    which compresses well, or by measurement key where that would cause skew. Hot keys are not
    repartitioned, so they are aggregated map-side.
    """
    row_count, subsets = df.count(), []
    for keys in (_SENSOR_DAY, MEASUREMENT_KEY):
        is_skewed = sizing.in_skewed_partition(df, row_count, *keys)
        subsets.append(sizing.spread(df.filter(~is_skewed), row_count, *keys))
        df = df.filter(is_skewed)
    return [*subsets, df]


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy(*MEASUREMENT_KEY, *DATE_PARTS).agg(
        F.max(struct("arrived_at", "value", "unit")).alias("winner"),
        F.min("first_arrived_at").alias("first_arrived_at"),
    )
    return latest.select("*", "winner.*").select(rows.columns)
