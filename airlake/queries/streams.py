"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airlake.queries import shared_sql as sql
from airlake.queries.arrivals import ANNOUNCEMENTS
from airlake.queries.monitoring import FIRING_PERIODS_SQL, METRIC_FUNCTION_MINUTELY_SQL
from airlake.queries.views import DAILY_TOP_PM25_SQL
from airlake.schemas import CURATED_SCHEMA, STAGED_SCHEMA
from airlake.scratch import scratch_folder
from airlake.sources.dated import read_date_partitions
from airlake.sources.tables import read_countries, stream_table
from airlake.streaming import conditions, ingest, monitoring


def _scratch_folders(spark: SparkSession, *labels: str) -> list[str]:
    return [scratch_folder(spark, label) for label in labels]


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into the curated and incoherent sinks and return their union."""
    curated_dir, incoherent_dir, checkpoint_dir = _scratch_folders(
        spark, "curated", "incoherent", "checkpoint"
    )
    raw_df = stream_table(spark, data_dir, "readings")
    countries_df = read_countries(spark, data_dir)
    ingest.curate_readings(
        raw_df, countries_df, curated_dir, incoherent_dir, checkpoint_dir
    ).awaitTermination()
    curated_df = read_date_partitions(spark, curated_dir, CURATED_SCHEMA).withColumn(
        "sink", lit("curated")
    )
    incoherent_df = read_date_partitions(
        spark, incoherent_dir, STAGED_SCHEMA
    ).withColumn("sink", lit("incoherent"))
    reading_cols = incoherent_df.drop(
        "sink", "alpha_2_code", "attribution", "file_key"
    ).columns
    combined_df = curated_df.unionByName(incoherent_df, allowMissingColumns=True)
    return combined_df.select(
        "sink", "alpha_2_code", "english_short_name", *reading_cols
    )


STREAM_CURATE_SQL = f"""
    SELECT sink, country AS alpha_2_code, short_name AS english_short_name, city,
        local AS local_time, parameter, unit, latitude, longitude, value, year, month, day
    FROM (
        SELECT 'curated' AS sink, * FROM {sql.CURATED}
        UNION ALL BY NAME SELECT 'incoherent' AS sink, * FROM {sql.INCOHERENT}
    )
"""


def stream_metric_windows(
    spark: SparkSession, data_dir: str, allowed_lateness: str | None = None
) -> DataFrame:
    """Aggregate the metric stream by function and minute and return the stored statistics."""
    output_dir, checkpoint_dir = _scratch_folders(spark, "minutes", "checkpoint")
    points_df = stream_table(spark, data_dir, "metric_points")
    query = monitoring.track_function_minutes(
        points_df, output_dir, checkpoint_dir, allowed_lateness
    )
    query.awaitTermination()
    return monitoring.read_function_minutes(spark, output_dir)


STREAM_METRIC_WINDOWS_SQL = METRIC_FUNCTION_MINUTELY_SQL


def stream_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all alarm rules on the metric stream and return the stored firing periods."""
    output_dir, checkpoint_dir = _scratch_folders(spark, "alarms", "checkpoint")
    points_df = stream_table(spark, data_dir, "metric_points")
    monitoring.track_alarms(points_df, output_dir, checkpoint_dir).awaitTermination()
    return monitoring.read_firing_periods(spark, output_dir)


STREAM_ALARMS_SQL = FIRING_PERIODS_SQL


def stream_unique_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the notification stream into exactly one load request per file version."""
    output_dir, checkpoint_dir = _scratch_folders(spark, "requests", "checkpoint")
    messages_df = stream_table(spark, data_dir, "arrival_events")
    ingest.request_loads(messages_df, output_dir, checkpoint_dir).awaitTermination()
    return ingest.read_load_requests(spark, output_dir).select(*ingest.FILE_VERSION_KEY)


STREAM_UNIQUE_ARRIVALS_SQL = (
    f"SELECT DISTINCT bucket, object_key, sequencer FROM {ANNOUNCEMENTS}"
)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a table of each station's latest value per pollutant."""
    output_dir, checkpoint_dir = _scratch_folders(spark, "conditions", "checkpoint")
    raw_df = stream_table(spark, data_dir, "readings")
    conditions.track_current_conditions(
        raw_df, output_dir, checkpoint_dir
    ).awaitTermination()
    return conditions.read_current_conditions(spark, output_dir)


STREAM_CURRENT_CONDITIONS_SQL = f"""
    SELECT country, city, location, parameter, utc, arrived_at, standard AS value
    FROM {sql.CLEAN} WHERE isfinite(standard) AND location NOTNULL AND utc NOTNULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, city, location, parameter
        ORDER BY utc DESC, arrived_at DESC, standard DESC
    )
"""


def stream_city_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and emit one alert per city, local hour and exceeded index level."""
    output_dir, checkpoint_dir = _scratch_folders(spark, "alerts", "checkpoint")
    raw_df = stream_table(spark, data_dir, "readings")
    conditions.raise_index_alerts(raw_df, output_dir, checkpoint_dir).awaitTermination()
    return conditions.read_index_alerts(spark, output_dir)


STREAM_CITY_INDEX_SQL = f"""
    SELECT DISTINCT country, city, year, month, day, hour, index, status
    FROM {sql.MEASURED} JOIN {sql.LEVELS} ON standard >
        CASE parameter WHEN 'pm25' THEN max_pm25 WHEN 'co' THEN max_co ELSE max_so2 END
"""


def stream_daily_top_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a table of each day's top five cities by mean PM2.5."""
    output_dir, checkpoint_dir = _scratch_folders(spark, "daily-top", "checkpoint")
    raw_df = stream_table(spark, data_dir, "readings")
    conditions.track_daily_top(raw_df, output_dir, checkpoint_dir).awaitTermination()
    return conditions.read_daily_top(spark, output_dir).drop("pm25_rank")


STREAM_DAILY_TOP_PM25_SQL = (
    f"SELECT * FROM ({DAILY_TOP_PM25_SQL}) WHERE year IS NOT NULL"
)
