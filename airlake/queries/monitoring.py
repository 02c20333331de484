"""Dashboard and alarm queries over the data lake's job and function metrics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import alarms, metrics, sketches
from airlake.plans import publish
from airlake.queries import shared_sql as sql
from airlake.scratch import scratch_folder
from airlake.sources.tables import read_table

# Default reporting time. The dashboards never read the system clock.
DEFAULT_AS_OF = datetime(2024, 1, 14, tzinfo=timezone.utc)


def _read_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


IS_RECENT = "ts >= '2024-01-07 00:00:00Z' AND ts < '2024-01-14 00:00:00Z'"
_JOB_METRICS = tuple(statistic.metric for statistic in metrics.JOB_STATISTICS)


def _job_sums_sql(condition: str) -> str:
    return ", ".join(
        f"sum(value) FILTER (metric = '{name}' AND {condition}) AS {name}"
        for name in _JOB_METRICS
    )


def job_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write and return the past week's bytes, time, tasks, executors and CPU load per job."""
    output_dir = scratch_folder(spark, "job-dashboard")
    return publish.refresh_job_dashboard(
        _read_metric_points(spark, data_dir), as_of, output_dir
    )


JOB_DASHBOARD_SQL = f"""
    SELECT entity, {_job_sums_sql(IS_RECENT)}
    FROM metric_points WHERE namespace = 'job' AND entity IS NOT NULL GROUP BY entity
"""


def metric_function_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invocations, errors, throttles, concurrency and duration by function and minute."""
    return metrics.function_minutes(_read_metric_points(spark, data_dir))


METRIC_FUNCTION_MINUTELY_SQL = f"""
    SELECT entity, {sql.period_start(sql.period("ts", 60), 60)} AS period_start,
        sum(value) FILTER (metric = 'invocations') AS invocations,
        sum(value) FILTER (metric = 'errors') AS errors,
        sum(value) FILTER (metric = 'throttles') AS throttles,
        max(value) FILTER (metric = 'concurrency') AS concurrency_max,
        avg(value) FILTER (metric = 'concurrency') AS concurrency_avg,
        max(value) FILTER (metric = 'duration_ms') AS duration_max,
        avg(value) FILTER (metric = 'duration_ms') AS duration_avg
    FROM metric_points
    WHERE namespace = 'function' AND entity IS NOT NULL
        AND metric IN ('invocations', 'errors', 'throttles', 'concurrency', 'duration_ms')
    GROUP BY ALL
"""


def function_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write and return each function's per-minute statistics for the past week."""
    output_dir = scratch_folder(spark, "function-dashboard")
    return publish.refresh_function_dashboard(
        _read_metric_points(spark, data_dir), as_of, output_dir
    )


FUNCTION_DASHBOARD_SQL = f"""
    SELECT * EXCLUDE (ts)
    FROM (SELECT *, period_start AS ts FROM ({METRIC_FUNCTION_MINUTELY_SQL})) WHERE {IS_RECENT}
"""


def metric_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jobs and functions that report metrics, each with its latest timestamp."""
    return metrics.summarize_entities(_read_metric_points(spark, data_dir))


METRIC_ENTITIES_SQL = """
    SELECT namespace, entity, count(DISTINCT metric) AS metric_count, max(ts) AS last_ts
    FROM metric_points WHERE entity IS NOT NULL GROUP BY ALL
"""


def metric_job_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each job's resource metrics by week over the full history."""
    return metrics.weekly_job_totals(_read_metric_points(spark, data_dir))


METRIC_JOB_WEEKLY_SQL = f"""
    SELECT entity, {sql.period_start(sql.period("ts", 604800), 604800)} AS period_start,
        {_job_sums_sql("true")}
    FROM metric_points
    WHERE namespace = 'job' AND entity IS NOT NULL AND metric IN {_JOB_METRICS}
    GROUP BY ALL
"""


def metric_job_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count failed, successful and total job runs in the past week."""
    return metrics.job_outcomes(_read_metric_points(spark, data_dir), as_of)


METRIC_JOB_OUTCOMES_SQL = f"""
    SELECT coalesce(sum(value) FILTER (metric = 'job_failed'), 0) AS failed_jobs,
        coalesce(sum(value) FILTER (metric = 'job_succeeded'), 0) AS succeeded_jobs,
        failed_jobs + succeeded_jobs AS total_jobs
    FROM metric_points WHERE namespace = 'job' AND {IS_RECENT}
"""


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of each function's execution time."""
    return sketches.duration_percentiles(_read_metric_points(spark, data_dir))


# Exact aggregates and sorted values per group, for looking up the rank of a percentile estimate.
DURATION_VALUES_SQL = f"""
    SELECT entity, {sql.utc_date("ts")}, count(*), max(value), list(value ORDER BY value)
    FROM metric_points
    WHERE namespace = 'function' AND metric = 'duration_ms' AND entity NOTNULL GROUP BY ALL
"""

_FIRING = f"""(
    WITH breaches AS (
        SELECT entity, alarm, periods, {sql.period("ts", 300)} AS period, sum(value) AS period_sum
        FROM metric_points
        JOIN (
            VALUES ('number_failed_tasks', 'job', 'failed_tasks', 1e0, 1),
                ('cpu_system_load_percentage', 'job', 'cpu_load', 0.8e0, 1),
                ('concurrent_executions', 'function', 'concurrency', 500e0, 3),
                ('errors', 'function', 'errors', 1e0, 3)
        ) AS rules(alarm, namespace, metric, threshold, periods) USING (namespace, metric)
        WHERE entity IS NOT NULL
        GROUP BY ALL HAVING period_sum >= min(threshold)
    )
    SELECT *, {sql.period_start("period", 300)} AS period_start FROM breaches AS latest
    WHERE periods = (
        SELECT count(*) FROM breaches
        WHERE entity = latest.entity AND alarm = latest.alarm
            AND period BETWEEN latest.period - latest.periods + 1 AND latest.period
    )
)"""

FIRING_PERIODS_SQL = f"SELECT entity, alarm, period_start, period_sum FROM {_FIRING}"


def alarm_single_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute periods where a job's failed tasks or CPU load reach the threshold."""
    rules = [rule for rule in alarms.ALARM_RULES if rule.periods == 1]
    return alarms.firing_periods(_read_metric_points(spark, data_dir), rules)


ALARM_SINGLE_PERIOD_SQL = f"{FIRING_PERIODS_SQL} WHERE periods = 1"


def alarm_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return firing periods of function concurrency and error alarms (three breaches in a row)."""
    rules = [rule for rule in alarms.ALARM_RULES if rule.periods > 1]
    return alarms.firing_periods(_read_metric_points(spark, data_dir), rules)


ALARM_CONSECUTIVE_SQL = f"{FIRING_PERIODS_SQL} WHERE periods = 3"


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each alarm's consecutive firing periods into incidents with a start, end and peak."""
    return alarms.group_into_incidents(
        alarms.firing_periods(_read_metric_points(spark, data_dir))
    )


ALARM_INCIDENTS_SQL = f"""
    SELECT entity, alarm, min(period_start) AS raised_at,
        {sql.period_start("max(period) + 1", 300)} AS cleared_at,
        count(*) AS period_count, max(period_sum) AS peak_sum
    FROM (
        SELECT *, period - row_number() OVER (PARTITION BY entity, alarm ORDER BY period) AS run
        FROM {_FIRING}
    )
    GROUP BY entity, alarm, run
"""
