"""Rollups over metric points ``(namespace, entity, metric, ts, value)``.

Duplicate and late-arriving points are included. Points with a null entity are account-wide.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, when, window

from airlake.functions.periods import MINUTE, WEEK, utc_literal

# Metric namespaces and the dashboard lookback window.
JOB = "job"
FUNCTION = "function"
LOOKBACK = timedelta(days=7)


@dataclass(frozen=True)
class Statistic:
    """An output column that aggregates a single metric. Null if the metric has no points."""

    name: str
    metric: str
    aggregate: Callable[[Column], Column] = F.sum

    def column(self) -> Column:
        values = when(col("metric") == self.metric, col("value"))
        return self.aggregate(values).alias(self.name)


def _sum_statistics(*metrics: str) -> tuple[Statistic, ...]:
    return tuple(Statistic(metric, metric) for metric in metrics)


# Statistics shown on the job and function dashboards.
JOB_STATISTICS = _sum_statistics(
    "read_bytes",
    "write_bytes",
    "elapsed_ms",
    "completed_tasks",
    "failed_tasks",
    "executors",
    "driver_cpu_load",
)
FUNCTION_STATISTICS = (
    *_sum_statistics("invocations", "errors", "throttles"),
    Statistic("concurrency_max", "concurrency", F.max),
    Statistic("concurrency_avg", "concurrency", avg),
    Statistic("duration_max", "duration_ms", F.max),
    Statistic("duration_avg", "duration_ms", avg),
)


def entity_points(points: DataFrame, namespace: str) -> DataFrame:
    """Filter to the points in ``namespace`` that have a non-null entity (job or function)."""
    return points.filter((col("namespace") == namespace) & col("entity").isNotNull())


def is_recent(as_of: datetime, lookback: timedelta = LOOKBACK) -> Column:
    """Return a predicate for ``ts`` in the half-open interval ``[as_of - lookback, as_of)``."""
    return (col("ts") >= utc_literal(as_of - lookback)) & (
        col("ts") < utc_literal(as_of)
    )


def summarize_entities(points: DataFrame) -> DataFrame:
    """Return the distinct metric count and latest timestamp for each job and function."""
    return (
        points.filter(col("entity").isNotNull())
        .groupBy("namespace", "entity")
        .agg(
            count_distinct("metric").alias("metric_count"), F.max("ts").alias("last_ts")
        )
        .orderBy("namespace", "entity")
    )


def rollup(
    points: DataFrame, window_seconds: int, statistics: Sequence[Statistic]
) -> DataFrame:
    """Aggregate per entity over epoch-aligned tumbling windows. Supports batch and streaming."""
    return (
        points.filter(col("metric").isin(sorted({stat.metric for stat in statistics})))
        .groupBy("entity", window("ts", f"{window_seconds} seconds"))
        .agg(*[stat.column() for stat in statistics])
        .select(
            "entity",
            col("window.start").alias("period_start"),
            *[stat.name for stat in statistics],
        )
    )


def weekly_job_totals(points: DataFrame) -> DataFrame:
    """Sum resource metrics per job and week. Epoch weeks start on Thursdays at 00:00 UTC."""
    return rollup(entity_points(points, JOB), WEEK, JOB_STATISTICS)


def function_minutes(points: DataFrame) -> DataFrame:
    """Aggregate invocations, errors, throttles, concurrency and duration by function and minute."""
    return rollup(entity_points(points, FUNCTION), MINUTE, FUNCTION_STATISTICS)


def job_totals(
    points: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Sum resource metrics per job over the lookback window. Inactive jobs get null totals."""
    return (
        entity_points(points, JOB)
        .withColumn("value", when(is_recent(as_of, lookback), col("value")))
        .groupBy("entity")
        .agg(*[stat.column() for stat in JOB_STATISTICS])
    )


def job_outcomes(
    points: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return one row with the failed, succeeded and total job run counts in the lookback window."""
    outcome_stats = (
        Statistic("failed_jobs", "job_failed"),
        Statistic("succeeded_jobs", "job_succeeded"),
    )
    return (
        points.filter((col("namespace") == JOB) & is_recent(as_of, lookback))
        .filter(col("metric").isin([stat.metric for stat in outcome_stats]))
        .agg(*[stat.column() for stat in outcome_stats])
        .fillna(0.0)
        .withColumn("total_jobs", col("failed_jobs") + col("succeeded_jobs"))
    )
