"""Threshold alarms over five-minute sums of metric data points."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when, window

from airlake.functions.periods import period_number, period_start
from airlake.operators.sequences import find_consecutive_runs

PERIOD_SECONDS = 300
ALARM_KEYS = ("entity", "alarm")


@dataclass(frozen=True)
class AlarmRule:
    """A rule that fires when a metric's sum reaches ``threshold`` for ``periods`` consecutive periods."""

    name: str
    namespace: str
    metric: str
    threshold: float
    periods: int = 1

    def watches(self) -> Column:
        return (col("namespace") == self.namespace) & (col("metric") == self.metric)


# Default alarm rules for jobs and functions.
ALARM_RULES = (
    AlarmRule("number_failed_tasks", "job", "failed_tasks", 1.0),
    AlarmRule("cpu_system_load_percentage", "job", "cpu_load", 0.8),
    AlarmRule("concurrent_executions", "function", "concurrency", 500.0, periods=3),
    AlarmRule("errors", "function", "errors", 1.0, periods=3),
)


def period_sums(
    metrics: DataFrame, rules: Sequence[AlarmRule] = ALARM_RULES
) -> DataFrame:
    """Sum each rule's metric per entity and non-empty period. Supports streaming input."""
    alarms = array(*[when(rule.watches(), rule.name) for rule in rules])
    return (
        metrics.filter(reduce(operator.or_, [rule.watches() for rule in rules]))
        .withColumn("alarm", explode(alarms))
        .filter(col("entity").isNotNull() & col("alarm").isNotNull())
        .groupBy(*ALARM_KEYS, window("ts", f"{PERIOD_SECONDS} seconds"))
        .agg(F.sum("value").alias("period_sum"))
        .select(*ALARM_KEYS, col("window.start").alias("period_start"), "period_sum")
    )


def with_firing(sums: DataFrame, rules: Sequence[AlarmRule] = ALARM_RULES) -> DataFrame:
    """Add a ``firing`` flag to the output of `period_sums`. A period with no data resets the run.

    Each entity and alarm has one row per period regardless of volume, so the window stays small.
    """
    period_window = Window.partitionBy(*ALARM_KEYS).orderBy(_alarm_period_number())
    firing = lit(False)
    for num_periods in sorted({rule.periods for rule in rules}):
        is_breached = _breaches_threshold(
            [rule for rule in rules if rule.periods == num_periods]
        )
        if num_periods > 1:
            is_breached = (
                count_if(is_breached).over(
                    period_window.rangeBetween(1 - num_periods, 0)
                )
                == num_periods
            )
        firing = firing | is_breached
    return sums.withColumn("firing", firing)


def firing_periods(
    metrics: DataFrame, rules: Sequence[AlarmRule] = ALARM_RULES
) -> DataFrame:
    """Return one row per entity, alarm and period in which the alarm fires."""
    breaches = period_sums(metrics, rules).filter(_breaches_threshold(rules))
    return with_firing(breaches, rules).filter("firing").drop("firing")


def group_into_incidents(firing: DataFrame) -> DataFrame:
    """Merge consecutive firing periods into incidents, one per notification an operator would get."""
    runs = find_consecutive_runs(
        firing,
        ALARM_KEYS,
        _alarm_period_number(),
        F.max("period_sum").alias("peak_sum"),
    )
    return runs.select(
        *ALARM_KEYS,
        period_start(col("first"), PERIOD_SECONDS).alias("raised_at"),
        period_start(col("first") + col("length"), PERIOD_SECONDS).alias("cleared_at"),
        col("length").alias("period_count"),
        "peak_sum",
    )


def _alarm_period_number() -> Column:
    return period_number(col("period_start"), PERIOD_SECONDS)


def _breaches_threshold(rules: Sequence[AlarmRule]) -> Column:
    alarm = col("alarm")
    period_sum = col("period_sum")
    conditions = [
        (alarm == rule.name) & (period_sum >= rule.threshold) for rule in rules
    ]
    return reduce(operator.or_, conditions)
