"""Streaming statistics and alarms over metric points. Output tables are partitioned by UTC date.

By default, all late-arriving points are processed. If ``allowed_lateness`` is set (for example,
``"3 days"``), points that lag the latest stored period by more than that interval are dropped, so
that old periods stay final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airlake.functions.periods import MINUTE
from airlake.operators import alarms, metrics
from airlake.operators.alarms import ALARM_RULES, AlarmRule
from airlake.operators.joins import lookup_table
from airlake.operators.metrics import FUNCTION_STATISTICS, Statistic
from airlake.schemas import DATE_PARTS
from airlake.sources import dated
from airlake.streaming import runner
from airlake.streaming.partials import PartialAggregateTable

_MINUTE_KEY = ("entity", "period_start", *DATE_PARTS)
_PERIOD_KEY = (*alarms.ALARM_KEYS, "period_start", *DATE_PARTS)


def _parts(statistic: Statistic) -> list[Statistic]:
    """Return the partial aggregates to store for a statistic.

    Averages cannot be merged, so they are stored as a sum and a count.
    """
    if statistic.aggregate is not avg:
        return [statistic]
    return [
        Statistic(f"{statistic.name}_sum", statistic.metric),
        Statistic(
            f"{statistic.name}_count",
            statistic.metric,
            lambda v: count(v).cast("double"),
        ),
    ]


_MINUTE_PARTIAL_AGGS = [
    part for statistic in FUNCTION_STATISTICS for part in _parts(statistic)
]


def _merge_minute_aggregates(rows: DataFrame) -> DataFrame:
    def build_merge_expr(part: Statistic) -> Column:
        return (F.max if part.aggregate is F.max else F.sum)(part.name).alias(part.name)

    return rows.groupBy(*_MINUTE_KEY).agg(*map(build_merge_expr, _MINUTE_PARTIAL_AGGS))


def _merge_period_aggregates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_PERIOD_KEY).agg(
        F.sum("period_sum").alias("period_sum"), F.sum("raised").alias("raised")
    )


_MINUTES_TABLE = PartialAggregateTable(
    "entity string, period_start timestamp, "
    + ", ".join(f"{part.name} double" for part in _MINUTE_PARTIAL_AGGS),
    DATE_PARTS,
    _merge_minute_aggregates,
)

# `raised` is a delta: 1 when a period starts firing and -1 when that firing is retracted.
_PERIODS_TABLE = PartialAggregateTable(
    "entity string, alarm string, period_start timestamp, period_sum double, raised long",
    DATE_PARTS,
    _merge_period_aggregates,
)


def track_function_minutes(
    points: DataFrame,
    output: str,
    checkpoint: str,
    allowed_lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update each function's per-minute statistics, including in-progress minutes."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        on_time_df = metrics.entity_points(
            _drop_late_points(batch_df, output, allowed_lateness), metrics.FUNCTION
        )
        _MINUTES_TABLE.add(
            _with_date_columns(
                metrics.rollup(on_time_df, MINUTE, _MINUTE_PARTIAL_AGGS)
            ),
            output,
            batch_name,
        )

    return runner.for_each_batch(points, process_batch, checkpoint, every)


def read_function_minutes(spark: SparkSession, output: str) -> DataFrame:
    """Read the per-minute statistics written by `track_function_minutes`."""

    def finalize_statistic(statistic: Statistic) -> Column:
        value_col, *count_cols = (col(part.name) for part in _parts(statistic))
        return (try_divide(value_col, *count_cols) if count_cols else value_col).alias(
            statistic.name
        )

    minutes_df = _MINUTES_TABLE.read(spark, output)
    return minutes_df.select(
        "entity", "period_start", *map(finalize_statistic, FUNCTION_STATISTICS)
    )


def track_alarms(
    points: DataFrame,
    output: str,
    checkpoint: str,
    rules: Sequence[AlarmRule] = ALARM_RULES,
    allowed_lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the sum and alarm state of each monitored period.

    A late point can complete or break an earlier run of consecutive breaches, so all periods that
    a change can affect are re-evaluated using their preceding periods. Only deltas are appended.
    """
    lookback_periods = max(rule.periods for rule in rules) - 1

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        sums_df = alarms.period_sums(
            _drop_late_points(batch_df, output, allowed_lateness), rules
        )
        neighbors_df = lookup_table(_get_neighboring_periods(sums_df, lookback_periods))
        stored_df = dated.read_for_rewrite(
            batch_df.sparkSession,
            output,
            _PERIODS_TABLE.columns,
            dated.collect_date_keys(neighbors_df),
        )
        previous_df = _merge_period_aggregates(
            stored_df.join(neighbors_df, list(_PERIOD_KEY), "left_semi")
        )
        previous_sum = col("period_sum")
        sum_delta = col("added")
        updated_df = neighbors_df.join(
            previous_df, list(_PERIOD_KEY), "left"
        ).withColumn(
            "period_sum", coalesce(previous_sum + sum_delta, previous_sum, sum_delta)
        )
        evaluated_df = alarms.with_firing(
            updated_df.filter(col("period_sum").isNotNull()), rules
        )
        raised_delta = col("firing").cast("long") - coalesce("raised", lit(0))
        changed_df = evaluated_df.filter(
            col("is_reached") & (sum_delta.isNotNull() | (raised_delta != 0))
        )
        deltas_df = changed_df.select(
            *_PERIOD_KEY, sum_delta.alias("period_sum"), raised_delta.alias("raised")
        )
        _PERIODS_TABLE.add(deltas_df, output, batch_name)

    return runner.for_each_batch(points, process_batch, checkpoint, every)


def read_firing_periods(spark: SparkSession, output: str) -> DataFrame:
    """Read the periods currently marked as firing by `track_alarms`."""
    return (
        _PERIODS_TABLE.read(spark, output)
        .filter(col("raised") > 0)
        .drop("raised", *DATE_PARTS)
    )


def _drop_late_points(
    points: DataFrame, output: str, allowed_lateness: str | None
) -> DataFrame:
    if not allowed_lateness:
        return points
    spark = points.sparkSession
    latest_partition = dated.list_partition_dates(spark, output)[-1:]
    stored_df = dated.read_for_rewrite(
        spark, output, "period_start timestamp", latest_partition
    )
    lateness_seconds = (
        expr(f"INTERVAL {allowed_lateness}").cast("interval second").cast("long")
    )
    watermark = stored_df.agg(
        unix_seconds(F.max("period_start")) - lateness_seconds
    ).first()[0]
    return (
        points if watermark is None else points.filter(unix_seconds("ts") >= watermark)
    )


def _with_date_columns(periods_df: DataFrame) -> DataFrame:
    return dated.with_utc_date(periods_df, "period_start")


def _get_neighboring_periods(sums_df: DataFrame, reach: int) -> DataFrame:
    """Return each changed period and the ``reach`` periods on either side of it.

    ``added`` is the change to the period's sum, and ``is_reached`` indicates whether a change can
    affect its alarm state.
    """
    offset = col("step")
    neighbor_start = timestamp_seconds(
        unix_seconds("period_start") + offset * alarms.PERIOD_SECONDS
    )
    exploded_df = sums_df.withColumn("step", explode(sequence(lit(-reach), lit(reach))))
    return (
        _with_date_columns(exploded_df.withColumn("period_start", neighbor_start))
        .groupBy(*_PERIOD_KEY)
        .agg(
            F.sum(when(offset == 0, col("period_sum"))).alias("added"),
            F.max(offset >= 0).alias("is_reached"),
        )
    )
