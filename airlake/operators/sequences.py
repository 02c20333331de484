"""Runs and gaps in time series (gaps and islands).

A raw time series can be arbitrarily large, so it is never sorted as a whole. It is split into time
chunks that are sorted independently, and only the rows at chunk boundaries are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from airlake.functions.periods import DAY, period_number


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], period: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive periods, with its ``first`` and ``length``.

    ``df`` must have one row per key and period, so the number of periods bounds each window's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(period))
    return (
        df.withColumn("_run", period - row_number)
        .groupBy(*keys, "_run")
        .agg(F.min(period).alias("first"), count("*").alias("length"), *aggregates)
        .drop("_run")
    )


def run_length_encode_gaps(
    points: DataFrame, keys: Sequence[str], time_col: str, chunk_seconds: int = DAY
) -> DataFrame:
    """Run-length encode the gaps between consecutive timestamps in each series.

    A run has ``length`` gaps of ``step`` microseconds, starting at ``first``. An evenly spaced
    series yields two runs per chunk. ``points`` must have one row per key and timestamp.
    """
    window = _chunk_window(keys, time_col)
    ts_micros = unix_micros(time_col)
    step = col("step")
    time_to_next = lead(ts_micros).over(window) - ts_micros
    chunks = _with_time_chunks(
        points.select(*keys, time_col), keys, time_col, chunk_seconds
    ).repartition("_spread")
    gaps = chunks.withColumns(
        {"_before": ts_micros - lag(ts_micros).over(window), "step": time_to_next}
    )
    change_points = gaps.filter(~step.eqNullSafe(col("_before")))
    chunk_runs = change_points.select(
        *keys, time_col, step, call_function("div", time_to_next, step)
    )

    chunk_bounds = chunks.groupBy("_spread", *keys, "_chunk").agg(
        F.min(ts_micros).alias("opens"), F.max(time_col).alias(time_col)
    )
    next_chunk_start = lead("opens").over(Window.partitionBy(*keys).orderBy("_chunk"))
    boundary_gaps = chunk_bounds.select(
        *keys, time_col, next_chunk_start - ts_micros, lit(1)
    )
    return (
        chunk_runs.union(boundary_gaps)
        .toDF(*keys, "first", "step", "length")
        .filter(step.isNotNull())
    )


def explode_gap_runs(gap_runs: DataFrame) -> DataFrame:
    """Explode `run_length_encode_gaps` runs into one row per gap, from ``earlier`` to ``later``."""
    start = unix_micros("first") + col("_gap") * col("step")
    bounds = {"earlier": start, "later": start + col("step")}
    return (
        gap_runs.withColumn("_gap", explode(sequence(lit(0), col("length") - 1)))
        .withColumns(
            {name: timestamp_micros(micros) for name, micros in bounds.items()}
        )
        .drop("first", "step", "length", "_gap")
    )


def find_equal_value_runs(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    min_length: int,
    chunk_seconds: int = DAY,
) -> DataFrame:
    """Find maximal runs of at least ``min_length`` equal values.

    Each run has ``first``, ``last`` and ``length`` columns. ``points`` must have one row per key
    and timestamp, and no nulls in ``value_col``.
    """
    value = col(value_col)
    prev_value = col("_before")
    next_value = col("_after")
    window = _chunk_window(keys, time_col)
    is_run_candidate = (
        prev_value.isNull() | next_value.isNull() | value.isin(prev_value, next_value)
    )
    partial_runs = (
        _with_time_chunks(points, keys, time_col, chunk_seconds)
        .withColumns(
            {
                "_before": lag(value_col).over(window),
                "_after": lead(value_col).over(window),
            }
        )
        .filter(is_run_candidate | lit(min_length < 2))
        .withColumn(
            "_piece",
            count_if(~value.eqNullSafe(prev_value)).over(_cumulative_window(window)),
        )
        .groupBy("_spread", *keys, "_chunk", "_piece", value_col)
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            count("*").alias("length"),
            F.max(prev_value.isNull()).alias("_opens"),
            F.max(next_value.isNull()).alias("_closes"),
        )
    )
    # Boundary runs share one window partition per series for merging; interior runs stay per chunk.
    is_boundary = col("_opens") | col("_closes")
    merge_window = Window.partitionBy(*keys, when(~is_boundary, col("_chunk"))).orderBy(
        "first"
    )
    continues_run = col("_opens") & value.eqNullSafe(lag(value_col).over(merge_window))
    return (
        partial_runs.filter(is_boundary | (col("length") >= min_length))
        .withColumn(
            "_run",
            F.max(when(~continues_run, col("first"))).over(
                _cumulative_window(merge_window)
            ),
        )
        .groupBy(*keys, col("_run").alias("first"), value_col)
        .agg(F.max("last").alias("last"), F.sum("length").alias("length"))
        .filter(col("length") >= min_length)
    )


def _with_time_chunks(
    points: DataFrame, keys: Sequence[str], time_col: str, chunk_seconds: int
) -> DataFrame:
    chunks = points.withColumn("_chunk", period_number(col(time_col), chunk_seconds))
    return chunks.withColumn("_spread", xxhash64(*keys, "_chunk"))


def _chunk_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    # Sorting on the hash first avoids most comparisons of the keys, which may be long strings.
    return Window.partitionBy("_spread", *keys, "_chunk").orderBy(time_col)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
