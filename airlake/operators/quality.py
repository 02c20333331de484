"""Data quality checks on raw readings: validation, local time consistency and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, when

from airlake.functions import local_time
from airlake.functions.periods import utc_date
from airlake.functions.pollutants import POLLUTANTS, is_clean, is_finite, is_incoherent

OK = "ok"


def with_validation_result(raw: DataFrame) -> DataFrame:
    """Add each reading's load ``destination`` and its first failed check as ``reason``.

    ``destination`` is ``clean``, ``incoherent`` or ``lost``. Every reading whose ``reason`` is
    ``ok`` is clean, but a clean reading may still be infinite, NaN or missing a valid local time.
    """
    value = col("value")
    parameter = col("parameter")
    destination = (
        when(is_clean(), "clean").when(is_incoherent(), "incoherent").otherwise("lost")
    )
    reason = (
        when(parameter.isNull(), "no_parameter")
        .when(value.isNull(), "no_value")
        .when(~is_finite(value), "not_finite")
        .when(value <= 0, "non_positive")
        .when(~parameter.isin(*POLLUTANTS), "other_pollutant")
        .when(local_time.written_date(col("local")).isNull(), "bad_local")
        .otherwise(OK)
    )
    return raw.withColumns({"destination": destination, "reason": reason})


def loss_report(raw: DataFrame) -> DataFrame:
    """Count the clean, incoherent and lost readings in each source file."""
    counts = [
        count_if(col("destination") == destination).alias(f"{destination}_rows")
        for destination in ("clean", "incoherent", "lost")
    ]
    return (
        with_validation_result(raw)
        .groupBy("file_key")
        .agg(count("*").alias("row_count"), *counts)
    )


def local_time_audit(raw: DataFrame) -> DataFrame:
    """Count local vs. UTC date differences and timestamp mismatches per country and UTC offset."""
    local_str = col("local")
    parsed = (
        raw.groupBy("country", "local", "utc")
        .count()
        .withColumns(
            {
                "offset_minutes": local_time.offset_minutes(local_str),
                "date": local_time.written_date(local_str),
                "instant": local_time.instant(local_str),
            }
        )
    )
    return parsed.groupBy("country", "offset_minutes").agg(
        F.sum("count").alias("row_count"),
        _sum_counts_where(col("date") != utc_date(col("instant"))).alias(
            "other_date_rows"
        ),
        _sum_counts_where(col("instant") != col("utc")).alias("mismatch_rows"),
    )


def delivery_lateness(raw: DataFrame, due_after_days: int = 1) -> DataFrame:
    """Count readings that arrived after their due date, per country and UTC date."""
    delay_days = datediff(utc_date(col("arrived_at")), "utc_date")
    return (
        raw.filter(col("utc").isNotNull())
        .withColumn("utc_date", utc_date(col("utc")))
        .groupBy("country", "utc_date")
        .agg(
            count("*").alias("row_count"),
            count_if(delay_days > due_after_days).alias("late_rows"),
            count_distinct("file_key").alias("file_count"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
