"""Exact quantiles of groups that may be too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    element_at,
    greatest,
    lit,
    percentile_approx,
    size,
    sort_array,
)

from airlake.operators.joins import null_safe_join, lookup_table

MEDIAN = Fraction(1, 2)


def quantile_position(count: Column, quantile: Fraction) -> Column:
    """Return the quantile's 1-based rank, ``ceil(quantile * count)``, using integer arithmetic."""
    dividend = count * quantile.numerator + (quantile.denominator - 1)
    return call_function("div", dividend, lit(quantile.denominator))


def array_median(values: Column) -> Column:
    """Return the lower median of a non-empty array."""
    position = quantile_position(size(values), MEDIAN).cast("int")
    return element_at(sort_array(values), position)


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantile: Fraction,
    output_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group, with the value at `quantile_position` in ``output_col``.

    The first pass bounds the quantile using a mergeable sketch with rank error at most
    ``1 / accuracy``. The second counts the values below the lower bound and sorts only the distinct
    values within the bounds. ``df`` is scanned twice, and ``value_col`` must not contain nulls.
    """
    margin = 3 / accuracy
    probabilities = [
        max(float(quantile) - margin, 0.0),
        min(float(quantile) + margin, 1.0),
    ]
    bounds = df.groupBy(*keys).agg(
        quantile_position(F.count(value_col), quantile).alias("_position"),
        percentile_approx(value_col, probabilities, accuracy).alias("_bracket"),
    )
    lower_bound = col("_bracket")[0]
    upper_bound = col("_bracket")[1]
    candidates = (
        null_safe_join(df.select(*keys, value_col), lookup_table(bounds), keys)
        .filter(col(value_col) <= upper_bound)
        .groupBy(
            *keys, "_position", greatest(col(value_col), lower_bound).alias(output_col)
        )
        .agg(F.count("*").alias("_count"))
    )
    rank_window = Window.partitionBy(*keys).orderBy(output_col)
    return (
        candidates.withColumn("_rank", F.sum("_count").over(rank_window))
        .filter(col("_rank") >= col("_position"))
        .groupBy(*keys)
        .agg(F.min(output_col).alias(output_col))
    )
