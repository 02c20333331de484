"""Outlier-robust trend detection using Sen's slope and the Mann-Kendall test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    posexplode,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
)

from airlake.functions.local_time import written_date
from airlake.operators.cleaning import concentrations, drop_null_rows
from airlake.operators.columns import with_column_no_pushdown
from airlake.operators.quantiles import MEDIAN, exact_quantile
from airlake.schemas import CITY_KEYS
from airlake.scratch import materialize

# Two-sided critical z-score at the 5% significance level.
CRITICAL_Z = 1.96

_SERIES_KEYS = [*CITY_KEYS, "parameter"]


def daily_median_levels(raw: DataFrame) -> DataFrame:
    """Return the median ``level`` per city, pollutant and local ``date``."""
    readings = drop_null_rows(concentrations(raw), *CITY_KEYS)
    with_date = drop_null_rows(
        with_column_no_pushdown(readings, "date", written_date(col("local"))), "date"
    )
    return exact_quantile(with_date, [*_SERIES_KEYS, "date"], "value", MEDIAN, "level")


def pollutant_trends(levels: DataFrame, critical_z: float = CRITICAL_Z) -> DataFrame:
    """Classify each `daily_median_levels` series as ``rising``, ``falling`` or ``unclear``.

    Series with fewer than two days are excluded. Both statistics are computed over all pairs of
    days in a series: ``slope_per_day`` is the median pairwise slope, and ``kendall_s`` is the number
    of increasing pairs minus the number of decreasing pairs. Series length is bounded by the date
    range, and the pairs are streamed into the aggregations without being materialized.
    """
    points = sort_array(collect_list(struct(unix_date("date").alias("day"), "level")))
    series = levels.groupBy(_SERIES_KEYS).agg(points.alias("points"))
    series = materialize(series.filter(size("points") > 1))

    later_point = explode(F.slice("points", col("position") + 2, size("points"))).alias(
        "later"
    )
    level_diff = col("later.level") - col("earlier.level")
    pairs = (
        series.select("*", posexplode("points").alias("position", "earlier"))
        .select(*_SERIES_KEYS, "earlier", later_point)
        .withColumn("slope", level_diff / (col("later.day") - col("earlier.day")))
    )
    slopes = exact_quantile(pairs, _SERIES_KEYS, "slope", MEDIAN, "slope_per_day")
    sign_sums = pairs.groupBy(_SERIES_KEYS).agg(
        F.sum(signum(level_diff).cast("long")).alias("kendall_s")
    )

    tie_counts = (
        series.select(*_SERIES_KEYS, inline("points"))
        .groupBy(*_SERIES_KEYS, "level")
        .count()
    )
    variances = tie_counts.groupBy(_SERIES_KEYS).agg(
        F.sum("count").alias("day_count"),
        ((_spread(F.sum("count")) - F.sum(_spread(col("count")))) / 18).alias(
            "variance"
        ),
    )
    is_significant = F.abs("kendall_s") - 1 > critical_z * sqrt("variance")
    trend = (
        when(~is_significant, "unclear")
        .when(col("kendall_s") > 0, "rising")
        .otherwise("falling")
    )
    return (
        variances.join(slopes, _SERIES_KEYS)
        .join(sign_sums, _SERIES_KEYS)
        .select(
            *_SERIES_KEYS,
            "day_count",
            "slope_per_day",
            "kendall_s",
            trend.alias("trend"),
        )
    )


def _spread(count: Column) -> Column:
    return count * (count - 1) * (2 * count + 5)
