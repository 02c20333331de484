"""Pivot readings into slots: one wide row per place and time, with each pollutant's maximum.

Readings with the same place and time aggregate into one slot, so duplicates have no effect.
Pollutants missing from a slot are zero-filled, which biases all slot-based means downwards.
See `airlake.operators.city_stats` for statistics without zero-filling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, rank

from airlake.functions.pollutants import POLLUTANTS, ZERO_FILLED_MAXIMA
from airlake.schemas import DATE_PARTS

CITY_SLOT_KEYS = ("city", "local_time", *DATE_PARTS)
LOCAL_HOUR_KEYS = (*DATE_PARTS, "hour")

# For clean or curated rows, whose date is non-null if and only if the local time is well-formed.
INSTANT_EXPR = "CASE WHEN year IS NOT NULL THEN try_cast(local_time AS TIMESTAMP) END"
LOCAL_HOUR_EXPR = (
    "CASE WHEN year IS NOT NULL THEN try_cast(substr(local_time, 12, 2) AS INT) END"
)

# Inclusive rank cutoffs for the daily and hourly rankings.
DAILY_TOP_N = 5
HOURLY_TOP_N = 10


def city_slots(clean: DataFrame) -> DataFrame:
    """Aggregate readings into one slot per city and local time string."""
    return clean.groupBy(*CITY_SLOT_KEYS).agg(*map(expr, ZERO_FILLED_MAXIMA))


def merge_city_slots(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``stored`` slots, keeping each pollutant's maximum. Idempotent."""
    maxima = [F.max(name).alias(name) for name in updates.columns if name in POLLUTANTS]
    return stored.unionByName(updates).groupBy(*CITY_SLOT_KEYS).agg(*maxima)


def instant_slots(clean: DataFrame, place_col: str = "city") -> DataFrame:
    """Return one slot per place, local date and instant, labelled with its earliest local hour.

    Where a place spans time zones, readings taken at the same instant share a slot.
    """
    return clean.groupBy(
        place_col, *DATE_PARTS, expr(INSTANT_EXPR).alias("instant")
    ).agg(F.min(expr(LOCAL_HOUR_EXPR)).alias("hour"), *map(expr, ZERO_FILLED_MAXIMA))


def slot_means(slots: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Compute the slot count and the mean of each pollutant per city and period."""
    return slots.groupBy("city", *period_cols).agg(
        count("*").alias("slot_count"),
        avg("co").alias("co_avg"),
        avg("so2").alias("so2_avg"),
        avg("pm25").alias("pm25_avg"),
    )


def hourly_means(clean: DataFrame) -> DataFrame:
    """Compute `slot_means` per local hour, so cities in different time zones can be compared."""
    return slot_means(
        instant_slots(clean).filter(col("hour").isNotNull()), LOCAL_HOUR_KEYS
    )


def rank_cities(means: DataFrame, period_cols: Sequence[str], top_n: int) -> DataFrame:
    """Return the ``top_n`` cities per period by mean PM2.5. Ties are kept and share ``pm25_rank``.

    The rank filter lets Spark apply a top-N limit in each partition before the shuffle, so no
    single task has to process all of a period's cities.
    """
    rank_window = Window.partitionBy(*period_cols).orderBy(desc("pm25_avg"))
    ranked = means.select(
        "city", *period_cols, "pm25_avg", rank().over(rank_window).alias("pm25_rank")
    )
    return ranked.filter(col("pm25_rank") <= top_n)
