"""City-level statistics computed from raw readings, using only finite, positive values.

A *point* is the maximum value of a pollutant for one location and local timestamp. Unlike a slot,
it exists only where the pollutant was measured.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    make_date,
    min_by,
    row_number,
    struct,
    weekday,
    when,
)

from airlake.functions.periods import HOUR, period_number, period_start
from airlake.functions.pollutants import POLLUTANTS, PPM_FACTORS, is_finite
from airlake.operators.cleaning import (
    concentrations,
    drop_null_rows,
    with_local_time_parts,
)
from airlake.operators.countries import with_country
from airlake.operators.joins import lookup_table
from airlake.operators.quantiles import MEDIAN, exact_quantile, quantile_position
from airlake.operators.slots import city_slots, slot_means
from airlake.schemas import CITY_KEYS, DATE_PARTS
from airlake.scratch import materialize

MONTH_KEYS = ("year", "month")


def points(
    raw: DataFrame,
    location_keys: Sequence[str] = CITY_KEYS,
    pollutants: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Return the maximum ``value`` per location, pollutant and valid local time, with date and hour."""
    max_values = (
        concentrations(raw, pollutants)
        .groupBy(*location_keys, "local", "parameter")
        .agg(F.max("value").alias("value"))
    )
    return with_local_time_parts(max_values)


def city_pm25(raw: DataFrame) -> DataFrame:
    """Return the PM2.5 readings with a non-null country, city and UTC timestamp."""
    return drop_null_rows(concentrations(raw, ["pm25"]), *CITY_KEYS, "utc")


def top_decile_cities(
    clean: DataFrame, quantile: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Return cities whose monthly slot means reach that month's ``quantile`` for both CO and SO2."""
    slots = city_slots(clean.filter(is_finite(col("value"))))
    means = slot_means(slots, MONTH_KEYS).select(
        "city", *MONTH_KEYS, "co_avg", col("so2_avg").alias("so_avg")
    )
    means = drop_null_rows(materialize(means), *MONTH_KEYS)
    means_by_gas = means.unpivot(list(MONTH_KEYS), ["co_avg", "so_avg"], "gas", "mean")
    thresholds = (
        exact_quantile(means_by_gas, [*MONTH_KEYS, "gas"], "mean", quantile, "cut")
        .groupBy(*MONTH_KEYS)
        .agg(
            F.max(when(col("gas") == "co_avg", col("cut"))).alias("co_p90"),
            F.max(when(col("gas") == "so_avg", col("cut"))).alias("so_p90"),
        )
    )
    return (
        means.join(lookup_table(thresholds), list(MONTH_KEYS))
        .filter((col("co_avg") >= col("co_p90")) & (col("so_avg") >= col("so_p90")))
        .select(*means.columns, "co_p90", "so_p90")
    )


def daily_gas_modes(raw: DataFrame) -> DataFrame:
    """Compute the mean, lower median and smallest mode of each gas's points per city and local day.

    The sort is bounded: a window partition covers one day, with at most one point per second and
    UTC offset.
    """
    keys = ("city", *DATE_PARTS, "parameter")
    value_window = Window.partitionBy(*keys).orderBy("value")
    full_day_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_value_window = value_window.rangeBetween(Window.currentRow, Window.currentRow)
    median_position = quantile_position(count("*").over(full_day_window), MEDIAN)
    return (
        points(raw, ["city"], list(PPM_FACTORS))
        .withColumns(
            {
                "is_median": row_number().over(value_window) == median_position,
                "frequency": count("*").over(same_value_window),
            }
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("point_count"),
            avg("value").alias("mean_ppm"),
            F.max(when(col("is_median"), col("value"))).alias("median_ppm"),
            min_by("value", struct(-col("frequency"), "value")).alias("mode_ppm"),
        )
    )


def diurnal_profile(raw: DataFrame) -> DataFrame:
    """Average each pollutant per city and local hour, separately for weekdays and weekends."""
    is_weekend = weekday(make_date(*DATE_PARTS)) >= 5
    return (
        points(raw)
        .groupBy(*CITY_KEYS, "parameter", is_weekend.alias("is_weekend"), "hour")
        .agg(count("*").alias("point_count"), avg("value").alias("mean_value"))
    )


def rolling_means(raw: DataFrame) -> DataFrame:
    """Compute each city's hourly PM2.5 and its 24-hour rolling mean, ignoring hours with no data.

    The window runs over hourly means, so skew in the number of readings per city does not affect it.
    """
    rolling_window = Window.partitionBy(*CITY_KEYS).orderBy("hour").rangeBetween(-23, 0)
    hour = period_number(col("utc"), HOUR).alias("hour")
    hourly_means = (
        city_pm25(raw).groupBy(*CITY_KEYS, hour).agg(avg("value").alias("pm25"))
    )
    return hourly_means.select(
        *CITY_KEYS,
        period_start(col("hour"), HOUR).alias("hour_start"),
        "pm25",
        avg("pm25").over(rolling_window).alias("pm25_24h"),
        count("*").over(rolling_window).alias("hour_count"),
    )


def geography_rollup(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up each pollutant's monthly count, mean and maximum to city, country and world level."""
    group_keys = (*MONTH_KEYS, "parameter")
    city_totals = (
        with_local_time_parts(concentrations(raw))
        .groupBy(col("country").alias("alpha_2_code"), "city", *group_keys)
        .agg(
            count("*").alias("count"),
            F.sum("value").alias("sum"),
            F.max("value").alias("max"),
        )
    )
    enriched = with_country(city_totals, countries).withColumnRenamed(
        "english_short_name", "country"
    )
    scope = (
        when(grouping("country") == 1, "world")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        enriched.groupingSets(
            [(*CITY_KEYS, *group_keys), ("country", *group_keys), group_keys],
            *CITY_KEYS,
            *group_keys,
        )
        .agg(
            scope.alias("scope"),
            F.sum("count").alias("reading_count"),
            (F.sum("sum") / F.sum("count")).alias("mean_value"),
            F.max("max").alias("max_value"),
        )
        .select(
            "scope", *CITY_KEYS, *group_keys, "reading_count", "mean_value", "max_value"
        )
    )
