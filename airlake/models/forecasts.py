"""PM2.5 forecasts per city: hourly concentration and next-day exceedance probability.

Each model is shared by all cities. It uses mean log values, which are robust to isolated spikes,
and is trained only on data before ``train_until``. Readings are first aggregated to one row per
city and hour or day, so window partition sizes are bounded by the time range.
"""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    exp,
    first,
    lit,
    log,
    make_dt_interval,
    pmod,
    struct,
)

from airlake.functions.periods import (
    DAY,
    HOUR,
    period_number,
    period_start,
    utc_literal,
)
from airlake.functions.pollutants import MEDIUM
from airlake.models.linear import LinearModel, fit_least_squares, fit_log_odds, safe_exp
from airlake.operators.city_stats import city_pm25
from airlake.schemas import CITY_KEYS
from airlake.scratch import materialize

_TRAILING_HOURS = (3, 24, 72)
_SEASONAL_WINDOW_HOURS = 28 * 24

# Time constant of the exponential decay, going back from midnight, used to weight `closing_level`.
_END_OF_DAY_HOURS = 4


def forecast_hourly(
    raw: DataFrame, train_until: datetime, lead_hours: int = 6
) -> DataFrame:
    """Forecast hourly means using only the data available ``lead_hours`` earlier.

    Returns the ``actual`` mean, the lagged mean as ``baseline``, and the ``predicted`` mean for
    every hour whose baseline is at or after ``train_until``. The model learns how fast a city
    reverts to its recent means, and adds the city's seasonal effect for the target hour of day.
    """
    city_window = Window.partitionBy(*CITY_KEYS).orderBy("hour")
    rolling_means = {
        f"level_{hours}h": avg("level").over(city_window.rangeBetween(1 - hours, 0))
        for hours in _TRAILING_HOURS
    }
    rolling_means["usual_level"] = avg("level").over(city_window)
    hour_of_day_window = Window.partitionBy(*CITY_KEYS, pmod("hour", lit(24))).orderBy(
        "hour"
    )
    seasonal_window = hour_of_day_window.rangeBetween(
        -_SEASONAL_WINDOW_HOURS - lead_hours, -lead_hours
    )
    # Adding 1 to the denominator shrinks the effect towards zero when few days are available.
    seasonal_effect = F.sum(col("level") - col("level_24h")).over(seasonal_window) / (
        count("*").over(seasonal_window) + 1
    )
    hourly = (
        _city_period_means(raw, period_number(col("utc"), HOUR).alias("hour"))
        .withColumns(rolling_means)
        .withColumn("habit", coalesce(seasonal_effect, lit(0.0)))
    )
    lagged_features = ["level", *rolling_means, "habit"]
    examples = materialize(
        _join_lagged(hourly, "hour", lead_hours, lagged_features).select(
            *CITY_KEYS,
            period_start(col("hour"), HOUR).alias("hour_start"),
            col("pm25").alias("actual"),
            col("level").alias("label"),
            col("habit").alias("coming_habit"),
            "earlier.*",
        )
    )
    cutoff = utc_literal(train_until)
    model = fit_least_squares(
        examples.filter(col("hour_start") < cutoff),
        [*lagged_features, "coming_habit"],
        col("label"),
        default=LinearModel({"level": 0.5, "level_24h": 0.5}),
    )
    forecast_start = cutoff + make_dt_interval(hours=lit(lead_hours))
    return examples.filter(col("hour_start") >= forecast_start).select(
        *CITY_KEYS,
        "hour_start",
        "actual",
        col("pm25").alias("baseline"),
        safe_exp(model.score()).alias("predicted"),
    )


def predict_exceedance(
    raw: DataFrame, train_until: date, threshold: float = MEDIUM.pm25
) -> DataFrame:
    """Predict the ``probability`` that a UTC day's mean exceeds ``threshold``, one day ahead.

    Returns one row per city for each day from ``train_until`` onwards that follows a day with
    readings. The ``exceeded`` column holds the observed outcome.
    """
    hour_of_day = pmod(period_number(col("utc"), HOUR), lit(24))
    weight = exp(hour_of_day / _END_OF_DAY_HOURS)
    daily = _city_period_means(
        raw,
        period_number(col("utc"), DAY).alias("day"),
        (F.sum(log("value") * weight) / F.sum(weight)).alias("closing_level"),
    ).withColumn(
        "usual_level", avg("level").over(Window.partitionBy(*CITY_KEYS).orderBy("day"))
    )
    features = ["level", "closing_level", "usual_level"]
    examples = materialize(
        _join_lagged(daily, "day", 1, features).select(
            *CITY_KEYS,
            date_from_unix_date(col("day").cast("int")).alias("utc_date"),
            (col("pm25") > threshold).alias("exceeded"),
            "earlier.*",
        )
    )
    model = fit_log_odds(
        examples.filter(col("utc_date") < train_until),
        features,
        col("exceeded"),
        default=LinearModel({"level": 2.0}, -2.0 * math.log(threshold)),
    )
    return examples.filter(col("utc_date") >= train_until).select(
        *CITY_KEYS,
        "utc_date",
        col("pm25").alias("previous_pm25"),
        "exceeded",
        (1 / (1 + safe_exp(-model.score()))).alias("probability"),
    )


def _city_period_means(
    raw: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    level = avg(log("value")).alias("level")
    return (
        city_pm25(raw)
        .groupBy(*CITY_KEYS, period)
        .agg(avg("value").alias("pm25"), level, *extra_aggs)
    )


def _join_lagged(
    df: DataFrame, period_col: str, lag: int, columns: list[str]
) -> DataFrame:
    """Add the city's values from exactly ``lag`` periods ago as ``earlier``; drop unmatched rows."""
    lag_window = (
        Window.partitionBy(*CITY_KEYS).orderBy(period_col).rangeBetween(-lag, -lag)
    )
    lagged = first(struct("pm25", *columns)).over(lag_window)
    return df.withColumn("earlier", lagged).filter(col("earlier").isNotNull())
