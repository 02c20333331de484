"""Impute PM2.5 from CO and SO2 for the hours that the views would otherwise fill with zero."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, log, when

from airlake.functions.periods import HOUR, period_number, period_start, utc_literal
from airlake.functions.pollutants import (
    MICROGRAMS,
    POLLUTANTS,
    PPM,
    PPM_FACTORS,
    pollutant_value,
)
from airlake.models.linear import LinearModel, clamp, fit_least_squares, safe_exp
from airlake.operators.cleaning import concentrations, drop_null_rows
from airlake.schemas import CITY_KEYS
from airlake.scratch import materialize

# Larger deviations from a gas's mean log level are more likely sensor faults than real pollution.
_MAX_ANOMALY = 1.5


def impute_pm25(raw: DataFrame, train_until: datetime) -> DataFrame:
    """Return a PM2.5 ``estimate`` for each city-hour with both gases from ``train_until`` onwards.

    Emission sources differ by city, but weather affects all pollutants together. The model
    therefore predicts the deviation of PM2.5 from its city mean using the deviations of the gases.
    Cities without PM2.5 history fall back to a pooled model of absolute log levels. PM2.5 readings
    at or after ``train_until`` are never used in an estimate.
    """
    is_training = (col("hour_start") < utc_literal(train_until)) & col(
        "pm25"
    ).isNotNull()
    city_means = {
        name: avg(when(is_training, col(f"{name}_level"))).over(
            Window.partitionBy(*CITY_KEYS)
        )
        for name in POLLUTANTS
    }
    anomalies = {
        f"{gas}_anomaly": clamp(col(f"{gas}_level") - city_means[gas], _MAX_ANOMALY)
        for gas in PPM_FACTORS
    }
    hourly = materialize(
        _hourly_pollutant_means(raw).withColumns(
            {"usual_level": city_means["pm25"], **anomalies}
        )
    )

    level = col("pm25_level")
    examples = hourly.filter(is_training)
    zero_model = LinearModel({})
    anomaly_model = fit_least_squares(
        examples, list(anomalies), level - col("usual_level"), zero_model
    )
    pooled_model = fit_least_squares(
        examples, [f"{gas}_level" for gas in PPM_FACTORS], level, zero_model
    )
    estimate = safe_exp(
        coalesce(col("usual_level") + anomaly_model.score(), pooled_model.score())
    )
    return hourly.filter(col("hour_start") >= utc_literal(train_until)).select(
        *CITY_KEYS, "hour_start", *PPM_FACTORS, "pm25", estimate.alias("estimate")
    )


def _hourly_pollutant_means(raw: DataFrame) -> DataFrame:
    """Compute each pollutant's mean and mean log value per city and UTC hour with both gases."""
    has_supported_unit = (col("parameter") == "pm25") | col("unit").isin(
        PPM, MICROGRAMS
    )
    hour_start = period_start(period_number(col("utc"), HOUR), HOUR)
    hourly = (
        drop_null_rows(
            concentrations(raw.filter(has_supported_unit)), *CITY_KEYS, "utc"
        )
        .groupBy(*CITY_KEYS, hour_start.alias("hour_start"))
        .agg(
            *[avg(pollutant_value(name)).alias(name) for name in POLLUTANTS],
            *[
                avg(log(pollutant_value(name))).alias(f"{name}_level")
                for name in POLLUTANTS
            ],
        )
    )
    return drop_null_rows(hourly, *[f"{gas}_level" for gas in PPM_FACTORS])
