"""Tracked pollutants, unit conversions and air quality index levels.

Rules shared with the catalog views are defined once in Spark SQL and wrapped as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, inline, isnan, when

# Pollutants included in the curated table, spelt exactly as in the source data.
POLLUTANTS = ("pm25", "co", "so2")

# The only spelling that is converted: micro sign U+00B5 and superscript three U+00B3.
MICROGRAMS = "µg/m³"
PPM = "ppm"

# Conversion factors from µg/m³ to ppm, at 25 °C and one atmosphere.
PPM_FACTORS = {"co": 0.000873, "so2": 0.000382}


@dataclass(frozen=True)
class IndexLevel:
    """An air quality index level, exceeded when any pollutant is strictly above its threshold."""

    index: int
    status: str
    pm25: float
    co: float
    so2: float


# Air quality index thresholds in ascending order: PM2.5 in µg/m³, gases in ppm.
LOW = IndexLevel(1, "LOW", pm25=15, co=4, so2=0.02)
MEDIUM = IndexLevel(2, "MEDIUM", pm25=30, co=6, so2=0.06)
HIGH = IndexLevel(3, "HIGH", pm25=55, co=8, so2=0.12)
INDEX_LEVELS = (LOW, MEDIUM, HIGH)

# Convert gases in µg/m³ to ppm, leaving other values as is. Reads `parameter`, `unit` and `value`.
NORMALIZED_VALUE = "value * CASE {} ELSE 1D END".format(
    " ".join(
        f"WHEN parameter = '{gas}' AND unit = '{MICROGRAMS}' THEN {factor}D"
        for gas, factor in PPM_FACTORS.items()
    )
)

# Aggregates that pivot long-format readings to one column per pollutant, 0 if not measured.
ZERO_FILLED_MAXIMA = tuple(
    f"coalesce(max({NORMALIZED_VALUE}) FILTER (WHERE parameter = '{name}'), 0D) AS {name}"
    for name in (*PPM_FACTORS, "pm25")
)

# The highest level exceeded by `pm25`, `co` or `so2`, or 0. Nulls never exceed a threshold.
HIGHEST_LEVEL = "CASE {} ELSE 0 END".format(
    " ".join(
        f"WHEN pm25 > {level.pm25}D OR co > {level.co}D OR so2 > {level.so2}D THEN {level.index}"
        for level in reversed(INDEX_LEVELS)
    )
)

# The levels as an array of (status, index) structs, in ascending order.
LEVEL_LABELS = "array({})".format(
    ", ".join(
        f"named_struct('status', '{level.status}', 'index', {level.index})"
        for level in INDEX_LEVELS
    )
)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def is_valid_concentration(value: Column) -> Column:
    """Check that a value is positive and finite."""
    return (value > 0) & (value < float("inf"))


def is_clean(pollutants: Sequence[str] = POLLUTANTS) -> Column:
    """Match positive readings of tracked pollutants. NaN counts as positive."""
    # Parquet statistics exclude NaN, so pushing down `value > 0` alone could skip NaN row groups.
    return ((col("value") > 0) | isnan("value")) & col("parameter").isin(*pollutants)


def is_incoherent(pollutants: Sequence[str] = POLLUTANTS) -> Column:
    """Match non-positive readings of untracked pollutants. Not the complement of `is_clean`."""
    return (col("value") <= 0) & ~col("parameter").isin(*pollutants)


def standard_value() -> Column:
    """Return a reading's value, with CO and SO2 in µg/m³ converted to ppm."""
    return expr(NORMALIZED_VALUE)


def pollutant_value(pollutant: str, value_col: str = "value") -> Column:
    """Return ``value_col`` for readings of the given pollutant, otherwise null."""
    return when(col("parameter") == pollutant, col(value_col))


def highest_level() -> Column:
    """Return the highest index level exceeded by ``pm25``, ``co`` or ``so2``, or 0 if none."""
    return expr(HIGHEST_LEVEL)


def level_status(level: Column) -> Column:
    """Return the status label of an index level, or null for level 0."""
    return get(expr(LEVEL_LABELS), level - 1)["status"]


def explode_levels(level: Column) -> Column:
    """Generate a ``status`` and ``index`` row for this level and each one below it."""
    return inline(F.slice(expr(LEVEL_LABELS), 1, level))
