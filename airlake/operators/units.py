"""Unit conversion for gases beyond CO and SO2, using a manually maintained factor list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, lit, when

from airlake.functions.parsing import parse_number
from airlake.functions.pollutants import MICROGRAMS, PPM, is_valid_concentration
from airlake.operators.joins import broadcast_if_small

# Molar volume of a gas, in cubic metres per mole, at 25 °C and one atmosphere.
MOLAR_VOLUME = 0.02445


def get_valid_factors(raw_factors: DataFrame) -> DataFrame:
    """Return one ppm-per-µg/m³ ``factor`` per ``parameter``.

    The input has whitespace-padded string columns ``(gas, ug_m3, ppm)``. Rows without two finite
    positive numbers are ignored. If a gas has multiple factors, the largest is used.
    """
    valid_factors = _parse_factors(raw_factors).filter(col("factor").isNotNull())
    return valid_factors.groupBy("parameter").agg(F.max("factor").alias("factor"))


def convert_units(raw: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``std_value`` and ``std_unit``: in ppm if ``converted`` is true, otherwise unchanged."""
    is_convertible = col("unit").eqNullSafe(MICROGRAMS) & col("factor").isNotNull()
    value = col("value")
    return (
        raw.join(broadcast_if_small(factors), "parameter", "left")
        .withColumns(
            {
                "std_value": when(is_convertible, value * col("factor")).otherwise(
                    value
                ),
                "std_unit": when(is_convertible, PPM).otherwise(col("unit")),
                "converted": is_convertible,
            }
        )
        .select(*raw.columns, "std_value", "std_unit", "converted")
    )


def audit_factors(
    raw: DataFrame, raw_factors: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Validate each factor against the gas's molecular weight and count the affected readings.

    The ``verdict`` is ``unusable``, ``unverified`` (no molecular weight), ``inconsistent`` or ``ok``.
    The relative ``tolerance`` allows for factors based on a different reference temperature.
    """
    factor = col("factor")
    expected = col("expected_factor")
    verdict = (
        when(factor.isNull(), "unusable")
        .when(expected.isNull(), "unverified")
        .when(F.abs(factor - expected) > tolerance * expected, "inconsistent")
        .otherwise("ok")
    )
    reading_counts = raw.filter(col("unit") == MICROGRAMS).groupBy("parameter").count()
    return (
        _parse_factors(raw_factors)
        .distinct()
        .join(reading_counts, "parameter", "left")
        .select(
            "parameter",
            factor,
            expected,
            verdict.alias("verdict"),
            coalesce("count", lit(0)).alias("reading_count"),
        )
    )


def _parse_factors(raw_factors: DataFrame) -> DataFrame:
    def trim_column(name: str) -> Column:
        return btrim(name, lit(" \t"))

    def parse_positive(name: str) -> Column:
        number = parse_number(trim_column(name))
        return when(is_valid_concentration(number), number)

    return raw_factors.select(
        trim_column("gas").alias("parameter"),
        (parse_positive("ppm") / parse_positive("ug_m3")).alias("factor"),
        (MOLAR_VOLUME / parse_positive("molecular_weight")).alias("expected_factor"),
    )
