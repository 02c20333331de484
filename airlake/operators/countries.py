"""Build the country dimension and join it to readings."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, translate, trim, when

from airlake.functions.parsing import quote_name
from airlake.functions.pollutants import is_clean
from airlake.operators.cleaning import (
    CLEAN,
    DESTINATION,
    Arrange,
    clean_readings,
    routed_readings,
)
from airlake.operators.joins import broadcast_if_small
from airlake.schemas import COUNTRY_DETAIL_COLUMNS, COUNTRY_HEADERS


def build_country_dimension(raw_countries: DataFrame) -> DataFrame:
    """Return the source country list with normalized column names."""
    return raw_countries.select(
        [
            col(quote_name(header)).alias(name)
            for header, name in COUNTRY_HEADERS.items()
        ]
    )


def with_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Left join ``countries`` on ``alpha_2_code``. Unmatched codes get nulls."""
    return df.join(broadcast_if_small(countries), "alpha_2_code", "left")


def curated_readings(
    raw: DataFrame, countries: DataFrame, arrange: Arrange | None = None
) -> DataFrame:
    """Build the curated table's rows: clean readings enriched with country details."""
    return with_country(clean_readings(raw, arrange=arrange), countries)


def routed_with_country(
    raw: DataFrame, countries: DataFrame, arrange: Arrange | None = None
) -> DataFrame:
    """Enrich `routed_readings` with country details, leaving them null for incoherent readings."""
    details = {
        name: when(col(DESTINATION) == CLEAN, col(name))
        for name in COUNTRY_DETAIL_COLUMNS
    }
    return with_country(routed_readings(raw, arrange=arrange), countries).withColumns(
        details
    )


def unmatched_countries(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Count clean readings per unmatched code and city, suggesting the normalized code if valid."""
    codes = broadcast_if_small(
        countries.select(col("alpha_2_code").alias("suggested_code"))
    )
    normalized_code = translate(
        trim("alpha_2_code"), string.ascii_lowercase, string.ascii_uppercase
    )
    return (
        raw.filter(is_clean())
        .groupBy(col("country").alias("alpha_2_code"), "city")
        .agg(count("*").alias("row_count"))
        .join(codes, col("alpha_2_code") == col("suggested_code"), "left_anti")
        .join(codes, normalized_code == col("suggested_code"), "left")
    )


def with_dimension_change(
    df: DataFrame, old_dim: DataFrame, new_dim: DataFrame
) -> DataFrame:
    """Classify how each row's country changed between two versions of the dimension.

    ``outcome`` is ``added``, ``withdrawn``, ``changed``, ``unchanged`` or, for a code in neither
    version, ``unmatched``. ``old_name`` and ``new_name`` are null if that version lacks the code.
    """
    before, after = col("before"), col("after")
    outcome = (
        when(before.isNull() & after.isNull(), "unmatched")
        .when(before.isNull(), "added")
        .when(after.isNull(), "withdrawn")
        .when(before == after, "unchanged")
        .otherwise("changed")
    )
    joined = with_country(
        with_country(df, _select_country_details(old_dim, "before")),
        _select_country_details(new_dim, "after"),
    )
    return joined.withColumns(
        {
            "old_name": before["english_short_name"],
            "new_name": after["english_short_name"],
            "outcome": outcome,
        }
    ).drop("before", "after")


def find_stale_rows(curated: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the curated rows whose country details differ from the dimension."""
    expected_details = struct(
        *[col("listed")[name].alias(name) for name in COUNTRY_DETAIL_COLUMNS]
    )
    joined = with_country(curated, _select_country_details(countries, "listed"))
    return joined.filter(struct(*COUNTRY_DETAIL_COLUMNS) != expected_details).drop(
        "listed"
    )


def _select_country_details(countries: DataFrame, alias: str) -> DataFrame:
    return countries.select(
        "alpha_2_code", struct(*COUNTRY_DETAIL_COLUMNS).alias(alias)
    )
