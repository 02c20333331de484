"""Pollution on a regular map grid, interpolated from the stations nearby."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    avg,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    struct,
)

from airlake.functions import geo
from airlake.functions.periods import utc_date
from airlake.operators.cleaning import concentrations, drop_null_rows
from airlake.operators.columns import with_column_no_pushdown


def pm25_map(
    raw: DataFrame, cells_per_degree: int = 10, within_km: float = 25
) -> DataFrame:
    """Daily ``pm25`` for each cell whose centre has a measuring position within ``within_km``.

    Each position's daily mean is weighted by the inverse square of its distance, taken as at least
    one kilometre. A mean is handed to the cells in its reach, so nothing is joined and the sums of
    a crowded cell are combined before the shuffle.
    """
    sources = (
        drop_null_rows(concentrations(raw, ["pm25"]), "utc")
        .filter(geo.is_valid_position())
        .groupBy(utc_date(col("utc")).alias("utc_date"), "latitude", "longitude")
        .agg(avg("value").alias("value"))
    )
    centre = struct(
        ((col("cell_y") + 0.5) / cells_per_degree).alias("latitude"),
        ((col("cell_x") + 0.5) / cells_per_degree).alias("longitude"),
    )
    distance = geo.great_circle_km(struct("latitude", "longitude"), centre)
    weight = F.pow(greatest("distance", lit(1.0)), -2)
    cells = _explode_nearby_cells(sources, cells_per_degree, within_km)
    return (
        with_column_no_pushdown(cells, "distance", distance)
        .filter(col("distance") <= within_km)
        .groupBy("utc_date", "cell_y", "cell_x")
        .agg(
            count("*").alias("source_count"),
            (F.sum(weight * col("value")) / F.sum(weight)).alias("pm25"),
        )
    )


def _explode_nearby_cells(
    sources: DataFrame, cells_per_degree: int, within_km: float
) -> DataFrame:
    """Repeat each row for the cells around it, across the poles and the date line too."""
    angle = within_km * 1000 / geo.EARTH_RADIUS_M
    rows = 180 * cells_per_degree
    columns = 360 * cells_per_degree
    latitude = col("latitude")
    longitude = col("longitude")

    south, north = (
        floor((latitude + side * math.degrees(angle)) * cells_per_degree).cast("int")
        for side in (-1, 1)
    )
    span = sequence(greatest(south, lit(-rows // 2)), least(north, lit(rows // 2 - 1)))
    in_rows = sources.withColumn("cell_y", explode(span))

    # The spherical law of cosines tells how far the circle reaches along a row.
    own = radians(latitude)
    other = radians((col("cell_y") + 0.5) / cells_per_degree)
    cosine = (math.cos(angle) - sin(own) * sin(other)) / (cos(own) * cos(other))
    reach = degrees(acos(greatest(least(cosine, lit(1.0)), lit(-1.0))))
    west, east = (
        floor((longitude + side * reach) * cells_per_degree).cast("int")
        for side in (-1, 1)
    )
    in_cells = in_rows.withColumn(
        "cell_x", explode(sequence(west, least(east, west + (columns - 1))))
    )
    wrapped = pmod(col("cell_x") + columns // 2, lit(columns)) - columns // 2
    return in_cells.withColumn("cell_x", wrapped)
