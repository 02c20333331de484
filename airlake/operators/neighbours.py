"""Exact k-nearest-neighbour search over station positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from airlake.functions import geo
from airlake.operators.joins import lookup_table
from airlake.scratch import materialize

_POSITION_COLUMNS = ("latitude", "longitude", "point")

# Each grid level divides the cell size by four: 25 km down to 6 mm.
_GRID_STEP = 4
_FINEST_GRID = 11

# Distances are rounded to the millimetre, so the search radius is padded to include ties.
_TIE_TOLERANCE_METRES = 0.002


def distinct_positions(raw: DataFrame) -> DataFrame:
    """Return distinct valid ``latitude`` and ``longitude`` pairs with their Cartesian ``point``."""
    positions = (
        raw.filter(geo.is_valid_position()).select("latitude", "longitude").distinct()
    )
    return positions.withColumn(
        "point", geo.to_cartesian(col("latitude"), col("longitude"))
    )


def explode_nearby_cells(
    df: DataFrame,
    box_min: Column,
    box_max: Column,
    reach: Column | float,
    cell_size: Column | float,
) -> DataFrame:
    """Explode each row into one row per grid ``cell`` within ``reach`` of its bounding box."""
    for axis in geo.AXES:
        cell_range = sequence(
            floor((box_min[axis] - reach) / cell_size),
            floor((box_max[axis] + reach) / cell_size),
        )
        df = df.withColumn(axis, explode(cell_range))
    return df.withColumn("cell", geo.xyz_struct(col)).drop(*geo.AXES)


def find_nearest_neighbours(
    raw: DataFrame, k: int = 3, within_km: float = 25
) -> DataFrame:
    """Return each position's ``k`` nearest neighbours within ``within_km``, ranked from 1.

    Distances are compared to the millimetre, with ties broken by ascending coordinates.

    A single grid sized to ``within_km`` would effectively cross join all positions in a dense city.
    Instead, each position gets its own search radius (``reach``), an upper bound on the distance to
    its k-th neighbour, and searches the grid level whose cell size matches that radius.
    """
    max_radius = geo.arc_to_chord(within_km * 1000) + _TIE_TOLERANCE_METRES
    positions = materialize(
        _with_search_radius(materialize(distinct_positions(raw)), k, max_radius)
    )
    position = struct(*_POSITION_COLUMNS)
    distance_window = Window.partitionBy("latitude", "longitude").orderBy(
        F.round("distance_km", 6), "other.latitude", "other.longitude"
    )
    return (
        _join_within_radius(positions, max_radius)
        .filter(position != col("other"))
        .withColumn("distance_km", geo.great_circle_km(position, col("other")))
        .filter(col("distance_km") <= within_km)
        .select(
            "latitude",
            "longitude",
            row_number().over(distance_window).alias("neighbour_no"),
            col("other.latitude").alias("neighbour_latitude"),
            col("other.longitude").alias("neighbour_longitude"),
            "distance_km",
        )
        .filter(col("neighbour_no") <= k)
    )


def _join_within_radius(positions: DataFrame, max_radius: float) -> DataFrame:
    """Join each position to every ``other`` within its search radius, including itself."""
    point, radius = col("point"), col("reach")
    cell_size = max_radius / F.pow(lit(_GRID_STEP), "grid")
    grid_level = floor(log(float(_GRID_STEP), max_radius / (2 * radius)))
    queries = positions.withColumn(
        "grid", greatest(least(grid_level, lit(_FINEST_GRID)), lit(0))
    )

    # Index each position only at the grid levels that are queried within its coarsest cell.
    queried_cells = explode_nearby_cells(
        queries, point, point, radius, max_radius
    ).select("cell", "grid")
    candidates = (
        positions.withColumn("cell", geo.grid_cell(point, max_radius))
        .join(lookup_table(queried_cells.distinct()), "cell")
        .select(
            "grid",
            xxhash64(geo.grid_cell(point, cell_size)),
            struct(*_POSITION_COLUMNS),
        )
        .toDF("grid", "cell", "other")
    )
    return (
        explode_nearby_cells(queries, point, point, radius, cell_size)
        .withColumn("cell", xxhash64("cell"))
        .join(candidates, ["cell", "grid"])
        .filter(geo.chord_distance(point, col("other.point")) <= radius)
    )


def _with_search_radius(positions: DataFrame, k: int, max_radius: float) -> DataFrame:
    """Add an upper bound on the chord distance to the k-th neighbour, capped at ``max_radius``.

    Any ``k`` other positions give a valid bound; those adjacent in Z-order give a tight one.
    """
    z_indexed = positions.withColumn(
        "z", geo.z_order(col("latitude"), col("longitude"))
    )
    partitioned = z_indexed.repartitionByRange("z").withColumn(
        "stretch", spark_partition_id()
    )
    z_window = Window.partitionBy("stretch").orderBy("z", "latitude", "longitude")
    adjacent_cols = {
        f"beside_{index}": lead("point", offset).over(z_window)
        for index, offset in enumerate(offset for offset in range(-k, k + 1) if offset)
    }
    distances = [
        least(geo.chord_distance(col("point"), col(name)), lit(max_radius))
        for name in adjacent_cols
    ]
    radius = least(
        sort_array(array(*distances))[k - 1] + _TIE_TOLERANCE_METRES, lit(max_radius)
    )
    return partitioned.withColumns(adjacent_cols).select(
        *positions.columns, radius.alias("reach")
    )
