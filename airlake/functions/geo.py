"""Geospatial functions using a spherical Earth model.

Spatial searches use Earth-centred Cartesian coordinates ``(x, y, z)`` in metres, which avoids
special cases at the antimeridian and the poles. Chord (straight-line) distance increases with
great-circle distance, so either can be compared with a threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range and not the placeholder (0, 0)."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def xyz_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build an ``(x, y, z)`` struct by calling ``component_fn`` for each axis."""
    return struct(*[component_fn(axis).alias(axis) for axis in AXES])


def length(component_fn: Callable[[str], Column]) -> Column:
    """Return the Euclidean norm of the vector with components ``component_fn(axis)``."""
    x, y, z = map(component_fn, AXES)
    return sqrt(x * x + y * y + z * z)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to Cartesian coordinates in metres."""
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return xyz_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_M)


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the straight-line distance between two points, in metres."""
    return length(lambda axis: point_a[axis] - point_b[axis])


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def great_circle_km(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude``."""
    lat_term, lon_term = (
        sin(radians(point_b[name] - point_a[name]) / 2)
        for name in ("latitude", "longitude")
    )
    cos_product = cos(radians(point_a["latitude"])) * cos(radians(point_b["latitude"]))
    half_chord = least(
        sqrt(lat_term * lat_term + cos_product * lon_term * lon_term), lit(1.0)
    )
    return 2 * EARTH_RADIUS_M / 1000 * asin(half_chord)


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return a point's cell index in a cubic grid with edge length ``cell_size``."""
    return xyz_struct(lambda axis: floor(point[axis] / cell_size))


def z_order(latitude: Column, longitude: Column) -> Column:
    """Interleave the coordinate bits into a Z-order (Morton) code for spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return conv(F.bin(floor(degrees / 360 * (2**31 - 1))), 4, 10).cast("long")

    return spread_bits(latitude + 90) * 2 + spread_bits(longitude + 180)
