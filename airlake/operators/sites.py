"""Single-linkage clustering of station positions into physical sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    shiftright,
)

from airlake.functions import geo
from airlake.operators.components import with_component, with_component_summary
from airlake.operators.joins import lookup_table
from airlake.operators.neighbours import distinct_positions, explode_nearby_cells
from airlake.scratch import materialize

# Two bounding boxes are compared point by point only if one has at most this many points.
SMALL_CUBE_MAX_POINTS = 16

# A cube's three coordinates are packed into one long, which sets a minimum cube size.
_BITS_PER_AXIS = 21
MIN_LINK_METRES = 11


def colocated_sites(
    raw: DataFrame, link_metres: float = 200, few_points: int = SMALL_CUBE_MAX_POINTS
) -> DataFrame:
    """Label each position with its site's smallest position and size.

    Positions are bucketed into cubes small enough that all points in a cube are within
    ``link_metres`` of each other. Using cubes rather than positions as graph nodes avoids
    generating all pairs in dense areas.
    """
    if link_metres < MIN_LINK_METRES:
        raise ValueError(f"link_metres must be at least {MIN_LINK_METRES}")
    reach = geo.arc_to_chord(link_metres)
    cell_size = reach / math.sqrt(3) * (1 - 1e-9)
    cube = geo.grid_cell(col("point"), cell_size)
    node_id = sum(
        cube[axis] * 2 ** (_BITS_PER_AXIS * index)
        for index, axis in enumerate(geo.AXES)
    )
    members = materialize(distinct_positions(raw).withColumn("node", node_id))
    labelled = with_component(
        members, _find_cube_edges(members, cell_size, reach, few_points)
    )
    return with_component_summary(labelled, "latitude", "longitude").select(
        "latitude",
        "longitude",
        col("smallest.latitude").alias("site_latitude"),
        col("smallest.longitude").alias("site_longitude"),
        col("size").alias("site_size"),
    )


def _find_cube_edges(
    members: DataFrame, cell_size: float, reach: float, few_points: int
) -> DataFrame:
    """Find enough edges ``(a, b)`` between cubes with points within ``reach`` to connect each site.

    A pair is accepted if its sample points are within ``reach``, and pruned if its bounding boxes
    are too far apart or its cubes are already connected. Otherwise both boxes are subdivided into
    octants until one has at most ``few_points`` points, then compared point by point.
    """
    pairs = _find_candidate_pairs(
        _bounding_boxes(members, cell_size, "a"),
        _bounding_boxes(members, cell_size, "b"),
        cell_size,
        reach,
    )
    samples_in_range = geo.chord_distance(col("a_sample"), col("b_sample")) <= reach
    both_dense = least("a_count", "b_count") > few_points
    edges = pairs.select("a", "b").limit(0)
    while True:
        pairs = materialize(pairs.filter(_gap() <= reach))
        verified_edges = _filter_pairs_by_point_distance(
            pairs.filter(~samples_in_range & ~both_dense), members, cell_size, reach
        )
        edges = (
            edges.union(pairs.filter(samples_in_range).select("a", "b"))
            .union(verified_edges)
            .distinct()
        )
        pairs = pairs.filter(~samples_in_range & both_dense)
        if not pairs.isEmpty():
            edges = materialize(edges)
            pairs = materialize(_filter_unconnected_pairs(pairs, edges))
        if pairs.isEmpty():
            return edges

        members = materialize(_filter_members_in_pairs(pairs, members, cell_size))
        cell_size /= 2
        pairs = pairs.select(
            col("a_box").alias("a_parent"), col("b_box").alias("b_parent")
        )
        for prefix in ("a", "b"):
            pairs = pairs.join(
                _bounding_boxes(members, cell_size, prefix), f"{prefix}_parent"
            )


def _filter_unconnected_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep the pairs whose cubes are in different connected components of ``edges``."""
    cubes = pairs.select(explode(array("a", "b")).alias("node")).distinct()
    labelled = with_component(cubes, edges).select("node", "component")
    for prefix in ("a", "b"):
        pairs = pairs.join(labelled.toDF(prefix, f"{prefix}_component"), prefix)
    return pairs.filter(col("a_component") != col("b_component"))


def _filter_members_in_pairs(
    pairs: DataFrame, members: DataFrame, cell_size: float
) -> DataFrame:
    """Keep the members whose grid cell appears in any pair."""
    boxes = pairs.select(explode(array("a_box", "b_box")).alias("box")).distinct()
    is_inside = geo.grid_cell(col("point"), cell_size) == col("box")
    return members.join(lookup_table(boxes), is_inside, "left_semi")


def _bounding_boxes(members: DataFrame, cell_size: float, prefix: str) -> DataFrame:
    """Compute the bounding box of each grid cell's points, in columns named with ``prefix``."""
    point = col("point")
    box = col(f"{prefix}_box")
    return (
        members.groupBy(
            col("node").alias(prefix),
            geo.grid_cell(point, cell_size).alias(f"{prefix}_box"),
        )
        .agg(
            geo.xyz_struct(lambda axis: F.min(point[axis])).alias(f"{prefix}_low"),
            geo.xyz_struct(lambda axis: F.max(point[axis])).alias(f"{prefix}_high"),
            F.min(point).alias(f"{prefix}_sample"),
            count("*").alias(f"{prefix}_count"),
        )
        .withColumn(
            f"{prefix}_parent", geo.xyz_struct(lambda axis: shiftright(box[axis], 1))
        )
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, cell_size: float, reach: float
) -> DataFrame:
    """Pair nearby cubes by joining on a coarser grid with at most 64 cubes per cell."""
    queries = explode_nearby_cells(
        left, col("a_low"), col("a_high"), reach, 4 * cell_size
    )
    candidates = right.withColumn("cell", geo.grid_cell(col("b_low"), 4 * cell_size))
    return queries.join(candidates, "cell").filter(col("a") < col("b"))


def _gap() -> Column:
    """Return the minimum distance between a pair's two bounding boxes."""

    def axis_distance(axis: str) -> Column:
        gap_after_b = col("a_low")[axis] - col("b_high")[axis]
        gap_after_a = col("b_low")[axis] - col("a_high")[axis]
        return greatest(gap_after_b, gap_after_a, lit(0.0))

    return geo.length(axis_distance)


def _filter_pairs_by_point_distance(
    pairs: DataFrame, members: DataFrame, cell_size: float, reach: float
) -> DataFrame:
    box = geo.grid_cell(col("point"), cell_size)
    for prefix in ("a", "b"):
        box_points = members.select(
            box.alias(f"{prefix}_box"), col("point").alias(f"{prefix}_point")
        )
        pairs = pairs.join(box_points, f"{prefix}_box")
    return pairs.filter(
        geo.chord_distance(col("a_point"), col("b_point")) <= reach
    ).select("a", "b")
