"""Regional smog events: connected components of polluted grid cells in space and time."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, explode, floor, lit, pmod, unix_date

from airlake.functions.geo import is_valid_position
from airlake.functions.periods import utc_date
from airlake.functions.pollutants import MEDIUM
from airlake.operators.cleaning import concentrations, drop_null_rows
from airlake.operators.components import with_component, with_component_summary
from airlake.scratch import materialize

CELLS_PER_DEGREE = 4
CELL_DAY = ("utc_date", "cell_y", "cell_x")

_GRID_COLUMNS = 360 * CELLS_PER_DEGREE
# Pad one row beyond each pole so out-of-bounds neighbour IDs never collide with real cells.
_GRID_ROWS = 180 * CELLS_PER_DEGREE + 3

# Edges are undirected, so keep one of each opposite pair among the 26 neighbour offsets.
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def find_hotspot_cells(raw: DataFrame, threshold: float = MEDIUM.pm25) -> DataFrame:
    """Return the quarter-degree cells and UTC dates with a mean PM2.5 above ``threshold``."""
    return (
        drop_null_rows(concentrations(raw, ["pm25"]), "utc")
        .filter(is_valid_position() & (col("longitude") < 180))
        .groupBy(
            utc_date(col("utc")).alias("utc_date"),
            floor(col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
            floor(col("longitude") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
        )
        .agg(avg("value").alias("pm25_avg"))
        .filter(col("pm25_avg") > threshold)
    )


def pollution_regions(raw: DataFrame, threshold: float = MEDIUM.pm25) -> DataFrame:
    """Label each hotspot cell-day with the smallest member and size of its connected component."""
    cells = materialize(
        find_hotspot_cells(raw, threshold).withColumn("node", _cell_day_id())
    )
    neighbour_id = explode(
        array(*[_cell_day_id(*offset) for offset in _NEIGHBOUR_OFFSETS])
    )
    edges = cells.select(col("node").alias("a"), neighbour_id.alias("b")).join(
        cells.select(col("node").alias("b")), "b", "left_semi"
    )
    return with_component_summary(with_component(cells, edges), *CELL_DAY).select(
        *CELL_DAY,
        "pm25_avg",
        col("smallest.utc_date").alias("region_date"),
        col("smallest.cell_y").alias("region_y"),
        col("smallest.cell_x").alias("region_x"),
        col("size").alias("region_size"),
    )


def _cell_day_id(day_offset: int = 0, y_offset: int = 0, x_offset: int = 0) -> Column:
    """Return the ID of the cell-day at the given offsets, wrapping at the antimeridian."""
    day = unix_date("utc_date").cast("long") + day_offset
    row = col("cell_y") + (y_offset + _GRID_ROWS // 2)
    return (day * _GRID_ROWS + row) * _GRID_COLUMNS + pmod(
        col("cell_x") + x_offset, lit(_GRID_COLUMNS)
    )
