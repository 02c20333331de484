"""Test nearest neighbours, sites and connected components against brute-force results."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airlake.operators import neighbours, regions, sites
from airlake.operators.components import with_component
from airlake.queries import stations
from airlake.sources.tables import read_readings
from tests.support import READINGS_SCHEMA, assert_matches_sql, create_df, reading

DEGREES_PER_METRE = 1 / (6_371_000 * math.pi / 180)


@pytest.fixture(scope="module")
def scattered(tmp_path_factory) -> str:
    """Write clusters from millimetres to tens of km wide, including at a pole and the date line."""
    rng = random.Random(11)
    coords = []
    for centre in ((48.0, 11.0), (-20.0, 180.0), (89.9999, 0.0)):
        for stddev_m in (0.002, 3, 150, 1_500, 40_000):
            for _ in range(50):
                lat, lon = (
                    degrees + rng.gauss(0, stddev_m * DEGREES_PER_METRE)
                    for degrees in centre
                )
                coords.append((min(lat, 90.0), (lon + 180) % 360 - 180))
    # Pairs of dense diagonal lines, just outside and just inside the distance threshold.
    for longitude, gap_m in ((30.0, 200.5), (31.0, 199.99)):
        for step in range(150):
            for offset in (0, gap_m / math.sqrt(2)):
                coords.append(
                    (
                        (step + offset) * DEGREES_PER_METRE,
                        longitude + (step - offset) * DEGREES_PER_METRE,
                    )
                )
    data_dir = tmp_path_factory.mktemp("scattered")
    rows = [reading(latitude=lat, longitude=lon) for lat, lon in coords]
    pq.write_table(
        pa.Table.from_pylist(rows, READINGS_SCHEMA), data_dir / "readings.parquet"
    )
    return str(data_dir)


def test_nearest_neighbours_are_exact_at_every_density(spark, scattered):
    result_df = neighbours.find_nearest_neighbours(read_readings(spark, scattered))
    assert_matches_sql(result_df, scattered, stations.NEAREST_STATIONS_SQL)


@pytest.mark.parametrize("few_points", [sites.SMALL_CUBE_MAX_POINTS, 1_000])
def test_colocated_sites_are_exact_at_every_density(spark, scattered, few_points):
    result_df = sites.colocated_sites(
        read_readings(spark, scattered), few_points=few_points
    )
    assert_matches_sql(result_df, scattered, stations.COLOCATED_SITES_SQL)


def test_pollution_region_spans_consecutive_days_and_date_line(spark):
    def make_reading(hours, longitude, value=31.0):
        return reading(hours, latitude=5.0, longitude=longitude, value=value)

    rows = [make_reading(0, 179.6), make_reading(24, 179.9), make_reading(48, -180.0)]
    rows += [make_reading(72, -180.0, value=30.0), make_reading(96, -180.0)]
    result = (
        regions.pollution_regions(create_df(spark, rows)).orderBy("utc_date").collect()
    )
    assert [(row.region_x, row.region_size) for row in result] == [(718, 3)] * 3 + [
        (-720, 1)
    ]


@pytest.mark.parametrize("block_edges", [150, 10_000])
def test_connected_components_are_independent_of_block_size(spark, block_edges):
    rng = random.Random(2)
    ids = rng.sample(range(-(2**40), 2**40), 900)
    chain = ids[:500]
    star = ids[500:700]
    pairs = ids[700:880]
    isolated = ids[880:]
    edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star)]
    edges += 2 * list(zip(pairs[::2], pairs[1::2]))
    expected = [
        chain,
        star,
        *zip(pairs[::2], pairs[1::2]),
        *([node] for node in isolated),
    ]

    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    nodes_by_component = defaultdict(list)
    nodes_df = spark.createDataFrame(pa.table({"node": ids}))
    for row in with_component(nodes_df, edges_df, block_edges).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
