"""Tests for connected components, shortest paths, and the road and zone jobs that use them."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from riskfuse.operators.components import Graph, connected_components
from riskfuse.operators.shortest_paths import distances_to_sources
from riskfuse.plans.grid.risk_maps import find_contiguous_zones, high_risk_zones
from riskfuse.plans.grid.sql import SCORED_CELLS
from riskfuse.plans.maps.sql import CURRENT_NODES
from riskfuse.plans.roads.network import (
    flood_road_islands,
    hospital_road_distance,
    road_flood_exposure,
)
from riskfuse.plans.roads.sql import ROAD_SEGMENTS
from tests import brute_force
from tests.builders import make_flood_area, node, make_rectangle, ways
from tests.support import assert_rows_equal, fetch_sql_rows

KM_PER_HUNDREDTH_DEGREE = brute_force.distance_km((0, 0), (0, 0.01))


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_hospital_ids(data_dir):
    return {
        node_id
        for (node_id,) in fetch_sql_rows(
            data_dir, f"SELECT id FROM ({CURRENT_NODES}) WHERE amenity = 'hospital'"
        )
    }


@pytest.mark.parametrize(
    "placed", [True, False], ids=["with places", "with useless places"]
)
def test_connected_components_merge_across_partitions(spark, placed):
    rng = random.Random(6)
    node_ids = rng.sample(range(-5000, 5000), 2000)
    chain_edges = list(pairwise(node_ids[:800]))
    star_edges = [(node_ids[800], leaf) for leaf in node_ids[801:1400]]
    edges = (
        chain_edges
        + star_edges
        + [tuple(rng.choices(node_ids[1400:], k=2)) for _ in range(300)]
        + [(7777, 7777)]
    )
    rows = [
        (*edge, i if placed else rng.randrange(10**6)) for i, edge in enumerate(edges)
    ]
    graph = Graph.of(spark.createDataFrame(rows, "src long, dst long, place long"))
    assert_rows_equal(
        connected_components(graph, edges_per_task=150),
        brute_force.components(edges).items(),
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 150], ids=["whole", "in parts"])
def test_shortest_paths_are_exact_regardless_of_partitioning(spark, edges_per_task):
    rng = random.Random(8)
    grid_edges = [
        (src, src + step)
        for src in range(400)
        for step in (1, 20)
        if rng.random() < 0.8
    ]
    disconnected_edges = [(1000, 1001), (1001, 1000), (1001, 1001), (2000, 2001)]
    edges = [
        (*edge, rng.choice([0.0, rng.random(), 9 * rng.random()]))
        for edge in grid_edges + disconnected_edges
    ]
    sources = [3, 207, 1000, 5555]
    edges_df = spark.createDataFrame(edges, "src long, dst long, length double")
    graph = Graph.of(edges_df.withColumn("place", edges_df["src"]))
    distances_df = distances_to_sources(
        graph, spark.createDataFrame(list(zip(sources)), "node long"), edges_per_task
    )
    assert_rows_equal(
        distances_df, brute_force.compute_shortest_distances(edges, sources).items()
    )


def test_hospital_distances_match_brute_force(spark, data_dir):
    edges = fetch_sql_rows(data_dir, f"SELECT src, dst, length FROM ({ROAD_SEGMENTS})")
    expected = brute_force.compute_shortest_distances(edges, get_hospital_ids(data_dir))
    assert_rows_equal(hospital_road_distance(spark, data_dir), expected.items())


def test_flood_road_islands_match_brute_force(spark, data_dir):
    segments = fetch_sql_rows(
        data_dir, f"SELECT [(src, src_zone), (dst, dst_zone)] FROM ({ROAD_SEGMENTS})"
    )
    dry_endpoints = [
        [node_id for node_id, zone in endpoints if zone < 3]
        for (endpoints,) in segments
    ]
    islands = defaultdict(set)
    hospital_ids = get_hospital_ids(data_dir)
    for member_id, island_id in brute_force.components(
        [(endpoints[0], endpoints[-1]) for endpoints in dry_endpoints if endpoints]
    ).items():
        islands[island_id].add(member_id)
    expected = [
        (component_id, len(nodes), len(nodes & hospital_ids), not nodes & hospital_ids)
        for component_id, nodes in islands.items()
    ]
    assert_rows_equal(flood_road_islands(spark, data_dir), expected)


def test_missing_and_flooded_nodes_disconnect_roads(spark, tables):
    nodes = [node(node_id, 0.0, node_id / 100) for node_id in (2, 3, 4, 5, 7, 8)] + [
        node(1, 0.0, 0.01, amenity="hospital")
    ]
    nodes += [
        node(6, 0.0, 0.06),
        node(6, None, None, version=2),
        node(8, 9.0, 9.0, version=0, amenity="hospital"),
    ]
    flood_areas = [make_flood_area(1, 3, make_rectangle(0.025, -1, 0.035, 1))]
    data_dir = tables(
        map_nodes=nodes,
        map_areas=flood_areas,
        **ways(highway={1: range(1, 9)}, waterway={2: [5, 7]}),
    )

    expected_exposure = [
        (1, "yes", 5, 5 * KM_PER_HUNDREDTH_DEGREE, 2 * KM_PER_HUNDREDTH_DEGREE, 3)
    ]
    assert_rows_equal(road_flood_exposure(spark, data_dir), expected_exposure)
    assert_rows_equal(
        flood_road_islands(spark, data_dir),
        [(1, 2, 1, False), (4, 2, 0, True), (7, 2, 0, True)],
    )
    reachable = [
        (node_id, (node_id - 1) * KM_PER_HUNDREDTH_DEGREE) for node_id in range(1, 6)
    ]
    assert_rows_equal(
        hospital_road_distance(spark, data_dir), [*reachable, (7, None), (8, None)]
    )


def test_high_risk_zones_match_brute_force(spark, data_dir):
    rows = fetch_sql_rows(
        data_dir,
        f"SELECT lat_round, lon_round, people, uvi FROM ({SCORED_CELLS}) WHERE uvi >= 250",
    )
    cells = {(lat, lon): values for lat, lon, *values in rows}
    adjacent_pairs = [
        (a, b)
        for a in cells
        for b in cells
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) < 0.015
    ]
    zone_by_cell = brute_force.components(adjacent_pairs)
    expected = []
    for cell, zone in zone_by_cell.items():
        populations, scores = zip(
            *(cells[other] for other in cells if zone_by_cell[other] == zone)
        )
        expected.append((*cell, *zone, len(populations), sum(populations), max(scores)))
    assert expected
    assert_rows_equal(high_risk_zones(spark, data_dir), expected)


def test_zones_connect_diagonally_but_not_across_antimeridian(spark):
    rows = [(-1, 0, 250.0), (0, -1, 300.0), (0, 1, 249.9), (0, 2, 900.0), (1, 1, None)]
    rows += [(5, -18_000, 250.0), (5, 18_000, 250.0)]
    cells_df = spark.createDataFrame(
        rows, "cell_row long, cell_col long, uvi double"
    ).selectExpr("*", "cell_row / 100 AS lat", "cell_col / 100 AS lon", "1D AS people")
    zones_df = (
        find_contiguous_zones(cells_df)
        .select("zone_lat", "zone_lon", "zone_cells")
        .distinct()
    )
    assert_rows_equal(
        zones_df, [(-0.01, 0.0, 2), (0.0, 0.02, 1), (0.05, -180.0, 1), (0.05, 180.0, 1)]
    )
