"""Tests for containment, proximity, overlay and self-intersection against brute-force reference implementations."""

import math
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfuse.operators.containment import AreaIndex
from riskfuse.operators.joins import BROADCAST_SETTING
from riskfuse.operators.overlay import compute_coverage_fractions
from riskfuse.operators.proximity import PointIndex
from riskfuse.plans.areas.flooding import area_flood_share, building_flood_share
from riskfuse.plans.areas.layer import (
    area_geometry_audit,
    is_boundary,
    is_flood_area,
    standardise_areas,
)
from riskfuse.plans.areas.sql import AREA_EDGES
from riskfuse.sources.tables import read_table
from tests import brute_force
from tests.builders import (
    make_area,
    make_flood_area,
    make_multipolygon_wkb,
    node,
    make_polygon_wkb,
    make_rectangle,
    ways,
)
from tests.support import assert_rows_equal, collect_rows, settings, fetch_sql_rows


def make_self_intersecting_ring(
    rng: random.Random, size: float, num_vertices: int
) -> list[tuple[float, float]]:
    """Build a closed ring of random vertices around the origin, typically with many self-intersections."""
    ring = [
        (rng.uniform(-size, size), rng.uniform(-size, size))
        for _ in range(num_vertices)
    ]
    return [*ring, ring[0]]


def read_area_layer(spark, data_dir):
    return standardise_areas(read_table(spark, data_dir, "map_areas"), F.lit(True))


@pytest.mark.parametrize("limit", ["100000000", "0"], ids=["broadcast", "shuffled"])
def test_containment_matches_brute_force_across_area_sizes(spark, tables, limit):
    rng = random.Random(2)
    sizes = [0.0001, 0.01, 0.3, 5, 80]
    polygons = [
        [
            make_self_intersecting_ring(rng, size, num_vertices),
            make_self_intersecting_ring(rng, size / 3, 4)[:-1],
        ]
        for size in sizes
        for num_vertices in (3, 60)
    ]
    polygons.append(
        [[(math.cos(step / 400), math.sin(step / 400)) for step in range(2513)]]
    )
    points = [
        (rng.uniform(-size, size), rng.uniform(-size, size))
        for size in sizes
        for _ in range(150)
    ]
    lat, lon = np.array(points).T
    inside_mask = np.array(
        [
            brute_force.points_in_polygon(brute_force.get_ring_edges(rings), lon, lat)
            for rings in polygons
        ]
    )

    degenerate_areas = [
        make_area(-1, [(0, 0), (1, 0), (0, 0)]),
        make_area(-2, [(0, 0), (math.nan, 1), (math.inf, 2), (0, 0)]),
    ]
    data_dir = tables(
        map_areas=[
            *degenerate_areas,
            *(make_area(area_id, *rings) for area_id, rings in enumerate(polygons)),
        ]
    )
    with settings(spark, {BROADCAST_SETTING: limit}):
        index = AreaIndex.build(read_area_layer(spark, data_dir))
        points_df = spark.createDataFrame(
            [*points, (None, 0.0)], "lat double, lon double"
        )
        assert_rows_equal(
            index.locate(points_df),
            [(*points[i], area_id) for area_id, i in np.argwhere(inside_mask).tolist()],
        )
        counts = [
            (*point, count)
            for point, count in zip(points, inside_mask.sum(axis=0).tolist())
        ]
        assert_rows_equal(
            index.summarise(points_df, areas=F.count("area_id")),
            [*counts, (None, 0.0, 0)],
        )
        assert_rows_equal(
            index.inside_any(points_df),
            [(lat, lon) for lat, lon, count in counts if count],
        )


def test_containment_handles_edges_on_tile_borders_and_corners(spark, tables):
    rng = random.Random(11)
    polygons = [
        [[(rng.randint(-8, 8), rng.randint(-8, 8)) for _ in range(n)]]
        for n in range(3, 200, 9)
    ]
    latitudes = [step / 2 for step in range(-17, 18)]
    points = [(lat, rng.uniform(-9, 9)) for lat in latitudes for _ in range(30)]
    lat, lon = np.array(points).T
    inside_mask = np.array(
        [
            brute_force.points_in_polygon(brute_force.get_ring_edges(rings), lon, lat)
            for rings in polygons
        ]
    )

    index = AreaIndex.build(
        read_area_layer(
            spark,
            tables(
                map_areas=[
                    make_area(area_id, *rings) for area_id, rings in enumerate(polygons)
                ]
            ),
        )
    )
    located_df = index.locate(spark.createDataFrame(points, "lat double, lon double"))
    assert_rows_equal(
        located_df,
        [(*points[i], area_id) for area_id, i in np.argwhere(inside_mask).tolist()],
    )


def test_wrong_coordinate_units_do_not_coarsen_or_bloat_index(spark, tables):
    wards = [
        make_area(i, make_self_intersecting_ring(random.Random(i), 0.02, 40))
        for i in range(20)
    ]
    baseline_index = AreaIndex.build(read_area_layer(spark, tables(map_areas=wards)))
    areas_in_metres = [
        make_area(98, make_rectangle(-9e4, -9e4, 9e4, 9e4)),
        make_area(99, make_rectangle(0, 6.7e6, 9e4, 6.8e6)),
    ]
    mixed_index = AreaIndex.build(
        read_area_layer(spark, tables(map_areas=wards + areas_in_metres))
    )
    assert (
        mixed_index.levels[0] <= baseline_index.levels[0] + 1
        and mixed_index.pieces.rows.count() < 10_000
    )
    assert_rows_equal(
        mixed_index.locate(spark.sql("SELECT 50D lat, 7D lon")), [(50.0, 7.0, 98)]
    )


def test_point_on_shared_border_matches_exactly_one_area(spark, tables):
    adjacent_areas = [
        make_area(1, [(0, 0), (3, 1), (0, 1), (0, 0)]),
        make_area(2, [(0, 0), (3, 0), (3, 1), (0, 0)]),
    ]
    border_points_df = spark.range(1, 100).selectExpr(
        "id / 100 AS lat", "3 * id / 100 AS lon"
    )
    counts_df = AreaIndex.build(
        read_area_layer(spark, tables(map_areas=adjacent_areas))
    ).summarise(border_points_df, areas=F.count("area_id"))
    assert {count for *_, count in collect_rows(counts_df)} == {1}


@pytest.mark.parametrize("limit", ["100000000", "0"], ids=["broadcast", "shuffled"])
def test_radius_search_handles_poles_and_antimeridian(spark, limit):
    rng = random.Random(3)

    def generate_points(count):
        regions = [
            ((51.3, 51.7), (-0.3, 0.3)),
            ((-0.2, 0.2), (179.8, 180.2)),
            ((89.8, 90), (-180, 180)),
        ]
        return [
            (rng.uniform(*y), (rng.uniform(*x) + 180) % 360 - 180)
            for y, x in regions
            for _ in range(count)
        ]

    query_points = generate_points(60)
    indexed_points = generate_points(8)
    index = PointIndex.build(
        spark.createDataFrame(indexed_points, "point_lat double, point_lon double"), 10
    )
    query_df = spark.createDataFrame(query_points, "lat double, lon double")
    matches = {
        query: [
            (*query, *point, km)
            for point in indexed_points
            if (km := brute_force.distance_km(query, point)) <= 10
        ]
        for query in query_points
    }
    nearest = [
        min(
            matches[query],
            key=lambda pair: pair[-1],
            default=(*query, None, None, None),
        )
        for query in query_points
    ]
    with settings(spark, {BROADCAST_SETTING: limit}):
        assert_rows_equal(
            index.within_reach(query_df),
            [pair for pairs in matches.values() for pair in pairs],
        )
        assert_rows_equal(index.nearest(query_df), nearest)


def test_nearest_breaks_ties_by_latitude_then_longitude(spark):
    points = [(51.5, -0.09), (51.5, -0.11), (52.51, 0.0), (52.49, 0.0)]
    index = PointIndex.build(
        spark.createDataFrame(points, "point_lat double, point_lon double"), 10
    )
    nearest_df = index.nearest(
        spark.createDataFrame([(51.5, -0.1), (52.5, 0.0)], "lat double, lon double")
    )
    assert_rows_equal(
        nearest_df.select("point_lat", "point_lon"), [(51.5, -0.11), (52.49, 0.0)]
    )


def test_flood_shares_match_known_values(spark, tables):
    disjoint_wkb = make_multipolygon_wkb(
        make_polygon_wkb(make_rectangle(60, 0, 60.001, 0.001)),
        make_polygon_wkb(make_rectangle(70, 40, 70.001, 40.001)),
    )
    strips = [
        make_rectangle(49, step / 500, 52, step / 500 + 0.0004) for step in range(500)
    ]
    areas = [
        make_area(1, make_rectangle(0, 0, 4, 4), make_rectangle(1, 1, 3, 3)),
        make_flood_area(11, 1, make_rectangle(-1, -1, 2, 5)),
        make_flood_area(12, 3, make_rectangle(0, 0, 1, 4)),
        make_flood_area(13, None, make_rectangle(0, 0, 4, 4)),
        make_area(2, [(10, 0), (12, 2), (12, 0), (10, 2), (10, 0)], kind="landuse"),
        make_flood_area(21, 2, make_rectangle(10.5, 0, 11, 2)),
        make_area(3, [(20, 0), (23, 1), (20, 1), (20, 0)]),
        make_flood_area(31, 3, [(17, -1), (26, -1), (26, 2), (17, -1)]),
        make_area(4, [(30, 0), (31, 1), (33, 3), (30, 0)]),
        make_area(5, make_rectangle(50, 0, 51, 1)),
        make_flood_area(51, 3, *strips),
        make_area(6, wkb=disjoint_wkb),
        make_flood_area(61, 1, make_rectangle(65, 30, 75, 50)),
    ]
    expected = [
        (1, 0.5, 1 / 3),
        (2, 0.125, 0.0),
        (3, 0.0, 0.0),
        (4, None, None),
        (5, 0.2, 0.2),
        (6, 0.5, 0.0),
    ]
    shares = collect_rows(area_flood_share(spark, tables(map_areas=areas)).drop("kind"))
    assert_rows_equal(shares, expected)
    assert (3, 0.0, 0.0) in shares


def test_duplicate_geometries_get_same_flood_share(spark, tables):
    wards = [make_area(i, make_rectangle(0, 0, 4, 4)) for i in range(3000)]
    flood_areas = [
        make_flood_area(-1 - i, 2 + i % 2, make_rectangle(0, 0, 2 - i % 2, 4))
        for i in range(3000)
    ]
    shares_df = area_flood_share(
        spark, tables(map_areas=[*wards, *flood_areas, make_area(9999, wkb=None)])
    )
    assert_rows_equal(shares_df.drop("kind"), [(i, 0.5, 0.25) for i in range(3000)])


def test_overlay_is_exact_and_fast_with_many_overlapping_flood_areas(spark, tables):
    rng = random.Random(19)
    flood_masks = np.zeros((2, 1000, 1000), bool)

    def make_rotated_rectangle(*bounds: int) -> list[tuple[float, float]]:
        return [
            ((4 * x - 3 * y) / 5000, (3 * x + 4 * y) / 5000)
            for x, y in make_rectangle(*bounds)
        ]

    flood_areas = []
    for area_id in range(2000):
        x, y, size, is_high_risk = (
            rng.randrange(500),
            rng.randrange(500),
            rng.randrange(300, 500),
            area_id % 9 == 0,
        )
        flood_areas.append(
            make_flood_area(
                area_id,
                2 + is_high_risk,
                make_rotated_rectangle(x, y, x + size, y + size),
            )
        )
        flood_masks[: 1 + is_high_risk, x : x + size, y : y + size] = True
    data_dir = tables(
        map_areas=[
            make_area(-1, make_rotated_rectangle(0, 0, 1000, 1000)),
            *flood_areas,
        ]
    )
    start_time = time.monotonic()
    assert_rows_equal(
        area_flood_share(spark, data_dir),
        [(-1, "boundary", *flood_masks.mean(axis=(1, 2)).tolist())],
    )
    assert time.monotonic() - start_time < 60


def test_areas_with_out_of_range_coordinates_are_logged(spark, tables, caplog):
    areas_df = read_area_layer(
        spark,
        tables(
            map_areas=[
                make_area(1, make_rectangle(0, 0, 1e13, 1)),
                make_area(2, make_rectangle(400, 0, 401, 1)),
            ]
        ),
    )
    AreaIndex.build(areas_df)
    compute_coverage_fractions(areas_df, is_boundary(), {"share": is_flood_area()})
    assert (
        "2 area(s) hold no point" in caplog.text
        and "1 area(s) are not overlaid" in caplog.text
    )


def test_flood_share_is_computed_for_closed_building_footprints(spark, tables):
    corner_nodes = [
        node(10 * x + y, float(y), float(x)) for x in (0, 4, 8) for y in (0, 4)
    ] + [node(99, None, None)]
    way_tables = ways(
        building={
            1: [0, 40, 44, 4, 0],
            2: [40, 80, 84, 40],
            3: [0, 40, 44, 4],
            4: [0, 40, 99, 0],
        },
        landuse={5: [0, 40, 44, 0]},
    )
    areas = [
        make_flood_area(1, 2, make_rectangle(-1, -1, 2, 5)),
        make_flood_area(2, 3, make_rectangle(0, 0, 1, 4)),
        make_area(3, make_rectangle(0, 0, 9, 9)),
    ]
    shares_df = building_flood_share(
        spark, tables(map_nodes=2 * corner_nodes, map_areas=areas, **way_tables)
    )
    assert_rows_equal(shares_df, [(1, 0.5, 0.25), (2, 0.0, 0.0)])


def test_overlay_is_independent_of_spatial_partitioning(spark, tables):
    rng = random.Random(4)
    target_rings = [make_self_intersecting_ring(rng, size, 9) for size in (0.05, 1, 3)]
    small_rings = [
        [(x + dx, y + dy) for x, y in make_self_intersecting_ring(rng, 0.08, 4)]
        for dx, dy in make_self_intersecting_ring(rng, 0.7, 150)
    ]
    flood_rings = [
        make_self_intersecting_ring(rng, 0.5, 7),
        make_self_intersecting_ring(rng, 9, 3),
        *small_rings,
    ]
    target_areas = [
        make_area(area_id, ring) for area_id, ring in enumerate(target_rings)
    ]
    areas_df = read_area_layer(
        spark,
        tables(
            map_areas=target_areas
            + [make_flood_area(100 + i, 1, ring) for i, ring in enumerate(flood_rings)]
        ),
    )

    baseline = dict(
        collect_rows(
            compute_coverage_fractions(
                areas_df, is_boundary(), {"share": is_flood_area()}, 10**6, 10**6
            )
        )
    )
    assert_rows_equal(
        compute_coverage_fractions(
            areas_df, is_boundary(), {"share": is_flood_area()}, 12, 20
        ),
        baseline.items(),
    )
    flood_edges = [brute_force.get_ring_edges([ring]) for ring in flood_rings]
    for area_id, ring in enumerate(target_rings):
        estimate = brute_force.estimate_coverage_fraction(
            brute_force.get_ring_edges([ring]), flood_edges
        )
        assert baseline[area_id] == pytest.approx(estimate, abs=0.005)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_flood_shares_match_sampling_estimates(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = defaultdict(list)
    zones = {}
    edges_sql = f"SELECT area_id, if(kind = 'flood', flood_zone, NULL), x, y, x2, y2 FROM ({AREA_EDGES})"
    for area_id, zone, *edge in fetch_sql_rows(data_dir, edges_sql):
        edges[area_id].append(edge)
        zones[area_id] = zone
    shares = collect_rows(area_flood_share(spark, data_dir))
    assert sum(0 < high_risk_share < share for *_, share, high_risk_share in shares) > 3
    for area_id, _, *actual in shares:
        layers = [
            [edges[other_id] for other_id in edges if zones[other_id] in layer_zones]
            for layer_zones in ({1, 2, 3}, {3})
        ]
        estimates = [
            brute_force.estimate_coverage_fraction(edges[area_id], layer)
            for layer in layers
        ]
        assert actual == pytest.approx(estimates, abs=0.005)


def test_self_intersection_is_exact_for_touching_and_nearly_touching_edges(
    spark, tables
):
    rng = random.Random(5)
    rings = [
        [
            (rng.randrange(4) * scale, rng.randrange(4) * scale)
            for _ in range(rng.randint(3, 6))
        ]
        for scale in (1, 0.1, 1 / 3)
        for _ in range(400)
    ]
    rings = [[*ring, ring[0]] for ring in rings]
    audit_df = area_geometry_audit(
        spark,
        tables(
            map_areas=[make_area(area_id, ring) for area_id, ring in enumerate(rings)]
        ),
    )
    expected_statuses = [
        "self_crossing" if brute_force.is_self_intersecting(ring) else "ok"
        for ring in rings
    ]
    assert_rows_equal(audit_df.drop("kind"), enumerate(expected_statuses))


def test_geometry_audit_reports_first_failed_check(spark, tables):
    square = make_rectangle(0, 0, 2, 2)
    bowtie = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]
    cases = [
        (make_area(0, wkb=None, srid=1), "missing"),
        (make_area(1, wkb=make_polygon_wkb(square)[:-1], srid=1), "unreadable"),
        (make_area(2, bowtie[:-1], srid=27700), "unknown_srid"),
        (make_area(3, bowtie, square[:-1]), "open_ring"),
        (make_area(4, square, []), "open_ring"),
        (make_area(5, square, bowtie, srid=None), "self_crossing"),
        (make_area(6, square, make_rectangle(1, 1, 3, 3), srid=3857), "ok"),
    ]
    audit_df = area_geometry_audit(spark, tables(map_areas=[row for row, _ in cases]))
    assert_rows_equal(audit_df.drop("kind"), enumerate(status for _, status in cases))
