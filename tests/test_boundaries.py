"""Tests for polygon reprojection and polygon assembly from OSM ways."""

import json
import random

import pytest
from pyspark.sql import functions as F

from riskfuse.functions.geometry import signed_area
from riskfuse.functions.projections import Datum, lambert_conic, transverse_mercator
from riskfuse.functions.wkb import from_wkb
from riskfuse.plans.areas.layer import boundaries_reproject
from riskfuse.plans.areas.national_grids import (
    CRS_BY_SRID,
    boundaries_reproject_any_crs,
)
from riskfuse.plans.areas.outlines import boundaries_from_map
from riskfuse.plans.areas.relations import assemble_relations
from riskfuse.sources.tables import read_tables
from tests.builders import (
    make_area,
    make_multipolygon_wkb,
    node,
    make_polygon_wkb,
    make_rectangle,
    ways,
)
from tests.support import assert_rows_equal, collect_rows


def test_reprojection_matches_published_reference_points(spark, tables):
    custom_crs = {
        1: transverse_mercator(
            Datum(6_377_563.396, 299.32496), 49, -2, 0.9996012717, 400_000, -100_000
        ),
        2: lambert_conic(
            Datum(20_925_832.16, 294.9787),
            27 + 50 / 60,
            -99,
            (28 + 23 / 60, 30 + 17 / 60),
            2e6,
            0,
        ),
    }
    # Values are (easting, northing, lon, lat). Sources: worked examples from the IOGP guidance note,
    # a British control point (including its datum shift), and the defined origins of two other CRSs.
    examples = {
        1: (577_274.99, 69_740.50, 0.5, 50.5),
        2: (2_963_503.91, 254_759.80, -96, 28.5),
        3035: (3_962_799.45, 2_999_718.85, 5, 50),
        27700: (
            651_409.903,
            313_177.270,
            1 + 42 / 60 + 57.787 / 3600,
            52 + 39 / 60 + 28.723 / 3600,
        ),
        2154: (700_000, 6_600_000, 3, 46.5),
        32760: (500_000, 10_000_000, 177, 0),
    }
    data_dir = tables(
        map_areas=[
            make_area(srid, [example[:2]], srid=srid)
            for srid, example in examples.items()
        ]
    )
    boundaries_df = boundaries_reproject_any_crs(
        spark, data_dir, systems=CRS_BY_SRID | custom_crs
    )
    actual = {
        srid: coords
        for srid, *coords in collect_rows(
            boundaries_df.select("area_id", "min_lon", "min_lat")
        )
    }
    assert actual == {
        srid: pytest.approx(example[2:], abs=3e-7) for srid, example in examples.items()
    }


def test_custom_crs_definitions_are_loaded_and_validated(spark, tables, tmp_path):
    sweden_crs = {
        "srid": 3006,
        "projection": "transverse_mercator",
        "radius": 6_378_137,
        "lat": 0,
        "lon": 15,
    }
    sweden_crs |= {
        "inverse_flattening": 298.257222101,
        "scale": 0.9996,
        "easting": 500_000,
        "northing": 0,
    }
    definitions_path = tmp_path / "systems.json"
    points = [(674_032, 6_580_822)]
    data_dir = tables(
        map_areas=[make_area(srid, points, srid=srid) for srid in (3006, 25833)]
    )
    definitions_path.write_text(json.dumps(sweden_crs))
    boundaries_df = boundaries_reproject_any_crs(
        spark, data_dir, definitions=str(definitions_path)
    )
    assert_rows_equal(
        boundaries_df.selectExpr("round(min_lon, 2)", "round(min_lat, 2)"),
        [(18.06, 59.33)] * 2,
    )
    definitions_path.write_text(json.dumps(sweden_crs | {"scale": None}))
    with pytest.raises(ValueError, match="3006 lacks .'scale'"):
        boundaries_reproject_any_crs(spark, data_dir, definitions=str(definitions_path))


def test_any_crs_reprojection_matches_basic_reprojection(spark, medium_data):
    basic_df = boundaries_reproject(spark, medium_data)
    assert_rows_equal(
        boundaries_reproject_any_crs(spark, medium_data).join(
            basic_df, "area_id", "semi"
        ),
        collect_rows(basic_df),
    )


def test_reprojection_writes_valid_geometry_and_quarantines_invalid_rows(
    spark, tables, lake
):
    square = make_rectangle(0, 0, 1, 1)
    rows = [
        make_area(1, wkb=make_polygon_wkb(square, order=">"), srid=None),
        make_area(2, square, srid=27700),
        make_area(3, wkb=b"\1"),
    ]
    boundaries_reproject(spark, tables(map_areas=rows), lake.root)
    boundaries_df = spark.read.parquet(lake.processed("boundaries")).select(
        "area_id", "srid", "wkb"
    )
    assert_rows_equal(
        boundaries_df, [(1, 4326, make_multipolygon_wkb(make_polygon_wkb(square)))]
    )
    quarantined_df = spark.read.parquet(lake.quarantine("map_areas")).select(
        "area_id", "status"
    )
    assert_rows_equal(quarantined_df, [(2, "unknown_srid"), (3, "unreadable")])


def test_outlines_must_be_closed_complete_and_intersect_bbox(spark, tables, lake):
    nodes = [
        node(1, 1.0, 1.0),
        node(2, 1.0, 5.0),
        node(3, 5.0, 5.0),
        node(4, 0.5, 0.5),
        node(4, 6.0, 6.0, version=2),
    ]
    way_tables = ways(
        building={
            1: [1, 2, 3, 1],
            2: [1, 2, 3, 4],
            3: [1, 2, 1],
            4: [1, 2, 9, 1],
            5: [4, 2, 3, 4],
        },
        barrier={6: [1, 2, 3, 1]},
    )
    expected_wkb = (
        make_multipolygon_wkb(make_polygon_wkb([(1, 1), (5, 1), (5, 5), (1, 1)]))
        .hex()
        .upper()
    )
    outlines_df = boundaries_from_map(
        spark, tables(map_nodes=nodes, **way_tables), lake.root, box=(0, 0, 1, 1)
    )
    assert_rows_equal(outlines_df, [(1, "building", None, 4, expected_wkb)])
    assert_rows_equal(
        spark.read.parquet(lake.processed("outlines")).select("tags"),
        [('{"building": "yes"}',)],
    )


def test_assemble_relations_builds_nests_and_orients_rings(spark, tables, lake):
    nested_rings = [
        make_rectangle(0, 0, 10, 10),
        make_rectangle(1, 1, 8, 8),
        make_rectangle(2, 2, 7, 7),
        make_rectangle(3, 3, 4, 4),
    ]
    relations = {
        1: [*nested_rings, make_rectangle(10, 10, 12, 12)],
        2: [make_rectangle(5, 5, 6, 6)],
        3: [make_rectangle(0, 0, 10, 10)[:-1]],
        4: [[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]],
        5: [[(0, 0), (1, 0), (99, 99), (0, 0)]],
    }
    rng = random.Random(9)
    node_ids_by_way = {}
    members = [(6, 12_345)]
    for relation_id, rings in relations.items():
        for ring in rings:
            for start in range(0, len(ring) - 1, 2):
                way_id = rng.randrange(10**9)
                node_ids_by_way[way_id] = [
                    100 * x + y for x, y in ring[start : start + 3]
                ][:: rng.choice([1, -1])]
                members += [(relation_id, way_id)] * 2
    nodes = [
        node(100 * x + y, float(y), float(x)) for x in range(13) for y in range(13)
    ]
    inputs = read_tables(
        spark,
        tables(map_nodes=nodes, **ways(boundary=node_ids_by_way)),
        "way_nodes",
        "map_nodes",
    )

    result_df = assemble_relations(
        spark.createDataFrame(members, "relation_id long, way_id long"), *inputs, lake
    )
    signed_areas = F.sort_array(
        F.transform("shape", lambda rings: F.transform(rings, signed_area))
    )
    assert_rows_equal(
        result_df.withColumn("shape", from_wkb(F.col("wkb"))).select(
            "relation_id", "status", signed_areas
        ),
        [
            (1, "ok", [[4.0], [25.0, -1.0], [100.0, -49.0]]),
            (2, "ok", [[1.0]]),
            (3, "open", None),
            (4, "invalid", None),
            (5, "incomplete", None),
            (6, "incomplete", None),
        ],
    )


def test_unassembled_relations_report_status_with_null_and_duplicate_keys(
    spark, tables, lake
):
    nodes = [
        node(1, 0.0, 0.0),
        node(2, 0.0, 1.0),
        node(3, 1.0, 1.0),
        node(4, None, 1.0),
        node(None, 2.0, 2.0),
    ]
    way_nodes = ways(
        boundary={1: [1, 2, 3, 1], 2: [1, 2], 3: [1, 4, 2], 4: [1, None, 2], 5: [1]}
    )["way_nodes"]
    inputs = read_tables(
        spark,
        tables(map_nodes=nodes * 2, way_nodes=way_nodes * 2),
        "way_nodes",
        "map_nodes",
    )
    members = [
        (None, 1),
        (1, None),
        (2, 1),
        (2, None),
        (3, 1),
        (3, 2),
        (4, 2),
        (4, 3),
        (5, 2),
        (5, 4),
        (6, 5),
    ]
    result_df = assemble_relations(
        spark.createDataFrame(members * 2, "relation_id long, way_id long"),
        *inputs,
        lake,
    )
    expected_statuses = {None: "open", 3: "open", 6: "invalid"} | dict.fromkeys(
        [1, 2, 4, 5], "incomplete"
    )
    assert_rows_equal(
        result_df,
        [(*id_and_status, *[None] * 5) for id_and_status in expected_statuses.items()],
    )
