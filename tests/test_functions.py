"""Tests for the column expression helpers."""

import math
import struct
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from riskfuse.functions import geometry, grid, numbers, scores, times
from riskfuse.functions.regions import region_of
from riskfuse.functions.sphere import EARTH_RADIUS_KM, great_circle_km
from riskfuse.functions.tags import tag
from riskfuse.functions.wkb import from_wkb, to_wkb
from tests.builders import at, make_multipolygon_wkb, make_polygon_wkb, make_rectangle
from tests.support import collect_rows, settings


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each value in a list."""

    def evaluate(column_fn, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [
            result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))
        ]

    return evaluate


def test_truncated_int_parses_strings_or_returns_null(apply):
    valid_cases = {
        " 12 ": 12,
        "12.6": 12,
        "-0.9": 0,
        "+7": 7,
        "007": 7,
        "\t5\n": 5,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "",
        "n/a",
        "1,200",
        "mid-2021",
        "1e3",
        ".5",
        "2147483648",
        "١٢",
        None,
    ]
    results = apply(numbers.truncated_int, "string", [*valid_cases, *invalid_inputs])
    assert results == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_floor_div_is_exact_for_negative_and_large_values(apply):
    values = [-9, -8, -1, 0, 7, 2**63 - 1, -(2**63)]
    assert apply(lambda value: numbers.floor_div(value, 4), "long", values) == [
        v // 4 for v in values
    ]


def test_cell_number_rounds_half_away_from_zero(apply):
    midpoints = [(2 * step + 1) / 200 for step in range(-18_000, 18_000, 7)]
    values = [
        math.nextafter(mid, target) for mid in midpoints for target in (-999, mid, 999)
    ] + [1.005, -0.001, 0.0]
    expected = [
        int((Decimal(repr(value)) * 100).quantize(1, ROUND_HALF_UP)) for value in values
    ]
    assert apply(grid.cell_number, "double", values) == expected


def test_cell_ids_preserve_order_and_round_trip(spark):
    cells = [
        (row, col) for row in (-9000, -1, 0, 9000) for col in (-18_000, -1, 0, 18_000)
    ]
    ids_df = spark.createDataFrame(cells[::-1], "r long, c long").select(
        grid.cell_id(F.col("r"), F.col("c")).alias("id")
    )
    assert (
        collect_rows(ids_df.orderBy("id").select(grid.cell_from_id(F.col("id"))))
        == cells
    )


def test_region_lookup_requires_exact_name_match(apply):
    names = ["London", "Manchester", "Birmingham", "london", "Leeds", None]
    assert apply(region_of, "string", names) == ["LON", "MAN", "BIR", None, None, None]
    assert (
        apply(lambda name: region_of(name, default="UNK"), "string", names)[3:]
        == ["UNK"] * 3
    )


def test_tag_matches_exact_key_and_decodes_json_escapes(spark):
    matching_cases = {
        '{"amenity": "caf\\u00e9 \\"\\ud83d\\ude00\\""}': 'café "😀"',
        '{"\\u0061menity":""}': "",
        '{"a": "b", "amenity": "null"}': "null",
    }
    unmatched_inputs = [
        '{"note": "amenity"}',
        '{"Amenity": "x", "amenity ": "y", "amenity.old": "z"}',
        "{}",
        None,
    ]
    df = spark.createDataFrame(
        list(zip([*matching_cases, *unmatched_inputs])), "tags string"
    )
    assert dict(
        collect_rows(df.select("tags", tag("amenity")))
    ) == matching_cases | dict.fromkeys(unmatched_inputs)


def test_weighted_score_handles_nulls_per_term(spark):
    df = spark.sql(
        "SELECT null temp_anomaly, 8900 population_density, 1.0 infra_exposure, null flood_risk"
    )
    strict_terms = [scores.Term("population_density", 1), scores.Term("flood_risk", 1)]
    result = df.select(
        scores.weighted_score(scores.REGIONAL_TERMS),
        scores.weighted_score(strict_terms),
    ).first()
    assert tuple(result) == (pytest.approx(2.87), None)


@pytest.mark.parametrize(
    "stored",
    [
        "1735689599L",
        "'2024-12-31 23:59:59'",
        "TIMESTAMP '2024-12-31 23:59:59Z'",
        "TIMESTAMP_NTZ '2024-12-31 23:59:59'",
    ],
)
def test_times_are_utc_regardless_of_column_type_and_session_time_zone(spark, stored):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        df = spark.sql(f"SELECT {stored} AS dt")
        event_time = times.event_time(df)
        result_df = df.select(
            event_time,
            times.utc_year(times.epoch_seconds(df)),
            times.format_stamp(event_time),
        )
        assert collect_rows(result_df) == [
            (at("2024-12-31 23:59:59"), 2024, "20241231T235959Z")
        ]


def test_event_time_rejects_unsupported_column_type(spark):
    with pytest.raises(TypeError, match="column dt is double"):
        times.event_time(spark.sql("SELECT 1.5D AS dt"))


def test_parse_stamp_returns_null_for_invalid_timestamps(apply):
    timestamps = ["20251103T042320Z", "20250230T000000Z", "20251103T250000Z", ""]
    assert apply(times.parse_stamp, "string", timestamps) == [
        at("2025-11-03 04:23:20"),
        None,
        None,
        None,
    ]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    pairs_df = spark.createDataFrame(
        [(0.0, 179.5, 0.0, -179.5), (12.0, 20.0, -12.0, -160.0)]
    )
    central_angles = [
        km / EARTH_RADIUS_KM
        for (km,) in collect_rows(pairs_df.select(great_circle_km(*pairs_df)))
    ]
    assert central_angles == pytest.approx([math.radians(1), math.pi])


def test_wkb_round_trips_in_any_byte_order(apply):
    shell = make_rectangle(0, 0, 4, 4)
    hole = make_rectangle(1, 1, 2, 2)
    exclave = make_rectangle(5.25, 5, 6, 6)
    little_endian = make_multipolygon_wkb(
        make_polygon_wkb(shell, hole), make_polygon_wkb(exclave), make_polygon_wkb()
    )
    mixed_endian = make_multipolygon_wkb(
        make_polygon_wkb(shell, hole, order=">"),
        make_polygon_wkb(exclave),
        make_polygon_wkb(),
        order=">",
    )
    results = apply(
        lambda wkb: to_wkb(from_wkb(wkb)),
        "binary",
        [little_endian, None, mixed_endian, make_polygon_wkb(shell)],
    )
    assert results == [
        little_endian,
        None,
        little_endian,
        make_multipolygon_wkb(make_polygon_wkb(shell)),
    ]


def test_from_wkb_returns_null_for_malformed_input(apply):
    # Deliberately malformed: every possible truncation, wrong types, no points, and counts exceeding the payload.
    valid_wkb = make_multipolygon_wkb(make_polygon_wkb(make_rectangle(0, 0, 1, 1)))
    malformed_wkbs = [valid_wkb[:length] for length in range(len(valid_wkb))] + [
        struct.pack("<BI2d", 1, 1, 0, 0),
        struct.pack("<BI", 1, 1003) + valid_wkb[14:],
        make_multipolygon_wkb(valid_wkb),
        make_polygon_wkb([]),
        struct.pack("<BIII", 1, 3, 2**32 - 1, 2**32 - 1),
        b"\x02" + valid_wkb[1:],
    ]
    assert apply(from_wkb, "binary", malformed_wkbs) == [None] * len(malformed_wkbs)


def test_planar_area_subtracts_holes_regardless_of_winding_order(apply):
    shell = make_rectangle(0, 0, 4, 4)
    hole = make_rectangle(1, 1, 2, 2)
    geometries = [
        make_polygon_wkb(shell, hole),
        make_multipolygon_wkb(
            make_polygon_wkb(shell[::-1], hole[::-1], []), make_polygon_wkb(hole)
        ),
    ]
    assert apply(
        lambda wkb: geometry.planar_area(from_wkb(wkb)), "binary", geometries
    ) == [15, 16]
