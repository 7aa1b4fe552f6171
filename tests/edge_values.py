"""Random synthetic tables of boundary values, drawn from small pools so that collisions are frequent."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import at, make_polygon_wkb, to_epoch_seconds, write_tables

_NAMES = [
    "London",
    "Manchester",
    "Birmingham",
    "london",
    " London ",
    "Île",
    'A "b", c',
    "Élan",
    "ÉLAN",
    "",
    None,
]
_CODES = {
    "London": "LON",
    "Manchester": "MAN",
    "Île": "0000007",
    'A "b", c': "0000007",
    "Élan": "UNK",
}
_REGIONS = [*_CODES.values(), "BIR", "lon", "LON ", "", None]
_YEARS = [
    "2019",
    "2023",
    " 2024",
    "2024.9",
    "+2025",
    "2025",
    "1970",
    "-1",
    "mid-2021",
    "",
    None,
]
_POPULATION_VALUES = [
    "999",
    "1000",
    "20000000",
    "20000001",
    "2147483647",
    "2147483648",
    "0",
    "-5",
    "12.6",
    "n/a",
    "",
    None,
]
_KELVINS = [182.99, 183.0, 278.15, 298.14, 298.15, 298.16, 318.15, 333.0, 333.01, None]
_TIME_STEPS_SECONDS = [
    0,
    1,
    -1,
    3599,
    3600,
    21_599,
    21_600,
    82_800,
    86_399,
    86_400,
    86_401,
    172_800,
    259_200,
]
_LATS = [51.28, 51.285, 51.2849, 51.3, 51.32]
_LONS = [-0.005, -0.0049, 0.0, 0.005, 0.03]
_EDGE_COORDINATES = [
    (90.0, 180.0),
    (-90.0, -180.0),
    (-1.005, 1.005),
    (None, 0.0),
    (51.686, 0.236),
]
_TAGS = {
    "amenity": ["hospital", "Hospital", ""],
    "name": ['É "\\', "😀", "null"],
    "highway": ["", "a;b"],
    "building": ["yes"],
    "landuse": ["grass"],
    " amenity": ["hospital"],
    "": ["amenity"],
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write a data directory of edge-case rows, leaving the landed file tables empty."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_coordinates() -> tuple:
        return (
            choice(_EDGE_COORDINATES)
            if rng.random() < 0.1
            else (choice(_LATS), choice(_LONS))
        )

    def random_tags() -> str | None:
        tags = {
            key: choice(_TAGS[key])
            for key in rng.sample(list(_TAGS), choice([0, 2, 4]))
        }
        return choice([json.dumps(tags), json.dumps(tags, ensure_ascii=False), None])

    def random_report(fetch_id: int) -> dict:
        dt = (
            to_epoch_seconds(
                choice(["2023-12-31", "2024-02-28", "2024-12-30", "2025-06-29"])
            )
            + choice(_TIME_STEPS_SECONDS)
            + choice(_TIME_STEPS_SECONDS)
        )
        temps = {name: choice(_KELVINS) for name in ("temp", "temp_min", "temp_max")}
        optional_fields = {
            "id": choice([1, 2, -3]),
            "name": choice(_NAMES),
            "dt": choice([0, 9_223_372_036]) if rng.random() < 0.004 else dt,
            "coord": dict(zip(("lat", "lon"), random_coordinates())),
            "main": temps | {"humidity": choice([-1, 0, 100, 101, None])},
            "wind": {"speed": choice([0.0, 9.5, None])},
            "clouds": {"all": choice([0, 100, None])},
            "rain": {"mm_1h": choice([0.0, 0.01, 9.99, 10.0, None])},
            "weather": [
                choice([{"main": "Rain"}, {"main": ""}, {}, None])
                for _ in range(rng.randrange(4))
            ],
        }
        fetched_at = at("1970-01-01") + timedelta(
            seconds=dt + choice([-60, 0, 604_800, 604_800.5])
        )
        present_fields = {
            name: value
            for name, value in optional_fields.items()
            if rng.random() < 0.95
        }
        return present_fields | {"fetch_id": fetch_id, "fetched_at": fetched_at}

    def random_area(area_id: int) -> tuple:
        rings = [
            [(rng.uniform(-0.1, 0.1), rng.uniform(51.2, 51.4)) for _ in range(n)]
            for n in (7, 3)
        ]
        wkb = make_polygon_wkb(
            *[[*ring, ring[0]] for ring in rings], order=choice("<>")
        )
        kind = choice(["boundary", "boundary", "flood", "flood", None])
        srid = choice([4326, 4326, None, 3857, 1])
        return (
            area_id,
            choice(_NAMES),
            kind,
            choice([8, 10, None]),
            choice([1, 3, None]),
            srid,
            wkb,
        )

    def random_tile(tile_id: int) -> tuple:
        values = [
            choice([0.0, 0.5, 9000.0, -1.0, math.nan, math.inf, None])
            for _ in range(rng.randrange(90))
        ]
        return (
            tile_id,
            choice([-0.05, 0.0, 0.15]),
            choice([51.3, 51.35]),
            1 / 240,
            choice([1, 7, 12]),
            values or None,
        )

    def random_metric_point() -> tuple:
        ts = at("2025-12-31 23:30") + timedelta(
            seconds=300 * rng.randrange(12) + choice([0, 299.999999])
        )
        metric = choice(
            ["CPUUtilization"] * 3
            + ["Errors", "errors", "4xxErrors", "FailedSteps", "QueryDuration"]
        )
        delay = timedelta(seconds=choice([-5, 0, 600.000001, 600.000002, 900, 901]))
        return (
            choice(["a", "", None]),
            metric,
            ts,
            choice([0.0, 1.0, 10.0, 80.0, 81.0, 160.0, None]),
            ts + delay,
        )

    def add_duplicates(rows: list) -> list:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
        )

    nodes_by_way = {
        way_id: [rng.randrange(-5, 62) for _ in range(choice([1, 3, 5]))]
        for way_id in range(60)
    }
    way_node_rows = [
        (way_id, 2 * seq, node)
        for way_id, nodes in nodes_by_way.items()
        for seq, node in enumerate(nodes + nodes[:1])
    ]
    node_keys = [
        (node_id, version)
        for node_id in range(-5, 60)
        for version in rng.sample(range(4), choice([1, 2]))
    ]
    return write_tables(
        output_dir,
        weather_reports=add_duplicates(
            [random_report(fetch_id) for fetch_id in range(600)]
        ),
        map_nodes=add_duplicates(
            [
                (*node_key, *random_coordinates(), random_tags())
                for node_key in node_keys
            ]
        ),
        map_ways=add_duplicates([(way_id, random_tags()) for way_id in nodes_by_way]),
        way_nodes=add_duplicates(way_node_rows),
        map_areas=[random_area(area_id) for area_id in range(-3, 45)],
        city_codes=list(_CODES.items()),
        demographics=[
            (
                line * 99_991,
                choice(_REGIONS),
                choice(_YEARS),
                choice(_POPULATION_VALUES),
            )
            for line in range(-20, 130)
        ],
        flood_risks=[
            (
                choice(_REGIONS),
                choice([2023, 2024, 2025, None]),
                choice([0.0, 1.0, None]),
            )
            for _ in range(60)
        ],
        population_tiles=add_duplicates(
            [random_tile(tile_id) for tile_id in range(20)]
        ),
        service_metrics=add_duplicates([random_metric_point() for _ in range(500)]),
    )
