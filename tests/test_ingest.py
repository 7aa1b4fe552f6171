"""Tests for JSON, XML and CSV ingestion from the landing zone. Malformed files are corrupted intentionally."""

import json
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as budget
from hypothesis import strategies as st
from pyspark import TaskContext

from riskfuse.plans.grid.density import landing_to_grid_index
from riskfuse.plans.ingest.audits import (
    ingest_throughput,
    landing_file_audit,
    weather_schema_census,
)
from riskfuse.plans.ingest.maps import ingest_xml, map_nodes_ingest, map_ways_ingest
from riskfuse.plans.ingest.sql import INGESTED_REPORTS
from riskfuse.plans.ingest.weather import (
    ingest_weather,
    weather_all_members,
    weather_ingest,
)
from riskfuse.plans.maps.nodes import map_nodes_upsert
from riskfuse.plans.population.figures import clean_population_csv
from riskfuse.schemas import LANDED_FILES_SCHEMA
from riskfuse.sources.landing import read_landing_folder
from riskfuse.sources.weather_json import classify_weather_files, parse_weather_files
from tests.builders import at, make_landed_files, node, read_rows
from tests.support import assert_rows_equal, settings, fetch_sql_rows


def make_map_extract(content: str, size_bytes: int = 50_000) -> str:
    """Build an OSM extract padded to exactly ``size_bytes`` bytes."""
    document = f"<osm>{content}</osm>"
    return document + " " * (size_bytes - len(document.encode()))


def weather_status(body: str) -> str:
    try:
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        return "unreadable"
    if not isinstance(payload, dict):
        return "unreadable"
    return "ok" if any(value is not None for value in payload.values()) else "blank"


def map_status(body: str, min_bytes: int = 50_000) -> str:
    if len(body.encode()) < min_bytes:
        return "undersized"
    try:
        ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return "unreadable"
    return "ok"


def read_expected_nodes(data_dir: str):
    """Yield (object key, id, version, coordinates if valid, tags, visibility) for each node in the valid extracts."""
    for file in sorted(
        read_rows(data_dir, "map_files"), key=lambda file: file["object_key"]
    ):
        if file["object_key"].endswith(".osm") and map_status(file["body"]) == "ok":
            for element in ElementTree.fromstring(file["body"]).iter("node"):
                lat, lon = (float(element.get(axis, "nan")) for axis in ("lat", "lon"))
                coords = (lat, lon) if abs(lat) <= 90 and abs(lon) <= 180 else None
                tags = {tag.get("k"): tag.get("v") for tag in element}
                id_and_version = int(element.get("id")), int(element.get("version"))
                yield file["object_key"], *id_and_version, coords, tags, element.get(
                    "visible"
                ) != "false"


def assert_statuses(spark, bodies):
    files_df = spark.createDataFrame(
        make_landed_files({f"{n}.json": body for n, body in enumerate(bodies)}),
        LANDED_FILES_SCHEMA,
    )
    expected = [(f"{n}.json", weather_status(body)) for n, body in enumerate(bodies)]
    for classify in (classify_weather_files, parse_weather_files):
        assert_rows_equal(classify(files_df).select("object_key", "status"), expected)


@pytest.mark.parametrize(
    "known",
    ["", '"id": 7, "main": {"temp": 1.5}, "weather": [{"main": "Rain"}], "dt": 9, '],
)
def test_corrupted_json_status_matches_strict_parser(spark, known):
    body = "{" + known + '"a": {"b": [1, -2.5e3, {"c": "x\\n"}], "d": true}, "e": null}'
    offsets = range(len(body) + 1)
    bodies = [body[:i] for i in offsets] + [body[:i] + body[i + 1 :] for i in offsets]
    bodies += [body[:i] + char + body[i:] for i in offsets for char in "{}[],:\"'0\n/"]
    bodies += [
        body + body,
        f"{body},{body}",
        body + "]}",
        body + ',{"seal":"1"}]}',
        f"[{body}]",
        "﻿" + body,
    ]
    assert_statuses(
        spark,
        [
            *bodies,
            "null",
            '""',
            "{}",
            '{"a": NaN}',
            '{"a": null}',
            '{"a": ""}',
            '{"a": 1, "a": 2}',
        ],
    )


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)


@budget(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(json_values, min_size=30, max_size=40))
def test_arbitrary_json_status_matches_strict_parser(spark, values):
    assert_statuses(
        spark, [json.dumps(value, indent=1, ensure_ascii=False) for value in values]
    )


def test_type_mismatch_nulls_only_the_affected_field(spark, tables):
    bodies = {
        "a_20251103T042320Z.json": {
            "main": {"temp": "n/a", "humidity": 70},
            "weather": [1, None, {}],
            "id": 1,
        },
        "b_20251399T042320Z.json": {
            "main": [{"temp": 1}],
            "coord": {"lat": 5, "lon": "2"},
            "weather": {},
            "id": 2,
        },
        "c.json": {
            "id": "3",
            "main": {"temp": 290, "humidity": 7.5},
            "weather": [],
            "name": " Zürich ",
        },
    }
    data_dir = tables(
        weather_files=make_landed_files(
            {key: json.dumps(body, indent=2) for key, body in bodies.items()}
        )
    )
    assert_rows_equal(
        weather_ingest(spark, data_dir).drop("object_key", "dt", "clouds_all"),
        [
            (at("2025-11-03 04:23:20"), 1, None, None, None, None, 70, 3),
            (None, 2, None, 5.0, None, None, None, None),
            (None, None, " Zürich ", None, None, 290.0, None, 0),
        ],
    )


def test_random_type_mismatches_preserve_valid_fields(spark, tables):
    rng = random.Random(12)
    fuzz_values = [
        None,
        "",
        "n/a",
        "7",
        "NaN",
        True,
        7,
        7.5,
        10**30,
        [],
        [1],
        [{"temp": 1}],
        [[]],
        {},
        {"temp": {"a": []}},
    ]
    response = {
        "id": 5,
        "coord": {"lat": 51.5, "lon": 0},
        "main": {"temp": 280.5, "temp_min": 1, "humidity": 70},
        "weather": [{"main": "Rain"}, {"main": "Mist"}],
        "clouds": {"all": 9},
        "rain": {"mm_1h": 1},
        "seal": "1",
        "fault": "none",
    }

    def corrupt(value):
        if rng.random() < 0.2:
            return rng.choice(fuzz_values)
        if isinstance(value, dict):
            return {
                name: corrupt(value[name])
                for name in rng.sample(list(value), len(value))
            }
        return list(map(corrupt, value)) if isinstance(value, list) else value

    def extract_number(value, path: str, dtype: type):
        for name in path.split("."):
            value = value.get(name) if isinstance(value, dict) else None
        return (
            dtype(value)
            if type(value) in (int, dtype) and (dtype is float or value < 2**63)
            else None
        )

    bodies = {
        f"{n}.json": {name: corrupt(value) for name, value in response.items()}
        for n in range(3000)
    }
    field_types = {
        "id": int,
        "coord.lat": float,
        "coord.lon": float,
        "main.temp": float,
        "main.humidity": int,
    }
    condition_counts = {
        key: len(body["weather"])
        for key, body in bodies.items()
        if isinstance(body["weather"], list)
    }
    data_dir = tables(
        weather_files=make_landed_files(
            {key: json.dumps(body) for key, body in bodies.items()}
        )
    )
    assert_rows_equal(
        weather_ingest(spark, data_dir).select(
            "object_key", "id", "lat", "lon", "temp", "humidity", "conditions"
        ),
        [
            (
                key,
                *(extract_number(body, *field) for field in field_types.items()),
                condition_counts.get(key),
            )
            for key, body in bodies.items()
        ],
    )


def test_rain_accepts_both_field_names(spark, lake):
    bodies = {
        "a.json": '{"rain": {"1h": 2}}',
        "b.json": '{"id": 1, "rain": {"mm_1h": 3}}',
        "c.json": '{"id": 1}',
    }
    processed_df = ingest_weather(
        spark.createDataFrame(make_landed_files(bodies), LANDED_FILES_SCHEMA), lake
    )
    assert_rows_equal(
        processed_df.select("object_key", "rain"),
        zip(bodies, [{"mm_1h": 2.0}, {"mm_1h": 3.0}, None]),
    )


def test_observation_time_requires_integer_epoch_seconds(spark, tables):
    observed_at = at("2025-09-12 12:26:40")
    cases = {
        "1757680000": observed_at,
        '"001757680000"': observed_at,
        "-1": at("1969-12-31 23:59:59"),
    }
    cases |= {"9223372036": at("2262-04-11 23:47:16")}
    cases |= dict.fromkeys(
        [
            "9223372037",
            "1757680000000",
            "1.5",
            '"-1"',
            '" 1"',
            '"soon"',
            "true",
            "[1]",
            "1" * 30,
        ]
    )
    data_dir = tables(
        weather_files=make_landed_files(
            {f"{dt}.json": f'{{"dt": {dt}}}' for dt in cases}
        )
    )
    expected = [(f"{raw_dt}.json", timestamp) for raw_dt, timestamp in cases.items()]
    assert_rows_equal(
        weather_ingest(spark, data_dir).select("object_key", "dt"), expected
    )


def test_weather_files_are_ingested_exactly_once(spark, lake, tmp_path):
    landing_dir = tmp_path / "inbox"

    def run_ingest():
        return ingest_weather(
            read_landing_folder(spark, str(landing_dir)), lake
        ).select("id", "wind.speed")

    assert_rows_equal(run_ingest(), [])
    (landing_dir / "day=1").mkdir(parents=True)
    (landing_dir / "day=1" / "good.json").write_text(
        '{\n"id": 1,\n"wind": {"speed": 2}\n}'
    )
    (landing_dir / "bad.json").write_text("<html>")
    (landing_dir / "100% empty.json").touch()
    (landing_dir / "other.JSON").write_text('{"id": 9}')
    assert_rows_equal(run_ingest(), [(1, 2.0)])
    (landing_dir / "later.json").write_text('{"id": 2}')
    assert_rows_equal(run_ingest(), [(1, 2.0), (2, None)])
    quarantined_df = spark.read.parquet(lake.quarantine("weather")).select(
        "status", "body"
    )
    assert_rows_equal(quarantined_df, [("unreadable", "<html>"), ("unreadable", "")])


def test_all_response_fields_are_stored_with_raw_values(spark, tables, lake):
    body = r"""{"dt": "17", "main": {"temp": "n/a", "pressure": 1013}, "A": 1, "A": [[], {"b": null}, [false, -2.5e1]],
        "rain": {}, "note": "caf\u00e9\n"}"""
    leaves = [
        ("dt", "string", None, "17"),
        ("main.temp", "string", None, "n/a"),
        ("note", "string", None, "café\n"),
    ]
    leaves += [
        ("main.pressure", "number", 1013.0, None),
        ("A[0]", "array", None, None),
        ("A[1].b", "null", None, None),
    ]
    leaves += [
        ("A[2][0]", "boolean", None, "false"),
        ("A[2][1]", "number", -25.0, None),
    ]
    leaves += [("rain", "object", None, None)]
    data_dir = tables(
        weather_files=make_landed_files(
            {"a.json": body, "b.json": body, "c.json": body[:-1], "d.txt": body}
        )
    )
    for _ in range(2):
        stored_df = weather_all_members(spark, data_dir, lake.root)
        assert_rows_equal(
            stored_df, [(key, *leaf) for key in ("a.json", "b.json") for leaf in leaves]
        )


def test_task_retries_do_not_duplicate_reports(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost an executor")

    files_df = spark.createDataFrame(
        make_landed_files({f"{n}.json": f'{{"id": {n}}}' for n in range(50)}),
        LANDED_FILES_SCHEMA,
    )
    assert_rows_equal(
        ingest_weather(
            files_df.mapInArrow(fail_first_attempt, LANDED_FILES_SCHEMA), lake
        ).select("id"),
        zip(range(50)),
    )


def test_schema_census_distinguishes_all_json_types(spark, tables):
    bodies = {
        "a.json": '{"A": [[1, 3.0], {"b": null}], "A": true, "c": "", "d": 1e2}',
        "b.json": '{"c": NaN}',
    }
    path_types = {
        "A": ["array", "boolean"],
        "A[]": ["array", "object"],
        "A[][]": ["integer", "float"],
    }
    path_types |= {"A[].b": ["null"], "c": ["string"], "d": ["float"]}
    census_df = weather_schema_census(
        spark, tables(weather_files=make_landed_files(bodies))
    )
    assert_rows_equal(
        census_df.select("path", "json_type", "files"),
        [(p, json_type, 1) for p in path_types for json_type in path_types[p]],
    )


def test_ingest_latency_uses_last_timestamp_in_object_key(spark, tables):
    keys = [
        "20200101T000000Z/x_20251103T035959Z.json",
        "y_20251103T050001Z",
        "z_20251103T040000Z_20251103T990000Z",
    ]
    result_df = ingest_throughput(
        spark, tables(map_files=make_landed_files(dict.fromkeys(keys, "é")))
    )
    assert_rows_equal(result_df.drop("day"), [("map", 3, 6, 1800.0, 3601, 1)])


def test_map_ingest_loads_valid_nodes_and_quarantines_invalid_extracts(
    spark, tables, lake
):
    nodes_xml = (
        '<node id="1" lat="90" lon="-180"><tag k="b" v="old"/><tag k=" A" v=""/><tag k="b" v="é &amp; &quot;"/></node>'
        '<node id="2" version="3" lat="1" lon="2"/><node id="3" lat="91" lon="0"/><node id="4" lat="NaN" lon="0"/>'
        '<node id="5.5" lat="0" lon="0"/><node id="6" visible="false"/><way id="7"><tag k="x" v="y"/></way>'
    )
    bodies = {
        "good.osm": make_map_extract(nodes_xml),
        "small.osm": make_map_extract(nodes_xml, 49_999),
        "other.OSM": make_map_extract(nodes_xml),
        "cut.osm": make_map_extract(nodes_xml).replace("</osm>", "<node "),
        "trailing.osm": make_map_extract(nodes_xml) + "<osm>",
    }
    data_dir = tables(map_files=make_landed_files(bodies))
    expected = [
        ("good.osm", 1, None, 90.0, -180.0, '{"b":"é & \\""," A":""}'),
        ("good.osm", 2, 3, 1.0, 2.0, "{}"),
    ]
    for _ in range(2):
        assert_rows_equal(map_nodes_ingest(spark, data_dir, lake.root), expected)
    quarantined_df = spark.read.parquet(lake.quarantine("map_nodes")).select(
        "object_key", "status"
    )
    assert_rows_equal(
        quarantined_df,
        zip(list(bodies)[1:], ["undersized", "ignored", "unreadable", "unreadable"]),
    )
    assert_rows_equal(map_nodes_ingest(spark, data_dir, box=(2, 1, 3, 2)), expected[1:])


def test_ingested_ways_match_elementtree(spark, medium_data, lake):
    expected = [
        (
            file["object_key"],
            int(way.get("id")),
            [int(node_ref.get("ref")) for node_ref in way.iter("nd")],
        )
        for file in read_rows(medium_data, "map_files")
        if file["object_key"].endswith(".osm")
        and map_status(file["body"], min_bytes=0) == "ok"
        for way in ElementTree.fromstring(file["body"]).iter("way")
    ]
    assert map_ways_ingest(spark, medium_data, lake.root).count() == len(expected) > 0
    assert_rows_equal(
        spark.read.parquet(lake.processed("map_ways")).select(
            "object_key", "id", "refs"
        ),
        expected,
    )


def test_binary_extract_is_unreadable(spark, lake, tmp_path):
    (tmp_path / "noise.osm").write_bytes(b"\xff\xfe<osm/>" * 10_000)
    assert_rows_equal(
        ingest_xml(read_landing_folder(spark, str(tmp_path), "*.osm"), lake), []
    )


def test_ingested_nodes_match_elementtree(spark, medium_data):
    expected = [
        (
            key,
            node_id,
            version,
            *coords,
            json.dumps(tags, ensure_ascii=False, separators=(",", ":")),
        )
        for key, node_id, version, coords, tags, _ in read_expected_nodes(medium_data)
        if coords
    ]
    assert_rows_equal(map_nodes_ingest(spark, medium_data), expected)


def test_landing_file_audit_matches_reference_implementation(spark, medium_data):
    expected = []
    for source, suffix, classify in (
        ("weather", ".json", weather_status),
        ("map", ".osm", map_status),
    ):
        first_key_by_body = {}
        for key, _, body in sorted(
            tuple(file.values()) for file in read_rows(medium_data, f"{source}_files")
        ):
            status = classify(body) if key.endswith(suffix) else "ignored"
            first_key = (
                first_key_by_body.setdefault(body, key) if status == "ok" else key
            )
            expected.append(
                (
                    source,
                    key,
                    len(body.encode()),
                    status,
                    None if first_key == key else first_key,
                )
            )
    assert_rows_equal(landing_file_audit(spark, medium_data), expected)


def test_node_upsert_matches_reference_implementation(spark, medium_data):
    expected = {}
    for row in sorted(
        read_rows(medium_data, "map_nodes"), key=lambda row: row["version"]
    ):
        amenity = json.loads(row["tags"] or "{}").get("amenity")
        expected[row["id"]] = row["version"], row["lat"], row["lon"], amenity, "kept"
    elements = sorted(read_expected_nodes(medium_data), key=lambda element: element[2])
    latest_by_id = {
        node_id: (version, coords, tags, visible)
        for _, node_id, version, coords, tags, visible in elements
        if coords or not visible
    }
    for node_id, (version, coords, tags, visible) in latest_by_id.items():
        if node_id not in expected or version > expected[node_id][0]:
            action = "updated" if expected.pop(node_id, None) else "inserted"
            if visible:
                expected[node_id] = version, *coords, tags.get("amenity"), action
    assert_rows_equal(
        map_nodes_upsert(spark, medium_data),
        [(node_id, *rest) for node_id, rest in expected.items()],
    )


def test_node_upsert_is_idempotent(spark, tables, lake):
    bodies = {
        "a.osm": make_map_extract(
            '<node id="1" version="2" visible="false"/><node id="3" version="1" lat="1" lon="1"/>'
        ),
        "b.osm": make_map_extract(
            '<node id="2" version="1" visible="false"/><node id="2" version="5" lat="99" lon="0"/>'
            '<node id="3" version="1" lat="3" lon="3"/><node id="3" version="1" lat="2" lon="2"/>'
        ),
    }
    data_dir = tables(
        map_nodes=[node(1, 0.0, 0.0), node(2, 0.0, 0.0)],
        map_files=make_landed_files(bodies),
    )
    for actions in (["kept", "inserted"], ["kept", "kept"]):
        merged_df = map_nodes_upsert(spark, data_dir, lake.root).select(
            "id", "lat", "action"
        )
        assert_rows_equal(merged_df, zip([2, 3], [0.0, 2.0], actions))


def test_landing_to_grid_index_resumes_after_partial_run(spark, medium_data, lake):
    def snap_to_grid(coords):
        return tuple(
            float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for value in coords
        )

    coords_sql = f"SELECT lat, lon FROM ({INGESTED_REPORTS}) WHERE dt IS NOT NULL AND lat + lon IS NOT NULL"
    report_counts = Counter(map(snap_to_grid, fetch_sql_rows(medium_data, coords_sql)))
    node_counts = Counter(
        snap_to_grid(element[3])
        for element in read_expected_nodes(medium_data)
        if element[3]
    )
    expected = [
        (
            *c,
            report_counts[c],
            node_counts[c],
            report_counts[c] * node_counts[c],
            report_counts[c] * node_counts[c] * 0.1,
        )
        for c in report_counts & node_counts
    ]

    assert (
        landing_to_grid_index(spark, medium_data, lake.root, stop_after="ingest")
        is None
    )
    assert_rows_equal(landing_to_grid_index(spark, medium_data, lake.root), expected)


def test_density_index_requires_only_raw_zone(spark, lake):
    bodies = {
        "weather/a.json": '{"dt": 1, "coord": {"lat": 1, "lon": 2}}',
        "geospatial/a.osm": make_map_extract(
            '<node id="1" lat="1" lon="2"/><node id="2" lat="1.001" lon="2"/>'
        ),
    }
    for name, body in bodies.items():
        Path(lake.raw(name)).parent.mkdir(parents=True)
        Path(lake.raw(name)).write_text(body)
    assert_rows_equal(
        landing_to_grid_index(spark, lake.root, lake.root), [(1.0, 2.0, 1, 2, 2, 0.2)]
    )


def test_population_csv_columns_are_resolved_by_name(spark, lake, tmp_path):
    csv_path = tmp_path / "feed.csv"
    csv_path.write_text(
        "population,note,year,region_code,line_id\n"
        '" 12.6 ",,2020,007,1\n"1,200",,mid-2021, lon ,2\n,,2020,LON,3\n5,,2020,"",4\n'
    )
    assert_rows_equal(
        clean_population_csv(spark, str(csv_path), lake),
        [(1, "007", 2020, 12), (2, " lon ", None, None)],
    )
    csv_path.write_text("line_id,region_code,year\n1,LON,2020\n")
    with pytest.raises(
        ValueError, match=r"lacks the required column\(s\) \['population'\]"
    ):
        clean_population_csv(spark, str(csv_path), lake)


def test_missing_line_ids_are_generated_in_file_order(spark, lake, tmp_path):
    (tmp_path / "feed").mkdir()
    for name, populations in {
        "2024.csv": range(1, 100),
        "2025.csv": range(100, 700),
    }.items():
        lines = [
            "region_code,year,population",
            *(f"LON,2020,{population}" for population in populations),
        ]
        (tmp_path / "feed" / name).write_text("\n".join(lines))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        cleaned_df = clean_population_csv(spark, str(tmp_path / "feed"), lake)
    assert_rows_equal(
        cleaned_df.select("line_id", "population"), [(n, n) for n in range(1, 700)]
    )
