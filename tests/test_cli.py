"""Tests for the command-line interface."""

import json

from riskfuse.cli import main
from riskfuse.jobs import JOBS
from riskfuse.plans.ingest.tables import publish_tables
from tests.builders import node
from tests.support import assert_rows_equal


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_accepts_parameters_and_saves_result(spark, tables, tmp_path):
    data_dir = tables(map_nodes=[node(1, 2.0, 1.0), node(2, 2.01, 1.0)])
    output_path = str(tmp_path / "saved")
    assert (
        main(
            [
                "run",
                "nodes_in_bbox",
                data_dir,
                "--set",
                "box=[-1, -1, 1, 2]",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(output_path).select("id"), [(1,)])


def test_run_accepts_unused_lake_option_but_rejects_unknown_parameters(
    empty_data, lake, caplog
):
    assert main(["run", "nodes_in_bbox", empty_data, "--lake", lake.root]) == 0
    assert main(["run", "nodes_in_bbox", empty_data, "--set", "boxes=1"]) == 1
    assert "has no parameter(s) ['boxes']; it has ['box']" in caplog.text


def test_raw_files_to_daily_index_end_to_end(spark, lake, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "London.json").write_text(
        '{"name": "London", "dt": 1757680000}'
    )
    (tmp_path / "people.csv").write_text("region_code,year,population\nLON,2025,8900\n")
    input_paths = {
        name: lake.processed(name)
        for name in ("weather", "demographics", "nodes", "floods")
    }
    commands = [
        ["stream", "weather-ingest", str(tmp_path / "inbox"), "--lake", lake.root],
        ["ingest", "weather-json", str(tmp_path / "inbox"), "--lake", lake.root],
        ["ingest", "population-csv", str(tmp_path / "people.csv"), "--lake", lake.root],
        [
            "daily",
            *(f"--{name}={path}" for name, path in input_paths.items()),
            "--output",
            lake.curated("uvi"),
        ],
        ["compact", lake.curated("uvi"), lake.curated("compact"), "--files", "1"],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert_rows_equal(
        spark.read.parquet(lake.curated("compact")).drop("timestamp"), [("LON", 2.67)]
    )
    assert spark.read.parquet(lake.processed("weather_stream")).count() == 1
    assert_rows_equal(
        publish_tables(spark, lake), [("weather_reports", 1), ("demographics", 1)]
    )


def test_tables_command_publishes_ingested_files_and_dedupe_keeps_latest_fetch(
    spark, lake, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for second in range(10):
        response = {
            "id": 1,
            "name": "London",
            "dt": 1757680000,
            "main": {"temp": 280 + second},
        }
        (tmp_path / "inbox" / f"London_20250912T13000{second}Z.json").write_text(
            json.dumps(response)
        )
    assert main(["tables", "--lake", lake.root]) == 1
    assert (
        main(["ingest", "weather-json", str(tmp_path / "inbox"), "--lake", lake.root])
        == 0
    )
    assert main(["tables", "--lake", lake.root]) == 0
    assert_rows_equal(
        JOBS["weather_dedupe"](spark, lake.processed("tables")).select(
            "temp", "fetches"
        ),
        [(289.0, 10)],
    )


def test_osm_extract_to_boundary_table_end_to_end(spark, lake, tmp_path):
    node_coords = {
        1: (0, 0),
        2: (0, 4),
        3: (4, 4),
        4: (4, 0),
        5: (7, 7),
        6: (7, 8),
        7: (8, 8),
    }
    nodes_xml = "".join(
        f'<node id="{node_id}" lat="{lat}" lon="{lon}"/>'
        for node_id, (lat, lon) in node_coords.items()
    )
    ways_and_relations_xml = """
        <way id="1"><nd ref="1"/><nd ref="2"/><nd ref="3"/></way>
        <way id="2"><nd ref="1"/><nd ref="4"/><nd ref="3"/></way>
        <way id="3"><nd ref="1"/><nd ref="2"/><nd ref="4"/><nd ref="1"/><tag k="landuse" v="grass"/></way>
        <way id="4"><nd ref="5"/><nd ref="6"/><nd ref="7"/><nd ref="5"/></way>
        <relation id="1">
            <member type="way" ref="1"/><member type="node" ref="4"/><member type="way" ref="2"/>
            <tag k="boundary" v="administrative"/><tag k="name" v="London"/><tag k="admin_level" v="8"/>
        </relation>
        <relation id="2"><member type="way" ref="4"/><tag k="boundary" v="far away"/></relation>
        <relation id="3"><member type="way" ref="1"/><tag k="boundary" v="left open"/></relation>
    """
    (tmp_path / "city.osm").write_text(
        f"<osm>{nodes_xml}{ways_and_relations_xml}</osm>"
    )
    ingest_args = ["ingest", "osm-xml", str(tmp_path / "city.osm"), "--lake", lake.root]
    commands = [
        ingest_args,
        [*ingest_args, "--ways"],
        ["boundaries", "--lake", lake.root, "--box", "0", "0", "1", "1"],
    ]
    assert [main(command) for command in commands] == [0, 0, 0]
    boundaries_df = spark.read.parquet(lake.processed("boundaries")).select(
        "area_id", "name", "kind", "admin_level", "points"
    )
    assert_rows_equal(
        boundaries_df, [(3, "London", "boundary", 8, 5), (6, None, "landuse", None, 4)]
    )
    tags_df = (
        spark.read.parquet(lake.processed("boundaries"))
        .filter("area_id = 6")
        .select("tags")
    )
    assert_rows_equal(tags_df, [('{"landuse":"grass"}',)])
    assert_rows_equal(
        spark.read.parquet(lake.quarantine("map_areas")).select("area_id", "status"),
        [(7, "missing")],
    )
    expected_counts = {"map_nodes": 7, "map_ways": 4, "way_nodes": 14, "map_areas": 2}
    assert_rows_equal(publish_tables(spark, lake), expected_counts.items())


def test_failed_write_returns_nonzero_exit_code(empty_data, tmp_path):
    (tmp_path / "file").write_text("")
    assert (
        main(["run", "regional_index", empty_data, "--lake", str(tmp_path / "file")])
        == 1
    )
