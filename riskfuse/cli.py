"""Command-line interface. Failed commands exit with status 1 so that schedulers can detect the failure."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskfuse.functions.grid import GREATER_LONDON
from riskfuse.jobs import JOBS, JOBS_BY_SUBJECT
from riskfuse.lake import Lake, cleanup_scratch_tables
from riskfuse.plans.areas.extracts import build_boundary_table_from_lake
from riskfuse.plans.ingest.maps import NODES, WAYS, ingest_pbf, ingest_xml
from riskfuse.plans.ingest.rasters import ingest_rasters
from riskfuse.plans.ingest.tables import publish_tables
from riskfuse.plans.ingest.weather import ingest_weather
from riskfuse.plans.population.figures import clean_population_csv
from riskfuse.plans.regional.daily import DailyInputs, write_daily_index
from riskfuse.session import build_session
from riskfuse.sinks.files import MAX_COMPACTED_FILES, compact
from riskfuse.sources.landing import (
    list_landing_folder,
    read_landing_folder,
    stream_landing_folder,
)
from riskfuse.sources.tables import read_tables, stream_table, get_table_path
from riskfuse.streaming.alarms import AlarmStream
from riskfuse.streaming.indices import score_report_stream, track_grid_density
from riskfuse.streaming.weather import (
    deduplicate_stream,
    ingest_weather_stream,
    track_latest_weather,
)

log = logging.getLogger(__name__)

FORMATS = ("weather-json", "osm-xml", "osm-pbf", "population-csv", "geotiff")
STREAMS = (
    "weather-ingest",
    "weather-dedupe",
    "city-latest",
    "vulnerability-index",
    "grid-density",
    "alarms",
)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    job, options = JOBS[args.job], dict(args.set)
    _, _, *parameters = inspect.signature(job).parameters
    if unknown_options := sorted(options.keys() - parameters):
        raise ValueError(
            f"{args.job} has no parameter(s) {unknown_options}; it has {parameters}"
        )
    if args.lake and "output_dir" in parameters:
        options["output_dir"] = args.lake
    result_df = job(spark, args.data, **options)
    if args.save and result_df is not None:
        result_df.write.parquet(args.save)
        return spark.read.parquet(args.save)
    return result_df


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lake = Lake.at(spark, args.lake)
    landing_dir = args.landing
    table = WAYS if args.ways else NODES
    match args.format:
        case "weather-json":
            return ingest_weather(
                read_landing_folder(spark, landing_dir, "*.json"), lake
            )
        case "osm-xml":
            return ingest_xml(
                read_landing_folder(spark, landing_dir, "*.osm"),
                lake,
                table,
                args.box,
                args.min_bytes,
            )
        case "osm-pbf":
            return ingest_pbf(
                list_landing_folder(spark, landing_dir, "*.osm.pbf"),
                lake,
                table,
                args.box,
                args.min_bytes,
            )
        case "population-csv":
            return clean_population_csv(spark, landing_dir, lake)
        case "geotiff":
            return ingest_rasters(list_landing_folder(spark, landing_dir), lake)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lake = Lake.at(spark, args.lake)

    def read_stream(table_name: str) -> DataFrame:
        return stream_table(
            spark,
            get_table_path(args.data, table_name),
            table_name,
            args.files_per_batch,
        )

    match args.stream:
        case "weather-ingest":
            files_df = stream_landing_folder(
                spark, args.data, "*.json", args.files_per_batch
            )
            return ingest_weather_stream(files_df, lake)
        case "weather-dedupe":
            return deduplicate_stream(read_stream("weather_reports"), lake)
        case "city-latest":
            return track_latest_weather(read_stream("weather_reports"), lake)
        case "vulnerability-index":
            static_dfs = read_tables(spark, args.data, "city_codes", "demographics")
            return score_report_stream(
                read_stream("weather_reports"), *static_dfs, lake
            )
        case "grid-density":
            return track_grid_density(
                read_stream("weather_reports"), read_stream("map_nodes"), lake
            )
        case "alarms":
            return AlarmStream(lake).run(read_stream("service_metrics"), args.ended)


def _boundaries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_boundary_table_from_lake(spark, Lake.at(spark, args.lake), args.box)


def _tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return publish_tables(spark, Lake.at(spark, args.lake))


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    inputs = DailyInputs(args.weather, args.demographics, args.nodes, args.floods)
    return write_daily_index(spark, inputs, args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return compact(spark, args.source, args.target, args.files)


def _option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskfuse", description="Urban vulnerability indices on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")

    run_parser = subparsers.add_parser("run", help="run a job on a data folder")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'list' prints"
    )
    run_parser.add_argument("data", help="the folder of input tables")
    run_parser.add_argument("--lake", help="where a job that stores something does so")
    run_parser.add_argument("--save", help="a new folder for the result, as Parquet")
    run_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        help="a parameter, as name=value",
    )
    run_parser.set_defaults(action=_run)

    ingest_parser = subparsers.add_parser(
        "ingest", help="take a folder of landed files into the processed zone"
    )
    ingest_parser.add_argument("format", choices=FORMATS)
    ingest_parser.add_argument("landing", help="the folder of landed files")
    ingest_parser.add_argument("--lake", required=True)
    ingest_parser.add_argument(
        "--box", type=float, nargs=4, help="west south east north, for map extracts"
    )
    ingest_parser.add_argument(
        "--ways", action="store_true", help="take ways and relations in place of nodes"
    )
    ingest_parser.add_argument(
        "--min-bytes",
        type=int,
        default=0,
        help="skip and list the smaller map extracts",
    )
    ingest_parser.set_defaults(action=_ingest)

    boundaries_parser = subparsers.add_parser(
        "boundaries", help="build the boundary table from ingested extracts"
    )
    boundaries_parser.add_argument("--lake", required=True)
    boundaries_parser.add_argument(
        "--box", type=float, nargs=4, help="west south east north"
    )
    boundaries_parser.set_defaults(action=_boundaries, box=GREATER_LONDON)

    tables_parser = subparsers.add_parser(
        "tables", help="lay out what was ingested as a data folder, processed/tables"
    )
    tables_parser.add_argument("--lake", required=True)
    tables_parser.set_defaults(action=_tables)

    stream_parser = subparsers.add_parser(
        "stream", help="work through what has arrived since the last run"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "data", help="the folder of growing tables; for weather-ingest, of landed files"
    )
    stream_parser.add_argument("--lake", required=True)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--ended",
        action="store_true",
        help="for alarms: no more will come, so close all periods",
    )
    stream_parser.set_defaults(action=_stream)

    daily_parser = subparsers.add_parser(
        "daily", help="write the daily index from inputs in separate places"
    )
    for path_option in (*DailyInputs._fields, "output"):
        daily_parser.add_argument(f"--{path_option}", required=True)
    daily_parser.set_defaults(action=_daily)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a folder of small Parquet files"
    )
    compact_parser.add_argument("source")
    compact_parser.add_argument("target")
    compact_parser.add_argument("--files", type=int, default=MAX_COMPACTED_FILES)
    compact_parser.set_defaults(action=_compact)
    return parser


def _print_jobs() -> None:
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__:32}{job.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskfuse").setLevel(logging.INFO)
    spark = build_session(f"riskfuse {args.command}")
    try:
        result_df = args.action(spark, args)
        if result_df is not None:
            result_df.show()
    except Exception:
        log.exception("riskfuse %s failed", args.command)
        return 1
    finally:
        cleanup_scratch_tables(spark)
    return 0
