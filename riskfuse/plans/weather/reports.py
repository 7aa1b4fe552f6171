"""Deduplicate the weather archive to the latest report per city and observation time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.times import event_time, utc_year
from riskfuse.lake import Lake
from riskfuse.operators.columns import alias_columns, ensure_columns
from riskfuse.operators.latest import latest_per_key
from riskfuse.operators.partitioning import spread
from riskfuse.schemas import WEATHER_READING_TYPES
from riskfuse.sinks.versioned import VersionedTable
from riskfuse.sources.tables import read_batches, read_table
from riskfuse.sources.weather_json import extract_valid_reports, parse_weather_files

# Composite key of an observation. The timestamp comes first because its higher cardinality speeds up sorting.
OBSERVATION_KEYS = ["dt", "id"]

# Aliases for the nested fields that jobs select.
READINGS = {
    "lat": "coord.lat",
    "lon": "coord.lon",
    "temp": "main.temp",
    "temp_min": "main.temp_min",
    "temp_max": "main.temp_max",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
    "wind_deg": "wind.deg",
    "clouds_all": "clouds.all",
    "rain_mm": "rain.mm_1h",
    "conditions": "weather.main",
}

_STORED_COLUMNS = [
    *OBSERVATION_KEYS,
    "fetched_at",
    "name",
    *WEATHER_READING_TYPES,
    "weather",
]


def report_fields(*names: str) -> dict[str, str]:
    """Map each top-level column name or ``READINGS`` alias to its column path."""
    return {name: READINGS.get(name, name) for name in names}


def filter_valid_observations(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null city ID and observation time."""
    return reports.filter(F.isnotnull("id") & F.isnotnull("dt"))


def get_latest_reports(reports: DataFrame, *fields: str) -> DataFrame:
    """Return ``id``, ``dt`` and the requested fields from the latest fetch of each observation."""
    fetches = filter_valid_observations(reports).select(
        "id", "dt", "fetch_id", *alias_columns(report_fields(*fields))
    )
    return latest_per_key(fetches, OBSERVATION_KEYS, "fetch_id").drop("fetch_id")


def rain_or_zero() -> Column:
    """Return ``rain_mm`` with nulls replaced by zero, since reports omit it when there is no rain."""
    return F.zeroifnull("rain_mm")


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten the readings and primary condition into columns, dropping reports without a time or coordinates."""
    paths = report_fields(
        "clouds_all",
        "temp",
        "temp_min",
        "temp_max",
        "humidity",
        "wind_speed",
        "wind_deg",
    )
    paths_by_alias = {path.replace(".", "_"): path for path in paths.values()}
    primary_condition = F.get("weather", 0)
    return reports.filter(F.isnotnull("dt") & F.isnotnull("coord")).select(
        "fetch_id",
        "id",
        "name",
        event_time(reports).alias("dt"),
        "coord.lat",
        "coord.lon",
        *alias_columns(paths_by_alias),
        primary_condition["main"].alias("weather_main"),
        primary_condition["description"].alias("weather_desc"),
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Return the latest fetch of each observation, with its source row count and fetch count."""
    fields = report_fields("fetch_id", "name", "temp", "humidity")
    fetches = (
        filter_valid_observations(reports)
        .groupBy(*OBSERVATION_KEYS, *alias_columns(fields))
        .count()
    )
    # Struct comparison starts with the first field (fetch_id), so max() selects the latest fetch.
    latest_reports = fetches.groupBy(OBSERVATION_KEYS).agg(
        F.max(F.struct(*fields)).alias("latest"),
        F.sum("count").alias("rows_seen"),
        F.count("*").alias("fetches"),
    )
    return latest_reports.select(
        "id", event_time(reports).alias("dt"), "latest.*", "rows_seen", "fetches"
    )


def union_processed_batches(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Union processed batches with differing columns and timestamp types, adding ``year`` and ``rain_mm``."""
    null_rain = F.lit(None).cast(WEATHER_READING_TYPES["rain"])
    return ensure_columns(
        read_batches(spark, folders), {"rain": null_rain}
    ).withColumns(
        {"year": utc_year(F.unix_seconds("dt")), "rain_mm": F.col(READINGS["rain_mm"])}
    )


def get_report_store(spark: SparkSession, lake: Lake) -> VersionedTable:
    """Return the report table, partitioned by year so that a merge rewrites only the affected years."""
    return VersionedTable(
        spark, lake.processed("weather_current"), utc_year(F.unix_seconds("dt"))
    )


def upsert_landed_reports(store: VersionedTable, files: DataFrame) -> DataFrame:
    """Upsert each observation's report from its most recently landed file."""
    landed_reports = filter_valid_observations(
        extract_valid_reports(parse_weather_files(spread(files)))
    )
    latest_reports = latest_per_key(
        landed_reports, OBSERVATION_KEYS, "landed_at", "object_key"
    )
    return store.merge(latest_reports.select(_STORED_COLUMNS), OBSERVATION_KEYS)


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested weather reports into top-level columns for the warehouse."""
    return flatten_reports(read_table(spark, data_dir, "weather_reports"))


def weather_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated appends and polls, keeping one report per city and observation time."""
    return deduplicate_reports(read_table(spark, data_dir, "weather_reports"))


def weather_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed weather files into the report table, so replays update rows instead of duplicating them.

    If the table does not exist yet, it is first bootstrapped from the archive.
    """
    store = get_report_store(spark, Lake.at(spark, output_dir))
    if not store.version:
        archive = filter_valid_observations(
            read_table(spark, data_dir, "weather_reports")
        )
        latest_reports = latest_per_key(
            archive.withColumn("dt", event_time(archive)), OBSERVATION_KEYS, "fetch_id"
        )
        store.replace(latest_reports.select(_STORED_COLUMNS))
    merged = upsert_landed_reports(store, read_table(spark, data_dir, "weather_files"))
    return merged.select("id", "dt", "name", "main.temp", "main.humidity", "action")
