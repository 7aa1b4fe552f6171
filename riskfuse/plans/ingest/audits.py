"""Audits of landed files: per-file status, JSON schema profiling and daily throughput."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.json_paths import JSON_SCHEMA_TYPE, infer_json_schema
from riskfuse.functions.times import HOUR, STAMP_PATTERN, parse_stamp, utc_date
from riskfuse.lake import materialize
from riskfuse.operators.columns import union_all
from riskfuse.operators.joins import join_lookup
from riskfuse.operators.partitioning import spread
from riskfuse.sources import weather_json
from riskfuse.sources.landing import OK
from riskfuse.sources.osm_xml import classify_map_files
from riskfuse.sources.tables import read_table, read_tables


def _union_with_source(**sources: DataFrame) -> DataFrame:
    return union_all(
        files.withColumn("source", F.lit(name)) for name, files in sources.items()
    )


def audit_files(weather_files: DataFrame, map_files: DataFrame) -> DataFrame:
    """Return each file's size and status and, for a valid duplicate, the object key of the original.

    Duplicates are detected by SHA-256 digest, so file bodies are never shuffled.
    """
    classified = _union_with_source(
        weather=weather_json.classify_weather_files(weather_files),
        map=classify_map_files(map_files),
    )
    files = materialize(
        classified.select(
            "source",
            "object_key",
            F.octet_length("body").cast("bigint").alias("bytes"),
            "status",
            F.unhex(F.sha2("body", 256)).alias("digest"),
        )
    )
    dedup_keys = ["source", "status", "digest"]
    originals = (
        files.filter(F.col("status") == OK)
        .groupBy(dedup_keys)
        .agg(F.min("object_key").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    repeat_of = F.nullif("original", "object_key").alias("repeat_of")
    audited = join_lookup(files, originals, dedup_keys, "left")
    return audited.select("source", "object_key", "bytes", "status", repeat_of)


def profile_json_schema(files: DataFrame) -> DataFrame:
    """Return the file count and the first and last landing time for each JSON path and type.

    Files are pre-aggregated by their full schema, since a feed has few distinct schemas.
    """
    schema_counts = (
        files.filter(F.col("object_key").endswith(weather_json.SUFFIX))
        .groupBy(infer_json_schema(F.col("body")).alias("outline"))
        .agg(
            F.count("*").alias("files"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
    )
    return (
        schema_counts.withColumn(
            "entry", F.explode(F.from_json("outline", JSON_SCHEMA_TYPE))
        )
        .groupBy(F.col("entry")[0].alias("path"), F.col("entry")[1].alias("json_type"))
        .agg(
            F.sum("files").alias("files"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_daily_throughput(
    weather_files: DataFrame, map_files: DataFrame, late_seconds: int = HOUR
) -> DataFrame:
    """Compute the file count, total bytes and fetch-to-landing delay per source and day."""
    fetch_timestamp = F.regexp_extract("object_key", f"(?s)^.*({STAMP_PATTERN})", 1)
    landed_seconds = F.unix_seconds("landed_at")
    return (
        _union_with_source(weather=weather_files, map=map_files)
        .withColumn(
            "delay", landed_seconds - F.unix_seconds(parse_stamp(fetch_timestamp))
        )
        .groupBy("source", utc_date(landed_seconds).alias("day"))
        .agg(
            F.count("*").alias("files"),
            F.sum(F.octet_length("body")).alias("bytes"),
            F.avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
            F.count_if(F.col("delay") > late_seconds).alias("late_files"),
        )
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed file as ignored, undersized, unreadable, blank, valid or duplicate."""
    return audit_files(
        *map(spread, read_tables(spark, data_dir, "weather_files", "map_files"))
    )


def weather_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types of the landed weather JSON to detect schema drift."""
    return profile_json_schema(spread(read_table(spark, data_dir, "weather_files")))


def ingest_throughput(
    spark: SparkSession, data_dir: str, late_seconds: int = HOUR
) -> DataFrame:
    """Report the daily volume and delay of each landing folder."""
    return compute_daily_throughput(
        *read_tables(spark, data_dir, "weather_files", "map_files"), late_seconds
    )
