"""Publish a lake's ingested data in the data directory layout that downstream jobs read."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfuse import filesystem
from riskfuse.lake import Lake
from riskfuse.operators.columns import union_all
from riskfuse.operators.latest import latest_per_key
from riskfuse.operators.quality import row_counts
from riskfuse.plans.ingest.maps import NODES, WAYS
from riskfuse.plans.maps.ways import (
    get_current_elements,
    explode_way_nodes,
    select_ways,
)
from riskfuse.schemas import TABLE_SCHEMAS
from riskfuse.sinks.files import overwrite_parquet
from riskfuse.sources.tables import get_table_path


def archived_reports(processed: DataFrame) -> DataFrame:
    """Return processed reports with ``dt`` in epoch seconds and a unique, time-ordered ``fetch_id``.

    The ID packs the fetch second, one of 1,024 hash buckets, and a sequence number within that second and
    bucket. This avoids a global sort even when all files land at once. Files loaded by both batch and
    streaming ingestion are deduplicated.
    """
    fetch_second = F.unix_seconds("fetched_at")
    bucket = F.pmod(F.xxhash64("object_key"), F.lit(2**10))
    seq_num = F.dense_rank().over(
        Window.partitionBy(fetch_second, bucket).orderBy("object_key")
    )
    deduplicated = latest_per_key(
        processed.drop("response"), ["object_key"], "landed_at"
    )
    return deduplicated.withColumn(
        "fetched_at", F.coalesce("fetched_at", "landed_at")
    ).withColumns(
        {
            "fetch_id": F.shiftleft(fetch_second, 30)
            + F.shiftleft(bucket, 20)
            + seq_num,
            "dt": F.unix_seconds("dt"),
        }
    )


# Maps each published table to its processed source datasets and the transform applied to them.
_TABLE_SOURCES = {
    "weather_reports": (["weather", "weather_stream"], archived_reports),
    "map_nodes": ([NODES.name], lambda nodes: nodes.fillna(0, ["version"])),
    "map_ways": (
        [WAYS.name],
        lambda elements: select_ways(get_current_elements(elements)),
    ),
    "way_nodes": (
        [WAYS.name],
        lambda elements: explode_way_nodes(select_ways(get_current_elements(elements))),
    ),
    "map_areas": (["boundaries"], lambda areas: areas),
    "demographics": (["demographics"], lambda demographics: demographics),
    "population_tiles": (["population_tiles"], lambda tiles: tiles),
}


def publish_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Overwrite each table in ``processed/tables`` that has ingested source data, and return the row counts."""
    published = {}
    for name, (sources, transform) in _TABLE_SOURCES.items():
        if source_paths := [
            path
            for path in map(lake.processed, sources)
            if filesystem.exists(spark, path)
        ]:
            columns = [
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(TABLE_SCHEMAS[name])
            ]
            df = transform(union_all(map(spark.read.parquet, source_paths))).select(
                columns
            )
            published[name] = overwrite_parquet(
                df, get_table_path(lake.processed("tables"), name)
            )
    if not published:
        raise FileNotFoundError(f"nothing has been ingested into {lake.root}")
    return row_counts(published)
