"""Map nodes: latest versions, bounding box filtering and upserts from new extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.grid import GREATER_LONDON, WORLD, BoundingBox
from riskfuse.functions.numbers import floor_div
from riskfuse.functions.tags import is_facility, is_hospital, tag
from riskfuse.lake import Lake
from riskfuse.operators.columns import alias_columns
from riskfuse.operators.latest import latest_per_key
from riskfuse.operators.partitioning import spread
from riskfuse.operators.points import drop_null_coordinates
from riskfuse.sinks.versioned import VersionedTable
from riskfuse.sources.landing import MIN_EXTRACT_BYTES
from riskfuse.sources.osm_xml import read_elements
from riskfuse.sources.tables import read_table

IDS_PER_RANGE = 2**22
_MAX_PARTITIONS = 4096


def get_current_nodes(nodes: DataFrame, **derived_columns: Column) -> DataFrame:
    """Return ``id``, ``lat``, ``lon`` and the derived columns for nodes whose latest version has coordinates.

    Derived columns are computed before deduplication to avoid shuffling the raw tags.
    """
    versions = nodes.select(
        "id", "version", "lat", "lon", *alias_columns(derived_columns)
    )
    return drop_null_coordinates(latest_per_key(versions, ["id"], "version")).drop(
        "version"
    )


def get_current_facilities(nodes: DataFrame) -> DataFrame:
    """Return ``id``, ``lat``, ``lon``, ``amenity`` and ``name`` for nodes whose latest version is a facility.

    Few nodes are facilities, so only ``id`` and ``version`` are shuffled for the rest.
    """
    max_versions = nodes.groupBy("id").agg(F.max("version").alias("newest"))
    tag_columns = {key: tag(key) for key in ("amenity", "name")}
    versions = (
        drop_null_coordinates(nodes)
        .filter(is_facility())
        .select("id", "version", "lat", "lon", *alias_columns(tag_columns))
    )
    # An equality predicate would become a second join key and force another shuffle on both sides.
    current = (
        latest_per_key(versions, ["id"], "version")
        .join(max_versions, "id")
        .filter("version >= newest")
    )
    return current.drop("version", "newest")


def flag_infrastructure(nodes: DataFrame) -> DataFrame:
    """Return the current nodes with ``facility`` and ``hospital`` flags."""
    return get_current_nodes(nodes, facility=is_facility(), hospital=is_hospital())


def infrastructure_counts() -> list[Column]:
    """Return the ``nodes``, ``facilities`` and ``hospitals`` aggregates for :func:`flag_infrastructure` output."""
    return [
        F.count("*").alias("nodes"),
        F.count_if("facility").alias("facilities"),
        F.count_if("hospital").alias("hospitals"),
    ]


def node_store(spark: SparkSession, lake: Lake) -> VersionedTable:
    """Return the node table, partitioned by ID range. IDs increase over time, so inserts touch few partitions."""
    id_range = F.pmod(floor_div(F.col("id"), IDS_PER_RANGE), F.lit(_MAX_PARTITIONS))
    return VersionedTable(spark, lake.processed("map_nodes_current"), id_range)


def merge_extracts(
    store: VersionedTable, files: DataFrame, min_bytes: int = MIN_EXTRACT_BYTES
) -> DataFrame:
    """Upsert or delete each node using its latest version in the extracts, if newer than any stored version."""
    is_valid = F.isnotnull("version") & (
        F.col("deleted") | WORLD.holds(F.col("lat"), F.col("lon"))
    )
    elements = read_elements(spread(files), ["node"], min_bytes).filter(
        F.isnotnull("id") & is_valid
    )
    incoming = latest_per_key(elements, ["id"], "version", "object_key", "position")
    return store.merge(
        incoming.select("id", "version", "lat", "lon", "tags", "deleted"),
        ["id"],
        update_when=F.col("incoming.version") > F.col("stored.version"),
        delete_when=F.col("incoming.deleted"),
    ).drop("deleted")


def nodes_in_bbox(
    spark: SparkSession, data_dir: str, box: BoundingBox = GREATER_LONDON
) -> DataFrame:
    """Filter map nodes to a bounding box, including its edges."""
    return read_table(spark, data_dir, "map_nodes").filter(
        BoundingBox(*box).holds(F.col("lat"), F.col("lon"))
    )


def map_nodes_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new map extracts into the node table by ID and version, including deletions.

    If the lake has no node table yet, it is first initialized from the archive.
    """
    store = node_store(spark, Lake.at(spark, output_dir))
    if not store.version:
        store.replace(
            latest_per_key(read_table(spark, data_dir, "map_nodes"), ["id"], "version")
        )
    merged = merge_extracts(store, read_table(spark, data_dir, "map_files"))
    return merged.select(
        "id", "version", "lat", "lon", tag("amenity").alias("amenity"), "action"
    )
