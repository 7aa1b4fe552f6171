"""Ingest landed XML and PBF map extracts into the processed node and way/relation tables.

Ingestion is idempotent: each table and its quarantine list track which files have been processed, so a
rerun appends only the missing data, even after a failure between the two writes.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.grid import WORLD, BoundingBox
from riskfuse.lake import Lake, cached, attach_observation
from riskfuse.operators.joins import Lookup
from riskfuse.operators.partitioning import spread
from riskfuse.sinks.files import append_parquet, filter_new_rows
from riskfuse.sources import osm_pbf, osm_xml
from riskfuse.sources.chunks import find_corrupt_files, filter_valid_chunks
from riskfuse.sources.landing import MIN_EXTRACT_BYTES, OK, skip_reason, with_size
from riskfuse.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MapTable:
    """A processed map table, defined by the element kinds and columns it stores."""

    name: str
    kinds: list[str]
    columns: list[str]

    def new_files(self, files: DataFrame, lake: Lake) -> DataFrame:
        """Return the files that have not yet been ingested or quarantined."""
        return filter_new_rows(
            files, "object_key", lake.processed(self.name), lake.quarantine(self.name)
        )

    def list_skipped(self, files: DataFrame, lake: Lake) -> None:
        """Append files whose ``status`` is not OK to the quarantine list."""
        quarantine_path = lake.quarantine(self.name)
        skipped = files.filter(F.col("status") != OK).select(
            "object_key", "bytes", "status"
        )
        skipped, observation = attach_observation(
            skipped.hint("rebalance"), files=F.count("*")
        )
        append_parquet(skipped, quarantine_path)
        log.info(
            "%d skipped map file(s) listed in %s",
            observation.get["files"],
            quarantine_path,
        )

    def append(
        self, elements: DataFrame, lake: Lake, box: BoundingBox | None
    ) -> DataFrame:
        """Append elements with a non-null ID. Node-only tables require valid coordinates, within ``box`` if given."""
        lat, lon = F.col("lat"), F.col("lon")
        valid_rows = elements.filter(F.isnotnull("id"))
        if self.kinds == ["node"]:
            valid_rows = valid_rows.filter(
                WORLD.holds(lat, lon) & BoundingBox(*(box or WORLD)).holds(lat, lon)
            )
        return append_parquet(
            valid_rows.select("object_key", *self.columns), lake.processed(self.name)
        )


NODES = MapTable("map_nodes", ["node"], ["id", "version", "lat", "lon", "tags"])
WAYS = MapTable(
    "map_ways",
    ["way", "relation"],
    ["kind", "id", "version", "deleted", "tags", "refs"],
)
ELEMENTS = MapTable(
    "map_elements", [*NODES.kinds, *WAYS.kinds], [*WAYS.columns, "lat", "lon"]
)


def ingest_xml(
    files: DataFrame,
    lake: Lake,
    table: MapTable = NODES,
    box: BoundingBox | None = None,
    min_bytes: int = 0,
    all_new: bool = False,
) -> DataFrame:
    """Append the elements of each new XML extract, record skipped files, and return the table.

    Set ``all_new`` to skip the check for already processed files when the caller has filtered them out.
    """
    new_files = files if all_new else table.new_files(files, lake)
    elements = osm_xml.read_elements(spread(new_files), table.kinds, min_bytes)
    with cached(
        elements.select("object_key", "bytes", "status", *table.columns)
    ) as parsed:
        table.list_skipped(parsed, lake)
        return table.append(parsed, lake, box)


def ingest_pbf(
    files: DataFrame,
    lake: Lake,
    table: MapTable = NODES,
    box: BoundingBox | None = None,
    min_bytes: int = 0,
    all_new: bool = False,
) -> DataFrame:
    """Ingest PBF extracts like :func:`ingest_xml`, from a binary ``body`` column or a directory listing."""
    sized = with_size(files if all_new else table.new_files(files, lake))
    classified = sized.withColumn(
        "status", skip_reason(osm_pbf.SUFFIX, F.col("bytes"), min_bytes)
    )
    with cached(
        osm_pbf.decode_blocks(classified.filter(F.isnull("status")), table.kinds)
    ) as blocks:
        corrupt = Lookup.measure(find_corrupt_files(blocks).drop("reason"))
        table.list_skipped(
            corrupt.rows.unionByName(classified.select(corrupt.rows.columns)), lake
        )
        return table.append(
            osm_pbf.block_elements(filter_valid_chunks(blocks, corrupt)), lake, box
        )


def ingest_extracts(files: DataFrame, lake: Lake) -> DataFrame:
    """Append all elements of new XML and PBF extracts, including deletions, and return the full table.

    Expects a binary ``body`` column. A file is ingested only if it has a supported suffix and is fully readable.
    """
    new_files = ELEMENTS.new_files(files, lake)
    is_pbf = F.col("object_key").endswith(osm_pbf.SUFFIX)
    xml_files = new_files.filter(~is_pbf).withColumn(
        "body", F.col("body").cast("string")
    )
    ingest_xml(xml_files, lake, ELEMENTS, all_new=True)
    return ingest_pbf(new_files.filter(is_pbf), lake, ELEMENTS, all_new=True)


def map_nodes_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    box: BoundingBox | None = None,
    min_bytes: int = MIN_EXTRACT_BYTES,
) -> DataFrame:
    """Ingest landed map extracts into the processed node table, skipping undersized and corrupt files."""
    files = read_table(spark, data_dir, "map_files")
    return ingest_xml(files, Lake.at(spark, output_dir), NODES, box, min_bytes)


def map_ways_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ways and relations from landed map extracts, for building roads and boundaries."""
    stored = ingest_xml(
        read_table(spark, data_dir, "map_files"), Lake.at(spark, output_dir), WAYS
    )
    return stored.withColumn("ref_count", F.array_size("refs")).drop("refs")
