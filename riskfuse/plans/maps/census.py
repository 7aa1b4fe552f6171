"""Map data profiling: exact tag counts, approximate tag cardinalities and heavy-hitter cells."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.grid import cell_centre, cell_from_id, cell_id, cell_from_point
from riskfuse.functions.tags import tag_map
from riskfuse.lake import materialize
from riskfuse.operators.joins import join_lookup
from riskfuse.operators.latest import latest_per_key
from riskfuse.operators.partitioning import coalesce_input_splits
from riskfuse.operators.points import drop_null_coordinates
from riskfuse.sources.tables import read_table

# 2^14 HyperLogLog registers give a 0.8% standard error and near-exact counts at low cardinality.
_SKETCH_BITS = 14


def _explode_tags(nodes: DataFrame) -> DataFrame:
    return nodes.select("id", F.explode(tag_map()).alias("tag_key", "tag_value"))


def count_tags(nodes: DataFrame) -> DataFrame:
    """Count current nodes per tag key and value, with each value's share of the key's total.

    Totals use a join instead of a window to avoid skew: keys such as ``name`` have one value per node.
    """
    grouped_tags = _explode_tags(latest_per_key(nodes, ["id"], "version")).groupBy(
        "tag_key", "tag_value"
    )
    counts = materialize(grouped_tags.agg(F.count("*").alias("nodes")))
    totals = counts.groupBy("tag_key").agg(F.sum("nodes").alias("total"))
    return join_lookup(counts, totals, ["tag_key"]).select(
        *counts.columns, (F.col("nodes") / F.col("total")).alias("key_share")
    )


def estimate_tag_cardinalities(nodes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct nodes and values per tag key. Only sketches are shuffled."""

    def approx_distinct(column: str) -> Column:
        # Hash first, because the HLL sketch ignores empty strings.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS))

    grouped_tags = _explode_tags(coalesce_input_splits(nodes)).groupBy("tag_key")
    return grouped_tags.agg(
        F.count("*").alias("row_count"),
        approx_distinct("id").alias("distinct_nodes"),
        approx_distinct("tag_value").alias("distinct_values"),
    )


def find_heavy_hitter_cells(nodes: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every cell with at least ``share`` of all rows, and none with less than ``share / 2``.

    A single pass builds a fixed-size frequent-items sketch whose error is below ``share / 6``,
    so a threshold of ``0.75 * share`` satisfies both bounds.
    """
    top_k = round(2 / share)
    max_items_tracked = round(20 / share)
    return (
        coalesce_input_splits(drop_null_coordinates(nodes))
        .select(cell_id(*cell_from_point()).alias("cell"))
        .agg(
            F.expr(f"approx_top_k(cell, {top_k}, {max_items_tracked}) AS top"),
            F.count("*").alias("total"),
        )
        .select(F.inline("top").alias("cell", "nodes"), "total")
        .filter(F.col("nodes") >= 0.75 * share * F.col("total"))
        .select(*cell_from_id(F.col("cell")), "nodes", "total")
        .select(*cell_centre(), "nodes", "total")
    )


def tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every tag key and value to profile the mapped infrastructure."""
    return count_tags(read_table(spark, data_dir, "map_nodes"))


def tag_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct nodes and distinct values for each tag key."""
    return estimate_tag_cardinalities(read_table(spark, data_dir, "map_nodes"))


def hot_cells_approx(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the grid cells with the most nodes, which dominate the density index."""
    return find_heavy_hitter_cells(read_table(spark, data_dir, "map_nodes"), share)
