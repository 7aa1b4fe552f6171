"""Road segment graph: flood exposure, connectivity during floods, and shortest distances to hospitals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfuse.functions.grid import z_order
from riskfuse.functions.sphere import great_circle_km
from riskfuse.functions.tags import is_hospital, tag
from riskfuse.operators.columns import with_column_once
from riskfuse.operators.components import Graph, connected_components
from riskfuse.operators.sequences import assign_overlapping_blocks
from riskfuse.operators.shortest_paths import distances_to_sources
from riskfuse.plans.areas.layer import HIGHEST_FLOOD_ZONE
from riskfuse.plans.areas.locating import build_flood_index, with_flood_zone
from riskfuse.plans.maps.nodes import get_current_nodes
from riskfuse.sources.tables import read_table, read_tables

# Limits how many entries of a single way one task has to sort.
ENTRIES_PER_BLOCK = 2**14


def get_road_points(
    ways: DataFrame, way_nodes: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the way nodes of all roads, with coordinates where available, for :func:`build_segments`."""
    tagged_ways = with_column_once(ways, "highway", tag("highway")).select(
        "way_id", "highway"
    )
    roads = tagged_ways.filter(F.isnotnull("highway")).distinct()
    node_locations = get_current_nodes(nodes, hospital=is_hospital()).withColumnRenamed(
        "id", "node_id"
    )
    entries = assign_overlapping_blocks(way_nodes, ["way_id"], "seq", ENTRIES_PER_BLOCK)
    return (
        entries.distinct().join(roads, "way_id").join(node_locations, "node_id", "left")
    )


def build_segments(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per pair of consecutive road points with coordinates, and its ``length`` in kilometres.

    The endpoint structs ``a`` and ``b`` each contain ``node_id``, ``lat``, ``lon`` and ``extra_columns``.
    """
    endpoint = F.struct("node_id", "lat", "lon", *extra_columns)
    way_window = Window.partitionBy("way_id", "block").orderBy("seq")
    return (
        points.select(
            "way_id",
            "highway",
            endpoint.alias("a"),
            F.lead(endpoint).over(way_window).alias("b"),
        )
        .filter(F.isnotnull("a.lat") & F.isnotnull("b.lat"))
        .withColumn(
            "length", great_circle_km(*map(F.col, ("a.lat", "a.lon", "b.lat", "b.lon")))
        )
    )


def _build_road_graph(
    segments: DataFrame, src: Column, dst: Column
) -> tuple[Graph, DataFrame]:
    """Build a graph from the given segment endpoints, and return it with its hospital nodes."""
    edges = segments.select(
        src["node_id"].alias("src"),
        dst["node_id"].alias("dst"),
        z_order(src["lat"], src["lon"]).alias("place"),
        "length",
        F.when(src["hospital"], src["node_id"]).alias("src_hospital"),
        F.when(dst["hospital"], dst["node_id"]).alias("dst_hospital"),
    )
    graph = Graph.of(edges.distinct())
    hospitals = graph.edges.select(
        F.explode(F.array("src_hospital", "dst_hospital")).alias("node")
    )
    return graph, hospitals.dropna().distinct()


def compute_flooded_lengths(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each road's total length and the length of its segments with an endpoint in a flood zone."""
    segment_zone = F.greatest("a.flood_zone", "b.flood_zone")
    points_with_zone = with_flood_zone(
        points.drop("hospital"), build_flood_index(areas)
    )
    segments_by_road = build_segments(points_with_zone, "flood_zone").groupBy(
        "way_id", "highway"
    )
    return segments_by_road.agg(
        F.count("*").cast("int").alias("segments"),
        F.sum("length").alias("length_km"),
        F.sum(F.when(segment_zone > 0, F.col("length")).otherwise(0.0)).alias(
            "flooded_km"
        ),
        F.max(segment_zone).alias("worst_zone"),
    )


def find_dry_components(
    points: DataFrame, areas: DataFrame, flooded_zone: int = HIGHEST_FLOOD_ZONE
) -> DataFrame:
    """Find the road network's connected components after removing nodes in ``flooded_zone`` or higher."""
    a, b = F.col("a"), F.col("b")
    a_dry = a["flood_zone"] < flooded_zone
    b_dry = b["flood_zone"] < flooded_zone
    points_with_zone = with_flood_zone(points, build_flood_index(areas))
    segments = build_segments(points_with_zone, "flood_zone", "hospital").filter(
        a_dry | b_dry
    )
    # A segment with only one dry endpoint becomes a self-loop, which keeps that node in the graph.
    graph, hospitals = _build_road_graph(
        segments, F.when(a_dry, a).otherwise(b), F.when(b_dry, b).otherwise(a)
    )
    return (
        connected_components(graph)
        .join(hospitals.withColumn("hospital", F.lit(True)), "node", "left")
        .groupBy(F.col("component").alias("island_id"))
        .agg(F.count("*").alias("nodes"), F.count("hospital").alias("hospitals"))
        .withColumn("cut_off", F.col("hospitals") == 0)
    )


def compute_hospital_distances(points: DataFrame) -> DataFrame:
    """Compute the road distance from each road node to the nearest hospital, or null if none is reachable."""
    graph, hospitals = _build_road_graph(
        build_segments(points, "hospital"), F.col("a"), F.col("b")
    )
    return distances_to_sources(graph, hospitals).toDF("node_id", "distance_km")


def _read_road_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_road_points(
        *read_tables(spark, data_dir, "map_ways", "way_nodes", "map_nodes")
    )


def road_flood_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each road's length and how much of it runs through flood zones."""
    return compute_flooded_lengths(
        _read_road_points(spark, data_dir), read_table(spark, data_dir, "map_areas")
    )


def flood_road_islands(
    spark: SparkSession, data_dir: str, flooded_zone: int = HIGHEST_FLOOD_ZONE
) -> DataFrame:
    """Find the road network's connected components during a flood, and flag those without a hospital."""
    areas = read_table(spark, data_dir, "map_areas")
    return find_dry_components(_read_road_points(spark, data_dir), areas, flooded_zone)


def hospital_road_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure access to care as the road distance from every road node to the nearest hospital."""
    return compute_hospital_distances(_read_road_points(spark, data_dir))
