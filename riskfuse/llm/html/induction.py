"""Distributed wrapper induction over a full crawl, without sampling.

Each page is reduced to its layout and text hashes. A host's distinct layouts are merged into one tree,
bucket by bucket. Per-slot statistics are then computed with a regular aggregation, so no task collects
all pages of a host and no HTML is shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.lake import materialize
from riskfuse.llm.batches import apply_text_udf
from riskfuse.llm.html import wrappers
from riskfuse.llm.html.trees import parse_page
from riskfuse.llm.html.wrappers import Slot
from riskfuse.operators.joins import Lookup, join_lookup

# Number of hash buckets per host, so that its layouts can be merged and matched in parallel.
_BLOCKS = 64

# Offset that maps unsigned text hashes into the range of Spark's signed long.
_HASH_SHIFT = 2**63

_TEXT_TYPE = pa.struct({"node": pa.int32(), "hash": pa.int64(), "chars": pa.int32()})
_OUTLINE_TYPE = "struct<shape: string, elements: array<int>, texts: array<struct<node: int, hash: long, chars: int>>>"


def _extract_outlines(pages: pa.Array) -> pa.Array:
    def extract_outline(html: pa.Scalar) -> tuple:
        page = parse_page(html.as_py())
        node_ids = {node: index for index, node in enumerate(page.root.descendants())}
        texts = sorted(
            (node_ids[node], digest - _HASH_SHIFT, chars)
            for node, digest, chars in wrappers.hash_text_blocks(page)
        )
        return Slot.of(page.root).to_json(), [node.elements for node in node_ids], texts

    outline_type = pa.struct(
        {
            "shape": pa.string(),
            "elements": pa.list_(pa.int32()),
            "texts": pa.list_(_TEXT_TYPE),
        }
    )
    return pa.array(map(extract_outline, pages), outline_type)


def _deduplicated_outlines(pages: DataFrame) -> DataFrame:
    """Return deduplicated page outlines, keeping the page with the lowest hash for each host and text block."""
    outline = apply_text_udf(_extract_outlines, _OUTLINE_TYPE, "html").alias("outline")
    outlines = pages.select("host", F.xxhash64("host", "html").alias("page"), outline)
    outlines = materialize(outlines.select("host", "page", "outline.*"))
    texts = outlines.select("host", "page", F.explode("texts.hash").alias("hash"))
    first_pages = (
        texts.groupBy(F.xxhash64("host", "hash"))
        .agg(F.min("page").alias("page"))
        .select("page")
        .distinct()
    )
    deduplicated = outlines.join(
        first_pages.hint("shuffle_hash"), "page", "semi"
    ).dropDuplicates(["page"])
    return materialize(deduplicated.withColumn("layout", F.xxhash64("host", "shape")))


def _merge_layouts(shapes: Column) -> Column:
    def merge(groups: pa.Array) -> pa.Array:
        root_groups = (
            (Slot.from_json(shape).as_node() for shape in sorted(group.as_py()))
            for group in groups
        )
        return pa.array(
            [wrappers.merge_trees(roots).to_json() for roots in root_groups],
            pa.string(),
        )

    return F.arrow_udf(merge, "string")(shapes)


def _map_nodes_to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node of each layout to the index of its matching slot, or null if it is unmatched."""
    for batch in batches:
        rows = []
        for tree_json, layouts in zip(batch["tree"], batch["layouts"]):
            tree = Slot.from_json(tree_json.as_py())
            slot_ids = {slot: index for index, slot in enumerate(tree.descendants())}
            for layout in layouts.as_py():
                root = Slot.from_json(layout["shape"]).as_node()
                slot_id_by_node = {
                    node: slot_ids[slot]
                    for node, slot in wrappers.match_trees(tree, root)
                }
                rows.append(
                    {
                        "layout": layout["layout"],
                        "slots": list(map(slot_id_by_node.get, root.descendants())),
                    }
                )
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema({"layout": pa.int64(), "slots": pa.list_(pa.int32())})
        )


def _aggregate_slot_counts(outlines: DataFrame) -> DataFrame:
    """Return each ``host`` with its per-slot ``counts``, aggregated over all of its pages."""
    keys = ["host", "slot"]
    page_count = F.col("holders")
    nodes = outlines.select(
        "host", F.inline(F.arrays_zip("slots", "elements")).alias("slot", "elements")
    ).dropna()
    slot_sizes = Lookup.measure(
        nodes.groupBy(keys).agg(
            F.count("*").alias("pages"), F.sum("elements").alias("elements")
        )
    )
    texts = outlines.select("host", "slots", F.inline("texts")).withColumn(
        "slot", F.col("slots")[F.col("node")]
    )
    texts = texts.groupBy(*keys, "hash", "chars").agg(F.count("*").alias("holders"))
    is_frequent = (page_count > 1) & (
        page_count >= wrappers.CONSTANT_TEXT_RATIO * F.col("pages")
    )
    text_stats = (
        join_lookup(texts, slot_sizes, keys)
        .groupBy(keys)
        .agg(
            F.sum(F.when(page_count == 1, F.col("chars")).otherwise(0)).alias(
                "varying_chars"
            ),
            F.sum(F.when(page_count > 1, page_count).otherwise(0)).alias("recurring"),
            F.sum(page_count).alias("total"),
            F.collect_list(F.when(is_frequent, F.struct("hash", "holders"))).alias(
                "frequent"
            ),
        )
    )
    slot_stats = slot_sizes.rows.join(text_stats.hint("shuffle_hash"), keys, "left")
    return slot_stats.groupBy("host").agg(
        F.collect_list(F.struct(*slot_stats.columns[1:])).alias("counts")
    )


def _build_wrappers_batch(trees: pa.Array, counts: pa.Array) -> pa.Array:
    def build_wrapper_json(tree: pa.Scalar, slot_counts: pa.Scalar) -> str:
        slots = list(Slot.from_json(tree.as_py()).descendants())
        # Process children first: marking a slot's constant texts depends on their page counts.
        for stats in sorted(slot_counts.as_py(), key=lambda stats: -stats["slot"]):
            slot = slots[stats["slot"]]
            slot.pages, slot.elements = stats["pages"], stats["elements"]
            if stats["total"]:
                slot.varying_chars = stats["varying_chars"]
                frequent_texts = [
                    (text["hash"] + _HASH_SHIFT, text["holders"])
                    for text in stats["frequent"]
                ]
                wrappers.mark_constant_texts(
                    slot, frequent_texts, stats["recurring"], stats["total"]
                )
        return wrappers.build_wrapper(slots[0]).to_json()

    return pa.array(map(build_wrapper_json, trees, counts), pa.string())


def build_host_wrappers(pages: DataFrame) -> DataFrame:
    """Induce one ``wrapper`` per ``host`` from all of its ``html`` rows. Hosts without any text are omitted."""
    outlines = _deduplicated_outlines(pages)
    layouts = outlines.select("host", "layout", "shape").distinct()
    buckets = layouts.groupBy("host", F.pmod("layout", F.lit(_BLOCKS)).alias("block"))
    buckets = materialize(
        buckets.agg(F.collect_list(F.struct("layout", "shape")).alias("layouts"))
    )
    partial_trees = buckets.select(
        "host", _merge_layouts(F.col("layouts.shape")).alias("tree")
    )
    trees = Lookup.measure(
        partial_trees.groupBy("host").agg(
            _merge_layouts(F.collect_set("tree")).alias("tree")
        )
    )
    slots = join_lookup(buckets, trees, ["host"]).mapInArrow(
        _map_nodes_to_slots, "layout long, slots array<int>"
    )
    host_stats = join_lookup(
        _aggregate_slot_counts(join_lookup(outlines, slots, ["layout"])),
        trees,
        ["host"],
    )
    return host_stats.select(
        "host",
        F.arrow_udf(_build_wrappers_batch, "string")("tree", "counts").alias("wrapper"),
    )
