"""Verify Jaccard candidates and build connected components without materializing all candidate pairs.

Each signature has a leader (a representative set), and all sets that share the signature are assigned to a
candidate group, or *cell*, keyed by that leader's own best leader. Any two similar sets therefore share at
least one cell, and a cluster of near-duplicates usually lands in just one. A cell is verified in bounded-size
partitions called *tiles*: a task reads a tile's sets once, compares those that share a signature and are not
yet connected, and returns only the links that merge components.

Most cells fit in one tile. An oversized cell is randomly partitioned with its leader replicated to every tile,
which connects a cluster of near-duplicates in linear time. Members still outside the cell's largest component
are then compared with all other members, one block pair at a time, so no link between components is missed.

Link counting cannot skip pairs that are already connected. It compares every pair of blocks in a cell, and
each tile returns one partial sum per set.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.lake import materialize, materialize_with_metrics
from riskfuse.llm.batches import (
    factorize,
    flat_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from riskfuse.operators.components import Graph, connected_components
from riskfuse.operators.joins import join_aggregate

# Bit flags for a member's kind. Two members that share a flag do not need to be compared.
_NOT_INDEXED, _IN_LARGEST = 1, 2

# With at most this many blocks outside a cell's largest component, another random partitioning saves no work.
_SMALL_BLOCK_COUNT = 4

# Overlaps within a tile are computed by matrix multiplication, in batches of this many shingles.
_SHINGLE_BATCH_SIZE = 4096

_LINK_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64(), "place": pa.int64()})


class _OverlapCounter:
    """Computes intersection sizes between one integer list and many others."""

    def __init__(self, lists: pa.ChunkedArray):
        values, self._offsets = flat_lists(lists)
        self._codes, self._lengths = factorize(values), np.diff(self._offsets)
        self._marked = np.zeros(len(values), bool)

    def overlaps(
        self, row: int, other_rows: np.ndarray, prefix_len: int | None = None
    ) -> np.ndarray:
        """Count the elements each of ``other_rows`` shares with ``row``, optionally truncated to ``prefix_len``."""
        codes = self._codes[self._offsets[row] : self._offsets[row + 1]][:prefix_len]
        lengths = self._lengths[other_rows]
        self._marked[codes] = True
        hits = self._marked[
            self._codes[concat_ranges(self._offsets[other_rows], lengths)]
        ]
        self._marked[codes] = False
        return segment_sums(hits, lengths_to_offsets(lengths))


def _find_new_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by([("size", "ascending"), ("oddness", "ascending")])
    node, size, prefix_len, root = (
        tile[name].to_numpy().copy()
        for name in ("node", "size", "indexed", "component")
    )
    signatures = _OverlapCounter(tile["signatures"])
    shingles = _OverlapCounter(tile["shingles"])
    links = []
    candidate_ends = np.searchsorted(
        size * threshold.numerator, size * threshold.denominator, side="right"
    )
    for i, end in enumerate(candidate_ends.tolist()):
        unconnected = i + 1 + np.flatnonzero(root[i + 1 : end] != root[i])
        if not (prefix_len[i] and len(unconnected)):
            continue
        candidates = unconnected[signatures.overlaps(i, unconnected, prefix_len[i]) > 0]
        overlap = shingles.overlaps(i, candidates)
        union = size[i] + size[candidates] - overlap
        for j in candidates[
            overlap * threshold.denominator >= union * threshold.numerator
        ]:
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                links.append({"src": node[i], "dst": node[j], "place": tile["cell"][0]})
    return pa.Table.from_pylist(links, _LINK_SCHEMA)


def _pairwise_overlaps(lists: pa.ChunkedArray, left: slice, right: slice) -> np.ndarray:
    """Return the intersection size of each list in ``left`` with every other list in ``right``."""
    values, offsets = flat_lists(lists)
    codes = factorize(values)
    is_shared = np.bincount(codes) > 1
    rows = offsets_to_segment_ids(offsets)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    width = int(is_shared.sum())
    for start in range(0, width, _SHINGLE_BATCH_SIZE):
        in_batch = (start <= columns) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence = np.zeros(
            (len(lists), min(_SHINGLE_BATCH_SIZE, width - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _count_linked_rows(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Sum the ``copies`` of each set's matches in the tile's other block, or in its own if there is only one."""
    tile = tile.sort_by("block")
    size, copies, block = (
        tile[name].to_numpy() for name in ("size", "copies", "block")
    )
    boundary = int((block == block[0]).sum())
    left = slice(0, boundary)
    right = slice(0 if tile["other"][0].as_py() == block[0] else boundary, len(tile))
    overlap = _pairwise_overlaps(tile["shingles"], left, right)
    linked = (
        overlap * threshold.denominator
        >= (size[left, None] + size[right] - overlap) * threshold.numerator
    )
    # Count a pair only in the first cell it shares, to avoid double counting.
    linked &= _pairwise_overlaps(tile["earlier_cells"], left, right) == 0
    linked = np.triu(linked, 1) if left == right else linked
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += linked @ copies[right]
    link_counts[right] += copies[left] @ linked
    return pa.table({"node": tile["node"], "links": link_counts}).filter(
        link_counts > 0
    )


@dataclass(frozen=True)
class JaccardVerifier:
    """Clusters ``sets`` with precomputed signatures. A block holds ``block_sets`` sets or ``block_shingles`` shingles."""

    sets: DataFrame
    threshold: Fraction
    block_sets: int
    block_shingles: int = 500_000

    def components(self) -> DataFrame:
        """Return each linked ``node`` with its connected ``component`` ID."""
        members, metrics = self._members
        num_unresolved, links = metrics["crowded"], None
        for seed in count():
            links = self._verify(self._dealt_at_random(members, seed), links)
            labels = materialize(connected_components(links))
            if not num_unresolved:
                return labels
            members, metrics = self._still_apart(members.filter("blocks > 1"), labels)
            if not metrics["pieces"]:
                return labels
            if (
                metrics["outside"] <= _SMALL_BLOCK_COUNT
                or metrics["pieces"] > num_unresolved / 2
            ):
                break
            num_unresolved = metrics["pieces"]
        all_links = self._verify(self._block_against_block(members), links)
        return (
            labels
            if all_links.size == links.size
            else materialize(connected_components(all_links))
        )

    def link_counts(self, copies: DataFrame) -> DataFrame:
        """Return each linked ``node`` with ``links``, the sum of ``copies`` over its neighbours."""
        threshold, (members, _) = self.threshold, self._members

        def count_links(tile: pa.Table) -> pa.Table:
            return _count_linked_rows(tile, threshold)

        node_cells = members.groupBy("node").agg(F.collect_set("cell").alias("cells"))
        assignments = (
            members.join(node_cells, "node")
            .join(copies.select("node", "copies"), "node")
            .hint("shuffle_hash")
        )
        block_id = F.pmod(F.xxhash64("node"), "blocks")
        tiles = (
            self.sets.select("node", "size", "shingles")
            .join(assignments, "node")
            .withColumns(
                {
                    "block": block_id,
                    "earlier_cells": F.filter(
                        "cells", lambda cell: cell < F.col("cell")
                    ),
                }
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn(
                "tile",
                F.least("block", "other") * F.col("blocks")
                + F.greatest("block", "other"),
            )
            .select(
                "cell",
                "tile",
                "block",
                "other",
                "node",
                "size",
                "copies",
                "shingles",
                "earlier_cells",
            )
        )
        partial_sums = tiles.groupBy("cell", "tile").applyInArrow(
            count_links, "node long, links long"
        )
        return partial_sums.groupBy("node").agg(F.sum("links").alias("links"))

    @cached_property
    def _members(self) -> tuple[DataFrame, dict]:
        return materialize_with_metrics(
            self._cells(), crowded=F.count_if(F.col("blocks") > 1)
        )

    def _cells(self) -> DataFrame:
        """Return each cell's members with their ``weight`` in a block and the cell's number of ``blocks``."""
        postings = self.sets.select(
            "node",
            "size",
            "indexed",
            self._oddness(),
            F.posexplode("signatures").alias("place", "signature"),
        ).withColumn("indexed", F.col("place") < F.col("indexed"))
        # The set with the lowest fraction of unshared shingles is most likely the original of the others.
        leader = F.min(F.when(F.col("indexed"), F.struct("oddness", "node"))).alias(
            "leader"
        )
        leaders = postings.groupBy("signature").agg(
            leader, F.count("*").alias("holders")
        )
        weight = F.greatest(
            "size", F.lit(self.block_shingles // self.block_sets)
        ).alias("weight")
        indexed = F.bool_or("indexed").alias("indexed")
        with_leader = join_aggregate(
            postings,
            leaders.filter("holders > 1 AND leader IS NOT NULL"),
            ["signature"],
        )
        with_leader = materialize(
            with_leader.groupBy("leader", "node", weight).agg(indexed)
        )

        leader_cells = with_leader.groupBy(F.col("node").alias("leader")).agg(
            F.min("leader")["node"].alias("cell")
        )
        with_cell = join_aggregate(
            with_leader.withColumn("leader", F.col("leader.node")),
            leader_cells,
            ["leader"],
        )
        members = materialize(with_cell.groupBy("cell", "node", "weight").agg(indexed))
        with_block_count = join_aggregate(
            members, members.groupBy("cell").agg(self._blocks()), ["cell"]
        )
        return with_block_count.withColumn("component", F.col("node"))

    def _oddness(self) -> Column:
        return (1 - F.size("shingles") / F.greatest("size", F.lit(1))).alias("oddness")

    def _blocks(self) -> Column:
        return F.least(
            F.ceil(F.sum("weight") / self.block_shingles), F.count("*")
        ).alias("blocks")

    def _dealt_at_random(self, members: DataFrame, seed: int) -> DataFrame:
        hashed_tile = F.array(F.pmod(F.xxhash64("node", F.lit(seed)), "blocks"))
        tiles = F.when(
            F.col("node") == F.col("cell"), F.sequence(F.lit(0), F.col("blocks") - 1)
        ).otherwise(hashed_tile)
        return members.select(
            "cell", F.explode(tiles).alias("tile"), "node", "component"
        )

    def _still_apart(
        self, members: DataFrame, labels: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Return the members of cells that still have multiple components, plus convergence metrics."""
        labelled = members.select("cell", "node", "weight", "indexed", "blocks").join(
            labels, "node", "left"
        )
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        cells = (
            labelled.groupBy("cell", "component")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("cell")
            .agg(
                F.max(F.struct("weight", "component"))["component"].alias("largest"),
                F.count("*").alias("pieces"),
                ((F.sum("weight") - F.max("weight")) / self.block_shingles).alias(
                    "outside"
                ),
            )
        )
        cells, metrics = materialize_with_metrics(
            cells.filter("pieces > 1"), pieces=F.sum("pieces"), outside=F.max("outside")
        )
        return labelled.join(cells.select("cell", "largest"), "cell"), metrics

    def _block_against_block(self, members: DataFrame) -> DataFrame:
        in_largest = F.when(
            F.col("component") == F.col("largest"), _IN_LARGEST
        ).otherwise(0)
        flags = in_largest + F.when(F.col("indexed"), 0).otherwise(_NOT_INDEXED)
        members = materialize(
            members.select("cell", "node", "component", "weight", flags.alias("kind"))
        )
        block_counts = members.groupBy("cell", "kind").agg(self._blocks())
        blocks_by_kind = F.map_from_entries(
            F.collect_list(F.struct("kind", "blocks"))
        ).alias("blocks")
        left = F.struct(
            "kind",
            F.pmod(F.xxhash64("node"), F.col("blocks")[F.col("kind")]).alias("block"),
        )
        right = F.struct(F.col("other_kind").alias("kind"), "block")
        return (
            join_aggregate(
                members, block_counts.groupBy("cell").agg(blocks_by_kind), ["cell"]
            )
            .select("*", F.explode("blocks").alias("other_kind", "other_blocks"))
            .filter(F.col("kind").bitwiseAND(F.col("other_kind")) == 0)
            .withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
            )
            .select(
                "cell",
                F.xxhash64(F.least(left, right), F.greatest(left, right)).alias("tile"),
                "node",
                "component",
            )
        )

    def _verify(self, tiles: DataFrame, known_links: Graph | None) -> Graph:
        """Verify the tiles and return the union of the new links and ``known_links``."""
        threshold = self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _find_new_links(tile, threshold)

        sets = self.sets.filter(F.size("shingles") > 0).withColumn(
            "oddness", self._oddness()
        )
        tiled_sets = sets.join(tiles.hint("shuffle_hash"), "node")
        links = Graph.of(
            tiled_sets.groupBy("cell", "tile").applyInArrow(
                verify_tile, "src long, dst long, place long"
            )
        )
        return (
            Graph(known_links.edges.union(links.edges), known_links.size + links.size)
            if known_links
            else links
        )
