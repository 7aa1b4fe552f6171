"""Hierarchical multi-length packing of documents into training sequences.

A single shuffle hash-partitions the documents into pools of a few megabytes. Each pool is tokenized and
packed independently, so token ids are never shuffled, and the result does not depend on input
partitioning or task retries.

Within a pool, a document is assigned to the shortest tier (window length) it fits in; longer documents are
first split into full windows of the longest tier. Tiers are packed longest first, using first-fit decreasing.
Remaining space in a window is filled with whole documents from shorter tiers, and then with a prefix of
the shortest pending document. As a result, only the last sequence of a pool needs padding.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.lake import attach_observation
from riskfuse.llm.batches import (
    broadcast_with_worker_cache,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sanitize_utf8,
    release_memory,
)
from riskfuse.llm.tokens import TextEncoder
from riskfuse.operators.joins import Lookup, join_lookup

# Per-row overhead added to the text size, so that pools of empty texts are also bounded.
_ROW_BYTES = 64

_PIECES_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, tier int, step long, device int"
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a document in the pool, beginning at ``start``."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    """A packed sequence of at most ``tier`` tokens."""

    tier: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        """Cost of self-attention within each piece: the sum of squared piece lengths."""
        return sum(piece.length**2 for piece in self.pieces)


def _fill_window(tier: int, pending: list[Piece]) -> Window:
    """Fill one window by consuming pieces from ``pending``, which must be sorted by length and stays sorted."""
    pieces, remaining = [], tier
    while remaining and pending:
        if num_fitting := bisect_right(pending, remaining, key=attrgetter("length")):
            piece = pending.pop(num_fitting - 1)
        else:
            length, doc_index, start = pending[0]
            piece, pending[0] = Piece(remaining, doc_index, start), Piece(
                length - remaining, doc_index, start + remaining
            )
        pieces.append(piece)
        remaining -= piece.length
    return Window(tier, pieces)


def plan_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Pack documents with the given lengths into windows. ``tiers`` must be sorted in ascending order."""
    max_tier, windows, pending = tiers[-1], [], []
    for doc_index, length in enumerate(lengths):
        num_full, remainder = divmod(length, max_tier)
        windows += [
            Window(max_tier, [Piece(max_tier, doc_index, i * max_tier)])
            for i in range(num_full)
        ]
        if remainder:
            pending.append(Piece(remainder, doc_index, num_full * max_tier))
    pending.sort()
    for tier, next_shorter in reversed(list(zip(tiers, [0, *tiers]))):
        while pending and pending[-1].length > next_shorter:
            windows.append(_fill_window(tier, pending))
    return windows


def balance_steps(
    windows: list[Window], devices: int, device_tokens: int
) -> Iterator[tuple[Window, int, int]]:
    """Yield each window with its assigned training step and device.

    A step contains windows of the same tier and similar attention cost, assigned in snake order until
    each device has ``device_tokens`` tokens. This balances the load and avoids stragglers.
    """
    step = 0
    sorted_windows = sorted(
        windows, key=attrgetter("tier", "attention_cost"), reverse=True
    )
    for tier, tier_windows in groupby(sorted_windows, attrgetter("tier")):
        tier_windows = list(tier_windows)
        windows_per_step = devices * (device_tokens // tier)
        for i, window in enumerate(tier_windows):
            round_index, slot = divmod(i % windows_per_step, devices)
            yield window, step + i // windows_per_step, (
                devices - 1 - slot if round_index % 2 else slot
            )
        step += math.ceil(len(tier_windows) / windows_per_step)


def _pack_pool(
    pool: pa.Table,
    encoder: TextEncoder,
    end_id: int,
    tiers: Sequence[int],
    devices: int,
) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in ("doc_id", "salt", "text")])
    token_ids, doc_offsets = encoder.encode(pool["text"].combine_chunks())
    token_ids, doc_tokens = (
        np.insert(token_ids, doc_offsets[1:], end_id).astype("<u4"),
        np.diff(doc_offsets) + 1,
    )
    duplicate_groups = groupby(
        zip(pool["doc_id"].to_pylist(), pool["salt"].to_pylist())
    )
    copy_ids = [
        copy_id
        for (_, salt), rows in duplicate_groups
        for copy_id, _ in enumerate(rows, salt)
    ]

    windows, steps, device_ids = zip(
        *balance_steps(plan_windows(doc_tokens.tolist(), tiers), devices, tiers[-1])
    )
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window.pieces]
    ).T
    window_offsets = lengths_to_offsets([len(window.pieces) for window in windows])
    window_indices = offsets_to_segment_ids(window_offsets)
    piece_offsets = lengths_to_offsets(lengths)
    positions = lengths_to_offsets(doc_tokens)[doc_indices] + starts
    base_id = pool["pool"][0].as_py() << 32
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(doc_indices),
            "copy": np.array(copy_ids)[doc_indices],
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": [
                token_ids[pos : pos + length].tobytes()
                for pos, length in zip(positions.tolist(), lengths.tolist())
            ],
            "sequence_id": base_id + window_indices,
            "offset": piece_offsets[:-1]
            - piece_offsets[window_offsets[window_indices]],
            "tier": np.array([window.tier for window in windows], np.int32)[
                window_indices
            ],
            "step": base_id + np.array(steps)[window_indices],
            "device": np.array(device_ids, np.int32)[window_indices],
        }
    )


def _assign_pools(texts_df: DataFrame, pool_bytes: int, seed: int) -> DataFrame:
    """Assign each row a ``pool``. Duplicates that together exceed a pool each get a unique ``salt`` to avoid skew."""
    keyed_df = texts_df.withColumn("key", F.xxhash64("doc_id", "text", F.lit(seed)))
    size = F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes")
    sizes_df, observation = attach_observation(
        keyed_df.groupBy("key").agg(size, F.count("*").alias("rows")),
        bytes=F.sum("bytes"),
    )
    skewed_keys = Lookup.measure(
        sizes_df.filter((F.col("rows") > 1) & (F.col("bytes") > pool_bytes))
    )
    num_pools = max(1, math.ceil((observation.get["bytes"] or 0) / pool_bytes))
    salt = F.lit(0)
    if skewed_keys.size_bytes:
        keyed_df = join_lookup(keyed_df, skewed_keys, ["key"], "left")
        salt = F.when(F.col("rows").isNull(), 0).otherwise(
            F.monotonically_increasing_id()
        )
    salted_df = keyed_df.select(
        "doc_id", "text", "key", salt.cast("long").alias("salt")
    )
    return salted_df.withColumn(
        "pool", F.pmod(F.xxhash64("key", "salt"), F.lit(num_pools))
    ).drop("key")


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    devices: int = 8,
    pool_bytes: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack ``doc_id``/``text`` rows, appending ``end_id`` to each, and return one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``; ``ids`` stores
    them as little-endian uint32 values. It is placed at ``offset`` in sequence ``sequence_id``, which has a
    window of ``tier`` tokens and is assigned to one ``device`` and training ``step``. Sequence and step ids
    are unique but not consecutive, and the last step of each tier in a pool may be incomplete.

    Every token belongs to exactly one piece. An empty text yields only ``end_id``. Duplicate rows are packed
    once per occurrence and distinguished by ``copy``. Texts are never truncated, and rows with a null id are kept.
    Other columns are ignored, and empty input returns no rows.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or devices < 1:
        raise ValueError(
            "packing needs at least one tier and one device, and tiers of at least one id"
        )
    texts_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    get_encoder = broadcast_with_worker_cache(docs.sparkSession, encoder)

    def pack(pool: pa.Table) -> pa.Table:
        pieces = _pack_pool(pool, get_encoder(), end_id, tiers, devices)
        release_memory()
        return pieces

    return (
        _assign_pools(texts_df, pool_bytes, seed)
        .groupBy("pool")
        .applyInArrow(pack, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per :func:`pack_documents` sequence, with ``ids`` padded to its tier and the piece ``lengths``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * F.col("tier"), F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences_df = pieces_df.groupBy("sequence_id", "tier", "step", "device").agg(
        sorted_pieces.alias("pieces")
    )
    return sequences_df.withColumns(
        {"ids": padded_ids, "lengths": F.col("pieces.length")}
    ).drop("pieces")
