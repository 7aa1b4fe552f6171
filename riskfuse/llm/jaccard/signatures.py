"""Prefix filtering with token combinations: any two similar sets are guaranteed to share a signature.

Shingles are sorted by ascending frequency and assigned to frequency classes. A class 1 shingle is a
signature by itself. Class k shingles are hash-partitioned into groups, and each combination of
k shingles from one group is a signature, which is far more selective than a single shingle.

A set that shares none of a prefix's signatures contains at most k - 1 shingles from each group and is missing
the rest. The prefix is extended until more would be missing than the threshold allows. The number of
groups scales with the size of the smaller set, which limits the number of combinations for texts of any length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskfuse.llm.batches import combine_hashes, concat_ranges, release_memory

_SIGNATURES_SCHEMA = (
    "node long, size long, shingles array<long>, signatures array<long>, indexed long"
)


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a ``threshold``. A shingle whose frequency exceeds k ``class_limits`` is in class k + 1."""

    threshold: Fraction
    class_limits: tuple[int, ...]

    def signatures(
        self, size: int, shingles: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the signatures for a set of ``size`` shingles, given the ``shingles`` it shares with other sets.

        The second return value is the number of leading signatures that are *indexed*. For any two similar
        sets, the larger has a signature that the smaller indexes.
        """
        order = np.lexsort((shingles, frequencies))
        shingles = shingles[order]
        classes = 1 + np.searchsorted(self.class_limits, frequencies[order])
        min_overlap = math.ceil(self.threshold * size)
        min_overlap_with_larger = math.ceil(
            2 * self.threshold / (1 + self.threshold) * size
        )

        n_groups = self._groups(size)
        hashes, n_missing = self._combinations(
            shingles, classes, n_groups, len(shingles) - min_overlap
        )
        is_indexed = n_missing <= len(shingles) - min_overlap_with_larger
        signature_arrays = [hashes[is_indexed], hashes[~is_indexed]]
        while n_groups > self._groups(min_overlap):
            n_groups //= 2
            signature_arrays.append(
                self._combinations(
                    shingles, classes, n_groups, len(shingles) - min_overlap
                )[0]
            )
        return np.concatenate(signature_arrays).view(np.int64), int(is_indexed.sum())

    def _groups(self, size: int) -> int:
        """Return a power-of-two group count that fits a full prefix, or 0 if the set is too small for combinations."""
        slack_per_group = math.comb(len(self.class_limits) + 1, 2)
        max_groups = int(
            size * min(1 - self.threshold, self.threshold / (slack_per_group + 1))
        )
        return 2 ** max_groups.bit_length() // 2

    def _combinations(
        self, shingles: np.ndarray, classes: np.ndarray, n_groups: int, max_missing: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix signatures and, for each, how many shingles a set must be missing if it shares no earlier one."""
        classes = classes if n_groups else np.ones_like(classes)
        group_ids = classes * n_groups + shingles % max(n_groups, 1)
        order = np.argsort(group_ids, kind="stable")
        rank_in_group = np.empty_like(order)
        rank_in_group[order] = np.arange(len(group_ids)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        completes_signature = rank_in_group >= classes - 1
        n_missing = np.cumsum(completes_signature) - completes_signature

        prefix = order[n_missing[order] <= max_missing]
        members = shingles[prefix].view(np.uint64)
        classes = classes[prefix]
        rank_in_group = rank_in_group[prefix]
        # Build each combination backwards, from its last member towards the start of the group.
        indices = np.arange(len(prefix))
        hashes = combine_hashes(members, n_groups)
        n_missing = n_missing[prefix]
        results = []
        for arity in range(1, classes.max(initial=1) + 1):
            is_complete = classes[indices] == arity
            results.append((hashes[is_complete], n_missing[is_complete]))
            fanout = np.where(is_complete, 0, rank_in_group[indices])
            indices = concat_ranges(indices - fanout, fanout)
            hashes = combine_hashes(np.repeat(hashes, fanout), members[indices])
            n_missing = np.repeat(n_missing, fanout)
        return tuple(map(np.concatenate, zip(*results)))


def compute_signatures(shared_shingles: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return each ``node`` with its ``size``, ``signatures``, ``indexed`` count and ``shingles`` for verification."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for size, entries in zip(batch["size"].to_pylist(), batch["shared"]):
                frequencies, shingles = (
                    field.to_numpy() for field in entries.values.flatten()
                )
                signatures, n_indexed = scheme.signatures(size, shingles, frequencies)
                rows.append(
                    (
                        shingles if len(signatures) else shingles[:0],
                        signatures,
                        n_indexed,
                    )
                )
            columns = dict(zip(("shingles", "signatures", "indexed"), zip(*rows)))
            yield pa.record_batch(
                {"node": batch["node"], "size": batch["size"], **columns}
            )
        release_memory()

    return shared_shingles.mapInArrow(add_signatures, _SIGNATURES_SCHEMA)
