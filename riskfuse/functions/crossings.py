"""Detect self-crossing rings with a sweep-line algorithm that only compares nearby segments."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# Relative error bound: below this fraction of its terms, a double-precision determinant has an unreliable sign.
_ERROR_BOUND = 4e-16


def _determinant_terms(a: np.ndarray, b: np.ndarray, c: np.ndarray):
    ab, ac = b - a, c - a
    return ab[:, 0] * ac[:, 1], ab[:, 1] * ac[:, 0]


def side_of_line(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the exact orientation (-1, 0 or 1) of each ``c`` relative to the line from ``a`` to ``b``."""
    left, right = _determinant_terms(a, b, c)
    orientation = np.sign(left - right)
    needs_exact = np.abs(left - right) < _ERROR_BOUND * (np.abs(left) + np.abs(right))
    if needs_exact.any():
        to_fraction = np.frompyfunc(Fraction, 1, 1)
        left, right = _determinant_terms(
            to_fraction(a[needs_exact]),
            to_fraction(b[needs_exact]),
            to_fraction(c[needs_exact]),
        )
        orientation[needs_exact] = np.sign(left - right)
    return orientation


def _segments_cross(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a mask of the segment pairs that intersect at a single point interior to both."""
    is_crossing = (
        ~(first[:, :, None] == second[:, None, :]).all(axis=3).any(axis=(1, 2))
    )
    (a, b), (c, d) = first[is_crossing].swapaxes(0, 1), second[is_crossing].swapaxes(
        0, 1
    )
    straddles = side_of_line(a, b, c) * side_of_line(a, b, d) < 0
    is_crossing[is_crossing.copy()] = straddles & (
        side_of_line(c, d, a) * side_of_line(c, d, b) < 0
    )
    return is_crossing


def find_candidate_pairs(
    segments: np.ndarray, group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-group segments whose bounding boxes intersect, in batches no larger than the input.

    Segments are sorted west to east, and each is compared with its successors until one starts east of its end.
    """
    order = np.lexsort((segments[:, :, 0].min(axis=1), group_ids))
    (west, south), (east, north), group_ids = (
        segments[order].min(axis=1).T,
        segments[order].max(axis=1).T,
        group_ids[order],
    )
    active, offset = np.arange(len(order)), 0
    while len(active):
        offset += 1
        active = active[active + offset < len(order)]
        active = active[
            (group_ids[active + offset] == group_ids[active])
            & (west[active + offset] <= east[active])
        ]
        if len(
            candidates := active[
                (south[active + offset] <= north[active])
                & (south[active] <= north[active + offset])
            ]
        ):
            yield order[candidates], order[candidates + offset]


def _detect_self_crossings(ring_lists: pa.Array) -> pa.Array:
    rings = ring_lists.flatten()
    points = np.column_stack(rings.flatten().flatten())
    point_ring_ids = np.asarray(pc.list_parent_indices(rings))
    starts = np.flatnonzero(point_ring_ids[:-1] == point_ring_ids[1:])
    segments = np.stack([points[starts], points[starts + 1]], axis=1)
    ring_ids = point_ring_ids[starts]
    row_ids = np.asarray(pc.list_parent_indices(ring_lists))[ring_ids]
    has_crossing = np.zeros(len(ring_lists), bool)
    for i, j in find_candidate_pairs(segments, ring_ids):
        has_crossing[row_ids[i[_segments_cross(segments[i], segments[j])]]] = True
    return pa.array(has_crossing)


def has_self_crossing(geometry: Column) -> Column:
    """Check whether two segments of the same ring cross. Touches and crossings between rings are ignored."""
    return F.arrow_udf(_detect_self_crossings, BooleanType())(F.flatten(geometry))
