"""Validate that closed rings form a multipolygon and assign each hole to its shell.

Coordinates are rounded to integer nanodegrees, as stored in map data, so a vertex that touches a diagonal
edge lies exactly on it.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfuse.functions.crossings import find_candidate_pairs, side_of_line

# Maps (ring, touching ring) -> touched edge of the first ring -> that edge's endpoints and touch points.
TouchPoints = dict[tuple[int, int], dict[int, set[tuple[float, float]]]]


def _ring_edges(ring: pa.StructArray) -> np.ndarray:
    """Return a ring's edges, excluding zero-length edges."""
    points = np.round(np.column_stack(ring.flatten()) * 1e9)
    edges = np.stack([points[:-1], points[1:]], axis=1)
    return edges[(edges[:, 0] != edges[:, 1]).any(axis=1)]


def _find_touch_points(rings: list[np.ndarray]) -> TouchPoints | None:
    """Find the points where rings touch. Return None if two edges cross or overlap, or a ring self-intersects."""
    edges = np.concatenate(rings)
    edge_counts = np.array([len(ring) for ring in rings])
    ring_ids = np.repeat(np.arange(len(rings)), edge_counts)
    touch_points = defaultdict(dict)
    bbox_min = edges.min(axis=1)
    bbox_max = edges.max(axis=1)
    for i, j in find_candidate_pairs(edges, np.zeros(len(edges), int)):
        (a, b), (c, d) = edges[i].swapaxes(0, 1), edges[j].swapaxes(0, 1)
        orientations = np.array(
            [
                side_of_line(c, d, a),
                side_of_line(c, d, b),
                side_of_line(a, b, c),
                side_of_line(a, b, d),
            ]
        )
        sign_products = orientations[::2] * orientations[1::2]
        intersects = (sign_products <= 0).all(axis=0)
        same_ring = ring_ids[i] == ring_ids[j]
        overlap_min = np.maximum(bbox_min[i], bbox_min[j])
        overlap_max = np.minimum(bbox_max[i], bbox_max[j])
        overlaps = (overlap_min < overlap_max).any(axis=1)
        index_gap = np.abs(i - j)
        adjacent = (index_gap == 1) | (index_gap == edge_counts[ring_ids[i]] - 1)
        if (
            (sign_products < 0).all(axis=0)
            | (overlaps & ~orientations.any(axis=0))
            | (intersects & same_ring & ~adjacent)
        ).any():
            return None
        for pair_index in np.flatnonzero(intersects & ~same_ring):
            endpoints = np.concatenate([edges[i[pair_index]], edges[j[pair_index]]])
            in_overlap = (overlap_min[pair_index] <= endpoints) & (
                endpoints <= overlap_max[pair_index]
            )
            for edge_id, other_id in (
                (i[pair_index], j[pair_index]),
                (j[pair_index], i[pair_index]),
            ):
                points = touch_points[ring_ids[edge_id], ring_ids[other_id]].setdefault(
                    edge_id, set(map(tuple, edges[edge_id]))
                )
                points.update(
                    map(
                        tuple,
                        endpoints[
                            in_overlap.all(axis=1) & (orientations[:, pair_index] == 0)
                        ],
                    )
                )
    return touch_points


def _contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    """Run a point-in-polygon test using the even-odd rule. The point must not lie on the ring."""
    a, b = ring[(ring[:, 0, 1] > point[1]) != (ring[:, 1, 1] > point[1])].swapaxes(0, 1)
    return bool(
        (
            (side_of_line(a, b, np.broadcast_to(point, a.shape)) > 0)
            == (b[:, 1] > a[:, 1])
        ).sum()
        % 2
    )


def _assign_shells(rings: list[np.ndarray]) -> list[int] | None:
    if min(map(len, rings)) < 3 or (touch_points := _find_touch_points(rings)) is None:
        return None
    bbox_min, bbox_max = (
        np.array([reducer(ring, axis=(0, 1)) for ring in rings])
        for reducer in (np.min, np.max)
    )
    enclosing_rings = [[] for _ in rings]
    for inner, ring in enumerate(rings):
        for outer in set(
            np.flatnonzero(
                ((bbox_min <= bbox_max[inner]) & (bbox_min[inner] <= bbox_max)).all(
                    axis=1
                )
            )
        ) - {inner}:
            # Between consecutive touch points, a ring is entirely inside or entirely outside the other.
            split_edges = [
                np.array(sorted(points))
                for points in touch_points[inner, outer].values()
            ]
            test_points = [
                midpoint
                for points in split_edges
                for midpoint in (points[:-1] + points[1:]) / 2
            ] or [ring[0, 0]]
            containment = {
                _contains_point(rings[outer], test_point) for test_point in test_points
            }
            if len(containment) > 1:
                return None
            enclosing_rings[inner] += [int(outer)] * containment.pop()
    depths = list(map(len, enclosing_rings))
    return [
        max(outers, key=depths.__getitem__) if len(outers) % 2 else index
        for index, outers in enumerate(enclosing_rings)
    ]


def _assign_shells_batch(ring_lists: pa.Array) -> pa.Array:
    shells = [
        (
            _assign_shells([_ring_edges(ring.values) for ring in rings])
            if rings.is_valid
            else None
        )
        for rings in ring_lists
    ]
    return pa.array(shells, pa.list_(pa.int32()))


def shell_indices(rings: Column) -> Column:
    """Return the shell index of each ring in a non-empty array, or null for null input or an invalid multipolygon.

    A ring at an odd nesting depth is a hole in its innermost enclosing ring; any other ring is its own shell.
    Rings may touch at points, but must not cross, share a segment, self-intersect or have zero area.
    """
    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for each filter on the result.
    return F.arrow_udf(_assign_shells_batch, "array<int>").asNondeterministic()(rings)
