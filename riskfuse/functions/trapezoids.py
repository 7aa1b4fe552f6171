"""Exact areas of overlapping shapes within a small bounding box, using trapezoidal decomposition.

The box is split into horizontal slabs at every vertex and edge intersection. Edges never cross within
a slab, so they divide it into trapezoids, each fully inside or fully outside every shape. If that would
produce too many trapezoids, the box is bisected first. When one shape fully covers a sub-box, the other
shapes in its layer are pruned, so the cost scales with the union's boundary rather than all intersections.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# A shape's ``role`` is a bitmask: one bit for the bounding box (frame), one for the target and one per layer.
_FRAME_BIT, TARGET_BIT, _FIRST_LAYER_BIT = 0, 1, 2

# Widths below this fraction of the coordinate magnitude are treated as floating-point error.
_TOLERANCE = 1e-13

# A box is bisected when its (edge, slab) pair count exceeds a base limit plus a per-edge allowance.
_SPARE_PAIRS, _PAIRS_PER_EDGE = 2000, 8

# Bisection cannot separate edges that meet at a point, so the pair limit doubles at this depth interval.
_SPLITS_PER_DOUBLING = 5


def _sweep(
    edges: np.ndarray, y_cuts: np.ndarray, eps: float, num_layers: int, max_pairs: float
) -> np.ndarray | None:
    """Return the target's area within ``y_cuts`` and its overlap with each layer, or None if over ``max_pairs``."""
    south, north, x, slope, shape_id, role = edges.T
    while True:
        start, end = (
            np.searchsorted(y_cuts, np.clip(y, y_cuts[0], y_cuts[-1]))
            for y in (south, north)
        )
        slab_counts = end - start
        if slab_counts.sum() > max_pairs:
            return None

        # Expand each edge to one entry per slab it spans, sorted west to east within each slab.
        edge = np.repeat(np.arange(len(slab_counts)), slab_counts)
        slab = np.arange(len(edge)) + np.repeat(
            end - np.cumsum(slab_counts), slab_counts
        )
        x_bottom, x_top = (
            x[edge] + (y_cuts[idx] - south[edge]) * slope[edge]
            for idx in (slab, slab + 1)
        )
        order = np.lexsort((x_bottom + x_top, slab))
        edge, slab, dx_bottom, dx_top = (
            edge[order],
            slab[order],
            np.diff(x_bottom[order]),
            np.diff(x_top[order]),
        )
        heights = np.diff(y_cuts)[slab[:-1]]

        # Adjacent edges that swap order intersect within their slab, so split it at the intersection.
        swapped = (slab[:-1] == slab[1:]) & (np.minimum(dx_bottom, dx_top) < -eps)
        crossings = (
            y_cuts[slab[:-1][swapped]]
            + heights[swapped] * dx_bottom[swapped] / (dx_bottom - dx_top)[swapped]
        )
        refined_cuts = np.union1d(y_cuts, np.clip(crossings, y_cuts[0], y_cuts[-1]))
        if len(refined_cuts) == len(y_cuts):
            break
        y_cuts = refined_cuts

    # Even-odd rule: within a slab, a shape's edges alternate between entering (+1) and leaving (-1) it.
    signs = np.ones(len(edge), np.int64)
    signs[np.lexsort((shape_id[edge], slab))[1::2]] = -1
    role_bits = (
        role[edge].astype(np.int64) >> np.arange(_FIRST_LAYER_BIT + num_layers)[:, None]
        & 1
    )
    inside = np.cumsum(role_bits * signs, axis=1)[:, :-1] > 0
    widths = (dx_bottom + dx_top) / 2
    in_target = inside[_FRAME_BIT] & inside[TARGET_BIT] & (widths > eps)
    return (inside[TARGET_BIT:] * np.where(in_target, widths * heights, 0.0)).sum(
        axis=1
    )


def _build_vertical_edges(
    shape_id: np.ndarray, role: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Build the minimal set of vertical edges with the same even-odd parity as edges with these endpoints."""
    endpoints, counts = np.unique(
        np.column_stack([shape_id, role, x, y + 0.0]), axis=0, return_counts=True
    )
    (shape_id, role, x, south), (*_, north) = (
        endpoints[counts % 2 == 1].reshape(-1, 2, 4).transpose(1, 2, 0)
    )
    return np.column_stack([south, north, x, np.zeros(len(x)), shape_id, role])


def _clip_edges(edges: np.ndarray, bbox: tuple[float, ...]) -> np.ndarray:
    """Prune edges outside ``bbox`` or made redundant by a shape that fully covers it, preserving coverage."""
    west, south, east, north = bbox
    edges = edges[(edges[:, 0] < north) & (south < edges[:, 1])]
    ys = np.clip(edges[:, :2], south, north)
    xs = edges[:, 2:3] + (ys - edges[:, :1]) * edges[:, 3:4]
    is_west = xs.max(axis=1) <= west
    outside = is_west | (xs.min(axis=1) >= east)
    snapped = np.column_stack([edges[:, 4:], np.where(is_west, west, east)])[outside]
    sides = _build_vertical_edges(*np.repeat(snapped, 2, axis=0).T, ys[outside].ravel())
    inner = edges[~outside]

    covers_bbox = (
        (sides[:, 0] == south)
        & (sides[:, 1] == north)
        & ~np.isin(sides[:, 4], inner[:, 4])
    )
    covered_roles = (
        np.bitwise_or.reduce(sides[covers_bbox, 5].astype(int)) | 1 << _FRAME_BIT
    )
    candidates = np.vstack([inner, sides])
    bbox_edges = [[south, north, side, 0.0, -1, covered_roles] for side in (west, east)]
    return np.vstack(
        [candidates[candidates[:, 5].astype(int) & ~covered_roles > 0], bbox_edges]
    )


def _compute_areas(
    edges: np.ndarray, bbox: tuple[float, ...], num_layers: int, depth: int = 0
) -> np.ndarray:
    west, south, east, north = bbox
    if not (edges[:, 5].astype(int) >> TARGET_BIT & 1).any():
        return np.zeros(num_layers + 1)
    y_cuts = np.unique(np.clip(edges[:, :2], south, north))
    eps = _TOLERANCE * max(map(abs, bbox))
    max_pairs = (_SPARE_PAIRS + _PAIRS_PER_EDGE * len(edges)) * 2 ** (
        depth / _SPLITS_PER_DOUBLING
    )
    if (areas := _sweep(edges, y_cuts, eps, num_layers, max_pairs)) is not None:
        return areas
    mid_x = (west + east) / 2
    mid_y = (south + north) / 2
    x_halves = (west, south, mid_x, north), (mid_x, south, east, north)
    y_halves = (west, south, east, mid_y), (west, mid_y, east, north)
    halves = x_halves if east - west > north - south else y_halves
    return sum(
        _compute_areas(_clip_edges(edges, half), half, num_layers, depth + 1)
        for half in halves
    )


def _compute_areas_batch(
    bboxes: pa.Array, edge_lists: pa.Array, num_layers: int
) -> pa.Array:
    *line_fields, shape_id, role = (
        np.asarray(field) for field in edge_lists.flatten().flatten()
    )
    edges = np.column_stack(
        [*line_fields, np.unique(shape_id, return_inverse=True)[1], role]
    )
    end_offsets = np.cumsum(edge_lists.value_lengths().to_numpy())
    areas = []
    for (west, south, east, north), shape_edges in zip(
        bboxes.to_pylist(), np.split(edges, end_offsets)
    ):
        bbox_edges = [
            [south, north, side, 0.0, -1, 1 << _FRAME_BIT] for side in (west, east)
        ]
        areas.append(
            _compute_areas(
                np.vstack([shape_edges, bbox_edges]),
                (west, south, east, north),
                num_layers,
            )
        )
    return pa.array(areas, pa.list_(pa.float64()))


def covered_areas(bbox: Column, edges: Column, num_layers: int) -> Column:
    """Return an array of the target's area within ``bbox``, followed by its overlap with each layer.

    ``bbox`` is an array of west, south, east and north. Each element of ``edges`` is a struct of the
    edge's south and north latitudes, longitude at its southern endpoint, slope, shape id and shape role.
    """

    @F.arrow_udf(ArrayType(DoubleType()))
    def compute_areas_udf(bboxes: pa.Array, edge_lists: pa.Array) -> pa.Array:
        return _compute_areas_batch(bboxes, edge_lists, num_layers)

    return compute_areas_udf(bbox, edges)
