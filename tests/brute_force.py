"""Brute-force reference implementations of the geometry and graph operators."""

import heapq
import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def get_ring_edges(rings: list[list]) -> list[tuple]:
    """Return the edges ``(x, y, x2, y2)`` of the rings, closing any open ring."""
    return [(*a, *b) for ring in rings for a, b in pairwise([*ring, ring[0]])]


def points_in_polygon(
    edges: list[tuple], lon: np.ndarray, lat: np.ndarray
) -> np.ndarray:
    """Return a mask of the points inside the polygon, using the even-odd rule."""
    inside = np.zeros(np.shape(lon), bool)
    for x, y, x2, y2 in edges:
        spans_lat = (y > lat) != (y2 > lat)
        inside[spans_lat] ^= lon[spans_lat] < x + (lat[spans_lat] - y) * (x2 - x) / (
            (y2 - y) or 1
        )
    return inside


def estimate_coverage_fraction(
    target: list[tuple], polygons: list[list[tuple]], num_samples: int = 40_000
) -> float:
    """Estimate the fraction of the target covered by any of the polygons, using quasi-random sampling."""
    vertices = np.array(target)[:, :2]
    bbox_min = vertices.min(axis=0)
    bbox_max = vertices.max(axis=0)
    lon, lat = (
        bbox_min
        + (bbox_max - bbox_min)
        * (np.arange(num_samples)[:, None] * [0.7548776662, 0.5698402910] % 1)
    ).T
    in_target = points_in_polygon(target, lon, lat)
    covered = np.zeros(in_target.sum(), bool)
    for polygon in polygons:
        polygon_vertices = np.array(polygon)[:, :2]
        if (polygon_vertices.min(axis=0) < bbox_max).all() and (
            polygon_vertices.max(axis=0) > bbox_min
        ).all():
            covered |= points_in_polygon(polygon, lon[in_target], lat[in_target])
    return covered.mean()


def is_self_intersecting(ring: list) -> bool:
    """Check whether any two segments of the ring cross, using exact arithmetic."""
    segment_pairs = combinations(
        pairwise([tuple(map(Fraction, point)) for point in ring]), 2
    )
    return any(_segments_cross(*first, *second) for first, second in segment_pairs)


def distance_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    """Compute the great-circle distance between two ``(lat, lon)`` points from their chord length."""

    def to_unit_vector(lat, lon):
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(
        *(to_unit_vector(*map(math.radians, point)) for point in (point_a, point_b))
    )
    return 2 * 6371.0088 * math.asin(min(1, chord / 2))


def _find_shortest_paths(edges: list[tuple], sources: list[tuple]) -> dict:
    adjacency = defaultdict(list)
    min_costs = {}
    queue = sorted(sources)
    for src, dst, length in edges:
        adjacency[src].append((dst, length))
        adjacency[dst].append((src, length))
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = cost
            for neighbour, length in adjacency.get(node, ()):
                heapq.heappush(queue, (cost + length if length else cost, neighbour))
    return {node: min_costs.get(node) for node in adjacency}


def compute_shortest_distances(edges: list[tuple], sources: list) -> dict:
    """Return each node's distance to the nearest source over undirected edges ``(src, dst, length)``."""
    return _find_shortest_paths(edges, [(0.0, source) for source in sources])


def components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, given edges ``(src, dst)``."""
    return _find_shortest_paths(
        [(*edge, None) for edge in edges],
        [(node, node) for edge in edges for node in edge],
    )


def _orientation(a: tuple, b: tuple, c: tuple) -> Fraction:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _segments_cross(a: tuple, b: tuple, c: tuple, d: tuple) -> bool:
    return (
        _orientation(a, b, c) * _orientation(a, b, d) < 0
        and _orientation(c, d, a) * _orientation(c, d, b) < 0
    )


def assign_shells(rings: list[list]) -> list[int] | None:
    """Split edges at every vertex on them and return each ring's shell index, or None for an invalid multipolygon."""
    vertices = {point for ring in rings for point in ring}
    paths = []
    for ring in rings:
        paths.append([])
        for a, b in pairwise(ring):
            on_edge = (
                point
                for point in vertices
                if _orientation(a, b, point) == 0 and min(a, b) <= point <= max(a, b)
            )
            paths[-1] += pairwise(sorted(on_edge, reverse=b < a))
    segments = [segment for path in paths for segment in path]
    if any(len({a for a, _ in path}) < max(len(path), 3) for path in paths):
        return None
    for (a, b), (c, d) in combinations(segments, 2):
        if {a, b} == {c, d} or _segments_cross(a, b, c, d):
            return None

    def is_inside(segment: tuple, path: list[tuple]) -> bool:
        x, y = (Fraction(start + end, 2) for start, end in zip(*segment))
        return (
            sum(
                (a[1] > y) != (b[1] > y)
                and (_orientation(a, b, (x, y)) > 0) == (b[1] > a[1])
                for a, b in path
            )
            % 2
            == 1
        )

    containment = [
        [
            {is_inside(segment, other) and other is not path for segment in path}
            for other in paths
        ]
        for path in paths
    ]
    if any(len(flags) > 1 for row in containment for flags in row):
        return None
    enclosing = [
        [i for i, flags in enumerate(row) if True in flags] for row in containment
    ]
    return [
        max(outer, key=lambda j: len(enclosing[j])) if len(outer) % 2 else i
        for i, outer in enumerate(enclosing)
    ]
