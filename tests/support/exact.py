"""Reference line intersection and splitting using exact rational arithmetic."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np


def segments(paths):
    return [
        (a[:2], b[:2])
        for path in paths
        for a, b in pairwise(path * 2 if len(path) == 1 else path)
    ]


def _to_fractions(*points):
    return [tuple(map(Fraction, point)) for point in points]


def _orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def is_on_segment(point, segment):
    a, b, point = _to_fractions(*segment, point)
    return min(a, b) <= point <= max(a, b) and _orientation(a, b, point) == 0


def segment_intersection(left, right):
    """Return the intersection of two segments: empty, one point, or an overlap's two endpoints."""
    a, b, c, d = _to_fractions(*left, *right)
    if (
        _orientation(a, b, c) * _orientation(a, b, d) < 0
        and _orientation(c, d, a) * _orientation(c, d, b) < 0
    ):
        t = _orientation(c, d, a) / (_orientation(c, d, a) - _orientation(c, d, b))
        return {(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))}
    return {
        p for p in (a, b, c, d) if is_on_segment(p, left) and is_on_segment(p, right)
    }


def find_bbox_overlaps(queries, candidates):
    """Yield each query segment with the candidates whose bounding boxes intersect its own."""
    endpoints = np.array(candidates, float).reshape(-1, 2, 2)
    mins = endpoints.min(axis=1)
    maxs = endpoints.max(axis=1)
    for segment in queries:
        coords = np.array(segment, float)
        mask = ((mins <= coords.max(axis=0)) & (maxs >= coords.min(axis=0))).all(axis=1)
        yield segment, [candidates[index] for index in np.flatnonzero(mask)]


def pieces(line_segments, splitters):
    """Split ``line_segments`` where they intersect ``splitters``, sorting each piece's endpoints."""
    result = []
    for segment, candidates in find_bbox_overlaps(line_segments, splitters):
        split_points = set(_to_fractions(*segment)).union(
            *(segment_intersection(segment, c) for c in candidates)
        )
        result += pairwise(sorted(split_points))
    return result


def middle(segment):
    return tuple((a + b) / 2 for a, b in zip(*segment))


def length(line_segments):
    return sum((math.dist(*segment) for segment in line_segments), 0.0)


def covers(rings, point):
    """Return whether a point is inside or on the boundary of the polygon defined by ``rings``."""
    y, crossings = float(point[1]), 0
    for edge in segments(rings):
        if min(edge[0][1], edge[1][1]) <= y <= max(edge[0][1], edge[1][1]):
            if is_on_segment(point, edge):
                return True
            low, high, exact_point = _to_fractions(
                *sorted(edge, key=lambda vertex: vertex[1]), point
            )
            crossings += (
                low[1] <= exact_point[1] < high[1]
                and _orientation(low, high, exact_point) > 0
            )
    return crossings % 2 == 1


def length_in_polygon(line, polygon):
    subsegments = pieces(segments(line.runs), segments(polygon.runs))
    return length(
        segment for segment in subsegments if covers(polygon.runs, middle(segment))
    )


def intersection(left, right):
    """Return the isolated points and distinct overlapping segments shared by two lines."""
    pairs = find_bbox_overlaps(segments(left.runs), segments(right.runs))
    intersections = [
        tuple(segment_intersection(a, b)) for a, candidates in pairs for b in candidates
    ]
    overlaps = [endpoints for endpoints in intersections if len(endpoints) == 2]
    points = {endpoints[0] for endpoints in intersections if len(endpoints) == 1}
    isolated = {
        point for point in points if not any(is_on_segment(point, s) for s in overlaps)
    }
    return isolated, set(pieces(overlaps, overlaps))
