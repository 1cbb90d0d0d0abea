"""Assemble a polygon's boundary segments into rings: the final, sequential step of an overlay."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from mapwright.functions.geometry import HOLE, PARTS_TYPE, SHELL

# Differences below this fraction of the largest coordinate are treated as rounding error.
RELATIVE_TOLERANCE = 2.0**-46

_ORDINATES = [(axis, pa.list_(pa.float64())) for axis in ("xs", "ys", "zs")]
ARROW_PARTS_TYPE = pa.list_(pa.struct([("kind", pa.int32()), *_ORDINATES]))


def trace_polygon_parts(boundary: Column) -> Column:
    """Build polygon parts from a flat array of x1, y1, x2, y2 segments (interior on the left)."""

    @arrow_udf(PARTS_TYPE)
    def trace_rings(boundaries: pa.Array) -> pa.Array:
        segment_arrays = (row.values.to_numpy().reshape(-1, 4) for row in boundaries)
        return pa.array(
            [
                _trace_rings(segments) if len(segments) else []
                for segments in segment_arrays
            ],
            ARROW_PARTS_TYPE,
        )

    return trace_rings(boundary)


def signed_ring_area(ring: np.ndarray) -> float:
    """Return the signed area of a closed ring of (x, y) rows; positive if counterclockwise."""
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def make_part(kind: int, points: np.ndarray) -> dict:
    return {"kind": kind, "xs": points[:, 0].tolist(), "ys": points[:, 1].tolist()}


def assign_holes_to_shells(
    shells: list[np.ndarray], holes: list[np.ndarray]
) -> list[dict]:
    """Assign each hole to its smallest enclosing shell.

    Returns the shells in order, each followed by its holes. A hole with no enclosing shell becomes
    a shell itself.
    """
    polygons = [[make_part(SHELL, shell)] for shell in shells]
    if holes:
        area_order = np.argsort([abs(signed_ring_area(shell)) for shell in shells])
        extents = np.array(
            [_ring_extent(shells[index]) for index in area_order]
        ).reshape(-1, 4)
        for hole in holes:
            candidates = area_order[(extents >= _ring_extent(hole)).all(axis=1)]
            shell_index = next(
                (
                    index
                    for index in candidates
                    if _shell_contains_hole(shells[index], hole)
                ),
                None,
            )
            if shell_index is None:
                polygons.append([make_part(SHELL, hole)])
            else:
                polygons[shell_index].append(make_part(HOLE, hole))
    return [part for polygon in polygons for part in polygon]


def _ring_extent(ring: np.ndarray) -> np.ndarray:
    """Return a ring's bounds as (xmax, ymax, -xmin, -ymin)."""
    return np.append(ring.max(axis=0), -ring.min(axis=0))


def _shell_contains_hole(shell: np.ndarray, hole: np.ndarray) -> bool:
    """Test containment by majority vote of three edge midpoints, as a hole may touch its shell."""
    midpoints = ((hole[:-1] + hole[1:]) / 2)[(hole[:-1] != hole[1:]).any(axis=1)]
    votes = 0
    for point in midpoints[:3]:
        (x1, y1), (x2, y2) = (shell[:-1] - point).T, (shell[1:] - point).T
        votes += (
            np.count_nonzero(
                ((y1 > 0) != (y2 > 0)) & ((x1 * y2 > x2 * y1) == (y2 > y1))
            )
            % 2
        )
    return votes >= 2


def _trace_rings(segments: np.ndarray) -> list[dict]:
    tolerance = float(np.abs(segments).max()) * RELATIVE_TOLERANCE
    nodes, arcs = _build_boundary_graph(segments, tolerance)
    successors = defaultdict(list)
    for start, end in arcs:
        successors[start].append(end)
    shells, holes = [], []
    for loop in _extract_simple_loops(nodes, arcs):
        vertices = _remove_collinear_vertices(
            [nodes[n] for n in loop], [len(successors[n]) > 1 for n in loop], tolerance
        )
        ring = np.array(vertices + vertices[:1])
        if len(vertices) > 2:
            (shells if signed_ring_area(ring) > 0 else holes).append(ring)
    return assign_holes_to_shells(shells, holes)


def _snap_values(
    group_ids: np.ndarray, values: np.ndarray, tolerances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster nearly equal values per group; return cluster IDs and representative indices.

    A cluster's representative is its most precise value. Ties go to the value with the fewest
    significant bits, which keeps input vertices exact.
    """
    order = np.lexsort((values, group_ids))
    max_gap = np.maximum(tolerances[order][1:], tolerances[order][:-1])
    is_cluster_start = np.append(
        True, (np.diff(group_ids[order]) != 0) | (np.diff(values[order]) > max_gap)
    )
    cluster_ids = np.empty(len(values), np.int64)
    cluster_ids[order] = np.cumsum(is_cluster_start) - 1
    bits = values.view(np.int64) | 1 << 52
    priority_order = np.lexsort(
        (values, -(bits & -bits), np.log2(tolerances) // 4, cluster_ids)
    )
    return cluster_ids, priority_order[is_cluster_start]


def _build_boundary_graph(segments: np.ndarray, tolerance: float) -> tuple[list, list]:
    """Snap endpoints within ``tolerance``, cancel opposite segments and restore vertical edges."""
    x = segments[:, ::2].ravel()
    cluster_ids, representatives = _snap_values(
        np.zeros(len(x)), x, np.full(len(x), tolerance)
    )
    x = x[representatives][cluster_ids].reshape(-1, 2)
    is_non_vertical = x[:, 0] != x[:, 1]
    if not is_non_vertical.any():
        return [], []
    x = x[is_non_vertical]
    y = segments[is_non_vertical, 1::2]
    # The steeper a segment, the larger the error in its y at a given x.
    y_tolerances = np.repeat(tolerance * (1 + np.abs(np.diff(y) / np.diff(x))), 2)
    x, y = x.ravel(), y.ravel()
    node_ids, representatives = _snap_values(x, y, y_tolerances)
    start = node_ids[::2]
    end = node_ids[1::2]
    num_nodes = len(representatives)

    # Nodes are sorted by x, then y. A node's excess of in-degree over out-degree flows upwards.
    vertical_flow = np.cumsum(
        np.bincount(end, minlength=num_nodes) - np.bincount(start, minlength=num_nodes)
    )
    edge_keys, edge_ids = np.unique(
        np.minimum(start, end) * num_nodes + np.maximum(start, end), return_inverse=True
    )
    net_flow = np.append(
        np.bincount(edge_ids, np.sign(end - start)).astype(np.int64), vertical_flow
    )
    low = np.append(edge_keys // num_nodes, np.arange(num_nodes))
    high = np.append(edge_keys % num_nodes, np.arange(num_nodes) + 1)
    arcs = np.where(net_flow > 0, [low, high], [high, low]).T.repeat(
        np.abs(net_flow), axis=0
    )
    return (
        list(zip(x[representatives].tolist(), y[representatives].tolist())),
        arcs.tolist(),
    )


def _extract_simple_loops(nodes: list, arcs: list) -> Iterator[list[int]]:
    """Traverse each face, turning left at junctions, and yield a loop at each revisited node."""
    outgoing_arcs = defaultdict(list)
    for index, (start, _) in enumerate(arcs):
        outgoing_arcs[start].append(index)
    next_arc = {}
    for index, (start, end) in enumerate(arcs):
        candidates = outgoing_arcs[end]
        if len(candidates) > 1:
            candidates.sort(
                key=lambda arc: _turn_angle(
                    nodes[start], nodes[end], nodes[arcs[arc][1]]
                )
            )
        next_arc[index] = candidates.pop()

    for arc in range(len(arcs)):
        if arc not in next_arc:
            continue
        path = {arcs[arc][0]: None}
        while arc in next_arc:
            node = arcs[arc][1]
            if node in path:
                loop = [path.popitem()[0]]
                while loop[-1] != node:
                    loop.append(path.popitem()[0])
                yield loop[::-1]
            path[node] = None
            arc = next_arc.pop(arc)


def _turn_angle(prev_vertex: tuple, vertex: tuple, next_vertex: tuple) -> float:
    ux = vertex[0] - prev_vertex[0]
    uy = vertex[1] - prev_vertex[1]
    vx = next_vertex[0] - vertex[0]
    vy = next_vertex[1] - vertex[1]
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)


def _remove_collinear_vertices(loop: list, is_junction: list, tolerance: float) -> list:
    """Remove collinear vertices introduced by slab splitting, except where another ring touches."""
    start = loop.index(min(loop))
    simplified = [loop[start]]
    for index in range(start + 1 - len(loop), start):
        (x0, y0), (x, y), (x1, y1) = simplified[-1], loop[index], loop[index + 1]
        abs_cross = abs((x1 - x0) * (y - y0) - (y1 - y0) * (x - x0))
        if is_junction[index] or abs_cross > tolerance * math.hypot(x1 - x0, y1 - y0):
            simplified.append((x, y))
    return simplified
