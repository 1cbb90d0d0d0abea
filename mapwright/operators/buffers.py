"""Building blocks for geometry buffers.

The buffer of a shape is the union of the shape, a rectangle on the exterior side of every edge, and
a fan of chords at every convex corner. Both sides of a line count as exterior. All of these are
derived from *boundary edges*: directed edges that have the exterior on their right and carry the
next vertex (x3, y3). Spatial joins test points against these edges directly, and overlays build the
buffer outline from the same edges, so the two are always consistent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    atan2,
    coalesce,
    col,
    concat,
    cos,
    explode,
    floor,
    greatest,
    hypot,
    inline_outer,
    least,
    lit,
    pmod,
    reverse,
    sequence,
    sin,
    size,
    try_divide,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import first, last, rest
from mapwright.functions.boxes import Box
from mapwright.functions.edges import Edge, path_of
from mapwright.operators.layers import attributes, with_columns_once

# Corners are rounded with eight chords per quarter circle.
CHORD_ANGLE = math.pi / 16
# Lower bound on the distance from a chord to the shape, as a fraction of the radius.
INNER_RADIUS_RATIO = 0.98
# Tolerance for floating-point error between a rectangle and a fan, and on the buffer outline.
SEAM_TOLERANCE = 1e-9

BOUNDARY_EDGE_COLUMNS = ("x1", "y1", "x2", "y2", "x3", "y3")
BOUNDARY_EDGES_TYPE = (
    "array<struct<x1:double,y1:double,x2:double,y2:double,x3:double,y3:double>>"
)


def validate_radius(radius: float) -> None:
    if not radius > 0:
        raise ValueError(f"A buffer needs a positive radius, not {radius}.")


def segment_buffer_area(length: Column, radius: float) -> Column:
    """Return the buffer area of a straight segment: a rectangle plus two polygonal round caps."""
    return (
        2 * radius * length + radius**2 * math.sin(CHORD_ANGLE) * math.pi / CHORD_ANGLE
    )


def build_boundary_loops(layer: DataFrame) -> DataFrame:
    """Return one row per closed loop around a feature, with ``is_ring`` and its boundary ``edges``.

    A ring yields one loop, an open line one loop that traverses it in both directions, and a closed
    line two loops. ``is_only`` is true if the feature has exactly one loop.
    """
    attribute_cols = attributes(layer)
    parts = G.straight_parts("geom")
    is_only = (size("geom.parts") == 1).alias("is_only")
    paths = with_columns_once(
        layer.select(*attribute_cols, is_only, explode(parts).alias("part")),
        is_ring=G.is_ring(col("part")),
        path=path_of("part"),
    )
    path, loop = col("path"), col("loop")
    forward = rest(path)
    backward = rest(reverse(path))
    loops = (
        when(size(path) == 1, array(path))
        .when(col("is_ring"), array(forward))
        .when(first(path) == last(path), array(forward, backward))
        .otherwise(array(concat(forward, backward)))
    )
    shifted_coords = [
        F.slice(concat(*[loop[axis]] * 3), start, size(loop))
        for start in (1, 2, 3)
        for axis in "xy"
    ]
    is_only = (col("is_only") & (col("is_ring") | (size(loops) == 1))).alias("is_only")
    return paths.select(
        *attribute_cols, "is_ring", is_only, explode(loops).alias("loop")
    ).select(
        *attribute_cols,
        "is_ring",
        "is_only",
        arrays_zip(*shifted_coords).cast(BOUNDARY_EDGES_TYPE).alias("edges"),
    )


def _unit_normal(edge: Edge) -> tuple[Column, Column]:
    """Return the edge's right-hand unit normal, or (1, 0) for a zero-length edge."""
    return (
        coalesce(try_divide(edge.dy, edge.length()), lit(1.0)),
        coalesce(try_divide(-edge.dx, edge.length()), lit(0.0)),
    )


def _next_edge(edge: Edge) -> Edge:
    return Edge(edge.x2, edge.y2, col("x3"), col("y3"))


def with_corners(boundary_edges: DataFrame) -> DataFrame:
    """Add each edge's outward normal (nx, ny), and its end corner's ``turn`` and ``chords`` count."""
    edge = Edge.columns()
    next_edge = _next_edge(edge)
    cross_product = edge.dx * next_edge.dy - edge.dy * next_edge.dx
    dot_product = edge.dx * next_edge.dx + edge.dy * next_edge.dy
    turn = (
        when(edge.is_point(), 2 * math.pi)
        .when((cross_product == 0) & (dot_product < 0), math.pi)
        .otherwise(atan2(cross_product, dot_product))
    )
    nx, ny = _unit_normal(edge)
    num_chords = greatest(floor(col("turn") / CHORD_ANGLE + 0.5), lit(1))
    return with_columns_once(boundary_edges, nx=nx, ny=ny, turn=turn).withColumn(
        "chords", num_chords
    )


def edge_buffer_covers(x: Column, y: Column, radius: float, outline: bool) -> Column:
    """Return whether (x, y) lies in the rectangle or corner fan of a ``with_corners`` row."""
    edge = Edge.columns()
    nx = col("nx")
    ny = col("ny")
    turn = col("turn")
    max_distance = radius + SEAM_TOLERANCE if outline else radius - SEAM_TOLERANCE
    normal_offset = (x - edge.x2) * nx + (y - edge.y2) * ny
    tangent_offset = (y - edge.y2) * nx - (x - edge.x2) * ny
    in_rectangle = normal_offset.between(
        -SEAM_TOLERANCE, max_distance
    ) & tangent_offset.between(-edge.length() - SEAM_TOLERANCE, SEAM_TOLERANCE)

    angle = pmod(atan2(tangent_offset, normal_offset), lit(2 * math.pi))
    angle_step = turn / col("chords")
    chord_normal_offset = hypot(normal_offset, tangent_offset) * cos(
        angle % angle_step - angle_step / 2
    )
    in_fan = (angle <= turn) & (
        chord_normal_offset <= max_distance * cos(angle_step / 2)
    )
    return in_rectangle | when(turn > 0, in_fan).otherwise(False)


def buffer_edges(
    layer: DataFrame, radius: float, rounding_bounds: Box | None = None
) -> DataFrame:
    """Apply ``offset_edges`` to the boundary edges of every feature in a layer."""
    boundary_edges = build_boundary_loops(layer).select(
        *attributes(layer), inline_outer("edges")
    )
    return offset_edges(boundary_edges, radius, rounding_bounds)


def offset_edges(
    boundary_edges: DataFrame, radius: float, rounding_bounds: Box | None = None
) -> DataFrame:
    """Return the edges of closed offset curves that wind around exactly the points in the buffer.

    The curves are the sum of the outlines of all rectangles and fans, so they self-intersect
    wherever those overlap. Use an overlay to dissolve them.

    Corners outside ``rounding_bounds`` are bevelled with a single chord. This only changes the
    buffer within ``radius`` of such a corner, so use it when that area is known to be empty.
    """
    validate_radius(radius)
    attribute_cols = boundary_edges.drop(*BOUNDARY_EDGE_COLUMNS).columns
    edge = Edge.columns()
    nx = col("nx")
    ny = col("ny")
    turn = col("turn")
    step = col("step")
    next_edge = _next_edge(edge)
    steps = col("steps")
    next_nx, next_ny = _unit_normal(next_edge)
    # A concave corner takes two steps: in to the vertex and back out. It can be shortcut if both
    # rectangles already cover it, provided each loop keeps a corner where it reverses direction.
    is_shallow_turn = (edge.dx * next_edge.dx > 0) & (turn > -math.pi / 2)
    can_shortcut = is_shallow_turn & (
        radius * sin(-turn) <= least(edge.length(), next_edge.length())
    )
    is_round = (
        rounding_bounds.meets(Box(edge.x2, edge.y2, edge.x2, edge.y2))
        if rounding_bounds
        else lit(True)
    )
    step_count = (
        when((turn < 0) & ~can_shortcut, 2).when(is_round, col("chords")).otherwise(1)
    )

    def offset_vertex(index: Column) -> list[Column]:
        angle = turn * index / steps
        axes = (
            (edge.x1, edge.x2, nx, -ny, next_nx),
            (edge.y1, edge.y2, ny, nx, next_ny),
        )
        return [
            when(index < 0, start + radius * normal)
            .when(index == 0, end + radius * normal)
            .when(index == steps, end + radius * next_normal)
            .when(turn < 0, end)
            .otherwise(end + radius * (normal * cos(angle) + tangent * sin(angle)))
            for start, end, normal, tangent, next_normal in axes
        ]

    return (
        with_columns_once(with_corners(boundary_edges), steps=step_count)
        .withColumn("step", explode(sequence(lit(0), steps)))
        .select(
            *attribute_cols,
            *Edge(*offset_vertex(step - 1), *offset_vertex(step)).named(),
        )
    )
