"""Planar length, area, perimeter and centroid. Z coordinates are ignored and nulls propagate."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    hypot,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import let, let_all, total
from mapwright.functions.names import takes_name


def _sum_over_edges(
    part: Column, term: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Sum ``term(x1, y1, x2, y2)`` over the edges of a line or ring."""

    def sum_terms(xs: Column, ys: Column) -> Column:
        end_indices = sequence(lit(1), size(xs) - 1)
        return total(end_indices, lambda i: term(xs[i - 1], ys[i - 1], xs[i], ys[i]))

    return let_all([part["xs"], part["ys"]], sum_terms)


def part_length(part: Column) -> Column:
    """Return the length of a single line or ring."""
    return _sum_over_edges(part, lambda x1, y1, x2, y2: hypot(x2 - x1, y2 - y1))


def signed_area(ring: Column) -> Column:
    """Return the signed area of a ring, positive if the ring is counterclockwise.

    X coordinates are taken relative to the first vertex to preserve precision far from the origin.
    """
    return 0.5 * let(
        2.0 * ring["xs"][0],
        lambda offset: _sum_over_edges(
            ring, lambda x1, y1, x2, y2: (x1 + x2 - offset) * (y2 - y1)
        ),
    )


def _ring_weight(ring: Column, ring_area: Column) -> Column:
    return when(ring["kind"] == G.SHELL, 1.0).otherwise(-1.0) * F.abs(ring_area)


@takes_name
def length(geom: Column) -> Column:
    """Return the total length of all lines, or 0 for points and polygons."""
    return total(G.straight_parts(geom, G.LINE), part_length)


@takes_name
def perimeter(geom: Column) -> Column:
    """Return the total length of all polygon rings, including holes, or 0 for points and lines."""
    return total(G.parts_of(geom, G.SHELL, G.HOLE), part_length)


@takes_name
def area(geom: Column) -> Column:
    """Return the area of the shells minus the holes, regardless of ring orientation.

    Points and lines, including closed lines, have an area of 0.
    """
    rings = G.parts_of(geom, G.SHELL, G.HOLE)
    return total(rings, lambda ring: _ring_weight(ring, signed_area(ring)))


def _make_weighted_point(weight: Column, x: Column, y: Column) -> Column:
    return struct(weight.alias("weight"), x.alias("x"), y.alias("y"))


def _ring_weighted_centroid(ring: Column) -> Column:
    def compute_centroid(x0: Column, y0: Column, ring_area: Column) -> Column:
        def mean_square(start: Column, end: Column, origin: Column) -> Column:
            return (start + end - 2.0 * origin) ** 2 * 0.25 + (end - start) ** 2 / 12.0

        x_sum = _sum_over_edges(
            ring, lambda x1, y1, x2, y2: mean_square(x1, x2, x0) * (y2 - y1)
        )
        y_sum = _sum_over_edges(
            ring, lambda x1, y1, x2, y2: mean_square(y1, y2, y0) * (x1 - x2)
        )
        x = x0 + try_divide(x_sum, 2.0 * ring_area)
        y = y0 + try_divide(y_sum, 2.0 * ring_area)
        return _make_weighted_point(_ring_weight(ring, ring_area), x, y)

    return let_all([ring["xs"][0], ring["ys"][0], signed_area(ring)], compute_centroid)


def _line_weighted_centroid(part: Column) -> Column:
    x_sum = _sum_over_edges(
        part, lambda x1, y1, x2, y2: (x1 + x2) * hypot(x2 - x1, y2 - y1)
    )
    y_sum = _sum_over_edges(
        part, lambda x1, y1, x2, y2: (y1 + y2) * hypot(x2 - x1, y2 - y1)
    )
    return let(
        part_length(part),
        lambda weight: _make_weighted_point(
            weight, try_divide(x_sum, 2.0 * weight), try_divide(y_sum, 2.0 * weight)
        ),
    )


def _weighted_mean_position(weighted_points: Column) -> Column:
    """Return the weighted mean position, or null if the total weight is zero."""

    def weighted_mean(points: Column) -> Column:
        total_weight = total(points, lambda point: point["weight"])

        def axis_mean(axis: str) -> Column:
            origin = points[0][axis]
            return (
                origin
                + total(points, lambda point: point["weight"] * (point[axis] - origin))
                / total_weight
            )

        return when(total_weight != 0, G.vertex(axis_mean("x"), axis_mean("y")))

    return let(
        F.filter(weighted_points, lambda point: point["weight"] != 0), weighted_mean
    )


@takes_name
def centroid(geom: Column) -> Column:
    """Return the centroid as a point, weighted by area, falling back to length, then point count."""
    start_points = transform(
        G.parts_of(geom, G.POINT, G.LINE, G.SHELL),
        lambda part, index: _make_weighted_point(
            ((part["kind"] == G.POINT) | (index == 0)).cast("double"),
            part["xs"][0],
            part["ys"][0],
        ),
    )
    position = coalesce(
        _weighted_mean_position(
            transform(G.parts_of(geom, G.SHELL, G.HOLE), _ring_weighted_centroid)
        ),
        _weighted_mean_position(
            transform(G.straight_parts(geom, G.LINE, G.SHELL), _line_weighted_centroid)
        ),
        _weighted_mean_position(start_points),
    )
    return let(
        position, lambda vertex: G.make_point(vertex["x"], vertex["y"], geom["srid"])
    )
