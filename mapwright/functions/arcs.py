"""Measure circular arcs and linearize them for functions that only support straight segments.

An arc follows a circle from its first control point through the second to the third, where the
next arc starts. If only the first and third coincide, it is a full circle with the second point
diametrically opposite. Collinear control points are connected in order by straight segments.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    coalesce,
    concat,
    floor,
    greatest,
    hypot,
    lit,
    sequence,
    sin,
    size,
    struct,
    transform,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import flat_map, is_any, let, let_all, rest, total
from mapwright.functions.edges import Edge
from mapwright.functions.measures import part_length
from mapwright.functions.names import takes_name

# Arcs are approximated with 32 chords per quarter circle.
CHORD_ANGLE = math.pi / 64
# Relative tolerance for collinearity: collinear decimal coordinates can be off by this fraction
# of their magnitude in binary floating point.
ROUNDING_TOLERANCE = 2.0**-50


@takes_name
def curved_length(geom: Column) -> Column:
    """Return the exact total length of all arcs and lines, ignoring points and polygons."""

    def arc_length(arc: Column) -> Column:
        first = Edge.of(arc["first"])
        second = Edge.of(arc["second"])
        circular_length = hypot(arc["centre"]["x"], arc["centre"]["y"]) * F.abs(
            arc["sweep"]
        )
        return coalesce(circular_length, first.length() + second.length())

    arcs = flat_map(G.parts_of(geom, G.ARC), _extract_arcs)
    return total(arcs, arc_length) + total(G.parts_of(geom, G.LINE), part_length)


@takes_name
def straightened(geom: Column) -> Column:
    """Linearize a geometry, replacing each arc with equal-length chords and dropping Z values.

    A CIRCULARSTRING or COMPOUNDCURVE becomes one LINESTRING; a collection keeps all its members.
    """

    def linearize_part(part: Column) -> Column:
        has_arcs = (part["kind"] == G.ARC) & (size(part["xs"]) > 0)
        chords = concat(
            array(G.start_of(part)), flat_map(_extract_arcs(part), _linearize_arc)
        )
        kind = when(part["kind"] == G.ARC, G.LINE).otherwise(part["kind"])
        return let(
            when(has_arcs, chords).otherwise(G.vertices(part)),
            lambda path: G.make_part(kind, path["x"], path["y"]),
        )

    def drop_shared_vertex(part: Column, index: Column) -> Column:
        return let(
            G.vertices(part), lambda path: when(index == 0, path).otherwise(rest(path))
        )

    def build_geometry(parts: Column) -> Column:
        line = G.make_line(flat_map(parts, drop_shared_vertex), geom["srid"])
        is_curve = is_any(geom["type"], G.CURVE_TYPES) & (size(parts) > 0)
        return when(is_curve, line).otherwise(geom.withField("parts", parts))

    return let(transform(geom["parts"], linearize_part), build_geometry)


def _extract_arcs(part: Column) -> Column:
    """Return each arc's ``first`` and ``second`` edge, anticlockwise ``sweep`` and ``centre``.

    The centre is relative to the arc's start. The centre and sweep are null for a straight arc.
    """
    xs, ys = part["xs"], part["ys"]

    def edge_at(index: Column) -> Column:
        return Edge(xs[index], ys[index], xs[index + 1], ys[index + 1]).struct()

    def build_arc(edge1: Column, edge2: Column) -> Column:
        first, second = Edge.of(edge1), Edge.of(edge2)
        chord = Edge(first.x1, first.y1, second.x2, second.y2)
        cross = first.side(chord.x2, chord.y2)
        dot = first.dx * second.dx + first.dy * second.dy
        scale = greatest(
            *(F.abs(ordinate) for ordinate in (*first, second.x2, second.y2))
        )
        is_curved = F.abs(cross) > ROUNDING_TOLERANCE * scale * (
            first.length() + second.length()
        )
        is_circle = chord.is_point() & ~first.is_point()
        first_sq, chord_sq = (
            edge.dx * edge.dx + edge.dy * edge.dy for edge in (first, chord)
        )
        circumcentre = G.vertex(
            (first_sq * chord.dy - chord_sq * first.dy) / (2 * cross),
            (chord_sq * first.dx - first_sq * chord.dx) / (2 * cross),
        )
        centre = when(is_circle, G.vertex(first.dx / 2, first.dy / 2)).when(
            is_curved, circumcentre
        )
        # The sweep is twice the turning angle between the two edges.
        sweep = when(is_circle, math.tau).when(is_curved, 2 * atan2(cross, dot))
        return struct(
            edge1.alias("first"),
            edge2.alias("second"),
            sweep.alias("sweep"),
            centre.alias("centre"),
        )

    starts = sequence(lit(0), size(xs) - 3, lit(2))
    return transform(starts, lambda i: let_all([edge_at(i), edge_at(i + 1)], build_arc))


def _linearize_arc(arc: Column) -> Column:
    """Return the chord vertices after an arc's start, ending exactly at its third control point."""
    first = Edge.of(arc["first"])
    end = Edge.of(arc["second"]).end()
    cx = arc["centre"]["x"]
    cy = arc["centre"]["y"]
    sweep = arc["sweep"]
    num_chords = greatest(floor(F.abs(sweep) / CHORD_ANGLE + 0.5), lit(1))

    def vertex_at(angle: Column) -> Column:
        # Compute 1 - cos(angle) in a form that is numerically stable for very flat arcs.
        versine = 2 * sin(angle / 2) ** 2
        sine = sin(angle)
        return G.vertex(
            first.x1 + (cx * versine + cy * sine), first.y1 + (cy * versine - cx * sine)
        )

    arc_vertices = transform(
        sequence(lit(1), num_chords),
        lambda i: when(
            i < num_chords, let(sweep * i / num_chords, vertex_at)
        ).otherwise(end),
    )
    return when(sweep.isNull(), array(first.end(), end)).otherwise(arc_vertices)
