"""Straight edges, ``struct<x1, y1, x2, y2>``, and the core predicates used by all spatial jobs.

A point is a zero-length edge. Predicates use no tolerance: as long as coordinate differences are
exact, as they are between nearby points, ``Edge.side`` never has the wrong sign.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    col,
    concat,
    greatest,
    hypot,
    least,
    lit,
    reverse,
    size,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import flat_map, let, drop_consecutive_duplicates
from mapwright.functions.boxes import Box
from mapwright.functions.measures import signed_area
from mapwright.functions.names import takes_name

EDGES_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


class Edge(NamedTuple):
    """A line segment with one Column expression per endpoint coordinate."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, edge: Column | str) -> Edge:
        """Unpack an edge struct."""
        edge = col(edge) if isinstance(edge, str) else edge
        return cls(*(edge[name] for name in cls._fields))

    @classmethod
    def columns(cls) -> Edge:
        """Build an edge from the top-level x1, y1, x2 and y2 columns."""
        return cls(*map(col, cls._fields))

    @classmethod
    def between(cls, start: Column, end: Column) -> Edge:
        return cls(start["x"], start["y"], end["x"], end["y"])

    def named(self) -> list[Column]:
        return [value.alias(name) for name, value in self._asdict().items()]

    def struct(self) -> Column:
        return F.struct(*self.named())

    @property
    def dx(self) -> Column:
        return self.x2 - self.x1

    @property
    def dy(self) -> Column:
        return self.y2 - self.y1

    def start(self) -> Column:
        return G.vertex(self.x1, self.y1)

    def end(self) -> Column:
        return G.vertex(self.x2, self.y2)

    def middle(self) -> tuple[Column, Column]:
        return (self.x1 + self.x2) * 0.5, (self.y1 + self.y2) * 0.5

    def point_at(self, fraction: Column) -> tuple[Column, Column]:
        """Interpolate the point at ``fraction`` of the distance from start to end."""
        return self.x1 + fraction * self.dx, self.y1 + fraction * self.dy

    def length(self) -> Column:
        return hypot(self.dx, self.dy)

    def is_point(self) -> Column:
        return (self.x1 == self.x2) & (self.y1 == self.y2)

    def box(self) -> Box:
        return Box(
            least(self.x1, self.x2),
            least(self.y1, self.y2),
            greatest(self.x1, self.x2),
            greatest(self.y1, self.y2),
        )

    def side(self, x: Column, y: Column) -> Column:
        """Return the orientation of (x, y): positive if left, negative if right, 0 if collinear."""
        return self.dx * (y - self.y1) - self.dy * (x - self.x1)

    def progress(self, x: Column, y: Column) -> Column:
        """Return the dot product of the edge vector and the vector from its start to (x, y)."""
        return self.dx * (x - self.x1) + self.dy * (y - self.y1)

    def y_at(self, x: Column) -> Column:
        """Interpolate y at ``x`` on a non-vertical edge; exact at both endpoints."""
        return when(x == self.x2, self.y2).otherwise(
            self.y1 + (x - self.x1) * self.dy / self.dx
        )

    def holds(self, x: Column, y: Column) -> Column:
        """Return whether (x, y) lies on the edge."""
        return self.box().meets(Box(x, y, x, y)) & (self.side(x, y) == 0)

    def winding(self, x: Column, y: Column) -> Column:
        """Return the edge's contribution to its ring's winding number at (x, y): 1, -1 or 0."""
        side = self.side(x, y)
        return (
            when((self.y1 <= y) & (y < self.y2) & (side > 0), 1)
            .when((self.y2 <= y) & (y < self.y1) & (side < 0), -1)
            .otherwise(0)
        )

    def foot(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Return the closest point on the edge to (x, y)."""
        dot = self.progress(x, y)
        length_sq = self.progress(self.x2, self.y2)
        fraction = (
            when(dot <= 0, 0.0).when(dot >= length_sq, 1.0).otherwise(dot / length_sq)
        )
        return self.point_at(fraction)

    def distance_to(self, x: Column, y: Column) -> Column:
        reversed_edge = Edge(self.x2, self.y2, self.x1, self.y1)
        return (
            when(self.progress(x, y) <= 0, hypot(x - self.x1, y - self.y1))
            .when(reversed_edge.progress(x, y) <= 0, hypot(x - self.x2, y - self.y2))
            .otherwise(F.abs(self.side(x, y)) / self.length())
        )


def build_edges(xs: Column, ys: Column) -> Column:
    """Build the edges between consecutive vertices; a single vertex yields a zero-length edge."""
    num_edges = greatest(size(xs) - 1, lit(1))
    coords = [
        F.slice(values, start, num_edges)
        for start in (1, -num_edges)
        for values in (xs, ys)
    ]
    return arrays_zip(*coords).cast(EDGES_TYPE)


@takes_name
def runs_backwards(part: Column) -> Column:
    """Return whether the part is a ring with the polygon's interior on its right."""
    return G.is_ring(part) & ((signed_area(part) < 0) == (part["kind"] == G.SHELL))


@takes_name
def path_of(part: Column) -> Column:
    """Return a part's vertices without consecutive duplicates.

    Rings are oriented with the polygon's interior on their left.
    """
    return let(
        drop_consecutive_duplicates(G.vertices(part)),
        lambda path: when(runs_backwards(part), reverse(path)).otherwise(path),
    )


def part_edges(part: Column) -> Column:
    """Return the edges between the vertices given by ``path_of``."""
    return let(path_of(part), lambda path: build_edges(path["x"], path["y"]))


@takes_name
def line_edges(geom: Column) -> Column:
    """Return the ``part_edges`` of all lines in a geometry."""
    return flat_map(G.straight_parts(geom, G.LINE), part_edges)


def edges_bounding_box(edges: Column) -> Box:
    """Return the bounding box of an array of edges."""
    xs = concat(edges["x1"], edges["x2"])
    ys = concat(edges["y1"], edges["y2"])
    return Box(array_min(xs), array_min(ys), array_max(xs), array_max(ys))


def point_in_polygon(ring_edges: Column, x: Column, y: Column) -> Column:
    """Return whether (x, y) is inside the polygons with these edges; undefined on the boundary."""
    winding = aggregate(
        ring_edges, lit(0), lambda acc, edge: acc + Edge.of(edge).winding(x, y)
    )
    return winding > 0
