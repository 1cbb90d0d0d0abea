"""Canonical keys for spatial equality, so that geometries can be used in joins and grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    concat,
    get,
    least,
    lit,
    reverse,
    size,
    sort_array,
    transform,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import (
    first,
    last,
    let,
    rest,
    drop_consecutive_duplicates,
)
from mapwright.functions.edges import Edge
from mapwright.functions.names import takes_name


@takes_name
def shape_key(geom: Column) -> Column:
    """Return a key that is identical for spatially equal geometries, with no tolerance.

    The key ignores Z values, direction, a ring's start vertex, duplicate or collinear vertices, the
    order of holes and members, and MULTI wrappers. Lines must be split at the same points; merge
    them first if that is not guaranteed.
    """
    parts = G.straight_parts(geom)
    return array_distinct(sort_array(transform(parts, _part_key)))


@takes_name
def equals(one: Column, other: Column | str) -> Column:
    """Return whether two geometries are spatially equal; see ``shape_key``."""

    def compare(pair: Column) -> Column:
        same_key = let(
            transform(pair, lambda geom: shape_key(geom)), lambda k: k[0] == k[1]
        )
        return when(G.common_srid(pair[0], pair[1]) == pair[1]["srid"], same_key)

    return let(array(one, other), compare)


def _part_key(part: Column) -> Column:
    def normalize(path: Column) -> Column:
        is_closed = (size(path) > 1) & (first(path) == last(path))
        return when(
            is_closed, let(let(rest(path), _ring_corners), _canonical_rotation)
        ).otherwise(
            let(_line_corners(path), lambda corners: least(corners, reverse(corners)))
        )

    return let(
        let(drop_consecutive_duplicates(G.vertices(part)), normalize),
        lambda path: concat(array(part["kind"].cast("double")), path["x"], path["y"]),
    )


def _is_corner(before: Column, vertex: Column, after: Column) -> Column:
    chord = Edge.between(before, after)
    return (chord.side(vertex["x"], vertex["y"]) != 0) | (
        (before < vertex) != (vertex < after)
    )


def _ring_corners(loop: Column) -> Column:
    return F.filter(
        loop,
        lambda vertex, index: _is_corner(
            coalesce(get(loop, index - 1), last(loop)),
            vertex,
            coalesce(get(loop, index + 1), first(loop)),
        ),
    )


def _line_corners(path: Column) -> Column:
    return F.filter(
        path,
        lambda vertex, index: coalesce(
            _is_corner(get(path, index - 1), vertex, get(path, index + 1)), lit(True)
        ),
    )


def _canonical_rotation(loop: Column) -> Column:
    """Rotate a ring to start and end at its minimum vertex, in the direction that sorts first."""
    start = array_position(loop, array_min(loop)).cast("int")
    return let(
        F.slice(concat(loop, loop), start, size(loop) + 1),
        lambda ring: least(ring, reverse(ring)),
    )
