"""Find the polygons that are invalid under OGC Simple Features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    explode_outer,
    first,
    flatten,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import flat_map, let, map_adjacent_pairs
from mapwright.functions.edges import Edge, part_edges
from mapwright.functions.names import takes_name
from mapwright.operators import linework
from mapwright.operators.layers import with_columns_once


def find_invalid_polygons(layer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` of each invalid polygon in a layer, with one reason as ``fault``.

    Any ring orientation, collinear vertices and consecutive duplicate vertices are allowed, and
    different rings may touch at single points. No tolerance is applied.
    """
    candidates = _find_self_intersections(layer, keys)
    fault = coalesce(
        "fault",
        when(_has_disconnected_interior("touches"), "holes cut the inside apart"),
    )
    sample_points = when(
        col("fault").isNull(), _sample_ring_points(col("edges"), col("touches"))
    )

    # Between touch points, non-crossing rings lie entirely inside or outside each other.
    point, edge = col("probe"), col("edge")
    winding = Edge.of(edge).winding(point["x"], point["y"])
    same_member = edge["member"] == point["member"]
    same_member_winding = F.sum(
        when(same_member & (edge["ring"] != point["ring"]), winding).otherwise(0)
    )
    other_member_winding = F.sum(when(~same_member, winding).otherwise(0))
    is_hole = point["ring"] != point["member"]
    nesting_fault = when(
        same_member_winding != is_hole.cast("int"), "a hole is misplaced"
    ).when(other_member_winding != 0, "members overlap")
    return (
        with_columns_once(candidates, fault=fault)
        .withColumn("probe", explode_outer(sample_points))
        .withColumn("edge", explode_outer(when(point.isNotNull(), col("edges"))))
        .groupBy(*keys, "fault", "probe")
        .agg(nesting_fault.alias("nesting"))
        .groupBy(*keys)
        .agg(F.min(coalesce("fault", "nesting")).alias("fault"))
        .filter(col("fault").isNotNull())
    )


def _label_edges(rings: Column) -> Column:
    """Label each edge with its ``ring``, its shell's ring as ``member``, and its ``index``."""

    def label_ring_edges(ring: Column, ring_index: Column) -> Column:
        shell_offset = array_position(
            reverse(F.slice(rings["kind"], 1, ring_index + 1)), G.SHELL
        )

        def add_labels(edges: Column, member: Column) -> Column:
            return transform(
                edges,
                lambda edge, index: struct(
                    *Edge.of(edge).named(),
                    ring_index.alias("ring"),
                    member.alias("member"),
                    index.alias("index"),
                    size(edges).alias("count"),
                ),
            )

        return let(
            part_edges(ring),
            lambda edges: let(
                (ring_index + 1 - shell_offset).cast("int"),
                lambda member: add_labels(edges, member),
            ),
        )

    return flat_map(rings, label_ring_edges)


def _find_self_intersections(layer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return polygons with an edge-level ``fault`` or multiple rings, and their touch points."""
    labelled = with_columns_once(
        layer, edges=let(G.parts_of("geom", G.SHELL, G.HOLE), _label_edges)
    )
    chunked = labelled.select(
        *keys, "edges", linework.boxed_chunks("edges").alias("chunks")
    )
    edge, other = col("edge"), col("other")
    seg_a, seg_b = Edge.of(edge), Edge.of(other)
    same_ring = edge["ring"] == other["ring"]
    index_gap = other["index"] - edge["index"]
    is_antiparallel = (seg_a.dx * seg_b.dy == seg_a.dy * seg_b.dx) & (
        seg_a.dx * seg_b.dx + seg_a.dy * seg_b.dy < 0
    )
    is_valid_adjacency = (
        same_ring
        & ((index_gap == 1) | (index_gap == edge["count"] - 1))
        & ~is_antiparallel
    )
    is_contact = (col("place") < col("other_place")) & ~is_valid_adjacency
    # Self-pairs detect single-point rings, and one per multi-ring polygon carries its edge array.
    is_self_pair = col("place") == col("other_place")
    is_summary = is_self_pair & (edge["ring"] == 1) & (edge["index"] == 0)
    candidate_pairs = linework.pair_nearby_edges(chunked, "chunks", "chunks").filter(
        col("place") <= col("other_place")
    )
    is_relevant = is_contact | is_summary | (is_self_pair & seg_a.is_point())
    pairs = with_columns_once(candidate_pairs, is_notable=is_relevant).filter(
        "is_notable"
    )

    contact = Edge.of("contact")
    fault = (
        when(is_self_pair, when(seg_a.is_point(), "a ring has no area"))
        .when(same_ring, "a ring crosses or touches itself")
        .when(col("cross") | ~contact.is_point(), "rings cross or share a stretch")
    )

    def collect_touches(labelled_edge: Column) -> Column:
        touch = struct(
            contact.start().alias("spot"),
            labelled_edge["member"],
            labelled_edge["ring"],
        )
        return collect_set(when(~is_self_pair & fault.isNull(), touch))

    return (
        linework.find_edge_intersections(
            pairs.withColumn("edges", when(is_summary, col("edges")))
        )
        .groupBy(*keys)
        .agg(
            F.min(fault).alias("fault"),
            first("edges", ignorenulls=True).alias("edges"),
            array_union(collect_touches(edge), collect_touches(other)).alias("touches"),
        )
    )


def _sample_ring_points(edges: Column, touches: Column) -> Column:
    """Return a sample point on every ring, and on each segment adjacent to a touch point."""

    def sample_edge(labelled_edge: Column) -> Column:
        edge = Edge.of(labelled_edge)

        def build_midpoint(start: Column, end: Column) -> Column:
            x, y = Edge.between(start, end).middle()
            return struct(
                x.alias("x"),
                y.alias("y"),
                labelled_edge["ring"].alias("ring"),
                labelled_edge["member"].alias("member"),
            )

        def sample_midpoints(touch_points: Column) -> Column:
            split_points = sort_array(
                array_union(touch_points, array(edge.start(), edge.end()))
            )
            return when(
                (labelled_edge["index"] == 0) | (size(touch_points) > 0),
                map_adjacent_pairs(split_points, build_midpoint),
            )

        return let(
            F.filter(touches["spot"], lambda point: edge.holds(point["x"], point["y"])),
            sample_midpoints,
        )

    return flatten(array_compact(transform(edges, sample_edge)))


@takes_name
def _has_disconnected_interior(touches: Column) -> Column:
    """Check whether touching rings of one member form a cycle, which disconnects its interior.

    Rings are merged into connected components one touch point at a time. A cycle is found when a
    point joins fewer components than it has rings.
    """

    def find_rings_at(touch: Column) -> Column:
        coincident = F.filter(
            touches,
            lambda t: (t["spot"] == touch["spot"]) & (t["member"] == touch["member"]),
        )
        return struct(touch["spot"].alias("spot"), coincident["ring"].alias("rings"))

    def merge_components(components: Column, junction: Column) -> Column:
        rings = junction["rings"]
        connected = F.filter(
            components, lambda component: arrays_overlap(component, rings)
        )
        merged = array_append(array_except(components, connected), flatten(connected))
        return when(size(connected) == size(rings), merged)

    singletons = transform(array_distinct(touches["ring"]), lambda ring: array(ring))
    junctions = array_distinct(transform(touches, find_rings_at))
    return aggregate(
        junctions, singletons.cast("array<array<int>>"), merge_components
    ).isNull()
