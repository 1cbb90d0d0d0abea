"""Operations on two geometries in the same row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    hypot,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import first, let, min_of
from mapwright.functions.edges import Edge, point_in_polygon, part_edges
from mapwright.functions.names import takes_name
from mapwright.functions.numbers import EPSILON
from mapwright.operators import linework, overlay
from mapwright.operators.layers import with_columns_once
from mapwright.session import checkpoint, run_concurrently


@takes_name
def outline_edges(geom: Column) -> Column:
    """Return a geometry's edges, split into ring edges (``rings``) and the rest (``others``)."""

    def split_by_type(chains: Column) -> Column:
        rings = F.filter(chains, lambda chain: chain["is_ring"])["edges"]
        others = F.filter(chains, lambda chain: ~chain["is_ring"])["edges"]
        return struct(flatten(rings).alias("rings"), flatten(others).alias("others"))

    def to_edge_chain(part: Column) -> Column:
        return struct(G.is_ring(part).alias("is_ring"), part_edges(part).alias("edges"))

    return let(transform(G.straight_parts(geom), to_edge_chain), split_by_type)


def compute_point_distances(
    pairs: DataFrame, keys: Sequence[str], outline: Column, x: Column, y: Column
) -> DataFrame:
    """Compute the ``distance`` from (x, y) to a geometry's ``outline_edges`` per key; 0 inside."""
    edge, rings = Edge.of("edge"), outline["rings"]
    winding = when(col("place") < size(rings), edge.winding(x, y))
    distance = when(F.sum(winding) > 0, 0.0).otherwise(F.min(edge.distance_to(x, y)))
    return (
        pairs.select(
            "*", posexplode(concat(rings, outline["others"])).alias("place", "edge")
        )
        .groupBy(*keys)
        .agg(distance.alias("distance"))
    )


def compute_shortest_lines(
    pairs: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute the shortest line between two geometry columns: ``distance``, x1, y1, x2 and y2.

    Either endpoint may lie in the interior of an edge. If the geometries intersect, or one lies
    inside a polygon of the other, both endpoints are the same shared point.
    """
    outlines = transform(array(start_col, end_col), lambda geom: outline_edges(geom))
    srids_match = G.common_srid(col(start_col), col(end_col)) == col(end_col)["srid"]
    start_edges = col("_outlines")[0]
    end_edges = col("_outlines")[1]
    chunked = with_columns_once(
        with_columns_once(pairs, _outlines=when(srids_match, outlines)),
        _inner=coalesce(
            _find_contained_vertex(start_col, end_edges),
            _find_contained_vertex(end_col, start_edges),
        ),
        _starts=linework.boxed_chunks(
            concat(start_edges["rings"], start_edges["others"])
        ),
        _ends=linework.boxed_chunks(concat(end_edges["rings"], end_edges["others"])),
    )

    def first_vertex_distance(chunk: Column, other_chunk: Column) -> Column:
        edge = Edge.of(chunk["edges"][0])
        other_edge = Edge.of(other_chunk["edges"][0])
        return hypot(edge.x1 - other_edge.x1, edge.y1 - other_edge.y1)

    # Any vertex pair gives an upper bound on the distance, so edges farther apart can be pruned.
    upper_bound = min_of(
        col("_starts"),
        lambda a: min_of(col("_ends"), lambda b: first_vertex_distance(a, b)),
    )
    edge_pairs = linework.pair_nearby_edges(
        chunked.select(
            *keys, "_inner", "_starts", "_ends", (upper_bound + EPSILON).alias("_bound")
        ),
        "_starts",
        "_ends",
        col("_bound"),
    )
    edge = Edge.of("edge")
    other_edge = Edge.of("other")
    contained_vertex = col("_inner")

    def make_candidate(x: Column, y: Column, target_col: str) -> Column:
        is_from_start = lit(target_col == "other").alias("is_from_start")
        return struct(
            x.alias("x"), y.alias("y"), col(target_col).alias("target"), is_from_start
        )

    # Disjoint edges are closest between an endpoint of one and its projection onto the other.
    candidates = array(
        *(make_candidate(*endpoint, "other") for endpoint in (edge[:2], edge[2:])),
        *(
            make_candidate(*endpoint, "edge")
            for endpoint in (other_edge[:2], other_edge[2:])
        ),
    )
    vertex = G.vertex(col("x"), col("y"))
    projection = col("foot")
    shared_point = coalesce(
        contained_vertex, when(col("meets"), Edge.of("contact").start())
    )
    endpoints = (
        coalesce(shared_point, when(col("is_from_start"), if_start).otherwise(if_end))
        for if_start, if_end in ((vertex, projection), (projection, vertex))
    )
    candidates_df = linework.with_edge_intersection(
        linework.with_intersection_flags(edge_pairs)
    ).select("*", inline(candidates))
    candidates_df = with_columns_once(
        candidates_df, foot=G.vertex(*Edge.of("target").foot(col("x"), col("y")))
    )
    line = Edge.columns()
    return (
        with_columns_once(candidates_df, **Edge.between(*endpoints)._asdict())
        .groupBy(*keys)
        .agg(F.min(struct(line.length().alias("distance"), *line)).alias("line"))
        .select(*keys, "line.*")
    )


def _find_contained_vertex(geom: str, outline: Column) -> Column:
    """Return a start vertex of a part of ``geom`` that is inside ``outline``'s rings, or null."""
    start_vertices = transform(G.straight_parts(geom), G.start_of)
    return first(
        F.filter(
            start_vertices,
            lambda vertex: point_in_polygon(outline["rings"], vertex["x"], vertex["y"]),
        )
    )


def union_geometries(
    pairs: DataFrame, keys: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Compute the union of two geometry columns of any non-curved type, as ``geom``.

    Polygons are merged, lines are kept where no polygon covers them, and points are kept where no
    other geometry does. ``pairs`` is read more than once.
    """
    keys = list(keys)

    def merge_polygons() -> DataFrame:
        merged = overlay.overlay_pairs(
            pairs, keys, left_col, right_col, {}, overlay.union
        )
        return checkpoint(merged.withColumnRenamed("parts", "polygons"))

    def dissolve_non_polygons() -> DataFrame:
        collections = pairs.select(
            *keys, G.collect(col(left_col), col(right_col)).alias("geom")
        )
        edges = with_columns_once(collections, outline=outline_edges("geom")).select(
            *keys, "outline.*"
        )
        return checkpoint(
            linework.dissolve_edges(edges, keys, col("others"), col("rings"))
        )

    polygons, non_polygons = run_concurrently(
        pairs.sparkSession, merge_polygons, dissolve_non_polygons
    )
    parts = flatten(array_compact(array("polygons", "parts")))
    return (
        pairs.join(polygons, keys, "left")
        .join(non_polygons, keys, "left")
        .select(*keys, G.from_parts(parts, col(left_col)["srid"]).alias("geom"))
    )
