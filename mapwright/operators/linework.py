"""Split edges at their intersections and dissolve lines to remove overlapping segments."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import chunks, let, map_adjacent_pairs
from mapwright.functions.boxes import Box
from mapwright.functions.edges import Edge, edges_bounding_box, point_in_polygon
from mapwright.functions.names import takes_name
from mapwright.operators.layers import with_columns_once
from mapwright.session import get_parallelism

CHUNK_EDGES = 16

# Orientation columns for an edge pair: which side of the other edge each endpoint lies on.
_SIDES = ("_start", "_end", "_other_start", "_other_end")


@takes_name
def boxed_chunks(edges: Column) -> Column:
    """Split an array of edges into small chunks, each with its bounding box.

    A single chunk gets an infinite box, since computing its bounds is not worth the cost.
    """
    infinite_box = Box(*map(lit, (-math.inf, -math.inf, math.inf, math.inf)))

    def make_chunk(chunk_edges: Column, box: Box) -> Column:
        return struct(box.struct().alias("box"), chunk_edges.alias("edges"))

    return let(
        edges,
        lambda items: when(
            size(items) <= CHUNK_EDGES, array(make_chunk(items, infinite_box))
        ).otherwise(
            transform(
                chunks(items, CHUNK_EDGES),
                lambda chunk: make_chunk(chunk, edges_bounding_box(chunk)),
            )
        ),
    )


def pair_nearby_edges(
    df: DataFrame, left_col: str, right_col: str, max_distance: Column | float = 0.0
) -> DataFrame:
    """Pair edges from a row's two ``boxed_chunks`` columns whose boxes are within ``max_distance``.

    Adds ``edge`` and ``other``, and their array indices as ``place`` and ``other_place``. Whole
    chunks are pruned first, which avoids an all-pairs edge comparison for large geometries.
    """
    edge_box = Edge.of("edge").box().grown(max_distance)
    other_box = Box.of("_other_chunk.box")
    return (
        df.select("*", posexplode_outer(left_col).alias("_i", "_chunk"))
        .select("*", posexplode_outer(right_col).alias("_j", "_other_chunk"))
        .filter(Box.of("_chunk.box").grown(max_distance).meets(other_box))
        .select("*", posexplode_outer("_chunk.edges").alias("_k", "edge"))
        .filter(edge_box.meets(other_box))
        .select("*", posexplode_outer("_other_chunk.edges").alias("_l", "other"))
        .filter(edge_box.meets(Edge.of("other").box()))
        .select(
            *df.drop(left_col, right_col).columns,
            (col("_i") * CHUNK_EDGES + col("_k")).alias("place"),
            "edge",
            (col("_j") * CHUNK_EDGES + col("_l")).alias("other_place"),
            "other",
        )
    )


def with_intersection_flags(pairs_df: DataFrame) -> DataFrame:
    """Add flags for whether ``edge`` and ``other`` intersect (``meets``) and whether they ``cross``.

    Edges cross if they share exactly one point that is an endpoint of neither. The four orientation
    tests run in a separate step to keep the generated methods small enough for the JVM to compile.
    """
    edge, other = Edge.of("edge"), Edge.of("other")
    orientations = (
        other.side(edge.x1, edge.y1),
        other.side(edge.x2, edge.y2),
        edge.side(other.x1, other.y1),
        edge.side(other.x2, other.y2),
    )
    # Each product is -1 if one edge straddles the other's line, and 0 if an endpoint lies on it.
    sign_products = (
        "signum(_start) * signum(_end), signum(_other_start) * signum(_other_end)"
    )
    return with_columns_once(pairs_df, **dict(zip(_SIDES, orientations))).withColumns(
        {
            "meets": expr(f"greatest({sign_products}) <= 0")
            & edge.box().meets(other.box()),
            "cross": expr(f"greatest({sign_products}) < 0"),
        }
    )


def with_edge_intersection(pairs_df: DataFrame) -> DataFrame:
    """Add the intersection of each pair from ``with_intersection_flags`` as ``contact``.

    The intersection is an edge that starts at its lesser endpoint. It has zero length if the edges
    share a single point, and is null if they are disjoint.
    """
    overlap = Edge.of("edge").box().overlap(Edge.of("other").box())
    overlap_df = with_columns_once(
        pairs_df, _overlap=when(col("meets"), overlap.struct())
    )
    return with_columns_once(overlap_df, contact=_edge_intersection("_overlap")).drop(
        "_overlap", *_SIDES
    )


def find_edge_intersections(pairs_df: DataFrame) -> DataFrame:
    """Return the pairs whose ``edge`` and ``other`` intersect, with the intersection as ``contact``."""
    return with_edge_intersection(with_intersection_flags(pairs_df).filter("meets"))


@takes_name
def _edge_intersection(overlap_box: Column) -> Column:
    edge = Edge.of("edge")
    other = Edge.of("other")
    overlap = Box.of(overlap_box)
    start_side, end_side, other_start_side, other_end_side = map(col, _SIDES)

    def intersection_ordinate(axis: int) -> Column:
        # A single division gives a crossing the same value whichever edges it is computed from.
        crossing = (start_side * edge[axis + 2] - end_side * edge[axis]) / (
            start_side - end_side
        )
        return (
            when(start_side == 0, edge[axis])
            .when(end_side == 0, edge[axis + 2])
            .when(other_start_side == 0, other[axis])
            .when(other_end_side == 0, other[axis + 2])
            .otherwise(least(greatest(crossing, overlap[axis]), overlap[axis + 2]))
        )

    has_negative_slope = edge.dx * edge.dy < 0
    segment = Edge(
        overlap.xmin,
        when(has_negative_slope, overlap.ymax).otherwise(overlap.ymin),
        overlap.xmax,
        when(has_negative_slope, overlap.ymin).otherwise(overlap.ymax),
    )
    x = intersection_ordinate(0)
    y = intersection_ordinate(1)
    segment, point = (
        Edge(*(value + 0.0 for value in coords)) for coords in (segment, (x, y, x, y))
    )
    intersection = when(
        (start_side == 0) & (end_side == 0), segment.struct()
    ).otherwise(point.struct())
    return when(overlap_box.isNotNull(), intersection)


def split_at_intersections(
    intersections_df: DataFrame, keys: Sequence[str], covers: Column
) -> DataFrame:
    """Split each ``edge``, identified by ``keys``, at the endpoints of all its ``contact`` rows.

    Each ``piece`` has its index along the edge (``step``), an ``at_contact`` flag if it starts at a
    split point, and a ``covered`` flag if it lies within a contact for which ``covers`` is true.
    A null contact does not split the edge.
    """
    edge = Edge.of("edge")
    contact = Edge.of("contact")

    def make_vertex(x: Column, y: Column) -> Column:
        vertex = struct(
            edge.progress(x, y).alias("progress"), x.alias("x"), y.alias("y")
        )
        return when(x.isNotNull(), vertex)

    offsets = edge.progress(contact.x1, contact.y1), edge.progress(
        contact.x2, contact.y2
    )
    interval = struct(least(*offsets).alias("low"), greatest(*offsets).alias("high"))
    grouped_df = intersections_df.groupBy(*keys, "edge").agg(
        concat(
            collect_set(make_vertex(contact.x1, contact.y1)),
            collect_set(make_vertex(contact.x2, contact.y2)),
        ).alias("_cuts"),
        collect_set(when(covers, interval)).alias("_spans"),
    )
    vertices = sort_array(
        concat(
            "_cuts", array(make_vertex(edge.x1, edge.y1), make_vertex(edge.x2, edge.y2))
        )
    )
    start = col("_start")
    end = get("_stops", col("step") + 1)
    is_covered = exists(
        "_spans",
        lambda s: (s["low"] <= start["progress"]) & (end["progress"] <= s["high"]),
    )
    return (
        grouped_df.withColumn("_stops", vertices)
        .select("*", posexplode_outer("_stops").alias("step", "_start"))
        .filter(when(edge.is_point(), col("step") == 0).otherwise(start != end))
        .select(
            *keys,
            "step",
            Edge.between(start, end).struct().alias("piece"),
            array_contains("_cuts", start).alias("at_contact"),
            is_covered.alias("covered"),
        )
    )


def dissolve_edges(
    df: DataFrame, keys: Sequence[str], edges: Column, rings: Column | None = None
) -> DataFrame:
    """Dissolve each row's array of ``edges`` into ``parts`` that touch only at their endpoints.

    Overlapping segments are deduplicated, and a point is kept only if it lies on no line. If the
    edges of polygon ``rings`` are given, anything inside or on those polygons is also removed.
    ``keys`` identify a row; rows with no remaining parts are dropped.
    """
    ordered_edges = let(
        edges,
        lambda items: concat(
            F.filter(items, lambda item: ~Edge.of(item).is_point()),
            F.filter(items, lambda item: Edge.of(item).is_point()),
        ),
    )
    partitioned_df = df.repartition(get_parallelism(df.sparkSession), *keys)
    if rings is None:
        return _merge_pieces(
            _find_uncovered_pieces(partitioned_df, keys, ordered_edges, lit(0)), keys
        )

    partitioned_df = with_columns_once(partitioned_df, _rings=rings)
    pieces_df = _find_uncovered_pieces(
        partitioned_df, keys, concat("_rings", ordered_edges), size("_rings")
    )
    exterior_pieces = F.filter(
        "pieces",
        lambda item: ~point_in_polygon(col("_rings"), *Edge.of(item["piece"]).middle()),
    )
    joined_df = pieces_df.join(
        partitioned_df.select(*keys, "_rings").hint("merge"), list(keys)
    )
    return _merge_pieces(
        with_columns_once(joined_df, pieces=exterior_pieces).filter(size("pieces") > 0),
        keys,
    )


def _find_uncovered_pieces(
    df: DataFrame, keys: Sequence[str], edges: Column, skip_count: Column
) -> DataFrame:
    """Return the ordered ``pieces`` not covered by an earlier edge, omitting the first ``skip_count`` edges."""
    chunked_df = df.select(
        *keys, skip_count.alias("_skip"), boxed_chunks(edges).alias("_chunks")
    )
    edge_idx = col("place")
    other_idx = col("other_place")
    edge, other = Edge.of("edge"), Edge.of("other")
    pairs_df = pair_nearby_edges(chunked_df, "_chunks", "_chunks").filter(
        edge_idx >= col("_skip")
    )
    is_shared_vertex = Edge.of("contact").is_point() & (
        ((other_idx == edge_idx + 1) & (edge.end() == other.start()))
        | ((other_idx == edge_idx - 1) & (edge.start() == other.end()))
    )
    # Every edge is paired with itself, which keeps it in the result without splitting it.
    splits_edge = (edge_idx != other_idx) & (
        edge.is_point() | ~(is_shared_vertex | other.is_point())
    )
    intersections_df = with_columns_once(
        find_edge_intersections(pairs_df), _kept=splits_edge | (edge_idx == other_idx)
    ).filter("_kept")
    pieces_df = split_at_intersections(
        intersections_df.withColumn(
            "contact", when(edge_idx != other_idx, col("contact"))
        ),
        [*keys, "place"],
        covers=other_idx < edge_idx,
    )
    sorted_pieces = sort_array(
        collect_list(struct("place", "step", "piece", "at_contact"))
    )
    return (
        pieces_df.filter(~col("covered"))
        .groupBy(*keys)
        .agg(sorted_pieces.alias("pieces"))
    )


def _merge_pieces(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive connected pieces into parts, starting a new part at each intersection."""
    pieces = col("pieces")

    def is_part_boundary(index: Column) -> Column:
        previous = get(pieces, index - 1)
        current = get(pieces, index)
        is_connected = (
            Edge.of(previous["piece"]).end() == Edge.of(current["piece"]).start()
        )
        return (
            previous.isNull() | current.isNull() | current["at_contact"] | ~is_connected
        )

    def build_part(segments: Column) -> Column:
        first = Edge.of(segments[0])
        line = G.make_part(
            G.LINE,
            array_prepend(segments["x2"], first.x1),
            array_prepend(segments["y2"], first.y1),
        )
        return when(
            first.is_point(), G.make_part(G.POINT, segments["x1"], segments["y1"])
        ).otherwise(line)

    parts = map_adjacent_pairs(
        F.filter(sequence(lit(0), size(pieces)), is_part_boundary),
        lambda start, stop: let(
            F.slice(pieces, start + 1, stop - start)["piece"], build_part
        ),
    )
    return df.select(*keys, parts.alias("parts"))
