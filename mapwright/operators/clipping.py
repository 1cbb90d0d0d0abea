"""Intersect the lines of one layer with the lines or polygons of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    forall,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.edges import Edge, line_edges
from mapwright.operators.layers import attributes
from mapwright.operators.linework import split_at_intersections, dissolve_edges
from mapwright.operators.rings import RELATIVE_TOLERANCE
from mapwright.operators.spatial_join import contact_join, contains_join
from mapwright.session import checkpoint


def line_intersections(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of intersecting lines, with their overlaps and isolated points as ``geom``.

    The non-geometry columns of each layer must uniquely identify its rows.
    """
    contacts = contact_join(left.withColumn("_srid", col("geom.srid")), right, by)
    keys = contacts.drop("contact").columns
    contact = col("contact")
    is_point = Edge.of("contact").is_point()
    intersections = checkpoint(
        contacts.groupBy(*keys).agg(
            sort_array(collect_list(when(~is_point, contact))).alias("stretches"),
            sort_array(collect_list(when(is_point, contact))).alias("points"),
        )
    )

    def is_isolated(point: Column) -> Column:
        # Floating-point rounding can put a computed intersection point slightly off its segment.
        x, y = point["x1"], point["y1"]
        tolerance = RELATIVE_TOLERANCE * greatest(F.abs(x), F.abs(y))
        return forall(
            "stretches", lambda segment: Edge.of(segment).distance_to(x, y) > tolerance
        )

    def to_point_part(point: Column) -> Column:
        return G.make_part(G.POINT, array(point["x1"]), array(point["y1"]))

    edges = concat("stretches", F.filter("points", is_isolated))
    # Most pairs intersect only at distinct points, so they can skip the dissolve.
    has_overlap = size("stretches") > 0
    point_parts = transform("points", to_point_part)
    return (
        dissolve_edges(intersections.filter(has_overlap), keys, edges)
        .union(intersections.filter(~has_overlap).select(*keys, point_parts))
        .withColumn("geom", G.from_parts("parts", col("_srid")))
        .drop("parts", "_srid")
    )


def clipped_lengths(lines: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return each intersecting line and polygon, with the ``length`` inside or on the boundary.

    Edges are split wherever they intersect a ring. Each piece then lies entirely on a ring, inside
    or outside, so testing its midpoint is sufficient. The non-geometry columns of each layer must
    be non-null and uniquely identify its rows. ``polygons`` is read twice.
    """
    edge_keys = [*attributes(lines), "place"]
    pair_keys = attributes(lines) + attributes(polygons)
    edge = Edge.of("edge")
    piece = Edge.of("piece")
    contact = Edge.of("contact")
    indexed_edges = posexplode(line_edges("geom")).alias("place", "edge")
    edges = checkpoint(
        lines.select(*attributes(lines), col("geom.srid").alias("_srid"), indexed_edges)
    )
    segment = G.make_line(array(edge.start(), edge.end()), col("_srid"))
    contacts = checkpoint(contact_join(edges.withColumn("geom", segment), polygons))
    splits = contacts.select(*edges.columns, "contact").unionByName(
        edges, allowMissingColumns=True
    )
    pieces = checkpoint(
        split_at_intersections(splits, [*edge_keys, "_srid"], covers=lit(False))
    )

    midpoints = pieces.withColumn("geom", G.make_point(*piece.middle(), col("_srid")))
    midpoint_offset = contact.progress(*piece.middle())
    boundary_pieces = (
        contacts.filter(~contact.is_point())
        .join(pieces, edge_keys)
        .filter(midpoint_offset.between(0, contact.progress(contact.x2, contact.y2)))
    )
    piece_cols = [*pair_keys, "place", "step", piece.length().alias("length")]
    covered_pieces = (
        contains_join(midpoints, polygons)
        .select(*piece_cols)
        .union(boundary_pieces.select(*piece_cols))
    )
    return (
        covered_pieces.distinct()
        .select(*pair_keys, "length")
        .union(contacts.select(*pair_keys, lit(0.0)))
        .groupBy(*pair_keys)
        .agg(F.sum("length").alias("length"))
    )
