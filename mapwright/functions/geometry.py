"""Schema, constructors and accessors for the geometry column.

A geometry is a plain struct, so it can be stored in Parquet and used with Spark's built-ins::

    type   'POINT', 'POLYGON', 'COMPOUNDCURVE', ...
    srid   coordinate system; 0 if unspecified
    parts  coordinate sequences in input order, each with a kind and xs, ys and zs (null in 2D)

Members of MULTI types, compound curves and collections are all flattened into ``parts``. A hole
belongs to the nearest preceding shell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    concat,
    exists,
    forall,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from mapwright.functions.arrays import first, is_any, max_of, last, let, min_of, total
from mapwright.functions.boxes import Box
from mapwright.functions.names import takes_name

# Values of a part's ``kind`` field.
POINT, LINE, SHELL, HOLE, ARC = range(5)

# Geometry types allowed in point, line and polygon layers.
POINT_TYPES = ("POINT",)
LINE_TYPES = ("LINESTRING", "MULTILINESTRING")
POLYGON_TYPES = ("POLYGON", "MULTIPOLYGON")
CURVE_TYPES = ("CIRCULARSTRING", "COMPOUNDCURVE")
SUPPORTED_TYPES = (
    *POLYGON_TYPES,
    *POINT_TYPES,
    *LINE_TYPES,
    *CURVE_TYPES,
    "MULTIPOINT",
    "GEOMETRYCOLLECTION",
)

PARTS_TYPE = (
    "array<struct<kind:int,xs:array<double>,ys:array<double>,zs:array<double>>>"
)
GEOMETRY_TYPE = f"struct<type:string,srid:int,parts:{PARTS_TYPE}>"


def vertex(x: Column, y: Column) -> Column:
    """Build an (x, y) struct. Adding zero normalizes -0.0 to 0.0, so equal points hash equally."""
    return struct((x + 0.0).alias("x"), (y + 0.0).alias("y"))


def make_part(
    kind: Column | int, xs: Column, ys: Column, zs: Column | None = None
) -> Column:
    z_values = lit(zs).cast("array<double>")
    return struct(
        lit(kind).alias("kind"), xs.alias("xs"), ys.alias("ys"), z_values.alias("zs")
    )


def make_geometry(
    type_name: Column | str, parts: Column, srid: Column | int = 0
) -> Column:
    return struct(
        lit(type_name).alias("type"), lit(srid).alias("srid"), parts.alias("parts")
    )


def make_point(x: Column, y: Column, srid: Column | int = 0) -> Column:
    """Build a point from two columns, longitude or easting first; null if either is null."""
    point = make_geometry("POINT", array(make_part(POINT, array(x), array(y))), srid)
    return when(x.isNotNull() & y.isNotNull(), point)


@takes_name
def make_line(path: Column, srid: Column | int = 0) -> Column:
    """Build a LINESTRING from an array of vertices; null if there are fewer than two."""

    def build_line(points: Column) -> Column:
        parts = array(make_part(LINE, points["x"], points["y"]))
        return when(size(points) > 1, make_geometry("LINESTRING", parts, srid))

    return let(path, build_line)


@takes_name
def make_polygon(line: Column) -> Column:
    """Build a polygon from a closed LINESTRING of four or more vertices, or raise an error."""

    def build_polygon(ring: Column) -> Column:
        shell = first(ring["parts"]).withField("kind", lit(SHELL))
        is_ring = (
            (ring["type"] == "LINESTRING") & is_closed(ring) & (point_count(ring) >= 4)
        )
        return when(is_ring, make_geometry("POLYGON", array(shell), ring["srid"])).when(
            ring.isNotNull(),
            raise_error("A polygon needs a closed line of 4 or more vertices."),
        )

    return let(line, build_polygon)


def empty_parts() -> Column:
    return array().cast(PARTS_TYPE)


@takes_name
def from_parts(
    parts: Column, srid: Column | int = 0, empty_type: str = "GEOMETRYCOLLECTION"
) -> Column:
    """Build a geometry of the most specific type for ``parts``: single, MULTI or collection."""

    def build_geometry(bound_parts: Column) -> Column:
        kinds = array_remove(bound_parts["kind"], HOLE)
        is_mixed = (size(array_distinct(kinds)) > 1) | array_contains(kinds, ARC)
        type_name = (
            when(size(bound_parts) == 0, empty_type)
            .when(is_mixed, "GEOMETRYCOLLECTION")
            .when(size(kinds) == 1, kind_name(kinds[0]))
            .otherwise(concat(lit("MULTI"), kind_name(kinds[0])))
        )
        return when(
            bound_parts.isNotNull(), make_geometry(type_name, bound_parts, srid)
        )

    return let(parts, build_geometry)


def kind_name(kind: Column) -> Column:
    """Return the geometry type of a member whose first part has this kind."""
    return (
        when(kind == POINT, "POINT")
        .when(kind == LINE, "LINESTRING")
        .when(kind == ARC, "CIRCULARSTRING")
        .otherwise("POLYGON")
    )


def common_srid(left: Column, right: Column) -> Column:
    """Return the SRID shared by two geometries; raise an error if their SRIDs differ."""
    error = raise_error(
        "Geometries in different coordinate systems cannot be combined."
    )
    return when(left["srid"] != right["srid"], error).otherwise(left["srid"])


def collect(left: Column, right: Column) -> Column:
    """Combine the members of two geometries, in order, without dissolving them."""
    return from_parts(concat(left["parts"], right["parts"]), common_srid(left, right))


@takes_name
def with_srid(geom: Column, srid: Column | int) -> Column:
    """Set a geometry's SRID without reprojecting its coordinates."""
    return geom.withField("srid", lit(srid))


@takes_name
def without_heights(geom: Column) -> Column:
    parts_2d = transform(
        geom["parts"], lambda part: make_part(part["kind"], part["xs"], part["ys"])
    )
    return geom.withField("parts", parts_2d)


@takes_name
def parts_of(geom: Column, *kinds: int) -> Column:
    """Return the non-empty parts of the given kinds."""
    return F.filter(
        geom["parts"], lambda p: is_any(p["kind"], kinds) & (size(p["xs"]) > 0)
    )


@takes_name
def straight_parts(geom: Column, *kinds: int) -> Column:
    """Return the non-empty parts of the given kinds, or of all kinds by default.

    Raises an error if the geometry contains an arc; see ``arcs`` for functions that support them.
    """
    error = raise_error("Circular arcs cannot be measured until they are straightened.")

    def should_keep(part: Column) -> Column:
        matches_kind = is_any(part["kind"], kinds) if kinds else lit(True)
        return (
            when(size(part["xs"]) == 0, False)
            .when(part["kind"] == ARC, error)
            .otherwise(matches_kind)
        )

    return F.filter(geom["parts"], should_keep)


def is_ring(part: Column) -> Column:
    return is_any(part["kind"], (SHELL, HOLE))


def vertices(part: Column) -> Column:
    return zip_with(part["xs"], part["ys"], vertex)


def start_of(part: Column) -> Column:
    return vertex(first(part["xs"]), first(part["ys"]))


def end_vertex(part: Column) -> Column:
    return vertex(last(part["xs"]), last(part["ys"]))


def ends_meet(part: Column) -> Column:
    xs, ys = part["xs"], part["ys"]
    return (first(xs) == last(xs)) & (first(ys) == last(ys))


@takes_name
def point_x(geom: Column) -> Column:
    """Return the X coordinate of a point, or of the first vertex for other types."""
    return first(first(geom["parts"])["xs"])


@takes_name
def point_y(geom: Column) -> Column:
    """Return the Y coordinate of a point, or of the first vertex for other types."""
    return first(first(geom["parts"])["ys"])


@takes_name
def point_count(geom: Column) -> Column:
    """Count all vertices, including duplicates, ring-closing vertices and arc control points."""
    return total(geom["parts"], lambda part: size(part["xs"])).cast("int")


@takes_name
def member_count(geom: Column) -> Column:
    """Count the individual points, lines, arcs and polygons."""
    return array_size(array_remove(geom["parts"]["kind"], HOLE))


@takes_name
def is_usable(geom: Column, types: tuple[str, ...] | None = None) -> Column:
    """Return whether the geometry is non-null, non-empty and in ``types``, if given. Never null."""
    non_empty = exists(geom["parts"], lambda part: size(part["xs"]) > 0)
    return coalesce(
        non_empty & is_any(geom["type"], types) if types else non_empty, lit(False)
    )


@takes_name
def has_z(geom: Column) -> Column:
    return exists(geom["parts"], lambda part: first(part["zs"]).isNotNull())


@takes_name
def has_arc(geom: Column) -> Column:
    """Return whether the geometry has a circular arc, even in a compound curve or collection."""
    return array_size(parts_of(geom, ARC)) > 0


@takes_name
def is_closed(geom: Column) -> Column:
    """Return whether a curve, or every member of a MULTILINESTRING, ends where it starts.

    Returns null for other geometry types.
    """
    parts = geom["parts"]
    is_curve = is_any(geom["type"], ("LINESTRING", *CURVE_TYPES))
    return when(
        size(parts) > 0,
        when(is_curve, start_of(first(parts)) == end_vertex(last(parts))).when(
            geom["type"] == "MULTILINESTRING", forall(parts, ends_meet)
        ),
    )


@takes_name
def bounds(geom: Column) -> Box:
    """Return the bounding box of all vertices."""
    parts = geom["parts"]
    return Box(
        min_of(parts, lambda part: array_min(part["xs"])),
        min_of(parts, lambda part: array_min(part["ys"])),
        max_of(parts, lambda part: array_max(part["xs"])),
        max_of(parts, lambda part: array_max(part["ys"])),
    )
