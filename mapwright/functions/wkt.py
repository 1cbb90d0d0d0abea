"""Convert between well-known text (WKT) and geometry columns using Spark's string functions."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    concat,
    concat_ws,
    exists,
    forall,
    get,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import is_any, let, map_adjacent_pairs
from mapwright.functions.names import takes_name
from mapwright.functions.numbers import NUMBER_PATTERN, format_decimal


def _build_wkt_pattern(dimensions: int, number_pattern: str = NUMBER_PATTERN) -> str:
    """Build a regex for normalised WKT (uppercase, plain spaces) of the given coordinate dimension.

    Quantifiers are possessive, so matching takes linear time and long input cannot overflow the
    stack.
    """
    z_tag = " *+Z?+ *+" if dimensions == 3 else " *+"

    def list_of(item: str, quantifier: str = "*+", step: int = 1) -> str:
        return rf"\( *+(?:{item})(?:{f' *+, *+(?:{item})' * step}){quantifier} *+\)"

    def any_geometry_of(bodies: dict[str, str]) -> str:
        return "|".join(
            f"{name}{z_tag}(?:{body}|(?<= )EMPTY)" for name, body in bodies.items()
        )

    vertex = " ++".join([number_pattern] * dimensions)
    point = rf"\( *+{vertex} *+\)"
    line = list_of(vertex, "++")
    arc = list_of(vertex, "++", step=2)
    polygon = list_of(list_of(vertex, "{3,}+"))
    single_types = {
        "POINT": point,
        "POLYGON": polygon,
        "LINESTRING": line,
        "CIRCULARSTRING": arc,
    }
    composite_types = {
        "MULTIPOLYGON": list_of(polygon),
        "MULTILINESTRING": list_of(line),
        "MULTIPOINT": list_of(f"{point}|{vertex}"),
        "COMPOUNDCURVE": list_of(f"{line}|CIRCULARSTRING{z_tag}{arc}"),
        "GEOMETRYCOLLECTION": list_of(any_geometry_of(single_types)),
    }
    return rf"\A *+(?:{any_geometry_of(single_types | composite_types)}) *+\z"


_FLAT_TEXT = _build_wkt_pattern(2)
_TEXT_WITH_HEIGHTS = _build_wkt_pattern(3)
# Fast path for nearly all input: 2D WKT that is already normalised and whose numbers cannot overflow.
_SIMPLE_WKT_PATTERN = _build_wkt_pattern(2, r"-?+[0-9]{1,99}+(?![0-9])\.?+[0-9]*+")


@takes_name
def from_wkt(text: Column, srid: Column | int = 0) -> Column:
    """Parse WKT into a geometry, returning null if ``text`` is null or invalid.

    Case and extra whitespace are ignored, and the Z tag is optional for 3D coordinates. Input is
    invalid if it is malformed, a number is not finite, a coordinate sequence has too few vertices,
    a ring is not closed or the segments of a compound curve are not contiguous.
    """

    def make_validated(wkt: Column, has_z: Column) -> Column:
        return when(has_z.isNotNull(), struct(wkt.alias("text"), has_z.alias("has_z")))

    def validate(wkt: Column) -> Column:
        numbers = regexp_extract_all(wkt, lit(NUMBER_PATTERN), 0).cast("array<double>")
        is_finite = forall(numbers, lambda number: F.abs(number) < math.inf)
        has_z = when(wkt.rlike(_FLAT_TEXT), False).when(
            wkt.rlike(_TEXT_WITH_HEIGHTS), True
        )
        return when(is_finite, make_validated(wkt, has_z))

    def parse(wkt: Column, has_z: Column, type_name: Column) -> Column:
        return let(
            transform(
                _split_coordinate_runs(wkt, type_name),
                lambda part_text: _parse_part(part_text, type_name, has_z),
            ),
            lambda parts: when(
                _is_closed_and_contiguous(type_name, parts),
                G.make_geometry(type_name, parts, srid),
            ),
        )

    normalized = translate(
        text, ascii_lowercase + "\t\n\v\f\r", ascii_uppercase + " " * 5
    )
    validated = when(
        text.rlike(_SIMPLE_WKT_PATTERN), make_validated(text, lit(False))
    ).otherwise(let(normalized, validate))
    return let(
        validated,
        lambda source: when(
            source.isNotNull(),
            let(
                _parse_type_name(source["text"]),
                partial(parse, source["text"], source["has_z"]),
            ),
        ),
    )


def _parse_type_name(text: Column) -> Column:
    keyword = substring_index(ltrim(substring_index(text, "(", 1)), " ", 1)
    return substring_index(keyword, "Z", 1)


def _split_coordinate_runs(text: Column, type_name: Column) -> Column:
    """Split valid WKT into coordinate sequences, each with its leading keyword and parentheses."""
    delimited = (
        when(type_name == "MULTIPOINT", replace(text, lit(","), lit(")(")))
        .when(
            type_name == "GEOMETRYCOLLECTION", regexp_replace(text, "EMPTY *[,)]", "()")
        )
        .otherwise(text)
    )
    return F.filter(split(delimited, r"\)"), lambda fragment: fragment.contains("("))


def _parse_part(part_text: Column, type_name: Column, has_z: Column) -> Column:
    starts_polygon = part_text.contains("((") | replace(part_text, lit(" ")).contains(
        "(("
    )
    kind = (
        when(
            type_name.endswith("POLYGON"),
            when(starts_polygon, G.SHELL).otherwise(G.HOLE),
        )
        .when(type_name.endswith("POINT"), G.POINT)
        .when(type_name.endswith("LINESTRING"), G.LINE)
        .when(part_text.contains("CIRCULARSTRING"), G.ARC)
        .when((type_name == "COMPOUNDCURVE") | part_text.contains("LINESTRING"), G.LINE)
        .when(part_text.contains("POINT"), G.POINT)
        .when(part_text.contains("POLYGON"), G.SHELL)
        .otherwise(G.HOLE)
    )

    def build_part(vertices: Column) -> Column:
        def parse_axis(extract: Callable[[Column], Column]) -> Column:
            return transform(vertices, lambda vertex: extract(vertex).cast("double"))

        xs = parse_axis(lambda vertex: substring_index(ltrim(vertex), " ", 1))
        second_ordinates = parse_axis(
            lambda vertex: regexp_extract(vertex, "[^ ] +([^ ]+)", 1)
        )
        last_ordinates = parse_axis(
            lambda vertex: substring_index(rtrim(vertex), " ", -1)
        )
        ys = when(has_z, second_ordinates).otherwise(last_ordinates)
        return G.make_part(kind, xs, ys, when(has_z, last_ordinates))

    vertex_texts = split(substring_index(part_text, "(", -1), ",")
    return let(
        when(part_text.endswith("("), array()).otherwise(vertex_texts), build_part
    )


def _is_closed_and_contiguous(type_name: Column, parts: Column) -> Column:
    """Check that every ring is closed and that the segments of a compound curve are contiguous."""
    endpoint_matches = map_adjacent_pairs(
        parts, lambda part, next_part: G.end_vertex(part) == G.start_of(next_part)
    )
    return when(
        type_name == "COMPOUNDCURVE", ~array_contains(endpoint_matches, False)
    ).otherwise(
        ~exists(
            parts, lambda part: G.is_ring(part) & G.ends_meet(part).eqNullSafe(False)
        )
    )


@takes_name
def to_wkt(geom: Column) -> Column:
    """Serialise a geometry as WKT, such as ``POLYGON((0 0,4.5 0,4.5 3,0 0))``.

    Types and the order of members and vertices are preserved, and every number round-trips to the
    same double.
    """

    def serialize(geometry: Column) -> Column:
        type_name = geometry["type"]
        parts = geometry["parts"]
        z_tag = when(G.has_z(geometry), " Z ").otherwise("")
        members = array_join(
            transform(
                parts,
                lambda part, index: _format_part(
                    part, get(parts, index + 1), type_name
                ),
            ),
            ",",
        )
        is_single = is_any(
            type_name, ("POLYGON", "POINT", "LINESTRING", "CIRCULARSTRING")
        )
        return (
            when(size(parts) == 0, concat(type_name, lit(" EMPTY")))
            .when(is_single, concat(type_name, z_tag, members))
            .otherwise(concat(type_name, z_tag, lit("("), members, lit(")")))
        )

    return let(geom, serialize)


def _format_part(part: Column, next_part: Column, type_name: Column) -> Column:
    kind = part["kind"]
    needs_keyword = ((type_name == "GEOMETRYCOLLECTION") & (kind != G.HOLE)) | (
        (type_name == "COMPOUNDCURVE") & (kind == G.ARC)
    )
    ends_polygon = G.is_ring(part) & ~next_part["kind"].eqNullSafe(G.HOLE)
    axes = array_compact(array(part["xs"], part["ys"], part["zs"]))
    vertex_texts = aggregate(
        axes,
        array().cast("array<string>"),
        lambda acc, axis: zip_with(
            acc,
            axis,
            lambda prefix, value: concat_ws(" ", prefix, format_decimal(value)),
        ),
    )
    text = concat_ws(
        "",
        when(needs_keyword, G.kind_name(kind)),
        when(needs_keyword & part["zs"].isNotNull(), " Z "),
        when(kind == G.SHELL, "((").otherwise("("),
        array_join(vertex_texts, ","),
        when(ends_polygon, "))").otherwise(")"),
    )
    empty_member = concat(G.kind_name(kind), lit(" EMPTY"))
    return when(size(part["xs"]) > 0, text).otherwise(empty_member)
