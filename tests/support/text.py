"""A token-based WKT parser and a WKT writer that uses Python's own number formatting."""

import math
import re
from decimal import Decimal
from typing import NamedTuple

NUMBER_PATTERN = re.compile(r"[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?")
SINGLE_PART_TYPES = ("POINT", "LINESTRING", "POLYGON", "CIRCULARSTRING")


class Shape(NamedTuple):
    type: str
    # Each member pairs a single-part geometry type with its vertex sequences.
    members: list[tuple[str, list[list[tuple]]]]

    @property
    def runs(self):
        return [part for _, parts in self.members for part in parts]

    @property
    def vertices(self):
        return [vertex for part in self.runs for vertex in part]

    @property
    def has_arc(self):
        return any(
            geom_type == "CIRCULARSTRING" and parts for geom_type, parts in self.members
        )

    @property
    def has_z(self):
        return any(len(vertex) == 3 for vertex in self.vertices)

    def flat(self):
        members = [
            (geom_type, [[v[:2] for v in part] for part in parts])
            for geom_type, parts in self.members
        ]
        return Shape(self.type, members)


def read(text):
    """Parse WKT into a ``Shape``, or return None if it is missing or malformed."""
    tokens = re.findall(r"[(),]|[^\s(),]+", (text or "").upper())[::-1]
    declared_dims = []

    def require(condition):
        if not condition:
            raise ValueError(text)

    def parse_list(parse_item):
        require(tokens.pop() == "(")
        items = [parse_item()]
        while (separator := tokens.pop()) == ",":
            items.append(parse_item())
        require(separator == ")")
        return items

    def parse_vertex():
        values = []
        while NUMBER_PATTERN.fullmatch(tokens[-1]):
            values.append(float(tokens.pop()))
        require(len(values) in (2, 3) and all(map(math.isfinite, values)))
        return tuple(values)

    def parse_body(geom_type):
        parts = (
            parse_list(lambda: parse_list(parse_vertex))
            if geom_type == "POLYGON"
            else [parse_list(parse_vertex)]
        )
        for part in parts:
            count = len(part)
            is_valid_by_type = {
                "POINT": count == 1,
                "LINESTRING": count > 1,
                "CIRCULARSTRING": count > 1 and count % 2,
                "POLYGON": count > 3 and part[0][:2] == part[-1][:2],
            }
            require(is_valid_by_type[geom_type])
        return geom_type, parts

    def parse_member(allowed_types):
        child = parse_shape()
        require(child.type in allowed_types)
        return child.members[0] if child.members else (child.type, [])

    def parse_shape():
        keyword = tokens.pop()
        if keyword.endswith("Z") or (tokens[-1] == "Z" and tokens.pop()):
            declared_dims.append(3)
        member_parsers = {
            "MULTIPOINT": lambda: (
                parse_body("POINT")
                if tokens[-1] == "("
                else ("POINT", [[parse_vertex()]])
            ),
            "MULTILINESTRING": lambda: parse_body("LINESTRING"),
            "MULTIPOLYGON": lambda: parse_body("POLYGON"),
            "GEOMETRYCOLLECTION": lambda: parse_member(SINGLE_PART_TYPES),
            "COMPOUNDCURVE": lambda: (
                parse_body("LINESTRING")
                if tokens[-1] == "("
                else parse_member(["CIRCULARSTRING"])
            ),
        }
        geom_type = keyword.removesuffix("Z")
        require(geom_type in SINGLE_PART_TYPES or geom_type in member_parsers)
        if tokens[-1] == "EMPTY":
            tokens.pop()
            return Shape(geom_type, [])
        return Shape(
            geom_type,
            (
                [parse_body(geom_type)]
                if geom_type in SINGLE_PART_TYPES
                else parse_list(member_parsers[geom_type])
            ),
        )

    try:
        result = parse_shape()
        require(not tokens and len({*map(len, result.vertices), *declared_dims}) < 2)
        if result.type == "COMPOUNDCURVE":
            require(
                all(a[-1][:2] == b[0][:2] for a, b in zip(result.runs, result.runs[1:]))
            )
    except (ValueError, IndexError):
        return None
    return result


def number(value):
    return format(Decimal(repr(float(value))).normalize(), "f")


def write(shape):
    if shape is None:
        return None
    z_tag = " Z " if shape.has_z else ""

    def format_member(geom_type, parts, include_type):
        if not parts:
            return f"{geom_type} EMPTY"
        coords = ",".join(
            "(" + ",".join(" ".join(map(number, v)) for v in part) + ")"
            for part in parts
        )
        return (geom_type + z_tag if include_type else "") + (
            f"({coords})" if geom_type == "POLYGON" else coords
        )

    if not shape.members:
        return f"{shape.type} EMPTY"
    if shape.type in SINGLE_PART_TYPES:
        return format_member(*shape.members[0], True)
    in_collection = shape.type == "GEOMETRYCOLLECTION"
    member_wkts = (
        format_member(t, parts, in_collection or t == "CIRCULARSTRING")
        for t, parts in shape.members
    )
    return f"{shape.type}{z_tag}({','.join(member_wkts)})"


def point(x, y):
    return write(Shape("POINT", [("POINT", [[(x, y)]])]))


def line(*parts):
    geom_type = "LINESTRING" if len(parts) == 1 else "MULTILINESTRING"
    return write(Shape(geom_type, [("LINESTRING", [list(part)]) for part in parts]))


def polygon(*members):
    """Return WKT for polygons, each given as a list of rings that need not be closed."""
    geom_type = "POLYGON" if len(members) == 1 else "MULTIPOLYGON"
    return write(
        Shape(
            geom_type, [("POLYGON", [[*r, r[0]] for r in rings]) for rings in members]
        )
    )


def rectangle(xmin, ymin, xmax, ymax):
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)]
