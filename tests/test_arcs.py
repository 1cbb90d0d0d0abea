import cmath
import math
from itertools import pairwise

import pytest

from mapwright.plans import drawings
from mapwright.sources.store import Store
from tests.support import text
from tests.support.tables import (
    assert_rows_close_by_key,
    assert_rows_equal,
    tuples,
    write_table,
)

pytestmark = pytest.mark.also_on("sf0.01")


def drawn(a, b, c):
    """Linearize an arc and return its true length and its complex vertices, excluding the first."""
    if a == c != b:
        centre, sweep = (a + b) / 2, math.tau
    elif a == b or abs((ratio := (c - a) / (b - a)).imag) < 1e-12:
        return abs(b - a) + abs(c - b), [b, c]
    else:
        centre = a + (b - a) * (ratio - abs(ratio) ** 2) / (2j * ratio.imag)
        sweep = cmath.phase((c - centre) / (a - centre)) % math.copysign(
            math.tau, ratio.imag
        )
    num_segments = max(1, round(math.degrees(abs(sweep)) / 2.8125))
    rotations = (
        cmath.exp(1j * sweep * step / num_segments) for step in range(1, num_segments)
    )
    return abs((a - centre) * sweep), [
        *(centre + (a - centre) * rotation for rotation in rotations),
        c,
    ]


def linearize_shape(shape):
    length, paths = 0.0, []
    for geom_type, parts in shape.flat().members:
        for points in ([complex(*vertex) for vertex in part] for part in parts):
            if geom_type == "CIRCULARSTRING":
                arcs = [drawn(*points[i : i + 3]) for i in range(0, len(points) - 2, 2)]
                length += sum(arc_length for arc_length, _ in arcs)
                points = points[:1] + [
                    point for _, arc_points in arcs for point in arc_points
                ]
            elif geom_type == "LINESTRING":
                length += sum(abs(end - start) for start, end in pairwise(points))
            paths.append(
                points[1:] if paths and shape.type == "COMPOUNDCURVE" else points
            )
    return length, [point for path in paths for point in path]


def test_curves_to_lines(spark, tables, planar, tmp_path):
    curves = {
        row.id: row.shape
        for row in tables.rows("shapes")
        if row.shape and row.shape.has_arc
    }
    rows = tuples(drawings.curves_to_lines(spark, tables.path, str(tmp_path)))
    assert sorted(row[0] for row in rows) == sorted(curves) != []
    for shape_id, length, linearized_length, wkt in rows:
        shape, (expected_length, points) = text.read(wkt), linearize_shape(
            curves[shape_id]
        )
        assert length == pytest.approx(expected_length) and linearized_length <= length
        assert [complex(*vertex) for vertex in shape.vertices] == pytest.approx(
            points, abs=1e-9
        )
        geom_types = [
            geom_type.replace("CIRCULAR", "LINE")
            for geom_type, _ in curves[shape_id].members
        ]
        is_collection = curves[shape_id].type == "GEOMETRYCOLLECTION"
        assert [geom_type for geom_type, _ in shape.members] == (
            geom_types if is_collection else ["LINESTRING"]
        )
        lines = [
            part
            for geom_type, parts in shape.members
            for part in parts
            if geom_type == "LINESTRING"
        ]
        assert linearized_length == pytest.approx(
            sum(math.dist(*segment) for line in lines for segment in pairwise(line))
        )

    wkt_by_id = {row[0]: row[3] for row in rows}
    expected = [
        (r.id, r.drawing_id, r.name, wkt_by_id.get(r.id, r.wkt))
        for r in tables.rows("shapes")
    ]
    assert_rows_equal(
        Store(spark, str(tmp_path)).table("straight_shapes").read(), expected
    )


def test_arc_lengths_match_known_values(spark, tmp_path):
    chord = 2 * math.sin(math.pi / 128)
    cases = {
        "CIRCULARSTRING(0 0,1 1,2 0)": (math.pi, 64 * chord),
        "CIRCULARSTRING Z(1 0 5,-1 0 6,0 1 7)": (1.5 * math.pi, 96 * chord),
        "CIRCULARSTRING(0 0,2 0,0 0)": (math.tau, 128 * chord),
        "CIRCULARSTRING(0 0,5 0,3 0)": (7.0, 7.0),
        "CIRCULARSTRING(100.3 0.4,100.9 1.2,100.6 0.8)": (1.5, 1.5),
        "CIRCULARSTRING(1 1,1 1,1 1)": (0.0, 0.0),
        "CIRCULARSTRING(0 0,500 1e-7,1000 0)": (1000.0, 1000.0),
        "GEOMETRYCOLLECTION(POLYGON((0 0,1 0,1 1,0 0)),CIRCULARSTRING EMPTY,"
        "POINT(1 1),CIRCULARSTRING(0 0,1 -1,2 0))": (math.pi, 64 * chord),
    }
    wkts = [*cases, "CIRCULARSTRING EMPTY", "COMPOUNDCURVE((0 0,1 1))"]
    write_table(
        tmp_path,
        "shapes",
        [(shape_id, 1, None, wkt) for shape_id, wkt in enumerate(wkts)],
    )
    result_df = drawings.curves_to_lines(spark, str(tmp_path)).drop("wkt")
    assert_rows_close_by_key(
        result_df,
        [(shape_id, *lengths) for shape_id, lengths in enumerate(cases.values())],
        tolerance=1e-9,
    )
