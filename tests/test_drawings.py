import math
from collections import defaultdict
from itertools import permutations, product

import pytest

from mapwright.plans import drawings
from mapwright.sources.store import Store
from tests.support import exact, text
from tests.support.tables import (
    LINES,
    Record,
    assert_rows_close_by_key,
    assert_rows_equal,
    create_geometry_df,
    tuples,
)

END_CAPS_AREA = 400 * math.sin(math.pi / 16)


def is_usable_and_arc_free(row):
    return row.is_usable() and not row.shape.has_arc


def is_loadable(row):
    return (row.wkt is None or row.shape is not None) and len(row.name or "") <= 255


def find_candidate_pairs(rows):
    rows_by_drawing = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row.drawing_id is not None and is_usable_and_arc_free(row):
            rows_by_drawing[row.drawing_id][row.name].append(row)
    pairs = [
        pair
        for by_name in rows_by_drawing.values()
        for pair in product(by_name["fence"], by_name["plot"])
    ]
    return sorted(pairs, key=lambda pair: (pair[0].id, pair[1].id))


def merge_lines_brute_force(lines):
    """Merge all lines into one by trying every order and direction, or return [] if none works."""
    endpoints = [endpoint for line in lines for endpoint in (line[0], line[-1])]
    for ordering, directions in product(
        permutations(lines), product((1, -1), repeat=len(lines))
    ):
        chain = [line[::direction] for line, direction in zip(ordering, directions)]
        if all(
            a[-1] == b[0] and endpoints.count(b[0]) == 2
            for a, b in zip(chain, chain[1:])
        ):
            return [vertex for line in chain for vertex in line]
    return []


def expected_closing_result(row):
    """Return the expected action and resulting row after plots are closed and polygonized."""
    if row.name != "plot" or not row.is_usable(LINES):
        return "untouched", row
    ring = merge_lines_brute_force(
        [part for part in row.shape.flat().runs if len(set(part)) > 1]
    )
    if len(set(ring)) > 2:
        fields = {
            name: getattr(row, name) for name in ("planar", "id", "drawing_id", "name")
        }
        polygon_row = Record(**fields, wkt=text.polygon([ring]))
        if polygon_row.is_valid:
            return "polygonized", polygon_row
    return "refused", row


def distance(fence, plot):
    def explode_geometry(row):
        return [
            row.planar.read(text.write(text.Shape(m[0], [m])))
            for m in row.shape.members
        ]

    return min(
        a.distance(b)
        for a, b in product(explode_geometry(fence), explode_geometry(plot))
    )


def compute_union_measures(members, planar):
    polygons = [member for member in members if member[0] == "POLYGON"]
    ring_segments = exact.segments([ring for _, rings in polygons for ring in rings])
    other_segments = exact.segments(
        [parts[0] for geom_type, parts in members if geom_type != "POLYGON"]
    )
    lines = [segment for segment in other_segments if segment[0] != segment[1]]

    def is_uncovered(point):
        return not any(exact.covers(rings, point) for _, rings in polygons)

    uncovered_segments = [
        segment
        for segment in set(exact.pieces(lines, lines + ring_segments))
        if is_uncovered(exact.middle(segment))
    ]
    points = {
        a
        for a, b in other_segments
        if a == b and not any(exact.is_on_segment(a, line) for line in lines)
    }
    return (
        planar.union(polygons).getArea(),
        exact.length(uncovered_segments),
        sum(map(is_uncovered, points)),
    )


def test_mixed_shapes(spark, tables):
    def describe_shape(shape):
        if shape is None:
            return [None] * 5
        parts, is_closed = shape.flat().runs, None
        if parts and shape.type in ("LINESTRING", "CIRCULARSTRING", "COMPOUNDCURVE"):
            is_closed = parts[0][0] == parts[-1][-1]
        if parts and shape.type == "MULTILINESTRING":
            is_closed = all(part[0] == part[-1] for part in parts)
        return shape.type, len(shape.vertices), shape.has_z, shape.has_arc, is_closed

    loaded_rows = filter(is_loadable, tables.rows("shapes"))
    expected = [(row.id, row.name, *describe_shape(row.shape)) for row in loaded_rows]
    assert_rows_equal(drawings.mixed_shapes(spark, tables.path), expected)


def test_wkt_export(spark, tables):
    expected = [(row.id, text.write(row.shape)) for row in tables.rows("shapes")]
    assert_rows_equal(drawings.wkt_export(spark, tables.path), expected)


def test_collect_features(spark, tables):
    expected = []
    for fence, plot in find_candidate_pairs(tables.rows("shapes")):
        members = fence.shape.flat().members + plot.shape.flat().members
        member_types = {member_type for member_type, _ in members}
        geom_type = (
            "MULTI" + member_types.pop()
            if len(member_types) == 1
            else "GEOMETRYCOLLECTION"
        )
        expected.append(
            (
                fence.id,
                plot.id,
                geom_type,
                len(members),
                text.write(text.Shape(geom_type, members)),
            )
        )
    assert_rows_equal(drawings.collect_features(spark, tables.path), expected)


def test_shortest_lines(spark, tables, planar):
    pairs = find_candidate_pairs(tables.rows("shapes"))
    rows = sorted(tuples(drawings.shortest_lines(spark, tables.path)))
    assert_rows_close_by_key(
        [row[:3] for row in rows],
        [(f.id, p.id, distance(f, p)) for f, p in pairs],
        keys=2,
    )
    for (fence, plot), row in zip(pairs, rows):
        assert math.dist(row[3:5], row[5:]) == pytest.approx(row[2])
        for shape, endpoint in ((fence, row[3:5]), (plot, row[5:])):
            assert (
                distance(shape, Record(planar=planar, wkt=text.point(*endpoint))) < 1e-9
            )


@pytest.mark.also_on("sf0.001")
def test_connector_buffer_area(spark, tables):
    pairs = find_candidate_pairs(tables.rows("shapes"))
    expected = [
        (fence.id, plot.id, 10 * distance(fence, plot) + END_CAPS_AREA)
        for fence, plot in pairs
    ]
    assert_rows_close_by_key(
        drawings.connector_buffer_area(spark, tables.path), expected, keys=2
    )


@pytest.mark.also_on("sf0.001")
def test_buffer_layer(spark, tables, planar):
    shapes = {
        row.id: row for row in tables.rows("shapes") if is_usable_and_arc_free(row)
    }
    rows = tuples(drawings.buffer_layer(spark, tables.path))
    assert sorted(row[0] for row in rows) == sorted(shapes)
    for shape_id, area, *bbox, wkt in rows:
        expected = shapes[shape_id].buffer(5)
        actual = planar.read(wkt)
        assert area == pytest.approx(expected.getArea(), abs=1e-6)
        assert bbox == pytest.approx(
            Record(wkt=expected.getEnvelope().toText()).box, abs=1e-6
        )
        assert actual.isValid()
        assert planar.symmetric_difference(actual, expected).getArea() < 1e-6


def test_arc_free_buffer_area(spark, tables):
    areas = [
        row.buffer(5).getArea()
        for row in tables.rows("shapes")
        if is_usable_and_arc_free(row)
    ]
    assert_rows_close_by_key(
        drawings.arc_free_buffer_area(spark, tables.path), [(len(areas), sum(areas))]
    )


def test_close_and_polygonize(spark, tables, planar, tmp_path):
    outcomes = {row.id: expected_closing_result(row) for row in tables.rows("shapes")}
    rows = tuples(drawings.close_and_polygonize(spark, tables.path, str(tmp_path)))
    assert sorted(row[:2] for row in rows) == sorted(
        (shape_id, outcome[0]) for shape_id, outcome in outcomes.items()
    )
    for shape_id, action, area, perimeter, wkt in rows:
        expected_row = outcomes[shape_id][1]
        if action == "polygonized":
            assert (area, perimeter) == pytest.approx(
                (expected_row.geom.getArea(), expected_row.geom.getLength())
            )
            assert planar.read(wkt).equalsTopo(expected_row.geom)
        else:
            assert (area, perimeter, wkt) == (None, None, expected_row.wkt)
    rejected_df = Store(spark, str(tmp_path)).table("refused_plots").read()
    assert_rows_equal(
        rejected_df.select("id"), [row[:1] for row in rows if row[1] == "refused"]
    )


def test_append_union(spark, tables, planar, tmp_path):
    shapes = tables.rows("shapes")
    pairs = find_candidate_pairs(expected_closing_result(row)[1] for row in shapes)
    expected = [
        (
            shape_id,
            fence.id,
            plot.id,
            *compute_union_measures(fence.shape.members + plot.shape.members, planar),
        )
        for shape_id, (fence, plot) in enumerate(
            pairs, max(row.id for row in shapes) + 1
        )
    ]
    rows = tuples(drawings.append_union(spark, tables.path, str(tmp_path)))
    assert_rows_close_by_key([row[:-1] for row in rows], expected)
    for row in rows:
        assert planar.read(row[-1]).getArea() == pytest.approx(row[3], abs=1e-6)
    assert Store(spark, str(tmp_path)).table("shapes").read().count() == len(
        shapes
    ) + len(pairs)


def test_shape_edit_run_ignores_stale_rows_from_previous_run(
    spark, tables, planar, tmp_path
):
    loaded_rows = list(filter(is_loadable, tables.rows("shapes")))
    closed_rows = [expected_closing_result(row)[1] for row in loaded_rows]
    shape_counts = defaultdict(int)
    connector_areas = defaultdict(float)
    buffer_areas = defaultdict(float)
    for fence, plot in find_candidate_pairs(loaded_rows):
        connector_areas[fence.drawing_id] += 10 * distance(fence, plot) + END_CAPS_AREA
    for row in closed_rows:
        shape_counts[row.drawing_id] += 1
        if is_usable_and_arc_free(row):
            buffer_areas[row.drawing_id] += row.buffer(5).getArea()
    for fence, plot in find_candidate_pairs(closed_rows):
        shape_counts[fence.drawing_id] += 1
        buffer_areas[fence.drawing_id] += planar.buffer(
            fence.shape.members + plot.shape.members, 5
        ).getArea()
    expected = [
        (key, count, connector_areas.get(key), buffer_areas.get(key))
        for key, count in shape_counts.items()
    ]

    # Simulate a previous run that already appended its unions in the same output directory.
    table = Store(spark, str(tmp_path)).table("shapes", drawings.SHAPE_SCHEMA)
    stale_df = create_geometry_df(spark, ["POINT(0 0)"]).selectExpr(
        "*", "1 drawing_id", "'union' name", "'' wkt"
    )
    table.append(stale_df)
    assert_rows_close_by_key(
        drawings.shape_edit_run(spark, tables.path, str(tmp_path)), expected
    )
