from collections import Counter, defaultdict

import numpy as np
import pytest

from mapwright.plans import quality, routes, streets
from tests.support import exact, expected_maps, globe, text
from tests.support.tables import (
    LINES,
    assert_rows_close_by_key,
    assert_rows_equal,
    tuples,
    write_table,
)


def length(paths):
    return exact.length(exact.segments(paths))


@pytest.mark.also_on("sf0.001")
def test_streets_reprojected(spark, tables):
    expected, vertices = [], {}
    for row in tables.rows("streets"):
        line_stats = [None] * 7
        if paths := expected_maps.project_row(row):
            vertices[row.gid] = [vertex for path in paths for vertex in path]
            line_stats = (
                3068,
                len(vertices[row.gid]),
                *paths[0][0],
                *paths[-1][-1],
                length(paths),
            )
        expected.append(
            (
                row.gid,
                *(getattr(row, name) for name in streets.STREET_ATTRIBUTES),
                *line_stats,
            )
        )
    rows = tuples(streets.streets_reprojected(spark, tables.path))
    assert_rows_close_by_key([row[:-1] for row in rows], expected, tolerance=1e-3)
    for gid, *_, wkt in rows:
        assert (wkt is None) == (gid not in vertices)
        assert wkt is None or np.allclose(
            text.read(wkt).flat().vertices, vertices[gid], 0, 1e-3
        )


def test_street_length_by_class(spark, tables):
    groups = defaultdict(list)
    for row in tables.rows("streets"):
        groups[row.town, row.func_class].append(expected_maps.project_row(row))
    expected = []
    for group_key, lines in groups.items():
        lengths = [length(paths) for paths in lines if paths]
        expected.append(
            (*group_key, len(lines), len(lengths), sum(lengths) if lengths else None)
        )
    assert_rows_close_by_key(
        streets.street_length_by_class(spark, tables.path), expected, 2, tolerance=1e-3
    )


def test_assign_srid(spark, tables):
    counts = Counter(
        (name, row.srid, 4326 if row.srid == 0 and row.shape else row.srid)
        for name in ("streets", "street_nodes")
        for row in tables.rows(name)
    )
    assert_rows_equal(
        streets.assign_srid(spark, tables.path),
        [(*k, count) for k, count in counts.items()],
    )


def test_constraint_audit(spark, tables):
    link_id_counts = Counter(row.link_id for row in tables.rows("streets"))
    expected = []
    for row in tables.rows("streets"):
        violations = {
            "null_key": row.link_id is None,
            "duplicate_key": row.link_id is not None
            and link_id_counts[row.link_id] > 1,
            "name_too_long": len(row.st_name or "") > 255,
            "unreadable": row.wkt is not None and row.shape is None,
            "wrong_type": row.shape and row.shape.type not in LINES,
            "wrong_srid": row.srid not in (0, 4326),
        }
        expected += [
            (row.gid, rule) for rule, is_violated in violations.items() if is_violated
        ]
    assert_rows_equal(quality.constraint_audit(spark, tables.path), expected)


def test_speed_category_model_is_at_least_as_accurate_as_lookup_baseline(spark, tables):
    def get_features(row):
        return row.func_class, row.fr_speed_l, row.to_speed_l, row.dir_travel

    def get_split(row):
        return (
            "unlabelled"
            if row.speed_cat is None
            else "train" if row.gid % 5 else "test"
        )

    rows = tables.rows("streets")
    train_labels = defaultdict(list)
    result = tuples(streets.predict_speed_category(spark, tables.path))
    assert_rows_close_by_key(
        [row[:3] for row in result], [(r.gid, get_split(r), r.speed_cat) for r in rows]
    )
    predictions = {row[0]: row[3] for row in result}
    for row in rows:
        if get_split(row) == "train":
            train_labels[get_features(row)].append(row.speed_cat)
    baseline = {
        key: max(sorted(set(labels)), key=labels.count)
        for key, labels in train_labels.items()
    }
    test_rows = [row for row in rows if get_split(row) == "test"]
    num_correct = sum(predictions[row.gid] == row.speed_cat for row in test_rows)
    assert num_correct >= sum(
        baseline.get(get_features(row)) == row.speed_cat for row in test_rows
    )
    assert set(predictions.values()) <= {
        category for labels in train_labels.values() for category in labels
    }
    assert len({(get_features(row), predictions[row.gid]) for row in rows}) == len(
        set(map(get_features, rows))
    )


def test_input_points_reprojected(spark, tables):
    waypoints = [
        waypoint
        for route in expected_maps.waypoints_by_route(tables).values()
        for waypoint in route
    ]
    expected = [
        (
            point_id,
            waypoint.route_id,
            waypoint.seq,
            3068,
            *globe.project(waypoint.lon, waypoint.lat),
        )
        for point_id, waypoint in enumerate(waypoints, 1)
    ]
    assert_rows_close_by_key(
        routes.input_points_reprojected(spark, tables.path), expected, tolerance=1e-3
    )


def test_route_lines(spark, tables):
    expected = []
    for route_id, waypoints in expected_maps.waypoints_by_route(tables).items():
        path = [(waypoint.lon, waypoint.lat) for waypoint in waypoints]
        line_fields = (
            (text.line(path), path[0] == path[-1]) if len(path) > 1 else (None, None)
        )
        expected.append((route_id, len(path), *line_fields))
    assert_rows_equal(routes.route_lines(spark, tables.path), expected)


@pytest.mark.also_on("sf0.001")
def test_nodes_along_route(spark, tables):
    pairs = expected_maps.corridor_pairs(tables, tables.rows("street_nodes"))
    expected = [(route_id, node.gid, node.wkt) for route_id, node in pairs]
    assert_rows_equal(routes.nodes_along_route(spark, tables.path), expected)


def test_route_corridors(spark, tables, planar):
    expected = []
    for route_id, waypoints in expected_maps.waypoints_by_route(tables).items():
        path = [globe.project(waypoint.lon, waypoint.lat) for waypoint in waypoints]
        area = planar.buffer([("LINESTRING", [path])], 200).getArea()
        expected.append((route_id, pytest.approx(area, rel=1e-7)))
    assert sorted(tuples(routes.route_corridors(spark, tables.path))) == expected


def test_route_geodesic_lengths(spark, tmp_path):
    points, geodesic_length = [(9.0, 50.0)], 0.0
    for azimuth in (0.0, 1.0, 4.0):
        *point, segment_length = globe.solve_direct_geodesic(
            *points[-1], azimuth, 0.001
        )
        points, geodesic_length = [
            *points,
            tuple(point),
        ], geodesic_length + segment_length
    rows = [(1, 5000 * index, *point, None) for index, point in enumerate(points)]
    write_table(
        tmp_path,
        "route_points",
        [*rows, *rows, (1, 1, None, 50, None), (2, 0, 9, 50, None)],
    )
    projected_length = length([[globe.project(*point) for point in points]])
    result_df = routes.route_geodesic_lengths(spark, str(tmp_path))
    assert_rows_close_by_key(
        result_df,
        [(1, geodesic_length, projected_length), (2, 0.0, 0.0)],
        tolerance=1e-3,
    )
