"""Brute-force reference implementations of the spatial operations shared by several jobs."""

import math
from collections import Counter, defaultdict
from itertools import compress

import numpy as np

from tests.support import globe, text
from tests.support.tables import (
    LINES,
    POINTS,
    POLYGON_TYPES,
    Record,
    components,
    find_nearby_pairs,
)


def same_outline(left, right):
    if left.box != right.box:
        return False
    if not (left.is_valid and right.is_valid):
        return set(left.shape.flat().vertices) == set(right.shape.flat().vertices)
    return left.wkt == right.wkt or left.geom.equalsTopo(right.geom)


def find_changed_buildings(old_rows, new_rows):
    """Return a (row, change type) pair for each change detected in ``new_rows``."""
    old_rows = [row for row in old_rows if row.is_usable(POLYGON_TYPES)]
    by_gid = {row.gid: row for row in old_rows}
    by_bbox = defaultdict(list)
    changes = []
    for row in old_rows:
        by_bbox[row.box].append(row)
    for row in new_rows:
        is_usable = row.is_usable(POLYGON_TYPES)
        if not (
            is_usable
            and any(same_outline(row, old_row) for old_row in by_bbox[row.box])
        ):
            changes.append((row, "new"))
        if is_usable and row.gid in by_gid and not same_outline(row, by_gid[row.gid]):
            changes.append((row, "renovated"))
    return changes


def find_new_points(old_rows, new_rows):
    old_coords = {row.xy for row in old_rows if row.is_usable(POINTS)}
    return [
        row for row in new_rows if not (row.is_usable(POINTS) and row.xy in old_coords)
    ]


def buffer_pairs(points, polygons, radius):
    points = [row for row in points if row.is_usable(POINTS)]
    polygons = [row for row in polygons if row.is_usable(POLYGON_TYPES)]
    return [
        (p, s)
        for p, s in find_nearby_pairs(points, polygons, radius)
        if s.buffer_covers(p, radius)
    ]


def points_near_changes(get_rows):
    """Count the building changes near each new point. ``get_rows`` reads a table for one year."""
    points = find_new_points(
        get_rows("pois", map_year=2018), get_rows("pois", map_year=2019)
    )
    changes = find_changed_buildings(
        get_rows("buildings", map_year=2018), get_rows("buildings", map_year=2019)
    )
    return Counter(
        point for point, _ in buffer_pairs(points, [row for row, _ in changes], 500)
    )


def intersecting_pairs(left, right):
    return [
        (a, b)
        for a, b in find_nearby_pairs(left, right)
        if a.geom.distance(b.geom) == 0
    ]


def project_row(row, geometry_types=LINES):
    """Return a row's projected coordinate sequences, or None if it cannot be projected."""
    if not row.is_usable(geometry_types):
        return None
    paths = row.shape.flat().runs
    if row.srid == 3068:
        return paths
    if row.srid in (0, 4326) and all(
        globe.is_valid_lon_lat(*vertex) for path in paths for vertex in path
    ):
        return [[globe.project(*vertex) for vertex in path] for path in paths]
    return None


def waypoints_by_route(tables):
    """Return each route's valid waypoints, deduplicated and ordered by ``seq``."""
    valid_waypoints = {
        (r.route_id, r.seq): r
        for r in tables.rows("route_points")
        if globe.is_valid_lon_lat(r.lon, r.lat)
    }
    result = defaultdict(list)
    for route_id, seq in sorted(valid_waypoints):
        result[route_id].append(valid_waypoints[route_id, seq])
    return result


def corridor_pairs(tables, nodes):
    """Return a (route ID, node) pair for each node strictly inside a route's corridor."""
    planar, lines = tables.planar, []
    for route_id, waypoints in waypoints_by_route(tables).items():
        path = [globe.project(waypoint.lon, waypoint.lat) for waypoint in waypoints]
        lines.append(
            Record(planar=planar, route=route_id, wkt=text.line(path + path[-1:]))
        )
    points = [
        Record(planar=planar, node=node, wkt=text.point(*paths[0][0]))
        for node in nodes
        if (paths := project_row(node, POINTS))
    ]
    pairs = find_nearby_pairs(lines, points, 200)
    return [
        (line.route, point.node)
        for line, point in pairs
        if line.buffer_covers(point, 200)
    ]


def nearest(shapes, points):
    """Return (shape gid, nearest point gid, distance) for each shape."""
    coords = np.array([point.xy for point in points])
    result = []
    for shape in shapes:
        approx_dists = np.hypot(*(coords - shape.xy).T)
        radius = approx_dists.min() + math.dist(shape.box[:2], shape.box[2:]) + 1
        distances = {
            p.gid: shape.geom.distance(p.geom)
            for p in compress(points, approx_dists <= radius)
        }
        min_dist = min(distances.values())
        result.append(
            (
                shape.gid,
                min(g for g, d in distances.items() if d <= min_dist + 1e-6),
                min_dist,
            )
        )
    return result


def naive_dbscan(keys, coords, eps, min_points):
    """Return (key, role, cluster ID) for each point, using exhaustive neighbour search."""
    neighbours = {
        key: list(compress(keys, ((coords - point) ** 2).sum(axis=1) <= eps**2))
        for key, point in zip(keys, coords)
    }
    core = {
        key
        for key, neighbour_keys in neighbours.items()
        if len(neighbour_keys) >= min_points
    }
    cluster_by_key = components(
        core, ((key, n) for key in core for n in neighbours[key] if n in core)
    )
    result = []
    for key in keys:
        cluster_id = min(
            (cluster_by_key[n] for n in neighbours[key] if n in core), default=None
        )
        result.append(
            (
                key,
                "core" if key in core else "noise" if cluster_id is None else "border",
                cluster_id,
            )
        )
    return result
