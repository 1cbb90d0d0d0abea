from collections import defaultdict

import pytest

from mapwright.plans import land_use
from tests.support import exact
from tests.support.expected_maps import intersecting_pairs
from tests.support.tables import (
    assert_rows_close_by_key,
    assert_rows_equal,
    components,
    find_nearby_pairs,
    tuples,
)


def group_matches_by_polygon(polygons, features):
    matches = {polygon: [] for polygon in polygons}
    for polygon, feature in intersecting_pairs(polygons, features):
        matches[polygon].append(feature)
    return matches.items()


def test_pois_in_land_use(spark, tables):
    expected = [
        (poi.gid, land.gid, poi.poi_type, land.kind)
        for land, poi in find_nearby_pairs(tables.features("land_use"), tables.pois())
        if land.geom.contains(poi.geom)
    ]
    assert_rows_equal(land_use.pois_in_land_use(spark, tables.path), expected)


@pytest.mark.also_on("sf0.001")
def test_land_use_coverage(spark, tables, planar):
    expected, ignored_gids = [], set()
    for land, buildings in group_matches_by_polygon(
        tables.features("land_use"), tables.buildings()
    ):
        if all(building.is_valid for building in buildings):
            footprint = planar.union(
                [member for row in buildings for member in row.shape.members]
            )
            covered_area = (
                planar.intersection(land.geom, footprint).getArea()
                if buildings
                else 0.0
            )
            expected.append(
                (land.gid, land.kind, land.geom.getArea(), len(buildings), covered_area)
            )
        else:
            ignored_gids.add(land.gid)
    result_df = land_use.land_use_coverage(spark, tables.path)
    assert_rows_close_by_key(
        result_df, expected, ignore=lambda row: row[0] in ignored_gids
    )


def test_road_length_in_land_use(spark, tables):
    expected = [
        (
            land.gid,
            land.kind,
            len(roads),
            sum((exact.length_in_polygon(r.shape, land.shape) for r in roads), 0.0),
        )
        for land, roads in group_matches_by_polygon(
            tables.features("land_use"), tables.features("road")
        )
    ]
    assert_rows_close_by_key(
        land_use.road_length_in_land_use(spark, tables.path), expected
    )


def test_overlay_difference(spark, tables, planar):
    polygons = tables.features("land_use")
    pairs = {
        (a.gid, b.gid): (a.geom, b.geom)
        for a, b in intersecting_pairs(polygons, polygons)
        if a is not b
    }
    rows = tuples(land_use.overlay_difference(spark, tables.path))
    assert sorted(row[:2] for row in rows) == sorted(pairs)
    for left_gid, right_gid, area, wkt in rows:
        expected = planar.difference(*pairs[left_gid, right_gid])
        actual = planar.read(wkt)
        assert area == pytest.approx(expected.getArea(), abs=1e-6, rel=1e-9)
        assert actual.isValid()
        assert (wkt == "POLYGON EMPTY") == (area == 0)
        assert planar.symmetric_difference(actual, expected).getArea() < 1e-5


@pytest.mark.also_on("sf0.001")
def test_dissolve_land_use(spark, tables, planar):
    polygons = tables.features("land_use")
    zones = defaultdict(list)
    edges = [
        (a.gid, b.gid)
        for a, b in intersecting_pairs(polygons, polygons)
        if a.kind == b.kind
    ]
    zone_by_gid = components([row.gid for row in polygons], edges)
    for row in polygons:
        zones[zone_by_gid[row.gid], row.kind].append(row)
    expected = [
        (
            *zone,
            len(rows),
            planar.union([m for row in rows for m in row.shape.members]).getArea(),
        )
        for zone, rows in zones.items()
    ]
    assert_rows_close_by_key(land_use.dissolve_land_use(spark, tables.path), expected)
