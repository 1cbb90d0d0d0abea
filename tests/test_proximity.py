from collections import Counter, defaultdict

import numpy as np
import pytest

from mapwright.plans import proximity
from tests.support import expected_maps
from tests.support.tables import (
    assert_rows_close_by_key,
    assert_rows_equal,
    find_nearby_pairs,
)


def get_sporting_goods_stores(tables):
    return [row for row in tables.pois() if row.poi_type == "Sporting Goods Store"]


@pytest.mark.also_on("sf0.001")
def test_stores_near_land_use(spark, tables):
    pairs = expected_maps.buffer_pairs(
        get_sporting_goods_stores(tables), tables.features("land_use"), 300
    )
    assert_rows_equal(
        proximity.stores_near_land_use(spark, tables.path), [(len(pairs),)]
    )


def test_pois_near_parks(spark, tables):
    parks = [row for row in tables.features("land_use") if row.kind == "park"]
    nearby_pois = {
        point for point, _ in expected_maps.buffer_pairs(tables.pois(), parks, 300)
    }
    total_counts, nearby_counts = (
        Counter(p.poi_type for p in points) for points in (tables.pois(), nearby_pois)
    )
    expected = [
        (poi_type, count, nearby_counts[poi_type])
        for poi_type, count in total_counts.items()
    ]
    assert_rows_equal(proximity.pois_near_parks(spark, tables.path), expected)


def test_nearest_store(spark, tables):
    invalid_gids = {row.gid for row in tables.buildings() if not row.is_valid}
    expected = expected_maps.nearest(
        tables.buildings(), get_sporting_goods_stores(tables)
    )
    result = proximity.nearest_store(spark, tables.path)
    assert_rows_close_by_key(
        result, expected, ignore=lambda row: row[0] in invalid_gids
    )


def test_nearest_store_without_stores(spark, built_tables):
    result = proximity.nearest_store(spark, built_tables.path, poi_type="Lighthouse")
    assert_rows_equal(
        result, [(row.gid, None, None) for row in built_tables.buildings()]
    )


def test_buildings_near_waterways(spark, tables):
    distances_by_gid = defaultdict(list)
    for building, waterway in find_nearby_pairs(
        tables.buildings(), tables.features("waterway"), 30
    ):
        if (distance := building.geom.distance(waterway.geom)) <= 30 + 1e-9:
            distances_by_gid[building.gid].append(distance)
    invalid_gids = {row.gid for row in tables.buildings() if not row.is_valid}
    expected = [
        (gid, len(distances), min(distances))
        for gid, distances in distances_by_gid.items()
    ]
    result = proximity.buildings_near_waterways(spark, tables.path)
    assert_rows_close_by_key(
        result, expected, ignore=lambda row: row[0] in invalid_gids
    )


def test_roads_meeting_buildings(spark, tables):
    pairs = expected_maps.intersecting_pairs(
        tables.features("road"), tables.buildings()
    )
    invalid_gids = {row.gid for row in tables.buildings() if not row.is_valid}
    result = proximity.roads_meeting_buildings(spark, tables.path)
    expected = [(road.gid, building.gid) for road, building in pairs]
    assert_rows_close_by_key(
        result, expected, keys=2, ignore=lambda row: row[1] in invalid_gids
    )


def test_poi_clusters(spark, tables):
    points = tables.pois()
    coords = np.array([row.xy for row in points])
    expected = expected_maps.naive_dbscan([row.gid for row in points], coords, 60, 5)
    assert_rows_equal(proximity.poi_clusters(spark, tables.path), expected)
