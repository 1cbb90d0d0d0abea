from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from mapwright.plans import quality, snapshots
from mapwright.sources.store import Store
from mapwright.sources.tables import read_table
from tests.support import expected_maps
from tests.support.expected_maps import same_outline
from tests.support.tables import (
    POLYGON_TYPES,
    assert_rows_close_by_key,
    assert_rows_equal,
    tuples,
)


def years(tables, table_name):
    return tables.rows(table_name, map_year=2018), tables.rows(
        table_name, map_year=2019
    )


def full_outer_join_by_gid(old, new):
    old, new = ({row.gid: row for row in rows} for rows in (old, new))
    return [(gid, old.get(gid), new.get(gid)) for gid in old | new]


def get_gids_in_both_years(tables):
    """Match usable buildings across years; return valid (gid, old, new) tuples and invalid gids."""
    pairs = [
        pair
        for pair in full_outer_join_by_gid(
            tables.buildings(2018), tables.buildings(2019)
        )
        if all(pair[1:])
    ]
    invalid_gids = {
        gid for gid, old, new in pairs if not (old.is_valid and new.is_valid)
    }
    return [pair for pair in pairs if pair[0] not in invalid_gids], invalid_gids


@pytest.mark.also_on("sf0.001")
def test_changed_buildings(spark, tables, tmp_path):
    changes = expected_maps.find_changed_buildings(*years(tables, "buildings"))
    expected = sorted((row.gid, change, row.wkt) for row, change in changes)
    assert (
        tuples(snapshots.changed_buildings(spark, tables.path, str(tmp_path)))
        == expected
    )
    renovated_df = Store(spark, str(tmp_path)).table("renovated_buildings").read()
    assert (
        renovated_df.filter("geom != old_geom").count()
        == Counter(c for _, c in changes)["renovated"]
    )


def test_new_pois(spark, tables):
    points = expected_maps.find_new_points(*years(tables, "pois"))
    expected = [(row.gid, row.town, row.name, row.poi_type, row.wkt) for row in points]
    assert_rows_equal(snapshots.new_pois(spark, tables.path), expected)


@pytest.mark.also_on("sf0.001")
def test_new_pois_near_changes(spark, tables):
    matched_points = expected_maps.points_near_changes(tables.rows).elements()
    rows = tuples(snapshots.new_pois_near_changes(spark, tables.path))
    assert dict(rows) == Counter(point.poi_type for point in matched_points)
    assert rows == sorted(rows, key=lambda row: -row[1])


def test_town_change_summary(spark, tables):
    counts_by_town = defaultdict(lambda: [0, 0, 0, 0])
    for _, old, new in full_outer_join_by_gid(
        tables.buildings(2018), tables.buildings(2019)
    ):
        change_index = (
            0 if old is None else 1 if new is None else 2 + same_outline(old, new)
        )
        counts_by_town[(new or old).town][change_index] += 1
    expected = [(town, *counts) for town, counts in counts_by_town.items()]
    assert_rows_equal(snapshots.town_change_summary(spark, tables.path), expected)


@pytest.mark.also_on("sf0.001")
def test_non_shared_area(spark, tables, planar):
    pairs, invalid_gids = get_gids_in_both_years(tables)
    expected = [
        (gid, planar.symmetric_difference(a.geom, b.geom).getArea())
        for gid, a, b in pairs
    ]
    result = snapshots.non_shared_area(spark, tables.path)
    assert_rows_close_by_key(
        result, expected, ignore=lambda row: row[0] in invalid_gids
    )


def test_overlay_symmetric_difference(spark, tables, planar):
    pairs, invalid_gids = get_gids_in_both_years(tables)
    renovated = {
        gid: (old.geom, new.geom)
        for gid, old, new in pairs
        if not same_outline(old, new)
    }
    result = tuples(snapshots.overlay_symmetric_difference(spark, tables.path))
    rows = [row for row in result if row[0] not in invalid_gids]
    assert sorted(row[0] for row in rows) == sorted(renovated)
    for gid, gained_area, lost_area, wkt in rows:
        (old, new), region = renovated[gid], planar.read(wkt)
        assert gained_area == pytest.approx(
            planar.difference(new, old).getArea(), abs=1e-6
        )
        assert lost_area == pytest.approx(
            planar.difference(old, new).getArea(), abs=1e-6
        )
        assert region.isValid()
        assert (
            planar.symmetric_difference(
                region, planar.symmetric_difference(old, new)
            ).getArea()
            < 1e-6
        )


def test_building_snapshot_merge(spark, tables, tmp_path):
    def is_unchanged(old, new):
        comparable = old.is_usable(POLYGON_TYPES) and new.is_usable(POLYGON_TYPES)
        same_geometry = old.wkt == new.wkt or (comparable and same_outline(old, new))
        return same_geometry and (old.town, old.name) == (new.town, new.name)

    expected = []
    for gid, old, new in full_outer_join_by_gid(*years(tables, "buildings")):
        if new is None:
            expected.append((gid, "delete", None, None, None))
        elif old and is_unchanged(old, new):
            expected.append((gid, "keep", old.town, old.name, old.wkt))
        else:
            expected.append(
                (gid, "update" if old else "insert", new.town, new.name, new.wkt)
            )
    assert_rows_equal(
        snapshots.building_snapshot_merge(spark, tables.path, str(tmp_path)), expected
    )

    table = Store(spark, str(tmp_path)).table("buildings")
    merged_rows = tuples(table.read())
    replayed_df = read_table(spark, tables.path, "buildings").filter(
        col("map_year") == 2019
    )
    assert_rows_equal(
        snapshots.merge_buildings(table, replayed_df).select("action").distinct(),
        [("keep",)],
    )
    assert_rows_equal(table.read(), merged_rows)


def test_equal_buildings(spark, tables):
    rows_by_bbox, expected = defaultdict(list), []
    for row in tables.buildings(2018) + tables.buildings(2019):
        rows_by_bbox[row.map_year, row.box].append(row)
    for rows in rows_by_bbox.values():
        for row in rows:
            equal_gids = [
                other.gid for other in rows if other is row or same_outline(row, other)
            ]
            if len(equal_gids) > 1:
                expected.append(
                    (row.map_year, row.gid, min(equal_gids), len(equal_gids))
                )
    assert_rows_equal(quality.equal_buildings(spark, tables.path), expected)


def test_invalid_outlines(spark, tables):
    rows = tables.buildings(2018) + tables.buildings(2019)
    expected = [(row.gid, row.map_year, row.wkt) for row in rows if not row.is_valid]
    assert_rows_equal(quality.invalid_outlines(spark, tables.path), expected)


def test_exclusive_option_returns_one_row_per_building(spark, built_tables):
    changes = expected_maps.find_changed_buildings(*years(built_tables, "buildings"))
    expected = {row.gid: (row.gid, change, row.wkt) for row, change in changes}
    result = snapshots.changed_buildings(spark, built_tables.path, exclusive=True)
    assert len(expected) < len(changes)
    assert_rows_equal(result, expected.values())


def test_distinct_option_counts_each_poi_once(spark, built_tables):
    counts = Counter(
        point.poi_type for point in expected_maps.points_near_changes(built_tables.rows)
    )
    assert_rows_equal(
        snapshots.new_pois_near_changes(spark, built_tables.path, distinct=True),
        counts.items(),
    )


def test_demolished_buildings(spark, tables):
    old, new = years(tables, "buildings")
    current_gids = {row.gid for row in new}
    expected = [
        (row.gid, row.town, row.name, row.geom.getArea())
        for row, _ in expected_maps.find_changed_buildings(new, old)
        if row.gid not in current_gids and row.is_usable(POLYGON_TYPES)
    ]
    assert_rows_close_by_key(
        snapshots.demolished_buildings(spark, tables.path), expected
    )


def test_layer_inventory(spark, tables):
    groups, expected = defaultdict(list), []
    for table_name in (
        "map_features",
        "buildings",
        "pois",
        "shapes",
        "streets",
        "street_nodes",
    ):
        for row in tables.rows(table_name):
            layer_key = getattr(row, "layer", table_name), getattr(row, "srid", 0)
            groups[*layer_key, row.shape and row.shape.type].append(row.shape)
    for group_key, shapes in groups.items():
        vertices = [
            vertex for shape in filter(None, shapes) for vertex in shape.flat().vertices
        ]
        bbox = [agg(axis) for agg in (min, max) for axis in zip(*vertices)] or [
            None
        ] * 4
        expected.append(
            (*group_key, len(shapes), len(vertices) if group_key[2] else None, *bbox)
        )
    assert_rows_equal(quality.layer_inventory(spark, tables.path), expected)
