"""Tests for jobs that compute polygon overlap areas or clip features to tiles."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise, product

import pytest

from mapwright.plans import city_plan, snapshots, tiles
from tests.support import text
from tests.support.plans import get_physical_plan
from tests.support.tables import (
    LINES,
    POLYGON_TYPES,
    assert_rows_close_by_key,
    assert_rows_equal,
    find_nearby_pairs,
    tuples,
)

pytestmark = pytest.mark.also_on("sf0.001")


def test_non_shared_area_with_site(spark, tables, planar):
    buildings = {row.gid: row for row in tables.buildings()}
    expected = []
    invalid_site_ids = set()
    for site in tables.rows("sites"):
        if site.is_usable(POLYGON_TYPES) and (
            building := buildings.get(site.building_gid)
        ):
            if site.is_valid and building.is_valid:
                area = planar.symmetric_difference(site.geom, building.geom).getArea()
                expected.append((site.site_id, building.gid, area))
            else:
                invalid_site_ids.add(site.site_id)
    result = city_plan.non_shared_area_with_site(spark, tables.path)
    assert_rows_close_by_key(
        result, expected, ignore=lambda row: row[0] in invalid_site_ids
    )


def test_non_shared_area_applies_single_site_to_all_buildings(
    spark, built_tables, planar
):
    site = "polygon((-310000 -315000,-309500 -314990,-309995 -314400,-310000 -315000))"
    expected = [
        (
            None,
            row.gid,
            planar.symmetric_difference(planar.read(site), row.geom).getArea(),
        )
        for row in built_tables.buildings()
    ]
    assert_rows_close_by_key(
        city_plan.non_shared_area_with_site(spark, built_tables.path, site), expected, 2
    )
    with pytest.raises(ValueError, match="not the text of a polygon"):
        city_plan.non_shared_area_with_site(spark, built_tables.path, "POINT(1 2)")


def test_match_buildings_by_overlap(spark, tables, planar):
    old = tables.buildings(2018)
    new = tables.buildings(2019)
    scores, undefined_rows = defaultdict(dict), {
        row for row in old + new if not row.is_valid
    }
    for old_row, new_row in find_nearby_pairs(old, new):
        if not (old_row.is_valid and new_row.is_valid):
            undefined_rows |= {old_row, new_row}
        elif (
            overlap_area := planar.intersection(old_row.geom, new_row.geom).getArea()
        ) >= 1e-6:
            union_area = old_row.geom.getArea() + new_row.geom.getArea() - overlap_area
            scores[old_row][new_row] = scores[new_row][old_row] = (
                overlap_area / union_area
            )

    def best_match(row):
        max_score = max(scores[row].values(), default=0)
        candidates = [
            other for other, score in scores[row].items() if score >= max_score - 1e-6
        ]
        return min(candidates, key=lambda other: other.gid, default=None)

    def build_expected_row(row):
        gid_and_score = best_match(row) and best_match(row).gid, max(
            scores[row].values(), default=None
        )
        return (
            row.map_year,
            row.gid,
            len(scores[row]),
            *gid_and_score,
            best_match(best_match(row)) is row,
        )

    ignored_keys = {
        (row.map_year, row.gid)
        for row in old + new
        if undefined_rows & {row, best_match(row)}
    }
    result = snapshots.match_buildings_by_overlap(spark, tables.path)
    assert_rows_close_by_key(
        result,
        map(build_expected_row, old + new),
        2,
        ignore=lambda row: tuple(row[:2]) in ignored_keys,
    )


def compute_lengths_by_tile(shape, side):
    """Return line length per tile, splitting edges exactly and assigning segments by midpoint."""
    lengths = Counter()
    for start, end in (edge for run in shape.flat().runs for edge in pairwise(run)):
        axes = [(Fraction(a) / side, Fraction(b) / side) for a, b in zip(start, end)]
        split_fractions = {
            (n - a) / (b - a)
            for a, b in axes
            for n in range(math.ceil(min(a, b)), math.ceil(max(a, b)))
        }
        for low, high in pairwise(sorted({Fraction(0), Fraction(1), *split_fractions})):
            tile = tuple(math.floor(a + (b - a) * (low + high) / 2) for a, b in axes)
            lengths[tile] += float(high - low) * math.dist(start, end)
    return lengths


@pytest.mark.parametrize("side", [1000, 150])
def test_map_tile_run(spark, tables, planar, tmp_path, side):
    def compute_sizes_by_tile(row):
        west, south, east, north = (math.floor(ordinate / side) for ordinate in row.box)
        if row.shape.type == "POINT":
            return {(west, south): 1.0}
        if row.shape.type in LINES:
            return compute_lengths_by_tile(row.shape, side)
        bbox_tiles = product(range(west, east + 1), range(south, north + 1))
        return {
            tile: planar.intersection(row.geom, make_tile_polygon(*tile)).getArea()
            for tile in bbox_tiles
        }

    def make_tile_polygon(x, y):
        return planar.read(
            text.polygon([text.rectangle(*(side * n for n in (x, y, x + 1, y + 1)))])
        )

    layers = {
        name: tables.features(name)
        for name in ("road", "railway", "waterway", "land_use")
    }
    layers |= {"building": tables.buildings(), "poi": tables.pois()}
    features = {(name, row.gid): row for name, rows in layers.items() for row in rows}
    expected = [
        (*key, *tile, size)
        for key, row in features.items()
        for tile, size in (compute_sizes_by_tile(row) if row.is_valid else {}).items()
        if size >= 1e-6
    ]
    stored_rows = tuples(
        tiles.map_tile_run(spark, tables.path, str(tmp_path), float(side))
    )
    valid_rows = [row for row in stored_rows if features[row[:2]].is_valid]
    assert_rows_close_by_key([row[:5] for row in valid_rows], expected, 4)
    for layer, gid, x, y, size, wkt in valid_rows:
        clipped = planar.read(wkt)
        assert make_tile_polygon(x, y).covers(clipped)
        assert clipped.getDimension() == features[layer, gid].geom.getDimension()
        assert (clipped.getArea() or clipped.getLength() or 1) == pytest.approx(
            size, abs=1e-5
        )
        assert clipped.getDimension() < 2 or clipped.isValid()

    _, _, x, y, *_ = min(stored_rows)
    pruned_df = tiles.read_tiles(spark, str(tmp_path), range(x, x + 2), range(y, y + 1))
    assert "PartitionFilters: [isnotnull(sheet_x" in get_physical_plan(pruned_df)
    assert_rows_equal(
        pruned_df, [row for row in stored_rows if row[2:4] in ((x, y), (x + 1, y))]
    )
