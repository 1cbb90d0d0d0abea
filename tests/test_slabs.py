"""Tests that overlays limit their intermediate row counts without changing the computed areas."""

import math

import pytest
from pyspark.sql.functions import lit

from mapwright.operators import overlay, slabs
from mapwright.operators.tiling import OPERANDS, Tiling
from mapwright.plans import city_plan
from tests.support import text
from tests.support.sketches import GeometryGenerator
from tests.support.tables import (
    assert_rows_close_by_key,
    create_geometry_df,
    write_table,
)


def test_area_overlay_does_not_explode_edges_per_slab(spark):
    rectangles = [
        text.polygon([text.rectangle(n, 2 * n, n + 30, 2 * n + 1)]) for n in range(30)
    ]
    edges_df = overlay.explode_polygon_edges(create_geometry_df(spark, rectangles))
    edges_df = edges_df.selectExpr("*", "64D AS tile", "1 AS first", "0 AS second")
    segments_df = overlay._build_ordered_segments(
        edges_df, Tiling([], OPERANDS, lambda first, _: first.varies())
    )
    assert segments_df.count() == 2 * len(rectangles)


def test_setbacks_round_only_corners_near_a_neighbour(spark, tmp_path, monkeypatch):
    squares = [text.rectangle(0, 0, 8, 8), text.rectangle(7, 7, 15, 15)]
    rows = [
        (gid, 2019, None, None, text.polygon([ring]))
        for gid, ring in enumerate(squares)
    ]
    write_table(tmp_path, "buildings", rows)
    original_tiles, edge_counts = Tiling.tiles, []

    def tiles_spy(tiling, edges):
        edge_counts.append(edges.count())
        return original_tiles(tiling, edges)

    monkeypatch.setattr(Tiling, "tiles", tiles_spy)
    area = 62 - math.sin(math.pi / 16)
    assert_rows_close_by_key(
        city_plan.area_beyond_setback(spark, str(tmp_path)), [(0, area), (1, area)]
    )
    # Per building: 4 edges, 4 offset edges, 8 chords at the rounded corner and 1 at each of the other 3.
    assert edge_counts == [2 * (4 + 4 + 8 + 3)]


@pytest.mark.parametrize("portion", [1, 50])
def test_union_is_independent_of_chunk_size(spark, planar, monkeypatch, portion):
    monkeypatch.setattr(slabs, "PORTION", portion)
    generator = GeometryGenerator(5, size=12, origin=(-6.0, -6.0))
    wkts = [generator.polygon() for _ in range(12)]
    polygons_df = create_geometry_df(spark, wkts).withColumns(
        {"id": lit(0), "tile": lit(8.0)}
    )
    union_df = overlay.overlay(
        overlay.explode_polygon_edges(polygons_df),
        None,
        ["id"],
        {"area": overlay.union},
    )
    members = [member for wkt in wkts for member in text.read(wkt).members]
    assert_rows_close_by_key(union_df, [(0, planar.union(members).getArea())])


def test_overlay_preserves_keys_with_empty_results(spark):
    wkts = ["POLYGON((1 0,1 2,1 4,1 0))", text.polygon([text.rectangle(0, 0, 2, 2)])]
    polygons_df = create_geometry_df(spark, wkts).selectExpr(
        "if(id = 0, 'wall', NULL) id", "8D tile", "geom"
    )
    intersection_df = overlay.overlay(
        overlay.explode_polygon_edges(polygons_df),
        None,
        ["id"],
        {"a": overlay.intersection},
    )
    assert dict(intersection_df.collect()) == {"wall": 0.0, None: 0.0}
