import math

import pytest
from pyspark.sql.functions import lit

from mapwright.functions.wkt import to_wkt
from mapwright.operators import overlay, tiling
from mapwright.operators.validity import find_invalid_polygons
from tests.support import text
from tests.support.sketches import GeometryGenerator
from tests.support.tables import (
    assert_rows_close_by_key,
    assert_rows_equal,
    create_geometry_df,
    tuples,
)

# A step of 0.1 is not exact in binary, so rounding error makes collinear edges differ slightly.
LATTICES = {
    "exact": {"step": 1.0, "origin": (-4.0, -4.0)},
    "far and rounded": {"step": 0.1, "origin": (-310_000.3, 5_400_000.7)},
}


def collect_polygon_wkt(result):
    return tuples(
        overlay.with_polygon_geometry(result).withColumn("geom", to_wkt("geom"))
    )


@pytest.fixture(params=["usual tiles", "tiles split early"])
def splitting(request, monkeypatch):
    if request.param == "tiles split early":
        for name, value in {"CROWDED": 6, "ROOMY": 4, "MOST_SPLITS": 2}.items():
            monkeypatch.setattr(tiling, name, value)


@pytest.mark.parametrize("lattice", LATTICES)
def test_overlay_of_touching_and_overlapping_polygons(
    spark, planar, lattice, splitting
):
    generator = GeometryGenerator(1, size=3, **LATTICES[lattice])
    wkts_a, wkts_b = ([generator.polygon() for _ in range(250)] for _ in "ab")
    pairs_df = (
        create_geometry_df(spark, wkts_a)
        .toDF("id", "a")
        .join(create_geometry_df(spark, wkts_b).toDF("id", "b"), "id")
    )
    operations = {
        "both": overlay.intersection,
        "first": overlay.difference,
        "either": overlay.union,
    }
    result = overlay.overlay_pairs(
        pairs_df, ["id"], "a", "b", operations, overlay.symmetric_difference
    )
    rows = collect_polygon_wkt(result)
    assert len(rows) == len(wkts_a)
    for key, *areas, wkt in rows:
        a = planar.read(wkts_a[key])
        b = planar.read(wkts_b[key])
        region = planar.read(wkt)
        overlap_area = planar.intersection(a, b).getArea()
        area_a = a.getArea()
        area_b = b.getArea()
        assert areas == pytest.approx(
            [overlap_area, area_a - overlap_area, area_a + area_b - overlap_area],
            abs=1e-7,
        )
        assert region.getArea() == pytest.approx(
            area_a + area_b - 2 * overlap_area, abs=1e-7
        )
        assert region.isValid()


@pytest.mark.parametrize("tile", [0.25, 4.0, 1e6])
def test_union_is_independent_of_tile_size(spark, planar, tile):
    generator = GeometryGenerator(2, size=24, origin=(-12.0, -12.0))
    wkts = [generator.polygon() for _ in range(60)]
    edges_df = overlay.explode_polygon_edges(
        create_geometry_df(spark, wkts).withColumns({"id": lit(0), "tile": lit(tile)})
    )
    [(_, area, wkt)] = collect_polygon_wkt(
        overlay.overlay(edges_df, None, ["id"], {"area": overlay.union}, overlay.union)
    )
    expected = planar.union(
        [member for input_wkt in wkts for member in text.read(input_wkt).members]
    )
    assert area == pytest.approx(expected.getArea(), abs=1e-6)
    assert planar.read(wkt).isValid()
    assert planar.symmetric_difference(planar.read(wkt), expected).getArea() < 1e-6


def test_pruning_near_duplicate_edges_preserves_union_across_tile_boundaries(
    spark, planar, monkeypatch
):
    for name, value in {"CROWDED": 1, "ROOMY": 1, "MOST_SPLITS": 1}.items():
        monkeypatch.setattr(tiling, name, value)
    offsets = [(0, 0), (0, 0), (0.125, 0), (0, -0.125), (0.0625, 0.25), (-0.01, 0.03)]
    wkts = [
        GeometryGenerator(seed, size=3, origin=offset).polygon()
        for seed in range(60)
        for offset in offsets
    ]
    polygons_df = create_geometry_df(spark, wkts).selectExpr(
        "id div 6 AS id", "1D AS tile", "geom"
    )
    result = overlay.overlay(
        overlay.explode_polygon_edges(polygons_df),
        None,
        ["id"],
        {"area": overlay.union},
        overlay.union,
    )
    assert len(rows := collect_polygon_wkt(result)) == 60
    for key, area, wkt in rows:
        members = [
            member
            for input_wkt in wkts[6 * key :][:6]
            for member in text.read(input_wkt).members
        ]
        expected = pytest.approx(planar.union(members).getArea(), abs=1e-7)
        assert (area, planar.read(wkt).getArea()) == (expected, expected)
        assert planar.read(wkt).isValid()


@pytest.mark.parametrize(
    ("lattice", "radius"), [("exact", 1.0), ("far and rounded", 0.05)]
)
def test_narrow_buffers_preserve_holes_and_are_valid(spark, planar, lattice, radius):
    generator = GeometryGenerator(3, **LATTICES[lattice])
    wkts = [generator.anything() for _ in range(120)]
    rows = collect_polygon_wkt(
        overlay.buffer(create_geometry_df(spark, wkts), ["id"], radius, outline=True)
    )
    assert len(rows) == len(wkts)
    for key, area, wkt in rows:
        expected = planar.buffer(text.read(wkts[key]).members, radius).getArea()
        assert (area, planar.read(wkt).getArea()) == pytest.approx(
            (expected, expected), abs=1e-6
        )
        assert planar.read(wkt).isValid()


def test_buffer_areas_match_closed_form_values(spark):
    areas = {
        "POINT(3 4)": 400 * math.sin(math.pi / 16),
        "LINESTRING(0 0,3 4,0 0)": 50 + 400 * math.sin(math.pi / 16),
        "POLYGON((0 0,0 2,3 2,3 0,0 0))": 6 + 50 + 400 * math.sin(math.pi / 16),
        "LINESTRING(0 0,0 20,20 20,20 0,0 0)": 400
        - 100
        + 400
        + 400 * math.sin(math.pi / 16),
    }
    assert_rows_close_by_key(
        overlay.buffer(create_geometry_df(spark, list(areas)), ["id"], 5.0),
        enumerate(areas.values()),
    )


def test_buffer_fills_circular_holes_smaller_than_its_radius(spark, planar):
    def make_circle(radius, num_vertices):
        angles = (math.tau * (i + 0.3) / num_vertices for i in range(num_vertices))
        return [
            (radius * math.cos(angle), radius * math.sin(angle)) for angle in angles
        ]

    rings = [
        make_circle(radius, num_vertices)
        for radius in (3, 4.5, 4.99, 5.05, 7)
        for num_vertices in (5, 8, 40)
    ]
    wkts = [text.polygon([make_circle(9, 12), ring]) for ring in rings]
    wkts += [text.line(ring + ring[:1]) for ring in rings]
    areas = (planar.buffer(text.read(wkt).members, 5).getArea() for wkt in wkts)
    assert_rows_close_by_key(
        overlay.buffer(create_geometry_df(spark, wkts), ["id"], 5.0), enumerate(areas)
    )


def test_buffer_requires_positive_radius(spark):
    with pytest.raises(ValueError, match="positive radius"):
        overlay.buffer(create_geometry_df(spark, ["POINT(0 0)"]), ["id"], 0.0)


def test_find_invalid_polygons_reports_each_reason(spark):
    square = text.rectangle(0, 0, 8, 8)
    diamond = [(4, 0), (8, 4), (4, 8), (0, 4)]
    left_hole = [(0, 4), (4, 4), (2, 5)]
    right_hole = [(4, 4), (8, 4), (6, 5)]
    cases = {
        text.polygon([[(1, 1)] * 3]): "a ring has no area",
        text.polygon(
            [[(0, 0), (2, 2), (2, 0), (0, 2)]]
        ): "a ring crosses or touches itself",
        text.polygon([[(0, 0), (1, 1), (2, 2)]]): "a ring crosses or touches itself",
        text.polygon(
            [square], [text.rectangle(8, 0, 9, 1)]
        ): "rings cross or share a stretch",
        text.polygon([diamond, text.rectangle(0, 0, 1, 1)]): "a hole is misplaced",
        text.polygon([square, left_hole, right_hole]): "holes cut the inside apart",
        text.polygon([square], [diamond]): "members overlap",
        text.polygon([square, left_hole]): None,
        text.polygon([text.rectangle(-1, -1, 9, 9), square], [diamond]): None,
    }
    expected = [(key, reason) for key, reason in enumerate(cases.values()) if reason]
    assert_rows_equal(
        find_invalid_polygons(create_geometry_df(spark, list(cases)), ["id"]), expected
    )


def test_validity_of_random_polygons_matches_reference(spark, planar):
    generator = GeometryGenerator(4, size=6)
    wkts = [generator.tangle() for _ in range(3000)]
    expected = [
        (key,) for key, wkt in enumerate(wkts) if not planar.read(wkt).isValid()
    ]
    assert_rows_equal(
        find_invalid_polygons(create_geometry_df(spark, wkts), ["id"]).select("id"),
        expected,
    )
