"""Spatial skew tests: many distinct geometries at one location must not alter results or overload a task."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from mapwright.functions import geometry as G
from mapwright.functions.wkt import to_wkt
from mapwright.operators import overlay, spatial_join
from mapwright.operators.grid import box_join
from mapwright.operators.tiling import OPERANDS, ROOMY, Tiling
from mapwright.plans import city_plan, drawings, land_use, routes
from tests.support import globe, text
from tests.support.plans import get_physical_plan
from tests.support.tables import (
    assert_rows_close_by_key,
    assert_rows_equal,
    create_geometry_df,
    count_rows_per_task,
    write_table,
)

X, Y = -310_003.0, 5_400_007.0


def make_rotated_squares(count, side, max_offset):
    rng, squares = random.Random(count), []
    for _ in range(count):
        x, y = (centre + rng.uniform(-max_offset, max_offset) for centre in (X, Y))
        rotation, radius = rng.uniform(0, math.tau), side / math.sqrt(2)
        angles = (rotation + corner * math.pi / 2 for corner in range(4))
        squares.append(
            text.polygon(
                [[(x + radius * math.cos(a), y + radius * math.sin(a)) for a in angles]]
            )
        )
    return squares


def parse_wkt_members(wkts):
    return [member for wkt in wkts for member in text.read(wkt).members]


def write_buildings(data_dir, wkts):
    write_table(
        data_dir,
        "buildings",
        [(gid, 2019, None, None, wkt) for gid, wkt in enumerate(wkts)],
    )


def write_land_use(data_dir, wkts):
    rows = [(gid, "land_use", None, None, "park", wkt) for gid, wkt in enumerate(wkts)]
    write_table(data_dir, "map_features", rows)


def test_setback_with_densely_overlapping_buildings(spark, planar, tmp_path):
    wkts = make_rotated_squares(50, 7, 1) + make_rotated_squares(5, 7, 6)
    write_buildings(tmp_path, wkts)
    buffers = [planar.buffer(parse_wkt_members([wkt]), 0.5) for wkt in wkts]
    expected = []
    for gid, remainder in enumerate(map(planar.read, wkts)):
        for buffer in buffers[:gid] + buffers[gid + 1 :]:
            remainder = planar.difference(remainder, buffer)
        expected.append((gid, remainder.getArea()))
    assert any(area for _, area in expected)
    assert_rows_close_by_key(
        city_plan.area_beyond_setback(spark, str(tmp_path)), expected
    )


def test_dissolve_with_densely_overlapping_parks(spark, planar, tmp_path):
    write_land_use(tmp_path, wkts := make_rotated_squares(200, 113, 20))
    expected = [(0, "park", 200, planar.union(parse_wkt_members(wkts)).getArea())]
    assert_rows_close_by_key(land_use.dissolve_land_use(spark, str(tmp_path)), expected)


def test_coverage_with_densely_overlapping_buildings(spark, planar, tmp_path):
    write_buildings(tmp_path, wkts := make_rotated_squares(200, 21, 4))
    parks = [
        text.polygon([text.rectangle(X, Y, X + side, Y + side)]) for side in (1, 90)
    ]
    write_land_use(tmp_path, parks)
    footprint_union = planar.union(parse_wkt_members(wkts))
    footprints = list(map(planar.read, wkts))
    expected = [
        (
            gid,
            "park",
            park.getArea(),
            sum(map(park.intersects, footprints)),
            covered.getArea(),
        )
        for gid, park in enumerate(map(planar.read, parks))
        for covered in [planar.intersection(park, footprint_union)]
    ]
    assert_rows_close_by_key(land_use.land_use_coverage(spark, str(tmp_path)), expected)


def test_corridor_of_nearly_stationary_route(spark, planar, tmp_path):
    rng = random.Random(1)
    coords = [
        (9 + rng.uniform(-1e-4, 1e-4), 50 + rng.uniform(-1e-4, 1e-4))
        for _ in range(300)
    ]
    write_table(
        tmp_path,
        "route_points",
        [(1, seq, *coord, None) for seq, coord in enumerate(coords)],
    )
    corridor = planar.buffer(
        [("LINESTRING", [[globe.project(*coord) for coord in coords]])], 200
    )
    result = routes.route_corridors(spark, str(tmp_path))
    assert_rows_close_by_key(result, [(1, corridor.getArea())], tolerance=0.01)


def test_buffer_of_dense_multipoint_with_outlier(spark, planar, tmp_path):
    rng = random.Random(2)
    coords = [(rng.uniform(0, 40), rng.uniform(0, 40)) for _ in range(600)] + [
        (1e5, 1e5)
    ]
    multipoint = text.Shape("MULTIPOINT", [("POINT", [[coord]]) for coord in coords])
    write_table(tmp_path, "shapes", [(1, 1, None, text.write(multipoint))])
    [row] = drawings.buffer_layer(spark, str(tmp_path)).collect()
    expected = planar.buffer(multipoint.members, 5)
    assert row.area == pytest.approx(expected.getArea(), abs=1e-6)
    assert planar.read(row.wkt).isValid()
    assert planar.symmetric_difference(planar.read(row.wkt), expected).getArea() < 1e-5


def test_union_of_near_duplicate_polygons(spark, planar):
    rng = random.Random(3)
    vertices = [(0, 0), (20, 3), (20, 11), (17, 23), (4, 23), (-3, 14)]
    rings = (
        [
            (X + x + rng.uniform(-0.01, 0.01), Y + y + rng.uniform(-0.01, 0.01))
            for x, y in vertices
        ]
        for _ in range(200)
    )
    wkts = [text.polygon([ring]) for ring in rings]
    edges_df = overlay.explode_polygon_edges(
        create_geometry_df(spark, wkts).selectExpr("0 AS id", "64D AS tile", "geom")
    )
    union_df = overlay.overlay(
        edges_df, None, ["id"], {"area": overlay.union}, overlay.union
    )
    area, wkt = (
        overlay.with_polygon_geometry(union_df).select("area", to_wkt("geom")).first()
    )
    expected = planar.union(parse_wkt_members(wkts))
    assert area == pytest.approx(expected.getArea(), abs=1e-6)
    assert planar.symmetric_difference(planar.read(wkt), expected).getArea() < 1e-5


def test_tiling_dense_overlap_keeps_only_small_boundary_tiles(spark):
    edges_df = overlay.explode_polygon_edges(
        create_geometry_df(spark, make_rotated_squares(2000, 113, 20))
    )
    edges_df = edges_df.selectExpr("*", "256D AS tile", "1 AS first", "0 AS second")
    _, (tiles_df, _) = Tiling([], OPERANDS, lambda first, _: first.varies()).tiles(
        edges_df
    )
    max_segments, total_segments = tiles_df.agg(
        F.max(size("pieces")), F.sum(size("pieces"))
    ).first()
    assert max_segments <= ROOMY and total_segments < 4 * 8000
    assert (
        len(rows_per_task := count_rows_per_task(tiles_df)) == 8
        and max(rows_per_task) < sum(rows_per_task) / 5
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**7, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_box_join_balances_high_fanout_cell_across_tasks(spark, limit, join):
    left_df, right_df = (
        create_geometry_df(spark, make_rotated_squares(2000, 500, 150), key).select(
            key, "geom.srid", G.bounds("geom").struct().alias("box")
        )
        for key in "ab"
    )
    pairs_df = box_join(left_df, right_df, cell_size=2.0**20, broadcast_bytes=limit)
    assert f"{join} [_column" in get_physical_plan(pairs_df)
    rows_per_task = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == 2000**2
        and len(rows_per_task) == 8
        and max(rows_per_task) < sum(rows_per_task) / 4
    )


def test_count_in_buffers_does_not_shuffle_pairs(spark):
    shapes_df = create_geometry_df(
        spark, make_rotated_squares(2000, 700, 150)
    ).selectExpr("1L AS copies", "geom")
    points_df = create_geometry_df(
        spark, [text.point(X + n % 50, Y + n // 50) for n in range(2000)]
    )
    counts_df = spatial_join.count_in_buffers(points_df, shapes_df, 500.0)
    assert_rows_equal(counts_df, [(2000**2,)])
    assert (
        0
        < max(get_shuffle_row_counts(counts_df._jdf.queryExecution().executedPlan()))
        <= 8 * 2000
    )


def get_shuffle_row_counts(node):
    """Yield the number of rows written by each shuffle in an executed plan."""
    name, children = node.nodeName(), node.children()
    if name == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        yield from get_shuffle_row_counts(
            node.plan() if name.endswith("QueryStage") else node.executedPlan()
        )
    for index in range(children.size()):
        yield from get_shuffle_row_counts(children.apply(index))
