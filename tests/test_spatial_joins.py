import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from mapwright.functions import geometry as G
from mapwright.functions.boxes import Box
from mapwright.operators import clustering, spatial_join
from mapwright.operators.grid import box_join
from mapwright.operators.nearest import nearest_join
from tests.support import expected_maps, text
from tests.support.sketches import GeometryGenerator
from tests.support.tables import (
    Record,
    assert_rows_close_by_key,
    assert_rows_equal,
    create_geometry_df,
    find_nearby_pairs,
    count_rows_per_task,
)


def records(planar, wkts):
    return [Record(planar=planar, gid=gid, wkt=wkt) for gid, wkt in enumerate(wkts)]


def make_mixed_geometries(seed):
    generator = GeometryGenerator(seed, size=24, origin=(-12.0, -12.0))
    large_wkts = [
        text.polygon([generator.blob(12, 12, 10, 150), generator.blob(12, 12, 4, 60)]),
        text.line(generator.walk(99, 1)),
    ]
    return large_wkts + [
        generator.choice([generator.point, generator.line, generator.polygon])()
        for _ in range(60)
    ]


@pytest.mark.parametrize("cell_size", [None, 0.01, 1000.0])
def test_box_join_finds_each_pair_once_at_any_cell_size(spark, planar, cell_size):
    wkts = [
        *make_mixed_geometries(1),
        "LINESTRING(-1e12 3,1e12 4)",
        "LINESTRING(-900 -900,5 5)",
    ]
    left_df, right_df = (
        create_geometry_df(spark, wkts, key).select(
            key, "geom.srid", G.bounds("geom").struct().alias("box")
        )
        for key in "ab"
    )
    pairs = find_nearby_pairs(records(planar, wkts), records(planar, wkts))
    assert_rows_equal(
        box_join(left_df, right_df, cell_size=cell_size).select("a", "b"),
        [(a.gid, b.gid) for a, b in pairs],
    )


def test_intersects_and_distance_joins_on_mixed_geometry_types(spark, planar):
    wkt_lists = make_mixed_geometries(2), make_mixed_geometries(3)
    left_df, right_df = (
        create_geometry_df(spark, [*wkts, None, "POINT EMPTY"], key)
        for wkts, key in zip(wkt_lists, "ab")
    )
    pairs = find_nearby_pairs(*(records(planar, wkts) for wkts in wkt_lists), 1.5)
    distances = [(a.gid, b.gid, a.geom.distance(b.geom)) for a, b in pairs]
    assert_rows_equal(
        spatial_join.intersects_join(left_df, right_df),
        [d[:2] for d in distances if d[2] == 0],
    )
    assert_rows_close_by_key(
        spatial_join.distance_join(left_df, right_df, 1.5),
        [d for d in distances if d[2] <= 1.5],
        2,
    )


def test_polygon_inside_hole_does_not_intersect_outer_polygon(spark):
    # The inner polygon's long eastern edge spans all of that polygon's bands.
    inner_ring = [(-(y % 2), y) for y in range(40, -41, -1)] + [(9, -40), (9, 40)]
    hole = GeometryGenerator(0).blob(0, 0, 60, 400)
    inner_df = create_geometry_df(spark, [text.polygon([inner_ring])], "edge")
    outer_df = create_geometry_df(
        spark, [text.polygon([text.rectangle(-99, -99, 99, 99), hole])], "srid"
    )
    assert_rows_equal(spatial_join.intersects_join(inner_df, outer_df), [])
    assert spatial_join.distance_join(outer_df, inner_df, 30.0).first().distance > 0


def test_buffer_join_uses_polygonal_arc_approximation(spark, planar):
    generator = GeometryGenerator(4, size=60)
    radius = 2.0
    shapes = records(
        planar,
        [
            generator.choice([generator.point, generator.line, generator.polygon])()
            for _ in range(25)
        ],
    )
    point_wkts = [
        text.point(x + length * math.cos(angle), y + length * math.sin(angle))
        for shape in shapes
        for x, y in shape.shape.vertices * 12
        for length, angle in [
            (radius * generator.uniform(0.993, 1.001), generator.uniform(0, math.tau))
        ]
    ]
    pairs = find_nearby_pairs(records(planar, point_wkts), shapes, radius)
    covered_pairs = [
        (point.gid, shape.gid)
        for point, shape in pairs
        if shape.buffer_covers(point, radius)
    ]
    assert len(covered_pairs) < sum(
        shape.geom.distance(point.geom) <= radius for point, shape in pairs
    )
    layers = create_geometry_df(spark, point_wkts, "a"), create_geometry_df(
        spark, [shape.wkt for shape in shapes], "b"
    )
    assert_rows_equal(spatial_join.buffer_join(*layers, radius), covered_pairs)


@pytest.mark.parametrize(("outline", "count"), [(True, 6), (False, 4)])
def test_buffer_join_preserves_duplicates_and_optionally_excludes_boundary(
    spark, outline, count
):
    points_df = create_geometry_df(
        spark, ["POINT(1 1)", "POINT(1 1)", "POINT(5 1)", "POINT(5.001 1)"]
    ).drop("id")
    squares_df = create_geometry_df(
        spark, [text.polygon([text.rectangle(0, 0, 2, 2)])] * 2
    ).drop("id")
    assert (
        spatial_join.buffer_join(points_df, squares_df, 3.0, outline=outline).count()
        == count
    )


def test_intersects_join_rejects_mismatched_srids(spark):
    left_df = create_geometry_df(spark, ["POINT(9 50)"], "a", 4326)
    right_df = create_geometry_df(spark, ["POINT(0 0)"], "b", 3068)
    with pytest.raises(ValueError, match="different coordinate systems"):
        spatial_join.intersects_join(left_df, right_df)


def test_nearest_join_with_distant_geometries_ties_and_dense_cluster(spark, planar):
    near_generator = GeometryGenerator(5, size=60)
    far_generator = GeometryGenerator(6, size=200, origin=(-4e6, 1e5))
    cluster_generator = GeometryGenerator(7, size=60, step=2**-9, origin=(-1.0, 30.0))
    shapes = [
        generator.choice([generator.line, generator.polygon])()
        for generator in [near_generator, far_generator] * 12
    ]
    points = [near_generator.point() for _ in range(150)] * 2 + [
        cluster_generator.point() for _ in range(400)
    ]
    result = nearest_join(
        create_geometry_df(spark, shapes, "a"),
        "a",
        create_geometry_df(spark, points, "b"),
        "b",
    )
    assert_rows_close_by_key(
        result, expected_maps.nearest(records(planar, shapes), records(planar, points))
    )


@pytest.mark.parametrize("gap", [0.99, 1.01])
def test_dbscan_merges_dense_clusters_only_within_epsilon(spark, gap):
    rng = np.random.default_rng(8)
    offset = gap / math.sqrt(2)
    line_coords = [
        (t + side * offset, t - side * offset)
        for side, t in product((0, 1), rng.random(500))
    ]
    coords = np.array(
        [*rng.permutation(line_coords), *rng.uniform(-12, 12, (500, 2)) + (15, 0)]
    )
    points_df = create_geometry_df(spark, [text.point(*coord) for coord in coords])
    expected = expected_maps.naive_dbscan(range(len(coords)), coords, 1.0, 5)
    assert len({cluster for _, _, cluster in expected[:1000]}) == (1 if gap < 1 else 2)
    assert_rows_equal(clustering.dbscan(points_df, "id", 1.0, 5), expected)


def test_box_join_distributes_skewed_cell_across_tasks(spark):
    x = when(col("id") % 2 == 0, 0.5).otherwise(col("id") % 64 + 0.5)
    points_df = spark.range(60_000).select(
        "id", lit(0).alias("srid"), Box(x, x, x, x).struct().alias("box")
    )
    low = col("id").cast("double")
    bbox = Box(low, low, low + 0.75, low + 0.75).struct().alias("box")
    squares_df = spark.range(64).select(lit(0).alias("srid"), bbox)
    assert (
        sum(rows_per_task := count_rows_per_task(box_join(points_df, squares_df)))
        == 60_000
    )
    assert max(rows_per_task) < 20_000
