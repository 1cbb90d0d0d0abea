"""Nearest-neighbour join from shapes to points, with no distance limit.

A fixed search radius would either miss remote shapes or pair them with every point. Instead, both
sides are aggregated into progressively finer grids, and each shape cell keeps only the point cells
that could still contain a nearest point for one of its shapes (a dual-tree search; Gray and Moore,
2001). Where points are much denser than shapes, the search continues per shape in the finer grids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    expr,
    floor,
    inline,
    lit,
    min_by,
    posexplode,
    shiftleft,
    struct,
)

from mapwright.functions import geometry as G
from mapwright.functions.boxes import Box
from mapwright.functions.numbers import EPSILON
from mapwright.operators.copies import with_canonical_key
from mapwright.operators.pairwise import outline_edges, compute_point_distances
from mapwright.operators.skew import salted_join
from mapwright.session import checkpoint, run_concurrently

# Each level subdivides a parent cell into 2**3 by 2**3 cells. A cell ID packs the column into the
# upper 32 bits and the row into the lower 32 bits.
LEVEL_BITS, FINEST_LEVEL = 3, 10
# The dual-tree search runs until cells average ROWS_PER_CELL rows. The per-shape search then
# continues until no cell has more than MOST_POINTS_PER_CELL points.
ROWS_PER_CELL, MOST_POINTS_PER_CELL = 16, 64


def nearest_join(
    shapes_df: DataFrame, shape_key: str, points_df: DataFrame, point_key: str
) -> DataFrame:
    """Return the key of each shape's nearest point and the ``distance`` to it.

    Points within ``EPSILON`` of the minimum distance are tied, and the lowest key is chosen. Both
    values are null if there are no points. Keys must be unique and geometries usable.
    """
    x, y = col("x"), col("y")
    unique_points_df = (
        points_df.groupBy(G.point_x("geom").alias("x"), G.point_y("geom").alias("y"))
        .agg(F.min(point_key).alias("point"))
        .withColumn("box", Box(x, y, x, y).struct())
    )
    keyed_shapes_df, unique_points_df = run_concurrently(
        shapes_df.sparkSession,
        lambda: checkpoint(
            with_canonical_key(
                checkpoint(shapes_df.select(shape_key, "geom")), shape_key
            )
        ),
        lambda: checkpoint(unique_points_df),
    )
    unique_shapes_df = keyed_shapes_df.filter(col(shape_key) == col("original")).select(
        "original",
        G.bounds("geom").struct().alias("box"),
        outline_edges("geom").alias("outline"),
    )
    nearest_df = _find_nearest_points(checkpoint(unique_shapes_df), unique_points_df)
    joined_df = salted_join(
        keyed_shapes_df.select(shape_key, "original"), nearest_df, ["original"], "left"
    )
    return joined_df.select(shape_key, col("point").alias(point_key), "distance")


def _find_nearest_points(shapes_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Return the nearest ``point`` and its ``distance`` for each ``original`` shape key."""
    spark = shapes_df.sparkSession
    shapes_df, points_df = _with_finest_cell(shapes_df, points_df)
    dual_tree_depth, max_depth = _compute_search_levels(shapes_df, points_df)
    shape_cells_df, point_cells_df = run_concurrently(
        spark,
        lambda: _build_grid_pyramid(shapes_df, dual_tree_depth),
        lambda: _build_grid_pyramid(points_df, max_depth),
    )

    def get_point_cells(level: int) -> DataFrame:
        """Return the point cells at ``level``, or the individual points beyond the deepest level."""
        if level <= max_depth:
            return point_cells_df.filter(col("level") == level).drop("level")
        return points_df.select(
            _cell_at(max_depth).alias("parent"),
            col("point").alias("cell"),
            "box",
            "x",
            "y",
        )

    candidates_df = spark.range(1).selectExpr("id AS shape_cell", "id AS cell")
    for level in range(1, dual_tree_depth + 1):
        parents_df = candidates_df.selectExpr(
            "shape_cell AS shape_parent", "cell AS parent"
        )
        shape_children_df = shape_cells_df.filter(col("level") == level).selectExpr(
            "parent AS shape_parent", "cell AS shape_cell", "box AS shape_box"
        )
        candidates_df = _prune_candidates(
            parents_df.join(get_point_cells(level), "parent").join(
                shape_children_df, "shape_parent"
            )
        )
    parents_df = candidates_df.selectExpr("shape_cell", "shape_box", "cell AS parent")
    candidates_df = _prune_candidates(
        parents_df.join(get_point_cells(dual_tree_depth + 1), "parent")
    )

    outlines_df = shapes_df.select(
        "original", "outline", _cell_at(dual_tree_depth).alias("shape_cell")
    )
    nearest_df = _nearest_by_distance(
        salted_join(outlines_df, candidates_df, ["shape_cell"])
    )
    for level in range(dual_tree_depth + 2, max_depth + 2):
        parents_df = checkpoint(
            nearest_df.selectExpr("original", "cell AS parent").join(
                outlines_df, "original"
            )
        )
        nearest_df = _nearest_by_distance(
            salted_join(parents_df, get_point_cells(level), ["parent"])
        )
    return nearest_df.groupBy("original").agg(
        F.min("cell").alias("point"), F.min("distance").alias("distance")
    )


def _with_finest_cell(
    shapes_df: DataFrame, points_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the finest-level cell ID of each box's minimum corner; the root cell spans both inputs."""
    box = Box.of("box")
    extent = (
        shapes_df.select("box")
        .union(points_df.select("box"))
        .agg(*box.enclosing())
        .first()
    )
    xmin, ymin, xmax, ymax = (bound or 0.0 for bound in extent)
    scale = 2 ** (LEVEL_BITS * FINEST_LEVEL) / (
        1.001 * max(xmax - xmin, ymax - ymin) or 1.0
    )
    column = floor((box.xmin - xmin) * scale)
    row = floor((box.ymin - ymin) * scale)
    cell_id = shiftleft(column, 32) + row
    return shapes_df.withColumn("finest_cell", cell_id), points_df.withColumn(
        "finest_cell", cell_id
    )


def _cell_at(level: int) -> Column:
    shift = LEVEL_BITS * (FINEST_LEVEL - level)
    return expr(
        f"(finest_cell >> {32 + shift} << 32) + ((finest_cell & {2**32 - 1}) >> {shift})"
    )


def _compute_search_levels(
    shapes_df: DataFrame, points_df: DataFrame
) -> tuple[int, int]:
    """Return the depth of the dual-tree search and the maximum search depth."""
    levels = range(FINEST_LEVEL + 1)
    cell_counts = dict(
        shapes_df.select("finest_cell")
        .union(points_df.select("finest_cell"))
        .select(posexplode(array(*map(_cell_at, levels))).alias("level", "cell"))
        .groupBy("level")
        .agg(approx_count_distinct("cell", 0.2))
        .collect()
    )
    approx_rows = cell_counts.get(FINEST_LEVEL, 0)
    dual_tree_depth = max_depth = next(
        n for n in levels[1:] if cell_counts.get(n, 0) * ROWS_PER_CELL >= approx_rows
    )
    while max_depth < FINEST_LEVEL:
        point_counts_df = points_df.groupBy(_cell_at(max_depth)).count()
        if point_counts_df.filter(col("count") > MOST_POINTS_PER_CELL).isEmpty():
            break
        max_depth += 1
    return dual_tree_depth, max_depth


def _build_grid_pyramid(df: DataFrame, depth: int) -> DataFrame:
    """Return each level's non-empty cells, with their rows' bounding ``box`` and one row's x and y."""
    box = Box.of("box")
    level_structs = (
        struct(
            lit(n).alias("level"),
            _cell_at(n - 1).alias("parent"),
            _cell_at(n).alias("cell"),
        )
        for n in range(1, depth + 1)
    )
    return checkpoint(
        df.select("box", inline(array(*level_structs)))
        .groupBy("level", "parent", "cell")
        .agg(
            box.enclosing().struct().alias("box"),
            F.min(box.xmin).alias("x"),
            min_by(box.ymin, box.xmin).alias("y"),
        )
    )


def _prune_candidates(pairs_df: DataFrame) -> DataFrame:
    """Drop a point cell if some point (x, y) is closer than its ``box`` to all of ``shape_box``."""
    shape_box = Box.of("shape_box")
    upper_bound = F.min(shape_box.farthest(col("x"), col("y"))).over(
        Window.partitionBy("shape_cell")
    )
    return pairs_df.withColumn("assured", upper_bound).filter(
        shape_box.gap(Box.of("box")) <= col("assured") + 2 * EPSILON
    )


def _nearest_by_distance(pairs_df: DataFrame) -> DataFrame:
    """Prune point cells per shape, using the exact ``distance`` to each cell's point (x, y)."""
    x = col("x")
    y = col("y")
    distance = col("distance")
    with_radius_df = pairs_df.withColumn("spread", Box.of("box").farthest(x, y))
    return (
        compute_point_distances(
            with_radius_df, ["original", "cell", "spread"], col("outline"), x, y
        )
        .withColumn("least", F.min(distance).over(Window.partitionBy("original")))
        .filter(distance - col("spread") <= col("least") + EPSILON)
    )
