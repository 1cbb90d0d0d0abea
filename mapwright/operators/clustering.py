"""Grid-based DBSCAN clustering of points (Gan and Tao, 2015).

Cells are small enough that all points in a cell are neighbours. A dense cell therefore needs no
distance computations, and a single pair within the radius is enough to link two cells. This avoids
enumerating the quadratic number of pairs in a dense region.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
)

from mapwright.functions import geometry as G
from mapwright.functions.boxes import Box
from mapwright.operators.components import connected_components
from mapwright.operators.skew import salted_join
from mapwright.session import checkpoint

# At 2/3 of the radius, a cell's diagonal is within the radius and neighbours are at most 2 cells away.
CELLS_PER_RADIUS = 1.5
NEIGHBOUR_CELLS = 2
# Two blocks with more point pairs than this are subdivided instead of compared by brute force.
MAX_BRUTE_FORCE_PAIRS = 4096
REFINEMENT_FACTOR = 4


def dbscan(points: DataFrame, key: str, radius: float, min_points: int) -> DataFrame:
    """Return each point's ``role`` and ``cluster_id``. ``key`` must be a unique bigint column.

    A 'core' point has at least ``min_points`` within ``radius``, including itself. Connected core
    points form a cluster whose ID is their minimum key. A 'border' point is assigned the minimum
    cluster ID among its core neighbours. All other points are 'noise'.
    """
    coord_cols = ["x", "y"]
    points = checkpoint(
        points.select(key, G.point_x("geom").alias("x"), G.point_y("geom").alias("y"))
    )
    distinct_points = checkpoint(
        points.groupBy(*coord_cols)
        .agg(count("*").alias("weight"), F.min(key).alias("spot"))
        .withColumn("cell", _block(radius, 0))
    )
    non_core_points = checkpoint(
        _find_non_core_points(distinct_points, radius, min_points)
    )
    core_points = checkpoint(distinct_points.join(non_core_points, "spot", "left_anti"))
    cells = core_points.groupBy("cell").agg(F.min("spot").alias("node"))
    clusters = cells.join(
        connected_components(_find_cell_links(core_points, radius)), "node", "left"
    ).select("cell", coalesce("component", "node").alias("cluster_id"))
    core_labels = salted_join(core_points, clusters, ["cell"])
    border_labels = (
        non_core_points.select(*coord_cols, explode("neighbours").alias("spot"))
        .join(core_labels.select("spot", "cluster_id"), "spot")
        .groupBy(*coord_cols)
        .agg(lit("border").alias("role"), F.min("cluster_id").alias("cluster_id"))
    )
    labels = core_labels.select(
        *coord_cols, lit("core").alias("role"), "cluster_id"
    ).union(border_labels)
    return salted_join(points, labels, coord_cols, "left").select(
        key, coalesce("role", lit("noise")).alias("role"), "cluster_id"
    )


def _block(radius: float, level: int) -> Column:
    """Return a point's grid block after ``level`` subdivisions. Level 0 is its cell."""
    column, row = (
        floor(col(axis) * (CELLS_PER_RADIUS / radius) * float(REFINEMENT_FACTOR**level))
        for axis in "xy"
    )
    return struct(column.alias("column"), row.alias("row"))


def _explode_neighbour_cells(
    df: DataFrame, cell_col: str, output_col: str
) -> DataFrame:
    offsets = sequence(lit(-NEIGHBOUR_CELLS), lit(NEIGHBOUR_CELLS))
    column = col(cell_col)["column"] + col("dx")
    row = col(cell_col)["row"] + col("dy")
    return (
        df.withColumn("dx", explode(offsets))
        .withColumn("dy", explode(offsets))
        .withColumn(output_col, struct(column.alias("column"), row.alias("row")))
        .drop("dx", "dy")
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _is_within_radius(radius: float) -> Column:
    dx = col("x") - col("other_x")
    dy = col("y") - col("other_y")
    return dx * dx + dy * dy <= radius * radius


def _find_non_core_points(
    points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Return points with fewer than ``min_points`` within ``radius``, and their ``neighbours``."""
    sparse_cells = (
        points.groupBy("cell")
        .agg(F.sum("weight").alias("n"))
        .filter(col("n") < min_points)
    )
    candidates = _explode_neighbour_cells(
        salted_join(points, sparse_cells, ["cell"]), "cell", "other_cell"
    )
    neighbour_pairs = checkpoint(
        salted_join(_add_other_prefix(points), candidates, ["other_cell"])
        .filter(_is_within_radius(radius))
        .select("spot", "x", "y", "other_spot", "other_weight")
    )
    non_core_ids = (
        neighbour_pairs.groupBy("spot")
        .agg(F.sum("other_weight").alias("n"))
        .filter(col("n") < min_points)
    )
    return (
        salted_join(neighbour_pairs, non_core_ids, ["spot"], "left_semi")
        .groupBy("spot", "x", "y")
        .agg(collect_list("other_spot").alias("neighbours"))
    )


def _summarize_blocks(core_points: DataFrame, radius: float, level: int) -> DataFrame:
    """Return each block's size, bounding box and minimum-ID point (``node``, ``x``, ``y``)."""
    x, y = col("x"), col("y")
    return core_points.groupBy(
        _block(radius, max(level - 1, 0)).alias("parent"),
        _block(radius, level).alias("block"),
    ).agg(
        count("*").cast("double").alias("size"),
        Box(x, y, x, y).enclosing().struct().alias("box"),
        F.min("spot").alias("node"),
        min_by(x, "spot").alias("x"),
        min_by(y, "spot").alias("y"),
    )


def _find_cell_links(core_points: DataFrame, radius: float) -> DataFrame:
    """Return ``source`` and ``target`` nodes for cell pairs that have neighbouring core points."""
    link_cols = ["source", "target"]
    links = []
    level = 0
    cells = _summarize_blocks(core_points, radius, level)
    pairs = (
        _explode_neighbour_cells(cells, "block", "other_block")
        .filter(col("block") < col("other_block"))
        .join(_add_other_prefix(cells), "other_block")
        .withColumns({"source": col("node"), "target": col("other_node")})
    )
    while True:
        pairs = checkpoint(
            pairs.filter(Box.of("box").gap(Box.of("other_box")) <= radius * (1 + 1e-12))
        )
        linked = pairs.filter(_is_within_radius(radius))
        unresolved = pairs.filter(~_is_within_radius(radius))
        is_small = col("size") * col("other_size") <= MAX_BRUTE_FORCE_PAIRS
        block_points = core_points.select(
            "x", "y", _block(radius, level).alias("block")
        )
        brute_force_links = (
            unresolved.filter(is_small)
            .select(*link_cols, "block", "other_block")
            .join(block_points, "block")
            .join(_add_other_prefix(block_points), "other_block")
            .filter(_is_within_radius(radius))
        )
        links += [linked.select(*link_cols), brute_force_links.select(*link_cols)]
        large_pairs = unresolved.filter(~is_small)
        if large_pairs.isEmpty():
            return reduce(DataFrame.union, links).distinct()
        level += 1
        blocks = _summarize_blocks(core_points, radius, level)
        pairs = (
            large_pairs.select(
                *link_cols,
                col("block").alias("parent"),
                col("other_block").alias("other_parent"),
            )
            .join(linked.select(*link_cols), link_cols, "left_anti")
            .join(blocks, "parent")
            .join(_add_other_prefix(blocks), "other_parent")
        )
