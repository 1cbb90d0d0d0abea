"""Split layers into square grid tiles so that each region can be processed independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    inline_outer,
    lit,
    sequence,
    sort_array,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions import measures
from mapwright.functions.boxes import Box
from mapwright.functions.edges import Edge, line_edges
from mapwright.functions.numbers import EPSILON
from mapwright.operators import overlay
from mapwright.operators.layers import with_columns_once
from mapwright.operators.tiling import split_at_tile_borders
from mapwright.session import checkpoint, get_parallelism

TILE_KEY = ["tile_x", "tile_y"]


def split_into_tiles(layer: DataFrame, keys: Sequence[str], side: float) -> DataFrame:
    """Clip features to tiles (``tile_x``, ``tile_y``), returning each piece's ``geom`` and ``size``.

    Features must be usable points, lines or polygons, identified by non-null ``keys``. A border
    belongs to the tile east or north of it. The size is an area, a length or 1 for a point. A
    feature's pieces sum to its total size, except that pieces smaller than ``EPSILON`` are dropped.
    Most features lie within one tile and pass through unchanged.
    """
    tile_range = Box(
        *(floor(ordinate / side) for ordinate in G.bounds("geom"))
    ).struct()
    features_df = checkpoint(
        with_columns_once(layer.select(*keys, "geom"), reach=tile_range)
    )
    tiles = Box.of("reach")
    geom_type = col("geom.type")
    is_single_tile = (tiles.xmin == tiles.xmax) & (tiles.ymin == tiles.ymax)
    size = (
        when(geom_type.isin(*G.POLYGON_TYPES), measures.area("geom"))
        .when(geom_type.isin(*G.LINE_TYPES), measures.length("geom"))
        .otherwise(1.0)
    )
    single_tile_df = features_df.filter(is_single_tile).select(
        *keys, tiles.xmin, tiles.ymin, size, "geom"
    )
    multi_tile_df = features_df.filter(~is_single_tile).drop("reach")
    return (
        single_tile_df.toDF(*keys, *TILE_KEY, "size", "geom")
        .unionByName(
            _clip_lines_to_tiles(
                multi_tile_df.filter(geom_type.isin(*G.LINE_TYPES)), keys, side
            )
        )
        .unionByName(
            _clip_polygons_to_tiles(
                multi_tile_df.filter(geom_type.isin(*G.POLYGON_TYPES)), keys, side
            )
        )
        .filter(col("size") >= EPSILON)
    )


def _clip_lines_to_tiles(
    lines_df: DataFrame, keys: Sequence[str], side: float
) -> DataFrame:
    """Clip line segments to tiles and collect them into one multi-line per feature and tile."""
    segment = Edge.columns()
    segments_df = lines_df.select(*keys, "geom.srid", inline_outer(line_edges("geom")))
    line_part = G.make_part(
        G.LINE, array(segment.x1, segment.x2), array(segment.y1, segment.y2)
    )
    return (
        split_at_tile_borders(segments_df, side)
        .filter(~segment.is_point())
        .groupBy(
            *keys, "srid", col("column").alias("tile_x"), col("row").alias("tile_y")
        )
        .agg(
            F.sum(segment.length()).alias("size"),
            collect_list(line_part).alias("parts"),
        )
        .withColumn("parts", sort_array("parts"))
        .select(
            *keys, *TILE_KEY, "size", G.from_parts("parts", col("srid")).alias("geom")
        )
    )


def _clip_polygons_to_tiles(
    polygons_df: DataFrame, keys: Sequence[str], side: float
) -> DataFrame:
    """Intersect each polygon with every tile between its lowest and highest edges.

    The overlay counts edges from below, so a tile only needs the edges in or below it, plus those
    just to its left, which fall in the same first column of the overlay's own grid.
    """
    feature_keys = [*keys, "srid"]
    edge_box = Edge.columns().box()
    overlay_tile_size = side / 4
    edges_df = checkpoint(
        overlay.explode_polygon_edges(polygons_df.select(*keys, "geom.srid", "geom"))
    )
    column_ranges_df = checkpoint(
        split_at_tile_borders(edges_df, side)
        .groupBy(*feature_keys, col("column").alias("tile_x"))
        .agg(F.min("row").alias("bottom"), F.max("row").alias("top"))
    )
    x, y = col("tile_x"), col("tile_y")
    west = x * side
    south = y * side
    east = (x + 1) * side
    north = (y + 1) * side
    corners = [(west, south), (east, south), (east, north), (west, north)]
    tile_edges = (
        Edge(*start, *end).struct()
        for start, end in zip(corners, corners[1:] + corners)
    )
    tiles_df = column_ranges_df.withColumn("tile_y", explode(sequence("bottom", "top")))
    tiles_df = tiles_df.select("*", inline(array(*tile_edges)))

    nearby_tile_xs = sequence(
        floor(edge_box.xmin / side) - 1,
        floor((edge_box.xmax + 2 * overlay_tile_size) / side),
    )
    min_tile_y = greatest(ceil(edge_box.ymin / side) - 1, "bottom")
    tiled_edges_df = (
        edges_df.withColumn("tile_x", explode(nearby_tile_xs))
        .filter(edge_box.xmin <= east)
        .repartition(get_parallelism(polygons_df.sparkSession), *feature_keys, "tile_x")
        .join(column_ranges_df, [*feature_keys, "tile_x"])
        .filter(min_tile_y <= col("top"))
        .withColumn("tile_y", explode(sequence(min_tile_y, "top")))
    )
    operands = (
        df.withColumn("tile", lit(overlay_tile_size))
        for df in (tiles_df, tiled_edges_df)
    )
    clipped_df = overlay.overlay(
        *operands,
        [*feature_keys, *TILE_KEY],
        {"size": overlay.intersection},
        overlay.intersection,
    )
    return overlay.with_polygon_geometry(clipped_df, col("srid")).drop("srid")
