"""Operations on paths stored as one row per waypoint, ordered by an integer column.

The data may be skewed, with one path holding a large share of all rows. Each step therefore
processes blocks of consecutive order values first, then combines one or two rows per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    floor,
    inline,
    lag,
    lead,
    size,
    sort_array,
    struct,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.edges import Edge

BLOCK_SIZE = 4096


def block_index(order_col: str, block_size: int = BLOCK_SIZE) -> Column:
    return floor(col(order_col) / block_size)


def _point_vertex() -> Column:
    return G.vertex(G.point_x("geom"), G.point_y("geom"))


def points_to_lines(
    points: DataFrame, key: str, order_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each key's ``n_points`` and the line through them as ``geom`` (null for one point)."""

    def collect_sorted(sort_col: str, value: Column) -> Column:
        return sort_array(collect_list(struct(sort_col, value.alias("value"))))["value"]

    return (
        points.groupBy(
            key, "geom.srid", block_index(order_col, block_size).alias("block")
        )
        .agg(collect_sorted(order_col, _point_vertex()).alias("path"))
        .groupBy(key, "srid")
        .agg(flatten(collect_sorted("block", col("path"))).alias("path"))
        .select(
            key,
            size("path").cast("long").alias("n_points"),
            G.make_line("path", col("srid")).alias("geom"),
        )
    )


def with_next_value(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the next row's value as ``following``; the ``is_last`` row wraps around to the first."""
    block = block_index(order_col, block_size)
    block_window = Window.partitionBy(key, block).orderBy(order_col)
    is_inner = (
        lag(order_col).over(block_window).isNotNull()
        & lead(order_col).over(block_window).isNotNull()
    )
    # The first and last rows of a key's blocks share one partition; inner rows stay in their block.
    boundary_window = Window.partitionBy(key, "_inner_block").orderBy(order_col)
    next_value = coalesce("following", lead(value_col).over(boundary_window))
    return (
        df.withColumns(
            {
                "following": lead(value_col).over(block_window),
                "_inner_block": when(is_inner, block),
            }
        )
        .withColumns(
            {
                "following": coalesce(
                    next_value, first(value_col).over(boundary_window)
                ),
                "is_last": next_value.isNull(),
            }
        )
        .drop("_inner_block")
    )


def build_path_rims(
    points: DataFrame, key: str, order_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per rim on both sides of each path; see ``buffers`` for the rim definition."""
    vertices = points.select(key, order_col, "geom.srid", _point_vertex().alias("spot"))
    vertex = col("spot")
    following = col("following")
    edges = (
        with_next_value(vertices, key, order_col, "spot", block_size)
        .filter(~col("is_last") & (vertex != following))
        .select(
            key,
            order_col,
            "srid",
            Edge.between(vertex, following).struct().alias("edge"),
        )
    )

    def make_rim(start: Column, end: Column, next_vertex: Column) -> Column:
        edge = Edge.between(start, end)
        return struct(
            *edge.named(), next_vertex["x"].alias("x3"), next_vertex["y"].alias("y3")
        )

    # The last edge connects to the first only on a closed path. Rims reverse at an open end.
    edge = Edge.of("edge")
    next_edge = Edge.of(following)
    is_connected = edge.end() == next_edge.start()
    forward = make_rim(
        edge.start(),
        edge.end(),
        when(is_connected, next_edge.end()).otherwise(edge.start()),
    )
    backward = make_rim(
        next_edge.end(),
        next_edge.start(),
        when(is_connected, edge.start()).otherwise(next_edge.end()),
    )
    line_rims = with_next_value(edges, key, order_col, "edge", block_size).select(
        key, "srid", inline(array(forward, backward))
    )
    point_rims = (
        vertices.groupBy(key, "srid")
        .agg(F.min(vertex).alias("spot"), F.max(vertex).alias("other"))
        .filter(vertex == col("other"))
        .select(key, "srid", inline(array(make_rim(vertex, vertex, vertex))))
    )
    return line_rims.unionByName(point_rims)
