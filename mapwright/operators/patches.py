"""Subdivide features into *patches* of a few dozen edges, the unit that spatial joins operate on.

This distributes a feature with thousands of vertices across many tasks and limits comparisons to
nearby edges. Lines are split into consecutive chunks. Rings are split into horizontal bands, each
holding every edge in its y range, which is enough for a point-in-polygon test within that band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    explode,
    inline_outer,
    lit,
    reverse,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import chunks, let_all, map_adjacent_pairs
from mapwright.functions.boxes import Box
from mapwright.functions.edges import (
    Edge,
    edges_bounding_box,
    build_edges,
    runs_backwards,
)
from mapwright.functions.names import takes_name
from mapwright.operators.layers import attributes

PATCH_EDGES = 32


def explode_edge_chains(layer: DataFrame) -> DataFrame:
    """Return one row per point, line or ring, with ``is_ring`` and ``edges``."""
    attribute_cols = attributes(layer)
    part = col("part")
    xs, ys = (
        when(col("backwards"), reverse(part[axis])).otherwise(part[axis])
        for axis in ("xs", "ys")
    )
    return (
        layer.select(*attribute_cols, explode(G.straight_parts("geom")).alias("part"))
        .withColumn("backwards", runs_backwards("part"))
        .select(
            *attribute_cols,
            G.is_ring(part).alias("is_ring"),
            build_edges(xs, ys).alias("edges"),
        )
    )


def split_into_patches(chains: DataFrame, margin: float = 0.0) -> DataFrame:
    """Return each patch with its ``edges``, optional ``band``, and ``box`` padded by ``margin``."""
    attribute_cols = chains.drop("is_ring", "edges").columns
    edges, is_ring = col("edges"), col("is_ring")
    bbox = edges_bounding_box(edges)
    single_patch = array(
        _patch_struct(when(is_ring, _band(bbox.ymin, bbox.ymax)), edges)
    )
    # Split each chain before exploding, so the full edge array is not copied to every patch row.
    patches = (
        when(size(edges) <= PATCH_EDGES, single_patch)
        .when(is_ring, _band_patches("edges"))
        .otherwise(_chunk_patches("edges"))
    )
    ymin = coalesce("band.low", bbox.ymin)
    ymax = coalesce("band.high", bbox.ymax)
    return (
        chains.withColumn("patches", patches)
        .select(*attribute_cols, inline_outer("patches"))
        .withColumn("box", Box(bbox.xmin, ymin, bbox.xmax, ymax).grown(margin).struct())
    )


def _patch_struct(band: Column, edges: Column) -> Column:
    return struct(band.alias("band"), edges.alias("edges"))


def _band(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


@takes_name
def _chunk_patches(edges: Column) -> Column:
    return transform(
        chunks(edges, PATCH_EDGES), lambda chunk: _patch_struct(lit(None), chunk)
    )


@takes_name
def _band_patches(edges: Column) -> Column:
    num_bands = ceil(sqrt(size(edges)) / 2)

    def band_boundaries(ymin: Column, ymax: Column) -> Column:
        indices = sequence(lit(0), num_bands - 1)
        return array_append(
            transform(indices, lambda i: ymin + (ymax - ymin) * i / num_bands), ymax
        )

    def build_patch(low: Column, high: Column) -> Column:
        def intersects_band(edge: Column) -> Column:
            edge_box = Edge.of(edge).box()
            return (edge_box.ymin <= high) & (edge_box.ymax >= low)

        return _patch_struct(_band(low, high), F.filter(edges, intersects_band))

    return map_adjacent_pairs(
        let_all([array_min(edges["y1"]), array_max(edges["y1"])], band_boundaries),
        build_patch,
    )


def band_winding(edge: Edge, band_col: str, x: Column, y: Column) -> Column:
    """Return the edge's winding number contribution, counted only in the band containing (x, y)."""
    low = col(band_col)["low"]
    high = col(band_col)["high"]
    return when((low <= y) & (y < high), edge.winding(x, y)).otherwise(0)


def starts_in_patch(edge: Edge, band_col: str) -> Column:
    """Return whether the edge starts within its patch's band; true if the patch has no band."""
    return col(band_col).isNull() | edge.y1.between(
        col(band_col)["low"], col(band_col)["high"]
    )
