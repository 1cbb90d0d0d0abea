"""Polygon overlay as a relational job: union, difference, intersection and dissolved buffers.

1. Edges are partitioned into tiles of a few edges each (see ``tiling``), so both large regions and
   heavily overlapping inputs are distributed across many tasks.
2. Within a tile, every vertex and intersection starts a vertical slab in which no two edges cross.
3. Each slab's edges are sorted by y to compute each operand's winding number above them (see
   ``slabs``). An edge is on the result's boundary where the rule's value changes across it.
4. Areas are sums over those boundary segments. Rings are only assembled if an outline is requested.

Coincident or nearly coincident edges enclose no area regardless of their sort order, so shared
boundaries and duplicate geometries need no special handling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    inline,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from mapwright.functions import geometry as G
from mapwright.functions.boxes import Box
from mapwright.functions.edges import Edge, build_edges, runs_backwards
from mapwright.functions.numbers import denoised
from mapwright.operators import buffers
from mapwright.operators.layers import attributes, with_columns_once
from mapwright.operators.rings import trace_polygon_parts
from mapwright.operators.slabs import split_into_ordered_segments
from mapwright.operators.tiling import (
    OPERANDS,
    WindingBounds,
    Tiling,
    next_power_of_two,
    reverse_edge_if,
)

# Maps (inside the first operand, inside the second operand) to whether a point is in the result.
OverlayRule = Callable[[Column, Column], Column]

# The cost of a tile is quadratic in its edge count; smaller tiles than this only add edge splits.
EDGES_PER_TILE = 4


def union(first: Column, second: Column) -> Column:
    return first | second


def intersection(first: Column, second: Column) -> Column:
    return first & second


def difference(first: Column, second: Column) -> Column:
    return first & ~second


def reverse_difference(first: Column, second: Column) -> Column:
    return second & ~first


def symmetric_difference(first: Column, second: Column) -> Column:
    return first != second


def estimate_tile_size(extent: Column, edge_count: Column) -> Column:
    """Estimate the tile size for ``edge_count`` edges spread over a square of side ``extent``."""
    return try_divide(extent, sqrt(edge_count / EDGES_PER_TILE))


def explode_polygon_edges(layer: DataFrame) -> DataFrame:
    """Return one row per ring edge, oriented so that the polygon interior is on its left."""
    attribute_cols = attributes(layer)
    part = col("part")
    edge = Edge.columns()
    rings = layer.select(
        *attribute_cols, explode(G.parts_of("geom", G.SHELL, G.HOLE)).alias("part")
    )
    return (
        rings.withColumn("backwards", runs_backwards("part"))
        .select(
            *attribute_cols, "backwards", inline(build_edges(part["xs"], part["ys"]))
        )
        .select(*attribute_cols, *reverse_edge_if(col("backwards"), edge).named())
    )


def overlay(
    first: DataFrame,
    second: DataFrame | None,
    keys: Sequence[str],
    area_rules: Mapping[str, OverlayRule],
    outline: OverlayRule | None = None,
) -> DataFrame:
    """Overlay two operands per key; each is any number of possibly overlapping polygons or buffers.

    The operands are rows from ``explode_polygon_edges`` or ``buffers.buffer_edges`` with ``keys``
    and a ``tile`` size. The size must be constant within a key and only affects performance. The
    result has one row per key, with an area for each of ``area_rules`` and the ``parts`` of
    ``outline``.
    """
    edges = first.withColumn("is_first", lit(True))
    if second is not None:
        edges = edges.unionByName(second.withColumn("is_first", lit(False)))
    return _overlay_edges(edges, keys, area_rules, outline)


def overlay_pairs(
    pairs: DataFrame,
    keys: Sequence[str],
    first: str,
    second: str,
    area_rules: Mapping[str, OverlayRule],
    outline: OverlayRule | None = None,
) -> DataFrame:
    """Run ``overlay`` on the polygons of two geometry columns, omitting rows without polygons."""
    tile_size = estimate_tile_size(G.bounds("_both").extent(), G.point_count("_both"))
    operands = (
        with_columns_once(pairs, _both=G.collect(col(first), col(second)))
        .withColumns(
            {
                "tile": next_power_of_two(tile_size),
                "first_box": G.bounds(first).struct(),
            }
        )
        .select("*", posexplode(array(first, second)).alias("_place", "_operand"))
        .selectExpr(
            *keys, "tile", "first_box", "_place = 0 AS is_first", "_operand AS geom"
        )
    )
    # If the result lies within the first operand, prune edges outside the tile columns it spans.
    rules = [*area_rules.values(), *([outline] if outline else [])]
    is_needed = reduce(or_, (rule(lit(False), lit(True)) for rule in rules))
    edge_box = Edge.columns().box()
    first_box = Box.of("first_box")
    tile_size = col("tile")
    is_needed |= (
        floor(edge_box.xmax / tile_size) >= floor(first_box.xmin / tile_size)
    ) & (floor(edge_box.xmin / tile_size) <= floor(first_box.xmax / tile_size))
    return _overlay_edges(
        explode_polygon_edges(operands).filter(is_needed), keys, area_rules, outline
    )


def buffer(
    layer: DataFrame, keys: Sequence[str], radius: float, outline: bool = False
) -> DataFrame:
    """Compute the ``area`` of each feature's buffer and, if ``outline`` is set, its ``parts``."""
    # Estimate one full circle of chords, plus a few edges per vertex.
    edge_count = 32 + 6 * G.point_count("geom")
    tile_size = estimate_tile_size(G.bounds("geom").extent() + 2 * radius, edge_count)
    edges = buffers.buffer_edges(
        layer.select(*keys, tile_size.alias("tile"), "geom"), radius
    )
    return overlay(edges, None, keys, {"area": union}, union if outline else None)


def compute_exclusive_areas(
    polygons: DataFrame,
    key: str,
    radius: float,
    tile_size: float,
    contact_col: str | None = None,
) -> DataFrame:
    """Compute each polygon's ``area`` outside all other polygons' buffers; omit it if none remains.

    All polygons go through a single overlay, so each buffer is built once and no pairs are
    materialized. Polygon edges are weighted by their integer key, so where exactly one polygon is
    present, the sum identifies it. Buffer edges are weighted by the key's 64-bit hash, and their
    sum shows whether any of the buffers belongs to another polygon.

    ``contact_col`` optionally names a bounding box of all of a polygon's points within ``radius``
    of another polygon. Chords at corners outside it cannot cover another polygon, so they can be
    skipped.
    """

    def split_long(value: Column) -> list[Column]:
        """Split a long into high and low 32-bit weights so that their sums cannot overflow."""
        return [shiftright(value, 32), value.bitwiseAND(2**32 - 1)]

    weights = [*OPERANDS, "key_high", "key_low", "hash_high", "hash_low"]
    box_cols, contact_box = (
        ([contact_col], Box.of(contact_col)) if contact_col else ([], None)
    )
    layer = polygons.select(
        col(key).cast("long"), lit(tile_size).alias("tile"), *box_cols, "geom"
    )
    zero, one = lit(0), lit(1)
    polygon_weights = dict(zip(weights, [one, zero, *split_long(col(key)), zero, zero]))
    buffer_weights = dict(
        zip(weights, [zero, one, zero, zero, *split_long(xxhash64(key))])
    )
    edges = explode_polygon_edges(layer).withColumns(polygon_weights)
    edges = edges.unionByName(
        buffers.buffer_edges(layer, radius, contact_box).withColumns(buffer_weights)
    )

    def area_contribution(sums: list[Column], sign: int) -> Column:
        polygon_winding, buffer_winding, key_high, key_low, *hash_sums = sums
        owner = shiftleft(key_high, 32).bitwiseOR(key_low)
        hash_matches = [
            total == buffer_winding * half
            for total, half in zip(hash_sums, split_long(xxhash64(owner)))
        ]
        sole_owner = when(
            (polygon_winding == 1) & hash_matches[0] & hash_matches[1], owner
        )
        return struct(sole_owner.alias(key), (sign * col("area_below")).alias("area"))

    def may_be_exclusive(
        polygon_winding: WindingBounds, buffer_winding: WindingBounds
    ) -> Column:
        # A sum that is not a multiple of a single hash comes from the buffers of several polygons.
        is_mixed = try_mod("hash_low_below", "second_below") != 0
        is_shared = is_mixed & (buffer_winding.lowest == buffer_winding.highest)
        return lit(1).between(*polygon_winding) & ~is_shared.eqNullSafe(True)

    tiling = Tiling([], weights, may_be_exclusive)
    sums_above = [col(f"{name}_above") for name in weights]
    sums_below = [total - col(name) for total, name in zip(sums_above, weights)]
    contributions = inline(
        array(area_contribution(sums_above, -1), area_contribution(sums_below, 1))
    )
    exclusive = (
        _build_ordered_segments(edges, tiling)
        .select(contributions)
        .filter(col(key).isNotNull())
    )
    return exclusive.groupBy(key).agg(denoised(F.sum("area")).alias("area"))


def with_polygon_geometry(result: DataFrame, srid: Column | int = 0) -> DataFrame:
    """Convert overlay ``parts`` to ``geom``: a possibly empty POLYGON, or a MULTIPOLYGON."""
    return with_columns_once(result, geom=G.from_parts("parts", srid, "POLYGON")).drop(
        "parts"
    )


def _overlay_edges(
    edges: DataFrame,
    keys: Sequence[str],
    area_rules: Mapping[str, OverlayRule],
    outline: OverlayRule | None,
) -> DataFrame:
    rules = [*area_rules.values(), *([outline] if outline else [])]
    is_first = col("is_first").cast("int")
    segment = Edge.columns()
    segments = _build_ordered_segments(
        edges.withColumns({"first": is_first, "second": 1 - is_first}),
        Tiling(keys, OPERANDS, partial(_may_contain_boundary, rules)),
        with_ends=outline is not None,
    )

    def boundary_sign(rule: OverlayRule) -> Column:
        """Return 1 if the result lies only above the segment, -1 if only below, and 0 otherwise."""
        first = col("first_above")
        second = col("second_above")
        inside_below = rule(first - col("first") > 0, second - col("second") > 0)
        return rule(first > 0, second > 0).cast("int") - inside_below.cast("int")

    area_below = col("area_below")
    aggregations = [
        denoised(F.sum(-boundary_sign(rule) * area_below)).alias(name)
        for name, rule in area_rules.items()
    ]
    if outline:
        oriented = array(*reverse_edge_if(boundary_sign(outline) < 0, segment))
        boundary = flatten(collect_list(when(boundary_sign(outline) != 0, oriented)))
        aggregations.append(trace_polygon_parts(boundary).alias("parts"))
    return segments.groupBy(*keys).agg(*aggregations)


def _build_ordered_segments(
    edges: DataFrame, tiling: Tiling, with_ends: bool = False
) -> DataFrame:
    """Apply ``split_into_ordered_segments``, skipping tiles that cannot contain a boundary."""

    def winding_bounds(operand: str) -> WindingBounds:
        # These tiles are small, so it is enough to check whether an operand has any edge in them.
        weights = concat(col("pieces")[operand], col("steps")[operand])
        margin = when(size(array_remove(weights, 0)) > 0, math.inf).otherwise(0)
        winding_below = col(f"{operand}_below")
        return WindingBounds(winding_below - margin, winding_below + margin)

    pruned_pieces = when(tiling.matters(*map(winding_bounds, OPERANDS)), col("pieces"))
    tile_dfs = (
        tiles.withColumn("pieces", pruned_pieces) for tiles, _ in tiling.tiles(edges)
    )
    segment_dfs = (
        split_into_ordered_segments(df, tiling.keys, tiling.weights, with_ends)
        for df in tile_dfs
    )
    return reduce(DataFrame.union, segment_dfs)


def _may_contain_boundary(
    rules: Sequence[OverlayRule], first: WindingBounds, second: WindingBounds
) -> Column:
    """Return false if one operand is constant across a tile and alone determines every rule."""
    inside, outside = lit(True), lit(False)
    in_first = first.covers_all()
    in_second = second.covers_all()
    first_varies = first.varies()
    second_varies = second.varies()
    result_varies = first_varies & second_varies
    for rule in rules:
        result_varies |= first_varies & (
            rule(inside, in_second) != rule(outside, in_second)
        )
        result_varies |= second_varies & (
            rule(in_first, inside) != rule(in_first, outside)
        )
    return result_varies
