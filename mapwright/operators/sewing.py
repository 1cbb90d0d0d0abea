"""Merge line segments wherever exactly two endpoints coincide, reversing segments as needed."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import first, flat_map, last, rest
from mapwright.operators.components import connected_components
from mapwright.operators.layers import with_columns_once
from mapwright.operators.validity import find_invalid_polygons
from mapwright.session import checkpoint


def merge_lines(layer: DataFrame, key: str) -> DataFrame:
    """Merge the parts of all lines in a layer into the longest possible lines.

    Lines are not merged at junctions of three or more endpoints, and zero-length parts are dropped.
    Each output line has ``geom``, ``n_pieces`` and its ``first`` segment by ``key`` and ``member``.
    """
    parts = layer.select(
        key, "geom.srid", posexplode("geom.parts").alias("index", "part")
    )
    segments = checkpoint(
        parts.filter(_has_length(col("part"))).select(
            monotonically_increasing_id().alias("node"),
            struct(key, (col("index") + 1).alias("member")).alias("name"),
            "srid",
            G.vertices(col("part")).alias("path"),
        )
    )
    path = col("path")
    connections = checkpoint(
        segments.select(
            "node", "srid", explode(array(first(path), last(path))).alias("spot")
        )
        .groupBy("srid", "spot")
        .agg(
            count("*").alias("ends"),
            F.min("node").alias("source"),
            F.max("node").alias("target"),
        )
        .filter(col("ends") == 2)
    )
    merge_points = (
        connections.select(explode(array("source", "target")).alias("node"), "spot")
        .groupBy("node")
        .agg(collect_set("spot").alias("seams"))
    )
    head, tail = (
        when(array_contains("seams", end), end) for end in (first(path), last(path))
    )
    # A line's segments are only collected here, in the aggregation that produces its output row.
    lines = (
        segments.join(merge_points, "node", "left")
        .join(connected_components(connections), "node", "left")
        .groupBy("srid", coalesce("component", "node"))
        .agg(
            sort_array(
                collect_list(_segment_struct(col("name"), path, head, tail))
            ).alias("pieces")
        )
    )
    return _with_merged_path(lines).select(
        first(col("pieces"))["name"].alias("first"),
        size("pieces").cast("long").alias("n_pieces"),
        G.make_line("path", col("srid")).alias("geom"),
    )


def polygonize(layer: DataFrame, key: str) -> DataFrame:
    """Convert each row's line to a polygon: merge its parts, close the ring and validate it.

    The result has ``key`` and either a polygon in ``geom`` or the rejection reason in ``refusal``.
    """
    geom, path = col("geom"), col("path")
    segments = transform(
        F.filter(geom["parts"], _has_length),
        lambda part, index: _segment_struct(
            index, G.vertices(part), G.start_of(part), G.end_vertex(part)
        ),
    )
    merged = _with_merged_path(
        with_columns_once(layer.select(key, geom), pieces=segments)
    )
    closed_path = when(first(path) == last(path), path).otherwise(
        array_append(path, first(path))
    )
    polygon = when(size(path) >= 4, G.make_polygon(G.make_line(path, geom["srid"])))
    rejection_reason = when(path.isNull(), "the members do not form one line").when(
        size(path) < 4, "a ring has no area"
    )
    rings = checkpoint(
        with_columns_once(merged, path=closed_path).select(
            key, polygon.alias("geom"), rejection_reason.alias("refusal")
        )
    )
    return rings.join(find_invalid_polygons(rings, [key]), key, "left").select(
        key,
        when(col("fault").isNull(), geom).alias("geom"),
        coalesce("refusal", "fault").alias("refusal"),
    )


def _has_length(part: Column) -> Column:
    xs, ys = part["xs"], part["ys"]
    return (array_min(xs) < array_max(xs)) | (array_min(ys) < array_max(ys))


def _segment_struct(
    segment_id: Column, path: Column, head: Column, tail: Column
) -> Column:
    """Build a segment; ``head`` and ``tail`` are its endpoints, or null to prevent a merge."""
    return struct(
        segment_id.alias("name"), path.alias("path"), array(head, tail).alias("ends")
    )


def _with_merged_path(df: DataFrame) -> DataFrame:
    """Add the ``path`` through all of a row's ``pieces``; null unless they form a single line."""

    @arrow_udf("array<int>")
    def entry_order(endpoint_lists: pa.Array) -> pa.Array:
        orders = map(_find_traversal_order, endpoint_lists.drop_null().to_pylist())
        is_not_null = np.array(endpoint_lists.is_valid())
        indices = pa.array(np.cumsum(is_not_null) - 1, mask=~is_not_null)
        return pa.array(orders, pa.list_(pa.int32())).take(indices)

    def segment_vertices(entry: Column, index: Column) -> Column:
        path = col("pieces")[shiftright(entry, 1)]["path"]
        oriented = when(entry % 2 == 0, path).otherwise(reverse(path))
        return when(index == 0, oriented).otherwise(rest(oriented))

    # A single segment needs no ordering, so pass the UDF a null to minimize Python overhead.
    is_single = size("pieces") == 1
    entries = entry_order(when(~is_single, flatten("pieces.ends")))
    ordered = with_columns_once(
        df, _entries=when(is_single, lit([0])).otherwise(entries)
    )
    return with_columns_once(
        ordered, path=flat_map(col("_entries"), segment_vertices)
    ).drop("_entries")


def _find_traversal_order(ends: list[dict | None]) -> list[int] | None:
    """Return each segment's entry endpoint in traversal order; segment n has ends 2n and 2n + 1."""
    ends_by_point = defaultdict(list)
    for end, point in enumerate(ends):
        if point is not None:
            ends_by_point[point["x"], point["y"]].append(end)
    adjacent_end = {
        end: sum(pair) - end
        for pair in ends_by_point.values()
        if len(pair) == 2
        for end in pair
    }
    entries = [next((end for end in range(len(ends)) if end not in adjacent_end), 0)]
    while (entry := adjacent_end.get(entries[-1] ^ 1)) not in (None, entries[0]):
        entries.append(entry)
    return entries if 2 * len(entries) == len(ends) else None
