"""Vectorized slab decomposition that sorts the edges in a batch of overlay tiles by height.

Every vertex and crossing in a tile starts a vertical *slab*, within which no two edges cross.
Splitting edges at slab boundaries multiplies their number, so it is done with array operations in
bounded batches, and Spark never has to sort the slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, size, when
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from mapwright.functions.edges import Edge

ENDPOINT_COLUMNS = Edge._fields
# Batch size: the approximate number of slices, or edge pairs, held in memory at a time.
PORTION = 2**15


def split_into_ordered_segments(
    tiles: DataFrame, keys: Sequence[str], weights: Sequence[str], with_ends: bool
) -> DataFrame:
    """Split the ``pieces`` of ``Tiling.tiles`` into segments with constant cumulative weights.

    Each segment has its ``weights``, the sum of each just ``_above`` it, and its ``area_below``,
    measured down to the base. ``with_ends`` splits at every slab and adds both endpoints, which
    outlines require. A tile without pieces yields one row of nulls to keep its key in the result.
    """
    below_cols = [f"{name}_below" for name in weights]
    count_cols = [*weights, *(f"{name}_above" for name in weights)]
    measure_cols = ["area_below", *(ENDPOINT_COLUMNS if with_ends else ())]
    schema = StructType(
        [tiles.schema[name] for name in keys]
        + [StructField(name, LongType()) for name in count_cols]
        + [StructField(name, DoubleType()) for name in measure_cols]
    )
    arrow_types = [pa.int64()] * len(count_cols) + [pa.float64()] * len(measure_cols)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            empty_tiles = batch.filter(batch["edges"].is_null())
            nulls = [pa.nulls(len(empty_tiles), dtype) for dtype in arrow_types]
            yield pa.record_batch(
                [*empty_tiles.select(keys).columns, *nulls], schema.names
            )
            nonempty_tiles = batch.filter(batch["edges"].is_valid())
            for tile, values in _iter_segment_batches(
                nonempty_tiles, weights, below_cols, with_ends
            ):
                key_arrays = [nonempty_tiles[name].take(tile) for name in keys]
                yield pa.record_batch([*key_arrays, *values], schema.names)

    edges = when(size("pieces") > 0, concat("pieces", "steps")).alias("edges")
    return tiles.select(*keys, "base", "cellar", *below_cols, edges).mapInArrow(
        split_batches, schema
    )


def _iter_segment_batches(
    tiles: pa.RecordBatch,
    weights: Sequence[str],
    below_cols: Sequence[str],
    with_ends: bool,
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield batches of segments as (tile indices, column arrays)."""
    flat_edges = tiles["edges"].flatten()
    tile = tiles["edges"].value_parent_indices().to_numpy()
    edges, edge_weights = (
        np.array([flat_edges.field(name).to_numpy() for name in names])
        for names in (ENDPOINT_COLUMNS, weights)
    )
    base, step_y, *initial_sums = (
        tiles[name].to_numpy()[tile] for name in ("base", "cellar", *below_cols)
    )
    is_step = edges[1] == step_y
    cuts, cut_tile, start, stop = _cuts(tile, edges, *_find_edge_crossings(tile, edges))

    count_deltas = np.bincount(start, minlength=len(cuts)) - np.bincount(
        stop, minlength=len(cuts)
    )
    for low, high in _iter_batch_ranges(np.cumsum(count_deltas)):
        first, end = np.searchsorted(tile, [cut_tile[low], cut_tile[high - 1] + 1])
        edge, slab = _expand_ranges(
            start[first:end].clip(low, high), stop[first:end].clip(low, high)
        )
        edge += first
        lines, x1, x2 = edges.take(edge, axis=1), cuts[slab], cuts[slab + 1]
        y1, y2 = _y_at(lines, x1), _y_at(lines, x2)
        y_order = np.lexsort((y1 + y2, slab))
        slice_weights = edge_weights.take(edge, axis=1).astype(np.int64, copy=False)
        cumsums = _grouped_cumsum(slice_weights, slab - low, y_order)

        is_segment_start = np.ones(len(edge), bool)
        if not with_ends:
            is_segment_start[1:] = (edge[1:] != edge[:-1]) | (
                cumsums[:, 1:] != cumsums[:, :-1]
            ).any(axis=0)
        offsets = np.flatnonzero(is_segment_start)
        areas = np.add.reduceat(
            (x2 - x1) * ((y1 - base[edge]) + (y2 - base[edge])) * 0.5, offsets
        )
        is_piece = ~is_step[edge[offsets]]
        offsets, areas = offsets[is_piece], areas[is_piece]
        sums_above = [
            initial[edge[offsets]] + sums[offsets]
            for initial, sums in zip(initial_sums, cumsums)
        ]
        endpoints = [ordinate[offsets] for ordinate in (x1, y1, x2, y2) if with_ends]
        yield tile[edge[offsets]], [
            *slice_weights.take(offsets, axis=1),
            *sums_above,
            areas,
            *endpoints,
        ]


def _find_edge_crossings(
    tile: np.ndarray, edges: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the tile indices and x coordinates, in batches, where two edges of a tile cross."""
    _, _, start, stop = _cuts(tile, edges, [], [])
    x_order = np.argsort(start, kind="stable")
    edges = edges.take(x_order, axis=1)
    ymin = np.minimum(edges[1], edges[3])
    ymax = np.maximum(edges[1], edges[3])
    # Compare each edge only with those that start within its x range.
    candidate_start = np.arange(len(tile)) + 1
    candidate_stop = np.searchsorted(start[x_order], stop[x_order])
    tiles, xs = [], []
    for low, high in _iter_batch_ranges(candidate_stop - candidate_start):
        idx_a, idx_b = _expand_ranges(
            candidate_start[low:high], candidate_stop[low:high]
        )
        idx_a += low
        may_cross = (ymin[idx_a] < ymax[idx_b]) & (ymin[idx_b] < ymax[idx_a])
        idx_a, idx_b = idx_a[may_cross], idx_b[may_cross]
        edges_a, edges_b = edges.take(idx_a, axis=1), edges.take(idx_b, axis=1)
        left, right = edges_b[0], np.minimum(edges_a[2], edges_b[2])
        dy_left, dy_right = (
            _y_at(edges_a, x) - _y_at(edges_b, x) for x in (left, right)
        )
        crosses = dy_left * dy_right < 0
        tiles.append(tile[idx_a[crosses]])
        xs.append(
            left[crosses]
            + ((right - left) * dy_left)[crosses] / (dy_left - dy_right)[crosses]
        )
    return tiles, xs


def _cuts(
    tile: np.ndarray,
    edges: np.ndarray,
    extra_tiles: list[np.ndarray],
    extra_xs: list[np.ndarray],
) -> tuple[np.ndarray, ...]:
    """Return the x and tile of each distinct slab boundary, and each edge's start and stop index.

    The boundaries are sorted by tile, then by x.
    """
    tiles = np.concatenate([tile, tile, *extra_tiles])
    xs = np.concatenate([edges[0], edges[2], *extra_xs])
    order = np.lexsort((xs, tiles))
    tiles, xs = tiles[order], xs[order]
    is_new = np.ones(len(xs), bool)
    is_new[1:] = (tiles[1:] != tiles[:-1]) | (xs[1:] != xs[:-1])
    cut_idx = np.empty_like(order)
    cut_idx[order] = np.cumsum(is_new) - 1
    return (
        xs[is_new],
        tiles[is_new],
        cut_idx[: len(tile)],
        cut_idx[len(tile) : 2 * len(tile)],
    )


def _grouped_cumsum(
    values: np.ndarray, group: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Compute cumulative sums along each row in the given ``order``, resetting for each ``group``."""
    totals = np.zeros((len(values), len(order) + 1), np.int64)
    np.cumsum(values.take(order, axis=1), axis=1, out=totals[:, 1:])
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    sizes = np.bincount(group)
    group_starts = (np.cumsum(sizes) - sizes)[group]
    return totals.take(ranks + 1, axis=1) - totals.take(group_starts, axis=1)


def _y_at(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Vectorized NumPy version of ``Edge.y_at``."""
    x1, y1, x2, y2 = edges
    return np.where(x == x2, y2, y1 + (x - x1) * (y2 - y1) / (x2 - x1))


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (stops - np.cumsum(sizes))[range_idx]


def _iter_batch_ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive index ranges whose ``sizes`` sum to about ``PORTION`` each."""
    batch_ids = (np.cumsum(sizes) - sizes) // PORTION
    return pairwise([*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(sizes)])
