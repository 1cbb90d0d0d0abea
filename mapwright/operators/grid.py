"""Join intersecting bounding boxes using an equi-join on grid cells.

Implements the partition-based spatial merge join (Patel and DeWitt, 1996). Pairs are deduplicated
with the reference point method: each is kept only in the cell containing the corner of its overlap
(Dittrich and Seeger, 2000). The cell size is derived from the median box size. Oversized boxes are
joined on a coarser grid instead of being replicated to millions of cells. A side is broadcast if
its estimated size is small enough; otherwise skewed cells are salted across several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    sequence,
    when,
    xxhash64,
)

from mapwright.functions import geometry as G
from mapwright.functions.boxes import Box
from mapwright.operators.skew import (
    BROADCAST_THRESHOLD_BYTES,
    salted_join,
    lookup_join,
    estimate_row_bytes,
)
from mapwright.session import checkpoint, get_parallelism, run_concurrently

# Sizes are powers of two, identified by their exponent ("scale"). A box can span up to 2**5 cells
# before it is assigned to the next grid, whose cells are 2**3 times as wide.
MAX_SPAN = 5
GRID_STEP = 3
# Maximum row count for a side to be considered for a broadcast.
BROADCAST_ROWS = 50_000
# If any cell of the broadcast side has more rows than this, the other side is repartitioned evenly.
ROWS_PER_CELL = 32


class BoxJoinInput(NamedTuple):
    """A join input that is cheap to rescan, with its row counts per SRID and scale."""

    rows: DataFrame
    sizes: list[Row]

    @classmethod
    def measure(cls, materialized_df: DataFrame) -> BoxJoinInput:
        stats_df = materialized_df.groupBy("srid", _box_scale().alias("scale")).agg(
            count("*").alias("n")
        )
        return cls(materialized_df, stats_df.collect())


def box_join(
    left: DataFrame | BoxJoinInput,
    right: DataFrame | BoxJoinInput,
    by: Sequence[str] = (),
    cell_size: float | None = None,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join rows that match on ``by`` and whose boxes intersect, returning each pair exactly once.

    Both sides need ``box`` and ``srid`` columns, and all SRIDs must match. The boxes are returned
    as ``left_box`` and ``right_box``; other column names must differ between the sides.
    ``cell_size`` overrides the automatic cell size and never affects the result.
    """
    spark = (left.rows if isinstance(left, BoxJoinInput) else left).sparkSession
    (left, left_stats), (right, right_stats) = run_concurrently(
        spark, lambda: _ensure_join_stats(left), lambda: _ensure_join_stats(right)
    )
    srids = {stat.srid for stat in left_stats + right_stats}
    if len(srids) > 1:
        raise ValueError(
            f"Layers in different coordinate systems cannot be joined: {srids}."
        )

    median_scales = [_median_scale(stats) for stats in (left_stats, right_stats)]
    default_scale = max(
        (scale for scale in median_scales if scale is not None), default=0
    )
    base_scale = math.ceil(math.log2(cell_size)) if cell_size else default_scale
    left_grids = _select_grid_scales(left_stats, base_scale)
    right_grids = _select_grid_scales(right_stats, base_scale)
    explode_fns = [
        partial(
            _explode_to_cells, side="left", grids=left_grids, other_grids=right_grids
        ),
        partial(
            _explode_to_cells, side="right", grids=right_grids, other_grids=left_grids
        ),
    ]
    row_counts = [sum(stat.n for stat in stats) for stats in (left_stats, right_stats)]
    join_keys = ["_column", "_row", "_grid", *by]
    pairs_df = _join_cells(
        [left, right], explode_fns, row_counts, join_keys, broadcast_bytes
    )

    left_box = Box.of("left_box")
    right_box = Box.of("right_box")
    overlap = left_box.overlap(right_box)
    return pairs_df.filter(
        left_box.meets(right_box)
        & (col("_left_is_home") | col("_right_is_home"))
        & (_cell_index(overlap.xmin) == col("_column"))
        & (_cell_index(overlap.ymin) == col("_row"))
    ).drop("_column", "_row", "_grid", "_left_is_home", "_right_is_home")


def find_neighbour_candidates(
    layer: DataFrame, key: str, max_distance: float, hotspot_size: float
) -> DataFrame:
    """Return the keys of all features within ``max_distance`` of another; may include false positives.

    Each key appears once, with a ``contact`` box enclosing all of its points that are within that
    distance of another feature. If many boxes have their minimum corner in the same cell of width
    ``hotspot_size``, they are all included without a pairwise comparison.
    """
    box = Box.of("box")
    boxes_df = checkpoint(
        layer.select(key, "geom.srid", G.bounds("geom").struct().alias("box"))
    )
    cell_hash = xxhash64(floor(box.xmin / hotspot_size), floor(box.ymin / hotspot_size))
    bucketed_df = boxes_df.withColumn("_square", cell_hash)
    hotspots_df = (
        bucketed_df.groupBy("_square").count().filter(col("count") > ROWS_PER_CELL)
    )
    bucketed_df = lookup_join(bucketed_df, hotspots_df, ["_square"], "left")
    in_hotspot = col("count").isNotNull()
    buffered_df = boxes_df.withColumnRenamed(key, "_other").withColumn(
        "box", box.grown(max_distance).struct()
    )
    pairs_df = box_join(
        bucketed_df.filter(~in_hotspot).select(*boxes_df.columns),
        BoxJoinInput.measure(buffered_df),
    )
    neighbours_df = pairs_df.filter(col(key) != col("_other")).select(
        key, col("right_box").alias("box")
    )
    candidates_df = neighbours_df.union(
        bucketed_df.filter(in_hotspot).select(key, "box")
    )
    return candidates_df.groupBy(key).agg(box.enclosing().struct().alias("contact"))


def _join_cells(
    rows: list[DataFrame],
    explode_fns: list[Callable[[DataFrame], DataFrame]],
    row_counts: list[int],
    join_keys: list[str],
    broadcast_bytes: int,
) -> DataFrame:
    """Join two sides on grid cell, broadcasting the smaller if its exploded size is within the limit."""
    small_idx = row_counts.index(min(row_counts))
    large_idx = 1 - small_idx
    spark = rows[0].sparkSession
    if row_counts[small_idx] <= BROADCAST_ROWS:
        cells_df = explode_fns[small_idx](
            rows[small_idx].withColumn("_bytes", estimate_row_bytes())
        )
        cells_df = cells_df.groupBy(*join_keys).agg(
            F.sum("_bytes").alias("size"), count("*").alias("n")
        )
        total_bytes, max_cell_rows = (
            cells_df.agg(F.sum("size"), F.max("n")).fillna(0).first()
        )
        if total_bytes <= broadcast_bytes:
            if max_cell_rows > ROWS_PER_CELL or row_counts[large_idx] <= BROADCAST_ROWS:
                rows[large_idx] = rows[large_idx].repartition(get_parallelism(spark))
            exploded_dfs = [explode_fn(df) for explode_fn, df in zip(explode_fns, rows)]
            exploded_dfs[small_idx] = broadcast(exploded_dfs[small_idx])
            return exploded_dfs[0].join(exploded_dfs[1], join_keys)
    return salted_join(
        *(explode_fn(df) for explode_fn, df in zip(explode_fns, rows)),
        join_keys,
        both_sides=True,
    )


def _box_scale() -> Column:
    """Return the scale of a row's box (log2 of its extent, rounded up), or null for a point."""
    return ceil(log2(Box.of("box").extent()))


def _cell_index(ordinate: Column) -> Column:
    return floor(ordinate / F.pow(2.0, "_grid"))


def _ensure_join_stats(side: DataFrame | BoxJoinInput) -> BoxJoinInput:
    return (
        side
        if isinstance(side, BoxJoinInput)
        else BoxJoinInput.measure(checkpoint(side))
    )


def _median_scale(stats: list[Row]) -> int | None:
    histogram = sorted((stat.scale, stat.n) for stat in stats if stat.scale is not None)
    cumulative = list(accumulate(n for _, n in histogram))
    return next(
        (
            scale
            for (scale, _), n in zip(histogram, cumulative)
            if 2 * n >= cumulative[-1]
        ),
        None,
    )


def _select_grid_scales(stats: list[Row], base_scale: int) -> list[int]:
    """Return the grid scales needed for the box sizes in ``stats``, finest first."""
    excess_scales = (
        stat.scale - base_scale - MAX_SPAN for stat in stats if stat.scale is not None
    )
    return sorted(
        {base_scale}
        | {
            base_scale + GRID_STEP * math.ceil(e / GRID_STEP)
            for e in excess_scales
            if e > 0
        }
    )


def _explode_to_cells(
    rows: DataFrame, side: str, grids: list[int], other_grids: list[int]
) -> DataFrame:
    """Replicate each row to the cells it covers, on its home grid and the other side's coarser grids."""
    home_grid = lit(grids[0])
    for grid, coarser_grid in zip(grids, grids[1:]):
        home_grid = when(_box_scale() > grid + MAX_SPAN, coarser_grid).otherwise(
            home_grid
        )
    grid, box = col("_grid"), Box.of("box")
    return (
        rows.withColumn("_grid", explode(lit(sorted({*grids, *other_grids}))))
        .filter((grid == home_grid) | ((grid > home_grid) & grid.isin(other_grids)))
        .withColumn(f"_{side}_is_home", grid == home_grid)
        .withColumn(
            "_column", explode(sequence(_cell_index(box.xmin), _cell_index(box.xmax)))
        )
        .withColumn(
            "_row", explode(sequence(_cell_index(box.ymin), _cell_index(box.ymax)))
        )
        .withColumnRenamed("box", f"{side}_box")
        .drop("srid")
    )
