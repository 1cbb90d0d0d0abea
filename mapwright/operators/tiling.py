"""Partition the edges of an overlay into square tiles small enough for pairwise comparison.

Every edge has *weights*: the change in each operand's winding number when the edge is crossed
upwards. A cumulative sum up each grid column gives the winding numbers at each tile's lower left
corner, after which every tile can be processed independently.

Pieces (edges clipped to a tile) are counted before they are collected. Dense tiles are subdivided
recursively, and a tile is pruned as soon as its winding numbers are too high for its own edges to
leave any of it uncovered. This removes the interior edges of heavily overlapping polygons before
any intersections are computed. Near-duplicate outlines cross a tile as a *bundle*, which is too
narrow to subdivide; only its outermost pieces are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from mapwright.functions.edges import Edge
from mapwright.operators.skew import lookup_join
from mapwright.session import checkpoint, get_parallelism

OPERANDS = ("first", "second")
# The cost of a tile is cubic in its piece count. Exceeding the first threshold triggers
# subdivision, which continues until no tile exceeds the second.
CROWDED, ROOMY = 160, 32
# Each split divides a tile's side by a power of two in this range.
LEAST_FACTOR, GREATEST_FACTOR = 4, 64
# Cap the subdivision depth, since edges through a common point can never be separated.
MOST_SPLITS = 10


class WindingBounds(NamedTuple):
    """Bounds on an operand's winding number throughout a tile."""

    lowest: Column
    highest: Column

    def covers_all(self) -> Column:
        return self.lowest > 0

    def varies(self) -> Column:
        """Return false if the operand is guaranteed to cover all of the tile, or none of it."""
        return (self.lowest <= 0) & (self.highest > 0)


# Decides from both operands' winding bounds whether a tile can contain the result's boundary.
TilePredicate = Callable[[WindingBounds, WindingBounds], Column]


def next_power_of_two(size: Column) -> Column:
    """Round ``size`` up to a power of two, so that tile borders are exactly representable."""
    return F.pow(2.0, coalesce(ceil(log2(size) - 1e-9), lit(0)))


def reverse_edge_if(condition: Column, edge: Edge) -> Edge:
    reversed_edge = Edge(edge.x2, edge.y2, edge.x1, edge.y1)
    return Edge(
        *(
            when(condition, rev).otherwise(orig)
            for rev, orig in zip(reversed_edge, edge)
        )
    )


class Tiling:
    """Tiles edges that have ``keys``, a ``tile`` size and ``weights`` (operand weights first)."""

    def __init__(
        self, keys: Sequence[str], weights: Sequence[str], predicate: TilePredicate
    ) -> None:
        self.keys = list(keys)
        self.weights = list(weights)
        self.matters = predicate
        self._below = [f"{name}_below" for name in weights]

    def tiles(self, edges: DataFrame) -> list[tuple[DataFrame, list[str]]]:
        """Return one or two DataFrames of tiles, each with its identifying partition columns.

        Each tile has its ``pieces``, directed left to right; each weight's sum ``_below`` its lower
        left corner; ``steps``, horizontal edges at height ``cellar`` below the tile that adjust
        those sums from where an outline crosses its bottom border; and the ``base`` of its column.
        """
        edge = Edge.columns()
        num_partitions = get_parallelism(edges.sparkSession)
        sign = when(edge.x1 > edge.x2, -1).otherwise(1)
        directed = edges.select(
            *self.keys,
            next_power_of_two(col("tile")).alias("tile"),
            *((col(name) * sign).alias(name) for name in self.weights),
            *reverse_edge_if(edge.x1 > edge.x2, edge).named(),
        )
        strips = _split_by_grid_column(_with_default_border_flags(checkpoint(directed)))
        strips = strips.withColumn("strip", xxhash64(*self.keys, "column"))

        counts = strips.select(
            "strip", _explode_tile_range(edge.y1, edge.y2).alias("row")
        )
        counts = counts.groupBy("strip", "row").count()
        dense_strips = checkpoint(counts.filter(col("count") > CROWDED).select("strip"))
        tables = []
        if not dense_strips.isEmpty():
            tables.append(
                self._split(lookup_join(strips, dense_strips, ["strip"], "left_semi"))
            )
            strips = lookup_join(strips, dense_strips, ["strip"], "left_anti")

        column_keys = [*self.keys, "column"]
        pieces = _split_by_grid_row(
            strips.drop("strip").repartition(num_partitions, *column_keys)
        )
        tiles = self._gathered(pieces, [*column_keys, "row", "tile"], *self._entering())
        return [
            (self._with_sums_below(tiles, column_keys), [*column_keys, "row"]),
            *tables,
        ]

    def _split(self, strips: DataFrame) -> tuple[DataFrame, list[str]]:
        """Tile the grid columns that contain a dense tile, spreading hotspots across tasks."""
        num_partitions = get_parallelism(strips.sparkSession)
        # ``nest`` identifies the parent tile. Joining on a struct makes the join null-safe.
        tile_keys = [*self.keys, "nest", "column", "row"]
        join_key = struct(*tile_keys).alias("cell")
        has_weight = " OR ".join(f"{name} != 0" for name in self.weights)
        pieces = _split_by_grid_row(strips.repartition(num_partitions)).withColumn(
            "nest", lit(0).cast("long")
        )
        pieces = checkpoint(pieces.drop("strip"))
        # A placeholder row of nulls keeps a key in the result even if all its tiles are pruned.
        leaf_dfs = [pieces.select(*self.keys, "nest").distinct()]
        for depth in range(MOST_SPLITS + 1):
            states = checkpoint(self._census(pieces, tile_keys, depth < MOST_SPLITS))
            state_lookup = states.select(join_key, *states.drop(*tile_keys).columns)
            active = lookup_join(
                pieces.drop("base").select("*", join_key), state_lookup, ["cell"]
            )
            masked_weights = {
                name: expr(f"if({name}_needed, {name}, 0)") for name in OPERANDS
            }
            active = active.drop("cell").withColumns(masked_weights).filter(has_weight)
            needs_split = col("smaller").isNotNull()
            leaf_dfs.append(active.filter(~needs_split))
            if states.filter(needs_split).isEmpty():
                break
            pieces = checkpoint(self._cut_smaller(active.filter(needs_split)))
        leaves = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), leaf_dfs
        )
        leaves = _drop_covered_pieces(
            leaves.repartition(num_partitions, *tile_keys), tile_keys
        )
        return (
            self._gathered(leaves, [*tile_keys, "tile", "base", *self._below]),
            tile_keys,
        )

    def _census(
        self, pieces: DataFrame, tile_keys: list[str], can_split: bool
    ) -> DataFrame:
        """Return the state of each relevant tile, with a ``smaller`` size if it needs splitting."""
        piece = Edge.columns()
        tile_size = col("tile")
        crossing_code = _border_crossing_code()
        # A ray from the corner crosses a piece at most once, and from a known side.
        side = piece.side(col("column") * tile_size, col("row") * tile_size) / (
            tile_size * tile_size
        )
        aggregations, bounds = [], {}
        for name in OPERANDS:
            weight = col(name)
            below = col(f"{name}_below")
            for change, sign in (("fall", 1), ("rise", -1)):
                is_possible = (sign * signum(weight) * side > -1e-9).cast("int")
                aggregations.append(
                    F.sum(F.abs(weight) * is_possible).alias(f"{name}_{change}")
                )
            aggregations.append(count_if(weight != 0).alias(f"{name}_pieces"))
            bounds[name] = WindingBounds(
                below - col(f"{name}_fall"), below + col(f"{name}_rise")
            )
        # The pieces of an operand with constant coverage are only needed if they have extra weights.
        has_extra_weights = lit(self.weights != list(OPERANDS))
        needed_flags = {
            f"{name}_needed": bound.varies() | has_extra_weights
            for name, bound in bounds.items()
        }
        aggregations += [
            avg(piece.box().extent()).alias("extent"),
            greatest(*(F.max(ordinate) - F.min(ordinate) for ordinate in piece)).alias(
                "spread"
            ),
            (
                bool_and(crossing_code.isNotNull())
                & (F.min(crossing_code) == F.max(crossing_code))
            ).alias("is_bundle"),
        ]
        inherited_cols = ["base"] if "base" in pieces.columns else []
        tiles = pieces.groupBy(*tile_keys, "tile", *inherited_cols).agg(
            *self._entering(), *aggregations
        )
        tiles = self._with_sums_below(tiles, tile_keys[:-1]).withColumns(needed_flags)

        piece_count = sum(
            expr(f"if({name}_needed, {name}_pieces, 0)") for name in OPERANDS
        )
        is_bundle = col("is_bundle") & ~has_extra_weights & (piece_count > ROOMY)
        # Separating tightly clustered pieces by subdivision costs more than comparing them.
        is_worth_splitting = (
            (piece_count > ROOMY)
            & ~is_bundle
            & (col("spread") * piece_count > tile_size)
        )
        target_size = greatest(
            col("extent") / LEAST_FACTOR, tile_size / GREATEST_FACTOR
        )
        child_size = when(
            is_worth_splitting & lit(can_split), next_power_of_two(target_size)
        )
        return (
            tiles.filter(col("extent").isNotNull() & self.matters(*bounds.values()))
            .withColumns({"is_bundle": is_bundle, "smaller": child_size})
            .select(
                *tile_keys, "base", *self._below, *needed_flags, "is_bundle", "smaller"
            )
        )

    def _cut_smaller(self, pieces: DataFrame) -> DataFrame:
        """Subdivide dense tiles and clip their pieces to the child tiles.

        The sums that a tile inherits from below become rows without coordinates. These enter each
        child column just below the parent's bottom border, where they seed the cumulative sums.
        """
        piece = Edge.columns()
        tile_size = col("tile")
        step = col("floor_step")
        factor = (tile_size / col("smaller")).cast("long")
        child_grid = {
            "nest": xxhash64("nest", "column", "row"),
            "first_column": col("column") * factor,
            "first_row": col("row") * factor,
            "factor": factor,
            "tile": col("smaller"),
        }
        parent_cols = [*self.keys, *child_grid, "base", *self._below]
        # Merge edges shared by several outlines into one piece by summing their weights.
        merged = (
            pieces.withColumns(child_grid)
            .groupBy(*parent_cols, *Edge._fields, "enters", "floor_step")
            .agg(*(F.sum(name).alias(name) for name in self.weights))
        )
        merged = checkpoint(merged.repartition(get_parallelism(pieces.sparkSession)))
        end_column = expr("first_column + factor")
        end_row = expr("first_row + factor")
        child_pieces = _split_by_grid_row(_split_by_grid_column(merged)).filter(
            col("row") < end_row
        )

        sums = [
            col(below).alias(name) for below, name in zip(self._below, self.weights)
        ]
        corners = merged.select(
            *parent_cols, col("first_column").alias("onset"), *sums
        ).distinct()
        crossing_column = floor(
            when(step < 0, piece.x1).otherwise(piece.x2) / tile_size
        )
        steps = merged.filter(step.isNotNull() & (crossing_column < end_column)).select(
            *parent_cols,
            crossing_column + 1,
            *(col(name) * step for name in self.weights),
        )
        seed_rows = (
            corners.union(steps)
            .withColumn("column", explode(sequence("onset", end_column)))
            .withColumns({"row": col("first_row") - 1, "enters": lit(True)})
        )
        return (
            child_pieces.unionByName(seed_rows, allowMissingColumns=True)
            .filter(col("column") < end_column)
            .drop("first_column", "first_row", "factor", "onset", *self._below)
        )

    def _gathered(
        self, pieces: DataFrame, group_cols: list[str], *sums: Column
    ) -> DataFrame:
        """Aggregate to one row per tile, with ``pieces``, ``steps``, ``cellar`` and ``sums``."""
        piece = Edge.columns()
        tile_size = col("tile")
        step = col("floor_step")
        right = (col("column") + 1) * tile_size
        step_y = (col("row") - 1) * tile_size
        step_edge = Edge(
            when(step < 0, piece.x1).otherwise(piece.x2), step_y, right, step_y
        )

        def to_weighted_struct(edge: Edge, factor: Column) -> Column:
            weights = ((col(name) * factor).alias(name) for name in self.weights)
            has_width = factor.isNotNull() & (edge.x1 < edge.x2)
            return when(has_width, struct(*edge.named(), *weights))

        # Build the structs first, since Spark would interpret them inside the aggregate. The hash
        # is the first grouping key because it sorts far faster than a column many tiles share.
        structs = {
            "pieces": to_weighted_struct(piece, lit(1)),
            "steps": to_weighted_struct(step_edge, step),
        }
        list_aggs = (collect_list(name).alias(name) for name in structs)
        return (
            pieces.withColumns({**structs, "_hash": xxhash64(*group_cols)})
            .groupBy("_hash", *group_cols)
            .agg(*list_aggs, step_y.alias("cellar"), *sums)
            .drop("_hash")
        )

    def _entering(self) -> list[Column]:
        enters = col("enters").cast("int")
        return [F.sum(col(name) * enters).alias(name) for name in self.weights]

    def _with_sums_below(
        self, tiles: DataFrame, column_keys: Sequence[str]
    ) -> DataFrame:
        """Replace the weights entering each tile from the left with their sum over lower tiles."""
        window = Window.partitionBy(*column_keys).orderBy("row")
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = {
            f"{name}_below": F.sum(name).over(window) - col(name)
            for name in self.weights
        }
        if "base" not in tiles.columns:
            sums["base"] = first("row").over(window) * col("tile")
        return tiles.withColumns(sums).drop(*self.weights)


def split_at_tile_borders(edges: DataFrame, size: float) -> DataFrame:
    """Split edges by grid ``column`` and ``row``, and direct them left to right.

    A border belongs to the tile on its right or above it.
    """
    edge = Edge.columns()
    directed = edges.withColumns(reverse_edge_if(edge.x1 > edge.x2, edge)._asdict())
    pieces = _split_by_grid_row(
        _split_by_grid_column(
            _with_default_border_flags(directed).withColumn("tile", lit(size))
        )
    )
    return pieces.drop("tile", "enters", "floor_step")


def _border_crossing_code() -> Column:
    """Encode a piece's entry and exit borders, operand and interior side; null if it ends inside."""
    piece = Edge.columns()
    tile_size = col("tile")
    step = col("floor_step")
    right = (col("column") + 1) * tile_size
    top = (col("row") + 1) * tile_size
    start = when(col("enters"), 0).when(step < 0, 1).when(piece.y1 == top, 2)
    end = when(step > 0, 1).when(piece.y2 == top, 2).when(piece.x2 == right, 3)
    first_sign, second_sign = (signum(name) for name in OPERANDS)
    code = start + 4 * end + 16 * first_sign + 48 * second_sign
    return when((start != end) & (first_sign * second_sign == 0), code)


def _drop_covered_pieces(pieces: DataFrame, tile_keys: Sequence[str]) -> DataFrame:
    """Drop each piece of a bundle whose endpoints both lie on the interior side of another piece.

    The area that it covers stays covered, only with a lower winding number.
    """
    piece, step = Edge.columns(), col("floor_step")
    from_bottom = step.eqNullSafe(-1)
    top = (col("row") + 1) * col("tile")
    # Both sort keys increase as an endpoint moves along its border towards the interior side.
    inward = signum(col("first") + col("second"))
    start = (
        when(col("enters"), piece.y1).when(from_bottom, -piece.x1).otherwise(piece.x1)
    )
    end = when(step > 0, piece.x2).when(piece.y2 == top, -piece.x2).otherwise(piece.y2)
    window = Window.partitionBy(*tile_keys).orderBy(inward * start, inward * end)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_inner = col("is_bundle") & (
        F.min(inward * end).over(preceding_rows) <= inward * end
    )
    uncovers_corner = (col("is_inner") & (from_bottom == (inward > 0))).cast("int")
    dropped_weights = {
        name: F.sum(F.abs(name) * uncovers_corner).over(all_rows) for name in OPERANDS
    }
    return (
        pieces.withColumn("is_inner", is_inner.eqNullSafe(True))
        .withColumns(
            {
                f"{name}_below": col(f"{name}_below") - dropped_weights[name]
                for name in OPERANDS
            }
        )
        .filter(~col("is_inner"))
    )


def _with_default_border_flags(edges: DataFrame) -> DataFrame:
    return edges.withColumns(
        {"enters": lit(False), "floor_step": lit(None).cast("int")}
    )


def _explode_tile_range(low: Column, high: Column) -> Column:
    tile_size = col("tile")
    return explode(sequence(floor(low / tile_size), floor(high / tile_size)))


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)


def _split_by_grid_column(edges: DataFrame) -> DataFrame:
    """Split left-to-right edges at the borders of each grid ``column`` that they span.

    ``enters`` marks a piece that enters through its left border. If it or ``floor_step`` is already
    set, the value stays with the piece that contains the corresponding endpoint.
    """
    edge = Edge.columns()
    tile_size = col("tile")
    step = col("floor_step")
    left = col("column") * tile_size
    right = (col("column") + 1) * tile_size
    bbox = edge.box()
    y1, y2 = (_clamp(edge.y_at(x), bbox.ymin, bbox.ymax) for x in (left, right))
    has_bottom_endpoint = when(step < 0, edge.x1 >= left).otherwise(edge.x2 < right)
    return edges.withColumn(
        "column", _explode_tile_range(edge.x1, edge.x2)
    ).withColumns(
        {
            "enters": col("enters") | (edge.x1 < left),
            "floor_step": when(has_bottom_endpoint, step),
            "x1": greatest(edge.x1, left),
            "y1": when(edge.x1 < left, y1).otherwise(edge.y1),
            "x2": least(edge.x2, right),
            "y2": when(edge.x2 > right, y2).otherwise(edge.y2),
        }
    )


def _split_by_grid_row(strips: DataFrame) -> DataFrame:
    """Split the pieces from ``_split_by_grid_column`` at the borders of each ``row`` they span.

    ``floor_step`` is -1 for a piece that enters through its bottom border, and 1 for one that
    exits through it.
    """
    edge = Edge.columns()
    tile_size = col("tile")
    row = col("row")
    bottom = row * tile_size
    top = (row + 1) * tile_size

    def x_at(y: Column, endpoint_x: Column, endpoint_y: Column) -> Column:
        interpolated_x = Edge(edge.y1, edge.x1, edge.y2, edge.x2).y_at(y)
        return (
            when(y == endpoint_y, endpoint_x).otherwise(
                _clamp(interpolated_x, edge.x1, edge.x2)
            )
            + 0.0
        )

    y1, y2 = (_clamp(y, bottom, top) for y in (edge.y1, edge.y2))
    step = (
        when(edge.y1 < bottom, -1)
        .when(edge.y2 < bottom, 1)
        .otherwise(col("floor_step"))
    )
    return strips.withColumn("row", _explode_tile_range(edge.y1, edge.y2)).withColumns(
        {
            "enters": col("enters") & (floor(edge.y1 / tile_size) == row),
            "floor_step": step,
            "x1": x_at(y1, edge.x1, edge.y1),
            "y1": y1,
            "x2": x_at(y2, edge.x2, edge.y2),
            "y2": y2,
        }
    )
