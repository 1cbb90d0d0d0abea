"""Place rows on shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a straw from the hash of the row's key and the child's name, scaled
by its weight, and the longest straw wins (the "straw2" rule of CRUSH; Weil et al., 2006). A child
wins in proportion to its weight, and its straw does not depend on its siblings. So when weights
change, a row can only leave a subtree that lost weight or enter one that gained it.

Built from SQL functions alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    inline,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from mapwright.functions.arrays import nested_literal, let
from mapwright.llm.rows import named, unpack_row, pack_row
from mapwright.session import get_parallelism

SHARD_TYPE = "array<struct<name:int,weight:double>>"
RACK_TYPE = f"array<struct<name:int,weight:double,children:{SHARD_TYPE}>>"
REGION_TYPE = f"array<struct<name:int,weight:double,children:{RACK_TYPE}>>"
# Shards are numbered in stripes. Several for each task even out the luck of hashing them to tasks.
STRIPES_PER_TASK = 16


class Shard(NamedTuple):
    """A leaf of the tree. A rack or region weighs as much as its shards together."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    shards: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Shards of equal weight, numbered from 0, that fill one rack and region after the other.

    When all regions are full, the next shard opens a new one, and rows move to it and nowhere else.
    A shard added to a part-filled region also draws a few rows to its neighbours there.
    """
    racks = (shard // shards_per_rack for shard in range(shards))
    return [
        Shard(rack // racks_per_region, rack, shard) for shard, rack in enumerate(racks)
    ]


def place(key: Column, tree: Sequence[Shard]) -> Column:
    """The struct of ``region``, ``rack`` and ``shard`` for a key; null is a key like any other.

    A shard of weight 0 gets no rows.
    """
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("Each shard may stand in the tree only once.")
    if any(leaf.weight < 0 for leaf in tree) or not any(
        leaf.weight > 0 for leaf in tree
    ):
        raise ValueError(
            "No weight may be negative, and at least one must be positive."
        )

    def descend(children: Column, path: list[Column]) -> Column:
        def arrive(child: Column) -> Column:
            longer = [*path, child["name"].alias(Shard._fields[len(path)])]
            return (
                struct(*longer)
                if len(longer) == 3
                else descend(child["children"], longer)
            )

        return let(_select_by_straw2(children, key, len(path)), arrive)

    return descend(
        nested_literal(
            _build_tree_level([leaf for leaf in tree if leaf.weight]), REGION_TYPE
        ),
        [],
    )


def assign_shards(
    rows: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    order: str | None = None,
) -> DataFrame:
    """Add each row's ``region``, ``rack`` and ``shard``, and its ``slot`` there, gapless from 0.

    Rows with equal keys, null included, share a shard. Slots follow the hash of ``order``, which
    should tell rows apart and defaults to the key; rows that tie in it get consecutive slots in any
    order. No task numbers a whole shard, and no result depends on partitioning. Other columns pass
    through untouched, except that the new ones replace those of the same name. An empty table gives
    an empty result. The input is read twice, the first time only for those two columns.
    """
    stripes = -(-STRIPES_PER_TASK * get_parallelism(rows.sparkSession) // len(tree))
    rank = xxhash64(named(order or key), lit("slot"))
    placed = rows.select(
        pack_row(rows),
        inline(array(place(named(key), tree))),
        rank.alias("rank"),
        shiftright(rank, 64 - stripes.bit_length()).alias("stripe"),
    )
    earlier = Window.partitionBy("shard").orderBy("stripe")
    starts = placed.groupBy("shard", "stripe").count()
    starts = starts.withColumn("start", F.sum("count").over(earlier) - col("count"))
    within = row_number().over(Window.partitionBy("shard", "stripe").orderBy("rank"))
    # The broadcast side has a few rows per task or shard, however many rows are placed.
    numbered = placed.join(broadcast(starts), ["shard", "stripe"])
    numbered = numbered.withColumn("slot", col("start") + within - 1)
    return unpack_row(numbered, "region", "rack", "shard", "slot")


def _select_by_straw2(children: Column, key: Column, level: int) -> Column:
    def straw(child: Column, index: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key, lit(level), child["name"]), 11)
        return struct(log((bits + 1) / 2.0**53) / child["weight"], index.alias("index"))

    return children[array_max(transform(children, straw))["index"]]


def _build_tree_level(leaves: Sequence[Shard], level: int = 0) -> list[dict]:
    """The nodes of one level above these leaves, each with its weight and children."""
    groups: dict[int, list[Shard]] = {}
    for leaf in sorted(leaves):
        groups.setdefault(leaf[level], []).append(leaf)
    return [
        {"name": name, "weight": float(sum(leaf.weight for leaf in group))}
        | ({"children": _build_tree_level(group, level + 1)} if level < 2 else {})
        for name, group in groups.items()
    ]
