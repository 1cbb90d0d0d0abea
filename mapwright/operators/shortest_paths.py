"""Shortest path costs for many origin-destination pairs (trips) in a directed spatial graph.

The graph is partitioned into *cells* with a bounded number of nodes: small connected components
stay intact, and large ones are split along a Z-order curve. Each iteration runs Dijkstra's
algorithm within a cell from a trip's entry nodes, and the search continues only from exits whose
cost improved. This takes one iteration per cell boundary that a path crosses rather than one per
link, and no state is stored for a cell's interior nodes.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from mapwright.operators.components import connected_components
from mapwright.operators.numbering import number_rows
from mapwright.operators.skew import salted_join, lookup_join
from mapwright.session import checkpoint, get_parallelism
from mapwright.sources.store import Store

NODES_PER_CELL = 50_000
# A cell with more trips than this is replicated across several tasks.
TRIPS_PER_TASK = 256
# Z-order grid resolution, in map units. The curve wraps around after 2**20 steps per axis.
CURVE_STEP, CURVE_BITS = 64.0, 20

TRIP_KEYS = ["start", "goal"]
# A label records the cost at which a trip has reached a node.
LABEL_SCHEMA = pa.schema(
    dict.fromkeys([*TRIP_KEYS, "node", "cell"], pa.int64()) | {"cost": pa.float64()}
)


def compute_shortest_path_costs(
    links: DataFrame,
    positions: DataFrame,
    trips: DataFrame,
    nodes_per_cell: int = NODES_PER_CELL,
) -> DataFrame:
    """Return the minimum ``cost`` for each distinct, reachable ``start`` and ``goal`` in ``trips``.

    ``links`` are directed from ``source`` to ``target`` with a non-negative ``cost``; none of these
    may be null. ``positions`` provides ``x`` and ``y`` per ``node``. The positions and cell size
    affect only performance. A trip from a node to itself costs 0.
    """
    links = checkpoint(
        links.groupBy("source", "target").agg(F.min("cost").alias("cost"))
    )
    trips = checkpoint(trips.select(*TRIP_KEYS).dropna().distinct())
    nodes = _assign_cells(connected_components(links), positions, nodes_per_cell)
    for node_col, cell_col in (("source", "cell"), ("target", "next_cell")):
        cells = nodes.select(col("node").alias(node_col), col("cell").alias(cell_col))
        links = checkpoint(salted_join(links, cells, [node_col]))

    is_self_trip = col("start") == col("goal")
    is_at_goal = col("node") == col("goal")
    starts = nodes.withColumn("start", col("node"))
    starts = salted_join(trips.filter(~is_self_trip), starts, ["start"])
    goals = nodes.select(col("node").alias("goal"), "component")
    labels = frontier = checkpoint(
        salted_join(checkpoint(starts), goals, goals.columns)
        .withColumn("cost", lit(0.0))
        .select(*LABEL_SCHEMA.names)
    )
    # Unlike a checkpoint, a table has accurate size statistics. Estimates would compound per iteration.
    labels_table = Store(links.sparkSession).table("labels")
    while not frontier.isEmpty():
        new_labels = _propagate_labels(links, frontier, labels.filter(is_at_goal))
        previous_labels = labels.select(
            *LABEL_SCHEMA.names, col("cost").alias("before")
        )
        labels = labels_table.replace(
            previous_labels.unionByName(new_labels, allowMissingColumns=True)
            .groupBy(*TRIP_KEYS, "node", "cell")
            .agg(F.min("cost").alias("cost"), F.min("before").alias("before"))
        )
        frontier = labels.filter(~col("cost").eqNullSafe(col("before")) & ~is_at_goal)
    trip_costs = labels.filter(is_at_goal).select(*TRIP_KEYS, "cost")
    return trip_costs.union(trips.filter(is_self_trip).withColumn("cost", lit(0.0)))


def _assign_cells(
    nodes: DataFrame, positions: DataFrame, nodes_per_cell: int
) -> DataFrame:
    """Add each node's ``cell``. Small components are hashed into shared cells with negative IDs."""
    component_sizes = checkpoint(nodes.groupBy("component").count())
    large_components = component_sizes.filter(col("count") > nodes_per_cell)
    total_nodes, max_size = (
        component_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    num_shared_cells = 4 * max(
        get_parallelism(nodes.sparkSession), total_nodes // nodes_per_cell
    )
    shared_cell = -1 - pmod(xxhash64("component"), lit(num_shared_cells))
    if max_size <= nodes_per_cell:
        return nodes.withColumn("cell", shared_cell)
    nodes = lookup_join(nodes, large_components, ["component"], "left")
    is_large = col("count").isNotNull()
    z_values = positions.groupBy("node").agg(
        F.min(_z_order(col("x"), col("y"))).alias("z")
    )
    large_nodes = nodes.filter(is_large).join(z_values, "node", "left")
    ranked = number_rows(large_nodes, ["component", "z", "node"], "rank", start=0)
    partitioned = ranked.select(
        "node", "component", floor(col("rank") / nodes_per_cell).alias("cell")
    )
    return checkpoint(
        partitioned.union(
            nodes.filter(~is_large).select("node", "component", shared_cell)
        )
    )


def _z_order(x: Column, y: Column) -> Column:
    bits = (
        shiftleft(floor(ordinate / CURVE_STEP).bitwiseAND(2**bit), bit + axis)
        for axis, ordinate in enumerate((x, y))
        for bit in range(CURVE_BITS)
    )
    return reduce(add, bits)


def _propagate_labels(
    links: DataFrame, frontier: DataFrame, goal_labels: DataFrame
) -> DataFrame:
    """Expand the frontier and return labels where trips exit their cell or reach their goal."""
    cost_limits = goal_labels.select(*TRIP_KEYS, col("cost").alias("limit"))
    entries = frontier.join(cost_limits, TRIP_KEYS, "left").fillna(math.inf, "limit")
    entries = checkpoint(entries.filter(col("cost") < col("limit")))
    num_buckets = ceil(count_distinct(*TRIP_KEYS) / TRIPS_PER_TASK).alias("shares")
    bucket_counts = entries.groupBy("cell").agg(num_buckets)
    hashed_salt = pmod(xxhash64(*TRIP_KEYS), col("shares"))
    exploded_salt = explode(sequence(lit(0).cast("long"), col("shares") - 1))
    grouped_links, grouped_entries = (
        lookup_join(df, bucket_counts, ["cell"])
        .withColumn("share", salt)
        .repartition(get_parallelism(links.sparkSession), "cell", "share")
        .groupBy("cell", "share")
        for df, salt in ((links, exploded_salt), (entries, hashed_salt))
    )
    schema = "start long, goal long, node long, cell long, cost double"
    return grouped_links.cogroup(grouped_entries).applyInArrow(_search_cell, schema)


def _search_cell(links: pa.Table, entries: pa.Table) -> pa.Table:
    def iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
        return zip(*(table[name].to_pylist() for name in columns))

    adjacency = defaultdict(list)
    queues = defaultdict(list)
    for source, *link in iter_rows(links, "source", "cost", "target", "next_cell"):
        adjacency[source].append(link)
    for *trip, cost, node, cell in iter_rows(
        entries, *TRIP_KEYS, "limit", "cost", "node", "cell"
    ):
        heapq.heappush(queues[(*trip, cell)], (cost, node, cell))

    labels = []
    for (start, goal, limit, current_cell), queue in queues.items():
        visited = set()
        while queue and queue[0][0] < limit and goal not in visited:
            cost, node, cell = heapq.heappop(queue)
            if node in visited:
                continue
            visited.add(node)
            if node == goal or cell != current_cell:
                labels.append(
                    dict(zip(LABEL_SCHEMA.names, (start, goal, node, cell, cost)))
                )
            for link_cost, target, next_cell in adjacency.get(node, ()):
                if target not in visited:
                    heapq.heappush(queue, (cost + link_cost, target, next_cell))
    return pa.Table.from_pylist(labels, LABEL_SCHEMA)
