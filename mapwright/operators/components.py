"""Connected components by iterative local contraction.

Each task finds the components of its partition of the links and labels them with their minimum node
ID. Only nodes that appear in multiple partitions link those labels to each other, so the next pass
has a much smaller graph. Long chains and high-degree nodes both contract within a few passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from mapwright.operators.skew import salted_join
from mapwright.session import checkpoint, get_parallelism

LINKS_PER_TASK = 1_000_000
LABELS_SCHEMA = "node long, component long"


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum node ID reachable from it.

    ``links`` has the non-null bigint columns ``source`` and ``target``. Links are undirected, and a
    self-loop just adds the node to the graph.
    """
    links = checkpoint(links.select("source", "target"))
    num_partitions = max(
        get_parallelism(links.sparkSession), math.ceil(links.count() / links_per_task)
    )
    labels_by_pass = []
    while num_partitions > 1:
        labels = (
            _label_per_partition(links, num_partitions)
            .groupBy("node")
            .agg(collect_set("component").alias("all"))
        )
        labels = checkpoint(labels.withColumn("name", array_min("all")))
        labels_by_pass.append(labels.select("node", "name"))
        links = checkpoint(
            labels.select(col("name").alias("source"), explode("all").alias("target"))
            .filter(col("source") != col("target"))
            .distinct()
        )
        num_partitions = math.ceil(links.count() / links_per_task)

    # The last count confirmed that the remaining links fit in a single partition.
    components = checkpoint(
        links.repartition(1).mapInArrow(_label_nodes, LABELS_SCHEMA)
    )
    for labels in reversed(labels_by_pass):
        # Salt the join: if a high-degree node has the minimum ID, every task uses it as a label.
        relabelled = salted_join(
            labels, components.toDF("name", "component"), ["name"], "left"
        )
        components = checkpoint(
            relabelled.select("node", coalesce("component", "name").alias("component"))
        )
    return components


def local_connected_components(
    source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in one partition and the minimum node ID reachable from each."""
    nodes, (source, target) = np.unique(np.stack([source, target]), return_inverse=True)
    parent = np.arange(len(nodes))
    while len(source):
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[source] != parent[target]
        source = parent[source[is_unmerged]]
        target = parent[target[is_unmerged]]
    return nodes, nodes[parent]


def _label_per_partition(links: DataFrame, num_partitions: int) -> DataFrame:
    """Label the nodes within each partition.

    Range partitioning co-locates a node's links but still splits those of a high-degree node.
    """
    symmetric_links = links.union(links.select("target", "source"))
    return symmetric_links.repartitionByRange(
        num_partitions, "source", "target"
    ).mapInArrow(_label_nodes, LABELS_SCHEMA)


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, component_ids = local_connected_components(*np.hstack(endpoints))
        yield pa.record_batch({"node": nodes, "component": component_ids})
