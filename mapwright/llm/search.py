"""Exact top-k inner product search with pivot-based pruning (LAESA; Micó et al., 1994).

Each candidate block stores its candidates' distances to a set of well-separated pivots. By the
triangle inequality, the largest difference between a query's and a candidate's distance to any
pivot is a lower bound on the distance between them. Combined with their norms, this gives an upper
bound on their inner product. Candidates are scored in descending order of that bound, stopping once
no remaining candidate can reach the k-th best score.

Query blocks are cross-joined with candidate blocks, which bounds each task's memory and runtime and
limits its output to k rows per query and block. Pruning is data-dependent: it works well on
clustered vectors and poorly on vectors spread uniformly across all dimensions.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from mapwright.functions.arrays import total
from mapwright.llm.batches import expand_counts, get_value_sizes
from mapwright.llm.rows import named
from mapwright.operators.layers import with_columns_once
from mapwright.session import checkpoint, get_parallelism, run_concurrently

NUM_PIVOTS = 32
# Candidate block sizing: approximate maximum number of vector components, and preferred minimum rows.
BLOCK_VALUES = 2**22
MIN_BLOCK_ROWS = 512
QUERIES_PER_BLOCK = 4096
# The inner product of two vectors with squared norms below this limit fits in a long.
MAX_SQUARED_LENGTH = 2.0**62
# Pivot distances are float32, so bounds are relaxed by this relative tolerance to remain valid.
ROUNDING_TOLERANCE = 1e-6
# float32 represents integers exactly up to twice this limit and multiplies much faster than int64.
FLOAT32_EXACT_LIMIT = 2.0**23
INITIAL_BATCH_SIZE = 64
# Number of candidates whose vectors or pivot distances fit in the CPU cache.
CACHED_ROWS = 4096


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null, NaN or infinite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    exclude_own: bool = True,
    pivots: int = NUM_PIVOTS,
    block_values: int = BLOCK_VALUES,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the 1-based ``rank``, key and ``score`` of the top k candidates per ``query_id``.

    Both inputs need an integer key and an integer vector. The score is the exact inner product,
    with ties broken by ascending key. ``exclude_own`` skips the candidate with the query's own key.
    If there are fewer than k candidates, all are returned. An empty input gives an empty result.

    Rows are dropped if the key, the vector or any component is null, or if the vector's norm is at
    least 2**31, since scores could overflow. Rows are deduplicated by key, keeping the minimum
    vector. Shorter vectors are zero-padded. Other columns are ignored.
    """
    if min(k, pivots) < 1:
        raise ValueError("Both k and the number of pivots must be positive.")
    spark = candidates.sparkSession
    (queries, query_count, _), (candidates, candidate_count, width) = run_concurrently(
        spark,
        lambda: _filter_valid_vectors(queries, key, vector),
        lambda: _filter_valid_vectors(candidates, key, vector),
    )
    min_blocks = min(get_parallelism(spark), candidate_count // MIN_BLOCK_ROWS)
    num_blocks = max(1, min_blocks, math.ceil(candidate_count * width / block_values))
    num_query_blocks = max(1, math.ceil(query_count / queries_per_block))

    def partition_by_cell(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(hash_col, pmod(xxhash64("id"), lit(num_buckets)).cast("int"))
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        df = df.withColumn(
            "cell", col("query_block").cast("long") * num_blocks + col("block")
        )
        # Cells are small but CPU-heavy, so set the partition count to stop AQE coalescing by size.
        return df.repartition(
            min(4 * num_blocks * num_query_blocks, 4 * get_parallelism(spark)), "cell"
        )

    query_groups = partition_by_cell(
        queries, "query_block", num_query_blocks, "block", num_blocks
    ).groupBy("cell")
    candidate_groups = partition_by_cell(
        candidates, "block", num_blocks, "query_block", num_query_blocks
    ).groupBy("cell")
    matches_df = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_block(left, right, k, pivots, exclude_own),
        "query_id long, id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = matches_df.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked_df.select("query_id", "rank", col("id").alias(key), "score")


class PivotTable:
    """A candidate block and its distances to pivots selected by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivot_count: int) -> None:
        self.ids, self.vectors = ids, vectors
        self.scored = 0
        points = vectors.astype(np.float64)
        self._squares = np.einsum("ij,ij->i", points, points)
        pivot_indices = []
        distances = []
        min_distances = self._squares
        while len(pivot_indices) < min(pivot_count, len(ids)):
            pivot_indices.append(min_distances.argmax())
            distances.append(np.linalg.norm(points - points[pivot_indices[-1]], axis=1))
            min_distances = (
                np.minimum(min_distances, distances[-1])
                if len(distances) > 1
                else distances[0]
            )
        self._pivots = points[pivot_indices]
        self._distances = np.array(distances, np.float32)
        self._diameter, self._longest = (
            float(self._distances.max()),
            self._squares.max() ** 0.5,
        )
        self._singles = vectors.astype(np.float32)

    def upper_bounds(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's inner product with the query."""
        point = query.astype(np.float64)
        pivot_distances = np.linalg.norm(self._pivots - point, axis=1)
        max_diffs = np.empty(len(self.ids), np.float32)
        query_distances = pivot_distances.astype(np.float32)[:, None]
        for start in range(0, len(max_diffs), CACHED_ROWS):
            diffs = self._distances[:, start : start + CACHED_ROWS] - query_distances
            np.abs(diffs, out=diffs).max(
                axis=0, out=max_diffs[start : start + CACHED_ROWS]
            )
        lower_bounds = np.maximum(
            max_diffs - ROUNDING_TOLERANCE * (self._diameter + pivot_distances.max()), 0
        )
        return (
            (point @ point + self._squares) * (1 + ROUNDING_TOLERANCE) - lower_bounds**2
        ) / 2

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k ids and scores by descending score, skipping ``exclude_id``."""
        bounds = self.upper_bounds(query)
        pending = np.argsort(-bounds)
        pending = pending[self.ids[pending] != exclude_id]
        ids = scores = np.zeros(0, np.int64)
        batch_size = INITIAL_BATCH_SIZE
        vectors = self.vectors
        # float32 is exact here because no partial sum can exceed the product of the two norms.
        if self._longest * np.linalg.norm(query) < FLOAT32_EXACT_LIMIT:
            vectors = self._singles
            query = query.astype(np.float32)
        negated_bounds = -bounds[pending]
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            negated_bounds = negated_bounds[batch_size:]
            batch_size = min(2 * batch_size, CACHED_ROWS)
            self.scored += len(batch)
            batch_scores = (vectors.take(batch, axis=0) @ query).astype(np.int64)
            if len(ids) == k:
                batch = batch[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                # Keep candidates whose bound equals the k-th score: they may win the tie-break on id.
                pending = pending[
                    : np.searchsorted(negated_bounds, -scores[-1], side="right")
                ]
        return ids, scores


def _filter_valid_vectors(
    df: DataFrame, key: str, vector: str
) -> tuple[DataFrame, int, int]:
    """Return the valid rows deduplicated by key, their count and the maximum vector dimension."""
    df = df.select(named(key).cast("long").alias("id"), named(vector).alias("given"))
    df = with_columns_once(df, vector=col("given").cast("array<long>"))
    # A null component makes the sum null, so the filter drops that row too.
    squared_norm = total(col("vector"), lambda value: value.cast("double") * value)
    df = df.filter(col("id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH))
    df = checkpoint(df.groupBy("id").agg(F.min("vector").alias("vector")))
    count, width = df.agg(F.count("*"), F.max(size("vector"))).first()
    return df, count, width or 0


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, pivots: int, exclude_own: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        width = max(
            get_value_sizes(side["vector"]).max() for side in (queries, candidates)
        )
        to_matrix = partial(_to_padded_matrix, width=width)
        pivot_table = PivotTable(
            candidates["id"].to_numpy(), to_matrix(candidates["vector"]), pivots
        )
        for query_id, query in zip(
            queries["id"].to_pylist(), to_matrix(queries["vector"])
        ):
            ids, scores = pivot_table.search(
                query, k, query_id if exclude_own else None
            )
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[expand_counts(get_value_sizes(vectors))] = (
        vectors.combine_chunks().flatten().to_numpy()
    )
    return matrix
