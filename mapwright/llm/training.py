"""Shared classifier training utilities: the holdout split, bounded sampling and the optimiser."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    col,
    crc32,
    struct,
    xxhash64,
)

from mapwright.functions.arrays import nested_literal

NUM_FOLDS = 5

Weights = dict[str, np.ndarray]


def is_held_out(key: Column) -> Column:
    """Return true for the one-fifth of keys whose labels are held out for evaluation."""
    return crc32(key.cast("string").cast("binary")) % NUM_FOLDS == 0


def bounded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Sample at most ``size`` rows with the lowest key hashes, independent of partitioning.

    Keys are sampled first, reading only the key column, and then applied as a filter that is pushed
    down to the scans below any join. Other columns are therefore shuffled only for sampled rows.
    """
    key_hash = xxhash64(key)
    # Prefilter hashes far above the expected cutoff so each task need not send its own lowest ones.
    fraction = (2 * size + 64) / max(
        df.agg(approx_count_distinct(key_hash)).first()[0], 1
    )
    hashes_df = df.select(key_hash.alias("draw")).filter(
        col("draw") / 2.0**64 + 0.5 <= fraction
    )
    lowest_hashes = [
        row.draw for row in hashes_df.distinct().orderBy("draw").limit(size).collect()
    ]
    is_sampled = array_contains(nested_literal(lowest_hashes, "array<long>"), key_hash)
    sampled_df = df.filter((key_hash <= max(lowest_hashes, default=0)) & is_sampled)
    # Deduplicate by key so that duplicate rows cannot exceed the size limit.
    min_values = F.min(struct(*df.drop(key).columns)).alias("others")
    return sampled_df.groupBy(key).agg(min_values).select(key, "others.*")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero over ``steps``."""

    def __init__(self, weights: Weights, rate: float, steps: int) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Update the weights in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        learning_rate *= math.sqrt(1 - 0.999**self._taken) / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )
