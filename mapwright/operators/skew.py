"""Joins that handle data skew by salting hot keys or broadcasting the small side."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from mapwright.session import checkpoint, get_parallelism

# A key gets one salt bucket per this many input rows or output pairs, whichever needs more buckets.
ROWS_PER_SALT_BUCKET = 4096
PAIRS_PER_SALT_BUCKET = 32768
# Buckets are hash-partitioned, so several are needed per task to avoid idle tasks.
SALT_BUCKETS_PER_TASK = 8
BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    both_sides: bool = False,
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to spread their rows across tasks.

    The keys of ``left`` are counted first, so it should be cheap to read twice. Only hot keys are
    salted, and only their matching rows are replicated. With ``both_sides``, an inner join also
    counts ``right``, and salts the keys that are hot there or that produce many output pairs.
    """
    if how != "inner" and (both_sides or not how.startswith("left")):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of a copied side."
        )
    hot_keys = _find_hot_keys(left, right if both_sides else None, keys, rows_per_share)
    join_keys = list(keys)
    if hot_keys.num_rows:
        # There is at most one hot key per task, so this is always small enough to broadcast.
        hot_keys_df = broadcast(left.sparkSession.createDataFrame(hot_keys))
        left = _add_salt(left, keys, hot_keys_df, col("_splits_left"))
        right = _add_salt(right, keys, hot_keys_df, ~col("_splits_left"))
        join_keys.append("_salt")
    if both_sides:
        # Small inputs can produce many pairs, so prevent Spark from coalescing partitions by size.
        num_tasks = get_parallelism(left.sparkSession)
        left = left.repartition(num_tasks, *join_keys)
        right = right.repartition(num_tasks, *join_keys)
    return left.join(right.hint("merge"), join_keys, how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually small, e.g. one row per town or file.

    Broadcast the lookup if its estimated size is within ``broadcast_bytes``; otherwise use a
    salted join.
    """
    lookup = checkpoint(lookup)
    lookup_bytes = lookup.agg(F.sum(estimate_row_bytes())).first()[0] or 0
    if lookup_bytes <= broadcast_bytes:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def estimate_row_bytes() -> Column:
    """Estimate a row's size conservatively as its byte length in JSON."""
    return octet_length(to_json(struct("*")))


def _find_hot_keys(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str], rows_per_bucket: int
) -> pa.Table:
    """Return each hot key's hash, its salt bucket count, and whether its left side is the larger.

    With n tasks, only the n heaviest keys are needed: any other has less than one task's workload.
    """
    num_tasks = get_parallelism(left.sparkSession)
    key_hash = xxhash64(*keys).alias("_key")
    keys_df = left.select(key_hash, lit(True).alias("is_left"))
    if right is not None:
        keys_df = keys_df.union(right.select(key_hash, lit(False)))
    n_left = count_if("is_left")
    n_right = count_if(~col("is_left"))
    load = greatest(
        greatest(n_left, n_right) / rows_per_bucket,
        n_left / PAIRS_PER_SALT_BUCKET * n_right,
    )
    num_buckets = ceil(least("load", lit(SALT_BUCKETS_PER_TASK * num_tasks)))
    return (
        keys_df.groupBy("_key")
        .agg(load.alias("load"), (n_left >= n_right).alias("_splits_left"))
        .filter(col("load") > 1)
        .orderBy(desc("load"), "_key")
        .limit(num_tasks)
        .select("_key", num_buckets.alias("_shares"), "_splits_left")
        .toArrow()
    )


def _add_salt(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, is_split: Column
) -> DataFrame:
    """Add ``_salt``: hash a hot key's rows to one bucket if ``is_split``, else replicate to all."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    num_buckets = coalesce("_shares", lit(1))
    hashed_salt = array(pmod(xxhash64(*hashable_cols), num_buckets))
    salts = when(is_split, hashed_salt).otherwise(sequence(lit(0), num_buckets - 1))
    return df.join(hot_keys_df, xxhash64(*keys) == col("_key"), "left").select(
        *df.columns, explode(salts).alias("_salt")
    )
