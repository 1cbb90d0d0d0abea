"""Group near-duplicate texts by the Hamming distance of their SimHash (Charikar, 2002).

Similar fingerprints are found with multi-index hashing (Norouzi, Punjani and Fleet, 2012). Each
half of a fingerprint is the key of one hash table. Two fingerprints within distance d differ by at
most d // 2 bits in one of their halves, so probing both tables with Hamming balls of that radius
has no false negatives. Candidates are then verified on all 64 bits.

Fingerprints are deduplicated first. Buckets that are still oversized are re-indexed on their
remaining bits, which bounds the number of candidates per probe. Each task reduces the edges it
finds to a spanning forest, so the full set of pairs within a group is never materialised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from mapwright.functions.arrays import nested_literal
from mapwright.llm.batches import map_batches
from mapwright.llm.rows import named, unpack_row, pack_row
from mapwright.operators.components import (
    connected_components,
    local_connected_components,
)
from mapwright.operators.layers import with_columns_once
from mapwright.operators.skew import salted_join, lookup_join
from mapwright.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_LIMIT = 256
# Long texts are split into words in chunks of roughly this many bytes.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a full text of any length, as a signed long.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the space-joined shingles, counting duplicates. A text shorter
    than one shingle is hashed as a single shingle. Null texts and texts without words return 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        bits = np.array([_majority_bits(text, shingle_words) for text in encoded])
        return pa.array(np.packbits(bits).view(np.int64))

    return map_batches(text, lambda: fingerprint_batch, "long")


def near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the minimum key in its group.

    Fingerprints within ``max_distance`` bits of each other are grouped transitively. Null and empty
    texts have fingerprint 0. Duplicate rows are preserved. ``component_id`` is null only if every
    key in the group is null. Other columns are ignored. An empty input gives an empty result.
    """
    fingerprints_df = documents.select(
        named(key).alias("key"),
        simhash(named(text), shingle_words).alias("fingerprint"),
    )
    grouped_df = _with_group_min_key(checkpoint(fingerprints_df), max_distance)
    return grouped_df.select("key", "fingerprint", "first").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicates`` group, preserving all columns.

    Keeps the row with the lowest key, nulls last. Ties are broken by the hash of the text, and any
    remaining ties arbitrarily.
    """
    dedup_key = struct(
        named(key).isNull().alias("is_null"),
        named(key).alias("value"),
        xxhash64(named(text)).alias("text_hash"),
    ).alias("key")
    fingerprints_df = documents.select(
        dedup_key, simhash(named(text), shingle_words).alias("fingerprint")
    )
    grouped_df = _with_group_min_key(checkpoint(fingerprints_df), max_distance)
    # List only keys that have rows to drop. While there are few, the texts need not be shuffled.
    duplicates_df = checkpoint(
        grouped_df.groupBy("key")
        .agg(
            bool_and(col("key") == col("first")).alias("stays"),
            count("*").alias("rows"),
        )
        .filter(~col("stays") | (col("rows") > 1))
    )
    packed_df = documents.select(pack_row(documents), dedup_key)
    deduplicated_df = lookup_join(
        packed_df, duplicates_df.select("key"), ["key"], "left_anti"
    )
    tied_keys_df = duplicates_df.filter("stays")
    if not tied_keys_df.isEmpty():
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("rows"))
        tied_rows_df = lookup_join(packed_df, tied_keys_df, ["key"]).withColumn(
            "turn", row_number
        )
        deduplicated_df = deduplicated_df.select("row").union(
            tied_rows_df.filter(col("turn") == 1).select("row")
        )
    return unpack_row(deduplicated_df)


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each ``fingerprint`` that has a neighbour within ``max_distance``, and its ``component``.

    A connected component is labelled by its minimum fingerprint. The input fingerprints must be
    distinct. ``bucket_limit`` does not affect the result.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            f"The Hamming balls for a distance of {max_distance} are not small."
        )
    index_df = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), col("fingerprint").alias("open_bits")
    )
    probes_df = index_df.withColumn("allowance", lit(max_distance))
    candidate_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        index_df = _explode_to_buckets(index_df, width, 0)
        probes_df = _explode_to_buckets(probes_df, width, max_distance // 2)
        oversized_df = (
            index_df.groupBy("bucket").count().filter(col("count") > bucket_limit)
        )
        oversized_df = checkpoint(oversized_df.select("bucket"))
        # Distinct fingerprints in a bucket differ in their remaining bits, so buckets shrink with width.
        if width == 1 or oversized_df.isEmpty():
            candidate_dfs.append(probes_df.join(_group_by_bucket(index_df), "bucket"))
            break
        # Salt the join: members of an oversized bucket all probe the same neighbours, creating hot keys.
        small_probes_df, small_index_df = (
            _filter_by_buckets(df, oversized_df, "left_anti")
            for df in (probes_df, index_df)
        )
        candidate_dfs.append(
            salted_join(small_probes_df, _group_by_bucket(small_index_df), ["bucket"])
        )
        probes_df, index_df = (
            checkpoint(_filter_by_buckets(df, oversized_df, "left_semi"))
            for df in (probes_df, index_df)
        )

    fingerprint = col("fingerprint")
    neighbours = F.filter(
        "members",
        lambda member: bit_count(member.bitwiseXOR(fingerprint)).between(
            1, max_distance
        ),
    )
    verified_df = with_columns_once(
        reduce(DataFrame.unionByName, candidate_dfs), close=neighbours
    )
    edges_df = (
        verified_df.filter(F.size("close") > 0)
        .select("fingerprint", "close")
        .mapInArrow(_iter_spanning_edges, "source long, target long")
    )
    return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return 2 * bit_counts > num_shingles


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each chunk of the text."""
    words, is_short = [], True
    for chunk in TEXT_CHUNK_PATTERN.finditer(text):
        words = words[max(len(words) - size + 1, 0) :] + chunk[0].lower().split()
        is_short &= len(words) < size
        yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
    if is_short and words:
        yield iter([b" ".join(words)])


def _with_group_min_key(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``first``, the minimum ``key`` in the connected component of each row's ``fingerprint``."""
    distinct_df = checkpoint(
        df.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
    )
    duplicates_df = checkpoint(
        distinct_df.join(
            hamming_components(distinct_df, max_distance), "fingerprint", "left"
        )
        .filter((col("copies") > 1) | col("component").isNotNull())
        .select(
            "fingerprint", "key", coalesce("component", "fingerprint").alias("group")
        )
    )
    min_keys_df = duplicates_df.groupBy("group").agg(F.min("key").alias("first"))
    min_keys_df = lookup_join(duplicates_df, min_keys_df, ["group"]).select(
        "fingerprint", "first"
    )
    grouped_df = lookup_join(df, min_keys_df, ["fingerprint"], "left")
    return grouped_df.withColumn("first", coalesce("first", "key"))


def _explode_to_buckets(df: DataFrame, width: int, radius: int) -> DataFrame:
    """Explode each row into the buckets within ``radius`` bits of either half of ``open_bits``."""
    low = col("open_bits").bitwiseAND(2**width - 1)
    high = shiftrightunsigned("open_bits", width)
    is_low, mask = col("is_low"), col("mask")
    segment = when(is_low, low).otherwise(high)
    flip_masks = [
        sum(2**bit for bit in flipped_bits)
        for distance in range(radius + 1)
        for flipped_bits in combinations(range(width), distance)
    ]
    df = df.withColumn("is_low", explode(lit([True, False])))
    df = df.withColumn("mask", explode(nested_literal(flip_masks, "array<long>")))
    if radius:
        df = df.filter(2 * bit_count(mask) <= col("allowance"))
        df = df.withColumn("allowance", col("allowance") - bit_count(mask))
    if width == 32:
        # At the top level every fingerprint is both indexed and probed, so one direction per pair suffices.
        df = df.filter(segment.bitwiseXOR(mask) <= segment)
    bucket = xxhash64("bucket", is_low, segment.bitwiseXOR(mask))
    df = df.withColumns(
        {"bucket": bucket, "open_bits": when(is_low, high).otherwise(low)}
    )
    return df.drop("is_low", "mask")


def _filter_by_buckets(df: DataFrame, buckets_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, buckets_df, ["bucket"], how)


def _group_by_bucket(index_df: DataFrame) -> DataFrame:
    return index_df.groupBy("bucket").agg(collect_list("fingerprint").alias("members"))


def _iter_spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints, neighbours = batch.columns
        sources = fingerprints.take(neighbours.value_parent_indices()).to_numpy()
        nodes, roots = local_connected_components(
            sources, neighbours.flatten().to_numpy()
        )
        yield pa.record_batch({"source": roots, "target": nodes}).filter(nodes != roots)
