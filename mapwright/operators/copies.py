"""Find spatially equal features, or deduplicate them before a join.

Deduplication matters when thousands of rows share a position or shape, because joining two such
groups would otherwise produce their Cartesian product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, xxhash64

from mapwright.functions import geometry as G
from mapwright.functions.equality import shape_key
from mapwright.operators.layers import with_columns_once
from mapwright.operators.skew import salted_join
from mapwright.session import checkpoint

# The hash comes first because it sorts much faster. The full shape still determines equality.
SHAPE_KEY = ("_shape_hash", "_shape")


def with_shape_key(layer: DataFrame) -> DataFrame:
    """Add the ``SHAPE_KEY`` columns, which match for spatially equal features."""
    return _add_shape_key_columns(layer, shape_key("geom"))


def _add_shape_key_columns(layer: DataFrame, shape: Column) -> DataFrame:
    return with_columns_once(layer, _shape=shape).withColumn(
        "_shape_hash", xxhash64("_shape")
    )


def deduplicate_shapes(
    layer: DataFrame, key: str, by: Sequence[str] = (), as_drawn: bool = False
) -> DataFrame:
    """Return one row per shape and ``by`` group, with the minimum ``key`` and a ``copies`` count.

    With ``as_drawn``, duplicates must match vertex for vertex, which guarantees equal lengths.
    """
    shape = col("geom") if as_drawn else shape_key("geom")
    return (
        _add_shape_key_columns(layer, shape)
        .groupBy(*SHAPE_KEY, *by)
        .agg(
            count("*").alias("copies"), min_by(struct(key, "geom"), key).alias("first")
        )
        .select(*by, "copies", "first.*")
    )


def with_canonical_key(layer: DataFrame, key: str) -> DataFrame:
    """Add ``original``, the minimum key with an identical geometry. Reads the layer three times."""
    hashed = layer.withColumn("_hash", xxhash64("geom"))
    group_cols = ["_hash", "geom"]
    canonical_keys = hashed.groupBy(*group_cols).agg(F.min(key).alias("original"))
    return salted_join(hashed, canonical_keys, group_cols).select(
        *layer.columns, "original"
    )


def deduplicate_positions(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one point per position and ``by`` group, with ``x``, ``y`` and a ``points`` count."""
    return (
        points.groupBy(
            G.point_x("geom").alias("x"), G.point_y("geom").alias("y"), "geom.srid", *by
        )
        .agg(count("*").alias("points"))
        .withColumn("geom", G.make_point(col("x"), col("y"), col("srid")))
        .drop("srid")
    )


def find_duplicate_shapes(
    layer: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return rows with a duplicated shape, with its minimum key (``first``) and ``copies`` count."""
    group_cols = [*SHAPE_KEY, *by]
    keyed = checkpoint(
        with_shape_key(layer.filter(col("geom").isNotNull())).select(*group_cols, key)
    )
    groups = keyed.groupBy(*group_cols).agg(
        F.min(key).alias("first"), count("*").alias("copies")
    )
    duplicate_groups = groups.filter(col("copies") > 1)
    return salted_join(keyed, duplicate_groups, group_cols).select(
        *by, key, "first", "copies"
    )
