"""Compare two snapshots of a layer by key and by shape.

A null geometry marks an unusable row and never compares equal, even to another null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from mapwright.functions import geometry as G
from mapwright.functions.arrays import let
from mapwright.functions.equality import equals
from mapwright.functions.wkt import from_wkt
from mapwright.operators.copies import SHAPE_KEY, with_shape_key
from mapwright.operators.layers import with_columns_once
from mapwright.operators.skew import salted_join, lookup_join
from mapwright.session import checkpoint


def join_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``, nesting the other columns in ``old`` and ``new`` structs."""

    def nest_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*df.drop(*keys).columns).alias(name))

    return nest_columns(old, "old").join(nest_columns(new, "new"), list(keys), "full")


def compare_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``same_shape`` to ``join_snapshots``. It is null unless both rows have a geometry."""
    return _with_same_shape(join_snapshots(old, new, keys))


def compare_wkt_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], geometry_types: tuple[str, ...]
) -> DataFrame:
    """Like ``compare_snapshots``, but parse geometries of ``geometry_types`` from ``wkt``.

    Most WKT strings are unchanged between snapshots, and those are parsed only once.
    """

    def parse_geometry(side: str) -> Column:
        return let(
            from_wkt(f"{side}.wkt"),
            lambda geom: when(G.is_usable(geom, geometry_types), geom),
        )

    old_row, new_row = col("old"), col("new")
    new_geom = when(old_row["wkt"] == new_row["wkt"], old_row["geom"]).otherwise(
        parse_geometry("new")
    )
    joined = with_columns_once(
        join_snapshots(old, new, keys),
        old=old_row.withField("geom", parse_geometry("old")),
    )
    return _with_same_shape(
        with_columns_once(joined, new=new_row.withField("geom", new_geom))
    )


def _with_same_shape(joined: DataFrame) -> DataFrame:
    old_geom = col("old.geom")
    new_geom = col("new.geom")
    same_shape = when(old_geom == new_geom, True).otherwise(
        equals("old.geom", "new.geom")
    )
    return with_columns_once(joined, same_shape=same_shape)


def reshaped(comparison: DataFrame) -> DataFrame:
    """Return the ``compare_snapshots`` rows whose geometry changed."""
    return comparison.filter(~col("same_shape"))


def find_new_shapes(
    comparison: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the new rows of ``compare_snapshots`` whose shape matches no old row under any key.

    Most rows match the old row with the same key, so only the remainder are anti-joined.
    """
    candidates = comparison.filter(
        col("new").isNotNull() & ~col("same_shape").eqNullSafe(True)
    )
    return geometry_anti_join(
        candidates.select(*keys, "new.*"), comparison.select(*by, "old.geom"), by
    )


def geometry_anti_join(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``left`` rows with no spatially equal ``right`` row in the same ``by`` group."""
    geom = col("geom")
    left_keyed = checkpoint(with_shape_key(left))
    # Equal shapes have equal bounds, so prune most right rows before computing their shape keys.
    bounds_hash = xxhash64(*G.bounds("geom")).alias("_bounds")
    candidates = lookup_join(
        with_columns_once(right.filter(geom.isNotNull()), _bounds=bounds_hash),
        left_keyed.select(bounds_hash).distinct(),
        ["_bounds"],
        "left_semi",
    )
    right_keys = with_shape_key(candidates).select(*SHAPE_KEY, *by).distinct()
    return salted_join(left_keyed, right_keys, [*SHAPE_KEY, *by], "left_anti").select(
        *left.columns
    )


def position_anti_join(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``geometry_anti_join`` for point layers, using the coordinates as the join key."""
    coords = {"_x": G.point_x("geom"), "_y": G.point_y("geom")}
    left_keyed = checkpoint(left.withColumns(coords))
    right_keys = right.withColumns(coords).select(*coords, *by).distinct()
    return salted_join(left_keyed, right_keys, [*coords, *by], "left_anti").select(
        *left.columns
    )
