"""Railway jobs: intersections and unions with waterways, and line merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from mapwright.functions import geometry as G
from mapwright.functions import measures
from mapwright.functions.edges import line_edges
from mapwright.functions.wkt import to_wkt
from mapwright.operators import sewing
from mapwright.operators.clipping import line_intersections
from mapwright.operators.layers import with_columns_once
from mapwright.operators.linework import dissolve_edges
from mapwright.operators.spatial_join import intersects_join, with_geometry
from mapwright.session import checkpoint
from mapwright.sources.map_layers import features
from mapwright.sources.store import Store

PAIR_KEYS = ["rail_gid", "water_gid"]


def _select_keyed_geometry(
    layer: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    return layer.select(*by, col("gid").alias(key), "geom")


def save_crossings(
    store: Store,
    railways_df: DataFrame,
    waterways_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Save and return the intersection of each railway with each waterway."""
    keyed_dfs = _select_keyed_geometry(
        railways_df, "rail_gid", by
    ), _select_keyed_geometry(waterways_df, "water_gid", by)
    return store.save("crossings", lambda: line_intersections(*keyed_dfs, by))


def rail_water_crossings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return railway-waterway intersections: isolated points, shared segments and their bounds."""
    railways_df, waterways_df = (
        features(spark, data_dir, name) for name in ("railway", "waterway")
    )
    return save_crossings(Store(spark, output), railways_df, waterways_df).select(
        *PAIR_KEYS,
        size(G.parts_of("geom", G.POINT)).alias("n_points"),
        measures.length("geom").alias("shared_length"),
        *G.bounds("geom").named(),
        to_wkt("geom").alias("wkt"),
    )


def overlay_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each intersecting railway-waterway pair into lines that meet only at endpoints."""
    railways_df = _select_keyed_geometry(
        features(spark, data_dir, "railway"), "rail_gid"
    )
    waterways_df = _select_keyed_geometry(
        features(spark, data_dir, "waterway"), "water_gid"
    )
    pairs_df = checkpoint(intersects_join(railways_df, waterways_df))
    pairs_df = with_geometry(pairs_df, railways_df, "rail_gid", "rail")
    pairs_df = with_geometry(pairs_df, waterways_df, "water_gid", "water")
    edges = line_edges(G.collect(col("rail"), col("water")))
    unions_df = with_columns_once(
        dissolve_edges(pairs_df, PAIR_KEYS, edges), geom=G.from_parts("parts")
    )
    return unions_df.select(
        *PAIR_KEYS, measures.length("geom").alias("length"), to_wkt("geom").alias("wkt")
    )


def merge_lines(
    spark: SparkSession, data_dir: str, layer: str = "railway"
) -> DataFrame:
    """Merge a layer's linestrings into maximal lines that do not pass through a junction."""
    return sewing.merge_lines(features(spark, data_dir, layer), "gid").select(
        col("first.gid").alias("first_gid"),
        col("first.member").alias("first_member"),
        "n_pieces",
        measures.length("geom").alias("length"),
        G.is_closed("geom").alias("is_closed"),
        to_wkt("geom").alias("wkt"),
    )


JOBS = (rail_water_crossings, overlay_union, merge_lines)
