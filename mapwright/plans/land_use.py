"""Spatial join, overlay and dissolve jobs on land-use polygons."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from mapwright.functions import geometry as G
from mapwright.functions import measures
from mapwright.functions.numbers import denoised
from mapwright.functions.wkt import to_wkt
from mapwright.operators import overlay
from mapwright.operators.clipping import clipped_lengths
from mapwright.operators.components import connected_components
from mapwright.operators.copies import deduplicate_shapes, with_canonical_key
from mapwright.operators.layers import update_where
from mapwright.operators.skew import salted_join
from mapwright.operators.spatial_join import (
    contains_join,
    intersects_join,
    with_geometry,
)
from mapwright.session import checkpoint, run_concurrently
from mapwright.sources.map_layers import buildings, features, pois

# Overlay tile sizes in metres, chosen so that a tile holds a few buildings or land-use polygons.
BUILDING_TILE, LAND_USE_TILE = 64.0, 256.0


def pois_in_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each point of interest to the land-use polygons that strictly contain it."""
    points = pois(spark, data_dir).select(
        col("gid").alias("poi_gid"), "poi_type", "geom"
    )
    land_use = features(spark, data_dir, "land_use").select(
        col("gid").alias("land_gid"), "kind", "geom"
    )
    return contains_join(points, land_use).select(
        "poi_gid", "land_gid", "poi_type", "kind"
    )


def _read_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        features(spark, data_dir, "land_use").select("gid", "kind", "geom")
    )


def _measure_distinct_polygons(
    land_use: DataFrame, measure_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``measure_fn`` to deduplicated polygons, and join the results back on ``original``."""
    keyed = checkpoint(with_canonical_key(land_use, "gid"))
    distinct_polygons = keyed.filter(col("gid") == col("original")).select(
        "original", "geom"
    )
    return salted_join(keyed, measure_fn(distinct_polygons), ["original"], "left")


def land_use_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polygon's area, its number of intersecting buildings and the area they cover."""
    land_use, distinct_buildings = run_concurrently(
        spark,
        lambda: _read_land_use(spark, data_dir),
        lambda: checkpoint(deduplicate_shapes(buildings(spark, data_dir), "gid")),
    )

    def compute_building_coverage(polygons: DataFrame) -> DataFrame:
        pairs = checkpoint(intersects_join(distinct_buildings, polygons))
        counts = pairs.groupBy("original").agg(F.sum("copies").alias("buildings"))
        matched_polygons = polygons.join(counts, "original", "left_semi")
        footprints = with_geometry(pairs, distinct_buildings, "gid", "geom").select(
            "original", "geom"
        )
        tile_size = lit(BUILDING_TILE)
        edges = (
            overlay.explode_polygon_edges(df.withColumn("tile", tile_size))
            for df in (matched_polygons, footprints)
        )
        built_areas = overlay.overlay(
            *edges, ["original"], {"built": overlay.intersection}
        )
        return counts.join(built_areas, "original", "left")

    return (
        _measure_distinct_polygons(land_use, compute_building_coverage)
        .withColumn("area", denoised(measures.area("geom")))
        .select(
            "gid",
            "kind",
            "area",
            coalesce("buildings", lit(0)).alias("n_buildings"),
            least(denoised("built"), "area").alias("built_area"),
        )
    )


def road_length_in_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polygon's road count and the road length inside it or along its boundary."""
    roads = deduplicate_shapes(features(spark, data_dir, "road"), "gid", as_drawn=True)

    def compute_road_totals(polygons: DataFrame) -> DataFrame:
        copy_count = col("copies")
        return (
            clipped_lengths(roads, polygons)
            .groupBy("original")
            .agg(
                F.sum(copy_count).alias("roads"),
                F.sum(copy_count * col("length")).alias("length"),
            )
        )

    return _measure_distinct_polygons(
        _read_land_use(spark, data_dir), compute_road_totals
    ).select(
        "gid",
        "kind",
        coalesce("roads", lit(0)).alias("n_roads"),
        denoised("length").alias("road_length"),
    )


def overlay_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference A - B for each ordered pair of intersecting land-use polygons."""
    land_use = _read_land_use(spark, data_dir)
    left, right = (
        land_use.select(col("gid").alias(id_col), "geom")
        for id_col in ("gid_a", "gid_b")
    )
    pairs = checkpoint(
        intersects_join(left, right).filter(col("gid_a") != col("gid_b"))
    )
    operands = with_geometry(
        with_geometry(pairs, left, "gid_a", "a"), right, "gid_b", "b"
    )
    differences = overlay.overlay_pairs(
        operands,
        ["gid_a", "gid_b"],
        "a",
        "b",
        {"area": overlay.difference},
        overlay.difference,
    )
    cleaned = update_where(differences, col("area") == 0, parts=G.empty_parts())
    return (
        overlay.with_polygon_geometry(cleaned)
        .withColumn("wkt", to_wkt("geom"))
        .drop("geom")
    )


def dissolve_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve intersecting polygons of the same kind into zones, and return each zone's area."""
    polygons = checkpoint(
        deduplicate_shapes(features(spark, data_dir, "land_use"), "gid", ["kind"])
    )
    # Wrap kind in a struct to make the join key null-safe.
    sources, targets = (
        polygons.select(col("gid").alias(id_col), struct("kind").alias("kind"), "geom")
        for id_col in ("source", "target")
    )
    graph_edges = intersects_join(sources, targets, ["kind"]).filter(
        col("source") < col("target")
    )
    members = polygons.join(
        connected_components(graph_edges).toDF("gid", "zone"), "gid", "left"
    )
    connected_polygons = members.filter(col("zone").isNotNull()).select(
        col("zone").alias("zone_gid"), "geom", lit(LAND_USE_TILE).alias("tile")
    )
    unions = overlay.overlay(
        overlay.explode_polygon_edges(connected_polygons),
        None,
        ["zone_gid"],
        {"union": overlay.union},
    )
    isolated_area = when(col("zone").isNull(), measures.area("geom"))
    return (
        members.groupBy(coalesce("zone", "gid").alias("zone_gid"), "kind")
        .agg(F.sum("copies").alias("n_features"), F.sum(isolated_area).alias("own"))
        .join(unions, "zone_gid", "left")
        .select(
            "zone_gid", "kind", "n_features", coalesce("union", "own").alias("area")
        )
    )


JOBS = (
    pois_in_land_use,
    land_use_coverage,
    road_length_in_land_use,
    overlay_difference,
    dissolve_land_use,
)
