"""Proximity queries on the current map. Towns are only labels and never restrict a search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mapwright.operators.clustering import dbscan
from mapwright.operators.copies import deduplicate_positions, deduplicate_shapes
from mapwright.operators.nearest import nearest_join
from mapwright.operators.spatial_join import (
    build_buffer_patches,
    sum_covering_buffers,
    count_in_buffers,
    distance_join,
    intersects_join,
)
from mapwright.session import checkpoint
from mapwright.sources.map_layers import buildings, features, pois

STORE_TYPE = "Sporting Goods Store"
LAND_USE_RADIUS = 300.0


def count_store_pairs(
    pois_df: DataFrame,
    land_use_df: DataFrame,
    poi_type: str = STORE_TYPE,
    radius: float = LAND_USE_RADIUS,
    by: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Count the (store, land-use polygon) pairs where the polygon's buffer covers the store."""
    stores_df = pois_df.filter(col("poi_type") == poi_type)
    polygons_df = deduplicate_shapes(land_use_df, "gid", by)
    counts_df = count_in_buffers(stores_df, polygons_df, radius, by, distinct=distinct)
    return counts_df.withColumnRenamed("count", "sport_store_count")


def stores_near_land_use(
    spark: SparkSession,
    data_dir: str,
    poi_type: str = STORE_TYPE,
    radius: float = LAND_USE_RADIUS,
    distinct: bool = False,
) -> DataFrame:
    """Count stores near land-use polygons, once per polygon or only once with ``distinct``."""
    pois_df = pois(spark, data_dir)
    land_use_df = features(spark, data_dir, "land_use")
    return count_store_pairs(pois_df, land_use_df, poi_type, radius, distinct=distinct)


def pois_near_parks(
    spark: SparkSession,
    data_dir: str,
    kind: str = "park",
    radius: float = LAND_USE_RADIUS,
) -> DataFrame:
    """Count all POIs and those near a park, by type. Each POI is counted once."""
    positions_df = checkpoint(
        deduplicate_positions(pois(spark, data_dir), ["poi_type"])
    )
    parks_df = features(spark, data_dir, "land_use").filter(col("kind") == kind)
    nearby_df = sum_covering_buffers(
        positions_df,
        build_buffer_patches(deduplicate_shapes(parks_df, "gid"), radius),
        radius,
    )
    return (
        positions_df.select(
            "poi_type", col("points").alias("all"), lit(0).alias("near")
        )
        .union(nearby_df.select("poi_type", lit(0), "points"))
        .groupBy("poi_type")
        .agg(F.sum("all").alias("n_pois"), F.sum("near").alias("n_near"))
    )


def nearest_store(
    spark: SparkSession, data_dir: str, poi_type: str = STORE_TYPE
) -> DataFrame:
    """Return the nearest store to each building footprint and its distance, with no cutoff."""
    buildings_df = buildings(spark, data_dir).withColumnRenamed("gid", "building_gid")
    stores_df = pois(spark, data_dir).filter(col("poi_type") == poi_type)
    stores_df = stores_df.withColumnRenamed("gid", "store_gid")
    return nearest_join(buildings_df, "building_gid", stores_df, "store_gid")


def buildings_near_waterways(
    spark: SparkSession, data_dir: str, reach: float = 30.0
) -> DataFrame:
    """Return buildings within ``reach`` of water, with the waterway count and minimum distance."""
    waterways_df = deduplicate_shapes(
        features(spark, data_dir, "waterway"), "gid"
    ).drop("gid")
    return (
        distance_join(
            buildings(spark, data_dir).select("gid", "geom"), waterways_df, reach
        )
        .groupBy("gid")
        .agg(F.sum("copies").alias("n_waterways"), F.min("distance").alias("distance"))
    )


def roads_meeting_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (road, building) pairs where the road crosses, touches or lies within the building."""
    roads_df = features(spark, data_dir, "road").select(
        col("gid").alias("road_gid"), "geom"
    )
    buildings_df = buildings(spark, data_dir).select(
        col("gid").alias("building_gid"), "geom"
    )
    return intersects_join(roads_df, buildings_df)


def poi_clusters(
    spark: SparkSession, data_dir: str, reach: float = 60.0, min_points: int = 5
) -> DataFrame:
    """Cluster POIs with DBSCAN, labelling each point as 'core', 'border' or 'noise'."""
    return dbscan(pois(spark, data_dir), "gid", reach, min_points)


JOBS = (
    stores_near_land_use,
    pois_near_parks,
    nearest_store,
    buildings_near_waterways,
    roads_meeting_buildings,
    poi_clusters,
)
