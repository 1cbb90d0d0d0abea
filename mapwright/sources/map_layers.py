"""Read map tables as layers: filter rows, parse geometries and validate geometry types."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mapwright.functions import geometry as G
from mapwright.operators.layers import (
    nullify_unusable_geometries,
    parse_layer,
    filter_usable_geometries,
)
from mapwright.sources.tables import read_table

OLD_YEAR, NEW_YEAR = 2018, 2019

LAYER_TYPES = {
    "buildings": G.POLYGON_TYPES,
    "pois": G.POINT_TYPES,
    "road": G.LINE_TYPES,
    "railway": G.LINE_TYPES,
    "waterway": G.LINE_TYPES,
    "land_use": G.POLYGON_TYPES,
}


def read_snapshot(
    spark: SparkSession, data_dir: str, table_name: str, year: int
) -> DataFrame:
    """Read all 'buildings' or 'pois' for ``year``, setting unusable geometries to null."""
    df = read_table(spark, data_dir, table_name, spread=True).filter(
        col("map_year") == year
    )
    return nullify_unusable_geometries(parse_layer(df), LAYER_TYPES[table_name])


def buildings(
    spark: SparkSession, data_dir: str, year: int | None = NEW_YEAR
) -> DataFrame:
    """Read buildings with usable geometry for ``year``, or for all years if it is None."""
    df = read_table(spark, data_dir, "buildings", spread=True)
    filtered_df = df if year is None else df.filter(col("map_year") == year)
    return filter_usable_geometries(parse_layer(filtered_df), G.POLYGON_TYPES)


def pois(spark: SparkSession, data_dir: str, year: int = NEW_YEAR) -> DataFrame:
    """Read points of interest with usable geometry for ``year``."""
    df = read_table(spark, data_dir, "pois", spread=True).filter(
        col("map_year") == year
    )
    return filter_usable_geometries(parse_layer(df), G.POINT_TYPES)


def features(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    """Read usable 'road', 'railway', 'waterway' or 'land_use' features; defaults to all four."""
    layer_names = [layer] if layer else ["road", "railway", "waterway", "land_use"]
    df = read_table(spark, data_dir, "map_features", spread=True)
    layer_filters = (
        (col("layer") == name) & G.is_usable("geom", LAYER_TYPES[name])
        for name in layer_names
    )
    return parse_layer(df.filter(col("layer").isin(layer_names))).filter(
        reduce(or_, layer_filters)
    )
