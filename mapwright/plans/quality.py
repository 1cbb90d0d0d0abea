"""Data quality checks to run on the input before downstream jobs use it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from mapwright.functions import geometry as G
from mapwright.functions.projection import UNLABELLED, WGS84
from mapwright.operators import constraints
from mapwright.operators.copies import find_duplicate_shapes
from mapwright.operators.layers import parse_layer
from mapwright.operators.skew import lookup_join
from mapwright.operators.validity import find_invalid_polygons
from mapwright.sources.map_layers import buildings
from mapwright.sources.tables import read_table


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every key, length, geometry type or SRID constraint violation for each street."""
    srid = col("srid")
    rules = {
        "name_too_long": constraints.exceeds_max_length("st_name"),
        "unreadable": constraints.unreadable(),
        "wrong_type": constraints.wrong_type(*G.LINE_TYPES),
        "wrong_srid": srid.isNull() | ~srid.isin(UNLABELLED, WGS84),
    }
    streets_df = parse_layer(read_table(spark, data_dir, "streets", spread=True))
    key_violations_df = constraints.find_key_violations(
        read_table(spark, data_dir, "streets"), "gid", "link_id"
    )
    return constraints.find_violations(streets_df, "gid", rules).union(
        key_violations_df
    )


def equal_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate buildings within each year, regardless of geometry representation."""
    duplicates_df = find_duplicate_shapes(
        buildings(spark, data_dir, year=None), "gid", ["map_year"]
    )
    return duplicates_df.withColumnRenamed("first", "first_gid")


def invalid_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buildings in either year whose polygon is invalid (has no well-defined interior)."""
    keys = ["gid", "map_year"]
    invalid_df = find_invalid_polygons(buildings(spark, data_dir, year=None), keys)
    wkt_df = read_table(spark, data_dir, "buildings").select(*keys, "wkt")
    return lookup_join(wkt_df, invalid_df, keys, "left_semi")


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's row count, vertex count and extent by SRID and geometry type.

    A null type indicates missing or unparseable WKT. The extent shows whether a layer is in
    degrees or metres, which determines how a radius is interpreted.
    """
    scan_table = partial(read_table, spark, data_dir, spread=True)
    unknown_srid = lit(UNLABELLED)
    layer_dfs = (
        scan_table("map_features").select("layer", unknown_srid.alias("srid"), "wkt"),
        *(
            scan_table(name).select(lit(name), unknown_srid, "wkt")
            for name in ("buildings", "pois", "shapes")
        ),
        *(
            scan_table(name).select(lit(name), "srid", "wkt")
            for name in ("streets", "street_nodes")
        ),
    )
    return (
        parse_layer(reduce(DataFrame.union, layer_dfs))
        .groupBy("layer", "srid", col("geom.type").alias("geom_type"))
        .agg(
            count("*").alias("n_rows"),
            F.sum(G.point_count("geom")).alias("n_points"),
            *G.bounds("geom").enclosing().named(),
        )
    )


JOBS = (constraint_audit, equal_buildings, invalid_outlines, layer_inventory)
