"""Jobs that load the current city plan and measure its buildings and roads."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    percentile_approx,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions import measures
from mapwright.functions.numbers import EPSILON, denoised
from mapwright.functions.projection import UNLABELLED
from mapwright.functions.wkt import to_wkt
from mapwright.operators import constraints, overlay
from mapwright.operators.constraints import LayerConstraints
from mapwright.operators.copies import deduplicate_shapes
from mapwright.operators.grid import find_neighbour_candidates
from mapwright.operators.layers import (
    with_columns_once,
    parse_layer,
    filter_usable_geometries,
)
from mapwright.operators.numbering import number_rows
from mapwright.operators.overlaps import compute_overlap_areas
from mapwright.operators.pairwise import outline_edges, compute_point_distances
from mapwright.operators.skew import lookup_join
from mapwright.operators.spatial_join import with_geometry
from mapwright.session import checkpoint, get_parallelism, run_concurrently
from mapwright.sources.map_layers import (
    LAYER_TYPES,
    NEW_YEAR,
    buildings,
    features,
    pois,
    read_snapshot,
)
from mapwright.sources.store import Store
from mapwright.sources.tables import read_table

PLAN_SCHEMA = f"id bigint NOT NULL, geometry {G.GEOMETRY_TYPE}, name string"
# In metres: about the size of a building.
SETBACK_TILE_SIZE = 16.0


def city_plan_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the 'buildings', 'roads' and 'poi' tables, and return every source row's load status.

    Each table accepts exactly one 2D geometry type and names of up to 255 characters. Rejected rows
    are written to a matching quarantine table with the rejection reason.
    """
    store = Store(spark, output)
    is_current = col("map_year") == NEW_YEAR
    read_source = partial(read_table, spark, data_dir, spread=True)
    sources = (
        ("buildings", "POLYGON", read_source("buildings").filter(is_current)),
        (
            "roads",
            "LINESTRING",
            read_source("map_features").filter(col("layer") == "road"),
        ),
        ("poi", "POINT", read_source("pois").filter(is_current)),
    )
    statuses = run_concurrently(
        spark, *(partial(_load_plan_table, store, *source) for source in sources)
    )
    return reduce(DataFrame.union, statuses)


def _load_plan_table(
    store: Store, target: str, type_name: str, rows: DataFrame
) -> DataFrame:
    layer_constraints = LayerConstraints("id", type_name, UNLABELLED, "geometry")
    rules = {
        "unreadable": constraints.unreadable(),
        "wrong_type": layer_constraints.rules("geom")["wrong_type"],
        "name_too_long": constraints.exceeds_max_length("name"),
    }
    rows = rows.select(col("gid").alias("id"), "name", "wkt")
    validated = checkpoint(
        parse_layer(rows).withColumn("reason", constraints.first_violated_rule(rules))
    )
    is_rejected = col("reason").isNotNull()
    accepted = validated.filter(~is_rejected).withColumnRenamed("geom", "geometry")
    loaded = store.table(target, PLAN_SCHEMA).replace(
        accepted, declaration=layer_constraints
    )
    rejected = store.table(f"{target}_quarantine").replace(
        validated.filter(is_rejected).drop("geom")
    )
    statuses = loaded.select("id", lit("loaded").alias("status")).union(
        rejected.select("id", "reason")
    )
    return statuses.select(lit(target).alias("target"), "*")


def total_road_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total length of all roads in metres, or null if there are none."""
    roads = features(spark, data_dir, "road")
    return roads.agg(F.sum(measures.length("geom")).alias("total_length"))


def building_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's geometry as canonical WKT, with its area and perimeter."""
    return buildings(spark, data_dir).select(
        "gid",
        "name",
        to_wkt("geom").alias("wkt_geometry"),
        measures.area("geom").alias("area"),
        measures.perimeter("geom").alias("perimeter"),
    )


def building_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's area and its row number when ordered by name, nulls last."""
    areas = read_snapshot(spark, data_dir, "buildings", NEW_YEAR).select(
        "gid", "name", measures.area("geom").alias("area")
    )
    return number_rows(checkpoint(areas), [asc_nulls_last("name"), "gid"], "position")


def largest_buildings(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return the perimeters of the largest buildings by area, breaking ties by lowest gid."""
    return (
        buildings(spark, data_dir)
        .withColumn("area", measures.area("geom"))
        .orderBy(desc("area"), "gid")
        .limit(count)
        .select("gid", "name", measures.perimeter("geom").alias("perimeter"))
    )


def building_poi_distance(
    spark: SparkSession, data_dir: str, name: str = "Town Hall"
) -> DataFrame:
    """Return the distance from each building named ``name`` to every POI in its town."""
    named_buildings = (
        buildings(spark, data_dir)
        .filter(col("name") == name)
        .select(
            col("gid").alias("building_gid"),
            "town",
            outline_edges("geom").alias("outline"),
        )
    )
    points = pois(spark, data_dir).select(
        col("gid").alias("poi_gid"),
        "town",
        G.point_x("geom").alias("x"),
        G.point_y("geom").alias("y"),
    )
    pairs = lookup_join(points, named_buildings, ["town"])
    keys = ["building_gid", "poi_gid", "town"]
    distances = compute_point_distances(pairs, keys, col("outline"), col("x"), col("y"))
    return distances.withColumnRenamed("distance", "shortest_distance")


def area_beyond_setback(
    spark: SparkSession, data_dir: str, setback: float = 0.5
) -> DataFrame:
    """Return the area of each building outside the ``setback`` buffers of all other buildings.

    A building with a duplicate geometry has no area left, and one without neighbours keeps its
    full area. The rest are processed together in a single overlay.
    """
    gid = col("gid")
    all_buildings = checkpoint(buildings(spark, data_dir).select(gid, "geom"))
    outlines = checkpoint(deduplicate_shapes(all_buildings, "gid"))
    candidate_ids = checkpoint(
        find_neighbour_candidates(outlines, "gid", setback, SETBACK_TILE_SIZE)
    )
    candidates, isolated = (
        outlines.join(candidate_ids, "gid", how) for how in ("inner", "left_anti")
    )
    candidates = candidates.repartition(get_parallelism(spark))
    areas = (
        overlay.compute_exclusive_areas(
            candidates, "gid", setback, SETBACK_TILE_SIZE, "contact"
        )
        .union(isolated.select(gid, measures.area("geom")))
        .join(outlines.filter(col("copies") > 1), "gid", "left_anti")
    )
    remaining_area = denoised("area").alias("area_difference")
    return all_buildings.join(areas, "gid", "left").select(gid, remaining_area)


def non_shared_area_with_site(
    spark: SparkSession, data_dir: str, site: str | None = None
) -> DataFrame:
    """Return the area of the symmetric difference between each planned site and its building.

    If ``site`` is given as polygon WKT, it is used as the site of every building, with a null
    ``site_id``, and the sites table is not read.
    """
    outlines = buildings(spark, data_dir).select(
        col("gid").alias("building_gid"), "geom"
    )
    if site is None:
        sites = read_table(spark, data_dir, "sites").filter(
            col("building_gid").isNotNull()
        )
        pairs = with_geometry(sites, outlines, "building_gid", "building")
        pairs = filter_usable_geometries(
            parse_layer(pairs.repartition(get_parallelism(spark))), G.POLYGON_TYPES
        )
    else:
        site_df = parse_layer(spark.range(1).withColumn("wkt", lit(site)))
        site_df = checkpoint(filter_usable_geometries(site_df, G.POLYGON_TYPES))
        if site_df.isEmpty():
            raise ValueError("The site is not the text of a polygon.")
        pairs = outlines.withColumnRenamed("geom", "building").withColumns(
            {"site_id": lit(None).cast("long"), "geom": site_df.select("geom").scalar()}
        )
    keys = ["site_id", "building_gid"]
    area = denoised(col("either") - col("both")).alias("non_common_area")
    return compute_overlap_areas(pairs, keys, "building", "geom").select(*keys, area)


def buildings_north_of_road(
    spark: SparkSession, data_dir: str, road_name: str = "High Street"
) -> DataFrame:
    """Return buildings north of a road named ``road_name`` in their town, comparing centroids."""
    northing = G.point_y(measures.centroid("geom"))
    roads = features(spark, data_dir, "road").filter(col("name") == road_name)
    roads = roads.select(col("gid").alias("road_gid"), "town", northing.alias("road_y"))
    centroids = with_columns_once(buildings(spark, data_dir), y=northing).select(
        "gid", "town", "name", "y"
    )
    return (
        lookup_join(centroids, roads, ["town"])
        .filter(col("y") - col("road_y") > EPSILON)
        .select(col("gid").alias("building_gid"), "road_gid", "name")
    )


def layer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map feature's length, area, perimeter and centroid; null if it is unusable."""
    geom, layer = col("geom"), col("layer")
    usable_geom = coalesce(
        *(
            when((layer == name) & G.is_usable("geom", geometry_types), geom)
            for name, geometry_types in LAYER_TYPES.items()
        )
    )
    rows = parse_layer(read_table(spark, data_dir, "map_features", spread=True))
    return with_columns_once(
        rows.withColumn("geom", usable_geom), centre=measures.centroid("geom")
    ).select(
        "layer",
        "gid",
        measures.length("geom").alias("length"),
        measures.area("geom").alias("area"),
        measures.perimeter("geom").alias("perimeter"),
        G.point_x("centre").alias("centroid_x"),
        G.point_y("centre").alias("centroid_y"),
    )


def approx_building_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 building area per town, with a rank error of up to 0.1%."""
    quantiles = percentile_approx(measures.area("geom"), [0.5, 0.9, 0.99], 1000)
    return (
        buildings(spark, data_dir)
        .groupBy("town")
        .agg(F.count("*").alias("n_buildings"), quantiles.alias("areas"))
        .selectExpr(
            "town",
            "n_buildings",
            "areas[0] AS p50",
            "areas[1] AS p90",
            "areas[2] AS p99",
        )
    )


JOBS = (
    city_plan_load,
    total_road_length,
    building_profile,
    building_areas,
    largest_buildings,
    building_poi_distance,
    area_beyond_setback,
    non_shared_area_with_site,
    buildings_north_of_road,
    layer_measures,
    approx_building_area_quantiles,
)
