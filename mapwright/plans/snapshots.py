"""Change detection between the two yearly snapshots of buildings and points of interest (POIs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from mapwright.functions import geometry as G
from mapwright.functions import measures
from mapwright.functions.arrays import let_all
from mapwright.functions.equality import equals
from mapwright.functions.wkt import from_wkt, to_wkt
from mapwright.operators import changes, overlay
from mapwright.operators.copies import deduplicate_shapes
from mapwright.operators.layers import filter_usable_geometries
from mapwright.operators.overlaps import match_by_overlap
from mapwright.operators.spatial_join import count_in_buffers
from mapwright.session import checkpoint, get_parallelism, run_concurrently
from mapwright.sources.map_layers import NEW_YEAR, OLD_YEAR, buildings, read_snapshot
from mapwright.sources.store import Store, Table
from mapwright.sources.tables import read_table

CHANGE_RADIUS = 500.0


def save_changed_buildings(
    store: Store, matched_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Save the new and renovated buildings in ``matched_df``, then save and return their union.

    A building is 'new' if no old building has the same footprint, and 'renovated' if the old
    building with its gid has a different one. A reshaped building therefore usually appears twice.
    Demolished buildings are not included.
    """
    keys = [*by, "gid"]
    if not store.keeps("new_buildings", "renovated_buildings"):
        matched_df = checkpoint(matched_df)
    reshaped_df = changes.reshaped(matched_df).select(
        *keys, "new.*", col("old.geom").alias("old_geom")
    )
    new_df, renovated_df = run_concurrently(
        store.spark,
        lambda: store.save(
            "new_buildings", lambda: changes.find_new_shapes(matched_df, keys, by)
        ),
        lambda: store.save("renovated_buildings", lambda: reshaped_df),
    )
    changed_df = new_df.withColumn("change_type", lit("new")).unionByName(
        renovated_df.drop("old_geom").withColumn("change_type", lit("renovated"))
    )
    return store.save("changed_buildings", lambda: changed_df)


def save_new_pois(
    store: Store, old_df: DataFrame, new_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Save and return the POIs in ``new_df`` whose position does not appear in ``old_df``."""
    return store.save(
        "new_pois", lambda: changes.position_anti_join(new_df, old_df, by)
    )


def count_near_changes(
    pois_df: DataFrame,
    changed_df: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Count POIs within the buffer of a changed building by ``poi_type``, once per change."""
    deduplicated_df = deduplicate_shapes(
        filter_usable_geometries(changed_df), "gid", by
    ).drop("gid")
    counts_df = count_in_buffers(
        filter_usable_geometries(pois_df),
        deduplicated_df,
        radius,
        by,
        ["poi_type"],
        distinct,
    )
    return counts_df.withColumnRenamed("count", "new_poi_count")


def match_building_snapshots(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return each gid with its ``old`` and ``new`` rows and a ``same_shape`` flag."""
    buildings_df = read_table(spark, data_dir, "buildings")
    old_df, new_df = (
        buildings_df.filter(col("map_year") == year)
        .select("gid", "wkt", *columns)
        .repartition(get_parallelism(spark), "gid")
        for year in (OLD_YEAR, NEW_YEAR)
    )
    return changes.compare_wkt_snapshots(old_df, new_df, ["gid"], G.POLYGON_TYPES)


def detect_and_save_changes(
    spark: SparkSession, data_dir: str, store: Store
) -> DataFrame:
    """Run ``save_changed_buildings`` on the two yearly snapshots in the buildings table."""
    matched_df = match_building_snapshots(spark, data_dir)
    return save_changed_buildings(
        store, matched_df.withColumn("old", col("old").dropFields("wkt"))
    )


def _detect_and_save_new_pois(
    spark: SparkSession, data_dir: str, store: Store
) -> DataFrame:
    old_df, new_df = (
        read_snapshot(spark, data_dir, "pois", year) for year in (OLD_YEAR, NEW_YEAR)
    )
    return save_new_pois(store, old_df, new_df)


def changed_buildings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    exclusive: bool = False,
) -> DataFrame:
    """Return new and renovated buildings, sorted by gid. Unusable geometries always count as new.

    With ``exclusive``, a building that is both is reported only as renovated.
    """
    changed_df = detect_and_save_changes(spark, data_dir, Store(spark, output))
    if exclusive:
        changed_df = changed_df.groupBy("gid", "wkt").agg(
            F.max("change_type").alias("change_type")
        )
    return changed_df.select("gid", "change_type", "wkt").orderBy("gid", "change_type")


def demolished_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old buildings whose gid and footprint are both absent from the new snapshot."""
    old_df = buildings(spark, data_dir, OLD_YEAR)
    new_df = read_table(spark, data_dir, "buildings").filter(
        col("map_year") == NEW_YEAR
    )
    unmatched_df = old_df.join(new_df, "gid", "left_anti")
    demolished_df = changes.geometry_anti_join(
        unmatched_df, buildings(spark, data_dir, NEW_YEAR)
    )
    return demolished_df.select(
        "gid", "town", "name", measures.area("geom").alias("area")
    )


def new_pois(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the POIs at new positions, regardless of name or type."""
    new_pois_df = _detect_and_save_new_pois(spark, data_dir, Store(spark, output))
    return new_pois_df.select("gid", "town", "name", "poi_type", "wkt")


def new_pois_near_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: float = CHANGE_RADIUS,
    distinct: bool = False,
) -> DataFrame:
    """Count new POIs near changed buildings by type, sorted by descending count.

    A POI is counted once per nearby change, or only once with ``distinct``.
    """
    store = Store(spark, output)
    new_pois_df, changed_df = run_concurrently(
        spark,
        lambda: _detect_and_save_new_pois(spark, data_dir, store),
        lambda: detect_and_save_changes(spark, data_dir, store),
    )
    counts_df = count_near_changes(new_pois_df, changed_df, radius, distinct=distinct)
    return counts_df.orderBy(desc("new_poi_count"), "poi_type")


def town_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count built, demolished, reshaped and unchanged buildings per town.

    Each building is counted once. Rows with unusable geometries are treated as missing.
    """
    is_built = col("old.geom").isNull()
    is_demolished = col("new.geom").isNull()
    town = when(is_demolished, col("old.town")).otherwise(col("new.town"))
    same_shape = col("same_shape")
    return (
        match_building_snapshots(spark, data_dir, "town")
        .filter(~(is_built & is_demolished))
        .groupBy(town.alias("town"))
        .agg(
            count_if(is_built).alias("built"),
            count_if(is_demolished).alias("demolished"),
            count_if(~same_shape).alias("reshaped"),
            count_if(same_shape).alias("unchanged"),
        )
    )


def non_shared_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the footprint symmetric difference area for each building present in both years."""
    same_shape = col("same_shape")
    footprints = (
        when(~same_shape, col(f"{side}.geom")).alias(side) for side in ("old", "new")
    )
    matched_df = match_building_snapshots(spark, data_dir).filter(
        same_shape.isNotNull()
    )
    pairs_df = checkpoint(matched_df.select("gid", same_shape, *footprints))
    overlay_rules = {"non_common_area": overlay.symmetric_difference}
    areas_df = overlay.overlay_pairs(
        changes.reshaped(pairs_df), ["gid"], "old", "new", overlay_rules
    )
    return areas_df.union(pairs_df.filter(same_shape).select("gid", lit(0.0)))


def overlay_symmetric_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each renovated building's gained and lost area and symmetric difference geometry."""
    differences_df = overlay.overlay_pairs(
        changes.reshaped(match_building_snapshots(spark, data_dir)),
        ["gid"],
        "new.geom",
        "old.geom",
        {"gained_area": overlay.difference, "lost_area": overlay.reverse_difference},
        outline=overlay.symmetric_difference,
    )
    return (
        overlay.with_polygon_geometry(differences_df)
        .withColumn("wkt", to_wkt("geom"))
        .drop("geom")
    )


def match_buildings_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match buildings across the two years by footprint overlap rather than by gid.

    A pair's score is the intersection over union (IoU) of its two footprints.
    """
    buildings_df = buildings(spark, data_dir, None)
    matches_df = match_by_overlap(buildings_df, "gid", col("map_year") == OLD_YEAR)
    year = when(col("is_left"), OLD_YEAR).otherwise(NEW_YEAR)
    column_mapping = {
        "is_left": "map_year",
        "candidates": "n_candidates",
        "match": "match_gid",
    }
    return matches_df.withColumn("is_left", year).withColumnsRenamed(column_mapping)


def merge_buildings(table: Table, source_df: DataFrame) -> DataFrame:
    """Merge a snapshot into a building table (upsert and delete) and return each gid's ``action``.

    A row that differs only in geometry representation or WKT formatting is left unchanged.
    """
    old = col("old")
    new = col("new")
    action = col("action")

    def geometries_equal(left: Column, right: Column) -> Column:
        both_usable = G.is_usable(left, G.POLYGON_TYPES) & G.is_usable(
            right, G.POLYGON_TYPES
        )
        return when(both_usable, equals(left, right))

    same_attributes = old["town"].eqNullSafe(new["town"]) & old["name"].eqNullSafe(
        new["name"]
    )
    merge_action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(~same_attributes, "update")
        .when(old["wkt"].eqNullSafe(new["wkt"]), "keep")
        .when(
            let_all([from_wkt(old["wkt"]), from_wkt(new["wkt"])], geometries_equal),
            "keep",
        )
        .otherwise("update")
    )
    target_df = table.read()
    joined_df = changes.join_snapshots(
        target_df, source_df.select(*target_df.columns), ["gid"]
    )
    merged_row = when(action == "keep", old).otherwise(new).alias("row")
    merged_df = checkpoint(
        joined_df.withColumn("action", merge_action).select("gid", action, merged_row)
    )
    table.replace(merged_df.filter(action != "delete").select("gid", "row.*"))
    return merged_df.select("gid", "action")


def building_snapshot_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the old snapshot, merge in the new one, and return each gid's action and final row."""
    buildings_df = read_table(spark, data_dir, "buildings")
    old_df, new_df = (
        buildings_df.filter(col("map_year") == year).drop("map_year")
        for year in (OLD_YEAR, NEW_YEAR)
    )
    table = Store(spark, output).table("buildings")
    table.replace(old_df)
    return merge_buildings(table, new_df).join(table.read(), "gid", "left")


JOBS = (
    changed_buildings,
    demolished_buildings,
    new_pois,
    new_pois_near_changes,
    town_change_summary,
    non_shared_area,
    overlay_symmetric_difference,
    match_buildings_by_overlap,
    building_snapshot_merge,
)
