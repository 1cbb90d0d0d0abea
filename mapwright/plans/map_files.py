"""Jobs on the raw map deliveries: shapefiles named ``maps/AREA/YEAR/LAYER``.

All areas are processed together, with ``area`` as an additional join key in every join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    size,
    split,
    zip_with,
)

from mapwright.functions import geometry as G
from mapwright.functions.projection import UNLABELLED
from mapwright.functions.wkt import to_wkt
from mapwright.operators.changes import compare_snapshots
from mapwright.operators.layers import nullify_unusable_geometries
from mapwright.plans import proximity, railways, routes, snapshots, streets
from mapwright.session import checkpoint, run_concurrently
from mapwright.sources.deliveries import read_source_files, compute_input_fingerprint
from mapwright.sources.map_layers import NEW_YEAR, OLD_YEAR
from mapwright.sources.shapefiles import Shapefiles, read_shapefiles
from mapwright.sources.store import Store


class LayerSpec(NamedTuple):
    types: tuple[str, ...]
    fields: dict[str, str]
    years: tuple[int, ...] = (NEW_YEAR,)


LAYER_SPECS = {
    "buildings": LayerSpec(G.POLYGON_TYPES, {"name": "string"}, (OLD_YEAR, NEW_YEAR)),
    "pois": LayerSpec(
        G.POINT_TYPES, {"name": "string", "type": "string"}, (OLD_YEAR, NEW_YEAR)
    ),
    "land_use": LayerSpec(G.POLYGON_TYPES, {"kind": "string"}),
    "railways": LayerSpec(G.LINE_TYPES, {"name": "string"}),
    "waterways": LayerSpec(G.LINE_TYPES, {"name": "string"}),
    "street_nodes": LayerSpec(G.POINT_TYPES, {"node_id": "bigint"}),
    "streets": LayerSpec(
        G.LINE_TYPES,
        {
            "link_id": "bigint",
            "st_name": "string",
            "ref_in_id": "bigint",
            "nref_in_id": "bigint",
            "func_class": "string",
            "speed_cat": "string",
            "fr_speed_l": "int",
            "to_speed_l": "int",
            "dir_travel": "string",
        },
    ),
}


def read_map_shapefiles(
    files_df: DataFrame, layer_names: Sequence[str] | None = None
) -> Shapefiles:
    """Read all or selected layers' shapefiles, adding ``area``, ``map_year`` and ``layer``."""
    layer_pattern = "|".join(layer_names) if layer_names else "[^/]+"
    path = col("file_path")
    path_filter = path.startswith("maps/") & path.rlike(
        rf"\Amaps/[^/]+/[0-9]+/(?:{layer_pattern})\.\w+\z"
    )
    path_parts = split("stem", "/")
    path_columns = {
        "area": path_parts[1],
        "map_year": path_parts[2].try_cast("int"),
        "layer": path_parts[3],
    }
    return Shapefiles(
        *(
            df.withColumns(path_columns)
            for df in read_shapefiles(files_df.filter(path_filter))
        )
    )


def save_layers(
    store: Store, read_fn: Callable[[], Shapefiles], layer_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Save and return one typed table per layer, plus 'loaded_layers' and 'failed_layers'.

    ``read_fn`` is not called if a resumed run finds all of these tables complete.
    """
    table_names = [*layer_names, "loaded_layers", "failed_layers"]
    if store.keeps(*table_names):
        return {name: store.table(name).read() for name in table_names}
    layers_df, features_df = read_fn()
    tables = {
        layer_name: _select_typed_layer(features_df, layer_name)
        for layer_name in layer_names
    }
    tables["loaded_layers"] = layers_df.filter(col("problem").isNull()).drop("problem")
    tables["failed_layers"] = layers_df.filter(col("problem").isNotNull())
    return dict(zip(tables, store.save_all(**tables)))


def _select_typed_layer(features_df: DataFrame, layer_name: str) -> DataFrame:
    def get_field_value(field: str) -> Column:
        return get("values", array_position("names", field).cast("int") - 1)

    fields = (
        get_field_value(name).try_cast(dtype).alias(name)
        for name, dtype in LAYER_SPECS[layer_name].fields.items()
    )
    return features_df.filter(col("layer") == layer_name).select(
        "area", "map_year", "gid", *fields, "geom"
    )


def _find_incomplete_areas(
    files_df: DataFrame, loaded_layers_df: DataFrame, layer_names: Sequence[str]
) -> DataFrame:
    """Return each ``area`` that has files but is missing a required layer, with the ``reason``."""
    required_layers = lit(
        [f"{year}/{name}" for name in layer_names for year in LAYER_SPECS[name].years]
    )
    layer_key = concat_ws("/", "map_year", "layer")
    loaded_by_area_df = (
        loaded_layers_df.filter(array_contains(required_layers, layer_key))
        .groupBy("area")
        .agg(collect_set(layer_key).alias("loaded"))
    )
    missing_layers = array_except(required_layers, coalesce("loaded", array()))
    reason = concat(lit("missing or failed: "), array_join(missing_layers, ", "))
    return (
        files_df.select(
            regexp_extract("file_path", r"\Amaps/([^/]+)/", 1).alias("area")
        )
        .distinct()
        .join(loaded_by_area_df, "area", "left")
        .filter((col("area") != "") & (size(missing_layers) > 0))
        .select("area", reason.alias("reason"))
    )


class AreaMaps:
    """Saved layers of the areas that have every layer in ``layer_names``.

    All other areas are recorded in the 'incomplete_areas' table.
    """

    def __init__(
        self, store: Store, files_df: DataFrame, layer_names: Sequence[str]
    ) -> None:
        self.store = store
        self._tables = save_layers(
            store, lambda: read_map_shapefiles(files_df, layer_names), layer_names
        )
        incomplete_df = _find_incomplete_areas(
            files_df, self._tables["loaded_layers"], layer_names
        )
        self._incomplete = store.save("incomplete_areas", lambda: incomplete_df)

    def areas(self) -> DataFrame:
        return self._complete(self._tables["loaded_layers"].select("area").distinct())

    def layer(self, layer_name: str, year: int = NEW_YEAR) -> DataFrame:
        """Return one layer for all complete areas, with unusable geometries set to null."""
        layer_df = (
            self._tables[layer_name].filter(col("map_year") == year).drop("map_year")
        )
        return nullify_unusable_geometries(
            self._complete(layer_df), LAYER_SPECS[layer_name].types
        )

    def changes(self) -> list[DataFrame]:
        """Save and return each area's new POIs and changed buildings."""
        years = OLD_YEAR, NEW_YEAR
        poi_dfs = (
            self.layer("pois", year).withColumnRenamed("type", "poi_type")
            for year in years
        )
        matched_df = compare_snapshots(
            *(self.layer("buildings", year) for year in years), ["area", "gid"]
        )
        return run_concurrently(
            self.store.spark,
            lambda: snapshots.save_new_pois(self.store, *poi_dfs, ["area"]),
            lambda: snapshots.save_changed_buildings(self.store, matched_df, ["area"]),
        )

    def _complete(self, df: DataFrame) -> DataFrame:
        return df.join(self._incomplete, "area", "left_anti")


def shapefile_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all shapefiles into typed tables and return every record with its attributes as text."""
    shapefiles = read_map_shapefiles(read_source_files(spark, data_dir))
    save_layers(Store(spark, output), lambda: shapefiles, list(LAYER_SPECS))
    attributes = zip_with(
        "names", "values", lambda name, value: concat_ws("=", name, value)
    )
    return shapefiles.features.select(
        "area",
        "map_year",
        "layer",
        "gid",
        lit(UNLABELLED).alias("srid"),
        to_wkt("geom").alias("wkt"),
        array_join(attributes, "|").alias("attributes"),
    )


def shapefile_change_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: float = snapshots.CHANGE_RADIUS,
) -> DataFrame:
    """Count new POIs near changed buildings by area and type, once per nearby change."""
    maps = AreaMaps(
        Store(spark, output), read_source_files(spark, data_dir), ["buildings", "pois"]
    )
    return snapshots.count_near_changes(*maps.changes(), radius, ["area"])


def city_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full pipeline, from nine shapefiles per area to saved tables and per-area counts.

    Rerunning with the same ``output`` and ``run_id`` writes the missing tables and reuses the rest.
    The run ID defaults to a fingerprint of the input files, so new input starts a new run.
    """
    run_id = run_id or compute_input_fingerprint(spark, data_dir, "route_points")
    store = Store(spark, output, resume=True, run_id=run_id)
    by = ["area"]
    maps = AreaMaps(store, read_source_files(spark, data_dir), list(LAYER_SPECS))

    def aggregate_by_area(df: DataFrame, **aggregations: Column) -> DataFrame:
        return df.groupBy("area").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )

    def summarize_changes() -> DataFrame:
        new_pois_df, changed_df = maps.changes()
        nearby_counts_df = snapshots.count_near_changes(
            new_pois_df, changed_df, snapshots.CHANGE_RADIUS, by
        )
        is_new = col("change_type") == "new"
        return _join_counts_by_area(
            aggregate_by_area(
                changed_df,
                new_buildings=count_if(is_new),
                renovated_buildings=count_if(~is_new),
            ),
            aggregate_by_area(new_pois_df, new_pois=count("*")),
            aggregate_by_area(nearby_counts_df, poi_pairs=F.sum("new_poi_count")),
        )

    def summarize_streets() -> DataFrame:
        projected_df = streets.save_projected_streets(store, maps.layer("streets"))
        return aggregate_by_area(projected_df, streets=count("geom"))

    def summarize_route_nodes() -> DataFrame:
        waypoints_df = store.save(
            "waypoints", lambda: routes.project_layer(routes.waypoints(spark, data_dir))
        )
        nodes_df = maps.layer("street_nodes").select("area", "geom")
        return aggregate_by_area(
            routes.find_nodes_in_corridors(nodes_df, waypoints_df),
            route_nodes=count("*"),
        )

    def summarize_store_pairs() -> DataFrame:
        pois_df = maps.layer("pois").withColumnRenamed("type", "poi_type")
        counts_df = proximity.count_store_pairs(pois_df, maps.layer("land_use"), by=by)
        return counts_df.toDF("area", "store_pairs")

    def summarize_crossings() -> DataFrame:
        crossings_df = railways.save_crossings(
            store, maps.layer("railways"), maps.layer("waterways"), by
        )
        return aggregate_by_area(crossings_df, crossings=count("*"))

    def build_summary() -> DataFrame:
        steps = (
            summarize_changes,
            summarize_streets,
            summarize_route_nodes,
            summarize_store_pairs,
            summarize_crossings,
        )
        count_dfs = run_concurrently(
            spark, *(lambda step=step: checkpoint(step()) for step in steps)
        )
        return _join_counts_by_area(maps.areas(), *count_dfs).fillna(0)

    return store.save("area_summary", build_summary)


def _join_counts_by_area(*count_dfs: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.join(right, "area", "full"), count_dfs)


JOBS = (shapefile_ingest, shapefile_change_report, city_snapshot_run)
