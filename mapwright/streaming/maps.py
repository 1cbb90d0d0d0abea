"""Streaming jobs for points of interest (POIs) and route waypoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lag,
    lit,
    size,
    sort_array,
    struct,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import first, last, map_adjacent_pairs, total
from mapwright.functions.edges import Edge
from mapwright.operators.copies import deduplicate_positions, deduplicate_shapes
from mapwright.operators.grid import BoxJoinInput
from mapwright.operators.layers import parse_layer, filter_usable_geometries
from mapwright.operators.paths import BLOCK_SIZE, block_index
from mapwright.operators.skew import lookup_join
from mapwright.operators.spatial_join import build_buffer_patches, sum_covering_buffers
from mapwright.plans import routes, snapshots
from mapwright.session import run_concurrently
from mapwright.sources.map_layers import NEW_YEAR, OLD_YEAR, pois
from mapwright.sources.store import Store
from mapwright.sources.tables import stream_table
from mapwright.streaming.runner import run_available_batches

_ROUTE_TOTALS_SCHEMA = "n_points bigint, length_m double, last_recorded_at timestamp"
_STOP_TYPE = "struct<seq:int,x:double,y:double>"


def stream_new_pois_near_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: float = snapshots.CHANGE_RADIUS,
) -> DataFrame:
    """Count the nearby building changes for each incoming POI at a new position.

    The buffer patches of changed buildings and the old POI positions are computed on the first call
    only. Small enough micro-batches are then broadcast-joined to both, so neither is shuffled again.
    """
    store = Store(spark, output, resume=True)
    position_cols = ["x", "y"]
    table = store.table(
        "new_pois_near_changes", "gid bigint, poi_type string, n_changes bigint"
    )

    def build_change_patches() -> DataFrame:
        changes_df = filter_usable_geometries(
            snapshots.detect_and_save_changes(spark, data_dir, store)
        )
        return build_buffer_patches(
            deduplicate_shapes(changes_df, "gid").drop("gid"), radius
        )

    def load_old_positions() -> DataFrame:
        return deduplicate_positions(pois(spark, data_dir, OLD_YEAR)).select(
            *position_cols
        )

    patches, old_positions_df = run_concurrently(
        spark,
        lambda: BoxJoinInput.measure(
            store.save(f"change_patches_{radius:g}", build_change_patches)
        ),
        lambda: store.save("old_positions", load_old_positions),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_coords_df = batch_df.withColumns(
            {"x": G.point_x("geom"), "y": G.point_y("geom")}
        )
        matched_df = lookup_join(
            old_positions_df,
            with_coords_df.select(*position_cols).distinct(),
            position_cols,
            "left_semi",
        )
        new_pois_df = lookup_join(
            with_coords_df, matched_df, position_cols, "left_anti"
        ).drop(*position_cols)
        counts_df = sum_covering_buffers(
            new_pois_df, patches, radius
        ).withColumnRenamed("copies", "n_changes")
        table.append(counts_df, tag=str(batch_id))

    incoming_df = stream_table(spark, data_dir, "pois").filter(
        col("map_year") == NEW_YEAR
    )
    points_df = filter_usable_geometries(
        parse_layer(incoming_df), G.POINT_TYPES
    ).select("gid", "poi_type", "geom")
    run_available_batches(points_df, store, "new_pois_near_changes", write_batch)
    return table.read()


def stream_route_lengths(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each route's waypoint count and projected length in metres, regardless of arrival order.

    State is kept per block of consecutive waypoints, so a late waypoint rewrites only its own block,
    however long the route is. Route totals are aggregated from one summary row per block.
    """
    store = Store(spark, output)
    blocks_table = store.keyed_table(
        "route_blocks",
        f"route_id bigint, block bigint, head {_STOP_TYPE}, tail {_STOP_TYPE}, {_ROUTE_TOTALS_SCHEMA}",
        ["route_id", "block"],
    )
    lengths_table = store.keyed_table(
        "route_lengths", f"route_id bigint, {_ROUTE_TOTALS_SCHEMA}", ["route_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        blocks_table.upsert(batch_df, batch_id)
        lengths_table.upsert(
            _aggregate_route_totals(blocks_table.read(among=batch_df)), batch_id
        )

    points_df = routes.project_layer(
        routes.filter_valid_waypoints(stream_table(spark, data_dir, "route_points"))
    )
    run_available_batches(
        _summarize_blocks(points_df, block_size),
        store,
        "route_lengths",
        write_batch,
        mode="update",
    )
    return lengths_table.read()


def _summarize_blocks(points_df: DataFrame, block_size: int) -> DataFrame:
    waypoints = col("stops")
    waypoint = struct("seq", G.point_x("geom").alias("x"), G.point_y("geom").alias("y"))
    return (
        points_df.groupBy("route_id", block_index("seq", block_size).alias("block"))
        .agg(
            sort_array(collect_set(waypoint)).alias("stops"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        .withColumns(
            {
                "head": first(waypoints),
                "tail": last(waypoints),
                "n_points": size(waypoints),
                "length_m": total(
                    map_adjacent_pairs(
                        waypoints, lambda a, b: Edge.between(a, b).length()
                    )
                ),
            }
        )
        .drop("stops")
    )


def _aggregate_route_totals(blocks_df: DataFrame) -> DataFrame:
    previous_tail = lag("tail").over(Window.partitionBy("route_id").orderBy("block"))
    inter_block_length = coalesce(
        Edge.between(col("previous"), col("head")).length(), lit(0.0)
    )
    return (
        blocks_df.withColumn("previous", previous_tail)
        .groupBy("route_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.sum(col("length_m") + inter_block_length).alias("length_m"),
            F.max("last_recorded_at").alias("last_recorded_at"),
        )
    )


JOBS = (stream_new_pois_near_changes, stream_route_lengths)
