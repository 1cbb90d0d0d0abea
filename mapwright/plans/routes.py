"""Route jobs: the waypoint table, route lines, and the street nodes along each route."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions import measures
from mapwright.functions.arrays import let
from mapwright.functions.edges import Edge
from mapwright.functions.geodesic import geodesic_distance, to_geography
from mapwright.functions.projection import WGS84, is_valid_lon_lat, to_grid
from mapwright.functions.wkt import to_wkt
from mapwright.operators import overlay
from mapwright.operators.buffers import offset_edges
from mapwright.operators.constraints import LayerConstraints
from mapwright.operators.layers import with_columns_once, filter_usable_geometries
from mapwright.operators.nearest import nearest_join
from mapwright.operators.numbering import number_rows
from mapwright.operators.paths import build_path_rims, points_to_lines, with_next_value
from mapwright.operators.shortest_paths import (
    NODES_PER_CELL,
    compute_shortest_path_costs,
)
from mapwright.operators.skew import salted_join, lookup_join
from mapwright.operators.spatial_join import corridor_join
from mapwright.plans.streets import reproject_table, project_to_grid, read_street_layer
from mapwright.session import checkpoint, run_concurrently
from mapwright.sources.store import Store, Table
from mapwright.sources.tables import read_table

POINT_SCHEMA = f"id bigint NOT NULL, route_id bigint, seq int, geom {G.GEOMETRY_TYPE}"
WGS84_POINT_DECLARATION = LayerConstraints("id", "POINT", WGS84)
CORRIDOR_RADIUS = 200.0
# Fallback speed in km/h for streets with no known speed limit.
DEFAULT_SPEED = 30


def filter_valid_waypoints(route_points_df: DataFrame) -> DataFrame:
    """Keep rows with in-range coordinates and convert them to WGS 84 points."""
    lon, lat = col("lon"), col("lat")
    valid_df = route_points_df.filter(is_valid_lon_lat(lon, lat))
    return valid_df.withColumn("geom", G.make_point(lon, lat, WGS84)).drop("lon", "lat")


def waypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid waypoints, with duplicates removed."""
    route_points_df = read_table(spark, data_dir, "route_points")
    return filter_valid_waypoints(
        route_points_df.select("route_id", "seq", "lon", "lat").distinct()
    )


def project_layer(layer_df: DataFrame) -> DataFrame:
    """Project the layer to the metric grid."""
    return with_columns_once(layer_df, geom=to_grid("geom"))


def find_nodes_in_corridors(
    nodes_df: DataFrame,
    projected_waypoints_df: DataFrame,
    radius: float = CORRIDOR_RADIUS,
) -> DataFrame:
    """Join street nodes to each ``route_id`` whose corridor strictly contains them."""
    projected_nodes_df = project_to_grid(nodes_df, G.POINT_TYPES).drop("problem")
    return corridor_join(
        projected_nodes_df,
        build_path_rims(projected_waypoints_df, "route_id", "seq"),
        radius,
    )


def _create_point_table(spark: SparkSession, data_dir: str, store: Store) -> Table:
    table = store.table("input_points", POINT_SCHEMA)
    rejected_df = read_table(spark, data_dir, "route_points").filter(
        ~is_valid_lon_lat(col("lon"), col("lat"))
    )
    number_waypoints = partial(
        number_rows, waypoints(spark, data_dir), ["route_id", "seq"]
    )
    run_concurrently(
        spark,
        lambda: table.replace(number_waypoints(), declaration=WGS84_POINT_DECLARATION),
        lambda: store.table("input_points_quarantine").replace(rejected_df),
    )
    return table


def _select_point_columns(points_df: DataFrame) -> DataFrame:
    return points_df.select(
        "id",
        "route_id",
        "seq",
        "geom.srid",
        G.point_x("geom").alias("x"),
        G.point_y("geom").alias("y"),
    )


def input_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the valid waypoints as a WGS 84 point table, numbered in route order."""
    return _select_point_columns(
        _create_point_table(spark, data_dir, Store(spark, output)).read()
    )


def input_points_reprojected(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the point table, then reproject it to the metric grid and update its declared SRID.

    The result is projected again on read, as it would be by a reader that does not know the
    table's version. Projection is idempotent, so this is a no-op.
    """
    table = _create_point_table(spark, data_dir, Store(spark, output))
    return _select_point_columns(project_layer(reproject_table(table)))


def route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a line from each route's ordered waypoints; null if there is only one waypoint."""
    return points_to_lines(waypoints(spark, data_dir), "route_id", "seq").select(
        "route_id",
        "n_points",
        to_wkt("geom").alias("wkt"),
        G.is_closed("geom").alias("is_closed"),
    )


def nodes_along_route(
    spark: SparkSession, data_dir: str, radius: float = CORRIDOR_RADIUS
) -> DataFrame:
    """Return the street nodes within each route's corridor, with their original WKT."""
    nodes_df = read_street_layer(spark, data_dir, "street_nodes").select("gid", "geom")
    pairs_df = find_nodes_in_corridors(
        nodes_df, checkpoint(project_layer(waypoints(spark, data_dir))), radius
    )
    raw_nodes_df = read_table(spark, data_dir, "street_nodes")
    return pairs_df.join(raw_nodes_df, "gid").select("route_id", "gid", "wkt")


def route_corridors(
    spark: SparkSession, data_dir: str, radius: float = CORRIDOR_RADIUS
) -> DataFrame:
    """Compute the area of each route's corridor, counting self-overlaps once."""
    waypoints_df = checkpoint(project_layer(waypoints(spark, data_dir)))
    rims_df = checkpoint(build_path_rims(waypoints_df, "route_id", "seq"))
    # Scale tile size with segment length so an outlier waypoint does not create millions of tiles.
    tile_size = greatest(avg(Edge.columns().length()) / 2, lit(radius / 2))
    tile_sizes_df = rims_df.groupBy("route_id").agg(tile_size.alias("tile"))
    edges_df = offset_edges(lookup_join(rims_df, tile_sizes_df, ["route_id"]), radius)
    return overlay.overlay(edges_df, None, ["route_id"], {"area": overlay.union})


def route_geodesic_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's geodesic length on the spheroid and planar length on the metric grid.

    The projection stretches distances far from its origin; comparing the two shows the distortion.
    """
    grid_vertex = let(
        to_grid("geom"), lambda point: G.vertex(G.point_x(point), G.point_y(point))
    )
    waypoint = struct(to_geography("geom").alias("position"), grid_vertex.alias("spot"))
    waypoints_df = waypoints(spark, data_dir).select(
        "route_id", "seq", waypoint.alias("stop")
    )
    start, end = col("stop"), col("following")
    segments_df = with_next_value(waypoints_df, "route_id", "seq", "stop")
    segments_df = with_columns_once(
        segments_df, following=when(col("is_last"), start).otherwise(end)
    )
    return segments_df.groupBy("route_id").agg(
        F.sum(geodesic_distance(start["position"], end["position"])).alias(
            "geodesic_m"
        ),
        F.sum(Edge.between(start["spot"], end["spot"]).length()).alias("grid_m"),
    )


def route_drive_times(
    spark: SparkSession, data_dir: str, nodes_per_cell: int = NODES_PER_CELL
) -> DataFrame:
    """Compute the shortest drive time between the junctions nearest to each route's endpoints.

    The time is in seconds, respects one-way streets and speed limits, and is null if no path exists.
    """
    nodes_df = read_street_layer(spark, data_dir, "street_nodes").filter(
        col("node_id").isNotNull()
    )
    junctions_df = checkpoint(
        filter_usable_geometries(project_to_grid(nodes_df, G.POINT_TYPES)).select(
            "node_id", "geom"
        )
    )
    waypoints_df = filter_valid_waypoints(read_table(spark, data_dir, "route_points"))
    trips_df, links_df = run_concurrently(
        spark,
        lambda: checkpoint(_build_trips(waypoints_df, junctions_df)),
        lambda: checkpoint(
            _build_travel_time_links(read_street_layer(spark, data_dir, "streets"))
        ),
    )
    positions_df = junctions_df.select("node_id", G.point_x("geom"), G.point_y("geom"))
    path_costs_df = compute_shortest_path_costs(
        links_df, positions_df.toDF("node", "x", "y"), trips_df, nodes_per_cell
    )
    drive_times_df = salted_join(trips_df, path_costs_df, ["start", "goal"], "left")
    return drive_times_df.selectExpr(
        "route_id", "start AS from_node", "goal AS to_node", "cost AS drive_s"
    )


def _build_trips(waypoints_df: DataFrame, junctions_df: DataFrame) -> DataFrame:
    """Snap each route's endpoints to the nearest junctions, as ``start`` and ``goal``."""
    endpoints = array(min_by("geom", "seq"), max_by("geom", "seq")).alias("both")
    endpoints_df = waypoints_df.groupBy("route_id").agg(endpoints)
    endpoints_df = endpoints_df.select(
        "route_id", posexplode("both").alias("place", "geom")
    )
    endpoints_df = endpoints_df.select(struct("route_id", "place").alias("end"), "geom")
    nearest_df = nearest_join(
        project_layer(endpoints_df), "end", junctions_df, "node_id"
    )
    start = min_by("node_id", "end.place")
    goal = max_by("node_id", "end.place")
    return nearest_df.groupBy("end.route_id").agg(
        start.alias("start"), goal.alias("goal")
    )


def _build_travel_time_links(streets_df: DataFrame) -> DataFrame:
    """Build a directed link for each allowed direction of a street, with ``cost`` in seconds."""

    def build_link(
        source_col: str, target_col: str, speed_limit_col: str, excluded_direction: str
    ) -> Column:
        speed_mps = (
            when(col(speed_limit_col) > 0, col(speed_limit_col)).otherwise(
                DEFAULT_SPEED
            )
            / 3.6
        )
        link = struct(source_col, target_col, col("length") / speed_mps)
        is_allowed = ~col("dir_travel").eqNullSafe(excluded_direction)
        return when(
            is_allowed, link.cast("struct<source:bigint,target:bigint,cost:double>")
        )

    forward_link = build_link(
        "ref_in_id", "nref_in_id", "fr_speed_l", excluded_direction="T"
    )
    reverse_link = build_link(
        "nref_in_id", "ref_in_id", "to_speed_l", excluded_direction="F"
    )
    with_length_df = with_columns_once(
        project_to_grid(streets_df, G.LINE_TYPES), length=measures.length("geom")
    )
    return with_length_df.select(inline(array(forward_link, reverse_link))).dropna()


JOBS = (
    input_points,
    input_points_reprojected,
    route_lines,
    nodes_along_route,
    route_corridors,
    route_geodesic_lengths,
    route_drive_times,
)
