"""Street network jobs: reprojection, lengths, connectivity and speed category prediction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from mapwright.functions import geometry as G
from mapwright.functions import measures, projection
from mapwright.functions.arrays import first, last
from mapwright.functions.wkt import from_wkt, to_wkt
from mapwright.operators.components import connected_components
from mapwright.operators.constraints import LayerConstraints
from mapwright.operators.layers import with_columns_once, parse_layer, update_where
from mapwright.operators.learning import predict_most_frequent
from mapwright.operators.skew import salted_join
from mapwright.session import checkpoint, run_concurrently
from mapwright.sources.store import Store, Table
from mapwright.sources.tables import read_table

STREET_ATTRIBUTES = (
    "link_id",
    "st_name",
    "ref_in_id",
    "nref_in_id",
    "func_class",
    "speed_cat",
    "fr_speed_l",
    "to_speed_l",
    "dir_travel",
)
JUNCTION_SCHEMA = f"round_no int, gid bigint, node_id bigint, geom {G.GEOMETRY_TYPE}"


def read_street_layer(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read 'streets' or 'street_nodes', parsing each geometry with its row's SRID."""
    return parse_layer(
        read_table(spark, data_dir, table_name, spread=True), col("srid")
    )


def project_to_grid(layer_df: DataFrame, geometry_types: tuple[str, ...]) -> DataFrame:
    """Project a layer to the metric grid, assuming WGS 84 for geometries without an SRID.

    Rows that cannot be projected get a null geometry and an error message in ``problem``.
    """
    geom = projection.assume_wgs84("geom")
    problem = when(~G.is_usable(geom, geometry_types), "unusable geometry").when(
        ~projection.is_projectable(geom), "unknown SRID or degrees out of range"
    )
    projected_geom = when(col("problem").isNull(), projection.to_grid(geom))
    return with_columns_once(
        layer_df.withColumn("problem", problem), geom=projected_geom
    )


def reproject_table(table: Table) -> DataFrame:
    """Reproject a table to the metric grid, update its SRID constraint and return its rows."""
    constraints = table.declaration()._replace(srid=projection.SOLDNER_BERLIN)
    projected_df = table.read().withColumn(
        constraints.geometry, projection.to_grid(constraints.geometry)
    )
    return table.replace(projected_df, declaration=constraints)


def save_projected_streets(store: Store, streets_df: DataFrame) -> DataFrame:
    """Project, save and return all streets; those that fail to project are also quarantined."""
    projected_df = project_to_grid(streets_df, G.LINE_TYPES)
    if not store.keeps("streets_quarantine", "streets_reprojected"):
        projected_df = checkpoint(projected_df)
    saved_df, _ = store.save_all(
        streets_reprojected=projected_df.drop("problem", "srid", "wkt"),
        streets_quarantine=projected_df.filter(col("problem").isNotNull()).drop("geom"),
    )
    return saved_df


def streets_reprojected(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every street with its attributes and, where possible, its projected geometry."""
    store, geom = Store(spark, output), col("geom")
    store.table("street_srids").replace(
        read_table(spark, data_dir, "streets").groupBy("srid").count()
    )
    first_part = first(geom["parts"])
    last_part = last(geom["parts"])
    return save_projected_streets(
        store, read_street_layer(spark, data_dir, "streets")
    ).select(
        "gid",
        *STREET_ATTRIBUTES,
        "geom.srid",
        G.point_count("geom").alias("n_points"),
        first(first_part["xs"]).alias("start_x"),
        first(first_part["ys"]).alias("start_y"),
        last(last_part["xs"]).alias("end_x"),
        last(last_part["ys"]).alias("end_y"),
        measures.length("geom").alias("length_m"),
        to_wkt("geom").alias("wkt"),
    )


def street_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate street count, projected street count and total length by town and road class."""
    return (
        project_to_grid(read_street_layer(spark, data_dir, "streets"), G.LINE_TYPES)
        .groupBy("town", "func_class")
        .agg(
            count("*").alias("n_streets"),
            count("geom").alias("n_measured"),
            F.sum(measures.length("geom")).alias("length_m"),
        )
    )


def assign_srid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save both street layers, assigning WGS 84 to parseable geometries without an SRID.

    Returns row counts by layer and by SRID before and after the update.
    """
    store = Store(spark, output)

    def backfill_srid(table_name: str) -> DataFrame:
        needs_srid = (col("srid") == projection.UNLABELLED) & from_wkt(
            "wkt"
        ).isNotNull()
        source_df = read_table(spark, data_dir, table_name, spread=True)
        updated_df = store.table(table_name).replace(
            update_where(source_df, needs_srid, srid=lit(projection.WGS84))
        )
        original_df = read_table(spark, data_dir, table_name).select(
            "gid", col("srid").alias("srid_before")
        )
        return (
            updated_df.join(original_df, "gid")
            .groupBy(
                lit(table_name).alias("layer"),
                "srid_before",
                col("srid").alias("srid_after"),
            )
            .agg(count("*").alias("n_rows"))
        )

    street_counts_df, node_counts_df = run_concurrently(
        spark, partial(backfill_srid, "streets"), partial(backfill_srid, "street_nodes")
    )
    return street_counts_df.union(node_counts_df)


def declared_layer_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert all junctions into a constrained table, reproject it, and insert them again.

    The table accepts one 2D point per ``node_id``, initially in WGS 84. Rows are validated as if
    inserted one at a time in gid order. Rows with status 'stored' include their final ``x`` and
    ``y`` on the metric grid.
    """
    nodes_df = read_street_layer(spark, data_dir, "street_nodes")
    nodes_df = checkpoint(nodes_df.withColumn("geom", projection.assume_wgs84("geom")))
    table = Store(spark, output).table("junctions", JUNCTION_SCHEMA)

    def insert_junctions(round_no: int) -> DataFrame:
        incoming_df = nodes_df.withColumn("round_no", lit(round_no))
        validated_df = checkpoint(
            table.declaration().judge(incoming_df, table.read(), "gid")
        )
        table.append(validated_df.filter(col("refusal").isNull()))
        return validated_df.select(
            "round_no", "gid", col("refusal").alias("status")
        ).dropna()

    empty_df = nodes_df.withColumn("round_no", lit(0)).limit(0)
    table.replace(
        empty_df, declaration=LayerConstraints("node_id", "POINT", projection.WGS84)
    )
    rejected_df = insert_junctions(1)
    reproject_table(table)
    rejected_df = rejected_df.union(insert_junctions(2))
    coordinate_cols = G.point_x("geom").alias("x"), G.point_y("geom").alias("y")
    stored_df = table.read().select(
        "round_no", "gid", lit("stored").alias("status"), *coordinate_cols
    )
    return stored_df.unionByName(rejected_df, allowMissingColumns=True)


def street_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID (lowest node ID) and size of each junction's connected component."""
    edges_df = read_table(spark, data_dir, "streets").select(
        coalesce("ref_in_id", "nref_in_id").alias("source"),
        coalesce("nref_in_id", "ref_in_id").alias("target"),
    )
    nodes_df = connected_components(edges_df.dropna()).toDF("node_id", "component_id")
    component_sizes_df = nodes_df.groupBy("component_id").agg(
        count("*").alias("n_nodes")
    )
    return salted_join(nodes_df, component_sizes_df, ["component_id"]).select(
        "node_id", "component_id", "n_nodes"
    )


def predict_speed_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each street's speed category from its class, speed limits and direction of travel.

    Labelled streets with a gid divisible by 5 are held out as the 'test' split, so accuracy can be
    computed from the result.
    """
    split = (
        when(col("speed_cat").isNull(), "unlabelled")
        .when(col("gid") % 5 == 0, "test")
        .otherwise("train")
    )
    streets_df = read_table(spark, data_dir, "streets").withColumns(
        {"split": split, "top_speed": greatest("fr_speed_l", "to_speed_l")}
    )
    backoff_levels = (
        ("func_class", "top_speed", "fr_speed_l", "to_speed_l", "dir_travel"),
        ("func_class", "top_speed"),
        ("top_speed",),
        ("func_class",),
    )
    training_label = when(col("split") == "train", col("speed_cat"))
    predictions_df = predict_most_frequent(
        streets_df, training_label, backoff_levels, "predicted_cat"
    )
    return predictions_df.select("gid", "split", "speed_cat", "predicted_cat")


JOBS = (
    streets_reprojected,
    street_length_by_class,
    assign_srid,
    declared_layer_run,
    street_components,
    predict_speed_category,
)
