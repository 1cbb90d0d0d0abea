"""Jobs that load mixed-geometry drawings and edit their fences and plots.

A *pair* is a 'fence' and a 'plot' from the same drawing, both with usable, arc-free geometries.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, size, when

from mapwright.functions import arcs, measures
from mapwright.functions import geometry as G
from mapwright.functions.numbers import denoised
from mapwright.functions.wkt import to_wkt
from mapwright.operators import constraints, overlay, pairwise
from mapwright.operators.buffers import segment_buffer_area
from mapwright.operators.layers import (
    attributes,
    with_columns_once,
    parse_layer,
    update_where,
    filter_usable_geometries,
)
from mapwright.operators.numbering import number_rows
from mapwright.operators.sewing import polygonize
from mapwright.operators.skew import salted_join
from mapwright.session import checkpoint, get_parallelism, run_concurrently
from mapwright.sources.store import Store, Table
from mapwright.sources.tables import SCHEMAS, read_table

FENCE, PLOT = "fence", "plot"
PAIR_KEYS = ["fence_id", "plot_id"]
BUFFER_RADIUS = 5.0

SHAPE_SCHEMA = f"id bigint NOT NULL, drawing_id bigint, name string, wkt string, geom {G.GEOMETRY_TYPE}"


def _read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_layer(read_table(spark, data_dir, "shapes", spread=True))


def _filter_linear_shapes(shapes: DataFrame) -> DataFrame:
    return filter_usable_geometries(shapes).filter(~G.has_arc("geom"))


def build_fence_plot_pairs(shapes: DataFrame) -> DataFrame:
    """Return all pairs with their ``drawing_id``, ids and ``fence`` and ``plot`` geometries."""
    candidates = shapes.filter(
        col("name").isin(FENCE, PLOT) & col("drawing_id").isNotNull()
    )
    linear_shapes = checkpoint(
        _filter_linear_shapes(candidates).select("drawing_id", "id", "name", "geom")
    )
    fences, plots = (
        linear_shapes.filter(col("name") == role).select(
            "drawing_id", col("id").alias(f"{role}_id"), col("geom").alias(role)
        )
        for role in (FENCE, PLOT)
    )
    pairs = salted_join(fences, plots, ["drawing_id"], both_sides=True)
    return pairs.repartition(get_parallelism(shapes.sparkSession), *PAIR_KEYS)


def load_shapes(store: Store, shapes: DataFrame) -> Table:
    """Write valid shapes, and quarantine those that fail to parse or whose name is too long."""
    rules = {
        "unreadable": constraints.unreadable(),
        "name_too_long": constraints.exceeds_max_length("name"),
    }
    validated = checkpoint(
        shapes.withColumn("reason", constraints.first_violated_rule(rules))
    )
    table = store.table("shapes", SHAPE_SCHEMA)
    is_rejected = col("reason").isNotNull()
    run_concurrently(
        store.spark,
        lambda: table.replace(validated.filter(~is_rejected)),
        lambda: store.table("shapes_quarantine").replace(
            validated.filter(is_rejected).drop("geom")
        ),
    )
    return table


def polygonize_plots(store: Store, table: Table, shapes: DataFrame) -> DataFrame:
    """Write ``shapes`` to ``table``, converting line plots to polygons.

    A plot that does not form a simple ring is left unchanged and recorded in 'refused_plots'.
    Returns the ``id`` and rejection reason (``refusal``, null on success) of every line plot.
    """
    results = checkpoint(
        polygonize(
            filter_usable_geometries(shapes.filter(col("name") == PLOT), G.LINE_TYPES),
            "id",
        )
    )
    polygon = col("polygon")
    joined = shapes.join(results.withColumnRenamed("geom", "polygon"), "id", "left")
    updated = update_where(
        joined, polygon.isNotNull(), geom=polygon, wkt=to_wkt("polygon")
    )
    rejected = results.filter(col("refusal").isNotNull()).drop("geom")
    run_concurrently(
        store.spark,
        lambda: table.replace(updated),
        lambda: store.table("refused_plots").replace(rejected),
    )
    return results.drop("geom")


def append_unions(table: Table, pairs: DataFrame) -> DataFrame:
    """Append each pair's union with ids following the current maximum, and return the new rows."""
    keys = [*PAIR_KEYS, "drawing_id"]
    unions, max_id = run_concurrently(
        table.spark,
        lambda: checkpoint(pairwise.union_geometries(pairs, keys, FENCE, PLOT)),
        lambda: table.read().agg(F.max("id")).first()[0],
    )
    new_rows = number_rows(unions, PAIR_KEYS, "id", start=(max_id or 0) + 1)
    new_rows = new_rows.withColumns({"name": lit("union"), "wkt": to_wkt("geom")})
    table.append(new_rows)
    return new_rows


def _build_connectors(pairs: DataFrame) -> DataFrame:
    return pairwise.compute_shortest_lines(
        pairs, [*PAIR_KEYS, "drawing_id"], FENCE, PLOT
    )


def _connector_buffer_area(radius: float) -> Column:
    return segment_buffer_area(col("distance"), radius)


def mixed_shapes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all shapes into one table, preserving arcs and Z values, and return their properties."""
    geom = col("geom")
    stored = load_shapes(Store(spark, output), _read_shapes(spark, data_dir)).read()
    return stored.select(
        "id",
        "name",
        geom["type"].alias("geom_type"),
        G.point_count("geom").alias("n_points"),
        G.has_z("geom").alias("has_z"),
        G.has_arc("geom").alias("has_arc"),
        G.is_closed("geom").alias("is_closed"),
    )


def wkt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape's normalized WKT, or null if the input is missing or fails to parse."""
    return _read_shapes(spark, data_dir).select("id", to_wkt("geom").alias("wkt"))


def curves_to_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the shapes with arcs linearized, and return the lengths of those that had arcs.

    ``length`` is the true curve length and ``straight_length`` is the linearized length. All other
    rows are written unchanged, so jobs that skip arcs can process the whole layer.
    """
    geom, length = col("geom"), col("length")
    shapes = _read_shapes(spark, data_dir).withColumn(
        "geom", when(G.has_arc("geom"), geom)
    )
    shapes = with_columns_once(
        shapes, length=arcs.curved_length("geom"), geom=arcs.straightened("geom")
    )
    shapes = update_where(shapes, geom.isNotNull(), wkt=to_wkt("geom"))
    straight_length = least(measures.length("geom"), length)
    shapes = checkpoint(
        shapes.withColumn("straight_length", straight_length).drop("geom")
    )
    Store(spark, output).table("straight_shapes", SCHEMAS["shapes"]).replace(shapes)
    return shapes.filter(length.isNotNull()).select(
        "id", length, "straight_length", "wkt"
    )


def collect_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each pair's members into one 2D geometry without dissolving them."""
    geom = col("geom")
    collection = G.without_heights(G.collect(col(FENCE), col(PLOT)))
    return with_columns_once(
        build_fence_plot_pairs(_read_shapes(spark, data_dir)), geom=collection
    ).select(
        *PAIR_KEYS,
        geom["type"].alias("geom_type"),
        G.member_count("geom").alias("n_members"),
        to_wkt("geom").alias("wkt"),
    )


def shortest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest line from the fence to the plot of each pair."""
    return _build_connectors(
        build_fence_plot_pairs(_read_shapes(spark, data_dir))
    ).drop("drawing_id")


def connector_buffer_area(
    spark: SparkSession, data_dir: str, radius: float = BUFFER_RADIUS
) -> DataFrame:
    """Return the area of the buffer around each pair's shortest line."""
    connectors = _build_connectors(
        build_fence_plot_pairs(_read_shapes(spark, data_dir))
    )
    return connectors.select(*PAIR_KEYS, _connector_buffer_area(radius).alias("area"))


def buffer_layer(
    spark: SparkSession, data_dir: str, radius: float = BUFFER_RADIUS
) -> DataFrame:
    """Return the buffer polygon of each arc-free shape, with its area and bounding box."""
    buffers = overlay.buffer(
        _filter_linear_shapes(_read_shapes(spark, data_dir)),
        ["id"],
        radius,
        outline=True,
    )
    return overlay.with_polygon_geometry(buffers).select(
        "id", "area", *G.bounds("geom").named(), to_wkt("geom").alias("wkt")
    )


def arc_free_buffer_area(
    spark: SparkSession, data_dir: str, radius: float = BUFFER_RADIUS
) -> DataFrame:
    """Return the number of arc-free shapes and the sum of their buffer areas."""
    areas = overlay.buffer(
        _filter_linear_shapes(_read_shapes(spark, data_dir)), ["id"], radius
    )
    return areas.agg(count("*").alias("n_shapes"), F.sum("area").alias("total_area"))


def close_and_polygonize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert line plots to polygons, and return the action taken for each shape."""
    store = Store(spark, output)
    table = store.table("shapes", SHAPE_SCHEMA)
    results = polygonize_plots(store, table, _read_shapes(spark, data_dir))
    action = when(col("refusal").isNull(), "polygonized").otherwise("refused")
    polygon = when(col("action") == "polygonized", col("geom"))
    return (
        table.read()
        .join(results.select("id", action.alias("action")), "id", "left")
        .select(
            "id",
            coalesce("action", lit("untouched")).alias("action"),
            measures.area(polygon).alias("area"),
            measures.perimeter(polygon).alias("perimeter"),
            "wkt",
        )
    )


def append_union(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Polygonize the plots, append each pair's union as a new shape, and measure the unions."""
    store = Store(spark, output)
    table = store.table("shapes", SHAPE_SCHEMA)
    polygonize_plots(store, table, _read_shapes(spark, data_dir))
    return append_unions(
        table, checkpoint(build_fence_plot_pairs(table.read()))
    ).select(
        "id",
        *PAIR_KEYS,
        denoised(measures.area("geom")).alias("area"),
        denoised(measures.length("geom")).alias("line_length"),
        size(G.parts_of("geom", G.POINT)).alias("n_points"),
        "wkt",
    )


def shape_edit_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: float = BUFFER_RADIUS,
) -> DataFrame:
    """Load shapes, measure connectors, polygonize plots, append unions and sum buffer areas.

    Order matters: connectors are measured while plots are still lines, and each union is counted
    in addition to its fence and plot. Every run starts with a full reload, so reruns never append
    duplicate unions.
    """
    store = Store(spark, output)
    table = load_shapes(store, _read_shapes(spark, data_dir))
    loaded = table.read()
    connectors, _ = run_concurrently(
        spark,
        lambda: checkpoint(_build_connectors(build_fence_plot_pairs(loaded))),
        lambda: polygonize_plots(store, table, loaded),
    )
    polygonized = table.read()
    pairs = checkpoint(build_fence_plot_pairs(polygonized))

    # Dissolving splits lines and adds vertices; buffer the collected pair for the true union buffer.
    collected_pairs = pairs.select(
        *PAIR_KEYS, "drawing_id", G.collect(col(FENCE), col(PLOT))
    )
    linear_shapes = _filter_linear_shapes(polygonized).select(
        "id", lit(None).alias("partner"), "drawing_id", "geom"
    )
    keys = attributes(linear_shapes)
    buffers, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            overlay.buffer(linear_shapes.union(collected_pairs), keys, radius)
        ),
        lambda: append_unions(table, pairs),
    )
    metric_dfs = (
        table.read().select("drawing_id", lit(1).alias("object")),
        connectors.select(
            "drawing_id", _connector_buffer_area(radius).alias("connector")
        ),
        buffers.select("drawing_id", col("area").alias("buffer")),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("drawing_id")
        .agg(
            count("object").alias("n_objects"),
            F.sum("connector").alias("connector_area"),
            F.sum("buffer").alias("buffer_area"),
        )
    )


JOBS = (
    mixed_shapes,
    wkt_export,
    curves_to_lines,
    collect_features,
    shortest_lines,
    connector_buffer_area,
    buffer_layer,
    arc_free_buffer_area,
    close_and_polygonize,
    append_union,
    shape_edit_run,
)
