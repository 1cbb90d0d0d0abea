"""Spatial joins between layers on intersection, distance, containment and buffers.

Features are split into patches, patches are paired with a grid join, their edges are tested in
generated code, and the results are aggregated per feature pair.

Every join returns one row per matching pair of input rows, with all columns of both sides except
``geom``. The ``by`` columns are additional equi-join keys; all other column names must differ
between the sides. Null and empty geometries match nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    hypot,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import let, min_of
from mapwright.functions.boxes import Box
from mapwright.functions.edges import Edge, point_in_polygon
from mapwright.operators import buffers
from mapwright.operators.copies import deduplicate_positions
from mapwright.operators.grid import BoxJoinInput, box_join
from mapwright.operators.layers import with_columns_once
from mapwright.operators.linework import (
    find_edge_intersections,
    with_intersection_flags,
)
from mapwright.operators.patches import (
    PATCH_EDGES,
    band_winding,
    split_into_patches,
    explode_edge_chains,
    starts_in_patch,
)
from mapwright.operators.skew import salted_join

# A feature with many matches is large, so its pairs are salted at a lower threshold than plain rows.
PAIRS_PER_SALT_BUCKET = 256
# A long diagonal's bounding box has many false positives, so use up to this many smaller boxes.
BOXES_PER_EDGE = 1024


def intersects_join(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join features that intersect: they cross, touch, overlap or one contains the other."""
    return _filter_pairs(
        with_intersection_flags(_join_edge_pairs(left, right, 0.0, by)),
        by,
        _pair_intersects(),
    )


def distance_join(
    left: DataFrame, right: DataFrame, max_distance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join features at most ``max_distance`` apart and add their ``distance``, 0 if they intersect."""
    edge, other = Edge.of("edge"), Edge.of("other")
    candidates = with_intersection_flags(
        _join_edge_pairs(left, right, max_distance, by)
    )
    for name, line, ends in (("gap", edge, other), ("other_gap", other, edge)):
        endpoint_distance = least(
            line.distance_to(ends.x1, ends.y1), line.distance_to(ends.x2, ends.y2)
        )
        candidates = with_columns_once(candidates, **{name: endpoint_distance})
    distance = when(_pair_intersects(), 0.0).otherwise(F.min(least("gap", "other_gap")))
    pairs = candidates.groupBy("_left", "_right", *by).agg(distance.alias("distance"))
    return _unpack_columns(
        pairs.filter(col("distance") <= max_distance), by, "distance"
    )


def contact_join(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct ``contact``: a point or segment where two features' edges meet."""
    contacts = find_edge_intersections(_join_edge_pairs(left, right, 0.0, by))
    return _unpack_columns(
        contacts.select("_left", "_right", *by, "contact").distinct(), by, "contact"
    )


def contains_join(
    points: DataFrame, polygons: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join points to the polygons that strictly contain them, excluding boundaries and holes."""
    patches = split_into_patches(
        explode_edge_chains(_pack_columns(polygons, "_right", by))
    )
    edge, (x, y, _, _) = Edge.columns(), Box.of("left_box")
    candidates = (
        box_join(_build_point_boxes(points, by), patches, by)
        .select("*", inline_outer("edges"))
        .filter(y.between(edge.box().ymin, edge.box().ymax))
    )
    is_inside = F.sum(band_winding(edge, "band", x, y)) > 0
    return _filter_pairs(candidates, by, is_inside & ~bool_or(edge.holds(x, y)))


def buffer_join(
    points: DataFrame,
    shapes: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    outline: bool = True,
) -> DataFrame:
    """Join points to the shapes whose buffer covers them, without materializing the buffers.

    A buffer approximates its rounded corners with chords, so it is slightly smaller than the exact
    region used by ``distance_join``. ``outline`` controls whether points on its boundary match.
    """
    candidates = _find_buffer_candidates(
        points, build_buffer_patches(shapes, radius, by), radius, by
    )
    return _filter_pairs(candidates, by, _is_in_buffer(radius, outline))


def build_buffer_patches(
    shapes: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Convert shapes to patches for ``sum_covering_buffers``. The result can be stored and reused."""
    buffers.validate_radius(radius)
    loops = buffers.build_boundary_loops(_pack_columns(shapes, "_right", by))
    is_single_patch = col("is_only") & (size("edges") <= PATCH_EDGES)
    loops = loops.withColumn("is_whole", is_single_patch).drop("is_only")
    return split_into_patches(loops, radius + buffers.SEAM_TOLERANCE)


def sum_covering_buffers(
    points: DataFrame,
    patches: DataFrame | BoxJoinInput,
    radius: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each point covered by any buffer, with the total ``copies`` of those buffers' shapes.

    A single-patch shape is almost always resolved in the row that joins it to the point, and is
    pre-aggregated into the point's total. Only the remaining pairs are shuffled.
    """
    is_resolved = col("is_whole") & col("is_sure")
    copies = col("_right.copies")
    unresolved_shape_id = when(is_resolved, None).otherwise(col("_right._number"))
    total = coalesce(F.sum(when(is_resolved, copies)), F.max(copies))
    totals = (
        _find_buffer_candidates(points, patches, radius, by)
        .groupBy("_left", *by, unresolved_shape_id)
        .agg(
            _is_in_buffer(radius, outline=True).alias("_matches"), total.alias("copies")
        )
        .filter("_matches")
        .groupBy("_left", *by)
        .agg(F.sum("copies").alias("copies"))
    )
    return totals.select(*by, "_left.*", "copies").drop("_number")


def count_in_buffers(
    points: DataFrame,
    shapes: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    group_cols: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Count ``buffer_join`` pairs per ``by`` and ``group_cols`` without materializing them.

    ``shapes`` must come from ``deduplicate_shapes``. With ``distinct``, a point counts at most once.
    """
    positions = deduplicate_positions(points, [*by, *group_cols])
    totals = sum_covering_buffers(
        positions, build_buffer_patches(shapes, radius, by), radius, by
    )
    count = F.sum(col("points") * (1 if distinct else col("copies")))
    return totals.groupBy(*by, *group_cols).agg(coalesce(count, lit(0)).alias("count"))


def corridor_join(points: DataFrame, path_edges: DataFrame, radius: float) -> DataFrame:
    """Join points to the paths whose buffer strictly contains them.

    ``path_edges`` comes from ``paths.build_path_rims`` and has one row per edge and side, so a full
    path is never held in memory. All but its boundary edge columns and ``srid`` identify the path.
    """
    buffers.validate_radius(radius)
    edge, step = Edge.columns(), col("_step")
    min_extent = least(F.abs(edge.dx), F.abs(edge.dy))
    num_steps = least(floor(min_extent / (4 * radius)) + 1, lit(BOXES_PER_EDGE))
    segment = Edge(
        *edge.point_at(step / num_steps), *edge.point_at((step + 1) / num_steps)
    )
    segment_boxes = path_edges.withColumn(
        "_step", explode(sequence(lit(0), num_steps - 1))
    ).select(
        struct(*path_edges.drop(*buffers.BOUNDARY_EDGE_COLUMNS, "srid").columns).alias(
            "_right"
        ),
        *buffers.BOUNDARY_EDGE_COLUMNS,
        "srid",
        segment.box().grown(radius).struct().alias("box"),
    )
    point_box = Box.of("left_box")
    candidates = buffers.with_corners(
        box_join(_build_point_boxes(points, ()), segment_boxes)
    )
    covered = candidates.filter(
        buffers.edge_buffer_covers(
            point_box.xmin, point_box.ymin, radius, outline=False
        )
    )
    return _unpack_columns(covered.select("_left", "_right").distinct(), ())


def with_geometry(
    pairs: DataFrame, layer: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Join one side's geometry back onto a spatial join result as ``output_col``."""
    shapes = layer.select(key, col("geom").alias(output_col))
    return salted_join(pairs, shapes, [key], rows_per_share=PAIRS_PER_SALT_BUCKET)


def _pack_columns(layer: DataFrame, struct_col: str, by: Sequence[str]) -> DataFrame:
    """Pack all columns except ``geom`` and ``by`` into one struct, along with a unique row ID.

    The IDs distinguish duplicate rows. They become stable when the grid join checkpoints its input.
    """
    row_id = monotonically_increasing_id().alias("_number")
    row = struct(row_id, *layer.drop("geom", *by).columns)
    return layer.select(*by, row.alias(struct_col), "geom.srid", "geom")


def _unpack_columns(pairs: DataFrame, by: Sequence[str], *extra_cols: str) -> DataFrame:
    return pairs.select(*by, "_left.*", "_right.*", *extra_cols).drop("_number")


def _filter_pairs(
    candidates: DataFrame, by: Sequence[str], predicate: Column
) -> DataFrame:
    """Group candidates by feature pair and keep the pairs that satisfy the aggregate ``predicate``."""
    pairs = candidates.groupBy("_left", "_right", *by).agg(predicate.alias("_matches"))
    return _unpack_columns(pairs.filter("_matches"), by)


def _build_point_boxes(points: DataFrame, by: Sequence[str]) -> DataFrame:
    x, y = G.point_x("geom"), G.point_y("geom")
    valid_points = points.filter((col("geom.type") == "POINT") & x.isNotNull())
    return (
        _pack_columns(valid_points, "_left", by)
        .withColumn("box", Box(x, y, x, y).struct())
        .drop("geom")
    )


def _find_buffer_candidates(
    points: DataFrame,
    patches: DataFrame | BoxJoinInput,
    radius: float,
    by: Sequence[str],
) -> DataFrame:
    """Pair each point with patches known to cover it (``is_sure``), or else with edges that might.

    The patch's bounding box and first vertex resolve most pairs, and simple distance checks resolve
    most of the rest. Only points in the narrow zone containing the chords need the exact test.
    """
    outer_radius = radius + buffers.SEAM_TOLERANCE
    inner_radius = radius * buffers.INNER_RADIUS_RATIO
    boundary_edge = Edge.columns()
    point_box = Box.of("left_box")
    edges = col("edges")
    x = point_box.xmin
    y = point_box.ymin
    first_edge = Edge.of(edges[0])
    pairs = box_join(_build_point_boxes(points, by), patches, by)
    pairs = pairs.filter(
        Box.of("right_box").grown(-radius).gap(point_box) <= outer_radius
    )
    is_near_start = hypot(x - first_edge.x1, y - first_edge.y1) <= inner_radius
    pairs = with_columns_once(pairs, edges=when(~is_near_start, edges))

    is_within_distance = let(
        min_of(edges, lambda edge: Edge.of(edge).distance_to(x, y)),
        lambda dist: when(dist <= inner_radius, True).when(
            dist > outer_radius + buffers.SEAM_TOLERANCE, False
        ),
    )
    is_inside = col("band").isNotNull() & point_in_polygon(edges, x, y)
    precheck = when(edges.isNull(), True).when(
        col("is_whole"), is_inside | is_within_distance
    )
    is_known_match = col("is_sure")
    winding = band_winding(boundary_edge, "band", x, y)
    return buffers.with_corners(
        with_columns_once(pairs, is_sure=precheck)
        .select("*", inline_outer(when(is_known_match.isNull(), edges)))
        .filter(
            is_known_match
            | boundary_edge.box().grown(outer_radius).meets(point_box)
            | (winding != 0)
        )
    )


def _is_in_buffer(radius: float, outline: bool) -> Column:
    """Return an aggregate coverage test over a point-shape pair's ``_find_buffer_candidates`` rows."""
    x, y, _, _ = Box.of("left_box")
    is_covered = coalesce("is_sure", buffers.edge_buffer_covers(x, y, radius, outline))
    return bool_or(is_covered) | (F.sum(band_winding(Edge.columns(), "band", x, y)) > 0)


def _join_edge_pairs(
    left: DataFrame, right: DataFrame, max_distance: float, by: Sequence[str]
) -> DataFrame:
    """Pair each left ``edge`` with each right ``other`` that is nearby or contributes to ``winding``.

    Summed over a feature pair, ``winding`` is positive if a vertex of one lies inside the other.
    """

    def build_patches(layer: DataFrame, side: str, margin: float) -> DataFrame:
        patches = split_into_patches(
            explode_edge_chains(_pack_columns(layer, f"_{side}", by)), margin
        )
        return patches.withColumnsRenamed(
            {"edges": f"{side}_edges", "band": f"{side}_band"}
        )

    def winding_at_start(
        probe_edge: Edge, probe_band: str, ring_edge: Edge, ring_band: str
    ) -> Column:
        # Only the patch containing a vertex is guaranteed to join every shell and hole around it.
        winding = band_winding(ring_edge, ring_band, probe_edge.x1, probe_edge.y1)
        return when(starts_in_patch(probe_edge, probe_band), winding).otherwise(0)

    edge, other = Edge.of("edge"), Edge.of("other")
    right_winding = winding_at_start(edge, "left_band", other, "right_band")
    left_winding = winding_at_start(other, "right_band", edge, "left_band")
    box = edge.box().grown(max_distance)
    other_box = other.box()
    y_overlap_pairs = (
        box_join(
            build_patches(left, "left", 0.0),
            build_patches(right, "right", max_distance),
            by,
        )
        .withColumn("edge", explode_outer("left_edges"))
        .filter(col("left_band").isNotNull() | edge.box().meets(Box.of("right_box")))
        .withColumn("other", explode_outer("right_edges"))
        .filter((box.ymin <= other_box.ymax) & (other_box.ymin <= box.ymax))
    )
    pairs_with_winding = with_columns_once(
        y_overlap_pairs, winding=right_winding + left_winding
    )
    return pairs_with_winding.filter((col("winding") != 0) | box.meets(other_box))


def _pair_intersects() -> Column:
    return bool_or("meets") | (F.sum("winding") > 0)
