"""Polygon overlap areas and layer matching by intersection over union (IoU)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions import measures
from mapwright.functions.boxes import Box
from mapwright.functions.numbers import EPSILON
from mapwright.operators import overlay
from mapwright.operators.copies import SHAPE_KEY, with_shape_key
from mapwright.operators.grid import BoxJoinInput, box_join
from mapwright.operators.layers import with_columns_once
from mapwright.operators.skew import salted_join
from mapwright.operators.spatial_join import with_geometry
from mapwright.session import checkpoint


def compute_overlap_areas(
    pairs: DataFrame, keys: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Compute the intersection (``both``) and union (``either``) areas of two polygons per key.

    The overlay only runs on pairs whose bounding boxes overlap. It is cheapest when ``left_col``
    holds the smaller polygon.
    """
    with_boxes = with_columns_once(
        pairs, _one=G.bounds(left_col).struct(), _other=G.bounds(right_col).struct()
    )
    boxes_overlap = _overlap(Box.of("_one"), Box.of("_other"))
    total_area = (measures.area(left_col) + measures.area(right_col)).alias("total")
    operands = (
        when(boxes_overlap, col(name)).alias(name) for name in (left_col, right_col)
    )
    pairs = checkpoint(with_boxes.select(*keys, total_area, *operands))
    candidates = pairs.filter(col(left_col).isNotNull())
    intersections = overlay.overlay_pairs(
        candidates, keys, left_col, right_col, {"both": overlay.intersection}
    )
    intersection_area = coalesce(F.sum("both"), lit(0.0))
    return (
        pairs.select(*keys, "total")
        .unionByName(intersections, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            intersection_area.alias("both"),
            (F.sum("total") - intersection_area).alias("either"),
        )
    )


def match_by_overlap(polygons: DataFrame, key: str, is_left: Column) -> DataFrame:
    """Match left and right polygons by intersection over union.

    Each row has ``is_left``, its key, the number of ``candidates`` on the other side, and the best
    ``score`` among them. ``match`` is the lowest key scoring within ``EPSILON`` of the best, and
    ``mutual`` is true if that row matches back to this one. Identical geometries are deduplicated
    before the overlay.
    """
    side = col("is_left")
    keyed = checkpoint(
        with_shape_key(polygons.select(is_left.alias("is_left"), key, "geom"))
    )

    def summarize_side(is_on_side: Column) -> Column:
        min_key = F.min(when(is_on_side, col(key)))
        return struct(min_key.alias("lowest"), count_if(is_on_side).alias("copies"))

    geom = min_by("geom", struct(key, side)).alias("geom")
    shapes = checkpoint(
        keyed.groupBy(*SHAPE_KEY)
        .agg(
            summarize_side(side).alias("left"),
            summarize_side(~side).alias("right"),
            geom,
        )
        .withColumns(
            {"shape": monotonically_increasing_id(), "box": G.bounds("geom").struct()}
        )
    )
    best_matches = _select_best_matches(_score_overlap_pairs(shapes))
    shape_matches = shapes.select(*SHAPE_KEY, "shape").join(best_matches, "shape")
    return salted_join(
        keyed.drop("geom"), shape_matches, [*SHAPE_KEY, "is_left"], "left"
    ).select(
        side,
        key,
        coalesce("candidates", lit(0)).alias("candidates"),
        "match",
        "score",
        col(key).eqNullSafe(col("matched_back")).alias("mutual"),
    )


def _overlap(left: Box, right: Box) -> Column:
    common = left.overlap(right)
    return (common.xmin < common.xmax) & (common.ymin < common.ymax)


def _score_overlap_pairs(shapes: DataFrame) -> DataFrame:
    """Return overlapping ``left_shape``/``right_shape`` pairs with row summaries and ``score``."""
    left, right = (
        shapes.filter(col(f"{side}.copies") > 0).withColumnRenamed(
            "shape", f"{side}_shape"
        )
        for side in ("left", "right")
    )
    keys = ["left_shape", "left", "right_shape", "right"]
    join_inputs = (
        BoxJoinInput.measure(df.select(*side_keys, "geom.srid", "box"))
        for df, side_keys in ((left, keys[:2]), (right, keys[2:]))
    )
    pairs = checkpoint(
        box_join(*join_inputs)
        .filter(col("left_shape") != col("right_shape"))
        .filter(_overlap(Box.of("left_box"), Box.of("right_box")))
        .select(*keys)
    )
    pairs = with_geometry(pairs, left, "left_shape", "one")
    pairs = with_geometry(pairs, right, "right_shape", "other")
    overlapping = compute_overlap_areas(pairs, keys, "one", "other").filter(
        col("both") > 0
    )
    score = least(try_divide("both", "either"), lit(1.0)).alias("score")
    exact_matches = left.filter(
        (col("right.copies") > 0) & (measures.area("geom") >= EPSILON)
    )
    return overlapping.select(*keys, score).union(
        exact_matches.select("left_shape", "left", "left_shape", "right", lit(1.0))
    )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    """Return the best match per side and ``shape``, and its reverse match as ``matched_back``."""
    directed_pairs = (
        struct(
            lit(is_left).alias("is_left"),
            col(f"{side}_shape").alias("shape"),
            col(f"{other_side}_shape").alias("partner"),
            f"{other_side}.*",
        )
        for is_left, side, other_side in (
            (True, "left", "right"),
            (False, "right", "left"),
        )
    )
    group_keys = ["is_left", "shape"]
    candidates = checkpoint(pairs.select("score", inline(array(*directed_pairs))))
    candidate_stats = candidates.groupBy(*group_keys).agg(
        F.sum("copies").alias("candidates"), F.max("score").alias("top")
    )
    best_matches = checkpoint(
        salted_join(candidates, candidate_stats, group_keys)
        .filter(col("score") >= col("top") - EPSILON)
        .groupBy(*group_keys, "candidates", col("top").alias("score"))
        .agg(
            F.min("lowest").alias("match"), min_by("partner", "lowest").alias("partner")
        )
    )
    reverse_matches = best_matches.selectExpr(
        "NOT is_left AS is_left", "shape AS partner", "match AS matched_back"
    )
    return salted_join(best_matches, reverse_matches, ["is_left", "partner"])
