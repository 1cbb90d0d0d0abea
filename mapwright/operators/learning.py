"""K-means and a most-frequent-label classifier, fitted by aggregation and reproducible on any cluster."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from mapwright.operators.skew import lookup_join
from mapwright.session import checkpoint

Centre = tuple[float, float]

# Number of candidates evaluated for each initial centre, resampled from all positions every time.
CANDIDATES_PER_SEED = 12
# Convergence threshold on the relative decrease in the sum of squared errors (SSE) per iteration.
MIN_IMPROVEMENT = 0.002
# Centres are rounded so that floating-point summation order does not affect them.
CENTRE_DECIMAL_PLACES = 9


def fit_kmeans(
    points_df: DataFrame, x: str, y: str, k: int, tolerance: float
) -> list[Centre]:
    """Fit k-means and return ``k`` centres, each within ``tolerance`` of its cluster's mean.

    No cluster is empty, so fewer centres are returned only if there are fewer distinct positions.
    """
    positions_df = checkpoint(
        points_df.groupBy(col(x).alias("x"), col(y).alias("y")).count()
    )
    centres = _init_kmeans_plus_plus(positions_df, k)
    x, y, weight = col("x"), col("y"), col("count")
    mean = struct(*(F.sum(axis * weight) / F.sum(weight) for axis in (x, y))).alias(
        "mean"
    )
    sse = F.sum(weight * col("nearest.distance") ** 2).alias("error")
    while centres:
        assigned_df = positions_df.withColumn(
            "nearest", nearest_centre("x", "y", centres)
        )
        clusters_df = assigned_df.groupBy("nearest.zone").agg(
            mean, F.sum(weight).alias("weight"), sse
        )
        clusters = sorted(clusters_df.collect())
        if len(clusters) < len(centres):
            empty_idx = min(
                set(range(len(centres))) - {cluster.zone for cluster in clusters}
            )
            centres[empty_idx] = tuple(
                assigned_df.orderBy(desc("nearest"), x, y).select(x, y).first()
            )
            continue
        means = [
            tuple(round(value, CENTRE_DECIMAL_PLACES) for value in cluster.mean)
            for cluster in clusters
        ]
        shifts = list(map(math.dist, means, centres))
        improvement = sum(
            cluster.weight * shift**2 for cluster, shift in zip(clusters, shifts)
        )
        if max(shifts) <= tolerance and improvement <= MIN_IMPROVEMENT * sum(
            cluster.error for cluster in clusters
        ):
            break
        centres = means
    return centres


def nearest_centre(x: str, y: str, centres: Sequence[Centre]) -> Column:
    """Return a struct of the nearest centre's ``distance``, ``zone`` index, ``x`` and ``y``."""
    centre_exprs = (
        f"struct(hypot(`{x}` - {centre_x}D, `{y}` - {centre_y}D) AS distance, "
        f"{zone} AS zone, {centre_x}D AS x, {centre_y}D AS y)"
        for zone, (centre_x, centre_y) in enumerate(centres or [(0.0, 0.0)])
    )
    return expr(f"array_min(array({', '.join(centre_exprs)}))")


def _init_kmeans_plus_plus(positions_df: DataFrame, k: int) -> list[Centre]:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Candidates are sampled from all positions, using hashes as deterministic random numbers.
    Sampling is weighted by squared distance to the existing seeds, so small remote clusters are
    found as reliably as large ones. The candidate that gives the lowest SSE becomes the next seed.
    """
    seeds: list[Centre] = []
    while len(seeds) < k:
        squared_distance = (
            nearest_centre("x", "y", seeds)["distance"] ** 2 if seeds else lit(None)
        )
        scored_df = positions_df.withColumn("gap", squared_distance.cast("double"))
        weight = col("count") * coalesce("gap", lit(1.0))
        uniform = (
            shiftrightunsigned(xxhash64("x", "y", lit(len(seeds))), 11) + 1
        ) / 2.0**53
        ranked_df = scored_df.filter(weight > 0).orderBy(
            -log(uniform) / weight, "x", "y"
        )
        candidates = [
            (row.x, row.y) for row in ranked_df.limit(CANDIDATES_PER_SEED).collect()
        ]
        if not candidates:
            break
        sse_exprs = (
            f"sum(count * least(gap, pow(hypot(x - {x}D, y - {y}D), 2)))"
            for x, y in candidates
        )
        costs = [
            float(f"{sse:.9g}") for sse in scored_df.selectExpr(*sse_exprs).first()
        ]
        seeds.append(candidates[costs.index(min(costs))])
    return seeds


def predict_most_frequent(
    df: DataFrame,
    label: Column,
    feature_levels: Sequence[Sequence[str]],
    prediction_col: str,
) -> DataFrame:
    """Predict the most frequent ``label`` among the rows that match on a level's feature columns.

    Rows with a null label are excluded from training. If no labelled row matches, the prediction
    falls back to the next, coarser level, and finally to the most frequent label overall. Ties go
    to the lowest label. The first level must contain every feature column.
    """
    features = struct(*feature_levels[0]).alias("_traits")
    counts_df = checkpoint(df.groupBy(features, label.alias("label")).count())
    labelled_df = counts_df.filter(col("label").isNotNull())
    mode_label = F.min(struct(-col("count"), "label"))["label"]
    total_count = F.sum("count").alias("count")

    model_df = counts_df.select("_traits").distinct()
    level_prediction_cols = []
    for index, level in enumerate(feature_levels):
        # A struct join key makes the join null-safe.
        join_key = struct(*(col("_traits")[name] for name in level))
        lookup_df = labelled_df.groupBy(join_key.alias("_key"), "label").agg(
            total_count
        )
        level_prediction_cols.append(f"_guess_{index}")
        lookup_df = lookup_df.groupBy("_key").agg(
            mode_label.alias(level_prediction_cols[-1])
        )
        model_df = model_df.withColumn("_key", join_key).join(lookup_df, "_key", "left")
    global_mode = labelled_df.groupBy("label").agg(total_count).agg(mode_label).scalar()
    model_df = model_df.select(
        "_traits", coalesce(*level_prediction_cols, global_mode).alias(prediction_col)
    )
    return lookup_join(df.select("*", features), model_df, ["_traits"]).drop("_traits")
