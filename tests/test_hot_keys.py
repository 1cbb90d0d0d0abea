"""Tests that operators stay correct and keep partitions balanced under data skew."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last

from mapwright.operators.components import connected_components
from mapwright.operators.feed_cleaning import with_status
from mapwright.operators.learning import fit_kmeans
from mapwright.operators.numbering import number_rows
from mapwright.operators.paths import with_next_value
from mapwright.operators.skew import salted_join, lookup_join
from tests.support.expected_feeds import classify_lines
from tests.support.odd_tables import HEADER, generate_customer_lines
from tests.support.tables import (
    assert_rows_equal,
    components,
    count_rows_per_task,
    tuples,
)


@pytest.fixture
def skewed(spark):
    return spark.range(90_000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 1000, 1)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1200).selectExpr("id % 600 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_rows_equal(
        salted_join(skewed, lookup, ["key"], how),
        tuples(skewed.join(lookup, "key", how)),
    )


def test_salted_join_splits_hot_key_on_either_side(skewed, lookup):
    rows_per_task = count_rows_per_task(
        salted_join(lookup, skewed, ["key"], both_sides=True)
    )
    assert sum(rows_per_task) == skewed.join(lookup, "key").count()
    assert max(rows_per_task) < sum(rows_per_task) / 3


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (100, False)])
def test_lookup_is_broadcast_only_if_small(skewed, lookup, capsys, limit, is_broadcast):
    joined_df = lookup_join(skewed, lookup, ["key"], broadcast_bytes=limit)
    joined_df.explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == skewed.join(lookup, "key").count()


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(200_000).selectExpr(
        "id AS n", "if(id % 3 = 0, NULL, sha(string(id))) AS name"
    )
    numbered_df = number_rows(df, [asc_nulls_last("name"), "n"], start=10)
    sorted_rows = sorted(
        tuples(numbered_df), key=lambda row: (row[2] is None, row[2], row[1])
    )
    assert [row[0] for row in sorted_rows] == list(range(10, 200_010))
    assert len(count_rows_per_task(numbered_df)) > 1


def test_connected_components_converge_on_long_chains_and_hub(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 9000)
    edges = [*pairwise(nodes[:3000]), *pairwise(sorted(nodes[3000:5000]))]
    edges += [(nodes[-1], node) for node in nodes[6000:]] + [
        (node, node) for node in nodes[:6000]
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "source long, target long"), 400
    )
    assert_rows_equal(result_df, components(nodes, edges).items())


def test_next_value_is_found_across_blocks(spark):
    values_by_key = {
        "long": sorted(random.Random(2).sample(range(-60, 60), 70)),
        "lone": [5],
        None: [1, 99],
    }
    df = spark.createDataFrame(
        [(key, n) for key, values in values_by_key.items() for n in values],
        "key string, n int",
    )
    expected = [
        (key, n, next_value, n == values[-1])
        for key, values in values_by_key.items()
        for n, next_value in pairwise(values + values[:1])
    ]
    assert_rows_equal(with_next_value(df, "key", "n", "n", block_size=8), expected)


def test_duplicate_lines_are_detected_across_blocks(spark):
    lines_by_period = {
        period: dict(enumerate([HEADER, *generate_customer_lines(period, 300)] * 2, 1))
        for period in (1, 2, 4)
    }
    rows = [
        ("shop", period, *item)
        for period, lines in lines_by_period.items()
        for item in lines.items()
    ]
    lines_df = spark.createDataFrame(
        rows, "feed string, period int, line_no long, line string"
    )
    expected = [
        (period, *item)
        for period, lines in lines_by_period.items()
        for item in {
            1: "header",
            **classify_lines(lines, lines_by_period.get(period - 1, {})),
        }.items()
    ]
    assert_rows_equal(
        with_status(lines_df, lines_per_block=50).select("period", "line_no", "status"),
        expected,
    )


def test_kmeans_returns_one_centroid_per_distinct_point_when_fewer_than_k(spark):
    points_df = spark.range(900).selectExpr("double(id % 3) AS x", "0D AS y")
    assert sorted(fit_kmeans(points_df, "x", "y", 8, 0.1)) == [(0, 0), (1, 0), (2, 0)]


@pytest.mark.parametrize(
    "crowd", ["square and strays", "bell and strays", "tight bell"]
)
def test_kmeans_fits_dense_cluster_and_outliers(spark, crowd):
    rng = np.random.default_rng(3)
    outliers = [(40, 0), (-40, 0), (0, 40), (0, -40)]
    points = {
        "square and strays": np.vstack([rng.uniform(-0.5, 0.5, (5000, 2)), outliers]),
        "bell and strays": np.vstack([rng.normal(0, 0.4, (5000, 2)), outliers]),
        "tight bell": rng.normal(0, 0.3, (2000, 2)),
    }[crowd]
    centroids = fit_kmeans(spark.createDataFrame(points, ["x", "y"]), "x", "y", 8, 0.4)
    inertia = np.square(points[:, None] - centroids).sum(axis=2).min(axis=1).sum()
    assert inertia <= 0.25 * np.square(points - points.mean(axis=0)).sum()

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        fit_kmeans(
            other_session.createDataFrame(points[::-1], ["x", "y"]), "x", "y", 8, 0.4
        )
        == centroids
    )
