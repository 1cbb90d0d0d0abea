import gzip
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice
from pathlib import Path

import numpy as np

from mapwright.plans import customers, feeds
from mapwright.sources.store import Store
from mapwright.sources.tables import read_table
from tests.support import expected_feeds as expected
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_rows_close_by_key, assert_rows_equal, tuples


def stored_counts(tables):
    counts_by_file = {
        (row.feed, row.feed_month): [0, 0, 0, 1] for row in tables.rows("feed_lines")
    }
    for feed, month, _, line, status in expected.classify_monthly_files(tables):
        is_loaded = status == "new" and expected.parse_customer(line) is not None
        counts_by_file[feed, month][0] += is_loaded
        counts_by_file[feed, month][1] += not is_loaded and status != "known"
        counts_by_file[feed, month][2] += is_loaded and expected.is_nearby(line)
    return [(*file_key, *counts) for file_key, counts in counts_by_file.items()]


def test_geodesic_distance(spark, tables):
    expected_rows = [
        (*key, expected.distance(line)) for *key, line in expected.loaded(tables)
    ]
    assert_rows_close_by_key(
        customers.geodesic_distance(spark, tables.path),
        expected_rows,
        keys=3,
        tolerance=1e-4,
    )


def test_nearby_customers_are_stored_and_exported(spark, tables, tmp_path):
    expected_rows = [
        (feed, month, *expected.parse_customer(line)[:2])
        for feed, month, _, line in expected.loaded(tables)
        if expected.is_nearby(line)
    ]
    assert_rows_equal(
        customers.nearby_customers(spark, tables.path, str(tmp_path)), expected_rows
    )
    exports = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in tmp_path.rglob("*.csv.gz")
    ]
    assert {lines[0] for lines in exports} == {b"feed,feed_month,first_name,last_name"}
    assert sum(len(lines) - 1 for lines in exports) == len(expected_rows)


def test_rejects_and_report_include_run_date(spark, built_tables, tmp_path):
    run_time = datetime(2025, 3, 4, 5, 6, 7)
    counts = stored_counts(built_tables)
    feeds.clean_customer_feed(spark, built_tables.path, str(tmp_path), run_time)
    rejects_df = Store(spark, str(tmp_path)).table("rejects_03042025").read()
    assert rejects_df.count() == sum(row[3] for row in counts)

    report_rows = feeds.feed_load_report(
        spark, built_tables.path, str(tmp_path), run_time
    ).collect()
    report_dir = Path(tmp_path, "CUSTOMERS_LOAD_03042025.dat")
    report_contents = "".join(path.read_text() for path in report_dir.rglob("*.txt"))
    for row in report_rows:
        assert row.run_stamp == "20250304050607"
        assert f"{row.feed} {row.feed_month}\n{row.report_text}\n" in report_contents


def test_customer_feed_restart(spark, tables):
    assert_rows_equal(
        feeds.customer_feed_restart(spark, tables.path), stored_counts(tables)
    )


def test_monthly_load_resumes_after_every_step(spark, built_tables, tmp_path):
    def create_loader():
        lines_df = read_table(spark, built_tables.path, "feed_lines")
        return feeds.MonthlyLoader(lines_df, Store(spark, str(tmp_path)))

    write_counts = Counter()
    while step := list(islice(create_loader().steps(), 1)):
        write_counts.update((month, name) for month, names in step for name in names)
    assert set(write_counts.values()) == {1}
    assert_rows_equal(create_loader().stored_counts(), stored_counts(built_tables))


def test_monthly_upsert_is_idempotent_and_order_independent(
    spark, built_tables, tmp_path
):
    customers_df = feeds.read_loadable_customers(spark, built_tables.path)
    table = customers.current_customers(Store(spark, str(tmp_path)))
    for month in feeds.collect_distinct_months(customers_df)[::-1] * 2:
        customers.upsert_monthly_customers(table, customers_df, month)
    expected_rows = tuples(customers.customer_upsert(spark, built_tables.path))
    assert_rows_equal(table.read().drop("line_no"), expected_rows)
    assert spark.read.parquet(f"{table.path}/*").count() == customers_df.count()
    table.compact()
    assert_rows_equal(table.read().drop("line_no"), expected_rows)


def test_distant_customers_are_filtered_before_single_shuffle(spark, built_tables):
    plan = get_physical_plan(feeds.customers_within(spark, built_tables.path))
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert re.search(r"Filter .*lat.* >= 40\.9", pre_shuffle_plan)


def test_approx_feed_customers(spark, tables):
    addresses_by_feed = defaultdict(list)
    for row in tables.rows("feed_lines"):
        if row.line_no != 1 and expected.is_valid(row.line):
            for feed in (row.feed, None):
                addresses_by_feed[feed].append(row.line.split(",")[2].lower())
    rows = tuples(customers.approx_feed_customers(spark, tables.path))
    assert Counter(row[:2] for row in rows) == Counter(
        (f, len(addresses)) for f, addresses in addresses_by_feed.items()
    )
    for feed, _, approx_count in rows:
        exact_count = len(set(addresses_by_feed[feed]))
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_customer_catchments(spark, tables):
    rows = sorted(tuples(customers.customer_catchments(spark, tables.path)))
    nearby_keys = [
        row[:3] for row in expected.loaded(tables) if expected.is_nearby(row[3])
    ]
    assert [row[:3] for row in rows] == sorted(nearby_keys)

    points = np.array([row[3:5] for row in rows])
    cluster_ids = np.array([row[5] for row in rows])
    centroids = {row[5]: row[6:] for row in rows}
    assert sorted(centroids) == list(range(min(8, len({row[3:5] for row in rows}))))
    for cluster_id, centroid in centroids.items():
        assert (
            math.dist(points[cluster_ids == cluster_id].mean(axis=0), centroid) <= 0.5
        )
    distances = [math.dist(row[3:5], row[6:]) for row in rows]
    assert distances == [
        min(math.dist(point, c) for c in centroids.values()) for point in points
    ]
    assert (
        np.square(distances).sum()
        <= 0.25 * np.square(points - points.mean(axis=0)).sum()
    )
    assert_rows_equal(customers.customer_catchments(spark, tables.path), rows)
