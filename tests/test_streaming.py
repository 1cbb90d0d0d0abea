import math
from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from mapwright.sources.store import Table
from mapwright.streaming import feeds, football, maps
from tests.support import expected_feeds, expected_maps, files, globe
from tests.support.tables import assert_rows_close_by_key, assert_rows_equal, tuples

# Maps each streaming job to its source table and the number of key columns in its output.
STREAMS = {
    feeds.stream_archive_ingest: ("source_files", 1),
    feeds.stream_feed_cleaning: ("feed_lines", 2),
    feeds.stream_feed_quality: ("feed_lines", 2),
    feeds.stream_nearby_customers: ("feed_lines", 3),
    football.stream_goals_per_team: ("football_goals", 1),
    maps.stream_new_pois_near_changes: ("pois", 1),
    maps.stream_route_lengths: ("route_points", 1),
}


def test_stream_archive_ingest(spark, tables):
    expected = []
    for row in tables.rows("source_files"):
        if row.file_path.endswith(".zip"):
            members = files.csv_members(row.content) or {}
            outcome = ("failed", None, None, None)
            if len(members) == 1:
                lines = dict(enumerate(*members.values(), 1))
                counts = Counter(expected_feeds.classify_lines(lines, {}).values())
                outcome = (
                    "loaded",
                    counts["new"],
                    counts["invalid"],
                    counts["duplicate"],
                )
            expected.append((row.file_path, *outcome))
    assert_rows_equal(feeds.stream_archive_ingest(spark, tables.path), expected)


def test_stream_nearby_customers(spark, tables):
    expected = []
    for row in tables.rows("feed_lines"):
        line = row.line
        if (
            row.line_no != 1
            and expected_feeds.is_valid(line)
            and expected_feeds.is_nearby(line)
        ):
            details = *expected_feeds.parse_customer(line)[:2], expected_feeds.distance(
                line
            )
            expected.append((row.feed, row.feed_month, row.line_no, *details))
    assert_rows_close_by_key(
        feeds.stream_nearby_customers(spark, tables.path), expected, 3, tolerance=1e-4
    )


def test_stream_new_pois_near_changes(spark, tables):
    counts = expected_maps.points_near_changes(tables.rows)
    expected = [(point.gid, point.poi_type, count) for point, count in counts.items()]
    assert_rows_equal(maps.stream_new_pois_near_changes(spark, tables.path), expected)


def test_stream_route_lengths(spark, tables):
    expected = []
    for route_id, waypoints in expected_maps.waypoints_by_route(tables).items():
        path = [globe.project(waypoint.lon, waypoint.lat) for waypoint in waypoints]
        length = sum((math.dist(*segment) for segment in pairwise(path)), 0.0)
        expected.append(
            (
                route_id,
                len(waypoints),
                length,
                max(waypoint.recorded_at for waypoint in waypoints),
            )
        )
    assert_rows_close_by_key(
        maps.stream_route_lengths(spark, tables.path), expected, tolerance=1e-3
    )


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_late_data_and_crash_recovery_match_single_run(
    spark, built_tables, tmp_path, monkeypatch, stream
):
    table_name, num_keys = STREAMS[stream]
    source_path = tmp_path / f"{table_name}.parquet"
    output_path = str(tmp_path / "out")
    for table_path in Path(built_tables.path).iterdir():
        if table_path.name != source_path.name:
            (tmp_path / table_path.name).symlink_to(table_path)
    source_df = spark.read.parquet(f"{built_tables.path}/{source_path.name}")
    late_df = source_df.filter("map_year = 2019") if table_name == "pois" else source_df
    late_df = late_df.sample(0.5, seed=1)
    source_df.exceptAll(late_df).coalesce(1).write.parquet(str(source_path))

    original_append = Table.append

    def append_then_crash(table, df, tag):
        original_append(table, df, tag)
        raise ConnectionError("stopped after a write, before the batch was recorded")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_then_crash)
        stream(spark, str(tmp_path), output_path)
    late_df.write.mode("append").parquet(str(source_path))

    single_run_rows = tuples(stream(spark, built_tables.path))
    assert_rows_close_by_key(
        stream(spark, str(tmp_path), output_path), single_run_rows, num_keys
    )
    assert_rows_close_by_key(
        stream(spark, str(tmp_path), output_path), single_run_rows, num_keys
    )


def test_thirty_micro_batches_match_single_batch(
    spark, built_tables, tmp_path, monkeypatch
):
    single_batch_rows = tuples(football.stream_goals_per_team(spark, built_tables.path))
    teams_file = "football_teams.parquet"
    goals_file = "football_goals.parquet"
    (tmp_path / teams_file).symlink_to(Path(built_tables.path, teams_file))
    goals_df = spark.read.parquet(f"{built_tables.path}/{goals_file}")
    goals_df.coalesce(1).repartition(30).write.parquet(str(tmp_path / goals_file))
    monkeypatch.setattr(
        football, "stream_table", partial(football.stream_table, files_per_batch=1)
    )

    output_path = tmp_path / "out"
    assert_rows_equal(
        football.stream_goals_per_team(spark, str(tmp_path), str(output_path)),
        single_batch_rows,
    )
    assert len(list(output_path.glob("*/*-added-*"))) == 30
    assert list(
        output_path.glob("*/*-full")
    ), "So many small writes should have been compacted."
