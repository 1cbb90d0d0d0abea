"""Compare job results with equivalent SQL queries run in DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col

from mapwright.plans import (
    customers,
    feeds,
    feeds_sql,
    football,
    football_sql,
    maps_sql,
    routes,
    snapshots,
    storage,
    streets,
)
from mapwright.sources.tables import SCHEMAS
from mapwright.streaming import feeds as feed_streams
from mapwright.streaming import feeds_sql as feed_streams_sql
from mapwright.streaming.football import stream_goals_per_team
from tests.support.tables import assert_rows_equal, tuples

pytestmark = pytest.mark.also_on("sf0.01")

SQL_BY_JOB = {
    football.team_goals: football_sql.TEAM_GOALS,
    football.match_by_id: football_sql.MATCH_BY_ID,
    football.team_goal_venues: football_sql.TEAM_GOAL_VENUES,
    football.scorers_by_prefix: football_sql.SCORERS_BY_PREFIX,
    football.early_goals: football_sql.EARLY_GOALS,
    football.coach_matches: football_sql.COACH_MATCHES,
    football.stadium_scorers: football_sql.STADIUM_SCORERS,
    football.goals_conceded: football_sql.GOALS_CONCEDED,
    football.goals_per_team: football_sql.GOALS_PER_TEAM,
    football.goals_per_stadium: football_sql.GOALS_PER_STADIUM,
    football.team_standings: football_sql.TEAM_STANDINGS,
    feeds.feed_line_status: feeds_sql.FEED_LINE_STATUS,
    feeds.clean_customer_feed: feeds_sql.CLEAN_CUSTOMER_FEED,
    feeds.feed_load_report: feeds_sql.FEED_LOAD_REPORT,
    customers.customer_upsert: feeds_sql.CUSTOMER_UPSERT,
    snapshots.new_pois: maps_sql.NEW_POIS,
    routes.input_points: maps_sql.INPUT_POINTS,
    streets.street_components: maps_sql.STREET_COMPONENTS,
    storage.csv_export_round_trip: maps_sql.CSV_EXPORT_ROUND_TRIP,
    storage.table_write_modes: maps_sql.TABLE_WRITE_MODES,
    feed_streams.stream_feed_cleaning: feed_streams_sql.DISTINCT_VALID_LINES,
    feed_streams.stream_feed_quality: feed_streams_sql.HOURLY_QUALITY,
    stream_goals_per_team: football_sql.GOALS_PER_TEAM,
}


@pytest.fixture(scope="session")
def database(tables):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables.path, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, database, job):
    result_df = job(spark, tables.path)
    expected = database.sql(SQL_BY_JOB[job])
    timestamp_ntz_cols = {
        name: col(name).cast("timestamp_ntz")
        for name, dtype in result_df.dtypes
        if dtype == "timestamp"
    }
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df.withColumns(timestamp_ntz_cols), expected.fetchall())


@pytest.mark.parametrize("job", [football.goals_per_team, football.goals_per_stadium])
def test_goal_counts_are_sorted_descending(spark, tables, job):
    counts = [count for _, count in tuples(job(spark, tables.path))]
    assert counts == sorted(counts, reverse=True)
