"""Streaming aggregation of football goals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from mapwright.sources.store import Store
from mapwright.sources.tables import read_table, stream_table
from mapwright.streaming.runner import run_available_batches


def stream_goals_per_team(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running count of goals with a non-null scorer per team name."""
    store = Store(spark, output)
    table = store.keyed_table(
        "goals_per_team", "teamname string, goal_count bigint", ["teamname"]
    )
    counts_df = (
        stream_table(spark, data_dir, "football_goals")
        .join(read_table(spark, data_dir, "football_teams"), col("teamid") == col("id"))
        .groupBy("teamname")
        .agg(count("player").alias("goal_count"))
    )
    run_available_batches(
        counts_df, store, "goals_per_team", table.upsert, mode="update"
    )
    return table.read()


JOBS = (stream_goals_per_team,)
