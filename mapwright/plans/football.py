"""Queries on goals, matches and teams. Codes and names match exactly; goals are not deduplicated.

The joins deliberately use no hints or salting. Their inputs are filtered scans of known size, so
Spark broadcasts the small ones automatically and AQE handles skewed match or team keys in the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
)

from mapwright.sources.tables import read_table


def _read_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "football_goals")


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "football_matches").withColumnRenamed(
        "id", "matchid"
    )


def _read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "football_teams").withColumnRenamed(
        "id", "teamid"
    )


def team_goals(spark: SparkSession, data_dir: str, team: str = "POL") -> DataFrame:
    """Return the match id and scorer of each goal scored by ``team``."""
    return (
        _read_goals(spark, data_dir)
        .filter(col("teamid") == team)
        .select("matchid", "player")
    )


def match_by_id(spark: SparkSession, data_dir: str, match_id: int = 1004) -> DataFrame:
    """Return the match with the given id, or an empty DataFrame if there is none."""
    return read_table(spark, data_dir, "football_matches").filter(col("id") == match_id)


def team_goal_venues(
    spark: SparkSession, data_dir: str, team: str = "POL"
) -> DataFrame:
    """Return the goals scored by ``team``, with the stadium and match date."""
    goals = _read_goals(spark, data_dir).filter(col("teamid") == team)
    goals_with_matches = goals.join(_matches(spark, data_dir), "matchid")
    return goals_with_matches.select("player", "teamid", "stadium", "mdate")


def scorers_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "Mario"
) -> DataFrame:
    """Return goals by players whose name starts with ``prefix``, with both teams in the match."""
    goals = _read_goals(spark, data_dir).filter(col("player").startswith(prefix))
    return goals.join(_matches(spark, data_dir), "matchid").select(
        "team1", "team2", "player"
    )


def early_goals(spark: SparkSession, data_dir: str, last_minute: int = 10) -> DataFrame:
    """Return goals scored up to and including ``last_minute``, with the scoring team's coach."""
    goals = _read_goals(spark, data_dir).filter(col("gtime") <= last_minute)
    goals_with_teams = goals.join(_read_teams(spark, data_dir), "teamid")
    return goals_with_teams.select("player", "teamid", "coach", "gtime")


def coach_matches(
    spark: SparkSession, data_dir: str, coach: str = "Orvik Brenzavel"
) -> DataFrame:
    """Return the match dates of a coach's teams, whether they play as ``team1`` or ``team2``.

    Exploding each match to one row per distinct team turns an OR join condition into an equi-join.
    """
    team_id = explode(array_distinct(array("team1", "team2")))
    match_teams = _matches(spark, data_dir).select("mdate", team_id.alias("teamid"))
    teams = _read_teams(spark, data_dir).filter(col("coach") == coach)
    return match_teams.join(teams, "teamid").select("teamname", "mdate")


def stadium_scorers(
    spark: SparkSession, data_dir: str, stadium: str = "National Stadium, Velmora"
) -> DataFrame:
    """Return the scorers at ``stadium``, one row per goal."""
    matches = _matches(spark, data_dir).filter(col("stadium") == stadium)
    return _read_goals(spark, data_dir).join(matches, "matchid").select("player")


def goals_conceded(spark: SparkSession, data_dir: str, team: str = "GER") -> DataFrame:
    """Return the goals scored by other teams in matches played by ``team``."""
    matches = _matches(spark, data_dir).filter(
        (col("team1") == team) | (col("team2") == team)
    )
    goals = _read_goals(spark, data_dir).filter(col("teamid") != team)
    return goals.join(matches, "matchid").select("player", "gtime")


def _rank_goal_counts(
    goals: DataFrame, dim_df: DataFrame, join_key: str, group_col: str
) -> DataFrame:
    """Count goals per ``group_col``, descending. Pre-aggregating leaves one row per join key."""
    return (
        goals.groupBy(join_key)
        .agg(count("player").alias("goals"))
        .join(dim_df, join_key)
        .groupBy(group_col)
        .agg(F.sum("goals").alias("goal_count"))
        .orderBy(desc("goal_count"), group_col)
    )


def goals_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals with a non-null scorer per team name, descending. Omit teams without goals."""
    return _rank_goal_counts(
        _read_goals(spark, data_dir), _read_teams(spark, data_dir), "teamid", "teamname"
    )


def goals_per_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals with a non-null scorer per stadium, descending."""
    goals = _read_goals(spark, data_dir)
    matches = _matches(spark, data_dir)
    return _rank_goal_counts(goals, matches, "matchid", "stadium")


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's wins, draws, losses and goals in matches between two different teams."""
    goal_counts = _read_goals(spark, data_dir).groupBy("matchid", "teamid").count()
    scores = (
        _matches(spark, data_dir)
        .filter(col("team1") != col("team2"))
        .join(goal_counts, "matchid", "left")
        .groupBy("matchid", "team1", "team2")
        .agg(
            expr("sum(if(teamid = team1, count, 0))").alias("goals1"),
            expr("sum(if(teamid = team2, count, 0))").alias("goals2"),
        )
    )
    team_scores = scores.selectExpr(
        "stack(2, team1, goals1, goals2, team2, goals2, goals1) AS (id, scored, conceded)"
    )
    scored = col("scored")
    conceded = col("conceded")
    totals = team_scores.groupBy("id").agg(
        count("*").alias("played"),
        count_if(scored > conceded).alias("won"),
        count_if(scored == conceded).alias("drawn"),
        count_if(scored < conceded).alias("lost"),
        F.sum(scored).alias("goals_for"),
        F.sum(conceded).alias("goals_against"),
    )
    teams = read_table(spark, data_dir, "football_teams").select("id", "teamname")
    return teams.join(totals, "id", "left").fillna(0)


JOBS = (
    team_goals,
    match_by_id,
    team_goal_venues,
    scorers_by_prefix,
    early_goals,
    coach_matches,
    stadium_scorers,
    goals_conceded,
    goals_per_team,
    goals_per_stadium,
    team_standings,
)
