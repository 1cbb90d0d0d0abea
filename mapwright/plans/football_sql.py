"""DuckDB reference queries for the football jobs, used by tests to verify their output."""

TEAM_GOALS = "SELECT g.matchid, g.player FROM football_goals g WHERE g.teamid = 'POL'"

MATCH_BY_ID = (
    "SELECT id, mdate, stadium, team1, team2 FROM football_matches WHERE id = 1004"
)

_GOALS_JOIN_MATCHES = "football_goals g JOIN football_matches m ON m.id = g.matchid"
_GOALS_JOIN_TEAMS = "football_goals g JOIN football_teams t ON t.id = g.teamid"

TEAM_GOAL_VENUES = f"""
SELECT g.player, g.teamid, m.stadium, m.mdate FROM {_GOALS_JOIN_MATCHES} WHERE g.teamid = 'POL'
"""

SCORERS_BY_PREFIX = f"""
SELECT m.team1, m.team2, g.player FROM {_GOALS_JOIN_MATCHES} WHERE starts_with(g.player, 'Mario')
"""

EARLY_GOALS = f"""
SELECT g.player, g.teamid, t.coach, g.gtime FROM {_GOALS_JOIN_TEAMS} WHERE g.gtime <= 10
"""

COACH_MATCHES = """
SELECT t.teamname, m.mdate
FROM football_teams t JOIN football_matches m ON t.id IN (m.team1, m.team2)
WHERE t.coach = 'Orvik Brenzavel'
"""

STADIUM_SCORERS = f"""
SELECT g.player FROM {_GOALS_JOIN_MATCHES} WHERE m.stadium = 'National Stadium, Velmora'
"""

GOALS_CONCEDED = f"""
SELECT g.player, g.gtime
FROM {_GOALS_JOIN_MATCHES}
WHERE 'GER' IN (m.team1, m.team2) AND g.teamid <> 'GER'
"""

GOALS_PER_TEAM = f"""
SELECT t.teamname, count(g.player) AS goal_count
FROM {_GOALS_JOIN_TEAMS}
GROUP BY ALL
ORDER BY goal_count DESC
"""

GOALS_PER_STADIUM = f"""
SELECT m.stadium, count(g.player) AS goal_count
FROM {_GOALS_JOIN_MATCHES}
GROUP BY ALL
ORDER BY goal_count DESC
"""

TEAM_STANDINGS = """
WITH sides AS (
    SELECT id, team1 AS team, team2 AS rival FROM football_matches WHERE team1 <> team2
    UNION ALL
    SELECT id, team2, team1 FROM football_matches WHERE team1 <> team2
), scores AS (
    SELECT s.team,
           count(*) FILTER (g.teamid = s.team) AS scored,
           count(*) FILTER (g.teamid = s.rival) AS conceded
    FROM sides s LEFT JOIN football_goals g ON g.matchid = s.id
    GROUP BY s.id, s.team
)
SELECT t.id, t.teamname, count(s.team) AS played,
       count(*) FILTER (scored > conceded) AS won,
       count(*) FILTER (scored = conceded) AS drawn,
       count(*) FILTER (scored < conceded) AS lost,
       coalesce(sum(scored), 0)::BIGINT AS goals_for,
       coalesce(sum(conceded), 0)::BIGINT AS goals_against
FROM football_teams t LEFT JOIN scores s ON s.team = t.id
GROUP BY t.id, t.teamname
"""
