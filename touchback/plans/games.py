"""Game-level jobs: results, records against the spread, win totals, line audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchback.operators import games as G
from touchback.operators import audit as A
from touchback.plans.cover import DEDUPED_PLAYS_SQL
from touchback.sources.tables import read_plays, read_table


def game_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per game with final score, spread and which side covered."""
    return G.game_results(read_plays(spark, root))


def team_ats_records(spark: SparkSession, root: str) -> DataFrame:
    """Against-the-spread record of each team per season."""
    return G.team_ats_records(G.game_results(read_plays(spark, root)))


def spread_error_by_season(spark: SparkSession, root: str) -> DataFrame:
    """How well the spread predicted final margins, per season."""
    return G.spread_error_by_season(G.game_results(read_plays(spark, root)))


def win_total_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season wins against each preseason win-total line."""
    return G.win_total_outcomes(G.game_results(read_plays(spark, root)),
                                read_table(spark, root, "win_totals"))


def line_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """Games whose home scoring line disagrees with the feed's spread."""
    return G.line_discrepancies(read_table(spark, root, "game_lines"),
                                G.game_results(read_plays(spark, root)))


def plays_with_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Game results with team names and a division-game flag."""
    return G.plays_with_team_names(G.game_results(read_plays(spark, root)),
                                   read_table(spark, root, "teams"))


def game_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather of every game as model features."""
    return G.game_weather(read_table(spark, root, "plays", ["game_id", "play_id", "ingested_at", "weather",
                                                            "temp", "wind"]))


def draft_targets(spark: SparkSession, root: str) -> DataFrame:
    """The two abandoned baseline targets per game, kept for audit."""
    return G.draft_targets(read_plays(spark, root))


def games_misfiled_season(spark: SparkSession, root: str) -> DataFrame:
    """Games whose season label disagrees with their date."""
    return G.games_misfiled_season(read_plays(spark, root))


def coverage_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Plays per season carrying wind and temperature readings."""
    return A.coverage_by_season(read_plays(spark, root))


def impute_context(spark: SparkSession, root: str) -> DataFrame:
    """Weather context with medians and 'missing' filled in."""
    return A.impute_context(read_plays(spark, root))


GAME_RESULTS_SQL = f"""
WITH d AS ({DEDUPED_PLAYS_SQL}),
latest AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC, play_id DESC) = 1
),
n AS (SELECT game_id, count(*) AS n_plays FROM d GROUP BY game_id)
SELECT l.game_id, season, week, season_type, home_team, away_team, home_score, away_score,
       result, spread_line, n_plays,
       CASE WHEN result > spread_line THEN 1 WHEN result < spread_line THEN 0
            WHEN result = spread_line THEN 2 END AS home_cover
FROM latest l JOIN n USING (game_id)
"""

TEAM_ATS_RECORDS_SQL = f"""
WITH g AS (SELECT * FROM ({GAME_RESULTS_SQL}) x
           WHERE result IS NOT NULL AND spread_line IS NOT NULL),
s AS (
  SELECT home_team AS team, season, sign(result - spread_line) AS edge FROM g
  UNION ALL
  SELECT away_team, season, sign(spread_line - result) FROM g
)
SELECT team, season, count(*) AS games, count(*) FILTER (WHERE edge > 0) AS covers,
       count(*) FILTER (WHERE edge < 0) AS fails, count(*) FILTER (WHERE edge = 0) AS pushes,
       (count(*) FILTER (WHERE edge > 0)) / count(*) AS cover_rate
FROM s GROUP BY team, season
"""

SPREAD_ERROR_BY_SEASON_SQL = f"""
SELECT season, count(*) AS n_games, avg(abs(result - spread_line)) AS mae,
       avg(result - spread_line) AS bias,
       avg(CASE WHEN result > spread_line THEN 1.0 ELSE 0.0 END) AS home_cover_rate,
       avg(CASE WHEN result = spread_line THEN 1.0 ELSE 0.0 END) AS push_rate
FROM ({GAME_RESULTS_SQL}) g
WHERE result IS NOT NULL AND spread_line IS NOT NULL
GROUP BY season
"""

WIN_TOTAL_OUTCOMES_SQL = f"""
WITH g AS (SELECT * FROM ({GAME_RESULTS_SQL}) x
           WHERE season_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL),
t AS (
  SELECT season, home_team AS team,
         CASE WHEN home_score > away_score THEN 1.0 WHEN home_score = away_score THEN 0.5
              ELSE 0.0 END AS win FROM g
  UNION ALL
  SELECT season, away_team,
         CASE WHEN away_score > home_score THEN 1.0 WHEN home_score = away_score THEN 0.5
              ELSE 0.0 END FROM g
),
w AS (SELECT season, team, sum(win) AS wins, count(*) AS n_games FROM t GROUP BY 1, 2)
SELECT wt.season, wt.team, wt.line, wt.over_odds, wt.under_odds,
       coalesce(w.wins, 0.0) AS wins, coalesce(w.n_games, 0) AS n_games,
       CASE WHEN coalesce(w.wins, 0.0) > wt.line THEN 'over'
            WHEN coalesce(w.wins, 0.0) < wt.line THEN 'under'
            WHEN coalesce(w.wins, 0.0) = wt.line THEN 'push' END AS outcome
FROM win_totals wt LEFT JOIN w ON wt.season = w.season AND wt.team = w.team
"""

LINE_DISCREPANCIES_SQL = f"""
WITH h AS (SELECT DISTINCT game_id, line FROM game_lines WHERE side = 'home'),
g AS (SELECT game_id, spread_line FROM ({GAME_RESULTS_SQL}) x)
SELECT h.game_id, h.line, g.spread_line, h.line - g.spread_line AS difference
FROM h JOIN g USING (game_id)
WHERE h.line IS DISTINCT FROM g.spread_line
"""

PLAYS_WITH_TEAM_NAMES_SQL = f"""
SELECT g.game_id, th.team_name AS home_name, ta.team_name AS away_name,
       th.team_division = ta.team_division AS same_division
FROM ({GAME_RESULTS_SQL}) g
LEFT JOIN teams th ON g.home_team = th.team_abbr
LEFT JOIN teams ta ON g.away_team = ta.team_abbr
"""

DRAFT_TARGETS_SQL = """
SELECT DISTINCT game_id,
       CAST(CASE WHEN result + spread_line > 0 THEN 1 WHEN result + spread_line <= 0 THEN 0 END
            AS INTEGER) AS alt_cover,
       CAST(result + total AS INTEGER) AS alt_sum
FROM plays
"""

GAMES_MISFILED_SEASON_SQL = """
WITH p AS (SELECT DISTINCT game_id, season, game_date FROM plays WHERE game_date IS NOT NULL),
d AS (
  SELECT game_id, season,
         CASE WHEN regexp_full_match(game_date, '\\d{4}-\\d{2}-\\d{2}')
              THEN try_strptime(game_date, '%Y-%m-%d')::DATE END AS game_date
  FROM p
)
SELECT game_id, season, game_date,
       CAST(CASE WHEN month(game_date) >= 9 THEN year(game_date)
                 ELSE year(game_date) - 1 END AS INTEGER) AS derived_season
FROM d
WHERE game_date IS NULL
   OR (CASE WHEN month(game_date) >= 9 THEN year(game_date) ELSE year(game_date) - 1 END)
      <> season
"""

COVERAGE_BY_SEASON_SQL = f"""
SELECT season, count(*) AS n_plays, count(wind) AS n_with_wind, count(temp) AS n_with_temp
FROM ({DEDUPED_PLAYS_SQL}) d GROUP BY season
"""

IMPUTE_CONTEXT_SQL = f"""
WITH d AS ({DEDUPED_PLAYS_SQL}),
m AS (SELECT median(temp) AS mt, median(wind) AS mw FROM d)
SELECT game_id, play_id, coalesce(temp, mt) AS temp, coalesce(wind, mw) AS wind,
       coalesce(weather, 'missing') AS weather, coalesce(roof, 'missing') AS roof
FROM d, m
"""


GAME_WEATHER_SQL = r"""
WITH latest AS (
  SELECT game_id, weather, temp, wind FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC, play_id DESC) = 1
), read AS (
  SELECT game_id, weather,
         NULLIF(regexp_replace(split_part(weather, 'Temp:', 1), '^\s+|\s+$', '', 'g'), '') AS conditions,
         COALESCE(temp, TRY_CAST(regexp_extract(weather, 'Temp:\s*(-?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE)) AS temperature,
         TRY_CAST(regexp_extract(weather, 'Humidity:\s*(-?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS humidity,
         COALESCE(wind, TRY_CAST(regexp_extract(weather, '(-?[0-9]+(\.[0-9]+)?)\s*mph', 1) AS DOUBLE)) AS wind_speed
  FROM latest
)
SELECT game_id, conditions, temperature, humidity, wind_speed,
       CAST(lower(weather) LIKE '%rain%' AS INTEGER) AS is_rain,
       CASE WHEN temperature IS NOT NULL THEN CAST(1 + floor(
         10 * (rank() OVER (ORDER BY temperature NULLS LAST) - 1) / count(temperature) OVER ()) AS INTEGER) END AS temp_decile
FROM read
"""
