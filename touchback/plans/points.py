"""Worth of field positions and of teams' plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchback.operators import points as P
from touchback.plans.cover import DEDUPED_PLAYS_SQL
from touchback.session import checkpointed
from touchback.sources.tables import read_plays


def expected_points(spark: SparkSession, root: str) -> DataFrame:
    """Mean points of the next score in the half, by down and distance to the goal."""
    return P.expected_points(P.with_next_score(read_plays(spark, root)))


def team_points_added(spark: SparkSession, root: str) -> DataFrame:
    """Points each team adds per play on offence and allows on defence, by season."""
    return P.team_points_added(checkpointed(P.with_next_score(read_plays(spark, root))))


NEXT_SCORE_SQL = f"""
WITH counted AS (
  SELECT game_id, play_id, game_half, season, home_team, away_team, result, CAST(down AS INTEGER) AS down,
         CAST(floor((yardline_100 - 1) / 10) AS INTEGER) AS zone,
         CASE posteam_type WHEN 'home' THEN 1 ELSE -1 END AS side, score_differential * side AS margin
  FROM ({DEDUPED_PLAYS_SQL}) d
  WHERE down IN (1, 2, 3, 4) AND yardline_100 BETWEEN 1 AND 99 AND posteam_type IN ('home', 'away')
    AND score_differential IS NOT NULL AND game_half IS NOT NULL
), stepped AS (
  SELECT *, lead(margin) OVER half AS next_margin, lead(down) OVER half AS next_down,
         lead(zone) OVER half AS next_zone, lead(side) OVER half AS next_side,
         last_value(coalesce(in_game, result, margin)) OVER (
           half ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS closing
  FROM (SELECT *, lead(margin) OVER (PARTITION BY game_id ORDER BY play_id) AS in_game FROM counted) c
  WINDOW half AS (PARTITION BY game_id, game_half ORDER BY play_id)
)
SELECT *, (coalesce(next_margin, closing) - margin) * side AS change,
       (coalesce(first_value(CASE WHEN next_margin <> margin THEN next_margin END IGNORE NULLS) OVER (
          PARTITION BY game_id, game_half ORDER BY play_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        closing) - margin) * side AS next_points
FROM stepped
"""

EXPECTED_POINTS_SQL = f"""
SELECT down, zone, count(*) AS n_plays, avg(next_points) AS expected_points
FROM ({NEXT_SCORE_SQL}) s GROUP BY down, zone
"""

TEAM_POINTS_ADDED_SQL = f"""
WITH s AS ({NEXT_SCORE_SQL}),
worth AS (SELECT down, zone, avg(next_points) AS ep FROM s GROUP BY down, zone),
valued AS (
  SELECT s.*, CASE WHEN change <> 0 THEN change ELSE coalesce(n.ep * side * next_side, 0) END - h.ep AS added
  FROM s JOIN worth h USING (down, zone) LEFT JOIN worth n ON n.down = next_down AND n.zone = next_zone
), roles AS (
  SELECT season, CASE side WHEN 1 THEN home_team ELSE away_team END AS team, added AS won, NULL AS lost FROM valued
  UNION ALL
  SELECT season, CASE side WHEN 1 THEN away_team ELSE home_team END, NULL, added FROM valued
)
SELECT season, team, count(won) AS n_offence, avg(won) AS offence_added,
       count(lost) AS n_defence, avg(lost) AS defence_allowed
FROM roles GROUP BY season, team
"""
