"""Player and fantasy jobs, each taking ``(spark, data_root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchback.operators import players as PL
from touchback.operators import valuation as V
from touchback.operators.projections import project_season, with_actual_points
from touchback.session import keyed_path
from touchback.sources.lake import replace_table, write_report
from touchback.sources.tables import read_table

# The season that the next draft is for.
DRAFT_SEASON = 2023


def _weekly(spark, root):
    return read_table(spark, root, "player_weeks")


def player_consistency(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Mean and sample deviation of fourteen weekly statistics per player-season, stored."""
    return write_report(PL.player_consistency(_weekly(spark, root)),
                        path or keyed_path(spark, "player_consistency", root))


def qualified_players(spark: SparkSession, root: str) -> DataFrame:
    """Player-seasons with more than ten recorded games."""
    return PL.qualified_players(_weekly(spark, root))


def top_fantasy_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The ten best single-week PPR scores per season and position."""
    return PL.top_fantasy_weeks(_weekly(spark, root))


def namesake_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Display names shared by several player ids."""
    return PL.namesake_collisions(_weekly(spark, root))


def weekly_without_roster(spark: SparkSession, root: str) -> DataFrame:
    """Player-seasons with weekly statistics but no roster entry."""
    return PL.weekly_without_roster(_weekly(spark, root), read_table(spark, root, "rosters"))


def roster_team_changes(spark: SparkSession, root: str) -> DataFrame:
    """Players whose roster team changed between consecutive seasons."""
    return PL.roster_team_changes(read_table(spark, root, "rosters"))


def approx_fantasy_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate PPR percentiles per season and position."""
    return PL.approx_fantasy_quantiles(_weekly(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per team and season."""
    return PL.approx_distinct_players(_weekly(spark, root))


def season_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Player-season measures where summed weekly statistics disagree with season totals."""
    return PL.season_total_mismatches(_weekly(spark, root),
                                      read_table(spark, root, "player_seasons"))


def project_player_seasons(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fantasy projections of the next draft's season, stored as a table, and of the last one as a test."""
    weekly = read_table(spark, root, "player_weeks")
    draft = project_season(weekly, DRAFT_SEASON)
    replace_table(draft.select("player", "position", "projected_points"),
                  path or keyed_path(spark, "season_projections", root))
    return with_actual_points(project_season(weekly, DRAFT_SEASON - 1).unionByName(draft), weekly)


def replacement_levels(spark: SparkSession, root: str) -> DataFrame:
    """Replacement-level points per position."""
    return V.replacement_levels(read_table(spark, root, "projections"))


def fantasy_valuation(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Value over replacement and position rank of every projection, stored."""
    return write_report(V.fantasy_valuation(read_table(spark, root, "projections")),
                        path or keyed_path(spark, "fantasy_valuation", root))


def adjusted_projections(spark: SparkSession, root: str) -> DataFrame:
    """Projections with the quarterback bonus applied."""
    return V.adjusted_projections(read_table(spark, root, "projections"))


def winning_roster_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Winning-roster appearances per projected player and the overall rank, stored."""
    ranks = V.winning_roster_counts(read_table(spark, root, "draft_picks"),
                                    read_table(spark, root, "projections"))
    return write_report(ranks, path or keyed_path(spark, "winning_roster_counts", root))


_MEASURES = ("completions", "attempts", "passing_yards", "passing_tds", "interceptions",
             "rushing_yards", "rushing_tds", "rushing_fumbles_lost", "receptions", "targets",
             "receiving_yards", "receiving_tds", "fantasy_points", "fantasy_points_ppr")

PLAYER_CONSISTENCY_SQL = (
    "SELECT player_display_name, season, "
    "CASE WHEN count(completions) > 10 THEN count(completions) END AS games, "
    + ", ".join(f"avg({m}) AS {m}_mean, stddev_samp({m}) AS {m}_std" for m in _MEASURES)
    + " FROM player_weeks GROUP BY player_display_name, season")

QUALIFIED_PLAYERS_SQL = """
SELECT player_display_name, season, count(completions) AS games
FROM player_weeks GROUP BY 1, 2 HAVING count(completions) > 10
"""

TOP_FANTASY_WEEKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM player_weeks
           WHERE position IS NOT NULL AND fantasy_points_ppr IS NOT NULL)
SELECT season, position,
       CAST(row_number() OVER (PARTITION BY season, position
                               ORDER BY fantasy_points_ppr DESC, player_id, week) AS INTEGER) AS rank,
       player_id, player_display_name, week, fantasy_points_ppr
FROM r
QUALIFY rank <= 10
"""

NAMESAKE_COLLISIONS_SQL = """
WITH p AS (SELECT DISTINCT trim(player_display_name) AS display_name, player_id
           FROM player_weeks WHERE player_id IS NOT NULL AND player_display_name IS NOT NULL)
SELECT display_name, count(*) AS n_ids, list_sort(list(player_id)) AS player_ids
FROM p GROUP BY display_name HAVING count(*) >= 2
"""

WEEKLY_WITHOUT_ROSTER_SQL = """
SELECT w.player_id, w.season, count(DISTINCT w.week) AS n_weeks
FROM player_weeks w
WHERE NOT EXISTS (SELECT 1 FROM rosters r
                  WHERE r.player_id = w.player_id AND r.season = w.season)
GROUP BY 1, 2
"""

ROSTER_TEAM_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT player_id, season, team FROM rosters WHERE player_id IS NOT NULL)
SELECT a.player_id, a.season, b.team AS from_team, a.team AS to_team
FROM s a JOIN s b ON a.player_id = b.player_id AND b.season = a.season - 1
WHERE a.team <> b.team
"""

REPLACEMENT_LEVELS_SQL = """
WITH d(position, depth) AS (VALUES ('QB', 12), ('RB', 36), ('WR', 48), ('TE', 12)),
r AS (SELECT position, projected_points,
             row_number() OVER (PARTITION BY position ORDER BY projected_points DESC) AS rn
      FROM projections WHERE projected_points IS NOT NULL)
SELECT d.position, d.depth, r.projected_points AS replacement_points
FROM d LEFT JOIN r ON r.position = d.position AND r.rn = d.depth
"""

FANTASY_VALUATION_SQL = f"""
WITH lv AS ({REPLACEMENT_LEVELS_SQL}),
rk AS (
  SELECT list_order,
         rank() OVER w + (count(*) OVER (PARTITION BY position, projected_points) - 1) / 2.0
           AS position_rank
  FROM projections WHERE projected_points IS NOT NULL
  WINDOW w AS (PARTITION BY position ORDER BY projected_points DESC)
)
SELECT p.list_order, p.player, p.position, p.projected_points,
       p.projected_points - lv.replacement_points AS vorp, rk.position_rank
FROM projections p LEFT JOIN lv USING (position) LEFT JOIN rk USING (list_order)
"""

ADJUSTED_PROJECTIONS_SQL = """
SELECT list_order, player, position,
       CASE WHEN position = 'QB' THEN projected_points + 22 ELSE projected_points END
         AS projected_points
FROM projections
"""

WINNING_ROSTER_COUNTS_SQL = """
WITH pts AS (SELECT player, arg_min(projected_points, list_order) AS points
             FROM projections GROUP BY player),
tp AS (SELECT d.draft_id, d.team_idx, sum(coalesce(p.points, 0)) AS team_points
       FROM draft_picks d LEFT JOIN pts p USING (player) GROUP BY 1, 2),
win AS (SELECT draft_id, team_idx FROM tp
        QUALIFY row_number() OVER (PARTITION BY draft_id ORDER BY team_points DESC, team_idx) = 1),
w AS (SELECT d.player, count(*) AS wins FROM draft_picks d
      JOIN win USING (draft_id, team_idx) GROUP BY 1)
SELECT p.list_order, p.player, coalesce(w.wins, 0) AS wins,
       row_number() OVER (ORDER BY coalesce(w.wins, 0) DESC, p.list_order) AS overall_rank
FROM projections p LEFT JOIN w USING (player)
"""

APPROX_DISTINCT_PLAYERS_EXACT_SQL = """
SELECT season, recent_team, count(*) AS n_rows, count(DISTINCT player_id) AS approx_players
FROM player_weeks GROUP BY 1, 2
"""

SEASON_TOTAL_MISMATCHES_SQL = (
    "WITH w AS (SELECT * FROM player_weeks "
    "QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY 1) = 1), "
    "s AS (SELECT player_id, season, season_type, "
    + ", ".join(f"sum({m}) AS {m}" for m in _MEASURES)
    + " FROM w GROUP BY 1, 2, 3), "
    "j AS (SELECT coalesce(s.player_id, t.player_id) AS player_id, "
    "coalesce(s.season, t.season) AS season, coalesce(s.season_type, t.season_type) AS season_type, "
    + ", ".join(f"s.{m} AS w_{m}, t.{m} AS t_{m}" for m in _MEASURES)
    + " FROM s FULL OUTER JOIN player_seasons t ON s.player_id = t.player_id "
    "AND s.season = t.season AND s.season_type = t.season_type), "
    "l AS ("
    + " UNION ALL ".join(
        f"SELECT player_id, season, season_type, '{m}' AS measure, w_{m} AS weekly_total, "
        f"t_{m} AS seasonal_total FROM j" for m in _MEASURES)
    + ") SELECT *, weekly_total - seasonal_total AS difference FROM l "
    "WHERE (weekly_total IS NULL) <> (seasonal_total IS NULL) OR abs(weekly_total - seasonal_total) > 0.01")
