"""Declared schemas of the landed tables.

Every scan uses one of these instead of inference, so a delivery whose types
drift fails loudly at read time rather than deep inside a job.  Integers the
play feed delivers as floats (``down``, ``drive``, timeouts) stay ``double``.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def ddl(spec: str) -> T.StructType:
    """Build a nullable ``StructType`` from flat ``name type, ...`` pairs."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


PLAYS = ddl(
    "play_id bigint, game_id string, home_team string, away_team string, season_type string, "
    "week int, posteam string, posteam_type string, defteam string, side_of_field string, "
    "yardline_100 double, game_date string, quarter_seconds_remaining double, "
    "half_seconds_remaining double, game_seconds_remaining double, game_half string, "
    "drive double, qtr int, down double, goal_to_go int, time string, yrdln string, "
    "ydstogo int, desc string, play_type string, yards_gained double, "
    "home_timeouts_remaining int, away_timeouts_remaining int, "
    "posteam_timeouts_remaining double, defteam_timeouts_remaining double, "
    "total_home_score int, total_away_score int, score_differential double, season int, "
    "home_score int, away_score int, location string, result int, total int, "
    "spread_line double, total_line double, div_game int, roof string, surface string, "
    "temp double, wind double, weather string, start_time string, ingested_at timestamp_ntz")

WEEKLY_MEASURES = (
    "completions", "attempts", "passing_yards", "passing_tds", "interceptions",
    "rushing_yards", "rushing_tds", "rushing_fumbles_lost", "receptions", "targets",
    "receiving_yards", "receiving_tds", "fantasy_points", "fantasy_points_ppr")

PLAYER_WEEKS = ddl(
    "player_id string, player_name string, player_display_name string, position string, "
    "position_group string, headshot_url string, recent_team string, season int, week int, "
    "season_type string, completions double, attempts double, passing_yards double, "
    "passing_tds double, interceptions double, rushing_yards double, rushing_tds double, "
    "rushing_fumbles_lost double, receptions double, targets double, receiving_yards double, "
    "receiving_tds double, carries double, passing_epa double, rushing_epa double, "
    "target_share double, wopr double, fantasy_points double, fantasy_points_ppr double")

PLAYER_SEASONS = ddl(
    "player_id string, season int, season_type string, player_name string, "
    "player_display_name string, position string, games int, completions double, "
    "attempts double, passing_yards double, passing_tds double, interceptions double, "
    "rushing_yards double, rushing_tds double, rushing_fumbles_lost double, receptions double, "
    "targets double, receiving_yards double, receiving_tds double, fantasy_points double, "
    "fantasy_points_ppr double, tgt_sh double, ay_sh double, yac_sh double, wopr_y double, "
    "ry_sh double, dom double, ppr_sh double")

ROSTERS = ddl(
    "season int, team string, position string, jersey_number string, status string, "
    "player_name string, first_name string, last_name string, birth_date string, "
    "height string, weight string, college string, player_id string, espn_id string, "
    "years_exp string, week int, game_type string, entry_year string, draft_number string")

GAME_LINES = ddl(
    "season int, week int, away_team string, home_team string, game_id string, side string, "
    "line double")

WIN_TOTALS = ddl("season int, team string, line double, over_odds int, under_odds int")

TEAMS = ddl(
    "team_abbr string, team_name string, team_id int, team_nick string, team_conf string, "
    "team_division string, team_color string, team_color2 string, team_logo_url string")

PROP_PAGES = ddl("page_id bigint, url string, html string, captured_at timestamp_ntz")

PROJECTIONS = ddl(
    "player string, position string, proj_vendor double, proj_own double, "
    "projected_points double, list_order bigint")

DRAFT_PICKS = ddl("draft_id bigint, team_idx int, pick_no int, player string")

SCENARIOS = ddl(
    "request_id bigint, requested_at timestamp_ntz, away_team string, home_team string, "
    "posteam string, clock_time string, away_spread double, away_score int, home_score int, "
    "away_timeouts_remaining int, home_timeouts_remaining int, qtr int, down int, "
    "ydstogo int, yardline_100 int, receive_2h_ko int, is_pat int")

TABLES: dict[str, T.StructType] = {
    "plays": PLAYS,
    "player_weeks": PLAYER_WEEKS,
    "player_seasons": PLAYER_SEASONS,
    "rosters": ROSTERS,
    "game_lines": GAME_LINES,
    "win_totals": WIN_TOTALS,
    "teams": TEAMS,
    "prop_pages": PROP_PAGES,
    "projections": PROJECTIONS,
    "draft_picks": DRAFT_PICKS,
    "scenarios": SCENARIOS,
}
