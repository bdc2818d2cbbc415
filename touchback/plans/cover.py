"""Jobs over the cover model table, each taking ``(spark, data_root)``.

The ``*_SQL`` constants state the same results in plain SQL over the landed
tables (registered as views under their table names); the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.operators import plays as P
from touchback.sources.tables import read_plays


def cover_features(spark: SparkSession, root: str) -> DataFrame:
    """The in-game cover model table: one row per complete play."""
    return P.cover_features(read_plays(spark, root))


def cover_class_features(spark: SparkSession, root: str) -> DataFrame:
    """The multiclass model table: three-way label and half-point flag."""
    return P.cover_class_features(read_plays(spark, root))


def game_first_kickoff(spark: SparkSession, root: str) -> DataFrame:
    """Which side received each game's opening kickoff."""
    return P.first_kickoff(P.dedupe_plays(read_plays(spark, root)))


def cover_rate_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """How often the offence covers, by quarter and by its current margin over the spread."""
    return P.cover_rate_by_quarter(P.cover_table(read_plays(spark, root)))


def cover_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each three-way cover label per season."""
    return P.cover_label_counts(P.cover_table(read_plays(spark, root), multiclass=True))


def feature_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after each stage of the feature build."""
    return P.feature_row_counts(read_plays(spark, root))


def dedupe_plays(spark: SparkSession, root: str) -> DataFrame:
    """The play feed reduced to the latest delivery of each play."""
    return P.dedupe_plays(read_plays(spark, root))


def first_game_id(plays: DataFrame) -> str | None:
    """The smallest game id of a play table (one aggregate row)."""
    row = plays.agg(F.min("game_id").alias("g")).first()
    return row["g"] if row else None


def game_timeline(spark: SparkSession, root: str, game_id: str | None = None) -> DataFrame:
    """One game's plays in clock order; by default the game with the smallest id."""
    plays = read_plays(spark, root)
    if game_id is None:
        game_id = first_game_id(plays)
    return P.game_timeline(plays, game_id)


DEDUPED_PLAYS_SQL = """
SELECT * FROM plays
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
"""

FIRST_KICKOFF_SQL = f"""
SELECT game_id, play_id AS first_ko_play_id, posteam_type AS first_ko_side
FROM ({DEDUPED_PLAYS_SQL}) d
WHERE play_type = 'kickoff'
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY play_id) = 1
"""

# Wide model table: context, features and both labels of complete plays.
COVER_TABLE_SQL = f"""
WITH d AS ({DEDUPED_PLAYS_SQL}),
ko AS ({FIRST_KICKOFF_SQL}),
f AS (
  SELECT d.*, ko.first_ko_side,
         (3600.0 - game_seconds_remaining) / 3600.0 AS e,
         CASE WHEN posteam_type = 'home' THEN spread_line ELSE -spread_line END AS ps,
         CASE posteam_type WHEN 'home' THEN result - spread_line
                           WHEN 'away' THEN -(result - spread_line) END AS margin
  FROM d LEFT JOIN ko USING (game_id)
),
g AS (
  SELECT game_id, play_id, season, qtr, result, spread_line, home_team, away_team, posteam,
         posteam_type, season_type,
         CASE WHEN posteam_type IN ('home', 'away')
              THEN CASE WHEN margin > 0 THEN 1 ELSE 0 END END AS cover_result,
         CASE WHEN posteam_type IN ('home', 'away')
              THEN CASE WHEN margin > 0 THEN 1 WHEN margin < 0 THEN 0 ELSE 2 END END AS cover_class,
         ps * exp(-4.0 * e) AS spread_time,
         score_differential,
         score_differential / exp(-4.0 * e) AS diff_time_ratio,
         CASE posteam_type WHEN 'home' THEN 1 WHEN 'away' THEN 0 END AS posteam_is_home,
         half_seconds_remaining, game_seconds_remaining, down, ydstogo, yardline_100,
         posteam_timeouts_remaining, defteam_timeouts_remaining,
         CASE WHEN game_half = 'Half1' AND coalesce(posteam_type <> first_ko_side, true)
              THEN 1 ELSE 0 END AS receive_2h_ko,
         CASE WHEN play_type = 'extra_point' THEN 1 ELSE 0 END AS is_pat,
         CASE posteam_type WHEN 'home' THEN score_differential - spread_line
                           WHEN 'away' THEN score_differential + spread_line
         END AS spread_line_differential,
         CASE WHEN spread_line % 1 = 0 THEN 0 ELSE 1 END AS is_half_point_spread
  FROM f
)
SELECT * FROM g
WHERE spread_time IS NOT NULL AND score_differential IS NOT NULL
  AND diff_time_ratio IS NOT NULL AND posteam_is_home IS NOT NULL
  AND half_seconds_remaining IS NOT NULL AND game_seconds_remaining IS NOT NULL
  AND down IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
  AND posteam_timeouts_remaining IS NOT NULL AND defteam_timeouts_remaining IS NOT NULL
  AND spread_line_differential IS NOT NULL
"""

COVER_FEATURES_SQL = f"""
SELECT game_id, play_id, season, cover_result, spread_time, score_differential,
       diff_time_ratio, posteam_is_home, half_seconds_remaining, game_seconds_remaining, down,
       ydstogo, yardline_100, posteam_timeouts_remaining, defteam_timeouts_remaining,
       receive_2h_ko, is_pat, spread_line_differential
FROM ({COVER_TABLE_SQL}) t
"""

COVER_CLASS_FEATURES_SQL = f"""
SELECT game_id, play_id, cover_class, is_half_point_spread, spread_line_differential
FROM ({COVER_TABLE_SQL}) t
"""

COVER_RATE_BY_QUARTER_SQL = f"""
SELECT qtr, CAST(sign(spread_line_differential) AS INTEGER) AS covering_now,
       count(*) AS n_plays, avg(cover_result) AS cover_rate
FROM ({COVER_TABLE_SQL}) t
GROUP BY 1, 2
"""

COVER_LABEL_COUNTS_SQL = f"""
SELECT season, cover_class, count(*) AS n_rows
FROM ({COVER_TABLE_SQL}) t
WHERE cover_class IS NOT NULL
GROUP BY 1, 2
"""

FEATURE_ROW_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS n_rows FROM plays
UNION ALL SELECT 'deduplicated', count(*) FROM ({DEDUPED_PLAYS_SQL}) d
UNION ALL SELECT 'with_side', count(posteam_type) FROM ({DEDUPED_PLAYS_SQL}) d
UNION ALL SELECT 'complete', count(*) FROM ({COVER_TABLE_SQL}) t
"""

DEDUPE_PLAYS_SQL = DEDUPED_PLAYS_SQL

GAME_TIMELINE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY game_seconds_remaining DESC NULLS LAST, play_id) AS INTEGER)
         AS seq,
       play_id, qtr, time, posteam, play_type, score_differential,
       CASE posteam_type WHEN 'home' THEN score_differential - spread_line
                         WHEN 'away' THEN score_differential + spread_line
       END AS spread_line_differential
FROM ({DEDUPED_PLAYS_SQL}) d
WHERE game_id = (SELECT min(game_id) FROM plays)
"""
