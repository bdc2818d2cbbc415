"""Lake jobs: refreshes, the incremental season load, silver table, exports, audits.

Unless given a path, refreshed tables and the silver table live in a stable
folder per data root (:func:`touchback.session.keyed_path`), so a rerun
replaces or skips them; one-off outputs (exports, quarantine, season loads
into a new lake) get a fresh folder.  Every job returns what it stored, read
back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchback.operators import audit as A
from touchback.operators import warehouse as W
from touchback.session import fresh_path, keyed_path
from touchback.sources import lake as L
from touchback.sources.schemas import ROSTERS
from touchback.sources.tables import read_plays, read_table
from touchback.sources.warehouse import publish_tables

# Roster columns that hold names or codes and are never converted.
ROSTER_TEXT_COLUMNS = ("player_id", "player_name", "first_name", "last_name", "team", "position",
                       "status", "college")
# Descriptive seasonal columns stored as text.
SEASONAL_TEXT_COLUMNS = ("player_id", "season_type", "player_name", "player_display_name",
                         "position")
LOAD_CURRENT_SEASON = 2022


def _refresh(spark, root, name, path, prepare=None) -> DataFrame:
    df = read_table(spark, root, name)
    if prepare is not None:
        df = prepare(df)
    return L.replace_table(df, path or keyed_path(spark, name, root))


def refresh_player_weeks(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the stored weekly player table with the latest delivery."""
    return _refresh(spark, root, "player_weeks", path)


def refresh_player_seasons(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the stored seasonal player table, descriptive columns as text."""
    return _refresh(spark, root, "player_seasons", path,
                    lambda df: A.as_strings(df, SEASONAL_TEXT_COLUMNS))


def refresh_rosters(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the stored rosters after repairing loosely typed text columns."""
    return _refresh(spark, root, "rosters", path,
                    lambda df: A.unify_types(df, protected=ROSTER_TEXT_COLUMNS))


def refresh_game_lines(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the stored scoring lines, with the roster type repair."""
    return _refresh(spark, root, "game_lines", path, A.unify_types)


def refresh_win_totals(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the stored win-total lines and odds."""
    return _refresh(spark, root, "win_totals", path)


def refresh_team_lookup(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the stored team lookup."""
    return _refresh(spark, root, "teams", path)


def build_warehouse(spark: SparkSession, root: str, database: str = "warehouse") -> DataFrame:
    """Publish team, player and game dimensions with play and player-week facts as catalog tables.

    Returns how many rows each table holds and how many of them name an unknown team.
    """
    tables = publish_tables(spark, W.star_schema(
        *[read_table(spark, root, name) for name in ("teams", "plays", "player_weeks", "rosters")]), database)
    counts = [W.count_orphans(rows, W.TEAM_COLUMNS[name], tables["dim_team"]).select(
        F.lit(name).alias("table_name"), "n_rows", "n_orphans") for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def load_play_seasons(spark: SparkSession, root: str, path: str | None = None,
                      seasons="all", current_season: int = LOAD_CURRENT_SEASON,
                      fmt: str = "json", dry_run: bool = False) -> DataFrame:
    """Incremental season load of raw plays; returns what happened to each season."""
    return L.load_seasons(read_plays(spark, root), path or fresh_path(spark, "plays"),
                          current_season, seasons, fmt, dry_run)


def plan_play_load(spark: SparkSession, root: str, path: str | None = None, seasons="all",
                   current_season: int = LOAD_CURRENT_SEASON) -> DataFrame:
    """Dry run of the season load; writes nothing."""
    return L.plan_season_load(read_plays(spark, root), path or fresh_path(spark, "plays"),
                              current_season, seasons)


def build_silver_plays(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the silver play table (model columns only) unless it already exists."""
    return L.build_silver(read_plays(spark, root), path or keyed_path(spark, "silver_plays", root))


def export_report(spark: SparkSession, root: str, path: str | None = None,
                  fmt: str = "csv") -> DataFrame:
    """Export plays as a report folder and read it back unchanged."""
    return L.export_table(read_plays(spark, root), path or fresh_path(spark, "report"), fmt)


def quarantine_plays(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Split raw plays into a clean table and a quarantine table with the failed rule.

    Returns the quarantined rows' keys and reasons, read back from the lake.
    """
    base = path or fresh_path(spark, "play_checks")
    checked = A.play_check_reason(read_plays(spark, root))
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{base}/clean")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select("game_id", "play_id", "ingested_at",
                                                            "reason")


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Describe every column of rosters as delivered."""
    return A.profile_columns(read_table(spark, root, "rosters"))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """The type the repair rule would choose for each roster text column."""
    return A.infer_column_types(read_table(spark, root, "rosters"))


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the data root with its size and last modification time."""
    return L.lake_inventory(spark, root)


def load_dataset(spark: SparkSession, dataset: str, root: str, lake: str, seasons="all",
                 fmt: str = "json", dry_run: bool = False,
                 current_season: int = LOAD_CURRENT_SEASON) -> DataFrame:
    """Load one landed dataset into the lake: plays by season, the rest by full refresh."""
    if dataset == "plays":
        return L.load_seasons(read_plays(spark, root), f"{lake}/plays", current_season,
                              seasons, fmt, dry_run)
    prepare = {"rosters": lambda df: A.unify_types(df, protected=ROSTER_TEXT_COLUMNS),
               "game_lines": A.unify_types,
               "player_seasons": lambda df: A.as_strings(df, SEASONAL_TEXT_COLUMNS)}
    if dataset not in ("player_weeks", "player_seasons", "rosters", "game_lines", "win_totals",
                       "teams"):
        raise ValueError(f"unknown dataset {dataset!r}")
    df = read_table(spark, root, dataset)
    df = prepare.get(dataset, lambda d: d)(df)
    if dry_run:
        return df.agg(F.count("*").alias("n_rows"))
    return L.replace_table(df, f"{lake}/{dataset}", fmt)



# A refresh stores its input unchanged, so the refreshed tables equal their sources.
REFRESH_PLAYER_WEEKS_SQL = "SELECT * FROM player_weeks"
REFRESH_WIN_TOTALS_SQL = "SELECT * FROM win_totals"
REFRESH_PLAYER_SEASONS_SQL = ("SELECT * REPLACE ("
                              + ", ".join(f"CAST({c} AS VARCHAR) AS {c}"
                                          for c in SEASONAL_TEXT_COLUMNS)
                              + ") FROM player_seasons")
REFRESH_TEAM_LOOKUP_SQL = "SELECT * FROM teams"

# The silver table: every play row, model and scoring columns only.
BUILD_SILVER_PLAYS_SQL = ("SELECT " + ", ".join(f'"{c}"' for c in L.SILVER_COLUMNS)
                          + " FROM plays")

def _profile_sql(schema: T.StructType, table: str) -> str:
    """Column profile of ``table`` in SQL: numeric columns by ``schema`` type, the rest as text."""
    numeric = [f.name for f in schema.fields
               if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType,
                                          T.ShortType))]
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    num_sel = ", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in numeric)
    txt_sel = ", ".join(f'"{c}"' for c in text)
    num_in = ", ".join(f'"{c}"' for c in numeric)
    return f"""
WITH num_wide AS (SELECT {num_sel} FROM {table}),
txt_wide AS (SELECT {txt_sel} FROM {table}),
num AS (SELECT * FROM num_wide UNPIVOT INCLUDE NULLS (v FOR column_name IN ({num_in}))),
txt AS (SELECT * FROM txt_wide UNPIVOT INCLUDE NULLS (value FOR column_name IN ({txt_sel}))),
counts AS (
  SELECT column_name, value, count(*) AS cnt FROM txt GROUP BY column_name, value
)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max,
       CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM num GROUP BY column_name
UNION ALL
SELECT column_name, CAST(coalesce(sum(cnt) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       count(value),
       first(value ORDER BY cnt DESC, value) FILTER (WHERE value IS NOT NULL),
       max(cnt) FILTER (WHERE value IS NOT NULL)
FROM counts GROUP BY column_name
"""


PROFILE_COLUMNS_SQL = _profile_sql(ROSTERS, "rosters")

INFER_COLUMN_TYPES_SQL = """
WITH v AS (
  UNPIVOT (SELECT team, position, jersey_number, status, player_name, first_name, last_name,
                  birth_date, height, weight, college, player_id, espn_id, years_exp,
                  game_type, entry_year, draft_number FROM rosters)
  ON COLUMNS(*) INTO NAME column_name VALUE value
),
names(column_name) AS (VALUES ('team'), ('position'), ('jersey_number'), ('status'),
  ('player_name'), ('first_name'), ('last_name'), ('birth_date'), ('height'), ('weight'),
  ('college'), ('player_id'), ('espn_id'), ('years_exp'), ('game_type'), ('entry_year'),
  ('draft_number')),
s AS (
  SELECT column_name, count(*) AS n,
         count(*) FILTER (WHERE NOT (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     AND try_strptime(value, '%Y-%m-%d') IS NOT NULL)) AS nd,
         count(*) FILTER (WHERE NOT regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?')) AS nn
  FROM v GROUP BY column_name
)
SELECT names.column_name,
       CASE WHEN coalesce(n, 0) = 0 THEN 'string' WHEN nd = 0 THEN 'date'
            WHEN nn = 0 THEN 'double' ELSE 'string' END AS chosen_type,
       coalesce(n, 0) AS n_non_null
FROM names LEFT JOIN s USING (column_name)
"""

PLAN_PLAY_LOAD_SQL = """
SELECT season, count(*) AS n_rows, 'write' AS action FROM plays
WHERE season BETWEEN 1999 AND 2022 GROUP BY season
"""

QUARANTINE_PLAYS_SQL = """
WITH c AS (
  SELECT game_id, play_id, ingested_at,
    CASE WHEN NOT coalesce(regexp_full_match(game_id,
                   '[0-9]{4}_[0-9]{2}_[A-Z]{2,3}_[A-Z]{2,3}(_[0-9]+)?'), false) THEN 'bad_game_id'
         WHEN NOT coalesce(qtr BETWEEN 1 AND 5, false) THEN 'bad_qtr'
         WHEN game_seconds_remaining IS NOT NULL
              AND NOT game_seconds_remaining BETWEEN 0 AND 3600 THEN 'bad_clock'
         WHEN posteam IS NOT NULL
              AND NOT coalesce(posteam = home_team OR posteam = away_team, false) THEN 'bad_posteam'
         WHEN down IS NOT NULL AND NOT down BETWEEN 1 AND 4 THEN 'bad_down'
         WHEN yardline_100 IS NOT NULL AND NOT yardline_100 BETWEEN 1 AND 99 THEN 'bad_yardline'
    END AS reason
  FROM plays
)
SELECT * FROM c WHERE reason IS NOT NULL
"""


# Rows and unknown team codes of each warehouse table.
BUILD_WAREHOUSE_SQL = """
WITH play AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
), game AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC, play_id DESC) = 1
), codes AS (SELECT list(team_abbr) AS known FROM teams)
SELECT 'dim_team' AS table_name, count(*) AS n_rows, 0 AS n_orphans FROM teams
UNION ALL
SELECT 'dim_player', count(DISTINCT player_id), 0
FROM (SELECT player_id FROM player_weeks UNION ALL SELECT player_id FROM rosters)
UNION ALL
SELECT 'dim_game', count(*), count(*) FILTER (NOT list_contains(known, home_team) OR NOT list_contains(known, away_team))
FROM game, codes
UNION ALL
SELECT 'fact_play', count(*), count(*) FILTER (NOT list_contains(known, posteam)) FROM play, codes
UNION ALL
SELECT 'fact_player_week', count(*), count(*) FILTER (NOT list_contains(known, recent_team))
FROM (SELECT DISTINCT ON (player_id, season, week) * FROM player_weeks), codes
"""
