"""Dimensions and facts for end users, and a check of the teams that they name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.functions.text import stripped
from touchback.operators.games import game_results
from touchback.operators.plays import dedupe_plays

# The columns of each table that name a team.
TEAM_COLUMNS = {"dim_team": (), "dim_player": (), "dim_game": ("home_team", "away_team"),
                "fact_play": ("posteam",), "fact_player_week": ("recent_team",)}


def players(weekly: DataFrame, rosters: DataFrame) -> DataFrame:
    """One row per player id with the latest known name, position and birth date."""
    born = F.try_to_date(F.col("birth_date"), "yyyy-MM-dd")
    seen = weekly.select("player_id", "season", "week", stripped("player_display_name").alias("name"), "position",
                         F.lit(None).cast("date").alias("birth_date")).unionByName(
        rosters.select("player_id", "season", "week", stripped("player_name").alias("name"), "position",
                       born.alias("birth_date")))

    def latest(column: str) -> F.Column:
        """The value of the latest week that has one; of several the last in order."""
        found = F.max(F.when(F.col(column).isNotNull(), F.struct("season", "week", column)))
        return found[column].alias(column)

    return (seen.where(F.col("player_id").isNotNull()).groupBy("player_id")
            .agg(latest("name"), latest("position"), latest("birth_date")))


def star_schema(teams: DataFrame, plays: DataFrame, weekly: DataFrame, rosters: DataFrame) -> dict[str, DataFrame]:
    """Three dimensions and two facts; the facts are laid out by season, so files can be skipped."""
    weeks = weekly.dropDuplicates(["player_id", "season", "week"])
    return {"dim_team": teams, "dim_player": players(weekly, rosters), "dim_game": game_results(plays),
            "fact_play": dedupe_plays(plays).repartitionByRange("season", "game_id", "play_id"),
            "fact_player_week": weeks.repartitionByRange("season", "week", "player_id")}


def count_orphans(rows: DataFrame, columns: Sequence[str], teams: DataFrame) -> DataFrame:
    """``n_rows`` and ``n_orphans``: rows with a team code that ``teams`` lacks.  NULL names no team.

    Rows are first counted per combination of codes, so the lookup joins a small table.
    """
    counts = rows.groupBy(*columns).agg(F.count("*").alias("n"))
    orphan = F.lit(False)
    for column in columns:
        known = teams.select(F.col("team_abbr").alias(column), F.lit(True).alias(f"{column}_known")).distinct()
        counts = counts.join(known, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"{column}_known").isNull())
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                      F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("n_orphans"))
